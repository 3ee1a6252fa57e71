"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopframe.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, as (node, root); ``links`` has columns a and b.

    ``root`` is one node of the component. Each round puts the nodes in a new random order, every
    node joins its first neighbour, if that comes before itself, and links are redrawn between
    what is left, until no link remains. So the rounds grow with the logarithm of the longest
    chain, however its nodes are numbered. A round's tables are written to the shared folder, so
    lineage stays short and a lost executor costs little.
    """
    spark = links.sparkSession
    links = stored(spark, links.select("a", "b"), "links")
    roots = None
    for turn in count():
        if links.isEmpty():
            break

        def place(node: str) -> Column:
            # Each round hashes with its own number, so the order is the same if a task runs again.
            return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("order"),
                            F.col(node).alias("node"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(spark, both.groupBy("a").agg(F.min(place("b")).alias("first")).select(
            F.col("a").alias("node"), F.least(place("a"), "first")["node"].alias("next")),
            "links-step")
        jump = step.select(F.col("node").alias("next"), F.col("next").alias("after"))
        # A node whose first neighbour moves on follows it at once.
        step = stored(spark, step.join(jump, "next").select(
            "node", F.col("after").alias("next")), "links-jump")
        if roots is None:
            roots = step.withColumnRenamed("next", "root")
        else:
            moved = step.select(F.col("node").alias("root"), "next")
            roots = stored(spark, roots.join(moved, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root")), "links-roots")
        ends = stored(spark, links.join(step.withColumnRenamed("node", "a"), "a").select(
            F.col("next").alias("a"), "b"), "links-half")
        ends = ends.join(step.withColumnRenamed("node", "b"), "b").select(
            "a", F.col("next").alias("b")).filter("a != b")
        links = stored(spark, ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b")
                                          .alias("b")).distinct(), "links")
    if roots is None:
        roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
