"""Sharding a corpus so that every shard has the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. A row's fractional rank,
(rank - 1/2) / rows of its source, spreads each source evenly over (0, 1). Sorting all rows by
it interleaves the sources in proportion, and equal cuts of that order are the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each source, and the interleaved order, is cut into this many ranges that are ranked on their
# own, so a source that holds a third of all rows is spread over that many groups.
RANGES = 1024


def _positions(df: DataFrame, group: list[str], part: str, order: list[Column],
               out: str) -> DataFrame:
    """Add ``out``, the 0-based rank within ``group``, by (``part``, ``order``).

    Ranks are taken inside each ``part``; the rows of earlier parts, a prefix sum over at most
    ``RANGES`` counts a group, are added.
    """
    sizes = df.groupBy(*group, part).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, part, F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .alias("_before"))
    inside = Window.partitionBy(*group, part).orderBy(*order)
    return (df.withColumn(out, F.row_number().over(inside) - 1)
            .join(offsets, [*group, part])
            .withColumn(out, F.col(out) + F.col("_before")).drop("_before"))


def interleave(docs: DataFrame, shards: int = 8, seed: int = 0, doc_id: str = "doc_id",
               source: str = "source") -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Shards differ by at most one row, and each source's share of a shard by a few rows from
    its share of the corpus. Rows without a source form a source of their own. The order
    depends on the rows and the seed only; rows equal in all columns are interchangeable. An
    input column named shard or slot is replaced. Only pass the columns that the shards need:
    all of them are shuffled.
    """
    plain = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    simple = [c for c, t in docs.select(*[f"`{c}`" for c in plain]).dtypes
              if not t.startswith(("map", "variant"))]
    draw = F.xxhash64(F.lit(seed), F.col(doc_id))
    rows = docs.select(
        F.struct(*[f"`{c}`" for c in plain]).alias("_row"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("_source"),
        draw.alias("_draw"), F.xxhash64(*[f"`{c}`" for c in simple]).alias("_tie"))
    rows = rows.withColumn("_part", F.shiftrightunsigned("_draw", 54))
    rows = _positions(rows, ["_source"], "_part", [F.col("_draw"), F.col("_tie")], "_rank")
    totals = rows.groupBy("_source").agg(F.count("*").alias("_rows"))
    rows = rows.join(F.broadcast(totals) if _few_sources(docs, source) else totals, "_source")
    rows = rows.withColumn("_share", (F.col("_rank") + 0.5) / F.col("_rows")).withColumn(
        "_part", F.floor(F.col("_share") * RANGES)).withColumn("_all", F.lit(0))
    rows = _positions(rows, ["_all"], "_part",
                      [F.col("_share"), F.xxhash64("_source"), F.col("_source")], "_place")
    total = docs.count()
    # Shard s takes the places from ceil(s * total / shards) on.
    shard = F.expr(f"(_place * {shards}L) div {max(total, 1)}L")
    first = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return (rows.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_place") - first)
            .select("_row.*", "shard", "slot"))


def _few_sources(docs: DataFrame, source: str, most: int = 100_000) -> bool:
    """Whether the number of sources, estimated within a few percent, allows a broadcast."""
    return docs.agg(F.approx_count_distinct(F.col(source).cast("string"))).first()[0] < most


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=N``, in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
