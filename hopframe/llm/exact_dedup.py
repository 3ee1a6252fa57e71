"""Exact deduplication against a persistent digest index.

The index is a table with one row per distinct text, bucketed and sorted by the text's
SHA-256. New documents are reduced to one candidate per digest, matched to the index by a
sort-merge anti-join that needs no shuffle of the index, and the unknown ones are appended.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopframe.llm.text import stored

SPACES = r"[\x20\x09-\x0D]+"
INDEX_BUCKETS = 64


def text_digest(text: str) -> Column:
    """SHA-256 of the text without spaces, tabs and line breaks; null counts as empty."""
    squeezed = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, "")
    return F.unhex(F.sha2(squeezed.cast("binary"), 256))


@dataclass
class DigestIndex:
    """The digests seen so far, each with the document that stays.

    ``path`` is a shared folder. Opening the same path again, also from another session,
    continues the same index; its bucket count must then stay the same.
    """

    spark: SparkSession
    path: str
    buckets: int = INDEX_BUCKETS

    def __post_init__(self) -> None:
        self.table = f"digests_{hashlib.md5(self.path.encode()).hexdigest()}"
        place = self.path.replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) "
            f"INTO {self.buckets} BUCKETS LOCATION '{place}'")

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        """Add (digest, keep_id) rows whose digests the index does not hold."""
        (rows.select("digest", F.col("keep_id").cast("long"))
         .repartition(self.buckets, "digest").write.insertInto(self.table))
        self.spark.catalog.refreshTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Mark the document that stays for every group of equal texts; add new ones to the index.

    Texts are equal when they match after white space is deleted. If the index knows a text,
    its document stays and all new copies go. Otherwise the row with the most characters in
    its original text stays, then the smallest id. Returns doc_id, keep_id, group_size (rows
    of this input with the text), kept, digest and text_hash (of the original text), one row
    per input row; other columns are ignored. If two rows share the winning id and text, both
    are marked kept. A null text is an empty one. An empty table gives no rows and leaves the
    index as it is.
    """
    spark = docs.sparkSession
    rows = stored(spark, docs.select(
        F.col(doc_id).alias("doc_id"), text_digest(text).alias("digest"),
        F.coalesce(F.char_length(F.col(text)), F.lit(0)).alias("length"),
        F.xxhash64(F.col(text)).alias("text_hash")), "digests")
    # One row per digest before any join: partial aggregation absorbs texts with many copies.
    groups = stored(spark, rows.groupBy("digest").agg(
        F.max_by("doc_id", F.struct("length", -F.col("doc_id"))).alias("keep_id"),
        F.count("*").alias("group_size")), "digest-groups")
    new = groups.join(index.entries().hint("merge"), "digest", "left_anti")
    index.append(new)
    known = groups.select("digest", "group_size").join(index.entries().hint("merge"), "digest")
    return rows.join(known, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.equal_null("doc_id", "keep_id").alias("kept"), "digest", "text_hash")


def keep_first_copies(docs: DataFrame, index: DigestIndex, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    A row that repeats another's id and text is dropped too.
    """
    gone = deduplicate(docs, index, doc_id, text).filter(~F.col("kept")).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"))
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"),
                       F.col(doc_id).alias("_id"), F.xxhash64(F.col(text)).alias("_text"))
    return rows.join(gone, ["_id", "_text"], "left_anti").dropDuplicates(
        ["_id", "_text"]).select("row.*")
