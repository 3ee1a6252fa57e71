"""Ordered scans that stay distributed when one group holds a large share of the rows.

A window partitioned by a group key alone puts the whole group in one task. These helpers
split each group into ranges of the ordering key (buckets of at most ``bucket_size``
positions), aggregate each range, prefix-sum the small per-range table, and finish with a
window partitioned by (group, bucket), so no task holds more than one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopframe.session import BROADCAST_MAX_ROWS

DEFAULT_BUCKET = 1 << 20


def running_count(df: DataFrame, group_cols: list[str], order_col: str, flag_col: str,
                  out_col: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out_col``: rows with ``flag_col`` true at or before this row in its group.

    ``order_col`` must be an integer column, unique within a group (e.g. a line number).
    """
    b = "_hf_bucket"
    df = df.withColumn(b, F.floor(F.col(order_col) / F.lit(bucket_size)).cast("long"))
    per_bucket = df.groupBy(*group_cols, b).agg(
        F.count_if(F.col(flag_col)).alias("_hf_n"))
    base = per_bucket.withColumn(
        "_hf_base",
        F.coalesce(F.sum("_hf_n").over(
            Window.partitionBy(*group_cols).orderBy(b)
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_hf_n")
    local = Window.partitionBy(*group_cols, b).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (df.join(base, on=[*group_cols, b], how="left")
            .withColumn(out_col, F.col("_hf_base")
                        + F.count_if(F.col(flag_col)).over(local))
            .drop(b, "_hf_base"))


def segmented_running_sum(df: DataFrame, key_cols: list[str], major_cols: list[str],
                          order_col: str, value_col: str, end_col: str, out_col: str,
                          bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Running sum of ``value_col`` per key that restarts after each row with ``end_col``.

    Rows are ordered by (*major_cols, order_col) within a key; a row with ``end_col`` true
    closes its run and is included in it. Rows at the same position are peers: each sums
    the earlier positions of its run plus itself. Each key is split into chunks of
    (*major_cols, order_col div bucket_size). Inside a chunk a bounded window computes the
    local runs; a window over the small per-chunk summary carries the open run's sum from
    earlier chunks into the first run of each chunk.
    """
    b = "_hf_chunk"
    chunk = [*key_cols, *major_cols, b]
    df = df.withColumn(b, F.floor(F.col(order_col) / F.lit(bucket_size)).cast("long"))
    in_chunk = Window.partitionBy(*chunk).orderBy(order_col)
    upto = in_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    peers = Window.partitionBy(*chunk, order_col)
    ends = F.count_if(F.col(end_col))
    # Rows at the same position are peers: each sees the earlier positions plus itself.
    df = df.withColumn("_hf_local_run", ends.over(upto) - ends.over(peers))
    run_upto = Window.partitionBy(*chunk, "_hf_local_run").orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    run_peers = Window.partitionBy(*chunk, "_hf_local_run", order_col)
    df = df.withColumn("_hf_local_sum", F.sum(value_col).over(run_upto)
                       - F.sum(value_col).over(run_peers) + F.col(value_col))
    # The tail of a chunk is its last run: the rows after its last end flag. A row belongs
    # to it when neither it nor any later position in the chunk carries an end flag.
    df = df.withColumn("_hf_ends_after", F.coalesce(ends.over(
        in_chunk.rangeBetween(1, Window.unboundedFollowing)), F.lit(0)) + ends.over(peers))
    summary = df.groupBy(*chunk).agg(
        F.sum(value_col).alias("_hf_total"),
        F.count_if(F.col(end_col)).alias("_hf_ends"),
        F.sum(F.when(F.col("_hf_ends_after") == 0, F.col(value_col))).alias("_hf_tail"))
    has_end = F.col("_hf_ends") > 0
    order = [*major_cols, b]
    by_key = Window.partitionBy(*key_cols).orderBy(*order)
    summary = (summary
               .withColumn("_hf_contrib", F.when(has_end, F.coalesce("_hf_tail", F.lit(0)))
                           .otherwise(F.col("_hf_total")))
               .withColumn("_hf_run_after", F.count_if(has_end).over(
                   by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    in_group = Window.partitionBy(*key_cols, "_hf_run_after").orderBy(*order)
    summary = (summary
               .withColumn("_hf_excl", F.coalesce(F.sum("_hf_contrib").over(
                   in_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_hf_incl", F.col("_hf_excl") + F.col("_hf_contrib")))
    summary = summary.withColumn("_hf_carry", F.when(
        has_end, F.coalesce(F.lag("_hf_incl").over(by_key), F.lit(0))).otherwise(
        F.col("_hf_excl")))
    out = df.join(summary.select(*chunk, "_hf_carry"), on=chunk, how="left")
    return (out.withColumn(out_col, F.col("_hf_local_sum") + F.when(
        F.col("_hf_local_run") == 0, F.col("_hf_carry")).otherwise(F.lit(0)))
            .drop(b, "_hf_local_run", "_hf_local_sum", "_hf_carry", "_hf_ends_after"))


def with_row_number(df: DataFrame, out_col: str) -> DataFrame:
    """Add a dense 0-based row number in the DataFrame's partition order (file order).

    ``monotonically_increasing_id`` numbers rows inside each partition; a prefix sum over
    the small per-partition row counts (one row per input partition) makes them dense. The
    offsets are broadcast when the number of input partitions is within the broadcast bound,
    else joined by a shuffle.
    """
    parts = df.rdd.getNumPartitions()
    mid = F.monotonically_increasing_id()
    df = df.withColumn("_hf_mid", mid).withColumn(
        "_hf_pid", F.shiftright(F.col("_hf_mid"), 33))
    counts = df.groupBy("_hf_pid").agg(F.count("*").alias("_hf_n"))
    base = counts.withColumn("_hf_base", F.coalesce(F.sum("_hf_n").over(
        Window.orderBy("_hf_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = base.select("_hf_pid", "_hf_base")
    if parts <= BROADCAST_MAX_ROWS:
        offsets = F.broadcast(offsets)
    return (df.join(offsets, on="_hf_pid")
            .withColumn(out_col, F.col("_hf_base")
                        + (F.col("_hf_mid") - F.shiftleft(F.col("_hf_pid"), 33)))
            .drop("_hf_mid", "_hf_pid", "_hf_base"))
