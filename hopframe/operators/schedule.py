"""When agents send the probe messages queued for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopframe.functions.times import floor_div
from hopframe.operators.dispatch import KEYS

NS_PER_SECOND = 10**9
SPAN_NS = 3600 * NS_PER_SECOND


def planned_packets(counted: DataFrame) -> DataFrame:
    """Packets planned per accepted message and agent, without messages that have none.

    ``counted`` is the result of ``dispatch.with_filtered_counts``.
    """
    kept = F.col("n_probes") - F.col("filtered_ttl_too_low") - F.col("filtered_ttl_too_high")
    packets = kept.cast("long") * F.greatest(F.col("packets"), F.lit(1))
    return counted.where(F.col("disposition") == "accepted").select(
        "agent_id", "instance_id", *KEYS, "timestamp", packets.alias("n_packets")).where(
        "n_packets > 0")


def _sending_ns(packets: Column, rate: Column) -> Column:
    """Nanoseconds to send ``packets`` at ``rate`` a second, rounded up.

    Whole seconds are split off first, so the product with 10^9 stays within a long.
    """
    rest = F.pmod(packets, rate) * NS_PER_SECOND
    return (F.call_function("div", packets, rate) * NS_PER_SECOND
            + F.call_function("div", rest + rate - 1, rate))


def sending_schedule(planned: DataFrame, normalized: DataFrame, span_ns: int = SPAN_NS
                     ) -> DataFrame:
    """Start, end and wait of each message that an agent's instance sends, one after another.

    Messages are sent in order of their timestamp, topic, partition and offset, none before its
    timestamp. With P the time to send all messages up to one, this ends at P plus the greatest
    (timestamp - P of the message before) so far: the last moment at which the queue was empty.
    These sums and maxima are taken within spans of time first and then over the spans, so a busy
    agent's messages spread over many tasks.
    """
    queue = ["agent_id", "instance_id"]
    settings = normalized.where("is_primary").select(*queue, "probing_rate",
                                                     "rate_limiting_method")
    at, takes = F.col("at"), F.col("takes")
    messages = planned.join(settings, queue).withColumns({
        "at": F.unix_micros("timestamp") * 1000,
        "takes": F.when(F.col("rate_limiting_method") == "none", F.lit(0)).otherwise(
            _sending_ns(F.col("n_packets"), F.col("probing_rate")))}).withColumn(
        "span", floor_div(at, span_ns))
    so_far = Window.partitionBy(*queue, "span").orderBy("at", *KEYS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    messages = messages.withColumn("work", F.sum(takes).over(so_far)).withColumn(
        "idle", F.max(at - F.col("work") + takes).over(so_far))

    spans = messages.groupBy(*queue, "span").agg(F.sum(takes).alias("work"),
                                                 F.max("idle").alias("idle"))
    earlier = Window.partitionBy(*queue).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("work").over(earlier), F.lit(0))
    spans = spans.withColumn("before", before).withColumn("from_empty", F.col("idle") - before)
    spans = spans.select(*queue, "span", (F.col("before") + F.max("from_empty").over(earlier))
                         .alias("busy_until"))
    ends = F.col("work") + F.greatest("idle", "busy_until")
    return (messages.join(spans, [*queue, "span"]).withColumn("ends_at_ns", ends)
            .withColumn("starts_at_ns", F.col("ends_at_ns") - takes)
            .select("agent_id", *KEYS, "instance_id", "n_packets", "starts_at_ns", "ends_at_ns",
                    (F.col("starts_at_ns") - at).alias("wait_ns")))
