"""Accounting: counters per agent and progress per measurement.

The prober keeps these as in-memory counters; here they are aggregations over outcome and
capture tables, so they can be recomputed, audited and kept as running totals on streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopframe.functions import scans

MEASUREMENT_KEY = ["agent_id", "instance_id", "measurement_id"]
MESSAGE_KEY = ["topic", "partition", "offset"]


def track_measurements(batch_outcomes: DataFrame,
                       bucket_size: int = scans.DEFAULT_BUCKET) -> DataFrame:
    """Progress after each tracked message: cumulative packets sent and completion.

    Rows with a NULL measurement id are untracked; exact repeated rows count once. Within
    (agent_id, instance_id, measurement_id), ordered by (topic, partition, offset),
    ``sent_probes`` sums ``sent`` since the last end flag; the row with the flag closes its
    run and is included, and the running total is forgotten after it.
    """
    rows = (batch_outcomes.where(F.col("measurement_id").isNotNull())
            .select(*MEASUREMENT_KEY, *MESSAGE_KEY, "sent", "end_of_measurement")
            .dropDuplicates())
    progress = scans.segmented_running_sum(
        rows, MEASUREMENT_KEY, ["topic", "partition"], "offset", "sent",
        "end_of_measurement", "sent_probes", bucket_size)
    return progress.select(*MEASUREMENT_KEY, *MESSAGE_KEY,
                           F.col("sent_probes").cast("long").alias("sent_probes"),
                           F.col("end_of_measurement").alias("is_complete"))


def open_measurements(progress: DataFrame) -> DataFrame:
    """Measurements whose last progress row is not complete, with packets sent so far."""
    pos = F.struct(*MESSAGE_KEY)
    per_key = progress.groupBy(*MEASUREMENT_KEY).agg(
        F.max(F.struct(pos.alias("pos"), "sent_probes", "is_complete")).alias("_hf_last"),
        F.max(F.when(F.col("is_complete"), pos)).alias("_hf_last_done"))
    open_keys = per_key.where(~F.col("_hf_last.is_complete"))
    counted = (progress.join(open_keys, on=MEASUREMENT_KEY, how="inner")
               .where(F.col("_hf_last_done").isNull() | (pos > F.col("_hf_last_done")))
               .groupBy(*MEASUREMENT_KEY)
               .agg(F.count("*").alias("n_messages"),
                    F.first("_hf_last").alias("_hf_last")))
    return counted.select(*MEASUREMENT_KEY, "n_messages",
                          F.col("_hf_last.sent_probes").alias("sent_probes"),
                          F.col("_hf_last.pos.offset").alias("last_offset"))


def outcome_reconciliation(batch_outcomes: DataFrame, send_outcomes: DataFrame) -> DataFrame:
    """Per message and agent: packets a batch outcome reports against per-packet rows."""
    key = ["agent_id", *MESSAGE_KEY]
    batch = (batch_outcomes.dropDuplicates().groupBy(*key)
             .agg(F.sum("sent").cast("long").alias("batch_sent")))
    packets = (send_outcomes.dropDuplicates().groupBy(*key)
               .agg(F.count_if("sent").alias("packet_sent"),
                    F.count("*").alias("packet_rows")))
    return (batch.join(packets, on=key, how="inner")
            .withColumn("agrees", F.col("batch_sent") == F.col("packet_sent")))


def packet_counters(send_outcomes: DataFrame, distinct: bool = True) -> DataFrame:
    """Per agent: packets sent and packets that failed to send."""
    rows = send_outcomes.dropDuplicates() if distinct else send_outcomes
    return rows.groupBy("agent_id").agg(
        F.count_if(F.col("sent")).alias("packets_sent"),
        F.count_if(~F.col("sent")).alias("packets_failed"))


def sender_counters(dispatch_counts: DataFrame, send_outcomes: DataFrame) -> DataFrame:
    """Per agent: probes read, probes filtered by TTL reason, packets sent and failed.

    ``dispatch_counts`` is ``dispatch.dispatch_counters``; exact repeated outcome rows count
    once. Missing counts are 0.
    """
    joined = dispatch_counts.join(packet_counters(send_outcomes), on="agent_id", how="full")
    cols = ["probes_read", "filtered_ttl_too_low", "filtered_ttl_too_high", "packets_sent",
            "packets_failed"]
    return joined.select("agent_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                       for c in cols])


def receiver_counters(captures_checked: DataFrame) -> DataFrame:
    """Per agent: replies received (valid or not), replies judged invalid, capture errors.

    ``captures_checked`` is every captures row, with ``valid`` set on replies (NULL on
    capture errors), as made by ``replies.filter_valid_replies(keep_invalid=True)``.
    """
    received = F.col("capture_error").isNull()
    return captures_checked.groupBy("agent_id").agg(
        F.count_if(received).alias("received"),
        F.count_if(received & ~F.coalesce(F.col("valid"), F.lit(True))).alias("invalid"),
        F.count_if(~received).alias("errors"))


def delivery_counters(deliveries: DataFrame) -> DataFrame:
    """Reply messages (not replies) per agent and delivery status."""
    return deliveries.groupBy("agent_id", "status").agg(F.count("*").alias("n_messages"))
