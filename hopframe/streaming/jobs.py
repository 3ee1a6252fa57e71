"""Structured Streaming versions of the long-running jobs.

Each ``start_*`` function starts a query and returns its ``StreamingQuery``; progress and
state live in the given checkpoint folder, so a stopped query resumes where it left off.
The operators are the batch ones: a stream of messages goes through the same DataFrame
functions, joined to static dimensions that are broadcast.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from hopframe import schemas
from hopframe.operators import accounting, dispatch, replies
from hopframe.sources import sinks


def _start(writer, trigger):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True).start()
    if trigger:
        return writer.trigger(processingTime=trigger).start()
    return writer.start()


# ------------------------------------------------------------------ dispatch

def start_dispatch(messages: DataFrame, normalized_instances: DataFrame, out_path: str,
                   checkpoint: str, trigger: str | None = "availableNow"):
    """Append the send plan of a probe-message stream to Parquet at ``out_path``.

    The fleet and its routes are static tables read at start and broadcast; the plan is a
    stateless function of each message, so the file sink's commit log gives exactly-once
    output across restarts.
    """
    pairs = dispatch.dispatch_pairs(messages, normalized_instances)
    plan = dispatch.send_plan(dispatch.routed_probes(pairs))
    writer = (plan.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, trigger)


# ------------------------------------------------------------------ ingest

def _ingest_batch(table: str, inserted_at_ns: int | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stamp = inserted_at_ns
        if stamp is None:
            stamp = int(spark.range(1).select(
                (F.unix_micros(F.current_timestamp()) * 1000).alias("t")).first()["t"])
        decoded = replies.decode_reply_messages(batch)
        stored = (replies.normalize_replies(decoded, stamp)
                  .where(F.col("time_received_ns") >= 0)
                  .withColumn("ingest_batch", F.lit(batch_id).cast("long")))
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Each micro-batch owns the partitions (date, ingest_batch=id); overwriting them
        # makes a replayed batch replace its own earlier output instead of adding to it.
        (stored.repartitionByRange(n, "date", "time_received_ns")
         .sortWithinPartitions("date", *schemas.REPLY_TABLE_KEY)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date", "ingest_batch").parquet(table))
    return write


def start_ingest(messages: DataFrame, table: str, checkpoint: str,
                 inserted_at_ns: int | None = None, trigger: str | None = "availableNow"):
    """Keep the date-partitioned reply table current from a reply-message stream.

    No watermark: a late frame goes to the day of its own timestamp. Each micro-batch is
    decoded, normalized, sorted and written idempotently (see ``_ingest_batch``).
    """
    writer = (messages.writeStream.foreachBatch(_ingest_batch(table, inserted_at_ns))
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The stream-ingested reply table without its batch column."""
    return spark.read.parquet(table).drop("ingest_batch")


# ------------------------------------------------------------------ tracking

# The last position of a measurement with its rows, and the packets of the open run before it.
STATE_SCHEMA = ("topic string, partition int, offset bigint, before bigint, "
                "sent array<bigint>, ended array<boolean>")
POSITION = ["topic", "partition", "offset"]


def _track_group(key, pdfs, state, idle_timeout_ms=None, replay_ms=None):
    """Emit progress rows of one measurement for one micro-batch, keeping the open run.

    The rows of the last position come back from the state, so a repeat of one of them is
    recognised and a new row at that position counts as their peer. Rows at earlier positions
    are replays.
    """
    if state.hasTimedOut:
        state.remove()
        return
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return
    columns = [*POSITION, "sent", "end_of_measurement"]
    rows = pd.concat(frames)[columns].assign(known=False)
    running = 0
    if state.exists:
        topic, partition, offset, running, sent, ended = state.get
        last = pd.DataFrame({"topic": topic, "partition": partition, "offset": offset,
                             "sent": list(sent), "end_of_measurement": list(ended),
                             "known": True})
        later = [(t, p, o) >= (topic, partition, offset)
                 for t, p, o in zip(*(rows[c] for c in POSITION))]
        rows = pd.concat([last, rows[later]])
    rows = (rows.drop_duplicates(columns).sort_values(POSITION, kind="stable")
            .reset_index(drop=True))
    # Rows at the same position are peers: each sees the earlier positions plus itself.
    pos = rows.groupby(POSITION, sort=True).ngroup().to_numpy()
    sent = rows["sent"].to_numpy(dtype=np.int64)
    end = rows["end_of_measurement"].to_numpy(dtype=bool)
    n_pos = int(pos.max()) + 1
    pos_sent = np.zeros(n_pos, dtype=np.int64)
    np.add.at(pos_sent, pos, sent)
    pos_end = np.zeros(n_pos, dtype=bool)
    np.logical_or.at(pos_end, pos, end)
    # A run ends at a position with an end flag; the open run carries the stored total.
    run = np.concatenate([[0], np.cumsum(pos_end[:-1])])
    before = pd.Series(pos_sent).groupby(run).cumsum().to_numpy() - pos_sent
    before = before + np.where(run == 0, running, 0)
    at_last = pos == n_pos - 1
    state.update((*(rows[c].iloc[-1].item() if c != "topic" else rows[c].iloc[-1]
                    for c in POSITION),
                  int(before[-1]), sent[at_last].tolist(), end[at_last].tolist()))
    keep_ms = replay_ms if pos_end[-1] else idle_timeout_ms
    if keep_ms:
        state.setTimeoutDuration(keep_ms)
    out = rows[POSITION].assign(sent_probes=before[pos] + sent, is_complete=end,
                                **dict(zip(accounting.MEASUREMENT_KEY, key)))
    yield out.loc[~rows["known"].astype(bool), schemas.PROGRESS.fieldNames()]


def start_tracking(batch_outcomes: DataFrame, out_path: str, checkpoint: str,
                   trigger: str | None = "availableNow", idle_timeout_ms: int | None = None,
                   replay_ms: int | None = None):
    """Measurement progress as keyed state, one status row per tracked message.

    Rows must arrive in offset order per measurement (one measurement stays in one partition
    of the outcome topic). The state of a measurement is its open run and last position, which
    is enough to drop exact replays. A query that runs on should set both timeouts (processing
    time): ``replay_ms`` after its end flag a measurement's state is removed, and after
    ``idle_timeout_ms`` without a row an open measurement is forgotten, so that a later row
    starts from zero. An ``availableNow`` run takes neither: Spark would keep starting empty
    batches to look for expired state, and the run would not end.
    """
    if trigger == "availableNow" and (idle_timeout_ms or replay_ms):
        raise ValueError("timeouts need a trigger that keeps the query running")
    timeout = (GroupStateTimeout.ProcessingTimeTimeout if idle_timeout_ms or replay_ms
               else GroupStateTimeout.NoTimeout)
    rows = (batch_outcomes.where(F.col("measurement_id").isNotNull())
            .select(*accounting.MEASUREMENT_KEY, *accounting.MESSAGE_KEY, "sent",
                    "end_of_measurement"))
    progress = rows.groupBy(*accounting.MEASUREMENT_KEY).applyInPandasWithState(
        functools.partial(_track_group, idle_timeout_ms=idle_timeout_ms, replay_ms=replay_ms),
        schemas.PROGRESS, STATE_SCHEMA, "append", timeout)
    writer = (progress.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, trigger)


# ------------------------------------------------------------------ counters

def _append_updates(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    return write


def start_packet_counters(send_outcomes: DataFrame, out_path: str, checkpoint: str,
                          trigger: str | None = "availableNow"):
    """Running packets sent and failed per agent, emitted in update mode per batch."""
    counts = send_outcomes.groupBy("agent_id").agg(
        F.count_if(F.col("sent")).alias("packets_sent"),
        F.count_if(~F.col("sent")).alias("packets_failed"))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(_append_updates(out_path))
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def start_agent_counters(captures: DataFrame, deliveries: DataFrame,
                         normalized_instances: DataFrame, out_path: str, checkpoint: str,
                         trigger: str | None = "availableNow", is_valid=None):
    """Running receiver and delivery counters per agent, emitted in update mode per batch.

    Both streams become rows of zeros and ones, so one aggregation keeps all totals.
    ``is_valid`` is the integrity test of ``replies.filter_valid_replies``.
    """
    checked = replies.filter_valid_replies(
        captures, normalized_instances, is_valid or replies.reply_is_well_formed,
        keep_invalid=True)
    captured = F.col("capture_error").isNull()
    tests = {"received": captured, "invalid": captured & ~F.col("valid"), "errors": ~captured}
    outcomes = {f"messages_{s}": F.col("status").eqNullSafe(s) for s in ["success", "failure"]}

    def ones(rows, counted):
        return rows.select("agent_id", *[counted.get(c, F.lit(False)).cast("long").alias(c)
                                         for c in [*tests, *outcomes]])

    totals = ones(checked, tests).unionByName(ones(deliveries, outcomes)).groupBy(
        "agent_id").agg(*[F.sum(c).alias(c) for c in [*tests, *outcomes]])
    writer = (totals.writeStream.outputMode("update")
              .foreachBatch(_append_updates(out_path))
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def latest_counters(spark: SparkSession, path: str) -> DataFrame:
    """The latest emitted row per agent."""
    rows = spark.read.parquet(path)
    counters = [c for c in rows.columns if c not in ("agent_id", "batch_id")]
    return (rows.groupBy("agent_id").agg(F.max_by(F.struct(*counters), "batch_id").alias("c"))
            .select("agent_id", "c.*"))


# ------------------------------------------------------------------ publish

def _publish_batch(normalized_instances: DataFrame, log_path: str, topic: str, max_bytes: int,
                   wait_ms: int, kafka: dict, publisher: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        valid = replies.filter_valid_replies(batch, normalized_instances)
        buckets = replies.pack_buckets(replies.encode_replies(valid), max_bytes, wait_ms)
        deliveries = sinks.write_reply_messages(
            replies.number_messages(buckets), f"{log_path}/messages", topic,
            source=f"{publisher}-{batch_id}", **kafka)
        # A replayed batch replaces its own records.
        (deliveries.withColumns({"publisher": F.lit(publisher),
                                 "publish_batch": F.lit(batch_id).cast("long")})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("publisher", "publish_batch").parquet(f"{log_path}/deliveries"))
    return write


def start_publish(captures: DataFrame, normalized_instances: DataFrame, log_path: str,
                  checkpoint: str, topic: str = "replies",
                  max_bytes: int = replies.DEFAULT_MAX_BYTES,
                  wait_ms: int = replies.DEFAULT_WAIT_MS, trigger: str | None = "1 second",
                  kafka_servers: str | None = None, kafka_options: dict | None = None):
    """Validate, encode, pack and publish captured replies, flushing every second.

    Message numbers restart in each micro-batch; ``publish_batch`` on each delivery record
    says which flush it belongs to, ``publisher`` which checkpoint. Messages go to the Kafka
    cluster at ``kafka_servers``, at least once, or without one to a Parquet log, exactly once;
    delivery records always go to ``log_path``.
    """
    publisher = "p" + hashlib.md5(checkpoint.encode()).hexdigest()[:12]
    kafka = {"kafka_servers": kafka_servers, "kafka_options": kafka_options}
    writer = (captures.writeStream
              .foreachBatch(_publish_batch(normalized_instances, log_path, topic, max_bytes,
                                           wait_ms, kafka, publisher))
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)
