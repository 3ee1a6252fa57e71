"""Streaming jobs over the measurement tables read as Parquet streams.

Each function streams a table of ``tables`` (``availableNow``: every file present is read,
in as many micro-batches as the source splits it into), writes its output under a fresh
work folder with its own checkpoint, waits for the stream to finish and returns the
output read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopframe.plans.jobs import INSERTED_AT_NS, normalized_instances
from hopframe.session import new_work_dir
from hopframe.sources import messages as msg
from hopframe.sources.tables import stream_parquet, table_path
from hopframe.streaming import jobs as sj


def stream_table(spark: SparkSession, tables: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``tables`` read as a stream with its declared schema."""
    path = table_path(tables, name)
    return stream_parquet(spark, path, spark.read.parquet(path).schema, max_files_per_trigger)


def dispatch_probes_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The send plan of the probe topics read as a stream."""
    out = new_work_dir(spark, "dispatch-stream")
    messages = msg.read_probe_messages(spark, table_path(tables, "probe_messages"), stream=True)
    sj.start_dispatch(messages, normalized_instances(spark, tables), f"{out}/plan",
                      f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/plan")


def ingest_replies_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The reply table kept current from the reply topic read as a stream."""
    out = new_work_dir(spark, "ingest-stream")
    messages = msg.read_reply_messages(spark, table_path(tables, "reply_messages"), stream=True)
    sj.start_ingest(messages, f"{out}/replies", f"{out}/checkpoint",
                    inserted_at_ns=INSERTED_AT_NS).awaitTermination()
    return sj.read_ingested(spark, f"{out}/replies").select(
        "date", "time_received_ns", "agent_id", "reply_src_addr", "probe_dst_addr",
        "probe_ttl", "rtt")


def track_measurements_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Measurement progress kept as keyed streaming state."""
    out = new_work_dir(spark, "track-stream")
    sj.start_tracking(stream_table(spark, tables, "batch_outcomes"), f"{out}/progress",
                      f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/progress")


def sender_counters_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Running packet counters per agent over the send-outcome stream."""
    out = new_work_dir(spark, "counters-stream")
    sj.start_packet_counters(stream_table(spark, tables, "send_outcomes"), f"{out}/updates",
                             f"{out}/checkpoint").awaitTermination()
    return sj.latest_counters(spark, f"{out}/updates")


def agent_counters_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Running receiver and delivery counters per agent over both streams."""
    out = new_work_dir(spark, "agent-counters-stream")
    sj.start_agent_counters(
        stream_table(spark, tables, "captures"), stream_table(spark, tables, "deliveries"),
        normalized_instances(spark, tables), f"{out}/updates",
        f"{out}/checkpoint").awaitTermination()
    return sj.latest_counters(spark, f"{out}/updates")


def publish_replies_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Captured replies published continuously; the delivery records of the run."""
    out = new_work_dir(spark, "publish-stream")
    sj.start_publish(stream_table(spark, tables, "captures"),
                     normalized_instances(spark, tables), f"{out}/log", f"{out}/checkpoint",
                     trigger="availableNow").awaitTermination()
    return spark.read.parquet(f"{out}/log/deliveries")
