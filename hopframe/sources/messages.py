"""Message logs in Spark's Kafka schema: the probe topics and the reply topic.

A log is either a Kafka cluster (``fmt="kafka"``, options passed through as ``kafka.*``) or
a Parquet log with the same eight columns. Both can be read as a batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopframe import schemas
from hopframe.sources.tables import stream_parquet

DEFAULT_PROBE_TOPICS = "probes,probes-secondary"
DEFAULT_REPLY_TOPIC = "replies"


def parse_topics(topics: str) -> list[str]:
    """Comma-separated topic names, trimmed, empty names dropped, each kept once."""
    seen = []
    for t in topics.split(","):
        t = t.strip()
        if t and t not in seen:
            seen.append(t)
    return seen


def _parquet_log(spark: SparkSession, path: str, stream: bool,
                 max_files_per_trigger: int | None) -> DataFrame:
    if not stream:
        return spark.read.schema(schemas.MESSAGES).parquet(path)
    return stream_parquet(spark, path, schemas.MESSAGES, max_files_per_trigger)


def read_messages(spark: SparkSession, source: str, topics: list[str], *, stream: bool = False,
                  fmt: str = "parquet", options: dict | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages of ``topics`` with all eight columns unchanged (NULL values kept)."""
    if fmt == "kafka":
        reader = spark.readStream if stream else spark.read
        df = (reader.format("kafka")
              .option("kafka.bootstrap.servers", source)
              .option("subscribe", ",".join(topics))
              .option("includeHeaders", "true")
              .options(**(options or {}))
              .load())
        return df.select(*schemas.MESSAGES.fieldNames())
    df = _parquet_log(spark, source, stream, max_files_per_trigger)
    return df.where(F.col("topic").isin(topics)).select(*schemas.MESSAGES.fieldNames())


def read_probe_messages(spark: SparkSession, source: str, topics: str = DEFAULT_PROBE_TOPICS,
                        **kwargs) -> DataFrame:
    """Scan a comma-separated list of probe topics, with headers, into one message table."""
    return read_messages(spark, source, parse_topics(topics), **kwargs)


def read_reply_messages(spark: SparkSession, source: str, topic: str = DEFAULT_REPLY_TOPIC,
                        **kwargs) -> DataFrame:
    """Scan the reply topic, batch or as a stream, into the message schema."""
    return read_messages(spark, source, parse_topics(topic), **kwargs)


def read_message_dumps(spark: SparkSession, path: str, topic: str = DEFAULT_REPLY_TOPIC,
                       glob: str | None = None) -> DataFrame:
    """Raw message dumps (one message payload per file) in the message schema.

    Files are read with Spark's ``binaryFile`` source; each becomes one message of ``topic``
    with an empty key and no headers, partition 0, the file's modification time as its
    timestamp, and offsets from 0 in path order. The path sort is a range-partitioned sort,
    and the dense offsets come from per-partition counts, so no task holds all the files.
    """
    from hopframe.functions import scans

    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select("path", "modificationTime", "content").orderBy("path")
    numbered = scans.with_row_number(files, "offset")
    header_type = schemas.MESSAGES["headers"].dataType
    return numbered.select(
        F.lit(b"").cast("binary").alias("key"), F.col("content").alias("value"),
        F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("modificationTime").alias("timestamp"), F.lit(0).alias("timestampType"),
        F.array().cast(header_type).alias("headers"))
