"""Sinks: the date-partitioned reply table, retention, and message logs.

The reply table is Parquet partitioned by ``date``; inside each date, rows are range
partitioned on ``time_received_ns`` and sorted by the table key, so a day spreads over many
files and Parquet row-group statistics skip data for time-bounded queries.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopframe import schemas

# The size of record that a Kafka broker accepts unless it is configured otherwise.
MAX_RECORD_BYTES = 1_048_576

# Tables written by this process. Expired partitions are only ever dropped from these.
_TABLES_WRITTEN: set[str] = set()


def _norm(path: str) -> str:
    return path.rstrip("/")


def write_replies(replies: DataFrame, path: str, mode: str = "append",
                  num_partitions: int | None = None) -> None:
    """Append normalized replies to the table at ``path`` without deduplication.

    Partitioned by date and sorted by time_received_ns, agent_id, probe_protocol,
    probe_src_addr, probe_dst_addr, probe_src_port, probe_dst_port, probe_ttl inside each
    partition. Existing partitions are not rewritten.
    """
    n = num_partitions or int(replies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (replies.repartitionByRange(n, "date", "time_received_ns")
               .sortWithinPartitions("date", *schemas.REPLY_TABLE_KEY))
    ordered.write.mode(mode).partitionBy("date").parquet(path)
    _TABLES_WRITTEN.add(_norm(path))


def read_replies(spark: SparkSession, *paths: str) -> DataFrame:
    """The stored reply table, or several together, columns in table order."""
    tables = [spark.read.schema(schemas.REPLIES).parquet(p).select(*schemas.REPLIES.fieldNames())
              for p in paths]
    return reduce(DataFrame.unionByName, tables)


def apply_retention(replies: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Rows younger than the retention period as of ``as_of``.

    A row expires once date + days <= as_of, so rows with date > as_of - days are kept
    (future dates too). On the stored table the filter prunes whole date partitions.
    """
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    return replies.where(F.col("date") > cutoff)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_partitions(spark: SparkSession, path: str) -> list[dt.date]:
    """Date partitions present in the table's folder."""
    fs, root = _hadoop_fs(spark, path)
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("date="):
            out.append(dt.date.fromisoformat(name[len("date="):]))
    return sorted(out)


def drop_expired_partitions(spark: SparkSession, path: str, as_of, days: int = 7) -> DataFrame:
    """Delete whole date partitions that have passed retention, as an explicit job.

    Only tables written by this process (``write_replies``) are touched. Returns one row
    per partition that existed before the run: date, n_rows and dropped (date + days <=
    as_of). Kept partitions are not changed.
    """
    if _norm(path) not in _TABLES_WRITTEN:
        raise ValueError(f"{path} was not written by this process; refusing to delete from it")
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    counts = (spark.read.parquet(path).groupBy("date").agg(F.count("*").alias("n_rows"))
              .collect())
    by_date = {r["date"]: r["n_rows"] for r in counts}
    fs, root = _hadoop_fs(spark, path)
    rows = []
    for d in table_partitions(spark, path):
        dropped = d + dt.timedelta(days=days) <= as_of
        if dropped:
            fs.delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, f"date={d}"), True)
        rows.append((d, int(by_date.get(d, 0)), dropped))
    return spark.createDataFrame(rows, "date date, n_rows bigint, dropped boolean")


def archive_expired_partitions(spark: SparkSession, path: str, archive: str, as_of,
                               days: int = 7) -> list[dt.date]:
    """Move the date partitions that have passed retention to the table at ``archive``.

    Returns their dates. Rows of a day that was archived before join it there.
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    fs, root = _hadoop_fs(spark, path)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(hadoop_path(archive))
    expired = [d for d in table_partitions(spark, path) if d + dt.timedelta(days=days) <= as_of]
    for day in expired:
        _merge_folder(fs, hadoop_path, hadoop_path(root, f"date={day}"),
                      hadoop_path(archive, f"date={day}"))
    return expired


def _merge_folder(fs, hadoop_path, source, target) -> None:
    """Move a folder, or its files one by one where the target exists."""
    if not fs.exists(target):
        if not fs.rename(source, target):
            raise OSError(f"cannot rename {source} to {target}")
        return
    for child in fs.listStatus(source):
        place = hadoop_path(target, child.getPath().getName())
        if child.isDirectory():
            _merge_folder(fs, hadoop_path, child.getPath(), place)
        elif not fs.rename(child.getPath(), place):
            raise OSError(f"cannot rename {child.getPath()} to {place}")


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Per date of a stored table: rows, files, and bytes in files."""
    return (spark.read.parquet(path)
            .groupBy("date", "_metadata.file_path", "_metadata.file_size")
            .agg(F.count("*").alias("n")).groupBy("date")
            .agg(F.sum("n").alias("n_rows"), F.count("*").cast("int").alias("files"),
                 F.sum("file_size").alias("bytes")))


def _finish_compaction(fs, root, jvm) -> None:
    """Put in place the rewritten days of runs that stopped between their two renames.

    Rows that were added to such a day since then stay beside them.
    """
    path = jvm.org.apache.hadoop.fs.Path
    runs = path(root, "_compaction")
    for run in fs.listStatus(runs) if fs.exists(runs) else []:
        old = path(run.getPath(), "old")
        for day in fs.listStatus(old) if fs.exists(old) else []:
            name = day.getPath().getName()
            new = path(path(run.getPath(), "new"), name)
            if fs.exists(new):
                _merge_folder(fs, path, new, path(root, name))


def compact_replies(spark: SparkSession, path: str, file_bytes: int = 256 << 20) -> DataFrame:
    """Rewrite the days of a stored table that have more files than their size calls for.

    A day gets one sorted file per ``file_bytes``; its rows stay as they are. All new files are
    written before any day is touched. Then each old day moves to ``_compaction``, which readers
    skip, and the new one takes its place. If a run stops between the two, the next one
    completes the swap first. Old days are kept there until their owner deletes them. Nothing
    else may write to the table meanwhile, and the file system must rename folders atomically.

    Returns date, n_rows, files_before and files_after of every day.
    """
    fs, root = _hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    _finish_compaction(fs, root, jvm)
    before = [r.asDict() for r in _files(spark, path).collect()]
    wanted = {r["date"]: -(-r["bytes"] // file_bytes) for r in before}
    days = [r["date"] for r in before if r["files"] > wanted[r["date"]]]
    if days:
        run = f"{_norm(path)}/_compaction/{uuid.uuid4().hex}"
        sizes = spark.createDataFrame([(d, wanted[d]) for d in days], "date date, _files long")
        rows = spark.read.parquet(path).join(F.broadcast(sizes), "date")
        parts = ["date"]
        if "ingest_batch" in rows.columns:
            # Streamed tables keep a folder per micro-batch; compacted rows belong to none.
            rows = rows.withColumn("ingest_batch", F.lit(-1).cast("long"))
            parts.append("ingest_batch")
        part = F.pmod(F.xxhash64(*schemas.REPLY_TABLE_KEY), "_files")
        (rows.withColumn("_part", part)
         .repartition(sum(wanted[d] for d in days), "date", "_part").drop("_part", "_files")
         .sortWithinPartitions(*parts, *schemas.REPLY_TABLE_KEY)
         .write.partitionBy(*parts).parquet(f"{run}/new"))
        hadoop_path = jvm.org.apache.hadoop.fs.Path
        fs.mkdirs(hadoop_path(f"{run}/old"))
        for name in (f"date={d}" for d in days):
            for source, target in [(hadoop_path(root, name), hadoop_path(f"{run}/old/{name}")),
                                   (hadoop_path(f"{run}/new/{name}"), hadoop_path(root, name))]:
                if not fs.rename(source, target):
                    raise OSError(f"cannot rename {source} to {target}")
    after = {r["date"]: r["files"] for r in _files(spark, path).collect()}
    return spark.createDataFrame(
        [(r["date"], r["n_rows"], r["files"], after[r["date"]]) for r in before],
        "date date, n_rows bigint, files_before int, files_after int")


_LOG_FOLDER = re.compile(r"batch=(\d+)_([\w-]+)")
_ENDS = "partition int, next long"


def write_message_log(messages: DataFrame, path: str, key_cols: tuple[str, ...],
                      order_cols: tuple[str, ...], partitions: int | None = None,
                      source: str | None = None) -> None:
    """Append messages to a Parquet message log in Spark's Kafka schema plus id columns.

    Records of equal ``key_cols`` go to one log partition. There are as many partitions as the
    session has shuffle partitions unless ``partitions`` says otherwise. In each, offsets rise
    by one from record to record, in the order of ``order_cols``, and go on from one write to the
    next.

    Each write is a folder of its own, which appears only when complete, with the next offset of
    every partition beside its records. So the log itself is never read. A write whose
    ``source`` (letters, digits and hyphens) the log already has adds nothing; a repeated write
    is recognised by it. One process at a time may write to a log.
    """
    spark = messages.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fs, root = _hadoop_fs(spark, path)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    written = sorted((int(m[1]), m[2], m[0]) for m in map(_LOG_FOLDER.fullmatch, names) if m)
    source = source or uuid.uuid4().hex
    if source in (w[1] for w in written):
        return
    ends = spark.createDataFrame([], _ENDS)
    if written:
        ends = spark.read.schema(_ENDS).parquet(f"{path}/{written[-1][2]}/_ends")
    place = F.row_number().over(Window.partitionBy("partition").orderBy(*order_cols)) - 1
    laid = (messages.withColumn("partition", F.pmod(F.hash(*key_cols), F.lit(n)).cast("int"))
            .join(F.broadcast(ends), "partition", "left").repartition(n, "partition")
            .withColumn("offset", F.coalesce("next", F.lit(0)) + place).drop("next")
            .withColumn("timestamp", F.current_timestamp())
            .withColumn("timestampType", F.lit(0)))
    staged = f"{path}/_staged/{source}-{uuid.uuid4().hex}"
    laid.write.parquet(staged)
    new = spark.read.schema(laid.schema).parquet(staged).select(
        "partition", (F.col("offset") + 1).alias("next"))
    (new.unionByName(ends).groupBy("partition").agg(F.max("next").alias("next")).coalesce(1)
     .write.parquet(f"{staged}/_ends"))
    number = written[-1][0] + 1 if written else 0
    target = hadoop_path(root, f"batch={number}_{source}")
    if not fs.rename(hadoop_path(staged), target):
        raise OSError(f"cannot rename {staged} to {target}")


def _deliveries(messages: DataFrame, id_cols: list[str], fits, on: bool) -> DataFrame:
    status = F.when(fits, F.lit("success")).otherwise(F.lit("failure")) if on else \
        F.lit("skipped")
    return messages.select(*id_cols, status.alias("status"),
                           F.octet_length("value").cast("long").alias("message_bytes"),
                           F.current_timestamp().alias("delivered_at"))


def _write_kafka(messages: DataFrame, servers: str, options: dict | None) -> None:
    (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .options(**(options or {})).save())


def write_probe_messages(messages: DataFrame, path: str | None = None, topics: str = "probes",
                         partitions: int | None = None, kafka_servers: str | None = None,
                         kafka_options: dict | None = None,
                         max_record_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """Publish probe messages to the first configured topic with an empty key.

    A submission's messages go to one partition in message_index order. With
    ``kafka_servers`` the messages are written by Spark's Kafka sink (at-least-once), which
    also gets ``kafka_options``, such as ``kafka.security.protocol``; otherwise to a Parquet
    log at ``path``. A message of more than ``max_record_bytes`` would be refused by the
    broker and fail the whole write, so it is left out. Returns the delivery records, one per
    message: request_id, message_index, status ('success' or 'failure'), message_bytes,
    delivered_at.
    """
    topic = [t.strip() for t in topics.split(",") if t.strip()][0]
    fits = F.coalesce(F.octet_length("value"), F.lit(0)) <= max_record_bytes
    out = messages.where(fits).select(
        F.lit(b"").cast("binary").alias("key"), "value", F.lit(topic).alias("topic"), "headers",
        "request_id", "message_index")
    if kafka_servers:
        _write_kafka(out.repartition("request_id")
                     .sortWithinPartitions("request_id", "message_index")
                     .select("key", "value", "topic", "headers"), kafka_servers, kafka_options)
    else:
        write_message_log(out, path, ("request_id",), ("request_id", "message_index"),
                          partitions)
    return _deliveries(messages, ["request_id", "message_index"], fits, True)


def write_reply_messages(messages: DataFrame, path: str | None, topic: str = "replies",
                         partitions: int | None = None, kafka_servers: str | None = None,
                         kafka_options: dict | None = None,
                         max_record_bytes: int = MAX_RECORD_BYTES,
                         source: str | None = None) -> DataFrame:
    """Publish packed reply messages with an empty key and no headers.

    With no ``path`` and no ``kafka_servers`` the sink is off: nothing is written. Messages
    of one agent spread over all partitions, so a busy agent does not fill one.
    ``kafka_options`` and ``max_record_bytes`` are those of ``write_probe_messages``, ``source``
    is that of ``write_message_log``. Returns
    the delivery records, one per non-empty message: agent_id, status ('success', 'failure'
    when over the size limit, 'skipped' when the sink is off), message_bytes, delivered_at.
    """
    nonempty = messages.where(F.octet_length("value") > 0)
    fits = F.octet_length("value") <= max_record_bytes
    header_type = "array<struct<key:string,value:binary>>"
    out = nonempty.where(fits).select(
        F.lit(b"").cast("binary").alias("key"), "value", F.lit(topic).alias("topic"),
        F.array().cast(header_type).alias("headers"), "agent_id", "message_index")
    if kafka_servers:
        _write_kafka(out.select("key", "value", "topic"), kafka_servers, kafka_options)
    elif path:
        ids = ("agent_id", "message_index")
        write_message_log(out, path, ids, ids, partitions, source)
    return _deliveries(nonempty, ["agent_id"], fits, bool(kafka_servers or path))
