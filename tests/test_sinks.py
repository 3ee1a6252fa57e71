"""Message logs: unique positions over several writes, order, and delivery records."""

import datetime as dt

from pyspark.sql import functions as F

from hopframe.plans import jobs
from hopframe.sources import sinks

HEADERS = "headers array<struct<key:string,value:binary>>"


def test_probe_log_keeps_order_and_records_failures(spark, scratch):
    rows = [(r, i, bytes(10 + 90 * (i == 2)), []) for r in range(3) for i in range(4)]
    messages = spark.createDataFrame(
        rows, f"request_id long, message_index int, value binary, {HEADERS}")
    path = f"{scratch}/log"
    for _ in range(2):
        deliveries = sinks.write_probe_messages(messages, path, " first , second", 5,
                                                max_record_bytes=50)
    assert {(r.request_id, r.message_index, r.status) for r in deliveries.collect()} == {
        (r, i, "failure" if i == 2 else "success") for r in range(3) for i in range(4)}
    log = spark.read.parquet(path)
    assert log.count() == log.select("topic", "partition", "offset").distinct().count() == 18
    for r in log.groupBy("request_id").agg(
            F.count_distinct("partition").alias("n"), F.collect_set("topic").alias("topics"),
            F.sort_array(F.collect_list(F.struct("offset", "message_index"))).alias("m")).collect():
        assert (r.n, r.topics, [m.message_index for m in r.m]) == (1, ["first"], [0, 1, 3] * 2)


def test_reply_log_spreads_a_busy_agent(spark, scratch):
    rows = [("busy", i, b"x" * (i % 60)) for i in range(200)]
    messages = spark.createDataFrame(rows, "agent_id string, message_index long, value binary")
    path = f"{scratch}/log"
    deliveries = sinks.write_reply_messages(messages, path, partitions=8, max_record_bytes=50)
    counts = {r.status: r["count"] for r in deliveries.groupBy("status").count().collect()}
    assert counts == {"success": sum(0 < i % 60 <= 50 for i in range(200)),
                      "failure": sum(i % 60 > 50 for i in range(200))}
    log = spark.read.parquet(path)
    assert log.count() == counts["success"]
    assert log.select("partition").distinct().count() == 8
    off = sinks.write_reply_messages(messages, None).select("status").distinct().collect()
    assert [r.status for r in off] == ["skipped"]


def test_offsets_rise_by_one_and_repeated_writes_add_nothing(spark, scratch):
    rows = [("a", i, b"x") for i in range(50)]
    messages = spark.createDataFrame(rows, "agent_id string, message_index long, value binary")
    path = f"{scratch}/log"
    for source in ["run-0", "run-1", "run-0", None, "run-1"]:
        sinks.write_reply_messages(messages, path, partitions=4, source=source)
    log = spark.read.parquet(path)
    assert log.count() == 150
    for r in log.groupBy("partition").agg(F.sort_array(F.collect_list("offset")).alias("o")).collect():
        assert r.o == list(range(len(r.o)))
    # What a stopped write leaves behind is no part of the log.
    sinks.write_reply_messages(messages, f"{path}/_staged/left", partitions=4)
    assert spark.read.parquet(path).count() == 150


def test_ingestion_returns_what_it_wrote_and_then_expires_days(spark, data_dir, scratch):
    messages = spark.read.parquet(f"{data_dir}/sf0.001/reply_messages.parquet")
    rows = jobs.ingest_messages(spark, messages, scratch)
    written = {r.date: r["count"] for r in rows.groupBy("date").count().collect()}
    stored = {r.date: r["count"] for r in
              sinks.read_replies(spark, f"{scratch}/replies").groupBy("date").count().collect()}
    first_kept = dt.date(2026, 5, 19)
    assert min(written) < first_kept <= max(written)
    assert stored == {d: n for d, n in written.items() if d >= first_kept}


def test_preview_shows_stored_rows(spark, data_dir):
    shown = jobs.preview_replies(spark, f"{data_dir}/sf0.001")
    rows = jobs.normalize_replies(spark, f"{data_dir}/sf0.001").select(*shown.columns)
    assert shown.count() == 3 and shown.exceptAll(rows).count() == 0
