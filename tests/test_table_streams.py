"""Streaming jobs over tables stored as one file or as a folder of files."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from hopframe import schemas
from hopframe.operators import replies
from hopframe.plans import streams
from tests.test_dispatch import _instances
from tests.test_wire import REPLY_ROW

TABLES = ["probe_messages", "reply_messages", "batch_outcomes", "send_outcomes", "captures",
          "deliveries", "instances"]


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    """The smallest tables, each as a folder of files."""
    out = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(2).write.parquet(
            f"{out}/{name}.parquet")
        assert os.path.isdir(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", [
    "agent_counters_stream",
    "dispatch_probes_stream",
    "ingest_replies_stream",
    "publish_replies_stream",
    "sender_counters_stream",
    "track_measurements_stream",
])
def test_folders_stream_like_single_files(spark, data_dir, folders, job):
    want = getattr(streams, job)(spark, f"{data_dir}/sf0.001")
    got = getattr(streams, job)(spark, folders)
    if job == "publish_replies_stream":
        # Each run names its own publisher and time.
        shared = ["agent_id", "message_bytes", "status"]
        want, got = want.select(shared), got.select(shared)
    assert want.count() == got.count() > 0
    assert got.exceptAll(want).isEmpty()


# What each job gives over the tables of ``small_tables``.
SMALL_RESULTS = {
    "ingest_replies_stream": (["agent_id", "rtt"], [("agent1", REPLY_ROW["rtt"])]),
    "publish_replies_stream": (["agent_id", "status"], [("agent1", "success")]),
    "sender_counters_stream": (["agent_id", "packets_sent", "packets_failed"],
                               [("agent1", 2, 1)]),
    "track_measurements_stream": (["offset", "sent_probes", "is_complete"],
                                  [(1, 2, False), (2, 5, True)]),
}


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    """Tables of a few rows, as a path of one Parquet file for each."""
    captures = spark.createDataFrame([dict(REPLY_ROW, agent_id="agent1", interface="eth0")],
                                     schemas.CAPTURES)
    frame = replies.encode_replies(captures).first()["frame"]
    tables = {
        "captures": captures,
        "instances": _instances(spark, [dict(agent_id="agent1", position=0, interface="eth0")]),
        "reply_messages": spark.createDataFrame(
            [(b"", frame, "replies", 0, 0, dt.datetime(2026, 5, 4), 0, [])], schemas.MESSAGES),
        "send_outcomes": spark.createDataFrame(
            [("agent1", 0, "m", "probes", 0, 1, seq, 1, seq < 2) for seq in range(3)],
            schemas.SEND_OUTCOMES),
        "batch_outcomes": spark.createDataFrame(
            [("agent1", 0, "m", "probes", 0, 1, 2, False),
             ("agent1", 0, "m", "probes", 0, 2, 3, True)], schemas.BATCH_OUTCOMES),
    }
    out = tmp_path_factory.mktemp("small")
    for name, rows in tables.items():
        rows.coalesce(1).write.parquet(f"{out}/{name}")
    return {name: glob.glob(f"{out}/{name}/part-*.parquet")[0] for name in tables}


@pytest.mark.parametrize("job", SMALL_RESULTS)
@pytest.mark.parametrize("layout", ["file beside a partitioned table", "folder of a namesake"])
def test_one_file_streams_wherever_it_lies(spark, small_tables, scratch, layout, job):
    for name, file in small_tables.items():
        folder = scratch
        if layout == "folder of a namesake":
            folder = f"{scratch}/{name}.parquet"
            os.mkdir(folder)
        os.link(file, f"{folder}/{name}.parquet")
    spark.range(2).withColumn("lang", F.lit("en")).write.partitionBy("lang").parquet(
        f"{scratch}/texts.parquet")
    columns, want = SMALL_RESULTS[job]
    got = getattr(streams, job)(spark, scratch).select(columns).collect()
    assert sorted(tuple(r) for r in got) == want
