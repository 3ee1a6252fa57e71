"""Compaction keeps every row, sorts its files, and recovers from a stop midway."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from hopframe import schemas
from hopframe.operators.replies import normalize_replies
from hopframe.sources import sinks


@pytest.fixture
def table(spark, data_dir, scratch):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/traced_replies.parquet")
    rows = normalize_replies(raw, 7).where("time_received_ns >= 0")
    for _ in range(2):
        sinks.write_replies(rows, f"{scratch}/replies")
    return f"{scratch}/replies"


def _digest(spark, path):
    rows = sinks.read_replies(spark, path)
    return rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()


def test_days_end_in_one_sorted_file(spark, table):
    before = _digest(spark, table)
    report = sinks.compact_replies(spark, table).collect()
    assert _digest(spark, table) == before
    assert sum(r.n_rows for r in report) == before[0]
    assert all(r.files_before >= 2 and r.files_after == 1 for r in report)
    for file in glob.glob(f"{table}/date=*/*.parquet")[:3]:
        keys = [tuple(r) for r in
                spark.read.parquet(file).select(*schemas.REPLY_TABLE_KEY).collect()]
        assert keys == sorted(keys)
    assert all(r.files_before == 1 for r in sinks.compact_replies(spark, table).collect())
    assert _digest(spark, table) == before


def test_a_day_left_between_two_renames_comes_back(spark, table):
    before = _digest(spark, table)
    sinks.compact_replies(spark, table)
    # Undo the second rename of one day, as if the run had stopped before it.
    day = glob.glob(f"{table}/date=*")[0]
    run = glob.glob(f"{table}/_compaction/*")[0]
    os.rename(day, f"{run}/new/{os.path.basename(day)}")
    assert _digest(spark, table) != before
    sinks.compact_replies(spark, table)
    assert _digest(spark, table) == before


def test_rows_added_after_a_stop_stay_beside_the_old_ones(spark, table):
    sinks.compact_replies(spark, table)
    day = glob.glob(f"{table}/date=*")[0]
    run = glob.glob(f"{table}/_compaction/*")[0]
    rows = sinks.read_replies(spark, table).where(f"date = '{day[-10:]}'").cache()
    rows.count()
    sinks.write_replies(rows, table)
    want = _digest(spark, table)
    # As if the run had stopped before the second rename and the rows had come after that.
    os.makedirs(f"{run}/new/{os.path.basename(day)}")
    old = sorted(glob.glob(f"{day}/*.parquet"), key=os.path.getmtime)[0]
    os.rename(old, f"{run}/new/{os.path.basename(day)}/{os.path.basename(old)}")
    assert _digest(spark, table) != want
    for _ in range(2):
        sinks.compact_replies(spark, table)
        assert _digest(spark, table) == want
