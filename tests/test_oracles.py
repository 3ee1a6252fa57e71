"""Each job with a SQL statement of its result is compared with DuckDB on the sf0.01 tables."""

import datetime as dt
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import Row

from hopframe.plans import jobs

SQL_DIR = Path(jobs.__file__).parent / "sql"
TABLES = ["instances", "requests", "probe_lines", "probe_messages", "batch_outcomes",
          "send_outcomes", "captures", "reply_messages", "deliveries", "raw_replies",
          "traced_replies"]


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((_norm(r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/sf0.01/{t}.parquet'")
    return con


@pytest.mark.parametrize("sql_file", sorted(SQL_DIR.glob("*.sql")), ids=lambda p: p.stem)
def test_job_matches_sql(spark, data_dir, duck, sql_file):
    job = getattr(jobs, sql_file.stem)
    got = job(spark, f"{data_dir}/sf0.01")
    want = duck.execute(sql_file.read_text())
    names = [d[0] for d in want.description]
    want_rows = want.fetchall()
    assert got.columns == names
    assert _rows(got.collect()) == _rows(want_rows)
