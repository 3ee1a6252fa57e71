"""Times are divided exactly, also far from today."""

from pyspark.sql import functions as F

from hopframe.functions import times


def test_floor_division_is_exact(spark):
    year = 365 * 86_400 * 10**9
    values = [k * year + d for k in (-120, -1, 0, 56, 110) for d in range(-1001, 1002, 77)]
    rows = spark.createDataFrame([(v,) for v in values], "ns bigint").select(
        "ns", times.floor_div(F.col("ns"), 1000).alias("us")).collect()
    assert all(r.us == r.ns // 1000 for r in rows)
