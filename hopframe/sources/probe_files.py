"""Probe CSV files: ``dst_addr,src_port,dst_port,ttl,protocol``, no header.

``read_lines`` turns files into a table of physical lines (``file``, ``line_no``, ``line``),
which the other functions take. Empty lines are
skipped; every other line is a record whose five fields are trimmed and all checked, not
only those a later query reads. Record numbers count non-empty lines from 1 within a file.

Modes:
``fail``        (default) a file with any bad record yields no rows; ``file_errors`` names
                its first bad record.
``drop``        bad records are skipped, good records of every file are kept.
``quarantine``  like ``drop``; ``quarantine_probe_lines`` lists the bad records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopframe.functions import addresses, scans
from hopframe.session import new_work_dir

VALID_PROTOCOLS = ["UDP", "ICMP", "ICMPv6"]

_TRIM = r"(?U)^\s+|\s+$"


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of the files at ``path`` (files, folders or patterns), numbered from 1 per file.

    ``file`` is the full path; folders are searched at any depth. Large files are read in blocks
    by many tasks: each line gets its place within its block, to which the lines of the file's
    earlier blocks are added. The lines are written to the shared folder first, since a second
    read could cut other blocks.
    """
    out = new_work_dir(spark, "probe-lines")
    (spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
     .write.parquet(out))
    lines = spark.read.parquet(out)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(
        F.min("place").alias("first"), F.count("*").alias("n")).select(
        "file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1)
        .alias("shift"))
    return lines.join(blocks, ["file", "block"]).select(
        "file", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def _uint(field, max_value: int):
    """Integer value of a decimal field (an optional '+' sign is accepted), or NULL."""
    value = F.regexp_extract(field, r"^\+?0*([0-9]{1,20})\z", 1).try_cast("decimal(20,0)")
    return F.when(value <= max_value, value.cast("int"))


def check_probe_lines(lines: DataFrame, bucket_size: int = scans.DEFAULT_BUCKET) -> DataFrame:
    """Every non-empty line with its record number, parsed fields and first failing check.

    Columns: file, line_no, record_no, line, reason (NULL when good), addr_text (the
    trimmed address field), src_port, dst_port, ttl, protocol.
    """
    df = lines.select("file", "line_no", "line").where(F.col("line") != "")
    df = df.withColumn("_hf_fields", F.split(F.col("line"), ",", -1))
    df = df.withColumn("_hf_n", F.size("_hf_fields"))
    for i, name in enumerate(["_hf_addr", "_hf_sport", "_hf_dport", "_hf_ttl", "_hf_proto"]):
        df = df.withColumn(name, F.regexp_replace(
            F.try_element_at("_hf_fields", F.lit(i + 1)), _TRIM, ""))
    df = (df.withColumn("src_port", _uint(F.col("_hf_sport"), 65535))
          .withColumn("dst_port", _uint(F.col("_hf_dport"), 65535))
          .withColumn("ttl", _uint(F.col("_hf_ttl"), 255))
          .withColumn("protocol", F.col("_hf_proto")))
    reason = (F.when(F.col("_hf_n") != 5, F.lit("field_count"))
              .when(~addresses.is_address_text(F.col("_hf_addr")), F.lit("bad_address"))
              .when(F.col("src_port").isNull(), F.lit("bad_src_port"))
              .when(F.col("dst_port").isNull(), F.lit("bad_dst_port"))
              .when(F.col("ttl").isNull(), F.lit("bad_ttl"))
              .when(~F.col("protocol").isin(VALID_PROTOCOLS), F.lit("bad_protocol")))
    df = df.withColumn("reason", reason).withColumn("_hf_one", F.lit(True))
    df = scans.running_count(df, ["file"], "line_no", "_hf_one", "record_no", bucket_size)
    return df.select("file", "line_no", "record_no", "line", "reason",
                     F.col("_hf_addr").alias("addr_text"), "src_port", "dst_port", "ttl",
                     "protocol")


def store_checked(lines: DataFrame, path: str) -> DataFrame:
    """The result of ``check_probe_lines``, written to ``path``, so each line is checked once."""
    checked = check_probe_lines(lines)
    checked.write.parquet(path)
    return lines.sparkSession.read.schema(checked.schema).parquet(path)


def file_errors(checked: DataFrame) -> DataFrame:
    """One row per file with a bad record: the first bad record number and its reason."""
    return (checked.where(F.col("reason").isNotNull())
            .groupBy("file")
            .agg(F.min("record_no").alias("error_record_no"),
                 F.min_by("reason", "record_no").alias("reason"),
                 F.count("*").alias("bad_records")))


def read_probe_files(lines: DataFrame, mode: str = "fail",
                     bucket_size: int = scans.DEFAULT_BUCKET,
                     line_numbers: bool = False) -> DataFrame:
    """Typed probe rows of the files, ``seq`` from 0 in record order within each file.

    ``dst_addr`` is 16 bytes with IPv4 mapped; repeated lines stay. With ``line_numbers`` each
    row also has its ``line_no``.
    """
    if mode not in ("fail", "drop", "quarantine"):
        raise ValueError(f"unknown mode {mode!r}")
    return probes_of_checked(check_probe_lines(lines, bucket_size), mode, bucket_size, line_numbers)


def probes_of_checked(checked: DataFrame, mode: str = "fail",
                      bucket_size: int = scans.DEFAULT_BUCKET,
                      line_numbers: bool = False) -> DataFrame:
    """As ``read_probe_files``, from the result of ``check_probe_lines``, which is read twice."""
    good = checked.where(F.col("reason").isNull())
    if mode == "fail":
        bad_files = checked.where(F.col("reason").isNotNull()).select("file").distinct()
        good = good.join(bad_files, on="file", how="left_anti")
        seq = F.col("record_no") - 1
    else:
        good = good.withColumn("_hf_good", F.lit(True))
        good = scans.running_count(good, ["file"], "record_no", "_hf_good", "_hf_rank",
                                   bucket_size)
        seq = F.col("_hf_rank") - 1
    good = addresses.with_text_address(good, "addr_text", "dst_addr")
    line_no = ["line_no"] if line_numbers else []
    return good.select("file", seq.cast("long").alias("seq"), *line_no, "dst_addr", "src_port",
                       "dst_port", "ttl", "protocol")


def load_probe_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Probe rows of the good files in ``folder``, and the first bad record of each other file.

    ``file`` is the path within the folder.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    # A file's path is a URL, in which "+" stands for itself.
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    lines = read_lines(spark, folder).withColumn(
        "file", F.substring(path, F.locate(root, path) + len(root), F.length(path)))
    checked = store_checked(lines, new_work_dir(spark, "checked-lines"))
    return probes_of_checked(checked, line_numbers=True), file_errors(checked)


def write_probe_files(probes: DataFrame, path: str) -> None:
    """Write one probe file for each ``agent_id``, in the folder ``agent_id=...`` of ``path``."""
    fields = ["addr_text", "src_port", "dst_port", "ttl", "protocol"]
    (addresses.with_address_text(probes, "dst_addr", "addr_text").repartition("agent_id")
     .sortWithinPartitions("agent_id", "dst_addr", "ttl", "src_port")
     .select("agent_id", F.concat_ws(",", *fields).alias("value"))
     .write.partitionBy("agent_id").text(path))


def quarantine_probe_lines(lines: DataFrame,
                           bucket_size: int = scans.DEFAULT_BUCKET) -> DataFrame:
    """Every bad record with its file, record number, line number, reason and raw text."""
    return (check_probe_lines(lines, bucket_size)
            .where(F.col("reason").isNotNull())
            .select("file", "line_no", "record_no", "reason", "line"))
