from pathlib import Path

from pyspark.sql import functions as F

from hopframe.sources import probe_files
from tests.helpers import mapped


def _lines(spark, files):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def test_valid_probe_ipv6_with_icmp(spark):
    out = probe_files.read_probe_files(_lines(spark, {"a": ["::1,1234,4321,64,ICMP"]})).collect()
    assert [(r.dst_addr, r.src_port, r.dst_port, r.ttl, r.protocol) for r in out] == [
        (mapped("::1"), 1234, 4321, 64, "ICMP")]


def test_empty_file_gives_no_rows(spark):
    assert probe_files.read_probe_files(_lines(spark, {"a": [""]})).count() == 0


def test_fail_mode_rejects_whole_file_with_first_bad_record(spark):
    lines = _lines(spark, {
        "bad": ["127.0.0.1,24000,33434,1,ICMP", "", "not,a,probe", "1.2.3.4,1,2,3,TCP"],
        "good": ["127.0.0.1,24000,33434,1,ICMP", "", " ::1 , 24000 ,33434, 2 ,ICMPv6"],
    })
    out = probe_files.read_probe_files(lines).orderBy("file", "seq").collect()
    assert [(r.file, r.seq, r.ttl, r.protocol) for r in out] == [
        ("good", 0, 1, "ICMP"), ("good", 1, 2, "ICMPv6")]
    errors = probe_files.file_errors(probe_files.check_probe_lines(lines)).collect()
    assert [(e.file, e.error_record_no, e.reason) for e in errors] == [("bad", 2, "field_count")]


def test_quarantine_reasons_in_check_order(spark):
    # Made-up probe lines covering each failing check.
    bad = ["1.2.3", "10.0.0.256,1,2,3,UDP", "1.2.3.4,-1,2,3,UDP", "1.2.3.4,1,65536,3,UDP",
           "1.2.3.4,1,2,256,UDP", "1.2.3.4,1,2,3,udp", "1.2.3.4;1;2;3;UDP", "\t",
           "fe80::1%eth0,1,2,3,ICMPv6", "﻿1.2.3.4,1,2,3,UDP", "1.2.3.4,1,2,3,ICMP,"]
    lines = _lines(spark, {"f": ["", "1.2.3.4,1,2,3,UDP"] + bad})
    out = probe_files.quarantine_probe_lines(lines).orderBy("line_no").collect()
    assert [r.reason for r in out] == [
        "field_count", "bad_address", "bad_src_port", "bad_dst_port", "bad_ttl",
        "bad_protocol", "field_count", "field_count", "bad_address", "bad_address",
        "field_count"]
    # Record numbers skip the empty first line; line numbers do not.
    assert out[0].line_no == 3 and out[0].record_no == 2


def test_record_numbers_across_buckets(spark):
    # A tiny bucket size forces the two-level numbering through many buckets.
    lines = ["", "1.2.3.4,1,2,3,UDP", "", "", "1.2.3.4,1,2,4,UDP", "bad"] * 7
    df = _lines(spark, {"f": lines})
    checked = probe_files.check_probe_lines(df, bucket_size=4).orderBy("line_no").collect()
    expected, n = [], 0
    for i, line in enumerate(lines):
        if line != "":
            n += 1
            expected.append((i + 1, n))
    assert [(r.line_no, r.record_no) for r in checked] == expected


def test_drop_mode_keeps_good_records_of_bad_files(spark):
    lines = _lines(spark, {"f": ["1.2.3.4,1,2,3,UDP", "x", "1.2.3.4,1,2,4,UDP"]})
    out = probe_files.read_probe_files(lines, mode="drop").orderBy("seq").collect()
    assert [(r.seq, r.ttl) for r in out] == [(0, 3), (1, 4)]


def test_mapped_text_equals_dotted(spark):
    lines = _lines(spark, {"f": ["::ffff:10.0.0.1,1,2,3,UDP", "10.0.0.1,1,2,3,UDP"]})
    out = probe_files.read_probe_files(lines).select(F.col("dst_addr")).collect()
    assert out[0].dst_addr == out[1].dst_addr == mapped("10.0.0.1")


def test_read_lines_numbers_the_lines_of_split_files(spark, scratch):
    files = {"large.csv": [f"10.0.{i // 250}.{i % 250},1,2,{i % 30},UDP" for i in range(5000)],
             "small.csv": ["", "::1,1,2,3,ICMPv6"], "empty.csv": []}
    for name, lines in files.items():
        with open(f"{scratch}/{name}", "w") as f:
            f.writelines(f"{line}\n" for line in lines)
    key = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        lines = probe_files.read_lines(spark, scratch)
    finally:
        spark.conf.set(key, usual)
    got = sorted((r.file.rsplit("/", 1)[1], r.line_no, r.line) for r in lines.collect())
    assert got == [(f, i + 1, line) for f in sorted(files) for i, line in enumerate(files[f])]
    assert probe_files.read_probe_files(lines).count() == 5001


def test_folder_of_files_is_loaded_by_name(spark, scratch):
    # Made-up files with each kind of line end; one has a bad record, one a name to be escaped.
    texts = {"a/one.csv": b"10.0.0.1,1,2,3,UDP\r\n\r\n 10.0.0.2 ,1,2,3,UDP",
             "a/b/two +%20.csv": b"10.0.0.3,1,2,3,ICMP\r10.0.0.3,1,2,3,ICMP\r",
             "bad.csv": b"10.0.0.1,1,2,3,UDP\n\n10.0.0.1,1,2,3,TCP\n"}
    for name, text in texts.items():
        path = Path(scratch, "in", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text)
    probes, errors = probe_files.load_probe_folder(spark, f"{scratch}/in")
    assert sorted((r.file, r.seq, r.line_no) for r in probes.collect()) == [
        ("a/b/two +%20.csv", 0, 1), ("a/b/two +%20.csv", 1, 2),
        ("a/one.csv", 0, 1), ("a/one.csv", 1, 3)]
    assert [(r.file, r.error_record_no) for r in errors.collect()] == [("bad.csv", 2)]
