import ipaddress

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from hopframe.functions import addresses as A
from tests.helpers import mapped


def _convert(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    df = A.with_text_address(df, "t", "b")
    df = A.with_address_text(df, "b", "back")
    df = df.withColumn("ok", A.is_address_text("t")).withColumn("fam", A.address_family("b"))
    return {r.t: r for r in df.collect()}


def test_strict_parsing(spark):
    good = ["1.2.3.4", "0.0.0.0", "::", "::1", "1::", "2001:db8::1", "::ffff:1.2.3.4",
            "::1.2.3.4", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:1.2.3.4", "ABCD::EF"]
    bad = ["256.1.1.1", "01.2.3.4", "1.2.3", "fe80::1%eth0", "[::1]", " 1.2.3.4",
           "1:2:3:4:5:6:7:8:9", "1:2:3:4:5:6:7:1.2.3.4", "1:::2", "12345::1", "", "10.0.0.0/8",
           "1:2:3:4:5:6:7:8::", "1.2.3.4\n", "::1\n", "2001:db8::1\n"]
    rows = _convert(spark, good + bad)
    for t in good:
        assert rows[t].b == mapped(t), t
        assert rows[t].ok, t
    for t in bad:
        assert rows[t].b is None, t
        assert not rows[t].ok, t


def test_display_text_and_family(spark):
    rows = _convert(spark, ["::ffff:10.0.0.1", "2001:0db8:0:0:1:0:0:1", "0:0:0:0:0:0:0:0",
                            "1:0:0:2:0:0:0:3", "2001:db8::ffff:1.2.3.4"])
    assert rows["::ffff:10.0.0.1"].back == "10.0.0.1"
    assert rows["::ffff:10.0.0.1"].fam == 4
    # First of two equal zero runs is compressed.
    assert rows["2001:0db8:0:0:1:0:0:1"].back == "2001:db8::1:0:0:1"
    assert rows["0:0:0:0:0:0:0:0"].back == "::"
    assert rows["1:0:0:2:0:0:0:3"].back == "1:0:0:2::3"
    assert rows["2001:db8::ffff:1.2.3.4"].fam == 6


def test_non_16_byte_values(spark):
    df = spark.createDataFrame([(b"\x01\x02\x03\x04",), (b"",), (None,)], "b binary")
    out = A.with_address_text(df, "b", "text").withColumn("fam", A.address_family("b"))
    assert [(r.text, r.fam) for r in out.collect()] == [(None, None)] * 3


@settings(max_examples=8, deadline=None)
@given(st.lists(st.binary(min_size=16, max_size=16), min_size=1, max_size=40))
def test_round_trip_against_ipaddress(spark, values):
    texts = [str(ipaddress.IPv6Address(v)) for v in values]
    rows = _convert(spark, texts)
    for v, t in zip(values, texts):
        a = ipaddress.IPv6Address(v)
        expected = str(a.ipv4_mapped) if a.ipv4_mapped else str(a)
        assert rows[t].b == v
        assert rows[t].back == expected


# Prefix validation cases: address, IPv4 prefix, IPv6 prefix, verdict.
PREFIX_CASES = [
    ("192.168.1.100", "192.168.1.0/24", None, "ok"),
    ("10.0.0.1", "192.168.1.0/24", None, "outside_prefix"),
    ("2001:db8::1", None, "2001:db8::/32", "ok"),
    ("2001:db9::1", None, "2001:db8::/32", "outside_prefix"),
    ("192.168.1.100", None, None, "no_prefix_for_family"),
    ("invalid-ip", "192.168.1.0/24", None, "invalid_ip"),
    ("192.168.1.100", "invalid-prefix", None, "invalid_prefix"),
    ("10.26.5.5", "10.26.0.1/16", None, "ok"),
    ("::ffff:1.2.3.4", "0.0.0.0/0", None, "no_prefix_for_family"),
    ("::ffff:1.2.3.4", None, "::/0", "ok"),
    ("2001:db8:a05::1", None, "2001:db8:a05::/129", "invalid_prefix"),
    ("2001:db8:a06::1", None, "2001:DB8:A06::/48", "ok"),
    ("10.0.0.1", " 10.0.0.0/8", None, "invalid_prefix"),
    ("10.128.0.1", "10.128.0.0/9", None, "ok"),
    ("10.0.0.1", "10.128.0.0/9", None, "outside_prefix"),
    ("10.0.0.1", "not-a-prefix", "garbage", "invalid_prefix"),
    ("2001:db8::1", "garbage", "2001:db8::/32", "ok"),
    ("10.0.0.1", "10.0.0.0/8\n", None, "invalid_prefix"),
    ("10.0.0.1", " 10.0.0.0/8", None, "invalid_prefix"),
]


def test_source_verdicts(spark):
    df = spark.createDataFrame(PREFIX_CASES, "ip string, p4 string, p6 string, want string")
    out = A.with_source_verdict(df, "ip", "p4", "p6").collect()
    for r in out:
        assert r.verdict == r.want, (r.ip, r.p4, r.p6)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2**32 - 1), st.integers(0, 2**32 - 1),
                          st.integers(0, 32)), min_size=1, max_size=30))
def test_prefix_containment_against_ipaddress(spark, cases):
    rows = []
    for ip, net, length in cases:
        a = str(ipaddress.IPv4Address(ip))
        p = f"{ipaddress.IPv4Address(net)}/{length}"
        inside = ipaddress.IPv4Address(ip) in ipaddress.IPv4Network(p, strict=False)
        rows.append((a, p, "ok" if inside else "outside_prefix"))
    df = spark.createDataFrame(rows, "ip string, p4 string, want string").withColumn(
        "p6", F.lit(None).cast("string"))
    for r in A.with_source_verdict(df, "ip", "p4", "p6").collect():
        assert r.verdict == r.want, (r.ip, r.p4)
