"""The parsing jobs against plain-Python versions of their rules, over whole tables.

Each Python version is written from the rules alone (the standard ``ipaddress`` module and
loops over rows), then compared with the Spark job row for row on the sf0.01 tables and, when
present, on the small tables with nulls and repeated rows beside them.
"""

import ipaddress
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from hopframe.operators import analysis, targets
from hopframe.sources import probe_files

# Unicode White_Space code points: what trimming removes around fields and items.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
UINT = re.compile(r"\+?[0-9]+")


def _trim(s):
    return s.strip(WHITE_SPACE)


def _plain_address(text):
    if "%" in text or "/" in text:
        return False
    try:
        ipaddress.ip_address(text)
        return True
    except ValueError:
        return False


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def _rows(path, name):
    return pq.read_table(f"{path}/{name}.parquet").to_pylist()


# ------------------------------------------------------------------ probe files

def _uint(text, top):
    if not UINT.fullmatch(text):
        return None
    v = int(text)
    return v if v <= top else None


def _check_record(line):
    fields = [_trim(f) for f in line.split(",")]
    if len(fields) != 5:
        return "field_count"
    addr, sport, dport, ttl, proto = fields
    if not _plain_address(addr):
        return "bad_address"
    if _uint(sport, 65535) is None:
        return "bad_src_port"
    if _uint(dport, 65535) is None:
        return "bad_dst_port"
    if _uint(ttl, 255) is None:
        return "bad_ttl"
    if proto not in ("UDP", "ICMP", "ICMPv6"):
        return "bad_protocol"
    return None


def _python_probe_files(lines):
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file"], []).append(r)
    bad, good = set(), set()
    for file, rows in by_file.items():
        record = 0
        recs = []
        for r in sorted(rows, key=lambda r: r["line_no"]):
            if r["line"] == "":
                continue
            record += 1
            reason = _check_record(r["line"])
            if reason:
                bad.add((file, r["line_no"], record, reason, r["line"]))
            recs.append((record, r["line"], reason))
        if all(reason is None for _, _, reason in recs):
            for record, line, _ in recs:
                f = [_trim(x) for x in line.split(",")]
                a = ipaddress.ip_address(f[0])
                packed = (b"\0" * 10 + b"\xff\xff" + a.packed) if a.version == 4 else a.packed
                good.add((file, record - 1, packed, int(f[1]), int(f[2]), int(f[3]), f[4]))
    return bad, good


def test_probe_file_checks_match_python(spark, tables):
    lines_df = spark.read.parquet(f"{tables}/probe_lines.parquet")
    want_bad, want_good = _python_probe_files(_rows(tables, "probe_lines"))
    got_bad = {tuple(r) for r in probe_files.quarantine_probe_lines(lines_df).collect()}
    assert got_bad == want_bad
    got_good = {(r.file, r.seq, bytes(r.dst_addr), r.src_port, r.dst_port, r.ttl, r.protocol)
                for r in probe_files.read_probe_files(lines_df).collect()}
    assert got_good == want_good


# ------------------------------------------------------------------ target lists

def _python_targets(agents):
    s = _trim(agents)
    if s == "":
        return "no_agents"
    out = []
    for raw in s.split(","):
        item = _trim(raw)
        if item == "":
            return "empty_item"
        if "[" in item:
            b = item.index("[")
            name = item[:b].rstrip(":")
            rest = item[b + 1:]
            if "]" not in rest:
                return "unclosed_bracket"
            addr = rest[:rest.index("]")]
        else:
            parts = item.split(":")
            if len(parts) != 2:
                return "bad_format"
            name, addr = _trim(parts[0]), _trim(parts[1])
        if name == "":
            return "empty_name"
        if addr == "":
            return "empty_address"
        if not _plain_address(addr):
            return "invalid_address"
        out.append((name, addr))
    return out


def test_expand_targets_matches_python(spark, tables):
    requests = _rows(tables, "requests")
    want = set()
    for r in requests:
        parsed = _python_targets(r["agents"])
        if isinstance(parsed, str):
            want.add((r["request_id"], r["measurement_id"], None, None, None, parsed))
        else:
            for i, (name, addr) in enumerate(parsed):
                want.add((r["request_id"], r["measurement_id"], i, name, addr, None))
    got = {tuple(r) for r in targets.expand_targets(
        spark.read.parquet(f"{tables}/requests.parquet")).collect()}
    assert got == want


def _python_verdict(ip, p4, p6):
    if re.fullmatch(r"[0-9.]+", ip) and _plain_address(ip):
        family, prefix, top = 4, p4, 32
    elif _plain_address(ip):
        family, prefix, top = 6, p6, 128
    else:
        return "invalid_ip"
    if prefix is None:
        return "no_prefix_for_family"
    m = re.fullmatch(r"([^/\s]+)/([0-9]{1,3})", prefix)
    if not m or int(m.group(2)) > top or not _plain_address(m.group(1)):
        return "invalid_prefix"
    net_addr = ipaddress.ip_address(m.group(1))
    if net_addr.version != family:
        return "invalid_prefix"
    net = ipaddress.ip_network(f"{net_addr}/{int(m.group(2))}", strict=False)
    return "ok" if ipaddress.ip_address(ip) in net else "outside_prefix"


def test_validate_sources_matches_python(spark, tables):
    instances = _rows(tables, "instances")
    want = set()
    for r in _rows(tables, "requests"):
        parsed = _python_targets(r["agents"])
        if isinstance(parsed, str):
            continue
        for i, (name, addr) in enumerate(parsed):
            for inst in instances:
                if inst["agent_id"] == name:
                    want.add((r["request_id"], i, name, inst["position"], addr,
                              _python_verdict(addr, inst["src_ipv4_prefix"],
                                              inst["src_ipv6_prefix"])))
    got = {tuple(r) for r in targets.validate_sources(
        targets.expand_targets(spark.read.parquet(f"{tables}/requests.parquet")),
        spark.read.parquet(f"{tables}/instances.parquet")).collect()}
    assert got == want


# ------------------------------------------------------------------ address text

def _python_address(value):
    if value is None or len(value) != 16:
        return (None, None, None, "bad_length")
    a = ipaddress.IPv6Address(value)
    if a.ipv4_mapped is not None:
        return (value, 4, str(a.ipv4_mapped), None)
    return (value, 6, a.compressed, None)


def test_normalize_addresses_matches_python(spark, tables):
    cols = ["replySrcAddr", "replyDstAddr", "probeSrcAddr", "probeDstAddr"]
    want = set()
    for i, r in enumerate(pq.read_table(f"{tables}/raw_replies.parquet",
                                        columns=cols).to_pylist()):
        for c in cols:
            want.add((i, c) + _python_address(r[c]))
    out = analysis.normalize_addresses(spark.read.parquet(f"{tables}/raw_replies.parquet"))
    got = {(r.row_no, r.column, None if r.addr is None else bytes(r.addr), r.family, r.text,
            r.error) for r in out.collect()}
    assert got == want


# ------------------------------------------------------------------ dispatch headers

def _json_value(raw):
    """The parsed JSON of a header value, or None when it is not UTF-8 JSON text."""
    if raw is None:
        return None
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        return json.loads(text, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None


def _reject(name):
    raise ValueError(name)


def _python_metadata(message, agent):
    headers = message["headers"] or []
    src_ip, tracked = None, None
    for h in headers:
        if h["key"] != agent:
            continue
        v = _json_value(h["value"])
        if v is None and not (h["value"] is not None and bytes(h["value"]).strip() == b"null"):
            continue
        src_ip = v.get("src_ip") if isinstance(v, dict) else None
        src_ip = src_ip if isinstance(src_ip, str) else None
        if (isinstance(v, dict) and isinstance(v.get("measurement_id"), str)
                and isinstance(v.get("end_of_measurement"), bool)):
            tracked = (v["measurement_id"], v["end_of_measurement"])
    if tracked is None:
        mids = [h["value"] for h in headers if h["key"] == "measurement_id"]
        eoms = [h["value"] for h in headers if h["key"] == "end_of_measurement"]
        mid = None
        if mids and mids[-1] is not None:
            try:
                mid = bytes(mids[-1]).decode("utf-8")
            except UnicodeDecodeError:
                mid = None
        eom = None if not eoms or eoms[-1] is None else bytes(eoms[-1]) == b"true"
        tracked = (mid, eom)
    return src_ip, tracked[0], tracked[1]


def test_dispatch_metadata_matches_python(spark, tables):
    from hopframe.plans import jobs
    fleet = {r["agent_id"] for r in _rows(tables, "instances")} | set(jobs.FLEET_EXTRA_AGENTS)
    want = set()
    for m in _rows(tables, "probe_messages"):
        if m["topic"] not in ("probes", "probes-secondary"):
            continue
        for agent in {h["key"] for h in (m["headers"] or [])} & fleet:
            want.add((m["topic"], m["partition"], m["offset"], agent)
                     + _python_metadata(m, agent))
    got = {tuple(r) for r in jobs.extract_dispatch_metadata(spark, tables).collect()}
    assert got == want
