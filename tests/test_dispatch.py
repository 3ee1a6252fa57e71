import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from hopframe.operators import dispatch, fleet
from tests.helpers import mapped
from tests.test_wire import PROBE_VECTOR

INSTANCE_COLS = ("agent_id string, position int, name string, batch_size bigint, "
                 "instance_id int, dry_run boolean, min_ttl int, max_ttl int, "
                 "integrity_check boolean, interface string, src_ipv4_prefix string, "
                 "src_ipv6_prefix string, packets bigint, probing_rate bigint, "
                 "rate_limiting_method string")


def _instances(spark, rows):
    full = []
    for r in rows:
        d = dict(name=None, batch_size=0, dry_run=None, min_ttl=None, max_ttl=None,
                 integrity_check=None, interface="eth0", src_ipv4_prefix=None,
                 src_ipv6_prefix=None, packets=0, probing_rate=0, rate_limiting_method=None)
        d.update(r)
        full.append((d["agent_id"], d["position"], d["name"], d["batch_size"],
                     d.get("instance_id"), d["dry_run"], d["min_ttl"], d["max_ttl"],
                     d["integrity_check"], d["interface"], d["src_ipv4_prefix"],
                     d["src_ipv6_prefix"], d["packets"], d["probing_rate"],
                     d["rate_limiting_method"]))
    return spark.createDataFrame(full, INSTANCE_COLS)


def _frame(ttl):
    f = bytearray(PROBE_VECTOR)
    f[20] = ttl
    return bytes(f)


def _messages(spark, rows):
    out = []
    for offset, value, headers in rows:
        hs = [(k, v if isinstance(v, (bytes, type(None))) else
               json.dumps(v).encode()) for k, v in headers]
        out.append((b"", value, "probes", 0, offset, None, 0, hs))
    return spark.createDataFrame(out, "key binary, value binary, topic string, partition int, "
                                      "offset bigint, timestamp timestamp, timestampType int, "
                                      "headers array<struct<key:string,value:binary>>")


def test_normalize_instances_defaults(spark):
    inst = _instances(spark, [dict(agent_id="a", position=0, instance_id=None,
                                   rate_limiting_method="Active"),
                              dict(agent_id="a", position=1, instance_id=None, packets=3,
                                   min_ttl=2)])
    out = fleet.normalize_instances(inst, ["spare"]).orderBy("agent_id", "position").collect()
    a0, a1, spare = out
    assert (a0.batch_size, a0.packets, a0.probing_rate, a0.rate_limiting_method,
            a0.instance_id, a0.dry_run, a0.integrity_check) == (100, 1, 100, "active", 0,
                                                                 False, False)
    assert a0.is_primary and not a1.is_primary and a1.packets == 3
    assert (spare.agent_id, spare.position, spare.instance_id, spare.min_ttl,
            spare.src_ipv4_prefix, spare.is_primary) == ("spare", 0, 0, None, None, True)


# Routing cases: instances in order (v4 prefix, v6 prefix), src_ip, expected
# (instance position, source used) or the route error.
ROUTES = [
    ([("192.168.1.0/24", None)], "192.168.1.100", (0, "192.168.1.100")),
    ([("192.168.1.0/24", None)], "10.0.0.1", "outside_prefix"),
    ([("192.168.1.0/24", None)], None, "no_address"),
    ([(None, "2001:db8::/32")], "2001:db8::1", (0, "2001:db8::1")),
    ([(None, None)], None, (0, None)),
    ([(None, None), ("192.168.1.0/24", None)], "192.168.1.100", (1, "192.168.1.100")),
    ([(None, None), ("192.168.1.0/24", None)], "10.0.0.1", (0, None)),
    ([(None, None), ("192.168.1.0/24", None)], None, (0, None)),
    ([("10.0.0.0/8", None), ("10.1.0.0/16", None)], "10.1.2.3", (0, "10.1.2.3")),
    ([("", None), (None, None)], "10.1.2.3", (1, None)),
]


def test_routing_first_match_then_fallback(spark):
    inst_rows, msg_rows = [], []
    for i, (instances, src, _) in enumerate(ROUTES):
        agent = f"agent{i}"
        for pos, (p4, p6) in enumerate(instances):
            inst_rows.append(dict(agent_id=agent, position=pos, instance_id=pos,
                                  src_ipv4_prefix=p4, src_ipv6_prefix=p6))
        payload = {"src_ip": src} if src is not None else {}
        msg_rows.append((i, _frame(5), [(agent, payload)]))
    norm = fleet.normalize_instances(_instances(spark, inst_rows))
    pairs = dispatch.dispatch_pairs(_messages(spark, msg_rows), norm).collect()
    got = {r.agent_id: r for r in pairs}
    for i, (_, src, want) in enumerate(ROUTES):
        r = got[f"agent{i}"]
        if isinstance(want, str):
            assert (r.route_error, r.instance_id, r.disposition) == (want, None, "unroutable")
        else:
            assert (r.instance_id, r.source_ip, r.use_source_ip) == (
                want[0], want[1], want[1] is not None), (i, src)
            assert r.disposition == "accepted"


def test_metadata_last_header_wins_and_fallback(spark):
    norm = fleet.normalize_instances(_instances(spark, [dict(agent_id="a", position=0)]))
    rows = [
        # Two headers for the same agent: the last parsing one sets src_ip, even to NULL.
        (0, _frame(1), [("a", {"src_ip": "10.0.0.1"}), ("a", {"other": 1})]),
        (1, _frame(1), [("a", {"src_ip": "10.0.0.1"}), ("a", b"{broken")]),
        (2, _frame(1), [("a", {"src_ip": 7, "measurement_id": "m", "end_of_measurement": True})]),
        (3, _frame(1), [("a", {"src_ip": "10.0.0.1"}), ("measurement_id", b"m3"),
                        ("end_of_measurement", b"true")]),
        (4, _frame(1), [("a", b"\xff\xfe"), ("measurement_id", b"m4"),
                        ("end_of_measurement", b"false")]),
        (5, _frame(1), [("a", {"measurement_id": 5, "end_of_measurement": True})]),
    ]
    out = {r.offset: r for r in dispatch.with_dispatch_metadata(
        _messages(spark, rows).select("offset", "headers").withColumn("agent_id", F.lit("a"))
    ).collect()}
    assert out[0].src_ip is None
    assert out[1].src_ip == "10.0.0.1"
    assert (out[2].src_ip, out[2].measurement_id, out[2].end_of_measurement) == (None, "m", True)
    assert (out[3].measurement_id, out[3].end_of_measurement) == ("m3", True)
    assert (out[4].src_ip, out[4].measurement_id, out[4].end_of_measurement) == (None, "m4",
                                                                                 False)
    assert (out[5].measurement_id, out[5].end_of_measurement) == (None, None)
    strict = {r.offset: r for r in dispatch.with_dispatch_metadata(
        _messages(spark, rows).select("offset", "headers").withColumn("agent_id", F.lit("a")),
        top_level_fallback=False).collect()}
    assert strict[3].measurement_id is None and strict[3].end_of_measurement is None


def test_triage_ttl_filter_and_packets(spark):
    norm = fleet.normalize_instances(_instances(spark, [
        dict(agent_id="a", position=0, min_ttl=2, max_ttl=3, packets=2),
        dict(agent_id="b", position=0, src_ipv4_prefix="10.0.0.0/8")]))
    bad = bytearray(PROBE_VECTOR)
    bad[22] = 0
    rows = [
        (0, _frame(1) + _frame(2) + _frame(3) + _frame(4), [("a", {}), ("a", {}), ("b", {})]),
        (1, None, [("a", {})]),
        (2, bytes(bad), [("a", {})]),
        (3, b"", [("a", {})]),
        (4, _frame(2), [("zzz", {})]),
    ]
    pairs = dispatch.dispatch_pairs(_messages(spark, rows), norm, all_agents=True)
    tri = {(r.offset, r.agent_id): (r.disposition, r.n_probes)
           for r in dispatch.triage(pairs).collect()}
    assert tri == {
        (0, "a"): ("accepted", 4), (0, "b"): ("unroutable", 4),
        (1, "a"): ("null_payload", 0), (1, "b"): ("null_payload", 0),
        (2, "a"): ("decode_error", 0), (2, "b"): ("not_addressed", 0),
        (3, "a"): ("no_probes", 0), (3, "b"): ("not_addressed", 0),
        (4, "a"): ("not_addressed", 0), (4, "b"): ("not_addressed", 0),
    }
    agents = spark.createDataFrame([("a",), ("b",)], "agent_id string")
    addressed_only = dispatch.dispatch_pairs(_messages(spark, rows), norm)
    counted = {(r.agent_id, r.disposition): r.n_messages for r in dispatch.disposition_counts(
        addressed_only, _messages(spark, rows), agents).collect()}
    assert counted == Counter((agent, d) for (_, agent), (d, _) in tri.items()
                              if d != "not_addressed")
    probes = dispatch.routed_probes(pairs)
    reasons = [(r.seq, r.filter_reason) for r in
               dispatch.filter_ttl(probes).orderBy("seq").collect()]
    assert reasons == [(0, "ttl_too_low"), (1, None), (2, None), (3, "ttl_too_high")]
    plan = dispatch.send_plan(probes).orderBy("seq", "packet").collect()
    assert [(r.seq, r.packet, r.ttl) for r in plan] == [(1, 1, 2), (1, 2, 2), (2, 1, 3),
                                                       (2, 2, 3)]
    assert plan[0].dst_addr == mapped("127.0.0.1") and plan[0].protocol == "ICMP"
    counted = dispatch.dispatch_pairs(_messages(spark, rows), norm, all_agents=True, probes=False)
    assert "probes" not in counted.columns
    assert sorted(dispatch.triage(counted).collect()) == sorted(dispatch.triage(pairs).collect())
    counts = {r.agent_id: r for r in dispatch.dispatch_counters(
        dispatch.with_filtered_counts(counted)).collect()}
    assert (counts["a"].probes_read, counts["a"].filtered_ttl_too_low,
            counts["a"].filtered_ttl_too_high) == (4, 1, 1)
    addressed = dispatch.address_messages(
        _messages(spark, rows), spark.createDataFrame([("a",), ("b",)], "agent_id string"))
    assert sorted((r.offset, r.agent_id) for r in addressed.collect()) == [
        (0, "a"), (0, "b"), (1, "a"), (2, "a"), (3, "a")]


def test_headers_hold_exactly_one_json_value(spark):
    # Made-up header values: whole JSON values, and values with something before or after.
    good = '{"src_ip":"192.0.2.1"}'
    texts = {good: "192.0.2.1", f" {good}\n": "192.0.2.1", '{"src_ip":1}': None, "7": None,
             **{good + tail: "old" for tail in (" x", "]", "}", "] x", "} x", ",2", ',"w":3',
                                                 good)}, "": "old", '{"src_ip"': "old",
             '{"src_ip":"x","a":1,"a":2,"src_ip":"192.0.2.2"}': "192.0.2.2", '{"a":NaN}': "old",
             '{"src_ip":"\\ud800"}': "old", '{"src_ip":"\\u0031"}': "1", "[]": None}
    rows = [(i, "a", [("a", b'{"src_ip":"old"}'), ("a", t.encode())]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(
        rows, "i int, agent_id string, headers array<struct<key:string,value:binary>>")
    got = {r.i: r.src_ip for r in dispatch.with_dispatch_metadata(df).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_counters_match_filtered_probes(spark, data_dir):
    """Counts by TTL against one row per probe, with bounds that cross, are missing or extreme."""
    messages = spark.read.parquet(f"{data_dir}/sf0.001/probe_messages.parquet")
    agents = [r[0] for r in messages.selectExpr("explode(headers.key) as k").distinct().collect()]
    bounds = [(None, None), (5, 9), (9, 5), (None, 0), (0, None), (255, 255), (-3, 900), (300, 2)]
    fields = "agent_id string, position int, instance_id int, min_ttl int, max_ttl int, " \
             "packets long, src_ipv4_prefix string, src_ipv6_prefix string, is_primary boolean"
    fleet = spark.createDataFrame(
        [(a, 0, 1, *bounds[i % len(bounds)], 1, None, None, True)
         for i, a in enumerate(sorted(agents))], fields)
    probes = dispatch.routed_probes(dispatch.dispatch_pairs(messages, fleet))
    want = Counter((r.agent_id, r.filter_reason) for r in
                   probes.select("agent_id", "filter_reason").collect())
    got = dispatch.dispatch_counters(dispatch.with_filtered_counts(
        dispatch.dispatch_pairs(messages, fleet, probes=False)))
    rows = got.collect()
    assert len(rows) == len({a for a, _ in want}) > len(bounds) / 2
    for r in rows:
        low, high = want[r.agent_id, "ttl_too_low"], want[r.agent_id, "ttl_too_high"]
        assert (r.probes_read, r.filtered_ttl_too_low, r.filtered_ttl_too_high) == (
            low + high + want[r.agent_id, None], low, high)


def test_large_batches_are_decoded_in_small_blocks():
    # Made-up payloads: none of them holds a whole frame.
    values = [b"x" * (i % 40) if i % 7 else None for i in range(3000)] + [b"x" * (2 << 20)] * 2
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(len(values)), pa.int64()), pa.array(values, pa.binary())],
        names=["offset", "value"])
    schema = pa.schema([("offset", pa.int64()), ("ttl_below", pa.list_(pa.int32())),
                        ("n_probes", pa.int32()), ("decode_error", pa.string())])
    blocks = list(dispatch._decode_probe_batches(schema, ["offset"], False)(iter([batch])))
    assert [o for b in blocks for o in b.column("offset").to_pylist()] == [*range(len(values))]
    assert max(b.num_rows for b in blocks) <= dispatch.BLOCK_ROWS
    assert [b.num_rows for b in blocks[-2:]] == [1, 1]
