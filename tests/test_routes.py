"""Measurement results against a plain-Python matching, and hand-written edge cases."""

import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from hopframe.operators import routes
from hopframe.sources import probe_files
from tests.helpers import mapped

START = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
NS = int(START.timestamp()) * 10**9
REPLY = ("agent_id string, probe_src_addr binary, probe_dst_addr binary, probe_protocol int, "
         "probe_src_port int, probe_dst_port int, probe_ttl int, reply_src_addr binary, "
         "reply_dst_addr binary, time_received_ns long, rtt int")


def test_replies_go_to_the_latest_request_with_their_probe(spark):
    # Made-up campaigns: two files share probes, one file has a bad record.
    files = {"a": [("10.9.0.1", 1), ("10.9.0.1", 2), ("10.9.0.2", 1)],
             "b": [("10.9.0.1", 2), ("10.9.0.3", 1), ("10.9.0.3", 1)], "empty": []}
    lines = [(f, i, f"{d},7,9,{t},UDP") for f, probes in files.items()
             for i, (d, t) in enumerate(probes, 1)] + [("bad", 1, "10.9.0.1,7,9,1,TCP")]
    rng = random.Random(5)
    requests = [(i, None if i % 3 else f"m{i}", rng.choice(["x:10.0.0.1", "x:10.0.0.1,y:10.0.0.2",
                                                            "x:10.0.0.1, x:10.0.0.3"]),
                 rng.choice(["a", "b"]), START + dt.timedelta(seconds=rng.randrange(12)))
                for i in range(20)]
    requests += [(20, None, "x:10.0.0.1", "bad", START), (21, None, "x:", "a", START),
                 (22, None, "x:10.0.0.1", "empty", START)]
    replies = []
    for _ in range(400):
        dst = mapped(f"10.9.0.{rng.randrange(1, 5)}")
        replies.append((rng.choice(["x", "y", "X"]), mapped("10.0.0.1"), dst, rng.choice([17, 17, 1]),
                        7, 9, rng.randrange(1, 4), rng.choice([dst, mapped("10.8.0.1")]),
                        mapped("10.0.0.1"), NS + rng.randrange(-2, 14) * 10**9, 5))

    want = {}
    sent = {(r[0], a.split(":")[0].strip()): r for r in requests[:20] for a in r[2].split(",")}
    probes = {f: {(mapped(d), t) for d, t in p} for f, p in files.items()}
    for key, r in sent.items():
        want[key] = {"m": r[1], "f": probes[r[3]], "hit": set(), "n": 0, "reached": set(), "last": None}
    for agent, _, dst, proto, _, _, ttl, src, _, at, _ in replies:
        asked = [(r[4], r[0]) for (_, a), r in sent.items() if a == agent and proto == 17
                 and (dst, ttl) in probes[r[3]] and (r[4] - START).seconds * 10**9 + NS <= at]
        if asked:
            w = want[max(asked)[1], agent]
            w["hit"].add((dst, ttl))
            w["n"] += 1
            w["reached"] |= {dst} if src == dst else set()
            w["last"] = max(at, w["last"] or at)
    got = routes.measurement_results(
        spark.createDataFrame(requests, "request_id long, measurement_id string, agents string, "
                                        "probe_file string, submitted_at timestamp"),
        probe_files.read_probe_files(
            spark.createDataFrame(lines, "file string, line_no long, line string")),
        spark.createDataFrame(replies, REPLY)).collect()
    assert sorted(tuple(r) for r in got) == sorted(
        (*key, w["m"], len(w["f"]), len(w["hit"]), w["n"], len({d for d, _ in w["f"]}),
         len(w["reached"]), w["last"]) for key, w in want.items())
    assert any(w["n"] for w in want.values()) and any(not w["n"] for w in want.values())


def test_changes_are_measured_from_the_last_day_with_a_reply(spark):
    a, b = mapped("10.8.0.1"), mapped("10.8.0.2")
    days = [(1, 100, a), (1, 300, b), (4, 200, a), (5, 301, b), (5, 301, b), (6, 10, b"\0")]
    rows = [(dt.date(2026, 5, d), "x", a, b, 17, 7, 9, 3, src, a, rtt) for d, rtt, src in days]
    replies = spark.createDataFrame(rows, "date date, " + REPLY.replace("time_received_ns long, ", ""))
    rtt = routes.hop_rtt_changes(replies).collect()
    assert [(r.date.day, r.previous_date.day, r.rtt_change) for r in rtt] == [(5, 4, 101)]
    changes = routes.route_changes(replies).orderBy("date").collect()
    assert [(r.date.day, r.previous_date.day, r.added_addrs, r.removed_addrs) for r in changes] == [
        (4, 1, [], [b]), (5, 4, [b], [a])]
    hops = routes.load_balanced_hops(replies).collect()
    assert [(r.date.day, r.addrs, r.n_flows, r.balancing) for r in hops] == [
        (1, [a, b], 1, "per_packet")]


def test_outages_follow_an_answered_request(spark):
    # Made-up campaigns: file b shares a destination with file a.
    files = {"a": ["10.9.0.1", "10.9.0.2"], "b": ["10.9.0.2", "10.9.0.3"]}
    lines = [(f, i, f"{d},7,9,{t},UDP") for f, addrs in files.items()
             for i, (d, t) in enumerate([(d, t) for d in addrs for t in (1, 2)], 1)]
    rng = random.Random(11)
    requests = [(i, None, rng.choice(["x:10.0.0.1", "x:10.0.0.1,y:10.0.0.2"]), rng.choice("ab"),
                 START + dt.timedelta(seconds=10 * (i // 2))) for i in range(60)]
    replies = []
    for _ in range(90):
        dst = mapped(f"10.9.0.{rng.randrange(1, 4)}")
        replies += [(rng.choice("xy"), mapped("10.0.0.1"), dst, 17, 7, 9, rng.randrange(1, 3),
                     rng.choice([dst, mapped("10.8.0.1")]), mapped("10.0.0.1"),
                     NS + rng.randrange(300) * 10**9, 5)] * rng.choice([1, 2])

    asked = defaultdict(list)
    for r in sorted(requests, key=lambda r: (r[4], r[0])):
        for agent in {a.split(":")[0] for a in r[2].split(",")}:
            for d in files[r[3]]:
                asked[agent, mapped(d)].append((r[4], r[0]))
    answered, heard = set(), set()
    for agent, _, dst, _, _, _, _, src, _, at, _ in replies:
        before = [q for q in asked[agent, dst] if NS + (q[0] - START).seconds * 10**9 <= at]
        if before:
            heard.add((agent, before[-1][1]))
            if src == dst:
                answered.add((agent, dst, before[-1][1]))
    want = []
    for (agent, dst), queue in asked.items():
        open_row, seen = None, False
        for at, request in queue:
            if (agent, dst, request) in answered:
                if open_row:
                    want.append((*open_row[:4], at, *open_row[4:]))
                open_row, seen = None, True
            elif seen:
                open_row = open_row or [agent, dst, request, at, 0, 0]
                open_row[4] += 1
                open_row[5] += (agent, request) not in heard
        if open_row:
            want.append((*open_row[:4], None, *open_row[4:]))
    got = routes.destination_outages(
        spark.createDataFrame(requests, "request_id long, measurement_id string, agents string, "
                                        "probe_file string, submitted_at timestamp"),
        probe_files.read_probe_files(
            spark.createDataFrame(lines, "file string, line_no long, line string")),
        spark.createDataFrame(replies, REPLY))
    got = got.withColumns({c: F.unix_seconds(c) for c in ("started_at", "ended_at")}).collect()

    def seconds(t):
        return t and int(t.timestamp())

    assert sorted(map(repr, map(tuple, got))) == sorted(
        repr((a, d, q, seconds(s), seconds(e), n, m)) for a, d, q, s, e, n, m in want)
    assert any(w[4] is None for w in want) and any(w[6] for w in want)
    assert any(w[5] > w[6] for w in want)


def test_tunnels_are_unbroken_stretches_of_labels(spark):
    r = [mapped(f"10.8.0.{i}") for i in range(10)]
    label = (3, 0, True, 1)
    # TTL, router, labels: a tunnel at 2 to 3, one at 5 (TTL 6 is silent), one at 8 to 9.
    hops = [(1, 1, 0), (2, 2, 1), (2, 9, 0), (3, 3, 2), (3, 4, 1), (3, 4, 1), (4, 4, 0), (5, 5, 3),
            (7, 7, 0), (8, 8, 1), (9, 9, 1)]
    rows = [(dt.date(2026, 5, 4), "x", r[0], r[1], 17, 7, 9, ttl, r[i], r[0], [label] * n)
            for ttl, i, n in hops]
    rows.append((dt.date(2026, 5, 5), "x", r[0], r[1], 17, 7, 9, 4, r[4], r[0], [label]))
    rows.append((dt.date(2026, 5, 5), "x", r[0], r[1], 17, 7, 9, 3, b"", r[0], [label]))
    replies = spark.createDataFrame(
        rows, "date date, " + REPLY.replace("time_received_ns long, rtt int", "reply_mpls_labels "
        "array<struct<label: long, exp: int, s_bit: boolean, ttl: int>>"))
    got = routes.mpls_tunnels(replies).orderBy("date", "first_ttl").collect()
    assert [(t.date.day, t.first_ttl, t.last_ttl, t.entry_addrs, t.router_addrs, t.exit_addrs,
             t.max_labels) for t in got] == [
        (4, 2, 3, [r[1]], [r[2], r[3], r[4]], [r[4]], 2), (4, 5, 5, [r[4]], [r[5]], [], 3),
        (4, 8, 9, [r[7]], [r[8], r[9]], [], 1), (5, 4, 4, [], [r[4]], [], 1)]


def test_next_round_fills_up_the_flows_of_each_hop(spark, scratch):
    src, dst = mapped("10.0.0.1"), mapped("2001:db8::1")

    def reply(agent, ttl, port, router, protocol=17):
        return (agent, src, dst, protocol, port, 9, ttl, router, src, 5, 5)

    routers = [mapped(f"10.8.0.{i}") for i in range(60)]
    rows = [reply("x", 1, 24001, routers[0])] * 2 + [reply("x", 2, 24001, dst)]
    rows += [reply("x", 3, 24000 + i, routers[0]) for i in range(6)]
    rows += [reply("X", 4, 7 + i, routers[i]) for i in range(60)]
    rows += [reply("x", 5, 24001, routers[0], 6), reply("x", 6, 24001, b"\0")]
    got = routes.next_round_probes(spark.createDataFrame(rows, REPLY))
    probes = {(p.agent_id, p.ttl): [] for p in got.collect()}
    for p in got.collect():
        probes[p.agent_id, p.ttl].append(p.src_port)
    needed = next(n for n in range(10**4) if 61 * math.pow(60 / 61, n) <= 0.05)
    assert {k: sorted(v) for k, v in probes.items()} == {
        ("x", 1): [24000, *range(24002, 24006)],
        ("X", 4): list(range(24000, 24000 + needed - 60))}

    # With k = 1 and an alpha of 1/2, exactly two flows are enough.
    assert [p.src_port for p in routes.next_round_probes(spark.createDataFrame(
        rows[:1], REPLY), alpha=0.5).collect()] == [24000]

    probe_files.write_probe_files(got, f"{scratch}/files")
    read, errors = probe_files.load_probe_folder(spark, f"{scratch}/files")
    columns = ["dst_addr", "src_port", "dst_port", "ttl", "protocol"]
    assert errors.count() == 0 and read.select("file").distinct().count() == 2
    assert sorted(read.select(columns).collect()) == sorted(got.select(columns).collect())
