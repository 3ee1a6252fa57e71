import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hopframe import schemas
from hopframe.operators import analysis, fleet, replies
from hopframe.sources import sinks
from tests.helpers import mapped
from tests.test_dispatch import _instances
from tests.test_wire import REPLY_ROW

NS_DAY = 86_400 * 10**9
DAY0 = dt.date(1970, 1, 1) + dt.timedelta(days=20_000)


def _raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_REPLIES)


def _raw_row(t, agent="a", dst="10.0.0.9", ttl=1, src="10.0.0.1", rtt=10, port=24000,
             labels=()):
    return (t, agent, mapped(src), mapped("192.0.2.1"), 1, 56, 250, 1, 1, 11, 0,
            list(labels), mapped("192.0.2.1"), mapped(dst), 7, 35, ttl, 1, port, 33434, rtt)


def test_normalize_day_boundary_and_negative_times(spark):
    day = 20_000 * NS_DAY
    raw = _raw(spark, [_raw_row(day - 1), _raw_row(day), _raw_row(-1),
                       _raw_row(day, labels=[(5, 1, True, 2)])])
    out = replies.normalize_replies(raw, 42).collect()
    before = DAY0 - dt.timedelta(days=1)
    assert [r.date for r in out] == [before, DAY0, dt.date(1969, 12, 31), DAY0]
    assert out[0].time_received == dt.datetime(before.year, before.month, before.day,
                                               23, 59, 59, 999999)
    assert out[0].time_inserted_ns == 42 and out[0].rtt == 10
    assert out[3].reply_mpls_labels[0].s_bit is True


def test_filter_valid_replies_by_interface(spark):
    norm = fleet.normalize_instances(_instances(spark, [
        dict(agent_id="agent1", position=0, interface="eth0", integrity_check=False),
        dict(agent_id="agent1", position=1, interface="eth1", integrity_check=True)]))
    rows = [dict(REPLY_ROW, interface="eth0", reply_src_addr=b"\x01"),
            dict(REPLY_ROW, interface="eth1", reply_src_addr=b"\x01"),
            dict(REPLY_ROW, interface="eth1"),
            dict(REPLY_ROW, interface="wlan9")]
    caps = spark.createDataFrame(rows, schemas.CAPTURES)
    out = replies.filter_valid_replies(caps, norm, keep_invalid=True).collect()
    assert [r.valid for r in out] == [True, False, True, False]


def test_pack_replies_laws(spark):
    random.seed(3)
    rows = []
    for i in range(300):
        agent = random.choice(["a", "b"])
        t = random.randrange(5) * 10**9 + random.randrange(3)
        size = random.choice([50, 200, 400, 1200])
        rows.append((agent, t, bytes([i % 256]) * size))
    frames = spark.createDataFrame(rows, "agent_id string, time_received_ns bigint, frame binary")
    out = replies.pack_replies(frames, max_bytes=1000, wait_ms=1000).orderBy(
        "agent_id", "message_index").collect()
    for agent in ("a", "b"):
        mine = [m for m in out if m.agent_id == agent]
        assert [m.message_index for m in mine] == list(range(len(mine)))
        expected = sorted(((t, f) for a, t, f in rows if a == agent))
        assert b"".join(m.value for m in mine) == b"".join(f for _, f in expected)
        for m in mine:
            assert m.n_frames == 1 or m.n_bytes <= 1000
            assert m.n_bytes == len(m.value)
        # Greedy: a message and the next one's first frame would not have fitted together.
        starts, pos = [], 0
        for m in mine:
            starts.append(pos)
            pos += m.n_frames
        sizes = [len(f) for _, f in expected]
        buckets = [t // 10**9 for t, _ in expected]
        for m, s in zip(mine, starts):
            nxt = s + m.n_frames
            if nxt < len(sizes) and buckets[nxt] == m.bucket:
                assert m.n_bytes + sizes[nxt] > 1000


def test_latest_replies_ties_and_rank(spark):
    raw = _raw(spark, [_raw_row(5, agent="b"), _raw_row(5, agent="a"), _raw_row(9),
                       _raw_row(1), _raw_row(5, agent="a")])
    out = analysis.latest_replies(replies.normalize_replies(raw, 0), 4).collect()
    assert [(r.rank, r.time_received_ns, r.agent_id) for r in out] == [
        (1, 9, "a"), (2, 5, "a"), (3, 5, "a"), (4, 5, "b")]


def test_paths_links_and_distinct(spark):
    rows = [_raw_row(1, ttl=1, src="10.1.0.1", rtt=5), _raw_row(2, ttl=1, src="10.1.0.1", rtt=3),
            _raw_row(3, ttl=2, src="10.2.0.1"), _raw_row(4, ttl=2, src="10.2.0.2"),
            _raw_row(5, ttl=3, src="10.0.0.9"), _raw_row(6, ttl=1, src="10.1.0.1", port=24001),
            _raw_row(7, ttl=2, src="10.2.0.1", port=24001)]
    rows.append(rows[0])
    raw = _raw(spark, rows)
    paths = analysis.traceroute_paths(raw).orderBy("probe_src_port").collect()
    p0 = paths[0]
    assert [(h.ttl, h.rtt_min, h.n) for h in p0.hops] == [(1, 3, 3), (2, 10, 1), (2, 10, 1),
                                                          (3, 10, 1)]
    assert p0.reached and p0.max_ttl == 3 and not paths[1].reached
    links = {(r.near_addr, r.far_addr): (r.n_flows, r.n_agents)
             for r in analysis.ip_links(raw).collect()}
    assert links == {(mapped("10.1.0.1"), mapped("10.2.0.1")): (2, 1),
                     (mapped("10.1.0.1"), mapped("10.2.0.2")): (1, 1),
                     (mapped("10.2.0.1"), mapped("10.0.0.9")): (1, 1),
                     (mapped("10.2.0.2"), mapped("10.0.0.9")): (1, 1)}
    distinct = analysis.distinct_replies(raw).collect()
    assert sum(r.n_copies for r in distinct) == len(rows) and len(distinct) == len(rows) - 1


def test_rtt_quantiles_rank_bound(spark):
    rows = [_raw_row(i, rtt=random.Random(i).randrange(65536)) for i in range(2000)]
    norm = replies.normalize_replies(_raw(spark, rows), 0)
    q = analysis.rtt_quantiles(norm).first()
    values = sorted(r[-1] / 10.0 for r in rows)
    for p, got in ((0.5, q.p50_ms), (0.9, q.p90_ms), (0.99, q.p99_ms)):
        exact_rank = -(-int(p * 2000 * 1000) // 1000)
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= 20


def test_write_retention_and_drop(spark, scratch):
    day = 20_000 * NS_DAY
    raw = _raw(spark, [_raw_row(day + i * NS_DAY + 7, rtt=i) for i in range(10)]
               + [_raw_row(day + 5, agent="z"), _raw_row(day + 3, agent="z")])
    norm = replies.normalize_replies(raw, 0)
    path = f"{scratch}/table"
    sinks.write_replies(norm, path)
    back = sinks.read_replies(spark, path)
    assert back.count() == 12
    first = spark.read.parquet(f"{path}/date={DAY0}").select(
        "time_received_ns", "agent_id").collect()
    assert [(r.time_received_ns - day, r.agent_id) for r in first] == [(3, "z"), (5, "z"),
                                                                      (7, "a")]
    # Dates DAY0 .. DAY0+9; as of DAY0+8 with 7 days, DAY0 and DAY0+1 have expired.
    as_of = DAY0 + dt.timedelta(days=8)
    kept = sinks.apply_retention(back, as_of).select("date").distinct().collect()
    assert sorted(r.date for r in kept) == [DAY0 + dt.timedelta(days=i) for i in range(2, 10)]
    dropped = {r.date: r.dropped for r in sinks.drop_expired_partitions(spark, path, as_of)
               .collect()}
    assert sorted(d for d, x in dropped.items() if x) == [DAY0, DAY0 + dt.timedelta(days=1)]
    assert len(dropped) == 10
    assert sinks.read_replies(spark, path).agg(F.min("date")).first()[0] == (
        DAY0 + dt.timedelta(days=2))


@pytest.mark.parametrize("seed, max_bytes", [(1, 50), (2, 300), (3, 1000), (4, 10**6)])
def test_a_busy_second_is_packed_by_many_tasks(spark, seed, max_bytes):
    """The same messages as from one frame after the other, though one second fills most ranges."""
    rng = random.Random(seed)
    rows = [(f"a{int(rng.random() < .2)}", rng.choice([5, 5, 5, 5, 5, 7, 2 * 10**9]),
             bytes([rng.randrange(4)]) * rng.choice([3, 40, 40, 60, 30 * seed]))
            for _ in range(2000)]
    want, last = [], None
    for agent, ns, frame in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        key = agent, ns // 10**9
        if key == last and len(want[-1][3]) + len(frame) <= max_bytes:
            want[-1][3] += frame
            want[-1][2] += 1
        else:
            want.append([*key, 1, frame])
            last = key
    frames = spark.createDataFrame(rows, "agent_id string, time_received_ns long, frame binary")
    got = replies.pack_replies(frames.repartition(5), max_bytes).orderBy(
        "agent_id", "message_index").collect()
    assert [[r.agent_id, r.bucket, r.n_frames, r.value] for r in got] == want
    assert all(r.n_bytes == len(r.value) for r in got)
    numbers = [r.message_index for r in got if r.agent_id == "a0"]
    assert numbers == list(range(len(numbers)))
