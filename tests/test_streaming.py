import os

import pandas as pd
from hypothesis import given, settings, strategies as st

from pyspark.sql import Window
from pyspark.sql import functions as F

from hopframe import schemas
from hopframe.operators import accounting, dispatch, fleet, replies
from hopframe.sources import messages as msg
from hopframe.streaming import jobs as sj


def _split(df, folder, parts, order):
    """Write ``df`` as ``parts`` files ordered by ``order`` (one folder per part)."""
    rows = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/part{p}"
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(paths, target):
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(target, f"{os.path.basename(p)}-{name}"))


def test_dispatch_stream_equals_batch_across_restart(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    messages = spark.read.parquet(f"{tables}/probe_messages.parquet")
    norm = fleet.normalize_instances(spark.read.parquet(f"{tables}/instances.parquet"),
                                     ["vp-spare-12"])
    parts = _split(messages, f"{scratch}/parts", 3, ["topic", "partition", "offset"])
    source = f"{scratch}/log"
    _move_in(parts[:2], source)
    stream = msg.read_probe_messages(spark, source, stream=True, max_files_per_trigger=1)
    sj.start_dispatch(stream, norm, f"{scratch}/plan", f"{scratch}/ckpt").awaitTermination()
    _move_in(parts[2:], source)
    stream = msg.read_probe_messages(spark, source, stream=True, max_files_per_trigger=1)
    sj.start_dispatch(stream, norm, f"{scratch}/plan", f"{scratch}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{scratch}/plan")
    want = dispatch.send_plan(dispatch.routed_probes(dispatch.dispatch_pairs(
        msg.read_probe_messages(spark, f"{tables}/probe_messages.parquet"), norm)))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_tracking_stream_equals_batch(spark, scratch):
    rows = [("a", 0, "m", "t", 0, o, o % 3, o in (3, 7)) for o in range(1, 10)]
    rows += [("b", 1, "m", "t", 1, o, 1, False) for o in range(1, 5)]
    rows += [rows[2], rows[5]]
    df = spark.createDataFrame(rows, schemas.BATCH_OUTCOMES)
    parts = _split(df, f"{scratch}/parts", 3, ["offset", "agent_id"])
    source = f"{scratch}/outcomes"
    _move_in(parts[:1], source)
    for batch_parts in (parts[1:2], parts[2:]):
        stream = (spark.readStream.schema(schemas.BATCH_OUTCOMES)
                  .option("maxFilesPerTrigger", 1).parquet(source))
        sj.start_tracking(stream, f"{scratch}/progress", f"{scratch}/ckpt").awaitTermination()
        _move_in(batch_parts, source)
    stream = (spark.readStream.schema(schemas.BATCH_OUTCOMES)
              .option("maxFilesPerTrigger", 1).parquet(source))
    sj.start_tracking(stream, f"{scratch}/progress", f"{scratch}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/progress").collect())
    want = sorted(tuple(r) for r in accounting.track_measurements(df).collect())
    assert got == want


def test_ingest_batch_replay_is_idempotent(spark, data_dir, scratch):
    messages = spark.read.parquet(f"{data_dir}/sf0.001/reply_messages.parquet")
    write = sj._ingest_batch(f"{scratch}/table", 7)
    write(messages, 0)
    once = sj.read_ingested(spark, f"{scratch}/table").count()
    write(messages, 0)
    assert sj.read_ingested(spark, f"{scratch}/table").count() == once
    decoded = replies.decode_reply_messages(messages).where(F.col("timeReceivedNs") >= 0)
    assert once == decoded.count()


def test_packet_counters_stream(spark, scratch):
    rows = [("a", 0, "m", "t", 0, 1, i, 1, i % 3 != 0) for i in range(10)]
    df = spark.createDataFrame(rows, schemas.SEND_OUTCOMES)
    parts = _split(df, f"{scratch}/parts", 2, ["seq"])
    source = f"{scratch}/send"
    _move_in(parts[:1], source)
    for more in (parts[1:], []):
        stream = spark.readStream.schema(schemas.SEND_OUTCOMES).parquet(source)
        sj.start_packet_counters(stream, f"{scratch}/updates", f"{scratch}/ckpt").awaitTermination()
        _move_in(more, source)
    latest = sj.latest_counters(spark, f"{scratch}/updates").first()
    assert (latest.packets_sent, latest.packets_failed) == (6, 4)


class _State:
    """A stand-in for Spark's GroupState, enough for the tracker's state handling."""

    def __init__(self, value=None, timed_out=False):
        self.value, self.hasTimedOut, self.timeout, self.removed = value, timed_out, None, False

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def remove(self):
        self.value, self.removed = None, True

    def setTimeoutDuration(self, ms):
        self.timeout = ms


def _outcomes(rows):
    return pd.DataFrame([("a", 0, "m", "t", 0, *r) for r in rows],
                        columns=["agent_id", "instance_id", "measurement_id", "topic",
                                 "partition", "offset", "sent", "end_of_measurement"])


def _feed(state, rows, **options):
    return [r for out in sj._track_group(("a", 0, "m"), [_outcomes(rows)], state, **options)
            for r in zip(out["offset"].tolist(), out["sent_probes"].tolist(),
                         out["is_complete"].tolist())]


def test_tracker_state_expires():
    state = _State()
    assert _feed(state, [(5, 3, False)], idle_timeout_ms=60_000) == [(5, 3, False)]
    assert state.timeout == 60_000
    assert _feed(state, [(6, 1, True)], replay_ms=9) == [(6, 4, True)]
    assert state.timeout == 9
    assert _feed(state, [(5, 3, False), (6, 1, True)]) == []
    state.hasTimedOut = True
    assert list(sj._track_group(("a", 0, "m"), [], state)) == [] and state.removed


def _track_by_row(rows):
    """Row-by-row version: walk positions in order; peers see earlier positions and themselves."""
    out, running = [], 0
    for p in sorted({r[0] for r in rows}):
        peers = [r for r in rows if r[0] == p]
        out += [(p, running + sent, end) for _, sent, end in peers]
        running = 0 if any(r[2] for r in peers) else running + sum(r[1] for r in peers)
    return sorted(out)


@settings(max_examples=60, deadline=None)
@given(st.sets(st.tuples(st.integers(0, 9), st.integers(0, 5), st.booleans()), min_size=1),
       st.lists(st.integers(0, 25), max_size=4), st.integers(0, 25))
def test_tracker_matches_row_by_row_runs(rows, cuts, replayed):
    # Batches are cut anywhere between two positions, and each repeats some earlier rows.
    rows = sorted(rows)
    state, got = _State(), []
    bounds = sorted({0, len(rows), *(c for c in cuts if c < len(rows)
                                     and (c == 0 or rows[c][0] != rows[c - 1][0]))})
    for start, stop in zip(bounds, bounds[1:]):
        got += _feed(state, rows[max(0, start - replayed):stop])
    assert sorted(got) == _track_by_row(rows)


def test_peers_may_arrive_in_separate_batches():
    state = _State()
    got = _feed(state, [(1, 2, False), (2, 3, False)]) + _feed(state, [(2, 4, False), (3, 1, True)])
    assert got == [(1, 2, False), (2, 5, False), (2, 6, False), (3, 10, True)]


def test_agent_counters_continue_after_a_restart(spark, data_dir, scratch):
    read = lambda t: spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet")
    norm = fleet.normalize_instances(read("instances"), [])
    tables = {"captures": read("captures"), "deliveries": read("deliveries")}
    parts = {t: _split(df, f"{scratch}/{t}-parts", 3, ["agent_id"]) for t, df in tables.items()}
    for some in (slice(0, 2), slice(2, 3)):
        for t in tables:
            _move_in(parts[t][some], f"{scratch}/{t}")
        streams = [spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1)
                   .parquet(f"{scratch}/{t}") for t, df in tables.items()]
        sj.start_agent_counters(*streams, norm, f"{scratch}/updates",
                                f"{scratch}/ckpt").awaitTermination()
    got = {r.agent_id: tuple(r)[1:] for r in sj.latest_counters(spark, f"{scratch}/updates").collect()}
    received = {r.agent_id: tuple(r)[1:] for r in accounting.receiver_counters(
        replies.filter_valid_replies(tables["captures"], norm, keep_invalid=True)).collect()}
    sent = {(r.agent_id, r.status): r.n_messages
            for r in accounting.delivery_counters(tables["deliveries"]).collect()}
    assert got == {a: (*received.get(a, (0, 0, 0)), sent.get((a, "success"), 0),
                       sent.get((a, "failure"), 0)) for a in {*received, *(k[0] for k in sent)}}
