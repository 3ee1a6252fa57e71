import random

from hopframe.operators import accounting


def _outcomes(spark, rows):
    return spark.createDataFrame(
        rows, "agent_id string, instance_id int, measurement_id string, topic string, "
              "partition int, offset bigint, sent bigint, end_of_measurement boolean")


def _brute_force(rows):
    """Progress per row: the earlier positions of the open run plus the row itself."""
    rows = sorted(set(r for r in rows if r[2] is not None))
    out, running = [], {}
    by_position = {}
    for r in rows:
        by_position.setdefault(r[:6], []).append(r)
    for pos in sorted(by_position):
        key = pos[:3]
        base = running.get(key, 0)
        peers = by_position[pos]
        out.extend((r[:6] + (base + r[6], r[7])) for r in peers)
        running[key] = 0 if any(r[7] for r in peers) else base + sum(r[6] for r in peers)
    return sorted(out)


def test_batches_of_ten_and_fifteen_then_completion(spark):
    rows = [("a", 0, "m", "t", 0, 1, 10, False), ("a", 0, "m", "t", 0, 2, 15, True),
            ("a", 0, "m", "t", 0, 3, 7, False), ("a", 0, None, "t", 0, 4, 9, True),
            ("a", 0, "m", "t", 0, 2, 15, True)]
    out = accounting.track_measurements(_outcomes(spark, rows)).orderBy("offset").collect()
    assert [(r.offset, r.sent_probes, r.is_complete) for r in out] == [
        (1, 10, False), (2, 25, True), (3, 7, False)]
    still_open = accounting.open_measurements(
        accounting.track_measurements(_outcomes(spark, rows))).collect()
    assert [(r.n_messages, r.sent_probes, r.last_offset) for r in still_open] == [(1, 7, 3)]


def test_segmented_scan_matches_brute_force(spark):
    random.seed(7)
    rows = []
    for _ in range(400):
        rows.append((random.choice(["a", "b"]), random.choice([0, 1]),
                     random.choice(["m1", "m2", None]), random.choice(["p", "q"]),
                     random.choice([0, 1]), random.randrange(60), random.randrange(5),
                     random.random() < 0.2))
    # Exact repeats count once; rows differing only in sent share a position.
    rows = rows + rows[:20]
    want = _brute_force(rows)
    for bucket in (4, 1 << 20):
        got = sorted(tuple(r) for r in
                     accounting.track_measurements(_outcomes(spark, rows), bucket).collect())
        assert got == want, bucket


def test_reconciliation_and_counters(spark):
    batch = _outcomes(spark, [("a", 0, "m", "t", 0, 1, 2, False),
                              ("a", 0, "m", "t", 0, 1, 2, False),
                              ("a", 0, "m", "t", 0, 2, 1, True)])
    send = spark.createDataFrame(
        [("a", 0, "m", "t", 0, 1, 0, 1, True), ("a", 0, "m", "t", 0, 1, 1, 1, True),
         ("a", 0, "m", "t", 0, 1, 1, 1, True), ("a", 0, "m", "t", 0, 2, 0, 1, False)],
        "agent_id string, instance_id int, measurement_id string, topic string, "
        "partition int, offset bigint, seq bigint, packet int, sent boolean")
    rec = {r.offset: r for r in accounting.outcome_reconciliation(batch, send).collect()}
    assert (rec[1].batch_sent, rec[1].packet_sent, rec[1].packet_rows, rec[1].agrees) == (
        2, 2, 2, True)
    assert (rec[2].batch_sent, rec[2].packet_sent, rec[2].agrees) == (1, 0, False)
    counters = accounting.packet_counters(send).first()
    assert (counters.packets_sent, counters.packets_failed) == (2, 1)
