"""The sending schedule against a queue that is served one message at a time."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from hopframe.operators import fleet, schedule
from hopframe.plans import jobs

START = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
START_NS = int(START.timestamp()) * 10**9
INSTANCE = ("agent_id string, position int, instance_id int, probing_rate long, "
            "rate_limiting_method string, batch_size long, packets long, dry_run boolean, "
            "integrity_check boolean, min_ttl int, max_ttl int, interface string, "
            "src_ipv4_prefix string, src_ipv6_prefix string")
PLANNED = ("agent_id string, instance_id int, topic string, partition int, offset long, "
           "timestamp timestamp, n_packets long")


@pytest.mark.parametrize("span_ns", [10**9, 7 * 10**9, 10**15])
def test_each_instance_sends_one_message_after_another(spark, span_ns):
    rates = {("x", 0): (3, None), ("x", 1): (7, "NONE"), ("y", 0): (None, "")}
    settings = [(a, i, n, r, m) for i, ((a, n), (r, m)) in enumerate(rates.items())]
    # A later row of the same instance does not count.
    settings.append(("x", 9, 0, 1, None))
    instances = spark.createDataFrame([(*s, *[None] * 9) for s in settings], INSTANCE)
    rng = random.Random(3)
    rows = [(*rng.choice(list(rates)), rng.choice("pq"), 0, i,
             START + dt.timedelta(seconds=rng.randrange(60)), rng.choice([1, 2, 5, 40, 10**10 + 1]
             if i == 7 else [1, 2, 5, 9])) for i in range(150)]
    want, free = {}, defaultdict(int)
    for a, n, topic, part, offset, at, packets in sorted(rows, key=lambda r: (r[5], r[2:5])):
        rate = rates[a, n][0] or fleet.DEFAULT_PROBING_RATE
        takes = 0 if rates[a, n][1] == "NONE" else -(-packets * 10**9 // rate)
        arrived = START_NS + int((at - START).total_seconds()) * 10**9
        begin = max(arrived, free[a, n])
        free[a, n] = begin + takes
        want[a, topic, part, offset] = (n, packets, begin, begin + takes, begin - arrived)
    got = schedule.sending_schedule(spark.createDataFrame(rows, PLANNED),
                                    fleet.normalize_instances(instances), span_ns).collect()
    assert len(got) == len(want) and {tuple(r)[:4]: tuple(r)[4:] for r in got} == want
    assert any(w[4] for w in want.values())


def test_planned_packets_are_those_of_the_send_plan(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    key = ["agent_id", "topic", "partition", "offset", "instance_id"]
    plan = jobs.dispatch_probes(spark, tables).groupBy(*key).count()
    planned = jobs.sending_schedule(spark, tables).select(*key, "n_packets")
    assert sorted(plan.collect()) == sorted(planned.collect())
