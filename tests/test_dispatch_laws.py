"""Laws that tie the dispatch jobs together, checked over whole tables.

Triage gives every message one disposition per fleet agent; the per-agent counters add up
to the TTL filter's verdicts; the send plan repeats exactly the kept probes.
"""

import os

import pytest
from pyspark.sql import functions as F

from hopframe.plans import jobs


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def test_triage_covers_every_message_and_agent(spark, tables):
    triage = jobs.triage_messages(spark, tables)
    messages = jobs.read_probe_messages(spark, tables).count()
    agents = jobs.normalize_instances(spark, tables).select("agent_id").distinct().count()
    assert triage.count() == messages * agents
    assert triage.select("topic", "partition", "offset", "agent_id").distinct().count() == \
        messages * agents
    counts = {(r.agent_id, r.disposition): (r.n_messages, r.n_probes)
              for r in jobs.dispatch_disposition_counts(spark, tables).collect()}
    want = {(r.agent_id, r.disposition): (r.n, r.p) for r in triage
            .where(F.col("disposition") != "not_addressed")
            .groupBy("agent_id", "disposition")
            .agg(F.count("*").alias("n"), F.sum("n_probes").alias("p")).collect()}
    assert counts == want


def test_counters_add_up_to_filter_verdicts(spark, tables):
    verdicts = jobs.filter_ttl(spark, tables).groupBy("agent_id").agg(
        F.count("*").alias("read"),
        F.count_if(F.col("filter_reason") == "ttl_too_low").alias("low"),
        F.count_if(F.col("filter_reason") == "ttl_too_high").alias("high"))
    by_agent = {r.agent_id: r for r in verdicts.collect()}
    for r in jobs.sender_counters(spark, tables).collect():
        v = by_agent.get(r.agent_id)
        assert r.probes_read == (v.read if v else 0)
        assert r.filtered_ttl_too_low == (v.low if v else 0)
        assert r.filtered_ttl_too_high == (v.high if v else 0)


def test_plan_repeats_exactly_the_kept_probes(spark, tables):
    packets = jobs.expand_packets(spark, tables)
    plan = jobs.dispatch_probes(spark, tables)
    key = ["agent_id", "topic", "partition", "offset", "seq", "packet"]
    assert packets.count() == plan.count()
    assert packets.select(*key).exceptAll(plan.select(*key)).count() == 0
    kept = jobs.filter_ttl(spark, tables).where(F.col("filter_reason").isNull())
    per_probe = packets.groupBy("agent_id", "topic", "partition", "offset", "seq").agg(
        F.count("*").alias("n"), F.max("packet").alias("top"))
    assert per_probe.count() == kept.count()
    assert per_probe.where(F.col("n") != F.col("top")).count() == 0
