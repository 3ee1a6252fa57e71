"""Probes matched to replies, and links between hops, on made-up rows with known results."""

from hopframe.operators import analysis
from tests.helpers import mapped

REPLY = ("agentId string, probeSrcAddr binary, probeDstAddr binary, probeProtocol int, "
         "probeSrcPort int, probeDstPort int, probeTtl int, replySrcAddr binary, "
         "replyDstAddr binary, rtt int")
SRC, DST = mapped("10.0.0.1"), mapped("10.9.0.1")


def _replies(spark, rows):
    return spark.createDataFrame(
        [(agent, SRC, DST, proto, port, 9, ttl, mapped(hop), SRC, 5)
         for agent, proto, port, ttl, hop in rows], REPLY)


def test_packets_and_replies_are_counted_per_probe(spark):
    probes = spark.createDataFrame(
        [("x", 3, DST, 7, 9, 1, "UDP"), ("x", 2, DST, 7, 9, 1, "UDP"), ("x", 1, DST, 7, 9, 2, "ICMP")],
        "agent_id string, packets long, dst_addr binary, src_port int, dst_port int, ttl int, "
        "protocol string")
    replies = _replies(spark, [("x", 17, 7, 1, "10.8.0.1")] * 2 + [("x", 17, 7, 2, "10.8.0.1")])
    got = analysis.probe_reply_match(probes, replies).collect()
    assert sorted((r.ttl, r.protocol_number, r.n_packets, r.n_replies, r.status) for r in got) == [
        (1, 17, 5, 2, "matched"), (2, 1, 1, 0, "probe_without_reply"),
        (2, 17, 0, 1, "reply_without_probe")]


def test_links_count_flows_and_agents_once(spark):
    hops = [(1, "10.8.0.1"), (2, "10.8.0.2"), (3, "10.8.0.1"), (4, "10.8.0.2"), (4, "10.8.0.1")]
    flows = [("x", 7), ("x", 8), ("y", 7), ("y", 7)]
    got = analysis.ip_links(_replies(
        spark, [(agent, 17, port, ttl, hop) for agent, port in flows for ttl, hop in hops]))
    a, b = mapped("10.8.0.1"), mapped("10.8.0.2")
    assert sorted(tuple(r) for r in got.collect()) == [(a, b, 3, 2), (b, a, 3, 2)]
