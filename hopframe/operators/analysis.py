"""Queries over the stored reply table and the decoded reply feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopframe import schemas
from hopframe.functions import addresses, scans

FLOW = ["agentId", "probeSrcAddr", "probeDstAddr", "probeProtocol", "probeSrcPort",
        "probeDstPort"]
FLOW_OUT = ["agent_id", "probe_src_addr", "probe_dst_addr", "probe_protocol",
            "probe_src_port", "probe_dst_port"]
ADDRESS_COLUMNS = ["replySrcAddr", "replyDstAddr", "probeSrcAddr", "probeDstAddr"]


def latest_replies(replies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently received replies, newest first, ranked from 1.

    Ties on time are broken by the table key ascending; a top-k sort keeps only ``n`` rows
    per task before the final merge.
    """
    order = [F.col("time_received_ns").desc()] + [F.col(c).asc()
                                                  for c in schemas.REPLY_TABLE_KEY[1:]]
    top = replies.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *replies.columns)


def preview_replies(replies: DataFrame, n: int = 3) -> DataFrame:
    """Any ``n`` stored replies' agent, probe destination and probe TTL."""
    return replies.select("agent_id", "probe_dst_addr", "probe_ttl").limit(n)


def count_replies(replies: DataFrame) -> DataFrame:
    """The number of rows, repeated rows counted each time."""
    return replies.agg(F.count("*").alias("n_replies"))


def daily_reply_counts(replies: DataFrame) -> DataFrame:
    """Per UTC day and agent: replies, distinct probe destinations, receive-time range."""
    return replies.groupBy("date", "agent_id").agg(
        F.count("*").alias("n_replies"),
        F.count_distinct("probe_dst_addr").alias("n_destinations"),
        F.min("time_received_ns").alias("min_time_received_ns"),
        F.max("time_received_ns").alias("max_time_received_ns"))


def distinct_replies(raw: DataFrame) -> DataFrame:
    """Exact repeated replies collapsed into one row each, with the number of copies."""
    return (raw.groupBy(*raw.columns).agg(F.count("*").alias("n_copies"))
            .select("timeReceivedNs", "agentId", "probeDstAddr", "probeTtl", "replySrcAddr",
                    "n_copies"))


def _well_formed(raw: DataFrame) -> DataFrame:
    cond = None
    for c in ADDRESS_COLUMNS:
        one = F.octet_length(c) == 16
        cond = one if cond is None else cond & one
    return raw.where(cond)


def hop_table(raw: DataFrame) -> DataFrame:
    """Per flow, TTL and replying address: smallest rtt, reply count, destination reached."""
    return (_well_formed(raw)
            .groupBy(*FLOW, "probeTtl", "replySrcAddr")
            .agg(F.min("rtt").alias("rtt_min"), F.count("*").alias("n"),
                 F.max(F.col("replySrcAddr") == F.col("probeDstAddr")).alias("reached")))


def traceroute_paths(raw: DataFrame) -> DataFrame:
    """Each flow's hop-by-hop path: per TTL the replying addresses and smallest rtt.

    A flow is (agent, probe source, destination, protocol, ports); rows with an address
    that is not 16 bytes are ignored. Hops are ordered by TTL, then address.
    """
    hops = hop_table(raw)
    paths = hops.groupBy(*FLOW).agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("probeTtl").alias("ttl"), F.col("replySrcAddr").alias("addr"),
            "rtt_min", "n"))).alias("hops"),
        F.max("reached").alias("reached"),
        F.max("probeTtl").alias("max_ttl"))
    return paths.select(*[F.col(c).alias(o) for c, o in zip(FLOW, FLOW_OUT)], "hops",
                        "reached", "max_ttl")


def ip_links(raw: DataFrame) -> DataFrame:
    """Router-level links: addresses replying at consecutive TTLs of the same flow.

    Each (address at t, address at t+1) of a flow is an observation; equal addresses are
    dropped. Per ordered pair: the number of distinct flows and agents showing it.
    """
    hops = hop_table(raw).select(*FLOW, "probeTtl", "replySrcAddr")
    near = hops.withColumnRenamed("replySrcAddr", "near_addr")
    far = (hops.withColumn("probeTtl", F.col("probeTtl") - 1)
           .withColumnRenamed("replySrcAddr", "far_addr"))
    pairs = (near.join(far, on=[*FLOW, "probeTtl"], how="inner")
             .where(F.col("near_addr") != F.col("far_addr")))
    flows = pairs.select("near_addr", "far_addr", *FLOW).distinct()
    return flows.groupBy("near_addr", "far_addr").agg(
        F.count("*").alias("n_flows"), F.count_distinct("agentId").alias("n_agents"))


def rtt_quantiles(replies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile RTT (ms) per day and agent.

    ``percentile_approx`` returns values of the group whose rank is within n/accuracy of
    the exact rank; its sketches merge across tasks, so a hot agent needs no single task.
    """
    ms = F.col("rtt") / 10.0
    q = F.percentile_approx(ms, [0.5, 0.9, 0.99], accuracy)
    return (replies.groupBy("date", "agent_id")
            .agg(F.count("*").alias("n_replies"), q.alias("_hf_q"))
            .select("date", "agent_id", "n_replies",
                    F.col("_hf_q")[0].alias("p50_ms"), F.col("_hf_q")[1].alias("p90_ms"),
                    F.col("_hf_q")[2].alias("p99_ms")))


def approx_distinct_destinations(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct probe destinations per agent."""
    return raw.groupBy(F.col("agentId").alias("agent_id")).agg(
        F.approx_count_distinct("probeDstAddr", rsd).cast("double").alias("n_destinations_est"))


def normalize_addresses(raw: DataFrame) -> DataFrame:
    """Every address of every row as join key, family and display text.

    row_no is the row's position in the table (file order, from 0). Values that are not
    16 bytes have NULL family, text and addr and error 'bad_length'.
    """
    numbered = scans.with_row_number(raw.select(*ADDRESS_COLUMNS), "row_no")
    stacked = numbered.select("row_no", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in ADDRESS_COLUMNS
    ])).alias("_hf_a")).select("row_no", "_hf_a.column", F.col("_hf_a.value").alias("value"))
    ok = F.octet_length("value") == 16
    out = addresses.with_address_text(stacked, "value", "text")
    return out.select(
        "row_no", "column",
        F.when(ok, F.col("value")).alias("addr"),
        F.when(ok, addresses.address_family("value")).alias("family"),
        "text",
        F.when(~ok | F.col("value").isNull(), F.lit("bad_length")).alias("error"))


PROTOCOL_NUMBERS = {"ICMP": 1, "UDP": 17, "ICMPv6": 58}


def probe_reply_match(probes: DataFrame, raw: DataFrame) -> DataFrame:
    """Match dispatched probes, each with its number of ``packets``, to the replies quoting them.

    A probe and a reply match on agent, destination, ports, TTL and IP protocol number.
    One row per key with the planned packets and the replies seen; status is 'matched',
    'probe_without_reply' or 'reply_without_probe'.
    """
    proto = F.lit(None).cast("int")
    for name, number in PROTOCOL_NUMBERS.items():
        proto = F.when(F.col("protocol") == name, F.lit(number)).otherwise(proto)
    key = ["agent_id", "dst_addr", "src_port", "dst_port", "ttl", "protocol_number"]
    probes = (probes.withColumn("protocol_number", proto)
              .groupBy(*key).agg(F.sum("packets").alias("n_packets")))
    replies = (raw.select(F.col("agentId").alias("agent_id"),
                          F.col("probeDstAddr").alias("dst_addr"),
                          F.col("probeSrcPort").alias("src_port"),
                          F.col("probeDstPort").alias("dst_port"),
                          F.col("probeTtl").alias("ttl"),
                          F.col("probeProtocol").alias("protocol_number"))
               .groupBy(*key).agg(F.count("*").alias("n_replies")))
    joined = probes.join(replies, on=key, how="full")
    status = (F.when(F.col("n_packets").isNull(), F.lit("reply_without_probe"))
              .when(F.col("n_replies").isNull(), F.lit("probe_without_reply"))
              .otherwise(F.lit("matched")))
    return joined.select(*key, F.coalesce("n_packets", F.lit(0)).alias("n_packets"),
                         F.coalesce("n_replies", F.lit(0)).alias("n_replies"),
                         status.alias("status"))
