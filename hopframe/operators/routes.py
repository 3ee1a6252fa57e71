"""How the routes behind the stored replies change, and what each measurement brought back.

All functions take the stored reply table. A flow is (agent, probe source and destination,
protocol, ports); a hop is one TTL of a flow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopframe.operators import submit
from hopframe.operators.analysis import FLOW_OUT, PROTOCOL_NUMBERS
from hopframe.operators.targets import expand_targets

HOP = [*FLOW_OUT, "probe_ttl"]
ADDRESSES = ["reply_src_addr", "reply_dst_addr", "probe_src_addr", "probe_dst_addr"]
PROBE = ["probe_dst_addr", "probe_src_port", "probe_dst_port", "probe_ttl", "probe_protocol"]


def _with_addresses(replies: DataFrame) -> DataFrame:
    """Replies whose four addresses are all 16 bytes long."""
    for c in ADDRESSES:
        replies = replies.where(F.octet_length(c) == 16)
    return replies


def _with_previous(daily: DataFrame, value: str) -> DataFrame:
    """Each day of a hop beside the latest earlier day on which the hop replied."""
    days = Window.partitionBy(*HOP).orderBy("date")
    return daily.withColumns({"previous_date": F.lag("date").over(days),
                              f"previous_{value}": F.lag(value).over(days)})


def hop_rtt_changes(replies: DataFrame, threshold: int = 100) -> DataFrame:
    """Days on which a hop's smallest RTT moved by more than ``threshold`` tenths of a ms."""
    daily = _with_addresses(replies).groupBy(*HOP, "date").agg(F.min("rtt").alias("rtt_min"))
    change = F.col("rtt_min") - F.col("previous_rtt_min")
    return (_with_previous(daily, "rtt_min").withColumn("rtt_change", change)
            .where(F.abs("rtt_change") > threshold)
            .select(*HOP, "date", "previous_date", "rtt_min", "previous_rtt_min", "rtt_change"))


def route_changes(replies: DataFrame) -> DataFrame:
    """Days on which other addresses replied at a hop than when it last replied."""
    daily = _with_addresses(replies).groupBy(*HOP, "date").agg(
        F.collect_set("reply_src_addr").alias("addrs"))
    return (_with_previous(daily, "addrs").where(F.col("previous_date").isNotNull())
            .select(*HOP, "date", "previous_date",
                    F.sort_array(F.array_except("addrs", "previous_addrs")).alias("added_addrs"),
                    F.sort_array(F.array_except("previous_addrs", "addrs"))
                    .alias("removed_addrs"))
            .where((F.size("added_addrs") > 0) | (F.size("removed_addrs") > 0)))


def load_balanced_hops(replies: DataFrame) -> DataFrame:
    """Days and distances at which several addresses replied on the way to one destination.

    Flows that differ in their source port only are looked at together. ``balancing`` is
    'per_packet' if one source port alone got replies from several addresses.
    """
    key = [*(c for c in HOP if c != "probe_src_port"), "date"]
    seen = _with_addresses(replies).select(*key, "probe_src_port", "reply_src_addr").distinct()
    hops = seen.groupBy(*key).agg(
        F.sort_array(F.collect_set("reply_src_addr")).alias("addrs"),
        F.count_distinct("probe_src_port").alias("n_flows"), F.count("*").alias("n_seen"))
    # Each (port, address) was seen once, so more of them than ports means a port with several.
    balancing = F.when(F.col("n_seen") > F.col("n_flows"), "per_packet").otherwise("per_flow")
    return hops.where(F.size("addrs") > 1).select(*key, "addrs", "n_flows",
                                                  balancing.alias("balancing"))


def mpls_tunnels(replies: DataFrame) -> DataFrame:
    """Stretches of consecutive TTLs that reply with MPLS labels, per flow and day.

    ``router_addrs`` are the addresses that replied with labels, ``entry_addrs`` and
    ``exit_addrs`` all that replied one hop before and one hop after the stretch.
    """
    path = [*FLOW_OUT, "date"]
    labels = F.coalesce(F.size("reply_mpls_labels"), F.lit(0))
    hops = _with_addresses(replies).groupBy(*path, "probe_ttl").agg(
        F.collect_set("reply_src_addr").alias("addrs"),
        F.collect_set(F.when(labels > 0, F.col("reply_src_addr"))).alias("routers"),
        F.max(labels).alias("labels"))
    ttl = F.col("probe_ttl")
    in_order = Window.partitionBy(*path).orderBy("probe_ttl")
    nobody = F.array().cast("array<binary>")

    def neighbour(step: int):
        near = F.lag(F.struct("probe_ttl", "addrs"), -step).over(in_order)
        return F.when(near["probe_ttl"] == ttl + step, near["addrs"]).otherwise(nobody)

    labelled = (hops.withColumns({"before": neighbour(-1), "after": neighbour(1)})
                .where("labels > 0")
                # Within consecutive TTLs this difference stays the same.
                .withColumn("stretch", ttl - F.row_number().over(in_order)))
    return labelled.groupBy(*path, "stretch").agg(
        F.min(ttl).alias("first_ttl"), F.max(ttl).alias("last_ttl"),
        F.sort_array(F.min_by("before", ttl)).alias("entry_addrs"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("routers")))).alias("router_addrs"),
        F.sort_array(F.max_by("after", ttl)).alias("exit_addrs"),
        F.max("labels").alias("max_labels")).drop("stretch")


FIRST_PORT, LAST_PORT = 24_000, 65_535


def next_round_probes(replies: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Probes still needed to find, with confidence 1 - ``alpha``, all routers that share a hop.

    Flows to a destination that differ in their source port only may take different routers. If
    there were one router more than the k seen so far, n flows would all miss one of them with a
    probability of at most (k+1) * (k/(k+1))^n. A hop with fewer flows than this needs gets new
    ones, on the lowest source ports from 24000 up that brought no reply there. Hops at which the
    destination replied are complete.
    """
    protocol = F.coalesce(*[F.when(F.col("probe_protocol") == number, F.lit(name))
                            for name, number in PROTOCOL_NUMBERS.items()])
    hops = _with_addresses(replies).where(protocol.isNotNull()).groupBy(
        "agent_id", "probe_dst_addr", "probe_protocol", "probe_dst_port", "probe_ttl").agg(
        F.count_distinct("reply_src_addr").alias("k"),
        F.collect_set("probe_src_port").alias("ports"),
        F.max(F.col("reply_src_addr") == F.col("probe_dst_addr")).alias("complete"))
    k = F.col("k")

    def enough(n):
        return (k + 1) * F.pow(k / (k + 1), n) <= alpha

    # Logarithms may be off by a rounding error, so the numbers beside their result count too.
    near = F.greatest(F.ceil(F.log(alpha / (k + 1)) / F.log(k / (k + 1))), F.lit(0))
    needed = F.when((near > 0) & enough(near - 1), near - 1).when(enough(near), near).otherwise(
        near + 1)
    free = F.array_except(F.sequence(F.lit(FIRST_PORT), F.least(
        FIRST_PORT + F.col("needed") - 1, F.lit(LAST_PORT)).cast("int")), "ports")
    return (hops.where(~F.col("complete")).withColumn("needed", needed)
            .withColumn("missing", (F.col("needed") - F.size("ports")).cast("int"))
            .where("missing > 0")
            .select("agent_id", F.col("probe_dst_addr").alias("dst_addr"),
                    F.explode(F.slice(free, F.lit(1), F.col("missing"))).alias("src_port"),
                    F.col("probe_dst_port").alias("dst_port"), F.col("probe_ttl").alias("ttl"),
                    protocol.alias("protocol")))


def _distinct_probes(probes: DataFrame) -> DataFrame:
    """The distinct probes of each file, in the columns of the replies that quote them."""
    number = F.coalesce(*[F.when(F.col("protocol") == name, n)
                          for name, n in PROTOCOL_NUMBERS.items()])
    return probes.select(
        "file", F.col("dst_addr").alias("probe_dst_addr"),
        F.col("src_port").alias("probe_src_port"), F.col("dst_port").alias("probe_dst_port"),
        F.col("ttl").alias("probe_ttl"), number.alias("probe_protocol")).distinct()


def _sent_requests(requests: DataFrame) -> DataFrame:
    """Accepted requests with each agent they name, once; ``since`` is their time in ns."""
    agents = expand_targets(requests).where("error IS NULL").select(
        "request_id", "agent_id").distinct()
    return submit.valid_requests(requests).select(
        "request_id", "measurement_id", F.col("probe_file").alias("file"), "submitted_at").join(
        agents, "request_id").withColumn("since", F.unix_micros("submitted_at") * 1000)


def _answers(sent: DataFrame, probes: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per agent, probe and receive time, with the request its ``n`` replies belong to.

    That is the latest request, submitted no later than the reply came, whose agent and probe it
    answers. Of the requests for one file and agent, each is the latest until the next one, so
    replies are joined to these spans; of several files with the same probe, the one submitted
    last counts. ``reached`` tells whether the destination itself replied.
    """
    later = Window.partitionBy("agent_id", "file").orderBy("since", "request_id")
    spans = sent.select("agent_id", "file", "request_id", "since",
                        F.lead("since").over(later).alias("until"))
    # One row per agent, probe and receive time, so that each has one request.
    received = replies.groupBy("agent_id", *PROBE, "time_received_ns").agg(
        F.count("*").alias("n"),
        F.max(F.col("reply_src_addr") == F.col("probe_dst_addr")).alias("reached"))
    at = F.col("time_received_ns")
    return (received.join(probes, PROBE).join(spans, ["agent_id", "file"])
            .where((at >= F.col("since")) & (F.col("until").isNull() | (at < F.col("until"))))
            .groupBy("agent_id", *PROBE, "time_received_ns")
            .agg(F.max(F.struct("since", "request_id")).alias("request"),
                 F.first("n").alias("n"), F.first("reached").alias("reached"))
            .withColumn("request_id", F.col("request.request_id")))


def measurement_results(requests: DataFrame, probes: DataFrame, replies: DataFrame) -> DataFrame:
    """Probes, answers, replies and destinations reached, per submitted request and agent.

    A reply belongs to the latest request, submitted no later than the reply came, whose agent
    and probe it answers. ``probes`` are those of the good probe files; they are read twice, so
    they should be stored.
    """
    probes = _distinct_probes(probes)
    files = (probes.groupBy("file", "probe_dst_addr").agg(F.count("*").alias("n"))
             .groupBy("file").agg(F.sum("n").alias("n_probes"),
                                  F.count("*").alias("n_destinations")))
    sent = _sent_requests(requests)
    key = ["request_id", "agent_id"]
    results = (_answers(sent, probes, replies).groupBy(*key, *PROBE)
               .agg(F.sum("n").alias("n"), F.max("reached").alias("reached"),
                    F.max("time_received_ns").alias("last"))
               .groupBy(*key, "probe_dst_addr")
               .agg(F.count("*").alias("answered"), F.sum("n").alias("n"),
                    F.max("reached").alias("reached"), F.max("last").alias("last"))
               .groupBy(*key)
               .agg(F.sum("answered").alias("n_answered"), F.sum("n").alias("n_replies"),
                    F.count_if("reached").alias("n_reached"),
                    F.max("last").alias("last_reply_ns")))
    count = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ["n_answered", "n_replies", "n_reached"]}
    return sent.join(files, "file").join(results, key, "left").select(
        *key, "measurement_id", "n_probes", count["n_answered"], count["n_replies"],
        "n_destinations", count["n_reached"], "last_reply_ns")


def destination_outages(requests: DataFrame, probes: DataFrame, replies: DataFrame) -> DataFrame:
    """Series of requests to which a destination that had answered before did not reply.

    Requests and their replies are those of ``measurement_results``. An outage ends with the next
    request that the destination answers (``ended_at``, NULL if there is none yet).
    ``n_agent_silent`` counts its requests that brought the agent no reply at all, from any
    destination or router: there the agent may be at fault. ``probes`` are read twice, so they
    should be stored.
    """
    probes = _distinct_probes(probes)
    sent = _sent_requests(requests)
    key = ["request_id", "agent_id"]
    answered = _answers(sent, probes, replies).groupBy(*key, "probe_dst_addr").agg(
        F.max("reached").alias("answered"))
    heard = Window.partitionBy(*key)
    asked = sent.join(probes.select("file", "probe_dst_addr").distinct(), "file").join(
        answered, [*key, "probe_dst_addr"], "left").select(
        *key, "probe_dst_addr", "submitted_at", F.coalesce("answered", F.lit(False)).alias("ok"),
        (F.count("answered").over(heard) == 0).alias("silent"))

    target = ["agent_id", "probe_dst_addr"]
    request = F.struct("submitted_at", "request_id")
    in_order = Window.partitionBy(*target).orderBy("submitted_at", "request_id")
    # Each answered request starts a series that lasts until the next one.
    series = (asked.withColumn("series", F.count_if("ok").over(in_order)).where("series > 0")
              .groupBy(*target, "series").agg(
                  F.min(F.when(F.col("ok"), F.col("submitted_at"))).alias("answered_at"),
                  F.min(F.when(~F.col("ok"), request)).alias("first"),
                  F.count_if(~F.col("ok")).alias("n_requests"),
                  F.count_if(~F.col("ok") & F.col("silent")).alias("n_agent_silent")))
    following = Window.partitionBy(*target).orderBy("series")
    return (series.withColumn("ended_at", F.lead("answered_at").over(following))
            .where("n_requests > 0")
            .select("agent_id", F.col("probe_dst_addr").alias("dst_addr"),
                    F.col("first.request_id").alias("first_request_id"),
                    F.col("first.submitted_at").alias("started_at"), "ended_at", "n_requests",
                    "n_agent_silent"))
