"""End-to-end jobs: each reads a folder of measurement tables and returns its result.

Every function takes ``(spark, tables)``, where ``tables`` is a folder holding the Parquet
tables by name (``instances.parquet``, ``raw_replies.parquet``, ...), and returns a
DataFrame over the whole tables. Jobs that publish or store data write into a fresh folder
under the session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopframe import schemas
from hopframe.operators import (accounting, analysis, dispatch, fleet, replies, routes, schedule,
                                submit, targets)
from hopframe.session import broadcast_if_small, new_work_dir
from hopframe.sources import messages as msg
from hopframe.sources import probe_files, sinks
from hopframe.sources.tables import read_table, table_path

# Fleet members configured without an instance row; they get a default instance.
FLEET_EXTRA_AGENTS = ("vp-spare-12",)
# Insertion time stamped on stored replies by these jobs: 2026-05-25T00:00:00Z, in ns.
INSERTED_AT_NS = 1_779_667_200_000_000_000
# Retention is evaluated as of the insertion day.
RETENTION_AS_OF = dt.date(2026, 5, 25)
RETENTION_DAYS = 7


def _t(spark, tables, name):
    return read_table(spark, tables, name)


# ------------------------------------------------------------------ fleet

def normalized_instances(spark, tables, extra_agents=FLEET_EXTRA_AGENTS) -> DataFrame:
    return fleet.normalize_instances(_t(spark, tables, "instances"), extra_agents)


def _fleet_bound(spark, tables) -> dict:
    """Size check for fleet-derived tables: instance rows plus the extra fleet agents."""
    return {"bound": _t(spark, tables, "instances"), "extra_rows": len(FLEET_EXTRA_AGENTS)}


def normalize_instances(spark: SparkSession, tables: str) -> DataFrame:
    """The fleet dimension with defaults, default instances and primary rows marked."""
    return normalized_instances(spark, tables)


def group_interfaces(spark: SparkSession, tables: str) -> DataFrame:
    """Per agent and capture interface: instance ids and the first instance's check."""
    return fleet.group_interfaces(normalized_instances(spark, tables))


# ------------------------------------------------------------------ submit

def read_probe_files(spark: SparkSession, tables: str) -> DataFrame:
    """Typed probe rows of every probe file that reads cleanly.

    The first bad record of each other file is written as the table ``errors`` beside them.
    """
    out = new_work_dir(spark, "probe-files")
    checked = probe_files.store_checked(_t(spark, tables, "probe_lines"), f"{out}/checked")
    probe_files.file_errors(checked).write.parquet(f"{out}/errors")
    probe_files.probes_of_checked(checked).write.parquet(f"{out}/probes")
    return spark.read.parquet(f"{out}/probes")


def _clean_probes(spark, tables):
    return probe_files.read_probe_files(_t(spark, tables, "probe_lines"), mode="fail")


def quarantine_probe_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every bad probe CSV record with its file, numbers and reason."""
    return probe_files.quarantine_probe_lines(_t(spark, tables, "probe_lines"))


def expand_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Ordered targets of every request, or its first target error."""
    return targets.expand_targets(_t(spark, tables, "requests"))


def validate_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict of each requested source address against each instance of its agent."""
    return targets.validate_sources(targets.expand_targets(_t(spark, tables, "requests")),
                                    _t(spark, tables, "instances"))


def encode_probes(spark: SparkSession, tables: str) -> DataFrame:
    """The 48-byte frame of every probe of the clean probe files."""
    return submit.encode_probes(_clean_probes(spark, tables)).select("file", "seq", "frame")


def _requested_frames(spark, tables):
    requests = _t(spark, tables, "requests")
    ok = submit.valid_requests(requests)
    return ok, submit.requested_frames(ok, submit.encode_probes(_clean_probes(spark, tables)),
                                       bound=requests)


def pack_probes(spark: SparkSession, tables: str,
                max_bytes: int = submit.DEFAULT_MAX_BYTES) -> DataFrame:
    """The messages of each valid request, packed greedily from its probe file's frames."""
    requests, frames = _requested_frames(spark, tables)
    return submit.for_each_request(submit.pack_probes(frames, max_bytes), requests,
                                   bound=_t(spark, tables, "requests"))


def mark_measurement_end(spark: SparkSession, tables: str) -> DataFrame:
    """The end-of-measurement flag of each packed message."""
    requests, frames = _requested_frames(spark, tables)
    last = submit.last_message_index(frames).withColumn(
        "message_index", F.explode(F.sequence(F.lit(0), "last_index")))
    flags = last.select("file", "message_index", (F.col("message_index") == F.col("last_index"))
                        .alias("end_of_measurement"))
    return submit.for_each_request(flags, requests, bound=_t(spark, tables, "requests"))


def submit_probes(spark: SparkSession, tables: str, topic: str = submit.DEFAULT_TOPIC
                  ) -> DataFrame:
    """The ordered, addressed probe messages a client publishes.

    Writes three tables into a fresh work folder: the rejected requests, the messages, and one
    summary row per submitted request. Returns the messages read back.
    """
    out = new_work_dir(spark, "submission")
    messages, rejected = _submission(spark, tables, topic)
    rejected.write.parquet(f"{out}/rejections")
    messages.write.parquet(f"{out}/messages")
    messages = spark.read.parquet(f"{out}/messages")
    submit.submission_summary(messages).write.parquet(f"{out}/summary")
    return messages


def _submission(spark, tables, topic=submit.DEFAULT_TOPIC):
    return submit.submit_probes(_t(spark, tables, "requests"), _t(spark, tables, "probe_lines"),
                                topic=topic)


def submission_rejections(spark: SparkSession, tables: str) -> DataFrame:
    """Requests that were not submitted, with the target error or bad probe record."""
    return _submission(spark, tables)[1]


def attach_headers(spark: SparkSession, tables: str) -> DataFrame:
    """The headers of each submitted message."""
    return _submission(spark, tables)[0].select("request_id", "message_index", "headers")


def submission_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per submitted request: topic, measurement id, messages and probes."""
    return submit.submission_summary(_submission(spark, tables)[0])


def write_probe_messages(spark: SparkSession, tables: str, topics: str = "probes") -> DataFrame:
    """Publish the submitted messages to a Parquet log and read the log back.

    The delivery records lie beside the log, at its path with ``-deliveries`` added.
    """
    path = new_work_dir(spark, "probe-log")
    deliveries = sinks.write_probe_messages(submit_probes(spark, tables), path, topics)
    deliveries.write.parquet(f"{path}-deliveries")
    return spark.read.parquet(path).select("topic", "request_id", "message_index", "key",
                                           "value", "headers")


# ------------------------------------------------------------------ dispatch

def _probe_messages(spark, tables, stream=False):
    return msg.read_probe_messages(spark, table_path(tables, "probe_messages"), stream=stream)


def read_probe_messages(spark: SparkSession, tables: str,
                        topics: str = msg.DEFAULT_PROBE_TOPICS) -> DataFrame:
    """The listed probe topics as one message table."""
    return msg.read_probe_messages(spark, table_path(tables, "probe_messages"), topics)


def merge_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """The two probe topics read as separate feeds and merged, repeats kept."""
    path = table_path(tables, "probe_messages")
    feeds = [msg.read_messages(spark, path, [t]).select("topic", "partition", "offset", "value")
             for t in ("probes", "probes-secondary")]
    return replies.merge_feeds(*feeds)


def address_messages(spark: SparkSession, tables: str, extra_agents=()) -> DataFrame:
    """(message, agent) pairs for agents named in a message's header keys."""
    agents = fleet.fleet_agents(_t(spark, tables, "instances"), extra_agents)
    return dispatch.address_messages(_probe_messages(spark, tables), agents)


def _routes(spark, tables):
    return dispatch.fleet_routes(normalized_instances(spark, tables),
                                 **_fleet_bound(spark, tables))


def _pairs(spark, tables, routes=None, **options):
    routes = _routes(spark, tables) if routes is None else routes
    return dispatch.dispatch_pairs(_probe_messages(spark, tables), None, routes=routes, **options)


def _counted_pairs(spark, tables, **options):
    return dispatch.with_filtered_counts(_pairs(spark, tables, probes=False, **options))


def extract_dispatch_metadata(spark: SparkSession, tables: str,
                              top_level_fallback: bool = True) -> DataFrame:
    """Per message and addressed fleet agent: source address and tracking fields."""
    agents = fleet.fleet_agents(normalized_instances(spark, tables)).select("agent_id").distinct()
    messages = _probe_messages(spark, tables).select(*dispatch.KEYS, "headers")
    pairs = dispatch.named_agents(messages).join(
        broadcast_if_small(agents, **_fleet_bound(spark, tables)), "agent_id")
    out = dispatch.with_dispatch_metadata(pairs, top_level_fallback)
    return out.select(*dispatch.KEYS, "agent_id", "src_ip", "measurement_id",
                      "end_of_measurement")


def decode_probe_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every probe message's probes, in order, with the decode error if any."""
    return dispatch.decode_probe_messages(_probe_messages(spark, tables))


def route_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The instance and source address each addressed message is routed to."""
    messages = _probe_messages(spark, tables).select(*dispatch.KEYS, "headers")
    return dispatch.routed_pairs(messages, _routes(spark, tables)).select(
        *dispatch.KEYS, "agent_id", "instance_id", "use_source_ip", "source_ip", "route_error")


def triage_messages(spark: SparkSession, tables: str) -> DataFrame:
    """One disposition per message and fleet agent."""
    return dispatch.triage(_pairs(spark, tables, all_agents=True, probes=False))


def dispatch_disposition_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Messages and probes per agent and disposition (not_addressed excluded)."""
    agents = normalized_instances(spark, tables).select("agent_id").distinct()
    return dispatch.disposition_counts(_pairs(spark, tables, probes=False),
                                       _probe_messages(spark, tables), agents)


def filter_ttl(spark: SparkSession, tables: str) -> DataFrame:
    """The TTL filter's verdict on every probe of an accepted message."""
    return dispatch.filter_ttl(dispatch.routed_probes(_pairs(spark, tables)))


def expand_packets(spark: SparkSession, tables: str) -> DataFrame:
    """Kept probes repeated per the instance's packets setting."""
    return dispatch.expand_packets(dispatch.routed_probes(_pairs(spark, tables))).select(
        "agent_id", *dispatch.KEYS, "seq", "packet")


def dispatch_probes(spark: SparkSession, tables: str) -> DataFrame:
    """The send plan, with dispositions and counters recorded beside it.

    Writes three tables into a fresh work folder: the plan, one disposition per message
    and agent with its probes and how many of them the TTL filter drops, and their sums per
    agent. Returns the plan read back. Nothing is kept in memory, however many agents a message
    names.
    """
    out = new_work_dir(spark, "dispatch")
    fleet_routes = _routes(spark, tables)
    plan = dispatch.send_plan(dispatch.routed_probes(_pairs(spark, tables, fleet_routes)))
    plan.write.parquet(f"{out}/plan")
    _counted_pairs(spark, tables, routes=fleet_routes, all_agents=True).select(
        *dispatch.KEYS, "agent_id", "disposition", "n_probes", "filtered_ttl_too_low",
        "filtered_ttl_too_high").write.parquet(f"{out}/dispositions")
    dispatch.dispatch_counters(spark.read.parquet(f"{out}/dispositions")).write.parquet(
        f"{out}/counters")
    return spark.read.schema(plan.schema).parquet(f"{out}/plan")


def sender_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Per agent: probes read and filtered, packets sent and failed."""
    counts = dispatch.dispatch_counters(_counted_pairs(spark, tables))
    return accounting.sender_counters(counts, _t(spark, tables, "send_outcomes"))


def sending_schedule(spark: SparkSession, tables: str) -> DataFrame:
    """When each agent will have sent the probe messages queued for it.

    The packets planned per message are stored first, so each message is decoded once.
    """
    path = new_work_dir(spark, "planned-packets")
    schedule.planned_packets(_counted_pairs(spark, tables)).write.parquet(path)
    return schedule.sending_schedule(spark.read.parquet(path), normalized_instances(spark, tables))


def track_measurements(spark: SparkSession, tables: str) -> DataFrame:
    """Progress after each tracked message, written as a progress table and read back."""
    out = new_work_dir(spark, "progress")
    accounting.track_measurements(_t(spark, tables, "batch_outcomes")).write.parquet(out)
    return spark.read.parquet(out)


def open_measurements(spark: SparkSession, tables: str) -> DataFrame:
    """Tracked measurements that never received an end flag."""
    return accounting.open_measurements(
        accounting.track_measurements(_t(spark, tables, "batch_outcomes")))


def outcome_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Batch outcomes against per-packet outcomes, per message and agent."""
    return accounting.outcome_reconciliation(_t(spark, tables, "batch_outcomes"),
                                             _t(spark, tables, "send_outcomes"))


# ------------------------------------------------------------------ publish

def _captures(spark, tables):
    return _t(spark, tables, "captures")


def filter_valid_replies(spark: SparkSession, tables: str) -> DataFrame:
    """Captured replies that pass their interface's integrity test."""
    return replies.filter_valid_replies(_captures(spark, tables),
                                        normalized_instances(spark, tables),
                                        **_fleet_bound(spark, tables))


def receiver_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Per agent: replies received, judged invalid, and capture errors."""
    return accounting.receiver_counters(replies.filter_valid_replies(
        _captures(spark, tables), normalized_instances(spark, tables), keep_invalid=True,
        **_fleet_bound(spark, tables)))


def encode_replies(spark: SparkSession, tables: str) -> DataFrame:
    """The wire frame of every captured reply, numbered in table order."""
    from hopframe.functions import scans
    caps = scans.with_row_number(
        _captures(spark, tables).where(F.col("capture_error").isNull()), "row_no")
    return replies.encode_replies(caps).select("row_no", "agent_id", "frame", "frame_bytes")


def pack_replies(spark: SparkSession, tables: str, max_bytes: int = replies.DEFAULT_MAX_BYTES,
                 wait_ms: int = replies.DEFAULT_WAIT_MS) -> DataFrame:
    """Captured replies' frames packed per agent and one-second bucket."""
    frames = replies.encode_replies(_captures(spark, tables).where(
        F.col("capture_error").isNull()))
    return replies.pack_replies(frames, max_bytes, wait_ms)


def _publish(captures: DataFrame, topic: str) -> str:
    """Encode, pack and write captured replies; returns the path of the message log.

    The delivery records lie beside the log, at the path with ``-deliveries`` added, and their
    counts per agent and status at the path with ``-counters``.
    """
    path = new_work_dir(captures.sparkSession, "reply-log")
    buckets = replies.pack_buckets(replies.encode_replies(captures))
    deliveries = sinks.write_reply_messages(replies.number_messages(buckets), path, topic)
    deliveries.write.parquet(f"{path}-deliveries")
    accounting.delivery_counters(captures.sparkSession.read.parquet(
        f"{path}-deliveries")).write.parquet(f"{path}-counters")
    return path


def write_reply_messages(spark: SparkSession, tables: str, topic: str = "replies") -> DataFrame:
    """Publish packed reply messages to a Parquet log and read it back."""
    path = _publish(_captures(spark, tables).where(F.col("capture_error").isNull()), topic)
    return spark.read.parquet(path).select("agent_id", "message_index", "key", "value", "topic")


def delivery_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Reply messages per agent and delivery status."""
    return accounting.delivery_counters(_t(spark, tables, "deliveries"))


def publish_replies(spark: SparkSession, tables: str, topic: str = "replies") -> DataFrame:
    """Validate, merge, encode and pack captured replies; write them to the reply topic.

    Returns the delivery counters of the run, per agent and status.
    """
    valid = replies.filter_valid_replies(_captures(spark, tables),
                                         normalized_instances(spark, tables),
                                         **_fleet_bound(spark, tables))
    path = _publish(replies.merge_feeds(valid), topic)
    return spark.read.parquet(f"{path}-counters")


# ------------------------------------------------------------------ ingest

def _reply_messages(spark, tables, stream=False):
    return msg.read_reply_messages(spark, table_path(tables, "reply_messages"), stream=stream)


def read_reply_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The reply topic as a message table."""
    return _reply_messages(spark, tables)


def decode_reply_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every reply frame of the reply topic as one typed row."""
    return replies.decode_reply_messages(_reply_messages(spark, tables))


def reply_decode_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Reply messages that could not be decoded to the end."""
    return replies.reply_decode_quarantine(_reply_messages(spark, tables))


def ingest_messages(spark: SparkSession, messages: DataFrame, out: str,
                    inserted_at_ns: int = INSERTED_AT_NS, as_of=None,
                    days: int = RETENTION_DAYS) -> DataFrame:
    """Decode reply messages into the stored table at ``out``/replies.

    Unreadable messages go to ``out``/quarantine with their reason; frames with a negative
    time to ``out``/rejected. Then the days that have passed retention ``as_of`` a date, by
    default the day of insertion, leave the table for ``out``/expired. Returns all rows written.
    """
    decoded = replies.decode_reply_stream(messages).persist()
    frames = decoded.where(F.col("frame_no").isNotNull())
    stored = replies.normalize_replies(frames, inserted_at_ns)
    sinks.write_replies(stored.where(F.col("time_received_ns") >= 0), f"{out}/replies")
    (decoded.where(F.col("frame_no").isNull())
     .select("topic", "partition", "offset", F.col("fault").alias("reason"), "frames_kept",
             "bad_bytes").write.parquet(f"{out}/quarantine"))
    (frames.where(F.col("timeReceivedNs") < 0)
     .select("topic", "partition", "offset", "frame_no", "timeReceivedNs", "agentId")
     .write.parquet(f"{out}/rejected"))
    decoded.unpersist()
    if as_of is None:
        as_of = dt.datetime.fromtimestamp(inserted_at_ns // 10**9, dt.timezone.utc).date()
    sinks.archive_expired_partitions(spark, f"{out}/replies", f"{out}/expired", as_of, days)
    return sinks.read_replies(spark, f"{out}/replies", f"{out}/expired")


def ingest_replies(spark: SparkSession, tables: str) -> DataFrame:
    """The reply topic decoded into the date-partitioned reply table, read back."""
    return ingest_messages(spark, _reply_messages(spark, tables),
                           new_work_dir(spark, "ingest"))


def _normalized(spark, tables):
    return replies.normalize_replies(_t(spark, tables, "raw_replies"), INSERTED_AT_NS)


def normalize_replies(spark: SparkSession, tables: str) -> DataFrame:
    """The decoded reply feed in the stored table's columns."""
    return _normalized(spark, tables)


def normalize_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Every address of the reply feed with family and display text."""
    return analysis.normalize_addresses(_t(spark, tables, "raw_replies"))


def store_raw_replies(spark: SparkSession, tables: str) -> DataFrame:
    """Append the normalized feed to a new stored table and read it back.

    Rows with a negative receive time are not stored; they are written to a rejected table
    beside it.
    """
    out = new_work_dir(spark, "store")
    norm = _normalized(spark, tables)
    sinks.write_replies(norm.where(F.col("time_received_ns") >= 0), f"{out}/replies")
    norm.where(F.col("time_received_ns") < 0).write.parquet(f"{out}/rejected")
    return sinks.read_replies(spark, f"{out}/replies")


def write_replies(spark: SparkSession, tables: str) -> DataFrame:
    """Write the normalized feed as a stored table; per date its rows and time range."""
    out = new_work_dir(spark, "replies")
    sinks.write_replies(_normalized(spark, tables), out)
    return (spark.read.parquet(out).groupBy("date")
            .agg(F.count("*").alias("n_rows"),
                 F.min("time_received_ns").alias("min_time_received_ns"),
                 F.max("time_received_ns").alias("max_time_received_ns")))


def apply_retention(spark: SparkSession, tables: str, as_of=RETENTION_AS_OF,
                    days: int = RETENTION_DAYS) -> DataFrame:
    """Rows kept by the retention as of ``as_of``, counted per date."""
    kept = sinks.apply_retention(_normalized(spark, tables), as_of, days)
    return kept.groupBy("date").agg(F.count("*").alias("n_rows"))


def drop_expired_partitions(spark: SparkSession, tables: str, as_of=RETENTION_AS_OF,
                            days: int = RETENTION_DAYS) -> DataFrame:
    """Store the feed, then delete its expired date partitions; one row per partition."""
    out = new_work_dir(spark, "retention")
    sinks.write_replies(_normalized(spark, tables), out)
    return sinks.drop_expired_partitions(spark, out, as_of, days)


# ------------------------------------------------------------------ analysis

def count_replies(spark: SparkSession, tables: str) -> DataFrame:
    """The number of replies in the feed."""
    return analysis.count_replies(_t(spark, tables, "raw_replies"))


def latest_replies(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ten most recently received replies, newest first."""
    return analysis.latest_replies(_normalized(spark, tables), n)


def preview_replies(spark: SparkSession, tables: str, n: int = 3) -> DataFrame:
    """Three replies' agent, probe destination and probe TTL."""
    return analysis.preview_replies(_normalized(spark, tables), n)


def daily_reply_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day and agent: replies, distinct destinations, receive-time range."""
    return analysis.daily_reply_counts(_normalized(spark, tables))


def distinct_replies(spark: SparkSession, tables: str) -> DataFrame:
    """Exact repeated replies collapsed, with their copy counts."""
    return analysis.distinct_replies(_t(spark, tables, "raw_replies"))


def traceroute_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Each flow's hop-by-hop path."""
    return analysis.traceroute_paths(_t(spark, tables, "raw_replies"))


def ip_links(spark: SparkSession, tables: str) -> DataFrame:
    """Router-level links between consecutive hops."""
    return analysis.ip_links(_t(spark, tables, "raw_replies"))


def rtt_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate RTT percentiles per day and agent."""
    return analysis.rtt_quantiles(_normalized(spark, tables))


def approx_distinct_destinations(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct probe destinations per agent."""
    return analysis.approx_distinct_destinations(_t(spark, tables, "raw_replies"))


def probe_reply_match(spark: SparkSession, tables: str) -> DataFrame:
    """Dispatched probes matched to the replies that quote them."""
    pairs = _pairs(spark, tables)
    probes = dispatch.kept_probes(dispatch.routed_probes(pairs)).select(
        "agent_id", "packets", "probe.*")
    return analysis.probe_reply_match(probes, _t(spark, tables, "raw_replies"))


def _traced(spark, tables):
    """The traced replies in the stored table's columns, without those that are not stored."""
    raw = _t(spark, tables, "traced_replies")
    return replies.normalize_replies(raw, INSERTED_AT_NS).where(F.col("time_received_ns") >= 0)


def hop_rtt_changes(spark: SparkSession, tables: str, threshold: int = 100) -> DataFrame:
    """Days on which a hop's smallest round-trip time moved by more than 10 ms."""
    return routes.hop_rtt_changes(_traced(spark, tables), threshold)


def route_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Router addresses that appeared and disappeared at each hop since it last replied."""
    return routes.route_changes(_traced(spark, tables))


def load_balanced_hops(spark: SparkSession, tables: str) -> DataFrame:
    """Hops at which several routers share the load, by flow or by packet."""
    return routes.load_balanced_hops(_traced(spark, tables))


def mpls_tunnels(spark: SparkSession, tables: str) -> DataFrame:
    """The MPLS tunnels that traced flows cross, with the routers in and around them."""
    return routes.mpls_tunnels(_traced(spark, tables))


def next_round_probes(spark: SparkSession, tables: str, alpha: float = 0.05) -> DataFrame:
    """Probes that the next round of multipath tracing needs to find further routers.

    Writes them into a fresh work folder as the table ``probes`` and, in ``files``, as one probe
    file for each agent. Returns the table read back.
    """
    out = new_work_dir(spark, "next-round")
    routes.next_round_probes(_traced(spark, tables), alpha).write.parquet(f"{out}/probes")
    probes = spark.read.parquet(f"{out}/probes")
    probe_files.write_probe_files(probes, f"{out}/files")
    return probes


def _campaign_probes(spark, tables):
    path = new_work_dir(spark, "campaign-probes")
    probe_files.read_probe_files(_t(spark, tables, "campaign_lines")).write.parquet(path)
    return spark.read.parquet(path)


def measurement_results(spark: SparkSession, tables: str) -> DataFrame:
    """What each submitted campaign brought back, per request and agent."""
    return routes.measurement_results(_t(spark, tables, "campaigns"),
                                      _campaign_probes(spark, tables), _traced(spark, tables))


def destination_outages(spark: SparkSession, tables: str) -> DataFrame:
    """Times during which a destination that used to answer an agent's campaigns did not."""
    return routes.destination_outages(_t(spark, tables, "campaigns"),
                                      _campaign_probes(spark, tables), _traced(spark, tables))
