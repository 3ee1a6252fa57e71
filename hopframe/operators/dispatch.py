"""Dispatch: probe messages are addressed, decoded, routed, TTL-filtered and repeated.

Messages that name no agent of the fleet are left out first. The others are decoded once in an
Arrow task, exploded into (message, agent) rows and joined with the fleet's routes. The route is
the first match among an agent's instances in list order, found with a higher-order ``filter``,
so everything also runs unchanged on a stream. Triage and counters read how many probes a
message has by TTL and never build them.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hopframe import schemas
from hopframe.functions import addresses, wire
from hopframe.operators.replies import _binary_views
from hopframe.session import broadcast_if_small

KEYS = ["topic", "partition", "offset"]
DISPOSITIONS = ["null_payload", "not_addressed", "decode_error", "no_probes", "unroutable",
                "accepted"]


# --------------------------------------------------------------------------- addressing

def address_messages(messages: DataFrame, agents: DataFrame) -> DataFrame:
    """(message, agent) pairs where some header key equals the agent id exactly, once each.

    Messages with a NULL value are still addressed; messages naming no agent give no row.
    """
    keys = messages.select(*KEYS, F.explode(F.array_distinct("headers.key")).alias("agent_id"))
    return keys.join(broadcast_if_small(agents.select("agent_id").distinct()), on="agent_id",
                     how="inner").select(*KEYS, "agent_id")


def named_agents(messages: DataFrame) -> DataFrame:
    """One row per message and distinct header key; a join with the fleet leaves its agents."""
    return messages.withColumn("agent_id", F.explode(F.array_distinct("headers.key")))


# --------------------------------------------------------------------------- decoding

PROBES_TYPE = T.ArrayType(schemas.PROBE)


TTL_VALUES = 256
# Messages are decoded in blocks of at most so many rows and, beyond one message, payload bytes.
BLOCK_ROWS, BLOCK_BYTES = 512, 1 << 20


def message_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into small blocks, so that memory does not depend on the batches' size."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("value")), 0).to_numpy(
            zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            full = int(np.searchsorted(ends, before + BLOCK_BYTES, "right"))
            stop = max(start + 1, min(start + BLOCK_ROWS, full))
            yield batch.slice(start, stop - start)
            start = stop


def _decode_probe_batches(out_schema: pa.Schema, keep: list[str], with_probes: bool):
    def run(batches):
        for batch in message_blocks(batches):
            errors, chunks = [], []
            none = np.zeros((0, wire.PROBE_FRAME_BYTES), dtype=np.uint8)
            for buf in _binary_views(batch.column("value")):
                frames, err = (none, None) if buf is None else wire.decode_probe_payload(buf)
                errors.append(err)
                chunks.append(frames)
            counts = np.array([len(c) for c in chunks], dtype=np.int32)
            frames = np.concatenate([none, *chunks])
            arrays = [batch.column(c) for c in keep]
            if with_probes:
                offsets = np.append(np.int32(0), np.cumsum(counts, dtype=np.int32))
                arrays.append(pa.ListArray.from_arrays(pa.array(offsets), _probe_array(
                    frames, list(out_schema.field("probes").type.value_type))))
            else:
                row = np.repeat(np.arange(len(counts)), counts)
                found = np.bincount(row * TTL_VALUES + frames[:, wire.PROBE_TTL_AT],
                                    minlength=len(counts) * TTL_VALUES)
                below = np.zeros((len(counts), TTL_VALUES + 1), dtype=np.int32)
                np.cumsum(found.reshape(-1, TTL_VALUES), axis=1, out=below[:, 1:])
                arrays.append(pa.ListArray.from_arrays(
                    pa.array(np.arange(len(counts) + 1, dtype=np.int32) * (TTL_VALUES + 1)),
                    pa.array(below.reshape(-1))))
            arrays += [pa.array(counts), pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)

    return run


def _probe_array(frames: np.ndarray, fields: list[pa.Field]) -> pa.Array:
    cols = wire.probe_columns(frames)
    return pa.StructArray.from_arrays(
        [wire.binary_array(cols["dst_addr"], 16, len(frames)), pa.array(cols["src_port"]),
         pa.array(cols["dst_port"]), pa.array(cols["ttl"]), wire.protocol_array(cols["code"])],
        fields=fields)


def with_decoded_probes(messages: DataFrame, probes: bool = True) -> DataFrame:
    """Replace ``value`` by ``probes``, ``n_probes`` and ``decode_error``.

    Frames are read in order. A whole frame with a bad layout ('bad_frame') or protocol
    ('bad_protocol', TCP or an unknown code) rejects the message: no probes. A tail shorter
    than the frame it starts ('truncated') keeps the whole frames before it. NULL values have
    no probes.

    Without ``probes``, messages are checked and counted alike but no probe is built. Instead,
    ``ttl_below`` has, for each TTL from 0 to 256, the number of probes with a lower one.
    """
    keep = [f for f in messages.schema.fields if f.name != "value"]
    read = (T.StructField("probes", PROBES_TYPE) if probes else
            T.StructField("ttl_below", T.ArrayType(T.IntegerType())))
    spark_schema = T.StructType([*keep, read, T.StructField("n_probes", T.IntegerType()),
                                 T.StructField("decode_error", T.StringType())])
    return messages.mapInArrow(_decode_probe_batches(
        to_arrow_schema(spark_schema), [f.name for f in keep], probes), spark_schema)


def decode_probe_messages(messages: DataFrame) -> DataFrame:
    """One row per message with a non-NULL value: its probes in order, count and error."""
    decoded = with_decoded_probes(messages.where(F.col("value").isNotNull())
                                  .select(*KEYS, "value"))
    return decoded.select(*KEYS, "probes", "n_probes", F.col("decode_error").alias("error"))


# --------------------------------------------------------------------------- metadata

_TRUE = bytes("true", "utf-8")


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _agent_fields(values) -> tuple:
    """src_ip, measurement_id, end_of_measurement and whether the last two were given."""
    src_ip, tracked = None, (None, None, False)
    for raw in values:
        try:
            parsed = json.loads(bytes(raw).decode(), parse_constant=_refuse)
            if b"\\u" in raw:
                # Half of a surrogate pair is no text.
                json.dumps(parsed, ensure_ascii=False).encode()
        except (TypeError, ValueError, RecursionError):
            continue
        fields = parsed if isinstance(parsed, dict) else {}
        src_ip = fields.get("src_ip")
        src_ip = src_ip if isinstance(src_ip, str) else None
        name, end = fields.get("measurement_id"), fields.get("end_of_measurement")
        if isinstance(name, str) and isinstance(end, bool):
            tracked = name, end, True
    return src_ip, *tracked


AGENT_FIELDS = T.StructType([
    T.StructField("src_ip", T.StringType()), T.StructField("measurement_id", T.StringType()),
    T.StructField("end_of_measurement", T.BooleanType()), T.StructField("given", T.BooleanType())])


@F.pandas_udf(AGENT_FIELDS)
def _agent_headers(values: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_agent_fields(v) for v in values], dtype=object,
                        columns=AGENT_FIELDS.fieldNames())


def with_dispatch_metadata(pairs: DataFrame, top_level_fallback: bool = True) -> DataFrame:
    """Add src_ip, measurement_id and end_of_measurement from the agent's own headers.

    The headers whose key equals the pair's agent are scanned in order. A value that is
    valid UTF-8 and valid JSON sets src_ip to its string field ``src_ip`` (NULL if absent
    or not a string). Tracking fields come from the last such header having both a string
    ``measurement_id`` and a boolean ``end_of_measurement``. With ``top_level_fallback``,
    when the JSON gives no tracking fields the top-level ``measurement_id`` (UTF-8 text) and
    ``end_of_measurement`` ('true' is true, any other value false) headers are used.
    Of repeated keys in an object, the last one holds.
    """
    own = F.filter(F.coalesce("headers", F.array().cast(T.ArrayType(schemas.HEADER))),
                   lambda h: h["key"] == F.col("agent_id"))
    df = pairs.withColumn("_hf_json", _agent_headers(F.transform(own, lambda h: h["value"])))
    mid, eom = F.col("_hf_json.measurement_id"), F.col("_hf_json.end_of_measurement")
    if top_level_fallback:
        headers = F.coalesce("headers", F.array().cast(T.ArrayType(schemas.HEADER)))
        top_mid = F.try_element_at(F.filter(headers, lambda h: h["key"] == "measurement_id"),
                                   F.lit(-1))["value"]
        top_eom = F.try_element_at(F.filter(headers,
                                            lambda h: h["key"] == "end_of_measurement"),
                                   F.lit(-1))["value"]
        has = F.col("_hf_json.given")
        mid = F.when(has, mid).otherwise(
            F.when(F.is_valid_utf8(top_mid.cast("string")), top_mid.cast("string")))
        eom = F.when(has, eom).otherwise(
            F.when(top_eom.isNotNull(), top_eom == F.lit(_TRUE)))
    return df.withColumns({"src_ip": F.col("_hf_json.src_ip"), "measurement_id": mid,
                           "end_of_measurement": eom}).drop("_hf_json")


# --------------------------------------------------------------------------- routing

ROUTE_FIELDS = ["position", "instance_id", "p4_given", "p4_ok", "p4_hex", "p4_len",
                "p6_given", "p6_ok", "p6_hex", "p6_len", "min_ttl", "max_ttl", "packets"]


def instance_routes(normalized: DataFrame) -> DataFrame:
    """Per agent, its instances in position order with parsed prefixes.

    Each entry carries the TTL bounds and packets of the primary row of its instance id,
    which are the settings that apply when a message is routed to that instance.
    """
    inst = addresses.with_prefix_columns(normalized, "src_ipv4_prefix", "src_ipv6_prefix", "p")
    primary = normalized.where("is_primary").select("agent_id", "instance_id", "min_ttl",
                                                    "max_ttl", "packets")
    inst = inst.drop("min_ttl", "max_ttl", "packets").join(
        primary, on=["agent_id", "instance_id"], how="left")
    return inst.groupBy("agent_id").agg(
        F.sort_array(F.collect_list(F.struct(*ROUTE_FIELDS))).alias("_hf_routes"))


def with_route(pairs: DataFrame, routes: DataFrame) -> DataFrame:
    """Add instance_id, use_source_ip, source_ip, route_error and the instance settings.

    ``routes`` is ``instance_routes`` output; rows whose agent it lacks are dropped.

    (1) With a src_ip, the first instance in list order whose prefix of the address's own
    family is valid and contains it; the address is used. (2) Else the first instance with
    no prefix at all; no address is used. (3) Else 'outside_prefix' when an address was
    given, 'no_address' when not. This is first match, not longest prefix.
    """
    df = pairs.join(routes, on="agent_id", how="inner")
    df = addresses.with_ip_hex(df, "src_ip", "_hf_src")
    h4, h6 = F.col("_hf_src_hex4"), F.col("_hf_src_hex6")

    def contains(i):
        in4 = h4.isNotNull() & i["p4_ok"] & addresses.hex_prefix_match(h4, i["p4_hex"],
                                                                         i["p4_len"])
        in6 = h6.isNotNull() & i["p6_ok"] & addresses.hex_prefix_match(h6, i["p6_hex"],
                                                                         i["p6_len"])
        return F.coalesce(in4, F.lit(False)) | F.coalesce(in6, F.lit(False))

    routes_col = F.coalesce(F.col("_hf_routes"),
                            F.array().cast(routes.schema["_hf_routes"].dataType))
    match = F.when(F.col("src_ip").isNotNull(), F.try_element_at(
        F.filter(routes_col, contains), F.lit(1)))
    fallback = F.try_element_at(
        F.filter(routes_col, lambda i: ~i["p4_given"] & ~i["p6_given"]), F.lit(1))
    # Exploding this one struct keeps Spark from copying its long expression into each column
    # and filter that uses it, which took seconds to compile.
    df = df.withColumn("_hf_route", F.explode(F.array(F.struct(
        match.alias("match"), fallback.alias("fallback")))))
    matched = F.col("_hf_route.match").isNotNull()
    df = df.withColumn("_hf_chosen", F.coalesce("_hf_route.match", "_hf_route.fallback"))
    c = F.col("_hf_chosen")
    return (df.withColumn("instance_id", c["instance_id"])
            .withColumn("use_source_ip", F.when(c.isNotNull(), matched))
            .withColumn("source_ip", F.when(matched, F.col("src_ip")))
            .withColumn("route_error", F.when(c.isNull(), F.when(
                F.col("src_ip").isNotNull(), F.lit("outside_prefix")).otherwise(
                F.lit("no_address"))))
            .withColumn("min_ttl", c["min_ttl"])
            .withColumn("max_ttl", c["max_ttl"])
            .withColumn("packets", c["packets"])
            .drop("_hf_routes", "_hf_src_hex4", "_hf_src_hex6", "_hf_route", "_hf_chosen"))


# --------------------------------------------------------------------------- pipeline

def fleet_routes(normalized: DataFrame, bound: DataFrame | None = None,
                 extra_rows: int = 0) -> DataFrame:
    """One row of routes per fleet agent, cached; broadcast if few, else joined by a shuffle.

    The size check counts ``bound`` plus ``extra_rows`` when given (the stored instance table
    and the extra fleet agents, which bound the number of agents), else the routes.
    """
    return broadcast_if_small(instance_routes(normalized).cache(), bound=bound,
                              extra_rows=extra_rows)


def routed_pairs(messages: DataFrame, routes: DataFrame,
                 top_level_fallback: bool = True) -> DataFrame:
    """One row per message and fleet agent that it names, with metadata and route.

    Only ``headers`` are read; the other columns are carried along.
    """
    return with_route(with_dispatch_metadata(named_agents(messages), top_level_fallback), routes)


def decode_addressed(messages: DataFrame, routes: DataFrame, probes: bool = True) -> DataFrame:
    """Messages that name an agent of the fleet, decoded by ``with_decoded_probes``."""
    messages = messages.select(*KEYS, "timestamp", "value", "headers").withColumn(
        "value_null", F.col("value").isNull())
    return with_decoded_probes(messages.where(F.arrays_overlap(_named(), _fleet(routes))), probes)


def _named() -> Column:
    return F.coalesce(F.col("headers.key"), F.array().cast("array<string>"))


def _fleet(routes: DataFrame) -> Column:
    return routes.agg(F.collect_list("agent_id")).scalar()


def dispatch_pairs(messages: DataFrame, normalized: DataFrame | None, all_agents: bool = False,
                   top_level_fallback: bool = True, routes: DataFrame | None = None,
                   probes: bool = True) -> DataFrame:
    """One row per (message, agent) with metadata, decoded probes, route and disposition.

    Only the agents a message addresses get a row; with ``all_agents`` the rest of the fleet
    gets rows that hold no more than the disposition (the full triage). Dispositions, first
    that applies: null_payload, not_addressed, decode_error, no_probes, unroutable, accepted.
    ``routes`` is the result of ``fleet_routes`` when already built; ``normalized`` is not needed
    then. Without ``probes``, rows have the counts ``ttl_below`` instead.
    """
    routes = fleet_routes(normalized) if routes is None else routes
    pairs = routed_pairs(decode_addressed(messages, routes, probes), routes, top_level_fallback)
    decode_failed = F.coalesce(F.col("decode_error").isin("bad_protocol", "bad_frame"),
                               F.lit(False))
    disposition = (F.when(F.col("value_null"), F.lit("null_payload"))
                   .when(decode_failed, F.lit("decode_error"))
                   .when(F.col("n_probes") == 0, F.lit("no_probes"))
                   .when(F.col("route_error").isNotNull(), F.lit("unroutable"))
                   .otherwise(F.lit("accepted")))
    pairs = (pairs.withColumn("disposition", disposition)
             .withColumn("n_probes", F.when(~F.col("value_null") & ~decode_failed,
                                            F.col("n_probes")).otherwise(F.lit(0))))
    if not all_agents:
        return pairs
    others = messages.select(*KEYS, F.col("value").isNull().alias("value_null"), F.explode(
        F.array_except(_fleet(routes), _named())).alias("agent_id"))
    return pairs.unionByName(others.withColumns({
        "disposition": F.when(F.col("value_null"), F.lit("null_payload")).otherwise(
            F.lit("not_addressed")), "n_probes": F.lit(0)}), allowMissingColumns=True)


def triage(pairs: DataFrame) -> DataFrame:
    """One disposition per message and agent, with the number of probes decoded."""
    return pairs.select(*KEYS, "agent_id", "disposition", F.col("n_probes").cast("int"))


def routed_probes(pairs: DataFrame) -> DataFrame:
    """Probes of accepted messages with their position ``seq`` and TTL filter reason.

    filter_reason: 'ttl_too_low' if min_ttl is set and ttl < min_ttl, else 'ttl_too_high'
    if max_ttl is set and ttl > max_ttl, else NULL (kept). Bounds are inclusive.
    """
    accepted = pairs.where(F.col("disposition") == "accepted")
    probes = accepted.select(
        "agent_id", *KEYS, "instance_id", "source_ip", "measurement_id", "end_of_measurement",
        "min_ttl", "max_ttl", "packets",
        F.posexplode("probes").alias("seq", "probe"))
    ttl = F.col("probe.ttl")
    reason = (F.when(F.col("min_ttl").isNotNull() & (ttl < F.col("min_ttl")),
                     F.lit("ttl_too_low"))
              .when(F.col("max_ttl").isNotNull() & (ttl > F.col("max_ttl")),
                    F.lit("ttl_too_high")))
    return (probes.withColumn("seq", F.col("seq").cast("long"))
            .withColumn("filter_reason", reason))


def filter_ttl(probes: DataFrame) -> DataFrame:
    """The TTL filter's verdict per routed probe."""
    return probes.select("agent_id", *KEYS, "seq", F.col("probe.ttl").alias("ttl"),
                         "filter_reason")


def kept_probes(probes: DataFrame) -> DataFrame:
    """Probes that pass the TTL filter, with the number of ``packets`` to send, at least one."""
    return probes.where(F.col("filter_reason").isNull()).withColumn(
        "packets", F.greatest(F.col("packets"), F.lit(1)))


def expand_packets(probes: DataFrame) -> DataFrame:
    """Kept probes repeated ``packets`` times, back to back, numbered from 1."""
    return kept_probes(probes).withColumn("packet", F.explode(F.sequence(
        F.lit(1), F.col("packets").cast("int"))))


def send_plan(probes: DataFrame) -> DataFrame:
    """The send plan: one row per packet to send."""
    return expand_packets(probes).select(
        "agent_id", *KEYS, "instance_id", "source_ip", "measurement_id", "end_of_measurement",
        "seq", "packet", "probe.dst_addr", "probe.src_port", "probe.dst_port", "probe.ttl",
        "probe.protocol")


def with_filtered_counts(pairs: DataFrame) -> DataFrame:
    """Add how many of a message's probes have a TTL below and above its instance's bounds.

    ``pairs`` is ``dispatch_pairs`` made without probes: both are read from ``ttl_below``, so there
    is never a row per probe.
    """
    def below(ttl: Column) -> Column:
        return F.element_at("ttl_below", F.greatest(F.lit(0), F.least(ttl, F.lit(TTL_VALUES))) + 1)

    lowest = F.coalesce("min_ttl", F.lit(0))
    too_high = F.when(F.col("max_ttl").isNotNull(), F.col("n_probes") - below(
        F.greatest(F.col("max_ttl") + 1, lowest))).otherwise(0)
    return pairs.withColumns({"filtered_ttl_too_low": below(lowest),
                              "filtered_ttl_too_high": too_high})


def dispatch_counters(counted: DataFrame) -> DataFrame:
    """Per agent: probes read from accepted messages and probes filtered by reason.

    ``counted`` is the result of ``with_filtered_counts``.
    """
    return counted.where(F.col("disposition") == "accepted").groupBy("agent_id").agg(
        F.sum("n_probes").alias("probes_read"),
        *[F.sum(c).alias(c) for c in ("filtered_ttl_too_low", "filtered_ttl_too_high")])


def disposition_counts(pairs: DataFrame, messages: DataFrame, agents: DataFrame) -> DataFrame:
    """Messages and probes per agent and disposition, not_addressed excluded.

    A message without a payload counts for every agent of the fleet, so those are counted
    once and the number is given to each agent.
    """
    counts = (pairs.where(~F.col("disposition").isin("not_addressed", "null_payload"))
              .groupBy("agent_id", "disposition")
              .agg(F.count("*").alias("n_messages"), F.sum("n_probes").cast("long")
                   .alias("n_probes")))
    empty = messages.agg(F.count_if(F.col("value").isNull())).scalar()
    return counts.unionByName(agents.select(
        "agent_id", F.lit("null_payload").alias("disposition"), empty.alias("n_messages"),
        F.lit(0).cast("long").alias("n_probes")).where(F.col("n_messages") > 0))


def extra_fleet(spark, names: Iterable[str]) -> DataFrame:
    """A DataFrame of extra agent ids (fleet members that may have no instance row)."""
    return spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "agent_id string")
