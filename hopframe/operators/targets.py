"""Target lists of submissions: ``name:ipv4,name:[ipv6],...``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopframe.functions import addresses

_TRIM = r"(?U)^\s+|\s+$"


def _trim(c):
    return F.regexp_replace(c, _TRIM, "")


def parse_target_items(requests: DataFrame) -> DataFrame:
    """One row per list item: (request_id, measurement_id, position, agent_id, src_ip, error).

    The list is trimmed and split on ','; each item is trimmed. An item with '[' takes the
    name before the first '[' (trailing colons removed) and the address up to the first ']'
    after it, untrimmed; other items split on ':' into exactly two trimmed parts.
    """
    df = requests.select("request_id", "measurement_id",
                         _trim(F.col("agents")).alias("_hf_list"))
    df = df.select("request_id", "measurement_id", "_hf_list",
                   F.posexplode_outer(F.when(F.col("_hf_list") != "",
                                             F.split("_hf_list", ",", -1)))
                   .alias("position", "_hf_raw"))
    item = _trim(F.col("_hf_raw"))
    df = df.withColumn("_hf_item", item)
    it = F.col("_hf_item")
    bracket = F.instr(it, "[")
    after = F.expr("substr(_hf_item, instr(_hf_item, '[') + 1)")
    has_close = F.instr(after, "]") > 0
    parts = F.split(it, ":", -1)
    df = df.withColumn(
        "agent_id",
        F.when(bracket > 0, F.regexp_replace(F.substring_index(it, "[", 1), r":+\z", ""))
        .otherwise(_trim(F.try_element_at(parts, F.lit(1)))))
    df = df.withColumn(
        "src_ip",
        F.when(bracket > 0, F.when(has_close, F.substring_index(after, "]", 1)))
        .otherwise(_trim(F.try_element_at(parts, F.lit(2)))))
    error = (F.when(F.col("_hf_list") == "", F.lit("no_agents"))
             .when(it == "", F.lit("empty_item"))
             .when((bracket > 0) & ~has_close, F.lit("unclosed_bracket"))
             .when((bracket == 0) & (F.size(parts) != 2), F.lit("bad_format"))
             .when(F.col("agent_id") == "", F.lit("empty_name"))
             .when(F.col("src_ip") == "", F.lit("empty_address"))
             .when(~addresses.is_address_text(F.col("src_ip")), F.lit("invalid_address")))
    return df.select("request_id", "measurement_id", F.col("position").cast("int"),
                     "agent_id", "src_ip", error.alias("error"))


def expand_targets(requests: DataFrame) -> DataFrame:
    """Ordered targets per request, each carrying the request's measurement id.

    The first failing item rejects the whole request: it then has one row with position,
    agent_id and src_ip NULL and the item's error. Repeated agents stay.
    """
    items = parse_target_items(requests)
    first_error = (items.groupBy("request_id")
                   .agg(F.min(F.when(F.col("error").isNotNull(),
                                     F.struct("position", "error"))).alias("_hf_first")))
    joined = items.join(first_error, on="request_id", how="left")
    ok = joined.where(F.col("_hf_first").isNull()).select(
        "request_id", "measurement_id", "position", "agent_id", "src_ip",
        F.lit(None).cast("string").alias("error"))
    rejected = (joined.where(F.col("_hf_first").isNotNull())
                .groupBy("request_id", "measurement_id")
                .agg(F.first("_hf_first").alias("_hf_first"))
                .select("request_id", "measurement_id",
                        F.lit(None).cast("int").alias("position"),
                        F.lit(None).cast("string").alias("agent_id"),
                        F.lit(None).cast("string").alias("src_ip"),
                        F.col("_hf_first.error").alias("error")))
    return ok.unionByName(rejected)


def validate_sources(targets: DataFrame, instances: DataFrame) -> DataFrame:
    """Verdict of every valid target's source address against each instance of its agent."""
    valid = targets.where(F.col("error").isNull())
    inst = instances.select("agent_id", F.col("position").alias("instance_position"),
                            "src_ipv4_prefix", "src_ipv6_prefix")
    joined = valid.join(inst, on="agent_id", how="inner")
    checked = addresses.with_source_verdict(joined, "src_ip", "src_ipv4_prefix",
                                            "src_ipv6_prefix")
    return checked.select("request_id", "position", "agent_id", "instance_position", "src_ip",
                          "verdict")
