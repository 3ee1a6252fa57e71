"""The fleet dimension: agent instances (prober configurations) and their interfaces."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Defaults applied to zero, empty or missing instance settings.
DEFAULT_BATCH_SIZE = 100
DEFAULT_INSTANCE_ID = 0
DEFAULT_PACKETS = 1
DEFAULT_PROBING_RATE = 100
DEFAULT_RATE_LIMITING_METHOD = "auto"

NORMALIZED_COLUMNS = [
    "agent_id", "position", "instance_id", "batch_size", "packets", "probing_rate",
    "rate_limiting_method", "dry_run", "integrity_check", "min_ttl", "max_ttl", "interface",
    "src_ipv4_prefix", "src_ipv6_prefix", "is_primary",
]


def _positive_or(c: str, default: int):
    return F.when(F.col(c).isNull() | (F.col(c) == 0), F.lit(default).cast("long")).otherwise(
        F.col(c).cast("long"))


def fleet_agents(instances: DataFrame, extra_agents: Iterable[str] = ()) -> DataFrame:
    """Distinct agent ids of the instance table plus extra fleet agents without a row."""
    agents = instances.select("agent_id").where(F.col("agent_id").isNotNull()).distinct()
    extra = list(dict.fromkeys(extra_agents))
    if extra:
        spark = instances.sparkSession
        extra_df = spark.createDataFrame([(a,) for a in extra], "agent_id string")
        agents = agents.unionByName(extra_df).distinct()
    return agents


def normalize_instances(instances: DataFrame, extra_agents: Iterable[str] = ()) -> DataFrame:
    """Fill defaults, add a default instance for agents without one, mark primary rows.

    Zero or NULL batch_size, packets and probing_rate take their defaults; a NULL or empty
    rate limiting method becomes 'auto' and other values are lower-cased; a NULL instance id
    is 0 and NULL flags are false. TTL bounds, interface and prefixes stay as given (NULL
    means no bound or no prefix). ``is_primary`` marks the lowest position per (agent_id,
    instance_id): that row's TTL bounds and packets apply to the instance.
    """
    rows = instances.dropDuplicates()
    norm = rows.select(
        "agent_id",
        F.col("position").cast("int").alias("position"),
        F.coalesce(F.col("instance_id"), F.lit(DEFAULT_INSTANCE_ID)).cast("int")
        .alias("instance_id"),
        _positive_or("batch_size", DEFAULT_BATCH_SIZE).alias("batch_size"),
        _positive_or("packets", DEFAULT_PACKETS).alias("packets"),
        _positive_or("probing_rate", DEFAULT_PROBING_RATE).alias("probing_rate"),
        F.when(F.col("rate_limiting_method").isNull() | (F.col("rate_limiting_method") == ""),
               F.lit(DEFAULT_RATE_LIMITING_METHOD))
        .otherwise(F.lower("rate_limiting_method")).alias("rate_limiting_method"),
        F.coalesce(F.col("dry_run"), F.lit(False)).alias("dry_run"),
        F.coalesce(F.col("integrity_check"), F.lit(False)).alias("integrity_check"),
        F.col("min_ttl").cast("int").alias("min_ttl"),
        F.col("max_ttl").cast("int").alias("max_ttl"),
        "interface", "src_ipv4_prefix", "src_ipv6_prefix",
    )
    missing = fleet_agents(rows, extra_agents).join(
        rows.select("agent_id").distinct(), on="agent_id", how="left_anti")
    defaults = missing.select(
        "agent_id",
        F.lit(0).alias("position"),
        F.lit(DEFAULT_INSTANCE_ID).alias("instance_id"),
        F.lit(DEFAULT_BATCH_SIZE).cast("long").alias("batch_size"),
        F.lit(DEFAULT_PACKETS).cast("long").alias("packets"),
        F.lit(DEFAULT_PROBING_RATE).cast("long").alias("probing_rate"),
        F.lit(DEFAULT_RATE_LIMITING_METHOD).alias("rate_limiting_method"),
        F.lit(False).alias("dry_run"),
        F.lit(False).alias("integrity_check"),
        F.lit(None).cast(T.IntegerType()).alias("min_ttl"),
        F.lit(None).cast(T.IntegerType()).alias("max_ttl"),
        F.lit(None).cast(T.StringType()).alias("interface"),
        F.lit(None).cast(T.StringType()).alias("src_ipv4_prefix"),
        F.lit(None).cast(T.StringType()).alias("src_ipv6_prefix"),
    )
    first = Window.partitionBy("agent_id", "instance_id").orderBy("position")
    return (norm.unionByName(defaults)
            .withColumn("is_primary", F.row_number().over(first) == 1)
            .select(*NORMALIZED_COLUMNS))


def group_interfaces(normalized: DataFrame) -> DataFrame:
    """Per agent and interface: instance ids in position order and the first one's check."""
    return (normalized.groupBy("agent_id", "interface")
            .agg(F.sort_array(F.collect_list(F.struct("position", "instance_id")))
                 .alias("_hf_ids"),
                 F.min_by("integrity_check", "position").alias("integrity_check"))
            .select("agent_id", "interface",
                    F.transform("_hf_ids", lambda s: s["instance_id"]).alias("instance_ids"),
                    "integrity_check"))
