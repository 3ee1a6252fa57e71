"""Session helpers: shared work folders, size-checked broadcasts."""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (the fleet, per-request targets) are broadcast only below this row count;
# above it the join falls back to a shuffle join that Spark plans itself.
BROADCAST_MAX_ROWS = 200_000


@lru_cache(maxsize=1)
def _local_dir() -> str:
    return tempfile.mkdtemp(prefix="hopframe-")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Where
    neither is set, a session in local mode, which has no other machines, uses a temporary
    folder; on a cluster that would lose data with an executor, so there it is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        path = _local_dir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/hopframe/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once, with its partitions kept as they are in the shared folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       bound: DataFrame | None = None, extra_rows: int = 0) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is within ``max_rows``.

    Used for dimension tables whose size is bounded by configuration (instances, targets).
    ``bound`` is a stored table with at least as many rows as ``df`` has (minus
    ``extra_rows``), such as the requests table for a per-request summary; counting it reads
    file metadata instead of running the pipeline behind ``df`` a second time. Beyond the
    bound the DataFrame is returned unchanged and Spark picks a shuffle join.
    """
    n = (df if bound is None else bound).count() + extra_rows
    return F.broadcast(df) if n <= max_rows else df
