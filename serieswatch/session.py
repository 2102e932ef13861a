"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows.  Dimension
# tables above it (for example the series registry of a very large fleet) are
# joined with a shuffle instead, where adaptive execution splits hot keys.
MAX_BROADCAST_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints and intermediate tables go here, so that they survive
    the loss of an executor.  Raises when no folder is configured.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")


def work_path(spark: SparkSession, *names: str) -> str:
    """A fresh path under the shared folder, unique to this call."""
    return "/".join([shared_dir(spark), "serieswatch", *names, uuid.uuid4().hex])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's reliable checkpoints at the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Writing a checkpoint runs a second job over the same rows, so the frame
    is persisted (memory, then disk) for that job and released afterwards;
    the plan runs once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it is small enough.

    Above ``max_rows`` the frame is returned unchanged and the join shuffles.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
