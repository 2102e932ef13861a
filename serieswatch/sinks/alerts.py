"""A persistent alerts table kept in step with the latest detector run.

The table lives in a folder of immutable versions plus a numbered list of them,
which only grows; the last one listed is current.  A run merges the new alerts with the current version by
``(series_id, reading_id)``: new alerts are inserted, changed ones updated and
withdrawn ones removed, and the result is written as the next version before
it is listed.  A run that fails midway leaves the previous version in
place; rerunning on the same input gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALERT_KEY = ["series_id", "reading_id"]
ALERT_COLS = ["series_id", "reading_id", "t", "ts", "value", "score"]


def current_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and folder of the current version, or None before the first run."""
    try:
        listed = spark.read.schema("number BIGINT, folder STRING").parquet(f"{root}/_versions")
    except AnalysisException:
        return None
    last = listed.orderBy(F.desc("number")).first()
    return (last.number, f"{root}/{last.folder}") if last else None


def read_alerts(spark: SparkSession, root: str) -> DataFrame | None:
    current = current_version(spark, root)
    return spark.read.parquet(current[1]) if current else None


def merge_alerts(current: DataFrame, root: str) -> DataFrame:
    """Merge ``current`` (one row per alert) into the table at ``root`` and
    return the table as it stands afterwards.

    The merge is a full outer join on the key; its ``action`` column says
    what happened to each row and is written beside the version as a change
    log.
    """
    spark = current.sparkSession
    new = current.select(*ALERT_COLS)
    number, path = current_version(spark, root) or (0, None)
    old = spark.read.parquet(path) if path else spark.createDataFrame([], new.schema)
    o, n = old.alias("o"), new.alias("n")
    j = o.join(n, ALERT_KEY, "full_outer")
    changed = F.lit(False)
    for c in ("t", "ts", "value", "score"):
        changed = changed | ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    action = (
        F.when(F.col("n.t").isNull(), F.lit("delete"))
        .when(F.col("o.t").isNull(), F.lit("insert"))
        .when(changed, F.lit("update"))
        .otherwise(F.lit("keep"))
    )
    merged = j.select(
        *ALERT_KEY,
        *[F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) for c in ("t", "ts", "value", "score")],
        action.alias("action"),
    )
    version = f"v_{uuid.uuid4().hex}"
    merged.write.mode("overwrite").parquet(f"{root}/{version}_changes")
    log = spark.read.parquet(f"{root}/{version}_changes")
    log.where(F.col("action") != "delete").select(*ALERT_COLS).write.mode("overwrite").parquet(
        f"{root}/{version}"
    )
    listed = spark.createDataFrame([(number + 1, version)], "number BIGINT, folder STRING")
    listed.coalesce(1).write.mode("append").parquet(f"{root}/_versions")
    return spark.read.parquet(f"{root}/{version}")
