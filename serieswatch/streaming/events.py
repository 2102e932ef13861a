"""Unusual events as events arrive, with alerts that late events correct.

An event may arrive at any time and takes its place in the series of its type.  It then
changes the windows of the ``w - 1`` events behind it, so their alerts are computed anew.

The time line is cut into slots.  Every micro-batch stores its new events by slot, counts
them, and finds from the counts which slots have to be scored again: those with new
events, and those that begin within ``w - 1`` events behind one.  Their alerts are written
with the number of the batch, and the latest batch that scored a slot of a type holds its
valid alerts.  A batch reads the slots that it scores and those with the ``w - 1`` events
before them, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from serieswatch.functions.columns import is_finite
from serieswatch.operators import detectors as D
from serieswatch.operators.ordering import DEFAULT_BLOCK_ROWS, materialize, number_rows
from serieswatch.plans.events import EVENT_ORDER
from serieswatch.session import broadcast_if_small, checkpoint
from serieswatch.sources.tables import SCHEMAS, table_path
from serieswatch.streaming.batch_log import BatchLog

SLOT_SECONDS = 3600
EVENT_SCHEMA = SCHEMAS["events"] + ", series STRING, slot BIGINT"
COUNT_SCHEMA = "series STRING, slot BIGINT, n BIGINT"
ALERT_COLS = ["event_id", "event_type", "ts", "value", "score"]
ALERT_SCHEMA = (
    "series STRING, slot BIGINT, batch BIGINT, event_id BIGINT, event_type STRING, ts TIMESTAMP_NTZ, value DOUBLE, score DOUBLE"
)


def read_event_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """The files of the events table as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["events"]).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, "events"))


def _slot(slot_seconds: int) -> Column:
    """Number of an event's stretch of time; events without a time come first."""
    second = F.expr("unix_date(CAST(ts AS DATE)) * 86400L + hour(ts) * 3600 + minute(ts) * 60 + CAST(second(ts) AS INT)")
    return F.coalesce(F.floor(second / slot_seconds), F.lit(-(1 << 40))).cast("bigint")


def _latest(alerts: DataFrame) -> DataFrame:
    """The rows of the last batch that scored each slot of a series."""
    last = alerts.groupBy("series", "slot").agg(F.max("batch").alias("batch"))
    return alerts.join(last, ["series", "slot", "batch"])


def _logs(table_dir: str) -> tuple[BatchLog, BatchLog, BatchLog]:
    def add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy("series", "slot").agg(F.sum("n").alias("n"))

    return (
        BatchLog(f"{table_dir}/events", EVENT_SCHEMA, partition="slot"),
        BatchLog(f"{table_dir}/counts", COUNT_SCHEMA, merge=add_up),
        BatchLog(f"{table_dir}/alerts", ALERT_SCHEMA, merge=_latest),
    )


def slots_to_score(counts: DataFrame, w: int) -> DataFrame:
    """``series, slot, score`` for the slots to read; ``score`` is false where only the values are needed.

    ``counts(series, slot, n, new)`` has the events of each slot and whether some are new.
    """
    order = Window.partitionBy("series").orderBy("slot")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    behind = order.rowsBetween(1, Window.unboundedFollowing)
    rows = counts.withColumn("end", F.sum("n").over(upto)).withColumn("start", F.col("end") - F.col("n"))
    rows = rows.withColumn("changed", F.max(F.when(F.col("new"), F.col("end"))).over(upto))
    rows = rows.withColumn("score", F.coalesce(F.col("new") | (F.col("start") - F.col("changed") < w - 1), F.lit(False)))
    rows = rows.withColumn("next", F.min(F.when(F.col("score"), F.col("start"))).over(behind))
    return rows.where(F.col("score") | (F.col("next") - F.col("end") < w - 1)).select("series", "slot", "score")


def stream_unusual_events(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, w: int = D.SLIDING_WINDOW,
    threshold: float = D.SLIDING_THRESHOLD, slot_seconds: int = SLOT_SECONDS, block_rows: int = DEFAULT_BLOCK_ROWS,
) -> StreamingQuery:
    """Keep the alerts under ``table_dir`` in step with all events that have arrived.

    Events may come in any order and any number of times.  Rows that are equal in every
    column count once; rows without a finite value are left out.  A stopped stream goes on
    from ``checkpoint_dir``; a batch that is repeated writes the same files again.
    """
    events, counts, alerts = _logs(table_dir)
    columns = [c.split()[0] for c in EVENT_SCHEMA.split(", ")]
    kind = F.coalesce(F.concat(F.lit("="), "event_type"), F.lit(""))

    def handle(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        arrived = batch.where(is_finite(F.col("value"))).withColumn("series", kind).withColumn("slot", _slot(slot_seconds))
        arrived = arrived.select(columns).persist()
        slots = [row.slot for row in arrived.select("slot").distinct().collect()]
        known = events.read(spark, number).select(columns).where(F.col("slot").isin(slots))
        new = checkpoint(arrived.subtract(known))
        arrived.unpersist()
        events.write(new, number)
        added = new.groupBy("series", "slot").agg(F.count("*").alias("n"))
        counts.write(added.select("series", "slot", "n"), number)

        own = counts.read(spark, number + 1).groupBy("series", "slot").agg(F.sum("n").alias("n"))
        own = own.join(new.select("series").distinct(), "series", "left_semi")
        own = own.join(added.select("series", "slot", F.lit(True).alias("new")), ["series", "slot"], "left")
        wanted = checkpoint(slots_to_score(own.withColumn("new", F.coalesce("new", F.lit(False))), w))
        slots = [row.slot for row in wanted.select("slot").distinct().collect()]
        near = events.read(spark, number + 1).where(F.col("slot").isin(slots)).join(broadcast_if_small(wanted), ["series", "slot"])
        numbered = materialize(number_rows(near, ["series"], EVENT_ORDER, "t", block_rows=block_rows))
        # Every scored event has the events before it that its series has, up to w - 1.
        scored = D.detect_sliding_zscore(numbered, w=w, threshold=threshold, score="z").frame
        found = scored.where(F.col("score") & F.col("is_anomaly")).withColumn("score", F.col("z"))
        # A row without an event says that a slot was scored, also where nothing was found.
        marks = wanted.where("score").select("series", "slot")
        rows = found.select("series", "slot", *ALERT_COLS).unionByName(marks, allowMissingColumns=True)
        alerts.write(rows.withColumn("batch", F.lit(number).cast("bigint")).select("series", "slot", "batch", *ALERT_COLS), number)

    return (
        stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )


def read_unusual_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The valid alerts: ``event_id, event_type, ts, value, score``."""
    alerts = _logs(table_dir)[2]
    return _latest(alerts.read(spark)).where(F.col("score").isNotNull()).select(ALERT_COLS)
