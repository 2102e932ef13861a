"""Validation of delivered readings and the clean, numbered series table.

A reading is delivered at least once, may be faulty, and may belong to a
series nobody registered.  Each distinct ``reading_id`` either passes or is
quarantined with the first matching reason:

``unregistered``  its ``series_id`` is not in the series registry;
``null``          its value is NULL;
``not_finite``    its value is NaN or infinite;
``out_of_range``  its value lies outside the metric's ``[valid_min, valid_max]``
                  (a NULL maximum is unbounded).

Passing readings are numbered per series by ``(ts, reading_id)``; ``t`` is the
dense 0-based position that all detectors use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieswatch.functions.columns import is_finite
from serieswatch.operators.ordering import DEFAULT_BLOCK_ROWS, Ordered, number_rows
from serieswatch.session import broadcast_if_small

REASONS = ("unregistered", "null", "not_finite", "out_of_range")
READING_COLS = ["series_id", "reading_id", "ts", "value", "ingest_ts"]


def series_bounds(series: DataFrame, kinds: DataFrame) -> DataFrame:
    """One row per registered series with its metric's valid range."""
    kinds = broadcast_if_small(kinds.select("metric", "valid_min", "valid_max"), 100_000)
    return (
        series.select("series_id", "metric")
        .join(kinds, "metric", "left")
        .select("series_id", "valid_min", "valid_max", F.lit(True).alias("_registered"))
    )


def failure_reason(value: Column, registered: Column, lo: Column, hi: Column) -> Column:
    """The first failing check of a reading, or NULL when it passes."""
    return (
        F.when(registered.isNull(), F.lit("unregistered"))
        .when(value.isNull(), F.lit("null"))
        .when(~is_finite(value), F.lit("not_finite"))
        .when((value < lo) | (hi.isNotNull() & (value > hi)), F.lit("out_of_range"))
    )


def classify(readings: DataFrame, series: DataFrame, kinds: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every delivered reading with ``reason`` (NULL when it passes), and further columns to ``carry``.

    The registry is broadcast when its size is checked to be small; otherwise
    the join shuffles on ``series_id`` and adaptive execution splits the hot
    series' partition.  A stream always shuffles: it would broadcast the registry
    through the driver again in every micro-batch.
    """
    bounds = series_bounds(series, kinds)
    bounds = bounds.hint("merge") if readings.isStreaming else broadcast_if_small(bounds)
    r = readings.select(*READING_COLS, *carry).join(bounds, "series_id", "left")
    return r.withColumn(
        "reason",
        failure_reason(F.col("value"), F.col("_registered"), F.col("valid_min"), F.col("valid_max")),
    ).drop("_registered", "valid_min", "valid_max")


def valid_ordered(
    readings: DataFrame,
    series: DataFrame,
    kinds: DataFrame,
    *,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> Ordered:
    """The valid readings, each ``reading_id`` once, numbered per series."""
    ok = classify(readings, series, kinds).where(F.col("reason").isNull()).drop("reason")
    return number_rows(
        ok, ["series_id"], ["ts", "reading_id"], "t", dedup_on=["reading_id"],
        block_rows=block_rows,
    )


def valid_series(
    readings: DataFrame,
    series: DataFrame,
    kinds: DataFrame,
    *,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """``series_id, t, reading_id, ts, value, ingest_ts`` of every valid reading."""
    o = valid_ordered(readings, series, kinds, block_rows=block_rows)
    return o.rows().select("series_id", "t", "reading_id", "ts", "value", "ingest_ts")


def finite_ordered(readings: DataFrame, *, block_rows: int = DEFAULT_BLOCK_ROWS) -> Ordered:
    """Readings with a finite value, each ``reading_id`` once, numbered per
    series with no registration or range check."""
    ok = readings.select(*READING_COLS).where(is_finite(F.col("value")))
    return number_rows(
        ok, ["series_id"], ["ts", "reading_id"], "t", dedup_on=["reading_id"], block_rows=block_rows
    )


def quarantine(readings: DataFrame, series: DataFrame, kinds: DataFrame) -> DataFrame:
    """Each failing ``reading_id`` once, with its reason."""
    c = classify(readings, series, kinds).where(F.col("reason").isNotNull())
    return c.dropDuplicates(["reading_id"])


def quarantine_summary(readings: DataFrame, series: DataFrame, kinds: DataFrame) -> DataFrame:
    """Count of distinct failing readings per series and reason, with the
    first and last measurement time among them.

    Repeated deliveries are dropped by ``reading_id`` (an evenly spread key);
    the count then aggregates map-side, so a hot series never lands whole in
    one task.
    """
    c = classify(readings, series, kinds).where(F.col("reason").isNotNull())
    return (
        c.select("series_id", "reason", "reading_id", "ts")
        .dropDuplicates(["reading_id"])
        .groupBy("series_id", "reason")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def quarantine_trend(readings: DataFrame, series: DataFrame, kinds: DataFrame) -> DataFrame:
    """Readings and quarantined readings per collector and UTC day of receipt.

    Repeated deliveries are dropped by ``reading_id``, so however often a reading came it
    counts once; the counts then aggregate before their shuffle.
    """
    c = classify(readings, series, kinds, carry=("collector",)).dropDuplicates(["reading_id"])
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingest_ts") / F.lit(86_400_000_000)).cast("int"))
    counts = c.groupBy("collector", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.count("reason").alias("n_quarantined")
    )
    return counts.withColumn("quarantined_share", F.col("n_quarantined") / F.col("n_readings"))


def distinct_labels(labels: DataFrame) -> DataFrame:
    """``series_id, ts, label`` with repeated annotation rows once."""
    return labels.select("series_id", "ts", "label").dropDuplicates(["series_id", "ts"])
