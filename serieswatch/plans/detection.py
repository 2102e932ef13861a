"""Jobs that score every valid reading with one detector or with all of them.

Each job reads the raw tables of a data folder, validates and numbers the
series once, and returns one row per point (or per flagged point).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieswatch.operators import detectors as D
from serieswatch.operators import windows as W
from serieswatch.operators.ensemble import majority_vote
from serieswatch.operators.ordering import DEFAULT_BLOCK_ROWS, PART, Ordered, materialize
from serieswatch.plans.common import SERIES_OUT, load_valid

DETECTORS = ("zscore", "iqr", "moving_average", "knn", "ema", "sliding_zscore")


def _points(o: Ordered) -> DataFrame:
    return o.frame.select(*SERIES_OUT)


def detect_zscore(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Points more than 3 population deviations from their series' mean."""
    return _points(D.detect_zscore(load_valid(spark, data_dir, block_rows)))


def detect_iqr(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Points outside their series' interquartile fences."""
    v = D.by_value(load_valid(spark, data_dir, block_rows), block_rows=block_rows)
    return _points(D.detect_iqr(v))


def detect_moving_average(
    spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Points whose moving-average residual is extreme against all residuals so far."""
    return _points(D.detect_moving_average(load_valid(spark, data_dir, block_rows)))


def detect_knn(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Points whose mean distance to their 5 nearest values exceeds 1.5."""
    v = D.by_value(load_valid(spark, data_dir, block_rows), block_rows=block_rows)
    return _points(D.detect_knn(v))


def detect_ema(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Points more than 40 value units from their exponential moving average."""
    return _points(D.detect_ema(load_valid(spark, data_dir, block_rows)))


def detect_sliding_zscore(
    spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Points whose z-score within their trailing 50-point window exceeds 2.6879."""
    return _points(D.detect_sliding_zscore(load_valid(spark, data_dir, block_rows)))


def flagged_points(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Position, time and value of every sliding z-score alert."""
    o = D.detect_sliding_zscore(load_valid(spark, data_dir, block_rows))
    return o.frame.where("is_anomaly").select("series_id", "t", "ts", "value")


def all_detectors(
    o: Ordered, *, block_rows: int = DEFAULT_BLOCK_ROWS, keep: tuple[str, ...] | None = None
) -> Ordered:
    """All six detectors at their default settings on one frame.

    Adds ``score_<name>`` and ``flag_<name>`` for each name in
    :data:`DETECTORS`.  The trailing-window detectors share one pass over the
    time-ordered parts; the frame is then re-ranked by value once for kNN and
    the exact quartiles, carrying every earlier column, so there is no join
    back.  Each stage is checkpointed, so no stage is computed twice.

    A job that needs only the flags names the other columns to ``keep``; what is
    left out is neither shuffled nor written.
    """
    if keep is not None:
        o = Ordered(o.frame.select(*o.keys, PART, o.pos, "value", *keep), o.parts, o.keys, o.pos)
    x = D.trailing_detectors(o)
    x = D.detect_zscore(x, score="score_zscore", out="flag_zscore")
    if keep is not None:
        x = Ordered(x.frame.drop(*[f"score_{d}" for d in DETECTORS]), x.parts, x.keys, x.pos)
    v = D.by_value(x, block_rows=block_rows)
    v = D.detect_knn(v, score="score_knn", out="flag_knn")
    v = D.detect_iqr(v, score="score_iqr", out="flag_iqr")
    return v


def majority_vote_job(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Six detectors combined by majority vote; a 3-3 tie flags."""
    v = all_detectors(load_valid(spark, data_dir, block_rows), block_rows=block_rows, keep=())
    voted = majority_vote(v.frame, [F.col(f"flag_{d}") for d in DETECTORS])
    return voted.select("series_id", "t", "n_votes", "is_anomaly")


def anomaly_counts(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Points and flags per series for each of the six detectors."""
    v = all_detectors(load_valid(spark, data_dir, block_rows), block_rows=block_rows, keep=())
    long = v.frame.select(
        "series_id",
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("detector"), F.col(f"flag_{d}").alias("flag")) for d in DETECTORS])
        ).alias("d"),
    )
    return long.groupBy("series_id", F.col("d.detector").alias("detector")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(F.col("d.flag")).alias("n_flagged"),
    )


def series_stats(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Count, mean and population standard deviation of each valid series."""
    return D.series_stats(load_valid(spark, data_dir, block_rows)).select(
        "series_id", "n", "mean", "std"
    )


def iqr_fences(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Exact quartiles, interquartile range and fences of each series."""
    v = D.by_value(load_valid(spark, data_dir, block_rows), block_rows=block_rows)
    return D.quartile_fences(v).select("series_id", "n", "q1", "q3", "iqr", "lower", "upper")


def approx_iqr_fences(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Quartiles from a bounded-memory sketch (``percentile_approx``), for
    series too large to rank exactly.  Its rank error is at most ``n/accuracy``.
    """
    o = load_valid(spark, data_dir, block_rows)
    q = o.frame.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("_q"),
    )
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return q.select(
        "series_id",
        "n",
        q1.alias("q1"),
        q3.alias("q3"),
        (q1 - 1.5 * (q3 - q1)).alias("lower"),
        (q3 + 1.5 * (q3 - q1)).alias("upper"),
    )


def moving_average(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Trailing 50-point moving average and residual of every point."""
    m = W.moving_average(load_valid(spark, data_dir, block_rows))
    return m.frame.select("series_id", "t", "value", "ma", "residual")


def rolling_stats(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Mean and population deviation of each full trailing 50-point window."""
    r = W.rolling_stats(load_valid(spark, data_dir, block_rows))
    return r.frame.select("series_id", "t", "value", "mean", "std")


def expanding_zscore(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Z-score of each moving-average residual against residuals from position 49 on."""
    m = W.moving_average(load_valid(spark, data_dir, block_rows))
    z = W.expanding_zscore(m, "residual", start=49)
    return z.frame.select("series_id", "t", "residual", "z")


def ema_smoothing(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Exponential moving average with weight 0.1 and no bias correction."""
    e = W.ema(load_valid(spark, data_dir, block_rows), alpha=0.1)
    return e.frame.select("series_id", "t", "value", "ema")


def knn_score(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Mean distance from each value to its 5 nearest other values."""
    v = D.by_value(load_valid(spark, data_dir, block_rows), block_rows=block_rows)
    return D.knn_score(v).frame.select("series_id", "t", "value", "score")


def recent_window(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Monitoring view: each series' latest 200 points with their sliding
    z-score flags and display bounds (``min - 10``, ``max + 10``) from the
    whole history."""
    o = D.detect_sliding_zscore(load_valid(spark, data_dir, block_rows))
    bounds = o.frame.groupBy("series_id").agg(
        (F.min("value") - 10).alias("y_min"), (F.max("value") + 10).alias("y_max")
    )
    last = W.recent(o, 200)
    b = D._per_part(last, bounds)
    return last.frame.join(b, ["series_id", PART]).select(
        "series_id", "t", "ts", "value", "is_anomaly", "y_min", "y_max"
    )


def upsert_alerts(
    spark: SparkSession, data_dir: str, table_root: str | None = None, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Merge the latest sliding z-score alerts into the persistent alerts
    table at ``table_root`` (a fresh folder in the shared area by default)
    and return the table after the merge."""
    from serieswatch.session import work_path
    from serieswatch.sinks.alerts import merge_alerts

    o = D.detect_sliding_zscore(load_valid(spark, data_dir, block_rows))
    current = o.frame.where("is_anomaly").select("series_id", "reading_id", "t", "ts", "value", "score")
    return merge_alerts(current, table_root or work_path(spark, "alerts"))
