"""Jobs that compare detector output with annotated or injected labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieswatch.operators import detectors as D
from serieswatch.operators import evaluation as E
from serieswatch.operators.labels import attach_labels, inject_spikes, labels_to_flags
from serieswatch.operators.ordering import DEFAULT_BLOCK_ROWS
from serieswatch.plans.common import load_labels, load_valid
from serieswatch.plans.detection import DETECTORS, all_detectors
from serieswatch.session import checkpoint, work_path


def _sliding_labelled(spark: SparkSession, data_dir: str, block_rows: int) -> DataFrame:
    o = D.detect_sliding_zscore(load_valid(spark, data_dir, block_rows))
    pts = o.frame.select("series_id", "t", "ts", "score", "is_anomaly")
    return checkpoint(attach_labels(pts, load_labels(spark, data_dir)))


def confusion_counts(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """TP, FP, FN and TN of the sliding z-score flags per labelled series."""
    j = _sliding_labelled(spark, data_dir, block_rows)
    return E.confusion_counts(j, ["series_id"]).select("series_id", *E.COUNTS)


def precision_recall_f1(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Precision, recall and F1 of the sliding z-score flags per labelled series."""
    j = _sliding_labelled(spark, data_dir, block_rows)
    c = E.precision_recall_f1(E.confusion_counts(j, ["series_id"]))
    return c.select("series_id", "precision", "recall", "f1")


def roc_auc(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Exact ROC AUC of the sliding z-score per labelled series."""
    j = _sliding_labelled(spark, data_dir, block_rows)
    return E.roc_auc(j, ["series_id"], block_rows=block_rows)


def approx_roc_auc(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """ROC AUC of the sliding z-score from scores binned to 10 significant bits."""
    j = _sliding_labelled(spark, data_dir, block_rows)
    return E.binned_roc_auc(j, ["series_id"])


def pr_curve(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Precision-recall curve of the sliding z-score per labelled series."""
    j = _sliding_labelled(spark, data_dir, block_rows)
    return E.pr_curve(j, ["series_id"], block_rows=block_rows)


def roc_curve(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """ROC curve of the sliding z-score per labelled series."""
    j = _sliding_labelled(spark, data_dir, block_rows)
    return E.roc_curve(j, ["series_id"], block_rows=block_rows)


def best_f1_threshold(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per labelled series, the sliding z-score cut that maximises F1."""
    j = _sliding_labelled(spark, data_dir, block_rows)
    return E.best_f1_threshold(j, ["series_id"], block_rows=block_rows)


def align_flags(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Sliding z-score flags lined up with labels, point by point."""
    j = _sliding_labelled(spark, data_dir, block_rows)
    return j.select("series_id", "t", "is_anomaly", "label")


def labels_to_flags_job(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One true/false anomaly flag per point of every labelled series."""
    o = load_valid(spark, data_dir, block_rows)
    pts = o.frame.select("series_id", "t", "ts")
    return labels_to_flags(pts, load_labels(spark, data_dir)).select("series_id", "t", "flag")


def known_anomaly_values(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Values of labelled anomalies from position 200 on, per series."""
    o = load_valid(spark, data_dir, block_rows)
    pts = o.frame.where(F.col("t") >= 200).select("series_id", "t", "ts", "value")
    lab = load_labels(spark, data_dir).where(F.col("label") == 1)
    return attach_labels(pts, lab).select("series_id", "t", "value")


def _long_flags(frame: DataFrame, names: tuple[str, ...], extra: list[str]) -> DataFrame:
    """One row per point and detector, from ``flag_<name>`` columns."""
    return frame.select(
        *extra,
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("detector"), F.col(f"flag_{d}").alias("is_anomaly")) for d in names])
        ).alias("_d"),
    ).select(*extra, "_d.detector", "_d.is_anomaly")


def detector_leaderboard(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Six detectors ranked by precision, recall and F1 pooled over all
    labelled points (rank 1 is the best F1; ties share the smaller rank)."""
    v = all_detectors(load_valid(spark, data_dir, block_rows), block_rows=block_rows, keep=("ts",))
    j = attach_labels(v.frame, load_labels(spark, data_dir))
    long = _long_flags(j, DETECTORS, ["label"])
    rep = E.precision_recall_f1(E.confusion_counts(long, ["detector"]))
    rank = F.rank().over(Window.orderBy(F.col("f1").desc())).cast("int")
    return rep.select("detector", *E.COUNTS, "precision", "recall", "f1", rank.alias("rank"))


STATIC = ("zscore", "iqr", "moving_average", "knn")


def static_detector_comparison(
    spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS, out_dir: str | None = None
) -> DataFrame:
    """Global z-score, IQR, moving-average and kNN on every labelled series:
    flag counts over the whole series and metrics over the labelled points.

    The report is written as Parquet under ``out_dir`` (by default a fresh
    folder in the shared work area) and returned from there.
    """
    o = load_valid(spark, data_dir, block_rows)
    x = D.detect_zscore(o, score="score_zscore", out="flag_zscore")
    x = D.detect_moving_average(x, score="score_moving_average", out="flag_moving_average")
    v = D.by_value(x, block_rows=block_rows)
    v = D.detect_knn(v, score="score_knn", out="flag_knn")
    v = D.detect_iqr(v, score="score_iqr", out="flag_iqr")
    labels = load_labels(spark, data_dir)
    j = attach_labels(v.frame, labels, "left").withColumn("_ev", F.col("label").isNotNull())
    long = _long_flags(j, STATIC, ["series_id", "label", "_ev"])
    flagged = long.groupBy("series_id", "detector").agg(F.count_if("is_anomaly").alias("n_flagged"))
    rep = E.flag_report(long.where("_ev"), ["series_id", "detector"])
    out = rep.join(flagged, ["series_id", "detector"]).select(
        "series_id", "detector", "n_flagged", *E.COUNTS, "precision", "recall", "f1", "roc_auc"
    )
    path = out_dir or work_path(spark, "static_detector_comparison")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ema_detection_report(
    spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS, out_dir: str | None = None
) -> DataFrame:
    """EMA residual flags (weight 0.1, distance 40) per labelled series: flag
    count, confusion counts, precision, recall, F1 and AUC.  The
    precision-recall and ROC curves of the same flags are written beside the
    metrics table under ``out_dir`` (``metrics``, ``pr_curve``, ``roc_curve``).
    """
    o = D.detect_ema(load_valid(spark, data_dir, block_rows))
    pts = o.frame.select("series_id", "t", "ts", "is_anomaly")
    j = attach_labels(pts, load_labels(spark, data_dir), "left")
    # A flag has two values, so all results follow from two rows a series.
    flags = j.withColumn("score", F.col("is_anomaly").cast("double"))
    sizes = checkpoint(E.score_table(flags, ["series_id"]))
    n_flagged = F.sum(F.when(F.col("score") == 1, F.col("n_at")).otherwise(0))
    flagged = sizes.groupBy("series_id").agg(n_flagged.alias("n_flagged"))
    ev = sizes.where(F.col("n_pos_at") + F.col("n_neg_at") > 0)
    rep = E.flag_auc(E.precision_recall_f1(E.flag_counts(ev, ["series_id"]))).join(flagged, "series_id").select(
        "series_id", "n_flagged", *E.COUNTS, "precision", "recall", "f1", "roc_auc"
    )
    base = out_dir or work_path(spark, "ema_detection_report")
    for name, curve in (("pr_curve", E.pr_curve), ("roc_curve", E.roc_curve)):
        points = curve(ev, ["series_id"], block_rows=block_rows, counted=True)
        points.write.mode("overwrite").parquet(f"{base}/{name}")
    rep.write.mode("overwrite").parquet(f"{base}/metrics")
    return spark.read.parquet(f"{base}/metrics")


def inject_spikes_job(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """A labelled back-test copy of every valid series (seed 42, rate 5%)."""
    o = inject_spikes(load_valid(spark, data_dir, block_rows))
    return o.frame.select("series_id", "t", "ts", "original_value", "value", "label")


def backtest_spike_injection(
    spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Six detectors on spiked copies of the real series, scored against the
    injected labels; detectors never see the label."""
    o = inject_spikes(load_valid(spark, data_dir, block_rows))
    v = all_detectors(o, block_rows=block_rows, keep=("label",))
    long = _long_flags(v.frame, DETECTORS, ["series_id", "label"])
    rep = E.flag_report(long, ["series_id", "detector"])
    return rep.select("series_id", "detector", *E.COUNTS, "precision", "recall", "f1", "roc_auc")
