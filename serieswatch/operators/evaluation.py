"""Binary-classification metrics of detector flags and scores against labels.

Inputs are long frames with the key columns, an integer ``label`` (1 for an
anomaly) and either a boolean flag or a numeric score.  Undefined precision,
recall or F1 is 0; the area under the ROC curve is NULL when the labels hold
one class only.  Curves keep every distinct score, and add the end point
(recall 0, precision 1) or the origin with a NULL threshold.

Counts aggregate map-side.  Curves and the exact AUC need running totals over
the scores of a series in order; they use the part-split ordering, so a hot
series is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieswatch.functions.columns import ratio_or_zero, safe_div
from serieswatch.operators.ordering import DEFAULT_BLOCK_ROWS, number_rows, running_sums
from serieswatch.session import broadcast_if_small

COUNTS = ["tp", "fp", "fn", "tn"]


def confusion_counts(df: DataFrame, keys: list[str], flag: str = "is_anomaly", label: str = "label") -> DataFrame:
    """``tp, fp, fn, tn`` per key; a NULL flag counts as false."""
    f = F.coalesce(F.col(flag), F.lit(False))
    pos = F.col(label) == 1
    return df.groupBy(*keys).agg(
        F.count_if(f & pos).alias("tp"),
        F.count_if(f & ~pos).alias("fp"),
        F.count_if(~f & pos).alias("fn"),
        F.count_if(~f & ~pos).alias("tn"),
    )


def precision_recall_f1(counts: DataFrame) -> DataFrame:
    """Adds ``precision``, ``recall`` and ``f1`` to a frame of counts."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return (
        counts.withColumn("precision", ratio_or_zero(tp, tp + fp))
        .withColumn("recall", ratio_or_zero(tp, tp + fn))
        .withColumn("f1", ratio_or_zero(2 * tp, 2 * tp + fp + fn))
    )


def flag_auc(counts: DataFrame) -> DataFrame:
    """Adds ``roc_auc`` of a 0/1 flag, ``(TPR + TNR) / 2``; NULL for one class."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in COUNTS)
    one_class = ((tp + fn) == 0) | ((fp + tn) == 0)
    auc = (tp / (tp + fn) + tn / (tn + fp)) / 2
    return counts.withColumn("roc_auc", F.when(~one_class, auc))


def flag_report(df: DataFrame, keys: list[str], flag: str = "is_anomaly", label: str = "label") -> DataFrame:
    """Counts, precision, recall, F1 and the flag's ROC AUC per key."""
    return flag_auc(precision_recall_f1(confusion_counts(df, keys, flag, label)))


def score_table(df: DataFrame, keys: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """One row per key and distinct non-null score with its positive and
    negative counts and, unlabelled rows included, its row count ``n_at``; the
    shuffle is on ``(keys, score)``, which spreads a hot series."""
    s = df.where(F.col(score).isNotNull() & ~F.isnan(F.col(score)))
    return s.groupBy(*keys, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("n_pos_at"),
        F.count_if(F.col(label) != 1).alias("n_neg_at"),
        F.count(F.lit(1)).alias("n_at"),
    )


def flag_counts(table: DataFrame, keys: list[str]) -> DataFrame:
    """``tp, fp, fn, tn`` per key from the :func:`score_table` of a flag as 0.0 or 1.0."""
    up = F.col("score") == 1
    return table.groupBy(*keys).agg(*[
        F.sum(F.when(side, F.col(n)).otherwise(0)).alias(name)
        for name, side, n in zip(COUNTS, (up, up, ~up, ~up), ("n_pos_at", "n_neg_at") * 2)
    ])


def _cumulative(
    df: DataFrame, keys: list[str], score: str, label: str, block_rows: int, counted: bool = False
) -> DataFrame:
    """Distinct scores ascending with running positive and negative counts and
    the class totals of their key."""
    st = df if counted else score_table(df, keys, score, label)
    o = number_rows(st, keys, ["score"], "_srank", block_rows=block_rows)
    o = running_sums(o, {"_pos_le": "n_pos_at", "_neg_le": "n_neg_at"})
    out = o.frame.drop("_part")
    totals = out.groupBy(*keys).agg(F.sum("n_pos_at").alias("n_pos"), F.sum("n_neg_at").alias("n_neg"))
    return out.join(broadcast_if_small(totals), keys)


def roc_auc(
    df: DataFrame, keys: list[str], score: str = "score", label: str = "label",
    *, block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Exact ROC AUC per key: the share of (positive, negative) pairs in which
    the positive scores higher, ties counting one half.  Rows with a NULL
    score are left out; NULL when one class is empty."""
    c = _cumulative(df, keys, score, label, block_rows)
    neg_below = F.col("_neg_le") - F.col("n_neg_at")
    wins = F.col("n_pos_at") * (neg_below + 0.5 * F.col("n_neg_at"))
    agg = c.groupBy(*keys).agg(
        F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"), F.sum(wins).alias("_w")
    )
    pairs = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return agg.select(
        *keys,
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
        safe_div(F.col("_w"), pairs).alias("roc_auc"),
    )


def _at_or_above(c: DataFrame) -> tuple[Column, Column]:
    """True and false positives when predicting positive for ``score >= s``."""
    tp = F.col("n_pos") - (F.col("_pos_le") - F.col("n_pos_at"))
    fp = F.col("n_neg") - (F.col("_neg_le") - F.col("n_neg_at"))
    return tp, fp


def pr_curve(
    df: DataFrame, keys: list[str], score: str = "score", label: str = "label",
    *, block_rows: int = DEFAULT_BLOCK_ROWS, counted: bool = False,
) -> DataFrame:
    """Precision and recall of ``score >= s`` at every distinct score ``s``,
    plus one end row per key (NULL threshold, recall 0, precision 1).
    With ``counted``, ``df`` is a :func:`score_table`."""
    c = _cumulative(df, keys, score, label, block_rows, counted)
    tp, fp = _at_or_above(c)
    points = c.select(
        *keys,
        F.col("score").alias("threshold"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, F.col("n_pos")).alias("recall"),
    )
    ends = c.select(*keys).distinct().select(
        *keys,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return points.unionByName(ends)


def roc_curve(
    df: DataFrame, keys: list[str], score: str = "score", label: str = "label",
    *, block_rows: int = DEFAULT_BLOCK_ROWS, counted: bool = False,
) -> DataFrame:
    """False and true positive rates of ``score >= s`` at every distinct score,
    plus the origin with a NULL threshold.  A rate is NULL when its class is
    empty.  With ``counted``, ``df`` is a :func:`score_table`."""
    c = _cumulative(df, keys, score, label, block_rows, counted)
    tp, fp = _at_or_above(c)
    points = c.select(
        *keys,
        F.col("score").alias("threshold"),
        safe_div(fp.cast("double"), F.col("n_neg").cast("double")).alias("fpr"),
        safe_div(tp.cast("double"), F.col("n_pos").cast("double")).alias("tpr"),
    )
    origin = c.select(*keys).distinct().select(
        *keys,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return points.unionByName(origin)


def best_f1_threshold(
    df: DataFrame, keys: list[str], score: str = "score", label: str = "label",
    *, block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """The score cut with the highest F1 per key (the largest on ties)."""
    c = _cumulative(df, keys, score, label, block_rows)
    tp, fp = _at_or_above(c)
    fn = F.col("n_pos") - tp
    cand = c.select(
        *keys,
        F.col("score").alias("threshold"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )
    best = cand.groupBy(*keys).agg(
        F.max_by(F.struct("threshold", "precision", "recall", "f1"), F.struct("f1", "threshold")).alias("b")
    )
    return best.select(*keys, "b.threshold", "b.precision", "b.recall", "b.f1")


def binned_roc_auc(
    df: DataFrame, keys: list[str], score: str = "score", label: str = "label", mantissa_bits: int = 10
) -> DataFrame:
    """ROC AUC from scores rounded to ``mantissa_bits`` significant bits.

    Rounding keeps the order of scores and merges only scores within a
    relative 2^-bits of each other, which then count as ties.  The number of
    distinct bins per key is bounded by the exponent range, so the running
    totals run over a small table whatever the series length.
    """
    s = F.col(score).cast("double")
    e = F.floor(F.log2(F.abs(s)))
    q = F.pow(F.lit(2.0), e - mantissa_bits)
    binned = F.when(s == 0, F.lit(0.0)).otherwise(F.round(s / q) * q)
    b = df.where(F.col(score).isNotNull() & ~F.isnan(F.col(score))).withColumn("_bin", binned)
    st = b.groupBy(*keys, "_bin").agg(
        F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("n")
    )
    w = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    st = st.withColumn("_nb", F.coalesce(F.sum("n").over(w), F.lit(0)))
    agg = st.groupBy(*keys).agg(
        F.sum("p").alias("n_pos"),
        F.sum("n").alias("n_neg"),
        F.sum(F.col("p") * (F.col("_nb") + 0.5 * F.col("n"))).alias("_w"),
    )
    return agg.select(
        *keys,
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
        safe_div(F.col("_w"), F.col("n_pos").cast("double") * F.col("n_neg").cast("double")).alias("roc_auc"),
    )
