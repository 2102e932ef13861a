"""How far a series has moved away from the points that its models were trained on."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Blocks of a series that share one copy of its training values.
BLOCKS_PER_COPY = 1_000


def greatest_gap(one: np.ndarray, two: np.ndarray) -> float:
    """Greatest difference between the shares of both samples at or below any number."""
    one, two = np.sort(one), np.sort(two)
    at = np.concatenate([one, two])
    below_one, below_two = (np.searchsorted(x, at, side="right") / len(x) for x in (one, two))
    return float(np.abs(below_one - below_two).max())


def distance_from_training(points: DataFrame, n_train: int = 400, time: str = "ts") -> DataFrame:
    """``series_id, block, n_points, first_ts, last_ts, distance`` for every later block of ``n_train`` points.

    ``points`` holds ``series_id``, the dense position ``t``, ``value`` and a time.  Block
    0 is the training part; ``distance`` is the greatest gap between its distribution and
    that of the block, from 0 for equal ones to 1 for ones that do not overlap.

    A block holds at most ``n_train`` values, so its list is small.  The training values
    of a long series are copied once for every ``BLOCKS_PER_COPY`` blocks, so no task
    joins a whole long series.
    """
    blocks = points.groupBy("series_id", F.floor(F.col("t") / n_train).alias("block")).agg(
        F.count("*").alias("n_points"), F.min(time).alias("first_ts"), F.max(time).alias("last_ts"),
        F.collect_list("value").alias("values"),
    )
    later = blocks.where("block > 0").withColumn("copy", F.floor(F.col("block") / BLOCKS_PER_COPY))
    copies = points.groupBy("series_id").agg(F.floor(F.max("t") / n_train / BLOCKS_PER_COPY).alias("last"))
    training = points.where(F.col("t") < n_train).groupBy("series_id").agg(F.collect_list("value").alias("trained"))
    training = training.join(copies, "series_id").select("series_id", "trained", F.explode(F.sequence(F.lit(0), "last")).alias("copy"))

    @F.pandas_udf("double")
    def distance(trained: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series([greatest_gap(a, b) for a, b in zip(trained, values)], dtype=float)

    compared = later.join(training.repartition("series_id", "copy"), ["series_id", "copy"])
    return compared.select("series_id", "block", "n_points", "first_ts", "last_ts", distance("trained", "values").alias("distance"))
