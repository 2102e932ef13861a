"""Labels: annotated instants, flag expansion and labelled back-test copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieswatch.functions.columns import hashed_uniform
from serieswatch.operators.ordering import Ordered
from serieswatch.session import broadcast_if_small

SPIKE_RATE = 0.05
SPIKE_SEED = 42


def attach_labels(points: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Points with the annotation at their ``(series_id, ts)``.

    ``labels`` must hold each instant once (see ``distinct_labels``).  The
    join shuffles on ``(series_id, ts)``, which spreads a hot series evenly.
    """
    return points.join(labels.select("series_id", "ts", "label"), ["series_id", "ts"], how)


def labels_to_flags(points: DataFrame, labels: DataFrame) -> DataFrame:
    """One flag per point of every labelled series: true where a label 1 sits
    at the point's instant, false otherwise (also where no label row exists)."""
    labelled = broadcast_if_small(labels.select("series_id").distinct())
    p = points.join(labelled, "series_id", "left_semi")
    j = attach_labels(p, labels, "left")
    return j.withColumn("flag", F.coalesce(F.col("label") == 1, F.lit(False)))


def inject_spikes(
    o: Ordered,
    value: str = "value",
    seed: int = SPIKE_SEED,
    rate: float = SPIKE_RATE,
) -> Ordered:
    """A labelled copy for back-testing: with probability ``rate`` a value is
    multiplied by a uniform factor from 2 to 5 and labelled 1.

    The draws are hashed from ``(seed, purpose, series_id, t)``, so they do not
    depend on partitioning.  Spikes keep the sign; zero stays zero.
    """
    if not (0.0 <= rate <= 1.0):
        raise ValueError("rate must be within [0, 1]")
    u_spike = hashed_uniform(seed, "spike", F.col("series_id"), F.col(o.pos))
    u_factor = hashed_uniform(seed, "factor", F.col("series_id"), F.col(o.pos))
    spiked = u_spike > F.lit(1.0 - rate)
    df = (
        o.frame.withColumn("original_value", F.col(value))
        .withColumn("label", F.when(spiked, F.lit(1)).otherwise(F.lit(0)))
        .withColumn(value, F.when(spiked, F.col(value) * (F.lit(2.0) + F.lit(3.0) * u_factor)).otherwise(F.col(value)))
    )
    return Ordered(df, o.parts, o.keys, o.pos)
