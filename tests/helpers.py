"""Small frames built by the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from serieswatch.operators.ordering import materialize, number_rows


def series(spark: SparkSession, values: list[float], sid: int = 1, block_rows: int = 1_000_000, extra=None):
    """One ordered series ``sid`` with positions 0..n-1 (several series when
    ``values`` is a dict from id to values)."""
    data = values if isinstance(values, dict) else {sid: values}
    rows = [(int(k), i, float(v)) for k, vs in data.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "series_id BIGINT, t BIGINT, value DOUBLE")
    df = df.withColumnRenamed("t", "pos0")
    return materialize(number_rows(df, ["series_id"], ["pos0"], "t", block_rows=block_rows))


def by_t(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("series_id", "t").collect()]
