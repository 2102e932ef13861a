"""Shared first steps of the jobs: read, validate and number the series."""

from __future__ import annotations

from pyspark.sql import SparkSession

from serieswatch.operators.ordering import DEFAULT_BLOCK_ROWS, Ordered
from serieswatch.sources.readings import distinct_labels, valid_ordered
from serieswatch.sources.tables import read_table

SERIES_OUT = ["series_id", "t", "ts", "value", "score", "is_anomaly"]


def load_valid(
    spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS
) -> Ordered:
    """The valid readings of ``data_dir``, numbered per series; the numbered
    rows are checkpointed as the clean series table every detector reads."""
    return (valid_ordered(
        read_table(spark, data_dir, "readings"),
        read_table(spark, data_dir, "metric_series"),
        read_table(spark, data_dir, "metric_kinds"),
        block_rows=block_rows,
    ))


def load_labels(spark: SparkSession, data_dir: str):
    return distinct_labels(read_table(spark, data_dir, "reading_labels"))
