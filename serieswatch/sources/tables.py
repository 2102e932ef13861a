"""Declared schemas and readers for the telemetry tables.

Tables are read with a declared schema rather than an inferred one, and only
the columns a job selects reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "readings": (
        "reading_id BIGINT, series_id BIGINT, ts TIMESTAMP, value DOUBLE, "
        "ingest_ts TIMESTAMP, collector STRING"
    ),
    "metric_series": (
        "series_id BIGINT, series_key STRING, metric STRING, site STRING, cadence_s INT, "
        "created_at TIMESTAMP, retired_at TIMESTAMP, description STRING, tags ARRAY<STRING>"
    ),
    "metric_kinds": (
        "metric STRING, unit STRING, valid_min DOUBLE, valid_max DOUBLE, description STRING"
    ),
    "reading_labels": "series_id BIGINT, ts TIMESTAMP, label INT, annotated_at TIMESTAMP",
    "watch_values": "series_id BIGINT, value DOUBLE, added_at TIMESTAMP, reason STRING",
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, "
        "value DOUBLE, props STRING"
    ),
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
