"""The alerts table follows the latest run, and a run cut short leaves it as it was."""

from __future__ import annotations

from serieswatch.session import work_path
from serieswatch.sinks.alerts import current_version, merge_alerts, read_alerts

SCHEMA = "series_id BIGINT, reading_id BIGINT, t BIGINT, ts TIMESTAMP, value DOUBLE, score DOUBLE"


def test_runs_insert_update_and_withdraw(spark):
    root = work_path(spark, "alerts_test")
    assert read_alerts(spark, root) is None

    def run(*scores):
        rows = [(1, i, i, None, 0.5, s) for i, s in scores]
        return sorted((r.reading_id, r.score) for r in merge_alerts(spark.createDataFrame(rows, SCHEMA), root).collect())

    assert run((1, 3.0), (2, 4.0)) == [(1, 3.0), (2, 4.0)]
    assert run((2, 5.0), (3, 6.0)) == [(2, 5.0), (3, 6.0)]
    assert run((2, 5.0), (3, 6.0)) == [(2, 5.0), (3, 6.0)]
    assert current_version(spark, root)[0] == 3
    # A run that ended before its version was listed.
    spark.createDataFrame([(1, 9, 9, None, 0.5, 9.0)], SCHEMA).write.parquet(f"{root}/v_unlisted")
    assert sorted(r.reading_id for r in read_alerts(spark, root).collect()) == [2, 3]
