"""Unusual events from a stream: any order of arrival gives the alerts of the whole table."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from serieswatch.plans.events import unusual_events
from serieswatch.sources.tables import SCHEMAS, table_path
from serieswatch.streaming import events
from serieswatch.streaming.batch_log import BatchLog

START = datetime(2026, 3, 2)


def made_up_events(n: int) -> list[tuple]:
    """Events of uneven types with ties, repeats, gaps in time, missing fields and unusable values."""
    rng = np.random.default_rng(1)
    kinds = ["view", "view", "view", "buy", "", None]
    rows = []
    for i in range(n):
        at = START + timedelta(minutes=int(rng.integers(0, 40)) + 3000 * (i % 3))
        value = float(rng.normal(10, 1) + 20 * (rng.random() < 0.03))
        rows.append((i, None if i % 97 == 0 else at, i % 5, kinds[int(rng.integers(6))], value, f"p{i % 2}"))
    rows += [(n, START, 1, "view", x, None) for x in (None, float("nan"), float("inf"))]
    return rows + rows[::11] + [(1, START, None, "view", 50.0, None)]


@pytest.mark.parametrize("order", ["forward", "backward", "mixed"])
def test_any_order_of_arrival_gives_the_alerts_of_the_table(spark, tmp_path, order):
    rows = made_up_events(900)
    whole, arriving, table = (str(tmp_path / name) for name in ("whole", "arriving", "table"))
    spark.createDataFrame(rows, SCHEMAS["events"]).write.parquet(table_path(whole, "events"))
    expected = unusual_events(spark, whole).select(events.ALERT_COLS).collect()
    rows.sort(key=lambda r: r[1] or START)
    if order != "forward":
        rows = rows[::-1] if order == "backward" else [rows[i] for i in np.random.default_rng(2).permutation(len(rows))]
    cuts = [0, 300, 310, 311, 700, len(rows)]
    for start, end in zip(cuts[:-1], cuts[1:]):
        # Every part is a run of its own that goes on from the checkpoint.
        part = spark.createDataFrame(rows[start:end], SCHEMAS["events"])
        part.coalesce(1).write.mode("append").parquet(table_path(arriving, "events"))
        stream = events.read_event_stream(spark, arriving)
        events.stream_unusual_events(stream, table, str(tmp_path / "checkpoint"), slot_seconds=600, block_rows=200).awaitTermination()
    found = events.read_unusual_events(spark, table).collect()
    assert len(expected) > 10
    close = lambda alerts: sorted((str(r[:4]), round(r.score, 9)) for r in alerts)
    assert close(found) == close(expected)


def test_merged_batches_hold_every_row_once(spark, tmp_path):
    log = BatchLog(str(tmp_path), "x BIGINT, part BIGINT", partition="part", fan=2)
    assert log.batches(spark) == 0 and log.read(spark).count() == 0
    for batch in [0, 1, 2, 3, 3, 4, 5, 6]:
        log.write(spark.range(batch, batch + 1).selectExpr("id AS x", "id % 2 AS part"), batch)
        assert log.batches(spark) == batch + 1
        assert sorted(r.x for r in log.read(spark).collect()) == list(range(batch + 1))
    assert sorted(r.x for r in log.read(spark, 5).collect()) == list(range(5))
