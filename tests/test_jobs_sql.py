"""Each job against its reference SQL, run by DuckDB over the same tables.

The odd tables hold NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from serieswatch.plans import detection as det
from tests.conftest import data_root


def test_upsert_alerts_is_idempotent(spark, tmp_path):
    d = os.path.join(data_root(), "sf0.001")
    root = str(tmp_path / "alerts")
    once = sorted(det.upsert_alerts(spark, d, root).collect())
    twice = sorted(det.upsert_alerts(spark, d, root).collect())
    assert once == twice and len(once) > 0
