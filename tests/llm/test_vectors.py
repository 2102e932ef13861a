"""Vector searches against brute force, with copies, ties and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest

from serieswatch.llm import hamming, hnsw, vector_shards

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


@pytest.fixture(scope="module")
def values() -> np.ndarray:
    """1,500 made-up vectors, a third of them equal."""
    out = np.random.default_rng(4).normal(size=(1500, 24)).astype(np.float32)
    out[::3] = out[0]
    return out


@pytest.fixture(scope="module")
def vectors(spark, values):
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0]]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(values)] + [(2000 + 20 * i, v, 0) for i, v in enumerate(odd)]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA).cache()


def test_nearest_vectors(spark, vectors, values):
    found = hnsw.nearest_vectors(vectors).toPandas().sort_values(["query_id", "rank"])
    exact = values.astype(float) @ values.astype(float).T
    hits = 0
    for query, rows in found.groupby("query_id"):
        score = exact[query].copy()
        score[query] = -np.inf
        assert len(rows) == 20 and query not in set(rows["vec_id"])
        assert np.allclose(rows["score"], exact[query][rows["vec_id"]])
        hits += (rows["score"] >= np.sort(score)[-20] - 1e-9).sum()
    assert found["query_id"].nunique() == 75 and hits / len(found) > 0.95
    assert hnsw.nearest_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [300, 4_200, 20_000])
def test_graphs_of_any_size_find_near_vectors(size):
    points = np.random.default_rng(size).normal(size=(size, 16)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    levels = hnsw.build_graph(points)
    queries = points[:: size // 100]
    near = hnsw.walk(points, levels[-1], queries, hnsw.descend(points, levels[:-1], queries), hnsw.BEAM)[0][:, :20]
    exact = np.argsort(-(queries @ points.T), axis=1)[:, :20]
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(near.tolist(), exact.tolist())]) > 0.95


def test_searches_with_several_tasks_for_a_shard(spark, vectors, monkeypatch):
    clashing = vectors.selectExpr("*", "1 AS shard", "2 AS block", "3 AS vector", "4 AS score", "5 AS code", "6 AS n")
    codes = hamming.sign_codes(clashing)
    expected = [set(map(tuple, f.collect())) for f in (hnsw.nearest_vectors(vectors), hamming.nearest_by_hamming(codes))]
    monkeypatch.setattr(vector_shards, "QUERY_BLOCK", 10)
    monkeypatch.setattr(vector_shards, "TASK_BLOCKS", 3)
    assert expected == [set(map(tuple, f.collect())) for f in (hnsw.nearest_vectors(clashing), hamming.nearest_by_hamming(codes))]


def test_nearest_codes_are_exact(spark, vectors, values):
    found = hamming.nearest_by_hamming(hamming.sign_codes(vectors)).toPandas().sort_values(["query_id", "rank"])
    bits = values > 0
    for query, rows in found.groupby("query_id"):
        distance = (bits != bits[query]).sum(axis=1)
        distance[query] = 99
        best = np.lexsort((np.arange(len(bits)), distance))[:20]
        assert rows["vec_id"].tolist() == best.tolist() and rows["distance"].tolist() == distance[best].tolist()
    assert hamming.nearest_by_hamming(hamming.sign_codes(spark.createDataFrame([], SCHEMA))).count() == 0


def test_codes_use_all_components(spark):
    # Made-up vectors that differ only after their first 64 components.
    values = np.ones((60, 100), np.float32)
    values[:, 64:] = np.random.default_rng(5).normal(size=(60, 36))
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(values)], SCHEMA)
    found = hamming.nearest_by_hamming(hamming.sign_codes(vectors), k=5).toPandas().sort_values(["query_id", "rank"])
    assert found["query_id"].nunique() == 3
    for query, rows in found.groupby("query_id"):
        distance = ((values > 0) != (values[query] > 0)).sum(axis=1)
        distance[query] = 999
        assert rows["vec_id"].tolist() == np.lexsort((np.arange(60), distance))[:5].tolist()
