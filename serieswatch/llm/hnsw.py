"""Approximate nearest neighbours by inner product on small-world graphs.

Every shard has a hierarchy of graphs over its vectors.  The bottom one holds
all; each above holds a sixteenth of the one below.  A search walks down: it
follows the links towards the query on a sparse level and enters the next one
where it ended.  Links are flat arrays with a row per vector.  Vectors get one
more component that gives all the same length, so the largest inner product is
the smallest distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from serieswatch.llm.vector_shards import Found, id_table, nearest_of_shards, pack, to_shards, usable

LINKS = 24
SPARSER = 16
BEAM = 96
STEP = 4
BATCH = 256


def walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest rows that each query reaches from ``entry``, nearest first, with their inner products.

    Missing places hold row -1.  All queries advance together, ``STEP`` of their
    best unvisited rows at a time.
    """
    n = len(queries)
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, -1] = True
    near, value = np.full((n, beam), -1), np.full((n, beam), -np.inf, np.float32)
    near[:, : entry.shape[1]] = entry
    value[:, : entry.shape[1]] = np.where(entry >= 0, np.einsum("qed,qd->qe", points[entry], queries), -np.inf)
    np.put_along_axis(seen, entry, True, axis=1)
    opened = near < 0
    live = np.arange(n)
    while len(live):
        rows = live[:, None]
        pick = np.argpartition(np.where(opened[live], np.inf, -value[live]), STEP, axis=1)[:, :STEP]
        source = np.where(opened[rows, pick], -1, near[rows, pick])
        opened[rows, pick] = True
        new = np.where(source[:, :, None] >= 0, links[source], -1).reshape(len(live), -1)
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows, new]] = -1
        seen[rows, new] = True
        found = np.where(new >= 0, np.einsum("qed,qd->qe", points[new], queries[live]), -np.inf)
        all_near, all_value = np.concatenate([near[live], new], axis=1), np.concatenate([value[live], found], axis=1)
        all_opened = np.concatenate([opened[live], new < 0], axis=1)
        best = np.argpartition(-all_value, beam - 1, axis=1)[:, :beam]
        near[live], value[live], opened[live] = (np.take_along_axis(x, best, axis=1) for x in (all_near, all_value, all_opened))
        live = live[~opened[live].all(axis=1)]
    order = np.argsort(-value, axis=1, kind="stable")
    return np.take_along_axis(near, order, axis=1), np.take_along_axis(value, order, axis=1)


def _spread(points: np.ndarray, near: np.ndarray, value: np.ndarray, keep: int) -> np.ndarray:
    """Up to ``keep`` links per row: a neighbour counts less if a nearer one is closer to it than the row."""
    among = np.einsum("qad,qbd->qab", points[near], points[near])
    nearer = np.tri(near.shape[1], k=-1, dtype=bool)
    hidden = ((among > value[:, :, None]) & nearer & (near[:, None, :] >= 0)).sum(axis=2)
    rank = np.argsort(np.where(near < 0, 1 << 20, hidden), axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(near, rank, axis=1)


def _join(points: np.ndarray, links: np.ndarray, new: np.ndarray, near: np.ndarray, value: np.ndarray) -> None:
    """Link the rows ``new`` with their neighbours, both ways."""
    chosen = _spread(points, near, value, LINKS)
    links[new, : chosen.shape[1]] = chosen
    back, source = chosen.ravel(), np.repeat(new, chosen.shape[1])
    back, source = back[back >= 0], source[back >= 0]
    order = np.argsort(back, kind="stable")
    target, first, count = np.unique(back[order], return_index=True, return_counts=True)
    extra = np.full((len(target), min(int(count.max(initial=0)), 2 * LINKS)), -1)
    for i in range(extra.shape[1]):
        has = count > i
        extra[has, i] = source[order][first[has] + i]
    both = np.concatenate([links[target], extra], axis=1)
    reach = np.where(both >= 0, np.einsum("qed,qd->qe", points[both], points[target]), -np.inf)
    rank = np.argsort(-reach, axis=1, kind="stable")
    both, reach = np.take_along_axis(both, rank, axis=1), np.take_along_axis(reach, rank, axis=1)
    kept = _spread(points, both, reach, links.shape[1])
    links[target, : kept.shape[1]] = kept


def build_graph(points: np.ndarray) -> list[np.ndarray]:
    """Links of every level, sparsest first; level ``i`` holds the first rows only."""
    sizes = [len(points)]
    while sizes[-1] > SPARSER * LINKS:
        sizes.append(sizes[-1] // SPARSER)
    levels: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, 2 * LINKS), -1)
        start = min(size, BATCH)
        value = points[:start] @ points[:start].T
        np.fill_diagonal(value, -np.inf)
        near = np.argsort(-value, axis=1, kind="stable")[:, : min(BEAM, start - 1)]
        if start > 1:
            _join(points[:size], links, np.arange(start), near, np.take_along_axis(value, near, axis=1))
        done = start
        while done < size:
            new = np.arange(done, min(size, done + min(BATCH, done)))
            # A sparser level serves as soon as all its rows are linked on this one.
            entry = descend(points, [upper for upper in levels if len(upper) <= done], points[new])
            near, value = walk(points[:done], links[:done], points[new], entry, BEAM)
            _join(points[:size], links, new, near, value)
            done = new[-1] + 1
        levels.append(links)
    return levels


def descend(points: np.ndarray, levels: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Rows at which the queries enter the level below ``levels``."""
    entry = np.zeros((len(queries), 1), np.int64)
    for links in levels:
        entry = walk(points[: len(links)], links, queries, entry, 2 * STEP)[0][:, :1]
    return entry


def _index(rows: pd.DataFrame) -> bytes:
    """Graph of one shard; rows are shuffled, since the first ones make up the sparse levels."""
    rows = rows.sample(frac=1, random_state=1)
    vectors = np.stack(rows["vector"]).astype(np.float64)
    length = np.einsum("ij,ij->i", vectors, vectors)
    points = np.column_stack([vectors, np.sqrt(np.maximum(length.max() - length, 0))]).astype(np.float32)
    levels = build_graph(points)
    graph = {f"links{i}": links.astype(np.int32) for i, links in enumerate(levels)}
    return pack(ids=id_table(rows["ids"]), vectors=vectors, points=points, **graph)


def nearest_vectors(vectors: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of largest inner product found for each query.

    Queries are the rows of ``vectors(vec_id, embedding)`` whose id is divisible
    by ``every``; all other rows are candidates.  Scores are exact, in double
    precision, and ties go to the smaller id.  Rows that ``usable`` leaves out
    take no part; fewer than ``k`` candidates give fewer rows.
    """
    points = usable(vectors)

    def search(shard: dict[str, np.ndarray], queries: np.ndarray) -> Found:
        levels = [shard[f"links{i}"] for i in range(sum(name.startswith("links") for name in shard))]
        wanted = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        near = []
        for at in range(0, len(wanted), BATCH):
            some = wanted[at : at + BATCH]
            entry = descend(shard["points"], levels[:-1], some)
            near.append(walk(shard["points"], levels[-1], some, entry, BEAM)[0][:, : 2 * k])
        query, place = np.nonzero(np.concatenate(near) >= 0)
        point = np.concatenate(near)[query, place]
        return query, point, np.einsum("ij,ij->i", shard["vectors"][point], queries[query].astype(np.float64))

    index, shards = to_shards(points, "vector", k, _index)
    return nearest_of_shards(index, shards, points.where(f"vec_id % {every} = 0"), "vector", k, search, "score DESC")
