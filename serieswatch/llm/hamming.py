"""Exact nearest binary codes by incremental multi-index hashing.

A code is cut into segments, and each segment has a table of its values.  If two
codes differ in few bits, one of their segments differs in very few.  A search
looks up all segment values within a radius of the query's, and widens the radius
until no code outside can be nearer than the ``k`` best found so far.
"""

from __future__ import annotations

import functools
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieswatch.llm.hashing import U64
from serieswatch.llm.vector_shards import Found, id_table, nearest_of_shards, pack, to_shards, usable

WORD_BITS, SEGMENT_BITS = 64, 16


def sign_codes(vectors: DataFrame) -> DataFrame:
    """``(vec_id, code)``: a bit per component, set where it is positive.

    A code is a list of as many 64-bit words as the vectors need; the upper bits
    of the last one are unset.
    """

    @F.pandas_udf("array<bigint>")
    def code(values: pd.Series) -> pd.Series:
        if not len(values):
            return pd.Series([], dtype=object)
        bits = np.stack(values) > 0
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % WORD_BITS)))
        return pd.Series(list(np.packbits(bits, axis=1, bitorder="little").view("<i8")))

    return usable(vectors).select("vec_id", code("vector").alias("code"))


@functools.cache
def flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)


def _segments(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(codes, np.int64).view(np.uint16).astype(np.int64)


def _index(rows: pd.DataFrame) -> bytes:
    codes = np.stack(rows["code"]).astype(np.int64)
    parts = _segments(codes)
    order = np.argsort(parts, axis=0, kind="stable")
    starts = [np.searchsorted(parts[order[:, s], s], np.arange((1 << SEGMENT_BITS) + 1)) for s in range(parts.shape[1])]
    return pack(ids=id_table(rows["ids"]), codes=codes, order=order.astype(np.int32), starts=np.array(starts, np.int32))


def nearest_codes(shard: dict[str, np.ndarray], query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a shard and their distances, among them surely the ``k`` nearest and all ties."""
    codes, own = shard["codes"], _segments(query[None])[0]
    seen = np.zeros(len(codes), bool)
    rows, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    code_bits = WORD_BITS * len(query)
    within = np.zeros(code_bits + 1, np.int64)
    for radius in range(SEGMENT_BITS + 1):
        for segment in range(len(own)):
            value = own[segment] ^ flips(radius)
            first, last = shard["starts"][segment][value], shard["starts"][segment][value + 1]
            size = (last - first).astype(np.int64)
            at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            found = shard["order"][at, segment]
            found = found[~seen[found]]
            seen[found] = True
            distance = np.bitwise_count((codes[found] ^ query).view(U64)).sum(axis=1, dtype=np.int64)
            rows.append(found)
            distances.append(distance)
            within += np.bincount(distance, minlength=code_bits + 1)
            # An unseen code differs by more than the radius in the segments done, and by it in the others.
            covered = len(own) * radius + segment
            if within[: covered + 1].sum() >= k:
                return np.concatenate(rows), np.concatenate(distances)
    return np.concatenate(rows), np.concatenate(distances)


def nearest_by_hamming(codes: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, distance)``: exactly the ``k`` nearest codes of each query.

    Queries are the rows of ``codes(vec_id, code)`` whose id is divisible by
    ``every``; every row but the query's own is a candidate.  Ties go to the
    smaller id.  Fewer than ``k`` candidates give fewer rows.
    """

    def search(shard: dict[str, np.ndarray], queries: np.ndarray) -> Found:
        found = []
        for i, query in enumerate(queries):
            # One more than k, since the query's own row may be among them.
            rows, distances = nearest_codes(shard, query, k + 1)
            limit = np.partition(distances, k)[k] if len(distances) > k + 1 else WORD_BITS * len(query)
            near = distances <= limit
            found.append((np.full(near.sum(), i), rows[near], distances[near]))
        query, point, distance = (np.concatenate(x) for x in zip(*found))
        return query, point, distance

    index, shards = to_shards(codes, "code", k, _index)
    found = nearest_of_shards(index, shards, codes.where(f"vec_id % {every} = 0"), "code", k, search, "score")
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("int").alias("distance"))
