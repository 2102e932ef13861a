"""Searches of many queries over vectors that are split into shards.

Each distinct vector goes to one shard with the smallest ids that carry it, so a
vector that a third of the rows repeat is indexed once.  A shard is a single row
of packed arrays.  Queries travel to the shards in blocks and stream past them,
and the best of all shards are merged at the end.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieswatch.llm.store import saved

SHARDS = 6
SHARD_BYTES = 128_000_000
QUERY_BLOCK = 1_000
# A task searches a shard for so many blocks of queries.
TASK_BLOCKS = 8
Found = tuple[np.ndarray, np.ndarray, np.ndarray]


def pack(**arrays: np.ndarray) -> bytes:
    """Named arrays as bytes."""
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def unpack(data: bytes) -> dict[str, np.ndarray]:
    """The arrays that ``pack`` was given."""
    with np.load(io.BytesIO(data)) as found:
        return dict(found)


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` of the vectors that can be compared, once per id.

    Null and zero vectors, those with null or non-finite components and those of
    an unusual length take no part.  Of several vectors of an id, the smallest does.
    """
    finite = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(vector, x -> x <> 0)"
    rows = vectors.select("vec_id", F.col("embedding").alias("vector")).where("vec_id IS NOT NULL AND vector IS NOT NULL").where(finite)
    rows = saved(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def to_shards(points: DataFrame, key: str, k: int, build: Callable[[pd.DataFrame], bytes]) -> tuple[DataFrame, int]:
    """Index the distinct values of ``key`` of ``points(vec_id, key)``; one row ``(shard, block, data)`` per shard.

    ``build`` gets the distinct values with ``ids``, the ``k`` + 1 smallest ids of each.
    """
    order = Window.partitionBy(key).orderBy("vec_id")
    nearest = points.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    distinct = saved(nearest.groupBy(key).agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct")
    size = distinct.agg(F.count("*").alias("rows"), F.coalesce(F.max(F.size(key)), F.lit(0)).alias("width")).first()
    shards = max(SHARDS, -(-size["rows"] * 8 * (size["width"] + k + 1) // SHARD_BYTES))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "block": [-1], "data": [build(group)]})

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64(key), F.lit(shards)).cast("int"))
    # A stated number of partitions keeps small shards from being merged into one task.
    dealt = dealt.repartition(4 * shards, "shard")
    return saved(dealt.groupBy("shard").applyInPandas(run, "shard INT, block INT, data BINARY"), "shards"), shards


def nearest_of_shards(
    index: DataFrame, shards: int, queries: DataFrame, key: str, k: int, search: Callable[[dict, np.ndarray], Found], best_first: str
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best of all shards for each of ``queries(vec_id, key)``.

    ``search`` gets the arrays of a shard and a block of queries, and returns
    query rows, rows of the shard's ``ids`` and scores.  ``best_first`` is the
    order of scores, ``score`` or ``score DESC``; ties go to the smaller id.
    """

    def block(group: pd.DataFrame) -> pd.DataFrame:
        data = pack(ids=group["vec_id"].to_numpy(), values=np.stack(group[key]) if group[key].dtype == object else group[key].to_numpy())
        return pd.DataFrame({"block": group["block"].iloc[:1], "data": [data]})

    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    sent = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    sent = sent.groupBy("block").applyInPandas(block, "block INT, data BINARY")
    sent = sent.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "block", "data")
    # Every task gets a shard and some blocks of queries, so there is a copy of the shard for each.
    groups = -(-blocks // TASK_BLOCKS)
    copies = index.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    sent = sent.withColumn("group", F.pmod("block", F.lit(groups)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held = None, {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                arrays = unpack(row.data)
                if row.block < 0:
                    shard, held = row.shard, arrays
                elif row.shard == shard:
                    query, point, score = search(held, arrays["values"])
                    ids = held["ids"][point]
                    query, score = np.repeat(query, ids.shape[1]), np.repeat(score, ids.shape[1])
                    found = pd.DataFrame({"query_id": arrays["ids"][query], "vec_id": ids.ravel(), "score": score.astype(float)})
                    found = found[(found["vec_id"] >= 0) & (found["vec_id"] != found["query_id"])]
                    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, "DESC" not in best_first, True])
                    yield found.groupby("query_id").head(k)

    streamed = copies.unionByName(sent).repartitionById(shards * groups, F.col("shard") * groups + F.col("group"))
    streamed = streamed.sortWithinPartitions("block")
    found = streamed.mapInPandas(run, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.expr(best_first.split()[0]).desc() if "DESC" in best_first else F.col("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def id_table(ids: pd.Series) -> np.ndarray:
    """Lists of ids as one array, filled up with -1."""
    out = np.full((len(ids), max(map(len, ids))), -1, np.int64)
    for row, own in zip(out, ids):
        row[: len(own)] = own
    return out
