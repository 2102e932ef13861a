"""Token ids in a compressed binary format, written and read with Spark.

A token file is a Parquet table with one row per chunk.  A chunk holds whole
documents; its ids are cut into blocks of a fixed size, each block is turned
into byte planes (all lowest bytes, then all next bytes, ...), and every plane
is compressed with zstandard.  Planes of high bytes are nearly constant, so they
shrink to almost nothing.  The row also lists the documents of the chunk and how
many ids each has, which makes every chunk readable by itself.  The chunk index
beside it says at which id of the whole collection each chunk starts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from serieswatch.llm.pieces import PieceEncoder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
CHUNK_SCHEMA = "part INT, chunk INT, n_ids BIGINT, doc_ids ARRAY<BIGINT>, doc_sizes ARRAY<BIGINT>, planes ARRAY<BINARY>"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of each block of ids, lowest bytes first."""
    pack = zstandard.ZstdCompressor(level=1).compress
    out = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = np.ascontiguousarray(ids[at : at + BLOCK_IDS], "<u4")
        out += [pack(plane.tobytes()) for plane in block.view(np.uint8).reshape(-1, 4).T]
    return out


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    ids = np.empty((n_ids, 4), np.uint8)
    for i, plane in enumerate(planes):
        block, byte = divmod(i, 4)
        rows = ids[block * BLOCK_IDS : (block + 1) * BLOCK_IDS]
        rows[:, byte] = np.frombuffer(unpack(plane), np.uint8)
    return ids.reshape(-1).view("<u4")


def _chunk(part: int, number: int, docs: list[tuple[int | None, np.ndarray]]) -> pd.DataFrame:
    ids = np.concatenate([x for _, x in docs])
    row = [part, number, len(ids), [i for i, _ in docs], [len(x) for _, x in docs], to_planes(ids)]
    return pd.DataFrame([row], columns=["part", "chunk", "n_ids", "doc_ids", "doc_sizes", "planes"])


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encode ``docs`` in ascending ``doc_id`` order and write ``path``/chunks and ``path``/index.

    Every document gets ``end_id`` after its own ids, so a null or empty text
    has that one id.  Rows that share a ``doc_id`` are kept and ordered by
    text; a null ``doc_id`` comes first.  An empty table gives empty files.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)

        def encode_new(pieces: list[str]) -> list[bytes]:
            found = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
            return [np.array(x.ids, "<u4").tobytes() for x in found]

        encoder = PieceEncoder(tokenizer, encode_new)
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            doc_ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            for doc_id, ids in zip(doc_ids, encoder.encode(batch["text"].tolist())):
                held.append((doc_id, np.append(ids, np.uint32(end_id))))
                size += len(ids) + 1
                if size >= CHUNK_IDS:
                    yield _chunk(part, number, held)
                    number, held, size = number + 1, [], 0
        if held:
            yield _chunk(part, number, held)

    ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id")).sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(run, CHUNK_SCHEMA).write.option("compression", "none").parquet(f"{path}/chunks")
    # The index has a row per chunk of about a million ids, so one window over it is small.
    chunks = docs.sparkSession.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks").select("part", "chunk", "n_ids")
    before = Window.orderBy("part", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written token files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is over the
    ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = from_planes(list(row.planes), int(row.n_ids))
                ends = np.cumsum(np.asarray(row.doc_sizes, np.int64))
                starts = ends - row.doc_sizes
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids], "Int64"),
                        "start": int(row.start) + starts,
                        "n_tokens": ends - starts,
                        "ids_crc32": sums,
                    }
                )

    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks")
    index = spark.read.schema("part INT, chunk INT, n_ids BIGINT, start BIGINT").parquet(f"{path}/index")
    rows = chunks.join(index.drop("n_ids"), ["part", "chunk"]).select("n_ids", "doc_ids", "doc_sizes", "planes", "start")
    return rows.mapInPandas(run, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT")
