"""Removal of passages that occur more than once anywhere in a collection.

A passage counts from ``length`` bytes on.  Every window of that many bytes is
filed under one anchor, the substring with the smallest hash in it; equal windows
have equal anchors.  Neighbouring windows with the same anchor form a stretch of
text.  Stretches that are equal as a whole repeat in full and are folded into one.
Of the others, those that share an anchor are indexed together with a
Burrows-Wheeler transform, which finds the windows they have in common.

An anchor that very many different stretches share is no bottleneck: these are
halved and filed anew under the bytes that all windows of a half have in common,
until every group fits into one index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieswatch.llm.bwt import repeated_starts
from serieswatch.llm.hashing import BYTE_CODES, U64, mix, powers, sliding_min
from serieswatch.llm.store import saved

ANCHOR_BYTES = 32
# An index takes some 150 times its text in memory, so groups of up to 1.5 MB stay small.
INDEX_BYTES = 500_000
GROUP_BYTES = 1_500_000
PLACE_MASK = 0xFFFFFF
PART_WINDOWS = 1 << 22
SEPARATOR = 256


def stretches(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, distance to the anchor, anchor hash and content hash of each stretch."""
    out = []
    for at in range(0, max(0, len(text) - length + 1), PART_WINDOWS):
        data = np.frombuffer(text, np.uint8)[at : at + PART_WINDOWS + length - 1]
        up, down = powers(len(data))
        total = np.zeros(len(data) + 1, U64)
        np.cumsum(BYTE_CODES[data] * up[: len(data)], out=total[1:])
        size = min(ANCHOR_BYTES, length)
        hashes = mix((total[size:] - total[:-size]) * down[: len(data) - size + 1])
        placed = hashes & ~U64(PLACE_MASK) | np.arange(len(hashes), dtype=U64)
        anchor = (sliding_min(placed, length - size + 1) & U64(PLACE_MASK)).astype(np.int64)
        start = np.flatnonzero(np.diff(anchor, prepend=-1))
        windows = np.diff(start, append=len(anchor))
        end = start + windows + length - 1
        content = mix((total[end] - total[start]) * down[start] + windows.astype(U64))
        out.append((start + at, windows, anchor[start] - start, hashes[anchor[start]].view(np.int64), content.view(np.int64)))
    return tuple(map(np.concatenate, zip(*out))) if out else (np.zeros(0, np.int64),) * 5


def runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans as maximal runs in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])[: len(starts)]
    return starts[new], reach[np.flatnonzero(np.append(new[1:], True))] if len(starts) else reach


def _common(group: list[tuple], length: int) -> Iterator[tuple]:
    """``(text_key, start, end)`` of all that the stretches ``(anchor, text_key, start, piece)`` share."""
    pieces = [np.append(np.frombuffer(piece, np.uint8).astype(np.int64), SEPARATOR) for *_, piece in group]
    repeated = repeated_starts(np.concatenate(pieces), length)
    at = 0
    for (_, key, start, piece), symbols in zip(group, pieces):
        own = np.flatnonzero(repeated[at : at + len(piece) - length + 1])
        at += len(symbols)
        if key is not None:
            for a, b in zip(*runs(own, own + length)):
                yield key, start + int(a), start + int(b)


def _indexed(pieces: DataFrame, length: int) -> DataFrame:
    """Index the groups ``pieces(anchor, text_key, start, piece)``, several small ones at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(group: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(list(_common(group, length)), columns=["text_key", "start", "end"])

        held, size = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if size >= INDEX_BYTES and row[0] != held[-1][0]:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield found(held)

    sorted_pieces = pieces.select("anchor", "text_key", "start", "piece").repartition("anchor").sortWithinPartitions("anchor")
    return sorted_pieces.mapInPandas(run, "text_key BINARY, start BIGINT, end BIGINT")


def _refiled(large: DataFrame, length: int, width: int) -> DataFrame:
    """Cut stretches where the distance of a window to its anchor is a multiple of ``width``.

    The windows between two cuts have ``length`` - ``width`` + 1 bytes in common,
    and each part is filed anew under these.
    """
    windows = F.length("piece") - (length - 1)
    upper = F.least(windows, F.col("lead") % width + 1).cast("int")
    parts = F.array(F.struct(F.lit(0).alias("skip"), upper.alias("n")), F.struct(upper.alias("skip"), (windows - upper).alias("n")))
    cut = large.withColumn("part", F.explode(parts)).where("part.n > 0").withColumn("lead", F.expr("lead - part.skip"))
    cut = cut.withColumn("piece", F.expr(f"substring(piece, part.skip + 1, part.n + {length - 1})"))
    core = F.expr(f"xxhash64(substring(piece, int(lead % {width}) + 1, {length - width + 1}), lead div {width})")
    return cut.select(core.alias("anchor"), "text_key", F.expr("start + part.skip").alias("start"), "lead", "piece")


def remove_repeated_passages(docs: DataFrame, length: int = 400, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """What is left of every row of ``docs(doc_id, text)`` without repeated passages.

    A byte goes when a string of ``length`` bytes covers it that also starts
    elsewhere in the collection, the same text included.  Strings are judged on
    the texts as given and never run from one text into the next.  Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept_sha256`` and ``kept``, the bytes that remain.

    Null texts count as empty.  Repeated rows are repeats of each other.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    rows = rows.withColumn("text_key", F.unhex(F.substring(F.sha2("data", 256), 1, 32)))

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [stretches(data, length) for data in batch["data"]]
            columns = dict(zip(("start", "windows", "lead", "anchor", "content"), map(list, zip(*found))))
            yield pd.DataFrame({"text_key": batch["text_key"], **columns})

    schema = "text_key BINARY, start ARRAY<BIGINT>, windows ARRAY<BIGINT>, lead ARRAY<BIGINT>"
    schema += ", anchor ARRAY<BIGINT>, content ARRAY<BIGINT>"
    marked = rows.where(F.length("data") >= length).select("text_key", "data").mapInPandas(mark, schema)
    parts = marked.select("text_key", F.explode(F.arrays_zip("start", "windows", "lead", "anchor", "content")).alias("s")).select("text_key", "s.*")
    parts = saved(parts, "stretches")
    kinds = parts.groupBy("anchor", "content", "windows").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "start", "lead")).alias("first"))
    kinds = saved(kinds, "kinds")
    whole = parts.join(kinds.where("n > 1").select("anchor", "content", "windows"), ["anchor", "content", "windows"], "left_semi")
    covered = whole.select("text_key", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end"))

    # One copy of each different stretch of a shared anchor goes to the index, unless all repeat as they are.
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("m"), F.min("n").alias("least")).where("m > 1 AND least = 1").select("anchor")
    wanted = kinds.join(shared, "anchor", "left_semi").select("anchor", "windows", "n", "first.*")
    texts = rows.dropDuplicates(["text_key"]).select("text_key", "data")
    pieces = texts.join(wanted, "text_key").select(
        "anchor", "text_key", "start", "lead", F.expr(f"substring(data, int(start) + 1, int(windows) + {length - 1})").alias("piece")
    )
    pieces, width = saved(pieces, "pieces"), 1 << (length - 1).bit_length()
    while True:
        sizes = pieces.groupBy("anchor").agg(F.sum(F.length("piece")).alias("bytes"), F.count("*").alias("m")).where("m > 1")
        large = sizes.where(F.col("bytes") > group_bytes).select("anchor")
        small = pieces.join(sizes.where(F.col("bytes") <= group_bytes).select("anchor"), "anchor", "left_semi")
        covered = covered.unionByName(saved(_indexed(small, length), "repeats"))
        if large.isEmpty():
            break
        width //= 2
        halves = saved(_refiled(pieces.join(large, "anchor", "left_semi"), length, min(width, length)), "halves")
        kinds = halves.groupBy("anchor", "piece").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "start", "lead")).alias("first"))
        same = halves.join(kinds.where("n > 1").select("anchor", "piece"), ["anchor", "piece"], "left_semi")
        covered = covered.unionByName(same.select("text_key", "start", (F.col("start") + F.length("piece")).alias("end")))
        pieces = saved(kinds.select("anchor", "first.*", "piece"), "pieces")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for data, spans in zip(batch["data"], batch["spans"]):
                pairs = np.array([(s["start"], s["end"]) for s in spans] if spans is not None else [], np.int64).reshape(-1, 2)
                starts, ends = runs(pairs[:, 0], pairs[:, 1])
                kept = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)]))
                out.append((len(data), len(data) - len(kept), len(starts), hashlib.sha256(kept).hexdigest(), kept))
            result = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
            result.insert(0, "doc_id", batch["doc_id"].array)
            yield result

    # Every copy of a text reports the same spans, so each counts once.
    spans = covered.distinct().groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    schema = "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept_sha256 STRING, kept BINARY"
    return rows.join(spans, "text_key", "left").select("doc_id", "data", "spans").mapInPandas(cut, schema)
