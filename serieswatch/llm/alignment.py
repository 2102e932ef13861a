"""Aligns the tokens of two tokenizers and counts which ids stand for the same text.

Both tokenizers cut a text into tokens of known bytes.  Places where both end a token
cut it into groups, and tokens that overlap are linked.  Most links join two tokens of
the same bytes.  For these the id of the second tokenizer is known beforehand, so their
documents are counted in a vector as long as the first vocabulary.  Only the other links
are counted as pairs by a shuffle.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from serieswatch.llm.bpe import codec
from serieswatch.llm.pieces import PieceEncoder
from serieswatch.llm.store import saved

BLOCK_CHARS = 500_000
# So many of the most frequent pairs are looked up without a shuffle.  Any other pair is
# in less than this share of all rows, so no key of the shuffle is hot.
FREQUENT_PAIRS = 200_000

ALIGNED_SCHEMA = (
    "row BIGINT, doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups STRING, "
    "same ARRAY<INT>, same_times ARRAY<INT>, pairs ARRAY<BIGINT>, pair_times ARRAY<INT>"
)


@dataclass
class Vocabularies:
    """Files of a byte-level vocabulary (A) and a sentence-piece model (B), and the bytes of their tokens.

    ``same`` holds for every id of A the id of B with equal bytes, or -1.
    """

    definition: str
    model: bytes
    bytes_a: list[bytes]
    bytes_b: list[bytes]
    same: np.ndarray


def read_vocabularies(byte_level_file: str, piece_file: str) -> Vocabularies:
    with open(byte_level_file, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_file, "rb") as file:
        model = file.read()
    pieces = SentencePieceProcessor(model_proto=model)
    ids = range(pieces.get_piece_size())
    names = [pieces.id_to_piece(i) for i in ids]
    bytes_b = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids, names)]
    # A byte has a token of its own only for characters without a piece.
    usual = [i for i in ids if not (pieces.is_control(i) or pieces.is_unknown(i))]
    id_of = {bytes_b[i]: i for i in sorted(usual, key=pieces.is_byte, reverse=True)}
    bytes_a = codec(definition).bytes_of
    same = np.array([id_of.get(token, -1) for token in bytes_a], np.int64)
    return Vocabularies(definition, model, bytes_a, bytes_b, same)


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens of many texts at once."""

    def __init__(self, known: Vocabularies):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.known = known
        tokenizer = Tokenizer.from_str(known.definition)
        tokenizer.encode_special_tokens = True

        def encode_new(pieces: list[str]) -> list[bytes]:
            found = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
            return [np.array(x.ids, "<u4").tobytes() for x in found]

        self.encoder = PieceEncoder(tokenizer, encode_new)
        self.encoder.special = {}  # Their strings inside texts are ordinary text.
        self.pieces = SentencePieceProcessor(model_proto=known.model)
        self.size_a = np.array([len(x) for x in known.bytes_a])
        self.size_b = np.array([len(x) for x in known.bytes_b])
        # What an id adds to the list of groups: odd entries end the id's side of a group.
        self.names = [f"{i}{end}" for i in range(len(self.size_a)) for end in ",|"]
        self.names += [f"{i}{end}" for i in range(len(self.size_b)) for end in ",;"]

    def tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers per text; none where either does not give back the text behind a space."""
        none = np.zeros(0, np.int64)
        all_a, all_b = [], []
        spaced = [f" {t}" if t else "" for t in texts]
        for text, a, b in zip(spaced, self.encoder.encode(spaced), self.pieces.encode([t or "" for t in texts], num_threads=1)):
            data = text.encode()
            kept = all(b"".join(map(of.__getitem__, ids)) == data for of, ids in ((self.known.bytes_a, a.tolist()), (self.known.bytes_b, b)))
            all_a.append(a.astype(np.int64) if kept else none)
            all_b.append(np.array(b, np.int64) if kept else none)
        return all_a, all_b

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns from ``n_a`` to ``pair_times`` for some texts.

        All texts lie behind each other on one line of bytes, and every stretch
        between two neighbouring token ends is one link.
        """
        all_a, all_b = self.tokens(texts)
        n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (all_a, all_b))
        a, b = np.concatenate(all_a), np.concatenate(all_b)
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        marks = np.zeros(1 + (ends_a[-1] if len(a) else 0), np.uint8)
        marks[ends_a] += 1
        marks[ends_b] += 2
        links = np.flatnonzero(marks)
        ends = marks[links].astype(np.int64)
        both = ends == 3
        upto_a, upto_b = np.cumsum(ends & 1), np.cumsum(ends >> 1)
        left, right = a[upto_a - (ends & 1)], b[upto_b - (ends >> 1)]
        text_ends = np.concatenate([[0], ends_a])[np.cumsum(n_a)]
        links_before = np.concatenate([[0], np.searchsorted(links, text_ends, side="right")])
        groups_before = np.concatenate([[0], np.cumsum(both)])
        n_links, n_groups = np.diff(links_before), np.diff(groups_before[links_before])
        groups = self._groups(a, b, ends, both, upto_a, upto_b, np.cumsum(n_a + n_b))

        # Distinct pairs of each text with the number of their links.
        width = len(self.size_b)
        text = np.repeat(np.arange(len(texts)), n_links)
        found, times = np.unique((text * len(self.size_a) + left) * width + right, return_counts=True)
        rest, right = np.divmod(found, width)
        text, left = np.divmod(rest, len(self.size_a))
        same = self.known.same[left] == right

        def lists(chosen: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
            offsets = np.searchsorted(text[chosen], np.arange(len(texts) + 1)).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[chosen], kind))

        return [
            *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups, n_links)),
            pa.array(groups, pa.string()),
            lists(same, left, pa.int32()),
            lists(same, times, pa.int32()),
            lists(~same, left << 32 | right, pa.int64()),
            lists(~same, times, pa.int32()),
        ]

    def _groups(self, a, b, ends, both, upto_a, upto_b, text_ends) -> list[str]:
        """Groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        group = np.cumsum(both) - both
        has_a, has_b = ends != 2, ends != 1
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.concatenate([[0], upto_b[both]])[group[has_a]]] = 2 * a + both[has_a]
        order[np.arange(len(b)) + upto_a[both][group[has_b]]] = 2 * (len(self.size_a) + b) + both[has_b]
        bounds = [0, *text_ends.tolist()]
        return ["".join(map(self.names.__getitem__, order[i:j].tolist()))[:-1] for i, j in zip(bounds[:-1], bounds[1:])]


@functools.lru_cache(maxsize=1)
def _aligner(sent) -> Aligner:
    """One aligner per Python process."""
    return Aligner(sent.value)


def align_tokens(docs: DataFrame, known: Vocabularies) -> DataFrame:
    """The aligned tokens of every row of ``docs(doc_id, text)``, in the columns of ``ALIGNED_SCHEMA``.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the groups and ``n_links`` the
    overlapping pairs of tokens.  ``groups`` lists the ids of each group.  ``same`` holds
    the distinct ids of A that are linked with the id of equal bytes, ``pairs`` all other
    linked ids as ``a << 32 | b``, each with its number of links.

    A null or empty text has no tokens, nor has one that a tokenizer does not give back
    byte for byte.  Repeated rows get a number ``row`` each; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(known)
    names = [c.split()[0] for c in ALIGNED_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(sent)
        for batch in batches:
            sizes = np.cumsum([len(text.as_buffer()) if text.is_valid else 0 for text in batch["text"]])
            cuts = np.unique(np.searchsorted(sizes, np.arange(BLOCK_CHARS, sizes[-1] if len(sizes) else 0, BLOCK_CHARS)) + 1)
            edges = [0, *cuts.tolist(), len(batch)]
            for start, end in zip(edges[:-1], edges[1:]):
                if start < end:
                    part = batch.slice(start, end - start)
                    yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], *aligner.align(part["text"].to_pylist())], names)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, ALIGNED_SCHEMA)


def count_links(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """``a_id, b_id, n_docs, best, same``: in how many documents each pair of ids is linked.

    ``best`` marks the pairs that no other pair of the same ``a_id`` exceeds, ``same``
    those of equal bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(same), np.int64)
        for batch in batches:
            counts += np.bincount(batch["same"].flatten().to_numpy(), minlength=len(same))
        a = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(same[a]), pa.array(counts[a])], ["a_id", "b_id", "n"])

    equal = aligned.select("same").mapInArrow(run, "a_id BIGINT, b_id BIGINT, n BIGINT")
    equal = equal.groupBy("a_id", "b_id").agg(F.sum("n").alias("n_docs"))
    other = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    other = other.select(F.shiftright("pair", 32).alias("a_id"), F.expr("pair & 4294967295").alias("b_id"), "n_docs")
    both = equal.withColumn("same", F.lit(True)).unionByName(other.withColumn("same", F.lit(False)))
    # An id of A has at most as many rows here as B has ids.
    most = F.max("n_docs").over(Window.partitionBy("a_id"))
    return both.withColumn("best", F.col("n_docs") == most).select("a_id", "b_id", "n_docs", "best", "same")


def _same_totals(links: DataFrame, size: int) -> Column:
    """``(n_best, count_sum)`` over a document's links of equal bytes."""
    rows = links.where("same").select("a_id", "n_docs", "best").toArrow()
    counts, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    at = rows["a_id"].to_numpy()
    counts[at], best[at] = rows["n_docs"].to_numpy(), rows["best"].to_numpy()
    sent = links.sparkSession.sparkContext.broadcast((best, counts))

    @F.arrow_udf("n_best BIGINT, count_sum BIGINT")
    def totals(same: pa.Array, times: pa.Array) -> pa.Array:
        ids, n = same.flatten().to_numpy(), times.flatten().to_numpy()
        ends = np.cumsum(same.value_lengths().to_numpy(zero_copy_only=False))
        sums = []
        for table in sent.value:
            before = np.concatenate([[0], np.cumsum(table[ids] * n)])
            sums.append(pa.array(np.diff(before[np.concatenate([[0], ends])])))
        return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    return totals("same", "same_times")


def link_documents(aligned: DataFrame, known: Vocabularies, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Documents with ``n_best`` and ``count_sum`` in place of their links.

    The count of a link is the number of documents that hold its pair of ids.
    ``count_sum`` adds it up over all links of a document; ``n_best`` counts the links
    whose pair is the most frequent one of its id of A.
    """
    links = saved(count_links(aligned, known.same), "token_links")
    pairs = links.where("NOT same").select(F.expr("a_id << 32 | b_id").alias("pair"), "n_docs", "best")
    frequent = F.broadcast(pairs.orderBy(F.desc("n_docs"), "pair").limit(frequent_pairs))
    own = aligned.select("row", F.explode(F.arrays_zip("pairs", "pair_times")).alias("x"))
    own = own.select("row", F.col("x.pairs").alias("pair"), F.col("x.pair_times").alias("times"))
    counted = own.join(frequent, "pair").unionByName(own.join(frequent, "pair", "left_anti").join(pairs.hint("merge"), "pair"))
    sums = counted.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("times") * F.col("n_docs")).alias("_sum")
    )
    docs = aligned.withColumn("equal", _same_totals(links, len(known.same))).drop("same", "same_times", "pairs", "pair_times")
    total = lambda field, other: (F.col(f"equal.{field}") + F.coalesce(F.col(other), F.lit(0))).alias(field)
    kept = [c for c in docs.columns if c not in ("row", "equal")]
    return docs.join(sums.hint("merge"), "row", "left").select(*kept, total("n_best", "_best"), total("count_sum", "_sum"))
