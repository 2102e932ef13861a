"""Rearranges documents so that a model learns to fill in a missing middle.

A document is a piece table: descriptors ``(buffer, start, end)`` over buffers that
never change, one with the text and one with the sentinels.  Cutting a document splits
its descriptor, an arrangement puts the parts in another order behind sentinels, and
the inverse order restores the text.  Text is copied once, when the output is written;
digests read the descriptors in turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parts in text order: prefix, middle, suffix.
SENTINELS = ("<P>", "<M>", "<S>")
ARRANGEMENTS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PLAIN_PERCENT, SPM_PERCENT = 10, 20
LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
# Rows are handed over when their texts hold so many bytes.
BLOCK_BYTES = 16_000_000

ARRANGED_SCHEMA = (
    "doc_id BIGINT, n BIGINT, form STRING, prefix_chars BIGINT, middle_chars BIGINT, output STRING, output_sha256 STRING"
)


class PieceTable:
    """A sequence of descriptors over immutable buffers."""

    def __init__(self, buffers: Sequence[memoryview], pieces: list[tuple[int, int, int]]):
        self.buffers, self.pieces = buffers, pieces

    def cut(self, piece: int, places: list[int]) -> PieceTable:
        """Split one descriptor at ascending places of its buffer."""
        buffer, start, end = self.pieces[piece]
        edges = [start, *places, end]
        parts = [(buffer, a, b) for a, b in zip(edges[:-1], edges[1:])]
        return PieceTable(self.buffers, self.pieces[:piece] + parts + self.pieces[piece + 1 :])

    def arranged(self, order: Sequence[int]) -> PieceTable:
        """The descriptors that ``order`` names, in that order."""
        return PieceTable(self.buffers, [self.pieces[i] for i in order])

    def stream(self) -> Iterator[memoryview]:
        for buffer, start, end in self.pieces:
            yield self.buffers[buffer][start:end]

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.stream():
            digest.update(part)
        return digest.hexdigest()


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the id alone; a null id counts as no digits."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    digest = hashlib.sha256(name.encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def unit_starts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where units begin in UTF-8 text, and which bytes begin a character.

    A unit is a run of ASCII letters or any other single character.
    """
    letter, first = LETTER[data], (data & 0xC0) != 0x80
    begins = first.copy()
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins), first


class Rearranger:
    """Cuts and rearranges texts by a seed, with ``sentinels`` in the text order of their parts."""

    def __init__(self, seed: int, sentinels: Sequence[str]):
        names = [s.encode() for s in sentinels]
        self.seed = seed
        self.marks = memoryview(b"".join(names))
        ends = np.cumsum([len(s) for s in names]).tolist()
        self.mark_pieces = [(1, end - len(s), end) for s, end in zip(names, ends)]
        self.any_mark = re.compile(b"|".join(map(re.escape, names)))

    def arrange(self, doc_id: int | None, text: memoryview) -> tuple[int, str, int | None, int | None, PieceTable]:
        """Number of units, form, characters of prefix and middle, and the rearranged document."""
        whole = PieceTable((text, self.marks), [(0, 0, len(text))])
        starts, first = unit_starts(np.frombuffer(text, np.uint8))
        n = len(starts)
        one, two, plain, order = draws(doc_id, self.seed)
        if not n or plain % 100 >= 100 - PLAIN_PERCENT or self.any_mark.search(text):
            return n, "plain", None, None, whole
        form = "spm" if order % 100 < SPM_PERCENT else "psm"
        places = [int(starts[k]) if k < n else len(text) for k in sorted((one % (n + 1), two % (n + 1)))]
        parts = whole.cut(0, places)
        marked = PieceTable(parts.buffers, self.mark_pieces + parts.pieces)
        arranged = marked.arranged([i for part in ARRANGEMENTS[form] for i in (part, 3 + part)])
        counts = [int(np.count_nonzero(first[a:b])) for _, a, b in parts.pieces[:2]]
        return n, form, *counts, arranged

    def restore(self, output: memoryview, form: str) -> PieceTable:
        """The original text as descriptors over an output."""
        whole = PieceTable((output,), [(0, 0, len(output))])
        if form == "plain":
            return whole
        places = [place for mark in self.any_mark.finditer(output) for place in mark.span()]
        # Pieces: nothing, then each sentinel with the text behind it.
        texts = whole.cut(0, places).arranged([2, 4, 6])
        return texts.arranged(np.argsort(ARRANGEMENTS[form]).tolist())


def _views(column: pa.Array) -> Iterator[memoryview]:
    """Every text as a view of the column's own buffer; null counts as empty."""
    for value in column:
        yield memoryview(value.as_buffer()) if value.is_valid else memoryview(b"")


def fill_in_middle(docs: DataFrame, seed: int = 1, sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output, output_sha256`` for every row of ``docs(doc_id, text)``.

    A text of ``n`` units is cut at two places drawn from the seed and the id.  Most
    outputs read prefix, suffix, middle (form ``psm``), a fifth suffix, prefix, middle
    (``spm``), each part behind its sentinel.  A tenth of the texts, empty ones and
    those that hold a sentinel stay as they are (``plain``), without lengths of parts.
    The first character of the sentinels must not occur elsewhere in them.

    Null texts count as empty; repeated rows give a row each; other columns are ignored.
    """
    names = [c.split()[0] for c in ARRANGED_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
        columns[5] = columns[5].cast(pa.string())
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rearranger = Rearranger(seed, sentinels)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), _views(batch["text"])):
                *found, document = rearranger.arrange(doc_id, text)
                rows.append((doc_id, *found, b"".join(document.stream()), document.sha256()))
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(run, ARRANGED_SCHEMA)


def restored_text(sentinels: Sequence[str] = SENTINELS) -> Callable[[str, str], Column]:
    """The original text, rebuilt from the columns with the output and the form alone."""

    @F.arrow_udf("string")
    def restore(output: pa.Array, form: pa.Array) -> pa.Array:
        own = Rearranger(0, sentinels)
        texts = [b"".join(own.restore(*row).stream()) for row in zip(_views(output), form.to_pylist())]
        return pa.array(texts, pa.binary()).cast(pa.string())

    return restore


def restored_sha256(sentinels: Sequence[str] = SENTINELS) -> Callable[[str, str], Column]:
    """Digest of the original text, read from the output and its form without building the text."""

    @F.arrow_udf("string")
    def digest(output: pa.Array, form: pa.Array) -> pa.Array:
        own = Rearranger(0, sentinels)
        return pa.array([own.restore(*row).sha256() for row in zip(_views(output), form.to_pylist())], pa.string())

    return digest
