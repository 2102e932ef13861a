"""Byte-pair encoding and decoding with a segment tree over pair ranks.

Each piece of text is a row of symbols.  A segment tree holds the merge rank of
every adjacent pair, so its root names the leftmost pair of lowest rank; a merge
changes three leaves and the nodes above them.  Short pieces are merged many at
a time, one tree per row of an array; long ones one by one.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from serieswatch.llm.pieces import PieceEncoder

NEVER = np.iinfo(np.int64).max
PLACE_BITS = 32
LONG_PIECE = 64
BLOCK_ROWS = 4_000
TOKENS_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"


def _byte_chars() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary.

    Printable bytes stand for themselves; the others take the characters from
    U+0100 on, in order.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Merges:
    """The merge table of a byte-level vocabulary file."""

    def __init__(self, vocab: dict[str, int], merges: list):
        chars = _byte_chars()
        self.first = np.zeros(256, np.int64)
        for char, byte in chars.items():
            self.first[byte] = vocab[char]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.rank_of_key = dict(zip(keys.tolist(), range(len(keys))))
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``NEVER`` where no merge exists or a side is missing (-1)."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.order[at], NEVER)

    def encode_many(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit integers."""
        out = [b""] * len(pieces)
        sizes = np.array([len(p) for p in pieces], np.int64)
        width, low = 4, 0
        while low < LONG_PIECE:
            rows = np.flatnonzero((sizes > low) & (sizes <= width))
            for at in range(0, len(rows), BLOCK_ROWS):
                some = rows[at : at + BLOCK_ROWS].tolist()
                for i, ids in zip(some, self._merge_rows([pieces[i] for i in some], width)):
                    out[i] = ids
            width, low = width * 2, width
        for i in np.flatnonzero(sizes > low):
            out[i] = self._merge_one(pieces[i])
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Merge pieces of at most ``width`` bytes, all rows in step."""
        n = len(pieces)
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        size = np.array([len(p) for p in pieces])
        place = np.arange(width)
        # One spare column at the end stands for "no neighbour".
        symbols = np.full((n, width + 1), -1, np.int64)
        symbols[:, :width] = np.where(place < size[:, None], self.first[data], -1)
        after = np.minimum(np.tile(np.arange(1, width + 2), (n, 1)), width)
        before = np.tile(np.arange(-1, width), (n, 1))
        before[:, 0] = width
        tree = np.full((n, 2 * width), NEVER)
        ranks = self.ranks(symbols[:, :width].ravel(), symbols[:, 1:].ravel()).reshape(n, width)
        tree[:, width:] = np.where(ranks == NEVER, NEVER, ranks << PLACE_BITS | place)
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        row = np.flatnonzero(tree[:, 1] != NEVER)
        while len(row):
            best = tree[row, 1]
            i = best & (1 << PLACE_BITS) - 1
            j = after[row, i]
            k, h = after[row, j], before[row, i]
            symbols[row, i] = self.merged[best >> PLACE_BITS]
            symbols[row, j] = -1
            after[row, i] = k
            before[row, k] = i
            rows = np.concatenate([row, row, row])
            leaf = np.concatenate([i, h, j])
            left = symbols[rows, leaf]
            right = np.concatenate([symbols[row, k], symbols[row, i], np.full(len(row), -1)])
            ranks = self.ranks(left, right)
            real = leaf < width
            rows, leaf, ranks = rows[real], leaf[real], ranks[real]
            tree[rows, width + leaf] = np.where(ranks == NEVER, NEVER, ranks << PLACE_BITS | leaf)
            node = (width + leaf) >> 1
            while node[0]:
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                node = node >> 1
            row = row[tree[row, 1] != NEVER]
        kept = symbols >= 0
        ids = symbols[kept].astype("<u4").tobytes()
        ends = (np.cumsum(kept.sum(axis=1)) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_one(self, piece: bytes) -> bytes:
        """The same merges on one tree of plain integers, for a long piece."""
        n = len(piece)
        symbols = [*self.first[np.frombuffer(piece, np.uint8)].tolist(), -1]
        after, before = [*range(1, n + 1), n], [n, *range(n)]
        width = 1 << (n - 1).bit_length()
        tree = [NEVER] * (2 * width)
        rank_of, merged = self.rank_of_key, self.merged.tolist()

        def value(i: int) -> int:
            a, b = symbols[i], symbols[after[i]]
            rank = rank_of.get(a << 32 | b) if a >= 0 and b >= 0 else None
            return NEVER if rank is None else rank << PLACE_BITS | i

        for i in range(n):
            tree[width + i] = value(i)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != NEVER:
            i = tree[1] & (1 << PLACE_BITS) - 1
            j = after[i]
            symbols[i], symbols[j] = merged[tree[1] >> PLACE_BITS], -1
            after[i] = after[j]
            before[after[i]] = i
            for leaf in (i, j, before[i]):
                if leaf < n:
                    node = width + leaf
                    tree[node] = value(leaf)
                    while node > 1:
                        node >>= 1
                        tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([s for s in symbols if s >= 0], "<u4").tobytes()


class Codec:
    """Encodes texts to ids and decodes ids to text for one vocabulary file."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        tokenizer = Tokenizer.from_str(definition)
        merges = Merges(model["vocab"], model["merges"])
        chars = _byte_chars()
        special = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.bytes_of = [b""] * (max([*model["vocab"].values(), *special]) + 1)
        for token, i in model["vocab"].items():
            if i not in special:
                self.bytes_of[i] = bytes(chars[c] for c in token)
        for i, token in special.items():
            self.bytes_of[i] = token.encode()
        self.encoder = PieceEncoder(
            tokenizer,
            lambda new: merges.encode_many([p.encode() for p in new]),
        )

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; null counts as empty."""
        return self.encoder.encode(texts)

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids, special tokens included."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """One codec per Python process and vocabulary."""
    return Codec(definition)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens``, ``ids``.

    Texts are encoded whole.  A null text has no tokens; repeated rows and
    repeated ids give a row each; other columns are ignored.  The vocabulary
    file is read where the job is started and sent along with it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = codec(definition)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                ids = [x.astype(np.int32) for x in coder.encode(part["text"].tolist())]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "n_tokens": [len(x) for x in ids], "ids": ids})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id BIGINT, n_tokens BIGINT, ids ARRAY<INT>")


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every document, decode its ids again and return digests of both.

    ``ids_sha256`` is over the ids as little-endian 32-bit integers,
    ``decoded_sha256`` over the decoded text in UTF-8.  Rows are treated as in
    ``encode_documents``; a null text gives the digests of nothing.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = codec(definition)
        for batch in batches:
            rows = [
                (
                    len(ids),
                    hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                    hashlib.sha256(coder.decode(ids).encode()).hexdigest(),
                )
                for ids in coder.encode(batch["text"].tolist())
            ]
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return docs.select("doc_id", "text").mapInPandas(run, TOKENS_SCHEMA)
