"""Splits text into the pieces within which a byte-level BPE merges.

The split is that of the tokenizers library's byte-level pre-tokeniser: special
tokens first, then contractions, words, numbers, signs and white space, where a
single space goes with what follows it.  Pieces recur, so each is encoded once
per process and its ids are looked up by a 64-bit hash afterwards.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
from tokenizers import Tokenizer

from serieswatch.llm.hashing import U64, hashes_between, mix
from serieswatch.llm.lookup import HashTable

SPACE, LETTER, NUMBER, SIGN, END, UNSURE = range(6)
SEPARATOR = "\uffff"
SUFFIXES = ("s", "t", "m", "d", "re", "ve", "ll")


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and hash code of every 16-bit character.

    Numbers that are no decimal digits, surrogates and characters whose class
    changed since Unicode 3.2 are unsure: their texts go to the tokenizer's own
    splitter.
    """
    of = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    kinds = np.full(1 << 16, SIGN, np.uint8)
    for code in range(1 << 16):
        new, old = unicodedata.category(chr(code)), unicodedata.ucd_3_2_0.category(chr(code))
        kind = of.get(new[0], SIGN)
        kinds[code] = UNSURE if kind != of.get(old[0], SIGN) or new in ("Cs", "Cn") else kind
    kinds[[*range(9, 14), 0x85]] = SPACE
    kinds[ord(SEPARATOR)] = END
    return kinds, mix(np.arange(1 << 16, dtype=U64))


def _piece_starts(chars: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Positions at which pieces begin; every text ends with a separator."""
    starts = np.ones(len(chars) + 1, bool)
    starts[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == END)
    runs = np.flatnonzero(starts[:-1] & (kinds != SPACE) & (kinds != END))
    spaced = runs[(runs > 0) & (kinds[runs - 1] == SPACE)]
    starts[spaced - 1] = True
    starts[spaced[chars[spaced - 1] == ord(" ")]] = False
    quotes = np.flatnonzero(chars[:-1] == ord("'"))
    quotes = quotes[starts[quotes] & (kinds[quotes + 1] == LETTER)]
    for at in quotes.tolist():
        follow = chars[at + 1 : at + 3].tobytes().decode("utf-16-le", "replace")
        suffix = next((s for s in SUFFIXES if follow.startswith(s)), None)
        if suffix:
            starts[at + 1] = False
            starts[at + 1 + len(suffix)] = True
    return np.flatnonzero(starts)


class PieceEncoder:
    """Token ids of whole texts.

    ``encode_new`` gives the ids of a list of pieces as little-endian 32-bit
    bytes.  At most ``keep`` pieces stay in memory; beyond that the store is
    emptied and filled anew, which costs time but changes no result.
    """

    def __init__(self, tokenizer: Tokenizer, encode_new: Callable[[list[str]], list[bytes]], keep: int = 1_000_000):
        self.split_rare = tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.encode_new, self.known = encode_new, HashTable(keep)
        self._forget()

    def _forget(self) -> None:
        self.known.clear()
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(self.known.room + 1, np.int64)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        new = self.encode_new(pieces)
        first = self.known.size
        self.known.add(hashes)
        self.ends[first + 1 : self.known.size + 1] = self.ends[first] + np.cumsum([len(x) // 4 for x in new])
        end = self.ends[self.known.size]
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), end), np.uint32)])
        self.ids[self.ends[first] : end] = np.frombuffer(b"".join(new), "<u4")

    def _rare(self, text: str) -> np.ndarray:
        """A text with special tokens or rare characters."""
        for token, i in sorted(self.special.items(), key=lambda x: -len(x[0])):
            if token in text:
                left, _, right = text.partition(token)
                return np.concatenate([self._rare(left), np.array([i], np.uint32), self._rare(right)])
        pieces = [text[a:b] for _, (a, b) in self.split_rare(text)]
        return np.frombuffer(b"".join(self.encode_new(pieces)), "<u4")

    def encode(self, texts: list[str | None], block_chars: int = 500_000) -> Iterator[np.ndarray]:
        """Ids of each text; null counts as empty."""
        at = 0
        while at < len(texts):
            end, chars = at, 0
            while end < len(texts) and chars < block_chars:
                chars += len(texts[end] or "")
                end += 1
            yield from self._encode_block([t or "" for t in texts[at:end]])
            at = end

    def _encode_block(self, texts: list[str]) -> list[np.ndarray]:
        all_kinds, codes = _tables()
        rare = {i: t for i, t in enumerate(texts) if SEPARATOR in t or any(s in t for s in self.special)}
        while True:
            joined = SEPARATOR.join(["" if i in rare else t for i, t in enumerate(texts)]) + SEPARATOR
            chars = np.frombuffer(joined.encode("utf-16-le"), np.uint16)
            kinds = all_kinds[chars]
            if not (unsure := np.flatnonzero(kinds == UNSURE)).size:
                break
            ends = np.flatnonzero(kinds == END)
            rare |= {i: texts[i] for i in np.unique(np.searchsorted(ends, unsure)).tolist()}
        starts = _piece_starts(chars, kinds)
        text_ends = np.flatnonzero(kinds[starts[:-1]] == END)
        hashes = hashes_between(codes[chars], starts)
        hashes |= U64(1)
        hashes[text_ends] = 0
        rows = self.known.find(hashes)
        missing = np.flatnonzero((rows < 0) & (hashes != 0))
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            if self.known.size + len(new) > self.known.room:
                self._forget()
                new, first = np.unique(hashes, return_index=True)
                new, first, missing = new[new != 0], first[new != 0], np.arange(len(hashes))
            places = missing[first]
            self._learn(new, [joined[a:b] for a, b in zip(starts[places].tolist(), starts[places + 1].tolist())])
            rows = self.known.find(hashes)
        rows = np.where(hashes != 0, rows, 0)
        sizes = np.where(hashes != 0, self.ends[rows + 1] - self.ends[rows], 0)
        total = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.ends[rows] - total + sizes, sizes) + np.arange(total[-1])]
        bounds = [0, *total[text_ends].tolist()]
        return [self._rare(rare[i]) if i in rare else ids[bounds[i] : bounds[i + 1]] for i in range(len(texts))]
