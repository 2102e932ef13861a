"""Vectorised 64-bit hashes of words and byte strings.

All hashes depend on the bytes alone, never on the process, so every executor
gives the same value.
"""

from __future__ import annotations

import functools

import numpy as np

U64 = np.uint64
MULTIPLIER = 0x9E3779B97F4A7C15
WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[[c for c in range(256) if c >= 128 or chr(c).isalnum()]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (splitmix64 step)."""
    x = np.asarray(x, U64).copy()
    x += U64(MULTIPLIER)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


BYTE_CODES = mix(np.arange(256, dtype=U64))


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``m**i`` and ``m**-i`` modulo 2**64 for i up to ``n``."""
    out = []
    for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)):
        steps = np.full(n + 1, base, U64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Tables of at least ``n + 1`` powers, sized up to a power of two."""
    return _powers(1 << max(16, int(n).bit_length()))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for each span; equal bytes, equal hash."""
    up, down = powers(len(data))
    total = np.zeros(len(data) + 1, U64)
    np.cumsum(BYTE_CODES[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(U64))


def hashes_between(codes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Hash of the codes between each two neighbouring ``cuts``."""
    up, down = powers(len(codes))
    total = np.zeros(len(codes) + 1, U64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mix(np.diff(total[cuts]) * down[cuts[:-1]])


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of ``text`` in order.

    Words are runs of letters and digits of the lower-cased text; every
    character beyond ASCII belongs to a word.
    """
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = WORD_BYTE[data]
    edges = np.flatnonzero(np.diff(inside))
    return span_hashes(data, edges[::2], edges[1::2])


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, U64)
    for i in range(size):
        out = out * U64(MULTIPLIER) + words[i : i + len(out)]
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, in linear time."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])
