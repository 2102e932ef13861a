"""Signatures whose agreement estimates the weighted Jaccard similarity.

The weight axis of every element carries a Poisson process of points, each with
an arrival time and a register.  Weights are whole counts, cut into the levels
(0, 1], (1, 2], (2, 4], (4, 8], ...: each level has a process of its own, and a
level that a weight covers in part is halved again and again until the side of a
point is known.  A register keeps the earliest point under the weights of its
bag.  Two bags share it exactly when the earliest point of their union lies
under both, so registers agree with the probability of their weighted Jaccard
similarity.
"""

from __future__ import annotations

import numpy as np

from serieswatch.llm.hashing import MULTIPLIER, U64, mix


def signatures(bag: np.ndarray, element: np.ndarray, weight: np.ndarray, n_bags: int, registers: int) -> np.ndarray:
    """One row of ``registers`` 64-bit values per bag.

    ``bag``, ``element`` and ``weight`` list the distinct elements of all bags
    with their counts.  A bag without elements gets zeros.
    """
    out = np.zeros((n_bags, registers), U64)
    todo, horizon = np.arange(n_bags), np.log(registers) + 4
    total = np.bincount(bag, weight, n_bags)
    todo = todo[total > 0]
    while len(todo):
        place = np.full(n_bags, -1)
        place[todo] = np.arange(len(todo))
        own = place[bag] >= 0
        until = registers * horizon / total[todo]
        found, full = _earliest(place[bag[own]], element[own], weight[own], until, registers)
        out[todo[full]] = found[full]
        todo, horizon = todo[~full], horizon * 2
    return out


def _earliest(
    bag: np.ndarray, element: np.ndarray, weight: np.ndarray, until: np.ndarray, registers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Earliest point per register up to the time ``until`` of each bag, and which bags are full."""
    level = np.frexp(np.maximum(weight - 1, 0).astype(np.float64))[1]
    rows = np.repeat(np.arange(len(bag)), level + 1)
    depth = np.arange(len(rows)) - np.repeat(np.cumsum(level + 1) - level - 1, level + 1)
    low = np.where(depth == 0, 0, 1 << np.maximum(depth - 1, 0))
    width = np.maximum(low, 1)
    bag, share = bag[rows], weight[rows] - low
    seed = mix(element[rows] + depth.astype(U64) * U64(MULTIPLIER))
    slots, times, names = [], [], []
    time = np.zeros(len(rows))
    while len(seed):
        seed = mix(seed)
        time = time - np.log1p(-(seed >> U64(11)).astype(np.float64) * 2.0**-53) / width
        on = time <= until[bag]
        seed, time, width, share, bag = seed[on], time[on], width[on], share[on], bag[on]
        draw = mix(seed ^ U64(MULTIPLIER))
        # The halving of a level decides one bit of the place at a time; all bits are drawn at once.
        under = (draw >> U64(32)).astype(np.int64) % width < share
        slot = bag * registers + (draw & U64(0xFFFFFFFF)).astype(np.int64) % registers
        slots.append(slot[under])
        times.append(time[under])
        names.append(draw[under])
    slot, time, name = map(np.concatenate, (slots, times, names))
    first = np.full(len(until) * registers, np.inf)
    np.minimum.at(first, slot, time)
    best = np.zeros(len(first), U64)
    won = time == first[slot]
    best[slot[won]] = name[won]
    return best.reshape(-1, registers), np.isfinite(first).reshape(-1, registers).all(axis=1)
