"""Fill sequences of a fixed capacity with pieces of given lengths: cutting stock by column generation.

All that matters is how many pieces there are of each length, so the work does
not grow with their number.  A pattern says how many pieces of each length
share a sequence.  A linear program finds how often to use which patterns; as
there are far too many to list, it starts from simple ones, and a knapsack
problem over the lengths' current prices finds the pattern that helps most,
until none does.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Pattern:
    """``pieces[i]`` pieces of length ``i + 1`` in each of ``times`` sequences."""

    pieces: np.ndarray
    times: int


def _best_pattern(prices: np.ndarray) -> np.ndarray:
    """The most valuable set of pieces that fits the capacity, by dynamic programming over the room used."""
    capacity = len(prices)
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        worth = value[room - 1 :: -1][:room] + prices[:room]
        best = int(worth.argmax())
        value[room], choice[room] = max(worth[best], value[room - 1]), best + 1
        if value[room - 1] >= worth[best]:
            choice[room] = 0
    pieces, room = np.zeros(capacity, np.int64), capacity
    while room:
        if choice[room]:
            pieces[choice[room] - 1] += 1
        room -= max(choice[room], 1)
    return pieces


def _linear_program(demand: np.ndarray, tolerance: float, max_steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each, in fractions, within ``tolerance`` of the fewest sequences."""
    capacity, wanted = len(demand), np.flatnonzero(demand)
    patterns = np.zeros((len(wanted), capacity), np.int64)
    patterns[np.arange(len(wanted)), wanted] = capacity // (wanted + 1)
    need = demand[wanted].astype(float)
    for _ in range(max_steps):
        basis = patterns[:, wanted].T.astype(float)
        prices = np.zeros(capacity)
        prices[wanted] = np.linalg.solve(basis.T, np.ones(len(wanted)))
        new = _best_pattern(np.maximum(prices, 0) * (demand > 0))
        if new @ prices <= 1 + tolerance:
            break
        used, change = np.linalg.solve(basis, np.column_stack([need, new[wanted]])).T
        lasts = np.where(change > 1e-9, np.maximum(used, 0) / np.maximum(change, 1e-9), np.inf)
        patterns[int(lasts.argmin())] = new
    return patterns, np.maximum(np.linalg.solve(patterns[:, wanted].T.astype(float), need), 0)


def _fill_up(left: np.ndarray) -> list[Pattern]:
    """Patterns for the few pieces that rounding leaves: each takes the longest piece that still fits."""
    capacity, left, patterns = len(left), left.copy(), []
    while left.any():
        pieces, room = np.zeros(capacity, np.int64), capacity
        while room and left[:room].any():
            length = int(np.flatnonzero(left[:room])[-1]) + 1
            count = min(int(left[length - 1]), room // length)
            pieces[length - 1] += count
            left[length - 1] -= count
            room -= count * length
        again = int((left[pieces > 0] // pieces[pieces > 0]).min())
        left -= again * pieces
        patterns.append(Pattern(pieces, 1 + again))
    return patterns


def cutting_patterns(demand: np.ndarray, tolerance: float = 0.002, max_steps: int = 1000) -> list[Pattern]:
    """Patterns that together hold exactly ``demand[i]`` pieces of length ``i + 1``; the capacity is ``len(demand)``.

    The linear program's fractions are rounded down and what is left over, at
    most a few sequences for each length, is packed longest first.
    """
    demand = np.asarray(demand, np.int64)
    if not demand.any():
        return []
    patterns, times = _linear_program(demand, tolerance, max_steps)
    whole = np.floor(times + 1e-6).astype(np.int64)
    left = demand - whole @ patterns
    while (left < 0).any():
        over = int(np.flatnonzero(left < 0)[0])
        fewer = int(np.flatnonzero((patterns[:, over] > 0) & (whole > 0))[0])
        whole[fewer] -= 1
        left += patterns[fewer]
    return [Pattern(p, int(t)) for p, t in zip(patterns, whole, strict=True) if t] + _fill_up(left)
