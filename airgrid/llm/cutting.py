"""Cutting stock: which lengths to put together into sequences of one size."""

from __future__ import annotations

from collections import Counter

import numpy as np


STALLED = 50


def _costs(size: int) -> np.ndarray:
    """Padded length of a sequence by its fill: ``size``, or nothing added at a power of two."""
    fill = np.arange(size + 1)
    return np.where((fill & (fill - 1)) == 0, fill, size).astype(float)


def _price(lengths: np.ndarray, worth: np.ndarray, cost: np.ndarray) -> tuple[float, Counter]:
    """The pattern that gains most: unbounded knapsack over every exact fill."""
    value, pick = np.full(len(cost), -np.inf), np.zeros(len(cost), int)
    value[0] = 0.0
    for fill in range(int(lengths[0]), len(cost)):
        fits = np.searchsorted(lengths, fill, "right")
        found = worth[:fits] + value[fill - lengths[:fits]]
        pick[fill] = best = int(np.argmax(found))
        value[fill] = found[best]
    gain = value - cost
    gain[0] = -np.inf
    fill = int(np.argmax(gain))
    top, items = float(gain[fill]), Counter()
    while fill:
        items[pick[fill]] += 1
        fill -= int(lengths[pick[fill]])
    return top, items


def _first_basis(lengths: np.ndarray, wanted: np.ndarray, size: int) -> list[Counter]:
    """Largest first: each pattern is used until one of its lengths runs out.

    Later patterns lack that length, so the patterns form a basis.
    """
    left, there, out = wanted.copy(), np.arange(len(lengths)), []
    while len(there):
        pattern, room = Counter(), size
        while (fit := np.searchsorted(lengths[there], room, "right")) > 0:
            item = int(there[fit - 1])
            pattern[item] += 1
            room -= int(lengths[item])
        items, each = np.array(list(pattern)), np.array(list(pattern.values()))
        share = left[items] / each
        left[items] = np.maximum(left[items] - share.min() * each, 0)
        there = there[there != items[np.argmin(share)]]
        out.append(pattern)
    return out


def _relax(lengths: np.ndarray, demand: np.ndarray, cost: np.ndarray, gap: float) -> list[tuple[float, Counter]]:
    """Solve the linear program by column generation: (times to use it, pattern) of the last basis.

    Stops once no solution can be cheaper by more than the share ``gap``, or
    ``STALLED`` new patterns in a row have saved less than that.  The duals
    that price new patterns are drawn towards the lengths themselves, the best
    duals where nothing is wasted; that keeps them from swinging.
    """
    n, size = len(lengths), len(cost) - 1
    wanted = demand + 1e-7 * (1 + np.arange(n) % 97)  # no ties between leaving patterns
    basis = _first_basis(lengths, wanted, size)
    price = lambda p: cost[sum(int(lengths[i]) * k for i, k in p.items())]
    matrix = np.zeros((n, n))
    for j, pattern in enumerate(basis):
        for i, k in pattern.items():
            matrix[i, j] = k
    inverse = np.linalg.inv(matrix)
    times, paid = inverse @ wanted, np.array([price(p) for p in basis])
    bound = float(lengths @ wanted)
    totals: list[float] = []
    while (total := float(paid @ times)) - bound > gap * total:
        totals.append(total)
        if len(totals) > STALLED and totals[-STALLED - 1] - total < gap * total:
            break
        worth = paid @ inverse
        for drawn in (0.9, 0.5, 0.0):
            mixed = drawn * lengths + (1 - drawn) * worth
            gain, pattern = _price(lengths, mixed, cost)
            bound = max(bound, float(mixed @ wanted) - max(gain, 0) * float(times.sum()))
            if sum(worth[i] * k for i, k in pattern.items()) - price(pattern) > 1e-6:
                break
        else:
            break
        column = sum(k * inverse[:, i] for i, k in pattern.items())
        ratio = np.full(n, np.inf)
        np.divide(times, column, out=ratio, where=column > 1e-9)
        out = int(np.argmin(ratio))
        step = ratio[out]
        row = inverse[out] / column[out]
        inverse -= np.outer(column, row)
        inverse[out] = row
        times = np.maximum(times - step * column, 0)
        times[out], basis[out], paid[out] = step, pattern, price(pattern)
    return list(zip(times, basis))


def cut(histogram: dict[int, int], size: int, gap: float = 0.001) -> list[tuple[int, list[int]]]:
    """Patterns that use up every length of ``histogram``: (copies, lengths put together).

    The linear program's patterns are used as often as their rounded-down
    value; the few lengths left over are placed largest first where they fit best.
    """
    left = Counter({v: n for v, n in histogram.items() if n})
    if not left:
        return []
    lengths = np.array(sorted(left))
    out = []
    for times, pattern in _relax(lengths, np.array([left[int(v)] for v in lengths], float), _costs(size), gap):
        items = {int(lengths[i]): k for i, k in pattern.items()}
        copies = min(int(times + 1e-4), *(left[v] // k for v, k in items.items()))
        if copies:
            out.append((copies, [v for v, k in items.items() for _ in range(k)]))
            left.subtract({v: k * copies for v, k in items.items()})
    room: dict[int, list[list[int]]] = {}
    for length in sorted(left.elements(), reverse=True):
        free = min((f for f in room if f >= length), default=size)
        bins = room.get(free)
        placed = bins.pop() if bins else []
        if bins == []:
            del room[free]
        room.setdefault(free - length, []).append([*placed, length])
    return out + [(1, items) for bins in room.values() for items in bins]
