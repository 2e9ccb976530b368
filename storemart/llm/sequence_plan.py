"""How to put texts of known lengths into as few windows as possible.

A configuration says how many texts of which lengths share a window.  The
linear program over all configurations asks for the fewest windows that hold
every text.  It is solved by multiplicative weights: each length has a price,
a knapsack (dynamic programming over the window) finds the configurations worth
most, these cover part of the texts, and prices rise where much is left.
Rounding then uses whole windows only, and the few texts left over fill windows
one by one, the longest first, with the exact subset sum that leaves least room.

The work depends on the window alone, not on the number of texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SHARES = 6        # rounds over which the texts are dealt out at equal pace
MOST_ROUNDS = 40


@dataclass(frozen=True)
class Filling:
    """``windows`` windows that each hold ``counts[i]`` texts of ``lengths[i]``."""

    lengths: tuple[int, ...]
    counts: tuple[int, ...]
    windows: int


def knapsack(worth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every room, the worth of its best filling and one length in it (0: none)."""
    best, pick = np.zeros(len(worth)), np.zeros(len(worth), np.int64)
    for room in range(1, len(worth)):
        total = worth[1:room + 1] + best[:room][::-1]
        length = int(total.argmax()) + 1
        if total[length - 1] > 0:
            best[room], pick[room] = total[length - 1], length
    return best, pick


def configurations(pick: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The best window around each of ``lengths``, one row each, filled up with 0."""
    room = len(pick) - 1 - lengths
    rows = [lengths]
    while (chosen := pick[room]).any():
        rows.append(chosen)
        room = room - chosen
    return np.stack(rows, axis=1)


def fractional_windows(texts: np.ndarray) -> dict[tuple, float]:
    """How many windows of each configuration, (lengths, counts), cover ``texts``.

    ``texts[n]`` counts the texts of length ``n``; the window is the greatest ``n``.
    """
    lengths = np.flatnonzero(texts)
    price = lengths / (len(texts) - 1)
    covered, found = np.zeros(len(texts)), {}
    for turn in range(1, MOST_ROUNDS + 1):
        left = covered[lengths] < texts[lengths] * (1 - 1e-9)
        if not left.any():
            break
        worth = np.full(len(texts), -np.inf)
        worth[lengths[left]] = price[left]
        pick = knapsack(worth)[1]
        goal = texts * min(1, turn / SHARES)
        longest_first = lengths[left][::-1]
        for length, row in zip(longest_first, configurations(pick, longest_first)):
            if covered[length] >= goal[length]:
                continue
            own, counts = np.unique(row[row > 0], return_counts=True)
            windows = min((goal[length] - covered[length]) / counts[own == length][0],
                          ((texts[own] - covered[own]) / counts).min())
            if windows > 0:
                covered[own] += windows * counts
                key = tuple(own.tolist()), tuple(counts.tolist())
                found[key] = found.get(key, 0) + windows
        price = price * np.exp((goal[lengths] - covered[lengths]) / texts[lengths])
    return found


def fullest_window(left: dict[int, int], window: int) -> dict[int, int]:
    """Texts by length: the longest of ``left`` and those that fill its window best.

    ``left`` counts texts by length, the longest first.  Bit ``n`` of a set
    says that the length ``n`` can be reached.
    """
    first = next(iter(left))
    room = window - first
    sets, steps = [1], []
    for length, count in left.items():
        count, share = min(count - (length == first), room // length), 1
        while count > 0 and not sets[-1] >> room & 1:
            own = min(share, count)
            sets.append((sets[-1] | sets[-1] << own * length) & (1 << room + 1) - 1)
            steps.append((length, own))
            count, share = count - own, 2 * share
    reached, used = sets[-1].bit_length() - 1, {first: 1}
    for before, (length, own) in zip(sets[-2::-1], steps[::-1]):
        if not before >> reached & 1:
            reached -= own * length
            used[length] = used.get(length, 0) + own
    return used


def plan_windows(texts: np.ndarray) -> list[Filling]:
    """Fillings that hold each text exactly once; see :func:`fractional_windows`."""
    left, plan = texts.astype(np.int64), []
    for (lengths, counts), windows in sorted(fractional_windows(left).items(), key=lambda item: -item[1]):
        own = list(lengths)
        whole = min(int(np.ceil(windows - 1e-9)), int((left[own] // counts).min()))
        if whole:
            left[own] -= whole * np.array(counts)
            plan.append(Filling(lengths, counts, whole))
    rest = {n: int(left[n]) for n in np.flatnonzero(left)[::-1].tolist()}
    while rest:
        used = fullest_window(rest, len(texts) - 1)
        whole = min(rest[n] // count for n, count in used.items())
        rest = {n: count - whole * used.get(n, 0) for n, count in rest.items() if count > whole * used.get(n, 0)}
        plan.append(Filling(tuple(used), tuple(used.values()), whole))
    return plan
