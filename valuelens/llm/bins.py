"""Bin completion: fill bins of one capacity with as little waste as possible.

Works on how many pieces there are of each length, so its cost depends on the
capacity and not on the number of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np


@dataclass(frozen=True)
class Filling:
    """``times`` bins, each with ``pieces``: pairs of a length and how many of it."""

    times: int
    pieces: tuple[tuple[int, int], ...]


def complete_bins(counts: dict[int, int], capacity: int, effort: int = 5_000, width: int = 50) -> list[Filling]:
    """Fillings that use every piece once, in as few bins as the search finds.

    Branch and bound over bins: each is completed around the largest piece left,
    with the undominated fillings (those that no piece left could still
    join), least waste first, and repeated while pieces last. The first descent
    gives the incumbent that others must beat. A branch
    is cut when the waste so far leaves no room for fewer bins. The search ends at
    the lower bound, or after ``effort`` further steps with the best solution so far.
    Going back to a bin works out its next ``width`` fillings, until there are no more.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        if n and not 0 < length <= capacity:
            raise ValueError(f"a piece of length {length} does not fit a bin of {capacity}")
        left[length] = n
    total = int((left * np.arange(capacity + 1)).sum())
    if not total:
        return []
    least = max(-(-total // capacity), int(left[capacity // 2 + 1:].sum()))
    best: list[Filling] = []
    fewest, used, steps = 2**62, 0, 0
    plan: list[Filling] = []
    choices = [_completions(left, capacity, width)]
    while choices:
        filling = next(choices[-1], None)
        if filling is None:
            choices.pop()
            if plan:
                undone = plan.pop()
                used, total = used - undone.times, total + _change(left, undone, 1)
            continue
        plan.append(filling)
        used, total = used + filling.times, total - _change(left, filling, -1)
        if not total and used < fewest:
            best, fewest = list(plan), used
        if fewest == least or (best and steps >= effort):
            break
        steps += bool(best)
        open_branch = total and used + -(-total // capacity) < fewest
        choices.append(_completions(left, capacity, width) if open_branch else iter(()))
    return best


def _change(left: np.ndarray, filling: Filling, sign: int) -> int:
    """Put a filling's pieces back or take them out; returns their total length."""
    for length, n in filling.pieces:
        left[length] += sign * n * filling.times
    return filling.times * sum(length * n for length, n in filling.pieces)


def _completions(left: np.ndarray, capacity: int, width: int) -> Iterator[Filling]:
    """Undominated fillings around the largest piece left, least waste first.

    Between two of them, ``left`` may change but must be restored. Only a few are held at a
    time, because a search has very many bins open.
    """
    done, fillings = 0, _some_completions(left, capacity, 0, 1)
    while fillings:
        yield from fillings
        done += len(fillings)
        fillings = _some_completions(left, capacity, done, width)


def _some_completions(left: np.ndarray, capacity: int, skip: int, n: int) -> list[Filling]:
    largest = int(np.flatnonzero(left)[-1])
    room = capacity - largest
    rest = {int(s): int(left[s]) - (int(s) == largest) for s in np.flatnonzero(left[:room + 1])[::-1]}
    fillings = []
    for pieces in islice(_fill(rest, room), skip, skip + n):
        filling = dict(pieces)
        filling[largest] = filling.get(largest, 0) + 1
        times = min(int(left[s]) // k for s, k in filling.items())
        fillings.append(Filling(times, tuple(sorted(filling.items(), reverse=True))))
    return fillings


def _fill(rest: dict[int, int], room: int) -> Iterator[tuple]:
    """Every way to fill ``room`` so that no piece left would still fit, least waste first, then large pieces first.

    No piece left fits exactly when all pieces up to the size of the waste are
    used. So these are taken, and larger ones have to fill the other room exactly.
    """
    sizes = [s for s, n in rest.items() if n]
    taken, other, sums = (), room, _sums(sizes, rest, room)
    for waste in range(room + 1):
        if sizes and sizes[-1] <= waste:
            size = sizes.pop()
            taken, other = ((size, rest[size]), *taken), other - size * rest[size]
            sums = _sums(sizes, rest, room)
        if other < waste:
            return
        for pieces in _exactly(sizes, rest, sums, 0, other - waste):
            yield *pieces, *taken


def _sums(sizes: list[int], rest: dict[int, int], room: int) -> list[int]:
    """For each place in ``sizes``, and the end: the totals up to ``room`` that pieces from there on can have, as bits."""
    sums, within = [1], (1 << room + 1) - 1
    for size in reversed(sizes):
        reached, n, step = sums[-1], min(rest[size], room // size), 1
        while n:
            step = min(step, n)
            reached |= reached << size * step & within
            n, step = n - step, 2 * step
        sums.append(reached)
    return sums[::-1]


def _exactly(sizes: list[int], rest: dict[int, int], sums: list[int], at: int, total: int) -> Iterator[tuple]:
    """Every choice of pieces from ``sizes[at]`` on with this total, large pieces first."""
    if not total:
        yield ()
        return
    while sums[at] >> total & 1:
        size = sizes[at]
        at += 1
        for n in range(min(rest[size], total // size), 0, -1):
            if sums[at] >> total - n * size & 1:
                for pieces in _exactly(sizes, rest, sums, at, total - n * size):
                    yield (size, n), *pieces
