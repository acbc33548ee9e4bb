"""Bin completion: how to fill as few bins as possible, given how many items have each size.

Bins are filled one pattern at a time: the largest size left, completed by a filling of
the remaining room, and repeated as often as the counts allow. Fillings come best fit
first. A filling is dominated if a size left over could take the place of some of its
items, or of none, and the result still fits; such fillings are passed over. A size that
fills the room exactly dominates all other fillings. A branch ends as soon as its bins and
the least number that the rest needs reach those of the best solution so far; its waste is
then too large. The first such solution puts every item, largest first, where it fits best.
The search stops at the lower bound, which inputs with many small items nearly
always reach, or after ``MAX_BRANCHES`` patterns.

The work depends on the number of different sizes, not on the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, islice
from typing import NamedTuple

MAX_BRANCHES = 4_000
FILLINGS_PER_BIN = 4
FILLINGS_TRIED = 16
COMPARED_ITEMS = 8
SHARES = 12


class Pattern(NamedTuple):
    """``bins`` bins that hold ``items``: (size, how many) pairs, largest first."""

    bins: int
    items: tuple[tuple[int, int], ...]


def lower_bound(counts: list[int], capacity: int) -> int:
    """Bins needed at least.

    Items over half the capacity need one bin each. For every ``least``, the items from
    ``least`` to half the capacity fit only beside large ones that leave as much room.
    And of items over capacity / (k + 1), a bin holds at most k, larger ones counting more.
    """
    number = [0, *accumulate(counts)]
    total = [0, *accumulate(size * n for size, n in enumerate(counts))]
    half = capacity // 2
    best = -(-total[-1] // capacity)
    for least in range(1, half + 1):
        top = capacity - least
        room = (number[top + 1] - number[half + 1]) * capacity - (total[top + 1] - total[half + 1])
        beside = -(-(total[half + 1] - total[least] - room) // capacity)
        best = max(best, number[-1] - number[half + 1] + max(0, beside))
    for k in range(1, SHARES + 1):
        # A size weighs its whole (k + 1)-ths of the capacity, as k-ths of a bin; exact multiples weigh their size.
        weights = capacity * k, sum(
            n * (size * k if (k + 1) * size % capacity == 0 else (k + 1) * size // capacity * capacity)
            for size, n in enumerate(counts)
            if n
        )
        best = max(best, -(-weights[1] // weights[0]))
    return best


def _dominated(filling: tuple[tuple[int, int], ...], counts: list[int], room: int) -> bool:
    """Whether a size left over can replace up to three of the filling's largest items, or just be added."""
    waste = room - sum(size * n for size, n in filling)
    used = dict(filling)
    items = [size for size, n in filling for _ in range(min(n, COMPARED_ITEMS))][:COMPARED_ITEMS]
    for n in range(4):
        for replaced in set(combinations(items, n)):
            least = sum(replaced) + (n < 2)  # a single item must give way to a larger one
            if any(counts[x] > used.get(x, 0) for x in range(least, min(sum(replaced) + waste, room) + 1)):
                return True
    return False


def fillings(counts: list[int], room: int) -> Iterator[tuple[tuple[int, int], ...]]:
    """Undominated fillings of ``room``, least waste first, larger items first."""
    if room and counts[room]:
        yield ((room, 1),)
        return
    sizes = [size for size in range(1, room + 1) if counts[size]]
    within = (1 << (room + 1)) - 1
    reached = [1]  # bit t of entry i: the first i sizes can add up to t
    for size in sizes:
        sums, left, step = reached[-1], min(counts[size], room // size), 1
        while left:
            step = min(step, left)
            sums |= (sums << (size * step)) & within
            left, step = left - step, step * 2
        reached.append(sums)

    def adding_up(total: int, below: int) -> Iterator[tuple[tuple[int, int], ...]]:
        if not total:
            yield ()
        for i in range(below - 1, -1, -1):
            size = sizes[i]
            for n in range(min(counts[size], total // size), 0, -1):
                if reached[i] >> (total - n * size) & 1:
                    for rest in adding_up(total - n * size, i):
                        yield ((size, n), *rest)

    best_first = (f for total in range(room, -1, -1) if reached[-1] >> total & 1 for f in adding_up(total, len(sizes)))
    for i, filling in enumerate(islice(best_first, FILLINGS_TRIED)):
        if not i or not _dominated(filling, counts, room):
            yield filling


def best_fit(counts: list[int], capacity: int) -> list[Pattern]:
    """Every item, largest first, in the fullest bin that still has room for it."""
    bins: list[dict[tuple[tuple[int, int], ...], int]] = [{} for _ in range(capacity + 1)]  # by room left
    for size in range(capacity, 0, -1):
        left = counts[size]
        while left:
            room = next((r for r in range(size, capacity) if bins[r]), capacity)
            items, n = bins[room].popitem() if room < capacity else ((), left)
            each = min(room // size, left) if room == capacity else 1
            moved = min(n, left // each)
            if moved < n and room < capacity:
                bins[room][items] = n - moved
            if items and items[-1][0] == size:
                items = (*items[:-1], (size, items[-1][1] + each))
            else:
                items = (*items, (size, each))
            kept = bins[room - size * each]
            kept[items] = kept.get(items, 0) + moved
            left -= moved * each
    return [Pattern(n, items) for kept in bins for items, n in kept.items()]


class _Branch(NamedTuple):
    counts: list[int]
    rest: int
    bins: int
    patterns: tuple | None  # (last pattern, earlier ones)
    choices: Iterator[Pattern]


def _choices(counts: list[int], capacity: int) -> Iterator[Pattern]:
    """Patterns around the largest size left, each as often as the counts allow."""
    largest = max((size for size in range(capacity, 0, -1) if counts[size]), default=0)
    others = counts.copy()
    others[largest] -= 1
    for filling in islice(fillings(others, capacity - largest), FILLINGS_PER_BIN):
        if filling and filling[0][0] == largest:
            items = ((largest, filling[0][1] + 1), *filling[1:])
        else:
            items = ((largest, 1), *filling)
        yield Pattern(min(counts[size] // n for size, n in items), items)


def complete_bins(counts: list[int], capacity: int) -> list[Pattern]:
    """Patterns that pack ``counts[size]`` items of every size from 1 to ``capacity``."""
    rest = sum(size * n for size, n in enumerate(counts))
    if not rest:
        return []
    known = best_fit(counts, capacity)
    enough, fewest, best = lower_bound(counts, capacity), sum(pattern.bins for pattern in known), None
    tried = 0
    branches = [_Branch(counts, rest, 0, None, _choices(counts, capacity))]
    while branches and fewest > enough and tried < MAX_BRANCHES:
        branch = branches[-1]
        pattern = next(branch.choices, None)
        if pattern is None:
            branches.pop()
            continue
        tried += 1
        bins = branch.bins + pattern.bins
        rest = branch.rest - pattern.bins * sum(size * n for size, n in pattern.items)
        if bins - (-rest // capacity) >= fewest:
            continue
        if not rest:
            fewest, best = bins, (pattern, branch.patterns)
            continue
        left = branch.counts.copy()
        for size, n in pattern.items:
            left[size] -= pattern.bins * n
        branches.append(_Branch(left, rest, bins, (pattern, branch.patterns), _choices(left, capacity)))
    if best:
        known = []
    while best:
        known.append(best[0])
        best = best[1]
    return known
