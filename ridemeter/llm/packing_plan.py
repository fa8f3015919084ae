"""Histogram-based sequence packing with non-negative least squares (Krell et al., 2021).

Chunk lengths are rounded up into a few hundred buckets. All bucket combinations, up to a maximum
depth, that exactly fill the context window are enumerated, and non-negative least squares (NNLS)
finds the repeat counts that best match the histogram. The counts are rounded and the buckets are
mapped back to actual lengths, with each combination's last chunk filling the space left by
rounding. Remaining chunks are packed with best-fit decreasing. The plan's size depends on the
window size, not on the number of chunks.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

LENGTH_BUCKETS = 256
MAX_PACKING_DEPTH = 4


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences: ``(length, copies)`` chunks in ``runs`` and ``room`` free tokens."""

    room: int
    repeats: int
    runs: tuple[tuple[int, int], ...]


def plan_patterns(
    histogram: Mapping[int, int],
    window: int,
    length_classes: int = LENGTH_BUCKETS,
    depth: int = MAX_PACKING_DEPTH,
) -> list[PackingPattern]:
    """Return packing patterns that exactly cover ``histogram``, a mapping of chunk length to count."""
    bucket_width = -(-window // length_classes)
    capacity = window // bucket_width
    unassigned = Counter(histogram)
    lengths_by_bucket = defaultdict(list)
    for length in sorted(+unassigned):
        lengths_by_bucket[-(-length // bucket_width)].append(length)

    combinations = enumerate_size_combinations(capacity, depth)
    demand = np.array(
        [
            sum(unassigned[length] for length in lengths_by_bucket[size])
            for size in range(capacity + 1)
        ],
        float,
    )
    patterns = []
    for index, repeats in sorted(
        solve_repeats(combinations, demand).items(), key=lambda item: -item[1]
    ):
        buckets = [lengths_by_bucket[size] for size in combinations[index] if size]
        patterns.extend(
            _assign_actual_lengths(
                buckets[:-1] or buckets, round(repeats), unassigned, window
            )
        )
    completed = list(_assign_last_chunks(patterns, unassigned))
    return _pack_best_fit(completed, +unassigned, window)


def enumerate_size_combinations(capacity: int, depth: int) -> np.ndarray:
    """Return all integer partitions of ``capacity`` into ``depth`` descending sizes, where 0 means no chunk."""
    combinations = np.empty((1, 0), int)
    max_size = np.array([capacity])
    remaining = np.array([capacity])
    for slots_left in range(depth, 0, -1):
        min_size = -(-remaining // slots_left)
        num_choices = np.minimum(max_size, remaining) - min_size + 1
        parent = np.repeat(np.arange(len(remaining)), num_choices)
        max_size = (
            min_size[parent] + np.arange(len(parent)) - np.searchsorted(parent, parent)
        )
        combinations = np.column_stack([combinations[parent], max_size])
        remaining = remaining[parent] - max_size
    return combinations


def solve_repeats(combinations: np.ndarray, demand: np.ndarray) -> dict[int, float]:
    """Return positive repeat counts, keyed by ``combinations`` row, that best match the ``demand`` per chunk size.

    Uses the Lawson-Hanson active-set method, which selects no more combinations than there are
    sizes and so keeps the rounding error small. Each size's squared error is weighted by the size,
    because leftover short chunks are easier to pack than long ones.
    """
    weights = np.sqrt(np.arange(len(demand)))
    target = weights * demand
    sizes_by_slot = np.ascontiguousarray(combinations.T)
    active = np.empty(0, int)
    repeats = np.empty(0)
    columns = np.empty((0, len(demand)))
    for _ in range(8 * len(demand)):
        residual = weights * (target - repeats @ columns)
        gains = sum(residual.take(sizes) for sizes in sizes_by_slot)
        best = gains.argmax()
        if gains[best] <= 1e-7 * (weights * target).max():
            break
        active = np.append(active, best)
        repeats = np.append(repeats, 0)
        columns = np.vstack(
            [columns, weights * np.bincount(combinations[best], minlength=len(demand))]
        )
        while (
            (solution := np.linalg.solve(columns @ columns.T, columns @ target)) < 0
        ).any():
            max_steps = np.divide(
                repeats,
                repeats - solution,
                out=np.full(len(solution), np.inf),
                where=solution < 0,
            )
            keep_mask = max_steps > max_steps.min()
            repeats = (repeats + max_steps.min() * (solution - repeats))[keep_mask]
            active = active[keep_mask]
            columns = columns[keep_mask]
        repeats = solution
    return dict(zip(active.tolist(), repeats.tolist(), strict=True))


def _assign_actual_lengths(
    buckets: list[list[int]], repeats: int, unassigned: Counter, window: int
) -> Iterator[PackingPattern]:
    """Fill up to ``repeats`` sequences with one chunk per bucket, consuming ``unassigned`` until a bucket runs out."""
    while repeats:
        selected = Counter()
        for lengths in buckets:
            length = next(
                (length for length in lengths if unassigned[length] > selected[length]),
                None,
            )
            if length is None:
                return
            selected[length] += 1
        num_filled = min(
            repeats,
            *(unassigned[length] // copies for length, copies in selected.items()),
        )
        unassigned.subtract(
            {length: copies * num_filled for length, copies in selected.items()}
        )
        repeats -= num_filled
        yield PackingPattern(
            window - sum(selected.elements()), num_filled, tuple(selected.items())
        )


def _assign_last_chunks(
    patterns: list[PackingPattern], unassigned: Counter
) -> Iterator[PackingPattern]:
    """Add to each sequence the longest unassigned chunk that fits, which is in or near the planned bucket."""
    lengths = sorted(+unassigned)
    for free_space, repeats, runs in sorted(patterns, reverse=True):
        while repeats and (num_fitting := bisect_right(lengths, free_space)):
            length = lengths[num_fitting - 1]
            num_filled = min(repeats, unassigned[length])
            unassigned[length] -= num_filled
            repeats -= num_filled
            if not unassigned[length]:
                del lengths[num_fitting - 1]
            yield PackingPattern(free_space - length, num_filled, (*runs, (length, 1)))
        if repeats:
            yield PackingPattern(free_space, repeats, runs)


def _pack_best_fit(
    patterns: list[PackingPattern], unassigned: Counter, window: int
) -> list[PackingPattern]:
    """Pack the remaining chunks with best-fit decreasing, processing equal lengths in bulk."""
    patterns = sorted(patterns)
    for length, count in sorted(unassigned.items(), reverse=True):
        while count:
            best_index = bisect_left(patterns, (length,))
            free_space, repeats, runs = (
                patterns.pop(best_index)
                if best_index < len(patterns)
                else (window, count, ())
            )
            copies = min(free_space // length, count)
            num_filled = min(repeats, count // copies)
            insort(
                patterns,
                PackingPattern(
                    free_space - copies * length, num_filled, (*runs, (length, copies))
                ),
            )
            if runs and num_filled < repeats:
                insort(patterns, PackingPattern(free_space, repeats - num_filled, runs))
            count -= num_filled * copies
    return patterns
