"""Plan which piece lengths share a training sequence, using only the length histogram.

All combinations of a few lengths that fill the window are enumerated, and non-negative least squares
(NNLS) finds the repeat counts that best fit the histogram. The counts are rounded, and the remaining
pieces are packed greedily (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). The cost depends on the window size, not on the number of pieces.
"""

import math
from collections import Counter
from typing import NamedTuple

import numpy as np

from lauter.llm.arrays import group_member_indices


class PackingPattern(NamedTuple):
    """A layout shared by `n_sequences` sequences. `pieces` maps each length to its count per sequence."""

    pieces: dict[int, int]
    n_sequences: int


def integer_partitions(total: int, depth: int) -> np.ndarray:
    """Return all partitions of `total` into at most `depth` parts, one per row, descending and zero-padded."""
    partitions = np.empty((1, 0), np.int64)
    max_part = np.array([total])
    remaining = np.array([total])
    for n_parts_left in range(depth, 0, -1):
        min_part = -(-remaining // n_parts_left)
        parent_idx, increment = group_member_indices(
            np.minimum(max_part, remaining) - min_part + 1
        )
        max_part = min_part[parent_idx] + increment
        partitions = np.column_stack([partitions[parent_idx], max_part])
        remaining = remaining[parent_idx] - max_part
    return partitions


def solve_repeat_counts(
    combinations: np.ndarray, histogram: np.ndarray
) -> dict[int, float]:
    """Fit `histogram` with NNLS and return the repeat counts, keyed by row index in `combinations`.

    Uses the Lawson-Hanson active set method. The solution has no more combinations than there are
    sizes, which keeps the rounding error small.
    """
    scale = max(1, histogram.max())
    target = histogram[1:] / scale
    sizes_by_slot = np.ascontiguousarray(combinations.T)
    active = np.empty(0, np.int64)
    counts = np.empty(0)
    design_matrix = np.empty((len(target), 0))
    for _ in range(10 * len(target)):
        residual = np.append(0, target - design_matrix @ counts)
        gains = sum(residual.take(sizes) for sizes in sizes_by_slot)
        gains[active] = 0
        if gains[best_idx := gains.argmax()] < 1e-7:
            break
        column = np.bincount(combinations[best_idx], minlength=len(histogram))[1:]
        active = np.append(active, best_idx)
        counts = np.append(counts, 0)
        design_matrix = np.column_stack([design_matrix, column])
        while True:
            unconstrained = np.linalg.solve(
                design_matrix.T @ design_matrix + 1e-12 * np.eye(len(active)),
                design_matrix.T @ target,
            )
            if not len(negative_idx := np.flatnonzero(unconstrained < 0)):
                break
            # Step towards the unconstrained solution until a count reaches zero, then drop it from the active set.
            step_sizes = counts[negative_idx] / (
                counts[negative_idx] - unconstrained[negative_idx]
            )
            keep_mask = np.arange(len(active)) != negative_idx[step_sizes.argmin()]
            counts = np.maximum(0, counts + step_sizes.min() * (unconstrained - counts))
            active = active[keep_mask]
            counts = counts[keep_mask]
            design_matrix = design_matrix[:, keep_mask]
        counts = unconstrained
    return dict(zip(active.tolist(), (counts * scale).tolist(), strict=True))


def plan_packing(
    histogram: np.ndarray, depth: int = 4, max_sizes: int = 256
) -> list[PackingPattern]:
    """Return patterns that pack exactly `histogram[n]` pieces of each length n into windows of `len(histogram) - 1`.

    For the least squares fit, lengths are rounded up into at most `max_sizes` size bins. The slack from
    rounding is not reserved: the pieces in a pattern are contiguous.
    """
    window = len(histogram) - 1
    bin_width = math.ceil(window / max_sizes)
    n_sizes = window // bin_width
    remaining = histogram.astype(np.int64)
    patterns = []

    def find_longest_available(
        min_exclusive: int, max_inclusive: int, reserved: Counter
    ) -> int | None:
        lengths = (
            min_exclusive
            + 1
            + np.flatnonzero(remaining[min_exclusive + 1 : max_inclusive + 1])
        )
        return next(
            (
                int(length)
                for length in lengths[::-1]
                if remaining[length] > reserved[length]
            ),
            None,
        )

    def add_pattern(piece_counts: Counter, max_sequences: float) -> int:
        n_sequences = int(
            min(
                max_sequences,
                *(remaining[length] // n for length, n in piece_counts.items()),
            )
        )
        for length, n in piece_counts.items():
            remaining[length] -= n * n_sequences
        patterns.append(PackingPattern(dict(piece_counts), n_sequences))
        return n_sequences

    def select_pieces(sizes: np.ndarray) -> Counter | None:
        piece_counts = Counter()
        for size in sizes[sizes > 0]:
            if not (
                length := find_longest_available(
                    (size - 1) * bin_width, size * bin_width, piece_counts
                )
            ):
                return None
            piece_counts[length] += 1
        return piece_counts

    combinations = integer_partitions(n_sizes, depth)
    binned_histogram = np.append(
        0,
        remaining[1 : n_sizes * bin_width + 1].reshape(n_sizes, bin_width).sum(axis=1),
    )
    for row_idx, repeats in sorted(
        solve_repeat_counts(combinations, binned_histogram).items(),
        key=lambda item: -item[1],
    ):
        n_pending = round(repeats)
        while n_pending and (piece_counts := select_pieces(combinations[row_idx])):
            n_pending -= add_pattern(piece_counts, n_pending)

    while remaining[1:].any():
        piece_counts, capacity = Counter(), window
        while length := find_longest_available(0, capacity, piece_counts):
            piece_counts[length] = int(min(remaining[length], capacity // length))
            capacity -= length * piece_counts[length]
        add_pattern(piece_counts, math.inf)
    return patterns
