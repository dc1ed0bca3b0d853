"""Compute a sequence packing plan from a histogram of piece lengths.

A plan maps each combination of lengths to the number of sequences that use it. This module
implements the non-negative least squares (NNLS) packing of Krell et al. (2021). Its cost depends
on the number of distinct lengths, not on the number of pieces.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

# The lengths of the pieces packed into one sequence.
Combination = tuple[int, ...]

# Gradients and values below this fraction of the largest count are floating-point noise.
_TOLERANCE = 1e-9


def plan_sequences(
    histogram: np.ndarray, n_bins: int = 256, depth: int = 3
) -> Counter[Combination]:
    """Return the repeat count of each length combination, assigning every piece exactly once.

    Args:
        histogram: Piece counts indexed by length. The last index is the sequence capacity.
        n_bins: Number of bins that lengths are rounded up into for the solver. Leftover pieces are
            packed by exact length and can also fill the space left by this rounding.
        depth: Maximum pieces per combination in the solver. Packing leftovers may exceed it.
    """
    capacity = len(histogram) - 1
    bin_width = math.ceil(capacity / n_bins)
    bins = np.split(
        np.arange(capacity + 1), 1 + bin_width * np.arange(capacity // bin_width)
    )
    bin_counts = np.array([histogram[lengths].sum() for lengths in bins])
    plan, remaining = Counter(), histogram.tolist()
    for combination, repeats in solve_repeats(bin_counts, depth).most_common():
        quota = round(repeats)
        candidates = [bins[size].tolist() for size in combination]
        while quota and (selected := _pick_longest_remaining(candidates, remaining)):
            count = min(
                quota, *(remaining[length] // n for length, n in selected.items())
            )
            plan[tuple(selected.elements())] += count
            quota -= count
            for length in selected.elements():
                remaining[length] -= count
    return best_fit_decreasing(remaining, plan)


def _pick_longest_remaining(
    bins: Sequence[Sequence[int]], remaining: Sequence[int]
) -> Counter[int] | None:
    """Select the longest remaining piece from each bin, or return None if any bin is exhausted."""
    selected = Counter()
    for lengths in bins:
        if not (
            available := [
                length for length in lengths if remaining[length] > selected[length]
            ]
        ):
            return None
        selected[max(available)] += 1
    return selected


def enumerate_full_combinations(
    capacity: int, depth: int, max_size: int
) -> Iterator[Combination]:
    """Yield all combinations of at most ``depth`` sizes up to ``max_size`` that sum to ``capacity``."""
    if capacity == 0:
        yield ()
    elif depth:
        for size in range(min(capacity, max_size), (capacity - 1) // depth, -1):
            yield from (
                (size, *rest)
                for rest in enumerate_full_combinations(
                    capacity - size, depth - 1, size
                )
            )


def solve_repeats(histogram: np.ndarray, depth: int) -> Counter[Combination]:
    """Solve for the fractional repeat counts of full combinations that best fit the histogram."""
    capacity = len(histogram) - 1
    scale = max(1, int(histogram.max()))
    combinations = list(enumerate_full_combinations(capacity, depth, capacity))
    packing_matrix = np.array(
        [np.bincount(sizes, minlength=capacity + 1) for sizes in combinations]
    )
    # Short leftover pieces are easy to place, so their residuals get a lower weight.
    weights = np.arange(capacity + 1) / capacity
    repeats = scale * nonnegative_least_squares(
        packing_matrix * weights, histogram * weights / scale
    )
    return Counter(
        {combinations[i]: float(repeats[i]) for i in np.flatnonzero(repeats)}
    )


def nonnegative_least_squares(vectors: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``||x @ vectors - target||`` (Lawson and Hanson, 1974).

    The active-set method uses no more vectors than the target has components, so the solution is
    sparse and rounding it introduces little error.
    """
    x = np.zeros(len(vectors))
    for _ in range(3 * len(vectors)):
        active = np.flatnonzero(x)
        neg_gradient = np.where(
            x > 0, 0, vectors @ (target - x[active] @ vectors[active])
        )
        if neg_gradient.max() <= _TOLERANCE:
            break
        active = np.append(active, neg_gradient.argmax())
        while True:
            basis = vectors[active]
            unconstrained = np.linalg.solve(basis @ basis.T, basis @ target)
            if (unconstrained >= 0).all():
                break
            # Step towards the unconstrained solution until a coefficient reaches zero, then drop it.
            negative = np.flatnonzero(unconstrained < 0)
            steps = x[active[negative]] / (
                x[active[negative]] - unconstrained[negative]
            )
            x[active] += steps.min() * (unconstrained - x[active])
            x[active[negative[steps.argmin()]]] = 0
            active = np.delete(active, negative[steps.argmin()])
        x[active] = unconstrained
    return x


def best_fit_decreasing(
    histogram: Sequence[int], initial_plan: Counter[Combination] | None = None
) -> Counter[Combination]:
    """Pack pieces, longest first, into the fullest sequences that fit, batching equal lengths."""
    capacity = len(histogram) - 1
    by_space = [Counter() for _ in histogram]
    for combination, repeats in (initial_plan or {}).items():
        by_space[capacity - sum(combination)][combination] = repeats
    for size in range(capacity, 0, -1):
        remaining, space = int(histogram[size]), size
        while remaining:
            space = next(
                (free for free in range(space, capacity) if by_space[free]), capacity
            )
            pack, repeats = (
                by_space[space].popitem() if space < capacity else ((), remaining)
            )
            per_sequence = min(remaining, space // size)
            count = min(remaining // per_sequence, repeats)
            if pack and count < repeats:
                by_space[space][pack] = repeats - count
            by_space[space - per_sequence * size][
                pack + (size,) * per_sequence
            ] += count
            remaining -= count * per_sequence
    return Counter(
        {pack: repeats for packs in by_space for pack, repeats in packs.items()}
    )


def drop_underfilled_sequences(
    plan: Counter[Combination], capacity: int, max_padding: float
) -> tuple[Counter[Combination], Counter[int]]:
    """Return the fullest sequences that fit the padding budget, and leftover piece counts by length.

    The budget is ``max_padding`` as a fraction of all tokens. Some lengths, such as those just over
    half the capacity, cannot fill a sequence in any combination.
    """
    budget = int(
        max_padding * sum(sum(sizes) * repeats for sizes, repeats in plan.items())
    )
    kept_plan, leftovers = Counter(), Counter()
    for combination in sorted(plan, key=sum, reverse=True):
        padding, repeats = capacity - sum(combination), plan[combination]
        kept_plan[combination] = n_kept = (
            min(repeats, budget // padding) if padding else repeats
        )
        budget -= n_kept * padding
        for size in combination:
            leftovers[size] += repeats - n_kept
    return +kept_plan, +leftovers
