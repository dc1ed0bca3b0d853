"""Thousands of small ridge regressions at once, for use inside a task.

A ``gram`` is always the lower triangle of a symmetric matrix, row by row.
"""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

# Terms summed and systems solved together. More would fall out of the processor's cache.
_TERMS, _STRIP = 8000, 4000
# Without a penalty, a pivot below this share of its diagonal entry is rounding noise.
_SINGULAR_TOLERANCE = 1e-10
# With one, a pivot or eigenvalue this far below the largest values has lost it to rounding.
_PRECISION_LOSS_THRESHOLD = 1e-15
# Swaps per component after which rounding must be making a non-negative solution cycle. From then
# on, components are only set to zero.
_MAX_PIVOT_ITERATIONS = 50


def packed_gram_size(width: int) -> int:
    """The number of values in a gram."""
    return width * (width + 1) // 2


def compute_gram(vectors: np.ndarray) -> np.ndarray:
    """The summed outer products of all rows."""
    return (vectors.T @ vectors)[np.tril_indices(vectors.shape[1])]


class PaddedRuns:
    """Runs of consecutive terms, laid out once to be summed against many tables of vectors.

    Runs of similar size are padded with a zero vector to one length, so that each such class is a
    single batched matrix product. Where most weights are 1, only the others are multiplied in.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        rows: np.ndarray,
        weight: np.ndarray,
        target: np.ndarray,
    ):
        self._count, self._classes = len(sizes), []
        starts = np.cumsum(sizes) - sizes
        rows = np.append(rows, -1)
        weight = np.append(weight, 1.0)
        target = np.append(target, 0.0)
        for members in _similar_runs(sizes):
            steps = np.arange(sizes[members].max())
            terms = np.where(
                steps < sizes[members, None], starts[members, None] + steps, -1
            )
            weights = weight.take(terms).reshape(-1, 1)
            scaled = np.flatnonzero(weights != 1)
            if 4 * len(scaled) > len(weights):
                scaled = slice(None)
            padded = rows.take(terms), target.take(terms)
            self._classes.append((members, *padded, scaled, weights[scaled]))

    def sums(self, fixed: np.ndarray) -> np.ndarray:
        """Per run, the gram of ``weight * x x'`` followed by the sum of ``target * x``.

        A term's ``x`` is ``fixed[row]``.
        """
        width = fixed.shape[1]
        # The extra row is the padding, and the extra column makes room for the targets.
        table = np.pad(fixed, (0, 1))
        wanted = np.flatnonzero(np.tri(width + 1, width))
        sums = np.empty((self._count, len(wanted)))
        for members, rows, target, scaled, weights in self._classes:
            x = table.take(rows, axis=0)
            weighted = x.copy()
            weighted.reshape(-1, width + 1)[scaled] *= weights
            weighted[..., width] = target
            products = weighted.mT @ x[..., :width]
            sums[members] = products.reshape(len(members), -1)[:, wanted]
        return sums


def compute_run_sums(
    sizes: np.ndarray,
    rows: np.ndarray,
    weight: np.ndarray,
    target: np.ndarray,
    fixed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """The grams and right-hand sides of :class:`PaddedRuns` that are summed only once."""
    sums = PaddedRuns(sizes, rows, weight, target).sums(fixed)
    width = fixed.shape[1]
    return sums[:, :-width], sums[:, -width:]


def _similar_runs(sizes: np.ndarray) -> Iterator[np.ndarray]:
    size_class = np.ceil(3 * np.log2(sizes))
    for value in np.unique(size_class):
        members = np.flatnonzero(size_class == value)
        step = max(1, _TERMS // (sizes[members].max() + 8))
        yield from (members[at : at + step] for at in range(0, len(members), step))


def explained(gram: np.ndarray, rhs: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """By how much each vector lowers its summed squared error, compared with predicting 0."""
    a, b = np.tril_indices(vectors.shape[1])
    quadratic = (gram * vectors[:, a] * vectors[:, b]) @ np.where(a == b, 1.0, 2.0)
    return 2 * np.einsum("nk,nk->n", rhs, vectors) - quadratic


class RidgeSolver(NamedTuple):
    """The penalty and constraints under which normal equations are solved.

    Attributes:
        penalty: What is added to the diagonal, per component.
        per_rating: Multiply the penalty by each system's number of ratings.
        nonnegative: Allow no negative component.
        pinned: A component that is fixed at 1.
    """

    penalty: Sequence[float]
    per_rating: bool = False
    nonnegative: bool = False
    pinned: int | None = None

    def solve(
        self,
        n: np.ndarray,
        gram: np.ndarray,
        rhs: np.ndarray,
        ids: Sequence | None = None,
    ) -> np.ndarray:
        """One solution per row.

        Raises ValueError, with the row's entry of ``ids``, if sums have overflowed or if a system
        without a penalty has no unique solution.
        """
        width = len(self.penalty)
        diagonal = np.arange(width)
        high = np.maximum.outer(diagonal, diagonal)
        low = np.minimum.outer(diagonal, diagonal)
        method = _solve_nonnegative if self.nonnegative else _solve_cholesky
        solved = np.empty(rhs.shape)
        for strip in (slice(at, at + _STRIP) for at in range(0, len(rhs), _STRIP)):
            a = gram[strip].T.copy()[packed_gram_size(high) + low]
            b = rhs[strip].T.copy()
            a[diagonal, diagonal] += np.outer(
                self.penalty, n[strip] if self.per_rating else 1
            )
            if self.pinned is not None:
                b -= a[:, self.pinned]
                a[self.pinned] = a[:, self.pinned] = 0
                a[self.pinned, self.pinned] = b[self.pinned] = 1
            solved[strip] = method(a, b, min(self.penalty)).T
        if self.pinned is not None:
            solved[:, self.pinned] = 1
        if not np.isfinite(solved).all():
            row = np.isfinite(solved).all(axis=1).argmin()
            fault = "has no unique solution: use a larger reg or a lower rank"
            if min(self.penalty) > 0:
                fault = "cannot be solved: its sums overflow double precision"
            raise ValueError(
                f"the vector of id {row if ids is None else ids[row]} {fault}"
            )
        return solved


def _solve_cholesky(
    a: np.ndarray, b: np.ndarray, penalty: float, free: np.ndarray | None = None
) -> np.ndarray:
    """Cholesky solve, with the systems along the last axis; NaN for those that have no solution.

    Vectorising across systems is over twice as fast as one LAPACK call per small matrix. Components
    that are not ``free`` get an infinite pivot, which holds them at zero without a change to ``a``.
    """
    diagonal = a.diagonal().T
    lower = np.empty(a.shape)
    x = b.copy()
    floor = (_PRECISION_LOSS_THRESHOLD if penalty else _SINGULAR_TOLERANCE) * diagonal
    for j in range(len(b)):
        column = np.einsum("ikn,kn->in", lower[j:, :j], lower[j, :j])
        np.subtract(a[j, j:], column, out=column)
        pivot = np.where(column[0] > floor[j], column[0], np.nan)
        lower[j, j] = np.sqrt(
            pivot if free is None else np.where(free[j], pivot, np.inf)
        )
        np.divide(column[1:], lower[j, j], out=lower[j + 1 :, j])
        x[j] = (x[j] - np.einsum("kn,kn->n", lower[j, :j], x[:j])) / lower[j, j]
    for j in reversed(range(len(b))):
        x[j] = (x[j] - np.einsum("kn,kn->n", lower[j + 1 :, j], x[j + 1 :])) / lower[
            j, j
        ]
    if penalty and (lost := np.isnan(x[0]) & np.isfinite(diagonal).all(axis=0)).any():
        kept = (np.ones(b.shape, dtype=bool) if free is None else free)[:, lost].T
        systems = np.where(
            kept[:, None] & kept[..., None], a[..., lost].T, np.eye(len(b))
        )
        x[:, lost] = (
            _solve_by_eigenvalues(systems, b[:, lost].T * kept, penalty) * kept
        ).T
    return x


def _solve_by_eigenvalues(a: np.ndarray, b: np.ndarray, penalty: float) -> np.ndarray:
    """Solve systems in which a huge term has swamped the others, given their lower triangles.

    No true eigenvalue is below the penalty, and one within the rounding noise is taken to be at its
    upper end, so that noise cannot blow the solution up.
    """
    values, axes = np.linalg.eigh(a)
    values = np.maximum(
        values, np.maximum(penalty, _PRECISION_LOSS_THRESHOLD * values[:, -1:])
    )
    return np.einsum("nik,nk->ni", axes, np.einsum("nik,ni->nk", axes, b) / values)


def _solve_nonnegative(a: np.ndarray, b: np.ndarray, penalty: float) -> np.ndarray:
    """Exact non-negative solutions by block principal pivoting (Kim and Park, 2011)."""
    solved, free, left = (
        np.empty(b.shape),
        np.ones(b.shape, dtype=bool),
        np.arange(b.shape[1]),
    )
    for attempt in count():
        x = _solve_cholesky(a, b, penalty, free)
        solved[:, left], wrong = np.abs(x), x < 0
        if not free.all():
            slope = np.einsum("ikn,kn->in", a, x) - b
            wrong |= ~free & (slope < -_SINGULAR_TOLERANCE * np.abs(b).max(axis=0))
        if attempt >= len(b):
            # Swapping whole blocks can cycle; swapping only the first component cannot.
            wrong &= wrong.cumsum(axis=0) == 1
        if attempt >= _MAX_PIVOT_ITERATIONS * len(b):
            wrong &= free
        again = wrong.any(axis=0)
        if not again.any():
            return solved
        a, b, free, left = (
            part.compress(again, axis=-1) for part in (a, b, free ^ wrong, left)
        )
