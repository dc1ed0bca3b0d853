"""The greatest dot products between two bounded blocks of vectors, for use inside a task."""

from functools import partial
from typing import NamedTuple

import numpy as np

from tastegrid.functions.batches import indices_within_groups, find_runs

# Queries and candidates scored in one matrix product.
_STRIP, _CHUNK = 512, 1024
# Up to this many pairs, scoring all of them is cheaper than working out bounds.
_SMALL_PAIR_COUNT = 4096
# Near-ties held before they are settled, which bounds the memory of a strip.
_HELD_PAIRS = 1 << 20
# Far more than the rounding error of a dot product of numbers up to 1.
_SCORE_TOLERANCE = 1e-10


class Matches(NamedTuple):
    """Pairs of a query row and a candidate row, with their score and 0-based place."""

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray
    place: np.ndarray


class ApproximationConfig(NamedTuple):
    """The share of the true matches to find, and the query vectors on which that is measured.

    The cut-off follows from these and the candidates alone, so a query gets the same list in any
    batch.
    """

    recall: float
    pilots: np.ndarray


def best_matches(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    banned: tuple[np.ndarray, np.ndarray] | None = None,
    decimals: int | None = None,
    approximation: ApproximationConfig | None = None,
) -> Matches:
    """Each query's ``k`` candidates with the greatest dot product, ties to the earlier candidate.

    Args:
        queries: One vector per row.
        candidates: One vector per row.
        k: The length of a list.
        banned: Ascending query rows, and the candidate rows that they must not get.
        decimals: Compare scores after rounding them to this many decimals.
        approximation: Stop early, at the cost of some true matches.
    """
    banned = banned or (np.empty(0, dtype=np.int64),) * 2
    if approximation is None and len(queries) * len(candidates) <= _SMALL_PAIR_COUNT:
        allowed = np.ones((len(queries), len(candidates)), dtype=bool)
        allowed[banned] = False
        return _rescore_and_rank(queries, candidates, *allowed.nonzero(), k, decimals)
    rows = np.arange(len(queries))
    if approximation is None:
        scan = _BoundedScan(queries, candidates, k, banned, decimals, rows)
    else:
        pilots = len(queries) + np.arange(len(approximation.pilots))
        with_pilots = np.vstack([queries, approximation.pilots])
        scan = _BoundedScan(with_pilots, candidates, k, banned, decimals, pilots)
        scan.tighten(scan.search(pilots), approximation.recall)
    strips = [scan.search(rows[at : at + _STRIP]) for at in range(0, len(rows), _STRIP)]
    return Matches(*map(np.concatenate, zip(*strips)))


def _rescore_and_rank(queries, candidates, query, candidate, k, decimals) -> Matches:
    """Rank the given pairs on scores that, unlike a matrix product, are equal for equal vectors."""
    score = np.einsum("nk,nk->n", queries[query], candidates[candidate]) + 0.0
    compared = score if decimals is None else score.round(decimals)
    order = np.lexsort((candidate, -compared, query))
    place = indices_within_groups(np.bincount(query))
    kept = order[place < k]
    return Matches(query[kept], candidate[kept], score[kept], place[place < k])


class _BoundedScan:
    """Visits candidates from the outside in, and stops when none that is left can reach a list.

    With c the mean candidate, ``q.v <= q.c + |q| |v - c|``, or ``base + reach * radius`` (compare
    Teflioudi et al., 2015). The lengths are taken in coordinates where the ``typical`` query rows
    are spread evenly, which makes the bound far tighter. The scan only picks pairs, with ``slack``
    for rounding errors, and leaves their order to :func:`_settle`.
    """

    def __init__(self, queries, candidates, k, banned, decimals, typical):
        self.k = k
        self.settle = partial(
            _rescore_and_rank, queries, candidates, k=k, decimals=decimals
        )
        # Scaling changes no ranking, and keeps squares from overflowing or vanishing.
        query_scale = np.abs(queries).max(axis=1)
        self.is_zero = query_scale == 0
        query_scale[self.is_zero] = 1
        candidate_scale = np.abs(candidates).max() or 1
        self.queries = queries / query_scale[:, None]
        candidates = candidates / candidate_scale
        tie_width = 0 if decimals is None else 10.0**-decimals
        self.slack = _SCORE_TOLERANCE + tie_width / query_scale / candidate_scale

        centre = candidates.mean(axis=0)
        spread, axes = np.linalg.eigh(self.queries[typical].T @ self.queries[typical])
        stretch = np.sqrt(np.maximum(spread, 1e-6 * len(typical)))
        radius = np.linalg.norm((candidates - centre) @ (axes * stretch), axis=1)
        self.base = self.queries @ centre
        self.reach = np.linalg.norm(self.queries @ (axes / stretch), axis=1)

        self.order = np.argsort(-radius, kind="stable")
        self.position = np.argsort(self.order)
        self.radius, self.visited = radius[self.order], candidates[self.order]
        self.banned_query, self.banned_position = banned[0], self.position[banned[1]]
        # Of many equal candidates, only the first few can be on a list.
        self.copies_needed = k + np.bincount(banned[0], minlength=len(queries))
        ascending_stretch = np.cumsum(np.diff(self.order, prepend=0) < 0)
        self.copy_number = indices_within_groups(
            find_runs(ascending_stretch, *self.visited.T)[1]
        )

    def tighten(self, pilot: Matches, recall: float) -> None:
        """Shrink the bound as far as would still have found ``recall`` of the pilot's matches."""
        position = self.position[pilot.candidate]
        last = np.full(len(self.queries), np.inf)
        scores = np.einsum(
            "nk,nk->n", self.queries[pilot.query], self.visited[position]
        )
        np.minimum.at(last, pilot.query, scores)
        room = self.reach[pilot.query] * self.radius[position]
        needed = (last - self.base)[pilot.query][room > 0] / room[room > 0]
        if len(needed):
            self.reach = self.reach * np.clip(np.quantile(needed, recall), 0, 1)

    def search(self, rows: np.ndarray) -> Matches:
        """The matches of the given ascending query rows."""
        own = slice(*np.searchsorted(self.banned_query, [rows[0], rows[-1] + 1]))
        banned = self.banned_query[own], self.banned_position[own]
        slack = self.slack[rows]
        copies_needed = self.copies_needed[rows]
        # Per row, the k greatest scores so far and the least score that can still matter.
        best = np.full((len(rows), self.k), -np.inf)
        floor = np.full(len(rows), -np.finfo(float).max)
        active, held, start = np.arange(len(rows)), [], 0
        while len(active):
            stop = start + max(8 * self.k, min(start, _CHUNK))
            scores = self._scores(rows[active], start, stop, banned)
            if start == 0 and scores.shape[1] > self.k:
                floor = np.maximum(
                    floor, np.partition(scores, -self.k)[:, -self.k] - slack
                )

            at, column = np.divmod(
                np.flatnonzero(scores >= floor[active, None]), scores.shape[1]
            )
            needed = self.copy_number[start + column] < copies_needed[active[at]]
            at, column = at[needed], column[needed]
            held.append((active[at], self.order[start + column], scores[at, column]))
            best[active] = _merge_top_scores(best[active], at, scores[at, column])
            floor = np.maximum(floor, best[:, 0] - slack)
            if sum(len(hits[0]) for hits in held) > _HELD_PAIRS:
                found = self._settle_held(rows, held, floor)
                unbeaten = np.full(len(found.query), np.inf)
                held = [(np.searchsorted(rows, found.query), found.candidate, unbeaten)]

            if stop >= len(self.order):
                break
            ceiling = self.base[rows] + self.reach[rows] * self.radius[stop]
            active = np.flatnonzero(ceiling >= floor)
            start = stop
        return self._settle_held(rows, held, floor)

    def _scores(self, rows, start, stop, banned) -> np.ndarray:
        """A block of scores in which banned pairs are minus infinity."""
        scores = self.queries[rows] @ self.visited[start:stop].T
        # An all-zero query ties on every candidate, so the candidates' own order ranks them.
        scores[self.is_zero[rows]] = -self.order[start:stop]
        inside = (banned[1] >= start) & (banned[1] < stop)
        query = banned[0][inside]
        column = banned[1][inside] - start
        at = np.minimum(np.searchsorted(rows, query), len(rows) - 1)
        present = rows[at] == query
        scores[at[present], column[present]] = -np.inf
        return scores

    def _settle_held(self, rows, held, floor) -> Matches:
        at, candidate, score = map(np.concatenate, zip(*held))
        alive = score >= floor[at]
        return self.settle(rows[at[alive]], candidate[alive])


def _merge_top_scores(
    best: np.ndarray, row: np.ndarray, score: np.ndarray
) -> np.ndarray:
    """Merge scores, given by ascending row, into each row's greatest. The least comes first."""
    sizes = np.bincount(row, minlength=len(best))
    added = np.full((len(best), sizes.max()), -np.inf)
    added[row, indices_within_groups(sizes)] = score
    return np.partition(np.hstack([added, best]), added.shape[1])[:, added.shape[1] :]
