"""Task-local front coding and merging of sorted runs of fixed-width byte strings.

Strings are stored as the rows of a byte matrix. ``common`` holds each row's longest common prefix
(LCP) length with the previous row in its run, or 0 for the first row.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tastegrid.functions.batches import indices_within_groups, find_runs

# Number of runs merged by one loser tree. Must be a power of two.
_FAN_IN = 8
# Target number of strings per tree. Running many short merges together keeps vectorized ops large.
_TREE_STRINGS = 48
# Sentinel LCP length for an exhausted run, which loses every comparison.
_EXHAUSTED = -1


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """View the rows as byte strings so that NumPy sorts and searches them lexicographically."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row with the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), dtype=bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def _tail_mask(common: np.ndarray, width: int) -> np.ndarray:
    return (~np.tri(width + 1, width, -1, dtype=bool)).take(common, axis=0)


def front_encode(rows: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Strip each row's common prefix and concatenate the remaining bytes."""
    return rows[_tail_mask(common, rows.shape[1])]


def front_decode(tails: np.ndarray, common: np.ndarray, width: int) -> np.ndarray:
    """Reconstruct the rows from the output of :func:`front_encode`."""
    rows = np.empty((len(common), width), dtype=np.uint8)
    rows[_tail_mask(common, width)] = tails
    missing = np.arange(len(common))
    for column in range(common.max(initial=0)):
        missing = missing[common[missing] > column]
        starts, sizes = find_runs(missing - np.arange(len(missing)))
        rows[missing, column] = np.repeat(rows[missing[starts] - 1, column], sizes)
    return rows


def merge_runs(
    rows: np.ndarray, common: np.ndarray, run_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge consecutive sorted runs and return the merged row order and its LCP lengths."""
    order = np.arange(len(rows))
    bounds = np.append(0, np.cumsum(run_sizes))
    common = common.astype(np.int64)
    while len(bounds) > 2:
        bounds = np.pad(bounds, (0, (1 - len(bounds)) % _FAN_IN), mode="edge")
        merged, common = _LoserTreeForest(rows[order], common, bounds).merge()
        order, bounds = order[merged], bounds[::_FAN_IN]
    return order, common


class _TournamentEntries(NamedTuple):
    """Row indices in a tournament, each with its LCP length with the last row it lost to."""

    row: np.ndarray
    common: np.ndarray


class _LoserTreeForest:
    """LCP-aware loser trees (Ng and Kakehi, 2008), each merging ``_FAN_IN`` adjacent runs.

    Long runs are range-partitioned on shared splitters into segments that are merged independently.
    All trees advance in lockstep.
    """

    def __init__(self, rows: np.ndarray, common: np.ndarray, bounds: np.ndarray):
        self._common = common
        self._width = rows.shape[1]
        self._group_starts = bounds[::_FAN_IN]
        padded = np.append(rows, np.zeros(self._width + 1, dtype=np.uint8))
        self._bytes_from = sliding_window_view(padded, self._width + 1)
        self._starts, self._ends = self._pieces(as_byte_strings(rows), bounds)

    @staticmethod
    def _pieces(
        strings: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return segment start and end offsets per tree and leaf, with trees in output order."""
        starts = bounds[:-1].reshape(-1, _FAN_IN)
        ends = bounds[1:].reshape(-1, _FAN_IN)
        splits = []
        for group in np.flatnonzero(ends[:, -1] - starts[:, 0] > 2 * _TREE_STRINGS):
            splitters = np.sort(
                strings[starts[group, 0] : ends[group, -1] : _TREE_STRINGS]
            )
            spans = zip(starts[group], ends[group])
            splits.append(
                np.transpose(
                    [lo + strings[lo:hi].searchsorted(splitters) for lo, hi in spans]
                )
            )
        return np.sort(np.vstack([starts, *splits]), 0), np.sort(
            np.vstack([ends, *splits]), 0
        )

    def _compare(self, a, b, known_lcp) -> tuple[np.ndarray, np.ndarray]:
        """Return each row pair's LCP length and whether ``a <= b``, skipping the known prefix."""
        left, right = (
            self._bytes_from[row * self._width + known_lcp] for row in (a, b)
        )
        mismatches = left != right
        mismatches[:, -1] = True
        first_diff = np.arange(len(a)), mismatches.argmax(axis=1)
        return (
            np.minimum(known_lcp + first_diff[1], self._width),
            left[first_diff] <= right[first_diff],
        )

    def _play(
        self, a: _TournamentEntries, b: _TournamentEntries
    ) -> tuple[_TournamentEntries, _TournamentEntries]:
        """Compare entries pairwise and return the winners and losers.

        Both entries last lost to the same row, so the one with the longer LCP is smaller. Bytes
        are compared only on a tie, and only beyond the known prefix.
        """
        a_wins = a.common > b.common
        lcp = np.minimum(a.common, b.common)
        tied = np.flatnonzero((a.common == b.common) & (lcp != _EXHAUSTED))
        lcp[tied], a_wins[tied] = self._compare(a.row[tied], b.row[tied], lcp[tied])
        winner = np.where(a_wins, a.row, b.row)
        loser = a.row + b.row - winner
        return _TournamentEntries(
            winner, np.maximum(a.common, b.common)
        ), _TournamentEntries(loser, lcp)

    def _first_games(self) -> tuple[_TournamentEntries, _TournamentEntries]:
        """Build the initial trees and return their winners and losers.

        Losers are indexed by ``tree * _FAN_IN + node``, where node 1 is the root.
        """
        losers = np.zeros((2, *self._starts.shape), dtype=np.int64)
        heads = self._starts.ravel()
        winners, level = (
            _TournamentEntries(
                heads, np.where(heads < self._ends.ravel(), 0, _EXHAUSTED)
            ),
            _FAN_IN,
        )
        while level := level // 2:
            pairs = (
                _TournamentEntries(winners.row[side::2], winners.common[side::2])
                for side in (0, 1)
            )
            winners, level_losers = self._play(*pairs)
            losers[:, :, level : 2 * level] = np.reshape(level_losers, (2, -1, level))
        return winners, _TournamentEntries(*losers.reshape(2, -1))

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices in merged order and their LCP lengths."""
        lengths = (self._ends - self._starts).ravel()
        leaf = np.empty(len(self._common), dtype=np.int64)
        segment_rows = np.repeat(self._starts, lengths) + indices_within_groups(lengths)
        leaf[segment_rows] = np.repeat(
            _FAN_IN + np.arange(len(lengths)) % _FAN_IN, lengths
        )
        next_common = np.roll(self._common, -1)
        next_common[self._ends.ravel()[lengths > 0] - 1] = _EXHAUSTED

        sizes = lengths.reshape(-1, _FAN_IN).sum(axis=1)
        tree_offsets = np.cumsum(sizes) - sizes
        trees = np.argsort(-sizes)
        winners, losers = self._first_games()
        winners = _TournamentEntries(winners.row[trees], winners.common[trees])
        merged, common = np.empty((2, len(leaf)), dtype=np.int64)
        for step in range(sizes.max()):
            trees = trees[sizes[trees] > step]
            row = winners.row[: len(trees)]
            out_idx = tree_offsets[trees] + step
            merged[out_idx], common[out_idx] = row, winners.common[: len(trees)]
            winners = _TournamentEntries(row + 1, next_common[row])
            node = leaf[row]
            while (node := node // 2)[0]:
                idx = trees * _FAN_IN + node
                stored_losers = _TournamentEntries(losers.row[idx], losers.common[idx])
                winners, (losers.row[idx], losers.common[idx]) = self._play(
                    winners, stored_losers
                )

        # A tree's first row was never compared with the previous tree's last row, so fix its LCP.
        boundaries = np.setdiff1d(tree_offsets, self._group_starts)
        common[boundaries] = self._compare(
            merged[boundaries - 1], merged[boundaries], 0
        )[0]
        return merged, common
