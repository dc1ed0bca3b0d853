"""Task-local sparse suffix sampling for finding all repeated windows.

A window is a substring of the minimum repeat length. Its anchor is the position with the smallest
hash among its leading positions (a minimizer; Roberts et al., 2004). The anchor depends only on the
window's bytes, so identical windows select the same one. Adjacent windows usually share an anchor
too, so a single suffix at that anchor represents all of them.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tastegrid.functions.batches import indices_within_groups, find_runs
from tastegrid.llm.suffix_merge import as_byte_strings, common_prefix_lengths

# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of windows per anchor selection batch. Positions within a batch must fit in 16 bits.
_WINDOW_BATCH_SIZE = 60_000


class SuffixKeyLayout(NamedTuple):
    """Sort key dimensions derived from the ``window`` length.

    A suffix's sort key is ``width`` bytes long. It holds the text from the anchor onward, then the
    preceding text reversed, both truncated to the extent of its windows, and finally the two extents.
    """

    window: int

    @property
    def gram(self) -> int:
        """Length of the n-gram at the anchor, which all windows of a suffix contain."""
        return max(8, self.window // 16 * 8)

    @property
    def slack(self) -> int:
        """Maximum offset in bytes from the start of a window to its anchor."""
        return self.window - self.gram

    @property
    def width(self) -> int:
        """Key length in bytes, rounded up to whole machine words."""
        return (self.window + self.slack + 2 + 7) // 8 * 8


class Suffixes(NamedTuple):
    """Anchor offsets, text indices, and window extents in bytes ``before`` and ``after`` each anchor."""

    anchor: np.ndarray
    text: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Suffixes":
        """Return the suffixes selected by ``rows``."""
        return Suffixes(*(column[rows] for column in self))

    def per_window(self, window: int) -> "Suffixes":
        """Expand to one suffix per represented window, anchored at the window's start."""
        counts = self.before + self.after - window + 1
        starts = np.repeat(self.anchor - self.before, counts) + indices_within_groups(
            counts
        )
        zeros = np.zeros_like(starts)
        return Suffixes(starts, np.repeat(self.text, counts), zeros, zeros + window)


class TextBuffer:
    """A byte buffer of concatenated texts."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray, layout: SuffixKeyLayout):
        self.data = data
        self.bounds = np.append(0, np.cumsum(sizes))
        self._layout = layout
        padded = np.pad(data, (layout.slack, layout.window))
        self._around = sliding_window_view(padded, layout.slack + layout.window)

    def sample(self) -> Suffixes:
        """Sample suffixes so that every window within a text is represented exactly once."""
        n_windows = max(0, len(self.data) - self._layout.window + 1)
        offsets = range(0, n_windows, _WINDOW_BATCH_SIZE)
        batches = (
            self._pick_anchors(i, min(_WINDOW_BATCH_SIZE, n_windows - i))
            for i in offsets
        )
        minimizers = np.hstack([np.empty((2, 0), dtype=np.int64), *batches])
        anchor, start = minimizers[:, find_runs(minimizers[0])[0]]
        end = np.append(start, n_windows)[1:] - 1 + self._layout.window
        text_idx = np.searchsorted(self.bounds, anchor, side="right") - 1
        start = np.maximum(start, self.bounds[text_idx])
        end = np.minimum(end, self.bounds[text_idx + 1])
        suffixes = Suffixes(anchor, text_idx, anchor - start, end - anchor)
        return suffixes.take(end - start >= self._layout.window)

    def _pick_anchors(self, start: int, count: int) -> np.ndarray:
        """Return the anchors of ``count`` windows (row 0) and each anchor's first window (row 1)."""
        n_candidates = self._layout.slack + 1
        words = np.ndarray(
            count + n_candidates - 1, "<u8", self.data, start, strides=(1,)
        )
        # Pack the position into the low bits so the minimum also gives the leftmost argmin.
        ranks = (words * _HASH_MULTIPLIER >> 48).astype(np.uint32) << 16
        ranks |= np.arange(len(words), dtype=np.uint32)
        covered = 1
        while step := min(covered, n_candidates - covered):
            ranks = np.minimum(ranks[:-step], ranks[step:])
            covered = covered + step
        run_starts = find_runs(ranks)[0]
        return start + np.stack([ranks[run_starts] & 0xFFFF, run_starts])

    def grams(self, suffixes: Suffixes) -> np.ndarray:
        """Return the first ``gram`` bytes of each suffix."""
        return self._around[suffixes.anchor, self._layout.slack : self._layout.window]

    def keys(self, suffixes: Suffixes) -> np.ndarray:
        """Build the sort key of each suffix; see :class:`SuffixKeyLayout`."""
        window = self._layout.window
        slack = self._layout.slack
        context = self._around[suffixes.anchor]
        masks = np.tri(window + 1, window, -1, np.uint8)
        keys = np.zeros((len(context), self._layout.width), dtype=np.uint8)
        np.multiply(context[:, slack:], masks[suffixes.after], out=keys[:, :window])
        reversed_left = context[:, :slack][:, ::-1]
        np.multiply(
            reversed_left,
            masks[suffixes.before, :slack],
            out=keys[:, window : window + slack],
        )
        keys[:, -2], keys[:, -1] = suffixes.before, suffixes.after
        return keys


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row. The row width must be a multiple of eight bytes."""
    hashes = np.zeros(len(rows), dtype=np.uint64)
    for words in np.ascontiguousarray(rows).view("<u8").T:
        hashes = (hashes ^ words) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes * _HASH_MULTIPLIER


def find_repeat_extents(
    keys: np.ndarray, common: np.ndarray, owner_ids: np.ndarray, layout: SuffixKeyLayout
) -> np.ndarray:
    """Return the ``(before, after)`` extent of the repeated windows of each sorted suffix.

    A window is repeated if it also occurs with a smaller owner id. All windows of a suffix contain
    its anchor, so the repeated ones form a single contiguous span.
    """
    starts = np.flatnonzero(common < layout.width)
    sizes = np.diff(starts, append=len(keys))
    min_owner_ids = np.minimum.reduceat(owner_ids, starts)
    shares_prev_gram = common[starts] >= layout.gram
    is_candidate = shares_prev_gram | np.roll(shares_prev_gram, -1)
    extents = np.zeros((len(starts), 2), dtype=np.uint8)
    rows = starts[is_candidate]
    extents[is_candidate] = _find_partial_repeat_extents(
        keys[rows], common[rows], min_owner_ids[is_candidate], layout
    )
    is_duplicate = owner_ids > np.repeat(min_owner_ids, sizes)
    return np.where(
        is_duplicate[:, None], keys[:, -2:], np.repeat(extents, sizes, axis=0)
    )


def _find_partial_repeat_extents(
    keys: np.ndarray, common: np.ndarray, owner_ids: np.ndarray, layout: SuffixKeyLayout
) -> np.ndarray:
    """Return the repeat extents for distinct keys, which may still share some of their windows."""
    left_order = np.argsort(as_byte_strings(keys[:, layout.window :]))
    left_common = common_prefix_lengths(keys[left_order, layout.window :])
    left_rank = np.argsort(left_order)
    max_before, max_after = keys[:, -2:].T.copy()
    extents = np.zeros((len(keys), 2), dtype=np.uint8)
    for before in range(layout.slack + 1):
        after = layout.window - before
        rows = np.flatnonzero((max_before >= before) & (max_after >= after))
        left_ids = np.cumsum(left_common < before)[left_rank[rows]]
        right_ids = np.cumsum(common < after)
        unique_windows, window_idx = np.unique(
            right_ids[rows] * (len(keys) + 1) + left_ids, return_inverse=True
        )
        min_owner_ids = np.full(len(unique_windows), np.iinfo(np.int64).max)
        np.minimum.at(min_owner_ids, window_idx, owner_ids[rows])
        duplicate_rows = rows[owner_ids[rows] > min_owner_ids[window_idx]]
        extents[duplicate_rows] = np.maximum(extents[duplicate_rows], (before, after))
    return extents
