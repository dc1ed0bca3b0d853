"""Executor-side code for the blocked layout. A block holds all cells of a bounded set of users."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from tastegrid.functions.batches import Batches, rebatch, find_runs, to_list_array
from tastegrid.functions.ridge import (
    PaddedRuns,
    explained,
    compute_gram,
    packed_gram_size,
)
from tastegrid.model import PAIR_KEY
from tastegrid.operators.als.matrix import Parts, Trial, cell_terms
from tastegrid.operators.least_squares import build_ridge_solver

# Output schemas of the mapInArrow functions.
CELLS_SCHEMA = (
    "user_id long, item_id long, part int, n long, total double, spread double"
)
PACKED_BLOCK_SCHEMA = "block binary"
PARTIAL_SUMS_SCHEMA = "fit int, slice int, sums binary"
SOLVED_SLICES_SCHEMA = "fit long, slice long, vectors binary, explained double, n_users long, user_length double"
USER_VECTORS_SCHEMA = "user_id long, features array<double>"
SCORED_CELLS_SCHEMA = f"fit int, {CELLS_SCHEMA}, prediction double"
ERROR_SUMS_SCHEMA = (
    "fit int, part int, n_ratings long, n_scored long, squared_error double, n_pairs long,"
    " pair_squared_error double"
)
_CELL_TYPES = {
    "part": np.int32,
    "n": np.int64,
    "total": np.float64,
    "spread": np.float64,
}

# Tuples of (fit index, trial, parts to score). None scores all parts.
FitRequests = Sequence[tuple[int, Trial, Parts | None]]


def sums_width(width: int) -> int:
    """Return the length of a row of sums: count, packed Gram matrix and right-hand side."""
    return 1 + packed_gram_size(width) + width


def _split_sums(
    sums: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split rows of sums into views of the count, packed Gram matrix and right-hand side."""
    return sums[..., 0], sums[..., 1:-width], sums[..., -width:]


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast the values to the smallest dtype that represents all of them exactly."""
    dtypes = (
        (np.int8, np.float32)
        if values.dtype.kind == "f"
        else (np.int8, np.int16, np.int32)
    )
    with np.errstate(over="ignore", invalid="ignore"):
        return next(
            (cast for cast in map(values.astype, dtypes) if (cast == values).all()),
            values,
        )


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    encoded = values.dictionary_encode()
    distinct, codes = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, codes.take(encoded.indices.to_numpy())


@dataclass
class Block:
    """Columnar cells sorted by user. ``user`` and ``item`` are row indices into factor matrices.

    ``user_ids`` and ``item_ids`` map each row index used by the block to its id.
    """

    user_ids: np.ndarray
    item_ids: np.ndarray
    user: np.ndarray
    item: np.ndarray
    part: np.ndarray
    n: np.ndarray
    total: np.ndarray
    spread: np.ndarray

    def __post_init__(self) -> None:
        self._weighing, self._laid_out = None, {}

    @staticmethod
    def pack(cells: pa.RecordBatch, item_ids: np.ndarray) -> bytes:
        """Index cells that are sorted by user, and serialise them as one Arrow stream.

        Spark passes a binary value to Python with a single copy, instead of converting it row by
        row in every iteration. Because blocks are shuffled and cached, ids and values are
        dictionary-encoded and each array is losslessly downcast to reduce their size.
        """
        user_ids = cells["user_id"].to_numpy()
        starts, sizes = find_runs(user_ids)
        rated_item_ids, item_codes = _dictionary_encode(cells["item_id"])
        item_rows = np.searchsorted(item_ids, rated_item_ids)
        if not np.array_equal(item_ids.take(item_rows, mode="clip"), rated_item_ids):
            raise ValueError(
                "the ratings changed between two reads; store them before fitting"
            )
        arrays = {
            "user_ids": user_ids[starts],
            "user_sizes": sizes,
            "item_ids": rated_item_ids,
            "item_rows": item_rows,
            "item": item_rows.take(item_codes),
            "part": cells["part"].to_numpy(),
            "n": cells["n"].to_numpy(),
        }
        for name in ("total", "spread"):
            arrays[f"{name}_values"], arrays[name] = _dictionary_encode(cells[name])
        batch = pa.record_batch(
            {
                name: to_list_array(_downcast_lossless(a)[None])
                for name, a in arrays.items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def unpack(cls, packed: pa.BinaryScalar) -> "Block":
        """Deserialise a block written by :meth:`pack`."""
        batch = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
        arrays = {name: batch[name].values.to_numpy() for name in batch.column_names}
        item_ids = np.zeros(int(arrays["item_rows"][-1]) + 1, dtype=np.int64)
        item_ids[arrays["item_rows"]] = arrays["item_ids"]
        return cls(
            arrays["user_ids"].astype(np.int64),
            item_ids,
            np.arange(len(arrays["user_ids"]), dtype=np.int32).repeat(
                arrays["user_sizes"]
            ),
            *(arrays[name] for name in ("item", "part", "n")),
            *(
                arrays[f"{name}_values"].take(arrays[name])
                for name in ("total", "spread")
            ),
        )

    @cached_property
    def by_item(self) -> np.ndarray:
        """The indices that sort the cells by item."""
        return np.argsort(self.item, kind="stable")

    def in_parts(self, parts: Parts) -> np.ndarray:
        """Return a boolean mask of the cells that belong to any of ``parts``."""
        return np.logical_or.reduce([self.part == part for part in parts])

    def cell_columns(self, indices: np.ndarray | slice) -> dict[str, np.ndarray]:
        """Return the selected cells with their original columns and dtypes."""
        return {
            "user_id": self.user_ids[self.user[indices]],
            "item_id": self.item_ids[self.item[indices]],
            **{
                name: getattr(self, name)[indices].astype(dtype)
                for name, dtype in _CELL_TYPES.items()
            },
        }

    def solve_users(self, trial: Trial, items: np.ndarray) -> np.ndarray:
        """Solve one vector per user row. Users without ratings in the trial's parts get NaN.

        ``items`` has one row per catalogue item, all zeros if the trial does not train on it.
        """
        user_rows, n, terms = self._runs(trial, "user")
        gram, rhs = np.hsplit(terms.sums(items), [-items.shape[1]])
        if trial.params.implicit:
            gram += compute_gram(items)
        vectors = np.full((len(self.user_ids), rhs.shape[1]), np.nan)
        ids = self.user_ids[user_rows]
        vectors[user_rows] = build_ridge_solver(trial.params, "user").solve(
            n, gram, rhs, ids
        )
        return vectors

    def add_item_sums(
        self, trial: Trial, user_factors: np.ndarray, sums: np.ndarray
    ) -> None:
        """Add this block's contribution to each item's row of ``sums``, in place.

        The extra last row accumulates the user count and the users' Gram matrix.
        """
        item_rows, n, terms = self._runs(trial, "item")
        sums[item_rows, 0] += n
        sums[item_rows, 1:] += terms.sums(user_factors)
        solved_factors = user_factors[~np.isnan(user_factors[:, 0])]
        sums[-1, : -user_factors.shape[1]] += np.append(
            len(solved_factors), compute_gram(solved_factors)
        )

    def _runs(
        self, trial: Trial, side: str
    ) -> tuple[np.ndarray, np.ndarray, PaddedRuns]:
        """Return one side's row indices, rating counts and terms for a trial's training cells.

        Cached across consecutive trials with the same parts and confidence, as in a grid search.
        """
        cache_key = trial.parts, trial.params.confidence
        if cache_key != self._weighing:
            self._weighing, self._laid_out = cache_key, {}
        if side not in self._laid_out:
            train_mask = self.in_parts(trial.parts)
            if side == "user":
                rows, fixed_rows, indices = (
                    self.user,
                    self.item,
                    np.flatnonzero(train_mask),
                )
            else:
                rows, fixed_rows = self.item, self.user
                indices = self.by_item.compress(train_mask.take(self.by_item))
            rows, fixed_rows, n, total = (
                col.take(indices) for col in (rows, fixed_rows, self.n, self.total)
            )
            starts, sizes = find_runs(rows)
            terms = PaddedRuns(
                sizes, fixed_rows, *cell_terms(trial.params, n.astype(float), total)
            )
            self._laid_out[side] = (
                rows[starts],
                np.add.reduceat(n, starts, dtype=np.int64),
                terms,
            )
        return self._laid_out[side]


def merge_cell_batches(cells_per_block: int, batches: Batches) -> Batches:
    """Rebatch user-sorted cells on user boundaries and aggregate them by user, item and part."""
    for cells in rebatch(batches, cells_per_block, ["user_id"]):
        keys = cells.select([*PAIR_KEY, "part"])
        distinct, codes = zip(*map(_dictionary_encode, keys.columns))
        group_ids = np.ravel_multi_index(codes, [len(values) for values in distinct])
        order = np.argsort(group_ids, kind="stable")
        starts, sizes = find_runs(group_ids[order])
        n, total, spread = (
            cells[name].to_numpy()[order] for name in ("n", "total", "spread")
        )
        merged = {
            "n": np.add.reduceat(n, starts),
            "total": np.add.reduceat(total, starts),
        }
        mean = np.repeat(merged["total"] / merged["n"], sizes)
        merged["spread"] = np.add.reduceat(spread + n * (total / n - mean) ** 2, starts)
        group_keys = keys.take(order[starts])
        yield pa.record_batch(
            dict(zip(group_keys.column_names, group_keys.columns)) | merged
        )


def pack_all(item_ids: Broadcast, lots: Batches) -> Batches:
    """Serialise each batch from :func:`merge_cell_batches` into one binary row."""
    for cells in lots:
        yield pa.record_batch({"block": [Block.pack(cells, item_ids.value)]})


def _unpack_blocks(batches: Batches) -> Iterator[Block]:
    return (Block.unpack(packed) for batch in batches for packed in batch["block"])


def sum_items(
    trials: Sequence[Trial], fixed: Broadcast, bounds: np.ndarray, batches: Batches
) -> Batches:
    """Map side of an iteration: emit one row of partial sums per trial and catalogue slice.

    The user count and the users' Gram matrix are appended to every slice.
    """
    trial_sums = [
        np.zeros((bounds[-1] + 1, sums_width(trial.params.width))) for trial in trials
    ]
    for block in _unpack_blocks(batches):
        for trial, items, sums in zip(trials, fixed.value, trial_sums):
            block.add_item_sums(trial, block.solve_users(trial, items), sums)
    for fit_index, sums in enumerate(trial_sums):
        slices = [
            sums[a:b].tobytes() + sums[-1].tobytes() for a, b in zip(bounds, bounds[1:])
        ]
        slice_ids = np.arange(len(slices), dtype=np.int32)
        fit_indices = np.full_like(slice_ids, fit_index)
        yield pa.record_batch({"fit": fit_indices, "slice": slice_ids, "sums": slices})


def solve_items(
    trials: Sequence[Trial], item_ids: Broadcast, bounds: np.ndarray, batches: Batches
) -> Batches:
    """Reduce side of an iteration: aggregate each slice's partial sums and solve its items."""
    slice_sums = {}
    for batch in batches:
        for fit_index, slice_id, sums in zip(*batch.columns):
            key = fit_index.as_py(), slice_id.as_py()
            slice_sums[key] = slice_sums.get(key, 0) + np.frombuffer(sums.as_buffer())
    for (fit_index, slice_id), flat_sums in slice_sums.items():
        params = trials[fit_index].params
        sums = flat_sums.reshape(-1, sums_width(params.width))
        n, gram, rhs = _split_sums(sums[:-1], params.width)
        n_users, user_gram, _ = _split_sums(sums[-1], params.width)
        if params.implicit:
            gram = gram + user_gram
        vectors, is_rated = np.zeros(rhs.shape), n > 0
        ids = item_ids.value[bounds[slice_id] : bounds[slice_id + 1]][is_rated]
        vectors[is_rated] = build_ridge_solver(params, "item").solve(
            n[is_rated], gram[is_rated], rhs[is_rated], ids
        )
        row = {
            "fit": fit_index,
            "slice": slice_id,
            "vectors": vectors.tobytes(),
            "explained": explained(gram, rhs, vectors).sum(),
            "n_users": int(n_users),
            "user_length": user_gram[np.equal(*np.tril_indices(params.width))].sum(),
        }
        yield pa.RecordBatch.from_pylist([row])


def user_vectors(trial: Trial, fixed: Broadcast, batches: Batches) -> Batches:
    """Recompute the user vectors, which is cheaper than storing them in every iteration."""
    for block in _unpack_blocks(batches):
        users = block.solve_users(trial, fixed.value)
        is_solved = ~np.isnan(users[:, 0])
        columns = {
            "user_id": block.user_ids[is_solved],
            "features": to_list_array(users[is_solved]),
        }
        yield pa.record_batch(columns)


def _predict_blocks(
    requests: FitRequests, items: Broadcast, batches: Batches
) -> Iterator[tuple[int, Block, np.ndarray, np.ndarray]]:
    """Yield ``(fit index, block, cell indices, predictions)`` for each block and request."""
    for block in _unpack_blocks(batches):
        for (fit_index, trial, parts), (old_items, new_items) in zip(
            requests, items.value
        ):
            indices = (
                np.flatnonzero(block.in_parts(parts))
                if parts
                else np.arange(len(block.n))
            )
            users = block.solve_users(trial, old_items).take(
                block.user[indices], axis=0
            )
            prediction = np.einsum(
                "nk,nk->n", users, new_items.take(block.item[indices], axis=0)
            )
            yield fit_index, block, indices, prediction


def score_cells(requests: FitRequests, items: Broadcast, batches: Batches) -> Batches:
    """Score cells without a shuffle, using each request's old and new item vectors."""
    for fit_index, block, indices, prediction in _predict_blocks(
        requests, items, batches
    ):
        yield pa.record_batch(
            {
                "fit": np.full(len(prediction), fit_index, dtype=np.int32),
                **block.cell_columns(indices),
                "prediction": pa.array(prediction, mask=np.isnan(prediction)),
            }
        )


def sum_errors(requests: FitRequests, items: Broadcast, batches: Batches) -> Batches:
    """Aggregate the squared errors of :func:`score_cells` by block, request and part."""
    for fit_index, block, indices, prediction in _predict_blocks(
        requests, items, batches
    ):
        part = block.part[indices]
        n = block.n[indices].astype(np.int64)
        is_scored = ~np.isnan(prediction)
        squared_error = (
            block.spread[indices] + n * (block.total[indices] / n - prediction) ** 2
        )
        for part_id in pa.array(part).unique().to_pylist():
            scored = np.flatnonzero((part == part_id) & is_scored)
            counts = n[scored]
            errors = squared_error[scored]
            null_mask = np.array([len(scored) == 0])
            yield pa.record_batch(
                {
                    "fit": np.int32([fit_index]),
                    "part": np.int32([part_id]),
                    "n_ratings": [n @ (part == part_id)],
                    "n_scored": [counts.sum()],
                    "squared_error": pa.array(
                        errors.sum(keepdims=True), mask=null_mask
                    ),
                    "n_pairs": [counts @ counts],
                    "pair_squared_error": pa.array(
                        (counts * errors).sum(keepdims=True), mask=null_mask
                    ),
                }
            )
