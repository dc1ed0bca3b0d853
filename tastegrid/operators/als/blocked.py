"""ALS layout for any number of users and an item catalogue that fits the broadcast limit.

Ratings are shuffled by user (once, unless the user is a hot key) and cached in blocks. Each
iteration is then a single job:

1. Each task solves its users against the broadcast item vectors and, while they are in memory,
   sums their contribution to every item's normal equations.
2. These partial sums are shuffled by catalogue slice, aggregated and solved.

Every task emits a full set of sums in every iteration. Blocks are therefore built in many small
partitions, then repartitioned to one partition per core, or more only if their size requires it.

Ratings and user vectors are never shuffled again, so item skew adds no shuffle cost, even if one
item has a third of all ratings. Lineage does not grow: a lost block is recomputed from the input.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tastegrid.functions.batches import Batches, to_list_array, to_matrix
from tastegrid.model import AlsParams, Model
from tastegrid.operators.als import block
from tastegrid.operators.als.matrix import (
    Fit,
    Parts,
    RatingMatrix,
    TrainingTotals,
    Trial,
    merge_cells,
    ratings_to_cells,
    init_item_vectors,
)
from tastegrid.operators.skew import HotKeys
from tastegrid.settings import broadcast_bytes, group_rows, task_count

# Target minimum and maximum number of ratings per partition.
_RATINGS_PER_PARTITION_BOUNDS = (50_000, 8_000_000)
# Maximum number of matrix entries needed to solve the users of one block.
_MAX_BLOCK_VALUES = 25_000_000
# Target bytes of partial sums per reduce task, and the minimum useful shuffle block size.
_SLICE_BYTES, _PIECE_BYTES = 8 << 20, 64 << 10
# Number of initial item vectors computed per task.
_HASHED_VECTORS_PER_TASK = 2000


def _trials_per_pass(spark: SparkSession, n_items: int, trials: Sequence[Trial]) -> int:
    """Return how many trials can share one pass over the blocks.

    Their old and new item vectors must fit the broadcast limit, and a task's partial sums must fit
    four times that limit.
    """
    width = max(trial.params.width for trial in trials)
    bytes_per_item = 8 * max(2 * width, block.sums_width(width) / 4)
    return int(broadcast_bytes(spark) / (bytes_per_item * max(1, n_items)))


def collect_item_stats_if_small(
    ratings: DataFrame, trials: Sequence[Trial]
) -> pa.Table | None:
    """Collect the rating count ``n`` and sum of squared ratings ``squares`` per item and part.

    Return None if there are too many items for this layout.
    """
    spark = ratings.sparkSession
    stats_df = ratings.groupBy("item_id", "part").agg(
        count("*").alias("n"), F.sum(col("rating") * col("rating")).alias("squares")
    )
    max_rows = broadcast_bytes(spark) // (8 * len(stats_df.columns))
    item_stats = stats_df.limit(max_rows + 1).toArrow()
    n_items = len(item_stats["item_id"].unique())
    is_small = (
        len(item_stats) <= max_rows and _trials_per_pass(spark, n_items, trials) > 0
    )
    return item_stats if is_small else None


def partition_cells_by_user(
    ratings: DataFrame,
    partitions: int,
    lot_rows: int | None = None,
    transform: Callable[[Batches], Batches] = iter,
    schema: str = block.CELLS_SCHEMA,
) -> DataFrame:
    """Aggregate ratings into cells, partitioned and sorted by user with a single shuffle.

    Only hot users' repeated ratings are pre-aggregated, which caps their rows at the catalogue
    size. All others are merged after the sort, so that no hash table has to hold every rating.
    ``transform`` maps each task's cells, in batches of about ``lot_rows``, to rows of ``schema``.
    """

    def cluster_by_user(df: DataFrame) -> DataFrame:
        return df.repartition(partitions, "user_id").sortWithinPartitions("user_id")

    if hot_keys := HotKeys.find(ratings, "user_id"):
        tagged_df = hot_keys.with_pieces(ratings_to_cells(ratings), "pieces")
        non_hot_df = tagged_df.filter("pieces = 1").drop("pieces")
        cells = cluster_by_user(
            non_hot_df.unionByName(merge_cells(tagged_df.filter("pieces > 1")))
        )
    else:
        cells = ratings_to_cells(cluster_by_user(ratings))
    lot_rows = lot_rows or group_rows(ratings.sparkSession)
    return cells.mapInArrow(
        lambda batches: transform(block.merge_cell_batches(lot_rows, batches)), schema
    )


class _IterationState(NamedTuple):
    """Item vectors after an iteration, and the previous ones its users were solved against."""

    items: np.ndarray
    before: np.ndarray
    totals: TrainingTotals = TrainingTotals(0, 0, 0, 0.0, 0.0)


class BlockedMatrix(RatingMatrix):
    """Ratings cached in blocks partitioned by user. See the module docstring."""

    def __init__(
        self,
        ratings: DataFrame,
        trials: Sequence[Trial],
        item_stats: pa.Table,
        partitions: int | None = None,
    ):
        super().__init__(trials)
        self._spark = ratings.sparkSession
        self._counts = {
            name: item_stats[name].to_numpy() for name in item_stats.column_names
        }
        self._item_ids = np.unique(self._counts["item_id"])
        self._per_pass = _trials_per_pass(self._spark, len(self._item_ids), trials)
        pack_tasks, self._tasks = (
            (partitions, partitions) if partitions else self._suitable_tasks()
        )
        width = max(trial.params.width for trial in trials)
        cells_per_block = max(
            1, min(group_rows(self._spark), _MAX_BLOCK_VALUES // width**2)
        )
        self._broadcasts: list[Broadcast] = []
        self._shared_ids = self._broadcast(self._item_ids)
        pack = partial(block.pack_all, self._shared_ids)
        blocks = partition_cells_by_user(
            ratings, pack_tasks, cells_per_block, pack, block.PACKED_BLOCK_SCHEMA
        )
        if pack_tasks > self._tasks:
            assigned_df = blocks.withColumn("task", spark_partition_id() % self._tasks)
            blocks = assigned_df.repartitionById(self._tasks, "task").drop("task")
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def _suitable_tasks(self) -> tuple[int, int]:
        """Return the packing and per-pass task counts. The first is a multiple of the second."""
        n_ratings = int(self._counts["n"].sum())
        cores = self._spark.sparkContext.defaultParallelism
        max_useful_tasks = math.ceil(
            n_ratings * len(self.trials) / _RATINGS_PER_PARTITION_BOUNDS[0]
        )
        min_tasks = max(1, math.ceil(n_ratings / _RATINGS_PER_PARTITION_BOUNDS[1]))
        pack_tasks = max(
            min_tasks, min(max_useful_tasks, task_count(self._spark, n_ratings))
        )
        pass_tasks = min(pack_tasks, cores * math.ceil(min_tasks / cores))
        return pass_tasks * math.ceil(pack_tasks / pass_tasks), pass_tasks

    def _passes(self, fits: Sequence[Fit]) -> list[slice]:
        """Return one slice of ``fits`` for each pass over the blocks."""
        return [
            slice(i, i + self._per_pass) for i in range(0, len(fits), self._per_pass)
        ]

    def _pass_shape(self, trials: Sequence[Trial]) -> tuple[int, int]:
        """Return the number of map tasks and catalogue slices for an iteration."""
        n_tasks = self._tasks
        n_items = len(self._item_ids)
        bytes_per_task = (
            8 * n_items * sum(block.sums_width(trial.params.width) for trial in trials)
        )
        n_slices = math.ceil(
            min(n_tasks * bytes_per_task / _SLICE_BYTES, bytes_per_task / _PIECE_BYTES)
        )
        return n_tasks, min(n_slices, task_count(self._spark), n_items)

    def _learned(self, trial: Trial, column: str) -> np.ndarray:
        """Return a column of the item statistics, filtered to the trial's training parts."""
        return self._counts[column][np.isin(self._counts["part"], trial.parts)]

    def _is_rated(self, trial: Trial) -> np.ndarray:
        return np.isin(self._item_ids, self._learned(trial, "item_id"))

    def _broadcast(self, item_data: np.ndarray | list[np.ndarray]) -> Broadcast:
        """Broadcast arrays size-checked by :func:`_trials_per_pass` and track them for release."""
        self._broadcasts.append(self._spark.sparkContext.broadcast(item_data))
        return self._broadcasts[-1]

    def is_empty(self) -> bool:
        return len(self._item_ids) == 0

    def start(
        self, item_factors: DataFrame | None = None, iteration: int = 0
    ) -> list[Fit]:
        items = self._spark.createDataFrame(pa.table({"item_id": self._item_ids}))
        # Without a shuffle, Spark would compute the hashes in a single thread during planning.
        items = items.repartition(1 + len(self._item_ids) // _HASHED_VECTORS_PER_TASK)

        @cache
        def collect_initial_vectors(params: AlsParams) -> np.ndarray:
            table = (
                init_item_vectors(items, params, item_factors)
                .toArrow()
                .sort_by("item_id")
            )
            return to_matrix(table["features"].combine_chunks(), params.width)

        def init_state(trial: Trial) -> _IterationState:
            # Trials that differ only in these parameters share the same cached initial vectors.
            init_params = replace(
                trial.params, reg=0.0, weighted_reg=False, iterations=0
            )
            initial_vectors = (
                collect_initial_vectors(init_params) * self._is_rated(trial)[:, None]
            )
            return _IterationState(initial_vectors, initial_vectors)

        return [Fit(trial, iteration, init_state(trial)) for trial in self.trials]

    def advance(self, fits: Sequence[Fit]) -> list[Fit]:
        if self.is_empty():
            return [replace(fit, iteration=fit.iteration + 1) for fit in fits]
        return [
            fit
            for fit_slice in self._passes(fits)
            for fit in self._advance_together(fits[fit_slice])
        ]

    def _advance_together(self, fits: Sequence[Fit]) -> list[Fit]:
        trials = [fit.trial for fit in fits]
        n_tasks, n_slices = self._pass_shape(trials)
        bounds = np.linspace(0, len(self._item_ids), n_slices + 1).astype(int)
        items_broadcast = self._broadcast([fit.state.items for fit in fits])
        solve_items = partial(block.solve_items, trials, self._shared_ids, bounds)
        solved_slices = (
            self._blocks.coalesce(n_tasks)
            .mapInArrow(
                partial(block.sum_items, trials, items_broadcast, bounds),
                block.PARTIAL_SUMS_SCHEMA,
            )
            .repartitionById(n_slices, "slice")
            .mapInArrow(solve_items, block.SOLVED_SLICES_SCHEMA)
            .collect()
        )
        self._broadcasts.pop().destroy()
        solved_slices.sort(key=lambda row: row.slice)
        return [
            self._advanced(fit, [row for row in solved_slices if row.fit == index])
            for index, fit in enumerate(fits)
        ]

    def _advanced(self, fit: Fit, solved_slices: list[Row]) -> Fit:
        items = np.frombuffer(b"".join(row.vectors for row in solved_slices))
        items = items.reshape(fit.state.items.shape)
        sum_squares = float(self._learned(fit.trial, "squares").sum())
        totals = TrainingTotals(
            n_ratings=int(self._learned(fit.trial, "n").sum()),
            n_users=solved_slices[0].n_users,
            n_items=int(self._is_rated(fit.trial).sum()),
            squared_error=max(
                0.0, sum_squares - sum(row.explained for row in solved_slices)
            ),
            squared_length=solved_slices[0].user_length + float((items**2).sum()),
        )
        return Fit(
            fit.trial,
            fit.iteration + 1,
            _IterationState(items, fit.state.items, totals),
        )

    def totals(self, fit: Fit) -> TrainingTotals:
        return fit.state.totals

    def model(self, fit: Fit) -> Model:
        items_broadcast = self._broadcast(fit.state.before)
        solve_users = partial(block.user_vectors, fit.trial, items_broadcast)
        users = self._blocks.mapInArrow(solve_users, block.USER_VECTORS_SCHEMA)
        is_rated = self._is_rated(fit.trial)
        items = {
            "item_id": self._item_ids[is_rated],
            "features": to_list_array(fit.state.items[is_rated]),
        }
        return Model(
            users, self._spark.createDataFrame(pa.table(items)), fit.trial.params
        )

    def scored_cells(
        self, fits: Sequence[Fit], parts: Sequence[Parts] | None = None
    ) -> DataFrame:
        return self._scoring_pass(
            block.score_cells, block.SCORED_CELLS_SCHEMA, fits, parts
        )

    def _error_terms(
        self, fits: Sequence[Fit], parts: Sequence[Parts] | None
    ) -> DataFrame:
        return self._scoring_pass(
            block.sum_errors, block.ERROR_SUMS_SCHEMA, fits, parts
        )

    def _scoring_pass(
        self,
        score_fn: Callable,
        schema: str,
        fits: Sequence[Fit],
        parts: Sequence[Parts] | None,
    ) -> DataFrame:
        def stack_old_and_new_items(fit: Fit) -> np.ndarray:
            new_items = np.where(
                self._is_rated(fit.trial)[:, None], fit.state.items, np.nan
            )
            return np.stack([fit.state.before, new_items])

        def score_fits(fit_slice: slice) -> DataFrame:
            items_broadcast = self._broadcast(
                [stack_old_and_new_items(fit) for fit in fits[fit_slice]]
            )
            return self._blocks.mapInArrow(
                partial(score_fn, requests[fit_slice], items_broadcast), schema
            )

        requests = [
            (index, fit.trial, parts and parts[index]) for index, fit in enumerate(fits)
        ]
        return reduce(DataFrame.union, map(score_fits, self._passes(fits)))

    def release(self) -> None:
        self._blocks.unpersist()
        while self._broadcasts:
            self._broadcasts.pop().destroy()
