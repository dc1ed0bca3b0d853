"""ALS layout for an item catalogue of any size: user and item vectors both stay in DataFrames.

The cells are cached twice, clustered by user and by item, with hot keys salted. A half-step joins
the fixed vectors to the cells, repartitions the result by the side being solved, and writes the
solutions to shared storage until they are superseded, which keeps the query plan from growing.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tastegrid.functions.vectors import dot
from tastegrid.model import SIDES, Model, id_column, other_side
from tastegrid.operators.als.matrix import (
    Fit,
    Parts,
    RatingMatrix,
    TrainingTotals,
    Trial,
    cell_terms,
    merge_cells,
    ratings_to_cells,
    init_item_vectors,
)
from tastegrid.operators.equations import gram_sum, sum_equations
from tastegrid.operators.factors import init_factors
from tastegrid.operators.least_squares import build_ridge_solver, solve
from tastegrid.operators.skew import HotKeys
from tastegrid.settings import task_count
from tastegrid.sources.storage import ScratchTable

# Fits run concurrently so that one fit's jobs can use the cores that another leaves idle.
_MAX_CONCURRENT_FITS = 4


class _IterationState(NamedTuple):
    users: DataFrame
    items: DataFrame


class JoinedMatrix(RatingMatrix):
    """Ratings cached as DataFrames and joined with the vectors. See the module docstring."""

    def __init__(
        self, ratings: DataFrame, trials: Sequence[Trial], partitions: int | None = None
    ):
        super().__init__(trials)
        n_partitions = partitions or task_count(ratings.sparkSession)
        self._stored: dict[DataFrame, ScratchTable] = {}
        self._cells = self._store(merge_cells(ratings_to_cells(ratings)))
        self._hot = {side: HotKeys.find(self._cells, id_column(side)) for side in SIDES}
        salted_df = self._hot["user"].split(self._hot["item"].split(self._cells))
        self._by_side = {
            side: salted_df.repartition(n_partitions, *hot_keys.columns)
            .sortWithinPartitions(*hot_keys.columns)
            .cache()
            for side, hot_keys in self._hot.items()
        }

    def _store(self, df: DataFrame) -> DataFrame:
        scratch_table = ScratchTable(df)
        self._stored[scratch_table.rows] = scratch_table
        return scratch_table.rows

    def _learned(self, trial: Trial, side: str) -> DataFrame:
        """Return the trial's training cells, clustered by ``side``."""
        return self._by_side[side].filter(col("part").isin(*trial.parts))

    def _join(
        self, cells: DataFrame, side: str, vectors: DataFrame, output_col: str, how: str
    ):
        hot_keys = self._hot[side]
        vectors = vectors.select(*hot_keys.keys, col("features").alias(output_col))
        return cells.join(hot_keys.replicate(vectors), hot_keys.columns, how)

    def _half_step(
        self, trial: Trial, side: str, fixed_vectors: DataFrame
    ) -> DataFrame:
        params = trial.params
        hot_keys = self._hot[side]
        fixed_side = other_side(side)
        weight, target = cell_terms(params, col("n"), col("total"))
        terms = self._join(
            self._learned(trial, fixed_side),
            fixed_side,
            fixed_vectors,
            "features",
            "inner",
        ).select(
            *hot_keys.columns,
            "n",
            "features",
            weight.alias("weight"),
            target.alias("target")
        )
        clustered_df = terms.repartition(*hot_keys.columns)
        equations = sum_equations(clustered_df, id_column(side), params.width, hot_keys)
        shared_gram = 0.0
        if params.implicit:
            shared_gram = np.array(
                fixed_vectors.agg(gram_sum(params.width)).first().gram, dtype=float
            )
        return self._store(
            solve(equations, build_ridge_solver(params, side), shared_gram)
        )

    @cached_property
    def _squares(self) -> dict[int, float]:
        """The sum of squared ratings per part."""
        sum_squares = F.sum(col("spread") + col("total") ** 2 / col("n"))
        return dict(self._cells.groupBy("part").agg(sum_squares).collect())

    def is_empty(self) -> bool:
        return self._cells.isEmpty()

    def start(
        self, item_factors: DataFrame | None = None, iteration: int = 0
    ) -> list[Fit]:
        def init_state(trial: Trial) -> _IterationState:
            users, items = (
                self._learned(trial, s).select(id_column(s)).distinct() for s in SIDES
            )
            return _IterationState(
                init_factors(users, "user", trial.params),
                init_item_vectors(items, trial.params, item_factors),
            )

        return [Fit(trial, iteration, init_state(trial)) for trial in self.trials]

    def advance(self, fits: Sequence[Fit]) -> list[Fit]:
        @inheritable_thread_target(self._cells.sparkSession)
        def run_iteration(fit: Fit) -> Fit:
            users = self._half_step(fit.trial, "user", fit.state.items)
            items = self._half_step(fit.trial, "item", users)
            return Fit(fit.trial, fit.iteration + 1, _IterationState(users, items))

        with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
            return list(pool.map(run_iteration, fits))

    def discard(self, fit: Fit) -> None:
        for vectors in self._stored.keys() & set(fit.state):
            self._stored.pop(vectors).remove()

    def totals(self, fit: Fit) -> TrainingTotals:
        def aggregate_stats(vectors: DataFrame) -> Row:
            squared_norm = dot("features", "features", fit.trial.params.width)
            stats_df = vectors.agg(
                count("*").alias("ids"),
                F.sum("n").alias("n"),
                F.sum("explained").alias("explained"),
                F.sum(squared_norm).alias("length"),
            )
            return stats_df.fillna(0).first()

        user_stats, item_stats = map(aggregate_stats, fit.state)
        sum_squares = sum(self._squares.get(part, 0.0) for part in fit.trial.parts)
        squared_error = max(0.0, sum_squares - item_stats.explained)
        return TrainingTotals(
            item_stats.n,
            user_stats.ids,
            item_stats.ids,
            squared_error,
            user_stats.length + item_stats.length,
        )

    def model(self, fit: Fit) -> Model:
        users, items = fit.state
        return Model(
            users.select("user_id", "features"),
            items.select("item_id", "features"),
            fit.trial.params,
        )

    def scored_cells(
        self, fits: Sequence[Fit], parts: Sequence[Parts] | None = None
    ) -> DataFrame:
        def score_fit(index: int, fit: Fit) -> DataFrame:
            cells = self._by_side["user"]
            cells = cells.filter(col("part").isin(*parts[index])) if parts else cells
            cells = self._join(cells, "user", fit.state.users, "u", "left")
            cells = self._join(cells, "item", fit.state.items, "v", "left")
            prediction = dot("u", "v", fit.trial.params.width).alias("prediction")
            return cells.select(
                lit(index).alias("fit"), *self._cells.columns, prediction
            )

        return reduce(
            DataFrame.union, (score_fit(index, fit) for index, fit in enumerate(fits))
        )

    def release(self) -> None:
        for cells in self._by_side.values():
            cells.unpersist()
        while self._stored:
            self._stored.popitem()[1].remove()
