"""Shared interface and helpers for the blocked and joined rating matrix layouts."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, var_pop, when

from tastegrid.model import PAIR_KEY, AlsParams, Model
from tastegrid.operators.factors import (
    enforce_factor_width,
    init_factors,
    merge_factors,
)

Parts = tuple[int, ...]


@dataclass(frozen=True)
class Trial:
    """A training configuration: ALS parameters and the parts of the ratings to train on.

    A part is a small integer label on a rating, such as its split or fold. Trials on different
    parts share the same matrix layout and every scan of the ratings.
    """

    params: AlsParams = AlsParams()
    parts: Parts = (0,)


class TrainingTotals(NamedTuple):
    """Aggregates over a fit's training ratings and factors, a by-product of the last half-step."""

    n_ratings: int
    n_users: int
    n_items: int
    squared_error: float
    squared_length: float

    @property
    def mse(self) -> float | None:
        """The mean squared training error. Not meaningful for implicit feedback."""
        return self.squared_error / self.n_ratings if self.n_ratings else None

    def loss(self, reg: float) -> float:
        """Return the training objective with unweighted L2 regularization."""
        return self.squared_error + reg * self.squared_length


@dataclass(frozen=True)
class Fit:
    """A trial's training state. ``state`` is specific to the matrix that created it."""

    trial: Trial
    iteration: int
    state: Any

    @property
    def done(self) -> bool:
        """Whether all iterations have completed."""
        return self.iteration >= self.trial.params.iterations


def ratings_to_cells(ratings: DataFrame) -> DataFrame:
    """Convert each rating to a cell, which summarizes the ratings of a (user, item) pair and part.

    A cell holds their count ``n``, sum ``total`` and sum of squared deviations ``spread``. These
    are sufficient statistics: a prediction p has squared error ``spread + n * (total / n - p)^2``.
    """
    return ratings.selectExpr(
        *PAIR_KEY, "part", "1L AS n", "rating AS total", "0D AS spread"
    )


def merge_cells(cells: DataFrame) -> DataFrame:
    """Aggregate to one cell per (user, item) pair and part.

    Each group must contain either only single-rating cells or one previously merged cell.
    """
    return cells.groupBy(*PAIR_KEY, "part").agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        (F.sum("spread") + var_pop("total") * count("*")).alias("spread"),
    )


def cell_terms(params: AlsParams, n, total):
    """Return a cell's weight and target in the normal equations. Accepts columns or arrays."""
    if params.implicit:
        return params.confidence * n, params.confidence * n + 1
    return n, total


def init_item_vectors(
    items: DataFrame, params: AlsParams, known_factors: DataFrame | None
) -> DataFrame:
    """Initialize item vectors from ``known_factors``, falling back to hash-based values."""
    initial_factors = init_factors(items, "item", params)
    if known_factors is None:
        return initial_factors
    known_factors = enforce_factor_width(
        known_factors.select("item_id", "features"), params.width
    )
    return merge_factors(initial_factors, known_factors, "item", insert=False).drop(
        "updated"
    )


class RatingMatrix(ABC):
    """A rating matrix that is built once and reused across ALS iterations.

    Use it as a context manager. Materialize any results inside the ``with`` block, because the
    cached layout is released on exit.
    """

    def __init__(self, trials: Sequence[Trial]):
        self.trials = list(trials)

    def __enter__(self) -> "RatingMatrix":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.release()

    @abstractmethod
    def is_empty(self) -> bool:
        """Return True if no part contains any ratings."""

    @abstractmethod
    def start(
        self, item_factors: DataFrame | None = None, iteration: int = 0
    ) -> list[Fit]:
        """Initialize one fit per trial, from ``item_factors`` where given or hash-based vectors."""

    @abstractmethod
    def advance(self, fits: Sequence[Fit]) -> list[Fit]:
        """Run one ALS iteration for each fit: solve the user factors, then the item factors."""

    @abstractmethod
    def totals(self, fit: Fit) -> TrainingTotals:
        """Return the totals of a fit that has advanced, without rescanning the ratings."""

    @abstractmethod
    def model(self, fit: Fit) -> Model:
        """Return a model with factors for the ids in the fit's training data."""

    @abstractmethod
    def scored_cells(
        self, fits: Sequence[Fit], parts: Sequence[Parts] | None = None
    ) -> DataFrame:
        """Return each cell once per fit, with the ``fit`` index and its ``prediction``.

        ``parts`` selects the parts that each fit scores and defaults to all. The prediction is null
        if the user or item is not in the fit's training data.
        """

    @abstractmethod
    def release(self) -> None:
        """Release the cached layout and the factors of all fits."""

    def discard(self, fit: Fit) -> None:
        """Release the stored state of a fit that is no longer needed."""

    def require_ratings(self) -> None:
        """Raise ValueError if there are no ratings to fit."""
        if self.is_empty():
            raise ValueError("there are no ratings to fit")

    def iterate(self, fit: Fit) -> Iterator[Fit]:
        """Yield the updated fit after each remaining iteration."""
        while not fit.done:
            (fit,) = self.advance([fit])
            yield fit

    def finish(self, fits: Sequence[Fit]) -> list[Fit]:
        """Advance the fits from one :meth:`start` call together until all have completed.

        Trials that differ only in iteration count share a single training run. Superseded fits
        are discarded, including those that were passed in.
        """

        def run_key(fit: Fit) -> tuple:
            return replace(fit.trial.params, iterations=fit.iteration), fit.trial.parts

        while pending := {run_key(fit): fit for fit in fits if not fit.done}:
            advanced = dict(zip(pending, self.advance(list(pending.values()))))
            fits = [
                f if f.done else replace(advanced[run_key(f)], trial=f.trial)
                for f in fits
            ]
            for superseded in pending.values():
                if not any(fit.state is superseded.state for fit in fits):
                    self.discard(superseded)
        return list(fits)

    def errors(
        self, fits: Sequence[Fit], parts: Sequence[Parts] | None = None
    ) -> DataFrame:
        """Aggregate the errors of :meth:`scored_cells` by ``fit`` and ``part``.

        ``n_scored`` and ``squared_error`` count each scored rating once. ``n_pairs`` and
        ``pair_squared_error`` weight it by how often its (user, item) pair occurs in the part.
        """
        terms = self._error_terms(fits, parts)
        sums = (F.sum(name).alias(name) for name in terms.drop("fit", "part").columns)
        mse = try_divide("squared_error", "n_scored")
        totals = (
            terms.groupBy("fit", "part").agg(*sums).fillna(0, ["n_scored", "n_pairs"])
        )
        return totals.withColumn("mse", mse)

    def _error_terms(
        self, fits: Sequence[Fit], parts: Sequence[Parts] | None
    ) -> DataFrame:
        """Return the error terms that :meth:`errors` sums."""
        n = when(col("prediction").isNotNull(), col("n"))
        squared_error = col("spread") + n * (col("total") / n - col("prediction")) ** 2
        return self.scored_cells(fits, parts).select(
            "fit",
            "part",
            col("n").alias("n_ratings"),
            n.alias("n_scored"),
            squared_error.alias("squared_error"),
            (n * n).alias("n_pairs"),
            (n * squared_error).alias("pair_squared_error"),
        )
