"""A matrix factorisation model and its training hyperparameters."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

SIDES = ("user", "item")
PAIR_KEY = ["user_id", "item_id"]
RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def id_column(side: str) -> str:
    """Return the id column name for one side of the rating matrix."""
    if side not in SIDES:
        raise ValueError(f"side must be 'user' or 'item', got {side!r}")
    return f"{side}_id"


def other_side(side: str) -> str:
    """Return the side that is held fixed while ``side`` is solved."""
    return "item" if side == "user" else "user"


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union a per-user and a per-item table into one, keyed by ``side`` and ``id``."""

    def add_side_column(df: DataFrame, side: str) -> DataFrame:
        id_col = id_column(side)
        value_cols = [name for name in df.columns if name != id_col]
        return df.select(lit(side).alias("side"), col(id_col).alias("id"), *value_cols)

    return add_side_column(users, "user").unionByName(add_side_column(items, "item"))


def select_side(combined_df: DataFrame, side: str) -> DataFrame:
    """Extract the user or item table from the output of :func:`union_sides`."""
    side_df = combined_df.filter(col("side") == side).drop("side")
    return side_df.withColumnRenamed("id", id_column(side))


@dataclass(frozen=True)
class AlsParams:
    """Hyperparameters for alternating least squares (ALS).

    By default each vector minimises the summed squared error of its ratings plus ``reg`` times its
    squared L2 norm. There is no centring, clipping or convergence test.

    Attributes:
        rank: Number of latent factors per vector.
        reg: L2 regularisation strength (lambda).
        iterations: Number of iterations. Each solves all users, then all items.
        seed: Random seed for the initial vectors.
        weighted_reg: Multiply ``reg`` by each id's number of ratings (Zhou et al., 2008).
        nonnegative: Constrain all factors to be non-negative.
        confidence: Use implicit feedback: ignore rating values and fit whether a pair is rated. A
            pair rated m times has weight ``1 + confidence * m`` (Hu, Koren and Volinsky, 2008).
        offset_reg: Also learn an offset (bias) per user and item, with this regularisation
            strength. User vectors then end in ``(offset, 1)`` and item vectors in ``(1, offset)``,
            so that a prediction is still a dot product.
    """

    rank: int = 10
    reg: float = 0.01
    iterations: int = 10
    seed: int = 42
    weighted_reg: bool = False
    nonnegative: bool = False
    confidence: float | None = None
    offset_reg: float | None = None

    def __post_init__(self) -> None:
        if self.rank < 1:
            raise ValueError(f"rank must be at least 1, got {self.rank}")
        for name in ("reg", "iterations", "confidence", "offset_reg"):
            value = getattr(self, name)
            if value is not None and not 0 <= value < math.inf:
                raise ValueError(f"{name} must be finite and not negative, got {value}")
        if self.has_offsets and (self.nonnegative or self.implicit):
            raise ValueError(
                "offset_reg cannot be combined with nonnegative or confidence"
            )

    @property
    def implicit(self) -> bool:
        """Whether to use implicit feedback, where unrated pairs are low-confidence zeros."""
        return self.confidence is not None

    @property
    def has_offsets(self) -> bool:
        """Whether vectors include an offset (bias) term."""
        return self.offset_reg is not None

    @property
    def width(self) -> int:
        """The vector dimension, including any offset terms."""
        return self.rank + 2 if self.has_offsets else self.rank


@dataclass(frozen=True)
class Model:
    """User and item factor DataFrames. A prediction is ``mean`` plus the factors' dot product.

    Attributes:
        user_factors: ``(user_id, features)``, one row per id, each with ``params.width`` values.
        item_factors: ``(item_id, features)``, with the same layout.
        params: The hyperparameters used for training.
        mean: The value subtracted from the ratings before fitting.
    """

    user_factors: DataFrame
    item_factors: DataFrame
    params: AlsParams = AlsParams()
    mean: float = 0.0

    def factors(self, side: str) -> DataFrame:
        """Return the ids and vectors of one side, dropping any extra columns."""
        factors_df = self.user_factors if side == "user" else self.item_factors
        return factors_df.select(id_column(side), "features")

    def as_table(self) -> DataFrame:
        """Return both sides as ``(side, id, features)``, followed by any extra columns."""
        return union_sides(self.user_factors, self.item_factors)


# Writes a newly fitted model to storage and returns the model read back from it.
CheckpointFn = Callable[[Model], Model]
