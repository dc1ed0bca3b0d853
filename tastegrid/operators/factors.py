"""Initialize, validate and merge factor tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    greatest,
    lit,
    raise_error,
    size,
    struct,
    transform,
    when,
)

from tastegrid.functions.vectors import hashed_uniform, is_valid_vector
from tastegrid.model import AlsParams, id_column
from tastegrid.operators.skew import top_k_per_group


def filter_valid_factors(factors: DataFrame, width: int) -> DataFrame:
    """Return the rows whose ``features`` contain exactly ``width`` values, all finite."""
    return factors.filter(is_valid_vector("features", width))


def find_invalid_factors(factors: DataFrame, width: int) -> DataFrame:
    """Return the rows rejected by :func:`filter_valid_factors`, with a ``reason`` column."""
    reason = (
        when(col("features").isNull(), "missing")
        .when(size("features") != width, "wrong_length")
        .otherwise("not_finite")
    )
    return factors.filter(~is_valid_vector("features", width)).withColumn(
        "reason", reason
    )


def enforce_factor_width(factors: DataFrame, width: int) -> DataFrame:
    """Fail the job on a vector of the wrong length, which would silently produce wrong scores."""
    width_error = raise_error(f"found a vector that does not have {width} components")
    checked = when(size("features") == width, col("features")).otherwise(width_error)
    return factors.withColumn("features", checked)


def zero_bias_suffix(params: AlsParams, side: str) -> list[float]:
    """Return the components that follow the latent factors in a vector with zero bias."""
    if not params.has_offsets:
        return []
    return [0.0, 1.0] if side == "user" else [1.0, 0.0]


def init_factors(
    ids: DataFrame, side: str, params: AlsParams = AlsParams()
) -> DataFrame:
    """Add a deterministic initial ``features`` vector to a table of distinct user or item ids."""
    features = hashed_uniform(id_column(side), side, params.rank, params.seed)
    if params.has_offsets:
        # The bias terms capture the mean rating, so center the latent factors on zero.
        centered = transform(features, lambda value: value - 0.5)
        features = concat(centered, lit(zero_bias_suffix(params, side)))
    return ids.withColumn("features", features)


def merge_factors(
    current: DataFrame, updates: DataFrame, side: str, insert: bool = True
) -> DataFrame:
    """Upsert the vectors in ``updates`` into ``current``, leaving all other vectors unchanged.

    Both tables must have one row per id. Ids found only in ``updates`` are inserted unless
    ``insert`` is false. The result has the other columns of both tables and an ``updated`` flag.
    """
    renamed = updates.withColumnRenamed("features", "new_features")
    merged = current.join(renamed, id_column(side), "full" if insert else "left")
    return merged.withColumns(
        {
            "features": coalesce("new_features", "features"),
            "updated": col("new_features").isNotNull(),
        }
    ).drop("new_features")


def get_latest_updates(updates: DataFrame, width: int) -> DataFrame:
    """Return the valid update with the highest ``run_no`` for each user."""
    valid_updates = filter_valid_factors(updates, width)
    return top_k_per_group(valid_updates, ["user_id"], [desc("run_no")], 1).drop(
        "place"
    )


def merge_updates(current: DataFrame, updates: DataFrame, width: int) -> DataFrame:
    """Apply each user's latest valid update and return ``(user_id, features, run_no)``.

    If ``current`` has a ``run_no`` from earlier merges, late-arriving older updates are ignored.
    """
    if "run_no" not in current.columns:
        current = current.withColumn("run_no", lit(None).cast("int"))
    # A null run number sorts before any non-null one.
    version = struct("run_no", "features")
    old = current.select("user_id", version.alias("old"))
    new = get_latest_updates(updates, width).select("user_id", version.alias("new"))
    merged = old.join(new, "user_id", "full").withColumn(
        "winner", greatest("old", "new")
    )
    return merged.select("user_id", "winner.features", "winner.run_no")
