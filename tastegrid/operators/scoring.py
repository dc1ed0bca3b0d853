"""Rating prediction and joins between predicted and actual ratings."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
)

from tastegrid.functions.vectors import dot, vector_row_bytes
from tastegrid.model import PAIR_KEY, SIDES, Model, id_column
from tastegrid.operators.factors import enforce_factor_width, zero_bias_suffix
from tastegrid.operators.search import score_all_pairs
from tastegrid.operators.skew import (
    HotKeys,
    bounded_partition_count,
    fits_broadcast,
    lookup,
    repeat_rows,
)
from tastegrid.sources.storage import Store


def join_factors(model: Model, df: DataFrame, how: str = "left") -> DataFrame:
    """Join ``user_vector`` and ``item_vector`` to a DataFrame with ``user_id`` and ``item_id``."""
    width = model.params.width
    for side in SIDES:
        factors = enforce_factor_width(model.factors(side), width)
        factors = factors.withColumnRenamed("features", f"{side}_vector")
        df = lookup(df, factors, id_column(side), how, vector_row_bytes(width))
    return df


def predict(model: Model, df: DataFrame, cold_start: str = "null") -> DataFrame:
    """Add an unclipped ``prediction`` column to a DataFrame with ``user_id`` and ``item_id``.

    ``cold_start`` controls how ids that are null or have no vector are handled: "null" predicts
    null, "drop" drops the row, and "neutral" predicts the global mean plus any known bias.
    """
    if cold_start not in ("null", "drop", "neutral"):
        raise ValueError(
            f"cold_start must be 'null', 'drop' or 'neutral', got {cold_start!r}"
        )
    params = model.params
    joined = join_factors(model, df, "inner" if cold_start == "drop" else "left")
    if cold_start == "neutral":
        for side in SIDES:
            default_vector = lit([0.0] * params.rank + zero_bias_suffix(params, side))
            joined = joined.withColumn(
                f"{side}_vector", coalesce(f"{side}_vector", default_vector)
            )
    prediction = model.mean + dot("user_vector", "item_vector", params.width)
    return joined.select(*df.columns, prediction.alias("prediction"))


def prefilter_factors(
    df: DataFrame, factors: DataFrame, width: int, store: Store
) -> DataFrame:
    """Filter ``(id, features)`` to the ids in ``df`` in one scan, if too large to broadcast."""
    if fits_broadcast(factors, vector_row_bytes(width)):
        return factors
    key = factors.columns[0]
    return store(lookup(factors, df.select(key).distinct(), key, "left_semi"))


def predict_batch(model: Model, batch: DataFrame, store: Store) -> DataFrame:
    """Run :func:`predict` on a materialized batch with few ids, without shuffling unused vectors."""
    users, items = (
        prefilter_factors(batch, model.factors(s), model.params.width, store)
        for s in SIDES
    )
    return predict(replace(model, user_factors=users, item_factors=items), batch)


def score_all_items(model: Model, users: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id, prediction)`` for every item and each known user in ``users``."""
    user_factors = model.factors("user").join(
        users.select("user_id").distinct(), "user_id", "left_semi"
    )
    scores = score_all_pairs(user_factors, model.factors("item"), model.params.width)
    return scores.select(*PAIR_KEY, (model.mean + col("score")).alias("prediction"))


def join_actual_predicted(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Inner join ratings and predictions on user and item, counting duplicates in ``copies``.

    A key with m rows on each side produces m * m joined rows. Aggregating duplicates first keeps
    the work linear; use :func:`expand_pairs` to get the individual rows. If either input has a
    ``copies`` column, it is used as the row weight.

    Rows are aggregated and joined in partitions of bounded size. If any key is hot, they are
    pre-aggregated by salted key, and the partial counts are then repartitioned by the join key.
    """
    num_partitions = bounded_partition_count(ratings)
    hot_keys = HotKeys.find(ratings, *PAIR_KEY)

    def aggregate_copies(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
        copies = F.sum("copies") if "copies" in df.columns else count("*")
        return (
            df.repartition(num_partitions, *keys)
            .groupBy(*keys, value_col)
            .agg(copies.alias("copies"))
        )

    def count_duplicates(df: DataFrame, value_col: str) -> DataFrame:
        partial = (
            aggregate_copies(hot_keys.split(df), hot_keys.columns, value_col)
            if hot_keys
            else df
        )
        return aggregate_copies(partial, PAIR_KEY, value_col).withColumnRenamed(
            "copies", f"{value_col}_copies"
        )

    joined = count_duplicates(ratings, "rating").join(
        count_duplicates(predictions, "prediction"), PAIR_KEY
    )
    copies = col("rating_copies") * col("prediction_copies")
    return joined.select(*PAIR_KEY, "rating", "prediction", copies.alias("copies"))


def expand_pairs(pairs: DataFrame) -> DataFrame:
    """Expand each actual/predicted pair into ``copies`` rows."""
    return repeat_rows(pairs, "copies")


def preview_predictions(pairs: DataFrame, n: int = 100) -> DataFrame:
    """Return the first ``n`` rows of :func:`expand_pairs`, ordered by user, item and rating."""
    sort_cols = [*PAIR_KEY, "rating", "prediction"]
    repeats = array_repeat(lit(0), least("copies", lit(n)).cast("int"))
    expanded = pairs.orderBy(*sort_cols).limit(n).withColumn("copy", explode(repeats))
    return expanded.select(*sort_cols).orderBy(*sort_cols).limit(n)
