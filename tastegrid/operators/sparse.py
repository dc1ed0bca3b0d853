"""Sparse rating matrix formats for other tools: row lists, column lists and contiguous indexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    expr,
    flatten,
    sort_array,
    struct,
    transform,
)

from tastegrid.model import id_column, other_side
from tastegrid.operators.skew import lookup, number_rows


def ratings_by_user(ratings: DataFrame) -> DataFrame:
    """Collect each user's ``(item_id, rating)`` entries in ascending order, including duplicates.

    Duplicates are shuffled as a single row with a count and only expanded in the result. Each list
    must still fit in one row; use :func:`rating_blocks` if it might not.
    """
    counts = ratings.groupBy("user_id", "item_id", "rating").count()
    distinct_entries = sort_array(collect_list(struct("item_id", "rating", "count")))

    def repeat_entry(entry):
        return array_repeat(entry.dropFields("count"), entry["count"].cast("int"))

    return counts.groupBy("user_id").agg(
        F.sum("count").alias("n_ratings"),
        flatten(transform(distinct_entries, repeat_entry)).alias("entries"),
    )


def rating_blocks(ratings: DataFrame, side: str, block_size: int = 10_000) -> DataFrame:
    """Collect each id's sorted ``(other id, rating)`` entries into consecutive, bounded blocks.

    ``n_ratings`` is the length of the full list, which is never materialized in a single task.
    """
    key = id_column(side)
    other_key = id_column(other_side(side))
    numbered = number_rows(
        ratings.select(key, other_key, "rating"), [key], [other_key, "rating"]
    )
    block_no = expr(f"int(position div {block_size})").alias("block_no")
    return numbered.groupBy(key, block_no).agg(
        F.max("group_size").alias("n_ratings"),
        sort_array(collect_list(struct(other_key, "rating"))).alias("entries"),
    )


def ratings_by_item(ratings: DataFrame, block_size: int = 10_000) -> DataFrame:
    """Return the transposed rating matrix as :func:`rating_blocks` per item."""
    return rating_blocks(ratings, "item", block_size)


def build_id_mapping(ratings: DataFrame, side: str) -> DataFrame:
    """Map each distinct id to a contiguous, 0-based ``<side>_index`` in id order."""
    key = id_column(side)
    numbered = number_rows(ratings.select(key).distinct(), [], [key])
    return numbered.select(key, col("position").alias(f"{side}_index"))


def with_indexes(
    ratings: DataFrame, user_mapping: DataFrame, item_mapping: DataFrame
) -> DataFrame:
    """Add ``user_index`` and ``item_index`` from materialized id mappings."""
    indexed = lookup(lookup(ratings, user_mapping, "user_id"), item_mapping, "item_id")
    return indexed.select(*ratings.columns, "user_index", "item_index")
