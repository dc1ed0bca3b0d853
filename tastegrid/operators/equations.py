"""Build the normal equations for each user or item as ``(id, n, gram, rhs)``.

With x the other side's vector for a rating, ``gram`` is the row-major lower triangle of the sum of
``x x'``, and ``rhs`` is the sum of ``rating * x``. Both are fixed-size aggregates, so an id's
ratings never have to be collected in one place.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tastegrid.functions.batches import Batches, find_runs, to_list_array, to_matrix
from tastegrid.functions.ridge import compute_run_sums, packed_gram_size
from tastegrid.functions.vectors import build_vector, vector_row_bytes
from tastegrid.model import id_column, other_side
from tastegrid.operators.factors import enforce_factor_width
from tastegrid.operators.skew import HotKeys, fits_broadcast, lookup

# Wider vectors need more aggregates than Spark's codegen supports, and NumPy is then much faster.
_MAX_NATIVE_WIDTH = 12
# The maximum number of Gram matrix values that a task computes at a time.
_MAX_GRAM_VALUES = 4 << 20

# Parallel arrays (ids, n, gram, rhs), sorted by ascending id.
_Sums = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def build_normal_equations(
    ratings: DataFrame, fixed: DataFrame, side: str, width: int
) -> DataFrame:
    """Build one side's normal equations against ``fixed`` factors, from batch or streaming ratings.

    No regularization is added. Ratings with no matching vector in ``fixed`` are dropped.
    """
    key = id_column(side)
    fixed_key = id_column(other_side(side))
    terms = ratings.selectExpr(
        key, fixed_key, "1L n", "1D weight", "double(rating) target"
    )
    fixed = enforce_factor_width(fixed.select(fixed_key, "features"), width)
    if (
        side == "user"
        and not terms.isStreaming
        and fits_broadcast(fixed, vector_row_bytes(width))
    ):
        # A partial aggregate is about 20 times larger than a rating. A user has only one or two
        # ratings per input partition, so a map-side combine would inflate the shuffle.
        hot_keys = HotKeys.find(terms, key)
        clustered = hot_keys.split(terms).repartition(*hot_keys.columns)
        return sum_equations(
            clustered.join(broadcast(fixed), fixed_key), key, width, hot_keys
        )
    return sum_equations(
        lookup(terms, fixed, fixed_key, "inner", vector_row_bytes(width)), key, width
    )


def gram_sum(width: int, weight: str = "1D") -> Column:
    """Aggregate the weighted outer products of ``features`` into a ``gram`` column."""
    index_pairs = zip(*np.tril_indices(width))
    sums = (f"sum({weight} * features[{a}] * features[{b}])" for a, b in index_pairs)
    return expr(f"array({', '.join(sums)})").alias("gram")


def sum_equations(
    terms: DataFrame, key: str, width: int, clustered_by: HotKeys | None = None
) -> DataFrame:
    """Sum ``n``, ``weight * x x'`` and ``target * x`` by key, where x is the ``features`` column.

    Pass ``clustered_by`` if the terms are already partitioned by ``clustered_by.columns``.
    """
    needs_merge = clustered_by is None or bool(clustered_by)
    if width > _MAX_NATIVE_WIDTH and not terms.isStreaming:
        terms = terms.select(key, "n", "weight", "target", "features")
        sums = _aggregate_per_partition(terms, key, partial(_sums_from_terms, width))
        if needs_merge:
            sums = _aggregate_per_partition(
                sums.repartition(key), key, partial(_sums_from_equations, width)
            )
        return sums

    n = F.sum("n").alias("n")
    rhs = build_vector("sum(target * features[{j}])", width)
    grouped = terms.groupBy(key if clustered_by is None else clustered_by.columns)
    sums = grouped.agg(n, gram_sum(width, "weight"), rhs.alias("rhs"))
    return merge_equations(sums, key, width) if clustered_by else sums


def merge_equations(equations: DataFrame, key: str, width: int) -> DataFrame:
    """Sum partial normal equations by key."""
    gram = build_vector("sum(gram[{j}])", packed_gram_size(width)).alias("gram")
    rhs = build_vector("sum(rhs[{j}])", width).alias("rhs")
    return equations.groupBy(key).agg(F.sum("n").alias("n"), gram, rhs)


def _sums_from_terms(width: int, batch: pa.RecordBatch) -> Iterator[_Sums]:
    chunk_size = max(1, _MAX_GRAM_VALUES // packed_gram_size(width))
    for terms in (
        batch.slice(start, chunk_size) for start in range(0, batch.num_rows, chunk_size)
    ):
        ids, n, weight, target = (column.to_numpy() for column in terms.columns[:4])
        starts, sizes = find_runs(ids)
        x = to_matrix(terms["features"], width)
        gram, rhs = compute_run_sums(sizes, np.arange(len(x)), weight, target, x)
        yield ids[starts], np.add.reduceat(n, starts), gram, rhs


def _sums_from_equations(width: int, batch: pa.RecordBatch) -> Iterator[_Sums]:
    gram = to_matrix(batch["gram"], packed_gram_size(width))
    rhs = to_matrix(batch["rhs"], width)
    yield batch.column(0).to_numpy(), batch["n"].to_numpy(), gram, rhs


def _aggregate_per_partition(
    df: DataFrame, key: str, extract_sums: Callable[[pa.RecordBatch], Iterable[_Sums]]
) -> DataFrame:
    """Aggregate the partial sums from ``extract_sums`` into one row per key and partition."""

    def to_batch(ids, n, gram, rhs) -> pa.RecordBatch:
        return pa.record_batch(
            {key: ids, "n": n, "gram": to_list_array(gram), "rhs": to_list_array(rhs)}
        )

    def aggregate_batches(batches: Batches) -> Batches:
        # The last id of a chunk may continue in the next one, so carry its sums over.
        carry = None
        for sums in (sums for batch in batches for sums in extract_sums(batch)):
            ids, *values = map(np.concatenate, zip(carry, sums)) if carry else sums
            starts = find_runs(ids)[0]
            totals = ids[starts], *(np.add.reduceat(value, starts) for value in values)
            yield to_batch(*(column[:-1] for column in totals))
            carry = [column[-1:] for column in totals]
        if carry:
            yield to_batch(*carry)

    schema = f"{df.select(key).schema.toDDL()}, n long, gram array<double>, rhs array<double>"
    return df.sortWithinPartitions(key).mapInArrow(aggregate_batches, schema)
