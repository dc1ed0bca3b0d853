"""Tests that pruned block search returns exactly the same top-k results as brute force."""

import math

import duckdb
import numpy as np
import pytest

from tastegrid.llm import block_search, jobs
from tastegrid.llm.block_search import BlockIndex, quantize, top_inner_products
from tastegrid.sources.storage import create_local_table
from tests.llm.corpus import write_data_folder, with_conflicting_columns
from tests.support.compare import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
TIED_VECTORS = np.random.default_rng(0).integers(-1, 2, (150, 3)) / 3
EDGE_CASE_VECTORS = [
    *((25 * n - 500, vector) for n, vector in enumerate(TIED_VECTORS.tolist())),
    *[(5000, [0.5, -0.25, 1.0])] * 2,
    (5000, [0.0, 0.0, 0.0]),
    (5100, None),
    (5200, [1.0, None, 1.0]),
    (5300, [math.nan, 1.0, 1.0]),
    (5400, [1.0, -math.inf, 1.0]),
    (5500, []),
    (5600, [3.0]),
    (5700, [-1e5, 7.7, 1e5, 2.0]),
    (None, [9.0, 9.0, 9.0]),
]


def expected_top_k(folder, glob_suffix=""):
    view_sql = (
        f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet{glob_suffix}'"
    )
    return (
        duckdb.connect()
        .execute(view_sql)
        .execute(jobs.TOP_INNER_PRODUCTS_SQL)
        .fetchall()
    )


def test_job_matches_sql(spark, supplied_corpus):
    top_k_df = jobs.top_inner_products(spark, supplied_corpus)
    assert_same_rows(top_k_df, expected_top_k(supplied_corpus))


@pytest.mark.parametrize("count", [len(EDGE_CASE_VECTORS), 5, 0])
def test_job_matches_sql_on_ties_and_edge_cases(spark, any_size, tmp_path, count):
    df = with_conflicting_columns(
        create_local_table(spark, EDGE_CASE_VECTORS[:count], EMBEDDINGS_SCHEMA)
    )
    folder = write_data_folder(df, tmp_path, "embeddings")
    assert_same_rows(
        jobs.top_inner_products(spark, folder), expected_top_k(folder, "/*.parquet")
    )


def test_large_scores_are_exact_until_saturation(spark):
    def create_vectors(*rows):
        return quantize(
            create_local_table(spark, rows, "vec_id long, embedding array<double>"),
            scale=1,
        )

    candidates_df = create_vectors(
        (1, [2.0**21, 0.0]), (2, [2.0**21, 1.0]), (3, [-1e18, 0.0]), (4, [1e30])
    )
    top_k_df = top_inner_products(create_vectors((0, [2.0**40, 1.0])), candidates_df)
    assert_same_rows(
        top_k_df, [(0, 1, 2, 2**61 + 1), (0, 2, 1, 2**61), (0, 3, 3, -(2**63))]
    )


def assert_exact_top_k(index, ids, vectors, n_queries):
    query_indices, rows, _ = index.search(vectors[:n_queries], 10, np.arange(n_queries))
    for query_idx in range(n_queries):
        order = np.lexsort((ids, -vectors @ vectors[query_idx]))
        assert (
            rows[query_indices == query_idx].tolist()
            == order[order != query_idx][:10].tolist()
        )


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-500, 500, (40, 32))
    vectors = centroids[rng.integers(0, 40, 4001)] + rng.integers(-9, 10, (4001, 32))
    ids = rng.permutation(len(vectors))
    index = BlockIndex(ids, vectors, 8)
    assert_exact_top_k(index, ids, vectors, 20)
    assert index.blocks_scored < 0.4 * 20 * len(vectors) / 8


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_ranks_many_ties_in_bounded_batches(monkeypatch, block_size):
    monkeypatch.setattr(block_search, "_HITS", 50)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-2, 3, (601, 4))
    ids = rng.permutation(601)
    vectors[::3], vectors[1] = 2, 0
    assert_exact_top_k(BlockIndex(ids, vectors, block_size), ids, vectors, 30)
