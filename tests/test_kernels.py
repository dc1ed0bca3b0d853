"""Tests that compare the executor-side NumPy kernels with naive reference implementations."""

from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.functions import ranking
from tastegrid.functions.batches import rebatch
from tastegrid.functions.ranking import ApproximationConfig, best_matches
from tastegrid.functions.ridge import (
    RidgeSolver,
    explained,
    compute_gram,
    compute_run_sums,
)

seeds = st.integers(0, 2**32 - 1)
thorough_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def make_regression_problems(seed: int, width: int, count: int = 6):
    """Return random (design matrix, target) pairs and their ``n``, ``gram`` and ``rhs`` arrays."""
    rng = np.random.default_rng(seed)
    designs = [
        rng.normal(size=(n_rows, width)) for n_rows in rng.integers(1, 30, count)
    ]
    problems = [(x, rng.normal(size=len(x))) for x in designs]
    sums = zip(*((len(x), compute_gram(x), x.T @ y) for x, y in problems))
    return problems, [np.array(column) for column in sums]


@thorough_settings
@given(seeds, st.lists(st.integers(1, 200), max_size=20), st.integers(1, 6))
def test_run_sums_match_naive_loop(seed, sizes, width):
    rng = np.random.default_rng(seed)
    sizes = np.array(sizes, dtype=int)
    fixed_factors = rng.normal(size=(9, width))
    row_indices = rng.integers(9, size=sizes.sum())
    weight, target = rng.random((2, sizes.sum()))
    gram, rhs = compute_run_sums(sizes, row_indices, weight, target, fixed_factors)
    for run, end in enumerate(np.cumsum(sizes)):
        run_slice = slice(end - sizes[run], end)
        x = fixed_factors[row_indices[run_slice]]
        np.testing.assert_allclose(
            gram[run], compute_gram(x * np.sqrt(weight[run_slice, None])), atol=1e-10
        )
        np.testing.assert_allclose(rhs[run], target[run_slice] @ x, atol=1e-10)


@thorough_settings
@given(seeds, st.integers(1, 12), st.booleans())
def test_ridge_matches_lapack(seed, width, per_rating):
    problems, sums = make_regression_problems(seed, width)
    solutions = RidgeSolver((0.01,) * width, per_rating).solve(*sums)
    for (x, y), vector, explained_ss in zip(
        problems, solutions, explained(*sums[1:], solutions)
    ):
        penalty = 0.01 * (len(x) if per_rating else 1) * np.eye(width)
        np.testing.assert_allclose(
            vector, np.linalg.solve(x.T @ x + penalty, x.T @ y), atol=1e-9
        )
        assert explained_ss == pytest.approx(
            y @ y - np.sum((y - x @ vector) ** 2), abs=1e-9
        )


@thorough_settings
@given(seeds, st.integers(1, 5))
def test_nonnegative_ridge_matches_exhaustive_support_search(seed, width):
    problems, sums = make_regression_problems(seed, width)
    for (x, y), vector in zip(
        problems, RidgeSolver((0.01,) * width, nonnegative=True).solve(*sums)
    ):
        candidates = []
        for support in product((0, 1), repeat=width):
            z = x * support
            candidates.append(np.linalg.solve(z.T @ z + 0.01 * np.eye(width), z.T @ y))
        feasible = [coef for coef in candidates if coef.min() >= 0]
        losses = [np.sum((y - x @ coef) ** 2) + 0.01 * coef @ coef for coef in feasible]
        np.testing.assert_allclose(vector, feasible[np.argmin(losses)], atol=1e-7)


def test_pinned_coefficient_is_fixed_at_one_and_offsets_target():
    problems, sums = make_regression_problems(1, 4)
    for (x, y), vector in zip(
        problems, RidgeSolver((0.5, 0.5, 2.0, 9.0), pinned=3).solve(*sums)
    ):
        x_free = x[:, :3]
        free_coef = np.linalg.solve(
            x_free.T @ x_free + np.diag([0.5, 0.5, 2.0]), x_free.T @ (y - x[:, 3])
        )
        np.testing.assert_allclose(vector, [*free_coef, 1.0])


@thorough_settings
@given(seeds, st.integers(2, 12))
def test_underdetermined_system_raises_without_regularization(seed, width):
    x = np.random.default_rng(seed).random((width - 1, width))
    with pytest.raises(ValueError, match="no unique solution"):
        RidgeSolver((0.0,) * width).solve(np.ones(1), compute_gram(x)[None], x[:1])


@thorough_settings
@given(seeds, st.sampled_from([1e7, 1e9, 1e30]), st.booleans())
def test_ill_conditioned_system_is_solved_without_affecting_others(
    seed, scale, nonnegative
):
    n, gram, rhs = make_regression_problems(seed, 10)[1]
    solver = RidgeSolver((0.01,) * 10, nonnegative=nonnegative)
    baseline = solver.solve(n, gram, rhs)
    outlier = scale * np.random.default_rng(seed).random(10)
    gram[2], rhs[2] = gram[2] + compute_gram(outlier[None]), rhs[2] + scale * outlier
    solutions = solver.solve(n, gram, rhs)
    assert outlier @ solutions[2] == pytest.approx(scale, rel=1e-6)
    np.testing.assert_allclose(
        np.delete(solutions, 2, 0), np.delete(baseline, 2, 0), atol=1e-9
    )


def brute_force_matches(queries, candidates, k, allowed_mask, decimals):
    for row, query in enumerate(queries):
        scores = (candidates * query).sum(axis=1)
        order = np.argsort(
            -(scores if decimals is None else scores.round(decimals)), kind="stable"
        )
        top_k = order[allowed_mask[row, order]][:k]
        yield from ((row, candidate, rank) for rank, candidate in enumerate(top_k))


@thorough_settings
@given(
    seeds,
    st.sampled_from([(3, 5), (1, 5000), (40, 900), (1100, 130), (700, 8)]),
    st.integers(1, 10),
    st.sampled_from([1, 3, 10, 100]),
    st.sampled_from([0.0, 0.05, 0.99]),
    st.sampled_from(["spread", "shifted", "copies", "grid", "extreme"]),
    st.sampled_from([None, 1]),
)
def test_best_matches_agrees_with_full_sort(
    seed, sizes, width, k, exclusion_rate, distribution, decimals
):
    rng = np.random.default_rng(seed)
    queries, candidates = (rng.normal(size=(size, width)) for size in sizes)
    candidates *= rng.lognormal(size=(len(candidates), 1))
    if distribution == "shifted":
        queries, candidates = queries + 3, candidates - 3
    elif distribution == "copies":
        candidates[::3] = 50 * queries[-1]
    elif distribution == "grid":
        queries = queries.round()
        candidates = candidates.round()
    elif distribution == "extreme":
        queries *= 10.0 ** rng.integers(-200, 200, size=(len(queries), 1))
        candidates[0] *= 1e90
    queries[1::7] = 0
    allowed_mask = rng.random(sizes) >= exclusion_rate
    actual = best_matches(queries, candidates, k, (~allowed_mask).nonzero(), decimals)
    expected = brute_force_matches(queries, candidates, k, allowed_mask, decimals)
    assert list(zip(actual.query, actual.candidate, actual.place)) == list(expected)


@pytest.mark.parametrize("width", [2, 10, 40])
@pytest.mark.parametrize("length_spread", [0.0, 0.3])
def test_approximate_search_meets_recall_target(width, length_spread):
    rng = np.random.default_rng(width)
    queries, candidates = rng.normal(size=(2, 3000, width))
    norms = rng.lognormal(sigma=length_spread, size=(3000, 1))
    candidates *= norms / np.linalg.norm(candidates, axis=1, keepdims=True)
    exact_scores = best_matches(queries, candidates, 10).score.reshape(-1, 10)
    search = partial(
        best_matches, k=10, approximation=ApproximationConfig(0.95, queries[::32])
    )
    approx_scores = search(queries, candidates).score.reshape(-1, 10)
    assert np.mean(approx_scores >= exact_scores[:, -1:]) >= 0.95
    batch_scores = [
        search(batch, candidates).score for batch in np.split(queries, [1, 40, 700])
    ]
    assert (np.concatenate(batch_scores) == approx_scores.ravel()).all()


def test_best_matches_is_exact_when_near_ties_exceed_buffer_limit(monkeypatch):
    monkeypatch.setattr(ranking, "_HELD_PAIRS", 500)
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(30, 4)) / 50
    candidates = rng.normal(size=(4000, 4))
    actual = best_matches(queries, candidates, 10, decimals=1)
    expected = brute_force_matches(
        queries, candidates, 10, np.ones((30, 4000), dtype=bool), 1
    )
    assert list(zip(actual.query, actual.candidate, actual.place)) == list(expected)


@thorough_settings
@given(st.lists(st.integers(0, 6), max_size=80), st.integers(1, 9), st.integers(1, 20))
def test_rebatch_preserves_rows_and_never_splits_key_across_batches(
    keys, input_size, target_size
):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        b["key"].to_pylist()
        for b in rebatch(table.to_batches(input_size), target_size, ["key"])
    ]
    assert [key for batch in batches for key in batch] == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))
