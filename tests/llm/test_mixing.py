"""Tests that data mixing meets per-source targets at minimum repetition cost."""

import random
from collections import Counter
from itertools import combinations, cycle, product

import pytest

from tastegrid.llm import jobs
from tastegrid.llm.flow import (
    STEPS_PER_PASS,
    allocate_capped_targets,
    solve_min_cost_flow,
)
from tastegrid.llm.mixing import plan_mix
from tastegrid.sources.storage import create_local_table
from tests.llm.corpus import prose, read_rows, split_words
from tests.support.compare import assert_same_rows
from tests.support.session import get_physical_plan


def redistribute_capped_targets(sizes):
    """Cap targets and redistribute the excess until no target exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = dict(zip(names, cycle([5, 2, 1]))), {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            over_cap := [name for name in uncapped if targets[name] > 2 * sizes[name]]
        ):
            return targets | capped
        capped |= {name: 2.0 * sizes[name] for name in over_cap}


def test_job_meets_targets_within_half_a_document(spark, any_corpus):
    rows = [(r[0], len(split_words(r[1])), r[3]) for r in read_rows(any_corpus)]
    sizes = Counter()
    for _, size, source in rows:
        sizes[source] += size
    targets = redistribute_capped_targets(sizes)
    mix = jobs.source_mix(spark, any_corpus).collect()
    expected = [
        (doc_id, size, sizes[source], targets[source]) for doc_id, size, source in rows
    ]
    assert_same_rows([row[:4] for row in mix], expected)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in mix)
    for source, target in targets.items():
        max_size = max(
            size * n
            for (_, size, doc_source), n in Counter(rows).items()
            if doc_source == source
        )
        sampled_words = sum(row.taken for row in mix if row.source == source)
        assert abs(sampled_words - target) <= max_size / 2 + 1


def test_mix_is_deterministic_per_seed_and_applies_without_shuffle(
    spark, supplied_corpus
):
    docs_df = jobs.read_table(spark, supplied_corpus, "documents")
    mix = plan_mix(docs_df, (3, 1))
    assert_same_rows(plan_mix(docs_df.repartition(5), (3, 1)).documents, mix.documents)
    assert (
        not plan_mix(docs_df, (3, 1), seed=1)
        .documents.exceptAll(mix.documents)
        .isEmpty()
    )
    sampled_df = mix.documents.selectExpr("doc_id", "explode(drawn_for) AS source")
    assert_same_rows(mix.apply(docs_df).select("doc_id", "source"), sampled_df)
    assert "hashpartitioning" not in get_physical_plan(mix.apply(docs_df))


def test_multi_source_documents_are_assigned_to_minimize_repetition(spark):
    source_lists = (
        [["web"]] * 200 + [["web", "books"], ["books", "web", "web"]] * 50 + [[], None]
    )
    rows = [(n, prose(n, 10), sources) for n, sources in enumerate(source_lists)]
    docs_df = create_local_table(
        spark, rows, "doc_id long, text string, source array<string>"
    )

    def count_assignments(mix):
        return Counter(tuple(sorted(row.drawn_for)) for row in mix.documents.collect())

    single_epoch_mix = plan_mix(docs_df, {"web": 2, "books": 1}, budget=3000 / 3020)
    assert count_assignments(single_epoch_mix) == {
        ("web",): 200,
        ("books",): 100,
        (): 2,
    }
    two_epoch_mix = plan_mix(docs_df, {"web": 11, "books": 1}, budget=6000 / 3020)
    assert count_assignments(two_epoch_mix) == {
        ("web", "web"): 250,
        ("books", "web"): 50,
        (): 2,
    }


def test_targets_do_not_exceed_caps():
    weights = {"a": 5, "b": 2, "c": 1, "d": 0}
    caps = {"a": 10, "b": 50, "c": 90, "d": 9}
    assert allocate_capped_targets(weights, caps, 100) == {
        "a": 10,
        "b": 50,
        "c": 40,
        "d": 0,
    }
    assert allocate_capped_targets(weights, caps, 999) == {
        "a": 10,
        "b": 50,
        "c": 90,
        "d": 0,
    }


@pytest.mark.parametrize("seed", range(40))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample([*combinations("abc", 1), *combinations("abc", 2)], 3)
    sizes = {pattern: rng.randint(0, 3) for pattern in patterns}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def objective(flows):
        used, supplied = Counter(), Counter()
        for (pattern, source), n_words in zip(arcs, flows):
            used[pattern] += n_words
            supplied[source] += n_words
        if any(used[p] > 2 * sizes[p] for p in sizes) or not supplied <= Counter(
            quotas
        ):
            return 1, 0
        costs = (
            -(-(n + 1) * STEPS_PER_PASS // sizes[p])
            for p in sizes
            for n in range(used[p])
        )
        return -sum(flows), sum(costs)

    solution = solve_min_cost_flow(sizes, quotas, 2)
    optimum = min(
        map(objective, product(*(range(quotas[source] + 1) for _, source in arcs)))
    )
    assert objective([solution[source][pattern] for pattern, source in arcs]) == optimum
