"""Test SimHash clustering against a brute-force pairwise comparison of fingerprints."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tastegrid.llm import jobs, simhash
from tastegrid.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    build_wildcard_masks,
)
from tastegrid.settings import GROUP_ROWS, configured
from tastegrid.sources.storage import create_local_table
from tests.llm.corpus import documents, edge_case_rows, prose, read_rows
from tests.support.compare import assert_same_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def pairs_within_distance(fingerprints, distance=4):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def brute_force_simhash_groups(rows):
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = connected_components(
        fingerprints, pairs_within_distance(set(fingerprints))
    )
    doc_ids = {}
    for row, fp in zip(rows, fingerprints):
        doc_ids.setdefault(components[fp], set()).add(row[0])
    cluster_ids = [
        min(doc_ids[components[fp]] - {None}, default=None) for fp in fingerprints
    ]
    return [
        (row[0], f"{fp:016x}", cluster_id)
        for row, fp, cluster_id in zip(rows, fingerprints, cluster_ids)
    ]


def test_job_matches_brute_force(spark, any_corpus):
    assert_same_rows(
        jobs.simhash_groups(spark, any_corpus),
        brute_force_simhash_groups(read_rows(any_corpus)),
    )


@given(st.sets(st.integers(0, 63), max_size=9))
def test_wildcard_masks_cover_fingerprints_within_distance(flipped_bits):
    diff = sum(1 << bit for bit in flipped_bits)
    masks = zip(*(bits.tolist() for bits in build_wildcard_masks(len(flipped_bits))))
    assert not flipped_bits or any(
        not diff & match_mask and diff & diff_mask for match_mask, diff_mask in masks
    )


@pytest.mark.parametrize("distance", [1, 4])
def test_chains_and_dense_clusters_match_brute_force(spark, any_size, distance):
    rng = random.Random(distance)
    chain = [rng.getrandbits(64)]
    centre = rng.getrandbits(64)

    def random_mask(max_bits):
        return sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bits)))

    for _ in range(200):
        chain.append(chain[-1] ^ random_mask(distance + 1))
    fingerprints = {
        fp - 2**63 for fp in chain + [centre ^ random_mask(6) for _ in range(400)]
    }
    df = create_local_table(
        spark, [(fp,) for fp in fingerprints] * 2, "fingerprint long"
    )
    edges = link_fingerprints(df, distance).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )


@pytest.mark.parametrize("distance", [2, 4, 5])
def test_finds_near_duplicates_among_unrelated_fingerprints_sharing_a_segment(
    spark, distance
):
    rng = random.Random(distance)
    segment_bits = -(-64 // (distance // 2 + 1))
    unrelated = [
        rng.getrandbits(64 - segment_bits) << segment_bits | rng.getrandbits(1)
        for _ in range(500)
    ]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(segment_bits, 64), distance))
        for _ in range(300)
    )
    fingerprints = {
        fp - 2**63 for fp in (*unrelated, *map(int.__xor__, unrelated, flip_masks))
    }
    df = create_local_table(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    edges = link_fingerprints(df, distance).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )


def test_prunes_candidate_pairs_in_bucket_of_unrelated_fingerprints():
    fingerprints = np.random.default_rng(0).integers(0, 2**42, 2000) << 22
    bucket_keys = dict.fromkeys(["variant", "wildcard", "tile"], 0 * fingerprints)
    batch = pa.record_batch({"fingerprint": fingerprints, **bucket_keys})
    groups = simhash._iter_candidate_groups(
        batch, simhash.build_outside_segment_masks(4)
    )
    assert sum((sizes**2).sum() for _, sizes in groups) < len(fingerprints) ** 2 / 40


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, odd_corpus):
    docs_df = jobs.read_table(spark, odd_corpus, "documents")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    rows = deduped_df.collect()
    assert all(map(docs_df.collect().__contains__, rows))
    expected = {
        (cluster_id, fp)
        for doc_id, fp, cluster_id in brute_force_simhash_groups(edge_case_rows())
        if doc_id == cluster_id
    }
    assert_same_rows(
        [(row.doc_id, f"{reference_simhash(row.text):016x}") for row in rows], expected
    )


def test_cluster_spanning_multiple_batches_is_not_split(spark):
    # Synthetic near-duplicates of two texts.
    rows = [(n, f"{prose(n % 2, 150)} ending{n}") for n in range(200)]
    docs_df = documents(spark, rows)
    expected = brute_force_simhash_groups(rows)
    with configured(
        spark, {GROUP_ROWS: 8, "spark.sql.execution.arrow.maxRecordsPerBatch": 32}
    ):
        clusters = simhash.cluster_near_duplicates(docs_df).collect()
        retained_ids = sorted(
            row.doc_id for row in drop_near_duplicates(docs_df).collect()
        )
    assert_same_rows(
        [
            (doc_id, f"{fp % 2**64:016x}", cluster_id)
            for doc_id, fp, cluster_id in clusters
        ],
        expected,
    )
    assert retained_ids == sorted({cluster_id for *_, cluster_id in expected})
