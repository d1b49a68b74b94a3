"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from pagewright.llm import near_dedup
from pagewright.llm.components import connected_components
from pagewright.llm.minhash import LshBanding, to_sorted_sets
from pagewright.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from pagewright.llm.ragged import Ragged, lengths_to_offsets
from pagewright.llm.words import mix64
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    apply_random_edits,
    to_lowercase_bytes,
    make_edge_case_texts,
    generate_text,
)


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def deduplicate_brute_force(texts: dict, shingle_size: int) -> dict:
    shingles = {}
    for doc_id, content in texts.items():
        words = to_lowercase_bytes(content).split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2)
        if shingles_a
        and 180 * len(shingles_a & shingles_b)
        >= 80 * (len(shingles_a) + len(shingles_b))
    ]
    roots = find_connected_components(shingles, edges)
    return {n: (len(shingles[n]), roots[n], roots[n] == n) for n in shingles}


def assert_matches_brute_force(spark, texts, shingle_size):
    rows = collect_by_doc_id(
        find_near_duplicates(
            create_documents_df(spark, enumerate(texts)), SimilarityConfig(shingle_size)
        )
    )
    assert {n: row[2:] for n, row in rows.items()} == deduplicate_brute_force(
        dict(enumerate(texts)), shingle_size
    )


def test_handles_transitive_matches_borderline_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    base_text = generate_text(rng, 150)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    near_duplicates = [
        apply_random_edits(rng, base_text, rng.randrange(1, 7)) for _ in range(80)
    ]
    boundary_cases = [
        "a b c d e f g",
        "A\tb\nc d e f g h",
        "a b c d e f",
        "a b",
        "a  B",
        "b a",
    ]
    texts = [
        *make_edge_case_texts(),
        *chain,
        *near_duplicates,
        *near_duplicates[:5],
        *boundary_cases,
        None,
        "",
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, 4)


def test_large_buckets_need_few_comparisons_and_miss_no_duplicates(
    spark, nothing_is_small, monkeypatch
):
    rng = random.Random(2)
    pair_counts = []
    original_confirmed = near_dedup._StarSearch._confirmed
    monkeypatch.setattr(
        near_dedup._StarSearch,
        "_confirmed",
        lambda self, pairs: pair_counts.append(pairs.count())
        or original_confirmed(self, pairs),
    )
    boilerplate = generate_text(rng, 70)
    frequent_text = generate_text(rng, 100)
    templated_texts = [f"{boilerplate} {generate_text(rng, 25)}" for _ in range(200)]
    near_duplicates = [
        apply_random_edits(rng, content, 1) for content in templated_texts[:20]
    ]
    assert_matches_brute_force(
        spark,
        [
            *templated_texts,
            *near_duplicates,
            *(apply_random_edits(rng, frequent_text, 1) for _ in range(110)),
        ],
        5,
    )
    assert sum(pair_counts) < 5 * 330


def test_filter_evaluates_rows_with_duplicate_or_null_ids_independently(spark):
    rng = random.Random(3)
    base_text = generate_text(rng, 100)
    other_text = generate_text(rng, 100)
    expected = [
        (1, base_text),
        (1, base_text),
        (2, other_text),
        (None, "alone"),
        (3, None),
        (4, None),
    ]
    docs = create_documents_df(
        spark,
        [
            *expected,
            (2, apply_random_edits(rng, base_text, 1)),
            (None, apply_random_edits(rng, other_text, 1)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize("size", [5, 50, 2_000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    values = mix64(np.arange(200 * size)).reshape(200, size)

    def compute_signatures(hashes):
        sets = to_sorted_sets(
            Ragged(hashes.ravel(), lengths_to_offsets([hashes.shape[1]] * 200))
        )
        return LshBanding().signatures(sets)

    full_signatures = compute_signatures(values)
    assert all(
        np.isin(signature, hashes).all()
        for signature, hashes in zip(full_signatures, values)
    )
    assert (
        full_signatures == compute_signatures(values[:, : size * 4 // 5])
    ).mean() == pytest.approx(0.8, abs=0.02)


@pytest.mark.parametrize("remnant_links", [0, 1_000])
def test_connected_components_of_chain_star_and_self_loop(spark, remnant_links):
    edges = (
        [(n, n + 1) for n in range(30)]
        + [(100, n) for n in range(101, 130)]
        + [(-5, -5)]
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), remnant_links
    )
    labels = dict(components_df.collect())
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[label] for node, label in labels.items()} == expected
    assert len(set(labels.values())) == 3
