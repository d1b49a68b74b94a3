"""Test winnowing-based decontamination against a brute-force n-gram search."""

import random
import re

import pytest

from pagewright.llm.decontamination import (
    Winnowing,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    to_lowercase_bytes,
    make_edge_case_texts,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", to_lowercase_bytes(text)))


def find_overlap_brute_force(text, items, window_size):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        n = min(window_size, len(item))
        ngrams = {item[start : start + n] for start in range(len(item) - n + 1)} - {()}
        for start in range(len(words) - n + 1):
            if words[start : start + n] in ngrams:
                matched_positions.update(range(start, start + n))
                matched_item_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


def assert_matches_brute_force(spark, texts, items, method):
    docs = create_documents_df(spark, enumerate(texts))
    benchmark = create_documents_df(spark, items, BENCHMARK_SCHEMA)
    rows = collect_by_doc_id(find_contamination(docs, benchmark, method))
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        matched_positions = [
            position for span in row.spans for position in range(*span)
        ]
        assert (
            row.n_words,
            matched_positions,
            row["items"],
        ) == find_overlap_brute_force(text, items, method.window)
        assert row.n_hit == len(matched_positions)
    return sum(row.n_hit > 0 for row in rows.values())


@pytest.mark.parametrize("method", [Winnowing(), Winnowing(8, 2), Winnowing(9, 9)])
def test_handles_ties_and_near_matches_in_two_word_vocabulary(spark, method):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)] + [
        "a " * 40
    ]
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in (7, 9, 10, 11, 16)] + [
        (1, "a " * 12)
    ]
    assert 20 < assert_matches_brute_force(spark, texts, items, method) < 150


def test_detects_injected_passages_and_handles_edge_cases(spark, nothing_is_small):
    rng = random.Random(2)
    passage_words = generate_text(rng, 40).split()
    edge_case_items = [
        (3, None),
        (4, "?!"),
        (5, "É é"),
        (None, "it S"),
        (6, "345"),
        (6, "345"),
    ]
    items = [
        (10, " ".join(passage_words)),
        (2, " ".join(passage_words[20:])),
        *edge_case_items,
    ]
    injected_texts = [
        f"{generate_text(rng, rng.randrange(3))} {', '.join(passage_words[start : start + n]).upper()}. {generate_text(rng, 5)}"
        for start in range(0, 30, 3)
        for n in (9, 10, 25)
    ]
    assert (
        assert_matches_brute_force(
            spark, [*make_edge_case_texts(), *injected_texts], items, Winnowing()
        )
        == 23
    )


def test_drop_contaminated_filters_by_text_not_doc_id(spark):
    docs = create_documents_df(
        spark, [(1, "a leak"), (1, "fine"), (1, "fine"), (None, "LEAK"), (None, None)]
    )
    clean_docs = drop_contaminated(
        docs, create_documents_df(spark, [(1, "leak")], BENCHMARK_SCHEMA)
    )
    assert clean_docs.dtypes == docs.dtypes
    assert sorted(str(row.text) for row in clean_docs.collect()) == [
        "None",
        "fine",
        "fine",
    ]
    assert (
        drop_contaminated(
            docs, create_documents_df(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 5
    )
