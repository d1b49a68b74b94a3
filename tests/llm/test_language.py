"""Tests for CRF language identification against brute force and on held-out, code-switched text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from pagewright.llm.crf import Posterior
from pagewright.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from pagewright.llm.ragged import Ragged, lengths_to_offsets
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    make_edge_case_texts,
    generate_text,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 60, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 15)
    ]
    invalid_rows = [(None, None, "aa"), (1, "123", "dd"), (2, "kaki", None)]
    return fit_language_model(
        create_documents_df(spark, rows + invalid_rows, LABELLED_SCHEMA)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    emissions = Ragged(3 * rng.normal(size=(10, 3)), lengths_to_offsets([4, 1, 0, 5]))
    transitions = rng.normal(size=(3, 3))
    marginals = []
    transition_counts = np.zeros((3, 3))
    for scores in filter(len, emissions):
        paths = np.array(list(product(range(3), repeat=len(scores))))
        emission_totals = scores[range(len(scores)), paths].sum(1)
        weights = np.exp(
            emission_totals + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        weights /= weights.sum()
        marginals += [np.bincount(labels, weights) for labels in paths.T]
        for prev_labels, next_labels in pairwise(paths.T):
            np.add.at(transition_counts, (prev_labels, next_labels), weights)
    posterior = Posterior(emissions, transitions)
    assert np.allclose(posterior.marginals(), marginals)
    assert np.allclose(posterior.expected_transitions(), transition_counts)


def test_labels_held_out_texts_and_code_switched_spans(spark, model):
    rng = random.Random(2)
    languages = [*SYLLABLES] * 10
    parts = [
        (lang, generate_text(rng, n, lang))
        for lang, n in (("bb", 300), ("aa", 8), ("cc", 92))
    ]
    mixed_text = ", ".join(part for _, part in parts).upper()
    texts = [generate_text(rng, 12, lang) for lang in languages] + [mixed_text]
    rows = collect_by_doc_id(
        identify_languages(create_documents_df(spark, enumerate(texts)), model)
    )
    assert [rows[n].lang_pred for n in range(30)] == languages

    assert (rows[30].lang_pred, rows[30].score) == ("bb", pytest.approx(0.75, abs=0.01))
    spans = [
        (span.lang, mixed_text.encode()[span.start : span.end].decode())
        for span in rows[30].spans
    ]
    assert spans == [(lang, part.upper()) for lang, part in parts]
    assert model.languages == [*SYLLABLES]
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = collect_by_doc_id(
        identify_languages(
            create_documents_df(spark, enumerate([*make_edge_case_texts(), "́"])), model
        )
    )
    for doc_id, content in enumerate([*make_edge_case_texts(), "́"]):
        assert (rows[doc_id].lang_pred != "und") == any(map(str.isalpha, content or ""))
        assert 0 <= rows[doc_id].score <= 1


def test_filter_evaluates_rows_with_duplicate_or_null_ids_independently(spark, model):
    rng = random.Random(3)
    aa_text = generate_text(rng, 40)
    bb_text = generate_text(rng, 40, "bb")
    mixed_text = " ".join(generate_text(rng, 40, lang) for lang in SYLLABLES)
    rows = [
        (1, aa_text),
        (1, aa_text),
        (1, "42"),
        (None, bb_text),
        (None, None),
        (2, mixed_text),
    ]
    docs = create_documents_df(spark, rows)
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        [aa_text, aa_text, bb_text]
    )
    assert [row.text for row in filter_by_language(docs, model, ["bb"]).collect()] == [
        bb_text
    ]


def test_without_labels_language_is_undetermined_and_alphabetic_text_is_kept(spark):
    docs = create_documents_df(
        spark, [(1, "kaki", None), (2, "42", None)], LABELLED_SCHEMA
    )
    assert fit_language_model(docs) is None
    assert {row[2:4] for row in identify_languages(docs, None).collect()} == {
        ("und", 0.0)
    }
    assert [row.doc_id for row in filter_by_language(docs, None).collect()] == [1]
