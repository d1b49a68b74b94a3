"""Tests for the quality classifier on held-out texts and against the reference FTRL update."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from pagewright.llm.quality import FtrlOptimiser, fit_quality_model, score_quality
from pagewright.llm.ragged import Ragged
from pagewright.llm.sampling import SampleLimit, draw_sample, sample_labelled_texts
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    make_edge_case_texts,
    generate_text,
)

LABELLED_SCHEMA = "doc_id long, text string, quality int"


def example(rng: random.Random, doc_id: int) -> tuple[int, str, int]:
    words = generate_text(rng, rng.randrange(30, 200)).split()
    # Synthetic low-quality texts: all caps, a repeated word and a navigation menu.
    low_quality_texts = [
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
        " | ".join(words),
    ]
    return (
        (doc_id, rng.choice(low_quality_texts), 0)
        if doc_id % 4 == 0
        else (doc_id, " ".join(words), 1)
    )


def test_linear_model_classifies_held_out_texts(spark):
    rng = random.Random(1)
    rows = [example(rng, doc_id) for doc_id in range(400)]
    invalid_rows = [(None, None, 1), (1, "no label", None), (2, "no such label", 7)]
    model = fit_quality_model(
        create_documents_df(spark, rows[:300] + invalid_rows, LABELLED_SCHEMA)
    )
    scores = collect_by_doc_id(
        score_quality(create_documents_df(spark, rows[300:], LABELLED_SCHEMA), model)
    )
    assert sum((scores[n].score >= 0.3) == label for n, _, label in rows[300:]) >= 98

    texts = Ragged.of_bytes(pa.array([text for _, text, _ in rows[300:]]))
    for doc_id, (buckets, values) in enumerate(model.features.vectors(texts), 300):
        expected = 1 / (1 + math.exp(-model.weights[buckets] @ values))
        assert scores[doc_id].score == pytest.approx(expected, abs=1e-5)

    edge_case_rows = [*enumerate(make_edge_case_texts()), (None, "a"), (4, "a")]
    scored_rows = score_quality(
        create_documents_df(spark, edge_case_rows), model
    ).collect()
    assert len(scored_rows) == len(edge_case_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.doc_id in (None, 4)}) == 1


def test_optimiser_matches_reference_ftrl_proximal():
    rng = np.random.default_rng(1)
    ftrl = FtrlOptimiser(alpha=0.5, beta=1, l1=0.4, l2=0.1, epochs=1)
    vectors = [(rng.choice(30, 4, replace=False), rng.random(4)) for _ in range(60)]
    labels = rng.integers(2, size=60)
    z = [0.0] * 30
    n = [0.0] * 30

    def compute_weight(i):
        if abs(z[i]) <= ftrl.l1:
            return 0.0
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator

    for (buckets, values), label in zip(vectors, labels):
        p = 1 / (
            1 + math.exp(-sum(compute_weight(i) * x for i, x in zip(buckets, values)))
        )
        for i, x in zip(buckets, values):
            g = (p - label) * x
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / ftrl.alpha * compute_weight(i)
            n[i] += g * g
    fitted_weights = ftrl.fit(vectors, labels, 30)
    assert fitted_weights == pytest.approx(
        [compute_weight(i) for i in range(30)], abs=1e-6
    )
    assert 0 < np.count_nonzero(fitted_weights) < 30


def test_score_defaults_to_one_half_without_labels(spark):
    docs = create_documents_df(spark, [(1, "a", None)], LABELLED_SCHEMA)
    assert score_quality(docs, fit_quality_model(docs)).collect() == [(1, 0.5)]


def test_sample_is_bounded_balanced_and_deterministic(spark):
    rows = [("common", f"text {n}") for n in range(2_000)] + [("rare", "copy")] * 500
    examples_df = spark.createDataFrame(rows, ["label", "text"])
    limit = SampleLimit(100, 10**6)
    sample = draw_sample(examples_df, limit, balanced=True).collect()
    assert 25 < len(sample) <= 100 and sample.count(("rare", "copy")) == 1
    assert (
        draw_sample(examples_df.repartition(5), limit, balanced=True).collect()
        == sample
    )


def test_labels_are_limited_before_joining_texts(spark):
    docs = create_documents_df(spark, ((n, str(n)) for n in range(300)))
    rows = [(n, n % 2 if n % 3 else None) for n in range(300)] * 2 + [(None, 1)]
    labels_df = create_documents_df(spark, rows, "doc_id long, quality int")
    sample = sample_labelled_texts(
        docs, labels_df, "quality", SampleLimit(50, 10**6)
    ).collect()
    assert len(set(sample)) == len(sample) == 50
    assert all(int(row.text) % 2 == row.quality for row in sample)
