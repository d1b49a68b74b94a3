"""Tests for the named corpus queries and the pipeline on sample, edge-case and empty inputs."""

import hashlib
import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pagewright import storage
from pagewright.llm import queries
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    apply_random_edits,
    make_edge_case_texts,
    generate_text,
)
from tests.support.tables import assert_same_rows

TABLES = ("documents", "labels", "benchmark", "pages")
DOCUMENT_SCHEMA = "doc_id long, text string, lang string"

# Fake credentials for testing.
LEAK = "é token=" + "0a" * 16 + " xoxb-0000000000"


def write_tables(directory, tables) -> str:
    for name, table in tables.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def corpus(data_root) -> dict[str, pa.Table]:
    """Load the tables at the smallest scale factor and append edge-case rows."""
    texts = list(enumerate([LEAK, *make_edge_case_texts()[:-1] * 2], 10**10))
    edge_case_rows = {
        "documents": [{"doc_id": doc_id, "text": content} for doc_id, content in texts],
        "labels": [{"doc_id": doc_id} for doc_id, _ in texts],
        "benchmark": [{"item_id": 900}, {"item_id": 1_000, "text": "Two, spaces"}],
        "pages": [{"page_id": page_id, "html": content} for page_id, content in texts],
    }
    source_tables = {
        name: pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        for name in TABLES
    }
    return {
        name: pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_rows[name], table.schema)]
        )
        for name, table in source_tables.items()
    }


@pytest.fixture(scope="module")
def data_dir(corpus, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("corpus"), corpus)


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.benchmark_leaks, queries.archived_pages]
)
def test_query_matches_reference_sql(spark, corpus, data_dir, query):
    with duckdb.connect() as connection:
        for name, table in corpus.items():
            connection.register(name, table)
        expected = connection.sql(getattr(queries, f"{query.__name__.upper()}_SQL"))
        assert_same_rows(query(spark, data_dir), expected.to_arrow_table().to_pylist())


@pytest.mark.parametrize(
    "query, n_folds, held_out, table, truth, prediction",
    [
        (queries.quality_scores, 5, 0, "labels", "quality", "predicted"),
        (queries.language_tags, 3, 1, "documents", "lang", "lang_pred"),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark,
    corpus,
    data_dir,
    tmp_path,
    query,
    n_folds,
    held_out,
    table,
    truth,
    prediction,
):
    rows = collect_by_doc_id(query(spark, data_dir))
    labelled_rows = corpus[table].to_pylist()
    assert sorted(rows) == sorted(corpus["documents"]["doc_id"].to_pylist())
    assert all(
        r.held_out == (zlib.crc32(b"%d" % n) % n_folds == held_out)
        for n, r in rows.items()
    )
    held_out_rows = [
        row
        for row in labelled_rows
        if rows[row["doc_id"]].held_out and row[truth] is not None
    ]
    assert sum(
        rows[row["doc_id"]][prediction] == row[truth] for row in held_out_rows
    ) > 0.9 * len(held_out_rows)

    for row in held_out_rows:
        row[truth] = None
    masked_corpus = corpus | {
        table: pa.Table.from_pylist(labelled_rows, corpus[table].schema)
    }
    assert_same_rows(
        query(spark, write_tables(tmp_path, masked_corpus)), query(spark, data_dir)
    )


def test_secret_spans_are_sorted_by_start_then_kind(spark, data_dir):
    rows = collect_by_doc_id(queries.secret_spans(spark, data_dir))
    base_spans = "assign:2:40,hex:8:40"
    digest = hashlib.sha256(base_spans.encode()).hexdigest()
    assert rows[10**10][1:] == (1, 0, 1, digest, f"{base_spans},slack:41:56")
    assert rows[10**10 + 1][1:] == (0, 0, 0, hashlib.sha256().hexdigest(), "")


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    # Fake credentials, each with its expected base spans and extra spans.
    cases = [
        ('😀 PassWord\' = "made-up-value"', ["assign:2:28"], []),
        ("apikey:1234567 API_KEY:12345678", ["assign:15:31"], []),
        ("token=token: swallowed-by-the-short-match", [], []),
        ("secret=AKIA" + "EXAMPLE00000", ["assign:0:23", "access:7:23"], []),
        ("Bearer " + "0a" * 16, ["hex:7:39"], ["bearer:7:39"]),
    ]
    docs = pa.table(
        {"doc_id": range(len(cases)), "text": [content for content, *_ in cases]}
    )
    rows = collect_by_doc_id(
        queries.secret_spans(spark, write_tables(tmp_path, {"documents": docs}))
    )
    for doc_id, (_, base_spans, extra_spans) in enumerate(cases):
        serialised_spans = ",".join(base_spans)
        counts = [serialised_spans.count(kind) for kind in ("assign", "access", "hex")]
        digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert rows[doc_id][1:] == (*counts, digest, ",".join(base_spans + extra_spans))


@pytest.mark.parametrize(
    "query",
    [
        queries.balanced_shards,
        queries.quality_scores,
        queries.language_tags,
        queries.exact_copies,
        queries.sampled_pieces,
        queries.benchmark_leaks,
        queries.near_copies,
        queries.secret_spans,
        queries.archived_pages,
        queries.stored_tokens,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, corpus, tmp_path, query):
    empty_tables_dir = write_tables(
        tmp_path, {name: table[:0] for name, table in corpus.items()}
    )
    assert query(spark, empty_tables_dir).collect() == []


def test_each_stage_drops_only_expected_documents(spark, corpus, data_dir):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 120) for _ in range(6)] + [
        generate_text(rng, 20_000)
    ]
    dropped_by_stage = {
        "language_id": [(20, None), (21, ""), (None, "12 34")],
        "exact_dedup": [(-1, clean_texts[0].upper()), (3, clean_texts[3])],
        "near_dedup": [(30, apply_random_edits(rng, clean_texts[1], 1))],
        "decontamination": [
            (40, f"{generate_text(rng, 50)} {corpus['benchmark']['text'][0]}")
        ],
    }
    remaining_rows = [*enumerate(clean_texts), *sum(dropped_by_stage.values(), [])]
    docs = create_documents_df(
        spark,
        ((n, text, "aa" if n else None) for n, text in remaining_rows),
        DOCUMENT_SCHEMA,
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(dropped_by_stage)
    for name, stage in filters:
        filtered_df = storage.materialize(stage(spark, docs, data_dir))
        for row in dropped_by_stage[name]:
            remaining_rows.remove(row)
        assert filtered_df.dtypes == docs.dtypes
        assert sorted(row[:2] for row in filtered_df.collect()) == sorted(
            remaining_rows
        )
        docs = filtered_df
    encoded = collect_by_doc_id(encode(spark, docs, data_dir))
    assert sorted(encoded) == list(range(7)) and all(
        row.round_trip for row in encoded.values()
    )
