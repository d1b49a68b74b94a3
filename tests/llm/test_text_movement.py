"""Tests that only affected texts are shuffled when match results are too large to broadcast."""

import pytest

from pagewright.llm.documents import key_columns, exclude_documents
from pagewright.llm.secrets import find_secrets
from pagewright.llm.warc import page_records
from pagewright.session import default_settings
from tests.support.plans import count_shuffled_rows


@pytest.fixture(autouse=True)
def as_if_large(spark, nothing_is_small):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_filter_shuffles_only_excluded_documents(spark):
    docs = spark.range(500).selectExpr(
        "nullif(id, 0) AS doc_id", "hex(nullif(id, 1)) AS text"
    )
    filtered_df = exclude_documents(
        docs, docs.where("coalesce(doc_id, 0) < 10").select(*key_columns())
    )
    assert count_shuffled_rows(filtered_df, "text:string") == 10
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(10, 500))


def test_secret_scan_shuffles_only_candidates_and_applies_unindexed_rules_to_all_rows(
    spark,
):
    # Both credentials are fake.
    assignment_rows = [
        (doc_id, "token=made-up-value") for doc_id in (-(2**63), -1, 63, 2**63 - 1)
    ]
    rows = [
        *assignment_rows,
        (64, "0a" * 16),
        *((doc_id, "hay") for doc_id in range(65, 500)),
    ]
    secrets_df = find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert count_shuffled_rows(secrets_df, "text:string") == len(assignment_rows)
    expected = {doc_id: "assign" for doc_id, _ in assignment_rows} | {64: "hex"}
    assert {row.doc_id: row.kind for row in secrets_df.collect()} == expected


def test_archiving_shuffles_only_duplicate_payloads(spark):
    html_expr = "repeat(concat(greatest(id, 19), ' '), 500) AS html"
    pages_df = spark.range(500).selectExpr(
        "id AS page_id", "string(NULL) AS url", html_expr
    )
    records_df = page_records(pages_df, "2024-01-02T03:04:05Z")
    assert count_shuffled_rows(records_df, "payload") == 20
    revisit_ids = [
        row.page_id
        for row in records_df.collect()
        if b"WARC-Type: revisit" in row.record
    ]
    assert sorted(revisit_ids) == list(range(19))
