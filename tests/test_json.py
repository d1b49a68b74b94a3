"""Tests for parsing JSON records and log lines, using Python's JSON parser as the reference."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pagewright.operators.records import cast_records, conform_records
from pagewright.queries import dumps
from pagewright.schemas import (
    BOOLEAN,
    METRICS_SCHEMA,
    PAGE_RECORD_SCHEMA,
    TIME,
    struct_of,
)
from pagewright.sinks.key_value import decode_pairs, encode_pairs
from pagewright.sources.logs import parse_log_lines
from tests.support import by_hand
from tests.support.awkward_tables import JSON_DOCUMENTS, TIMESTAMPS, generate_mutations
from tests.support.builders import NOON, flat, build_log_line
from tests.support.tables import Tables, assert_same_rows, create_df


def conform_document(doc):
    null_row = dict.fromkeys(["title", "page_id", "is_redirect", "revision_count"])
    if (record := by_hand.parse_json_object(doc)) is None:
        return null_row | {"error": "malformed"}
    for key, expected_type in {
        "title": str,
        "id": int,
        "is_redirect": bool,
        "revisions": list,
    }.items():
        value = record.get(key)
        if value is not None and not (
            by_hand.is_int64(value)
            if expected_type is int
            else type(value) is expected_type
        ):
            return null_row | {"error": key}
    revisions = record.get("revisions", [])
    return {
        "title": record.get("title"),
        "page_id": record.get("id"),
        "is_redirect": record.get("is_redirect"),
        "revision_count": None if revisions is None else len(revisions),
        "error": None,
    }


def convert_record(record):
    revisions = record.get("revisions")
    first_revision = revisions[0] if type(revisions) is list and revisions else None
    first_revision = first_revision if type(first_revision) is dict else {}
    id_converters = {
        int: lambda value: value if by_hand.is_int64(value) else None,
        str: by_hand.integer,
    }
    cast_rules = {
        "title": (record.get("title"), {str: str, int: str, bool: json.dumps}),
        "page_id": (record.get("id"), id_converters),
        "is_redirect": (
            record.get("is_redirect"),
            {bool: bool, int: bool, str: by_hand.boolean},
        ),
        "revision_id": (first_revision.get("id"), id_converters),
        "ts": (first_revision.get("timestamp"), {str: by_hand.utc_time}),
    }
    row = {"bad_values": 0}
    for name, (value, converters) in cast_rules.items():
        row[name] = (
            converters[type(value)](value) if type(value) in converters else None
        )
        should_count_failure = (
            type(value) is str if name == "is_redirect" else value is not None
        )
        row["bad_values"] += should_count_failure and row[name] is None
    return row


def parse_log_line(line):
    row = dict.fromkeys(["ts", *METRICS_SCHEMA.names])
    raw_ts, _, payload = line[1:].partition("] ")
    if not (line.startswith("[") and raw_ts and payload):
        return row | {"status": "bad_shape"}
    if (ts := by_hand.utc_time(raw_ts)) is None:
        return row | {"status": "bad_timestamp"}
    if (metrics := by_hand.parse_json_object(payload)) is None:
        return row | {"status": "bad_json"}
    if not by_hand.is_int64(metrics.get("total_pages")):
        return row | {"status": "no_total"}
    for name in METRICS_SCHEMA.names:
        value = metrics.get(name)
        if name.endswith("_ps"):
            row[name] = float(value) if type(value) in (int, float) else None
        else:
            row[name] = value if by_hand.is_int64(value) else None
    return row | {"status": "ok", "ts": ts}


def test_conform_schema(spark, tables):
    expected = (
        {"record_id": r["record_id"]} | conform_document(r["doc"])
        for r in tables.rows("page_records")
    )
    assert_same_rows(dumps.conform_schema(spark, tables.path), expected)


def test_lax_cast(spark, tables):
    parsed_docs = {
        r["record_id"]: by_hand.parse_json_object(r["doc"])
        for r in tables.rows("page_records")
    }
    expected = (
        {"record_id": n} | convert_record(doc)
        for n, doc in parsed_docs.items()
        if doc is not None
    )
    assert_same_rows(dumps.lax_cast(spark, tables.path), expected)


def test_randomly_corrupted_records(spark, tmp_path):
    tokens = [
        *'"\\,:{}[] 1-\n\0',
        "null",
        ".5",
        "e1",
        '"id":2,',
        '"revisions":[],',
        '"end":0',
    ]
    documents = generate_mutations(JSON_DOCUMENTS[1:], tokens, 10_000)
    corrupted_tables = Tables(tmp_path)
    corrupted_tables.write(
        "page_records", ({"record_id": n, "doc": d} for n, d in enumerate(documents))
    )
    test_conform_schema(spark, corrupted_tables)
    test_lax_cast(spark, corrupted_tables)


def test_very_long_text_round_trips_through_json(spark):
    pages_df = create_df(
        spark, "wiki_pages", [flat(1, revision_text='é"')]
    ).repartition(1)
    long_text_df = pages_df.withColumn(
        "revision_text", F.repeat("revision_text", 10_500_000)
    )
    decoded_df = decode_pairs(encode_pairs(long_text_df))
    assert decoded_df.select(F.length("revision_text")).first()[0] == 21_000_000


def test_conform_and_cast_use_custom_schema(spark):
    records_df = create_df(
        spark,
        "page_records",
        [{"record_id": 1, "doc": '{"at":"2024-05-01T12:00:00","on":1}'}],
    )
    schema = struct_of(at=TIME, on=BOOLEAN)
    assert conform_records(records_df, schema).first()["error"] == "on"
    assert tuple(cast_records(records_df, schema, strict=True).first()) == (
        1,
        NOON,
        True,
        0,
    )


@pytest.mark.parametrize("operator", [conform_records, cast_records])
def test_strict_mode_error_includes_record_id(spark, operator):
    records_df = create_df(
        spark, "page_records", [{"record_id": 41, "doc": '{"id":"junk"}'}]
    )
    with pytest.raises(PySparkException, match="Record 41"):
        operator(records_df, PAGE_RECORD_SCHEMA, strict=True).collect()


def test_parses_valid_and_malformed_log_lines(spark):
    # Synthetic log lines, most of them deliberately malformed.
    valid_line = build_log_line(NOON, 5)
    values = [
        "1",
        "-1",
        "007",
        "1.0",
        "1e3",
        "1E-2",
        '"1"',
        "true",
        "null",
        "[1]",
        "NaN",
        "1.",
        "+1",
    ]
    values += [str(2**63 - 1), str(2**63), "0.1234567890123456789012345"]
    lines = [
        *(f'[{timestamp}] {{"total_pages":1}}' for timestamp in TIMESTAMPS),
        *(f"{valid_line[:27]}{doc}" for doc in JSON_DOCUMENTS if doc is not None),
        *(
            valid_line.replace(old, f":{value},")
            for value in values
            for old in (":5,", ":1.5,", ":3,")
        ),
        *(valid_line[:length] for length in range(len(valid_line) + 1)),
        *(valid_line + suffix for suffix in (" ", "\n", "x", "}", "] {}")),
        valid_line.replace("05-01", "02-30"),
        valid_line.replace(
            "}", ',"total_pages":6,"note":{"queue_length":9,"text":"] "}}'
        ),
        valid_line.replace("total_pages", "Total_Pages"),
        valid_line.replace("] ", "]  "),
        f" {valid_line}",
    ]
    rows = [
        {"run_id": 1, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines)
    ]
    expected = (row | parse_log_line(row["line"]) for row in rows)
    assert_same_rows(
        parse_log_lines(create_df(spark, "log_lines", rows).repartition(2)), expected
    )
