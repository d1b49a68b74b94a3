"""Check the block file queries against a pure-Python reference decoder."""

import re
from collections import defaultdict

import pytest

from pagewright.queries import blocks
from tests.support import by_hand
from tests.support.tables import assert_same_rows


@pytest.fixture(scope="module")
def opened(tables):
    return by_hand.parse_block_files(tables.rows("block_files"))


def test_block_import(spark, tables, opened):
    expected = (
        file_key | {"position": position} | record
        for file_key, _, records in opened
        for position, record in enumerate(records, start=1)
    )
    assert_same_rows(blocks.block_import(spark, tables.path), expected)


def test_file_row_counts(spark, tables, opened):
    expected = (
        file_key
        | {
            "file_no": by_hand.integer(re.match("[0-9]*", file_key["file_name"])[0])
            or 0,
            "status": status,
            "n_pages": len(records) if status == "ok" else None,
        }
        for file_key, status, records in opened
    )
    assert_same_rows(blocks.file_row_counts(spark, tables.path), expected)


def test_stream_block_import(spark, tables, opened):
    statuses = defaultdict(list)
    rows = defaultdict(list)
    for file_key, status, records in opened:
        statuses[file_key["folder"]].append(status)
        rows[file_key["folder"]] += records
    expected = (
        {
            "folder": folder,
            "imported_files": folder_statuses.count("ok"),
            "damaged_files": len(folder_statuses) - folder_statuses.count("ok"),
            "n_rows": len(rows[folder]),
            "n_pages": len({row["page_id"] for row in rows[folder]}),
            "text_bytes": sum(
                len((row["revision_text"] or "").encode()) for row in rows[folder]
            ),
        }
        for folder, folder_statuses in statuses.items()
    )
    assert_same_rows(blocks.stream_block_import(spark, tables.path), expected)
