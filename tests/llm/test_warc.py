"""Tests for WARC round trips and compatibility with standard gzip readers."""

import gzip
import hashlib
import json
import zlib
from collections import Counter
from pathlib import Path

import pytest

from pagewright.llm import warc
from tests.llm.corpus import create_documents_df, make_edge_case_texts

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIMESTAMP = "2024-01-02T03:04:05Z"


def split_gzip_members(content: bytes) -> list[bytes]:
    members = []
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(content))
        content = decompressor.unused_data
    return members


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path, nothing_is_small
):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    htmls = [
        *[at_threshold] * 20,
        below_threshold,
        below_threshold,
        warc_like_html,
        *make_edge_case_texts(),
    ]
    rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        (None, None, at_threshold),
        (90, "http://example.org/a b\r\nPage-ID: 1", "x"),
        rows[19],
    ]
    records_df = warc.page_records(
        create_documents_df(spark, rows, PAGES_SCHEMA), CAPTURE_TIMESTAMP
    )
    archives_df = warc.write_monolithic(
        records_df, str(tmp_path / "as written"), archive_bytes=4_000
    )
    report = warc.normalise_archives(
        archives_df, str(tmp_path / "100% indexed")
    ).collect()
    assert len(report) > 3 and sum(file.n_records for file in report) == len(rows)

    for file in report:
        [stream], content = (
            split_gzip_members(to_local_path(file.source).read_bytes()),
            to_local_path(file.path).read_bytes(),
        )
        index = map(
            json.loads,
            to_local_path(file.path + warc.INDEX_SUFFIX).read_text().splitlines(),
        )
        indexed_records = [
            gzip.decompress(content[e["offset"] :][: e["length"]]) for e in index
        ]
        assert (
            indexed_records == split_gzip_members(content)
            and b"".join(indexed_records) == stream
        )
        assert (len(indexed_records), file.damage) == (file.n_records, None)

    parsed_records = warc.read_records(
        warc.read_index(spark, str(tmp_path / "100% indexed"))
    ).collect()
    records_by_id = {row.fields["warc-record-id"]: row for row in parsed_records}
    restored_pages = Counter()
    for row in parsed_records:
        payload = records_by_id[
            row.fields.get("warc-refers-to", row.fields["warc-record-id"])
        ].payload
        assert (
            row.fields["warc-payload-digest"]
            == f"sha1:{hashlib.sha1(payload).hexdigest()}"
        )
        restored_pages[row.fields.get("page-id"), payload.decode()] += 1
    assert restored_pages == Counter(
        (None if n is None else str(n), html or "") for n, _, html in rows
    )
    revisits = [row for row in parsed_records if row.fields["warc-type"] == "revisit"]
    assert [(r.fields["refers-to-page-id"], r.payload) for r in revisits] == [
        ("19", b"")
    ] * 20


def test_handles_third_party_and_corrupt_archives(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nNote: two\r\n lines\r\nCONTENT-LENGTH:2\r\n\r\n"
    record += b"hi\r\n\r\n"
    # All but the first two files are intentionally corrupt.
    files = {
        "mixed": gzip.compress(record * 2 + record[:9]) + gzip.compress(record[9:]),
        "empty": gzip.compress(b""),
        "cut": gzip.compress(record) + gzip.compress(record)[:-20],
        "short": gzip.compress(record + record.replace(b":2", b":3")),
        "junk": b"no gzip at all",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(content)
    archives_df = warc.list_archives(spark, str(tmp_path / "in"))
    output_dir = str(tmp_path / "out")
    report = warc.normalise_archives(archives_df, output_dir).collect()
    outcomes = {
        to_local_path(f.source).name.split(".")[0]: (f.n_records, bool(f.damage))
        for f in report
    }
    assert outcomes == {
        "mixed": (3, False),
        "empty": (0, False),
        "cut": (1, True),
        "short": (1, True),
        "junk": (0, True),
    }
    later_records = warc.read_records(
        warc.read_index(spark, output_dir).where("offset > 0")
    ).collect()
    assert [(row.fields["note"], row.payload) for row in later_records] == [
        ("two lines", b"hi")
    ] * 2
    with pytest.raises(FileExistsError):
        warc.normalise_archives(archives_df, output_dir)
