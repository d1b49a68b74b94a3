"""Tests for the jobs that read their input from files on disk."""

import bz2
import logging
import random
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from pagewright import cli
from pagewright.operators.block_folders import build_folder_manifest
from pagewright.operators.dump_reports import DUMP_POSITION_COLUMNS, number_pages
from pagewright.operators.pages import route_pages
from pagewright.plans import logs
from pagewright.queries.catalog import named_queries
from pagewright.schemas import FLAT_COLUMNS
from pagewright.session import default_settings
from pagewright.sinks.stage import write_stage
from pagewright.sources.logs import read_log_lines
from pagewright.sources.stage import read_stage
from tests.support.builders import (
    serialize_block,
    build_dump_xml,
    escape_xml,
    flat,
    build_run_log,
    build_page_xml,
    build_revision_xml,
)
from tests.support.tables import create_arrow_table, assert_same_rows, create_df

SMALL_SPLIT_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "60000",
    "spark.sql.files.openCostInBytes": "1",
}

XML_TEXT = st.text(
    st.characters(codec="utf-8", min_codepoint=32, exclude_characters="\ufffe\uffff")
    | st.sampled_from("\t\n\r<>&")
)


def write_dump(path, document):
    path.write_bytes(bz2.compress(document.encode(), compresslevel=1))
    return str(path)


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(XML_TEXT, min_size=60, max_size=60))
def test_conversion_preserves_arbitrary_text(spark, texts):
    rows = [
        {
            "dump_file": "a",
            "seq": n,
            "xml": build_page_xml(
                n, escape_xml(t), build_revision_xml(text=escape_xml(t))
            ),
        }
        for n, t in enumerate(texts)
    ]
    routed_df = route_pages(
        create_df(spark, "dump_fragments", rows), DUMP_POSITION_COLUMNS
    )
    expected = (
        {"seq": n, "title": text, "revision_text": text} for n, text in enumerate(texts)
    )
    assert_same_rows(routed_df.select("seq", "title", "revision_text"), expected)


def test_write_stage_limits_rows_per_file_and_overwrites_only_stage_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    for count, sizes in ((10_001, [1, 5_000, 5_000]), (5_000, [5_000]), (0, [])):
        rows = (flat(n) | {"stage_file": "a", "row_no": n} for n in range(count))
        assert (
            write_stage(
                create_df(spark, "staged_pages", rows).coalesce(1), str(tmp_path)
            )
            == count
        )
        assert (
            sorted(pq.read_metadata(f).num_rows for f in tmp_path.rglob("*.parquet"))
            == sizes
        )
        assert read_stage(spark, str(tmp_path)).count() == count
    assert (tmp_path / "notes.txt").exists()


def test_read_stage_adds_file_name_and_row_number_to_plain_parquet(spark, tmp_path):
    for name, ids in {"2.parquet": [7], "1.parquet": [9, 8]}.items():
        pq.write_table(
            create_arrow_table("wiki_pages", map(flat, ids)), tmp_path / name
        )
    (tmp_path / "notes.txt").write_text("not a stage file")
    stage_df = read_stage(spark, str(tmp_path))
    assert stage_df.columns == ["stage_file", "row_no", *FLAT_COLUMNS]
    assert [
        row["page_id"] for row in stage_df.orderBy("stage_file", "row_no").collect()
    ] == [9, 8, 7]


def test_text_logs_derive_run_id_from_path(spark, tmp_path):
    (input_dir := tmp_path / "in").mkdir()
    runs = {7: build_run_log(7, [10] * 3_000), 8: build_run_log(8, [5, 6])}
    runs[8].append({"run_id": 8, "line_no": 4, "line": "stray words"})
    for run_id, lines in runs.items():
        (input_dir / f"load-{run_id}.log").write_text(
            "".join(f"{row['line']}\n" for row in lines)
        )

    with default_settings(spark, SMALL_SPLIT_CONFIG):
        assert_same_rows(read_log_lines(spark, str(input_dir)), runs[7] + runs[8])
    progress_df = logs.build_progress_from_files(
        spark, str(input_dir), str(tmp_path / "out")
    )
    assert dict(progress_df.groupBy("run_id").sum("delta_pages").collect()) == {
        7: 30_000,
        8: 11,
    }
    rejected_rows = pq.read_table(tmp_path / "out/lines/outcome=bad_line").to_pylist()
    assert [(row["line"], row["status"]) for row in rejected_rows] == [
        ("stray words", "bad_shape")
    ]
    with pytest.raises(PySparkException, match="bad_shape in line 4 of run 8"):
        logs.build_progress_from_files(
            spark, str(input_dir), str(tmp_path / "out"), strict=True
        )


def test_logs_with_duplicate_run_id_raise_error(spark, tmp_path):
    for name in ("fast-1.log", "slow-1.log"):
        (tmp_path / name).write_text(build_run_log(1, [])[0]["line"])
    with pytest.raises(PySparkException, match="More than one log belongs to run 1"):
        read_log_lines(spark, str(tmp_path)).collect()


def test_gather_command_ingests_files_for_named_queries(spark, tmp_path):
    (raw_dir := tmp_path / "raw").mkdir()
    (raw_dir / "load-3.log").write_text(
        "\n".join(row["line"] for row in build_run_log(3, [9, 0, 0, 0, 0, 9]))
    )
    (raw_dir / "0000002.zwi").write_bytes(serialize_block([]))
    write_dump(raw_dir / "dump.xml.bz2", build_dump_xml([build_page_xml()]))
    tables_dir = str(tmp_path / "tables")
    suffixes = {"log_lines": "log", "block_files": "zwi", "dump_fragments": "bz2"}
    for table_name, suffix in (suffixes | {"dump_archives": "bz2"}).items():
        cli.main(
            [
                "gather",
                table_name,
                "--input",
                f"{raw_dir}/*.{suffix}",
                "--tables",
                tables_dir,
            ]
        )

    def query_single_row(query_name):
        (row,) = named_queries()[query_name](spark, tables_dir).collect()
        return row

    assert query_single_row("load_stalls")[:3] == (3, 2, 6)
    assert query_single_row("block_number_gaps")["first_no"] == 1
    assert query_single_row("conversion_summary")["complete"]
    assert query_single_row("compressed_dump_audit")["n_pages"] == 1
