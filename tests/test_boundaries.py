"""Boundary condition tests with manually computed expected results."""

import re
from datetime import timedelta

import pytest

from pagewright.queries.catalog import named_queries
from pagewright.sources.tables import TABLE_SCHEMAS
from tests.support.builders import (
    NOON,
    flat,
    build_log_line,
    build_run_log,
    build_page_xml,
    build_revision_xml,
)
from tests.support.tables import Tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a named query on input rows, selects columns and sorts by them."""

    def run_query(name: str, columns: str, **rows_by_table) -> list[tuple]:
        tables = Tables(tmp_path)
        for table in TABLE_SCHEMAS:
            tables.write(table, rows_by_table.get(table, []))
        result_df = named_queries()[name](spark, tables.path).select(columns.split())
        return [tuple(row) for row in result_df.orderBy(columns.split()).collect()]

    return run_query


def at(ms: int):
    return NOON + timedelta(milliseconds=ms)


def make_events(*event_specs: tuple) -> list[dict]:
    """Build run 1 events from ``(n_rows, enqueued, taken, done)``, with times in ms after noon."""
    ts_columns = "enqueued_ts", "taken_ts", "done_ts"
    return [
        {"event_id": event_id, "run_id": 1, "n_rows": n_rows}
        | {
            column: at(ms)
            for column, ms in zip(ts_columns, offsets_ms)
            if ms is not None
        }
        for event_id, (n_rows, *offsets_ms) in enumerate(event_specs)
    ]


def stage(*rows: dict) -> list[dict]:
    return [
        row | {"stage_file": "a", "row_no": row_no} for row_no, row in enumerate(rows)
    ]


BOUNDARY_EVENTS = make_events((10, 0, 1, 499), (20, 0, 1, 500), (5, 500, None, None))


def test_rows_completed_on_interval_boundary_count_in_next_interval(run):
    assert run(
        "load_backlog", "interval_end queue_length", load_events=BOUNDARY_EVENTS * 2
    ) == [
        (at(500), 20),
        (at(1_000), 5),
    ]
    assert run(
        "throughput_overall",
        "interval_end total_pages tot_ps",
        load_events=BOUNDARY_EVENTS,
    ) == [
        (at(500), 10, 20.0),
        (at(1_000), 30, 30.0),
    ]


@pytest.mark.parametrize("extra, expected", [(0, (10_000, 0, 0)), (1, (10_001, 1, 30))])
def test_backpressure_pauses_only_above_queue_limit(run, extra, expected):
    events = make_events((10_000, 0, 100, 200), (extra, 20, 50, 60))
    assert run(
        "backpressure_summary", "peak_queue pauses paused_ms", load_events=events
    ) == [expected]


PAUSE_COLUMNS = "run_id peak_queue pauses paused_ms longest_ms span_ms"


@pytest.mark.parametrize(
    "taken, expected",
    [(600_000, (2, 590_020, 590_000, 900_000)), (None, (2, 890_020, 890_000, 900_000))],
    ids=["ended", "open"],
)
def test_long_pause_is_counted_once_with_full_duration(run, taken, expected):
    overlapping_events = [(1, ms, ms + 5, None) for ms in (100_000, 170_000, 500_000)]
    events = make_events(
        (10_001, 0, 20, 30),
        (10_001, 10_000, taken, None),
        *overlapping_events,
        (0, 900_000, None, None),
    )
    assert run("backpressure_summary", PAUSE_COLUMNS, load_events=events) == [
        (1, 10_002, *expected)
    ]


def test_backpressure_handles_duplicate_and_incomplete_events(run):
    assert run("backpressure_summary", PAUSE_COLUMNS) == []
    base_event, *anomalous_events = make_events(
        (6_000, 0, 40, 50), (None, 5, None, 70), (9, None, 1, 99), (9, 20, 10, 30)
    )
    variants = [
        base_event | {"done_ts": at(60)},
        base_event | {"run_id": None},
        base_event | {"run_id": 2, "enqueued_ts": None},
        base_event | {"run_id": 3, "n_rows": 10_001, "taken_ts": None, "done_ts": None},
        base_event | {"run_id": 4, "n_rows": -5, "taken_ts": None, "done_ts": None},
    ]
    events = [base_event, base_event, *anomalous_events, *variants]
    assert run("backpressure_summary", PAUSE_COLUMNS, load_events=events) == [
        (1, 12_000, 1, 40, 40, 70),
        (3, 10_001, 1, 0, 0, 0),
        (4, -5, 0, 0, 0, 0),
    ]


def test_log_reconciliation_includes_events_completed_at_log_timestamp(run):
    points = [(498, 0), (499, 10), (500, 29)]
    lines = [
        {"run_id": 1, "line_no": ms, "line": build_log_line(at(ms), n)}
        for ms, n in points
    ]
    columns = "line_no event_rows difference"
    assert run(
        "log_event_reconciliation",
        columns,
        load_events=BOUNDARY_EVENTS,
        log_lines=lines,
    ) == [
        (498, 0, 0),
        (499, 10, 0),
        (500, 30, -1),
    ]


def test_load_reconciliation_distinguishes_null_from_empty_string(run):
    staged = stage(
        flat(1), flat(2, title=""), flat(2), flat(3, is_redirect=None), flat(4)
    )
    loaded = [flat(1), flat(2, title=None), flat(3)]
    assert run(
        "load_reconciliation",
        "page_id status differing",
        staged_pages=staged,
        wiki_pages=loaded,
    ) == [(2, "different", "title"), (3, "extra", None), (4, "missing", None)]


def test_ids_at_int32_bounds_pass_range_constraints(run):
    boundary_row = flat(2**31 - 1, parent_id=-(2**31))
    staged = stage(
        boundary_row,
        flat(2**31),
        flat(1, revision_id=-(2**31) - 1),
        flat(1),
        *[flat(None)] * 2,
    )
    assert run(
        "constraint_check",
        "row_no violation",
        staged_pages=staged,
        wiki_pages=[boundary_row],
    ) == [
        (0, "already_loaded"),
        (1, "page_id_range"),
        (2, "duplicate_page_id"),
        (2, "revision_id_range"),
        (3, "duplicate_page_id"),
        (4, "null_page_id"),
        (5, "null_page_id"),
    ]


def make_finished_runs(*runs: tuple[int, int]) -> dict[str, list]:
    """Build run and log rows for consecutive runs given as ``(config_id, pages per second)``."""
    load_runs = [
        {
            "run_id": n,
            "config_id": config_id,
            "started_ts": at(n),
            "outcome": "finished",
        }
        for n, (config_id, _) in enumerate(runs)
    ]
    lines = [
        line for n, (_, rate) in enumerate(runs) for line in build_run_log(n, [0, rate])
    ]
    return {"load_runs": load_runs, "log_lines": lines}


def test_ratio_at_threshold_is_not_a_regression(run):
    history = make_finished_runs(*((1, rate) for rate in (90, 100, 110, 80, 75)))
    assert run("run_regressions", "run_id baseline_ps ratio regressed", **history)[
        2:
    ] == [
        (2, None, None, None),
        (3, 100.0, 0.8, False),
        (4, 95.0, 75 / 95, True),
    ]


def test_config_ranking_breaks_median_ties_by_lowest_config_id(run):
    history = make_finished_runs((1, 50), (2, 90), (2, 110), (3, 100), (9, 500))
    configs = [{"config_id": n, "config_name": str(n)} for n in (1, 2, 3)]
    columns = "config_id median_ps place vs_baseline"
    assert run("config_ranking", columns, db_configs=configs, **history) == [
        (1, 50.0, 3, 1.0),
        (2, 100.0, 1, 2.0),
        (3, 100.0, 2, 2.0),
    ]


def test_equal_timestamps_or_file_numbers_do_not_mark_blocks_stale(run):
    modified_ms = {
        "0.zwi": 99,
        "1.zwi": 5,
        "2.zwi": 5,
        "02.zwi": 9,
        "3.zwi": 8,
        "4.ZWI": 0,
    }
    files = [
        {"folder": "a", "file_name": n, "modified_ts": at(ms)}
        for n, ms in modified_ms.items()
    ]
    assert run("stale_block_files", "file_name newer_ts", block_files=files) == [
        ("3.zwi", at(9))
    ]


def test_unmatched_cdata_terminator_is_malformed_at_every_offset(run):
    malformed_texts = ["x" * n + "]]>" for n in range(3_850, 4_250)]
    valid_texts = ["<![CDATA[a]]>", "<!--]]>-->", "<?pi ]]>?>", "]]&gt;", "]]<!---->>"]
    pages = [
        build_page_xml(body=build_revision_xml(text=text))
        for text in malformed_texts + valid_texts
    ]
    pages.append(re.sub("<text>", "<text a=']]>'>", build_page_xml()))
    rows = [{"dump_file": "a", "seq": seq, "xml": xml} for seq, xml in enumerate(pages)]
    assert run("reject_rows", "seq fault", dump_fragments=rows) == [
        (seq, "malformed") for seq in range(len(malformed_texts))
    ]


def test_huge_numbers_and_deep_nesting_under_unknown_keys_are_ignored(run):
    extreme_values = ["9" * 1_200, "[" * 1_100 + "]" * 1_100]
    records = [
        {"record_id": record_id, "doc": f'{{"other": {value}, "id": 7}}'}
        for record_id, value in enumerate(extreme_values)
    ]
    conformed = run(
        "conform_schema", "page_id revision_count error", page_records=records
    )
    assert conformed == [(7, 0, None)] * 2
    assert run("lax_cast", "record_id page_id", page_records=records) == [
        (0, 7),
        (1, 7),
    ]
