"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re
from collections import Counter
from datetime import timedelta

import pytest

from pagewright.models import forecasts
from pagewright.operators import joins
from pagewright.operators.dump_reports import DUMP_POSITION_COLUMNS
from pagewright.operators.pages import route_pages
from pagewright.operators.progress import parse_log_points
from pagewright.operators.throughput import backpressure
from pagewright.queries import benchmarks, dumps, events, logs, models, revisions, stage
from pagewright.schemas import STAGED
from pagewright.session import default_settings
from pagewright.sinks.stage import write_stage
from pagewright.sources.dumps import read_dump_fragments
from pagewright.sources.tables import read_table
from tests.support.builders import NOON, build_dump_xml, flat, build_page_xml
from tests.support.plans import count_shuffled_rows
from tests.support.tables import create_df


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so queries are planned as if all tables were large."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with default_settings(spark, settings):
        yield


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def find_parquet_scans(plan: str, table: str) -> list[str]:
    return re.findall(rf"FileScan parquet \[([^\]]*)\].*/{table}\.parquet", plan)


def test_conversion_parses_each_page_once_in_jvm_without_shuffle(spark, tmp_path):
    (tmp_path / "dump.xml").write_text(build_dump_xml([build_page_xml()]))
    routed_df = route_pages(
        read_dump_fragments(spark, str(tmp_path)), DUMP_POSITION_COLUMNS
    )
    plan = get_executed_plan(routed_df.where(routed_df["outcome"] == STAGED))
    assert plan.count("from_xml(StructField(title") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (dumps.skipped_pages, "dump_fragments"),
        (logs.corrected_rates, "log_lines"),
        (logs.load_stalls, "log_lines"),
        (benchmarks.aligned_progress_curves, "log_lines"),
        (benchmarks.throughput_by_table_size, "log_lines"),
        (models.throughput_phases, "log_lines"),
        (benchmarks.overlapping_runs, "load_events"),
        (events.throughput_overall, "load_events"),
        (events.backpressure_summary, "load_events"),
        (events.progress_sampler, "counter_readings"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_branching_plans_scan_table_once_without_cartesian_or_nested_loop_joins(
    spark, tables, query, table
):
    plan = get_executed_plan(query(spark, tables.path))
    assert len(find_parquet_scans(plan, table)) == 1
    assert not re.search("CartesianProduct|NestedLoop", plan)
    # A table may only be broadcast after it has been materialized and its size measured.
    broadcast_scans = re.findall(r"(?s)BroadcastExchange.*?(FileScan[^\n]*)", plan)
    assert all("pagewright-step-" in scan for scan in broadcast_scans)


@pytest.mark.parametrize(
    "query",
    [stage.constraint_check, stage.stage_file_progress, revisions.table_staleness],
    ids=lambda query: query.__name__,
)
def test_key_checks_are_salted_and_prune_revision_text(
    spark, tables, query, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_PIECE_ROWS", 1)
    monkeypatch.setattr(joins, "shuffle_partitions", lambda _: 1_000)
    plan = get_executed_plan(query(spark, tables.path))
    assert "_salt" in plan and "revision_text" not in plan


@pytest.mark.parametrize("spread_by", [(), ["text"]], ids=["unique", "hot"])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_sparse_join_equals_plain_join_and_shuffles_only_matches(
    spark, monkeypatch, how, spread_by
):
    monkeypatch.setattr(joins, "MIN_PIECE_ROWS", 5)
    large_df = spark.range(300).selectExpr(
        "if(id < 100, 7, nullif(id, 200)) AS k", "hex(id) AS text"
    )
    lookup_df = spark.range(7, 1_000, 100).selectExpr("id AS k", "-id AS verdict")
    oversized_stats = {"n_rows": joins.BROADCAST_BYTES, "row_bytes": 32}
    joined_df = joins.join_sparse(
        large_df, lookup_df, oversized_stats, ["k"], how, spread_by
    )
    assert count_shuffled_rows(joined_df, "text") == 102
    assert Counter(joined_df.collect()) == Counter(
        large_df.join(lookup_df, "k", how).collect()
    )


@pytest.mark.parametrize("spread_by", [(), ["text"]], ids=["unique", "hot"])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_sparse_join_scans_once_with_too_many_keys_to_prefilter(
    spark, monkeypatch, how, spread_by
):
    monkeypatch.setattr(joins, "MIN_PIECE_ROWS", 5)
    large_df = spark.range(300).selectExpr(
        "if(id < 100, 7, nullif(id, 200)) AS k", "hex(id) AS text"
    )
    lookup_df = spark.range(7, 1_000, 100).selectExpr("id AS k", "-id AS verdict")
    oversized_stats = {"n_rows": joins.MAX_SIEVE_KEYS + 1, "row_bytes": 32}
    joined_df = joins.join_sparse(
        large_df, lookup_df, oversized_stats, ["k"], how, spread_by
    )
    plan = get_executed_plan(joined_df)
    assert plan.count("Range (0, 300") == 1 and ("_salt" in plan) == bool(spread_by)
    assert Counter(joined_df.collect()) == Counter(
        large_df.join(lookup_df, "k", how).collect()
    )


def create_per_ms_queue_events_df(spark, n_events: int):
    timestamps = (NOON + timedelta(milliseconds=ms) for ms in range(n_events))
    rows = (
        {"event_id": n, "run_id": 1, "enqueued_ts": ts, "n_rows": 50}
        for n, ts in enumerate(timestamps)
    )
    return create_df(spark, "load_events", rows)


def test_backpressure_does_not_shuffle_or_sort_queue_levels_twice(spark):
    pauses_df = backpressure(create_per_ms_queue_events_df(spark, 500))
    # Only the single segment's summary row is shuffled: once by run, then back to its segment.
    assert count_shuffled_rows(pauses_df, "level") == 2
    plan = get_executed_plan(pauses_df)
    assert (
        len(re.findall(r"Sort \[[^\]]*interval#", plan)) == 1
        and "Broadcast" not in plan
    )


def test_partitioning_by_segment_omits_segment_column_from_shuffle(spark):
    pauses_df = backpressure(create_per_ms_queue_events_df(spark, 500))
    assert count_shuffled_rows(pauses_df, "net") == 500
    assert count_shuffled_rows(pauses_df, "_segment") == 2


def test_anomalous_runs_does_not_shuffle_by_baseline_group(spark, tables):
    assert "hashpartitioning(group" not in get_executed_plan(
        models.anomalous_runs(spark, tables.path)
    )


def test_write_stage_enables_concurrent_writers_in_external_session(spark, tmp_path):
    external_session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    external_session.conf.unset(config_key)
    write_stage(create_df(external_session, "staged_pages", [flat(1)]), str(tmp_path))
    assert int(external_session.conf.get(config_key)) > 1


def test_early_rates_limits_log_points_before_shuffle(spark, tables):
    early_rates_df = forecasts.early_rates(
        parse_log_points(read_table(spark, tables.path, "log_lines"))
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(early_rates_df))
