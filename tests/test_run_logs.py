"""Tests for writing one metrics log per run and partitioning the logs across tasks on read."""

from datetime import timedelta

from pyspark.sql import functions as F

from pagewright.operators.throughput import sample_metrics
from pagewright.session import default_settings
from pagewright.sinks.logs import write_run_logs
from tests.support.builders import NOON
from tests.support.tables import create_df


def write_logs(spark, output_dir, events):
    return write_run_logs(
        sample_metrics(create_df(spark, "load_events", events)), f"{output_dir}/logs"
    )


def make_per_second_events(seconds_by_run: dict[int, int]) -> list[dict]:
    return [
        {
            "event_id": 10**6 * run_id + n,
            "run_id": run_id,
            "done_ts": NOON + timedelta(seconds=n),
        }
        for run_id, seconds in seconds_by_run.items()
        for n in range(seconds)
    ]


def count_lines_per_task(lines_df, max_partition_bytes: str) -> list[int]:
    with default_settings(
        lines_df.sparkSession,
        {"spark.sql.files.maxPartitionBytes": max_partition_bytes},
    ):
        counts_df = (
            lines_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        return [row["count"] for row in counts_df.collect()]


def test_short_logs_are_packed_into_tasks_by_file_count(spark, tmp_path, monkeypatch):
    events = make_per_second_events(dict.fromkeys(range(48), 2))
    assert count_lines_per_task(write_logs(spark, tmp_path, events), "8m") == [24] * 4

    monkeypatch.setattr("pagewright.sinks.logs.SHORT_LOGS_PER_TASK", 8)
    assert count_lines_per_task(write_logs(spark, tmp_path, events), "8m") == [16] * 6


def test_long_log_among_short_logs_is_split_across_tasks(spark, tmp_path):
    events = make_per_second_events(dict.fromkeys(range(60), 2) | {99: 5_000})
    counts = count_lines_per_task(write_logs(spark, tmp_path, events), "64k")
    assert sum(counts) == 5_120 and max(counts) < 700


def test_logging_handles_duplicate_and_incomplete_events_and_preserves_other_runs(
    spark, tmp_path
):
    assert write_logs(spark, tmp_path, []).collect() == []
    write_logs(spark, tmp_path, make_per_second_events({-7: 1, 1: 3}))

    complete_event = {
        "event_id": 1,
        "run_id": 1,
        "enqueued_ts": NOON,
        "done_ts": NOON,
        "n_rows": 5,
    }
    other_events = [
        complete_event | {"n_rows": 2},
        complete_event | {"event_id": 2, "done_ts": None},
        complete_event | {"event_id": 3, "n_rows": None},
        {"event_id": 4, "run_id": 2},
    ]
    lines = (
        write_logs(spark, tmp_path, [complete_event, complete_event, *other_events])
        .orderBy("run_id")
        .collect()
    )
    line_template = (
        f"[{NOON.isoformat()}.500Z] "
        '{"pages_ps":%s,"tot_ps":%s,"total_pages":%s,"cycle_pages":%s,"queue_length":%s}'
    )
    assert lines == [
        (-7, line_template % (0.0, "null", 0, 0, 0)),
        (1, line_template % (14.0, 14.0, 7, 7, 5)),
    ]
