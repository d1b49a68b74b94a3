"""Tests for streaming jobs with multiple micro-batches, out-of-order data, restarts and replays."""

import os
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from pagewright.operators.sampler import downsample_readings
from pagewright.queries import blocks, events, logs, revisions
from pagewright.sinks.database import embedded_database, temporary_table
from pagewright.sources.tables import read_table, stream_table
from pagewright.streaming.ingest import (
    BlockImporter,
    DumpConverter,
    ImportLedger,
    RevisionUpserter,
)
from pagewright.streaming.monitors import (
    BacklogAlerter,
    SessionTracker,
    RunStatusMonitor,
    ThroughputMonitor,
)
from pagewright.streaming.sampler import CounterSampler
from tests.support import by_hand
from tests.support.builders import NOON
from tests.support.tables import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    collect_rows,
)


@dataclass
class StreamFileFeeder:
    """Feeds table rows, one Parquet file at a time, to streaming jobs that share a directory."""

    spark: SparkSession
    root: Path
    delivered: int = 0

    def deliver(self, table_name, rows, job_class, *job_args):
        """Write one source file, then start a new job instance to process all available input."""
        (source_dir := self.root / f"{table_name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            create_arrow_table(table_name, rows),
            source_dir / f"{self.delivered}.parquet",
        )
        self.delivered += 1
        job = job_class(self.spark, str(self.root / "job"), *job_args)
        return job.catch_up(stream_table(self.spark, str(self.root), table_name))

    def crash_before_commit(self):
        """Simulate a crash after the last batch wrote its output but before it was committed."""
        for commit_file in (self.root / "job/checkpoint/commits").glob(
            f"*{self.delivered - 1}*"
        ):
            commit_file.unlink()

    def in_three_parts(self, table_name, rows, job_class, *job_args):
        batch_size = len(rows) // 3
        self.deliver(table_name, rows[:batch_size], job_class, *job_args)
        self.deliver(
            table_name, rows[batch_size : 2 * batch_size], job_class, *job_args
        )
        self.crash_before_commit()
        return self.deliver(table_name, rows[2 * batch_size :], job_class, *job_args)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamFileFeeder(spark, tmp_path)


@pytest.fixture
def table(spark):
    with temporary_table(embedded_database(spark)) as empty_table:
        yield empty_table


@pytest.mark.parametrize(
    ("job_class", "name", "sql"),
    [
        (ThroughputMonitor, "load_events", events.STREAM_THROUGHPUT_SQL),
        (BacklogAlerter, "load_events", events.STREAM_BACKLOG_ALERTS_SQL),
        (SessionTracker, "load_events", events.STREAM_LOAD_SESSIONS_SQL),
        (CounterSampler, "counter_readings", events.STREAM_SAMPLER_SQL),
        (RevisionUpserter, "page_revisions", revisions.STREAM_UPSERT_SQL),
    ],
    ids=["rates", "alerts", "sessions", "sampler", "revisions"],
)
def test_batches_and_restarts_do_not_change_the_result(
    feed, tables, job_class, name, sql
):
    assert_same_rows(
        feed.in_three_parts(name, tables.rows(name), job_class).result(),
        tables.sql(sql),
    )


def test_run_status_monitor_matches_reference_sql(spark, feed, tables):
    runs_df = read_table(spark, tables.path, "load_runs")
    job = feed.in_three_parts(
        "log_lines", tables.rows("log_lines"), RunStatusMonitor, runs_df
    )
    assert_same_rows(job.result(), tables.sql(logs.STREAM_LOG_STATUS_SQL))


def test_conversion_writes_each_fragment_exactly_once(feed, tables):
    fragments = tables.rows("dump_fragments")
    pages = by_hand.parse_dump_pages(fragments)
    job = feed.in_three_parts("dump_fragments", fragments, DumpConverter)
    assert_same_rows(
        job.result(), (p.place | p.flat_row() for p in pages if p.is_staged)
    )
    assert job.set_aside().count() == sum(not page.is_staged for page in pages)


def test_ledger_tracks_imports_across_batch_replay(spark, feed, tables):
    files = tables.rows("block_files")
    ledger = ImportLedger(spark, str(feed.root / "ledger"))
    ledger.catch_up(feed.deliver("block_files", files[::2], BlockImporter).imported())
    feed.crash_before_commit()
    ledger.catch_up(feed.deliver("block_files", files[1::2], BlockImporter).imported())
    assert_same_rows(ledger.result(), blocks.stream_block_import(spark, tables.path))


def test_late_event_merges_two_sessions(feed):
    def make_completed_event(second):
        return {
            "event_id": second,
            "run_id": 1,
            "done_ts": NOON + timedelta(seconds=second),
            "n_rows": 5,
        }

    initial_job = feed.deliver(
        "load_events",
        [make_completed_event(0), make_completed_event(4)],
        SessionTracker,
    )
    assert initial_job.result().count() == 2
    (session,) = collect_rows(
        feed.deliver(
            "load_events",
            [make_completed_event(2), make_completed_event(4)],
            SessionTracker,
        ).result()
    )
    assert (session["first_ts"], session["n_events"], session["n_rows"]) == (
        NOON,
        3,
        15,
    )


@pytest.mark.parametrize(
    "job_class", [ThroughputMonitor, BacklogAlerter, SessionTracker]
)
def test_watermark_evicts_state_and_drops_only_older_events(spark, feed, job_class):
    def make_event(minute):
        ts = NOON + timedelta(minutes=minute)
        timestamps = {"enqueued_ts": ts, "done_ts": ts + timedelta(seconds=10)}
        return {"event_id": minute, "run_id": 1, "n_rows": 20_000} | timestamps

    make_watermarked_job = partial(job_class, lateness="10 minutes")
    event_without_ts = {"event_id": -1, "run_id": 1}
    feed.deliver(
        "load_events",
        [make_event(0), make_event(60), event_without_ts],
        make_watermarked_job,
    )
    job = feed.deliver(
        "load_events",
        [make_event(0), make_event(1), make_event(55), make_event(60)],
        make_watermarked_job,
    )
    assert job.result().count() == 3
    assert spark.read.format("statestore").load(f"{job.folder}/checkpoint").count() == 2


def test_late_correction_retracts_alert(feed):
    pending_event = {"event_id": 1, "run_id": 1, "enqueued_ts": NOON, "n_rows": 10_001}
    correction = pending_event | {
        "event_id": 2,
        "enqueued_ts": NOON - timedelta(hours=1),
        "n_rows": -1,
    }
    assert (
        feed.deliver("load_events", [pending_event], BacklogAlerter).result().count()
        == 1
    )
    assert (
        feed.deliver("load_events", [correction], BacklogAlerter).result().count() == 0
    )


def test_sampler_resumes_from_last_sample_for_in_order_readings(spark, feed):
    readings = [
        {"job_id": 1, "ts": NOON + timedelta(milliseconds=ms), "total_pages": total}
        for ms, total in {0: 0, 400: 5, 600: 9, 1000: 12, 1100: 22}.items()
    ]
    assert (
        feed.deliver("counter_readings", readings[:4], CounterSampler).result().count()
        == 1
    )
    samples_df = feed.deliver("counter_readings", readings[4:], CounterSampler).result()
    totals_and_rates = [row[2:] for row in samples_df.orderBy("ts").collect()]
    assert totals_and_rates == [(9, 9, 15, 15), (22, 13, 26, 20)]
    assert_same_rows(
        samples_df,
        downsample_readings(create_df(spark, "counter_readings", readings), 500),
    )
