"""Throughput, row count and queue metrics computed from load events.

An event is a batch of rows that was enqueued, dequeued by a worker and inserted; any of these
timestamps may be null. Events are pre-aggregated by run and interval, and windows are partitioned
by segment, so one very long run parallelizes as well as many short ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewright.functions.times import (
    from_epoch_millis,
    interval_index,
    per_second,
    millis_between,
)
from pagewright.operators.ordered import (
    Ordering,
    next_value,
    group_aggregate,
    running_max,
    running_sum,
    segment_of,
)
from pagewright.schemas import LONG, METRICS_SCHEMA, REPORT_INTERVAL_MS

# Above this many queued rows a loader stops reading until its writers catch up.
QUEUE_LIMIT = 10_000


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events, keeping only ``run_id`` and ``columns``. Null row counts become 0."""
    projected = events.fillna(0, ["n_rows"]).select("event_id", "run_id", *columns)
    return projected.distinct().drop("event_id")


def finished_events(events: DataFrame) -> DataFrame:
    """Return ``run_id``, ``done_ts`` and ``n_rows`` for each distinct finished event."""
    return deduplicate_events(events.dropna(subset="done_ts"), "done_ts", "n_rows")


def _queued_events(events: DataFrame, *columns: str) -> DataFrame:
    queued = events.dropna(subset="enqueued_ts")
    return deduplicate_events(queued, "enqueued_ts", "done_ts", "n_rows", *columns)


def interval_end(interval_ms: int) -> Column:
    """Return the exclusive end timestamp for the index in the ``interval`` column."""
    return from_epoch_millis((F.col("interval") + 1) * interval_ms)


def _interval_ordering() -> Ordering:
    return Ordering.by_position("run_id", "interval")


def _sum_where(condition: Column, value: Column | str) -> Column:
    value_col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value_col)), F.lit(0))


def _clamp_to_enqueued_ts(ts: Column) -> Column:
    return F.when(ts.isNotNull(), F.greatest("enqueued_ts", ts))


def count_rows(events: DataFrame) -> DataFrame:
    """Count the offered, inserted and lost rows of each run."""
    is_done = F.col("done_ts").isNotNull()
    return (
        deduplicate_events(events, "done_ts", "n_rows", "n_bytes")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_events"),
            F.sum("n_rows").alias("offered_rows"),
            _sum_where(is_done, "n_rows").alias("inserted_rows"),
            _sum_where(~is_done, "n_rows").alias("lost_rows"),
            _sum_where(is_done, "n_bytes").alias("inserted_bytes"),
        )
    )


def interval_rates(
    finished: DataFrame,
    interval_ms: int = REPORT_INTERVAL_MS,
    by: Sequence[str] = ("run_id",),
) -> DataFrame:
    """Compute the row count and rate of :func:`finished_events` for each non-empty interval."""
    start = F.window("done_ts", f"{interval_ms} milliseconds")["start"]
    return (
        finished.groupBy(*by, start.alias("interval_start"))
        .agg(F.sum("n_rows").alias("cycle_pages"))
        .withColumn("pages_ps", per_second("cycle_pages", F.lit(interval_ms)))
    )


def sample_metrics(
    events: DataFrame, interval_ms: int = REPORT_INTERVAL_MS
) -> DataFrame:
    """Compute each run's log metrics at the end ``ts`` of every interval with a finished event.

    ``tot_ps`` is the mean rate since the run's first row was enqueued, and ``queue_length`` counts
    the rows that were enqueued before ``ts`` but not finished by then. ``line_no`` numbers the
    run's ``n_lines`` samples from 1.
    """
    n_rows = F.col("n_rows")
    null_count = F.lit(None).cast(LONG)
    enqueued_ts = F.col("enqueued_ts")
    done_ts = F.col("done_ts")

    def build_delta(
        event_ts: Column, finished_rows: Column, queue_change: Column
    ) -> Column:
        interval = interval_index(event_ts, interval_ms).alias("interval")
        return F.struct(
            interval, finished_rows.alias("finished"), queue_change.alias("change")
        )

    n_queued = F.when(
        enqueued_ts.isNotNull() & (done_ts.isNull() | (done_ts > enqueued_ts)), n_rows
    ).otherwise(0)
    intervals = (
        deduplicate_events(events, "enqueued_ts", "done_ts", "n_rows")
        .select(
            "run_id",
            "enqueued_ts",
            F.inline(
                F.array(
                    build_delta(enqueued_ts, null_count, n_queued),
                    build_delta(done_ts, n_rows, -n_queued),
                )
            ),
        )
        .dropna(subset="interval")
        .groupBy("run_id", "interval")
        .agg(
            F.sum("finished").alias("cycle_pages"),
            F.sum("change").alias("change"),
            F.min("enqueued_ts").alias("offered"),
        )
    )
    is_sample = F.col("cycle_pages").isNotNull().cast(LONG)
    running_totals = _interval_ordering().scan(
        intervals,
        line_no=running_sum(is_sample),
        n_lines=group_aggregate(F.sum, is_sample),
        total_pages=running_sum(F.coalesce("cycle_pages", F.lit(0))),
        queue_length=running_sum("change"),
        first_offered=group_aggregate(F.min, "offered"),
    )
    ts = interval_end(interval_ms)
    rates = {
        "pages_ps": per_second("cycle_pages", F.lit(interval_ms)),
        "tot_ps": per_second("total_pages", millis_between("first_offered", ts)),
    }
    sampled = running_totals.dropna(subset="cycle_pages").withColumns(rates)
    return sampled.select(
        "run_id", ts.alias("ts"), *METRICS_SCHEMA.names, "line_no", "n_lines"
    )


def overall_rates(
    events: DataFrame, interval_ms: int = REPORT_INTERVAL_MS
) -> DataFrame:
    """Compute each run's running total and its mean rate since the first row was enqueued."""
    intervals = (
        deduplicate_events(events, "enqueued_ts", "done_ts", "n_rows")
        .groupBy("run_id", interval_index("done_ts", interval_ms).alias("interval"))
        .agg(
            _sum_where(F.col("done_ts").isNotNull(), "n_rows").alias("finished"),
            F.min("enqueued_ts").alias("offered"),
        )
    )
    running_totals = _interval_ordering().scan(
        intervals,
        total_pages=running_sum("finished"),
        first_offered=group_aggregate(F.min, "offered"),
    )
    end = interval_end(interval_ms)
    return running_totals.dropna(subset="interval").select(
        "run_id",
        end.alias("interval_end"),
        "total_pages",
        per_second("total_pages", millis_between("first_offered", end)).alias("tot_ps"),
    )


def _net_queue_changes(
    queued: DataFrame, dequeued_ts: Column, interval_ms: int
) -> DataFrame:
    """Compute rows enqueued minus rows dequeued at ``dequeued_ts``, per run and interval."""
    deltas = F.stack(
        F.lit(2),
        "enqueued_ts",
        "n_rows",
        _clamp_to_enqueued_ts(dequeued_ts),
        -F.col("n_rows"),
    ).alias("at", "change")
    return (
        queued.select("run_id", deltas)
        .dropna(subset="at")
        .groupBy("run_id", interval_index("at", interval_ms).alias("interval"))
        .agg(F.sum("change").alias("net"))
    )


def backlog_changes(queued: DataFrame, interval_ms: int) -> DataFrame:
    """Compute the ``net`` change in each run's unwritten rows for every active ``interval``."""
    return _net_queue_changes(queued, F.col("done_ts"), interval_ms)


def backlog_levels(changes: DataFrame) -> DataFrame:
    """Add the end-of-interval ``queue_length`` to the output of :func:`backlog_changes`."""
    return _interval_ordering().scan(changes, queue_length=running_sum("net"))


def backlog(events: DataFrame, interval_ms: int = REPORT_INTERVAL_MS) -> DataFrame:
    """Count each run's enqueued but unwritten rows at the end of every active interval."""
    levels = backlog_levels(backlog_changes(_queued_events(events), interval_ms))
    return levels.select(
        "run_id", interval_end(interval_ms).alias("interval_end"), "queue_length"
    )


def _pauses_by_segment(changes: DataFrame, limit: int) -> DataFrame:
    """Aggregate queue and pause metrics by run and ``segment``, reusing the existing partitioning.

    A pause that began in an earlier segment has a null start and lasts until ``continued_until``.
    """
    by_ms = _interval_ordering()
    levels = by_ms.scan(
        changes,
        keep_segments=True,
        level=running_sum("net"),
        next_ms=next_value("interval"),
    )
    ms = F.col("interval")
    level = F.col("level")
    start = F.col("pause_start")
    is_paused = level > limit
    starts_pause = is_paused & (level - F.col("net") <= limit)
    latest_start = running_max(F.when(starts_pause, ms)).within(by_ms.within_segment())
    end = F.coalesce("next_ms", ms)
    return (
        levels.withColumn("pause_start", latest_start)
        .groupBy("run_id", segment_of(ms).alias("segment"))
        .agg(
            F.max(level).alias("peak_queue"),
            F.count_if(starts_pause).alias("pauses"),
            _sum_where(is_paused, end - ms).alias("paused_ms"),
            F.max(F.when(is_paused, end - start).otherwise(0)).alias("longest_ms"),
            F.max(F.when(is_paused & start.isNull(), end)).alias("continued_until"),
            F.max(start).alias("last_start"),
            F.min(ms).alias("first_ms"),
            F.max(ms).alias("last_ms"),
        )
    )


def backpressure(events: DataFrame, limit: int = QUEUE_LIMIT) -> DataFrame:
    """Measure how often and how long each run's queue exceeded ``limit``, to the millisecond.

    Long pauses mean that the database was the bottleneck; no pauses mean that the reader was.
    """
    changes = _net_queue_changes(
        _queued_events(events, "taken_ts"), F.coalesce("taken_ts", "done_ts"), 1
    )
    segments = _pauses_by_segment(changes, limit)
    # Window partitions are small: each run has one row per segment (about a minute).
    run_window = Window.partitionBy("run_id").orderBy("segment")
    previous_start = running_max("last_start", include_row=False).within(run_window)
    return (
        segments.withColumn("continued_ms", F.col("continued_until") - previous_start)
        .groupBy("run_id")
        .agg(
            F.max("peak_queue").alias("peak_queue"),
            F.sum("pauses").alias("pauses"),
            F.sum("paused_ms").alias("paused_ms"),
            F.max(F.greatest("longest_ms", "continued_ms")).alias("longest_ms"),
            (F.max("last_ms") - F.min("first_ms")).alias("span_ms"),
        )
    )


def summarize_workers(events: DataFrame) -> DataFrame:
    """Compute each worker's share of its run's rows, busy time and number of unfinished batches."""
    taken_ts = F.col("taken_ts")
    done_ts = F.col("done_ts")
    workers = (
        deduplicate_events(
            events.dropna(subset="worker"), "worker", "taken_ts", "done_ts", "n_rows"
        )
        .groupBy("run_id", "worker")
        .agg(
            _sum_where(done_ts.isNotNull(), "n_rows").alias("inserted_rows"),
            _sum_where(done_ts >= taken_ts, millis_between(taken_ts, done_ts)).alias(
                "busy_ms"
            ),
            F.count_if(taken_ts.isNotNull() & done_ts.isNull()).alias("abandoned"),
            F.min(taken_ts).alias("first_taken"),
            F.max(done_ts).alias("last_done"),
        )
    )
    # Window partitions are small: each run has one row per worker.
    run_window = Window.partitionBy("run_id")
    run_ms = millis_between(
        F.min("first_taken").over(run_window), F.max("last_done").over(run_window)
    )
    return workers.select(
        "run_id",
        "worker",
        "inserted_rows",
        F.try_divide("inserted_rows", F.sum("inserted_rows").over(run_window)).alias(
            "row_share"
        ),
        "busy_ms",
        F.when(run_ms > 0, F.col("busy_ms") / run_ms).alias("utilization"),
        "abandoned",
    )
