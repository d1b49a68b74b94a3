"""Compute progress curves, throughput rates and stalls from metrics logs.

A *point* is a valid log line. A run's points are ordered by ``line_no``, even if their timestamps
are out of order. A *step* is the interval between two consecutive points.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.functions.times import (
    epoch_millis,
    interval_index,
    per_second,
    millis_between,
)
from pagewright.operators.ordered import Ordering, running_sum, segment_of
from pagewright.operators.throughput import finished_events
from pagewright.sources.logs import STATUS_OK, parse_log_lines

# A blocked loader logs nothing, so a gap of at least this length counts as a stall.
STALL_MS = 2_000

# Lookback for the smoothed rate, in points: about ten seconds of log output.
SMOOTHING_WINDOW_POINTS = 20

_TIMELINE_SEGMENT_MS = 15_000
_POINT_COLUMNS = ("line_no", "ts", "total_pages")


def line_ordering() -> Ordering:
    """Return the ordering of each run's points by line number."""
    return Ordering.by_position("run_id", "line_no")


def parse_log_points(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse valid log lines into ``(run_id, line_no, ts, total_pages)`` plus ``fields``."""
    parsed = parse_log_lines(lines, ("total_pages", *fields))
    return parsed.dropna(subset="ts").select("run_id", *_POINT_COLUMNS, *fields)


def progress_curve(points: DataFrame) -> DataFrame:
    """Add ``delta_pages``, the change since the previous point (from 0 for the first point)."""

    def build_delta(window: WindowSpec) -> dict[str, Column]:
        return {
            "delta_pages": F.col("total_pages")
            - F.lag("total_pages", 1, 0).over(window)
        }

    return line_ordering().look_back(
        points.select("run_id", *_POINT_COLUMNS), 1, build_delta
    )


def compute_log_steps(points: DataFrame) -> DataFrame:
    """Return each step's end point with its ``start`` point, ``gain`` and ``elapsed_ms``."""

    def get_previous_point(window: WindowSpec) -> dict[str, Column]:
        return {"start": F.lag(F.struct(*_POINT_COLUMNS)).over(window)}

    lagged = line_ordering().look_back(points, 1, get_previous_point)
    start = F.col("start")
    return lagged.where(start.isNotNull()).withColumns(
        {
            "gain": F.col("total_pages") - start["total_pages"],
            "elapsed_ms": millis_between(start["ts"], "ts"),
        }
    )


def summarize_logs(lines: DataFrame) -> DataFrame:
    """Summarize each run's line counts, first and last points, peak queue length and rate.

    ``pages_ps`` is the average rate between the first and last points, and is null unless the
    elapsed time is positive. Supports streaming input.
    """
    is_valid = F.col("status") == STATUS_OK
    valid_line_no = F.when(is_valid, F.col("line_no"))
    summary = (
        parse_log_lines(lines, ("total_pages", "queue_length"))
        .groupBy("run_id")
        .agg(
            F.count_if(is_valid).alias("n_points"),
            F.count_if(~is_valid).alias("bad_lines"),
            F.min_by("ts", valid_line_no).alias("first_ts"),
            F.max_by("ts", valid_line_no).alias("last_ts"),
            F.min_by("total_pages", valid_line_no).alias("first_pages"),
            F.max_by("total_pages", valid_line_no).alias("final_pages"),
            F.max("queue_length").alias("peak_queue"),
        )
    )
    delta_pages = F.col("final_pages") - F.col("first_pages")
    return summary.withColumn(
        "pages_ps", per_second(delta_pages, millis_between("first_ts", "last_ts"))
    )


def recompute_rates(
    lines: DataFrame, window_size: int = SMOOTHING_WINDOW_POINTS
) -> DataFrame:
    """Return each step's actual and smoothed rates alongside the logged rate.

    Some loaders underreport their rate but log correct totals. A recomputed rate is null if time
    did not advance or the counter decreased.
    """
    point = F.struct("ms", "total_pages")

    def get_lagged_points(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous": F.lag(point).over(window),
            "anchor": F.coalesce(
                F.lag(point, window_size).over(window),
                F.nth_value(point, 1).over(window),
            ),
        }

    def delta_since(baseline: str, column: str) -> Column:
        return F.col(column) - F.col(baseline)[column]

    def rate_since(baseline: str) -> Column:
        delta_pages = delta_since(baseline, "total_pages")
        return F.when(
            delta_pages >= 0, per_second(delta_pages, delta_since(baseline, "ms"))
        )

    points = parse_log_points(lines, "pages_ps").withColumn("ms", epoch_millis("ts"))
    lagged = line_ordering().look_back(points, window_size, get_lagged_points)
    return lagged.dropna(subset="previous").select(
        "run_id",
        "line_no",
        "ts",
        F.col("pages_ps").alias("logged_ps"),
        delta_since("previous", "total_pages").alias("gain"),
        delta_since("previous", "ms").alias("elapsed_ms"),
        rate_since("previous").alias("true_ps"),
        rate_since("anchor").alias("smooth_ps"),
    )


def find_stalls(points: DataFrame, stall_ms: int = STALL_MS) -> DataFrame:
    """Find consecutive idle steps (no progress or a log gap) that total at least ``stall_ms``."""
    is_idle = (F.col("gain") == 0) | (F.col("elapsed_ms") >= stall_ms)
    steps = (
        compute_log_steps(points)
        .where(F.col("elapsed_ms") > 0)
        .select(
            "run_id",
            "line_no",
            F.col("start.line_no").alias("start_line"),
            F.col("start.ts").alias("start_ts"),
            "gain",
            "elapsed_ms",
        )
    )
    # Gaps and islands: consecutive idle steps share the same running count of busy steps.
    labeled_steps = line_ordering().scan(
        steps, busy_before=running_sum((~is_idle).cast("long"))
    )
    return (
        labeled_steps.where(is_idle)
        .groupBy("run_id", "busy_before")
        .agg(
            F.min("start_line").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.min_by("start_ts", "start_line").alias("start_ts"),
            F.sum("elapsed_ms").alias("stalled_ms"),
            F.sum("gain").alias("pages_gained"),
        )
        .where(F.col("stalled_ms") >= stall_ms)
        .drop("busy_before")
    )


def compare_with_events(points: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each logged total with the row count of the run's events finished by that time.

    This as-of join is a running sum over a combined timeline of finished events and log
    timestamps. Each timestamp is looked up once per log segment (``stretch``), which avoids skew
    even when the log's clock is stuck.
    """
    segmented_points = storage.materialize(points).withColumn(
        "stretch", segment_of("line_no")
    )
    point_times = segmented_points.select(
        "run_id", "ts", "stretch", F.lit(0).alias("n_rows")
    )
    timeline = (
        finished_events(events)
        .withColumnRenamed("done_ts", "ts")
        .unionByName(point_times, allowMissingColumns=True)
        .groupBy("run_id", "ts", "stretch")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    # Events have a null stretch, which sorts first, so they count toward points at the same time.
    by_time = Ordering(
        ["run_id"], ["ts", "stretch"], interval_index("ts", _TIMELINE_SEGMENT_MS)
    )
    running_totals = by_time.scan(timeline, event_rows=running_sum("n_rows"))
    return segmented_points.join(running_totals, ["run_id", "ts", "stretch"]).select(
        *points.columns,
        "event_rows",
        (F.col("total_pages") - F.col("event_rows")).alias("difference"),
    )
