"""Change point detection that splits each load's throughput curve into phases.

Each log is divided into segments of a few minutes, which are searched in parallel for change points
between any two steps. Similar phases are then merged across segment boundaries hierarchically:
first within groups of segments, then within groups of those, and so on. This detects short stalls
in logs of any length, and no task holds more of a run than its phases.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewright.functions.times import epoch_millis, from_epoch_millis, per_second
from pagewright.operators.ordered import row_number
from pagewright.operators.progress import line_ordering, compute_log_steps
from pagewright.schemas import INT, LONG, struct_of
from pagewright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A segment has 2**9 steps. Phases are merged across 2**12 segments, then 2**24, then all of them.
_SEGMENT_BITS = 9
_MERGE_LEVEL_BITS = (12, 12, 63)

# Relative tolerance for similar rates, and the stall threshold as a fraction of the baseline rate.
STEADY_TOLERANCE = 0.2
STALL_RATE_RATIO = 0.1

# Minimum phase duration. Shorter dips are treated as noise.
MIN_PHASE_MS = 2_000

# Median absolute difference of two samples from a normal distribution, in standard deviations.
_MEDIAN_ABS_DIFF_PER_SIGMA = 0.954

# A new phase must reduce the cost by this factor times the noise variance times ln(step count).
_CHANGE_POINT_PENALTY = 4.0

_FIRST_VALUES = ("first_line", "start_ms")
_LAST_VALUES = ("last_line", "end_ms")
_SUM_COLUMNS = ("duration_ms", "pages_gained")
_SPAN_SCHEMA = struct_of(
    **dict.fromkeys(_FIRST_VALUES + _LAST_VALUES + _SUM_COLUMNS, LONG)
)
_PHASE_SCHEMA = struct_of(struct_of(run_id=LONG, part=LONG, phase=INT), _SPAN_SCHEMA)


def _optimal_boundaries(
    cum_pages: np.ndarray, cum_ms: np.ndarray, penalty: float
) -> list[int]:
    """Return the boundaries that optimally split a cumulative curve into constant-rate intervals.

    This minimizes the time-weighted squared error of the rates plus a penalty for each interval.
    """
    cost = np.zeros(len(cum_ms))
    last_start = np.zeros(len(cum_ms), dtype=int)
    for end in range(1, len(cost)):
        page_deltas = cum_pages[end] - cum_pages[:end]
        candidate_costs = cost[:end] - page_deltas * page_deltas / (
            cum_ms[end] - cum_ms[:end]
        )
        last_start[end] = candidate_costs.argmin()
        cost[end] = candidate_costs[last_start[end]] + penalty

    boundaries = [len(cost) - 1]
    while boundaries[-1]:
        boundaries.append(int(last_start[boundaries[-1]]))
    return boundaries[::-1]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0.0], np.cumsum(values, dtype=float)])


def _merge_segments(
    pages: np.ndarray, millis: np.ndarray, boundaries: list[int], whole: bool
) -> list[int]:
    """Merge adjacent intervals with similar rates, and short ones into the most similar neighbour.

    Unless the spans cover a ``whole`` run, the first and last intervals are exempt from the minimum
    duration because they may continue in an adjacent segment.
    """
    cum_pages = _prefix_sums(pages)
    cum_ms = _prefix_sums(millis)
    while len(boundaries) > 2:
        durations = np.diff(cum_ms[boundaries])
        rates = np.diff(cum_pages[boundaries]) / durations
        max_rates = np.maximum(rates[:-1], rates[1:])
        relative_changes = np.abs(np.diff(rates)) / np.where(
            max_rates > 0, max_rates, 1
        )
        is_short = durations < MIN_PHASE_MS
        is_short[[0, -1]] &= whole
        removable = (
            (relative_changes <= STEADY_TOLERANCE) | is_short[:-1] | is_short[1:]
        )
        if not removable.any():
            break
        del boundaries[1 + np.where(removable, relative_changes, np.inf).argmin()]
    return boundaries


def _detect_change_points(pages: np.ndarray, millis: np.ndarray) -> list[int]:
    """Return phase boundaries at rate changes that are both statistically significant and large.

    Noise is estimated from adjacent steps, so the estimate is robust to a few change points.
    """
    if len(pages) < 2 or not pages.any():
        return [0, len(pages)]
    noise_std = np.median(np.abs(np.diff(pages / millis))) / _MEDIAN_ABS_DIFF_PER_SIGMA
    penalty = (
        _CHANGE_POINT_PENALTY * noise_std**2 * np.median(millis) * np.log(len(pages))
    )
    boundaries = _optimal_boundaries(_prefix_sums(pages), _prefix_sums(millis), penalty)
    return _merge_segments(pages, millis, boundaries, whole=False)


def _regroup_spans(
    spans: DataFrame,
    bits: int,
    find_boundaries: Callable[[np.ndarray, np.ndarray], list[int]],
) -> DataFrame:
    """Combine every ``2 ** bits`` parts of a run and aggregate spans between new boundaries."""

    def aggregate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_spans = batch["spans"].flatten()
            columns = {
                name: flat_spans.field(name).to_numpy() for name in _SPAN_SCHEMA.names
            }
            pages, millis = columns["pages_gained"], columns["duration_ms"]
            phases = [
                (row, phase_no, low + start, low + end - 1)
                for row, (low, high) in enumerate(
                    pairwise(batch["spans"].offsets.to_pylist())
                )
                for phase_no, (start, end) in enumerate(
                    pairwise(find_boundaries(pages[low:high], millis[low:high])),
                    start=1,
                )
            ]
            rows, phase_nos, first_indices, last_indices = np.array(phases).T
            yield pa.record_batch(
                [
                    batch["run_id"].take(rows),
                    batch["part"].take(rows),
                    phase_nos.astype(np.int32),
                ]
                + [columns[name][first_indices] for name in _FIRST_VALUES]
                + [columns[name][last_indices] for name in _LAST_VALUES]
                + [
                    np.add.reduceat(columns[name], first_indices)
                    for name in _SUM_COLUMNS
                ],
                _PHASE_SCHEMA.names,
            )

    parts = spans.groupBy("run_id", F.shiftright("part", bits).alias("part"))
    collected = parts.agg(
        F.sort_array(F.collect_list(F.struct(*_SPAN_SCHEMA.names))).alias("spans")
    )
    return collected.mapInArrow(aggregate_spans, _PHASE_SCHEMA)


def _make_segment_merger(whole: bool) -> Callable[[np.ndarray, np.ndarray], list[int]]:
    return lambda pages, millis: _merge_segments(
        pages, millis, list(range(len(pages) + 1)), whole
    )


def _step_spans(points: DataFrame) -> DataFrame:
    """Convert each valid log step to a span with its own ``part`` number."""
    valid_steps = compute_log_steps(points).where(
        (F.col("elapsed_ms") > 0) & (F.col("gain") >= 0)
    )
    steps = valid_steps.select(
        "run_id",
        "line_no",
        F.col("start.line_no").alias("first_line"),
        epoch_millis("ts").alias("end_ms"),
        F.col("elapsed_ms").alias("duration_ms"),
        F.col("gain").alias("pages_gained"),
    )
    return (
        line_ordering()
        .scan(steps, number=row_number())
        .withColumns(
            {
                "part": F.col("number") - 1,
                "last_line": F.col("line_no"),
                "start_ms": F.col("end_ms") - F.col("duration_ms"),
            }
        )
    )


def find_phases(points: DataFrame) -> DataFrame:
    """Return one row per run and phase, with its line and time range, pages, rate and ``kind``.

    The baseline is the rate of the run's longest phase with a positive rate. Relative to it, a
    phase is ``steady``, a ``surge``, a ``stall``, a ``warm_up`` before the run first reaches the
    baseline, or a ``slowdown`` afterwards. Steps where time or the counter decreased are excluded.
    """
    phases = _regroup_spans(_step_spans(points), _SEGMENT_BITS, _detect_change_points)
    for bits in _MERGE_LEVEL_BITS:
        phases = _regroup_spans(
            phases, bits, _make_segment_merger(whole=bits == _MERGE_LEVEL_BITS[-1])
        )
    run_window = Window.partitionBy("run_id")
    rate = F.col("pages_ps")
    relative_rate = F.col("relative_rate")
    baseline_priority = F.struct(rate > 0, "duration_ms", -F.col("phase"))
    with_rates = phases.withColumn(
        "pages_ps", per_second("pages_gained", "duration_ms")
    ).withColumn(
        "relative_rate",
        F.try_divide(rate, F.max_by(rate, baseline_priority).over(run_window)),
    )
    warm_up_end = F.min(
        F.when(relative_rate >= 1 - STEADY_TOLERANCE, F.col("phase"))
    ).over(run_window)
    kind = (
        F.when((rate == 0) | (relative_rate < STALL_RATE_RATIO), "stall")
        .when(relative_rate > 1 + STEADY_TOLERANCE, "surge")
        .when(relative_rate >= 1 - STEADY_TOLERANCE, "steady")
        .when(F.col("phase") < warm_up_end, "warm_up")
        .otherwise("slowdown")
    )
    return with_rates.select(
        "run_id",
        "phase",
        kind.alias("kind"),
        "first_line",
        "last_line",
        from_epoch_millis("start_ms").alias("start_ts"),
        from_epoch_millis("end_ms").alias("end_ts"),
        "duration_ms",
        "pages_gained",
        "pages_ps",
        "relative_rate",
    )
