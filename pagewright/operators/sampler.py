"""Downsample page counters to progress reports separated by a minimum time gap.

A reading is selected as a *sample* if it is at least ``gap_ms`` after the previous sample. Each
sample depends on all earlier ones, so this cannot be expressed as a window function. To avoid
processing a long job in a single task, sampling runs in three steps:

1. Split the readings into time segments. For each possible entry (first sample) of a segment,
   compute its exit (last sample). The result is small: only readings within one gap of the segment
   start can be entries, and different entries quickly converge on the same sample.
2. Scan only these entry/exit pairs sequentially to resolve each segment's actual entry.
3. Select the samples of all segments in parallel.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pagewright.functions.times import epoch_millis, per_second
from pagewright.schemas import LONG, TIME, struct_of
from pagewright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# How often a conversion reports its progress.
CONVERSION_GAP_MS = 10_000

# A segment spans 2**20 ms (about 17 minutes) and holds at most one reading per millisecond.
_SEGMENT_BITS = 20

_SEGMENT_SCHEMA = struct_of(job_id=LONG, segment=LONG)
_EXIT_SCHEMA = struct_of(
    _SEGMENT_SCHEMA, first_ms=LONG, latest_entry_ms=LONG, exit_ms=LONG, exit_pages=LONG
)
_PREVIOUS_SAMPLE_SCHEMA = struct_of(
    origin_ms=LONG, previous_ms=LONG, previous_pages=LONG
)
_ENTRY_SCHEMA = struct_of(_SEGMENT_SCHEMA, _PREVIOUS_SAMPLE_SCHEMA)

# A sample, the time of its job's first sample, and the previous sample (null for the first).
SAMPLE_SCHEMA = struct_of(
    struct_of(job_id=LONG, ts=TIME, total_pages=LONG), _PREVIOUS_SAMPLE_SCHEMA
)


class _ReadingBatch:
    """Flattened readings of a batch of segments, each linked to the sample that would follow it."""

    def __init__(self, segments: pa.RecordBatch, gap_ms: int) -> None:
        reading_lists = segments["readings"]
        self.rows = reading_lists.flatten()
        self.ms = self.rows.field("ms").to_numpy()
        self.pages = self.rows.field("total_pages").to_numpy()
        sizes = reading_lists.value_lengths().to_numpy()
        self.owner = np.repeat(np.arange(len(sizes)), sizes)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self._positions = self._position(self.owner, self.ms)
        self.following = self.first_from(self.owner, self.ms + gap_ms)

    def _position(self, segment_idx: np.ndarray, ms: np.ndarray) -> np.ndarray:
        offset = np.clip(ms - self.ms[self.starts[segment_idx]], 0, 2**_SEGMENT_BITS)
        return (segment_idx << _SEGMENT_BITS) + offset

    def first_from(self, segment_idx: np.ndarray, ms: np.ndarray) -> np.ndarray:
        """Return the index of each segment's first reading at or after ``ms``, or -1 if none."""
        index = np.searchsorted(self._positions, self._position(segment_idx, ms))
        return np.where(index < self.ends[segment_idx], index, -1)


def _find_segment_exits(
    batches: Iterator[pa.RecordBatch], gap_ms: int
) -> Iterator[pa.RecordBatch]:
    """Yield each possible exit of a segment with the latest entry that leads to it."""
    for segments in batches:
        readings = _ReadingBatch(segments, gap_ms)
        index = np.arange(len(readings.ms))
        exits = np.where(readings.following < 0, index, readings.following)
        while not np.array_equal(exits, next_exits := exits[exits]):
            exits = next_exits

        last_entry = readings.following[readings.starts][readings.owner]
        entries = index[(last_entry < 0) | (index <= last_entry)]
        entries = entries[np.diff(exits[entries], append=-1) != 0]
        segment_idx = readings.owner[entries]
        exit_idx = exits[entries]
        yield pa.record_batch(
            [
                *segments.select(_SEGMENT_SCHEMA.names).take(segment_idx).columns,
                readings.ms[readings.starts[segment_idx]],
                readings.ms[entries],
                readings.ms[exit_idx],
                readings.pages[exit_idx],
            ],
            _EXIT_SCHEMA.names,
        )


def _find_segment_entries(
    batches: Iterator[pa.RecordBatch], gap_ms: int
) -> Iterator[pa.RecordBatch]:
    """Scan exits in job and time order, yielding the sample preceding each segment with samples."""
    current_job_id, state = None, {}
    for batch in batches:
        entries = []
        for candidate in batch.to_pylist():
            if candidate["job_id"] != current_job_id:
                current_job_id = candidate["job_id"]
                state = {"origin_ms": candidate["first_ms"]}
            elif candidate["latest_entry_ms"] < state["previous_ms"] + gap_ms:
                continue
            entries.append(candidate | state)
            state |= {
                "previous_ms": candidate["exit_ms"],
                "previous_pages": candidate["exit_pages"],
            }
        yield pa.RecordBatch.from_pylist(entries, to_arrow_schema(_ENTRY_SCHEMA))


def _sample_segments(
    batches: Iterator[pa.RecordBatch], gap_ms: int
) -> Iterator[pa.RecordBatch]:
    """Yield the samples of each segment, given the sample that precedes it."""
    for segments in batches:
        readings = _ReadingBatch(segments, gap_ms)
        is_first_segment = (
            segments["previous_ms"].is_null().to_numpy(zero_copy_only=False)
        )
        due_ms = segments["previous_ms"].fill_null(0).to_numpy() + gap_ms
        entry_idx = readings.first_from(np.arange(len(segments)), due_ms)

        steps = [np.where(is_first_segment, readings.starts, entry_idx)]
        while len(steps[-1]):
            next_idx = readings.following[steps[-1]]
            steps.append(next_idx[next_idx >= 0])
        sample_idx = np.sort(np.concatenate(steps))

        segment_idx = readings.owner[sample_idx]
        is_first_in_segment = np.diff(segment_idx, prepend=-1) != 0

        def lag_values(name: str, values: np.ndarray) -> pa.Array:
            boundary_values = segments[name].take(segment_idx)
            return pc.if_else(
                is_first_in_segment, boundary_values, np.roll(values[sample_idx], 1)
            )

        yield pa.record_batch(
            [
                segments["job_id"].take(segment_idx),
                readings.rows.field("ts").take(sample_idx),
                readings.pages[sample_idx],
                segments["origin_ms"].take(segment_idx),
                lag_values("previous_ms", readings.ms),
                lag_values("previous_pages", readings.pages),
            ],
            SAMPLE_SCHEMA.names,
        )


def select_samples(readings: DataFrame, gap_ms: int) -> DataFrame:
    """Select samples from ``(job_id, ts, total_pages)`` readings, regardless of input order.

    Readings with nulls are dropped. Timestamp ties are resolved by keeping the highest total.
    """
    if gap_ms < 1:
        raise ValueError("The gap must be at least one millisecond")
    # Gaps are whole milliseconds, so only the earliest reading in each millisecond can be sampled.
    earliest = F.min(F.struct("ts", F.bitwise_not("total_pages").alias("falling")))
    reading = F.struct(
        "ms", "first.ts", F.bitwise_not("first.falling").alias("total_pages")
    )
    segments = (
        readings.dropna(subset=["job_id", "ts", "total_pages"])
        .groupBy("job_id", epoch_millis("ts").alias("ms"))
        .agg(earliest.alias("first"))
        .groupBy("job_id", F.shiftright("ms", _SEGMENT_BITS).alias("segment"))
        .agg(F.sort_array(F.collect_list(reading)).alias("readings"))
        # The join below would infer this filter on one branch only, preventing exchange reuse.
        .where(F.col("job_id").isNotNull() & F.col("segment").isNotNull())
    )
    entries = (
        segments.mapInArrow(partial(_find_segment_exits, gap_ms=gap_ms), _EXIT_SCHEMA)
        .repartition("job_id")
        .sortWithinPartitions("job_id", "latest_entry_ms")
        .mapInArrow(partial(_find_segment_entries, gap_ms=gap_ms), _ENTRY_SCHEMA)
    )
    joined = segments.join(entries.hint("merge"), _SEGMENT_SCHEMA.names)
    return joined.mapInArrow(partial(_sample_segments, gap_ms=gap_ms), SAMPLE_SCHEMA)


def samples_to_reports(samples: DataFrame) -> DataFrame:
    """Compute rates since the previous and the first sample, dropping each job's first sample."""
    ms = epoch_millis("ts")
    page_delta = F.col("total_pages") - F.col("previous_pages")
    return samples.dropna(subset="previous_ms").select(
        "job_id",
        "ts",
        "total_pages",
        page_delta.alias("cycle_pages"),
        per_second(page_delta, ms - F.col("previous_ms")).alias("pages_ps"),
        per_second("total_pages", ms - F.col("origin_ms")).alias("tot_ps"),
    )


def downsample_readings(
    readings: DataFrame, gap_ms: int = CONVERSION_GAP_MS
) -> DataFrame:
    """Downsample raw counters to progress reports at least ``gap_ms`` apart."""
    return samples_to_reports(select_samples(readings, gap_ms))
