"""Stream deduplication that handles heavily duplicated and arbitrarily late rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.functions.times import interval_index

# State is evicted only if its key includes this column, which is added when lateness is set.
WATERMARK_COLUMN = "watermarked"


def deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each Arrow batch on ``keys``, as a step before ``dropDuplicates``.

    Unlike a batch query, a streaming query does no map-side deduplication before the shuffle, so
    all rows for a hot key would go to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return stream.mapInArrow(deduplicate, stream.schema)


def deduplicate_event_stream(
    stream: DataFrame,
    time_columns: Sequence[str],
    lateness: str | None = None,
    interval_ms: int = 1,
) -> DataFrame:
    """Deduplicate on ``event_id`` and return ``run_id``, ``n_rows`` and ``time_columns``.

    The first time column is the event time; rows where it is null are dropped. If ``lateness`` is
    set, state is evicted for intervals that far behind the newest one, and any further events in
    those intervals are dropped.
    """
    timestamped = stream.dropna(subset=time_columns[0]).fillna(0, ["n_rows"])
    projected = timestamped.select("event_id", "run_id", "n_rows", *time_columns)
    events = deduplicate_within_batches(projected, ["event_id"])
    keys = ["event_id"]
    if lateness:
        interval_start = F.timestamp_millis(
            interval_index(time_columns[0], interval_ms) * interval_ms
        )
        events = events.withColumn(WATERMARK_COLUMN, interval_start).withWatermark(
            WATERMARK_COLUMN, lateness
        )
        keys.append(WATERMARK_COLUMN)
    return events.dropDuplicates(keys).drop("event_id")
