"""Sessionize each run's insert events by inactivity gap.

``session_window`` merges all of a run's events in one task. This module merges partial sessions by
segment instead. Existing sessions are valid input too, so late events can be added at any time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.functions.times import epoch_micros, interval_index
from pagewright.operators.ordered import Ordering, running_max, segment_of

SESSION_GAP_MS = 2_000


def events_to_sessions(finished_events: DataFrame) -> DataFrame:
    """Convert deduplicated finished events to single-event sessions."""
    return finished_events.select(
        "run_id",
        F.col("done_ts").alias("first_ts"),
        F.col("done_ts").alias("last_ts"),
        F.lit(1).cast("long").alias("n_events"),
        "n_rows",
    )


def merge_sessions(sessions: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Merge sessions of the same run that overlap or are at most ``gap_ms`` apart."""
    aggregates = (
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_events").alias("n_events"),
        F.sum("n_rows").alias("n_rows"),
    )
    # Pre-aggregate: sessions that start in the same bucket of width gap_ms always merge.
    bucket = interval_index("first_ts", gap_ms)
    bucketed = (
        sessions.groupBy("run_id", bucket.alias("cell")).agg(*aggregates).drop("cell")
    )

    by_start = Ordering(["run_id"], ["first_ts"], segment_of(bucket))
    with_previous_end = by_start.scan(
        bucketed, reached=running_max("last_ts", include_row=False)
    )
    is_within_gap = epoch_micros("first_ts") - epoch_micros("reached") <= gap_ms * 1000
    session_start = F.when(is_within_gap, None).otherwise(F.col("first_ts"))
    with_session_id = by_start.scan(
        with_previous_end, session=running_max(session_start)
    )
    return with_session_id.groupBy("run_id", "session").agg(*aggregates).drop("session")
