"""Streaming monitors for running loads.

Events are deduplicated and late events are fully processed, so each monitor converges to the result
of its batch operator regardless of arrival order. Each batch commits only the rows it changed.

This requires state for every event ever seen. To bound the state of a long-running monitor, set
``lateness``, such as ``"1 day"``. Older state is then evicted and events behind the watermark are
dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pagewright.operators import throughput
from pagewright.operators.joins import broadcast_or_salted_join
from pagewright.operators.progress import summarize_logs
from pagewright.operators.sessions import (
    SESSION_GAP_MS,
    events_to_sessions,
    merge_sessions,
)
from pagewright.schemas import DELETE, DOUBLE, LONG, REPORT_INTERVAL_MS, TIME, struct_of
from pagewright.streaming.job import StreamJob
from pagewright.streaming.repeats import WATERMARK_COLUMN, deduplicate_event_stream

ALERT_INTERVAL_MS = 10_000

_RATE_SCHEMA = struct_of(
    run_id=LONG, interval_start=TIME, cycle_pages=LONG, pages_ps=DOUBLE
)
_BACKLOG_LEVEL_SCHEMA = struct_of(
    run_id=LONG, interval=LONG, net=LONG, queue_length=LONG
)
_ALERT_SCHEMA = struct_of(run_id=LONG, interval_end=TIME, queue_length=LONG)
_SESSION_SCHEMA = struct_of(
    run_id=LONG, first_ts=TIME, last_ts=TIME, n_events=LONG, n_rows=LONG
)
_STATUS_SCHEMA = struct_of(
    run_id=LONG,
    n_points=LONG,
    bad_lines=LONG,
    last_ts=TIME,
    total_pages=LONG,
    pages_ps=DOUBLE,
    remaining_pages=LONG,
    eta_s=DOUBLE,
)


class ThroughputMonitor(StreamJob):
    """Publishes each run's throughput per interval. A late event updates its own interval."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval_ms: int = REPORT_INTERVAL_MS,
        lateness: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.interval_ms = interval_ms
        self.lateness = lateness
        self._rates = self._table("rates", _RATE_SCHEMA, ["run_id", "interval_start"])

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        completed_events = deduplicate_event_stream(
            stream, ["done_ts"], self.lateness, self.interval_ms
        )
        group_keys = ["run_id", WATERMARK_COLUMN] if self.lateness else ["run_id"]
        rates = throughput.interval_rates(
            completed_events, self.interval_ms, group_keys
        ).select(*_RATE_SCHEMA.names)
        return rates.writeStream.outputMode("update").foreachBatch(self._rates.apply)

    def result(self) -> DataFrame:
        return self._rates.read()


class RunStatusMonitor(StreamJob):
    """Tracks each run's progress from log lines, and its ETA from planned pages in ``register``."""

    def __init__(self, spark: SparkSession, folder: str, register: DataFrame) -> None:
        super().__init__(spark, folder)
        self.register = register
        self._board = self._table("status", _STATUS_SCHEMA, ["run_id"])

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        remaining = F.col("planned_pages") - F.col("total_pages")
        rate = F.col("pages_ps")
        run_status = (
            summarize_logs(stream)
            .withColumnRenamed("final_pages", "total_pages")
            .join(self.register.select("run_id", "planned_pages"), "run_id", "left")
            .withColumn(
                "remaining_pages", F.when(remaining < 0, 0).otherwise(remaining)
            )
            .withColumn("eta_s", F.when(rate > 0, F.col("remaining_pages") / rate))
            .select(*_STATUS_SCHEMA.names)
        )
        return run_status.writeStream.outputMode("update").foreachBatch(
            self._board.apply
        )

    def result(self) -> DataFrame:
        return self._board.read()


class BacklogAlerter(StreamJob):
    """Maintains an alert for each interval that ends with a backlog of more than ``limit`` rows.

    A late event shifts all later backlog levels of its run, so it may insert, update or delete
    alerts. Levels are recomputed from the earliest changed interval without rereading events.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limit: int = throughput.QUEUE_LIMIT,
        interval_ms: int = ALERT_INTERVAL_MS,
        lateness: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.limit = limit
        self.interval_ms = interval_ms
        self.lateness = lateness
        self._levels = self._table(
            "levels", _BACKLOG_LEVEL_SCHEMA, ["run_id", "interval"]
        )
        self._alerts = self._table("alerts", _ALERT_SCHEMA, ["run_id", "interval_end"])

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        enqueued_events = deduplicate_event_stream(
            stream, ["enqueued_ts", "done_ts"], self.lateness
        )
        return enqueued_events.writeStream.foreachBatch(self._update)

    def _update(self, new_events: DataFrame, batch_id: int) -> None:
        new_changes, _ = self._hold(
            throughput.backlog_changes(new_events, self.interval_ms), "changes"
        )
        affected_runs = new_changes.groupBy("run_id").agg(
            F.min("interval").alias("since")
        )
        stored_levels = self._levels.read(before=batch_id)
        stored_levels = broadcast_or_salted_join(
            stored_levels, *self._hold(affected_runs, "runs"), "run_id", ["interval"]
        )
        is_unaffected = F.col("interval") < F.col("since")
        # A run's last unaffected level is the sum of all earlier changes, so use it as a baseline.
        last_level = F.max_by("queue_length", "interval")
        baseline = stored_levels.where(is_unaffected).groupBy("run_id")
        baseline = baseline.agg(F.max("interval"), last_level, last_level).toDF(
            *_BACKLOG_LEVEL_SCHEMA.names
        )
        changes = (
            baseline.union(
                stored_levels.where(~is_unaffected).select(*_BACKLOG_LEVEL_SCHEMA.names)
            )
            .withColumns({"old_net": F.col("net"), "old_length": F.col("queue_length")})
            .unionByName(new_changes, allowMissingColumns=True)
            .groupBy("run_id", "interval")
            .agg(
                *(F.sum(name).alias(name) for name in ("net", "old_net", "old_length"))
            )
        )
        length = F.col("queue_length")
        old_length = F.col("old_length")
        is_unchanged = length.eqNullSafe(old_length) & F.col("net").eqNullSafe(
            F.col("old_net")
        )
        levels = self._levels.apply(
            throughput.backlog_levels(changes).where(~is_unchanged), batch_id
        )

        alerts = levels.where(F.greatest(length, old_length) > self.limit).select(
            "run_id",
            throughput.interval_end(self.interval_ms).alias("interval_end"),
            length,
            F.when(length <= self.limit, DELETE).alias("change"),
        )
        self._alerts.apply(alerts, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()


class SessionTracker(StreamJob):
    """Sessionizes each run's insert events. A late event may extend a session or merge two."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_ms: int = SESSION_GAP_MS,
        lateness: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.gap_ms = gap_ms
        self.lateness = lateness
        self._sessions = self._table(
            "sessions", _SESSION_SCHEMA, ["run_id", "first_ts"]
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        completed_events = deduplicate_event_stream(stream, ["done_ts"], self.lateness)
        return events_to_sessions(completed_events).writeStream.foreachBatch(
            self._update
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_sessions, _ = self._hold(batch_df, "pieces")
        merge_cutoff = F.min("first_ts") - F.make_dt_interval(
            secs=F.lit(self.gap_ms / 1000)
        )
        runs_and_size = self._hold(
            new_sessions.groupBy("run_id").agg(merge_cutoff.alias("reach")), "runs"
        )
        affected_sessions = (
            broadcast_or_salted_join(
                self._sessions.read(before=batch_id),
                *runs_and_size,
                "run_id",
                ["first_ts"],
            )
            .where(F.col("last_ts") >= F.col("reach"))
            .drop("reach")
        )
        merged_sessions = merge_sessions(
            affected_sessions.unionByName(new_sessions), self.gap_ms
        )
        self._sessions.replace(affected_sessions, merged_sessions, batch_id)

    def result(self) -> DataFrame:
        return self._sessions.read()
