"""Queries over load events and raw page counters."""

from pyspark.sql import DataFrame, SparkSession

from pagewright import storage
from pagewright.operators import sampler, sketches, throughput
from pagewright.schemas import METRICS_SCHEMA
from pagewright.sinks.logs import write_run_logs
from pagewright.sources.logs import parse_log_lines
from pagewright.sources.tables import read_table, stream_table
from pagewright.streaming.monitors import (
    BacklogAlerter,
    SessionTracker,
    ThroughputMonitor,
)
from pagewright.streaming.sampler import CounterSampler

EVENTS = """unique_events AS (
    SELECT DISTINCT * REPLACE (coalesce(n_rows, 0) AS n_rows),
           floor(epoch_us(enqueued_ts) / 1000)::BIGINT AS enqueued_ms,
           floor(epoch_us(taken_ts) / 1000)::BIGINT AS taken_ms,
           floor(epoch_us(done_ts) / 1000)::BIGINT AS done_ms
    FROM load_events
)"""

_MOVES = """moves AS (
    SELECT run_id, enqueued_ms AS ms, n_rows FROM unique_events WHERE enqueued_ts IS NOT NULL
    UNION ALL
    SELECT run_id, greatest(enqueued_ms, done_ms), -n_rows FROM unique_events
    WHERE enqueued_ts IS NOT NULL AND done_ts IS NOT NULL
)"""

_THINNED = """
WITH RECURSIVE readings AS (
    SELECT job_id, ts, floor(epoch_us(ts) / 1000)::BIGINT AS ms, max(total_pages) AS total_pages
    FROM counter_readings
    WHERE ts IS NOT NULL AND total_pages IS NOT NULL
    GROUP BY ALL
), linked AS MATERIALIZED (
    SELECT r.*, n.ts AS next_ts
    FROM readings r
    ASOF LEFT JOIN readings n ON r.job_id = n.job_id AND epoch_ms(r.ms + {gap}) <= n.ts
), marks AS (
    (SELECT * FROM linked QUALIFY ts = min(ts) OVER (PARTITION BY job_id))
    UNION ALL
    SELECT n.* FROM marks m JOIN linked n ON m.job_id = n.job_id AND m.next_ts = n.ts
)
SELECT job_id, ts, total_pages, total_pages - lag(total_pages) OVER job AS cycle_pages,
       1000 * cycle_pages / (ms - lag(ms) OVER job) AS pages_ps,
       1000 * total_pages / (ms - first(ms) OVER job) AS tot_ps
FROM marks
WINDOW job AS (PARTITION BY job_id ORDER BY ts)
QUALIFY cycle_pages IS NOT NULL
"""


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_events")


def load_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enqueued, inserted and lost rows for each load."""
    return throughput.count_rows(_read_events(spark, data_dir))


LOAD_COUNTER_SQL = f"""
WITH {EVENTS}
SELECT run_id, count(*) AS n_events, sum(n_rows)::BIGINT AS offered_rows,
       coalesce(sum(n_rows) FILTER (done_ts IS NOT NULL), 0)::BIGINT AS inserted_rows,
       offered_rows - inserted_rows AS lost_rows,
       coalesce(sum(n_bytes) FILTER (done_ts IS NOT NULL), 0)::BIGINT AS inserted_bytes
FROM unique_events
GROUP BY run_id
"""


def throughput_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each load's inserted row count and throughput per 500 ms window."""
    return throughput.interval_rates(
        throughput.finished_events(_read_events(spark, data_dir))
    )


THROUGHPUT_INTERVAL_SQL = f"""
WITH {EVENTS}
SELECT run_id, epoch_ms(500 * floor(done_ms / 500)::BIGINT) AS interval_start,
       sum(n_rows)::BIGINT AS cycle_pages, 1000 * sum(n_rows) / 500 AS pages_ps
FROM unique_events
WHERE done_ts IS NOT NULL
GROUP BY ALL
"""


def stream_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the load events and return the published throughput per 500 ms window."""
    job = ThroughputMonitor(spark, storage.create_output_folder(spark, "rates"))
    return job.catch_up(stream_table(spark, data_dir, "load_events")).result()


STREAM_THROUGHPUT_SQL = THROUGHPUT_INTERVAL_SQL


def throughput_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each load's running total and mean throughput since its first row was enqueued."""
    return throughput.overall_rates(_read_events(spark, data_dir))


THROUGHPUT_OVERALL_SQL = f"""
WITH {EVENTS}, totals AS (
    SELECT run_id, 500 * (floor(done_ms / 500)::BIGINT + 1) AS end_ms,
           sum(sum(n_rows)) OVER (PARTITION BY run_id ORDER BY min(done_ms))::BIGINT AS total_pages
    FROM unique_events
    WHERE done_ts IS NOT NULL
    GROUP BY run_id, end_ms
), starts AS (
    SELECT run_id, min(enqueued_ms) AS start_ms FROM unique_events GROUP BY run_id
)
SELECT run_id, epoch_ms(end_ms) AS interval_end, total_pages,
       CASE WHEN end_ms > start_ms THEN 1000 * total_pages / (end_ms - start_ms) END AS tot_ps
FROM totals JOIN starts USING (run_id)
"""


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's enqueued but unwritten rows at 500 ms intervals."""
    return throughput.backlog(_read_events(spark, data_dir))


LOAD_BACKLOG_SQL = f"""
WITH {EVENTS}, {_MOVES}
SELECT run_id, epoch_ms(500 * (floor(ms / 500)::BIGINT + 1)) AS interval_end,
       (sum(sum(n_rows)) OVER (PARTITION BY run_id ORDER BY min(ms)))::BIGINT AS queue_length
FROM moves
GROUP BY run_id, interval_end
"""


def stream_backlog_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the load events and return alerts for backlogs above 10,000 rows."""
    job = BacklogAlerter(spark, storage.create_output_folder(spark, "alerts"))
    return job.catch_up(stream_table(spark, data_dir, "load_events")).result()


STREAM_BACKLOG_ALERTS_SQL = f"""
WITH {EVENTS}, {_MOVES}
SELECT run_id, epoch_ms(10000 * (floor(ms / 10000)::BIGINT + 1)) AS interval_end,
       (sum(sum(n_rows)) OVER (PARTITION BY run_id ORDER BY min(ms)))::BIGINT AS queue_length
FROM moves
GROUP BY run_id, interval_end
QUALIFY queue_length > 10000
"""


def metrics_log_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each load's metrics log from its events, and parse the written lines."""
    metrics = throughput.sample_metrics(_read_events(spark, data_dir))
    lines = write_run_logs(
        metrics, f"{storage.create_output_folder(spark, 'logs')}/logs"
    )
    return parse_log_lines(lines).select("run_id", "ts", *METRICS_SCHEMA.names, "line")


# Covers every metrics_log_write column except `line`, because float formatting can vary.
LOGGED_METRICS_SQL = f"""
WITH {EVENTS}, ends AS (
    SELECT DISTINCT run_id, 500 * (floor(done_ms / 500)::BIGINT + 1) AS ms
    FROM unique_events WHERE done_ts IS NOT NULL
)
SELECT run_id, epoch_ms(ms) AS ts,
       (sum(n_rows) FILTER (done_ms < ms))::BIGINT AS total_pages,
       (sum(n_rows) FILTER (done_ms < ms AND done_ms >= ms - 500))::BIGINT AS cycle_pages,
       2 * cycle_pages AS pages_ps,
       CASE WHEN ms > min(enqueued_ms)
            THEN 1000 * total_pages / (ms - min(enqueued_ms)) END AS tot_ps,
       sum(if(enqueued_ms < ms AND coalesce(done_ms, ms) >= ms, n_rows, 0))::BIGINT
           AS queue_length
FROM ends JOIN unique_events USING (run_id)
GROUP BY run_id, ms
"""


def backpressure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often and for how long each load's queue exceeded 10,000 rows."""
    return throughput.backpressure(_read_events(spark, data_dir))


BACKPRESSURE_SUMMARY_SQL = f"""
WITH {EVENTS}, moves AS (
    SELECT run_id, enqueued_ms AS ms, n_rows FROM unique_events WHERE enqueued_ts IS NOT NULL
    UNION ALL
    SELECT run_id, greatest(enqueued_ms, coalesce(taken_ms, done_ms)), -n_rows FROM unique_events
    WHERE enqueued_ts IS NOT NULL AND coalesce(taken_ms, done_ms) IS NOT NULL
), levels AS (
    SELECT run_id, ms, sum(sum(n_rows)) OVER run AS level,
           coalesce(lead(ms) OVER run - ms, 0) AS held
    FROM moves
    GROUP BY run_id, ms
    WINDOW run AS (PARTITION BY run_id ORDER BY ms)
), numbered AS (
    SELECT *, sum((level <= 10000)::INT) OVER (PARTITION BY run_id ORDER BY ms) AS nth FROM levels
), periods AS (
    SELECT run_id, max(level) AS peak, sum(held) FILTER (level > 10000) AS paused, sum(held) AS span
    FROM numbered
    GROUP BY run_id, nth
)
SELECT run_id, max(peak)::BIGINT AS peak_queue, count(paused) AS pauses,
       coalesce(sum(paused), 0)::BIGINT AS paused_ms,
       coalesce(max(paused), 0)::BIGINT AS longest_ms, sum(span)::BIGINT AS span_ms
FROM periods
GROUP BY run_id
"""


def worker_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each worker's utilization and share of inserted rows per load."""
    return throughput.summarize_workers(_read_events(spark, data_dir))


WORKER_UTILIZATION_SQL = f"""
WITH {EVENTS}, assigned AS (
    SELECT *, sum(n_rows) FILTER (done_ts IS NOT NULL) OVER run AS run_rows,
           max(done_ms) OVER run - min(taken_ms) OVER run AS run_ms
    FROM unique_events
    WHERE worker IS NOT NULL
    WINDOW run AS (PARTITION BY run_id)
)
SELECT run_id, worker,
       coalesce(sum(n_rows) FILTER (done_ts IS NOT NULL), 0)::BIGINT AS inserted_rows,
       inserted_rows / nullif(run_rows, 0) AS row_share,
       coalesce(sum(done_ms - taken_ms) FILTER (done_ts >= taken_ts), 0)::BIGINT AS busy_ms,
       CASE WHEN run_ms > 0 THEN busy_ms / run_ms END AS utilization,
       count(*) FILTER (taken_ts IS NOT NULL AND done_ts IS NULL) AS abandoned
FROM assigned
GROUP BY run_id, worker, run_rows, run_ms
"""


def stream_load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the load events and group each load's inserts into sessions."""
    job = SessionTracker(spark, storage.create_output_folder(spark, "sessions"))
    return job.catch_up(stream_table(spark, data_dir, "load_events")).result()


STREAM_LOAD_SESSIONS_SQL = f"""
WITH {EVENTS}, gaps AS (
    SELECT *, done_ts - lag(done_ts) OVER (PARTITION BY run_id ORDER BY done_ts) AS gap
    FROM unique_events
    WHERE done_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 2 SECOND) OVER run AS nth
    FROM gaps
    WINDOW run AS (PARTITION BY run_id ORDER BY done_ts)
)
SELECT run_id, min(done_ts) AS first_ts, max(done_ts) AS last_ts, count(*) AS n_events,
       sum(n_rows)::BIGINT AS n_rows
FROM numbered
GROUP BY run_id, nth
"""


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of enqueue-to-write latency for each load."""
    return sketches.wait_quantiles(_read_events(spark, data_dir))


def progress_sampler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample raw page counters to readings at least ten seconds apart."""
    return sampler.downsample_readings(read_table(spark, data_dir, "counter_readings"))


PROGRESS_SAMPLER_SQL = _THINNED.format(gap=10_000)


def stream_sampler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the page counters and downsample them to readings at least 500 ms apart."""
    job = CounterSampler(spark, storage.create_output_folder(spark, "reports"))
    return job.catch_up(stream_table(spark, data_dir, "counter_readings")).result()


STREAM_SAMPLER_SQL = _THINNED.format(gap=500)
