"""Queries over raw metrics logs."""

from pyspark.sql import DataFrame, SparkSession

from pagewright import storage
from pagewright.operators import progress
from pagewright.plans.logs import build_progress_from_lines, scan_logs
from pagewright.queries.events import EVENTS
from pagewright.schemas import METRICS_SCHEMA
from pagewright.sources.tables import read_table, stream_table
from pagewright.streaming.monitors import RunStatusMonitor

# DuckDB parses JSON more leniently and keeps the first value of a duplicate key, so this SQL is
# only valid for logs without nonstandard JSON or duplicate keys.
LOGS = r"""pieces AS (
    SELECT run_id, line_no, substr(line, 2, greatest(cut - 2, 0)) AS stamp,
           starts_with(line, '[') AND cut > 2 AND length(line) > cut + 1 AS shaped,
           TRY_CAST(substr(line, cut + 2) AS JSON) AS payload
    FROM (SELECT *, strpos(line, '] ') AS cut FROM log_lines)
), typed AS (
    SELECT run_id, line_no, shaped, json_type(payload) = 'OBJECT' AS is_object,
           CASE WHEN stamp SIMILAR TO '\d{4}(-\d\d){2}T\d\d(:\d\d){2}(\.\d+)?(Z|[+-]\d\d:\d\d)?'
                THEN make_timestamp(epoch_us(TRY_CAST(
                    regexp_replace(stamp, '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ))) END AS ts,
           TRY_CAST((payload -> 'pages_ps')::VARCHAR AS DOUBLE) AS pages_ps,
           TRY_CAST((payload -> 'tot_ps')::VARCHAR AS DOUBLE) AS tot_ps,
           TRY_CAST(regexp_extract(payload -> 'total_pages', '^-?\d+$') AS BIGINT) AS total_pages,
           TRY_CAST(regexp_extract(payload -> 'cycle_pages', '^-?\d+$') AS BIGINT) AS cycle_pages,
           TRY_CAST(regexp_extract(payload -> 'queue_length', '^-?\d+$') AS BIGINT) AS queue_length
    FROM pieces
), points AS (
    SELECT * EXCLUDE (shaped, is_object), floor(epoch_us(ts) / 1000)::BIGINT AS ms
    FROM typed
    WHERE shaped AND ts IS NOT NULL AND total_pages IS NOT NULL
), steps AS (
    SELECT *, lag(line_no) OVER log AS start_line, lag(ts) OVER log AS start_ts,
           total_pages - lag(total_pages) OVER log AS gain, ms - lag(ms) OVER log AS elapsed_ms
    FROM points
    WINDOW log AS (PARTITION BY run_id ORDER BY line_no)
), logs AS (
    SELECT run_id, count(ts) AS n_points, count(*) - count(ts) AS bad_lines,
           arg_min(ts, line_no) AS first_ts, arg_max(ts, line_no) AS last_ts,
           arg_max(total_pages, line_no) AS final_pages, max(queue_length) AS peak_queue,
           arg_max(ms, line_no) - arg_min(ms, line_no) AS span,
           CASE WHEN span > 0
                THEN 1000 * (final_pages - arg_min(total_pages, line_no)) / span END AS rate
    FROM log_lines LEFT JOIN points USING (run_id, line_no)
    GROUP BY run_id
)"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def metrics_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every log line into a typed row, with an error status for invalid lines."""
    scan_result = scan_logs(
        _lines(spark, data_dir), storage.create_output_folder(spark, "logs")
    )
    return scan_result.table.select(
        "run_id", "line_no", "status", "ts", *METRICS_SCHEMA.names
    )


METRICS_LOG_SCAN_SQL = f"""
WITH {LOGS}
SELECT run_id, line_no,
       CASE WHEN NOT shaped THEN 'bad_shape' WHEN typed.ts IS NULL THEN 'bad_timestamp'
            WHEN is_object IS NOT TRUE THEN 'bad_json' WHEN p.ts IS NULL THEN 'no_total'
            ELSE 'ok' END AS status,
       p.ts, p.pages_ps, p.tot_ps, p.total_pages, p.cycle_pages, p.queue_length
FROM typed LEFT JOIN points p USING (run_id, line_no)
"""


def progress_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a time series of pages loaded for each run."""
    return build_progress_from_lines(
        _lines(spark, data_dir), storage.create_output_folder(spark, "logs")
    )


PROGRESS_SERIES_SQL = f"""
WITH {LOGS}
SELECT run_id, line_no, ts, total_pages, coalesce(gain, total_pages) AS delta_pages FROM steps
"""


def corrected_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute actual and smoothed throughput from the logged totals."""
    return progress.recompute_rates(_lines(spark, data_dir))


CORRECTED_RATES_SQL = f"""
WITH {LOGS}, smoothed AS (
    SELECT *, total_pages - first(total_pages) OVER recent AS long_gain,
           ms - first(ms) OVER recent AS long_ms
    FROM steps
    WINDOW recent AS (PARTITION BY run_id ORDER BY line_no ROWS 20 PRECEDING)
)
SELECT run_id, line_no, ts, pages_ps AS logged_ps, gain, elapsed_ms,
       CASE WHEN elapsed_ms > 0 AND gain >= 0 THEN 1000 * gain / elapsed_ms END AS true_ps,
       CASE WHEN long_ms > 0 AND long_gain >= 0 THEN 1000 * long_gain / long_ms END AS smooth_ps
FROM smoothed
WHERE gain IS NOT NULL
"""


def load_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a load stalled."""
    return progress.find_stalls(progress.parse_log_points(_lines(spark, data_dir)))


LOAD_STALLS_SQL = f"""
WITH {LOGS}, series AS (
    SELECT *, gain = 0 OR elapsed_ms >= 2000 AS idle,
           count(*) FILTER (NOT idle) OVER (PARTITION BY run_id ORDER BY line_no) AS nth
    FROM steps
    WHERE elapsed_ms > 0
)
SELECT run_id, min(start_line) AS first_line, max(line_no) AS last_line,
       arg_min(start_ts, line_no) AS start_ts, sum(elapsed_ms)::BIGINT AS stalled_ms,
       sum(gain)::BIGINT AS pages_gained
FROM series
WHERE idle
GROUP BY run_id, nth
HAVING stalled_ms >= 2000
"""


def log_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each logged total with the load events' inserted row count as of its timestamp."""
    points = progress.parse_log_points(_lines(spark, data_dir))
    return progress.compare_with_events(
        points, read_table(spark, data_dir, "load_events")
    )


LOG_EVENT_RECONCILIATION_SQL = f"""
WITH {LOGS}, {EVENTS}, finished AS (
    SELECT run_id, done_ts, sum(sum(n_rows)) OVER (PARTITION BY run_id ORDER BY done_ts) AS so_far
    FROM unique_events
    WHERE done_ts IS NOT NULL
    GROUP BY run_id, done_ts
)
SELECT p.run_id, line_no, ts, total_pages, coalesce(so_far, 0)::BIGINT AS event_rows,
       total_pages - event_rows AS difference
FROM points p ASOF LEFT JOIN finished f ON p.run_id = f.run_id AND p.ts >= f.done_ts
"""


def stream_log_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logs and return each load's progress and estimated time remaining."""
    load_runs = read_table(spark, data_dir, "load_runs")
    job = RunStatusMonitor(
        spark, storage.create_output_folder(spark, "status"), load_runs
    )
    return job.catch_up(stream_table(spark, data_dir, "log_lines")).result()


STREAM_LOG_STATUS_SQL = f"""
WITH {LOGS}
SELECT run_id, n_points, bad_lines, last_ts, final_pages AS total_pages, rate AS pages_ps,
       CASE WHEN planned_pages < final_pages THEN 0
            ELSE planned_pages - final_pages END AS remaining_pages,
       CASE WHEN rate > 0 THEN remaining_pages / rate END AS eta_s
FROM logs LEFT JOIN load_runs USING (run_id)
"""
