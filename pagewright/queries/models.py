"""Queries that fit models to benchmark run data.

Model predictions cannot be expressed in SQL, so the SQL statements here cover only the part of
each result that can be computed exactly.
"""

from pyspark.sql import DataFrame, SparkSession

from pagewright import storage
from pagewright.models import (
    anomalies,
    forecasts,
    insert_cost,
    phases,
    scalability,
    shapes,
)
from pagewright.operators.benchmarks import rated_runs
from pagewright.operators.progress import parse_log_points
from pagewright.queries.benchmarks import RATED, REGISTER
from pagewright.queries.events import EVENTS
from pagewright.queries.logs import LOGS
from pagewright.sources.tables import read_table, read_tables

_FOLD = "(run_id % 5 + 5) % 5 AS fold"


def _create_model_folder(spark: SparkSession) -> str:
    return storage.create_output_folder(spark, "model")


def insert_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each setup's insert time per row and per kilobyte."""
    return insert_cost.fit_insert_costs(
        *read_tables(spark, data_dir, "load_events", "load_runs")
    )


INSERT_OBSERVATIONS_SQL = f"""
WITH {EVENTS}, {REGISTER}
SELECT config_id, workers, count(*) AS n_events,
       list([n_rows, n_bytes / 1000, done_ms - taken_ms]) AS observed
FROM unique_events JOIN register USING (run_id)
WHERE config_id IS NOT NULL AND n_rows > 0 AND n_bytes > 0 AND done_ts >= taken_ts
GROUP BY ALL
HAVING n_events >= 10
"""


def load_time_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long each benchmarked setup would take to load the staged pages."""
    staged_pages = read_table(spark, data_dir, "staged_pages")
    return insert_cost.estimate_load_times(
        staged_pages, insert_cost_model(spark, data_dir)
    )


def throughput_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished run's throughput and an out-of-fold prediction from its setup alone."""
    lines, load_runs, configs = read_tables(
        spark, data_dir, "log_lines", "load_runs", "db_configs"
    )
    fit_result = forecasts.fit_rate_model(
        rated_runs(lines, load_runs), configs, _create_model_folder(spark)
    )
    return fit_result.predictions


ACTUAL_RATES_SQL = f"""
WITH {RATED}
SELECT run_id, {_FOLD}, rate AS actual_ps FROM rated JOIN db_configs USING (config_id)
"""


def scalability_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a contention curve per configuration and find the worker count with peak throughput."""
    runs = rated_runs(*read_tables(spark, data_dir, "log_lines", "load_runs"))
    return scalability.fit_scalability(runs)


def finish_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished run's duration and an out-of-fold forecast from its first seconds."""
    lines, load_runs, configs = read_tables(
        spark, data_dir, "log_lines", "load_runs", "db_configs"
    )
    fit_result = forecasts.fit_duration_model(
        parse_log_points(lines), load_runs, configs, _create_model_folder(spark)
    )
    return fit_result.predictions


ACTUAL_DURATIONS_SQL = f"""
WITH {LOGS}
SELECT run_id, {_FOLD}, span AS actual_ms
FROM load_runs JOIN logs USING (run_id)
WHERE outcome = 'finished' AND planned_pages > 0 AND n_points > 10 AND span > 0
"""


def failed_run_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the out-of-fold failure risk of each registered run, including unlabeled runs."""
    load_runs, configs = read_tables(spark, data_dir, "load_runs", "db_configs")
    return forecasts.fit_risk_model(
        load_runs, configs, _create_model_folder(spark)
    ).predictions


FAILURE_LABELS_SQL = f"""
SELECT run_id, {_FOLD},
       CASE outcome WHEN 'failed' THEN true WHEN 'finished' THEN false END AS failed
FROM load_runs
"""


def run_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the runs into four clusters by the shape of their progress curves."""
    points = parse_log_points(read_table(spark, data_dir, "log_lines"))
    return shapes.cluster_shapes(shapes.progress_shares(points))


PROGRESS_SHARES_SQL = f"""
WITH {LOGS}, shares AS (
    SELECT run_id, line_no, span, ms - first(ms) OVER log AS elapsed,
           (total_pages - first(total_pages) OVER log)
               / (final_pages - first(total_pages) OVER log) AS share
    FROM points JOIN logs USING (run_id)
    WHERE rate > 0
    WINDOW log AS (PARTITION BY run_id ORDER BY line_no)
)
SELECT run_id,
       arg_max(share, line_no) FILTER (100 * elapsed <= 25 * span) AS share_25,
       arg_max(share, line_no) FILTER (100 * elapsed <= 50 * span) AS share_50,
       arg_max(share, line_no) FILTER (100 * elapsed <= 75 * span) AS share_75
FROM shares
GROUP BY run_id
"""


def throughput_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each run into phases such as warm-up, steady state and slowdown."""
    return phases.find_phases(
        parse_log_points(read_table(spark, data_dir, "log_lines"))
    )


USABLE_STEP_TOTALS_SQL = f"""
WITH {LOGS}
SELECT run_id, sum(elapsed_ms)::BIGINT AS ms, sum(gain)::BIGINT AS pages
FROM steps
WHERE elapsed_ms > 0 AND gain >= 0
GROUP BY run_id
"""


def anomalous_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each run for throughput, queue length and latency anomalies relative to its setup."""
    tables = read_tables(spark, data_dir, "log_lines", "load_events", "load_runs")
    return anomalies.score_runs(*tables)


MEASURED_RUNS_SQL = """
SELECT run_id FROM log_lines UNION SELECT run_id FROM load_events WHERE done_ts >= taken_ts
"""
