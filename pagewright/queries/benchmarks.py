"""Queries that compare benchmark runs across configurations and worker counts."""

from pyspark.sql import DataFrame, SparkSession

from pagewright import storage
from pagewright.operators import benchmarks
from pagewright.operators.progress import parse_log_points
from pagewright.queries.events import EVENTS
from pagewright.queries.logs import LOGS
from pagewright.sources.tables import read_tables

REGISTER = (
    "register AS (SELECT * REPLACE (coalesce(workers, 2) AS workers) FROM load_runs)"
)

RATED = f"""{LOGS}, {REGISTER}, rated AS (
    SELECT * FROM register JOIN logs USING (run_id)
    WHERE outcome = 'finished' AND config_id IS NOT NULL AND rate > 0
)"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one summary row per run from its log, metadata and configuration."""
    tables = read_tables(spark, data_dir, "log_lines", "load_runs", "db_configs")
    path = f"{storage.create_output_folder(spark, 'summary')}/runs"
    return storage.write_table(benchmarks.summarize_runs(*tables), path)


RUN_SUMMARY_SQL = f"""
WITH {LOGS}, {REGISTER}
SELECT run_id, config_name, workers, coalesce(n_points, 0) AS n_points,
       coalesce(bad_lines, 0) AS bad_lines, first_ts, last_ts, final_pages, peak_queue,
       rate AS pages_ps,
       CASE WHEN planned_pages > 0 THEN final_pages / planned_pages END AS completion
FROM logs FULL JOIN register USING (run_id) LEFT JOIN db_configs USING (config_id)
"""


def config_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the configurations by median rate at each worker count."""
    lines, load_runs, configs = read_tables(
        spark, data_dir, "log_lines", "load_runs", "db_configs"
    )
    return benchmarks.rank_configs(benchmarks.rated_runs(lines, load_runs), configs)


CONFIG_RANKING_SQL = f"""
WITH {RATED}, setups AS (
    SELECT workers, config_id, config_name, count(*) AS n_runs, median(rate) AS median_ps,
           min(rate) AS min_ps, max(rate) AS max_ps
    FROM rated JOIN db_configs USING (config_id)
    GROUP BY ALL
), baselines AS (
    SELECT workers, median_ps AS baseline_ps FROM setups
    WHERE config_id = (SELECT min(config_id) FROM db_configs)
)
SELECT setups.*,
       row_number() OVER (PARTITION BY workers ORDER BY median_ps DESC, config_id)::INT AS place,
       median_ps / baseline_ps AS vs_baseline
FROM setups LEFT JOIN baselines USING (workers)
"""


def worker_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each configuration's throughput scales with worker count, and where it peaks."""
    runs = benchmarks.rated_runs(
        *read_tables(spark, data_dir, "log_lines", "load_runs")
    )
    return benchmarks.scaling_by_workers(runs)


WORKER_SCALING_SQL = f"""
WITH {RATED}, setups AS (
    SELECT config_id, workers, count(*) AS n_runs, median(rate) AS median_ps
    FROM rated
    WHERE workers >= 1
    GROUP BY ALL
)
SELECT *, median_ps / first(median_ps) OVER growing AS speedup,
       speedup * first(workers) OVER growing / workers AS efficiency,
       row_number() OVER (PARTITION BY config_id ORDER BY median_ps DESC, workers) = 1 AS is_best
FROM setups
WINDOW growing AS (PARTITION BY config_id ORDER BY workers)
"""


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs much slower than preceding runs with the same configuration and worker count."""
    runs = benchmarks.rated_runs(
        *read_tables(spark, data_dir, "log_lines", "load_runs")
    )
    return benchmarks.find_regressions(runs)


RUN_REGRESSIONS_SQL = f"""
WITH {RATED}
SELECT run_id, config_id, workers, rate AS pages_ps,
       CASE WHEN count(*) OVER recent >= 3 THEN median(rate) OVER recent END AS baseline_ps,
       rate / baseline_ps AS ratio, ratio < 0.8 AS regressed
FROM rated
WHERE started_ts IS NOT NULL
WINDOW recent AS (
    PARTITION BY config_id, workers ORDER BY started_ts, run_id
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
"""


def aligned_progress_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align progress curves by elapsed time for each configuration and worker count."""
    lines, load_runs = read_tables(spark, data_dir, "log_lines", "load_runs")
    return benchmarks.align_curves(parse_log_points(lines), load_runs)


ALIGNED_PROGRESS_CURVES_SQL = f"""
WITH {LOGS}, {REGISTER}, ticks AS (
    SELECT run_id, min(ts) AS start,
           unnest(generate_series(min(ts), max(ts), INTERVAL 10 SECOND)) AS ts
    FROM points
    GROUP BY run_id
), instants AS (
    SELECT run_id, ts, arg_max(total_pages, line_no) AS pages FROM points GROUP BY ALL
)
SELECT config_id, workers, (epoch_us(ticks.ts) - epoch_us(start)) // 1000000 AS elapsed_s,
       count(*) AS n_runs,
       avg(pages) AS mean_pages, min(pages) AS min_pages, max(pages) AS max_pages
FROM ticks ASOF JOIN instants USING (run_id, ts) JOIN register USING (run_id)
WHERE config_id IS NOT NULL
GROUP BY ALL
"""


def throughput_by_table_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the insert rate by target table size for each configuration and worker count."""
    lines, load_runs = read_tables(spark, data_dir, "log_lines", "load_runs")
    return benchmarks.rates_by_table_size(parse_log_points(lines), load_runs)


THROUGHPUT_BY_TABLE_SIZE_SQL = f"""
WITH {LOGS}, {REGISTER}
SELECT config_id, workers, 10000 * floor((total_pages - gain) / 10000)::BIGINT AS band_start,
       count(DISTINCT run_id) AS n_runs, sum(gain)::BIGINT AS pages_gained,
       sum(elapsed_ms)::BIGINT AS elapsed_ms, 1000 * sum(gain) / sum(elapsed_ms) AS pages_ps
FROM steps JOIN register USING (run_id)
WHERE config_id IS NOT NULL AND steps.elapsed_ms > 0 AND gain >= 0
GROUP BY ALL
"""


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of runs that loaded into the same host concurrently."""
    return benchmarks.find_overlaps(
        *read_tables(spark, data_dir, "load_events", "load_runs")
    )


OVERLAPPING_RUNS_SQL = f"""
WITH {EVENTS}, periods AS (
    SELECT run_id, db_host, min(enqueued_ms) AS start_ms, max(done_ms) AS end_ms
    FROM unique_events JOIN load_runs USING (run_id)
    GROUP BY ALL
    HAVING start_ms IS NOT NULL AND end_ms IS NOT NULL
)
SELECT a.run_id AS run_a, b.run_id AS run_b, db_host,
       epoch_ms(greatest(a.start_ms, b.start_ms)) AS overlap_start,
       least(a.end_ms, b.end_ms) - greatest(a.start_ms, b.start_ms) AS overlap_ms
FROM periods a JOIN periods b USING (db_host)
WHERE a.run_id < b.run_id AND overlap_ms > 0
"""


def insert_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact batch insert latency percentiles for each configuration and worker count."""
    return benchmarks.latency_percentiles(
        *read_tables(spark, data_dir, "load_events", "load_runs")
    )


INSERT_LATENCY_PERCENTILES_SQL = f"""
WITH {EVENTS}, {REGISTER}, setups AS (
    SELECT config_id, workers, count(*) AS n_events, list_sort(list(done_ms - taken_ms)) AS sorted
    FROM unique_events JOIN register USING (run_id)
    WHERE config_id IS NOT NULL AND done_ts >= taken_ts
    GROUP BY ALL
)
SELECT config_id, workers, n_events,
       sorted[(50 * n_events + 99) // 100] AS p50_ms, sorted[(95 * n_events + 99) // 100] AS p95_ms,
       sorted[(99 * n_events + 99) // 100] AS p99_ms, sorted[n_events] AS max_ms
FROM setups
"""
