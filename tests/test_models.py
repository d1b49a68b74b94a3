"""Tests that evaluate models against held-out runs, synthetic patterns or reference results."""

import math
import random
import threading
from collections import defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from pagewright.models import (
    anomalies,
    cross_fit,
    forecasts,
    insert_cost,
    phases,
    scalability,
    shapes,
)
from pagewright.operators.benchmarks import rated_runs
from pagewright.operators.progress import parse_log_points
from pagewright.queries import models
from pagewright.sources.tables import read_tables
from tests.support.builders import NOON, build_run_log
from tests.support.tables import Tables, assert_same_rows, create_df, collect_rows

RUN_CONFIG_SCHEMA = (
    "workers INT, planned_pages LONG,"
    " buffers_mb INT, max_wal_mb INT, sync_commit BOOLEAN, disk STRING"
)


@pytest.fixture(scope="module")
def history(spark, data_root):
    """Load the logs, run metadata and database configs for several hundred runs."""
    return read_tables(
        spark, Tables(data_root / "sf0.1").path, "log_lines", "load_runs", "db_configs"
    )


def compute_error_vs_median_baseline(rows, actual_col, predicted_col):
    baseline = median(row[actual_col] for row in rows)
    error = mean(abs(math.log(row[predicted_col] / row[actual_col])) for row in rows)
    return error, error / mean(
        abs(math.log(baseline / row[actual_col])) for row in rows
    )


def test_rate_model_beats_median_baseline_and_scores_unseen_configs(
    spark, history, tmp_path
):
    lines_df, runs_df, configs_df = history
    fitted = forecasts.fit_rate_model(
        rated_runs(lines_df, runs_df), configs_df, str(tmp_path)
    )
    error, ratio = compute_error_vs_median_baseline(
        collect_rows(fitted.predictions), "actual_ps", "predicted_ps"
    )
    assert ratio <= 0.6 and fitted.quality["mean_abs_log_error"] == pytest.approx(error)

    unseen_configs = [
        (3, None, 512, 2048, True, "ssd"),
        (12, None, 512, 2048, False, "nvme"),
        (None,) * 6,
    ]
    scored_df = forecasts.predict_rates(
        spark.createDataFrame(unseen_configs, RUN_CONFIG_SCHEMA), str(tmp_path)
    )
    slow_rate, fast_rate, null_config_rate = (
        row["predicted_ps"] for row in scored_df.collect()
    )
    assert 0 < 2 * slow_rate < fast_rate and 0 < null_config_rate < math.inf


def test_duration_model_beats_median_baseline_and_uses_only_early_points(
    history, tmp_path
):
    lines_df, runs_df, configs_df = history
    points_df = parse_log_points(lines_df)
    fitted = forecasts.fit_duration_model(points_df, runs_df, configs_df, str(tmp_path))
    assert (
        compute_error_vs_median_baseline(
            collect_rows(fitted.predictions), "actual_ms", "predicted_ms"
        )[1]
        <= 0.5
    )

    full_predictions_df = forecasts.predict_durations(
        points_df, runs_df, configs_df, str(tmp_path)
    )
    early_predictions_df = forecasts.predict_durations(
        points_df.where("line_no < 20"), runs_df, configs_df, str(tmp_path)
    )
    assert_same_rows(early_predictions_df, full_predictions_df)


def test_risk_model_separates_failures_and_is_calibrated(spark, history, tmp_path):
    _, runs_df, configs_df = history
    fitted = forecasts.fit_risk_model(runs_df, configs_df, str(tmp_path))
    rows = collect_rows(fitted.predictions)
    failed, finished = (
        [r["risk"] for r in rows if r["failed"] is label] for label in (True, False)
    )
    auc = mean((pos > neg) + (pos == neg) / 2 for pos in failed for neg in finished)
    assert auc >= 0.65 and fitted.quality["area_under_roc"] == pytest.approx(auc)
    assert mean(failed + finished) == pytest.approx(
        len(failed) / len(failed + finished), abs=0.05
    )

    run_configs = [(8, 90_000, 128, wal_mb, True, "ssd") for wal_mb in (256, 16_384)]
    small_wal, large_wal = forecasts.predict_risks(
        spark.createDataFrame(run_configs, RUN_CONFIG_SCHEMA), str(tmp_path)
    ).collect()
    assert 0 < large_wal["risk"] < small_wal["risk"] < 1


def test_predictions_are_out_of_fold(spark, tmp_path):
    def fit_and_predict(outcomes):
        runs_df = create_df(
            spark,
            "load_runs",
            ({"run_id": n, "outcome": o} for n, o in outcomes.items()),
        )
        fitted = forecasts.fit_risk_model(
            runs_df, create_df(spark, "db_configs", []), str(tmp_path)
        )
        return dict(fitted.predictions.select("run_id", "risk").collect())

    assert fit_and_predict({0: "failed", -4: "finished"}) == pytest.approx(
        {0: 0, -4: 1}
    )
    assert fit_and_predict({0: "failed", 5: "failed", 1: None}) == {
        0: None,
        5: None,
        1: pytest.approx(1),
    }
    assert fit_and_predict({0: "unknown"}) == {0: None}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (models.throughput_model, models.ACTUAL_RATES_SQL),
        (models.finish_time_forecast, models.ACTUAL_DURATIONS_SQL),
        (models.failed_run_classifier, models.FAILURE_LABELS_SQL),
    ],
    ids=["rate", "duration", "risk"],
)
def test_every_eligible_run_gets_a_finite_prediction(spark, tables, query, sql):
    result_df = query(spark, tables.path)
    *reference_cols, prediction_col = result_df.columns
    assert_same_rows(result_df.select(*reference_cols), tables.sql(sql))
    assert all(0 < row[prediction_col] < math.inf for row in collect_rows(result_df))


def test_insert_costs_match_numpy_least_squares(spark, tables):
    groups = tables.sql(models.INSERT_OBSERVATIONS_SQL)
    for group in groups:
        observations = np.array(group.pop("observed"))
        coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
            observations[:, :2], observations[:, 2]
        )
        group |= {
            "ms_per_row": coefficients[0],
            "ms_per_kb": coefficients[1],
            "rmse_ms": (residual_sum_squares / len(observations)) ** 0.5,
        }
    assert_same_rows(models.insert_cost_model(spark, tables.path), groups)


def test_insert_costs_are_null_when_row_size_is_constant(spark):
    events = [
        {
            "event_id": n,
            "run_id": 1,
            "taken_ts": NOON,
            "done_ts": NOON,
            "n_rows": 3 * n,
            "n_bytes": 10 * n,
        }
        for n in range(1, 13)
    ]
    runs_df = create_df(spark, "load_runs", [{"run_id": 1, "config_id": 4}])
    costs_df = insert_cost.fit_insert_costs(
        create_df(spark, "load_events", events), runs_df
    )
    assert tuple(costs_df.first()) == (4, 2, 12, None, None, None)


def compute_usl_throughput(workers, unit_ps, contention, crosstalk):
    return (
        unit_ps
        * workers
        / (1 + contention * (workers - 1) + crosstalk * workers * (workers - 1))
    )


def test_scalability_fit_recovers_usl_parameters_and_is_no_worse_than_random_search(
    spark,
):
    rng = np.random.default_rng(7)
    runs_by_config = {
        1: [(w, compute_usl_throughput(w, 900, 0.05, 0.002)) for w in (1, 2, 4, 8, 32)],
        2: [(w, 100.0 * w * w) for w in (1, 2, 4)],
        3: [(w, 1000.0 / w**2) for w in (4, 8, 16)],
        4: [(1, 5.0), (2, 9.0), (2, 8.0), (0, 1.0)],
    }
    for config_id in range(5, 15):
        runs_by_config[config_id] = [
            (w, float(rng.lognormal(7, 1))) for w in (2, 2, 3, 8, 8, 8, 64)
        ]
    rows = [
        (config_id, *run) for config_id, runs in runs_by_config.items() for run in runs
    ]
    fits = scalability.fit_scalability(
        spark.createDataFrame(rows, "config_id LONG, workers INT, pages_ps DOUBLE")
    )
    fits = {fit["config_id"]: fit for fit in fits.collect()}

    assert fits.keys() == runs_by_config.keys() - {4}
    assert fits[1][2:5] == pytest.approx((900, 0.05, 0.002), rel=0.01)
    assert (fits[1]["best_workers"], fits[2]["best_workers"]) == (22, 64)
    for config_id, fit in fits.items():
        workers, rates = np.array(runs_by_config[config_id]).T
        residuals = compute_usl_throughput(workers, *fit[2:5]) - rates
        assert fit["rmse_ps"] == pytest.approx(np.sqrt(np.mean(residuals**2)), abs=1e-6)
        curves = compute_usl_throughput(
            workers, 1, *10 ** rng.uniform(-7, 5, (2, 100_000, 1))
        )
        scaled_curves = curves * (curves @ rates / (curves**2).sum(axis=1))[:, None]
        best_random_rmse = np.sqrt(((scaled_curves - rates) ** 2).mean(axis=1)).min()
        assert fit["rmse_ps"] <= best_random_rmse + 0.001 * rates.mean()


def test_shape_clusters_use_exact_shares_sequential_ids_and_nearest_centroids(
    spark, tables
):
    result_df = models.run_shape_clusters(spark, tables.path)
    assert_same_rows(
        result_df.drop("cluster", "distance"), tables.sql(models.PROGRESS_SHARES_SQL)
    )

    rows = np.array(result_df.orderBy("run_id").collect())
    features = rows[:, 1:4]
    clusters = rows[:, 4].astype(int)
    assert list(dict.fromkeys(clusters)) == [1, 2, 3, 4]
    centroids = np.array(
        [features[clusters == cluster_id].mean(axis=0) for cluster_id in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert rows[:, 5] == pytest.approx(distances[np.arange(len(rows)), clusters - 1])
    assert np.mean(rows[:, 5] <= distances.min(axis=1) + 1e-12) >= 0.98


@pytest.mark.parametrize("distinct", [0, 2, 5])
def test_cluster_count_matches_distinct_shapes_up_to_limit(spark, distinct):
    rows = [
        (n, 0.1, 0.5, 0.7 + min(n, distinct - 1) / 100)
        for n in range(40 if distinct else 0)
    ]
    shares_df = spark.createDataFrame(
        rows, "run_id LONG, share_25 DOUBLE, share_50 DOUBLE, share_75 DOUBLE"
    )
    clusters = {row["cluster"] for row in shapes.cluster_shapes(shares_df).collect()}
    assert clusters == set(range(1, min(distinct, 4) + 1))


def test_detects_known_phases_in_synthetic_logs(spark):
    rng = random.Random(11)

    def generate_deltas(*phase_specs):
        return [
            round(level * rng.gauss(1, 0.08))
            for level, count in phase_specs
            for _ in range(count)
        ]

    deltas_by_run = {
        1: generate_deltas((300, 12), (1000, 60), (0, 10), (1000, 25), (500, 30)),
        2: generate_deltas((800, 150)),
        3: generate_deltas((400, 2_000), (900, 4_000)),
        4: [0, 0, 0],
        5: [70],
        6: [],
    }
    lines = [
        line
        for run_id, deltas in deltas_by_run.items()
        for line in build_run_log(run_id, deltas)
    ]
    phases_by_run = defaultdict(list)
    points_df = parse_log_points(create_df(spark, "log_lines", lines))
    for row in phases.find_phases(points_df).orderBy("phase").collect():
        phases_by_run[row["run_id"]].append(row)

    assert {
        run_id: [row["kind"] for row in rows] for run_id, rows in phases_by_run.items()
    } == {
        1: ["warm_up", "steady", "stall", "steady", "slowdown"],
        2: ["steady"],
        3: ["warm_up", "steady"],
        4: ["stall"],
        5: ["steady"],
    }
    assert [row["first_line"] for row in phases_by_run[1]] == [1, 13, 73, 83, 108]
    assert phases_by_run[3][1]["first_line"] == 2_001
    for run_id, rows in phases_by_run.items():
        assert sum(row["pages_gained"] for row in rows) == sum(deltas_by_run[run_id])


def test_detects_short_phases_at_any_log_length_and_across_segment_boundaries(spark):
    rng, lines = random.Random(12), []
    stall_starts = {1: 640, 2: 15_000, 3: 1_023, 4: 905}
    for run_id, start in stall_starts.items():
        levels = [300] * 120 + [1_000] * (start - 120) + [0] * 120 + [1_000] * start
        lines += build_run_log(
            run_id, [round(level * rng.gauss(1, 0.08)) for level in levels]
        )
    phases_df = phases.find_phases(
        parse_log_points(create_df(spark, "log_lines", lines))
    ).sort(1, 2)
    assert [
        (row.run_id, row.kind, row.first_line - 1) for row in phases_df.collect()
    ] == [
        (run_id, *phase)
        for run_id, start in stall_starts.items()
        for phase in (
            ("warm_up", 0),
            ("steady", 120),
            ("stall", start),
            ("steady", start + 120),
        )
    ]


def test_cross_fit_threads_have_isolated_local_properties(spark, tmp_path):
    sc = spark.sparkContext
    barrier = threading.Barrier(cross_fit.FOLDS + 1)
    property_values = []

    def create_estimator():
        sc.setLocalProperty("fit", str(threading.get_ident()))
        barrier.wait(timeout=60)
        property_values.append(sc.getLocalProperty("fit"))
        return LinearRegression()

    training_df = spark.range(30).selectExpr(
        "id run_id", "array(id + 0d) features", "id + 1d label"
    )
    cross_fit.cross_fit(training_df, create_estimator, str(tmp_path))
    assert len(set(property_values)) == cross_fit.FOLDS + 1


def test_phases_cover_every_usable_step(spark, tables):
    phases_df = models.throughput_phases(spark, tables.path)
    totals_df = phases_df.groupBy("run_id").sum("duration_ms", "pages_gained")
    expected = tables.sql(models.USABLE_STEP_TOTALS_SQL)
    assert_same_rows(totals_df.toDF("run_id", "ms", "pages"), expected)


def test_anomalies_are_scored_against_runs_with_same_config(spark):
    # Run IDs below 10 use a slow config and the rest use a fast one. Run 19 has slow-config
    # throughput, run 9 has an outlier queue length, and run 20 is missing from load_runs.
    delta_by_run = {n: (500 if n < 10 else 5_000) + 7 * n for n in range(21)} | {
        19: 500
    }
    lines = [
        line
        for n in delta_by_run
        for line in build_run_log(n, [delta_by_run[n]] * 4, 9_000 if n == 9 else 40)
    ]
    runs = [{"run_id": n, "config_id": n // 10} for n in range(20)]
    scored_df = anomalies.score_runs(
        create_df(spark, "log_lines", lines),
        create_df(spark, "load_events", []),
        create_df(spark, "load_runs", runs),
    )
    rows = {row["run_id"]: row for row in scored_df.collect()}
    flagged = {n: row["signal"] for n, row in rows.items() if row["anomalous"]}
    assert flagged == {9: "queue", 19: "rate"}
    assert rows[19]["rate_z"] < 0 and (rows[19]["peers"], rows[20]["peers"]) == (
        "setup",
        "all",
    )


def test_every_measured_run_is_scored_once(spark, tables):
    scored_df = models.anomalous_runs(spark, tables.path)
    assert_same_rows(scored_df.select("run_id"), tables.sql(models.MEASURED_RUNS_SQL))
    assert all(
        row["score"] is None or 0 <= row["score"] < math.inf
        for row in collect_rows(scored_df)
    )
