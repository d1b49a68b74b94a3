"""Predict a load's rate, duration and risk of failure.

Settings affect rates multiplicatively, so rates and durations are modelled on a log scale.
Each ``fit_*`` saves a Spark ML model that the matching ``predict_*`` applies to new rows.
"""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.functions.times import epoch_millis, per_second
from pagewright.models.cross_fit import FitResult, cross_fit, linear_score, model_path
from pagewright.models.features import log_with_missing_flag, setup_features
from pagewright.operators.benchmarks import FAILED, FINISHED
from pagewright.schemas import DOUBLE

log = logging.getLogger(__name__)

# Number of initial progress points used to forecast a duration: about five seconds of log output.
EARLY_POINTS = 10

_TYPICAL_PAGES = 100_000
_TYPICAL_RATE = 2_000


def _ridge() -> LinearRegression:
    return LinearRegression(regParam=0.001, solver="normal")


def _logistic() -> LogisticRegression:
    return LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)


def _report_fit(
    model_name: str, predictions: DataFrame, metrics: dict[str, float | None]
) -> FitResult:
    log.info("Held-out quality of the %s model: %s", model_name, metrics)
    return FitResult(predictions, metrics)


def _mean_abs_log_error(scored: DataFrame) -> dict[str, float | None]:
    error = F.avg(F.abs(F.col("score") - F.col("label")))
    return scored.agg(error.alias("mean_abs_log_error")).first().asDict()


def fit_rate_model(runs: DataFrame, configs: DataFrame, folder: str) -> FitResult:
    """Fit a model that predicts a run's measured rate from its worker count and config settings."""
    examples = runs.join(configs, "config_id").select(
        "run_id",
        F.col("pages_ps").alias("actual_ps"),
        F.log("pages_ps").alias("label"),
        setup_features().alias("features"),
    )
    scored = cross_fit(examples, _ridge, folder)
    predictions = scored.select(
        "run_id", "fold", "actual_ps", F.exp("score").alias("predicted_ps")
    )
    return _report_fit("rate", predictions, _mean_abs_log_error(scored))


def predict_rates(setups: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_ps`` to rows with ``workers`` and the four settings, including unseen setups."""
    score = linear_score(
        LinearRegressionModel.load(model_path(folder)), setup_features()
    )
    return setups.withColumn("predicted_ps", F.exp(score))


def early_rates(points: DataFrame) -> DataFrame:
    """Compute each run's median step rate over its first points, and over the second half of them.

    Medians are robust to a duplicate line or a counter reset. Spark applies the per-run limit before
    the shuffle, so a long log does not end up in a single task.
    """
    run_window = Window.partitionBy("run_id").orderBy("line_no")
    numbered = points.withColumn("nth", F.row_number().over(run_window))
    early_points = numbered.where(F.col("nth") <= EARLY_POINTS)
    ms = epoch_millis("ts")
    total = F.col("total_pages")
    rate = per_second(
        total - F.lag(total).over(run_window), ms - F.lag(ms).over(run_window)
    )
    return (
        early_points.withColumn("rate", rate)
        .where(F.col("rate") > 0)
        .groupBy("run_id")
        .agg(
            F.median("rate").alias("early_ps"),
            F.median(F.when(F.col("nth") > EARLY_POINTS // 2, F.col("rate"))).alias(
                "settled_ps"
            ),
        )
    )


def _duration_features(
    points: DataFrame, registry: DataFrame, configs: DataFrame
) -> DataFrame:
    features = setup_features(
        *log_with_missing_flag(F.col("planned_pages"), _TYPICAL_PAGES),
        *log_with_missing_flag(F.col("early_ps"), _TYPICAL_RATE),
        *log_with_missing_flag(F.col("settled_ps"), _TYPICAL_RATE),
    )
    return (
        registry.where(F.col("planned_pages") > 0)
        .join(early_rates(points), "run_id", "left")
        .join(configs, "config_id", "left")
        .select("run_id", features.alias("features"))
    )


def fit_duration_model(
    points: DataFrame, registry: DataFrame, configs: DataFrame, folder: str
) -> FitResult:
    """Fit a duration model on finished runs, using their planned pages, setup and early rates."""
    points = storage.materialize(points)
    ms = epoch_millis("ts")
    durations = (
        points.groupBy("run_id")
        .agg(
            (F.max_by(ms, "line_no") - F.min_by(ms, "line_no")).alias("actual_ms"),
            F.count("*").alias("n_points"),
        )
        .where((F.col("n_points") > EARLY_POINTS) & (F.col("actual_ms") > 0))
        .withColumn("label", F.log("actual_ms"))
    )
    features = _duration_features(
        points, registry.where(F.col("outcome") == FINISHED), configs
    )
    scored = cross_fit(durations.join(features, "run_id"), _ridge, folder)
    predictions = scored.select(
        "run_id", "fold", "actual_ms", F.exp("score").alias("predicted_ms")
    )
    return _report_fit("duration", predictions, _mean_abs_log_error(scored))


def predict_durations(
    points: DataFrame, registry: DataFrame, configs: DataFrame, folder: str
) -> DataFrame:
    """Return ``predicted_ms`` for each registered run with planned pages, including runs in progress."""
    score = linear_score(
        LinearRegressionModel.load(model_path(folder)), F.col("features")
    )
    features = _duration_features(points, registry, configs)
    return features.select("run_id", F.exp(score).alias("predicted_ms"))


def _risk_features() -> Column:
    return setup_features(
        *log_with_missing_flag(F.col("planned_pages"), _TYPICAL_PAGES)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fit_risk_model(registry: DataFrame, configs: DataFrame, folder: str) -> FitResult:
    """Fit a failure classifier and predict ``risk`` for every registered run, labelled or not."""
    failed = F.when(F.col("outcome") == FAILED, True).when(
        F.col("outcome") == FINISHED, False
    )
    examples = registry.join(configs, "config_id", "left").select(
        "run_id",
        failed.alias("failed"),
        failed.cast(DOUBLE).alias("label"),
        _risk_features().alias("features"),
    )
    scored = cross_fit(examples, _logistic, folder).withColumn(
        "risk", _sigmoid(F.col("score"))
    )

    eval_set = scored.dropna(subset=["label", "risk"])
    means = eval_set.agg(
        F.avg("risk").alias("mean_risk"), F.avg("label").alias("failed_share")
    )
    metrics = means.first().asDict() | {"area_under_roc": None}
    if metrics["failed_share"] not in (None, 0, 1):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
        metrics["area_under_roc"] = evaluator.evaluate(eval_set)
    return _report_fit(
        "risk", scored.select("run_id", "fold", "failed", "risk"), metrics
    )


def predict_risks(planned_runs: DataFrame, folder: str) -> DataFrame:
    """Add ``risk`` to rows with ``workers``, ``planned_pages`` and the four settings."""
    score = linear_score(
        LogisticRegressionModel.load(model_path(folder)), _risk_features()
    )
    return planned_runs.withColumn("risk", _sigmoid(score))
