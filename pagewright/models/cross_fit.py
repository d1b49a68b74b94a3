"""Out-of-fold predictions: each run is scored by a model that was not trained on it."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.schemas import DOUBLE, INT

log = logging.getLogger(__name__)

FOLDS = 5

# Scores are logarithms or log-odds. Clipping to this bound keeps exp(score) positive and finite.
_MAX_SCORE = 50.0


@dataclass(frozen=True)
class FitResult:
    """Out-of-fold predictions and their evaluation metrics."""

    predictions: DataFrame
    quality: dict[str, float | None]


def model_path(folder: str) -> str:
    """Return the model path within a job's output ``folder``."""
    return f"{folder}/model"


def linear_score(model: Model | None, features: Column) -> Column:
    """Build an expression that applies a linear model to a feature array; null without a model."""
    if model is None:
        return F.lit(None).cast(DOUBLE)
    weights = F.expr(
        f"array({', '.join(f'{float(w)!r}D' for w in model.coefficients.toArray())})"
    )
    terms = F.zip_with(features, weights, lambda value, weight: value * weight)
    score = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return F.greatest(F.least(score, F.lit(_MAX_SCORE)), F.lit(-_MAX_SCORE))


def cross_fit(
    examples: DataFrame, estimator_factory: Callable[[], Estimator], folder: str
) -> DataFrame:
    """Add ``fold`` and the out-of-fold ``score`` to rows with ``run_id``, ``features`` and ``label``.

    Unlabelled rows are scored but excluded from training. The score is null if no other fold has a
    label. A model trained on all labelled rows is saved in ``folder``.
    """
    with_folds = examples.withColumn("fold", F.pmod("run_id", F.lit(FOLDS)).cast(INT))
    examples, fold = storage.materialize(with_folds), F.col("fold")
    labelled = examples.dropna(subset="label").select(
        "fold", "label", array_to_vector(F.col("features")).alias("features")
    )
    labelled_folds = set(labelled.agg(F.collect_set(fold)).first()[0])

    def fit_excluding_fold(held_out: int | None) -> Model | None:
        if not labelled_folds - {held_out}:
            return None
        model = estimator_factory().fit(labelled.where(~fold.eqNullSafe(held_out)))
        if held_out is None:
            storage.claim_output_path(examples.sparkSession, model_path(folder))
            model.write().overwrite().save(model_path(folder))
        return model

    with ThreadPoolExecutor(FOLDS + 1) as pool:
        # Each wrapper holds one copy of Spark's local properties, which threads must not share.
        futures = [
            pool.submit(
                inheritable_thread_target(examples.sparkSession)(fit_excluding_fold),
                held_out,
            )
            for held_out in (None, *range(FOLDS))
        ]
        _, *models = (future.result() for future in futures)
    if not labelled_folds:
        log.warning("No labelled runs, so no model was saved in %s", folder)

    scores = [
        F.when(fold == n, linear_score(m, F.col("features")))
        for n, m in enumerate(models)
    ]
    return examples.withColumn("score", F.coalesce(*scores))
