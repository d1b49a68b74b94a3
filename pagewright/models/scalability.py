"""Universal Scalability Law (USL) model of a configuration's throughput by connection count.

At ``w`` workers the USL predicts ``unit_ps * w / (1 + contention * (w-1) + crosstalk * w * (w-1))``.
Contention makes throughput plateau, and crosstalk makes it decline.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pagewright.operators.benchmarks import SETUP_KEYS
from pagewright.schemas import DOUBLE, INT, LONG, struct_of
from pagewright.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_WORKERS = 64

# Fitting three parameters requires at least this many distinct worker counts.
_MIN_WORKER_COUNTS = 3

# The grid search starts with these values for both coefficients, then refines around the best point.
_COARSE_GRID = np.concatenate([[0.0], np.logspace(-8, 6, 281)])
_GRID_REFINEMENTS = 12

_FIT_SCHEMA = struct_of(
    config_id=LONG,
    n_runs=LONG,
    unit_ps=DOUBLE,
    contention=DOUBLE,
    crosstalk=DOUBLE,
    rmse_ps=DOUBLE,
    best_workers=INT,
)


def _speedup(
    workers: np.ndarray, contention: np.ndarray, crosstalk: np.ndarray
) -> np.ndarray:
    return workers / (1 + (workers - 1) * (contention + crosstalk * workers))


def _fit_config(setups: pa.Table) -> pa.Table:
    """Fit one configuration by least squares, deriving ``unit_ps`` from the two coefficients."""
    if len(setups) < _MIN_WORKER_COUNTS:
        return to_arrow_schema(_FIT_SCHEMA).empty_table()
    workers, n_runs, mean, variance = (
        setups[name].to_numpy().astype(float)
        for name in ("workers", "n_runs", "mean", "variance")
    )

    def grid_search(
        contentions: np.ndarray, crosstalks: np.ndarray
    ) -> tuple[float, ...]:
        speedups = _speedup(
            workers, contentions[:, None, None], crosstalks[None, :, None]
        )
        unit_rates = (speedups @ (n_runs * mean)) / (speedups**2 @ n_runs)
        errors = (unit_rates[..., None] * speedups - mean) ** 2 @ n_runs
        row, column = np.unravel_index(errors.argmin(), errors.shape)
        return (
            contentions[row],
            crosstalks[column],
            unit_rates[row, column],
            errors[row, column],
        )

    contention, crosstalk, unit_rate, error = grid_search(_COARSE_GRID, _COARSE_GRID)
    for iteration in range(_GRID_REFINEMENTS):
        scales = np.logspace(-1, 1, 41) ** (0.6**iteration)
        contention, crosstalk, unit_rate, error = grid_search(
            contention * scales, crosstalk * scales
        )

    candidates = np.arange(1, MAX_WORKERS + 1)
    fit = {
        "config_id": setups["config_id"][0].as_py(),
        "n_runs": int(n_runs.sum()),
        "unit_ps": unit_rate,
        "contention": contention,
        "crosstalk": crosstalk,
        "rmse_ps": np.sqrt((error + variance @ n_runs) / n_runs.sum()),
        "best_workers": candidates[
            _speedup(candidates, contention, crosstalk).argmax()
        ],
    }
    return pa.Table.from_pylist([fit], to_arrow_schema(_FIT_SCHEMA))


def fit_scalability(runs: DataFrame) -> DataFrame:
    """Fit the USL to the rates of each configuration's runs and recommend a worker count.

    The count, mean and variance per worker count are sufficient statistics for the squared error.
    Spark pre-aggregates the runs to these, so each fit receives one row per worker count.
    """
    setups = (
        runs.where(F.col("workers") >= 1)
        .groupBy(*SETUP_KEYS)
        .agg(
            F.count("*").alias("n_runs"),
            F.avg("pages_ps").alias("mean"),
            F.var_pop("pages_ps").alias("variance"),
        )
    )
    return setups.groupBy("config_id").applyInArrow(_fit_config, _FIT_SCHEMA)
