"""Anomaly detection for benchmark runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.operators.benchmarks import (
    SETUP_KEYS,
    timed_inserts,
    with_default_workers,
)
from pagewright.operators.joins import join_lookup
from pagewright.operators.progress import summarize_logs
from pagewright.operators.throughput import QUEUE_LIMIT

# The conventional outlier threshold for a robust z-score.
SCORE_LIMIT = 3.5

# Minimum number of runs for a peer group to serve as a baseline.
MIN_PEER_RUNS = 5

# The source column for each signal.
_SIGNALS = {"rate": "pages_ps", "queue": "peak_queue", "latency": "ms_per_row"}

# Differences well below these scales are negligible: queues of 5 and 500 rows both count as empty.
_UNITS = {"pages_ps": 1, "peak_queue": QUEUE_LIMIT, "ms_per_row": 0.001}

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349

# Floor on the spread, so a difference of a few percent is not an outlier in a low-variance group.
_MIN_LOG_SPREAD = 0.1


def _run_signals(
    log_lines: DataFrame, events: DataFrame, registry: DataFrame
) -> DataFrame:
    latency = F.try_divide(F.sum("insert_ms"), F.sum("n_rows")).alias("ms_per_row")
    return (
        summarize_logs(log_lines)
        .select("run_id", "pages_ps", "peak_queue")
        .join(
            timed_inserts(events, "n_rows").groupBy("run_id").agg(latency),
            "run_id",
            "full",
        )
        .join(
            with_default_workers(registry).select("run_id", *SETUP_KEYS),
            "run_id",
            "left",
        )
    )


def _to_log_scale(column: str) -> Column:
    """Log-transform a column, because benchmark results vary multiplicatively."""
    value = F.col(column)
    return F.log1p(F.when(value < 0, 0).otherwise(value) / _UNITS[column])


def score_runs(
    log_lines: DataFrame, events: DataFrame, registry: DataFrame
) -> DataFrame:
    """Score each measured run by how far its rate, queue and latency deviate from its peer group.

    ``peers`` names the group: runs with the same ``setup``, falling back to the same ``workers``
    and then ``all`` if there are too few. Deviations are robust z-scores based on the group's median
    and interquartile range. ``score`` is the largest absolute z-score and ``signal`` names it.
    """
    runs = storage.materialize(_run_signals(log_lines, events, registry))
    group_keys = F.array(
        F.concat(F.lit("setup "), "config_id", F.lit(" "), "workers"),
        F.concat(F.lit("workers "), "workers"),
        F.lit("all"),
    )
    memberships = runs.select("*", F.posexplode(group_keys).alias("breadth", "group"))
    members = memberships.dropna(subset="group")
    quartiles = [
        F.percentile_approx(_to_log_scale(column), [0.25, 0.5, 0.75]).alias(signal)
        for signal, column in _SIGNALS.items()
    ]
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("n_peers"), *quartiles
    )
    baselines = group_stats.where(
        (F.col("n_peers") >= MIN_PEER_RUNS) | (F.col("group") == "all")
    )
    quartile_cols = [
        F.col(name)[n].alias(f"{name}_{n}") for name in _SIGNALS for n in range(3)
    ]

    def z_score(signal: str) -> Column:
        q1, median, q3 = (F.col(f"{signal}_{n}") for n in range(3))
        spread = F.greatest((q3 - q1) / _IQR_PER_SIGMA, F.lit(_MIN_LOG_SPREAD))
        return ((_to_log_scale(_SIGNALS[signal]) - median) / spread).alias(
            f"{signal}_z"
        )

    group_scores = F.struct(
        *SETUP_KEYS,
        *_SIGNALS.values(),
        F.substring_index("group", " ", 1).alias("peers"),
        "n_peers",
        *map(z_score, _SIGNALS),
    )
    scored = (
        join_lookup(
            members,
            baselines.select("group", "n_peers", *quartile_cols),
            "group",
            ["run_id"],
        )
        .groupBy("run_id")
        .agg(F.min_by(group_scores, "breadth").alias("narrowest"))
        .select("run_id", "narrowest.*")
    )
    top_signal = F.greatest(
        *(
            F.struct(F.abs(f"{name}_z").alias("z"), F.lit(name).alias("name"))
            for name in _SIGNALS
        )
    )
    return scored.withColumns(
        {
            "score": top_signal["z"],
            "signal": F.when(top_signal["z"].isNotNull(), top_signal["name"]),
            "anomalous": F.coalesce(top_signal["z"] > SCORE_LIMIT, F.lit(False)),
        }
    )
