"""Comparisons of benchmark loads across database configurations and worker counts.

A *setup* is a configuration with a worker count. Logs and events are aggregated per run before they
are joined to the run register. Where a run still has many rows, that join is broadcast or salted.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pagewright.functions.times import (
    epoch_micros,
    epoch_millis,
    floor_div,
    floor_to,
    from_epoch_millis,
    per_second,
    millis_between,
)
from pagewright.operators import quantiles
from pagewright.operators.joins import join_lookup
from pagewright.operators.ordered import Ordering, next_value, group_aggregate
from pagewright.operators.progress import (
    line_ordering,
    compute_log_steps,
    summarize_logs,
)
from pagewright.operators.throughput import deduplicate_events
from pagewright.schemas import DEFAULT_WORKERS
from pagewright.session import shuffle_partitions

SETUP_KEYS = ("config_id", "workers")

FINISHED = "finished"
FAILED = "failed"

# Long gaps in a log are forward-filled in blocks of this many ticks, exploded by separate tasks.
_TICKS_PER_BLOCK = 4_096

# The range join on active periods uses bins of 2**bits ms, from 16 ms to 70 minutes.
_GRID_BITS = (4, 7, 10, 13, 16, 19, 22)


def with_default_workers(register: DataFrame) -> DataFrame:
    """Fill null worker counts with the loader's default."""
    return register.withColumn("workers", F.coalesce("workers", F.lit(DEFAULT_WORKERS)))


def run_setups(register: DataFrame) -> DataFrame:
    """Return the ``run_id`` and setup keys of registered runs with a non-null ``config_id``."""
    return (
        with_default_workers(register)
        .dropna(subset="config_id")
        .select("run_id", *SETUP_KEYS)
    )


def _join_setups(rows: DataFrame, register: DataFrame, spread_by: str) -> DataFrame:
    return join_lookup(rows, run_setups(register), "run_id", [spread_by])


def rated_runs(lines: DataFrame, register: DataFrame) -> DataFrame:
    """Join finished runs that have a ``config_id`` to their log rates, keeping positive rates."""
    finished = with_default_workers(register).where(F.col("outcome") == FINISHED)
    rates = (
        summarize_logs(lines).select("run_id", "pages_ps").where(F.col("pages_ps") > 0)
    )
    return finished.dropna(subset="config_id").join(rates, "run_id")


def summarize_runs(
    lines: DataFrame, register: DataFrame, configs: DataFrame
) -> DataFrame:
    """Return one summary row for every run that has a log or a register entry."""
    planned_pages = F.col("planned_pages")
    return (
        summarize_logs(lines)
        .join(with_default_workers(register), "run_id", "full")
        .join(configs, "config_id", "left")
        .fillna(0, ["n_points", "bad_lines"])
        .select(
            "run_id",
            "config_name",
            "workers",
            "n_points",
            "bad_lines",
            "first_ts",
            "last_ts",
            "final_pages",
            "peak_queue",
            "pages_ps",
            F.when(planned_pages > 0, F.col("final_pages") / planned_pages).alias(
                "completion"
            ),
        )
    )


def _rates_by_setup(runs: DataFrame) -> DataFrame:
    value_counts = runs.select(
        *SETUP_KEYS, F.col("pages_ps").alias("value"), F.lit(1).alias("n")
    )
    return quantiles.rank_values(value_counts, SETUP_KEYS).agg(
        F.sum("n").alias("n_runs"),
        quantiles.median().alias("median_ps"),
        F.min("value").alias("min_ps"),
        F.max("value").alias("max_ps"),
    )


def rank_configs(runs: DataFrame, configs: DataFrame) -> DataFrame:
    """Rank the known configurations by median rate at each worker count.

    ``vs_baseline`` compares each with the configuration that has the smallest id.
    """
    is_baseline = F.col("config_id") == configs.agg(F.min("config_id")).scalar()
    config_lookup = configs.select(
        "config_id", "config_name", is_baseline.alias("is_baseline")
    )
    workers_window = Window.partitionBy("workers")
    rank_window = workers_window.orderBy(F.desc("median_ps"), "config_id")
    baseline_ps = F.max(F.when(F.col("is_baseline"), F.col("median_ps"))).over(
        workers_window
    )
    return (
        _rates_by_setup(runs)
        .join(config_lookup, "config_id")
        .select(
            "workers",
            "config_id",
            "config_name",
            "n_runs",
            "median_ps",
            "min_ps",
            "max_ps",
            F.row_number().over(rank_window).alias("place"),
            (F.col("median_ps") / baseline_ps).alias("vs_baseline"),
        )
    )


def scaling_by_workers(runs: DataFrame) -> DataFrame:
    """Compute each configuration's speedup and efficiency against its lowest tested worker count."""
    config_window = Window.partitionBy("config_id")
    baseline = F.min(F.struct("workers", "median_ps")).over(config_window)
    speedup = F.col("median_ps") / baseline["median_ps"]
    rank = F.row_number().over(config_window.orderBy(F.desc("median_ps"), "workers"))
    return _rates_by_setup(runs.where(F.col("workers") >= 1)).select(
        *SETUP_KEYS,
        "n_runs",
        "median_ps",
        speedup.alias("speedup"),
        (speedup * baseline["workers"] / F.col("workers")).alias("efficiency"),
        (rank == 1).alias("is_best"),
    )


def find_regressions(
    runs: DataFrame, history: int = 5, min_history: int = 3, threshold: float = 0.8
) -> DataFrame:
    """Flag runs below ``threshold`` times the median rate of their setup's preceding runs."""

    def collect_prior_rates(window: WindowSpec) -> dict[str, Column]:
        rates = F.collect_list("pages_ps").over(window.rowsBetween(-history, -1))
        return {"earlier": F.sort_array(rates)}

    run_rates = runs.dropna(subset="started_ts").select(
        "run_id", *SETUP_KEYS, "started_ts", "pages_ps"
    )
    ordering, run_rates = Ordering.by_sorting(
        run_rates, SETUP_KEYS, ["started_ts", "run_id"]
    )
    n_prior = F.array_size("earlier")
    middle_sum = F.get("earlier", F.shiftright(n_prior - 1, 1)) + F.get(
        "earlier", F.shiftright(n_prior, 1)
    )
    baseline = F.when(n_prior >= min_history, middle_sum / 2)
    ratio = F.col("pages_ps") / baseline
    return ordering.look_back(run_rates, history, collect_prior_rates).select(
        "run_id",
        *SETUP_KEYS,
        "pages_ps",
        baseline.alias("baseline_ps"),
        ratio.alias("ratio"),
        (ratio < threshold).alias("regressed"),
    )


def _forward_fill_ticks(points: DataFrame, tick_s: int) -> DataFrame:
    """Resample each run's page totals to ticks and return the tick range each total fills."""
    tick_us = tick_s * 1_000_000
    progress = points.select(
        "run_id", "line_no", epoch_micros("ts").alias("us"), "total_pages"
    )
    with_bounds = line_ordering().scan(
        progress, start=group_aggregate(F.min, "us"), end=group_aggregate(F.max, "us")
    )
    first_tick = floor_div(F.col("us") - F.col("start") + tick_us - 1, tick_us)
    final_tick = floor_div(F.col("end") - F.col("start"), tick_us)
    latest_total = F.max_by("total_pages", F.struct("us", "line_no"))
    tick_totals = (
        with_bounds.groupBy(
            "run_id", first_tick.alias("first_tick"), final_tick.alias("final_tick")
        )
        .agg(latest_total.alias("total_pages"))
        .where(F.col("first_tick") <= F.col("final_tick"))
    )

    with_next = Ordering.by_position("run_id", "first_tick").scan(
        tick_totals, next=next_value("first_tick")
    )
    last_tick = F.coalesce(F.col("next") - 1, "final_tick")
    return with_next.select(
        "run_id", "first_tick", last_tick.alias("last_tick"), "total_pages"
    )


def align_curves(points: DataFrame, register: DataFrame, tick_s: int = 10) -> DataFrame:
    """Resample progress curves every ``tick_s`` seconds and aggregate by setup and elapsed time."""
    blocks = F.sequence("first_tick", "last_tick", F.lit(_TICKS_PER_BLOCK))
    ticks = F.sequence(
        "block", F.least(F.col("block") + _TICKS_PER_BLOCK - 1, "last_tick")
    )
    return (
        _forward_fill_ticks(points, tick_s)
        .transform(_join_setups, register, "first_tick")
        .withColumn("block", F.explode(blocks))
        # Blocks are small until they are exploded, so Spark must not coalesce these partitions.
        .repartition(shuffle_partitions(points.sparkSession), "run_id", "block")
        .withColumn("tick", F.explode(ticks))
        .groupBy(*SETUP_KEYS, (F.col("tick") * tick_s).alias("elapsed_s"))
        .agg(
            F.count("*").alias("n_runs"),
            F.avg("total_pages").alias("mean_pages"),
            F.min("total_pages").alias("min_pages"),
            F.max("total_pages").alias("max_pages"),
        )
    )


def rates_by_table_size(
    points: DataFrame, register: DataFrame, bin_size: int = 10_000
) -> DataFrame:
    """Compute each setup's insert rate by table size, in bins of ``bin_size`` rows."""
    sums = F.sum("pages_gained").alias("pages_gained"), F.sum("elapsed_ms").alias(
        "elapsed_ms"
    )
    return (
        compute_log_steps(points)
        .where((F.col("elapsed_ms") > 0) & (F.col("gain") >= 0))
        .withColumnRenamed("gain", "pages_gained")
        .groupBy("run_id", floor_to("start.total_pages", bin_size).alias("band_start"))
        .agg(*sums)
        .transform(_join_setups, register, "band_start")
        .groupBy(*SETUP_KEYS, "band_start")
        .agg(F.count("*").alias("n_runs"), *sums)
        .withColumn("pages_ps", per_second("pages_gained", "elapsed_ms"))
    )


def find_overlaps(events: DataFrame, register: DataFrame) -> DataFrame:
    """Return the pairs of runs that were active on the same database host at the same time.

    Two periods overlap if one starts inside the other. This is a binned range join: each period is
    binned at a size suited to its length, and each start is looked up at every bin size. A run is
    thus compared only with runs that start in or near its period, rather than all runs on its host,
    and only once with each.
    """
    periods = (
        events.groupBy("run_id")
        .agg(
            epoch_millis(F.min("enqueued_ts")).alias("start"),
            epoch_millis(F.max("done_ts")).alias("end"),
        )
        .where(F.col("end") > F.col("start"))
        .join(register.select("run_id", "db_host").dropna(), "run_id")
    )
    start = F.col("start")
    end = F.col("end")
    period = F.struct("start", "run_id", "end")

    def to_bin(ms: Column) -> Column:
        return F.call_function("shiftright", ms, F.col("grid"))

    candidate_bits = [F.when(end - start >= 2**bits, bits) for bits in _GRID_BITS]
    period_bins = periods.withColumn(
        "grid", F.greatest(F.lit(_GRID_BITS[0]), *candidate_bits)
    ).select(
        "db_host",
        "grid",
        F.explode(F.sequence(to_bin(start), to_bin(end - 1))).alias("cell"),
        period.alias("earlier"),
    )
    start_bins = periods.withColumn("grid", F.explode(F.lit(list(_GRID_BITS)))).select(
        "db_host", "grid", to_bin(start).alias("cell"), period.alias("later")
    )

    earlier, later = F.col("earlier"), F.col("later")
    return (
        period_bins.join(start_bins, ["db_host", "grid", "cell"])
        .where((earlier < later) & (later["start"] < earlier["end"]))
        .select(
            F.least(earlier["run_id"], later["run_id"]).alias("run_a"),
            F.greatest(earlier["run_id"], later["run_id"]).alias("run_b"),
            "db_host",
            from_epoch_millis(later["start"]).alias("overlap_start"),
            (F.least(earlier["end"], later["end"]) - later["start"]).alias(
                "overlap_ms"
            ),
        )
    )


def timed_inserts(events: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated, completed insert events with their latency as ``insert_ms``."""
    completed = events.where(F.col("done_ts") >= F.col("taken_ts"))
    with_latency = completed.withColumn(
        "insert_ms", millis_between("taken_ts", "done_ts")
    )
    return deduplicate_events(with_latency, "insert_ms", *columns)


def latency_percentiles(events: DataFrame, register: DataFrame) -> DataFrame:
    """Compute exact percentiles of batch insert latency for each setup."""
    value_counts = (
        timed_inserts(events)
        .groupBy("run_id", F.col("insert_ms").alias("value"))
        .agg(F.count("*").alias("n"))
        .transform(_join_setups, register, "value")
    )
    return quantiles.rank_values(value_counts, SETUP_KEYS).agg(
        F.sum("n").alias("n_events"),
        *(quantiles.percentile(p).alias(f"p{p}_ms") for p in (50, 95, 99)),
        F.max("value").alias("max_ms"),
    )
