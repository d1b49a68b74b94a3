"""Estimate each setup's insert cost per row and per kilobyte."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.operators.benchmarks import SETUP_KEYS, run_setups, timed_inserts
from pagewright.operators.flat_rows import is_loadable, get_position_columns
from pagewright.schemas import DOUBLE

MIN_EVENTS = 10


def fit_insert_costs(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Fit ``ms = ms_per_row * rows + ms_per_kb * kb`` for each setup by least squares.

    The fit needs only the sums of the pairwise products of the three variables, so one aggregation
    covers all setups. If every event has the same bytes per row, the predictors are collinear and
    both costs are null.
    """
    n_rows = F.col("n_rows")
    n_bytes = F.col("n_bytes")
    terms = {"rows": n_rows, "bytes": n_bytes, "ms": F.col("insert_ms")}
    products = {
        f"{a}_{b}": terms[a].cast(DOUBLE) * terms[b]
        for a, b in combinations_with_replacement(terms, 2)
    }
    agg_exprs = [
        *(F.sum(name).alias(name) for name in ("n_events", *products)),
        F.min("thinnest").alias("thinnest"),
        F.max("thickest").alias("thickest"),
    ]
    event_stats = {
        "n_events": F.lit(1),
        "thinnest": n_bytes / n_rows,
        "thickest": n_bytes / n_rows,
    }
    setup_stats = (
        timed_inserts(events.where((n_rows > 0) & (n_bytes > 0)), "n_rows", "n_bytes")
        .withColumns(products | event_stats)
        .groupBy("run_id")
        .agg(*agg_exprs)
        .join(run_setups(registry), "run_id")
        .groupBy(*SETUP_KEYS)
        .agg(*agg_exprs)
        .where(F.col("n_events") >= MIN_EVENTS)
    )

    rows_rows, rows_bytes, rows_ms, bytes_bytes, bytes_ms, ms_ms = map(F.col, products)
    is_full_rank = F.col("thinnest") < F.col("thickest")
    determinant = F.when(
        is_full_rank, rows_rows * bytes_bytes - rows_bytes * rows_bytes
    )
    ms_per_row = F.try_divide(
        rows_ms * bytes_bytes - bytes_ms * rows_bytes, determinant
    )
    ms_per_byte = F.try_divide(bytes_ms * rows_rows - rows_ms * rows_bytes, determinant)
    # Floating-point error can make the residual sum of squares slightly negative for a perfect fit.
    squared_error = F.abs(ms_ms - ms_per_row * rows_ms - ms_per_byte * bytes_ms)
    return setup_stats.select(
        *SETUP_KEYS,
        "n_events",
        ms_per_row.alias("ms_per_row"),
        (1000 * ms_per_byte).alias("ms_per_kb"),
        F.sqrt(squared_error / F.col("n_events")).alias("rmse_ms"),
    )


def estimate_load_times(staged_rows: DataFrame, costs: DataFrame) -> DataFrame:
    """Estimate the time to load the staged rows for each setup with known costs.

    Assumes workers are never idle. A load inserts each page's first loadable row, whose size is
    approximated by the byte length of its text.
    """
    size = F.coalesce(F.octet_length("revision_text"), F.lit(0))
    first_row_size = F.min_by(size, F.struct(*get_position_columns(staged_rows)))
    page_sizes = (
        staged_rows.where(is_loadable())
        .groupBy("page_id")
        .agg(first_row_size.alias("size"))
    )
    n_bytes = F.coalesce(F.sum("size"), F.lit(0))
    totals = page_sizes.agg(
        F.struct(F.count("*").alias("n_rows"), n_bytes.alias("text_bytes"))
    )

    row_ms = F.col("ms_per_row") * F.col("n_rows")
    text_ms = F.col("ms_per_kb") * F.col("text_bytes") / 1000
    return (
        costs.where(F.col("ms_per_row").isNotNull() & (F.col("workers") >= 1))
        .withColumn("totals", totals.scalar())
        .select("*", "totals.*")
        .withColumn("estimated_ms", (row_ms + text_ms) / F.col("workers"))
        .select(*SETUP_KEYS, "n_rows", "text_bytes", "estimated_ms")
    )
