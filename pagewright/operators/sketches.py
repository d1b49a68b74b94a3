"""Approximate statistics for sizing loads, using bounded-size mergeable sketches to avoid skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewright.functions.times import millis_between
from pagewright.operators.throughput import deduplicate_events
from pagewright.schemas import INT, LONG


def page_size_quantiles(
    stage: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate article and redirect text size quantiles, with rank error at most ``1 / accuracy``."""
    size = F.octet_length("revision_text").cast(LONG)
    fractions = [permille / 1000 for permille in permilles]
    return (
        stage.dropna(subset="revision_text")
        .groupBy(F.coalesce("is_redirect", F.lit(False)).alias("is_redirect"))
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx(size, fractions, accuracy).alias("text_bytes"),
        )
        .withColumn("permille", F.lit(list(permilles)))
        .select(
            "is_redirect", "n_rows", F.inline(F.arrays_zip("permille", "text_bytes"))
        )
        .select("is_redirect", "permille", "n_rows", "text_bytes")
    )


def wait_quantiles(
    events: DataFrame, percents: Sequence[int] = (50, 95, 99), accuracy: int = 1_000
) -> DataFrame:
    """Estimate enqueue-to-write latency quantiles per run, with rank error at most ``1 / accuracy``."""
    valid = events.where(F.col("done_ts") >= F.col("enqueued_ts"))
    latencies = deduplicate_events(
        valid.withColumn("ms", millis_between("enqueued_ts", "done_ts")), "ms"
    )
    estimates = F.percentile_approx(
        "ms", [percent / 100 for percent in percents], accuracy
    )
    return latencies.groupBy("run_id").agg(
        F.count("*").alias("n_events"),
        *(
            estimates[index].alias(f"p{percent}_ms")
            for index, percent in enumerate(percents)
        ),
        F.max("ms").alias("max_ms"),
    )


def changed_pages(feed: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate distinct pages revised per month, year and ``all`` time, to about 0.6 percent.

    One HyperLogLog sketch is built per month, and these are merged for the longer periods.
    """
    day = F.to_date("ts")
    monthly_sketches = (
        feed.dropna(subset="ts")
        .groupBy(F.year(day).alias("year"), F.month(day).alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("page_id", precision_bits).alias("pages"),
        )
    )
    periods = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        F.format_string("%04d", "year"),
        F.lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("pages")).alias("changed_pages"),
        )
    )


def most_revised_pages(feed: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all pages with over ``min_share`` of the feed's rows, and none with under half that.

    The sketch tracks ten counters per possible heavy hitter. Regardless of row order, it never
    undercounts, and overcounts by at most about a fifth of the threshold.
    """
    max_pages = round(1 / min_share)
    top_k = F.call_function(
        "approx_top_k", "page_id", F.lit(2 * max_pages), F.lit(10 * max_pages)
    )
    return (
        feed.agg(top_k.alias("top"), F.count("*").alias("n_rows"))
        .select("n_rows", F.inline("top").alias("page_id", "estimated_rows"))
        .where(F.col("estimated_rows") > min_share * F.col("n_rows"))
        .drop("n_rows")
    )


def compute_key_ranges(
    stage: DataFrame, n_ranges: int = 16, accuracy: int = 10_000
) -> DataFrame:
    """Split the page ids into at most ``n_ranges`` balanced ranges with exact row counts."""
    ids = stage.select("page_id").dropna()
    fractions = [range_no / n_ranges for range_no in range(1, n_ranges + 1)]
    bounds = ids.agg(F.percentile_approx("page_id", fractions, accuracy)).scalar()
    exceeds_bound = [
        (F.col("page_id") > F.col("bounds")[index]).cast(INT)
        for index in range(n_ranges - 1)
    ]
    ranges = (
        ids.withColumn("bounds", bounds)
        .groupBy(sum(exceeds_bound, F.lit(0)).alias("bounds_passed"))
        .agg(
            F.min("page_id").alias("min_page_id"),
            F.max("page_id").alias("max_page_id"),
            F.count("*").alias("n_rows"),
        )
    )
    # An unpartitioned window is safe here: there are at most ``n_ranges`` rows.
    range_no = F.row_number().over(Window.orderBy("bounds_passed"))
    return ranges.select(
        range_no.alias("range_no"), "min_page_id", "max_page_id", "n_rows"
    )
