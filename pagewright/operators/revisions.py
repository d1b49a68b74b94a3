"""Build page histories from a revision feed that may contain late or duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.functions.times import interval_index
from pagewright.operators.chains import traverse_links
from pagewright.operators.flat_rows import parent_or_null
from pagewright.operators.joins import find_hot_keys, salted_join
from pagewright.operators.ordered import Ordering, next_value, row_number
from pagewright.schemas import DOUBLE, MAX_TARGET_ID

_DAY_MS = 86_400_000


def _deduplicate_revisions(feed: DataFrame, *columns: str) -> DataFrame:
    return feed.select("revision_id", "page_id", *columns).distinct()


def nest_by_page(feed: DataFrame) -> DataFrame:
    """Return one row per page with its revision ids, ordered by timestamp (nulls first), then id.

    Long histories are deduplicated and sorted per day across many tasks, so the final aggregation
    only concatenates sorted arrays of ids. Each page's row must still fit in memory, so for
    histories of a hundred million revisions use :func:`compute_validity_periods`.
    """
    sorted_ids = F.sort_array(F.collect_set(F.struct("ts", "revision_id")))[
        "revision_id"
    ]
    daily = feed.groupBy("page_id", interval_index("ts", _DAY_MS).alias("day")).agg(
        sorted_ids.alias("ids"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    id_arrays = F.sort_array(F.collect_list(F.struct("day", "ids")))["ids"]
    return daily.groupBy("page_id").agg(
        F.sum(F.array_size("ids")).alias("revision_count"),
        F.flatten(id_arrays).alias("revision_ids"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def compute_validity_periods(feed: DataFrame) -> DataFrame:
    """Assign each timestamped revision a per-page version and validity period (SCD Type 2)."""
    revisions = _deduplicate_revisions(feed.dropna(subset="ts"), "ts")
    ordering, revisions = Ordering.by_sorting(
        revisions, ["page_id"], ["ts", "revision_id"]
    )
    periods = ordering.scan(revisions, version=row_number(), valid_to=next_value("ts"))
    return periods.select(
        "revision_id", "page_id", "version", F.col("ts").alias("valid_from"), "valid_to"
    )


def get_latest_revisions(feed: DataFrame) -> DataFrame:
    """Return each page's latest revision by timestamp, then id. Supports streaming input."""
    latest = F.max(
        F.struct("ts", "revision_id", parent_or_null().alias("parent_id"), "sha1")
    )
    return (
        feed.groupBy("page_id")
        .agg(latest.alias("newest"))
        .select(
            "page_id",
            "newest.revision_id",
            "newest.parent_id",
            "newest.ts",
            "newest.sha1",
        )
    )


def count_missing_revisions(target: DataFrame, feed: DataFrame) -> DataFrame:
    """Count the newer feed revisions of each stale loaded page and report when it became stale."""
    loaded = target.select(
        "page_id",
        F.col("revision_id").alias("loaded_revision_id"),
        F.col("ts").alias("loaded_ts"),
    )
    hot_keys = find_hot_keys(feed, "page_id")
    return (
        salted_join(
            _deduplicate_revisions(feed, "ts"),
            loaded,
            "page_id",
            ["revision_id"],
            hot=hot_keys,
        )
        .where(F.col("ts") > F.col("loaded_ts"))
        .groupBy("page_id", "loaded_revision_id")
        .agg(
            F.count("*").alias("missed"),
            F.min("ts").alias("stale_since"),
            F.max(F.struct("ts", "revision_id"))["revision_id"].alias(
                "newest_revision_id"
            ),
        )
    )


def trace_lineage(feed: DataFrame) -> DataFrame:
    """Trace each revision to a root (``rooted``), a missing parent (``broken``) or a ``loop``."""
    links = _deduplicate_revisions(feed, "parent_id").select(
        "page_id", F.col("revision_id").alias("node"), parent_or_null().alias("target")
    )
    status = F.when(F.col("loops"), "loop").when(F.col("target").isNull(), "rooted")
    return traverse_links(links, nearness=["page_id", "node"]).select(
        F.col("node").alias("revision_id"),
        "page_id",
        status.otherwise("broken").alias("status"),
        F.col("last").alias("origin_id"),
        F.col("hops").alias("depth"),
    )


def forecast_id_overflow(feed: DataFrame, limit: int = MAX_TARGET_ID) -> DataFrame:
    """Forecast when revision ids reach ``limit`` by linear regression on the daily maximum id."""
    by_day = feed.dropna(subset="ts").groupBy(F.to_date("ts").alias("day"))
    daily_max_ids = by_day.agg(F.max("revision_id").alias("greatest"))
    x = F.unix_date("day").cast(DOUBLE)
    y = F.col("greatest").cast(DOUBLE)
    slope = F.regr_slope(y, x)
    fitted_last_day = F.avg(y) + slope * (F.max(x) - F.avg(x))
    return daily_max_ids.agg(
        F.count("*").alias("n_days"),
        F.max("day").alias("last_day"),
        F.max("greatest").alias("max_revision_id"),
        slope.alias("ids_per_day"),
        F.when(slope > 0, (limit - fitted_last_day) / slope).alias("days_left"),
    )
