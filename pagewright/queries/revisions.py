"""Queries over the revision feed."""

from pyspark.sql import DataFrame, SparkSession

from pagewright import storage
from pagewright.operators import revisions, sketches
from pagewright.sources.tables import read_table, stream_table
from pagewright.streaming.ingest import RevisionUpserter

_FEED = "feed AS (SELECT DISTINCT * FROM page_revisions)"


def _read_revision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_revisions")


def nest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per page with all its revision ids in chronological order."""
    return revisions.nest_by_page(_read_revision_feed(spark, data_dir))


NEST_REVISIONS_SQL = f"""
WITH {_FEED}
SELECT page_id, count(*) AS revision_count,
       list(revision_id ORDER BY ts NULLS FIRST, revision_id) AS revision_ids,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM feed
GROUP BY page_id
"""


def revision_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history table with each revision's validity period."""
    periods = revisions.compute_validity_periods(_read_revision_feed(spark, data_dir))
    return storage.write_table(
        periods, f"{storage.create_output_folder(spark, 'history')}/periods"
    )


REVISION_INTERVALS_SQL = f"""
WITH {_FEED}
SELECT revision_id, page_id, row_number() OVER history AS version,
       ts AS valid_from, lead(ts) OVER history AS valid_to
FROM feed
WHERE ts IS NOT NULL
WINDOW history AS (PARTITION BY page_id ORDER BY ts, revision_id)
"""


def table_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each loaded page lags behind the revision feed."""
    target = read_table(spark, data_dir, "wiki_pages")
    return revisions.count_missing_revisions(
        target, _read_revision_feed(spark, data_dir)
    )


TABLE_STALENESS_SQL = f"""
WITH {_FEED}
SELECT page_id, w.revision_id AS loaded_revision_id, count(*) AS missed, min(f.ts) AS stale_since,
       first(f.revision_id ORDER BY f.ts DESC, f.revision_id DESC) AS newest_revision_id
FROM wiki_pages w JOIN feed f USING (page_id)
WHERE f.ts > w.ts
GROUP BY page_id, w.revision_id
"""


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the revision feed as a stream and return each page's latest revision."""
    job = RevisionUpserter(spark, storage.create_output_folder(spark, "revisions"))
    return job.catch_up(stream_table(spark, data_dir, "page_revisions")).result()


STREAM_UPSERT_SQL = """
SELECT page_id, revision_id, nullif(parent_id, -1) AS parent_id, ts, sha1
FROM page_revisions
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY ts DESC NULLS LAST, revision_id DESC) = 1
"""


def revision_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every revision to its root, detecting missing parents and cycles."""
    return revisions.trace_lineage(_read_revision_feed(spark, data_dir))


REVISION_LINEAGE_SQL = f"""
WITH RECURSIVE {_FEED}, descent AS (
    SELECT revision_id,
           CASE WHEN nullif(parent_id, -1) IS NULL THEN 'rooted' ELSE 'broken' END AS status,
           revision_id AS origin_id, 0::BIGINT AS depth
    FROM feed
    WHERE nullif(parent_id, -1) IS NULL OR parent_id NOT IN (SELECT revision_id FROM feed)
    UNION ALL
    SELECT feed.revision_id, status, origin_id, depth + 1
    FROM feed JOIN descent ON nullif(feed.parent_id, -1) = descent.revision_id
)
SELECT revision_id, page_id, coalesce(status, 'loop') AS status, origin_id, depth
FROM feed LEFT JOIN descent USING (revision_id)
"""


def approx_changed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pages revised per month, per year and overall."""
    return sketches.changed_pages(_read_revision_feed(spark, data_dir))


def approx_most_revised_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that account for over 0.1% of the feed, with approximate row counts."""
    return sketches.most_revised_pages(_read_revision_feed(spark, data_dir))


def revision_id_overflow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the days until revision ids overflow the target table's 32-bit columns."""
    return revisions.forecast_id_overflow(_read_revision_feed(spark, data_dir))


REVISION_ID_OVERFLOW_FORECAST_SQL = """
WITH days AS (
    SELECT ts::DATE AS day, ts::DATE - DATE '1970-01-01' AS x, max(revision_id) AS y
    FROM page_revisions
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT count(*) AS n_days, max(day) AS last_day, max(y) AS max_revision_id,
       CASE WHEN n_days > 1 THEN regr_slope(y, x) END AS ids_per_day,
       CASE WHEN ids_per_day > 0
            THEN (2147483647 - regr_intercept(y, x)) / ids_per_day - max(x) END AS days_left
FROM days
"""
