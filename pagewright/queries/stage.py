"""Queries that rewrite, profile, export and validate staged data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.operators import flat_rows, sketches, stage_reports
from pagewright.plans.export import export_pairs
from pagewright.schemas import FLAT_COLUMNS
from pagewright.sinks.key_value import decode_pairs
from pagewright.sinks.stage import write_stage
from pagewright.sources.stage import read_stage
from pagewright.sources.tables import read_table, table_path

FLAT = ", ".join(FLAT_COLUMNS)

LOADABLE = """loadable AS (
    SELECT * FROM staged_pages
    WHERE is_redirect IS NOT NULL
      AND page_id BETWEEN -2147483648 AND 2147483647
      AND coalesce(revision_id, 0) BETWEEN -2147483648 AND 2147483647
      AND coalesce(parent_id, 0) BETWEEN -2147483648 AND 2147483647
), first_loadable AS (
    SELECT * EXCLUDE (stage_file, row_no) FROM loadable
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY stage_file, row_no) = 1
)"""


def _read_staged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_pages")


def _read_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wiki_pages")


def _round_trip_stage(stage: DataFrame) -> DataFrame:
    output_dir = storage.create_output_folder(stage.sparkSession, "stage")
    write_stage(stage, output_dir)
    return read_stage(stage.sparkSession, output_dir, stage.schema)


def stage_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged rows unchanged to size-limited compressed files and read them back."""
    return _round_trip_stage(_read_staged_pages(spark, data_dir))


STAGE_WRITE_SQL = "SELECT * FROM staged_pages"


def stage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged Parquet files and return the row count and text bytes per stage file."""
    text_bytes = F.coalesce(F.sum(F.octet_length("revision_text")), F.lit(0))
    grouped_by_file = read_stage(spark, table_path(data_dir, "staged_pages")).groupBy(
        "stage_file"
    )
    return grouped_by_file.agg(
        F.count("*").alias("n_rows"), text_bytes.alias("text_bytes")
    )


STAGE_SCAN_SQL = """
SELECT stage_file, count(*) AS n_rows, coalesce(sum(strlen(revision_text)), 0)::BIGINT AS text_bytes
FROM staged_pages
GROUP BY stage_file
"""


def normalize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the staged rows.

    Replace the "no parent" sentinel with null, truncate timestamps to seconds and default null
    redirect flags to false.
    """
    return flat_rows.normalize_fields(_read_staged_pages(spark, data_dir))


NORMALIZE_FIELDS_SQL = """
SELECT * REPLACE (
    nullif(parent_id, -1) AS parent_id,
    date_trunc('second', ts) AS ts,
    coalesce(is_redirect, false) AS is_redirect
)
FROM staged_pages
"""


def normalize_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the staged rows, write them to size-limited files and read them back."""
    return _round_trip_stage(normalize_fields(spark, data_dir))


NORMALIZE_STAGE_SQL = NORMALIZE_FIELDS_SQL


def stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the staged columns: null counts, distinct counts, id ranges and string sizes."""
    return stage_reports.profile_columns(_read_staged_pages(spark, data_dir))


STAGE_PROFILE_SQL = f"""
SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct, min(id) AS min_id, max(id) AS max_id,
       max(size) AS max_bytes, sum(size)::BIGINT AS total_bytes
FROM (
    SELECT *,
           CASE WHEN ends_with(column_name, '_id') THEN TRY_CAST(value AS BIGINT) END AS id,
           CASE WHEN column_name IN ('sha1', 'revision_text', 'title')
                THEN strlen(value) END AS size
    FROM (SELECT COLUMNS(* EXCLUDE (stage_file, row_no))::VARCHAR FROM staged_pages)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({FLAT}))
)
GROUP BY column_name
"""


def kv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one key-value pair per revision (last write wins) and decode the output."""
    output_dir = storage.create_output_folder(spark, "export")
    return decode_pairs(export_pairs(_read_staged_pages(spark, data_dir), output_dir))


KV_EXPORT_SQL = f"""
SELECT 'r:' || revision_id AS kv_key, {FLAT}
FROM staged_pages
WHERE revision_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY revision_id ORDER BY stage_file DESC, row_no DESC) = 1
"""


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the target table constraints that each staged row would violate."""
    return stage_reports.find_violations(
        _read_staged_pages(spark, data_dir), _read_target(spark, data_dir)
    )


CONSTRAINT_CHECK_SQL = """
SELECT stage_file, row_no, violation, page_id
FROM (
    SELECT stage_file, row_no, page_id,
           page_id IS NULL AS null_page_id,
           is_redirect IS NULL AS null_is_redirect,
           page_id NOT BETWEEN -2147483648 AND 2147483647 AS page_id_range,
           revision_id NOT BETWEEN -2147483648 AND 2147483647 AS revision_id_range,
           parent_id NOT BETWEEN -2147483648 AND 2147483647 AS parent_id_range,
           count(page_id) OVER (PARTITION BY page_id) > 1 AS duplicate_page_id,
           page_id IN (SELECT page_id FROM wiki_pages) AS already_loaded
    FROM staged_pages
)
UNPIVOT (broken FOR violation IN (COLUMNS(* EXCLUDE (stage_file, row_no, page_id))))
WHERE broken
"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the target table with staged data, returning missing, extra and differing pages."""
    return stage_reports.reconcile(
        _read_staged_pages(spark, data_dir), _read_target(spark, data_dir)
    )


LOAD_RECONCILIATION_SQL = f"""
WITH {LOADABLE}, compared AS (
    SELECT page_id,
           CASE WHEN w.page_id IS NULL THEN 'missing'
                WHEN s.page_id IS NULL THEN 'extra' ELSE 'different' END AS status,
           concat_ws(',',
               CASE WHEN s.revision_id IS DISTINCT FROM w.revision_id THEN 'revision_id' END,
               CASE WHEN s.parent_id IS DISTINCT FROM w.parent_id THEN 'parent_id' END,
               CASE WHEN s.ts IS DISTINCT FROM w.ts THEN 'ts' END,
               CASE WHEN s.sha1 IS DISTINCT FROM w.sha1 THEN 'sha1' END,
               CASE WHEN s.is_redirect IS DISTINCT FROM w.is_redirect THEN 'is_redirect' END,
               CASE WHEN s.revision_text IS DISTINCT FROM w.revision_text THEN 'revision_text' END,
               CASE WHEN s.title IS DISTINCT FROM w.title THEN 'title' END) AS differing,
           s.revision_id AS staged_revision_id,
           w.revision_id AS loaded_revision_id
    FROM first_loadable s FULL JOIN wiki_pages w USING (page_id)
)
SELECT * REPLACE (CASE WHEN status = 'different' THEN differing END AS differing)
FROM compared
WHERE compared.differing <> ''
"""


def stage_file_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the progress of an interrupted load for each stage file."""
    return stage_reports.file_progress(
        _read_staged_pages(spark, data_dir), _read_target(spark, data_dir)
    )


STAGE_FILE_PROGRESS_SQL = f"""
WITH {LOADABLE}, judged AS (
    SELECT stage_file, row_no, page_id IN (SELECT page_id FROM wiki_pages) AS loaded FROM loadable
)
SELECT stage_file, count(*) AS n_rows, count(*) - count(loaded) AS refused,
       count(*) FILTER (loaded) AS present, count(*) FILTER (NOT loaded) AS pending,
       min(row_no) FILTER (NOT loaded) AS first_pending,
       CASE WHEN pending = 0 THEN 'done'
            WHEN present = 0 THEN 'untouched' ELSE 'partial' END AS state
FROM staged_pages LEFT JOIN judged USING (stage_file, row_no)
GROUP BY stage_file
"""


def checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded pages whose text fails checksum verification."""
    return stage_reports.audit_checksums(_read_target(spark, data_dir))


def largest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 staged rows by text size."""
    return stage_reports.largest_texts(_read_staged_pages(spark, data_dir))


LARGEST_PAGES_SQL = """
SELECT row_number() OVER (ORDER BY text_bytes DESC, stage_file, row_no)::INTEGER AS place,
       stage_file, row_no, page_id, title, text_bytes,
       text_bytes / sum(text_bytes) OVER () AS byte_share
FROM (SELECT *, strlen(revision_text) AS text_bytes FROM staged_pages)
WHERE text_bytes > 0
QUALIFY place <= 100
"""


def approx_page_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate text size quantiles separately for articles and redirects."""
    return sketches.page_size_quantiles(_read_staged_pages(spark, data_dir))


def approx_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition page ids into 16 roughly balanced ranges, one per load connection."""
    return sketches.compute_key_ranges(_read_staged_pages(spark, data_dir))
