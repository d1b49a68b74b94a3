"""Queries over XML dumps, downloaded archives and JSON page records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pagewright import storage
from pagewright.operators import dump_reports, records, redirects
from pagewright.operators.dump_reports import DUMP_POSITION_COLUMNS
from pagewright.operators.pages import ConversionOptions, route_pages
from pagewright.plans import convert
from pagewright.schemas import (
    BOOLEAN,
    FLAT_COLUMNS,
    LONG,
    PAGE_RECORD_SCHEMA,
    STAGED,
    STRING,
    TIME,
    struct_of,
)
from pagewright.sources.archives import audit_archives
from pagewright.sources.split_dumps import read_dump_pieces
from pagewright.sources.tables import read_table, stream_table
from pagewright.streaming.ingest import DumpConverter


def _read_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_fragments")


def _run_conversion(
    spark: SparkSession, data_dir: str, rules: ConversionOptions
) -> convert.Conversion:
    output_dir = storage.create_output_folder(spark, "conversion")
    return convert.convert_fragments(
        _read_fragments(spark, data_dir), output_dir, rules
    )


def convert_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one flat row per valid single-revision page in the dumps and read the rows back."""
    return _run_conversion(spark, data_dir, ConversionOptions()).stage.select(
        *FLAT_COLUMNS
    )


def convert_split_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the fully valid compressed dumps, splitting each across multiple tasks."""
    fragments = read_dump_pieces(read_table(spark, data_dir, "dump_pieces"))
    staged_pages = convert.convert_fragments(
        fragments, storage.create_output_folder(spark, "conversion")
    ).stage
    return staged_pages.withColumnRenamed("seq", "ordinal")


def convert_with_redirect_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the dumps, using ``<redirect>`` elements to set the redirect flag and target."""
    staged_pages = _run_conversion(
        spark, data_dir, ConversionOptions(redirect_tags=True)
    ).pages.rows(STAGED)
    return staged_pages.select(*DUMP_POSITION_COLUMNS, *FLAT_COLUMNS, "redirect_title")


def convert_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert dumps with page histories, staging each page's latest revision."""
    staged_pages = _run_conversion(
        spark, data_dir, ConversionOptions(latest_revision=True)
    ).pages.rows(STAGED)
    return staged_pages.select(*DUMP_POSITION_COLUMNS, "revision_count", *FLAT_COLUMNS)


def stream_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all available fragments as a stream and return the staged rows."""
    job = DumpConverter(spark, storage.create_output_folder(spark, "conversion"))
    return job.catch_up(stream_table(spark, data_dir, "dump_fragments")).result()


def dump_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid page with its revisions in document order, typed but not normalized."""
    return dump_reports.page_revisions(
        dump_reports.parse_nested_pages(_read_fragments(spark, data_dir))
    )


def single_revision_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid pages that have exactly one revision."""
    pages = dump_reports.parse_nested_pages(_read_fragments(spark, data_dir))
    return dump_reports.filter_single_revision_pages(pages).drop("revisions")


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each single-revision page into one row without normalizing its values."""
    pages = dump_reports.parse_nested_pages(_read_fragments(spark, data_dir))
    revisions = dump_reports.page_revisions(
        dump_reports.filter_single_revision_pages(pages)
    )
    return revisions.select(*DUMP_POSITION_COLUMNS, *FLAT_COLUMNS)


def project_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lightweight index of pages by dump file, projecting only ids and titles."""
    index = dump_reports.project_pages(
        _read_fragments(spark, data_dir), ["id", "title"]
    )
    return index.withColumnRenamed("id", "page_id")


def page_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the pages of each dump file in file order."""
    return dump_reports.number_pages(_read_fragments(spark, data_dir))


PAGE_ORDINAL_SQL = r"""
SELECT *, printf('[%06d]', ordinal) AS label
FROM (
    SELECT dump_file, seq, row_number() OVER (PARTITION BY dump_file ORDER BY seq) AS ordinal
    FROM dump_fragments
    WHERE regexp_matches(xml, '^[ \t\r\n]*<page>')
)
"""


def skipped_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that a conversion skips because they have zero or multiple revisions."""
    return dump_reports.list_skipped_pages(
        route_pages(_read_fragments(spark, data_dir), DUMP_POSITION_COLUMNS)
    )


def reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid pages with their error and raw text, and read them back."""
    output_dir = storage.create_output_folder(spark, "quarantine")
    return convert.quarantine_faulty_pages(_read_fragments(spark, data_dir), output_dir)


def conversion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dump file's pages by outcome and report whether the file is complete."""
    return dump_reports.summarize_files(
        route_pages(_read_fragments(spark, data_dir), DUMP_POSITION_COLUMNS)
    )


def ignored_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each XML element that is not in the declared schema."""
    return dump_reports.count_ignored_elements(_read_fragments(spark, data_dir))


def redirect_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final page, detecting missing targets and cycles."""
    return redirects.resolve_redirects(
        redirects.deduplicate_pages_by_title(_read_fragments(spark, data_dir))
    )


def convert_compressed_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the valid downloaded archives into one staging dataset and read it back."""
    archives = read_table(spark, data_dir, "dump_archives")
    return convert.convert_archives(
        archives, storage.create_output_folder(spark, "conversion")
    ).stage


def compressed_dump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archives to identify those that must be downloaded again."""
    return audit_archives(read_table(spark, data_dir, "dump_archives"))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each JSON page record against the schema, reporting its first type mismatch."""
    return records.conform_records(
        read_table(spark, data_dir, "page_records"), PAGE_RECORD_SCHEMA
    ).select(
        "record_id",
        "title",
        F.col("id").alias("page_id"),
        "is_redirect",
        F.array_size("revisions").alias("revision_count"),
        "error",
    )


def lax_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast JSON page records and their first revision, counting failed casts."""
    revisions_type = ArrayType(struct_of(id=LONG, timestamp=TIME))
    schema = struct_of(
        title=STRING, id=LONG, is_redirect=BOOLEAN, revisions=revisions_type
    )
    typed_records = records.cast_records(
        read_table(spark, data_dir, "page_records"), schema
    )
    return typed_records.withColumnsRenamed(
        {"id": "page_id", "revisions_id": "revision_id", "revisions_timestamp": "ts"}
    )
