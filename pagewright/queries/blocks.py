"""Queries over folders of binary block files."""

from pyspark.sql import DataFrame, SparkSession

from pagewright import storage
from pagewright.operators import block_folders
from pagewright.plans.convert import import_blocks
from pagewright.sources.blocks import audit_blocks
from pagewright.sources.tables import read_table, stream_table
from pagewright.streaming.ingest import BlockImporter, ImportLedger

_BLOCKS = """blocks AS (
    SELECT *, coalesce(TRY_CAST(regexp_extract(file_name, '^[0-9]+') AS BIGINT), 0) AS file_no
    FROM block_files
    WHERE ends_with(file_name, '.zwi')
)"""


def _read_block_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "block_files")


def block_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the records of all valid blocks into a staging table and read it back."""
    return import_blocks(
        _read_block_table(spark, data_dir),
        storage.create_output_folder(spark, "import"),
    ).stage


def stream_block_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the blocks as a stream and return the per-folder import ledger."""
    folder = storage.create_output_folder(spark, "import")
    importer = BlockImporter(spark, f"{folder}/stage")
    importer.catch_up(stream_table(spark, data_dir, "block_files"))
    return (
        ImportLedger(spark, f"{folder}/ledger").catch_up(importer.imported()).result()
    )


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's page count, or its error if the block is corrupt."""
    return audit_blocks(_read_block_table(spark, data_dir))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's block count, minimum and maximum block number, and total size."""
    return block_folders.build_folder_manifest(_read_block_table(spark, data_dir))


FILE_MANIFEST_SQL = f"""
WITH {_BLOCKS}
SELECT folder, count(file_no) AS n_files, min(file_no) AS min_no, max(file_no) AS max_no,
       coalesce(sum(octet_length(content)), 0)::BIGINT AS total_bytes
FROM (SELECT DISTINCT folder FROM block_files) LEFT JOIN blocks USING (folder)
GROUP BY folder
"""


def block_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of block numbers missing from each folder."""
    return block_folders.find_numbering_gaps(_read_block_table(spark, data_dir))


BLOCK_NUMBER_GAPS_SQL = f"""
WITH {_BLOCKS}
SELECT folder, previous + 1 AS first_no, file_no - 1 AS last_no, file_no - previous - 1 AS n_missing
FROM (
    SELECT *, lag(file_no, 1, 0) OVER (PARTITION BY folder ORDER BY file_no) AS previous FROM blocks
)
WHERE file_no - previous > 1
"""


def stale_block_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale blocks left over from an earlier conversion that wrote more files."""
    return block_folders.find_stale_blocks(_read_block_table(spark, data_dir))


STALE_BLOCK_FILES_SQL = f"""
WITH {_BLOCKS}
SELECT folder, file_name, file_no, modified_ts, max(modified_ts) OVER below AS newer_ts
FROM blocks
WHERE file_no >= 1
WINDOW below AS (
    PARTITION BY folder ORDER BY file_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY modified_ts < newer_ts
"""
