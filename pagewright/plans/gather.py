"""Ingest raw files into the Parquet tables that the named queries read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagewright import storage
from pagewright.sources.archives import read_archives
from pagewright.sources.blocks import read_block_files
from pagewright.sources.logs import read_log_lines
from pagewright.sources.split_dumps import read_dump_files
from pagewright.sources.tables import TABLE_SCHEMAS, table_path

FILE_READERS = {
    "dump_fragments": read_dump_files,
    "dump_archives": read_archives,
    "block_files": read_block_files,
    "log_lines": read_log_lines,
}


def ingest_files(
    spark: SparkSession, paths: str | Sequence[str], folder: str, table_name: str
) -> DataFrame:
    """Ingest dumps, archives, blocks or logs into the table ``table_name`` in ``folder``."""
    df = (
        FILE_READERS[table_name](spark, paths)
        .select(*TABLE_SCHEMAS[table_name].names)
        .dropna()
    )
    return storage.write_table(df, table_path(folder, table_name))
