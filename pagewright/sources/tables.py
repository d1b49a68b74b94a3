"""Batch and streaming readers for the Parquet tables used by the named queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pagewright import storage
from pagewright.schemas import (
    BINARY,
    BOOLEAN,
    FLAT_ROW_SCHEMA,
    INT,
    LOAD_EVENT_SCHEMA,
    LONG,
    STRING,
    TIME,
    struct_of,
)

TABLE_SCHEMAS = {
    # Full dumps, split into header, pages and trailer; seq increases within each file.
    "dump_fragments": struct_of(dump_file=STRING, seq=LONG, xml=STRING),
    # Full bzip2 dumps, split at arbitrary offsets; concatenate in seq order to rebuild a file.
    "dump_pieces": struct_of(dump_file=STRING, seq=LONG, content=BINARY),
    # Small bzip2 dumps of recent changes, as downloaded.
    "dump_archives": struct_of(file_name=STRING, arrived_ts=TIME, content=BINARY),
    # Pages as loosely typed JSON.
    "page_records": struct_of(record_id=LONG, doc=STRING),
    # A feed of revisions without their text. Rows with the same revision_id are duplicates.
    "page_revisions": struct_of(
        revision_id=LONG, page_id=LONG, parent_id=LONG, ts=TIME, sha1=STRING
    ),
    # Folders of binary block files written by earlier conversions.
    "block_files": struct_of(
        folder=STRING, file_name=STRING, modified_ts=TIME, content=BINARY
    ),
    # Flat rows staged for loading.
    "staged_pages": struct_of(
        struct_of(stage_file=STRING, row_no=LONG), FLAT_ROW_SCHEMA
    ),
    # The target table, keyed by page_id.
    "wiki_pages": FLAT_ROW_SCHEMA,
    # The database configurations under test.
    "db_configs": struct_of(
        config_id=LONG,
        config_name=STRING,
        buffers_mb=INT,
        max_wal_mb=INT,
        sync_commit=BOOLEAN,
        disk=STRING,
    ),
    # Metadata for each benchmark load run.
    "load_runs": struct_of(
        run_id=LONG,
        config_id=LONG,
        workers=INT,
        db_host=STRING,
        started_ts=TIME,
        planned_pages=LONG,
        outcome=STRING,
    ),
    # Row batches sent to a load's writers. Rows with the same event_id are duplicates.
    "load_events": LOAD_EVENT_SCHEMA,
    # Raw metrics logs; line_no increases within each run's log.
    "log_lines": struct_of(run_id=LONG, line_no=LONG, line=STRING),
    # Page counter readings from running jobs, before downsampling.
    "counter_readings": struct_of(job_id=LONG, ts=TIME, total_pages=LONG),
}

# Default maximum number of files per micro-batch.
FILES_PER_BATCH = 1_000

# Tables whose rows cost far more to parse than to shuffle.
_PARSE_HEAVY_TABLES = ("dump_fragments", "dump_archives", "log_lines")

# Spark cannot split a Parquet row group, which writers fill up to about this size.
_ROW_GROUP_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 256 * 2**10


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return f"{folder}/{name}.parquet"


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table only if it has too few row groups to use the available cores."""
    spark = df.sparkSession
    n_files = len(storage.input_files(df))
    cores = spark.sparkContext.defaultParallelism
    if 2 * n_files > cores:
        return df
    size_bytes = storage.get_size_bytes(spark, path)
    n_tasks = min(cores, size_bytes // _MIN_TASK_BYTES)
    n_row_groups = max(1, n_files, size_bytes // _ROW_GROUP_BYTES)
    return df.repartition(n_tasks) if n_tasks >= 2 * n_row_groups else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    path = table_path(folder, name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return repartition_if_small(df, path) if name in _PARSE_HEAVY_TABLES else df


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read each table in ``names`` with :func:`read_table`."""
    return [read_table(spark, folder, name) for name in names]


def file_stream_reader(spark: SparkSession, max_files: int) -> DataStreamReader:
    """Return a stream reader that reads each new file once, at most ``max_files`` per batch."""
    # By default Spark skips files that are over a week older than the newest one it has seen.
    return spark.readStream.options(maxFilesPerTrigger=max_files, maxFileAge="36500d")


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int = FILES_PER_BATCH,
    **options: str,
) -> DataFrame:
    """Stream Parquet files as they arrive at ``path``."""
    return (
        file_stream_reader(spark, max_files)
        .options(**options)
        .schema(schema)
        .parquet(path)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a table as a stream. The glob allows a single file where Spark expects a folder."""
    return stream_parquet(
        spark, f"{folder}/{{{name}.parquet}}", TABLE_SCHEMAS[name], max_files
    )
