"""Read staged rows from a conversion's output or any Parquet files with the flat columns."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagewright import storage
from pagewright.operators.flat_rows import select_stage_columns
from pagewright.schemas import FLAT_COLUMNS, FLAT_ROW_SCHEMA, STAGED, STRING, struct_of
from pagewright.sinks.stage import pages_path
from pagewright.sources.tables import FILES_PER_BATCH, stream_parquet

_PARQUET_GLOB_OPTIONS = {"pathGlobFilter": "*.parquet"}


def _scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path, **_PARQUET_GLOB_OPTIONS)


def _with_position_columns(df: DataFrame) -> DataFrame:
    """Add the source file and row number, unless ``df`` already has position columns."""
    if df.columns[0] != FLAT_COLUMNS[0]:
        return df
    return df.select(
        F.col("_metadata.file_path").alias("stage_file"),
        (F.col("_metadata.row_index") + 1).alias("row_no"),
        *df.columns,
    )


def _read_staged_rows(
    spark: SparkSession,
    folder: str,
    schema: StructType | None,
    scan: Callable[[SparkSession, str, StructType], DataFrame],
) -> DataFrame:
    is_conversion_output = storage.exists(spark, pages_path(folder))
    path = pages_path(folder) if is_conversion_output else folder
    if schema is None:
        files = storage.input_files(_scan_parquet(spark, path, FLAT_ROW_SCHEMA))
        schema = (
            select_stage_columns(spark.read.parquet(files[0])).schema
            if files
            else FLAT_ROW_SCHEMA
        )
    if not is_conversion_output:
        return _with_position_columns(scan(spark, path, schema))
    pages_df = _with_position_columns(
        scan(spark, path, struct_of(schema, outcome=STRING))
    )
    return select_stage_columns(pages_df.where(F.col("outcome") == STAGED))


def read_stage(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read the staged rows in ``folder``, ignoring other files.

    If ``schema`` is omitted, the position columns are inferred from one of the files.
    """
    return _read_staged_rows(spark, folder, schema, _scan_parquet)


def stream_stage(
    spark: SparkSession,
    folder: str,
    max_files: int = FILES_PER_BATCH,
    schema: StructType | None = None,
) -> DataFrame:
    """Stream the same rows as :func:`read_stage`, with at most ``max_files`` files per batch."""
    return _read_staged_rows(
        spark,
        folder,
        schema,
        lambda *args: stream_parquet(*args, max_files, **_PARQUET_GLOB_OPTIONS),
    )
