"""Read text files in parallel splits while tracking record order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.operators.columns import row_index_in_partition

# Positions reserved per byte of a split. A task's record count cannot exceed the reserved range,
# and positions for files of up to 128 TiB still fit in 64 bits.
POSITIONS_PER_BYTE = 2**16


def read_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    separator: str | None = None,
    **options: str
) -> DataFrame:
    """Split files on ``separator`` (default: line endings) into ``(path, split, position, value)``.

    ``split`` is the starting byte offset of the record's split. ``position`` is an even number that
    increases within each file, with gaps. Both uncompressed and bzip2 files are read in parallel.
    """
    split_offset = F.col("_metadata.file_block_start")
    records_df = spark.read.options(**options).text(paths, lineSep=separator)
    return records_df.select(
        F.col("_metadata.file_path").alias("path"),
        split_offset.alias("split"),
        (split_offset * POSITIONS_PER_BYTE + 2 * row_index_in_partition()).alias(
            "position"
        ),
        "value",
    )
