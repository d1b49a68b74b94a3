"""Folder reports based on block file names and modification times. No block is decoded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.operators.ordered import Ordering, running_max
from pagewright.sources.blocks import block_number, is_block


def _filter_numbered_blocks(files: DataFrame) -> DataFrame:
    blocks = files.where(is_block())
    numbered = blocks.select(
        "folder", "file_name", block_number().alias("file_no"), "modified_ts"
    )
    return numbered.where(F.col("file_no") >= 1)


def build_folder_manifest(files: DataFrame) -> DataFrame:
    """Return each folder's block count, lowest and highest block number, and total size."""
    size = (
        F.col("file_bytes")
        if "file_bytes" in files.columns
        else F.octet_length("content")
    )
    file_no = F.when(is_block(), block_number())
    return files.groupBy("folder").agg(
        F.count(file_no).alias("n_files"),
        F.min(file_no).alias("min_no"),
        F.max(file_no).alias("max_no"),
        F.sum(F.when(is_block(), size).otherwise(0)).alias("total_bytes"),
    )


def find_numbering_gaps(files: DataFrame) -> DataFrame:
    """Return the ranges of missing block numbers between 1 and each folder's highest number."""
    file_numbers = _filter_numbered_blocks(files).select("folder", "file_no").distinct()
    with_previous = Ordering.by_position("folder", "file_no").look_back(
        file_numbers,
        1,
        lambda window: {"previous": F.lag("file_no", 1, 0).over(window)},
    )
    file_no = F.col("file_no")
    previous = F.col("previous")
    return with_previous.where(file_no - previous > 1).select(
        "folder",
        (previous + 1).alias("first_no"),
        (file_no - 1).alias("last_no"),
        (file_no - previous - 1).alias("n_missing"),
    )


def find_stale_blocks(files: DataFrame) -> DataFrame:
    """Return blocks older than a lower-numbered one, left over from an earlier, longer conversion."""
    blocks = _filter_numbered_blocks(files)
    latest_by_number = blocks.groupBy("folder", "file_no").agg(
        F.max("modified_ts").alias("latest")
    )
    preceding_max = Ordering.by_position("folder", "file_no").scan(
        latest_by_number, newer_ts=running_max("latest", include_row=False)
    )
    return (
        blocks.join(preceding_max, ["folder", "file_no"])
        .where(F.col("modified_ts") < F.col("newer_ts"))
        .select(*blocks.columns, "newer_ts")
    )
