"""Write metrics logs in the line format that :mod:`pagewright.sources.logs` reads."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.schemas import METRICS_SCHEMA
from pagewright.session import default_settings, shuffle_partitions
from pagewright.sources.logs import run_id_from_path

# Logs with more lines than this are split across multiple write tasks.
LINES_PER_PART = 2**16

# When reading back, files below this size are coalesced into tasks of at most 32 MB.
SHORT_LOG_BYTES = 2**17
SHORT_LOGS_PER_TASK = 2**8

# On a local disk Hadoop writes a checksum file next to each log. That doubles the file count and
# makes a log unreadable once another tool has modified it.
_NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def format_log_line() -> Column:
    """Format ``ts`` and the metrics columns as ``[2024-10-01T00:00:00.500Z] {"pages_ps":...}``."""
    timestamp = F.to_csv(
        F.struct("ts"), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
    )
    payload = F.to_json(F.struct(*METRICS_SCHEMA.names), {"ignoreNullFields": "false"})
    return F.concat(F.lit("["), timestamp, F.lit("] "), payload)


def _read_packed_lines(logs_df: DataFrame) -> DataFrame:
    """Return ``(path, line)`` from a text scan, coalescing small files into fewer tasks.

    Spark assumes a 4 MB open cost per file, so each task gets only a few logs, however small.
    Larger logs are not coalesced: splits are ordered by size, so merging them would cause skew.
    The size filters prune the file listing, so each file is opened only once.
    """
    cores = logs_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        cores, math.ceil(storage.count_input_files(logs_df) / SHORT_LOGS_PER_TASK)
    )
    is_short = F.col("_metadata.file_size") < SHORT_LOG_BYTES
    columns = F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    short_logs_df = logs_df.where(is_short).select(*columns).coalesce(n_tasks)
    return logs_df.where(~is_short).select(*columns).union(short_logs_df)


def write_run_logs(metrics_df: DataFrame, folder: str) -> DataFrame:
    """Write each run's log to ``<folder>/run_id=<id>/`` and read back all ``(run_id, line)`` rows.

    ``metrics_df`` comes from :func:`~pagewright.operators.throughput.sample_metrics`. Existing logs
    for its runs are overwritten, and other runs are preserved. Most logs are a single file. Very
    long logs are split across consecutive partitions, so the file names preserve line order.
    """
    spark = metrics_df.sparkSession
    n_partitions = shuffle_partitions(spark)
    n_parts = F.least(F.ceil(F.col("n_lines") / LINES_PER_PART), F.lit(n_partitions))
    part_index = F.floor((F.col("line_no") - 1) * n_parts / F.col("n_lines"))
    partition_id = F.pmod(F.xxhash64("run_id"), n_partitions - n_parts + 1) + part_index
    # Dynamic partition overwrite costs an extra move per run, so skip it for a new folder.
    overwrite_mode = "dynamic" if storage.exists(spark, folder) else "static"
    (
        metrics_df.repartitionById(n_partitions, partition_id.cast("int"))
        .sortWithinPartitions("run_id", "ts")
        .select("run_id", format_log_line().alias("line"))
        .write.mode("overwrite" if overwrite_mode == "dynamic" else "error")
        .options(partitionOverwriteMode=overwrite_mode, **_NO_LOCAL_CHECKSUMS)
        .partitionBy("run_id")
        .text(folder)
    )
    # By default Spark starts one task for each folder that it lists.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_partitions)
    }
    with default_settings(spark, listing_conf):
        logs_df = spark.read.text(folder, recursiveFileLookup=True)
    return _read_packed_lines(logs_df).select(
        run_id_from_path(F.col("path")).alias("run_id"), "line"
    )
