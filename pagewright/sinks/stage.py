"""Write the stage: flat rows in small compressed Parquet files that are fast to reread.

A conversion routes each row to one of several outcomes. Writing them as partitions of one table
takes a single pass over the dump and a single commit::

    <folder>/pages/outcome=staged/     staged rows
    <folder>/pages/outcome=skipped/    dropped pages, with the reason
    <folder>/pages/outcome=rejected/   quarantined pages, with the error and raw text

Only ``<folder>/pages`` is ever overwritten, and only if this library wrote it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pagewright import storage
from pagewright.schemas import STAGED
from pagewright.session import DEFAULT_SPARK_CONF, set_conf_if_unset

MAX_ROWS_PER_FILE = 5_000
FILE_OPTIONS = {"compression": "zstd", "maxRecordsPerFile": str(MAX_ROWS_PER_FILE)}

# One open file per outcome lets tasks avoid sorting page text by outcome.
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class OutcomeTable:
    """An output table with an ``outcome`` column, and its row count per outcome."""

    table: DataFrame
    counts: Mapping[str, int]

    def rows(self, outcome: str) -> DataFrame:
        """Return the rows for one outcome. Other partitions are pruned."""
        return self.table.where(F.col("outcome") == outcome)


def pages_path(folder: str) -> str:
    """Return the path of the pages table in a job's output ``folder``."""
    return f"{folder}/pages"


def write_outcomes(
    rows: DataFrame, path: str, outcomes: Sequence[str], **options: str
) -> OutcomeTable:
    """Overwrite ``path`` with ``rows`` partitioned by outcome, counting them during the write."""
    spark = rows.sparkSession
    observation = Observation()
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in outcomes
    ]
    storage.claim_output_path(spark, path)
    set_conf_if_unset(
        spark, _MAX_FILE_WRITERS_CONF, DEFAULT_SPARK_CONF[_MAX_FILE_WRITERS_CONF]
    )
    writer = rows.observe(observation, *counts).write.options(**options)
    writer.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", "outcome"
    )
    return OutcomeTable(spark.read.schema(rows.schema).parquet(path), observation.get)


def write_pages(
    routed_df: DataFrame, folder: str, outcomes: Sequence[str]
) -> OutcomeTable:
    """Write routed pages to an output folder, overwriting all pages from earlier runs."""
    return write_outcomes(routed_df, pages_path(folder), outcomes, **FILE_OPTIONS)


def write_stage(df: DataFrame, folder: str) -> int:
    """Write all rows as staged, overwriting earlier output, and return the row count."""
    return write_pages(
        df.withColumn("outcome", F.lit(STAGED)), folder, [STAGED]
    ).counts[STAGED]


def append_pages(routed_df: DataFrame, folder: str) -> DataStreamWriter:
    """Return a stream writer for the stage layout. Its sink commits each batch exactly once."""
    writer = routed_df.writeStream.format("parquet").partitionBy("outcome")
    return writer.options(path=pages_path(folder), **FILE_OPTIONS)
