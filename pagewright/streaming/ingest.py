"""Streaming ingestion into the staging area and the current revisions table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pagewright.operators.dump_reports import DUMP_POSITION_COLUMNS
from pagewright.operators.files import route_blocks
from pagewright.operators.pages import ConversionOptions, route_pages
from pagewright.operators.revisions import get_latest_revisions
from pagewright.schemas import (
    CORRUPT_FILE,
    FLAT_ROW_SCHEMA,
    INT,
    LONG,
    REJECTED,
    SKIPPED,
    VALID_FILE,
    STAGED,
    STRING,
    TIME,
    struct_of,
)
from pagewright.sinks.stage import append_pages, pages_path
from pagewright.sources.stage import read_stage
from pagewright.sources.tables import stream_parquet
from pagewright.streaming.job import StreamJob
from pagewright.streaming.repeats import deduplicate_within_batches

_DUMP_STAGE_SCHEMA = struct_of(struct_of(dump_file=STRING, seq=LONG), FLAT_ROW_SCHEMA)
_BLOCK_STAGE_SCHEMA = struct_of(
    struct_of(folder=STRING, file_name=STRING, position=INT), FLAT_ROW_SCHEMA
)
_IMPORTED_SCHEMA = struct_of(
    folder=STRING, page_id=LONG, text_bytes=INT, outcome=STRING
)
_LEDGER_SCHEMA = struct_of(
    folder=STRING,
    imported_files=LONG,
    damaged_files=LONG,
    n_rows=LONG,
    n_pages=LONG,
    text_bytes=LONG,
)
_CURRENT_REVISION_SCHEMA = struct_of(
    page_id=LONG, revision_id=LONG, parent_id=LONG, ts=TIME, sha1=STRING
)


class DumpConverter(StreamJob):
    """Converts incoming dump fragments, using the same output layout as the batch conversion."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: ConversionOptions = ConversionOptions(),
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return append_pages(
            route_pages(stream, DUMP_POSITION_COLUMNS, self.rules), self.folder
        )

    def result(self) -> DataFrame:
        return read_stage(self.spark, self.folder, _DUMP_STAGE_SCHEMA)

    def set_aside(self) -> DataFrame:
        """Return the pages skipped or rejected so far, with their ``outcome`` and ``reason``."""
        pages = self.spark.read.parquet(pages_path(self.folder))
        return pages.where(F.col("outcome").isin(SKIPPED, REJECTED))


class BlockImporter(StreamJob):
    """Stages records from incoming block files and quarantines corrupt files with a reason."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        routed = route_blocks(stream).withColumn(
            "text_bytes", F.octet_length("revision_text")
        )
        return append_pages(routed, self.folder)

    def result(self) -> DataFrame:
        return read_stage(self.spark, self.folder, _BLOCK_STAGE_SCHEMA)

    def imported(self) -> DataFrame:
        """Return the committed rows, without their text, as a stream for :class:`ImportLedger`."""
        return stream_parquet(self.spark, pages_path(self.folder), _IMPORTED_SCHEMA)


class ImportLedger(StreamJob):
    """Maintains per-folder counts of imported files, rows, distinct pages and text bytes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._ledger = self._table("ledger", _LEDGER_SCHEMA, ["folder"])

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        outcome = F.col("outcome")
        pages = stream.where(outcome == STAGED).select("folder", "page_id")
        distinct_pages = deduplicate_within_batches(
            pages, pages.columns
        ).dropDuplicates()
        ledger = (
            stream.unionByName(distinct_pages, allowMissingColumns=True)
            .groupBy("folder")
            .agg(
                F.count_if(outcome == VALID_FILE).alias("imported_files"),
                F.count_if(outcome == CORRUPT_FILE).alias("damaged_files"),
                F.count_if(outcome == STAGED).alias("n_rows"),
                F.count_if(outcome.isNull()).alias("n_pages"),
                F.coalesce(F.sum("text_bytes"), F.lit(0)).alias("text_bytes"),
            )
        )
        return ledger.writeStream.outputMode("update").foreachBatch(self._ledger.apply)

    def result(self) -> DataFrame:
        return self._ledger.read()


class RevisionUpserter(StreamJob):
    """Upserts each page's latest revision. Late rows are processed but never replace newer ones."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._current = self._table(
            "current_revisions", _CURRENT_REVISION_SCHEMA, ["page_id"]
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = get_latest_revisions(stream).writeStream
        return writer.outputMode("update").foreachBatch(self._current.apply)

    def result(self) -> DataFrame:
        return self._current.read()
