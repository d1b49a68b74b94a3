"""Base class for streaming jobs, handling the output folder, checkpointing and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pagewright import storage
from pagewright.operators.joins import size_aggregates
from pagewright.session import default_settings, is_local_mode
from pagewright.sinks.keyed_table import KeyedTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Arbitrarily late rows are accepted, so state is never evicted and must be stored off-heap.
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A job that stores its output and checkpoint in ``folder``. Reuse the folder to resume it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed micro-batch."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``trigger_interval``, or ``availableNow`` if unset."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer(stream).trigger(**trigger)
        settings = dict(_ROCKSDB_STATE_CONF)
        if is_local_mode(self.spark):
            # Each shuffle partition has its own state store, and Spark defaults to 200 partitions.
            cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        with default_settings(self.spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()
        return self

    def _table(self, name: str, schema: StructType, keys: Sequence[str]) -> KeyedTable:
        """Return an output table. Commits are keyed by batch ID, so replays are idempotent."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def _hold(self, df: DataFrame, name: str) -> tuple[DataFrame, dict]:
        """Materialize an intermediate result with size statistics. The next batch overwrites it."""
        path = f"{self.folder}/working/{name}"
        _, size_stats = storage.write_observed(df, path, **size_aggregates(df))
        # The micro-batch's session has adaptive execution disabled, so read with the job's session.
        return self.spark.read.schema(df.schema).parquet(path), size_stats
