"""Downsample streaming page counters into reports by event time, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pagewright import storage
from pagewright.functions.times import epoch_micros, from_epoch_micros
from pagewright.operators.joins import broadcast_or_salted_join, salted_join
from pagewright.operators.sampler import (
    SAMPLE_SCHEMA,
    samples_to_reports,
    select_samples,
)
from pagewright.schemas import LONG, REPORT_INTERVAL_MS, TIME, struct_of
from pagewright.streaming.job import StreamJob

_READING_SCHEMA = struct_of(job_id=LONG, ts=TIME, total_pages=LONG)


class CounterSampler(StreamJob):
    """Publishes reports that are at least ``gap_ms`` apart.

    One late reading can shift every later sample of its job, so forward-only per-key state would
    produce incorrect reports. Readings are stored in a table instead. For each job, a batch
    recomputes the samples starting from the last sample before its earliest reading. When readings
    arrive in order, it only goes back to the latest sample.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_ms: int = REPORT_INTERVAL_MS
    ) -> None:
        super().__init__(spark, folder)
        self.gap_ms = gap_ms
        self._marks = self._table("marks", SAMPLE_SCHEMA, ["job_id", "ts"])

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            stream.select(*_READING_SCHEMA.names)
            .dropna()
            .writeStream.foreachBatch(self._update)
        )

    def _readings(self, batch_id: int | str = "*") -> DataFrame:
        return self.spark.read.schema(_READING_SCHEMA).parquet(
            f"{self.folder}/readings/{batch_id}"
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        _, metrics = storage.write_observed(
            batch_df, f"{self.folder}/readings/{batch_id}", n_readings=F.count("*")
        )
        if batch_id == 0:
            self._marks.apply(
                select_samples(self._readings(batch_id), self.gap_ms), batch_id
            )
        elif metrics["n_readings"]:
            self._redo_marks(batch_id)

    def _anchors(self, batch_id: int) -> DataFrame:
        """Return each job's ``earliest`` time in the batch and its resampling start, ``since``."""
        earliest = (
            self._readings(batch_id)
            .groupBy("job_id")
            .agg(F.min("ts").alias("earliest"))
        )
        samples = salted_join(
            self._marks.read(before=batch_id), earliest, "job_id", ["ts"]
        )
        last_unaffected = (
            samples.where(F.col("ts") < F.col("earliest"))
            .groupBy("job_id")
            .agg(
                F.max("ts").alias("since"), F.max("origin_ms").alias("known_origin_ms")
            )
        )
        anchors = earliest.join(last_unaffected, "job_id", "left")
        return anchors.withColumn("since", F.coalesce("since", "earliest"))

    def _redo_marks(self, batch_id: int) -> None:
        anchors, size_stats = self._hold(self._anchors(batch_id), "anchors")
        (oldest_us,), ts = anchors.agg(epoch_micros(F.min("since"))).first(), F.col(
            "ts"
        )

        def filter_from_anchor(df: DataFrame, start_column: str) -> DataFrame:
            return broadcast_or_salted_join(
                df, anchors, size_stats, "job_id", ["ts"]
            ).where(ts >= F.col(start_column))

        # A lower bound across all jobs lets Parquet statistics skip files from older batches.
        recent_readings = self._readings().where(
            ts >= from_epoch_micros(F.lit(oldest_us))
        )
        resampled, _ = self._hold(
            select_samples(filter_from_anchor(recent_readings, "since"), self.gap_ms),
            "marks",
        )
        new_samples = filter_from_anchor(resampled, "earliest").withColumn(
            "origin_ms", F.coalesce("known_origin_ms", "origin_ms")
        )
        stale_samples = filter_from_anchor(
            self._marks.read(before=batch_id), "earliest"
        )
        self._marks.replace(stale_samples, new_samples, batch_id)

    def result(self) -> DataFrame:
        return samples_to_reports(self._marks.read())
