"""Tail the text logs of running loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pagewright.functions.times import per_second, millis_between
from pagewright.operators.columns import fail_where
from pagewright.operators.joins import broadcast_or_salted_join
from pagewright.operators.ordered import Ordering, row_number
from pagewright.schemas import DOUBLE, LONG, STRING, TIME, struct_of
from pagewright.sources.logs import parse_log_lines
from pagewright.streaming.job import StreamJob

_LINE_SCHEMA = struct_of(
    run_id=LONG, position=LONG, byte_offset=LONG, line=STRING, ts=TIME, total_pages=LONG
)
_STATUS_SCHEMA = struct_of(
    run_id=LONG,
    path=STRING,
    n_lines=LONG,
    n_points=LONG,
    first_ts=TIME,
    first_pages=LONG,
    last_ts=TIME,
    total_pages=LONG,
    pages_ps=DOUBLE,
)


class LogTailer(StreamJob):
    """Stores lines from :func:`~pagewright.sources.growing_logs.tail_logs` and each run's status.

    Each batch reads only its new lines and the status table. Replacing a log resets its run;
    deleting it leaves the run unchanged. Two files with the same run ID raise an error.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._lines = self._table("lines", _LINE_SCHEMA, ["run_id", "position"])
        self._board = self._table("status", _STATUS_SCHEMA, ["run_id"])

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return parse_log_lines(stream, ["total_pages"]).writeStream.foreachBatch(
            self._update
        )

    def _advanced(self, new_lines: DataFrame, batch_id: int) -> DataFrame:
        """Return the updated status of each run in the batch, with kept and dropped line counts."""
        progress_point = F.when(
            F.col("ts").isNotNull(), F.struct("byte_offset", "ts", "total_pages")
        )
        batch_summary = new_lines.groupBy("run_id").agg(
            F.min("path").alias("path"),
            F.max("path").alias("other_path"),
            F.bool_or(F.col("line").isNull()).alias("afresh"),
            F.count("line").alias("n_lines"),
            F.count("ts").alias("n_points"),
            F.min(progress_point).alias("first"),
            F.max(progress_point).alias("last"),
        )
        previous_status = self._board.read(before=batch_id).select(
            "run_id", F.struct("*").alias("old")
        )
        has_path_conflict = (F.col("path") != F.col("other_path")) | (
            F.col("path") != F.col("old.path")
        )
        runs = batch_summary.join(previous_status, "run_id", "left")
        runs = fail_where(
            runs, has_path_conflict, "More than one log belongs to run %s", "run_id"
        )

        def zero_if_null(value):
            return F.coalesce(value, F.lit(0))

        retained = F.when(~F.col("afresh"), F.col("old"))
        pages_delta = F.col("total_pages").cast(DOUBLE) - F.col("first_pages")
        return runs.select(
            "run_id",
            "path",
            zero_if_null(retained["n_lines"]).alias("lines_kept"),
            zero_if_null(F.when(F.col("afresh"), F.col("old.n_lines"))).alias(
                "lines_dropped"
            ),
            *(
                (zero_if_null(retained[name]) + F.col(name)).alias(name)
                for name in ("n_lines", "n_points")
            ),
            F.coalesce(retained["first_ts"], "first.ts").alias("first_ts"),
            F.coalesce(retained["first_pages"], "first.total_pages").alias(
                "first_pages"
            ),
            F.coalesce("last.ts", retained["last_ts"]).alias("last_ts"),
            F.coalesce("last.total_pages", retained["total_pages"]).alias(
                "total_pages"
            ),
        ).withColumn(
            "pages_ps", per_second(pages_delta, millis_between("first_ts", "last_ts"))
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lines, _ = self._hold(batch_df, "arrived")
        runs, size_stats = self._hold(self._advanced(new_lines, batch_id), "runs")

        file_order = Ordering.by_position("run_id", "byte_offset")
        lines = file_order.scan(
            new_lines.dropna(subset="line").drop("path"), number=row_number()
        )
        line_offsets = runs.select("run_id", "lines_kept")
        lines = broadcast_or_salted_join(
            lines, line_offsets, size_stats, "run_id", ["number"]
        )
        lines = lines.withColumn("position", F.col("lines_kept") + F.col("number"))

        reset_runs = runs.where(F.col("lines_dropped") > 0).select("run_id")
        if reset_runs.isEmpty():
            self._lines.apply(lines.select(*_LINE_SCHEMA.names), batch_id)
        else:
            stored_lines = self._lines.read(before=batch_id)
            stale_lines = broadcast_or_salted_join(
                stored_lines, reset_runs, size_stats, "run_id", ["position"]
            )
            self._lines.replace(stale_lines, lines, batch_id)
        self._board.apply(runs, batch_id)

    def result(self) -> DataFrame:
        """Return one row per complete line, with ``ts`` and ``total_pages`` for progress points."""
        return self._lines.read()

    def log_lines(self) -> DataFrame:
        """Return the lines ingested so far, in the schema the log analyses expect."""
        return self.result().select(
            "run_id", F.col("position").alias("line_no"), "line"
        )

    def status(self) -> DataFrame:
        """Return each run's line and progress point counts, latest page total and mean rate."""
        return self._board.read()
