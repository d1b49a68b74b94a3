"""Jobs that parse raw metrics logs into typed tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.operators.columns import fail_where
from pagewright.operators.progress import progress_curve
from pagewright.schemas import METRICS_SCHEMA
from pagewright.sinks.stage import OutcomeTable, write_outcomes
from pagewright.sources.logs import STATUS_OK, parse_log_lines, read_log_lines

log = logging.getLogger(__name__)

POINT_OUTCOME = "point"
BAD_LINE_OUTCOME = "bad_line"


def scan_logs(
    lines: DataFrame,
    folder: str,
    strict: bool = False,
    fields: Sequence[str] = tuple(METRICS_SCHEMA.names),
) -> OutcomeTable:
    """Parse lines into ``<folder>/lines``, quarantining invalid ones with their status and raw text.

    With ``strict``, the first invalid line fails the job.
    """
    parsed = parse_log_lines(lines, fields)
    is_invalid = F.col("status") != STATUS_OK
    if strict:
        message = "%s in line %s of run %s"
        parsed = fail_where(parsed, is_invalid, message, "status", "line_no", "run_id")
    outcome = F.when(is_invalid, BAD_LINE_OUTCOME).otherwise(POINT_OUTCOME)
    routed = parsed.withColumns(
        {"line": F.when(is_invalid, F.col("line")), "outcome": outcome}
    )
    outcome_table = write_outcomes(
        routed, f"{folder}/lines", [POINT_OUTCOME, BAD_LINE_OUTCOME]
    )
    counts = outcome_table.counts
    log.info(
        "Read %d points and set aside %d lines",
        counts[POINT_OUTCOME],
        counts[BAD_LINE_OUTCOME],
    )
    return outcome_table


def build_progress_from_lines(
    lines: DataFrame, folder: str, strict: bool = False
) -> DataFrame:
    """Build each run's curve of pages over time. Invalid lines are quarantined in ``folder``."""
    return progress_curve(
        scan_logs(lines, folder, strict, ["total_pages"]).rows(POINT_OUTCOME)
    )


def build_progress_from_files(
    spark: SparkSession, paths: str | Sequence[str], folder: str, strict: bool = False
) -> DataFrame:
    """Apply :func:`build_progress_from_lines` to text log files, one per run."""
    return build_progress_from_lines(read_log_lines(spark, paths), folder, strict)
