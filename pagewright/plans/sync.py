"""Jobs that incrementally update a Parquet table without a full reload.

Each ends in a single commit containing only the changed rows. Jobs are atomic and idempotent: an
interrupted job leaves the table unchanged, and rerunning a completed one changes no rows.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.operators.admission import (
    OUTRANKED,
    UNFIT,
    Verdicts,
    admit_first,
    admit_newest,
)
from pagewright.operators.files import route_archive_revisions
from pagewright.operators.flat_rows import select_stage_columns
from pagewright.operators.pages import ConversionOptions
from pagewright.operators.stage_reports import change_set
from pagewright.plans.convert import convert_fragments, write_routed
from pagewright.schemas import (
    FLAT_COLUMNS,
    FLAT_ROW_SCHEMA,
    INSERT,
    LONG,
    VALID_FILE,
    STAGED,
    STRING,
    TIME,
    UPDATE,
    struct_of,
)
from pagewright.sinks.keyed_table import KeyedTable

log = logging.getLogger(__name__)

# A file that is downloaded again under the same name counts as new.
_DOWNLOAD_KEY = ["file_name", "arrived_ts"]
_APPLIED_FILE_SCHEMA = struct_of(
    file_name=STRING, arrived_ts=TIME, n_pages=LONG, version=LONG
)


def page_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of flat rows at ``path``. It is empty until the first commit."""
    return KeyedTable(spark, path, FLAT_ROW_SCHEMA, ["page_id"])


def applied_files_table(target: KeyedTable) -> KeyedTable:
    """Return the table of incremental dumps applied to ``target``, with their commit versions."""
    return KeyedTable(
        target.spark,
        f"{target.path}/applied_files",
        _APPLIED_FILE_SCHEMA,
        _DOWNLOAD_KEY,
    )


@dataclass(frozen=True)
class MergeResult:
    """The result of one commit to a target table, with staged row counts by verdict."""

    target: KeyedTable
    version: int
    counts: Mapping[str, int]
    quarantine: DataFrame

    def rows_with_action(self) -> DataFrame:
        """Return the table as of this merge, labelling rows ``inserted``, ``updated`` or ``kept``."""
        change = F.col("change")
        action = F.when(change == INSERT, "inserted").when(change == UPDATE, "updated")
        snapshot = self.target.read_with_change(self.version)
        return snapshot.select(*FLAT_COLUMNS, action.otherwise("kept").alias("action"))


def _commit_merge(
    classified: Verdicts, target: KeyedTable, quarantine: DataFrame
) -> MergeResult:
    version = target.next_version()
    target.apply(classified.changes(), version)
    log.info("Committed version %d of %s: %s", version, target.path, classified.counts)
    return MergeResult(target, version, classified.counts, quarantine)


def resume_load(stage: DataFrame, target: KeyedTable, folder: str) -> MergeResult:
    """Insert the first valid row of each page missing from the target. Existing rows are unchanged."""
    classified = admit_first(stage, target.read())
    return _commit_merge(
        classified, target, classified.quarantine(folder, OUTRANKED, UNFIT)
    )


def upsert(stage: DataFrame, target: KeyedTable, folder: str) -> MergeResult:
    """Insert new pages and update existing ones with strictly newer revisions. Nothing is deleted."""
    classified = admit_newest(stage, target.read())
    return _commit_merge(classified, target, classified.quarantine(folder, UNFIT))


def apply_archives(archives: DataFrame, target: KeyedTable, folder: str) -> MergeResult:
    """Upsert all revisions from the valid archives not yet applied to the target.

    Files are recorded as applied only after the commit. Applying a file is idempotent, so a failure
    between the two steps loses no data, and files may arrive in any order.
    Invalid pages are read only once, so each run keeps its quarantine in ``<folder>/version-<n>``.
    """
    applied_files = applied_files_table(target)
    folder = f"{folder}/version-{target.next_version()}"
    pending = archives.join(applied_files.read(), _DOWNLOAD_KEY, "left_anti")
    pages = write_routed(route_archive_revisions(pending), folder)
    result = upsert(select_stage_columns(pages.rows(STAGED)), target, folder)

    valid_files = pages.rows(VALID_FILE).select("file_name", "n_pages")
    version = F.lit(result.version).cast(LONG)
    applied_files.apply(
        valid_files.join(pending.select(_DOWNLOAD_KEY), "file_name").withColumn(
            "version", version
        )
    )
    return result


def refresh_from_dump(
    fragments: DataFrame,
    target: KeyedTable,
    folder: str,
    options: ConversionOptions = ConversionOptions(),
    allow_incomplete: bool = False,
) -> DataFrame:
    """Sync the target to match a fresh load of a full dump, and return the committed change set.

    The change set is itself the commit, so the published and applied changes cannot differ.
    Truncated dump files are rejected by default, because their missing pages would be deleted.
    """
    conversion = convert_fragments(fragments, folder, options)
    if not (allow_incomplete or conversion.files.where(~F.col("complete")).isEmpty()):
        raise ValueError(f"Some dump files are incomplete; see {folder}/files")
    classified = admit_first(conversion.stage)
    classified.quarantine(folder, OUTRANKED, UNFIT)
    return target.apply(change_set(classified.rows(INSERT), target.read()))
