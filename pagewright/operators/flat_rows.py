"""Normalization and validation rules for flat rows from any source.

A *stage* is a DataFrame of flat rows with leading *position* columns, such as
``(stage_file, row_no)`` or ``(dump_file, seq)``. These form a unique key and define the row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewright.functions.times import floor_to_second
from pagewright.schemas import (
    FLAT_COLUMNS,
    ID_COLUMNS,
    MAX_TARGET_ID,
    MIN_TARGET_ID,
    NO_PARENT,
)


def get_position_columns(stage: DataFrame) -> list[str]:
    """Return the names of the position columns, which precede the flat columns."""
    return stage.columns[: stage.columns.index(FLAT_COLUMNS[0])]


def select_stage_columns(rows: DataFrame) -> DataFrame:
    """Select only the position columns and the flat columns."""
    return rows.select(*get_position_columns(rows), *FLAT_COLUMNS)


def parent_or_null() -> Column:
    """Return ``parent_id`` with the ``NO_PARENT`` sentinel replaced by null."""
    return F.nullif(F.col("parent_id"), F.lit(NO_PARENT))


def normalize_fields(rows: DataFrame) -> DataFrame:
    """Map ``NO_PARENT`` to null, floor ``ts`` to seconds and default ``is_redirect`` to false."""
    return rows.withColumns(
        {
            "parent_id": parent_or_null(),
            "ts": floor_to_second("ts"),
            "is_redirect": F.coalesce("is_redirect", F.lit(False)),
        }
    )


def row_violations() -> dict[str, Column]:
    """Return violation predicates for the target table's row-level constraints, keyed by name."""
    null_checks = {
        f"null_{name}": F.col(name).isNull() for name in ("page_id", "is_redirect")
    }
    range_checks = {
        f"{name}_range": ~F.col(name).between(MIN_TARGET_ID, MAX_TARGET_ID)
        for name in ID_COLUMNS
    }
    return null_checks | range_checks


def first_violation() -> Column:
    """Return the name of the first row-level constraint that the row violates, or null."""
    return F.coalesce(
        *(F.when(violated, name) for name, violated in row_violations().items())
    )


def is_loadable() -> Column:
    """Return whether the row could be inserted into an empty target table."""
    return first_violation().isNull()
