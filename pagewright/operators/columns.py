"""Small helpers for adding columns."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_optimizer_barrier(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    """Block predicate pushdown and column pruning for ``columns`` at this point in the plan.

    The columns pass through a generator that yields exactly one row, and come last in the result.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*other_columns, F.inline(F.array(F.struct(*columns))))


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    The optimizer pushes a filter through a projection by inlining the projected expression,
    which would reparse each document for every predicate.
    """
    return add_optimizer_barrier(rows.withColumns(columns), columns)


def fail_where(
    rows: DataFrame, condition: Column, template: str, *values: Column | str
) -> DataFrame:
    """Return rows unchanged, failing the job with a formatted error if any match ``condition``."""
    error = F.raise_error(F.format_string(template, *values))
    return rows.where(F.when(condition, error).otherwise(True))


def row_index_in_partition() -> Column:
    """Return the zero-based index of the row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
