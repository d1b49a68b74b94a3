"""Helpers to convert and compare rows across Python, Parquet, Spark and DuckDB."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pagewright.sources.tables import TABLE_SCHEMAS


def create_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def create_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Missing columns are set to null."""
    return spark.createDataFrame(create_arrow_table(name, rows), TABLE_SCHEMAS[name])


@dataclass(frozen=True)
class Tables:
    """A folder of Parquet tables."""

    folder: Path

    @property
    def path(self) -> str:
        return str(self.folder)

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def write(self, name: str, rows: Iterable[dict]) -> None:
        pq.write_table(create_arrow_table(name, rows), self.folder / f"{name}.parquet")

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect() as connection:
            for name in TABLE_SCHEMAS:
                connection.register(
                    name, pq.read_table(self.folder / f"{name}.parquet")
                )
            return connection.sql(query).to_arrow_table().to_pylist()


def collect_rows(result: DataFrame | Iterable[dict]) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def _sort_rows(rows: list[dict], float_columns: set[str]) -> list[dict]:
    return sorted(
        rows,
        key=lambda row: [
            repr(row[name]) for name in sorted(row.keys() - float_columns)
        ],
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    for actual_row, expected_row in zip(
        _sort_rows(actual, float_columns), _sort_rows(expected, float_columns)
    ):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        )
        assert (
            rows_match
        ), f"got {str(actual_row)[:900]}\nbut expected {str(expected_row)[:900]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows but expected {len(expected)}"
