"""Read and parse metrics logs, which have one ``[time] JSON`` line per load progress sample."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.functions import strict_json as json
from pagewright.functions.scalars import DATETIME_PATTERN, parse_time
from pagewright.operators.columns import fail_where, with_columns_once
from pagewright.operators.ordered import Ordering, group_aggregate, row_number
from pagewright.schemas import LONG, METRICS_SCHEMA, TIME
from pagewright.session import built_once
from pagewright.sources.text import read_records

STATUS_OK = "ok"

_INTEGER_PATTERN = r"(?:0|[1-9]\d{0,17}+)"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.\d++)?+"

# Fast path: lines in the loader's exact output format can be parsed without a JSON parser.
_STANDARD_LINE_PATTERN = (
    rf"\A\[{DATETIME_PATTERN}\.\d\d\dZ\] \{{"
    + ",".join(
        f'"{f.name}":{_INTEGER_PATTERN if f.dataType == LONG else _NUMBER_PATTERN}'
        for f in METRICS_SCHEMA
    )
    + r"\}\z"
)

_RUN_ID_PATTERNS = r"/run_id=(-?\d+)/", r"/[^/\d]*(\d+)[^/\d]*(?:\.bz2)?$"
_PART_FILE_PATTERN = r"/part-(\d+)[^/]*\z"

# Multiplier for packing a record's part number and split offset into one increasing sort key.
_BYTES_PER_PART = 2**42


def run_id_from_path(path: Column) -> Column:
    """Derive the run id from a log file's path.

    Uses the first available of: the number in a ``run_id=7`` folder, whose part files form one log;
    the only number in the file name, as in ``load-7.log``; or a hash of the path.
    """
    candidates = (
        F.regexp_extract(path, pattern, 1).try_cast(LONG)
        for pattern in _RUN_ID_PATTERNS
    )
    return F.coalesce(*candidates, F.xxhash64(path))


def parse_run_id(path: str) -> int | None:
    """Return the run id that :func:`run_id_from_path` extracts from a path, or None if absent."""
    matches = filter(
        None, (re.search(pattern, f"/{path}", re.ASCII) for pattern in _RUN_ID_PATTERNS)
    )
    return next(
        (int(match[1]) for match in matches if abs(int(match[1])) < 2**63), None
    )


def read_log_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text logs as ``(run_id, line_no, line)``, numbering each run's lines from 1.

    If two logs resolve to the same run id, the query fails instead of merging them.
    """
    part_index = F.regexp_extract("path", _PART_FILE_PATTERN, 1).try_cast(LONG)
    records_df = read_records(spark, paths).select(
        run_id_from_path(F.col("path")).alias("run_id"),
        (F.coalesce(part_index, F.lit(0)) * _BYTES_PER_PART + F.col("split")).alias(
            "piece"
        ),
        F.xxhash64(F.regexp_replace("path", _PART_FILE_PATTERN, "")).alias("log"),
        "position",
        F.col("value").alias("line"),
    )
    ordering = Ordering(["run_id"], ["piece", "position"], F.col("piece"))
    numbered_df = ordering.scan(
        records_df, line_no=row_number(), one_log=group_aggregate(F.min, "log")
    )
    has_conflict = F.col("log") != F.col("one_log")
    validated_df = fail_where(
        numbered_df, has_conflict, "More than one log belongs to run %s", "run_id"
    )
    return validated_df.select("run_id", "line_no", "line")


def _parse_standard_values(line: Column, fields: Sequence[str]) -> Column:
    def parse_field(name: str) -> Column:
        rest = F.substring_index(line, f'"{name}":', -1)
        text = F.substring_index(
            rest, "}" if name == METRICS_SCHEMA.names[-1] else ",", 1
        )
        return text.try_cast(METRICS_SCHEMA[name].dataType).alias(name)

    return F.struct(*map(parse_field, fields))


def _parse_json_values(payload: Column, fields: Sequence[str]) -> Column:
    def parse_field(name: str) -> Column:
        convert = (
            json.as_integer if METRICS_SCHEMA[name].dataType == LONG else json.as_number
        )
        return convert(json.get_member(payload, name)).alias(name)

    return F.when(payload.isNotNull(), F.struct(*map(parse_field, fields)))


@built_once
def _parsing_steps(fields: tuple[str, ...]) -> list[dict[str, Column]]:
    """Return the intermediate columns for each parsing step, followed by the output columns."""
    line = F.col("line")
    is_standard = F.col("_usual")
    delimiter_pos = F.col("_cut")
    first_bracket = F.instr(line, "] ")
    has_valid_shape = (
        line.startswith("[")
        & (first_bracket > 2)
        & (F.length(line) > first_bracket + 1)
    )
    line_parts = {
        "_time": F.substr(line, F.lit(2), delimiter_pos - 2),
        "_payload": F.when(
            delimiter_pos > 0,
            json.parse_object(F.substr(line, delimiter_pos + 2), fields),
        ),
    }
    standard_ts = F.substring(line, 2, len("2024-10-01T00:00:00.500")).try_cast(TIME)
    json_values = _parse_json_values(F.col("_payload"), fields)
    parsed_columns = {
        "_shaped": is_standard | delimiter_pos.isNotNull(),
        "_ts": F.when(is_standard, standard_ts).otherwise(parse_time(F.col("_time"))),
        "_values": F.when(is_standard, _parse_standard_values(line, fields)).otherwise(
            json_values
        ),
    }

    ts, values = F.col("_ts"), F.col("_values")
    is_valid = ts.isNotNull() & values["total_pages"].isNotNull()
    status = (
        F.when(is_valid, STATUS_OK)
        .when(~F.col("_shaped"), "bad_shape")
        .when(ts.isNull(), "bad_timestamp")
        .when(values.isNull(), "bad_json")
        .otherwise("no_total")
    )
    output_columns = {"status": status, "ts": F.when(is_valid, ts)}
    output_columns |= {name: F.when(is_valid, values[name]) for name in fields}
    return [
        {"_usual": line.rlike(_STANDARD_LINE_PATTERN)},
        {"_cut": F.when(~is_standard & has_valid_shape, first_bracket)},
        line_parts,
        parsed_columns,
        output_columns,
    ]


def parse_log_lines(
    lines_df: DataFrame, fields: Sequence[str] = tuple(METRICS_SCHEMA.names)
) -> DataFrame:
    """Parse ``line`` and add ``status``, the UTC timestamp ``ts`` and the payload's ``fields``.

    The status is the first matching error of ``bad_shape``, ``bad_timestamp``, ``bad_json`` and
    ``no_total``, or ``ok`` for a valid data point. Values are populated only for valid points, and
    values of the wrong JSON type are null. ``fields`` must include ``total_pages``.
    """
    *steps, parsed_columns, output_columns = _parsing_steps(tuple(fields))
    parsed_df = with_columns_once(
        reduce(DataFrame.withColumns, steps, lines_df), **parsed_columns
    )
    return parsed_df.withColumns(output_columns).select(
        *lines_df.columns, *output_columns
    )
