"""Parsers from strings to typed values. Each returns null for invalid input.

Spark's casts are far more lenient, accepting ``t`` as true or a bare year as a timestamp, so the
input is validated against the expected format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from pagewright.schemas import BOOLEAN, INT, LONG, STRING, TIME

WHITESPACE = " \t\r\n"

# Accepted boolean literals, matched case-insensitively.
TRUE_VALUES = ("true", "yes")
FALSE_VALUES = ("false", "no")

DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_TIMESTAMP_PATTERN = (
    rf"\A({DATETIME_PATTERN}(?:\.\d+)?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
_INTEGER_PATTERN = r"\A[ \t\r\n]*+([+-]?\d++)[ \t\r\n]*+\z"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit decimal integer, allowing a sign and surrounding whitespace."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(LONG)


def parse_boolean(text: Column) -> Column:
    """Parse a case-insensitive boolean literal with no surrounding whitespace."""
    lowercase = F.lower(text)
    return F.when(lowercase.isin(*TRUE_VALUES), True).when(
        lowercase.isin(*FALSE_VALUES), False
    )


def parse_time(text: Column) -> Column:
    """Parse a valid ISO 8601 timestamp and convert it to UTC. Assume UTC if it has no offset."""
    local_ts = F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast(TIME)
    sign = F.substring(text, -6, 1)
    offset = F.make_dt_interval(
        hours=F.substring(text, -5, 2).try_cast(INT),
        mins=F.substring(text, -2, 2).try_cast(INT),
    )
    signed_offset = F.when(sign == "+", offset).when(sign == "-", -offset)
    return local_ts - signed_offset.otherwise(F.make_dt_interval())


_PARSERS = {
    STRING: lambda text: text,
    LONG: parse_integer,
    BOOLEAN: parse_boolean,
    TIME: parse_time,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, which must be one of the four supported scalar types."""
    if data_type not in _PARSERS:
        raise ValueError(f"Values cannot be declared as {data_type.simpleString()}")
    return _PARSERS[data_type](text)
