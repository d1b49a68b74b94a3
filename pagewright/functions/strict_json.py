"""Strict JSON parsing that preserves value types.

For a string field, ``from_json`` returns the text of any value, so ``"12"`` and ``12`` are
indistinguishable. It also ignores content after the first value. To work around this, every string
is prefixed with a marker before parsing, and the document must be followed directly by a sentinel
object that the document itself cannot contain.

A *token* is a value parsed this way: a marker-prefixed string, the JSON text of any other type, or
null for a null or missing value. For duplicate keys, the last value is used.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pagewright.schemas import DOUBLE, LONG, STRING, struct_of

# By default the parser limits string length, number length and nesting depth.
UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

_STRING_MARKER = "'"
_STRING_LITERAL_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_PARSER_OPTIONS,
}


def _object_schema(keys: Iterable[str]) -> StructType:
    return struct_of(**{_STRING_MARKER + key: STRING for key in keys})


def parse_object(document: Column, keys: Iterable[str]) -> Column:
    """Return the tokens for ``keys``, or null unless ``document`` is exactly one JSON object."""
    marked = F.regexp_replace(document, _STRING_LITERAL_PATTERN, f'"{_STRING_MARKER}$1')
    wrapped = F.concat(F.lit('{"pair":['), marked, F.lit(',{"end":0}]}'))
    pair_type = ArrayType(struct_of(_object_schema(keys), end=STRING))
    # The parser continues after some syntax errors, reporting them only in this column.
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "broken"}
    parsed = F.from_json(wrapped, struct_of(pair=pair_type, broken=STRING), options)

    def unwrap(wrapper: Column) -> Column:
        is_valid = (
            wrapper["broken"].isNull() & F.get(wrapper["pair"], 1)["end"].isNotNull()
        )
        return F.when(is_valid, F.get(wrapper["pair"], 0))

    # Applying transform to a single-element array ensures the document is parsed only once.
    return F.transform(F.array(parsed), unwrap)[0]


def get_member(parsed_object: Column, key: str) -> Column:
    """Return the token for ``key``."""
    return parsed_object[_STRING_MARKER + key]


def has_key(document: Column, key: str) -> Column:
    """Check whether a JSON object contains ``key``, even with a null value."""
    # The replacement is safe inside strings: at most it turns one valid escape into another.
    key = key.replace("null", "true")
    without_nulls = F.replace(document, F.lit("null"), F.lit("true"))
    return get_member(parse_object(without_nulls, [key]), key).isNotNull()


def is_integer(token: Column) -> Column:
    """Check whether the token is an integer literal of any size, with no fraction or exponent."""
    return token.rlike(r"\A-?\d+\z")


def as_string(token: Column) -> Column:
    """Return the token's value if it is a string, else null."""
    return F.when(token.startswith(_STRING_MARKER), F.substr(token, F.lit(2)))


def as_integer(token: Column) -> Column:
    """Return the token's value if it is a 64-bit integer, else null."""
    return F.when(is_integer(token), token.try_cast(LONG))


def as_number(token: Column) -> Column:
    """Return the token's value as a double if it is numeric, else null."""
    return token.try_cast(DOUBLE)


def as_boolean(token: Column) -> Column:
    """Return the token's value if it is a boolean, else null."""
    return F.when(token == "true", True).when(token == "false", False)


def as_array(token: Column) -> Column:
    """Return the element tokens if the token is an array, else null."""
    return F.when(
        token.startswith("["),
        F.from_json(token, ArrayType(STRING), _STRICT_JSON_OPTIONS),
    )


def as_object(token: Column, keys: Iterable[str]) -> Column:
    """Return the tokens for ``keys`` if the token is an object, else null."""
    return F.when(
        token.startswith("{"),
        F.from_json(token, _object_schema(keys), _STRICT_JSON_OPTIONS),
    )
