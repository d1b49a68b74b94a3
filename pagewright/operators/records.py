"""Validate loosely typed JSON records against a declared schema, or cast them to it."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from pagewright.functions import strict_json as json
from pagewright.functions.scalars import parse_as, parse_boolean, parse_integer
from pagewright.operators.columns import fail_where, with_columns_once
from pagewright.schemas import BOOLEAN, INT, LONG, STRING


def _cast_strict(token: Column, dtype: DataType) -> Column:
    """Return the token's value if it already matches ``dtype``. Timestamps are JSON strings."""
    if isinstance(dtype, ArrayType):
        return json.as_array(token)
    if dtype == LONG:
        return json.as_integer(token)
    if dtype == BOOLEAN:
        return json.as_boolean(token)
    return parse_as(json.as_string(token), dtype)


def _cast_lenient(token: Column, dtype: DataType) -> Column:
    """Coerce the token to the scalar type ``dtype``, returning null if it cannot be converted."""
    text = json.as_string(token)
    strict_value = _cast_strict(token, dtype)
    if dtype == STRING:
        is_int_or_bool = json.is_integer(token) | json.as_boolean(token).isNotNull()
        return F.coalesce(strict_value, F.when(is_int_or_bool, token))
    if dtype == LONG:
        return F.coalesce(strict_value, parse_integer(text))
    if dtype == BOOLEAN:
        is_nonzero = F.when(json.is_integer(token), token.rlike("[1-9]"))
        return F.coalesce(strict_value, is_nonzero, parse_boolean(text))
    return strict_value


def conform_records(
    records: DataFrame, declared: StructType, strict: bool = False
) -> DataFrame:
    """Validate each record's ``doc`` against the ``declared`` schema, without type coercion.

    Returns ``record_id``, the declared fields and ``error``: ``malformed``, or the name of the
    first field with a type mismatch. On error all fields are null; ``strict`` fails the job
    instead. Unknown keys are ignored, null is valid for every type and missing arrays become empty.
    Array elements may have any type, so they remain JSON tokens.
    """
    parsed = with_columns_once(
        records, _object=json.parse_object(F.col("doc"), declared.names)
    )
    error = F.when(F.col("_object").isNull(), "malformed")
    values = {}
    for field in declared:
        token = json.get_member(F.col("_object"), field.name)
        value = _cast_strict(token, field.dataType)
        if isinstance(field.dataType, ArrayType):
            is_missing = token.isNull() & ~json.has_key(F.col("doc"), field.name)
            value = F.when(is_missing, F.array()).otherwise(value)
        values[field.name] = value
        error = error.when(token.isNotNull() & F.col(field.name).isNull(), field.name)

    validated = with_columns_once(parsed, **values).withColumn("error", error)
    is_valid = F.col("error").isNull()
    if strict:
        validated = fail_where(
            validated, ~is_valid, "Record %s does not fit: %s", "record_id", "error"
        )
    fields = [F.when(is_valid, F.col(name)).alias(name) for name in declared.names]
    return validated.select("record_id", *fields, "error")


def _scalar_tokens(
    parsed: Column, declared: StructType, prefix: str = ""
) -> Iterator[tuple[str, Column, DataType]]:
    """Yield each scalar's name, token and type, descending into the first element of each array."""
    for field in declared:
        token = json.get_member(parsed, field.name)
        dtype = field.dataType
        if isinstance(dtype, ArrayType):
            token = F.get(json.as_array(token), 0)
            dtype = dtype.elementType
        if isinstance(dtype, StructType):
            nested = json.as_object(token, dtype.names)
            yield from _scalar_tokens(nested, dtype, f"{prefix}{field.name}_")
        else:
            yield prefix + field.name, token, dtype


def cast_records(
    records: DataFrame, declared: StructType, strict: bool = False
) -> DataFrame:
    """Cast records to the ``declared`` types, dropping any whose ``doc`` is not a JSON object.

    Returns ``record_id``, one flat column per scalar and ``bad_values``, the number of values that
    failed to cast and became null; ``strict`` fails the job instead. Only the first element of an
    array is used, so ``revisions: [{id}]`` produces the column ``revisions_id``. For booleans, only
    unrecognized strings count as bad values; other unconvertible values are treated as null.
    """
    parsed = with_columns_once(
        records, _object=json.parse_object(F.col("doc"), declared.names)
    )
    scalars = list(_scalar_tokens(F.col("_object"), declared))
    tokens = parsed.where(F.col("_object").isNotNull()).select(
        "record_id", *(token.alias(f"_token_{name}") for name, token, _ in scalars)
    )

    values, bad_values = {}, F.lit(0)
    for name, _, dtype in scalars:
        token = F.col(f"_token_{name}")
        values[name] = _cast_lenient(token, dtype)
        raw_value = json.as_string(token) if dtype == BOOLEAN else token
        bad_values += (raw_value.isNotNull() & F.col(name).isNull()).cast(INT)

    typed = with_columns_once(tokens, **values).select(
        "record_id", *values, bad_values.alias("bad_values")
    )
    if strict:
        template = "Record %s has %s values that cannot be converted"
        typed = fail_where(
            typed, F.col("bad_values") > 0, template, "record_id", "bad_values"
        )
    return typed
