"""Encode staged rows as key-value pairs for bulk import into a key-value store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.functions.strict_json import UNLIMITED_PARSER_OPTIONS
from pagewright.schemas import FLAT_COLUMNS, FLAT_ROW_SCHEMA

KEY_PREFIX = "r:"

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def encode_pairs(df: DataFrame) -> DataFrame:
    """Build ``kv_key`` from the revision id and a JSON ``kv_value`` from the row, keeping nulls."""
    return df.select(
        F.concat(F.lit(KEY_PREFIX), F.col("revision_id")).alias("kv_key"),
        F.to_json(F.struct(*FLAT_COLUMNS), _JSON_OPTIONS).alias("kv_value"),
    )


def decode_pairs(pairs_df: DataFrame) -> DataFrame:
    """Decode the output of :func:`encode_pairs` into keys and their flat rows."""
    row = F.from_json(
        "kv_value",
        FLAT_ROW_SCHEMA,
        {"mode": "FAILFAST", **_JSON_OPTIONS, **UNLIMITED_PARSER_OPTIONS},
    )
    return pairs_df.select("kv_key", F.inline(F.array(row)))
