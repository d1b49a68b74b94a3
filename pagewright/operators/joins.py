"""Join strategies for large tables and skewed join keys."""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.schemas import STRING
from pagewright.session import shuffle_partitions

# Maximum estimated size of a broadcast table.
BROADCAST_BYTES = 32 * 2**20

# Minimum target size of a salt bucket. Buckets otherwise target a quarter of an average partition.
MIN_PIECE_ROWS = 5_000
_PIECES_PER_PARTITION = 4
_MAX_HOT_KEYS = 20_000

# Estimated size of each field in a row, excluding string contents.
_FIELD_BYTES = 16

# Maximum number of 64-bit words in the Bloom filter, chosen so that it can be broadcast.
_SIEVE_CELLS = 2**20

# At this many keys the Bloom filter has a 40% false positive rate and is not worth the extra scan.
MAX_SIEVE_KEYS = 32 * _SIEVE_CELLS


def size_aggregates(rows: DataFrame) -> dict[str, Column]:
    """Return ``n_rows`` and ``row_bytes`` aggregates that bound the size of a table of scalars."""
    string_cols = [
        F.col(field.name) for field in rows.schema if field.dataType == STRING
    ]
    max_bytes = F.coalesce(
        F.max(F.octet_length(F.concat_ws("", *string_cols))), F.lit(0)
    )
    return {
        "n_rows": F.count("*"),
        "row_bytes": max_bytes + _FIELD_BYTES * len(rows.columns),
    }


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Materialize a table of scalars and return it with its :func:`size_aggregates` values."""
    return storage.materialize_observed(rows, **size_aggregates(rows))


def can_broadcast(n_rows: int, row_bytes: int) -> bool:
    """Return whether a table with these :func:`size_aggregates` is small enough to broadcast."""
    return n_rows * row_bytes <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, n_rows: int, row_bytes: int) -> DataFrame:
    """Hint one side of a join on a unique key: broadcast if it is small, sort-merge otherwise."""
    return rows.hint("broadcast" if can_broadcast(n_rows, row_bytes) else "merge")


def find_hot_keys(rows: DataFrame, key: str) -> dict[int, int]:
    """Map the hash of each hot value of ``key``, including null, to its number of salt buckets.

    Uses a single-pass frequent-items sketch, so the result size is bounded for any input.
    """
    n_buckets = min(
        _PIECES_PER_PARTITION * shuffle_partitions(rows.sparkSession), _MAX_HOT_KEYS
    )
    top_k = F.call_function(
        "approx_top_k", F.xxhash64(key), F.lit(n_buckets), F.lit(20 * n_buckets)
    )
    n_rows, candidates = rows.agg(F.count("*"), top_k).collect()[0]
    bucket_rows = max(MIN_PIECE_ROWS, n_rows / n_buckets)
    return {
        key_hash: math.ceil(n / bucket_rows)
        for key_hash, n in candidates
        if n > bucket_rows
    }


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join on ``key``, salting hot keys to distribute their rows across tasks.

    Fact rows with a hot key are salted by a hash of ``spread_by``, and only the lookup rows for
    those keys are replicated. ``how`` must not keep unmatched lookup rows. Pass ``hot`` if
    :func:`find_hot_keys` can run on a cheaper source than ``facts``.
    """
    hot = find_hot_keys(facts, key) if hot is None else hot
    if not hot:
        return facts.join(lookup, key, how)
    hot_json = json.dumps(
        [{"_hash": key_hash, "_pieces": n} for key_hash, n in hot.items()]
    )
    parsed = F.from_json(F.lit(hot_json), "array<struct<_hash: long, _pieces: long>>")
    salt_counts = F.broadcast(
        facts.sparkSession.range(0, 1, 1, 1).select(F.inline(parsed))
    )
    n_salts = F.coalesce("_pieces", F.lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        with_counts = rows.withColumn("_hash", F.xxhash64(key)).join(
            salt_counts, "_hash", "left"
        )
        return with_counts.select(*rows.columns, salt.alias("_salt"))

    salted_facts = add_salt(facts, F.pmod(F.xxhash64(*spread_by), n_salts))
    salted_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_facts.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    size: Mapping[str, int],
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast a lookup whose measured ``size`` is small enough, and salt the join otherwise."""
    if can_broadcast(size["n_rows"], size["row_bytes"]):
        return facts.join(F.broadcast(lookup), key, how)
    return salted_join(facts, lookup, key, spread_by, how)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Materialize and measure ``lookup``, then join it using :func:`broadcast_or_salted_join`."""
    return broadcast_or_salted_join(
        facts, *materialize_with_size(lookup), key, spread_by, how
    )


def _split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and non-matches using a Bloom filter of the lookup keys."""
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 12) % _SIEVE_CELLS
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(part, F.lit(64)).cast("int")
        )
        for part in (key_hash, F.shiftright(key_hash, 6))
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = lookup.groupBy(word_index.alias("_cell")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_cell"), "left")
    is_hit = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(is_hit).select(*rows.columns), probed.where(~is_hit).select(
        *rows.columns
    )


def join_sparse(
    facts: DataFrame,
    lookup: DataFrame,
    size: Mapping[str, int],
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run an ``inner``, ``left`` or ``left_anti`` join where few rows of a large table match.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only the ``facts`` rows that pass it are shuffled. If the lookup would also saturate the filter,
    all rows are shuffled from a single scan. For a single join key that may be skewed, pass
    ``spread_by`` as in :func:`salted_join`.
    """
    keys = list(keys)
    if can_broadcast(size["n_rows"], size["row_bytes"]):
        return facts.join(F.broadcast(lookup), keys, how)

    def shuffle_join(rows: DataFrame) -> DataFrame:
        if not spread_by:
            return rows.join(lookup.hint("merge"), keys, how)
        [key] = keys
        return salted_join(rows, lookup.hint("merge"), key, spread_by, how)

    if size["n_rows"] > MAX_SIEVE_KEYS:
        return shuffle_join(facts)
    candidates, unmatched = _split_by_bloom_filter(facts, lookup, keys)
    joined = shuffle_join(candidates)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )
