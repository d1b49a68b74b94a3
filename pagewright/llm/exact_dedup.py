"""Exact deduplication with heavy-hitter skew handling, using only DataFrame functions.

A Misra-Gries summary identifies candidate frequent digests. These are counted exactly, and the id
to keep for each confirmed heavy hitter is broadcast, so its duplicates are resolved map-side. Only
the remaining digests are shuffled, and none of them is frequent enough to overload a task.

Texts are equal if they are identical after lower-casing A to Z; null equals empty. The row with
the largest id is kept, and a null id sorts below all others.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.llm.documents import doc_id, text
from pagewright.operators.columns import with_columns_once
from pagewright.session import shuffle_partitions

# Size of the Misra-Gries summary, which also bounds the broadcast: about 100 bytes per counter.
MIN_COUNTERS, MAX_COUNTERS = 1_000, 10_000
_COUNTERS_PER_PARTITION = 4


def text_digest(text_col: Column) -> Column:
    """Return the hex SHA-256 digest of a text with A to Z lower-cased."""
    is_ascii = F.octet_length(text_col) == F.length(text_col)
    # lower() is many times faster than translate(), but would also change non-ASCII letters.
    ascii_lowered = F.translate(text_col, ascii_uppercase, ascii_lowercase)
    return F.sha2(F.when(is_ascii, F.lower(text_col)).otherwise(ascii_lowered), 256)


def _compute_digests(docs: DataFrame) -> tuple[DataFrame, int]:
    digests = docs.select(doc_id(), text_digest(text()).alias("text_sha256"))
    digests, stats = storage.materialize_observed(digests, n_rows=F.count("*"))
    return digests, stats["n_rows"]


def find_heavy_hitters(
    digests: DataFrame, n_rows: int, counters: int | None = None
) -> DataFrame:
    """Return ``text_sha256, keep_id, group_size`` for duplicate groups above ``n_rows / counters``.

    Misra-Gries finds every such group, and there are fewer than ``counters`` of them. The default
    threshold targets a quarter of the rows in an average shuffle partition.
    """
    if counters is None:
        target_counters = _COUNTERS_PER_PARTITION * shuffle_partitions(
            digests.sparkSession
        )
        counters = min(max(target_counters, MIN_COUNTERS), MAX_COUNTERS)
    # freqItems keeps a Misra-Gries summary of 1 / support counters per task, and merges them.
    summary = digests.stat.freqItems(["text_sha256"], support=1 / counters)
    candidates = summary.select(F.explode(summary.columns[0]).alias("text_sha256"))
    candidate_counts = (
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return storage.materialize(
        candidate_counts.where(F.col("group_size") > max(1, n_rows / counters))
    )


def find_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Rows with the same id and text all count towards ``group_size`` and get the same ``kept`` flag.
    """
    digests, n_rows = _compute_digests(docs)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, n_rows, counters))
    window = Window.partitionBy("text_sha256")
    infrequent = digests.join(heavy_hitters, "text_sha256", "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(window),
            "group_size": F.count("*").over(window),
        }
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    annotated = digests.join(heavy_hitters, "text_sha256").unionByName(infrequent)
    return annotated.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Keep exactly one row per distinct text, even when entire rows are duplicated.

    Heavy-hitter rows that do not match ``keep_id`` are dropped before the shuffle. Ties on id are
    broken by a hash of the whole row.
    """
    heavy_hitters = F.broadcast(find_heavy_hitters(*_compute_digests(docs), counters))
    packed = docs.select(F.struct("*").alias("row"), doc_id(), text())
    packed = with_columns_once(packed, text_sha256=text_digest(F.col("text"))).drop(
        "text"
    )
    is_candidate = F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )
    candidates = packed.join(heavy_hitters, "text_sha256", "left").where(is_candidate)
    window = Window.partitionBy("text_sha256").orderBy(
        F.desc_nulls_last("doc_id"), F.xxhash64(F.col("row").cast("string"))
    )
    ranked = candidates.withColumn("rank", F.row_number().over(window))
    return ranked.where(F.col("rank") == 1).select("row.*")
