"""Detect benchmark contamination in training documents using winnowing fingerprints.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum n-gram hash in every window of
words, so two texts that share a window also share a fingerprint within it. Each fingerprint stores
its surrounding words, which lets join matches be extended without shuffling any text. The extended
matches that reach the window length cover exactly the shared windows.

Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. They are
compared by 64-bit hashes. A benchmark item shorter than a window must match in full.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.llm.documents import (
    DOC_KEY,
    key_columns,
    map_column,
    text,
    exclude_documents,
)
from pagewright.llm.ragged import Ragged, ranges, to_struct_list_array
from pagewright.llm.words import Words, byte_class_table, lower_ascii, ngram_hashes
from pagewright.operators.joins import broadcast_or_salted_join

WINDOW_WORDS = 10
NGRAM_WORDS = 7

_WORD_BYTES = byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

# The Bloom filter uses 32 bits per benchmark fingerprint, capped at 32 MB.
_HASH_FILTER_SIZE_RANGE = range(2**12, 2**22 + 1)

_FINGERPRINT_SCHEMA = """
    n_words long,
    prints array<struct<
        hash: long, position: long, length: long, before: array<long>, after: array<long>
    >>
"""

# Takes each text's word hashes and yields (n-gram length, n-gram hashes, selection mask) tuples.
NgramSelector = Callable[[Ragged], Iterator[tuple[int, Ragged, np.ndarray]]]


@dataclass(frozen=True)
class Winnowing:
    """Detects every shared span of ``window`` words using n-grams of ``gram`` words."""

    window: int = WINDOW_WORDS
    gram: int = NGRAM_WORDS

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError("gram must be from 1 to window")

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend beyond an n-gram it contains."""
        return self.window - self.gram

    def minima(self, ngrams: Ragged) -> np.ndarray:
        """Return a mask of each window's minimum n-gram hash, taking the rightmost on ties."""
        window_starts = ranges(
            ngrams.starts, np.maximum(ngrams.lengths - self.reach, 0)
        ).values
        min_indices = window_starts
        min_hashes = ngrams.values[window_starts]
        for shift in range(1, self.reach + 1):
            candidates = ngrams.values[window_starts + shift]
            min_indices = np.where(
                candidates <= min_hashes, window_starts + shift, min_indices
            )
            min_hashes = np.minimum(candidates, min_hashes)
        mask = np.zeros(len(ngrams.values), bool)
        mask[min_indices] = True
        return mask


@dataclass(frozen=True)
class Sieve:
    """A size-bounded Bloom filter that drops nearly all non-matching fingerprints before the join.

    It has no false negatives. A very large benchmark only raises the false positive rate.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, fingerprints: DataFrame, n_fingerprints: int) -> "Sieve":
        n_cells = min(
            max(n_fingerprints // 2, _HASH_FILTER_SIZE_RANGE[0]),
            _HASH_FILTER_SIZE_RANGE[-1],
        )
        cell = F.shiftrightunsigned("hash", 12) % n_cells
        bits = F.expr(
            "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(hash >> 6 & 63))"
        )
        cell_bits = (
            fingerprints.groupBy(cell.alias("cell"))
            .agg(F.bit_or(bits).alias("bits"))
            .toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
        return cls(cells.view(np.uint64))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        mask, shift = np.uint64(63), np.uint64(6)
        cells = self.cells[
            ((hashes >> np.uint64(12)) % np.uint64(len(self.cells))).view(np.int64)
        ]
        return (
            cells >> (hashes & mask) & cells >> (hashes >> shift & mask) & np.uint64(1)
        ) != 0


def _compute_fingerprints(
    texts: DataFrame, select_ngrams: NgramSelector, context_size: int
) -> DataFrame:
    """Replace ``text`` with its word count and the fingerprints of its selected n-grams.

    ``before`` and ``after`` hold an n-gram's context words, nearest first, null outside the text.
    """

    def fingerprint_batch(batch: Ragged) -> dict[str, np.ndarray | pa.Array]:
        words = Words.split(lower_ascii(batch), _WORD_BYTES).hashes()
        selected = []
        for length, ngrams, mask in select_ngrams(words):
            indices = np.flatnonzero(mask)
            row_ids = np.searchsorted(ngrams.offsets, indices, side="right") - 1
            hashes = ngrams.values[indices].view(np.int64)
            positions = indices - ngrams.offsets[row_ids]
            selected.append(
                np.stack([row_ids, hashes, positions, np.full(len(indices), length)])
            )
        selected = np.concatenate(selected, axis=1)
        row_ids, hashes, positions, lengths = selected[
            :, np.argsort(selected[0], kind="stable")
        ]

        def gather_context(word_positions: np.ndarray) -> pa.Array:
            out_of_bounds = (word_positions < 0) | (
                word_positions >= words.lengths[row_ids, None]
            )
            context = words.values.take(
                words.offsets[row_ids, None] + word_positions, mode="clip"
            )
            values = pa.array(
                context.view(np.int64).ravel(), mask=out_of_bounds.ravel()
            )
            return Ragged(values, context_size * np.arange(len(row_ids) + 1)).to_lists()

        fingerprints = to_struct_list_array(
            np.searchsorted(row_ids, np.arange(len(words) + 1)),
            hash=hashes,
            position=positions,
            length=lengths,
            before=gather_context(positions[:, None] - 1 - np.arange(context_size)),
            after=gather_context(
                (positions + lengths)[:, None] + np.arange(context_size)
            ),
        )
        return {"n_words": words.lengths, "prints": fingerprints}

    return map_column(texts, "text", fingerprint_batch, _FINGERPRINT_SCHEMA)


def _benchmark_fingerprints(
    benchmark: DataFrame, winnowing: Winnowing
) -> tuple[DataFrame, dict]:
    """Return one row per distinct fingerprint and context with its item ids, plus size stats."""

    def select_ngrams(words: Ragged):
        ngrams = ngram_hashes(words, winnowing.gram)
        yield winnowing.gram, ngrams, winnowing.minima(ngrams)
        for length in np.intersect1d(
            words.lengths, np.arange(1, winnowing.window)
        ).tolist():
            ngrams = ngram_hashes(words, length)
            yield length, ngrams, np.repeat(ngrams.lengths == 1, ngrams.lengths)

    items = benchmark.select(F.col("item_id").cast("string"), text())
    min_match_length = F.least("n_words", F.lit(winnowing.window)).alias("needed")
    fingerprints = _compute_fingerprints(items, select_ngrams, winnowing.reach).select(
        "item_id", min_match_length, F.inline("prints")
    )
    grouped = fingerprints.groupBy(
        "hash",
        "needed",
        F.col("before").alias("item_before"),
        F.col("after").alias("item_after"),
    ).agg(F.collect_set("item_id").alias("items"))
    id_bytes = F.octet_length(F.array_join("items", "")) + 16 * F.size("items")
    return storage.materialize_observed(
        grouped,
        n_rows=F.count("*"),
        row_bytes=F.coalesce(F.max(id_bytes), F.lit(0)) + 16 * winnowing.reach + 96,
        needed=F.collect_set("needed"),
    )


def _common_prefix_length(left_col: str, right_col: str, context_size: int) -> Column:
    """Count the leading words that two context arrays share."""
    return reduce(
        lambda acc, i: F.when(F.get(left_col, i) == F.get(right_col, i), acc).otherwise(
            i
        ),
        reversed(range(context_size)),
        F.lit(context_size),
    )


def _extend_matches(matches: DataFrame, context_size: int) -> DataFrame:
    """Return ``row, n_hit, spans, items`` for rows where a match extends to the required length."""
    start = F.col("position") - _common_prefix_length(
        "before", "item_before", context_size
    )
    end = (
        F.col("position")
        + F.col("length")
        + _common_prefix_length("after", "item_after", context_size)
    )
    full_matches = matches.where(end - start >= F.col("needed"))
    # Zip word positions with item ids so that one partial aggregation collects both sets.
    zipped = F.arrays_zip(
        F.sequence(start, end - 1).alias("word"), F.col("items").alias("item")
    )
    grouped = full_matches.select("row", F.inline(zipped)).groupBy("row")
    grouped = grouped.agg(
        F.sort_array(F.collect_set("word")).alias("words"),
        F.sort_array(F.collect_set("item")).alias("items"),
    )

    def find_boundaries(step: int) -> Column:
        return F.filter(
            "words", lambda word, i: ~F.get("words", i + step).eqNullSafe(word + step)
        )

    spans = F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end")),
    )
    n_hit = F.size("words").cast("long")
    return grouped.select("row", n_hit.alias("n_hit"), spans.alias("spans"), "items")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return ``doc_id, text_hash, n_words, n_hit, spans, items`` for every row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text``. ``n_hit`` counts the words in windows shared
    with a benchmark item, and ``spans`` gives their zero-based, end-exclusive word ranges. ``items``
    holds the distinct matching item ids as sorted strings. An item with no words matches nothing;
    an item with a null id still matches but is omitted from ``items``.
    """
    item_fingerprints, stats = _benchmark_fingerprints(benchmark, winnowing)
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        Sieve.of(item_fingerprints, stats["n_rows"])
    )
    short_lengths = {length for length in stats["needed"] if length < winnowing.window}

    def select_ngrams(words: Ragged):
        for length in short_lengths | {winnowing.gram}:
            ngrams = ngram_hashes(words, length)
            mask = (
                np.ones(len(ngrams.values), bool)
                if length in short_lengths
                else winnowing.minima(ngrams)
            )
            indices = np.flatnonzero(mask)
            mask[indices] = bloom_filter.value.passes(ngrams.values[indices])
            yield length, ngrams, mask

    fingerprinted = _compute_fingerprints(
        docs.select(*key_columns(), text()), select_ngrams, winnowing.reach
    )
    fingerprinted = storage.materialize(
        fingerprinted.withColumn("row", F.monotonically_increasing_id())
    )
    doc_fingerprints = fingerprinted.select("row", F.inline("prints"))
    matches = _extend_matches(
        broadcast_or_salted_join(
            doc_fingerprints, item_fingerprints, stats, "hash", ["row"]
        ),
        winnowing.reach,
    )
    return fingerprinted.join(matches, "row", "left").select(
        *DOC_KEY,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "items")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Drop documents that share a window of words with any benchmark item."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, winnowing).where(F.col("n_hit") > 0)
    )
