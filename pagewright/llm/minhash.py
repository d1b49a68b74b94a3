"""Compute shingle sets and one-permutation MinHash signatures for a batch of texts."""

from dataclasses import dataclass

import numpy as np

from pagewright.llm.ragged import Ragged
from pagewright.llm.words import (
    NON_WHITESPACE,
    GOLDEN_GAMMA,
    Words,
    lower_ascii,
    mix64,
    ngram_hashes,
)

_HALF_BITS = np.uint64(32)


def to_sorted_sets(hashes: Ragged) -> Ragged:
    """Sort and deduplicate each list."""
    sorted_hashes = hashes.holding(hashes.values.copy())
    for values in sorted_hashes:
        values.sort()
    return sorted_hashes.where(_differs_from_previous(sorted_hashes))


def _differs_from_previous(lists: Ragged) -> np.ndarray:
    differs = np.ones(len(lists.values) + 1, bool)
    np.not_equal(lists.values[1:], lists.values[:-1], out=differs[1:-1])
    differs[lists.offsets] = True
    return differs[:-1]


def shingle_sets(texts: Ragged, n_words: int) -> Ragged:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``n_words`` words.

    Splits on ASCII whitespace and lower-cases A to Z. A shorter non-empty text yields one shingle.
    """
    words = Words.split(lower_ascii(texts), NON_WHITESPACE).hashes()
    pad_lengths = np.where(words.lengths > 0, np.maximum(n_words - words.lengths, 0), 0)
    padded = Ragged(
        np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0),
        words.offsets + np.cumsum([0, *pad_lengths]),
    )
    return to_sorted_sets(ngram_hashes(padded, n_words))


def set_digests(sets: Ragged) -> Ragged:
    """Return a 128-bit digest per set. Equal sets have equal digests."""
    halves = [sets.sums(), sets.holding(mix64(sets.values)).sums()]
    return Ragged(np.stack(halves, axis=1).ravel(), 2 * np.arange(len(sets) + 1))


@dataclass(frozen=True)
class LshBanding:
    """Sets of similarity ``s`` share a bucket with probability ``1 - (1 - s ** rows) ** bands``.

    The default false negative rate is about 3e-6 at Jaccard similarity 0.8, and 1e-12 at 0.9.
    """

    bands: int = 32
    rows: int = 5

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> _HALF_BITS) * np.uint64(self.bands * self.rows) >> _HALF_BITS
        ).view(np.int64)

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return the minimum hash in each bin of one permutation, or all zeros for an empty set.

        An empty bin copies the first non-empty bin in its own fixed pseudorandom probe sequence.
        This is the optimal densification of Shrivastava (2017).
        """
        bins = sets.holding(self._bin_of(sets.values))
        minima = sets.where(_differs_from_previous(bins))
        signatures = np.zeros((len(sets), self.bands * self.rows), np.uint64)
        filled = np.zeros(signatures.shape, bool)
        cells = minima.owners(), self._bin_of(minima.values)
        signatures[cells], filled[cells] = minima.values, True

        row_ids, empty_bins = np.nonzero(~filled & (sets.lengths > 0)[:, None])
        attempts = np.arange(1)
        while len(empty_bins):
            probes = self._bin_of(
                mix64(np.arange(filled.shape[1])[:, None] << 32 | attempts)
            )
            hits = filled[row_ids[:, None], probes[empty_bins]]
            done = hits.any(axis=1)
            source_bins = probes[empty_bins, hits.argmax(axis=1)]
            signatures[row_ids[done], empty_bins[done]] = signatures[
                row_ids[done], source_bins[done]
            ]
            row_ids = row_ids[~done]
            empty_bins = empty_bins[~done]
            n_probes = min(2 * len(attempts), 1 + 2**20 // (1 + len(empty_bins)))
            attempts = attempts[-1] + 1 + np.arange(n_probes)
        return signatures

    def buckets(self, sets: Ragged) -> Ragged:
        """Return each set's LSH bucket key for every band. Empty sets have no buckets."""
        banded = self.signatures(sets).reshape(len(sets), self.bands, self.rows)
        keys = mix64(np.arange(self.bands))
        for row in range(self.rows):
            keys = keys * GOLDEN_GAMMA + banded[:, :, row]
        buckets = Ragged(
            keys.view(np.int64).ravel(), self.bands * np.arange(len(sets) + 1)
        )
        return buckets.where(np.repeat(sets.lengths > 0, self.bands))
