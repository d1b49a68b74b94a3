"""Vectorised word tokenisation and 64-bit hashing for batches of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pagewright.llm.ragged import Ragged, ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to uniformly distributed 64-bit hashes."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


def byte_class_table(*classes: bytes) -> bytes:
    """Map each byte to the 1-based index of the first character class it matches, or 0 if none."""
    return bytes(
        next(
            (
                n
                for n, pattern in enumerate(classes, 1)
                if re.fullmatch(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_WHITESPACE = byte_class_table(rb"[^\x20\x09-\x0D]")


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return texts.holding(np.frombuffer(texts.values.tobytes().lower(), np.uint8))


def code_points(texts: Ragged) -> Ragged:
    """Decode valid UTF-8 texts into Unicode code points."""
    decoded = np.frombuffer(texts.values.tobytes().decode().encode("utf-32-le"), "<u4")
    continuations = np.flatnonzero((texts.values & 0xC0) == 0x80)
    return Ragged(
        decoded, texts.offsets - np.searchsorted(continuations, texts.offsets)
    )


@dataclass(frozen=True)
class Words:
    """Word spans in a byte buffer: word ``i`` is ``lengths[i]`` bytes of ``data`` from ``starts[i]``.

    Text ``t`` contains the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: Ragged, class_table: bytes) -> "Words":
        """Split texts into maximal runs of bytes with the same :func:`byte_class_table` class."""
        class_ids = np.frombuffer(
            texts.values.tobytes().translate(class_table), np.uint8
        )
        return cls.of_runs(texts, class_ids)

    @classmethod
    def of_runs(cls, texts: Ragged, class_ids: np.ndarray) -> "Words":
        """Split texts into maximal runs of bytes with the same nonzero class id."""
        is_boundary = np.ones(len(class_ids) + 1, bool)
        np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
        starts = boundaries[word_runs]
        lengths = boundaries[word_runs + 1] - starts
        return cls(
            texts.values, starts, lengths, np.searchsorted(starts, texts.offsets)
        )

    def spelled(self, indices: np.ndarray) -> Ragged:
        """Return the bytes of the words at the given indices."""
        positions = ranges(self.starts[indices], self.lengths[indices])
        return positions.holding(self.data[positions.values])

    def hashes(self) -> Ragged:
        """Return each text's word hashes, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(chunks + remaining.astype(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_chunks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        tail_chunks = ranges(
            np.ones_like(long_words), (self.lengths[long_words] - 1) // 8
        )
        word_idx = np.repeat(long_words, tail_chunks.lengths)
        byte_offsets = 8 * tail_chunks.values
        tail_hashes = hash_chunks(
            self.starts[word_idx] + byte_offsets, self.lengths[word_idx] - byte_offsets
        )
        hashes[long_words] += tail_chunks.holding(tail_hashes).sums()
        return Ragged(hashes, self.offsets)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct hash, and the inverse indices."""
    encoded = pa.array(hashes).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return unique_indices, inverse


def ngram_hashes(items: Ragged, n: int) -> Ragged:
    """Hash every ``n``-gram in each list of 64-bit items."""
    count = max(0, len(items.values) - n + 1)
    rolling_hashes = np.full(count, n, np.uint64)
    for shift in range(n):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += items.values[shift : shift + count]
    positions = ranges(items.starts, np.maximum(items.lengths - n + 1, 0))
    return positions.holding(mix64(rolling_hashes[positions.values]))
