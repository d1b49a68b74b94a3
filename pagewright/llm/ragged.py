"""Ragged arrays: variable-length lists stored in one flat array for vectorised batch processing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
    """Return the integer range ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(len(values), dtype=np.min_scalar_type(len(values)))
    return Ragged(values, offsets)


def chunk_bounds(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Group lists into chunks ``[start, stop)`` with fewer than ``size`` values plus one list."""
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return pairwise([*chunk_starts.tolist(), len(offsets) - 1])


@dataclass(frozen=True)
class Ragged:
    """List ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The lists cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes of an Arrow string or binary array."""
        is_large = strings.type in (pa.large_string(), pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(
            offsets, "i8" if is_large else "i4", strings.offset + len(strings) + 1
        )
        offsets = offsets[strings.offset :].astype(np.int64)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Convert an Arrow array of integer lists. Null lists become empty and null values -1."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its list."""
        return np.arange(len(self.values)) - np.repeat(self.starts, self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def part(self, start: int, stop: int) -> "Ragged":
        """Return a zero-copy slice of the lists in ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the lists at the given indices."""
        starts = self.offsets[indices]
        value_indices = ranges(starts, self.offsets[indices + 1] - starts)
        return value_indices.holding(self.values.take(value_indices.values))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, keeping every list even if it becomes empty."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate the lists between each pair of consecutive ``group_offsets``."""
        return Ragged(self.values, self.offsets[group_offsets])

    def ending_in(self, value: int, repeats: int = 1) -> "Ragged":
        """Append ``repeats`` copies of ``value`` to every list."""
        values = np.insert(self.values, np.repeat(self.offsets[1:], repeats), value)
        return Ragged(values, self.offsets + repeats * np.arange(len(self.offsets)))

    def sums(self) -> np.ndarray:
        """Sum each list, preserving the dtype. Empty lists sum to 0."""
        sums = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(self.values, self.starts[non_empty])
        return sums

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        byte_offsets = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, byte_offsets, data])


def to_struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow ``list<struct>`` array from list offsets and flat field arrays."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
