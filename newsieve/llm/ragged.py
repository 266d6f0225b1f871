"""Ragged arrays stored as flat NumPy values and offsets, the layout Arrow uses for strings and lists."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each ``(start, length)`` pair."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    Offsets range from 0 to ``len(values)``.
    """

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of_bytes(strings: pa.Array) -> RaggedArray:
        """Build from the bytes of an Arrow string array. Nulls become empty rows."""
        _, offset_buffer, data = (
            strings := strings.cast(pa.large_binary()).fill_null(b"")
        ).buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        return RaggedArray(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @staticmethod
    def of_lists(lists: pa.Array) -> RaggedArray:
        """Build from an Arrow array of numeric lists. Nulls become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return RaggedArray(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end]
            for start, end in zip(self.starts.tolist(), self.ends.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.lengths[rows]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def joined(self, bounds: np.ndarray) -> RaggedArray:
        """Concatenate rows ``bounds[i]:bounds[i + 1]`` into a single row, for each ``i``."""
        return RaggedArray(self.values, self.offsets[bounds])

    def replaced(self, rows: np.ndarray, replacements: RaggedArray) -> RaggedArray:
        """Return a copy with the given rows replaced, in order, by the rows of ``replacements``."""
        values = np.concatenate(
            [self.values, replacements.values.astype(self.values.dtype)]
        )
        indices = np.arange(len(self))
        indices[rows] = len(self) + np.arange(len(replacements))
        return RaggedArray(
            values, np.concatenate([self.offsets, replacements.ends + len(self.values)])
        ).take(indices)

    def sums(self) -> np.ndarray:
        """Return the sum of each row in double precision."""
        totals = np.zeros(len(self))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.starts[non_empty], dtype=np.float64
        )
        return totals

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def distinct(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode strings, returning the distinct values and each input's index into them."""
    encoded = strings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split texts on ASCII whitespace, returning the vocabulary and each text as indices into it."""
    tokens = pc.ascii_split_whitespace(texts)
    vocab, indices = distinct(tokens.flatten())
    is_word = pc.binary_length(vocab).to_numpy() > 0
    word_ids = RaggedArray(
        indices, lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    )
    return vocab, word_ids if is_word.all() else word_ids.keep(is_word[indices])
