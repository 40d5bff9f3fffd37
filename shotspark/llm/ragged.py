"""Ragged arrays: variable-length rows in one flat buffer, for vectorized text processing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Bytes of text to process per chunk, which keeps temporary arrays small and in the CPU cache.
SLICE_BYTES = 2**18


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged byte array from a string or binary column. Nulls become empty rows."""
        texts = _combine_chunks(texts.cast(pa.large_binary()).fill_null(b""))
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(np.frombuffer(data or b"", np.uint8), offsets).rows(0, len(texts))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from a numeric list column, which must not contain nulls."""
        lists = _combine_chunks(lists)
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owner_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def rows(self, start: int, end: int) -> "Ragged":
        """Return the rows in ``[start, end)`` without copying their values."""
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def slices(self, size: int = SLICE_BYTES) -> Iterator[tuple[int, "Ragged"]]:
        """Yield ``(start_row, chunk)`` for chunks of whole rows with about ``size`` values each."""
        chunk_starts = np.flatnonzero(run_starts(self.offsets[:-1] // size)).tolist()
        for start, end in pairwise([*chunk_starts, len(self)]):
            yield start, self.rows(start, end)

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_run_start = np.append(run_starts(values), True)
        is_run_start[self.offsets] = True
        run_offsets = np.flatnonzero(is_run_start)
        return Ragged(
            values[run_offsets[:-1]], np.searchsorted(run_offsets, self.offsets)
        ), np.diff(run_offsets)

    def heads(self, count: int) -> "Ragged":
        """Return the first ``count`` values of each row."""
        lengths = np.minimum(self.lengths, count)
        return Ragged(
            self.values[concat_ranges(self.offsets[:-1], lengths)],
            lengths_to_offsets(lengths),
        )

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at position 0 and wherever any column changes value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def merge_spans(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans in each row. The result is sorted by row and start."""
    shift = row_ids * (int(ends.max(initial=0)) + 1)
    order = np.argsort(starts + shift)
    row_ids = row_ids[order]
    starts = starts[order]
    shift = shift[order]
    max_end = np.maximum.accumulate(ends[order] + shift)
    is_new_span = starts + shift > np.append(-1, max_end)[:-1]
    return (
        row_ids[is_new_span],
        starts[is_new_span],
        (max_end - shift)[np.roll(is_new_span, -1)],
    )


def build_struct_lists(
    rows: int, row_ids: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build a column with one list of structs per row. Fields must be sorted by ``row_ids``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(rows + 1)), structs
    )
