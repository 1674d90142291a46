"""Variable-length lists stored as flat NumPy arrays, so tasks can avoid per-row loops."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Ragged(NamedTuple):
    """A ragged array where list `i` is `values[offsets[i]:offsets[i + 1]]`; offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Split `values` into consecutive lists of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from an Arrow column of numeric lists, which must not contain nulls."""
        sizes = pc.list_value_length(lists).to_numpy()
        return cls.of_sizes(pc.list_flatten(lists).to_numpy(), sizes)

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build from the bytes of an Arrow string or binary column, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.sizes)

    def places(self) -> np.ndarray:
        """Return each value's position within its list."""
        return np.arange(self.offsets[-1]) - np.repeat(self.offsets[:-1], self.sizes)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the lists at the given `indices`."""
        sizes = self.sizes[indices]
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[indices], sizes)], sizes
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each list to the values selected by `mask`."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        """Return the sum of each list."""
        non_empty = self.sizes > 0
        totals = np.zeros(len(non_empty), self.values.dtype)
        totals[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return totals

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert lists of bytes to an Arrow binary array."""
        buffers = [
            None,
            pa.array(self.offsets, pa.int32()).buffers()[1],
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the row that brings its `text` size to `target_bytes`.

    Spark sizes batches by row count, which is a poor proxy for the memory their texts use.
    """
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        # Add a fixed overhead per row so that empty texts also count towards the batch size.
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 256
        )
        first_row, emitted_bytes = 0, 0
        while (
            last_row := np.searchsorted(
                cumulative_bytes, emitted_bytes + remaining_bytes
            )
        ) < len(cumulative_bytes):
            yield pa.concat_batches([*buffered, batch[first_row : last_row + 1]])
            buffered = []
            remaining_bytes = target_bytes
            first_row = last_row + 1
            emitted_bytes = cumulative_bytes[last_row]
        if first_row < len(cumulative_bytes):
            buffered.append(batch[first_row:])
            remaining_bytes -= cumulative_bytes[-1] - emitted_bytes
    if buffered:
        yield pa.concat_batches(buffered)
