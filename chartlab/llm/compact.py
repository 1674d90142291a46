"""Compact, lossless Arrow encodings for lists of 64-bit integers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartlab.llm.ragged import Ragged

NUMBERS_TYPE = "struct<small: binary, large: binary>"
HASHES_TYPE = f"struct<low: binary, steps: {NUMBERS_TYPE}>"
_BYTE_OVERFLOW_SENTINEL = np.iinfo(np.uint8).max

Packed = pa.Array | pa.ChunkedArray


class Rows(NamedTuple):
    """Byte-packed NUMBERS_TYPE rows that can be reordered; `large` has overflow values in order."""

    small: np.ndarray
    large: np.ndarray

    @classmethod
    def of(cls, packed: Packed, width: int) -> "Rows":
        """Flatten a packed column and reshape it into rows of `width` values."""
        small = _unpack_field(packed, "small", np.uint8).values
        return cls(
            small.reshape(-1, width), _unpack_field(packed, "large", np.int64).values
        )

    def followed_by(self, other: "Rows") -> "Rows":
        """Concatenate these rows with `other`."""
        return Rows(*map(np.concatenate, zip(self, other)))

    def take(self, indices: np.ndarray) -> "Rows":
        """Select the rows at `indices`; an index of -1 gives a row of zeros."""
        width = self.small.shape[1]
        small = np.concatenate([self.small, np.zeros((1, width), np.uint8)]).take(
            indices, axis=0
        )
        rows, columns = np.divmod(
            np.flatnonzero(small == _BYTE_OVERFLOW_SENTINEL), width
        )
        overflow_positions = np.flatnonzero(self.small == _BYTE_OVERFLOW_SENTINEL)
        return Rows(
            small,
            self.large[
                np.searchsorted(overflow_positions, indices[rows] * width + columns)
            ],
        )

    def pack(self, offsets: np.ndarray) -> pa.StructArray:
        """Pack into a NUMBERS_TYPE column whose lists start at the given row `offsets`."""
        small = Ragged(self.small.ravel(), offsets * self.small.shape[1])
        return _build_numbers_struct(
            small,
            Ragged(
                self.large, small.where(small.values == _BYTE_OVERFLOW_SENTINEL).offsets
            ),
        )

    def unpack(self) -> np.ndarray:
        """Decode the values, which must be non-negative, to the narrowest signed type that fits."""
        values = self.small.astype(
            np.min_scalar_type(~self.large.max(initial=_BYTE_OVERFLOW_SENTINEL))
        )
        values[self.small == _BYTE_OVERFLOW_SENTINEL] = self.large
        return values


def pack_numbers(lists: Ragged, dtype: type = np.uint8) -> pa.StructArray:
    """Encode as NUMBERS_TYPE using an unsigned `dtype`, whose maximum is the overflow sentinel."""
    sentinel = np.iinfo(dtype).max
    small = np.empty(len(lists.values), dtype)
    np.minimum(lists.values.view(np.uint64), sentinel, out=small, casting="unsafe")
    return _build_numbers_struct(
        Ragged(small, lists.offsets), lists.where(small == sentinel)
    )


def unpack_numbers(packed: Packed, dtype: type = np.uint8) -> Ragged:
    """Decode the output of `pack_numbers`."""
    small = _unpack_field(packed, "small", dtype)
    values = small.values.astype(np.int64)
    values[small.values == np.iinfo(dtype).max] = _unpack_field(
        packed, "large", np.int64
    ).values
    return Ragged(values, small.offsets)


def pack_hashes(lists: Ragged) -> pa.StructArray:
    """Delta-encode as HASHES_TYPE; sorted, closely spaced hashes take about six bytes each."""
    high_bits = lists.values >> 32
    deltas = np.diff(high_bits, prepend=0)
    list_starts = lists.offsets[:-1][lists.sizes > 0]
    deltas[list_starts] = high_bits[list_starts]
    low_bits = _to_binary(Ragged(lists.values.astype(np.uint32), lists.offsets))
    fields = [low_bits, pack_numbers(Ragged(deltas, lists.offsets), np.uint16)]
    return pa.StructArray.from_arrays(fields, ["low", "steps"])


def unpack_hashes(packed: Packed) -> Ragged:
    """Decode the output of `pack_hashes`."""
    deltas = unpack_numbers(pc.struct_field(packed, "steps"), np.uint16)
    is_nonempty = deltas.sizes > 0
    # Subtract the previous list's sum from each first delta, so one cumsum decodes all lists.
    deltas.values[deltas.offsets[:-1][is_nonempty][1:]] -= deltas.sums()[is_nonempty][
        :-1
    ]
    hashes = np.cumsum(deltas.values, out=deltas.values)
    hashes <<= 32
    hashes |= _unpack_field(packed, "low", np.uint32).values
    return Ragged(hashes, deltas.offsets)


def _build_numbers_struct(small: Ragged, large: Ragged) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [_to_binary(small), _to_binary(large)], ["small", "large"]
    )


def _to_binary(lists: Ragged) -> pa.BinaryArray:
    return Ragged(
        lists.values.view(np.uint8), lists.offsets * lists.values.itemsize
    ).to_binary()


def _unpack_field(packed: Packed, field_name: str, dtype: type) -> Ragged:
    column = pa.chunked_array(pc.struct_field(packed, field_name)).combine_chunks()
    data, offsets = Ragged.of_bytes(column)
    return Ragged(data.view(dtype), offsets // np.dtype(dtype).itemsize)
