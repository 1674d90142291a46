"""Vectorized 64-bit hashing of words, n-grams and shingles for batches of texts."""

import numpy as np
import pyarrow as pa

from chartlab.llm.ragged import Ragged, concat_ranges, mark_run_starts

# Chunk sizes small enough to stay in a core's CPU cache between NumPy operations.
CACHED_TEXT_BYTES, CACHED_VALUES = 2**18, 2**13
# The increment and the two multipliers of the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64).view(np.int64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    bits = values.view(np.uint64) + _HASH_MULTIPLIER
    bits ^= bits >> np.uint64(30)
    bits *= _FIRST
    bits ^= bits >> np.uint64(27)
    bits *= _SECOND
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def assign_hash_ranges(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Return each hash's range index among `n_ranges` equal-width, ascending ranges."""
    return ((hashes >> 32) + 2**31) * n_ranges >> 32


def ascending(
    hashes: np.ndarray, mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted hashes and their original indices, optionally filtered by `mask`.

    NumPy's sort is several times faster than argsort, so each index is packed into the low bits
    of its hash. The remaining high bits are almost always enough to give the correct order.
    """
    index_mask = 2 ** len(hashes).bit_length() - 1
    indices = hashes & ~index_mask
    indices |= np.arange(len(hashes))
    if mask is not None:
        indices = indices[mask]
    indices.sort()
    indices &= index_mask
    hashes = hashes.take(indices)
    if (hashes[:-1] <= hashes[1:]).all():
        return hashes, indices
    sort_order = np.argsort(hashes, stable=True)
    return hashes.take(sort_order), indices.take(sort_order)


def find_hash_indices(wanted: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each `wanted` value in the sorted, distinct `hashes`, or -1 if absent."""
    if not len(hashes):
        return np.full(len(wanted), -1)
    search = (
        np.searchsorted if 8 * len(wanted) < len(hashes) else _search_by_leading_bits
    )
    indices = search(hashes, np.clip(wanted, hashes[0], hashes[-1]))
    return np.where(hashes.take(indices) == wanted, indices, -1)


def hash_words(texts: pa.Array) -> Ragged:
    """Split each text on ASCII whitespace and hash its words. Null texts have no words."""
    data, offsets = Ragged.of_bytes(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Ragged(
        _hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )


def extend_ngram_hashes(ngram_hashes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Compute the hash of the (n + 1)-gram ending at each token from the n-gram hashes.

    Values are meaningless where the longer n-gram would start before its token sequence.
    """
    return mix(np.roll(ngram_hashes, 1)) + tokens


def build_shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    A shorter text yields a single shingle of all its words; a text without words yields none.
    """
    positions = words.places()
    first_shingle_end = np.repeat(np.minimum(words.sizes, width) - 1, words.sizes)
    ngram_hashes = shingles = words.values
    for offset in range(1, width):
        ngram_hashes = extend_ngram_hashes(ngram_hashes, words.values)
        shingles = np.where(first_shingle_end >= offset, ngram_hashes, shingles)
    hashes = Ragged(mix(shingles), words.offsets).where(positions >= first_shingle_end)
    for text_hashes in np.split(hashes.values, hashes.offsets[1:-1]):
        text_hashes.sort()
    return hashes.where(
        mark_run_starts(hashes.values) | mark_run_starts(hashes.owners())
    )


def _search_by_leading_bits(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Find insertion indices like `np.searchsorted`, for many values within the range of `hashes`.

    Hashes are uniformly distributed, so their leading bits usually locate them to within a few
    linear probes. The remaining values fall back to binary search.
    """
    min_hash = int(hashes[0])
    max_hash = int(hashes[-1])
    shift = max((max_hash - min_hash).bit_length() - len(hashes).bit_length(), 0)
    bin_counts = np.bincount((hashes >> shift) - (min_hash >> shift) + 1)
    indices = np.cumsum(bin_counts, out=bin_counts).take(
        (wanted >> shift) - (min_hash >> shift)
    )
    unresolved = np.flatnonzero(hashes.take(indices) < wanted)
    for _ in range(3):
        indices[unresolved] = next_indices = indices.take(unresolved) + 1
        unresolved = unresolved.compress(
            hashes.take(next_indices) < wanted.take(unresolved)
        )
    indices[unresolved] = np.searchsorted(hashes, wanted.take(unresolved))
    return indices


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash spans of bytes, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    int64_view = np.ndarray(len(data), "<i8", padded, strides=1)
    hashes = mix(int64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]) + sizes
    long_spans = np.flatnonzero(sizes > 8)
    n_extra = (sizes[long_spans] - 1) // 8
    span = np.repeat(long_spans, n_extra)
    offset = 8 * concat_ranges(np.ones_like(long_spans), n_extra)
    chunks = (
        int64_view[starts[span] + offset]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span] - offset, 8)]
    )
    hashes[long_spans] += Ragged.of_sizes(mix(mix(chunks) + offset), n_extra).sums()
    return mix(hashes)
