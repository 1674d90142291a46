"""Tokenize each distinct word once instead of at every occurrence.

Byte-level BPE first splits text by SPLIT_PATTERN and encodes each match separately. Some offsets
are guaranteed to be match boundaries and can be found without running the regex. Texts are split
into words at those offsets, and most of the words are cache hits.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartlab.llm.ragged import Ragged

# Pre-tokenization regex used by GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CUT_BEFORE = " \n.,"
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_CACHE_BYTES = 48 * 2**20


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def encode_wordwise(
    texts: pa.Array,
    encode: Callable[[list[str]], Ragged],
    cache: dict[str, pa.ChunkedArray],
) -> Ragged:
    """Return each text's token ids, calling `encode` only on distinct words missing from `cache`.

    `cache` starts as an empty dict and holds the `word` and `ids` columns between calls.
    """
    data, offsets = Ragged.of_bytes(texts)
    split_offsets = _find_split_offsets(data, offsets)
    words = (
        Ragged(data, split_offsets).to_binary().view(pa.string()).dictionary_encode()
    )
    encoded = Ragged.of_bytes(
        _encode_with_cache(words.dictionary, encode, cache).take(words.indices)
    )
    return Ragged(
        encoded.values.view("<i4"),
        encoded.offsets[np.searchsorted(split_offsets, offsets)] // 4,
    )


def ids_to_binary(ids: Ragged) -> pa.BinaryArray:
    """Serialize each list of ids as little-endian 32-bit integers."""
    return Ragged(ids.values.astype("<i4").view(np.uint8), 4 * ids.offsets).to_binary()


def _encode_with_cache(
    words: pa.Array,
    encode: Callable[[list[str]], Ragged],
    cache: dict[str, pa.ChunkedArray],
) -> pa.Array:
    cached = pa.table(cache) if cache else _CACHE_SCHEMA.empty_table()
    indices = pc.index_in(cached["word"], words)
    hits = cached.filter(indices.is_valid())
    hit_indices = indices.drop_null().to_numpy()
    miss_indices = np.flatnonzero(np.bincount(hit_indices, minlength=len(words)) == 0)
    misses = words.take(miss_indices)
    new_entries = pa.table(
        [misses, ids_to_binary(encode(misses.to_pylist()))], schema=_CACHE_SCHEMA
    )
    # When the cache is full, evict the words that are not in the current batch.
    updated = pa.concat_tables(
        [cached if cached.nbytes < _CACHE_BYTES else hits, new_entries]
    )
    cache.update(zip(updated.column_names, updated.columns))
    ids = pa.concat_tables([hits, new_entries])["ids"].combine_chunks()
    return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


def _find_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, whitespace starts, and periods or commas after a-z."""
    is_boundary = np.zeros(len(data) + 1, bool)
    previous, current = data[:-1], data[1:]
    is_boundary[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > 0x20
    )
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2 or three starting with E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_boundary[1:-1] |= ((current == ord(".")) | (current == ord(","))) & after_letter
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
