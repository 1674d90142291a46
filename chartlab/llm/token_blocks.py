"""Dictionary-encode a few megabytes of text as one row, and extract its distinct n-grams."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from chartlab.llm import compact
from chartlab.llm.hashing import CACHED_TEXT_BYTES, CACHED_VALUES, ascending, mix
from chartlab.llm.ngrams import Ngrams
from chartlab.llm.ragged import (
    Ragged,
    concat_ranges,
    mark_run_starts,
    rebatch_by_text_bytes,
)

BLOCKS_SCHEMA = (
    "doc_ids array<bigint>, models array<bigint>, sizes array<bigint>, vocabulary binary,"
    f" tokens {compact.NUMBERS_TYPE}"
)


def encode(
    texts: pa.RecordBatch, tokenize: Callable[[pa.Array], Ragged]
) -> pa.RecordBatch:
    """Encode `texts` (doc_id, text, model) as one BLOCKS_SCHEMA row with a unigram vocabulary."""
    texts = texts.sort_by("model")
    unigrams = []
    sizes = []
    for batch in rebatch_by_text_bytes([texts], CACHED_TEXT_BYTES):
        tokens = tokenize(batch["text"])
        unigrams.append(Ngrams(tokens, 1, batch["model"].to_numpy()).hashes[1])
        sizes.append(tokens.sizes)
    encoded = pa.array(np.concatenate(unigrams)).dictionary_encode()
    token_ids = encoded.indices.to_numpy() + 1
    # Store first occurrences as 0: each is the next vocabulary entry, so its id is implicit.
    token_ids *= ~mark_run_starts(np.maximum.accumulate(token_ids))
    id_list = Ragged.of_sizes(token_ids.astype(np.int64), [len(token_ids)])
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(texts)], texts["doc_id"]),
            "models": pa.ListArray.from_arrays([0, len(texts)], texts["model"]),
            "sizes": [np.concatenate(sizes)],
            "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
            "tokens": compact.pack_numbers(id_list, np.uint16),
        }
    )


class Block:
    """A decoded BLOCKS_SCHEMA row. `texts` holds vocabulary indices, with begin and end markers.

    Positions index the concatenated texts, which are sorted by model. The distinct n-grams of each
    order are sorted by hash.
    """

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.doc_ids = row["doc_ids"][0].values
        self.models = Ragged.of_lists(row["models"]).values
        self._vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), np.int64)
        token_ids = compact.unpack_numbers(row["tokens"], np.uint16).values
        token_ids -= 1
        self._first_seen = np.flatnonzero(token_ids < 0)
        token_ids[self._first_seen] = np.arange(len(self._vocabulary))
        self.texts = Ragged.of_sizes(
            token_ids, Ragged.of_lists(row["sizes"]).values + 2
        )
        self._by_order = []

    def grams(self, n: int) -> np.ndarray:
        """Return the distinct n-gram hashes in ascending order."""
        grams = self._vocabulary.copy() if n == 1 else self._hashes(n)[self._is_end(n)]
        grams.sort()
        return grams.compress(mark_run_starts(grams))

    def numbered(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams and the index of the one ending at each position, or -1."""
        if n == 1:
            grams, sort_indices = ascending(self._vocabulary)
            ranks = np.empty(len(grams), np.int32)
            ranks[sort_indices] = np.arange(len(grams), dtype=np.int32)
            return grams, ranks.take(self.texts.values)
        grams, ends = ascending(self._hashes(n), self._is_end(n))
        is_run_start = mark_run_starts(grams)
        gram_indices = np.full(len(self.texts.values), -1, np.int32)
        gram_indices[ends] = np.cumsum(is_run_start, dtype=np.int32) - 1
        return grams.compress(is_run_start), gram_indices

    def first_ends(self, n: int) -> np.ndarray:
        """Return the end position of each distinct n-gram's first occurrence."""
        if n == 1:
            return self._first_seen.take(ascending(self._vocabulary)[1])
        grams, ends = ascending(self._hashes(n), self._is_end(n))
        return ends.compress(mark_run_starts(grams))

    def openings(self, n: int) -> np.ndarray:
        """Return the end position of the first n-gram in each text that has one."""
        return self.texts.offsets[:-1][self.texts.sizes >= n] + n - 1

    def _is_end(self, n: int) -> np.ndarray:
        is_end = np.ones(len(self.texts.values), bool)
        is_end[
            concat_ranges(self.texts.offsets[:-1], np.minimum(self.texts.sizes, n - 1))
        ] = False
        return is_end

    def _hashes(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position; valid only where `_is_end`."""
        if not self._by_order:
            self._by_order.append(self._vocabulary.take(self.texts.values))
        while len(self._by_order) < n:
            contexts = self._by_order[-1][:-1]
            grams = self._by_order[0].copy()
            for start in range(0, len(contexts), CACHED_VALUES):
                grams[start + 1 : start + 1 + CACHED_VALUES] += mix(
                    contexts[start : start + CACHED_VALUES]
                )
            self._by_order.append(grams)
        return self._by_order[n - 1]
