"""Hashed n-grams of token sequences, used for language model counting and lookups."""

import numpy as np
import pyarrow as pa

from chartlab.llm.hashing import extend_ngram_hashes, mix
from chartlab.llm.ragged import Ragged

COUNTS_SCHEMA = (
    "model bigint, n int, gram bigint, context bigint, suffix bigint, count bigint"
)
_BEGIN, _END = mix(np.array([-1, -2]))


class Ngrams:
    """The n-grams up to `order` of token sequences padded with start and end markers.

    `hashes[n]` holds the n-gram ending at each position. A sequence's model key (e.g. its language)
    serves as its 0-gram and seeds all its hashes, so multiple models can share one table.
    """

    def __init__(self, tokens: Ragged, order: int, models: np.ndarray | int = 0):
        self.offsets = tokens.offsets + 2 * np.arange(len(tokens.offsets))
        padded = Ragged(np.empty(self.offsets[-1], np.int64), self.offsets)
        padded.values[np.arange(len(tokens.values)) + 2 * tokens.owners() + 1] = (
            tokens.values
        )
        padded.values[self.offsets[:-1]] = _BEGIN
        padded.values[self.offsets[1:] - 1] = _END
        self.orders = range(1, order + 1)
        self.owners = padded.owners()
        self.places = padded.places()
        self.n_predicted = tokens.sizes + 1
        model_keys = np.repeat(
            np.broadcast_to(np.int64(models), padded.sizes.shape), padded.sizes
        )
        self.hashes = [model_keys, mix(model_keys) + padded.values]
        while len(self.hashes) <= order:
            self.hashes.append(extend_ngram_hashes(self.hashes[-1], padded.values))

    def ends(self, n: int) -> np.ndarray:
        """Return the positions where an n-gram ends."""
        return np.flatnonzero(self.places >= n - 1)

    def predicted(self, n: int) -> np.ndarray:
        """Return the positions predicted by an n-gram, which excludes start markers."""
        return self.ends(max(n, 2))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-position `values` over the predicted positions of each sequence."""
        return Ragged(np.where(self.places > 0, values, 0), self.offsets).sums()

    def counts(self) -> pa.RecordBatch:
        """Count each distinct n-gram at the predicted positions, as `COUNTS_SCHEMA` rows.

        `context` is the n-gram without its last token; `suffix` is the n-gram without its first.
        """
        return pa.concat_batches([self._counts_of_order(n) for n in self.orders])

    def _counts_of_order(self, n: int) -> pa.RecordBatch:
        ends = self.predicted(n)
        grams, first_indices, counts = np.unique(
            self.hashes[n][ends], True, return_counts=True
        )
        positions = ends[first_indices]
        lower_order_hashes = self.hashes[n - 1]
        return pa.record_batch(
            {
                "model": self.hashes[0][positions],
                "n": np.full(len(positions), n, np.int32),
                "gram": grams,
                "context": lower_order_hashes[positions - 1],
                "suffix": lower_order_hashes[positions],
                "count": counts,
            }
        )
