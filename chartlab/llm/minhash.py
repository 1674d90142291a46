"""One-permutation MinHash with optimal densification (Shrivastava, "Optimal Densification for
Fast and Accurate Minwise Hashing") and LSH banding."""

import math
from typing import NamedTuple

import numpy as np

from chartlab.llm.hashing import mix, assign_hash_ranges
from chartlab.llm.ragged import Ragged, mark_run_starts


class Banding(NamedTuple):
    """LSH parameters: sets are candidates if all `n_rows` bins match in any of `n_bands` bands."""

    n_bands: int
    n_rows: int

    @classmethod
    def for_similarity(
        cls, similarity: float, false_negative_rate: float = 1e-5
    ) -> "Banding":
        """Choose a banding that meets `false_negative_rate` at exactly this Jaccard `similarity`.

        Uses the longest bands, from 1 to 8 rows, that such a pair still matches 25% of the time.
        """
        n_rows = max(
            (rows for rows in range(1, 9) if similarity**rows >= 0.25), default=1
        )
        band_mismatch_prob = max(1 - similarity**n_rows, false_negative_rate)
        return cls(
            math.ceil(math.log(false_negative_rate) / math.log(band_mismatch_prob)),
            n_rows,
        )

    def buckets(self, sets: Ragged) -> np.ndarray:
        """Return one LSH bucket key per band for each set. Sets must be non-empty."""
        bins = signatures(sets, self.n_bands * self.n_rows).reshape(
            -1, self.n_rows, self.n_bands
        )
        keys = np.arange(self.n_bands)
        for row in range(self.n_rows):
            keys = mix(keys + bins[:, row])
        return keys


def signatures(sets: Ragged, n_bins: int) -> np.ndarray:
    """Return the minimum hash per bin for each set. Sets must be sorted ascending and non-empty.

    The hash acts as the single permutation, and bins are equal-width hash ranges. Each empty bin
    follows its own random probe sequence, shared by all sets, and copies the first non-empty bin.
    """
    flat_bins = sets.owners().astype(np.int64) * n_bins + assign_hash_ranges(
        sets.values, n_bins
    )
    is_min = mark_run_starts(flat_bins)
    values = np.zeros(len(sets.sizes) * n_bins, np.int64)
    filled = np.zeros(len(values), bool)
    values[flat_bins[is_min]], filled[flat_bins[is_min]] = sets.values[is_min], True

    empty = np.flatnonzero(~filled)
    bin_indices = empty % n_bins
    probes = mix(np.arange(n_bins))
    while len(empty):
        probes = mix(probes)
        probed = empty - bin_indices + assign_hash_ranges(probes, n_bins)[bin_indices]
        hit = filled[probed]
        values[empty[hit]] = values[probed[hit]]
        empty = empty[~hit]
        bin_indices = bin_indices[~hit]
    return values.reshape(-1, n_bins)
