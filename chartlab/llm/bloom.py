"""A Bloom filter of 64-bit hashes, built by Spark and probed with NumPy.

Each hash sets four bits in a single word, so a probe takes one memory read. The filter is capped
at 16 MB; exceeding its capacity only raises the false positive rate.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_WORDS = 2**21
_HASHES_PER_WORD = 4
_BIT_FIELDS = (32, 38, 44, 50)


def build(hashes: DataFrame) -> np.ndarray:
    """Build a Bloom filter from a materialized, single-column DataFrame of hashes."""
    n_words = min(2 ** (hashes.count() // _HASHES_PER_WORD).bit_length(), _MAX_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_FIELDS
    )
    by_word = hashes.toDF("hash").groupBy(
        F.expr(f"int(hash & {n_words - 1})").alias("word")
    )
    nonzero_words = by_word.agg(F.expr(f"bit_or({mask_sql}) AS bits")).toArrow()
    bitset = np.zeros(n_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def might_contain(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible; false negatives are not."""
    masks = reduce(
        np.bitwise_or, (1 << ((hashes >> shift) & 63) for shift in _BIT_FIELDS)
    )
    return bitset[hashes & (len(bitset) - 1)] & masks == masks
