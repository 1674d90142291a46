"""Bottom-k sketches of a text's word shingles (Broder, "On the Resemblance and Containment of
Documents"; Beyer et al., "On Synopses for Distinct-Value Estimation Under Multiset Operations").

A sketch holds the `k` smallest distinct shingle hashes in ascending order. This uniform sample is
consistent across texts, so sketches can be compared and merged without the original texts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlab.operators.columns import bind_once
from chartlab.operators.ordered import top_k_per_group

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Column functions for bottom-`k` sketches of `width`-word shingles.

    Estimates are exact for texts with fewer than `k` distinct shingles. Beyond that, the standard
    error is at most 0.5 / sqrt(k) for resemblance and about 1 / sqrt(k), relative, for counts.
    """

    k: int = 128
    width: int = 5

    def __post_init__(self):
        # Spark only pushes a per-group limit below the shuffle up to this threshold.
        if not 2 <= self.k <= 1000 or self.width < 1:
            raise ValueError(
                "k must lie between 2 and 1000, and width must be at least 1"
            )

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of an entire text of any length.

        Text is lowercased and split on ASCII whitespace. A text with fewer than `width` words
        forms a single shingle. Null or blank text gives an empty sketch.
        """

        def hash_shingles(word_hashes: Column) -> Column:
            def hash_shingle(first_hash: Column, index: Column) -> Column:
                next_hashes = (
                    F.get(word_hashes, index + offset)
                    for offset in range(1, self.width)
                )
                return F.shiftrightunsigned(F.xxhash64(first_hash, *next_hashes), 1)

            n_shingles = F.greatest(F.size(word_hashes) - self.width + 1, F.lit(1))
            return F.transform(F.slice(word_hashes, 1, n_shingles), hash_shingle)

        words = F.array_remove(
            F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""
        )
        hashes = bind_once(
            F.transform(words, lambda word: F.xxhash64(word)), hash_shingles
        )
        return self._smallest(F.array_distinct(hashes))

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into a sketch of the union of their shingles.

        Merging chunks of a text gives the full text's sketch if they overlap by `width - 1` words.
        """
        return self._smallest(F.array_union(left, right))

    def merge_by(
        self, df: DataFrame, keys: list[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge `sketch_col` within each group of `keys`, such as a book's chapters or a source.

        Each task emits at most `k` hashes per group, regardless of group size. Null keys form
        their own group, and a null sketch is treated as empty.
        """
        hashes = df.select(
            F.struct(*keys).alias("key"), F.explode_outer(sketch_col).alias("hash")
        )
        bottom_k = top_k_per_group(
            hashes.distinct(), ["key"], ["hash IS NULL", "hash"], self.k, "rank"
        )
        merged = bottom_k.groupBy("key").agg(
            F.sort_array(F.collect_list("hash")).alias("hashes")
        )
        return merged.select("key.*", F.col("hashes").alias(sketch_col))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both are empty."""
        intersection_size = F.size(F.array_intersect(left, right))
        union_size = (
            self._n_comparable(left, right)
            + self._n_comparable(right, left)
            - intersection_size
        )
        return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of `query` shingles found in `reference`; 1 if `query` is empty.

        Returns null if `reference` is so much longer that no `query` hash is in its sampled range.
        """
        intersection_size = F.size(F.array_intersect(query, reference))
        fraction = F.try_divide(intersection_size, self._n_comparable(query, reference))
        return F.when(F.size(query) == 0, 1.0).otherwise(fraction)

    def n_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles."""
        estimate = F.round((self.k - 1) / ((self._reach(sketch) + 1.0) / _MAX_HASH))
        return (
            F.when(F.size(sketch) < self.k, F.size(sketch))
            .otherwise(estimate)
            .cast("bigint")
        )

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(hashes), 1, self.k)

    def _reach(self, sketch: Column) -> Column:
        """Return the hash threshold up to which a sketch contains every shingle of its text."""
        return F.coalesce(F.get(sketch, self.k - 1), F.lit(_MAX_HASH))

    def _n_comparable(self, sketch: Column, other: Column) -> Column:
        """Count the hashes in `sketch` at or below the hash threshold of `other`."""
        return F.size(F.filter(sketch, lambda value: value <= self._reach(other)))


def to_hex(sketch: Column) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    hex_hashes = F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(hex_hashes, ""))


def from_hex(fingerprint: Column) -> Column:
    """Parse a sketch serialized by `to_hex`."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("bigint"))
