"""Near-duplicate document clustering using MinHash LSH and exact verification.

Documents with identical shingle sets are deduplicated first, so exact copies add no further work.
The rest are hashed into buckets, and only the texts of documents that share a bucket are reread.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import scratch_tables, stored
from chartlab.llm.hashing import mix, build_shingle_sets, hash_words
from chartlab.llm.minhash import Banding
from chartlab.llm.ragged import Ragged, rebatch_by_text_bytes
from chartlab.llm.stars import StarLinker, find_shared_buckets
from chartlab.operators.skew import lookup_join_stored

_BATCH_BYTES = 2 * 2**20
_SIGNATURES_SCHEMA = (
    "doc_id bigint, high bigint, low bigint, size bigint, buckets array<bigint>"
)
_DIGEST_COLUMNS = ["high", "low"]


def group_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, banding: Banding | None = None
) -> DataFrame:
    """Cluster `docs` (doc_id, text) whose shingle sets have Jaccard similarity >= `percent`.

    A shingle set holds the distinct sequences of `width` words, or all words as one shingle if
    there are fewer. Words are split on ASCII whitespace, and A-Z is lowercased. Every match is
    verified on the full sets of 64-bit shingle hashes. By default, LSH misses 1 in 100,000 pairs
    at the threshold, and far fewer above it; there are no other false negatives.

    The result has `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected
    component) and `kept`, which flags the document with that id. Null texts and texts without
    words match nothing. Rows with a null id are dropped; rows with the same id are deduplicated,
    using the shingle set hash as the tiebreaker. Other columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "width must be at least 1, and percent must lie between 1 and 100"
        )
    banding = banding or Banding.for_similarity(percent / 100)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").dropna(subset="doc_id")
    signatures = stored(
        _get_first_row_per_key(_compute_signatures(texts, width, banding), ["doc_id"]),
        "signatures",
    )
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        distinct_sets = store(
            _get_first_row_per_key(signatures.where("size > 0"), _DIGEST_COLUMNS)
        )
        bucket_members = find_shared_buckets(distinct_sets, store)
        candidates = distinct_sets.join(
            bucket_members.select("doc_id").distinct(), "doc_id"
        )
        texts = texts.join(
            candidates.select("doc_id", *_DIGEST_COLUMNS), "doc_id"
        ).distinct()
        components = StarLinker(
            store(_compute_shingle_sets(texts, width)), percent, store
        ).groups(bucket_members)
        set_roots = distinct_sets.join(
            components, F.col("doc_id") == F.col("node"), "left"
        )
        set_roots = stored(
            set_roots.selectExpr(*_DIGEST_COLUMNS, "coalesce(root, doc_id) AS root"),
            "groups",
        )

    doc_roots = lookup_join_stored(
        signatures.select("doc_id", "size", *_DIGEST_COLUMNS),
        set_roots,
        _DIGEST_COLUMNS,
        "left",
    )
    component_id = F.coalesce("root", "doc_id")
    return doc_roots.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def _get_first_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the first row for each key, ordered by the non-key columns."""
    non_key_struct = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys).agg(F.min(non_key_struct).alias("row")).select(*keys, "row.*")
    )


def _shingle_and_digest(
    batch: pa.RecordBatch, width: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return a batch's shingle sets and the high and low halves of their digests."""
    sets = build_shingle_sets(hash_words(pc.ascii_lower(batch["text"])), width)
    return sets, sets.sums(), Ragged(mix(sets.values), sets.offsets).sums()


def _compute_signatures(texts: DataFrame, width: int, banding: Banding) -> DataFrame:
    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            sets, high, low = _shingle_and_digest(batch, width)
            non_empty = sets.sizes > 0
            buckets = banding.buckets(
                Ragged.of_sizes(sets.values, sets.sizes[non_empty])
            )
            buckets = Ragged.of_sizes(
                buckets.ravel(), non_empty * banding.n_bands
            ).to_arrow()
            columns = [batch["doc_id"], high, low, sets.sizes, buckets]
            yield pa.record_batch(
                columns, ["doc_id", *_DIGEST_COLUMNS, "size", "buckets"]
            )

    return texts.mapInArrow(minhash_batches, _SIGNATURES_SCHEMA)


def _compute_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute `shingles` per text, keeping only rows whose digest matches their digest columns."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            sets, high, low = _shingle_and_digest(batch, width)
            digest_matches = (high == batch["high"].to_numpy()) & (
                low == batch["low"].to_numpy()
            )
            rows = pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": sets.to_arrow()}
            )
            yield rows.filter(digest_matches)

    return texts.mapInArrow(shingle_batches, "doc_id bigint, shingles array<bigint>")
