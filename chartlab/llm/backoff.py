"""Stupid-backoff scores (Brants et al., "Large Language Models in Machine Translation").

The n-gram count table is as large as the corpus, so it is partitioned by hash, and the n-grams of
the documents are joined to it. One row per n-gram would be many times the size of the text.
Instead, documents are stored in blocks of a few megabytes, and the join shuffles arrays of n-grams:

1. Each block extracts and counts its n-grams, and emits one row of partial counts per shard,
   sorted by hash.
2. Each shard aggregates the partial counts into its partition of the count table, looks up each
   row's n-grams and returns only the totals, in the same order.
3. Each block realigns the totals with its n-grams, applies backoff and sums per document.

Pre-aggregation limits skew: even a frequent n-gram is sent to its shard only once per block. More
shards mean fewer n-grams per row; in that case, raise `n_passes` to keep the shuffle files small.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import stored
from chartlab.llm.hashing import assign_hash_ranges, hash_words
from chartlab.llm.ngrams import Ngrams
from chartlab.llm.ragged import Ragged, mark_run_starts, rebatch_by_text_bytes
from chartlab.operators.skew import get_shuffle_partitions

_BLOCKS_SCHEMA = (
    "doc_ids array<bigint>, sizes array<bigint>, vocabulary binary, words binary"
)
_PARTIAL_COUNTS_SCHEMA = (
    "shard bigint, block bigint, scored boolean, grams array<bigint>, counts array<int>"
)
_LOOKUP_RESULTS_SCHEMA = "block bigint, shard bigint, totals array<bigint>"
_BLOCK_TOTALS_SCHEMA = "block bigint, shard bigint, totals binary"
_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_backoffs bigint, n_unseen bigint, log10_score double"
_NGRAMS_PER_SHARD = 1_000_000


def compute_stupid_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    alpha: float = 0.4,
    n_passes: int = 4,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Score each row of `docs` (doc_id, text) using the n-gram counts of `corpus`.

    Without a corpus, scoring is leave-one-out over `docs`, since a row would never back off if its
    own counts were included. Words are split on ASCII whitespace. Each word, and the end-of-text
    token, is scored by its relative frequency given the longest context it was observed with,
    times `alpha` for each context word dropped. An unseen word gets a count of `alpha`.

    The result has `doc_id`, `n_tokens`, `n_backoffs` (tokens that backed off), `n_unseen`, the
    summed `log10_score` and `mean_log10_score`. Null text is treated as empty. Every row is scored,
    including those with a null or duplicate id, and other columns are ignored.

    Shards are processed in `n_passes` passes, and shuffle files are released between passes.
    Neither `n_passes` nor `block_bytes` affects the results.
    """
    if order < 1 or n_passes < 1 or not 0 < alpha <= 1:
        raise ValueError(
            "order and n_passes must be at least 1, and alpha must lie in (0, 1]"
        )
    leave_one_out = corpus is None
    blocks = _encode_blocks(docs, block_bytes, scored=True, counted=leave_one_out)
    if corpus is not None:
        texts = corpus.select(F.lit(None).alias("doc_id"), "text")
        blocks = blocks.unionByName(
            _encode_blocks(texts, block_bytes, scored=False, counted=True)
        )
    blocks = stored(
        blocks.withColumn("block", F.monotonically_increasing_id()), "word-blocks"
    )

    n_tokens = F.expr("aggregate(sizes, 0L, (sum, size) -> sum + size + 1)")
    token_totals = blocks.agg(
        F.sum(n_tokens), F.sum(F.when(F.col("counted"), n_tokens))
    )
    n_total_tokens, n_corpus_tokens = (total or 0 for total in token_totals.first())
    shards_per_pass = max(
        math.ceil(order * n_total_tokens / _NGRAMS_PER_SHARD / n_passes),
        get_shuffle_partitions(docs.sparkSession),
    )
    shard_ranges = [
        range(i * shards_per_pass, (i + 1) * shards_per_pass) for i in range(n_passes)
    ]
    pass_totals = [
        _join_counts(blocks, order, shards, n_passes * shards_per_pass)
        for shards in shard_ranges
    ]

    def score_group(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        parts = block_totals.sort_by("shard")["totals"].to_pylist()
        totals = np.concatenate([_unpack(part) for part in parts])
        return _score_block(
            block.to_pylist()[0], totals, n_corpus_tokens, order, alpha, leave_one_out
        )

    totals_by_block = reduce(DataFrame.unionByName, pass_totals).groupBy("block")
    scores = (
        blocks.where("scored")
        .groupBy("block")
        .cogroup(totals_by_block)
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )
    return scores.withColumn("mean_log10_score", F.expr("log10_score / n_tokens"))


def _encode_blocks(
    docs: DataFrame, block_bytes: int, scored: bool, counted: bool
) -> DataFrame:
    """Batch texts into blocks, dictionary-encoded with a per-block `vocabulary` of word hashes."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, block_bytes):
            word_hashes = hash_words(batch["text"])
            encoded = pa.array(word_hashes.values).dictionary_encode()
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "sizes": [word_hashes.sizes],
                    "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
                    "words": [_pack(encoded.indices.to_numpy())],
                }
            )

    blocks = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode_batches, _BLOCKS_SCHEMA
    )
    return blocks.withColumns({"scored": F.lit(scored), "counted": F.lit(counted)})


def _extract_ngrams(block: dict, order: int) -> tuple[Ngrams, np.ndarray]:
    """Return a block's n-grams and their hashes, concatenated across all orders."""
    word_hashes = np.frombuffer(block["vocabulary"], np.int64)[_unpack(block["words"])]
    ngrams = Ngrams(Ragged.of_sizes(word_hashes, np.array(block["sizes"])), order)
    return ngrams, np.concatenate(
        [ngrams.hashes[n][ngrams.ends(n)] for n in ngrams.orders]
    )


def _join_counts(
    blocks: DataFrame, order: int, shards: range, n_shards: int
) -> DataFrame:
    """Look up the corpus counts of each scored block's distinct n-grams that hash to `shards`."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            _, hashes = _extract_ngrams(block, order)
            shard_ids = assign_hash_ranges(hashes, n_shards)
            in_pass = (shard_ids >= shards.start) & (shard_ids < shards.stop)
            hashes, counts = np.unique(hashes[in_pass], return_counts=True)
            shard_ids, sizes = np.unique(
                assign_hash_ranges(hashes, n_shards), return_counts=True
            )
            counts = (counts * block["counted"]).astype(np.int32)
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "block": np.full(len(shard_ids), block["block"]),
                    "scored": np.full(len(shard_ids), block["scored"]),
                    "grams": Ragged.of_sizes(hashes, sizes).to_arrow(),
                    "counts": Ragged.of_sizes(counts, sizes).to_arrow(),
                }
            )

    lookup_results = (
        blocks.mapInArrow(compute_partial_counts, _PARTIAL_COUNTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_lookup_shard_counts, _LOOKUP_RESULTS_SCHEMA)
    )
    return stored(
        lookup_results.groupBy("block").applyInArrow(
            _merge_lookup_results, _BLOCK_TOTALS_SCHEMA
        ),
        "ngram-totals",
    )


def _lookup_shard_counts(parcels: pa.Table) -> pa.Table:
    """Aggregate one shard's partial counts and return the n-gram totals for each scored block."""
    hashes = Ragged.of_lists(parcels["grams"])
    ngram_ids = pa.array(hashes.values).dictionary_encode().indices.to_numpy()
    count_table = np.bincount(
        ngram_ids, Ragged.of_lists(parcels["counts"]).values
    ).astype(np.int64)
    totals = Ragged(count_table[ngram_ids], hashes.offsets).to_arrow()
    lookup_results = parcels.select(["block", "shard"]).append_column("totals", totals)
    return lookup_results.filter(parcels["scored"])


def _merge_lookup_results(answers: pa.Table) -> pa.Table:
    """Merge one block's lookup results into a single row, with the totals in hash order."""
    answers = answers.sort_by("shard")
    totals = pa.array([_pack(Ragged.of_lists(answers["totals"]).values)])
    return answers.select(["block", "shard"])[:1].append_column("totals", totals)


def _score_block(
    block: dict,
    totals: np.ndarray,
    n_corpus_tokens: int,
    order: int,
    alpha: float,
    leave_one_out: bool,
) -> pa.Table:
    ngrams, hashes = _extract_ngrams(block, order)
    ends_by_order = [ngrams.ends(n) for n in ngrams.orders]
    sort_indices = np.argsort(hashes, kind="stable")
    is_new_ngram = mark_run_starts(hashes[sort_indices])
    sorted_counts = totals[np.cumsum(is_new_ngram) - 1]
    if leave_one_out:
        doc_indices = ngrams.owners[np.concatenate(ends_by_order)][sort_indices]
        in_doc_counts = np.diff(
            np.flatnonzero(is_new_ngram | mark_run_starts(doc_indices)),
            append=len(doc_indices),
        )
        sorted_counts -= np.repeat(in_doc_counts, in_doc_counts)
    ngram_counts = np.empty_like(sorted_counts)
    ngram_counts[sort_indices] = sorted_counts
    unigram_counts, *higher_order_counts = np.split(
        ngram_counts, np.cumsum([len(ends) for ends in ends_by_order[:-1]], dtype=int)
    )

    n_reference_tokens = np.maximum(
        n_corpus_tokens - leave_one_out * ngrams.n_predicted, 1
    )
    scores = np.maximum(unigram_counts, alpha) / n_reference_tokens[ngrams.owners]
    backed_off = np.zeros(len(scores), np.int64)
    context_counts = unigram_counts.copy()
    for ends, counts in zip(ends_by_order[1:], higher_order_counts):
        frequency = counts / np.maximum(context_counts[ends - 1], 1)
        scores[ends] = np.where(counts > 0, frequency, alpha * scores[ends])
        backed_off[ends] = counts == 0
        context_counts[ends] = counts
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "n_tokens": ngrams.n_predicted,
            "n_backoffs": ngrams.sums(backed_off),
            "n_unseen": ngrams.sums((unigram_counts == 0).astype(np.int64)),
            "log10_score": ngrams.sums(np.log10(scores)),
        }
    )


def _pack(values: np.ndarray) -> bytes:
    """Compress mostly small integers with zstd, after grouping their bytes by significance."""
    byte_planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = pa.decompress(
        packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True
    )
    return (
        np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()
    )
