"""Build a hash-sharded table of Kneser-Ney n-gram counts and join token blocks against it.

Most n-grams occur once, so one row per n-gram would be many times the size of the text. Instead,
texts are stored in blocks of a few megabytes, and each shuffled row (a parcel) holds the distinct
n-grams for one block, order and shard, sorted by hash. Lookup results preserve that sort order, so
they omit the hashes. Even a hot n-gram or context is sent to its shard only once per block.

Blocks and shards are stored in bucketed tables, so only parcels and lookup results are shuffled.

Each n-gram has an adjusted count. Below the highest order it also has four context statistics: the
sum of its continuations' adjusted counts, and how many of those counts are 1, 2 and 3 or more.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.checkpoints import BucketSpec, AppendableTable, scratch_tables
from chartlab.llm import compact
from chartlab.llm.hashing import ascending, find_hash_indices, assign_hash_ranges
from chartlab.llm.ragged import Ragged, mark_run_starts, rebatch_by_text_bytes
from chartlab.llm.token_blocks import BLOCKS_SCHEMA, Block, encode
from chartlab.operators.skew import get_shuffle_partitions

_BLOCK_BYTES = 4 * 2**20
_TOKENS_PER_SHARD = 2**19
# Task startup costs about as much as one shard's lookups, so each task handles several.
_BLOCKS_PER_TASK, _SHARDS_PER_TASK = 4, 4
_LOOKUP_REQUESTS_SCHEMA = (
    f"shard bigint, n bigint, block bigint, grams {compact.HASHES_TYPE}"
)
_PARTIAL_COUNTS_SCHEMA = f"{_LOOKUP_REQUESTS_SCHEMA}, counts {compact.NUMBERS_TYPE}"
_LOOKUP_RESULTS_SCHEMA = (
    f"shard bigint, n bigint, block bigint, counts {compact.NUMBERS_TYPE}"
)
_ENTRIES_SCHEMA = f"shard bigint, n bigint, grams {compact.HASHES_TYPE}, counts {compact.NUMBERS_TYPE}"
_SHARDS_SCHEMA = f"{_ENTRIES_SCHEMA}, claims array<struct<block: bigint, counts: {compact.NUMBERS_TYPE}>>"
_COUNT_HISTOGRAM_SCHEMA = (
    "model bigint, n bigint, times bigint, n_grams bigint, total bigint"
)


class NgramTable(NamedTuple):
    """N-gram counts with one row per shard and order, their backing `files` and the input size."""

    shards: DataFrame
    files: AppendableTable
    order: int
    n_shards: int
    n_blocks: int


class LookupResult(NamedTuple):
    """The `counts` rows for one order; `numbers` maps each token position to its row index."""

    counts: np.ndarray
    numbers: np.ndarray

    def between(self, start: int, end: int) -> np.ndarray:
        """Return the counts row for each position in `[start, end)`."""
        return self.counts.take(self.numbers[start:end], axis=0)


@contextmanager
def text_blocks(
    texts: DataFrame,
    tokenize: Callable[[pa.Array], Ragged],
    n_bytes: float | None = None,
) -> Iterator[DataFrame]:
    """Write `texts` (doc_id, text, model) to a scratch table of dictionary-encoded token blocks.

    If given, the estimated input size `n_bytes` determines the number of tasks.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _BLOCK_BYTES):
            yield encode(batch, tokenize)

    spark = texts.sparkSession
    if n_bytes is None:
        n_tasks = get_shuffle_partitions(spark)
    else:
        n_tasks = _round_up_task_count(
            spark, n_bytes / (_BLOCKS_PER_TASK * _BLOCK_BYTES)
        )
        texts = texts.coalesce(n_tasks)
    blocks = texts.mapInArrow(encode_blocks, BLOCKS_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    with scratch_tables(spark, "token-blocks", BucketSpec("block", n_tasks)) as store:
        yield store(blocks)


def count(blocks: DataFrame, order: int) -> NgramTable:
    """Count all n-grams in `blocks`, from the highest order down.

    Lower orders use continuation counts: the number of distinct preceding tokens. Each n-gram is
    therefore claimed by exactly one block, which propagates it to its suffix and its context.
    """
    n_tokens = F.sum(F.expr("aggregate(sizes, 0L, (sum, size) -> sum + size + 1)"))
    n_blocks, n_tokens = blocks.agg(F.count("*"), n_tokens).first()
    spark = blocks.sparkSession
    n_shards = math.ceil((n_tokens or 0) / _TOKENS_PER_SHARD)
    n_shards = max(n_shards, spark.sparkContext.defaultParallelism)
    n_tasks = _round_up_task_count(spark, n_shards / _SHARDS_PER_TASK)
    files = AppendableTable(spark, "ngram-counts", BucketSpec("shard", n_tasks))
    table = NgramTable(
        spark.createDataFrame([], _SHARDS_SCHEMA).limit(0),
        files,
        order,
        n_shards,
        n_blocks,
    )
    for n in range(order, 0, -1):
        # The middle orders have about as many n-grams as the highest, which is already stored.
        n_passes = 2 if 1 < n < order else 1
        for first_shard in range(n_passes):
            partial_counts = _compute_partial_counts(
                blocks, table, n, range(first_shard, n_shards, n_passes)
            )
            by_shard = partial_counts.repartition(n_tasks, "shard").groupBy("shard")
            table = table._replace(
                shards=files.add(
                    by_shard.applyInArrow(_merge_partial_counts, _SHARDS_SCHEMA)
                )
            )
    return table


def compute_count_histogram(blocks: DataFrame, table: NgramTable) -> DataFrame:
    """Return the number of `n_grams` and their `total` per `model`, `n` and adjusted count.

    The adjusted count, `times`, is capped at 5. `blocks` must be the input `table` was built from.
    """
    order = table.order

    def compute_block_histogram(row: pa.Table, claims: pa.Table) -> pa.Table:
        block, histograms = Block(row), []
        models, text_model_indices = np.unique(block.models, return_inverse=True)
        token_model_indices = np.repeat(
            text_model_indices.astype(np.int32), block.texts.sizes
        )
        for n in range(1, order + 1):
            ends, adjusted_counts = _get_claimed_ngrams(block, n, claims)
            bins = 6 * token_model_indices.take(ends) + np.minimum(adjusted_counts, 5)
            n_grams = np.bincount(bins)
            totals = np.bincount(bins, adjusted_counts).astype(np.int64)
            nonzero = np.flatnonzero(n_grams)
            keys = {
                "model": models[nonzero // 6],
                "n": np.full(len(nonzero), n),
                "times": nonzero % 6,
            }
            histograms.append(
                pa.table(keys | {"n_grams": n_grams[nonzero], "total": totals[nonzero]})
            )
        return pa.concat_tables(histograms)

    grouped = _cogroup_with_claims(
        blocks, table.shards, compute_block_histogram, _COUNT_HISTOGRAM_SCHEMA
    ).groupBy("model", "n", "times")
    return grouped.agg(F.sum("n_grams").alias("n_grams"), F.sum("total").alias("total"))


def broadcast_frequent_ngrams(table: NgramTable, max_ngrams: int) -> Broadcast:
    """Broadcast up to `max_ngrams` entries whose count exceeds the number of blocks."""
    order, n_blocks = table.order, table.n_blocks
    max_per_row = max_ngrams // (order * table.n_shards)

    def select_most_frequent(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_rows(batches):
            grams, counts = _unpack_entries(row, row["n"][0].as_py(), order)
            frequency = counts.unpack()[:, :2].astype(np.int64, order="F").max(axis=1)
            frequent_indices = np.flatnonzero(frequency > n_blocks)
            top_indices = np.sort(
                frequent_indices[np.argsort(-frequency[frequent_indices])[:max_per_row]]
            )
            packed = counts.take(top_indices).pack(np.array([0, len(top_indices)]))
            yield pa.record_batch(_build_entries_row(row, grams[top_indices], packed))

    rows = table.shards.drop("claims").mapInArrow(select_most_frequent, _ENTRIES_SCHEMA)
    rows = rows.toArrow().sort_by("shard")
    by_order = {
        n: _unpack_entries(_filter_by_order(rows, n), n, order)
        for n in range(1, order + 1)
    }
    return table.shards.sparkSession.sparkContext.broadcast(by_order)


def join(
    blocks: DataFrame,
    table: NgramTable,
    frequent_ngrams: Broadcast,
    process_block: Callable[[Block, list[LookupResult]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `process_block` to each block and its counts per order; unseen n-grams count as 0."""
    order, n_shards = table.order, table.n_shards

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_rows(batches):
            block = Block(row)
            for n in range(1, order + 1):
                grams = block.grams(n)
                indices = find_hash_indices(frequent_ngrams.value[n][0], grams)
                grams = np.delete(grams, indices[indices >= 0])
                yield pa.record_batch(
                    _build_request_columns(
                        row, n, _split_by_shard(grams, n_shards), n_shards
                    )
                )

    def look_up_counts(shard: pa.Table, requests: pa.Table) -> pa.Table:
        results = []
        for n in range(1, order + 1):
            grams, counts = _unpack_entries(_filter_by_order(shard, n), n, order)
            order_requests = _filter_by_order(requests, n)
            lookup_keys = compact.unpack_hashes(order_requests["grams"])
            packed = counts.take(find_hash_indices(lookup_keys.values, grams)).pack(
                lookup_keys.offsets
            )
            results.append(
                order_requests.drop_columns("grams").append_column("counts", packed)
            )
        return pa.concat_tables(results)

    def merge_lookups(block: Block, n: int, results: pa.Table) -> LookupResult:
        (grams, gram_indices), (broadcast_grams, broadcast_counts) = (
            block.numbered(n),
            frequent_ngrams.value[n],
        )
        fetched_counts = _unpack_counts(
            _filter_by_order(results, n).sort_by("shard"), n, order
        )
        indices = find_hash_indices(broadcast_grams, grams)
        matched = np.flatnonzero(indices >= 0)
        n_fetched = len(fetched_counts.small)
        row_indices = np.insert(
            np.arange(n_fetched + 1),
            indices[matched] - np.arange(len(matched)),
            n_fetched + matched,
        )
        # Positions where no n-gram ends map to a trailing row of zeros.
        row_indices[-1] = -1
        return LookupResult(
            fetched_counts.followed_by(broadcast_counts).take(row_indices).unpack(),
            gram_indices,
        )

    def apply_to_block(row: pa.Table, results: pa.Table) -> pa.Table:
        block = Block(row)
        return process_block(
            block, [merge_lookups(block, n, results) for n in range(1, order + 1)]
        )

    requests = blocks.mapInArrow(build_requests, _LOOKUP_REQUESTS_SCHEMA).groupBy(
        "shard"
    )
    shards = table.shards.drop("claims").groupBy("shard")
    results = shards.cogroup(requests).applyInArrow(
        look_up_counts, _LOOKUP_RESULTS_SCHEMA
    )
    return (
        blocks.groupBy("block")
        .cogroup(results.groupBy("block"))
        .applyInArrow(apply_to_block, schema)
    )


def _round_up_task_count(spark: SparkSession, n_tasks: float) -> int:
    """Round `n_tasks` up to a multiple of the core count, capped at Spark's bucket limit."""
    n_cores = spark.sparkContext.defaultParallelism
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(n_cores * math.ceil(n_tasks / n_cores), max_buckets)


def _compute_partial_counts(
    blocks: DataFrame, table: NgramTable, n: int, shard_ids: range
) -> DataFrame:
    """Compute each block's partial counts of order `n` for the given shards."""
    order, n_shards = table.order, table.n_shards

    def count_block_ngrams(row: pa.Table, claims: pa.Table) -> pa.Table:
        block = Block(row)
        grams, gram_indices = block.numbered(n)
        n_grams = len(grams)
        if n == order:
            # Start-of-sequence markers are not predicted.
            gram_indices[block.openings(1)] = -1
            counts = np.bincount(gram_indices[gram_indices >= 0], minlength=n_grams)[
                :, None
            ]
        else:
            ends, adjusted_counts = _get_claimed_ngrams(block, n + 1, claims)
            contexts = gram_indices.take(ends - 1).astype(np.intp)
            bins = 5 * contexts + 1 + np.minimum(adjusted_counts, 3)
            counts = np.bincount(bins, minlength=5 * n_grams).reshape(n_grams, 5)
            counts[:, 1] = np.bincount(contexts, adjusted_counts, n_grams)
            if n > 1:
                # N-grams at the start of a text have no preceding token, so they use raw counts.
                ends = np.append(ends, block.openings(n))
            counts[:, 0] = np.bincount(gram_indices.take(ends), minlength=n_grams)
        grams = _split_by_shard(grams, n_shards)
        columns = _build_request_columns(row, n, grams, n_shards)
        columns["counts"] = _pack_rows(counts, grams.offsets)
        return pa.table(columns).filter(np.isin(columns["shard"], shard_ids))

    return _cogroup_with_claims(
        blocks,
        table.shards.where(F.col("n") == n + 1),
        count_block_ngrams,
        _PARTIAL_COUNTS_SCHEMA,
    )


def _merge_partial_counts(parcels: pa.Table) -> pa.Table:
    """Sum partial counts into one row. An n-gram's first block claims its full adjusted count."""
    block_grams = compact.unpack_hashes(parcels["grams"])
    partial_counts = compact.unpack_numbers(parcels["counts"]).values.reshape(
        len(block_grams.values), -1
    )
    grams, sort_indices = ascending(block_grams.values)
    is_first = mark_run_starts(grams)
    first_indices = sort_indices.compress(is_first)
    duplicates = np.flatnonzero(~is_first)
    counts = partial_counts.take(first_indices, axis=0)
    target_rows = duplicates - np.arange(1, len(duplicates) + 1)
    for column, increments in zip(
        counts.T, partial_counts.take(sort_indices.take(duplicates), axis=0).T
    ):
        np.add.at(column, target_rows, increments)
    claimed_counts = np.zeros(len(partial_counts), np.int64)
    claimed_counts[first_indices] = counts[:, 0]
    fields = [
        parcels["block"].combine_chunks(),
        _pack_rows(claimed_counts[:, None], block_grams.offsets),
    ]
    claims = pa.StructArray.from_arrays(fields, ["block", "counts"])
    packed = compact.pack_numbers(_as_single_list(counts.ravel()))
    row = _build_entries_row(parcels, grams.compress(is_first), packed)
    return pa.table(
        row | {"claims": pa.ListArray.from_arrays([0, len(claims)], claims)}
    )


def _cogroup_with_claims(
    blocks: DataFrame, shards: DataFrame, process_block: Callable, schema: str
) -> DataFrame:
    claims = shards.select("shard", "n", F.inline("claims"))
    return (
        blocks.groupBy("block")
        .cogroup(claims.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _get_claimed_ngrams(
    block: Block, n: int, claims: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end positions and adjusted counts of the n-grams claimed by `block`."""
    adjusted_counts = compact.unpack_numbers(
        _filter_by_order(claims, n).sort_by("shard")["counts"]
    ).values
    claimed_indices = np.flatnonzero(adjusted_counts > 0)
    return block.first_ends(n).take(claimed_indices), adjusted_counts.take(
        claimed_indices
    )


def _split_by_shard(grams: np.ndarray, n_shards: int) -> Ragged:
    starts = np.flatnonzero(mark_run_starts(assign_hash_ranges(grams, n_shards)))
    return Ragged(grams, np.append(starts, len(grams)))


def _build_request_columns(
    block: pa.Table, n: int, grams: Ragged, n_shards: int
) -> dict:
    shard_ids = assign_hash_ranges(grams.values[grams.offsets[:-1]], n_shards)
    return {
        "shard": shard_ids,
        "n": np.full(len(shard_ids), n),
        "block": np.full(len(shard_ids), block["block"][0].as_py()),
        "grams": compact.pack_hashes(grams),
    }


def _build_entries_row(
    source_rows: pa.Table, grams: np.ndarray, counts: pa.StructArray
) -> dict:
    return {
        "shard": source_rows["shard"][:1],
        "n": source_rows["n"][:1],
        "grams": compact.pack_hashes(_as_single_list(grams)),
        "counts": counts,
    }


def _unpack_entries(
    rows: pa.Table, n: int, order: int
) -> tuple[np.ndarray, compact.Rows]:
    return compact.unpack_hashes(rows["grams"]).values, _unpack_counts(rows, n, order)


def _unpack_counts(rows: pa.Table, n: int, order: int) -> compact.Rows:
    return compact.Rows.of(rows["counts"], 1 if n == order else 5)


def _pack_rows(counts: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    return compact.pack_numbers(Ragged(counts.ravel(), offsets * counts.shape[1]))


def _as_single_list(values: np.ndarray) -> Ragged:
    return Ragged(values, np.array([0, len(values)]))


def _filter_by_order(rows: pa.Table, n: int) -> pa.Table:
    return rows.filter(pc.equal(rows["n"], n))


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))
