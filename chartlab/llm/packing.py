"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Pieces are bin-packed with the sum-of-squares heuristic. Because it is sequential, pieces are hashed
into shards of bounded size. Each shard is a representative sample of the lengths, so it packs about
as efficiently as the full dataset.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import stored
from chartlab.llm.bins import pack_bins
from chartlab.llm.ragged import Ragged, concat_ranges, rebatch_by_text_bytes
from chartlab.llm.tokenizing import derive_tiktoken_ranks, build_text_encoder
from chartlab.llm.wordwise import ids_to_binary

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_BATCH_BYTES = 4 * 2**20


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize `docs` (doc_id, text), append `end_id`, and split any longer than `capacity`.

    Only a document's first piece can be shorter than `capacity`. Each row has `doc_id`, `piece`
    (zero-based), `start` (token offset), `length` and `ids` as little-endian 32-bit integers.
    `tokenizer_file` is a JSON file from the tokenizers library and is only needed on the driver.

    Null text is treated as empty and yields only `end_id`; invalid UTF-8 becomes U+FFFD. All rows
    are processed, including those with null or duplicate ids. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    sc = docs.sparkSession.sparkContext
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = sc.broadcast((tokenizer_json, derive_tiktoken_ranks(tokenizer_json)))
    # Each worker process populates its own copy of the cache and reuses it across tasks.
    cache = sc.broadcast({})

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = build_text_encoder(*tokenizer.value, cache.value)
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            yield _build_pieces_batch(
                batch["doc_id"], encode(batch["text"]), end_id, capacity
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def pack(
    pieces: DataFrame, capacity: int = 1024, pieces_per_shard: int = 30_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, overwriting those columns if present.

    `pieces` requires `doc_id`, `piece` and a `length` from 1 to `capacity`. Full-length pieces form
    their own sequences and are not shuffled. Duplicate rows are each assigned their own position.
    """
    default_assignment = {
        "sequence_id": F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("bigint"),
    }
    pieces = stored(pieces.withColumns(default_assignment), "pieces")
    is_short = F.col("length") < capacity
    has_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    n_short, n_invalid = pieces.agg(
        F.count_if(is_short), F.count_if(~has_valid_length)
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces do not have a length from 1 to {capacity}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        bins = Ragged.of_lists(
            pa.array(pack_bins(shard["length"].to_pylist(), capacity))
        )
        shard = shard.take(bins.values)
        offsets = np.cumsum(shard["length"]) - shard["length"].to_numpy()
        bin_starts = bins.offsets[bins.owners()]
        assignment = {
            "sequence_id": shard["sequence_id"].take(bin_starts),
            "offset": offsets - offsets[bin_starts],
        }
        return pa.table(dict(zip(shard.column_names, shard.columns)) | assignment)

    shard_key = F.pmod(
        F.xxhash64("doc_id", "piece"), max(math.ceil(n_short / pieces_per_shard), 1)
    )
    packed = (
        pieces.where(is_short)
        .groupBy(shard_key)
        .applyInArrow(pack_shard, pieces.schema)
    )
    return pieces.where(~is_short).unionByName(packed)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of each `sequence_id` and list its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: Ragged, end_id: int, capacity: int
) -> pa.RecordBatch:
    n_pieces = token_ids.sizes // capacity + 1
    doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    stop = (token_ids.sizes % capacity + 1)[doc_indices] + capacity * piece_indices
    start = np.maximum(stop - capacity, 0)
    terminated_ids = np.insert(token_ids.values, token_ids.offsets[1:], end_id)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids": ids_to_binary(Ragged.of_sizes(terminated_ids, stop - start)),
        }
    )
