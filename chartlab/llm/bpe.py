"""Byte-level BPE encoding and decoding as DuckDB queries, one database per Spark partition.

No shuffle is needed: each task holds the vocabulary and processes its texts in small batches.
"""

import base64
import heapq
from collections.abc import Iterator
from contextlib import closing
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.llm.ragged import Ragged, rebatch_by_text_bytes
from chartlab.llm.wordwise import SPLIT_PATTERN, encode_wordwise

# Each row is a token spanning bytes `start` to `stop` of its word. Each iteration merges a word's
# lowest-ranked pair (leftmost on ties) into one row; a word with no pair in `merges` is done.
_MERGE_TOKENS_SQL = """
WITH RECURSIVE tokens(word, start, stop, id, next_id, done) AS (
    SELECT word, start, start + 1, id, next_id, false FROM letters
    UNION ALL (
        WITH best AS (
            SELECT word, min(rank::BIGINT << 32 | stop) AS rank_and_seam
            FROM tokens JOIN merges USING (id, next_id)
            WHERE NOT done
            GROUP BY word
        ), marked AS (
            SELECT tokens.*,
                (rank_and_seam >> 32)::INT AS merged, (rank_and_seam & 4294967295)::INT AS seam
            FROM tokens LEFT JOIN best USING (word)
            WHERE NOT done
        ), left_halves AS (
            SELECT word, start AS pair_start FROM marked WHERE stop = seam
        )
        SELECT word, if(start = seam, pair_start, start), stop, if(start = seam, merged, id),
            if(stop = pair_start, merged, next_id), merged IS NULL
        FROM marked LEFT JOIN left_halves USING (word)
        WHERE stop IS DISTINCT FROM seam
    )
)
SELECT word, id FROM tokens WHERE done ORDER BY word, start
"""
_DECODE_SQL = """
SELECT text, unhex(string_agg(hex, '' ORDER BY place)) AS bytes, count(*) AS n_known
FROM ids JOIN vocabulary USING (id)
GROUP BY text ORDER BY text
"""
# The query runs one iteration per merge, so its cost is quadratic in the word length.
_MAX_SQL_WORD_LENGTH = 128
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_BATCH_BYTES = 4 * 2**20
_IDS_PER_QUERY = 2**19


def encode(docs: DataFrame, ranks_file: str, with_decoded: bool = False) -> DataFrame:
    """Encode each row of `docs` (doc_id, text) as token `ids`, matching tiktoken on ordinary text.

    `ranks_file` lists base64 tokens with their ranks and is only read on the driver. `with_decoded`
    adds a `decoded` column with the output of `decode`, computed in the same pass.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Every row is encoded,
    including those with a null or duplicate id, and other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_tables = sc.broadcast(read_ranks(ranks_file))
    # Each worker process populates its own copy of the cache, which persists across tasks.
    word_cache = sc.broadcast({})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(Codec(*broadcast_tables.value)) as codec:
            for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
                ids = encode_wordwise(batch["text"], codec.encode, word_cache.value)
                decoded = {"decoded": codec.decode(ids)} if with_decoded else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": ids.to_arrow()} | decoded
                )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        encode_partition,
        f"{_ENCODED_SCHEMA}, decoded binary" if with_decoded else _ENCODED_SCHEMA,
    )


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Decode each row of `encoded` (doc_id, ids) into a binary `decoded` column.

    A null list is treated as empty. A list with a null or out-of-vocabulary id decodes to null.
    """
    broadcast_tables = encoded.sparkSession.sparkContext.broadcast(
        read_ranks(ranks_file)
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(Codec(*broadcast_tables.value)) as codec:
            for batch in batches:
                decoded = codec.decode(Ragged.of_lists(batch["ids"]))
                yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids = F.expr(
        "transform(coalesce(ids, array()), id -> coalesce(try_cast(id AS int), -1))"
    )
    rows = encoded.select(F.col("doc_id").cast("bigint"), ids.alias("ids"))
    return rows.mapInArrow(decode_partition, "doc_id bigint, decoded binary")


def read_ranks(ranks_file: str) -> tuple[pa.Table, pa.Table]:
    """Load the vocabulary (id, bytes) and derive all valid pair merges (id, next_id, rank)."""
    with open(ranks_file, "rb") as file:
        fields = file.read().split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{ranks_file} lacks a token for some byte")
    merges = [
        {"id": ranks[token[:split]], "next_id": ranks[token[split:]], "rank": rank}
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    vocabulary = pa.table(
        {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )
    merges_schema = pa.schema(dict.fromkeys(["id", "next_id", "rank"], pa.int32()))
    return vocabulary, pa.Table.from_pylist(merges, merges_schema)


class Codec:
    """A BPE codec backed by an in-memory DuckDB database with the tables from `read_ranks`."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table):
        self._ranks = dict(
            zip(vocabulary["bytes"].to_pylist(), vocabulary["id"].to_pylist())
        )
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._vocabulary = vocabulary
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(merges).create("merges")
        self._database.from_arrow(vocabulary).select("id, hex(bytes) AS hex").create(
            "vocabulary"
        )

    def close(self) -> None:
        """Close the database connection."""
        self._database.close()

    def encode(self, texts: list[str]) -> Ragged:
        """Return the token ids of each text."""
        matches = list(map(regex.compile(SPLIT_PATTERN).findall, texts))
        words = pa.array(chain.from_iterable(matches), pa.binary()).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices.to_numpy())
        return Ragged(ids.values, ids.offsets[np.cumsum([0, *map(len, matches)])])

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each list of ids to bytes, or to null if any id is out of vocabulary."""
        rows = pa.table({"text": ids.owners(), "place": ids.places(), "id": ids.values})
        sizes, n_known = np.zeros((2, len(ids.sizes)), np.int64)
        chunks = [np.empty(0, np.uint8)]
        for offset in range(0, len(rows), _IDS_PER_QUERY):
            result = self._query(
                _DECODE_SQL, "ids", rows[offset : offset + _IDS_PER_QUERY]
            )
            text_indices = result["text"].to_numpy()
            text_bytes = Ragged.of_bytes(result["bytes"].combine_chunks())
            chunks.append(text_bytes.values)
            sizes[text_indices] += text_bytes.sizes
            n_known[text_indices] += result["n_known"].to_numpy()
        decoded = Ragged.of_sizes(np.concatenate(chunks), sizes).to_binary()
        return pc.if_else(n_known == ids.sizes, decoded, None)

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode in-vocabulary words as single tokens, and apply BPE merges to the rest."""
        word_bytes = Ragged.of_bytes(words)
        vocab_indices = (
            pc.index_in(words, self._vocabulary["bytes"]).fill_null(-1).to_numpy()
        )
        is_short = word_bytes.sizes <= _MAX_SQL_WORD_LENGTH
        word_indices = word_bytes.owners()
        ids = self._byte_ids[word_bytes.values]
        next_ids = np.roll(ids, -1)
        next_ids[word_bytes.offsets[1:] - 1] = -1
        starts = word_bytes.places().astype(np.int32)
        byte_tokens = pa.table(
            {"word": word_indices, "start": starts, "id": ids, "next_id": next_ids}
        )
        tokens = self._query(
            _MERGE_TOKENS_SQL,
            "letters",
            byte_tokens.filter((is_short & (vocab_indices < 0))[word_indices]),
        )

        known_word_indices = np.flatnonzero(vocab_indices >= 0)
        encoded_parts = [
            (tokens["word"].to_numpy(), tokens["id"].to_numpy()),
            (
                known_word_indices,
                self._vocabulary["id"].to_numpy()[vocab_indices[known_word_indices]],
            ),
        ]
        for word_index in np.flatnonzero(~is_short & (vocab_indices < 0)):
            merged_ids = self._contract_by_heap(words[word_index].as_py())
            encoded_parts.append((np.full(len(merged_ids), word_index), merged_ids))
        word_indices, ids = map(np.concatenate, zip(*encoded_parts))
        sort_indices = np.argsort(word_indices, kind="stable")
        return Ragged.of_sizes(
            ids[sort_indices], np.bincount(word_indices, minlength=len(words))
        )

    def _contract_by_heap(self, word: bytes) -> list[int]:
        """Apply the same merges as the SQL query to a word of any length, in O(n log n) time."""
        stops = {start: start + 1 for start in range(len(word))}
        starts = {stop: start for start, stop in stops.items()}
        merge_heap = []

        def push_candidate(split: int) -> None:
            if split in starts and split in stops:
                start, stop = starts[split], stops[split]
                if (rank := self._ranks.get(word[start:stop])) is not None:
                    heapq.heappush(merge_heap, (rank, start, split, stop))

        for split in range(1, len(word)):
            push_candidate(split)
        while merge_heap:
            _, start, split, stop = heapq.heappop(merge_heap)
            if starts.get(split) == start and stops.get(split) == stop:
                del starts[split], stops[split]
                stops[start], starts[stop] = stop, start
                push_candidate(start)
                push_candidate(stop)
        return [self._ranks[word[start:stop]] for start, stop in stops.items()]

    def _query(self, sql: str, view_name: str, table: pa.Table) -> pa.Table:
        return self._database.register(view_name, table).sql(sql).to_arrow_table()
