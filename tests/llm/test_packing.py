"""Tests for document splitting against the tokenizer, and for bin packing against brute force."""

import json
import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartlab.llm import bins, packing, queries
from chartlab.llm.tokenizing import derive_tiktoken_ranks
from chartlab.llm.wordwise import get_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import collect_dicts, create_df, values

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def pieces_of(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        stops = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, piece, start, stop - start, np.array(
                ids[start:stop], "<u4"
            ).tobytes()


def count_gapless_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(sequences)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=40))
def test_each_bin_assignment_minimizes_sum_of_squares(lengths):
    gaps = []
    for length in lengths:
        candidates = []
        for i, gap in enumerate([*gaps, 12]):
            new_gaps = [*gaps[:i], gap - length, *gaps[i + 1 :]]
            if gap >= length:
                candidates.append(
                    (
                        sum(n * n for n in Counter(filter(None, new_gaps)).values()),
                        gap,
                        new_gaps,
                    )
                )
        *_, gaps = min(candidates)
    full_bins, open_bins = bins.pack_sum_of_squares(range(len(lengths)), lengths, 12)
    actual_gaps = [
        12 - sum(lengths[item] for item in items) for items in full_bins + open_bins
    ]
    assert sorted(actual_gaps) == sorted(gaps) and len(full_bins) == gaps.count(0)
    final_bins = bins.pack_bins(lengths, 12)
    assert len(final_bins) <= len(gaps) and sorted(sum(final_bins, [])) == list(
        range(len(lengths))
    )
    assert all(sum(lengths[item] for item in items) <= 12 for items in final_bins)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_splits_only_long_documents_with_remainder_in_first_piece(spark, name):
    rng = random.Random(1)
    mixed_text = "".join(
        rng.choices([*"  \n\t.,'sa1é\x85\xa0\u2003\u3000\x1c", "<|endoftext|>"], k=9000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (14, 15, 16, 31, 32)),
        mixed_text,
        generate_text(rng, 50_000),
    ]
    rows = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    docs_df = with_clashing_columns(documents(spark, [], *rows))
    result_df = packing.split_into_pieces(
        docs_df, get_vocabulary_path(name), end_id=2, capacity=16
    )
    assert values(result_df, *result_df.columns) == list(
        pieces_of(rows, get_vocabulary_path(name), 16)
    )


def test_derives_ranks_only_for_tiktoken_compatible_merges():
    definition = json.loads(
        Tokenizer.from_file(get_vocabulary_path(queries.TOKENIZER_FILE)).to_str()
    )
    assert len(derive_tiktoken_ranks(json.dumps(definition))) == 50_256
    merges = definition["model"]["merges"]
    merges[0], merges[1] = merges[1], merges[0]
    assert derive_tiktoken_ranks(json.dumps(definition)) is None


def test_sharded_packing_is_near_optimal(spark):
    rng = random.Random(2)
    rows = [
        (i, 0, min(int(rng.lognormvariate(3.3, 0.9)) + 1, 128)) for i in range(8000)
    ]
    rows += [(None, 0, 5), (None, 0, 5), rows[0]]
    pieces_df = with_clashing_columns(create_df(spark, rows, PIECES_SCHEMA))
    packed_rows = collect_dicts(
        packing.pack(pieces_df, capacity=128, pieces_per_shard=2000)
    )
    assert Counter(
        (row["doc_id"], row["piece"], row["length"]) for row in packed_rows
    ) == Counter(rows)
    assert (
        count_gapless_sequences(packed_rows, 128)
        <= 1.005 * sum(length for *_, length in rows) / 128
    )


def test_pack_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert packing.pack(create_df(spark, [], PIECES_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(
            create_df(
                spark, [(1, 0, 0), (2, 0, 1025), (3, 0, None), (4, 0, 9)], PIECES_SCHEMA
            )
        )


def test_sequences_contain_pieces_at_assigned_offsets(spark):
    tokenizer_file = get_vocabulary_path(queries.TOKENIZER_FILE)
    packed_df = packing.pack(
        packing.split_into_pieces(
            documents(spark, EDGE_CASE_TEXTS), tokenizer_file, 2, 16
        ),
        16,
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(packing.assemble_sequences(packed_df))
    }
    for piece in collect_dicts(packed_df):
        sequence = sequences[piece["sequence_id"]]
        assert sequence["ids"][4 * piece["offset"] :].startswith(piece["ids"])
        assert (piece["doc_id"], piece["offset"]) in zip(
            sequence["doc_ids"], sequence["offsets"]
        )


def test_packs_sample_with_under_half_percent_padding(spark, samples):
    rows = [
        (row["doc_id"], row["text"])
        for row in sample_rows(samples, "documents", "sf0.01")
    ]
    expected = pieces_of(rows, get_vocabulary_path(queries.TOKENIZER_FILE), 1024)
    packed_rows = collect_dicts(
        queries.best_fit_packing(spark, str(samples / "sf0.01"))
    )
    actual = sorted(tuple(row.values())[:5] for row in packed_rows)
    assert actual == sorted((*piece, zlib.crc32(ids)) for *piece, ids in expected)
    min_sequences = math.ceil(sum(row["length"] for row in packed_rows) / 1024)
    assert count_gapless_sequences(packed_rows, 1024) <= 1.005 * min_sequences
