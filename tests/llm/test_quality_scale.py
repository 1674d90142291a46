"""Tests that the language models stay exact with low temporary disk use. All text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlab.llm import compact, kneser_ney
from chartlab.llm.hashing import ascending
from chartlab.llm.ragged import Ragged
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.llm.test_quality import DOCS_SCHEMA, ReferenceNgramModel
from tests.support import create_df, logged_events

integers = st.integers(-(2**63), 2**63 - 1) | st.sampled_from(
    [0, 1, 254, 255, 65535, 65535 << 32]
)
many_cases = settings(max_examples=200, deadline=None, database=None)


def test_ngrams_are_neither_shuffled_nor_stored_as_rows(spark):
    rng, n_docs, n_words = random.Random(3), 200, 1000
    docs_df = create_df(
        spark,
        [(i, generate_text(rng, n_words, 5000), "en") for i in range(n_docs)],
        DOCS_SCHEMA,
    )
    with logged_events(spark, "TaskEnd") as tasks:
        scores = kneser_ney.perplexities(docs_df, kneser_ney.train(docs_df)).collect()
    assert len(scores) == n_docs and all(row["perplexity"] > 1 for row in scores)
    metrics = [task["Task Metrics"] for task in tasks]
    shuffle_bytes = sum(
        m["Shuffle Write Metrics"]["Shuffle Bytes Written"] for m in metrics
    )
    output_bytes = sum(m["Output Metrics"]["Bytes Written"] for m in metrics)
    assert (
        shuffle_bytes / (n_docs * n_words) < 50
        and output_bytes / (n_docs * n_words) < 20
    )


@pytest.mark.parametrize("order", [2, 3])
def test_perplexities_match_reference_across_blocks_and_passes(
    spark, monkeypatch, order
):
    monkeypatch.setattr(kneser_ney, "_PASS_BYTES", 1)
    rng = random.Random(order)
    trusted = [
        *EDGE_CASE_TEXTS,
        *(f"always the same {generate_text(rng, 30, 2000)}" for _ in range(400)),
    ]
    texts = [*trusted[:30], *(generate_text(rng, 30, 3000) for _ in range(30))]
    training_df = create_df(
        spark, [(0, text, "en") for text in trusted], DOCS_SCHEMA
    ).repartition(9)
    docs_df = create_df(
        spark, [(i, text, "en") for i, text in enumerate(texts)], DOCS_SCHEMA
    )
    result_df = kneser_ney.perplexities(
        docs_df, kneser_ney.train(training_df, order), 100, max_passes=3
    )
    expected = dict(
        enumerate(map(ReferenceNgramModel(trusted, order).perplexity, texts))
    )
    assert dict(result_df.select("doc_id", "perplexity").collect()) == pytest.approx(
        expected, rel=1e-9
    )
    assert not spark.catalog.listTables(pattern="chartlab_*")


def test_scores_texts_shorter_than_ngram_order(spark):
    model = kneser_ney.train(
        create_df(spark, [(0, "", "en"), (1, None, "en")], DOCS_SCHEMA), 4
    )
    texts = ["", "one two three"]
    docs_df = create_df(
        spark, [(i, text, "en") for i, text in enumerate(texts)], DOCS_SCHEMA
    )
    result_df = kneser_ney.perplexities(docs_df, model).select("doc_id", "perplexity")
    expected = dict(
        enumerate(map(ReferenceNgramModel(["", None], 4).perplexity, texts))
    )
    assert dict(result_df.collect()) == pytest.approx(expected)


@many_cases
@given(st.lists(st.lists(integers, max_size=6), max_size=5))
def test_pack_unpack_round_trip_is_lossless(lists):
    ragged = Ragged.of_lists(pa.array([[7], *lists], pa.list_(pa.int64())))
    assert (
        compact.unpack_numbers(compact.pack_numbers(ragged)[1:]).to_arrow().to_pylist()
        == lists
    )
    assert (
        compact.unpack_hashes(compact.pack_hashes(ragged)[1:]).to_arrow().to_pylist()
        == lists
    )


@many_cases
@given(st.lists(integers, max_size=40))
def test_hashes_are_sorted_stably(hashes):
    expected = sorted((value, i) for i, value in enumerate(hashes))
    assert [*zip(*ascending(np.array(hashes, np.int64)))] == expected
