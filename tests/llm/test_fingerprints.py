"""Tests for bottom-k sketches against exact shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from chartlab.llm.fingerprints import BottomK, from_hex, to_hex
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, words_of
from tests.support import create_df, values


def shingles(text, width=5):
    words = words_of((text or "").lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def estimate_similarities(spark, pairs, bottom_k):
    df = create_df(spark, pairs, "a string, b string")
    df = df.select(*(bottom_k.sketch(F.col(name)).alias(name) for name in "ab"))
    a, b = F.col("a"), F.col("b")
    metrics = (
        bottom_k.resemblance(a, b),
        bottom_k.containment(a, b),
        bottom_k.n_shingles(a),
    )
    return [tuple(row) for row in df.select(*metrics).collect()]


def exact_similarity(text_a, text_b):
    a, b = shingles(text_a), shingles(text_b)
    return (
        len(a & b) / len(a | b) if a | b else 1.0,
        len(a & b) / len(a) if a else 1.0,
        len(a),
    )


def test_estimates_are_exact_for_short_texts(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 40, 2) for _ in range(5))]
    pairs = [(a, b) for a in texts for b in texts]
    assert estimate_similarities(spark, pairs, BottomK()) == [
        exact_similarity(*pair) for pair in pairs
    ]


def test_estimates_are_within_three_standard_errors_for_long_texts(spark):
    words = generate_text(random.Random(2), 200_000, 5000).split()
    spans = [(4000, 0, 4000), (4000, 2000, 6000), (2000, 0, 6000), (3000, 3000, 6000)]
    spans += [(200_000, 0, 150_000)]
    pairs = [
        (" ".join(words[:size]), " ".join(words[start:stop]))
        for size, start, stop in spans
    ]
    for actual, pair in zip(
        estimate_similarities(spark, pairs, BottomK(k=400)), pairs, strict=True
    ):
        assert actual[:2] == pytest.approx(
            exact_similarity(*pair)[:2], abs=3 * 0.5 / 20
        )
        assert actual[2] == pytest.approx(exact_similarity(*pair)[2], rel=3 / 20)


def test_containment_in_much_longer_text_can_be_null(spark):
    long_text = generate_text(random.Random(3), 20_000, 5000)
    assert estimate_similarities(
        spark, [("five words not in it", long_text)], BottomK(k=8)
    ) == [(0.0, None, 1)]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    bottom_k = BottomK(k=16)
    words = generate_text(random.Random(4), 1000).split()
    chunks = [("book", " ".join(words[i : i + 104])) for i in range(0, 1000, 100)]
    edge_cases = [(None, "no key"), ("blank", None), ("blank", "")]

    def create_sketch_df(rows):
        texts_df = create_df(spark, rows, "hash string, text string")
        return texts_df.withColumn("sketch", bottom_k.sketch(F.col("text")))

    expected = values(
        create_sketch_df([("book", " ".join(words)), *edge_cases[:2]]), "hash", "sketch"
    )
    merged_df = bottom_k.merge_by(
        create_sketch_df([*chunks, *chunks, ("book", ""), *edge_cases]), ["hash"]
    )
    assert values(merged_df, "hash", "sketch") == expected
    pairwise_merge = F.aggregate(
        F.collect_list("sketch"), F.array().cast("array<bigint>"), bottom_k.merge
    )
    assert (
        create_sketch_df(chunks).agg(pairwise_merge).first()[0]
        == dict(expected)["book"]
    )
    assert bottom_k.merge_by(create_sketch_df([]), ["hash"]).isEmpty()


def test_sketch_round_trips_through_hex(spark):
    texts_df = create_df(
        spark,
        [(text,) for text in [*EDGE_CASE_TEXTS, generate_text(random.Random(5), 900)]],
        "t string",
    )
    sketch = BottomK().sketch(F.col("t"))
    assert all(
        original == decoded
        for original, decoded in texts_df.select(
            sketch, from_hex(to_hex(sketch))
        ).collect()
    )
