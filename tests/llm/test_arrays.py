"""Tests for the NumPy helpers that run inside Spark tasks."""

from itertools import batched

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlab.llm import bloom
from chartlab.llm.hashing import mix, build_shingle_sets, hash_words
from chartlab.llm.ragged import rebatch_by_text_bytes
from tests.llm.corpus import words_of

texts = st.lists(st.none() | st.text("aaab \n\t\x00é\u00a0🎵", max_size=60), max_size=8)
many_cases = settings(max_examples=200, deadline=None, database=None)


@many_cases
@given(texts)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in words_of(text)]
    assert hashes.sizes.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(hash_words(pa.array(words)).values)) == 100


@many_cases
@given(texts, st.integers(1, 4))
def test_hashed_shingle_overlap_matches_word_shingle_overlap(texts, width):
    actual = (
        build_shingle_sets(hash_words(pa.array(texts, pa.string())), width)
        .to_arrow()
        .to_pylist()
    )
    expected = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in map(words_of, texts)
    ]
    assert all(shingles == sorted(set(shingles)) for shingles in actual)
    overlaps = [
        [len({*a} & {*b}) for a in sets for b in sets] for sets in (actual, expected)
    ]
    assert overlaps[0] == overlaps[1]


@many_cases
@given(
    st.lists(st.integers(0, 900), max_size=30), st.integers(1, 7), st.integers(1, 3000)
)
def test_rebatching_is_independent_of_input_batch_size(sizes, n_rows, n_bytes):
    def rebatch(n_rows):
        input_batches = (
            pa.record_batch({"text": ["x" * n for n in chunk]})
            for chunk in batched(sizes, n_rows)
        )
        return [
            list(map(len, batch["text"].to_pylist()))
            for batch in rebatch_by_text_bytes(input_batches, n_bytes)
        ]

    assert rebatch(n_rows) == rebatch(100)
    assert sum(rebatch(n_rows), []) == sizes
    assert all(batch and sum(batch[:-1]) < n_bytes for batch in rebatch(n_rows))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members, non_members = np.split(mix(np.arange(40_000)), 2)
    bloom_filter = bloom.build(spark.createDataFrame(pa.table({"hash": members})))
    assert bloom.might_contain(bloom_filter, members).all()
    assert bloom.might_contain(bloom_filter, non_members).mean() < 0.01
