"""Tests that the language models stay exact at low CPU cost. All text is synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartlab.llm import compact, kneser_ney
from chartlab.llm.hashing import ascending, find_hash_indices
from chartlab.llm.ragged import Ragged
from chartlab.session import settings
from tests.llm.corpus import generate_text
from tests.llm.test_quality import DOCS_SCHEMA, ReferenceNgramModel
from tests.llm.test_quality_scale import integers, many_cases
from tests.support import create_df, logged_events

collision_prone_integers = integers | st.integers(-20, 20)
counts = st.integers(0, 2**63 - 1) | st.sampled_from(
    [0, 1, 254, 255, 256, 2**15, 2**31]
)


def test_python_task_count_depends_on_data_size_not_partition_count(spark):
    rng = random.Random(1)
    n_cores = spark.sparkContext.defaultParallelism
    docs_df = create_df(
        spark, [(i, generate_text(rng, 20), "en") for i in range(100)], DOCS_SCHEMA
    )
    model = kneser_ney.train(docs_df)
    shuffle_conf = {"spark.sql.shuffle.partitions": str(4 * n_cores)}
    with settings(spark, shuffle_conf), logged_events(
        spark, "StageCompleted"
    ) as events:
        assert (
            kneser_ney.perplexities(docs_df.repartition(4 * n_cores), model).count()
            == 100
        )
    stages = [event["Stage Info"] for event in events]
    n_tasks = [
        stage["Number of Tasks"]
        for stage in stages
        if "InArrow" in str(stage["RDD Info"])
    ]
    assert max(n_tasks) <= n_cores


def test_perplexities_match_reference_for_long_multilingual_texts_with_high_counts(
    spark,
):
    rng = random.Random(2)
    repetitive_texts = [
        " ".join(f"once more and {generate_text(rng, 2, 9)}" for _ in range(5000))
        for _ in "abc"
    ]
    texts = [*repetitive_texts, *(generate_text(rng, 30, 20) for _ in range(6))]
    rows = [(i, text, ("en", "fr")[i % 2]) for i, text in enumerate(texts)]
    model = kneser_ney.train(create_df(spark, rows[:2], DOCS_SCHEMA))
    reference_models = {
        lang: ReferenceNgramModel([text], 3) for _, text, lang in rows[:2]
    }
    expected = {i: reference_models[lang].perplexity(text) for i, text, lang in rows}
    for max_replicated in (0, 50):
        actual = kneser_ney.perplexities(
            create_df(spark, rows, DOCS_SCHEMA).coalesce(1), model, max_replicated
        )
        actual = dict(actual.select("doc_id", "perplexity").collect())
        assert actual == pytest.approx(expected, rel=1e-9)


@many_cases
@given(
    st.sets(collision_prone_integers, max_size=60),
    st.lists(collision_prone_integers, max_size=20),
)
def test_hash_lookup_handles_any_distribution(hashes, extra_keys):
    hashes = sorted(hashes)
    for lookup_keys in (extra_keys + hashes, extra_keys[:1], hashes[-1:]):
        actual = find_hash_indices(
            np.array(lookup_keys, np.int64), np.array(hashes, np.int64)
        )
        assert actual.tolist() == [
            hashes.index(key) if key in hashes else -1 for key in lookup_keys
        ]


@many_cases
@given(st.lists(st.tuples(collision_prone_integers, st.booleans()), max_size=40))
def test_hashes_selected_by_mask_are_sorted_stably(flagged_hashes):
    hashes, mask = np.array(flagged_hashes, np.int64).reshape(-1, 2).T
    expected = sorted(
        (value, i) for i, (value, selected) in enumerate(flagged_hashes) if selected
    )
    assert [*zip(*ascending(hashes, mask > 0))] == expected


@many_cases
@given(st.lists(st.lists(counts, min_size=2, max_size=2), max_size=6), st.data())
def test_reordering_packed_rows_is_lossless(rows, data):
    numbers = Ragged.of_sizes(np.array(rows, np.int64).ravel(), [2 * len(rows)])
    compact_rows = compact.Rows.of(compact.pack_numbers(numbers), 2)
    indices = data.draw(st.lists(st.integers(-1, 2 * len(rows) - 1), max_size=8))
    selected_rows = compact_rows.followed_by(compact_rows).take(
        np.array(indices, np.int64)
    )
    expected = [[*rows, *rows, [0, 0]][i] for i in indices]
    assert selected_rows.unpack().tolist() == expected
    packed = selected_rows.pack(np.arange(len(indices) + 1))
    assert compact.unpack_numbers(packed).to_arrow().to_pylist() == expected
