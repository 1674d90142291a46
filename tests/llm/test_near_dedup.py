"""Tests for MinHash signatures, and for near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from chartlab.llm import queries
from chartlab.llm.hashing import mix
from chartlab.llm.minhash import Banding, signatures
from chartlab.llm.near_dedup import group_near_duplicates
from chartlab.llm.ragged import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    lower_ascii,
    generate_text,
    sample_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import values

COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def brute_force_components(texts, width, percent):
    shingles = {
        doc_id: {
            tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
        }
        - {()}
        for doc_id, words in (
            (i, words_of(lower_ascii(text))) for i, text in texts.items()
        )
    }
    links = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    roots = components(shingles, links)
    return sorted((i, len(shingles[i]), roots[i], roots[i] == i) for i in shingles)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_signature_match_rate_approximates_jaccard_similarity(size):
    hashes = mix(np.arange(200 * 4 * size // 3)).reshape(200, -1)
    sizes = np.full(200, size)
    signatures_a, signatures_b = (
        signatures(Ragged.of_sizes(np.sort(subset).ravel(), sizes), 128)
        for subset in (hashes[:, :size], hashes[:, -size:])
    )
    assert (signatures_a == signatures_b).mean() == pytest.approx(0.5, abs=0.02)
    assert np.isin(signatures_a[0], hashes[0]).all()


@pytest.mark.parametrize("similarity", [0.1, 0.5, 0.8, 0.85, 1.0])
def test_banding_has_low_false_negative_rate_at_threshold(similarity):
    n_bands, n_rows = Banding.for_similarity(similarity)
    assert (1 - similarity**n_rows) ** n_bands <= 1e-5


def test_matches_brute_force_on_duplicates_chains_and_edge_cases(spark, as_if_huge):
    rng = random.Random(1)
    chain = [generate_text(rng, 100, 5000)]
    while len(chain) < 8:
        chain.append(apply_random_edits(rng, chain[-1], 2))
    rng.shuffle(chain)
    repeated_text, shared_prefix, long_text = (
        generate_text(rng, n, 5000) for n in (150, 80, 100_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        long_text,
        apply_random_edits(rng, long_text, 500),
        *[repeated_text.upper()] * 30,
    ]
    texts += [apply_random_edits(rng, repeated_text, 1) for _ in range(30)]
    texts += [f"{shared_prefix} {generate_text(rng, 15, 5000)}" for _ in range(20)]
    docs_df = with_clashing_columns(
        documents(spark, texts, (None, repeated_text), (30, texts[30]))
    )
    actual = values(group_near_duplicates(docs_df), *COLUMNS)
    assert actual == brute_force_components(dict(enumerate(texts)), 5, 80)


def test_finds_links_when_bucket_center_matches_no_member(spark):
    rng = random.Random(2)
    shared_prefix = generate_text(rng, 200, 5000)
    suffixes = [generate_text(rng, 45, 50_000) for _ in range(25)]
    # With one bin per band, the first text is the center of nearly every LSH bucket.
    texts = [
        shared_prefix,
        *(
            f"{shared_prefix} {suffix} {end}"
            for suffix in suffixes
            for end in ("a", "b")
        ),
    ]
    result_df = group_near_duplicates(
        documents(spark, texts), 3, 85, Banding(n_bands=2, n_rows=1)
    )
    expected = brute_force_components(dict(enumerate(texts)), 3, 85)
    assert (
        values(result_df, *COLUMNS) == expected
        and sum(kept for *_, kept in expected) == 26
    )


def test_threshold_is_inclusive_and_ids_are_deduplicated(spark):
    words = [f"w{n}" for n in range(20)]
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    result_df = group_near_duplicates(
        documents(spark, texts, (3, "x"), (3, "y")), width=1, percent=85
    )
    assert values(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_groups_match_brute_force(spark, samples):
    texts = {row["doc_id"]: row["text"] for row in sample_rows(samples, "documents")}
    result_df = queries.minhash_near_dedup(spark, str(samples / "sf0.001"))
    assert values(result_df, *COLUMNS) == brute_force_components(texts, 3, 85)
