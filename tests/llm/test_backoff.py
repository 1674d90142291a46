"""Tests for Stupid Backoff scoring against a pure-Python reference implementation."""

import math
import random
from collections import Counter

import pytest

from chartlab.llm import queries
from chartlab.llm.backoff import compute_stupid_backoff_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_dicts


def count_ngrams(texts, order):
    return Counter(
        tokens[start:end]
        for tokens in ((0, *words_of(text), 1) for text in texts)
        for end in range(1, len(tokens) + 1)
        for start in range(max(end - order, 0), end + (end > 1))
    )


def scored(doc_id, text, counts, order, leave_own_out):
    held_out_counts = count_ngrams([text] * leave_own_out, order)

    def count(ngram):
        return counts[ngram] - held_out_counts[ngram]

    def score(ngram):
        if len(ngram) == 1:
            return (count(ngram) or 0.4) / max(count(()), 1)
        return (
            count(ngram) / count(ngram[:-1]) if count(ngram) else 0.4 * score(ngram[1:])
        )

    tokens = (0, *words_of(text), 1)
    ngrams = [tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1)]
    total = sum(math.log10(score(ngram)) for ngram in ngrams)
    return dict(
        doc_id=doc_id,
        n_tokens=len(ngrams),
        n_backoffs=sum(len(ngram) > 1 and not count(ngram) for ngram in ngrams),
        n_unseen=sum(not count(ngram[-1:]) for ngram in ngrams),
        log10_score=total,
        mean_log10_score=total / len(ngrams),
    )


def score_leave_one_out(rows, order):
    counts = count_ngrams([text for _, text in rows], order)
    return [scored(*row, counts, order, leave_own_out=True) for row in rows]


@pytest.mark.parametrize("order, n_passes, block_bytes", [(1, 1, 1), (4, 2, 3000)])
def test_leave_one_out_scores_match_reference(spark, order, n_passes, block_bytes):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 70, 40) for _ in range(30)),
        generate_text(rng, 50_000),
    ]
    extra_rows = [
        (20, texts[20]),
        (20, "same id"),
        (None, "w1 w2 w1"),
        *[(99, "hot hot")] * 20,
    ]
    docs = with_clashing_columns(documents(spark, texts, *extra_rows))
    actual = compute_stupid_backoff_scores(
        docs, order=order, n_passes=n_passes, block_bytes=block_bytes
    )
    assert_same_rows(
        collect_dicts(actual),
        score_leave_one_out([*enumerate(texts), *extra_rows], order),
    )


def test_scores_documents_against_separate_corpus(spark):
    rng = random.Random(2)
    corpus, texts = (
        [generate_text(rng, 50, 30) for _ in range(n)] + EDGE_CASE_TEXTS[:n]
        for n in (30, 5)
    )
    actual = compute_stupid_backoff_scores(
        documents(spark, texts), documents(spark, corpus), n_passes=1
    )
    counts = count_ngrams(corpus, 3)
    assert_same_rows(
        collect_dicts(actual),
        [scored(*row, counts, 3, False) for row in enumerate(texts)],
    )


@pytest.mark.parametrize("texts", [[], ["all alone"]])
def test_handles_empty_and_single_document_corpora(spark, texts):
    actual = compute_stupid_backoff_scores(documents(spark, texts))
    assert_same_rows(collect_dicts(actual), score_leave_one_out([*enumerate(texts)], 3))


def test_lm_scoring_matches_trigram_reference_on_sample_data(spark, samples):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows(samples, "documents")]
    actual = queries.lm_scoring(spark, str(samples / "sf0.001"))
    assert_same_rows(collect_dicts(actual), score_leave_one_out(rows, 3))
