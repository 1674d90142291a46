"""Tests for Kneser-Ney perplexity against a recursive reference, and for the quality classifier."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from chartlab.llm import kneser_ney
from chartlab.llm.quality import classify_quality
from chartlab.llm.tables import load
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    sample_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import collect_dicts, create_df

DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def tokens_of(text):
    runs = groupby(words_of(text))
    return ["<s>", *(token for _, run in runs for token in enumerate(run)), "</s>"]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        raw_counts = Counter(
            tuple(tokens[start:end])
            for tokens in map(tokens_of, texts)
            for end in range(2, len(tokens) + 1)
            for start in range(max(end - order, 0), end)
        )
        continuations = Counter(ngram[1:] for ngram in raw_counts)
        self.followers = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in raw_counts.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == "<s>"
                else continuations[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram)][count] += 1
        self.discounts = {
            n: [0, *self._discounts(histogram)]
            for n, histogram in counts_of_counts.items()
        }

    @staticmethod
    def _discounts(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return discounts
        return kneser_ney.FALLBACK_DISCOUNTS

    def chance(self, context, token):
        backoff_prob = (
            self.chance(context[1:], token)
            if context
            else 1 / kneser_ney.OPEN_VOCABULARY_SIZE
        )
        if context not in self.followers:
            return backoff_prob
        counts = self.followers[context]
        discounts = self.discounts[len(context) + 1]
        count = counts.get(token, 0)
        discount_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, *texts):
        log_probs = [
            math.log(
                self.chance(tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            )
            for tokens in map(tokens_of, texts)
            for i in range(1, len(tokens))
        ]
        return math.exp(-sum(log_probs) / len(log_probs))


@pytest.mark.parametrize("order", [1, 4])
def test_perplexities_match_reference_regardless_of_ngram_replication(spark, order):
    rng = random.Random(order)
    trusted = {"en": [generate_text(rng, 80) for _ in range(40)], None: EDGE_CASE_TEXTS}
    rows = [(0, text, lang) for lang, texts in trusted.items() for text in texts]
    model = kneser_ney.train(create_df(spark, rows, DOCS_SCHEMA), order)
    reference_models = {
        lang: ReferenceNgramModel(texts, order) for lang, texts in trusted.items()
    }
    assert [0, *kneser_ney.FALLBACK_DISCOUNTS] != reference_models["en"].discounts[
        min(order, 2)
    ]

    texts = [
        *EDGE_CASE_TEXTS,
        trusted["en"][0],
        *(generate_text(rng, 60, 400) for _ in range(5)),
    ]
    cases = [(text, lang) for text in texts for lang in ("en", None, "unknown")]
    expected = {
        doc_id: (
            pytest.approx(reference_models[lang].perplexity(text))
            if lang in reference_models
            else None
        )
        for doc_id, (text, lang) in enumerate(cases)
    } | {None: pytest.approx(reference_models["en"].perplexity("w1 w2", "w1 w2", "w3"))}
    rows = [(doc_id, *fields) for doc_id, fields in enumerate(cases)]
    docs_df = create_df(
        spark,
        rows + [(None, text, "en") for text in ("w1 w2", "w1 w2", "w3")],
        DOCS_SCHEMA,
    )
    for max_replicated in (0, 50):
        result_df = kneser_ney.perplexities(docs_df, model, max_replicated)
        assert dict(result_df.select("doc_id", "perplexity").collect()) == expected


def test_predictions_agree_with_held_out_labels(spark, samples):
    labels = sample_rows(samples, "labels", "sf0.01")
    trusted = [(row["doc_id"],) for row in labels[::2] if row["quality"]]
    docs_df = load(spark, str(samples / "sf0.01"), "documents")
    predictions_df = classify_quality(
        docs_df, create_df(spark, trusted, "doc_id bigint")
    )
    kept_by_id = dict(predictions_df.select("doc_id", "kept").collect())
    good_kept, bad_kept = (
        [kept_by_id[r["doc_id"]] for r in labels[1::2] if r["quality"] == q]
        for q in (1, 0)
    )
    assert len(kept_by_id) == docs_df.count()
    assert sum(good_kept) >= 0.99 * len(good_kept) and sum(bad_kept) <= 0.2 * len(
        bad_kept
    )


def test_zero_margin_uses_per_language_quantile_as_cutoff(spark):
    rng = random.Random(5)
    vocab_sizes = {"plain": 20, "rich": 2000}
    rows = [
        (i, generate_text(rng, 100, vocab_sizes[lang]), lang)
        for i, lang in enumerate([*vocab_sizes] * 110)
    ]
    duplicates = [(1000 + i, *rows[-1][1:]) for i in range(150)]
    edge_cases = [
        (2000 + i, text, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 400_000])
    ]
    docs_df = create_df(
        spark,
        [*rows, *duplicates, *edge_cases, rows[50], (None, "no id", "rare")],
        DOCS_SCHEMA,
    )
    trusted_df = create_df(
        spark, [(i,) for i in [*range(20), 0, None, 9999]], "doc_id bigint"
    )
    actual = collect_dicts(
        classify_quality(
            with_clashing_columns(docs_df), trusted_df, quantile=0.8, margin=0
        )
    )
    kept_by_id = {row["doc_id"]: row["kept"] for row in actual}
    assert len(actual) == len(kept_by_id) == len(rows + duplicates + edge_cases) + 1
    for first_id in (20, 21):
        assert sum(kept_by_id[i] for i in range(first_id, 220, 2)) == pytest.approx(
            80, abs=1
        )
    unscored = [row for row in actual if row["lang"] not in vocab_sizes]
    assert all(row["kept"] and row["perplexity"] is None for row in unscored)
    assert max(row["n_tokens"] for row in actual) == 400_001


def test_near_duplicate_cluster_does_not_shift_cutoff(spark):
    rng = random.Random(7)
    clean_texts = [generate_text(rng, 200) for _ in range(130)]
    # The low-quality texts and near-duplicates are synthetic test data.
    low_quality_texts = [
        " ".join(f"x{rng.random()}" for _ in range(200)) for _ in range(10)
    ]

    def generate_near_duplicates(text, n):
        for _ in range(n):
            words = text.split()
            for i in rng.sample(range(len(words)), 4):
                words[i] = f"w{rng.randrange(1, 300)}"
            yield " ".join(words)

    clusters = {
        "none": [],
        "fifth": [*generate_near_duplicates(clean_texts[0], 25)],
        "third": [*generate_near_duplicates(clean_texts[0], 50)],
        "over half": [*generate_near_duplicates(clean_texts[0], 150)],
        "nearly all": [*generate_near_duplicates(clean_texts[0], 2000)],
        "junk": [*generate_near_duplicates(low_quality_texts[0], 150)],
    }
    texts = [
        (text, lang)
        for lang, cluster in clusters.items()
        for text in cluster + clean_texts + low_quality_texts
    ]
    rows = [(i, *fields) for i, fields in enumerate(texts)]
    trusted_df = create_df(
        spark,
        [(i,) for i, text, _ in rows if text in clean_texts[:40]],
        "doc_id bigint",
    )
    actual = collect_dicts(
        classify_quality(create_df(spark, rows, DOCS_SCHEMA), trusted_df).orderBy(
            "doc_id"
        )
    )
    cutoffs = {row["lang"]: math.log(row["cutoff"]) for row in actual}
    assert cutoffs == pytest.approx(dict.fromkeys(clusters, cutoffs["none"]), abs=0.01)
    expected_rejected = {*low_quality_texts, *clusters["junk"]}
    assert [row["kept"] for row in actual] == [
        text not in expected_rejected for text, _ in texts
    ]


def test_model_trains_on_all_trusted_documents(spark):
    rng = random.Random(11)
    texts = [f"{generate_text(rng, 4)} only{i}" for i in range(4520)]
    docs_df = create_df(
        spark, [(i, text, "en") for i, text in enumerate(texts)], DOCS_SCHEMA
    )
    actual = collect_dicts(
        classify_quality(docs_df, docs_df.where("doc_id < 4500")).orderBy("doc_id")
    )
    reference_model = ReferenceNgramModel(texts[:4500], 3)
    expected = [reference_model.perplexity(text) for text in texts[::10]]
    assert [row["perplexity"] for row in actual[::10]] == pytest.approx(expected)


def test_empty_corpus_returns_no_predictions(spark):
    empty_df = create_df(spark, [], DOCS_SCHEMA)
    assert classify_quality(empty_df, empty_df).isEmpty()
