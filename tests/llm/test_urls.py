"""Tests for URL rules, character n-gram models and calibration. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from chartlab.llm import queries, urls
from chartlab.llm.urls import Rule, filter_urls
from tests.llm.corpus import sample_rows, with_clashing_columns
from tests.support import collect_dicts, create_df, values

PAGES_SCHEMA = "page_id bigint, url string"


def mean_log_likelihood(text, examples, order, min_count):
    next_char_counts = defaultdict(Counter)
    for padded in (f"^{example}$" for example in examples):
        for i in range(1, len(padded)):
            for start in range(max(i - order + 1, 0), i + 1):
                next_char_counts[padded[start:i]][padded[i]] += 1

    def smoothed_prob(context, character):
        backoff_prob = (
            smoothed_prob(context[1:], character) if context else 1 / urls.ALPHABET_SIZE
        )
        counts = next_char_counts[context]
        normalizer = counts.total() + len(counts)
        probs = {
            char: count / normalizer
            for char, count in counts.items()
            if count >= min_count
        }
        return probs.get(character, 0) + (1 - sum(probs.values())) * backoff_prob

    padded = f"^{text}$"
    ngrams = [
        (padded[max(i - order + 1, 0) : i], padded[i]) for i in range(1, len(padded))
    ]
    return sum(math.log(smoothed_prob(*ngram)) for ngram in ngrams) / len(ngrams)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.COM/en/x?q#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://b.www.example.com/en/": (
            "b.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "://net/fr/\n1#/es/": ("net", "/fr/\n1", "net/fr/", "block"),
        "http://a.com?next=http://b.net/es/": ("a.com", "", None, None),
        "http://É.com:80/": ("É.com:80", "/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = urls.apply_rules(
        create_df(spark, enumerate(cases), PAGES_SCHEMA), queries.URL_RULES
    )
    assert {url: tuple(rest) for _, url, *rest in result_df.collect()} == cases


def test_log_ratios_match_recursive_reference(spark):
    rng = random.Random(1)
    texts = {
        rejected: [
            "".join(rng.choices(letters, k=rng.randrange(12))) for _ in range(40)
        ]
        for rejected, letters in {True: "aab/é", False: "abb.🎵"}.items()
    }
    rows = [(text, rejected) for rejected in texts for text in texts[rejected]]
    examples_df = create_df(spark, rows, "text string, rejected boolean")
    models = urls.fit_models(examples_df, order=4, min_count=2, max_grams=10_000)
    inputs = ["", "a", "ab/é.🎵", "unseen", *texts[True][:3]]
    expected = [
        mean_log_likelihood(text, texts[True], 4, 2)
        - mean_log_likelihood(text, texts[False], 4, 2)
        for text in inputs
    ]
    assert urls.compute_log_ratios(pa.array(inputs), models) == pytest.approx(expected)
    assert (
        len(urls.fit_models(examples_df, order=4, min_count=2, max_grams=9).shares) == 9
    )


def test_results_are_independent_of_ngram_broadcast_limit(spark, as_if_huge):
    rng = random.Random(3)
    url_specs = (
        [("com", "aabc/")] * 400 + [("net", "abcc/")] * 40 + [("org", "abcé/")] * 60
    )
    texts = [
        f"x://a.{tld}/{''.join(rng.choices(letters, k=15))}"
        for tld, letters in url_specs
    ]
    pages_df = create_df(
        spark, [*enumerate([*texts, None, ""]), *[(None, texts[-1])] * 2], PAGES_SCHEMA
    )
    rules = [Rule("allow", "com"), Rule("block", "net")]
    expected = collect_dicts(filter_urls(pages_df, rules).orderBy("page_id"))
    for max_grams in (1, 300):
        actual = collect_dicts(
            filter_urls(pages_df, rules, max_grams=max_grams).orderBy("page_id")
        )
        assert actual == [pytest.approx(row) for row in expected]


def test_unmatched_urls_get_calibrated_verdicts(spark):
    rng = random.Random(2)
    words = {
        True: ["casino", "pills", "free-win", "bonus"],
        False: ["news", "docs", "wiki", "maps"],
    }

    def make_url(spam, domain):
        site, page = rng.choices(words[spam], k=2)
        return f"http://{site}.{domain}/{page}/{rng.random()}"

    # The rules mislabel about 10% of URLs, and a unigram model cannot tell "ab" from "ba".
    labels = [n % 2 == 0 for n in range(3000)]
    matched_urls = [
        make_url(spam, "ab" if spam != (rng.random() < 0.1) else "ba")
        for spam in labels
    ]
    pages_df = create_df(
        spark,
        enumerate([make_url(spam, "aa") for spam in labels[:400]] + matched_urls),
        PAGES_SCHEMA,
    )
    result = filter_urls(pages_df, [Rule("block", "ab"), Rule("allow", "ba")], order=1)
    result = collect_dicts(result.orderBy("page_id"))
    correct = [
        (row["verdict"] == "block") == spam for row, spam in zip(result[:400], labels)
    ]
    assert sum(correct) >= 0.9 * 400
    for predicted_block in (True, False):
        rows = [
            row
            for row in result[400:]
            if (row["block_probability"] > 0.5) == predicted_block
        ]
        blocked_count = sum(row["verdict"] == "block" for row in rows)
        expected = sum(row["block_probability"] for row in rows)
        assert blocked_count == pytest.approx(expected, abs=0.08 * len(rows))


@pytest.mark.parametrize(
    "rules, verdict", [([], "allow"), ([Rule("block", "net")], "block")]
)
def test_edge_case_rows_get_the_only_available_verdict(spark, rules, verdict):
    long_url = "http://a.org/" + "x" * 300_000
    rows = [(1, None), (2, ""), (None, long_url), *[(3, "http://a.net/")] * 2]
    pages_df = with_clashing_columns(create_df(spark, rows, PAGES_SCHEMA))
    assert values(filter_urls(pages_df, rules), "verdict") == [verdict] * 5


def test_empty_input_returns_empty_result(spark):
    assert filter_urls(create_df(spark, [], PAGES_SCHEMA), queries.URL_RULES).isEmpty()


def test_models_agree_with_rules_on_sample_data(spark, samples):
    rows = collect_dicts(queries.url_filter(spark, str(samples / "sf0.1")))
    assert len(rows) == len(sample_rows(samples, "pages", "sf0.1"))
    matched = [row for row in rows if row["rule"]]
    agrees = [
        (row["block_probability"] > 0.5) == (row["verdict"] == "block")
        for row in matched
    ]
    assert sum(agrees) >= 0.85 * len(matched)
    assert {row["verdict"] for row in rows if not row["rule"]} == {"allow", "block"}
