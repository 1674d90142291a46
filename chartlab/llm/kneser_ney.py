"""Interpolated modified Kneser-Ney word models (Chen and Goodman, "An Empirical Study of
Smoothing Techniques for Language Modeling"), trained and scored using joins.

A model stores counts, which take a fraction of the space of probabilities, plus a few discounts
per language. Texts are joined with the sharded counts of all their n-grams at once, with no
dependent lookups, and the probabilities are then interpolated locally.
"""

import math
from collections import defaultdict
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import stored
from chartlab.llm import ngram_table
from chartlab.llm.hashing import CACHED_VALUES, mix, hash_words
from chartlab.llm.ragged import Ragged, mark_run_starts
from chartlab.llm.token_blocks import Block

# The lowest order is interpolated with a uniform distribution over a vocabulary of this size.
OPEN_VOCABULARY_SIZE = 2**30
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
# Less text than this does not justify the overhead of a separate scoring pass.
_PASS_BYTES = 32 * 2**20
_SCORES_SCHEMA = "doc_id bigint, model bigint, n_tokens bigint, log_prob double"


class LanguageParams(NamedTuple):
    """Smoothing parameters for one language.

    `discounts` holds the discounts per order for counts of 0, 1, 2 and 3+. `total` and `freed`
    are the total count and the discount mass of the empty context.
    """

    discounts: np.ndarray
    total: int
    freed: float


class Model(NamedTuple):
    """N-gram `counts` and the parameters of all `languages`, keyed by language name hash."""

    counts: ngram_table.NgramTable
    languages: dict[int, LanguageParams]


def train(docs: DataFrame, order: int = 3) -> Model:
    """Fit a model for each `lang` on all of its `text`; null is treated as a separate language.

    Tokens are split on ASCII whitespace and keep their case and punctuation. The k-th consecutive
    repetition of a word is a distinct token; otherwise repetitive text would score as fluent.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = docs.selectExpr("bigint(NULL) AS doc_id", "text", "xxhash64(lang) AS model")
    with ngram_table.text_blocks(texts, _tokenize) as blocks:
        counts = ngram_table.count(blocks, order)
        histogram = stored(
            ngram_table.compute_count_histogram(blocks, counts), "count-tallies"
        )
    by_model = defaultdict(lambda: np.zeros((2, order, 6), np.int64))
    for model, n, adjusted_count, *sums in histogram.collect():
        by_model[model][:, n - 1, adjusted_count] = sums
    return Model(
        counts,
        {model: _estimate_language_params(*stats) for model, stats in by_model.items()},
    )


def perplexities(
    docs: DataFrame,
    model: Model,
    max_broadcast_ngrams: int = 2**20,
    max_passes: int = 8,
) -> DataFrame:
    """Compute `perplexity` per `doc_id` over its `n_tokens` (words plus the end-of-text token).

    The `model` output column is the language hash. Perplexity is null for languages not seen in
    training. Null text is treated as empty. Rows with the same id, including a null id, are scored
    as parts of one document.

    Up to `max_broadcast_ngrams` frequent n-grams are broadcast; the rest are shuffled to their
    shard. Documents are processed in up to `max_passes` passes. Each pass rereads `docs` and the
    model, and releases its scratch space for the next. Neither setting affects the results.
    """
    if max_passes < 1:
        raise ValueError("max_passes must be at least 1")
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "xxhash64(lang) AS model"
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_passes = min(math.ceil(n_bytes / _PASS_BYTES), max_passes)
    broadcast_ngrams = ngram_table.broadcast_frequent_ngrams(
        model.counts, max_broadcast_ngrams
    )
    score_fn = partial(_score_block, model.languages)
    pass_scores = []
    for pass_index in range(n_passes):
        pass_texts = texts.where(F.pmod(F.xxhash64("doc_id"), n_passes) == pass_index)
        with ngram_table.text_blocks(
            pass_texts, _tokenize, n_bytes / n_passes
        ) as blocks:
            scores = ngram_table.join(
                blocks, model.counts, broadcast_ngrams, score_fn, _SCORES_SCHEMA
            )
            pass_scores.append(stored(scores, "log-probabilities"))
    scores_by_doc = reduce(DataFrame.unionByName, pass_scores).groupBy("doc_id")
    return scores_by_doc.agg(
        F.min("model").alias("model"),
        F.sum("n_tokens").alias("n_tokens"),
        F.exp(-F.sum("log_prob") / F.sum("n_tokens")).alias("perplexity"),
    )


def _tokenize(texts: pa.Array) -> Ragged:
    words = hash_words(texts)
    repeats = np.flatnonzero(
        ~(mark_run_starts(words.values) | mark_run_starts(words.owners()))
    )
    run_starts = np.flatnonzero(mark_run_starts(repeats - np.arange(len(repeats))))
    words.values[repeats] += (
        Ragged(repeats, np.append(run_starts, len(repeats))).places() + 1
    )
    return Ragged(mix(words.values), words.offsets)


def _estimate_language_params(
    n_grams: np.ndarray, totals: np.ndarray
) -> LanguageParams:
    """Estimate parameters from counts of counts and count totals, by order and adjusted count."""
    discounts = np.array([[0, *_discounts(histogram)] for histogram in n_grams])
    discount_mass = n_grams[0] @ discounts[0].take(range(n_grams.shape[1]), mode="clip")
    return LanguageParams(discounts, totals[0].sum(), discount_mass)


def _discounts(histogram: np.ndarray) -> list[float]:
    """Estimate one order's three discounts from the number of n-grams with counts 1 to 4."""
    if not histogram[1:5].all():
        return FALLBACK_DISCOUNTS
    ratio = histogram[1] / (histogram[1] + 2 * histogram[2])
    estimates = [
        k - (k + 1) * ratio * (histogram[k + 1] / histogram[k]) for k in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _score_block(
    languages: dict[int, LanguageParams],
    block: Block,
    found: list[ngram_table.LookupResult],
) -> pa.Table:
    """Compute the log probability of each text in a block, or null if its language is unknown."""
    offsets = block.texts.offsets
    starts = np.flatnonzero(mark_run_starts(block.models))
    log_probs = np.zeros(offsets[-1])
    has_model = np.zeros(len(block.models), bool)
    for start, stop in pairwise([*starts, len(has_model)]):
        if params := languages.get(int(block.models[start])):
            has_model[start:stop] = True
            chunk_starts = range(offsets[start] + 1, offsets[stop], CACHED_VALUES)
            for chunk_start, chunk_end in pairwise([*chunk_starts, offsets[stop]]):
                counts = [
                    lookup.between(chunk_start - 1, chunk_end) for lookup in found
                ]
                log_probs[chunk_start:chunk_end] = np.log(
                    _interpolate_probabilities(params, counts)
                )
    log_probs[block.openings(1)] = 0
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "model": block.models,
            "n_tokens": block.texts.sizes - 1,
            "log_prob": pa.array(Ragged(log_probs, offsets).sums(), mask=~has_model),
        }
    )


def _interpolate_probabilities(
    params: LanguageParams, counts: list[np.ndarray]
) -> np.ndarray:
    """Interpolate probabilities from the per-order `counts` of consecutive positions.

    The first position only provides context and is not scored.
    """
    # Track the total count and the discount mass of each position's context.
    total = params.total
    discount_mass = params.freed
    prob = 1 / OPEN_VOCABULARY_SIZE
    for discounts, ngram_counts, context_counts in zip(
        params.discounts, counts, [None, *counts]
    ):
        if context_counts is not None:
            total = context_counts[:-1, 1].astype(float)
            discount_mass = sum(
                discounts[k] * context_counts[:-1, k + 1] for k in (1, 2, 3)
            )
        adjusted = ngram_counts[1:, 0].astype(np.intp)
        discounted = adjusted - discounts.take(np.minimum(adjusted, 3))
        prob = np.where(
            total > 0, (discounted + discount_mass * prob) / np.maximum(total, 1), prob
        )
    return prob
