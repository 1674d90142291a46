"""Filter URLs by the likelihood ratio of two character-level language models.

Allow and block rules classify the URLs they match, which become labelled examples. One
variable-order Markov model is fitted to the accepted examples and another to the rejected ones.
Unmatched URLs are scored by their log-likelihood ratio per character, which a logistic curve,
fitted on held-out examples, converts to a rejection probability.

The most frequent n-grams are broadcast. Each remaining n-gram adds a fixed weight to the log
likelihood wherever it occurs, so those stay in a table and are applied with one join and one sum.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import scratch_tables, stored
from chartlab.llm import bloom
from chartlab.llm.expressions import digest
from chartlab.llm.hashing import mix
from chartlab.llm.ngrams import COUNTS_SCHEMA, Ngrams
from chartlab.llm.ragged import Ragged, rebatch_by_text_bytes
from chartlab.operators.skew import lookup_join_stored

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ACCEPTED, _REJECTED = 0, 1
# Assumed alphabet size for spreading the lowest order's escape mass over unseen characters.
ALPHABET_SIZE = 256
_HOLDOUT_MODULUS = 5
_BINS_PER_NAT = 200
_BATCH_BYTES = 2**20
_TERMS_SCHEMA = "digest struct<high: bigint, low: bigint>, gram bigint, factor double"


class Rule(NamedTuple):
    """A URL rule whose `verdict` is allow or block. It matches paths that start with `path`, on
    `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


class MarkovModels(NamedTuple):
    """Discounted probabilities of frequent n-grams and escape probabilities of their contexts.

    `shares` and `escapes` are indexed by hash. If the models have more n-grams, `rest`
    (gram, weight) holds those and their contexts.
    """

    order: int
    shares: pd.Series
    escapes: pd.Series
    rest: DataFrame | None = None


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 6,
    min_count: int = 2,
    max_grams: int = 500_000,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Assign each row of `pages` (page_id, url) a `verdict` of allow or block.

    The longest matching `rule` decides, and block wins ties. If no rule matches, a URL is blocked
    when its `block_probability` exceeds `block_threshold`. The result also has `host`, `path` and
    the per-character `log_ratio`, which is positive for URLs that resemble the rejected examples.
    See `fit_models` for the other parameters.

    Host and path are empty for a URL that is null or lacks "://". If the examples have only one
    class, unmatched URLs get that class's verdict; with no examples they are allowed. Duplicate
    rows each get a result but count as one example. Other columns are ignored.
    """
    labelled = apply_rules(pages.select("page_id", "url"), rules)
    labelled = labelled.withColumn(
        "text", F.lower(F.make_valid_utf8(F.coalesce("url", F.lit(""))))
    )
    examples = labelled.where("rule IS NOT NULL").selectExpr(
        "text", "verdict = 'block' AS rejected"
    )
    examples = stored(examples.distinct(), "url-examples")
    is_holdout = F.pmod(F.xxhash64("text"), _HOLDOUT_MODULUS) == 0
    # Calibration needs both classes. If the holdout lacks one, train and calibrate on all examples.
    if examples.where(is_holdout).select("rejected").distinct().count() == 2:
        training = examples.where(~is_holdout)
        calibration = examples.where(is_holdout)
    else:
        training = calibration = examples

    models = fit_models(training, order, min_count, max_grams)
    broadcast_models = pages.sparkSession.sparkContext.broadcast(
        tuple(models._replace(rest=None))
    )

    def with_log_ratio(df: DataFrame) -> DataFrame:
        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
                ratios = compute_log_ratios(
                    batch["text"], MarkovModels(*broadcast_models.value)
                )
                yield batch.append_column("log_ratio", pa.array(ratios))

        df = _with_rest_ratio(df, models)
        scored = df.mapInArrow(score_batches, f"{df.schema.toDDL()}, log_ratio double")
        return scored.withColumn("log_ratio", F.col("log_ratio") + F.col("rest_ratio"))

    slope, intercept = _calibrate(with_log_ratio(calibration))
    probability = 1 / (1 + F.exp(-(slope * F.col("log_ratio") + intercept)))
    predicted = F.when(probability > block_threshold, "block").otherwise("allow")
    return with_log_ratio(labelled.drop("url")).select(
        *("page_id", "host", "path", "rule"),
        F.coalesce("verdict", predicted).alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `host` and `path` of `url`, and the longest matching `rule` with its `verdict`."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be allow or block")
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)

    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        is_match = host_matches & F.col("path").startswith(rule.path)
        return F.when(is_match, F.lit([rule.host + rule.path, rule.verdict]))

    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    best_match = F.coalesce(
        *map(match_rule, sorted_rules), F.lit(None).cast("array<string>")
    )
    parsed = pages.withColumns({"host": host, "path": path})
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def fit_models(
    examples: DataFrame, order: int, min_count: int, max_grams: int
) -> MarkovModels:
    """Fit Witten-Bell models to `text`, one for `rejected` examples and one for accepted ones.

    All examples are counted. The models are variable-order: n-grams of up to `order` characters
    are kept if they occur at least `min_count` times, and pruned mass backs off to shorter
    contexts. The `max_grams` most frequent are collected to the driver and the rest stay in a
    table, so `max_grams` bounds memory use without affecting results.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            yield Ngrams(
                _hash_characters(batch["text"]), order, batch["model"].to_numpy()
            ).counts()

    model = F.when(F.col("rejected"), _REJECTED).otherwise(_ACCEPTED)
    partial_counts = examples.select("text", model.alias("model")).mapInArrow(
        count_ngrams, COUNTS_SCHEMA
    )
    grams = partial_counts.groupBy("gram", "context", "suffix", "n").agg(
        F.sum("count").alias("count")
    )
    grams = stored(grams, "url-ngrams")
    meets_min_count = F.col("count") >= min_count
    mass = F.sum("count") + F.count("*")
    escape = 1 - F.sum(F.when(meets_min_count, F.col("count"))) / mass
    contexts = grams.groupBy("context").agg(mass.alias("mass"), escape.alias("escape"))
    model_grams = grams.where(meets_min_count).join(contexts.dropna(), "context")
    model_grams = stored(
        model_grams.withColumn("share", F.expr("count / mass")).drop("mass"),
        "url-models",
    )

    # This ordering puts each n-gram after its suffix, whose probability it depends on.
    top_grams = model_grams.orderBy(F.desc("count"), "n", "gram").limit(max_grams)
    top_grams = stored(
        top_grams.select("gram", "share", "context", "escape"), "frequent-ngrams"
    )
    root_contexts = model_grams.where("n = 1").select("context", "escape")
    top_contexts = top_grams.select("context", "escape").union(root_contexts).distinct()
    shares = _as_series(top_grams, "gram", "share")
    escapes = _as_series(top_contexts, "context", "escape")
    rest = (
        _compute_rest_weights(model_grams, top_grams, top_contexts, order)
        if model_grams.count() > max_grams
        else None
    )
    return MarkovModels(order, shares, escapes, rest)


def compute_log_ratios(texts: pa.Array, models: MarkovModels) -> np.ndarray:
    """Return each text's rejected-to-accepted log-likelihood ratio per character.

    The end marker counts as a character. The contribution of `models.rest` is not included.
    """
    characters = _hash_characters(texts)

    def compute_log_likelihoods(model: int) -> np.ndarray:
        ngrams = Ngrams(characters, models.order, model)
        probs = np.full(len(ngrams.places), 1 / ALPHABET_SIZE)
        for n in ngrams.orders:
            positions = ngrams.predicted(n)
            share = models.shares.reindex(ngrams.hashes[n][positions], fill_value=0.0)
            escape = models.escapes.reindex(
                ngrams.hashes[n - 1][positions - 1], fill_value=1.0
            )
            probs[positions] = share.to_numpy() + escape.to_numpy() * probs[positions]
        return ngrams.sums(np.log(probs)) / ngrams.n_predicted

    return compute_log_likelihoods(_REJECTED) - compute_log_likelihoods(_ACCEPTED)


def _as_series(df: DataFrame, key: str, value: str) -> pd.Series:
    return (
        df.select(key, value).toArrow().to_pandas().set_index(key)[value].sort_index()
    )


def _compute_rest_weights(
    model_grams: DataFrame, top_grams: DataFrame, top_contexts: DataFrame, order: int
) -> DataFrame:
    """Compute log-likelihood weights for entries not in `top_grams` or `top_contexts`."""
    contexts = (
        model_grams.select("context", "escape")
        .distinct()
        .join(top_contexts, "context", "left_anti")
    )
    terms = contexts.selectExpr("context AS gram", "ln(escape) AS weight")
    weight_expr = "log1p(share / (escape * lower)) AS weight"
    prob_expr = "share + escape * lower AS chance"
    with scratch_tables(model_grams.sparkSession, "url-ngram-levels") as store:
        grams = model_grams.where("n = 1").withColumn("lower", F.lit(1 / ALPHABET_SIZE))
        for n in range(1, order + 1):
            level = store(grams.selectExpr("gram", weight_expr, prob_expr))
            terms = terms.union(
                level.drop("chance").join(top_grams, "gram", "left_anti")
            )
            suffix_probs = level.selectExpr("gram AS suffix", "chance AS lower")
            grams = model_grams.where(F.col("n") == n + 1).join(suffix_probs, "suffix")
        return stored(
            terms.groupBy("gram").agg(F.sum("weight").alias("weight")), "url-weights"
        )


def _with_rest_ratio(df: DataFrame, models: MarkovModels) -> DataFrame:
    """Add `rest_ratio`, the contribution of `models.rest` to the log ratio of `text`."""
    if models.rest is None:
        return df.withColumn("rest_ratio", F.lit(0.0))
    bloom_filter = df.sparkSession.sparkContext.broadcast(
        bloom.build(models.rest.select("gram"))
    )
    order = models.order

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            characters = _hash_characters(batch["text"])
            for model, sign in ((_REJECTED, 1), (_ACCEPTED, -1)):
                ngrams = Ngrams(characters, order, model)
                for n in ngrams.orders:
                    ends = ngrams.ends(n)
                    ends = ends[
                        bloom.might_contain(bloom_filter.value, ngrams.hashes[n][ends])
                    ]
                    row_indices = ngrams.owners[ends]
                    yield pa.record_batch(
                        {
                            "digest": batch["digest"].take(row_indices),
                            "gram": ngrams.hashes[n][ends],
                            "factor": sign / ngrams.n_predicted[row_indices],
                        }
                    )

    df = df.withColumn("digest", digest(F.col("text")))
    candidates = (
        df.select("digest", "text").distinct().mapInArrow(extract_terms, _TERMS_SCHEMA)
    )
    matches = candidates.join(models.rest, "gram").groupBy("digest")
    sums = stored(
        matches.agg(F.expr("sum(factor * weight) AS rest_ratio")), "url-rest-ratios"
    )
    return (
        lookup_join_stored(df, sums, ["digest"], "left")
        .drop("digest")
        .fillna({"rest_ratio": 0.0})
    )


def _hash_characters(texts: pa.Array) -> Ragged:
    concatenated = Ragged.of_bytes(texts).values.tobytes().decode()
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    return Ragged.of_sizes(
        mix(code_points), pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def _calibrate(scored: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling from `log_ratio` to `rejected` on a histogram of all rows."""
    ratio = (F.round(F.col("log_ratio") * _BINS_PER_NAT) / _BINS_PER_NAT).alias("ratio")
    bins = scored.groupBy(ratio, "rejected").count().toArrow().to_pandas()
    counts = bins["count"].to_numpy()
    rejected = bins["rejected"].to_numpy(bool)
    n_rejected = counts[rejected].sum()
    n_accepted = counts[~rejected].sum()
    prior = float(np.log((n_rejected + 1) / (n_accepted + 1)))
    if not n_rejected or not n_accepted:
        return 0.0, prior
    # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    targets = np.where(
        rejected, (n_rejected + 1) / (n_rejected + 2), 1 / (n_accepted + 2)
    )
    features = np.column_stack([bins["ratio"], np.ones(len(bins))])

    def log_loss(coefs: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    coefs = np.array([0.0, prior])
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.pinv(hessian) @ (features.T @ (counts * (targets - probs)))
        coefs = min(
            (coefs + step / 2**halvings for halvings in range(10)), key=log_loss
        )
    return float(coefs[0]), float(coefs[1])
