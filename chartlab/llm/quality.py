"""Classify document quality by perplexity under a language model trained on trusted text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import scratch_tables, stored
from chartlab.llm import kneser_ney
from chartlab.llm.hashing import CACHED_TEXT_BYTES, build_shingle_sets, hash_words
from chartlab.llm.minhash import Banding
from chartlab.llm.ragged import Ragged, rebatch_by_text_bytes
from chartlab.llm.stars import find_shared_buckets
from chartlab.operators.skew import lookup_join_stored

_BINS_PER_NAT = 1000
# Below this many tokens, sampling noise in perplexity outweighs real differences between texts.
_SHORT_TEXT_THRESHOLD = 200
# With fewer scores than this, a language's quantiles are too unreliable to reject documents.
_MIN_SCORES = 10
# In nats. Templated documents can make a language's spread unrealistically small.
_MIN_SPREAD = 0.25
# Unrelated texts rarely share shingles of this many words, so they rarely share a bucket.
_SHINGLE_WIDTH = 5
_BANDING = Banding.for_similarity(0.75)
_BATCH_BYTES = 2 * 2**20


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    quantile: float = 0.5,
    margin: float = 5.0,
) -> DataFrame:
    """Classify `docs` (doc_id, text, lang) by Kneser-Ney models trained on `trusted_ids` (doc_id).

    Each language's model is trained on all its trusted documents, so runtime and scratch space
    scale with them. All documents are then scored, and each is `kept` unless its `perplexity`
    exceeds its `cutoff`. In log space, the cutoff is the language's `quantile` plus `margin` times
    the distance from its lower quartile to its median, which is robust while low-quality documents
    are a minority. A margin of 0 rejects a fixed fraction of every language; the default rejects
    only outliers, leaving a clean corpus intact. The margin widens for short texts. Quantiles are
    computed over all documents outside the training set. A group of exact or near duplicates is
    represented by its first member, or excluded if that member resembles a training document.

    Returns one row per id, including `lang` and `n_tokens`. Rows with the same id, including null,
    form one document. Null text is treated as empty, and a null language as a separate language.
    A language with no trusted text has no perplexities, and one with fewer than ten scores has no
    cutoff; in both cases its documents are kept. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", "lang")
    training_ids = stored(trusted_ids.select("doc_id").distinct(), "trusted-ids")
    duplicate_ids = _find_near_duplicates(docs, training_ids)
    training_docs = docs.join(training_ids, "doc_id", "left_semi").dropDuplicates()
    model = kneser_ney.train(training_docs, order)
    scores = stored(kneser_ney.perplexities(docs, model), "perplexities")
    model.counts.files.discard()

    held_out_scores = scores.join(training_ids, "doc_id", "left_anti").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    # Only languages with trusted documents have perplexities, and therefore quantiles.
    with_quantiles = scores.join(
        F.broadcast(_estimate_quantiles(held_out_scores, quantile)), "model", "left"
    )
    margin_scale = F.sqrt(
        F.greatest(_SHORT_TEXT_THRESHOLD / F.col("n_tokens"), F.lit(1.0))
    )
    cutoff = F.exp(F.col("quantile") + margin * margin_scale * F.col("spread"))
    languages = docs.groupBy(F.col("doc_id").alias("id")).agg(
        F.min("lang").alias("lang")
    )
    return with_quantiles.join(
        languages, F.col("doc_id").eqNullSafe(F.col("id"))
    ).select(
        *("doc_id", "lang", "n_tokens", "perplexity"),
        cutoff.alias("cutoff"),
        F.coalesce(F.col("perplexity") <= cutoff, F.lit(True)).alias("kept"),
    )


def _find_near_duplicates(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return the ids that share a MinHash bucket with a lower or trusted id in the same language.

    Candidates are not verified against the full text: less similar duplicates also bias the
    quantiles, and a false positive is only excluded from the quantile estimate.
    """
    with scratch_tables(docs.sparkSession, "quality-buckets") as store:
        members = find_shared_buckets(store(_buckets(docs)), store)
        trusted_buckets = store(
            members.join(trusted_ids, "doc_id", "left_semi").select("bucket").distinct()
        )
        matched_centres = lookup_join_stored(
            members.where("doc_id = centre"), trusted_buckets, ["bucket"], "left_semi"
        )
        duplicates = members.where("doc_id <> centre").unionByName(matched_centres)
        return stored(duplicates.select("doc_id").distinct(), "near-copies")


def _buckets(docs: DataFrame) -> DataFrame:
    """Return the shingle set `size` and LSH `buckets` of each row that has an id and any words."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            shingle_sets = _compute_shingle_sets(batch)
            non_empty = shingle_sets.sizes > 0
            bucket_keys = _BANDING.buckets(
                Ragged.of_sizes(shingle_sets.values, shingle_sets.sizes[non_empty])
            )
            bucket_keys += batch["language"].to_numpy()[non_empty, None]
            buckets = Ragged.of_sizes(
                bucket_keys.ravel(), non_empty * _BANDING.n_bands
            ).to_arrow()
            columns = {
                "doc_id": batch["doc_id"],
                "size": shingle_sets.sizes,
                "buckets": buckets,
            }
            yield pa.record_batch(columns).filter(non_empty)

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "xxhash64(lang) AS language"
    )
    texts = texts.dropna(subset="doc_id")
    return texts.mapInArrow(
        assign_buckets, "doc_id bigint, size bigint, buckets array<bigint>"
    )


def _compute_shingle_sets(batch: pa.RecordBatch) -> Ragged:
    texts = (
        pc.ascii_lower(chunk["text"])
        for chunk in rebatch_by_text_bytes([batch], CACHED_TEXT_BYTES)
    )
    shingle_sets = [
        build_shingle_sets(hash_words(chunk), _SHINGLE_WIDTH) for chunk in texts
    ]
    sizes = np.concatenate([chunk.sizes for chunk in shingle_sets])
    return Ragged.of_sizes(
        np.concatenate([chunk.values for chunk in shingle_sets]), sizes
    )


def _estimate_quantiles(scores: DataFrame, quantile: float) -> DataFrame:
    """Estimate each model's log-perplexity `quantile` and `spread` from a histogram."""
    log_perplexity = F.round(F.log("perplexity"), 9).alias("value")
    distinct_scores = scores.select("model", log_perplexity).dropna().distinct()
    bins = distinct_scores.groupBy(
        "model", (F.floor(F.col("value") * _BINS_PER_NAT) + 1).alias("bin")
    )
    percentiles = F.percentile(
        F.col("bin") / _BINS_PER_NAT, [quantile, 0.25, 0.5], F.col("count")
    )
    model_stats = (
        bins.count()
        .groupBy("model")
        .agg(percentiles.alias("at"), F.sum("count").alias("n"))
    )
    eligible_models = model_stats.where(F.col("n") >= _MIN_SCORES)
    spread_expr = f"greatest(at[2] - at[1], {_MIN_SPREAD}D) AS spread"
    return eligible_models.selectExpr("model", "at[0] AS quantile", spread_expr)
