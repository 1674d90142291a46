"""License notice detection using an exact set-similarity join of text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words. The
join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection": words are
sorted by ascending corpus frequency, and prefix, length and positional filters prune the candidate
pairs before verification, with no false negatives. No text is shuffled.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import stored
from chartlab.llm.expressions import literal_table
from chartlab.llm.license_texts import PHRASES, TEMPLATES, Template
from chartlab.operators.columns import bind_once

# Matches a word in lowercased text: digits, a-z and any non-ASCII character.
_WORD = "[a-z0-9\x80-\U0010ffff]+"
# Split on newlines only after a sentence or before a blank line, so wrapped notices stay intact.
_BLOCK_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))"
# Capped because template words are embedded in the query plan and their index is broadcast.
_MAX_TEMPLATE_WORDS = 200_000


def detect_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    percent: int = 90,
) -> DataFrame:
    """Detect the licenses mentioned or quoted in each row of `docs` (doc_id, text).

    `n_base` counts occurrences of `phrases` as consecutive words, and `base_labels` lists their
    labels. `first_word` and `last_word` are the zero-based start positions of the first and last
    occurrence among the `n_words` words, or null if there are none. `labels` adds the labels from
    `find_template_matches`, except for matches whose shared words are all covered by one better
    match in the same block and family. Both label columns are sorted and comma-separated. `score`
    is the highest containment of any match, or 0.

    Matching is case-insensitive, and null text is treated as empty. Every row gets a result, even
    with a null or duplicate id; rows with the same id share their template matches. Other columns
    are ignored.
    """
    # Block indices repeat across rows with the same id, so also group by word ranks.
    grouped = _match_templates(docs, templates, percent).groupBy(
        "doc_id", "block", "ranks", "family"
    )
    grouped = grouped.agg(
        F.collect_set(F.struct("containment", "shared", "label")).alias("matches")
    )
    notices = grouped.select(
        "doc_id", F.explode(_drop_subsumed_matches(F.col("matches"))).alias("match")
    )
    doc_notices = notices.groupBy(F.col("doc_id").alias("quoting")).agg(
        F.collect_set("match.label").alias("quoted"),
        F.max("match.containment").alias("score"),
    )
    mentions = bind_once(
        _tokenize(F.col("text")), lambda words: _find_mentions(words, phrases)
    )
    doc_mentions = docs.select("doc_id", F.inline(F.array(mentions)))
    return doc_mentions.join(
        doc_notices, F.col("doc_id").eqNullSafe(F.col("quoting")), "left"
    ).select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        _join_labels(F.col("places.label")).alias("base_labels"),
        _join_labels(F.concat("places.label", F.coalesce("quoted", F.array()))).alias(
            "labels"
        ),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def find_template_matches(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, percent: int = 90
) -> DataFrame:
    """Find (block, template) pairs where the block has at least `percent` of the template's words.

    Output columns are `doc_id`, `block` (zero-based), `template` (index into `templates`), `label`,
    `family`, `overlap` (number of shared words) and `containment`. Duplicate rows yield one match.
    """
    return _match_templates(docs, templates, percent).drop("ranks", "shared")


def _match_templates(
    docs: DataFrame, templates: Sequence[Template], percent: int
) -> DataFrame:
    """Find template matches, including the block's word `ranks` and the `shared` word ranks."""
    word_sets = [
        set(re.findall(_WORD, template.text.lower())) for template in templates
    ]
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    if (
        not word_sets
        or not all(word_sets)
        or sum(map(len, word_sets)) > _MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need words, and at most {_MAX_TEMPLATE_WORDS} in all"
        )
    min_overlaps = [-(-percent * len(words) // 100) for words in word_sets]
    vocabulary = sorted(set().union(*word_sets))
    blocks = stored(
        _extract_blocks(docs, vocabulary, min(min_overlaps)), "license-blocks"
    )

    rarest_first = _sort_by_frequency(blocks, vocabulary)
    rank_by_word = {word: rank for rank, word in enumerate(rarest_first)}
    template_ranks = [sorted(map(rank_by_word.get, words)) for words in word_sets]
    # Fewer than `n` words follow the prefix, so every match must include a prefix word.
    prefixes = [
        ranks[: len(ranks) - n + 1] for ranks, n in zip(template_ranks, min_overlaps)
    ]
    prefix_index = literal_table(
        docs.sparkSession,
        [
            (rank, i, min_overlaps[i], len(template_ranks[i]) - position - 1)
            for i, prefix in enumerate(prefixes)
            for position, rank in enumerate(prefix)
        ],
        "word bigint, template int, needed int, template_rest int",
    )
    template_lookup = literal_table(
        docs.sparkSession,
        [
            (i, template.label, template.family, template_ranks[i])
            for i, template in enumerate(templates)
        ],
        "template int, label string, family string, template_ranks array<bigint>",
    )

    prefix_words = sorted(
        {rarest_first[rank] for prefix in prefixes for rank in prefix}
    )
    probe_blocks = blocks.where(F.exists("words", lambda word: word.isin(prefix_words)))
    # Put frequent words first to keep most linear searches short.
    common_first = F.lit(rarest_first[::-1])
    ranks = F.transform(
        "words", lambda word: len(rank_by_word) - F.array_position(common_first, word)
    )
    probe_blocks = probe_blocks.select(
        "doc_id", "block", F.sort_array(ranks).alias("ranks")
    )
    shared = F.array_intersect("ranks", "template_ranks")
    overlap = F.size(shared)
    candidates = _find_candidate_pairs(probe_blocks, prefix_index).join(
        F.broadcast(template_lookup), "template"
    )
    return candidates.where(overlap >= F.col("needed")).select(
        *("doc_id", "block", "template", "label", "family", "ranks"),
        shared.alias("shared"),
        overlap.alias("overlap"),
        (overlap / F.size("template_ranks")).alias("containment"),
    )


def _drop_subsumed_matches(matches: Column) -> Column:
    """Drop `matches` whose shared words are a subset of a better match's shared words."""

    def sort_key(match: Column) -> Column:
        return F.struct(
            match["containment"].alias("first"), F.size(match["shared"]).alias("then")
        )

    def subsumes(other: Column, match: Column) -> Column:
        uncovered_words = F.array_except(match["shared"], other["shared"])
        return (sort_key(other) > sort_key(match)) & (F.size(uncovered_words) == 0)

    return F.filter(
        matches, lambda match: ~F.exists(matches, lambda other: subsumes(other, match))
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0)


def _extract_blocks(
    docs: DataFrame, vocabulary: list[str], min_words: int
) -> DataFrame:
    """Extract each block's distinct vocabulary `words`, dropping blocks below `min_words`."""
    blocks = docs.select(
        "doc_id", F.posexplode(F.split("text", _BLOCK_END)).alias("block", "text")
    )
    words = F.array_distinct(
        F.filter(_tokenize(F.col("text")), lambda word: word.isin(vocabulary))
    )
    eligible_sets = F.filter(
        F.array(words), lambda word_set: F.size(word_set) >= min_words
    )
    return blocks.select("doc_id", "block", F.explode(eligible_sets).alias("words"))


def _sort_by_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the vocabulary by the number of blocks containing each word, ascending."""
    counts = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: counts.get(word, 0))


def _find_candidate_pairs(blocks: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Return the (block, template) pairs that pass the length, prefix and positional filters."""
    words = blocks.select("*", F.posexplode("ranks").alias("place", "word"))
    block_suffix_size = F.size("ranks") - F.col("place") - 1
    has_min_length = F.size("ranks") >= F.col("needed")
    in_block_prefix = block_suffix_size >= F.col("needed") - 1
    hits = words.join(F.broadcast(prefix_index), "word").where(
        has_min_length & in_block_prefix
    )
    # After the last prefix hit, the remaining overlap is bounded by the shorter suffix.
    max_overlap = F.count("*") + F.min(F.least(block_suffix_size, "template_rest"))
    pairs = hits.groupBy("doc_id", "block", "ranks", "template", "needed")
    return pairs.agg(max_overlap.alias("at_most")).where("at_most >= needed")


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return the word count and the `start` and `label` of each phrase occurrence (`places`)."""

    def match_phrases_at(start: Column) -> Column:
        mentions = F.array().cast("array<struct<start: bigint, label: string>>")
        for phrase, label in phrases.items():
            conditions = (
                F.get(words, start + i) == word for i, word in enumerate(phrase.split())
            )
            mention = F.struct(
                start.cast("bigint").alias("start"), F.lit(label).alias("label")
            )
            mentions = F.concat(
                mentions, F.array(F.when(reduce(and_, conditions), mention))
            )
        return F.array_compact(mentions)

    first_words = [phrase.split()[0] for phrase in phrases]
    starts = F.array_compact(
        F.transform(words, lambda word, i: F.when(word.isin(first_words), i))
    )
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.flatten(F.transform(starts, match_phrases_at)).alias("places"),
    )


def _join_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
