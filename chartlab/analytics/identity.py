"""Entity resolution: group uploads and title variants by song."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint
from chartlab.operators.graphs import connected_components
from chartlab.operators.skew import lookup_join
from chartlab.records import responses

# Keywords that describe the upload rather than the recording. "Live", "remix" and similar are
# deliberately excluded: they identify separate recordings with their own view counts.
_UPLOAD_LABEL_KEYWORDS = [
    "4k",
    "audio",
    "final cut",
    "hd",
    "hq",
    "lyric",
    "lyrics",
    "music video",
    "mv",
    "new version",
    "official",
    "premiere",
    "remastered",
    "reupload",
    "teaser",
    "video",
    "visualiser",
    "visualizer",
]
_LABEL = rf"(?:\s*+(?:{'|'.join(_UPLOAD_LABEL_KEYWORDS)})\b)++\s*+"
_UPLOAD_LABEL = rf"\({_LABEL}\)|\[{_LABEL}\]|\|{_LABEL}(?=[(\[|]|\z)"
_LABEL_AFTER_DASH = rf"\s\p{{Pd}}\s{_LABEL}(?=[(\[]|\z)"
_BRACKETED_FEATURED_ARTISTS = r"[(\[]\s*+(?:feat|ft|featuring)[.\s][^()\[\]]*+[)\]]"
_FEATURED_ARTISTS = r"\s(?:feat\.|ft\.|featuring\s)(?:(?!\s\p{Pd}\s)[^(\[])*+"
_SONG_ANNOTATIONS = (
    f"{_LABEL_AFTER_DASH}|{_BRACKETED_FEATURED_ARTISTS}|{_FEATURED_ARTISTS}"
)
# U+FE0F is classified as a Unicode mark, but only ever follows an emoji.
_NON_WORD_CHARS = r"(?:[^\p{L}\p{M}\p{N}]|\x{FE0F})++"
# Strip accents from Latin letters only; in other scripts a combining mark changes the letter.
_ACCENT_OR_APOSTROPHE = r"(?<=\p{IsLatin})\p{Mn}++|['’‘ʼ`]"
_ARTIST_SONG_SEPARATOR = r"\s\p{Pd}\s"
_ARTIST_SEPARATOR = r"\s(?:&|x|feat\.?|ft\.?|featuring)\s"


def group_videos_by_song(videos: DataFrame) -> DataFrame:
    """Assign each video to a song: a connected component of videos linked by any shared title."""
    titled_videos = responses.extract_video_details(videos).where("title <> ''")
    video_titles = checkpoint(titled_videos.select("video_id", "title").distinct())
    # Link each video to its title's minimum video id to avoid generating all pairs.
    min_video_ids = video_titles.groupBy("title").agg(F.min("video_id").alias("b"))
    edges = lookup_join(video_titles, min_video_ids, ["title"]).selectExpr(
        "video_id AS a", "b"
    )
    nodes = edges.groupBy(F.col("a").alias("node")).agg(
        F.expr("count_if(a = b) AS n_titles")
    )
    members = nodes.join(connected_components(edges), "node", "left").selectExpr(
        "node AS video_id", "coalesce(root, node) AS song_id", "n_titles"
    )
    members = checkpoint(members)
    songs = members.groupBy("song_id").agg(
        F.count("*").alias("n_videos"), F.sum("n_titles").alias("n_titles")
    )
    return lookup_join(members.drop("n_titles"), songs, ["song_id"]).select(
        "video_id", *songs.columns
    )


def map_title_variants(rows: DataFrame) -> DataFrame:
    """Map each title to its song's `canonical_title`, the variant with the most rows.

    Titles match if their artist and song parts each have the same words, ignoring case, accents,
    punctuation, emoji, upload labels and featured artists. A part without words is compared by its
    symbols. A joint credit ('A & B - Song') or a title without a separator ('B Song') is grouped
    with 'B - Song' if that exists. `n_rows` counts the title's own rows; `n_variants` and
    `n_song_rows` count the song's variants and rows.
    """
    title_counts = (
        rows.where("title IS NOT NULL")
        .groupBy("title")
        .agg(F.count("*").alias("n_rows"))
    )
    normalized = F.regexp_replace(
        F.arrow_udf(_fold_case, "string")("title"), _ACCENT_OR_APOSTROPHE, ""
    )
    parts = F.split(
        F.regexp_replace(normalized, _UPLOAD_LABEL, " "), _ARTIST_SONG_SEPARATOR, 2
    )
    variants = title_counts.withColumn("parts", parts).select(
        "title",
        "n_rows",
        F.expr("if(size(parts) = 2, parts[0], '') AS credit"),
        F.regexp_replace(F.element_at("parts", -1), _SONG_ANNOTATIONS, " ").alias(
            "song"
        ),
    )
    # Fall back to the raw title as the key when normalisation leaves both parts empty.
    own_key = F.coalesce(
        F.nullif(_build_song_key("credit", "song"), F.lit("\n")), "title"
    )
    variants = checkpoint(variants.withColumn("own_key", own_key))
    keyed_titles = lookup_join(
        variants, _resolve_aliases(variants), ["own_key"], "left"
    ).selectExpr("title", "n_rows", "coalesce(usual_key, own_key) AS song_key")
    songs = keyed_titles.groupBy("song_key").agg(
        F.expr("min_by(title, struct(-n_rows, title)) AS canonical_title"),
        F.count("*").alias("n_variants"),
        F.sum("n_rows").alias("n_song_rows"),
    )
    title_mapping = lookup_join(keyed_titles, songs, ["song_key"])
    return title_mapping.select(
        "title", "canonical_title", "n_rows", "n_variants", "n_song_rows"
    )


def with_canonical_titles(rows: DataFrame) -> DataFrame:
    """Replace each title with its canonical title, so that a song's history trains one model."""
    title_mapping = map_title_variants(rows).select("title", "canonical_title")
    renamed = lookup_join(rows, title_mapping, ["title"], "left").withColumn(
        "title", F.col("canonical_title")
    )
    return renamed.select(*rows.columns)


def _resolve_aliases(variants: DataFrame) -> DataFrame:
    """Map keys with a joint or missing credit to the song's most frequent single-artist key."""
    artists = F.split("credit", _ARTIST_SEPARATOR)
    is_credited = F.col("credit") != ""
    is_joint = F.size(artists) > 1
    full_title_key = _normalize_words(F.concat_ws(" ", "credit", "song")).alias(
        "handle"
    )
    per_artist = variants.where(is_joint).withColumn("artist", F.explode(artists))
    lookup_keys = per_artist.select(
        "own_key", _build_song_key("artist", "song").alias("handle")
    )
    lookup_keys = lookup_keys.union(
        variants.where(~is_credited).select("own_key", full_title_key)
    )
    candidates = variants.where(is_credited & ~is_joint).select(
        F.explode(F.array("own_key", full_title_key)).alias("handle"),
        "own_key",
        "n_rows",
    )
    key_counts = candidates.groupBy("handle", "own_key").agg(F.sum("n_rows").alias("n"))
    best_candidates = key_counts.groupBy("handle").agg(
        F.expr("min(struct(-n, own_key)) AS best")
    )
    matches = lookup_join(lookup_keys, best_candidates, ["handle"]).groupBy("own_key")
    return matches.agg(F.expr("min(best).own_key AS usual_key"))


def _build_song_key(artist_col: str, song_col: str) -> Column:
    return F.concat_ws(
        "\n", _normalize_words(F.col(artist_col)), _normalize_words(F.col(song_col))
    )


def _normalize_words(text: Column) -> Column:
    """Return the words in `text` separated by single spaces, or its symbols if it has no words."""
    words = F.nullif(F.trim(F.regexp_replace(text, _NON_WORD_CHARS, " ")), F.lit(""))
    return F.coalesce(words, F.regexp_replace(text, r"[\s\x{FE0F}]", ""))


def _fold_case(titles: pa.Array) -> pa.Array:
    """Apply NFKD normalisation and case folding; Spark has no built-in Unicode normalisation."""
    texts = titles.to_pylist()
    return pa.array(
        [t and unicodedata.normalize("NFKD", t).casefold() for t in texts], "string"
    )
