"""Flattened views of the saved playlist and video responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.functions.text import artist_of, first_matching_reason, whole_number

REQUEST_KEY = ["poll_id", "video_id"]
POLL_MINUTES = 55
_COUNTERS = {"streams": "viewCount", "likes": "likeCount", "comments": "commentCount"}


def polls(playlists: DataFrame) -> DataFrame:
    """Deduplicate by `poll_id`; rows that share one are assumed to be identical."""
    return playlists.dropDuplicates(["poll_id"])


def explode_items(playlists: DataFrame) -> DataFrame:
    """Explode `items` into one row per element, with 1-based `position`, `video_id` and `title`."""
    other_cols = [name for name in playlists.columns if name != "items"]
    return playlists.selectExpr(
        *other_cols, "posexplode(items) AS (place, item)"
    ).selectExpr(
        *other_cols,
        "place + 1 AS position",
        "item.snippet.resourceId.videoId AS video_id",
        "item.snippet.title AS title",
    )


def extract_entries(playlists: DataFrame) -> DataFrame:
    """Return one row per poll and position; entries with null fields keep their position."""
    return explode_items(
        polls(playlists).withColumn("list_size", F.array_size("items"))
    )


def extract_video_details(videos: DataFrame) -> DataFrame:
    """Extract each response's first item, with typed counters alongside the raw `statistics`."""
    first_items = videos.selectExpr(
        "response_id",
        *REQUEST_KEY,
        "fetched_at",
        "coalesce(array_size(items) > 0, false) AS found",
        "get(items, 0).snippet.title AS title",
        "get(items, 0).statistics AS statistics",
    )
    counters = {
        name: whole_number(F.col(f"statistics.{key}"))
        for name, key in _COUNTERS.items()
    }
    return first_items.withColumns({"artist": artist_of("title"), **counters})


def extract_readings(videos: DataFrame) -> DataFrame:
    """Return the video details of responses with a valid view count."""
    return extract_video_details(videos).where("streams IS NOT NULL")


def with_video_responses(
    entries: DataFrame, details: DataFrame, *fields: str
) -> DataFrame:
    """Left-join each request's latest `details` as a `video` struct of `response_id` and `fields`."""
    latest = F.max_by(F.struct("response_id", *fields), "response_id").alias("video")
    return entries.join(details.groupBy(*REQUEST_KEY).agg(latest), REQUEST_KEY, "left")


def resolve_entries(entries: DataFrame, videos: DataFrame) -> DataFrame:
    """Join each entry to its response and add the first `reason` it cannot be published, if any."""
    entry_reason = first_matching_reason(
        no_video_id="video_id IS NULL",
        no_title="title IS NULL",
        no_response="response_id IS NULL",
    )
    response_reason = first_matching_reason(
        empty_response="NOT found",
        no_video_title="title IS NULL",
        missing_counter=" OR ".join(
            f"statistics.{key} IS NULL" for key in _COUNTERS.values()
        ),
        bad_counter=" OR ".join(f"{name} IS NULL" for name in _COUNTERS),
    )
    details = extract_video_details(videos).withColumn("reason", response_reason)
    joined = with_video_responses(
        entries, details, "fetched_at", "artist", *_COUNTERS, "reason"
    )
    flattened = joined.select(*entries.columns, "video.*")
    return flattened.withColumn("reason", F.coalesce(entry_reason, "reason"))
