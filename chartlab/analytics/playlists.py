"""Reports on the metadata and contents of the tracked charts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint
from chartlab.functions.json_text import (
    get_object_in_first_item,
    get_string_member,
    with_json_object,
)
from chartlab.functions.text import format_report_text
from chartlab.operators.columns import with_column_once
from chartlab.operators.skew import filter_by_batch_keys
from chartlab.records import responses


def build_chart_directory(headers: DataFrame) -> DataFrame:
    """Return each chart's name, description and channel from its latest header with a title."""
    validated = with_json_object(headers, "json", F.col("body"))
    valid_body = F.when(F.isnotnull("json"), F.col("body"))
    snippets = with_column_once(
        validated,
        "text",
        get_object_in_first_item(valid_body, "items", "snippet", "title"),
    )
    snippet_schema = "title string, description string, channelTitle string"
    parsed = with_json_object(snippets, "json", F.col("text"), snippet_schema)

    def get_field(name: str) -> Column:
        return get_string_member(F.col("json"), F.col("text"), name)

    snippet = F.struct(
        get_field("title").alias("name"),
        get_field("description").alias("description"),
        get_field("channelTitle").alias("channel"),
        F.col("fetched_at").alias("as_of"),
    )
    recency_key = "if(snippet.name IS NULL, NULL, struct(fetched_at, poll_id))"
    return (
        parsed.withColumn("snippet", snippet)
        .groupBy("chart_id")
        .agg(
            F.expr(f"max_by(snippet, {recency_key}) AS latest"),
            F.count("*").alias("n_headers"),
            F.count("snippet.name").alias("n_usable"),
            F.count_distinct("snippet.name").alias("n_names"),
        )
        .select("chart_id", "latest.*", "n_headers", "n_usable", "n_names")
    )


def preview_latest_playlists(
    playlists: DataFrame, videos: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top entries of each chart's latest playlist, with raw API view and like counts."""
    entries = checkpoint(
        responses.explode_items(_get_latest_playlists(playlists, top_n, "chart_id"))
    )
    details = responses.extract_video_details(
        filter_by_batch_keys(videos, entries, responses.REQUEST_KEY)
    )
    preview = responses.with_video_responses(entries, details, "statistics").selectExpr(
        "chart_id",
        "position",
        *responses.REQUEST_KEY,
        "title",
        "video.statistics.viewCount AS views",
        "video.statistics.likeCount AS likes",
    )
    report = format_report_text(
        "Title: %s\nViews: %s\nLikes: %s", "title", "views", "likes"
    )
    return preview.withColumn("report", report)


def get_end_of_day_playlists(playlists: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each chart's top entries at the end of each day, forward-filling days with no poll."""
    dated_polls = playlists.withColumn("poll_day", F.expr("date(polled_at)"))
    next_poll_day = F.lead("poll_day").over(
        Window.partitionBy("chart_id").orderBy("poll_day")
    )
    forward_filled = (
        _get_latest_playlists(dated_polls, top_n, "chart_id", "poll_day")
        .withColumn("last_day", F.coalesce(F.date_sub(next_poll_day, 1), "poll_day"))
        .withColumn(
            "days_old", F.expr("explode(sequence(0, datediff(last_day, poll_day)))")
        )
    )
    return responses.explode_items(forward_filled).selectExpr(
        "chart_id",
        "date_add(poll_day, days_old) AS chart_day",
        "position",
        "video_id",
        "title",
        "poll_id",
        "days_old",
    )


def compute_rank_correlation(playlists: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute Spearman's rho between position and views for each poll.

    A value of 1 means that videos with more views always rank higher.
    """
    entries = responses.extract_entries(playlists)
    details = responses.extract_video_details(videos)
    entries_with_views = (
        responses.with_video_responses(entries, details, "streams")
        .select("poll_id", "chart_id", "position", "video.streams")
        .where("streams IS NOT NULL")
    )
    poll_window = Window.partitionBy("poll_id")
    views_window = poll_window.orderBy(F.desc("streams"))
    ranks = {
        "x": F.row_number().over(poll_window.orderBy("position")),
        "y": (F.rank().over(views_window) + F.count("*").over(views_window)) / 2,
    }
    rho = F.expr("try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))) AS rho")
    per_poll = entries_with_views.withColumns(ranks).groupBy("poll_id", "chart_id")
    return per_poll.agg(F.count("*").alias("n_entries"), rho)


def _get_latest_playlists(playlists: DataFrame, top_n: int, *keys: str) -> DataFrame:
    head = F.struct("poll_id", F.slice("items", 1, top_n).alias("items"))
    latest = F.max_by(head, F.struct("polled_at", "poll_id")).alias("latest")
    non_empty = playlists.where("array_size(items) > 0")
    return non_empty.groupBy(*keys).agg(latest).select(*keys, "latest.*")
