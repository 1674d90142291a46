"""Title and view count history for each video."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint
from chartlab.operators import ordered
from chartlab.records import responses

_FETCH_ORDER = ["fetched_at", "response_id"]


def find_view_count_drops(videos_df: DataFrame) -> DataFrame:
    """Return readings whose view count is lower than an earlier count for the same video."""
    readings_df = responses.extract_readings(videos_df).select(
        "response_id", "video_id", "fetched_at", "streams"
    )
    windowed_df = ordered.with_window_columns(
        readings_df,
        ["video_id"],
        _FETCH_ORDER,
        previous_streams=ordered.last_before("streams"),
        earlier_peak=ordered.max_before("streams"),
    )
    drops_df = windowed_df.where("streams < earlier_peak")
    return drops_df.selectExpr("*", "earlier_peak - streams AS shortfall")


def build_title_history(videos_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of video titles, with each version valid until the next starts."""
    titles_df = responses.extract_video_details(videos_df).where("title IS NOT NULL")
    indexed_df = ordered.with_window_columns(
        titles_df.select("video_id", "title", *_FETCH_ORDER),
        ["video_id"],
        _FETCH_ORDER,
        old_title=ordered.last_before("title"),
        place=ordered.row_index(),
        n_all=ordered.group_total(),
    )
    versions_df = ordered.with_window_columns(
        checkpoint(indexed_df.where("NOT title <=> old_title").drop("old_title")),
        ["video_id"],
        ["place"],
        earlier=ordered.row_index(),
        next=ordered.next_value("struct(fetched_at, place)"),
    )
    return versions_df.selectExpr(
        "video_id",
        "earlier + 1 AS version_no",
        "title",
        "fetched_at AS valid_from",
        "next.fetched_at AS valid_to",
        "coalesce(next.place, n_all) - place AS n_responses",
    )


def find_top_gainers(videos_df: DataFrame, top_k: int = 100) -> DataFrame:
    """Return each day's `top_k` videos by day-over-day gain in closing view count."""
    daily_close_df = (
        responses.extract_readings(videos_df)
        .groupBy("video_id", F.expr("date(fetched_at) AS chart_day"))
        .agg(F.max_by("streams", F.struct(*_FETCH_ORDER)).alias("streams"))
    )
    video_window = Window.partitionBy("video_id").orderBy("chart_day")
    gains_df = (
        daily_close_df.withColumn(
            "earlier", F.lag(F.struct("chart_day", "streams")).over(video_window)
        )
        .where("datediff(chart_day, earlier.chart_day) = 1")
        .withColumn("gain", F.expr("streams - earlier.streams"))
    )
    return ordered.top_k_per_group(
        gains_df, ["chart_day"], ["-gain", "video_id"], top_k, "rank"
    ).selectExpr(
        "chart_day",
        "bigint(rank) AS day_rank",
        "video_id",
        "streams",
        "gain",
        "try_divide(gain, earlier.streams) AS growth",
    )


def with_last_known_views(entries_df: DataFrame, videos_df: DataFrame) -> DataFrame:
    """Add each entry's latest view count from any poll, using an as-of join on `polled_at`."""
    readings_df = responses.extract_readings(videos_df).selectExpr(
        "video_id",
        "fetched_at AS polled_at",
        "struct(response_id, streams, fetched_at) AS known",
    )
    return ordered.as_of(
        entries_df, readings_df, ["video_id"], "polled_at", "known"
    ).selectExpr(
        *entries_df.columns,
        "known.streams",
        "known.fetched_at AS known_at",
        "known.response_id"
    )
