"""Report entry points that load their inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chartlab.analytics import (
    affinity,
    identity,
    movement,
    playlists,
    quality,
    rankings,
    sketches,
    slots,
    titles,
    videos,
)
from chartlab.checkpoints import new_work_dir
from chartlab.records import responses
from chartlab.sinks.tables import VersionedTable
from chartlab.sources.tables import load, load_for_parsing, load_responses


def slot_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title holding each chart position, flagged as stale if the latest row differs."""
    return slots.get_current_slot_holders(load(spark, data_dir, "chart_rows"))


def slot_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of title tenures at each chart position, which pruning discards."""
    return slots.build_slot_history(load(spark, data_dir, "chart_rows"))


def playlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per poll and position in the saved playlists."""
    return responses.extract_entries(
        load(spark, data_dir, "playlist_responses")
    ).select(
        "poll_id", "position", "chart_id", "polled_at", "list_size", "video_id", "title"
    )


def video_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per saved video response, with its artist and typed counters."""
    return responses.extract_video_details(
        load(spark, data_dir, "video_responses")
    ).drop("statistics")


def playlist_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracked charts and their current names."""
    return playlists.build_chart_directory(
        load_for_parsing(spark, data_dir, "playlist_headers")
    )


def playlist_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, views and likes of each chart's first five entries."""
    return playlists.preview_latest_playlists(*load_responses(spark, data_dir))


def daily_closing_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart's top ten at the end of every day."""
    return playlists.get_end_of_day_playlists(
        load(spark, data_dir, "playlist_responses")
    )


def views_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation between position and view count for each poll."""
    return playlists.compute_rank_correlation(*load_responses(spark, data_dir))


def chart_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows in each chart that would break jobs or distort their results."""
    return quality.profile_chart_rows(load(spark, data_dir, "chart_rows"))


def record_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamp-based ids assigned to more than one record."""
    return quality.find_id_collisions(load(spark, data_dir, "chart_rows"))


def title_comma_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct playlist titles that collide after comma replacement and share a model."""
    return quality.find_comma_collisions(load(spark, data_dir, "playlist_responses"))


def unresolved_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playlist entries that cannot be published, with the failure reason."""
    return quality.find_unresolved_entries(*load_responses(spark, data_dir))


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling outages for each chart."""
    return quality.find_polling_outages(load(spark, data_dir, "playlist_responses"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order topic messages, per chart and day."""
    return quality.compute_lateness(load(spark, data_dir, "topic_messages"))


def reconcile_polls_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that are missing, duplicated or unexpected in the topic."""
    topic = load_for_parsing(spark, data_dir, "topic_messages")
    return quality.reconcile_topic(*load_responses(spark, data_dir), topic)


def view_count_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find view counts lower than an earlier count for the same video."""
    return videos.find_view_count_drops(load(spark, data_dir, "video_responses"))


def video_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's title history as dated versions."""
    return videos.build_title_history(load(spark, data_dir, "video_responses"))


def daily_view_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 videos that gained the most views each day."""
    return videos.find_top_gainers(load(spark, data_dir, "video_responses"))


def entries_with_last_known_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart entry with its last known view count as of the start of its poll."""
    playlist_responses, video_responses = load_responses(spark, data_dir)
    entries = responses.extract_entries(playlist_responses).where(
        "video_id IS NOT NULL"
    )
    lookup_rows = entries.select(
        "poll_id", "position", "chart_id", "video_id", "polled_at"
    )
    return videos.with_last_known_views(lookup_rows, video_responses).drop("polled_at")


def position_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which videos moved up, moved down, entered, re-entered or exited between polls."""
    return movement.compute_movements(load(spark, data_dir, "playlist_responses"))


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous run of a video on a chart, with its length and peak position."""
    return movement.compute_chart_runs(load(spark, data_dir, "playlist_responses"))


def chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily turnover of each chart's entries."""
    return movement.compute_turnover(load(spark, data_dir, "playlist_responses"))


def displacement_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score videos with PageRank, based on which videos they displace."""
    return movement.compute_displacement_scores(
        load(spark, data_dir, "playlist_responses")
    )


def rolling_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's position on a chart, smoothed over a trailing 24-hour window."""
    return titles.compute_trailing_day_stats(load(spark, data_dir, "chart_rows"))


def title_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's debut, peak, reach and latest stream count."""
    return titles.summarize_titles(load(spark, data_dir, "chart_rows"))


def title_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order in which charts first listed each title, and each chart's delay."""
    return titles.spread(load(spark, data_dir, "chart_rows"))


def weekly_combined_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all charts into a weekly top 100, with the previous week's rank."""
    return rankings.build_weekly_chart(load(spark, data_dir, "chart_rows"))


def artist_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artists by chart presence, with their streams and engagement."""
    return rankings.build_artist_leaderboard(load(spark, data_dir, "chart_rows"))


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dashboard metrics by artist and day, by artist, by day and overall."""
    return rankings.totals(load(spark, data_dir, "chart_rows"))


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct titles and artists per day, week and overall from stored daily sketches."""
    sketch_table = VersionedTable(
        spark, new_work_dir(spark, "sketches"), sketches.DAILY_SKETCHES_SCHEMA
    )
    sketch_table.replace(
        sketches.build_daily_sketches(load(spark, data_dir, "chart_rows"))
    )
    return sketches.estimate_distinct_counts(sketch_table.read())


def approx_streams_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stream count quantiles for each chart position."""
    return sketches.estimate_stream_quantiles(load(spark, data_dir, "chart_rows"))


def chart_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chart pairs whose video sets have a Jaccard similarity of at least 1/5."""
    return affinity.find_overlapping_charts(load(spark, data_dir, "playlist_responses"))


def co_charting_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each video, return the five others that most often co-occur with it on a chart."""
    return affinity.find_co_charting_videos(load(spark, data_dir, "playlist_responses"))


def song_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group uploads into songs by the titles they have shared."""
    return identity.group_videos_by_song(load(spark, data_dir, "video_responses"))


def unify_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each song's title variants to one canonical title."""
    return identity.map_title_variants(load(spark, data_dir, "chart_rows"))
