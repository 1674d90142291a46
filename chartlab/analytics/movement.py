"""Video position changes between consecutive polls of a chart.

Entries without a video id are ignored, duplicate videos keep their best position, and polls
with no remaining entries are skipped. Adjacent polls are linked before their entries are
exploded, so comparing them needs no join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint
from chartlab.functions.text import first_matching_reason
from chartlab.operators.columns import bind_once
from chartlab.operators.graphs import page_rank
from chartlab.operators.ordered import (
    next_value,
    last_before,
    row_index,
    with_window_columns,
    sum_before,
)
from chartlab.records import responses

POLL_ORDER = ["polled_at", "poll_id"]
CHART_VIDEO_KEYS = ["chart_id", "video_id"]


def link_adjacent_polls(playlists: DataFrame) -> DataFrame:
    """Return each poll's ordered `videos`, with its chart's `previous_videos` and `next` poll."""
    video_lists = playlists.selectExpr(
        "chart_id", *POLL_ORDER, "items.snippet.resourceId.videoId AS videos"
    )
    return with_window_columns(
        responses.polls(video_lists.where("array_max(videos) IS NOT NULL")),
        ["chart_id"],
        POLL_ORDER,
        previous_videos=last_before("videos"),
        next=next_value("struct(polled_at, videos)"),
    )


def explode_positions(polls: DataFrame, **list_cols: str) -> DataFrame:
    """Explode each poll to one row per `video_id` in any list, with its best position in each.

    Each keyword names an output column, which is null if the video is not in that list. The lists
    are sorted together, since searching them for each video would be quadratic in their length.
    """

    def pivot_by_video(entries: Column) -> Column:
        def build_row(entry: Column, index: Column) -> Column:
            def get_position(list_index: int) -> Column:
                candidates = [
                    F.get(entries, index + offset) for offset in range(list_index + 1)
                ]
                matches = (
                    (x.video == entry.video) & (x.list == list_index)
                    for x in candidates
                )
                return F.coalesce(*map(F.when, matches, (x.place for x in candidates)))

            positions = (
                get_position(list_index).alias(name)
                for list_index, name in enumerate(list_cols)
            )
            is_new_video = ~entry.video.eqNullSafe(F.get(entries, index - 1).video)
            return F.when(
                is_new_video, F.struct(entry.video.alias("video_id"), *positions)
            )

        return F.array_compact(F.transform(entries, build_row))

    return polls.select(
        "*",
        F.inline(bind_once(_deduplicate_entries(*list_cols.values()), pivot_by_video)),
    )


def compute_movements(playlists: DataFrame) -> DataFrame:
    """Classify the `movement` of every video that is in a poll or was in the previous one."""
    positions = _compare_positions(
        checkpoint(link_adjacent_polls(playlists).drop("next"))
    )
    movement = first_matching_reason(
        up="position < previous_position",
        down="position > previous_position",
        same="position = previous_position",
        exit="position IS NULL",
        re_entry="n_earlier > 0",
        new="true",
    )
    return with_window_columns(
        positions, CHART_VIDEO_KEYS, POLL_ORDER, n_earlier=row_index()
    ).select(
        "chart_id",
        "poll_id",
        "video_id",
        "position",
        "previous_position",
        F.expr("previous_position - position AS places_gained"),
        movement.alias("movement"),
    )


def compute_chart_runs(playlists: DataFrame) -> DataFrame:
    """Return one row per run of consecutive polls in which a chart listed a video."""
    polls = (
        link_adjacent_polls(playlists)
        .withColumn("is_last", F.expr("next IS NULL"))
        .drop("next")
    )
    entries = _compare_positions(checkpoint(polls)).where("position IS NOT NULL")
    run_start_flag = "int(previous_position IS NULL)"
    return (
        with_window_columns(
            entries,
            CHART_VIDEO_KEYS,
            POLL_ORDER,
            earlier_runs=sum_before(run_start_flag),
        )
        .groupBy(
            *CHART_VIDEO_KEYS, F.expr(f"earlier_runs + {run_start_flag} AS run_no")
        )
        .agg(
            F.min("polled_at").alias("entered_at"),
            F.max("polled_at").alias("last_seen_at"),
            F.count("*").alias("n_polls"),
            F.expr(
                "min(if(previous_position IS NULL, position, NULL)) AS entry_position"
            ),
            F.min("position").alias("peak_position"),
            F.max("is_last").alias("is_current"),
        )
    )


def compute_turnover(playlists: DataFrame) -> DataFrame:
    """Count the videos that entered, left, stayed and moved between polls, per chart and day."""
    return (
        _compare_positions(
            link_adjacent_polls(playlists).where("previous_videos IS NOT NULL")
        )
        .withColumn("move", F.expr("abs(position - previous_position)"))
        .groupBy("chart_id", F.expr("date(polled_at) AS chart_day"))
        .agg(
            F.count_distinct("poll_id").alias("n_comparisons"),
            F.expr("count_if(previous_position IS NULL) AS n_entered"),
            F.expr("count_if(position IS NULL) AS n_left"),
            F.count("move").alias("n_stayed"),
            F.expr("count_if(move > 0) AS n_moved"),
            F.avg("move").alias("mean_move"),
        )
    )


def compute_displacement_scores(
    playlists: DataFrame, iterations: int = 20
) -> DataFrame:
    """Score videos by weighted PageRank over the displacement graph.

    An edge points from a video to each one that climbs or enters the chart to take its position.
    `n_wins` counts the positions that a video has taken.
    """
    # For a video listed more than once, only its best position counts as held.
    previous_holders = F.sort_array(
        F.transform(_sorted_entries("previous_videos"), _position_video_struct)
    )
    polls = link_adjacent_polls(playlists).withColumn("held", previous_holders)
    positions = explode_positions(
        polls, position="videos", previous_position="previous_videos"
    )
    displaced_expr = "if(previous_position <= position, NULL, get(held, position - 1).video) AS source"
    edges = checkpoint(
        positions.where("position IS NOT NULL")
        .groupBy(F.expr(displaced_expr), F.col("video_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    win_counts = edges.groupBy(F.col("target").alias("node")).agg(
        F.expr("sum(if(source IS NULL, 0, weight)) AS n_wins")
    )
    scores = page_rank(win_counts, edges.where("source IS NOT NULL"), iterations)
    return scores.join(win_counts, "node").withColumnRenamed("node", "video_id")


def _compare_positions(polls: DataFrame) -> DataFrame:
    """Explode the current and previous lists to one row per video, with its position in each."""
    positions = explode_positions(
        polls, position="videos", previous_position="previous_videos"
    )
    return positions.drop("videos", "previous_videos")


def _sorted_entries(*list_cols: str) -> Column:
    """Merge the lists into one array of entries sorted by `video`, `list` and `place`.

    `is_first` flags the first occurrence of each non-null video in its list.
    """
    entry_exprs = (
        f"transform(coalesce({list_col}, array()),"
        f" (video, at) -> struct(video, {list_index} AS list, at + 1 AS place))"
        for list_index, list_col in enumerate(list_cols)
    )

    def flag_first_occurrences(entries: Column) -> Column:
        def flag_entry(entry: Column, index: Column) -> Column:
            previous = F.get(entries, index - 1)
            is_duplicate = entry.video.eqNullSafe(previous.video) & (
                entry.list == previous.list
            )
            return entry.withField("is_first", entry.video.isNotNull() & ~is_duplicate)

        return F.transform(entries, flag_entry)

    return bind_once(
        F.expr(f"sort_array(concat({', '.join(entry_exprs)}))"), flag_first_occurrences
    )


def _deduplicate_entries(*list_cols: str) -> Column:
    return F.filter(_sorted_entries(*list_cols), lambda entry: entry.is_first)


def _position_video_struct(entry: Column) -> Column:
    return F.struct(entry.place, F.when(entry.is_first, entry.video).alias("video"))
