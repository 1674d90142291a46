"""Position and exit predictions for each listed video at its chart's next poll.

Models train on examples whose next poll falls in the first 80% of the polled time range and
predict the rest. To prevent data leakage, features use only the polls up to the example's own,
plus the timestamp of the next poll.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlab.analytics.movement import (
    POLL_ORDER,
    CHART_VIDEO_KEYS,
    link_adjacent_polls,
    explode_positions,
)
from chartlab.analytics.videos import with_last_known_views
from chartlab.checkpoints import checkpoint
from chartlab.models.learners import predict_probabilities, predict_positions
from chartlab.operators.ordered import row_index, with_window_columns, sum_before

_EXAMPLE_COLUMNS = ["chart_id", "poll_id", "video_id", "position"]


def forecast_positions(playlists_df: DataFrame, videos_df: DataFrame) -> DataFrame:
    """Return the actual `next_position` and its `prediction` for each video that stays listed.

    The features capture short-term momentum and mean reversion: the longer the poll interval, the
    more a video reverts towards its historical mean position, the middle of the list and its rank
    by views.
    """
    with_views_df = with_last_known_views(
        checkpoint(_build_examples(playlists_df)), videos_df
    )
    poll_window = Window.partitionBy("poll_id", F.isnull("streams"))
    views_rank = F.rank().over(poll_window.orderBy(F.desc("streams"), "position"))
    examples_df = with_views_df.withColumn(
        "views_gap", views_rank - F.rank().over(poll_window.orderBy("position"))
    )
    reversion_terms = ["off_usual", "position - (list_size + 1) / 2", "views_gap"]
    features = [
        "last_move",
        "int(is_new) * position",
        *reversion_terms,
        *(f"wait * ({term})" for term in reversion_terms),
        "wait * position",
        "wait * position * position / list_size",
    ]
    still_listed_df = examples_df.where("next_position IS NOT NULL")
    output_cols = [*_EXAMPLE_COLUMNS, "next_position"]
    return predict_positions(
        still_listed_df, features, "next_position", "position", output_cols
    )


def predict_exit_probabilities(playlists_df: DataFrame) -> DataFrame:
    """Return whether each listed video exits at the next poll, and its predicted probability."""
    features = [
        "position / list_size",
        "log1p(list_size - position)",
        "ln(list_size)",
        "wait",
        "last_move / list_size",
        "off_usual / list_size",
        "is_new",
    ]
    examples_df = _build_examples(playlists_df).withColumn(
        "exited", F.isnull("next_position")
    )
    predictions_df = predict_probabilities(
        examples_df, features, "exited", [*_EXAMPLE_COLUMNS, "exited"]
    )
    return predictions_df.withColumnRenamed("chance", "exit_probability")


def _build_examples(playlists_df: DataFrame) -> DataFrame:
    to_epoch_micros = "bigint(CAST({} - TIMESTAMP_NTZ '1970-01-01' AS decimal(20, 6)) * 1000000)".format
    time_range_df = playlists_df.selectExpr(
        to_epoch_micros("min(polled_at)"), to_epoch_micros("max(polled_at)")
    )
    start_micros, end_micros = (micros or 0 for micros in time_range_df.first())
    polls_df = checkpoint(link_adjacent_polls(playlists_df).where("next IS NOT NULL"))
    position_sources = {
        "position": "videos",
        "before": "previous_videos",
        "next_position": "next.videos",
    }
    positions_df = explode_positions(polls_df, **position_sources).where(
        "position IS NOT NULL"
    )
    positions_df = positions_df.selectExpr(
        *_EXAMPLE_COLUMNS,
        "polled_at",
        "array_size(videos) AS list_size",
        "position - before AS last_move",
        "if(previous_videos IS NULL, NULL, before IS NULL) AS is_new",
        "log1p(bigint(next.polled_at - polled_at) / 3600) AS wait",
        "next_position",
        f"5 * {to_epoch_micros('next.polled_at')} >= {start_micros + 4 * end_micros} AS is_test",
    )
    history_df = with_window_columns(
        positions_df,
        CHART_VIDEO_KEYS,
        POLL_ORDER,
        n=row_index(),
        total=sum_before("position"),
    )
    deviation_sql = "position - (total + position) / (n + 1) AS off_usual"
    return history_df.selectExpr(*positions_df.columns, deviation_sql)
