"""Rankings and totals across all charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint
from chartlab.functions.text import first_matching_reason
from chartlab.functions.times import week_start
from chartlab.operators.ordered import row_index, with_window_columns, sum_before
from chartlab.operators.skew import lookup_join
from chartlab.records.chart_rows import MAX_POSITION, filter_on_chart, filter_valid_time


def build_weekly_chart(rows: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each week's `top_n` titles across all charts, with their previous week's rank.

    The previous rank is included even if it was outside `top_n`. Per chart and day, a title scores
    101 minus its best position, regardless of how often it was polled.
    """
    points = (
        filter_on_chart(rows)
        .groupBy("title", "chart_id", "chart_day")
        .agg((MAX_POSITION + 1 - F.min("position")).alias("earned"))
        .groupBy(week_start(F.col("chart_day")).alias("week_start"), "title")
        .agg(
            F.sum("earned").alias("points"),
            F.count_distinct("chart_id").alias("n_charts"),
        )
    )
    ranked = with_window_columns(
        checkpoint(points), ["week_start"], ["-points", "title"], ahead=row_index()
    )
    previous_ranks = ranked.selectExpr(
        "date_add(week_start, 7) AS week_start", "title", "ahead + 1 AS previous_rank"
    )
    top_titles = ranked.where(F.col("ahead") < top_n).join(
        previous_ranks, ["week_start", "title"], "left"
    )
    return top_titles.selectExpr(
        "week_start",
        "ahead + 1 AS week_rank",
        "title",
        "points",
        "n_charts",
        "previous_rank",
    )


def build_artist_leaderboard(rows: DataFrame) -> DataFrame:
    """Rank all artists by their number of top-ten rows.

    Streams, likes and comments are summed over each title's latest row with all three counters;
    `engagement` is likes plus comments per stream.
    """
    counter_cols = ["streams", "likes", "comments"]
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in counter_cols)
    artists = checkpoint(
        rows.dropna(subset=["artist", "title"])
        .groupBy("artist", "title")
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(position BETWEEN 1 AND 10) AS n_top_ten"),
            F.max_by(
                F.struct(*counter_cols), F.expr(f"if({is_complete}, row_seq, NULL)")
            ).alias("last"),
        )
        .groupBy("artist")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("n_top_ten").alias("n_top_ten"),
            F.count("*").alias("n_titles"),
            F.expr("min_by(title, struct(-n, title)) AS top_title"),
            *(F.try_sum(f"last.{name}").alias(name) for name in counter_cols),
        )
    )
    histogram = artists.groupBy("n_top_ten").agg(F.count("*").alias("n_artists"))
    ranks = with_window_columns(
        histogram, [], ["-n_top_ten"], ahead=sum_before("n_artists")
    )
    return lookup_join(artists, ranks, ["n_top_ten"]).selectExpr(
        "artist",
        "ahead + 1 AS artist_rank",
        *artists.columns[1:],
        "try_divide(double(likes) + comments, streams) AS engagement",
    )


def totals(rows: DataFrame) -> DataFrame:
    """Compute exact metrics at each `grain`: by artist and day, by artist, by day and overall.

    The cube replicates its input for every grouping set and distinct count, so rows are
    pre-aggregated to one per title, chart and day.
    """
    pre_aggregated = filter_valid_time(rows).groupBy(
        "artist", "chart_day", "title", "chart_id"
    )
    pre_aggregated = pre_aggregated.agg(
        F.count("*").alias("n"),
        F.count("position").alias("n_placed"),
        F.sum("position").alias("position_sum"),
        F.min("position").alias("best"),
        F.max("streams").alias("most"),
    )
    cube = pre_aggregated.cube("artist", "chart_day").agg(
        F.sum("n").alias("n_rows"),
        F.count_distinct("title").alias("n_titles"),
        F.count_distinct("chart_id").alias("n_charts"),
        F.min("best").alias("best_position"),
        F.expr("try_divide(sum(position_sum), sum(n_placed)) AS mean_position"),
        F.max("most").alias("max_streams"),
        F.grouping_id().alias("level"),
    )
    grain = first_matching_reason(
        artist_day="level = 0", artist="level = 1", day="level = 2", all="true"
    )
    return cube.select(grain.alias("grain"), "*").drop("level")
