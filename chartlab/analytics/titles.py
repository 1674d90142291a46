"""Chart performance metrics for each title."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint, stored
from chartlab.operators.ordered import (
    group_total,
    min_before,
    row_index,
    with_window_columns,
)
from chartlab.operators.skew import lookup_join, sized_shuffles, split_hot_groups
from chartlab.records.chart_rows import filter_on_chart


def compute_trailing_day_stats(df: DataFrame) -> DataFrame:
    """Compute rolling 24-hour position statistics for each row, by chart and title.

    The task count scales with the table size so that each task sorts a bounded partition. Hot
    (chart, title) keys that exceed this bound are pre-aggregated per second, so their window
    partitions hold at most two days of per-second rows.
    """
    group_keys = ["chart_id", "title"]
    time_keys = ["chart_id", "title", "seen_at"]
    per_row_sql = "struct(1L AS n, bigint(position) AS total, position AS best) AS sums"
    per_second_sql = (
        "struct(count(*) AS n, sum(position) AS total, min(position) AS best) AS sums"
    )
    with sized_shuffles(df.sparkSession, df.count()) as n_tasks:
        regular_df, hot_df = split_hot_groups(
            filter_on_chart(df).select("row_seq", *time_keys, "position"), group_keys
        )
        regular_df = regular_df.repartition(n_tasks, *group_keys)
        result_df = _aggregate_trailing_day(
            regular_df.selectExpr("row_seq", *time_keys, per_row_sql)
        )
        if hot_df is None:
            return result_df
        per_second_df = _aggregate_trailing_day(
            hot_df.groupBy(*time_keys).agg(F.expr(per_second_sql))
        )
        return result_df.unionByName(
            stored(
                lookup_join(hot_df.drop("position"), per_second_df, time_keys),
                "hot-days",
            )
        )


def summarize_titles(df: DataFrame) -> DataFrame:
    """Summarize each title's debut, peak, median position, reach, and latest artist and streams."""
    sort_key = "struct(seen_at, row_seq)"
    agg_exprs = [
        f"max_by(artist, {sort_key}) FILTER (WHERE artist IS NOT NULL) AS artist",
        "min(seen_at) AS first_seen_at",
        "max(seen_at) AS last_seen_at",
        f"min_by(position, {sort_key}) AS debut_position",
        "min(position) AS peak_position",
        "min(struct(position, seen_at)).seen_at AS peak_at",
        "median(position) AS median_position",
        f"max_by(streams, {sort_key}) FILTER (WHERE streams IS NOT NULL) AS latest_streams",
    ]
    on_chart_df = filter_on_chart(df)
    # The exact median keeps one counter per distinct position, so at most 100 per title.
    summary_df = on_chart_df.groupBy("title").agg(*map(F.expr, agg_exprs))
    reach_df = (
        on_chart_df.groupBy("title", "chart_id", "chart_day")
        .agg(F.min("position").alias("best"))
        .groupBy("title")
        .agg(
            F.count_distinct("chart_id").alias("n_charts"),
            F.count_distinct("chart_day").alias("n_days"),
            F.expr("count(DISTINCT if(best = 1, chart_day, NULL)) AS days_at_top"),
        )
    )
    *leading_cols, latest_streams_col = summary_df.columns
    return summary_df.join(reach_df, "title").select(
        *leading_cols, *reach_df.columns[1:], latest_streams_col
    )


def spread(df: DataFrame) -> DataFrame:
    """Rank each title's chart debuts by time, for titles that appear on at least two charts."""
    debuts_df = (
        filter_on_chart(df)
        .groupBy("title", "chart_id")
        .agg(
            F.min("seen_at").alias("first_seen_at"),
            F.min_by("position", F.struct("seen_at", "row_seq")).alias(
                "entry_position"
            ),
        )
    )
    arrival_key = "struct(first_seen_at, chart_id)"
    ranked_df = with_window_columns(
        checkpoint(debuts_df),
        ["title"],
        ["first_seen_at", "chart_id"],
        earlier=row_index(),
        n_charts=group_total(),
        origin=min_before(arrival_key),
    )
    return ranked_df.where("n_charts >= 2").selectExpr(
        *debuts_df.columns,
        "earlier + 1 AS arrival_no",
        "coalesce(origin.chart_id, chart_id) AS origin_chart_id",
        "coalesce(bigint(first_seen_at - origin.first_seen_at), 0) AS lag_seconds",
    )


def _aggregate_trailing_day(df: DataFrame) -> DataFrame:
    """Replace each row's `sums` with aggregates over its trailing 24 hours.

    A sliding window frame would be rescanned for every row. Instead, combine two running
    aggregates: today up to this time of day, and yesterday from this time of day onward.
    """
    passthrough_cols = [name for name in df.columns if name != "sums"]
    exploded_df = df.selectExpr("*", "explode(array(0, 1)) AS days_later").selectExpr(
        *passthrough_cols,
        "date_add(date(seen_at), days_later) AS day",
        "seen_at - CAST(date(seen_at) AS timestamp_ntz) AS time_of_day",
        "if(days_later = 0, sums, NULL) AS today",
        "if(days_later = 1, sums, NULL) AS yesterday",
    )
    day_window = Window.partitionBy("chart_id", "title", "day")
    windows = {
        "today": day_window.orderBy("time_of_day"),
        "yesterday": day_window.orderBy(F.desc("time_of_day")),
    }
    n_rows, position_sum = (
        sum(
            F.zeroifnull(F.sum(f"{day}.{name}").over(window))
            for day, window in windows.items()
        )
        for name in ("n", "total")
    )
    best_position = F.least(
        *(F.min(f"{day}.best").over(window) for day, window in windows.items())
    )
    return (
        exploded_df.withColumns(
            {"n_rows": n_rows, "total": position_sum, "best_position": best_position}
        )
        .where("today IS NOT NULL")
        .selectExpr(
            *passthrough_cols,
            "n_rows",
            "total / n_rows AS mean_position",
            "best_position",
        )
    )
