"""A pooled position model for all titles, including those unseen in training.

Chart, title and artist have too high a cardinality for one coefficient per value. They are
target-encoded with aggregates of their earlier positions, which a linear model combines with the
engagement metrics. To match inference, the weights are fitted on the latest 20% of the training
rows, with history features computed only from the rows before them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint
from chartlab.models.learners import predict_positions
from chartlab.operators.ordered import group_total, row_index, with_window_columns
from chartlab.operators.skew import lookup_join
from chartlab.records.chart_rows import IS_ON_CHART, filter_trainable

# Smoothing prior: each title or artist gets this many pseudo-rows at its chart's mean position.
_PRIOR_ROWS = 10
# Features are relative to the chart's mean position, so charts of different lengths are comparable.
_RELATIVE_FEATURES = [
    "1",
    "int(last_position IS NULL)",
    "last_position / chart_mean - 1",
    "stay_mean / chart_mean - 1",
    "title_lift",
    "artist_lift",
    "tanh(log_streams - last_log_streams)",
    "tanh((log_streams - chart_log_streams) / 4)",
    "tanh(try_divide(likes, streams))",
    "tanh(try_divide(comments, likes))",
]


def predict_latest_rows(df: DataFrame) -> DataFrame:
    """Predict positions for the latest 20% of each chart's rows, training on the rest."""
    on_chart_df = filter_trainable(df).where(IS_ON_CHART).drop("id", "date_time")
    indexed_df = with_window_columns(
        on_chart_df, ["chart_id"], ["row_seq"], place=row_index(), n=group_total()
    )
    period_sql = """
        CASE WHEN place >= n_train THEN 'test'
             WHEN place >= n_train - n_train DIV 5 THEN 'late' ELSE 'early' END AS period
    """
    split_df = checkpoint(
        indexed_df.withColumn("n_train", F.expr("n - n DIV 5")).selectExpr(
            *on_chart_df.columns,
            "log1p(greatest(streams, 0)) AS log_streams",
            period_sql,
        )
    )
    examples_df = split_df.where("period <> 'early'").withColumn(
        "is_test", F.expr("period = 'test'")
    )
    for join_keys, history_df in _build_history_features(
        split_df.where("period <> 'test'")
    ):
        examples_df = lookup_join(examples_df, history_df, join_keys, "left")
    return predict_positions(
        examples_df.withColumn("is_new_title", F.isnull("title_lift")),
        [f"chart_mean * ({feature})" for feature in _RELATIVE_FEATURES],
        "position",
        "chart_mean",
        ["row_seq", "chart_id", "title", "position", "is_new_title"],
    )


def _build_history_features(train_df: DataFrame) -> list[tuple[list[str], DataFrame]]:
    """Return historical chart, title and artist features as (join keys, lookup table) pairs.

    Features for test examples use all training rows; the others use only the early period.
    """
    chart_keys = ["is_test", "chart_id"]
    chart_title_keys = ["is_test", "chart_id", "title"]
    is_test_sql = (
        "explode(if(period = 'early', array(true, false), array(true))) AS is_test"
    )
    partial_aggs_df = checkpoint(
        train_df.selectExpr("*", is_test_sql)
        .groupBy(*chart_title_keys, "artist")
        .agg(
            F.count("*").alias("n"),
            F.sum("position").alias("positions"),
            F.sum("log_streams").alias("log_streams"),
            F.expr("max(struct(row_seq, position, log_streams)) AS last"),
        )
    )
    chart_stats_df = partial_aggs_df.groupBy(*chart_keys).agg(
        F.expr("sum(positions) / sum(n) AS chart_mean"),
        F.expr("sum(log_streams) / sum(n) AS chart_log_streams"),
    )
    chart_title_stats_df = partial_aggs_df.groupBy(*chart_title_keys).agg(
        F.expr("sum(positions) / sum(n) AS stay_mean"),
        F.expr("max(last).position AS last_position"),
        F.expr("max(last).log_streams AS last_log_streams"),
    )
    enriched_df = lookup_join(partial_aggs_df, chart_stats_df, chart_keys)
    lift = F.expr(f"sum(positions / chart_mean - n) / (sum(n) + {_PRIOR_ROWS})")
    return [(chart_keys, chart_stats_df), (chart_title_keys, chart_title_stats_df)] + [
        (
            ["is_test", name],
            enriched_df.groupBy("is_test", name).agg(lift.alias(f"{name}_lift")),
        )
        for name in ("title", "artist")
    ]
