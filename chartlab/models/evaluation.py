"""Error metrics and diagnostics for the per-title regressions. `rows` are stored chart rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint
from chartlab.models.lines import (
    LINE_COLUMNS,
    LINE_SUMS,
    PREDICTION_EXPR,
    fit_lines,
    score,
    solve_lines,
)
from chartlab.operators.ordered import group_total, row_index, with_window_columns
from chartlab.operators.skew import lookup_join
from chartlab.operators.takeovers import SLOT_KEY
from chartlab.records.chart_rows import filter_valid_time, filter_trainable

OBSERVATION_COLUMNS = ["row_seq", "chart_id", "title", "streams", "position"]
_MAE = "avg(abs(prediction - position)) AS mae"
_RMSE = "sqrt(avg(pow(prediction - position, 2))) AS rmse"
_BASELINE_RMSE = "sqrt(avg(pow(mean_position - position, 2))) AS baseline_rmse"


def hold_out_latest(rows: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Add `is_test`, true for the last n DIV 5 of each group's n rows."""
    indexed = with_window_columns(
        rows, keys, order_by, place=row_index(), n=group_total()
    )
    return indexed.selectExpr(*rows.columns, "place >= n - n DIV 5 AS is_test")


def compute_holdout_errors(rows: DataFrame) -> DataFrame:
    """Compute each title's errors on its latest 20% of rows, using a model fitted on the rest.

    `baseline_rmse` is the error of always predicting the mean training position.
    """
    history = filter_valid_time(filter_trainable(rows)).select(
        "row_seq", "title", "streams", "position", "seen_at"
    )
    train_test = checkpoint(
        hold_out_latest(history, ["title"], ["seen_at", "row_seq"]).drop("seen_at")
    )
    models = checkpoint(fit_lines(train_test.where("NOT is_test")))
    return (
        score(train_test.where("is_test"), models, "n_rows", "mean_position")
        .groupBy("title")
        .agg(
            F.max("n_rows").alias("n_train"),
            F.count("*").alias("n_test"),
            F.expr(_RMSE),
            F.expr(_MAE),
            F.expr(_BASELINE_RMSE),
        )
    )


def compute_backtest_errors(rows: DataFrame) -> DataFrame:
    """Compute each title's daily errors, using a model fitted on all its earlier days.

    Daily sums are accumulated over an expanding window per title to avoid refitting from scratch.
    """
    day_keys = ["title", "chart_day"]
    history = filter_valid_time(filter_trainable(rows)).select(
        "row_seq", *day_keys, "streams", "position"
    )
    prior_days = Window.partitionBy("title").orderBy("chart_day")
    prior_days = prior_days.rowsBetween(Window.unboundedPreceding, -1)
    daily_sums = history.groupBy(*day_keys).agg(*LINE_SUMS.of_rows())
    cumulative_sums = daily_sums.select(*day_keys, *LINE_SUMS.added_up(prior_days))
    models = solve_lines(cumulative_sums.where("n_rows > 0"), *day_keys).select(
        *day_keys, "n_rows", *LINE_COLUMNS
    )
    return (
        lookup_join(history, models, day_keys)
        .withColumn("prediction", F.expr(PREDICTION_EXPR))
        .groupBy(*day_keys)
        .agg(
            F.max("n_rows").alias("n_train"),
            F.count("*").alias("n_test"),
            F.avg("prediction").alias("mean_prediction"),
            F.expr(_MAE),
        )
    )


def compute_errors_by_position(rows: DataFrame) -> DataFrame:
    """Compute in-sample errors for each chart position, across all charts and titles."""
    return (
        _score_in_sample(rows)
        .groupBy("position")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("title").alias("n_titles"),
            F.avg("prediction").alias("mean_prediction"),
            F.expr(_MAE),
            F.expr(_RMSE),
            F.expr("max(abs(prediction - position)) AS max_error"),
        )
    )


def detect_drift(
    models: DataFrame, new_rows: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compute per-title errors of stored `models` on the later observations in `new_rows`.

    A title `is_stale` if it has no model, or if its RMSE exceeds the baseline RMSE by more than
    `tolerance`. The baseline always predicts the mean training position.
    """
    with_training_error = models.withColumnRenamed("rmse", "training_rmse")
    is_worse = F.col("rmse") > F.col("baseline_rmse") + tolerance
    return (
        score(new_rows, with_training_error, "training_rmse", "mean_position")
        .groupBy("title")
        .agg(
            F.count("*").alias("n_rows"),
            F.max("training_rmse").alias("training_rmse"),
            F.expr(_RMSE),
            F.expr(_BASELINE_RMSE),
        )
        .withColumn("is_stale", F.coalesce(is_worse, F.lit(True)))
    )


def find_outliers(
    rows: DataFrame, deviations: float = 3, tolerance: float = 0.001
) -> DataFrame:
    """Return rows whose absolute residual exceeds `deviations * title_rmse + tolerance`."""
    residuals = _score_in_sample(rows, "rmse").selectExpr(
        *OBSERVATION_COLUMNS, "position - prediction AS residual", "rmse AS title_rmse"
    )
    return residuals.where(
        F.abs("residual") > deviations * F.col("title_rmse") + tolerance
    )


def rank_by_predicted_position(rows: DataFrame) -> DataFrame:
    """Rank the latest row of each slot within its chart by predicted position.

    Predictions are rounded to six decimals, and ties are broken by actual position.
    """
    training = filter_trainable(rows)
    latest = training.groupBy(*SLOT_KEY).agg(
        F.expr("max(struct(row_seq, title, streams)) AS newest")
    )
    scored = score(
        latest.select(*SLOT_KEY, "newest.*"), checkpoint(fit_lines(training))
    )
    order_by = ["round(prediction, 6)", "position"]
    ranked = with_window_columns(
        checkpoint(scored), ["chart_id"], order_by, ahead=row_index()
    )
    return ranked.selectExpr(*scored.columns, "ahead + 1 AS predicted_rank")


def get_most_frequent_title(rows: DataFrame) -> str | None:
    """Return the title with the most trainable rows, breaking ties by ascending title."""
    top_row = (
        filter_trainable(rows)
        .groupBy("title")
        .count()
        .orderBy(F.desc("count"), "title")
        .first()
    )
    return top_row and top_row.title


def summarize_title_by_day(rows: DataFrame, title: str | None) -> DataFrame:
    """Aggregate one title's chart count, positions, streams and mean prediction by day."""
    return (
        filter_valid_time(_score_in_sample(rows.where(F.col("title") == title)))
        .groupBy("title", "chart_day")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("chart_id").alias("n_charts"),
            F.min("position").alias("best_position"),
            F.max("streams").alias("max_streams"),
            F.avg("position").alias("mean_position"),
            F.avg("prediction").alias("mean_prediction"),
        )
    )


def _score_in_sample(rows: DataFrame, *model_columns: str) -> DataFrame:
    training = filter_trainable(rows).select(*OBSERVATION_COLUMNS, "date_time")
    return score(training, checkpoint(fit_lines(training)), *model_columns)
