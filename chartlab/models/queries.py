"""Model queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chartlab import schemas
from chartlab.analytics.identity import with_canonical_titles
from chartlab.checkpoints import checkpoint, new_work_dir
from chartlab.models import (
    evaluation,
    features,
    lines,
    multivariate,
    next_poll,
    trajectories,
)
from chartlab.models.pooled import predict_latest_rows
from chartlab.models.robust import fit_robust_lines
from chartlab.records.chart_rows import filter_trainable, get_untrainable_rows
from chartlab.records.messages import extract_observations
from chartlab.sinks.tables import VersionedTable
from chartlab.sources.tables import load, load_for_parsing, load_responses


def title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all titles by descending frequency."""
    return features.index_titles(load(spark, data_dir, "chart_rows"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set, with title index and streams as features and position as label."""
    df = load(spark, data_dir, "chart_rows")
    quarantine = VersionedTable(
        spark, new_work_dir(spark, "quarantine"), schemas.REJECTED_ROWS
    )
    quarantine.replace(get_untrainable_rows(df))
    record_cols = ["row_seq", "date_time", "title", "artist", "likes", "streams"]
    assembled_df = features.assemble_features(df.select(*record_cols, "position"))
    return assembled_df.select(*record_cols, "title_indexed", "features", "position")


def split_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a reproducible random 80/20 split to the training rows."""
    df = filter_trainable(load(spark, data_dir, "chart_rows"))
    return features.split_rows(df.select("row_seq", "title"))


def fit_title_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store per-title regressions of position on streams, and return their summaries."""
    df = filter_trainable(load(spark, data_dir, "chart_rows"))
    return lines.fit_and_store(df, new_work_dir(spark, "models")).select(
        "title", *lines.SUMMARY_COLUMNS
    )


def fit_unified_title_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one regression per canonical title, combining the rows of all its variants."""
    df = load(spark, data_dir, "chart_rows").select(*evaluation.OBSERVATION_COLUMNS)
    canonical_df = filter_trainable(with_canonical_titles(df))
    return lines.fit_and_store(canonical_df, new_work_dir(spark, "models")).select(
        "title", *lines.SUMMARY_COLUMNS
    )


def score_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the position of every training row using its title's stored model."""
    df = filter_trainable(load(spark, data_dir, "chart_rows")).select(
        *evaluation.OBSERVATION_COLUMNS
    )
    return lines.score(df, lines.fit_and_store(df, new_work_dir(spark, "models")))


def title_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily actuals with predictions for the title with the most training rows."""
    df = load(spark, data_dir, "chart_rows")
    return evaluation.summarize_title_by_day(df, evaluation.get_most_frequent_title(df))


def holdout_title_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's errors on a holdout set of its latest rows."""
    return evaluation.compute_holdout_errors(load(spark, data_dir, "chart_rows"))


def daily_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's daily errors in a backtest that retrains every midnight."""
    return evaluation.compute_backtest_errors(load(spark, data_dir, "chart_rows"))


def stale_title_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored models on topic messages and flag titles that need retraining."""
    train_df = filter_trainable(load(spark, data_dir, "chart_rows"))
    observations_df = checkpoint(
        extract_observations(load_for_parsing(spark, data_dir, "topic_messages"))
    )
    return evaluation.detect_drift(
        lines.fit_and_store(train_df, new_work_dir(spark, "models")), observations_df
    )


def prediction_error_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the errors of the per-title models by chart position."""
    return evaluation.compute_errors_by_position(load(spark, data_dir, "chart_rows"))


def predicted_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each chart's latest rows by predicted position."""
    return evaluation.rank_by_predicted_position(load(spark, data_dir, "chart_rows"))


def position_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose position is far from the one predicted from their streams."""
    return evaluation.find_outliers(load(spark, data_dir, "chart_rows"))


def robust_title_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression with Huber loss for each title."""
    return fit_robust_lines(filter_trainable(load(spark, data_dir, "chart_rows")))


def global_position_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear model of position on title index and streams across all titles."""
    return multivariate.fit_global_model(load(spark, data_dir, "chart_rows"))


def engagement_title_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-title ridge regression of position on streams, likes and comments."""
    return multivariate.fit_engagement_models(load(spark, data_dir, "chart_rows"))


def pooled_position_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each chart's latest rows with a pooled model that also handles unseen titles."""
    return predict_latest_rows(load(spark, data_dir, "chart_rows"))


def forecast_next_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each video's position at its chart's next poll."""
    return next_poll.forecast_positions(*load_responses(spark, data_dir))


def predict_chart_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each video exits its chart at the next poll."""
    return next_poll.predict_exit_probabilities(
        load(spark, data_dir, "playlist_responses")
    )


def trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles into five clusters by the shape of their chart trajectory."""
    return trajectories.cluster_shapes(
        trajectories.compute_shapes(load(spark, data_dir, "chart_rows"))
    )
