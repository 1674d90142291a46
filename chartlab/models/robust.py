"""Per-title linear regression with Huber loss, which is robust to position outliers.

Models are fitted by iteratively reweighted least squares (IRLS). Rows are shuffled once, and each
task iterates locally on many titles at a time. A title too large for one task is split into random
chunks. Averaging the chunks' coefficients gives a close initial estimate, and the few remaining
iterations run as aggregations over all of the title's rows.

Streams are normalised per title to x, with mean 0 and unit range. The `level` and `tilt` columns
hold the intercept and slope with respect to x.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint
from chartlab.operators.skew import lookup_join_stored, prepare_lookup_join

ROBUST_MODELS_SCHEMA = (
    "title string, n_rows bigint, slope double, intercept double, mean_loss double"
)
# The loss is quadratic for residuals up to this many positions and linear beyond that.
_HUBER_DELTA = 2.0
# Once no fitted value changes by more than 0.2% of the Huber delta, the weighted residuals are
# within that fraction of a dual solution, and the loss within twice that fraction of its minimum.
_CONVERGENCE_TOLERANCE = 0.002 * _HUBER_DELTA
_ROWS_PER_BUCKET = 20_000


def fit_robust_lines(rows: DataFrame, piece_rows: int = 100_000) -> DataFrame:
    """Return each title's coefficients and mean Huber loss, fitted on trainable `rows`.

    The loss is within 0.5% of the minimum. No task holds much more than `piece_rows` rows of a
    single title.
    """
    points_df = rows.select("row_seq", "title", "streams", "position")
    title_stats_df = checkpoint(
        points_df.groupBy("title").agg(
            F.count("*").alias("n_rows"),
            F.avg("streams").alias("centre"),
            F.expr(
                "coalesce(try_divide(1, double(max(streams)) - min(streams)), 0D) AS scale"
            ),
        )
    )
    total_rows, max_title_rows = (
        count or 0
        for count in title_stats_df.agg(F.sum("n_rows"), F.max("n_rows")).first()
    )
    if max_title_rows <= piece_rows:
        return _fit_chunks(points_df.withColumn("piece", F.lit(0)), total_rows)

    large_titles_df = title_stats_df.where(F.col("n_rows") > piece_rows)
    chunk_id = F.pmod(
        F.xxhash64("row_seq"), F.ceil(F.coalesce("n_rows", F.lit(1)) / piece_rows)
    )
    with_counts_df = lookup_join_stored(
        points_df, large_titles_df.select("title", "n_rows"), ["title"], "left"
    )
    chunk_models_df = checkpoint(
        _fit_chunks(with_counts_df.withColumn("piece", chunk_id), total_rows)
    )
    averaged_models_df = chunk_models_df.groupBy("title").agg(
        F.avg("slope").alias("slope"), F.avg("intercept").alias("intercept")
    )
    initial_models_df = large_titles_df.join(averaged_models_df, "title").selectExpr(
        "title",
        "centre",
        "scale",
        "intercept + slope * centre AS level",
        "coalesce(try_divide(slope, scale), 0D) AS tilt",
    )
    return chunk_models_df.join(large_titles_df, "title", "left_anti").unionByName(
        _refine_fits(points_df, initial_models_df)
    )


def _fit_chunks(points_df: DataFrame, n_rows: int) -> DataFrame:
    bucket_id = F.pmod(F.xxhash64("title", "piece"), n_rows // _ROWS_PER_BUCKET + 1)
    chunks_df = points_df.select("title", "piece", "streams", "position")
    return chunks_df.groupBy(bucket_id).applyInPandas(_fit_bucket, ROBUST_MODELS_SCHEMA)


def _fit_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    streams = rows["streams"].astype(float)
    by_chunk = streams.groupby([rows["title"], rows["piece"]])
    chunk_stats = by_chunk.agg(
        n_rows="size", centre="mean", low="min", high="max"
    ).reset_index()
    streams_range = (chunk_stats["high"] - chunk_stats["low"]).to_numpy()
    centre = chunk_stats["centre"].to_numpy()
    scale = 1 / np.where(streams_range > 0, streams_range, np.inf)
    group_ids = by_chunk.ngroup().to_numpy()
    x = (streams.to_numpy() - centre[group_ids]) * scale[group_ids]
    intercept, slope, loss = _fit_irls(group_ids, x, rows["position"].to_numpy(float))
    return chunk_stats[["title", "n_rows"]].assign(
        slope=slope * scale,
        intercept=intercept - slope * scale * centre,
        mean_loss=loss / chunk_stats["n_rows"],
    )


def _fit_irls(
    group_ids: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run IRLS and return the intercept, slope and total loss of each group in `group_ids`.

    A group stops iterating when it converges or when rounding error stops its loss decreasing.
    """
    n_groups = group_ids.max() + 1
    intercept, slope = np.zeros((2, n_groups))
    loss, step_size = np.full((2, n_groups), np.inf)
    is_active = np.ones(n_groups, bool)
    while is_active.any():
        abs_residual = np.abs(y - intercept[group_ids] - slope[group_ids] * x)
        clipped, weights = np.minimum(
            abs_residual, _HUBER_DELTA
        ), _HUBER_DELTA / np.maximum(abs_residual, _HUBER_DELTA)
        previous_loss = loss
        loss = np.where(
            is_active,
            np.bincount(group_ids, clipped * (abs_residual - clipped / 2), n_groups),
            loss,
        )
        is_active &= (step_size > _CONVERGENCE_TOLERANCE) & (loss < previous_loss)

        sums = [
            np.bincount(group_ids, weights * term, n_groups)[is_active]
            for term in (1, x, y, x * x, x * y)
        ]
        mean_x, mean_y, mean_xx, mean_xy = np.array(sums[1:]) / sums[0]
        variance = mean_xx - mean_x**2
        new_slope = (mean_xy - mean_x * mean_y) / np.where(
            variance > 0, variance, np.inf
        )
        new_intercept = mean_y - new_slope * mean_x
        step_size[is_active] = np.abs(new_intercept - intercept[is_active]) + np.abs(
            new_slope - slope[is_active]
        )
        intercept[is_active], slope[is_active] = new_intercept, new_slope

        active_row_mask = is_active[group_ids]
        group_ids, x, y = (
            group_ids[active_row_mask],
            x[active_row_mask],
            y[active_row_mask],
        )
    return intercept, slope, loss


def _refine_fits(points_df: DataFrame, initial_models_df: DataFrame) -> DataFrame:
    """Continue the `_fit_irls` iterations from `initial_models_df`, with one aggregation each."""
    infinity = F.lit(np.inf)
    models_df = checkpoint(
        initial_models_df.withColumns({"earlier_loss": infinity, "moved": infinity})
    )
    join_models = prepare_lookup_join(points_df, models_df, ["title"])
    while models_df.where(F.col("moved") > _CONVERGENCE_TOLERANCE).count():
        models_df = checkpoint(
            _update_coefficients(
                _compute_weighted_means(join_models(models_df), models_df.columns)
            )
        )
    return _compute_weighted_means(
        join_models(models_df), models_df.columns
    ).selectExpr(
        "title",
        "n_rows",
        "tilt * scale AS slope",
        "level - tilt * scale * centre AS intercept",
        "mean_loss",
    )


def _compute_weighted_means(points_df: DataFrame, model_cols: list[str]) -> DataFrame:
    terms = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    return (
        points_df.selectExpr(
            *model_cols, "(streams - centre) * scale AS x", "double(position) AS y"
        )
        .selectExpr("*", "abs(y - level - tilt * x) AS miss")
        .withColumn("near", F.least("miss", F.lit(_HUBER_DELTA)))
        .withColumn("w", _HUBER_DELTA / F.greatest("miss", F.lit(_HUBER_DELTA)))
        .groupBy(*model_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("avg(near * (miss - near / 2)) AS mean_loss"),
            *(
                F.expr(f"sum(w * {term}) / sum(w) AS mean_{name}")
                for name, term in terms.items()
            ),
        )
    )


def _update_coefficients(means_df: DataFrame) -> DataFrame:
    slope_sql = "if(variance > 0, (mean_xy - mean_x * mean_y) / variance, 0D)"
    step_size_sql = "abs(new_level - level) + abs(new_tilt - tilt)"
    return (
        means_df.withColumn("variance", F.expr("mean_xx - mean_x * mean_x"))
        .withColumn("new_tilt", F.expr(slope_sql))
        .withColumn("new_level", F.expr("mean_y - new_tilt * mean_x"))
        .selectExpr(
            "title",
            "centre",
            "scale",
            "new_level AS level",
            "new_tilt AS tilt",
            "mean_loss AS earlier_loss",
            f"if(mean_loss < earlier_loss, {step_size_sql}, 0D) AS moved",
        )
    )
