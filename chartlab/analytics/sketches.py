"""Approximate distinct counts and quantiles from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.functions.times import week_start
from chartlab.records.chart_rows import filter_valid_time

DAILY_SKETCHES_SCHEMA = "chart_day date, n_rows bigint, titles binary, artists binary"
# 2^14 registers give a standard error under 1%.
_HLL_BITS = 14
# This many values per level gives a quantile rank error of at most about 0.15%.
_KLL_SIZE = 2048


def build_daily_sketches(rows: DataFrame) -> DataFrame:
    """Return each day's row count and HyperLogLog sketches of its titles and artists."""
    # The sketch ignores empty strings, which are valid names here, so prefix every value with "#".
    sketches = [
        F.hll_sketch_agg(F.concat(F.lit("#"), name), _HLL_BITS).alias(f"{name}s")
        for name in ("title", "artist")
    ]
    return (
        filter_valid_time(rows)
        .groupBy("chart_day")
        .agg(F.count("*").alias("n_rows"), *sketches)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct titles and artists per day, per week and overall.

    Only the output of `build_daily_sketches` is needed.
    """
    periods_expr = (
        "stack(3, 'day', chart_day, 'week', monday, 'all', NULL) AS (grain, period)"
    )
    return (
        sketches.withColumn("monday", week_start(F.col("chart_day")))
        .selectExpr("*", periods_expr)
        .groupBy("grain", "period")
        .agg(
            F.expr("coalesce(period, min(chart_day)) AS period_start"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("n_titles"),
            F.hll_sketch_estimate(F.hll_union_agg("artists")).alias("n_artists"),
        )
        .drop("period")
    )


def estimate_stream_quantiles(rows: DataFrame) -> DataFrame:
    """Return the min, max and approximate 10th, 50th and 90th percentiles of streams per position.

    A KLL sketch stores 64-bit values exactly, so every estimate is a value from the input.
    """
    position_stats = rows.dropna(subset=["streams", "position"]).groupBy("position")
    position_stats = position_stats.agg(
        F.count("*").alias("n_rows"),
        F.min("streams").alias("min_streams"),
        F.max("streams").alias("max_streams"),
        F.kll_sketch_agg_bigint("streams", _KLL_SIZE).alias("sketch"),
    )
    quantiles = [
        f"kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D) AS p{percentile}"
        for percentile in (10, 50, 90)
    ]
    return position_stats.selectExpr(
        "position", "n_rows", "min_streams", *quantiles, "max_streams"
    )
