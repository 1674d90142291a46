"""Per-title least-squares linear regression of position on streams.

All titles are fitted in a single aggregation, and each model is one table row. Besides slope and
intercept, it stores the line in point-slope form: `level` is the prediction at the stream count
`anchor`. The anchor lies within the title's observed range, which avoids catastrophic cancellation
when stream counts reach billions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlab.operators.moments import (
    Moments,
    mean,
    mean_fractional_part,
    centred_product_sum,
    mean_integer_part,
)
from chartlab.operators.skew import lookup_join_stored
from chartlab.sinks.tables import VersionedTable

LINE_SUMS = Moments("streams", ints=["position"])
LINE_COLUMNS = ["slope", "anchor", "level"]
SUMMARY_COLUMNS = ["n_rows", "slope", "intercept", "r2"]
MODELS_SCHEMA = """
    title string, n_rows bigint, slope double, intercept double, r2 double, rmse double,
    mean_position double, anchor bigint, level double
"""
STREAMS_FROM_ANCHOR_EXPR = (
    "coalesce(double(try_subtract(streams, anchor)), double(streams) - anchor)"
)
PREDICTION_EXPR = f"level + slope * {STREAMS_FROM_ANCHOR_EXPR}"


def fit_lines(rows: DataFrame) -> DataFrame:
    """Fit one model per title on trainable `rows` and return the model table."""
    return solve_lines(rows.groupBy("title").agg(*LINE_SUMS.of_rows()), "title")


def fit_and_store(rows: DataFrame, path: str) -> DataFrame:
    """Fit models on trainable `rows`, write them as the next version of `path`, and reload them."""
    table = VersionedTable(rows.sparkSession, path, MODELS_SCHEMA)
    table.replace(fit_lines(rows))
    return table.read()


def solve_lines(sums: DataFrame, *keep_columns: str) -> DataFrame:
    """Compute a model from each row's `LINE_SUMS`, passing `keep_columns` through.

    Constant streams or a constant position give slope 0 and predict the mean position. r2 and rmse
    are in-sample, and r2 is null for a constant position.
    """
    moments = sums.selectExpr(
        "*",
        f"{centred_product_sum('streams', 'streams')} AS xx",
        f"{centred_product_sum('streams', 'position')} AS xy",
        f"{centred_product_sum('position', 'position')} AS yy",
        f"{mean_integer_part('streams')} AS anchor",
        f"{mean('position')} AS mean_position",
    )
    return moments.selectExpr(
        "*", "if(xx > 0 AND yy > 0, xy / xx, 0D) AS slope"
    ).selectExpr(
        *keep_columns,
        "n_rows",
        "slope",
        f"mean_position - slope * {mean('streams')} AS intercept",
        "if(yy > 0, least(slope * xy / yy, 1D), NULL) AS r2",
        "sqrt(greatest(yy - slope * xy, 0D) / n_rows) AS rmse",
        "mean_position",
        "anchor",
        f"mean_position - slope * {mean_fractional_part('streams')} AS level",
    )


def score(rows: DataFrame, models: DataFrame, *model_columns: str) -> DataFrame:
    """Add `prediction` and `model_columns` from each row's stored model, or nulls without one."""
    joined = lookup_join_stored(
        rows, models.select("title", *LINE_COLUMNS, *model_columns), ["title"], "left"
    )
    return joined.selectExpr(
        *rows.columns, f"{PREDICTION_EXPR} AS prediction", *model_columns
    )


def fit_with_documents(
    rows: DataFrame, arrival_order: Column, *run_keys: str
) -> DataFrame:
    """Fit each title's model and attach its document: its first row and that row's prediction."""
    document = F.expr("struct(position, artist, likes, streams, date_time AS datetime)")
    sums = rows.groupBy(*run_keys, "title").agg(
        *LINE_SUMS.of_rows(), F.min_by(document, arrival_order).alias("document")
    )
    fitted = solve_lines(sums, *run_keys, "title", "document").select("*", "document.*")
    return fitted.drop("document").withColumn("prediction", F.expr(PREDICTION_EXPR))
