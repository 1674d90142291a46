"""Multivariate linear models, solved from sufficient statistics computed in a single pass."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.models.features import with_title_index
from chartlab.models.lines import LINE_SUMS
from chartlab.operators.moments import Moments, mean, centred_product_sum
from chartlab.records.chart_rows import IS_TRAINABLE, filter_trainable

_COLLINEARITY_TOLERANCE = 1e-13


def fit_global_model(df: DataFrame) -> DataFrame:
    """Fit a single least-squares regression of position on title index and streams.

    The result is empty if there is no training data. A constant feature gets coefficient 0, as
    does the title index if the two features are collinear. Rows are aggregated by title before
    titles are indexed, so the raw rows are never joined or shuffled.
    """
    moments = Moments("title_indexed", "streams", ints=["position"])
    title_sums_df = (
        df.where("title IS NOT NULL")
        .groupBy("title")
        .agg(F.count("*").alias("n_stored"), *LINE_SUMS.of_rows(where=IS_TRAINABLE))
    )
    indexed_df = with_title_index(title_sums_df, "n_stored").where("n_rows > 0")
    sums_df = moments.with_constant(indexed_df, "title_indexed").agg(
        *moments.added_up()
    )
    column_by_symbol = {"t": "title_indexed", "x": "streams", "y": "position"}
    pairs = ["tt", "tx", "ty", "xx", "xy", "yy"]
    title_coef_sql = f"""
        CASE WHEN tt <= 0 THEN 0D
             WHEN xx <= 0 THEN ty / tt
             WHEN tt * xx - tx * tx <= {_COLLINEARITY_TOLERANCE} * tt * xx THEN 0D
             ELSE (ty * xx - xy * tx) / (tt * xx - tx * tx) END
    """
    return (
        sums_df.where("n_rows > 0")
        .selectExpr(
            "*",
            *(
                f"{centred_product_sum(column_by_symbol[a], column_by_symbol[b])} AS {a}{b}"
                for a, b in pairs
            ),
        )
        .withColumn("title_coef", F.expr(title_coef_sql))
        .withColumn(
            "streams_coef", F.expr("if(xx > 0, (xy - title_coef * tx) / xx, 0D)")
        )
        .withColumn(
            "unexplained",
            F.expr("greatest(yy - title_coef * ty - streams_coef * xy, 0D)"),
        )
        .selectExpr(
            "n_rows",
            "title_coef",
            "streams_coef",
            f"""{mean("position")} - title_coef * {mean("title_indexed")}
                - streams_coef * {mean("streams")} AS intercept""",
            "sqrt(unexplained / n_rows) AS rmse",
            "if(yy > 0, 1 - unexplained / yy, NULL) AS r2",
        )
    )


def fit_engagement_models(df: DataFrame, penalty: float = 0.1) -> DataFrame:
    """Fit a per-title ridge regression of position on standardised streams, likes and comments.

    Minimises the mean squared error plus `penalty` times the sum of squared weights. The features
    are highly correlated, so the L2 penalty keeps their weights well defined. A constant feature
    gets weight 0.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    feature_cols = ["streams", "likes", "comments"]
    sums_df = (
        filter_trainable(df)
        .dropna(subset=feature_cols)
        .groupBy("title")
        .agg(*Moments(*feature_cols, ints=["position"]).of_rows())
        .selectExpr(
            "*",
            *(
                f"sqrt(greatest({centred_product_sum(a, a)}, 0D)) AS norm_{a}"
                for a in feature_cols
            ),
        )
    )
    standardised_df = sums_df.selectExpr(
        "title",
        "n_rows",
        f"{mean('position')} AS intercept",
        f"{centred_product_sum('position', 'position')} / n_rows AS variance",
        *(
            f"coalesce(try_divide({centred_product_sum(a, b)}, norm_{a} * norm_{b}), 0D) AS {a}_{b}"
            for a, b in combinations(sorted(feature_cols), 2)
        ),
        *(
            f"coalesce(try_divide({centred_product_sum(a, 'position')}, norm_{a} * sqrt(n_rows)), 0D) AS {a}"
            for a in feature_cols
        ),
    )
    matrix = [
        [
            f"{1 + penalty}D" if a == b else "_".join(sorted([a, b]))
            for b in feature_cols
        ]
        for a in feature_cols
    ]
    weight_cols = [f"{name}_weight" for name in feature_cols]
    weights_df = standardised_df.withColumns(
        {
            name: F.expr(sql)
            for name, sql in zip(weight_cols, _solve(matrix, feature_cols))
        }
    )
    explained_variance_sql = " + ".join(
        f"{w} * ({a} + {penalty}D * {w})" for a, w in zip(feature_cols, weight_cols)
    )
    rmse_sql = f"sqrt(greatest(variance - ({explained_variance_sql}), 0D)) AS rmse"
    return weights_df.selectExpr("title", "n_rows", "intercept", *weight_cols, rmse_sql)


def _solve(matrix: list[list[str]], rhs: list[str]) -> list[str]:
    """Return SQL expressions that solve a symmetric 3x3 linear system using Cramer's rule."""
    numerator_matrices = (matrix[:row] + [rhs] + matrix[row + 1 :] for row in range(3))
    return [
        f"{_determinant(numerator)} / {_determinant(matrix)}"
        for numerator in numerator_matrices
    ]


def _determinant(matrix: list[list[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return f"""({a} * ({e} * {i} - {f} * {h})
              - {b} * ({d} * {i} - {f} * {g})
              + {c} * ({d} * {h} - {e} * {g}))"""
