"""Fit and apply MLlib estimators on a table of examples with a boolean `is_test` column.

Features and labels are SQL expressions. Null features are imputed as 0, so features should measure
a deviation from a typical value.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint
from chartlab.records.chart_rows import MAX_POSITION


def predict_positions(
    examples: DataFrame,
    features: list[str],
    target: str,
    baseline: str,
    keep_columns: list[str],
) -> DataFrame:
    """Return each test row's `keep_columns` and `prediction`: `baseline` plus a learned correction.

    The correction is a ridge regression, so it shrinks towards 0 when the training signal is weak
    and is 0 without training rows. Predictions are clamped to the valid range of chart positions.
    """
    with_baseline = [*keep_columns, f"{baseline} AS baseline"]
    train, test = _prepare_train_test(
        examples, features, f"{target} - {baseline}", with_baseline
    )
    if train.isEmpty():
        corrected = test.withColumn("correction", F.lit(0.0))
    else:
        estimator = LinearRegression(
            solver="normal", regParam=0.1, predictionCol="correction"
        )
        corrected = estimator.fit(train).transform(test)
    prediction = (
        f"least(greatest(baseline + correction, 1D), {MAX_POSITION}D) AS prediction"
    )
    return corrected.selectExpr(*keep_columns, prediction)


def predict_probabilities(
    examples: DataFrame, features: list[str], label: str, keep_columns: list[str]
) -> DataFrame:
    """Return each test row's `keep_columns` and `chance`, the predicted probability of `label`.

    The probability is 0.5 if there are no training rows.
    """
    train, test = _prepare_train_test(examples, features, label, keep_columns)
    if train.isEmpty():
        return test.select(*keep_columns, F.lit(0.5).alias("chance"))
    model = LogisticRegression(family="binomial", regParam=0.001, tol=1e-4).fit(train)
    return model.transform(test).select(
        *keep_columns, vector_to_array("probability")[1].alias("chance")
    )


def _prepare_train_test(
    examples: DataFrame, features: list[str], label: str, keep_columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    features_sql = ", ".join(f"coalesce(double({feature}), 0D)" for feature in features)
    checkpointed = checkpoint(
        examples.selectExpr(
            *keep_columns,
            "is_test",
            f"array({features_sql}) AS x",
            f"double({label}) AS label",
        )
    )
    vectors = checkpointed.withColumn("features", array_to_vector("x"))
    return vectors.where("NOT is_test"), vectors.where("is_test")
