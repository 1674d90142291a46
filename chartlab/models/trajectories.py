"""Clustering of titles by the shape of their chart trajectory."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint
from chartlab.operators.ordered import group_total, row_index, with_window_columns
from chartlab.records.chart_rows import filter_on_chart

N_SEGMENTS = 8
_MAX_ATTEMPTS = 10


def compute_shapes(df: DataFrame) -> DataFrame:
    """Compute each title's mean position in eight equal segments, centred on its overall mean.

    Segments are sized by row count. Titles with fewer rows than segments are excluded.
    """
    history_df = filter_on_chart(df).select("title", "position", "seen_at", "row_seq")
    indexed_df = with_window_columns(
        history_df,
        ["title"],
        ["seen_at", "row_seq"],
        place=row_index(),
        n=group_total(),
    )
    # Use a single division of integer values so that equal shapes are bitwise identical.
    deviation_exprs = (
        f"""(double(sum(position) FILTER (WHERE stage = {segment})) * count(*)
             - double(sum(position)) * count_if(stage = {segment}))
            / (double(count(*)) * count_if(stage = {segment}))"""
        for segment in range(N_SEGMENTS)
    )
    return (
        indexed_df.where(F.col("n") >= N_SEGMENTS)
        .withColumn("stage", F.expr(f"{N_SEGMENTS} * place DIV n"))
        .groupBy("title")
        .agg(F.expr(f"array({', '.join(deviation_exprs)}) AS shape"))
    )


def cluster_shapes(
    shapes_df: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Add `cluster_no` by running k-means on `shape`, retrying if any cluster is empty."""
    vectors_df = checkpoint(shapes_df).withColumn("features", array_to_vector("shape"))
    shape_counts_df = checkpoint(vectors_df.groupBy("shape").count())
    k = min(n_clusters, shape_counts_df.count())
    if k < 2:
        return vectors_df.select(*shapes_df.columns, F.lit(0).alias("cluster_no"))
    train_df = shape_counts_df.withColumn("features", array_to_vector("shape"))
    kmeans = KMeans(k=k, weightCol="count", predictionCol="cluster_no", maxIter=100)
    for attempt in range(_MAX_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(train_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
        # The default init mode can yield too few centroids; random init samples distinct shapes.
        kmeans.setInitMode("random")
    return model.transform(vectors_df).drop("features")
