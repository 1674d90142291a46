"""Connected components and PageRank, implemented with iterative joins and partial aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint, new_work_dir
from chartlab.operators.skew import lookup_join, prepare_lookup_join
from chartlab.sinks.tables import VersionedTable

_STEPS_PER_CHECKPOINT = 5


def connected_components(undirected_edges_df: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the minimum node of its component, given undirected edges (a, b).

    Root nodes have no row of their own. The algorithm alternates large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond"), which contracts even a long
    chain in a logarithmic number of steps and never collects a node's adjacency list.
    """
    spark = undirected_edges_df.sparkSession
    edges_df = undirected_edges_df.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    # Unlike a checkpoint, a table also resets the plan's size estimate, which each step would square.
    edges_table = VersionedTable(
        spark, new_work_dir(spark, "components"), edges_df.schema
    )
    while True:
        edges_table.replace(edges_df.distinct())
        edges_df = edges_table.read()
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(checkpoint(_large_star(edges_df).distinct()))


def page_rank(
    nodes_df: DataFrame, edges_df: DataFrame, steps: int, damping: float = 0.85
) -> DataFrame:
    """Return the `score` of each `node` after `steps` iterations of weighted PageRank.

    `edges_df` has the columns (source, target, weight). Scores start uniform and sum to 1. The
    teleport mass and the scores of dangling nodes are redistributed uniformly through a virtual
    hub node, so each iteration is one join and one aggregation, with no total to collect in between.
    """
    nodes_df = checkpoint(nodes_df.select(F.struct("node").alias("key")))
    uniform_share = F.lit(1 / max(nodes_df.count(), 1))
    hub = F.struct(F.lit(None).cast(edges_df.schema["source"].dataType).alias("node"))
    edges_df = edges_df.selectExpr(
        "struct(source AS node) AS source", "struct(target AS node) AS target", "weight"
    )
    out_weights_df = edges_df.groupBy("source").agg(F.sum("weight").alias("sent"))
    edge_transitions_df = lookup_join(edges_df, out_weights_df, ["source"]).select(
        "source", "target", (damping * F.col("weight") / F.col("sent")).alias("share")
    )
    from_hub_df = nodes_df.select(
        hub.alias("source"), F.col("key").alias("target"), uniform_share.alias("share")
    )
    transitions_df = lookup_join(
        edge_transitions_df.unionByName(from_hub_df),
        out_weights_df.withColumnRenamed("source", "target"),
        ["target"],
        "left",
    )
    # Each contribution to a node also credits the hub with the part that the node won't propagate.
    teleport_share = F.col("share") * F.when(F.col("sent").isNull(), 1.0).otherwise(
        1 - damping
    )
    to_hub_df = transitions_df.groupBy("source").agg(
        hub.alias("target"), F.sum(teleport_share).alias("share")
    )
    transitions_df = checkpoint(transitions_df.drop("sent").unionByName(to_hub_df))

    scores_df = transitions_df.where("source.node IS NULL").selectExpr(
        "target AS source", "share AS score"
    )
    join_scores = prepare_lookup_join(transitions_df, scores_df, ["source"])
    for step in range(1, steps + 1):
        new_scores_df = (
            join_scores(scores_df)
            .groupBy("target")
            .agg(F.expr("sum(share * score) AS score"))
        )
        scores_df = new_scores_df.withColumnRenamed("target", "source")
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores_df = checkpoint(scores_df)
    return scores_df.select("source.node", "score").where("node IS NOT NULL")


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = lookup_join(edges_df, min_neighbours_df, ["root"], "left")
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges_df, _find_min_neighbours(edges_df), ["node"])
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (end, is_higher)"
    )
    degree_checks_df = endpoints_df.groupBy("end").agg(
        F.expr("any(is_higher) AND count(*) > 1 AS unfinished")
    )
    return not degree_checks_df.agg(F.expr("any(unfinished)")).first()[0]
