"""Exact basket similarity and item co-occurrence.

Both operators take `basket_items`, a DataFrame of distinct, non-null (basket, item) rows.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint
from chartlab.operators.ordered import (
    group_total,
    row_index,
    with_window_columns,
    top_k_per_group,
)
from chartlab.operators.skew import (
    lookup_join,
    lookup_join_stored,
    get_shuffle_partitions,
)

_ROWS_PER_PIECE = 500


def find_similar_baskets(basket_items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs (basket_a < basket_b) with a Jaccard similarity of at least `threshold`.

    Similarity is n_shared / n_union, and `threshold` must be positive.

    Uses prefix filtering with items sorted by ascending frequency: two baskets can only be similar
    if both have enough items remaining from their first shared item on (Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection"). An item found in nearly every basket sorts
    last, so it generates candidates only for the smallest baskets. It still counts when the
    candidates are verified.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    with_frequency = lookup_join(
        basket_items,
        basket_items.groupBy("item").agg(F.count("*").alias("n_rows")),
        ["item"],
    )
    ordered = with_window_columns(
        with_frequency,
        ["basket"],
        ["n_rows", "item"],
        passed=row_index(),
        size=group_total(),
    )
    shared_items = checkpoint(
        ordered.where("n_rows > 1").selectExpr(
            "item", "n_rows", "basket", "size", "size - passed AS remaining"
        )
    )

    def min_overlap_sql(overlap: str, total_size: str) -> str:
        return f"{overlap} * {numerator + denominator} >= {numerator} * ({total_size})"

    def select_prefix(alias: str, prefix_filter: str) -> DataFrame:
        basket_struct = f"struct(size, basket, remaining) AS {alias}"
        return shared_items.where(prefix_filter).selectExpr(
            "item", "n_rows", basket_struct
        )

    candidates = (
        _salted_join(
            select_prefix("large", f"remaining * {denominator} >= {numerator} * size"),
            select_prefix("small", min_overlap_sql("remaining", "size + size")),
            "item",
        )
        .where("small < large")
        .where(
            min_overlap_sql(
                "least(small.remaining, large.remaining)", "small.size + large.size"
            )
        )
        .selectExpr(
            "small.basket AS a", "large.basket AS b", "small.size + large.size AS sizes"
        )
        .distinct()
    )
    return (
        _count_shared_items(checkpoint(candidates), shared_items)
        .where(min_overlap_sql("n_shared", "sizes"))
        .selectExpr(
            "least(a, b) AS basket_a",
            "greatest(a, b) AS basket_b",
            "n_shared",
            "sizes - n_shared AS n_union",
        )
    )


def top_cooccurring_items(
    basket_items: DataFrame, k: int, small_basket_limit: int = 256
) -> DataFrame:
    """Return each item's top `k` co-occurring items, breaking ties by the lowest companion.

    The columns are item, companion, n_baskets and companion_no. Baskets with at most
    `small_basket_limit` items are exploded into item pairs, which bounds the work per row. Larger
    baskets are also counted exactly, but without generating all their item pairs.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    with_size = checkpoint(lookup_join(basket_items, basket_sizes, ["basket"]))
    # Repartition explicitly: AQE would size the tasks by the input, not by the exploded output.
    counts = (
        with_size.where(F.col("size") <= small_basket_limit)
        .repartition(get_shuffle_partitions(basket_items.sparkSession), "basket")
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
        .select(F.explode("items").alias("item"), "items")
        .select("item", F.explode("items").alias("companion"))
        .groupBy("item", "companion")
        .agg(F.count("*").alias("n_baskets"))
    )
    large_baskets = with_size.where(F.col("size") > small_basket_limit).drop("size")
    if large_baskets.count():
        counts = _add_large_baskets(counts, large_baskets, k)
    non_self_pairs = counts.where("item <> companion")
    return top_k_per_group(
        non_self_pairs, ["item"], ["-n_baskets", "companion"], k, "companion_no"
    )


def _add_large_baskets(counts: DataFrame, basket_items: DataFrame, k: int) -> DataFrame:
    """Add large-basket co-occurrences to `counts`, including new pairs that can reach the top `k`.

    Items in exactly the same large baskets form an equivalence class, and overlap is counted
    between classes. A companion that shares no small basket with an item is ranked by that overlap
    alone, so only the top k + 1 companions per class are kept (one may be the item itself).
    Overlap for the pairs already in `counts` is computed separately, for those pairs only.
    """
    item_classes = checkpoint(
        basket_items.groupBy("item").agg(
            F.expr(
                "struct(bit_xor(xxhash64(basket)), bit_xor(xxhash64(1, basket))) AS class"
            )
        )
    )
    basket_classes = checkpoint(
        lookup_join_stored(basket_items, item_classes, ["item"]).drop("item").distinct()
    )
    companions = item_classes.selectExpr("item AS companion", "class AS other")
    lowest_companions = checkpoint(
        top_k_per_group(companions, ["other"], ["companion"], k + 1, "place")
    )
    representatives = lowest_companions.where("place = 1").selectExpr(
        "other AS class", "companion AS leader"
    )
    basket_sizes = basket_classes.groupBy("basket").agg(F.count("*").alias("n_rows"))
    with_size = checkpoint(
        lookup_join(
            lookup_join_stored(basket_classes, representatives, ["class"]),
            basket_sizes,
            ["basket"],
        )
    )
    overlaps = (
        _salted_join(
            with_size.drop("leader"),
            with_size.withColumnRenamed("class", "other"),
            "basket",
        )
        .groupBy("class", "other", "leader")
        .agg(F.count("*").alias("n_large"))
    )
    top_classes = checkpoint(
        top_k_per_group(overlaps, ["class"], ["-n_large", "leader"], k + 1, "place")
    )
    candidates = lookup_join_stored(
        top_classes.drop("place"), lowest_companions.drop("place"), ["other"]
    )
    top_companions = top_k_per_group(
        candidates, ["class"], ["-n_large", "companion"], k + 1, "place"
    )
    large_basket_pairs = lookup_join(
        item_classes, top_companions.select("class", "companion", "n_large"), ["class"]
    )

    existing_pairs = lookup_join_stored(
        counts, item_classes.toDF("item", "a"), ["item"], "left"
    )
    existing_pairs = checkpoint(
        lookup_join_stored(
            existing_pairs, item_classes.toDF("companion", "b"), ["companion"], "left"
        )
    )
    class_pairs = checkpoint(existing_pairs.select("a", "b").dropna().distinct())
    class_pair_counts = _count_shared_items(
        class_pairs, basket_classes.selectExpr("class AS basket", "basket AS item")
    )
    existing_pairs = lookup_join(
        existing_pairs,
        class_pair_counts.withColumnRenamed("n_shared", "n_large"),
        ["a", "b"],
        "left",
    )
    return (
        existing_pairs.selectExpr(
            "item", "companion", "n_baskets + coalesce(n_large, 0) AS n_baskets"
        )
        .unionByName(
            large_basket_pairs.selectExpr("item", "companion", "n_large AS n_baskets")
        )
        .groupBy("item", "companion")
        .agg(F.max("n_baskets").alias("n_baskets"))
    )


def _count_shared_items(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Return the materialized basket `pairs` (a, b) that share items, with the count `n_shared`.

    A basket may have many pairs, many items or both, so the join is salted on a two-dimensional
    grid: pairs are hashed to the grid's rows and items to its columns, and each side is replicated
    along the other axis.
    """
    items = basket_items.selectExpr("basket AS a", "item")

    def count_buckets(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy("a").agg(
            F.ceil(F.count("*") / _ROWS_PER_PIECE).alias(f"n_{axis}")
        )

    def add_salt(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        return lookup_join_stored(df, grid_sizes, ["a"]).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), F.col(f"n_{hash_axis}")).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_axis}") - 1)).alias(
                replica_axis
            ),
        )

    grid_sizes = checkpoint(
        count_buckets(pairs, "row").join(count_buckets(items, "column"), "a")
    )
    return (
        add_salt(pairs, "row", "column")
        .join(add_salt(items, "column", "row"), ["a", "row", "column"])
        .join(basket_items.selectExpr("basket AS b", "item"), ["b", "item"])
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("n_shared"))
    )


def _salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many join, salting each key in proportion to its `n_rows`."""
    n_buckets = F.ceil(F.col("n_rows") / _ROWS_PER_PIECE)
    salted = left.withColumn("piece", F.pmod(F.xxhash64(*left.columns), n_buckets))
    replicated = right.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted.drop("n_rows").join(replicated.drop("n_rows"), [key, "piece"])
