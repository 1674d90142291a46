"""Test the generic operators against built-in windows, built-in joins and brute-force results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from chartlab.operators import graphs, ordered, similarity, skew
from chartlab.operators.moments import Moments, centred_product_sum
from chartlab.session import settings
from tests.support import (
    LARGE_SCALE_CONF,
    create_df,
    logged_events,
    get_physical_plan,
    values,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with half its rows on one key and some fully or partly null keys."""
    rng = random.Random(1)
    keys = [("hot", "hot")] * 5 + [
        (None, "a"),
        ("a", None),
        (None, None),
        ("b", "b"),
        ("c", "c"),
    ]
    rows = [(*rng.choice(keys), n, rng.choice([None, *range(9)])) for n in range(200)]
    return create_df(
        spark, [*rows, ("lone", "lone", 0, 1)], "a string, b string, n bigint, v int"
    )


@pytest.fixture
def baskets():
    rng = random.Random(1)
    sizes = [1, 1, 2, 3, 5, 8, 20]
    sampled = {
        n: {"hit", *map(str, rng.sample(range(30), rng.choice(sizes)))}
        for n in range(40)
    }
    return sampled | {
        40: {"hit"},
        41: {"hit"},
        42: {"alone"},
        43: {f"own {n}" for n in range(15)},
    }


def create_members_df(spark, baskets):
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    return create_df(spark, rows, "basket bigint, item string")


def max_partition_share(df):
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def test_only_groups_larger_than_a_partition_are_hot(spark):
    df = spark.range(600_000).selectExpr("id", "if(id % 3 = 0, -1, id % 7) AS key")
    regular_df, hot_df = skew.split_hot_groups(df, ["key"])
    assert values(hot_df.select("key").distinct(), "key") == [-1]
    assert regular_df.count() == 400_000
    assert not skew.find_hot_groups(regular_df, ["key"])
    assert not skew.find_hot_groups(df.where("false"), ["key"])


@pytest.mark.parametrize("keys", [[], ["a", "b"]], ids=["whole table", "groups"])
def test_blockwise_window_matches_builtin_window(spark, as_if_huge, lopsided, keys):
    partition_by = "PARTITION BY a, b" if keys else ""
    window_spec = f"{partition_by} ORDER BY n DESC, a"
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    functions = {
        "place": (ordered.row_index(), f"count(*) {over_preceding}"),
        "added": (ordered.sum_before("v"), f"coalesce(sum(v) {over_preceding}, 0)"),
        "most": (ordered.max_before("v"), f"max(v) {over_preceding}"),
        "least": (ordered.min_before("v"), f"min(v) {over_preceding}"),
        "before": (ordered.last_before("v"), f"last(v, true) {over_preceding}"),
        "after": (ordered.next_value("n"), f"lead(n) OVER ({window_spec})"),
        "total": (ordered.group_total("v"), f"sum(v) OVER ({partition_by})"),
    }
    columns = {name: function for name, (function, _) in functions.items()}
    actual_df = ordered.with_window_columns(lopsided, keys, ["-n", "a"], **columns)
    expected_df = lopsided.withColumns(
        {name: F.expr(sql) for name, (_, sql) in functions.items()}
    )
    assert values(actual_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_single_group_is_spread_across_partitions(spark):
    df = spark.range(4000).selectExpr("id", "id DIV 4000 AS key")
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "16"}):
        indexed_df = ordered.with_window_columns(
            df, ["key"], ["id"], place=ordered.row_index()
        )
        assert max_partition_share(indexed_df.where("place = id")) < 0.4
        assert (
            max_partition_share(
                skew.lookup_join(df, spark.range(2).toDF("key"), ["key"])
            )
            < 0.4
        )


def test_hot_group_stays_split_under_adaptive_execution(spark):
    df = spark.range(300_000).selectExpr("id", "if(id % 3 = 0, id % 1000, -1) AS key")
    indexed_df = ordered.with_window_columns(
        df, ["key"], ["id"], place=ordered.row_index()
    )
    assert max_partition_share(indexed_df.where("key = -1 AND place >= 0")) < 0.4


def test_as_of_join_returns_latest_fact_at_or_before_row_time(spark, as_if_huge):
    left_rows = [(key, time) for key in "ab" for time in range(20)]
    fact_rows = [("a", 5, 1), ("a", 5, 2), ("a", 15, 0), ("c", 0, 9)]
    df = create_df(spark, left_rows, "key string, time int")
    facts_df = create_df(spark, fact_rows, "key string, time int, fact int")
    actual = values(
        ordered.as_of(df, facts_df, ["key"], "time", "fact"), "key", "time", "fact"
    )
    assert [fact for _, _, fact in actual] == [None] * 5 + [2] * 10 + [0] * 5 + [
        None
    ] * 20


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_builtin_join(spark, as_if_huge, lopsided, how):
    lookup_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), ("b", 3), (None, 4), ("x", 5)],
        "a string, w int",
    )
    salted_df = skew.lookup_join(lopsided, lookup_df, ["a"], how)
    expected_df = lopsided.join(lookup_df, "a", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert values(salted_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_broadcast_decision_uses_measured_table_size(spark, lopsided, output):
    # These 20 MB compress to a few KB, and Spark's size estimate uses only the compressed size.
    spark.range(2000).selectExpr(
        "string(id) AS a", "repeat('x', 10000) AS w"
    ).write.parquet(output)
    lookup_df = spark.read.parquet(output)
    assert "BroadcastHashJoin" not in get_physical_plan(
        skew.lookup_join_stored(lopsided, lookup_df, ["a"])
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        skew.lookup_join_stored(lopsided, lookup_df.drop("w"), ["a"])
    )


def test_filter_by_batch_keys_pushes_down_key_range(spark, output):
    spark.range(100).write.parquet(output)
    table_df = spark.read.parquet(output)
    batch_df = create_df(spark, [(7,), (9,), (9,), (None,)], "id bigint")
    matched_df = skew.filter_by_batch_keys(table_df, batch_df, ["id"])
    assert "GreaterThanOrEqual(id,7), LessThanOrEqual(id,9)" in get_physical_plan(
        matched_df
    )
    assert values(matched_df, "id") == [7, 9]
    assert skew.filter_by_batch_keys(
        table_df, batch_df.where("false"), ["id"]
    ).isEmpty()


def test_moments_preserve_small_differences_between_large_values(spark):
    df = create_df(
        spark,
        [(n % 2, 10**17 + n, n * n) for n in range(5)],
        "part int, x bigint, y int",
    )
    moments = Moments("x", "y")
    sums_df = df.groupBy("part").agg(*moments.of_rows()).agg(*moments.added_up())
    assert tuple(
        sums_df.selectExpr(
            centred_product_sum("x", "x"), centred_product_sum("x", "y")
        ).first()
    ) == (10, 40)


def test_moments_are_exact_across_bigint_range(spark):
    rng = random.Random(4)
    starts = [0, 2**31 - 5, 2**32 - 5, 11 * 10**17, 2**63 - 11, -(2**63), -(2**31) - 5]
    groups = [[start + rng.randrange(11) for _ in range(50)] for start in starts]
    groups += [[2**63 - 1] * 50, [rng.choice([-(2**63), 2**63 - 1]) for _ in range(50)]]
    pairs = [(x, y) for x in groups for y in groups]
    rows = [
        (pair_id, n % 3, x[n], y[-n])
        for pair_id, (x, y) in enumerate(pairs)
        for n in range(50)
    ]
    moments = Moments("x", "y")
    grouped = create_df(spark, rows, "at int, part int, x bigint, y bigint").groupBy(
        "at", "part"
    )
    sums_df = (
        grouped.agg(*moments.of_rows())
        .groupBy("at")
        .agg(*moments.added_up())
        .orderBy("at")
    )
    expected = [
        (50 * sum(x[n] * y[-n] for n in range(50)) - sum(x) * sum(y)) / 50
        for x, y in pairs
    ]
    actual = [
        row[0] for row in sums_df.selectExpr(centred_product_sum("x", "y")).collect()
    ]
    assert actual == pytest.approx(expected, 1e-12)


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((150, n) for n in range(100, 130)),
        (200, 200),
        (150, 100),
    ]
    components_df = graphs.connected_components(create_df(spark, edges, "a int, b int"))
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 130), 150], 100
    )
    assert values(components_df, "node", "root") == sorted(expected.items())


def test_page_rank_redistributes_dangling_node_scores(spark):
    nodes = create_df(spark, [("a",), ("b",), ("c",)], "node string")
    edges = create_df(
        spark,
        [("a", "b", 3), ("a", "c", 1)],
        "source string, target string, weight int",
    )
    scores = dict(
        values(graphs.page_rank(nodes, edges, steps=1, damping=0.5), "node", "score")
    )
    assert scores == pytest.approx(
        {"a": 5 / 18, "b": 5 / 18 + 1 / 8, "c": 5 / 18 + 1 / 24}
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(1)], ids=str
)
def test_similar_baskets_match_brute_force_jaccard(spark, baskets, threshold):
    overlaps = [
        (a, b, len(baskets[a] & baskets[b]), len(baskets[a] | baskets[b]))
        for a, b in combinations(baskets, 2)
    ]
    actual_df = similarity.find_similar_baskets(
        create_members_df(spark, baskets), threshold
    )
    expected = [pair for pair in overlaps if Fraction(*pair[2:]) >= threshold]
    assert values(actual_df, *actual_df.columns) == expected


@pytest.mark.parametrize("small_basket", [0, 4, 100])
def test_cooccurring_items_are_independent_of_small_basket_threshold(
    spark, baskets, small_basket
):
    cooccurrences = defaultdict(Counter)
    for items in baskets.values():
        for item, other_item in permutations(items, 2):
            cooccurrences[item][other_item] += 1
    expected = [
        (item, i + 1, other_item, n)
        for item, counts in sorted(cooccurrences.items())
        for i, (other_item, n) in enumerate(
            sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:3]
        )
    ]
    actual_df = similarity.top_cooccurring_items(
        create_members_df(spark, baskets), 3, small_basket
    )
    assert (
        values(actual_df, "item", "companion_no", "companion", "n_baskets") == expected
    )


def test_candidate_verification_for_one_basket_is_spread_across_tasks(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(similarity, "_ROWS_PER_PIECE", 10)
    # Baskets 1 to 40 are each similar only to basket 0.
    rows = [(basket, item) for basket in range(41) for item in range(100)]
    rows += [
        (basket, 1000 * basket + item) for basket in range(1, 41) for item in range(80)
    ]
    actual_df = similarity.find_similar_baskets(
        create_df(spark, rows, "basket int, item int"), Fraction(1, 2)
    )
    with logged_events(spark, "TaskEnd") as tasks:
        pairs = values(actual_df, "basket_a", "basket_b", "n_shared")
    assert pairs == [(0, basket, 100) for basket in range(1, 41)]
    task_metrics = [task["Task Metrics"] for task in tasks]
    reducer_metrics = [
        m for m in task_metrics if m["Shuffle Read Metrics"]["Total Records Read"]
    ]
    assert (
        max(
            m["Shuffle Write Metrics"]["Shuffle Records Written"]
            for m in reducer_metrics
        )
        < 2000
    )
