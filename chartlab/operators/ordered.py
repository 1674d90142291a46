"""Skew-tolerant window functions.

A standard window sorts each group in a single task. `with_window_columns` uses one for non-skewed
groups. A hot group is range-partitioned into blocks, each block gets its own window, and one
summary row per block supplies the contribution of the other blocks. Both paths give the same rows.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint
from chartlab.operators.skew import find_hot_groups, lookup_join


class BlockWindowFunction(NamedTuple):
    """A window function that can be evaluated block by block.

    `along` evaluates it over a window of either rows or block summaries. `summary` aggregates a
    block, given the value and the sort key. `combine` merges the within-block result with the
    cross-block result.
    """

    value: str
    along: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: str) -> BlockWindowFunction:
    """Sum a SQL expression over the group's preceding rows, giving 0 for the first row."""
    return BlockWindowFunction(
        value,
        lambda column, window: F.coalesce(
            F.sum(column).over(_preceding_frame(window)), F.lit(0)
        ),
        lambda column, _: F.sum(column),
        operator.add,
    )


def row_index() -> BlockWindowFunction:
    """Return the zero-based row number within the group."""
    return sum_before("1")


def max_before(value: str) -> BlockWindowFunction:
    """Return the maximum value over the group's preceding rows."""
    return BlockWindowFunction(
        value,
        lambda column, window: F.max(column).over(_preceding_frame(window)),
        lambda column, _: F.max(column),
        F.greatest,
    )


def min_before(value: str) -> BlockWindowFunction:
    """Return the minimum value over the group's preceding rows."""
    return BlockWindowFunction(
        value,
        lambda column, window: F.min(column).over(_preceding_frame(window)),
        lambda column, _: F.min(column),
        F.least,
    )


def last_before(value: str) -> BlockWindowFunction:
    """Return the last non-null value in the group's preceding rows."""
    return BlockWindowFunction(
        value,
        lambda column, window: F.last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda column, order: F.max_by(column, F.when(column.isNotNull(), order)),
        F.coalesce,
    )


def next_value(value: str) -> BlockWindowFunction:
    """Return the next row's value, or null for the group's last row. Values must be non-null."""
    return BlockWindowFunction(
        value, lambda column, window: F.lead(column).over(window), F.min_by, F.coalesce
    )


def group_total(value: str = "1") -> BlockWindowFunction:
    """Sum a SQL expression over the whole group; by default, count its rows."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return BlockWindowFunction(
        value,
        lambda column, window: F.sum(column).over(window.rowsBetween(*unbounded_frame)),
        lambda column, _: F.sum(column),
        lambda _, cross_block_total: cross_block_total,
    )


def with_window_columns(
    df: DataFrame, keys: list[str], order: list[str], **columns: BlockWindowFunction
) -> DataFrame:
    """Add window `columns` partitioned by `keys`, or over the whole table if `keys` is empty.

    `order` lists SQL expressions that sort ascending; negate a number to sort it descending.
    """
    sort_key = [F.expr(sql) for sql in order]
    if not keys:
        return _evaluate_in_blocks(
            df.repartitionByRange(*sort_key), keys, sort_key, columns
        )
    window_cols = _build_window_columns(
        columns, Window.partitionBy(*keys).orderBy(*sort_key)
    )
    hot_groups = find_hot_groups(df, keys)
    if not hot_groups:
        return df.withColumns(window_cols)
    # Set the partition count explicitly, or AQE would coalesce ranges that compress well.
    hot_df = checkpoint(df.where(hot_groups.is_hot)).repartitionByRange(
        hot_groups.n_tasks, *keys, *sort_key
    )
    non_hot_df = df.where(~hot_groups.is_hot).withColumns(window_cols)
    return non_hot_df.unionByName(_evaluate_in_blocks(hot_df, keys, sort_key, columns))


def as_of(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """As-of join: add the latest `value_col` at or before each left row's `time_col`, or null.

    `right_df` has the join `keys`, `time_col` and `value_col`; ties on `time_col` resolve to the
    greatest value. Both sides are unioned and sorted together, so the join never fans out.
    """
    union_df = left_df.withColumn("_asker", F.xxhash64(*left_df.columns)).unionByName(
        right_df.withColumnRenamed(value_col, "_fact"), allowMissingColumns=True
    )
    forward_filled_df = with_window_columns(
        union_df,
        keys,
        [time_col, "_asker", "_fact"],
        **{value_col: last_before("_fact")},
    )
    return forward_filled_df.where("_asker IS NOT NULL").select(
        *left_df.columns, value_col
    )


def top_k_per_group(
    df: DataFrame, keys: list[str], order: list[str], k: int, rank_col: str
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    Spark applies a rank limit of up to 1000 in every map task before the shuffle, so a hot group
    shuffles only `k` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*(F.expr(sql) for sql in order))
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= k
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _build_window_columns(
    columns: dict[str, BlockWindowFunction], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: func.along(F.expr(func.value), window) for name, func in columns.items()
    }


def _evaluate_in_blocks(
    partitioned_df: DataFrame,
    keys: list[str],
    order: list[Column],
    columns: dict[str, BlockWindowFunction],
) -> DataFrame:
    # Range bounds are non-deterministic, so checkpoint to give both consumers the same blocks.
    # Wrap the group key in a struct so that it joins even if it contains nulls or has no columns.
    blocks_df = checkpoint(
        partitioned_df.withColumns(
            {"_group": F.struct(F.lit(0), *keys), "_block": F.spark_partition_id()}
        )
    )
    n_blocks = blocks_df.rdd.getNumPartitions()
    within_block_cols = _build_window_columns(
        columns, Window.partitionBy("_group", "_block").orderBy(*order)
    )
    if n_blocks <= 1:
        return blocks_df.withColumns(within_block_cols).drop("_group", "_block")

    cross_block_window = Window.partitionBy("_group").orderBy("_block")
    carry_cols, result_cols = [], []
    for name, func in columns.items():
        summary = func.summary(F.expr(func.value), F.struct(*order))
        carry_cols.append(
            func.along(summary, cross_block_window).alias(f"_carry_{name}")
        )
        result_cols.append(
            func.combine(within_block_cols[name], F.col(f"_carry_{name}")).alias(name)
        )
    carry_df = blocks_df.groupBy("_group", "_block").agg(*carry_cols)
    # Partition by block ID, since hash partitioning could assign several blocks to one task.
    repartitioned_df = blocks_df.repartitionById(n_blocks, "_block")
    return lookup_join(repartitioned_df, carry_df, ["_group", "_block"]).select(
        *partitioned_df.columns, *result_cols
    )
