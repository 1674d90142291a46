"""Hot key detection and skew-aware joins.

A group is hot if it has more rows than an average shuffle partition and is large enough to be
worth splitting. `spark.chartlab.hotGroupRows` overrides that rule with a fixed row threshold.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from chartlab.checkpoints import cached, checkpoint
from chartlab.operators.columns import find_range_index
from chartlab.session import get_conf_bytes, settings

_log = logging.getLogger(__name__)

HOT_GROUP_ROWS = "spark.chartlab.hotGroupRows"
_MIN_HOT_GROUP_ROWS = 50_000
# Enough sampled rows to estimate a group's size to within about 5%.
_MIN_SAMPLE_ROWS = 500
_SPLITS_PER_PARTITION = 4
_HASH_TABLE_BYTES = 16 * 2**20
_ROWS_PER_TASK = 250_000
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


class HotGroups(NamedTuple):
    """A plan for splitting the hot groups of a DataFrame.

    `pieces` is the number of salt buckets that a row's group needs, which is 1 unless `is_hot`.
    `n_tasks` is the total number of tasks to distribute the hot rows across. Given an order
    column, `block` range-partitions each hot group on it, with indexes from 0 to `last_block`.
    Both are 0 for other groups.
    """

    is_hot: Column
    pieces: Column
    n_tasks: int
    block: Column
    last_block: Column

    def __bool__(self) -> bool:
        """Return whether any group is hot."""
        return self.n_tasks > 0


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring AQE's initial count if set."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count needed for `n_rows`, at least the session's shuffle partition count."""
    return max(get_shuffle_partitions(spark), math.ceil(n_rows / _ROWS_PER_TASK))


@contextmanager
def sized_shuffles(spark: SparkSession, n_rows: int) -> Iterator[int]:
    """Temporarily set the shuffle partition count from `estimate_task_count`, and yield it."""
    n_tasks = estimate_task_count(spark, n_rows)
    conf_keys = ["spark.sql.shuffle.partitions", _INITIAL_PARTITIONS]
    with settings(spark, dict.fromkeys(conf_keys, str(n_tasks))):
        yield n_tasks


def find_hot_groups(
    df: DataFrame, keys: list[str], order: str | None = None
) -> HotGroups:
    """Detect hot groups in one pass. `order` optionally names an integer column to split them on.

    Group sizes are estimated from a sample of the hashed keys. The estimates only select the
    execution strategy, so results are exact either way. The number of groups larger than an
    average partition is below the partition count, so only that many counts are collected, along
    with the total.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    fixed_threshold = int(df.sparkSession.conf.get(HOT_GROUP_ROWS, "0"))
    fraction = min(_MIN_SAMPLE_ROWS / (fixed_threshold or _MIN_HOT_GROUP_ROWS), 1.0)
    key_hash = f"xxhash64({', '.join(keys)})"
    zero = F.lit(0)
    sample = df.selectExpr(*keys, f"{order or 0} AS _place").sample(fraction, seed=0)
    sample = sample.selectExpr(f"{key_hash} AS key_hash", "_place")
    with cached(sample) if order else nullcontext():
        counts = (
            sample.rollup("key_hash")
            .count()
            .orderBy(F.desc("count"))
            .take(n_partitions + 1)
        )
        group_sizes = {group_hash: count / fraction for group_hash, count in counts}
        total_rows = group_sizes.pop(None, 0)
        threshold = fixed_threshold or max(
            _MIN_HOT_GROUP_ROWS, total_rows / n_partitions
        )
        hashes_by_splits = _group_by_split_count(group_sizes, threshold, n_partitions)
        if not hashes_by_splits:
            return HotGroups(F.lit(False), F.lit(1), 0, zero, zero)
        hot_hashes_sql = ", ".join(chain(*hashes_by_splits.values()))
        total_splits = sum(n * len(hashes) for n, hashes in hashes_by_splits.items())
        bounds = (
            _compute_range_bounds(
                sample.where(f"key_hash IN ({hot_hashes_sql})"), total_splits
            )
            if order
            else []
        )
    _log.info(
        "splitting hot groups of %s, the largest of about %d rows",
        keys,
        max(group_sizes.values()),
    )
    is_hot = F.expr(f"{key_hash} IN ({hot_hashes_sql})")
    cases = (
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n}L"
        for n, hashes in hashes_by_splits.items()
    )
    return HotGroups(
        is_hot,
        F.when(is_hot, F.expr(f"CASE {' '.join(cases)} END")).otherwise(1),
        min(total_splits, n_partitions),
        (
            F.when(is_hot, find_range_index(F.col(order), bounds)).otherwise(0)
            if order
            else zero
        ),
        F.when(is_hot, len(bounds)).otherwise(0),
    )


def split_hot_groups(
    df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into (non-hot rows, hot rows). The second is None if no group is hot."""
    hot = find_hot_groups(df, keys)
    return (df.where(~hot.is_hot), df.where(hot.is_hot)) if hot else (df, None)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    hot: HotGroups | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup table with few rows per join key.

    The lookup table is materialized and measured first. It is broadcast if it fits within
    `spark.sql.autoBroadcastJoinThreshold`. Otherwise hot keys are salted with a hash of the whole
    row, so `df` should include a column that distinguishes rows with the same key. `how` is inner,
    left, left_semi or left_anti. Pass `hot` if it is already known, to skip hot key detection.
    """
    return lookup_join_stored(df, checkpoint(lookup_df), keys, how, hot)


def lookup_join_stored(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    hot: HotGroups | None = None,
) -> DataFrame:
    """Like `lookup_join`, for a lookup table that is already stored and cheap to scan twice."""
    return _choose_join_strategy(df, keys, how, _measure_bytes(lookup_df), hot)(
        lookup_df
    )


def prepare_lookup_join(
    df: DataFrame, reference_df: DataFrame, keys: list[str], how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Plan a `lookup_join` once, for reuse with lookup tables no larger than `reference_df`."""
    return _choose_join_strategy(df, keys, how, _measure_bytes(reference_df))


def filter_by_batch_keys(
    df: DataFrame, batch_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Semi-join a large stored table to the keys of `batch_df`, which should be cheap to rescan.

    The batch's min/max range on the first key is pushed down to the scan, which skips files and
    row groups outside it. A small enough batch is also broadcast, to avoid shuffling the table.
    """
    batch_keys = batch_df.select(*keys)
    stats_exprs = [f"min({keys[0]})", f"max({keys[0]})", _table_size_sql(batch_keys)]
    min_key, max_key, size_bytes = batch_keys.selectExpr(*stats_exprs).first()
    in_range = df.where(F.col(keys[0]).between(min_key, max_key))
    return _choose_join_strategy(in_range, keys, "left_semi", size_bytes)(
        batch_keys.distinct()
    )


def _group_by_split_count(
    group_sizes: dict[int, float], threshold: float, n_partitions: int
) -> dict[int, list[str]]:
    """Return the hashes of groups above `threshold` as SQL literals, keyed by split count."""
    hashes_by_splits = defaultdict(list)
    for group_hash, size in group_sizes.items():
        if size > threshold:
            # Round up to a power of two so that each row has only a few CASE branches to evaluate.
            partitions_needed = 2 ** math.ceil(
                math.log2(min(size / threshold, n_partitions))
            )
            hashes_by_splits[_SPLITS_PER_PARTITION * partitions_needed].append(
                f"{group_hash}L"
            )
    return hashes_by_splits


def _compute_range_bounds(sample: DataFrame, n_ranges: int) -> list[int]:
    probabilities = ", ".join(f"{i / n_ranges}D" for i in range(1, n_ranges))
    quantiles = f"percentile_approx(_place, array({probabilities}), {20 * n_ranges})"
    return sorted(set(sample.selectExpr(quantiles).first()[0]))


def _measure_bytes(df: DataFrame) -> int:
    return df.selectExpr(_table_size_sql(df)).first()[0]


def _choose_join_strategy(
    df: DataFrame,
    keys: list[str],
    how: str,
    size_bytes: int,
    hot: HotGroups | None = None,
) -> Callable[[DataFrame], DataFrame]:
    spark = df.sparkSession
    if size_bytes <= get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold"):
        return lambda lookup_df: df.join(F.broadcast(lookup_df), keys, how)
    # A shuffle hash join avoids sorting `df`, but each lookup partition must fit in memory. Either
    # hint stops Spark from broadcasting an oversized table whose size it underestimates.
    strategy = (
        "shuffle_hash"
        if size_bytes <= get_shuffle_partitions(spark) * _HASH_TABLE_BYTES
        else "merge"
    )
    _log.info(
        "%d bytes are too many to broadcast; using a %s join on %s",
        size_bytes,
        strategy,
        keys,
    )
    hot = find_hot_groups(df, keys) if hot is None else hot
    if not hot:
        return lambda lookup_df: df.join(lookup_df.hint(strategy), keys, how)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), hot.pieces))

    def join_with_salt(lookup_df: DataFrame) -> DataFrame:
        replicated = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), hot.pieces - 1))
        )
        return salted.join(replicated.hint(strategy), [*keys, "_salt"], how).drop(
            "_salt"
        )

    return join_with_salt


def _table_size_sql(df: DataFrame) -> str:
    """Build a SQL aggregate that estimates a table's in-memory size in bytes."""
    field_sizes = " + ".join(
        _value_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return f"coalesce(sum(8L + {field_sizes}), 0)"


def _value_size_sql(field_path: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StructType):
        field_sizes = [
            _value_size_sql(f"{field_path}.`{field.name}`", field.dataType)
            for field in data_type
        ]
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + (1L + {_value_size_sql(field_path, data_type.elementType)}) * coalesce(array_size({field_path}), 0)"
    if isinstance(data_type, (ArrayType, MapType)):
        return f"8 + 2 * coalesce(octet_length(to_json({field_path})), 0)"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({field_path}), 0)"
    return "24" if isinstance(data_type, DecimalType) else "8"
