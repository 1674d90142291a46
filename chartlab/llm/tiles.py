"""Blockwise comparison within groups of any size, without materializing row pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from chartlab.checkpoints import stored
from chartlab.operators.skew import lookup_join_stored


def group_into_tiles(
    df: DataFrame, keys: list[str], row_id: str, is_resident: Column, weight: Column
) -> GroupedData:
    """Split each `keys` group into blocks of total `weight` about 1, and group by block pair.

    Residents are compared with every row in their group; the other rows (visitors) are compared
    only with residents. Each block pair is a tile with the columns of `df`. Use
    `get_block_indices` to separate its two blocks.
    """
    block_counts = df.groupBy(*keys).agg(
        F.ceil(F.sum(F.when(is_resident, weight).otherwise(0))).alias("n_resident"),
        F.ceil(F.sum(F.when(is_resident, 0).otherwise(weight))).alias("n_visiting"),
    )
    joined = lookup_join_stored(
        df, stored(block_counts.where("n_resident > 0"), "block-counts"), keys
    )
    n_resident = F.col("n_resident")
    n_visiting = F.col("n_visiting")
    row_hash = F.xxhash64(row_id)
    visitor_block = n_resident + F.pmod(row_hash, n_visiting)
    n_replicas = n_resident + F.when(is_resident, n_visiting).otherwise(0)
    replicated = joined.select(
        *df.columns,
        F.when(is_resident, F.pmod(row_hash, n_resident))
        .otherwise(visitor_block)
        .alias("block"),
        F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias("partner"),
    )
    tile_keys = {
        "first": F.least("block", "partner"),
        "second": F.greatest("block", "partner"),
    }
    return replicated.withColumns(tile_keys).drop("partner").groupBy(*keys, *tile_keys)


def get_block_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's resident block and paired block, which may be the same."""
    blocks = tile["block"].to_numpy()
    return tuple(
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("first", "second")
    )
