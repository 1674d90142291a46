"""Semantic deduplication of embeddings (based on Abbas et al., "SemDeDup").

Exact duplicates are collapsed first. Spherical k-means assigns each distinct vector a primary cell,
and a vector near a boundary also probes the adjacent cell; oversized cells are split the same way.
Each cell is divided into blocks, and each pair of blocks is one matrix product in one task. The
task emits only a count and a representative per vector, so pairs are never written out, regardless
of group size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import stored
from chartlab.llm.cells import SAMPLES_PER_CELL, Cells, to_unit_vectors
from chartlab.llm.expressions import digest
from chartlab.llm.ragged import Ragged
from chartlab.llm.subcells import CELL_KEYS, CellSplitter, get_top_level_assignments
from chartlab.llm.tiles import get_block_indices, group_into_tiles
from chartlab.operators.graphs import connected_components
from chartlab.operators.skew import lookup_join_stored

_VALID_VECTOR_FILTER = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    cell_rows: int = 256,
    sigmas: float = 4.0,
    max_sample_values: int = 2**24,
    block_rows: int = 2048,
    max_cell_rows: int = 16_384,
) -> DataFrame:
    """Link same-label `vectors` (vec_id, embedding, label) with cosine similarity >= `threshold`.

    The result has `vec_id`, `n_links` (the number of directly linked vectors), `component_id` (the
    smallest id in the connected component) and `kept`, which marks that representative.

    Cells are fitted on a sample of at most `max_sample_values` scalar values. On average they hold
    `cell_rows` vectors of the largest label, or the square root of its row count if that is larger.
    Cells with over `max_cell_rows` vectors of one label are split into sub-cells of about
    `block_rows`, which also bounds task memory. A pair is missed only if it crosses a cell boundary
    by more than `sigmas` standard deviations; infinite `sigmas` gives exact results.

    A vector gets no links if it is null, empty or all zeros, contains a null or non-finite value,
    or has a null label. Vectors of different dimensions are never linked. Rows with a null id are
    dropped, and rows sharing an id are deduplicated by smallest hash. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "string(label) AS label", "embedding"
    )
    content_hash = F.when(
        F.expr(_VALID_VECTOR_FILTER), digest(F.col("label"), F.col("embedding"))
    )
    rows = rows.dropna(subset="vec_id").withColumn("digest", content_hash)
    vector_digests = stored(
        rows.groupBy("vec_id").agg(F.min("digest").alias("digest")), "vector-digests"
    )
    duplicate_counts = vector_digests.groupBy("digest").agg(
        F.expr("min(vec_id) AS vec_id"), F.expr("count(*) AS copies")
    )
    distinct_vectors = (
        rows.drop("vec_id").dropDuplicates(["digest"]).join(duplicate_counts, "digest")
    )
    distinct_vectors = stored(
        distinct_vectors.withColumn("dims", F.size("embedding")), "distinct-vectors"
    )

    assigned_vectors = _assign_cells(
        distinct_vectors.drop("digest"), threshold, cell_rows, sigmas, max_sample_values
    )
    splitter = CellSplitter(threshold, sigmas, max_cell_rows, block_rows)
    assignments = splitter.refined(get_top_level_assignments(assigned_vectors))
    tiles = group_into_tiles(
        assignments, CELL_KEYS, "vec_id", F.expr("cell = home"), F.lit(1 / block_rows)
    )
    links = tiles.applyInArrow(
        lambda tile: _link_tile_vectors(tile, threshold),
        "vec_id bigint, n_links bigint, least bigint",
    )
    links = stored(links, "vector-links")
    link_counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.selectExpr("vec_id AS a", "least AS b"))

    vector_groups = distinct_vectors.join(link_counts, "vec_id", "left")
    vector_groups = vector_groups.join(
        components.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    )
    vector_groups = vector_groups.selectExpr(
        "digest",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(root, vec_id) AS root",
    )
    return lookup_join_stored(
        vector_digests, stored(vector_groups, "vector-groups"), ["digest"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root, vec_id) = vec_id AS kept",
    )


def _assign_cells(
    vectors: DataFrame,
    threshold: float,
    cell_rows: int,
    sigmas: float,
    max_sample_values: int,
) -> DataFrame:
    """Add each vector's primary cell (`home`) and probed cells (`visits`).

    Vectors whose dimension differs from that of the largest (label, dims) group share one cell.
    """
    single_cell_df = vectors.selectExpr(
        "*", "0L AS home", "CAST(array() AS array<bigint>) AS visits"
    )
    largest_group = (
        vectors.groupBy("label", "dims")
        .count()
        .orderBy(F.desc("count"), "dims")
        .first()
    )
    if largest_group is None:
        return single_cell_df
    dims_match = F.col("dims") == largest_group["dims"]
    matching_df = vectors.where(dims_match)
    target_cells = math.ceil(
        largest_group["count"] / max(cell_rows, math.sqrt(largest_group["count"]))
    )
    sample_size = min(
        SAMPLES_PER_CELL * target_cells,
        max(max_sample_values // largest_group["dims"], 1),
    )
    downsampled_df = matching_df.where(
        F.pmod(F.xxhash64("vec_id"), max(matching_df.count() // (2 * sample_size), 1))
        == 0
    )
    sample = (
        downsampled_df.orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
        .select("embedding")
        .toArrow()
    )
    if not len(sample):
        return single_cell_df
    n_cells = math.ceil(sample_size / SAMPLES_PER_CELL)
    cells = Cells.fit(to_unit_vectors(sample["embedding"]), n_cells, threshold, sigmas)
    broadcast_cells = vectors.sparkSession.sparkContext.broadcast(tuple(cells))

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            primary_cells, probes = Cells(*broadcast_cells.value).assign(
                to_unit_vectors(batch["embedding"])
            )
            batch = batch.append_column("home", pa.array(primary_cells))
            yield batch.append_column("visits", probes.to_arrow())

    schema = f"{vectors.schema.toDDL()}, home bigint, visits array<bigint>"
    return stored(
        matching_df.mapInArrow(assign_batches, schema).union(
            single_cell_df.where(~dims_match)
        ),
        "cells",
    )


def _link_tile_vectors(tile: pa.Table, threshold: float) -> pa.Table:
    """Return `n_links` and the smallest connected id (`least`) for each linked vector in a tile."""
    tile = tile.sort_by("vec_id")
    left, right = get_block_indices(tile)
    vectors = to_unit_vectors(tile["embedding"])
    linked = vectors[left] @ vectors[right].T >= threshold
    if left[0] == right[0]:
        linked = np.triu(linked, 1)
    linked &= _owned_pair_mask(tile, left, right)
    for depth in range(len(tile["outer"][0])):
        level = pa.Table.from_struct_array(pc.list_element(tile["outer"], depth))
        linked &= (
            _owned_pair_mask(level, left, right)
            | _owned_pair_mask(level, right, left).T
        )

    row_mask = linked.any(axis=1)
    column_mask = linked.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    linked = linked[np.ix_(row_mask, column_mask)]
    nodes = np.union1d(left, right)
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[np.ix_(np.searchsorted(nodes, left), np.searchsorted(nodes, right))] = (
        linked
    )
    adjacency |= adjacency.T
    ids, duplicate_counts = (
        tile[name].to_numpy()[nodes] for name in ("vec_id", "copies")
    )
    n_links = np.einsum("ij,j->i", adjacency, duplicate_counts)
    return pa.table(
        {
            "vec_id": ids,
            "n_links": n_links,
            "least": ids[_find_component_roots(adjacency)],
        }
    )


def _owned_pair_mask(
    level: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs counted in this `cell`, which must be the left row's primary cell.

    Two vectors that probe each other's cells are compared twice, but counted only in the cell with
    the lower id.
    """
    cell = level["cell"][0].as_py()
    primary_cells = level["home"].to_numpy()
    right_cells, right_cell_indices = np.unique(
        primary_cells[right], return_inverse=True
    )
    probes = Ragged.of_lists(level["visits"]).take(left)
    probes = probes.where((probes.values < cell) & np.isin(probes.values, right_cells))
    counted_elsewhere = np.zeros((len(left), len(right_cells)), bool)
    counted_elsewhere[probes.owners(), np.searchsorted(right_cells, probes.values)] = (
        True
    )
    return (primary_cells[left] == cell)[:, None] & ~counted_elsewhere[
        :, right_cell_indices
    ]


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
