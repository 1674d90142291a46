"""Split oversized cells so that the cell count is not limited by a single k-means fit.

Each oversized cell is clustered independently: one task fits sub-cells to a sample of the rows
assigned to it, then each row gets a home sub-cell and neighboring sub-cells to probe. The centroids
stay in a table and are joined to size-bounded partitions of their cell, so nothing is collected.

An assignment is a row (vec_id, embedding, label, dims, cell, home, visits, outer). `home` is the
vector's primary cell, where it is a resident, and `visits` lists the other cells it probes. `outer`
holds its cell, home and visits at each parent level. Other columns are passed through.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import stored
from chartlab.llm.cells import (
    SAMPLES_PER_CELL,
    Cells,
    estimate_boundary_margin,
    fit_spherical_kmeans,
    to_unit_vectors,
)
from chartlab.operators.skew import lookup_join_stored

CELL_KEYS = ["label", "dims", "cell"]
_LEVELS_SCHEMA = "array<struct<cell: bigint, home: bigint, visits: array<bigint>>>"
_SPLITS_SCHEMA = "label string, dims int, cell bigint, n_parts bigint, centroids binary, reach double"
_VALUES_PER_TASK = 2**22
_MAX_SPLITS = 4


def get_top_level_assignments(vectors: DataFrame) -> DataFrame:
    """Return one assignment for each vector's `home` cell and one for each cell in `visits`."""
    return _explode_cells(vectors.withColumn("outer", F.array().cast(_LEVELS_SCHEMA)))


@dataclass(frozen=True)
class CellSplitter:
    """Splits cells with more than `max_rows` residents into sub-cells of about `target_rows`."""

    threshold: float
    sigmas: float
    max_rows: int
    target_rows: int

    def refined(self, assignments: DataFrame) -> DataFrame:
        """Reassign the rows of oversized cells to sub-cells, one level at a time.

        A cell is split only if that halves its comparisons; otherwise it is compared exhaustively.
        Splitting does not help with a dense cluster of near-duplicates.
        """
        for _ in range(_MAX_SPLITS):
            oversized = stored(self._overfull(assignments), "overfull-cells")
            if oversized.isEmpty():
                break
            members = lookup_join_stored(
                assignments.select(*CELL_KEYS, "vec_id", "embedding"),
                oversized,
                CELL_KEYS,
            )
            hashed = members.withColumn(
                "draw", F.expr("pmod(xxhash64(vec_id, cell), n_stays)")
            )
            samples = hashed.where(F.col("draw") < SAMPLES_PER_CELL * F.col("n_cells"))
            fitted = samples.groupBy(*CELL_KEYS).applyInArrow(
                lambda sample: self._fit(sample), _SPLITS_SCHEMA
            )
            splits = stored(fitted, "cell-splits")
            if splits.isEmpty():
                break
            assignments = stored(
                _reassign_to_subcells(assignments, splits), "sub-cells"
            )
        return assignments

    def _overfull(self, assignments: DataFrame) -> DataFrame:
        sizes = assignments.groupBy(*CELL_KEYS).agg(
            F.expr("count_if(cell = home) AS n_residents"),
            F.expr("count(*) AS n_stays"),
        )
        rows_per_task = _VALUES_PER_TASK / F.col("dims")
        n_cells = F.least(
            F.col("n_stays") / self.target_rows, rows_per_task / SAMPLES_PER_CELL
        )
        return sizes.where(F.col("n_residents") > self.max_rows).withColumns(
            {
                "n_cells": F.ceil(n_cells),
                "n_parts": F.ceil(F.col("n_stays") / rows_per_task),
            }
        )

    def _fit(self, sample: pa.Table) -> pa.Table:
        """Fit a cell's split and return it as one row, or none if it saves too few comparisons."""
        sample = sample.sort_by([("draw", "ascending"), ("vec_id", "ascending")])
        sizes = sample[:1].to_pylist()[0]
        vectors = to_unit_vectors(sample["embedding"])
        # Center the vectors, since their shared direction does not distinguish them.
        margin = estimate_boundary_margin(
            vectors - vectors.mean(axis=0), self.threshold, self.sigmas
        )
        cells = Cells(fit_spherical_kmeans(vectors, sizes["n_cells"]), margin)
        should_split = (
            cells.share_compared(vectors) <= sizes["n_residents"] / sizes["n_stays"] / 2
        )
        split = sample.select([*CELL_KEYS, "n_parts"])[:1]
        split = split.append_column("centroids", pa.array([cells.centroids.tobytes()]))
        return split.append_column("reach", pa.array([margin])).filter([should_split])


def _explode_cells(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn(
        "cell", F.explode(F.array_prepend("visits", F.col("home")))
    )


def _reassign_to_subcells(assignments: DataFrame, splits: DataFrame) -> DataFrame:
    joined = lookup_join_stored(
        assignments, splits.select(*CELL_KEYS, "n_parts"), CELL_KEYS, "left"
    )
    next_level_columns = {
        "outer": F.array_append("outer", F.struct("cell", "home", "visits")),
        "part": F.expr("pmod(xxhash64(vec_id), n_parts)"),
    }
    to_reassign = joined.where("n_parts IS NOT NULL").withColumns(next_level_columns)
    to_reassign = to_reassign.drop("n_parts", "home", "visits")
    replicated_splits = splits.withColumn(
        "part", F.expr("explode(sequence(0L, n_parts - 1))")
    ).drop("n_parts")
    cogrouped = to_reassign.groupBy(*CELL_KEYS, "part").cogroup(
        replicated_splits.groupBy(*CELL_KEYS, "part")
    )
    schema = f"{to_reassign.schema.toDDL()}, home bigint, visits array<bigint>"
    subcell_ids = {
        "home": F.xxhash64("cell", "home"),
        "visits": F.transform("visits", lambda subcell: F.xxhash64("cell", subcell)),
    }
    reassigned = _explode_cells(
        cogrouped.applyInArrow(_assign, schema).withColumns(subcell_ids)
    )
    return (
        joined.where("n_parts IS NULL")
        .drop("n_parts")
        .unionByName(reassigned.drop("part"))
    )


def _assign(part: pa.Table, split: pa.Table) -> pa.Table:
    if not len(part):
        return pa.table({})
    fitted = split.to_pylist()[0]
    cells = Cells(
        np.frombuffer(fitted["centroids"]).reshape(-1, fitted["dims"]), fitted["reach"]
    )
    home_cells, probe_cells = cells.assign(to_unit_vectors(part["embedding"]))
    return part.append_column("home", pa.array(home_cells)).append_column(
        "visits", probe_cells.to_arrow()
    )
