"""Cluster similar sets from LSH candidate buckets without generating all pairs in each bucket.

Each member is compared with its bucket's centre, forming a star graph with one edge per member.
That fully resolves a bucket of near duplicates. However, members that do not match the centre may
still match each other. If a bucket still spans several connected components, each member outside
the largest becomes the centre of its own star. These stars are evaluated block by block within
tasks, so their candidate edges are never materialized.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import Store
from chartlab.llm.ragged import Ragged
from chartlab.llm.tiles import get_block_indices, group_into_tiles
from chartlab.operators.graphs import connected_components
from chartlab.operators.skew import find_hot_groups, lookup_join_stored

_SETS_PER_BLOCK, _SHINGLES_PER_BLOCK = 512, 2**20

Numbers = Column | np.ndarray


def find_shared_buckets(sets: DataFrame, store: Store) -> DataFrame:
    """Return the members and `centre` of each shared `bucket` in `sets` (doc_id, size, buckets)."""
    members = sets.select(F.explode("buckets").alias("bucket"), "doc_id", "size")
    buckets = members.groupBy("bucket").agg(
        F.expr("min(doc_id) AS centre"), F.expr("count(*) AS n")
    )
    return store(
        lookup_join_stored(members, store(buckets.where("n > 1").drop("n")), ["bucket"])
    )


@dataclass(frozen=True)
class StarLinker:
    """Links materialized `sets` (doc_id, shingles) whose Jaccard similarity reaches `percent`."""

    sets: DataFrame
    percent: int
    store: Store

    def groups(self, members: DataFrame) -> DataFrame:
        """Cluster the output of `find_shared_buckets`, mapping each non-root `node` to a `root`."""
        members = members.where("doc_id <> centre")
        components = connected_components(self._links_to_centres(members))
        unresolved_members = self._areas(members, components)
        if unresolved_members.isEmpty():
            return components
        links = self._links_of_strays(self._hopeful(unresolved_members))
        return (
            components
            if links.isEmpty()
            else connected_components(links.union(components))
        )

    def _links_to_centres(self, members: DataFrame) -> DataFrame:
        edges = self.store(members.selectExpr("doc_id AS a", "centre AS b").distinct())
        pairs = edges.join(self.sets.toDF("a", "set_a"), "a")
        hot_centres = find_hot_groups(edges, ["b"])
        pairs = lookup_join_stored(
            pairs, self.sets.toDF("b", "set_b"), ["b"], hot=hot_centres
        )
        intersection = F.array_intersect("set_a", "set_b")
        sizes = (
            F.size(shingles).cast("bigint")
            for shingles in (intersection, "set_a", "set_b")
        )
        return self.store(
            pairs.where(_meets_similarity_threshold(*sizes, self.percent)).select(
                "a", "b"
            )
        )

    def _areas(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return the members of buckets that span several components, each with its `root`.

        Near duplicates share many buckets, so buckets with the same minimum root are merged into
        one `area`. `least_size` is the smallest set size across a member's buckets in that area.
        """
        members = members.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        members = self.store(members.withColumn("root", F.coalesce("root", "doc_id")))
        agg_exprs = [
            "min(root) AS area",
            "max(root) AS last",
            "min(size) AS least_size",
        ]
        buckets = members.groupBy("bucket").agg(*map(F.expr, agg_exprs))
        unresolved_members = lookup_join_stored(
            members, self.store(buckets.where("area < last")), ["bucket"]
        )
        grouped = unresolved_members.groupBy("area", "doc_id", "root", "size")
        return self.store(grouped.agg(F.min("least_size").alias("least_size")))

    def _hopeful(self, members: DataFrame) -> DataFrame:
        """Keep the members that could match another component, with only their shared `shingles`.

        Only shingles that also occur in another component can contribute to such a match. This
        prunes documents that share a bucket only due to a common passage, however many there are.
        """
        member_sets = self.sets.join(
            members.select("doc_id", "root").distinct(), "doc_id"
        )
        shingles = self.store(
            member_sets.selectExpr("doc_id", "root", "explode(shingles) AS hash")
        )
        shared_hashes = shingles.groupBy("hash").agg(
            F.expr("min(root) < max(root) AS in_several")
        )
        shared_hashes = self.store(shared_hashes.where("in_several").select("hash"))
        shared_by_doc = lookup_join_stored(
            shingles, shared_hashes, ["hash"], "left_semi"
        ).groupBy("doc_id")
        members = members.join(
            shared_by_doc.agg(F.collect_list("hash").alias("shingles")), "doc_id"
        )
        max_overlap = F.size("shingles").cast("bigint")
        is_candidate = _meets_similarity_threshold(
            max_overlap,
            F.col("size"),
            F.greatest("least_size", max_overlap),
            self.percent,
        )
        return self.store(members.where(is_candidate).drop("least_size"))

    def _links_of_strays(self, members: DataFrame) -> DataFrame:
        component_sizes = members.groupBy("area", "root").count().groupBy("area")
        largest_components = component_sizes.agg(
            F.max(F.struct("count", "root"))["root"].alias("largest")
        )
        members = lookup_join_stored(members, self.store(largest_components), ["area"])
        weight = F.greatest(
            F.lit(1 / _SETS_PER_BLOCK), F.col("size") / _SHINGLES_PER_BLOCK
        )
        tiles = group_into_tiles(
            members, ["area"], "doc_id", F.col("root") != F.col("largest"), weight
        )
        percent = self.percent
        links = tiles.applyInArrow(
            lambda tile: _find_spanning_links(tile, percent), "a bigint, b bigint"
        )
        return self.store(links)


def _meets_similarity_threshold(
    overlap: Numbers, size: Numbers, other_size: Numbers, percent: int
) -> Numbers:
    """Check whether two sets sharing `overlap` shingles reach `percent` Jaccard similarity."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def _find_spanning_links(tile: pa.Table, percent: int) -> pa.Table:
    """Return a spanning forest of links between the roots of matching components in a tile."""
    centres, candidates = get_block_indices(tile)
    sets = Ragged.of_lists(tile["shingles"])
    sets = Ragged(
        pa.array(sets.values).dictionary_encode().indices.to_numpy(), sets.offsets
    )
    candidate_sets = sets.take(candidates)
    sizes = tile["size"].to_numpy()
    roots = tile["root"].to_numpy().copy()
    in_centre = np.zeros(len(sets.values), bool)
    links = []
    for centre in centres:
        centre_shingles = sets.values[sets.offsets[centre] : sets.offsets[centre + 1]]
        in_centre[centre_shingles] = True
        overlap = np.add.reduceat(
            in_centre[candidate_sets.values], candidate_sets.offsets[:-1]
        )
        in_centre[centre_shingles] = False
        matches = candidates[
            _meets_similarity_threshold(
                overlap, sizes[candidates], sizes[centre], percent
            )
        ]
        roots_to_merge = np.setdiff1d(roots[matches], roots[centre])
        links += [{"a": roots[centre], "b": root} for root in roots_to_merge]
        roots[np.isin(roots, roots_to_merge)] = roots[centre]
    return pa.Table.from_pylist(links, pa.schema({"a": pa.int64(), "b": pa.int64()}))
