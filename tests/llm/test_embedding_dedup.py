"""Tests for embedding deduplication against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pyarrow as pa

from chartlab.llm import queries, subcells
from chartlab.llm.cells import Cells, to_unit_vectors
from chartlab.llm.embedding_dedup import group_similar_embeddings
from chartlab.llm.subcells import CellSplitter, get_top_level_assignments
from chartlab.llm.tables import SCHEMAS
from tests.llm.corpus import components, sample_rows, with_clashing_columns
from tests.support import create_df, values

COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def table(spark, vectors, labels):
    rows = [(i, vector.tolist(), int(labels[i])) for i, vector in enumerate(vectors)]
    return create_df(spark, rows, SCHEMAS["embeddings"])


def brute_force_components(vectors, labels, threshold=0.93):
    normalized = vectors.astype(np.float32).astype(float)
    normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
    candidate_mask = np.equal.outer(labels, labels) & ~np.eye(
        len(normalized), dtype=bool
    )
    adjacency = candidate_mask & (normalized @ normalized.T >= threshold)
    roots = components(range(len(normalized)), np.argwhere(adjacency).tolist())
    return [(i, adjacency[i].sum(), root, root == i) for i, root in roots.items()]


def generate_near_duplicates(rng, n_pairs, dims):
    """Return random unit vectors and a noisy copy of each, just above the similarity threshold."""
    originals, noise = (
        to_unit_vectors(pa.array([*rng.normal(size=(n_pairs, dims))])) for _ in "ab"
    )
    return np.concatenate([originals, originals + 0.37 * noise])


def refine_single_cell(spark, vectors):
    assigned_df = table(spark, vectors, np.zeros(len(vectors))).selectExpr(
        *("vec_id", "embedding", "string(label) AS label", "size(embedding) AS dims"),
        *("0L AS home", "CAST(array() AS array<bigint>) AS visits"),
    )
    splitter = CellSplitter(threshold=0.93, sigmas=4, max_rows=200, target_rows=30)
    return (
        splitter.refined(get_top_level_assignments(assigned_df))
        .select("cell", "home")
        .toPandas()
    )


def test_exhaustive_search_counts_each_link_once_across_cells_and_blocks(
    spark, as_if_huge
):
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(300, 5))
    cluster = 1 + 0.15 * rng.normal(size=(100, 5))
    vectors = rng.permutation(
        np.concatenate([scattered, cluster, scattered[[0] * 60], 2 * cluster[:5]])
    )
    labels = rng.integers(2, size=len(vectors))
    result_df = group_similar_embeddings(
        table(spark, vectors, labels), cell_rows=20, sigmas=math.inf, block_rows=16
    )
    assert values(result_df, *COLUMNS) == brute_force_components(vectors, labels)


def test_high_recall_at_threshold_without_false_positives(spark):
    vectors = generate_near_duplicates(np.random.default_rng(2), 1500, 64)
    labels = np.zeros(3000)
    actual = values(
        group_similar_embeddings(table(spark, vectors, labels), cell_rows=30), *COLUMNS
    )
    n_found, n_true = (
        np.array(rows)[:, 1]
        for rows in (actual, brute_force_components(vectors, labels))
    )
    assert (n_found <= n_true).all() and n_found.sum() >= 0.995 * n_true.sum() > 2500


def test_counts_each_link_once_across_subcell_levels(spark, as_if_huge, monkeypatch):
    depths = []
    original_refined = CellSplitter.refined

    def refine_and_record_depth(splitter, assignments_df):
        assignments_df = original_refined(splitter, assignments_df)
        depths.append(assignments_df.selectExpr("max(size(`outer`))").first()[0])
        return assignments_df

    monkeypatch.setattr(CellSplitter, "refined", refine_and_record_depth)
    monkeypatch.setattr(subcells, "_VALUES_PER_TASK", 600)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 3))
    labels = rng.integers(2, size=3000)
    vectors[:20] = vectors[20]
    sizes = {"cell_rows": 1000, "block_rows": 30, "max_cell_rows": 80}
    result_df = group_similar_embeddings(
        table(spark, vectors, labels), 0.999, sigmas=math.inf, **sizes
    )
    assert values(result_df, *COLUMNS) == brute_force_components(vectors, labels, 0.999)
    assert depths[0] >= 2


def test_subcells_preserve_recall_at_threshold(spark):
    vectors = generate_near_duplicates(np.random.default_rng(5), 1500, 64)
    labels = np.zeros(3000)
    sizes = {"cell_rows": 1500, "block_rows": 60, "max_cell_rows": 200}
    actual = values(
        group_similar_embeddings(table(spark, vectors, labels), **sizes), *COLUMNS
    )
    n_found, n_true = (
        np.array(rows)[:, 1]
        for rows in (actual, brute_force_components(vectors, labels))
    )
    assert (n_found <= n_true).all() and n_found.sum() >= 0.995 * n_true.sum() > 2500


def test_splitting_oversized_cell_avoids_most_comparisons(spark):
    assignments = refine_single_cell(
        spark, np.random.default_rng(6).normal(size=(3000, 64))
    )
    home_counts = assignments["cell"][
        assignments["cell"] == assignments["home"]
    ].value_counts()
    assert home_counts.sum() == 3000 and home_counts.max() <= 200
    assert (home_counts * assignments["cell"].value_counts()).sum() < 3000**2 / 10


def test_near_duplicate_cluster_is_not_split(spark):
    cluster = 1 + 0.01 * np.random.default_rng(7).normal(size=(400, 64))
    assert refine_single_cell(spark, cluster)["cell"].tolist() == [0] * 400


def test_vectors_probe_small_fraction_of_cells():
    vectors = to_unit_vectors(
        pa.array([*np.random.default_rng(3).normal(size=(8000, 64))])
    )
    home_cells, probed_cells = Cells.fit(vectors, 250, threshold=0.93, sigmas=4).assign(
        vectors
    )
    assert np.bincount(home_cells).max() < 100 and probed_cells.sizes.mean() < 12


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [3e38, 3e38], 1),
        (None, [1.0, 1.0], 1),
    ]
    rows += [(40, [1.0, 1.0, 0.0], 1), (41, [1e-40, 1e-40, 0.0], 1)]
    vectors_df = with_clashing_columns(create_df(spark, rows, SCHEMAS["embeddings"]))
    linked = [
        (30, 1, 30, True),
        (31, 1, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert values(group_similar_embeddings(vectors_df), *COLUMNS) == singletons + linked


def test_empty_input_returns_no_groups(spark):
    assert group_similar_embeddings(
        create_df(spark, [], SCHEMAS["embeddings"])
    ).isEmpty()


def test_sample_groups_match_brute_force(spark, samples):
    rows = sorted(sample_rows(samples, "embeddings"), key=lambda row: row["vec_id"])
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    result_df = queries.embedding_near_dedup(spark, str(samples / "sf0.001"))
    assert values(result_df, *COLUMNS) == brute_force_components(vectors, labels)
