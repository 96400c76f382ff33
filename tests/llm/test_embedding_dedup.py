"""Tests for cover trees and embedding deduplication, checked against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from tallymart.llm import cover_tree, embedding_dedup
from tallymart.llm.cover_tree import (
    build_cover_tree,
    find_pairs_within_radius,
    distances,
)
from tallymart.llm.embedding_dedup import cluster_embeddings, find_similar_pairs
from tallymart.sources.literals import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpus import reference_connected_components, with_conflicting_columns


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        create_literal_df(
            spark, rows, "vec_id long, embedding array<double>, label int"
        )
    )


@pytest.mark.parametrize("dimensions", [1, 2, 3, 64])
def test_radius_search_returns_each_pair_once(dimensions):
    rng = np.random.default_rng(dimensions)
    centers = rng.normal(size=(40, dimensions))
    noise = rng.normal(size=(600, dimensions)) * rng.choice(
        [0, 1e-9, 1e-3, 0.2, 0.4], size=(600, 1)
    )
    left, right = np.split(unit(rng.choice(centers, 600) + noise), [250])
    batches = find_pairs_within_radius(
        build_cover_tree(left), left, build_cover_tree(right), right, 0.37
    )
    actual = sorted(
        pair
        for left_indices, right_indices in batches
        for pair in zip(left_indices, right_indices)
    )
    assert actual == list(zip(*np.nonzero(distances(left, right) <= 0.37)))


def test_distant_nodes_are_pruned(monkeypatch):
    points = unit(np.random.default_rng(0).normal(size=(2000, 3)))
    comparison_counts = []
    tree = build_cover_tree(points)
    monkeypatch.setattr(
        cover_tree,
        "distances",
        lambda a, b: comparison_counts.append(len(a) * len(b)) or distances(a, b),
    )
    assert sum(
        len(left_indices)
        for left_indices, _ in find_pairs_within_radius(
            tree, points, tree, points, 0.05
        )
    ) > len(points)
    assert sum(comparison_counts) < 0.05 * len(points) ** 2


def test_trees_are_replicated_per_block_group_not_per_pair(spark, monkeypatch):
    num_trees = 12
    num_groups = 3
    block_size = 16
    dimensions = 64
    monkeypatch.setattr(
        embedding_dedup,
        "SHELF_BYTES",
        num_trees // num_groups * block_size * dimensions * 8,
    )
    vectors = (
        np.random.default_rng(3)
        .normal(size=(num_trees * block_size, dimensions))
        .tolist()
    )
    rows = [("one label", node, 1, vector) for node, vector in enumerate(vectors)]
    distinct_df = create_literal_df(
        spark, rows, "space string, node long, copies long, vector array<double>"
    )
    assignments = (
        embedding_dedup._assign_trees_to_tiles(
            embedding_dedup._build_block_index(distinct_df, block_size), 0.93
        )
        .drop("tree")
        .collect()
    )
    assert len(assignments) == num_trees * num_groups
    assert (
        sum(len(row.partners) for row in assignments)
        == num_trees * (num_trees + 1) // 2
    )


def test_finds_pairs_and_components_across_blocks_and_block_groups(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SHELF_BYTES", 3 * 16 * 4 * 8)
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(200, 4))[rng.integers(200, size=240)]
    similarities = unit(vectors) @ unit(vectors).T
    edges = [
        (a, b)
        for a, b in combinations(range(240), 2)
        if a % 2 == b % 2 and similarities[a, b] >= 0.93
    ]
    embeddings_df = make_embeddings(
        spark,
        [
            (vec_id, vector, vec_id % 2)
            for vec_id, vector in enumerate(vectors.tolist())
        ],
    )

    components = reference_connected_components(range(240), edges).items()
    expected = [
        (node, sum(node in edge for edge in edges), component_id, node == component_id)
        for node, component_id in components
    ]
    assert_same_rows(cluster_embeddings(embeddings_df, block=16), expected)

    duplicate_ids = {b for a, b in edges if (vectors[a] == vectors[b]).all()}
    expected_pairs = [
        (a, b, float(similarities[a, b]))
        for a, b in edges
        if not duplicate_ids & {a, b}
    ]
    assert_same_rows(find_similar_pairs(embeddings_df, block=50), expected_pairs)


def test_cluster_embeddings_handles_edge_cases(spark):
    invalid_vectors = (
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    )
    cases = [
        *[(1, [1.0, 0.0], 0, 3, 1)] * 2,
        (2, [1e300, 0.0], 0, 3, 1),
        (3, [3.0, 4.0], 0, 3, 1),
        (4, [1.0, 0.0], 1, 0, 4),
        (5, [1.0, 0.0, 0.0], 0, 0, 5),
        *[(6, [1.0, 0.0], None, 0, 6)] * 2,
        (None, [1.0, 0.0], 0, 0, None),
        *(
            (vec_id, vector, 0, 0, vec_id)
            for vec_id, vector in enumerate(invalid_vectors * 2, start=10)
        ),
    ]
    actual_df = cluster_embeddings(
        make_embeddings(spark, [case[:3] for case in cases]), min_cosine=0.6
    )
    assert_same_rows(
        actual_df,
        [
            (vec_id, degree, component_id, vec_id == component_id)
            for vec_id, _, _, degree, component_id in cases
        ],
    )


def test_cluster_embeddings_handles_empty_input(spark):
    assert cluster_embeddings(make_embeddings(spark, [])).isEmpty()
