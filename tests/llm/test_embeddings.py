import math

import numpy as np
import pytest

from tests.llm.corpus import connected_component_labels, with_conflicting_columns
from tests.support import make_df, values
from tillhouse.llm.cover_tree import CoverTree, cosine_to_distance
from tillhouse.llm.embeddings import link_embeddings

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def generate_clustered_vectors(seed, dimensions, size):
    """Generate noise, exact duplicates, a tight cluster, and loose clusters whose cosine similarities straddle 0.95."""
    rng = np.random.default_rng(seed)
    centres = normalize_vectors(rng.normal(size=(6, dimensions)))
    spreads = [0, 0.05, 0.15, 0.22, 0.3, 0.4]
    clusters = [
        c + rng.normal(0, s / dimensions**0.5, (size // 9, dimensions))
        for c, s in zip(centres, spreads)
    ]
    return rng.permutation(
        np.concatenate([rng.normal(size=(size // 3, dimensions)), *clusters])
    )


def brute_force_links(points, threshold):
    adjacency = (
        normalize_vectors(points) @ normalize_vectors(points).T >= threshold
    ) & ~np.eye(len(points), dtype=bool)
    components = connected_component_labels(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), components[n], components[n] == n)
        for n in range(len(points))
    ]


@pytest.mark.parametrize("dimensions", [1, 2, 8, 64])
@pytest.mark.parametrize("threshold", [0.3, 0.95, 0.999])
def test_dual_tree_traversal_finds_each_similar_pair_once(dimensions, threshold):
    left, right = np.split(
        normalize_vectors(generate_clustered_vectors(1, dimensions, 1_800)), [1_100]
    )
    trees = [
        CoverTree(vectors, cosine_to_distance(threshold)) for vectors in (left, right)
    ]
    pair_indices = np.concatenate(
        [
            left_idx * len(right) + right_idx
            for left_idx, right_idx in trees[0].pairs_with(trees[1], threshold)
        ]
    )
    assert np.array_equal(
        np.sort(pair_indices), np.flatnonzero(left @ right.T >= threshold)
    )


def test_levels_are_nested_and_radii_halve():
    tree = CoverTree(normalize_vectors(generate_clustered_vectors(2, 3, 900)), 0.1)
    for height, (level, parent_level) in enumerate(
        zip(tree.levels[-2:0:-1], tree.levels[-3::-1])
    ):
        assert level.radii.max() <= 0.1 * 2**height + 1e-4
        assert set(parent_level.centres) <= set(level.centres)


def test_distant_nodes_are_pruned(monkeypatch):
    candidates = []
    monkeypatch.setattr(
        CoverTree,
        "_confirm",
        lambda self, other, threshold, left, right: candidates.extend(left),
    )
    tree = CoverTree(
        normalize_vectors(np.random.default_rng(3).normal(size=(1_000, 3))),
        cosine_to_distance(0.99),
    )
    list(tree.pairs_with(tree, 0.99))
    assert len(candidates) < 1_000**2 / 100


@pytest.mark.parametrize("dimensions, cell_rows", [(3, 20), (64, 40), (16, 4_096)])
def test_links_and_components_match_brute_force(spark, dimensions, cell_rows):
    points = generate_clustered_vectors(4, dimensions, 630)
    result_df = link_embeddings(
        make_df(spark, SCHEMA, enumerate(points.tolist())), cell_rows=cell_rows
    )
    assert values(result_df) == brute_force_links(points, 0.95)


def test_matches_brute_force_with_tiny_sample_and_no_broadcasts(
    spark, without_broadcasts
):
    points = generate_clustered_vectors(5, 8, 270)
    result_df = link_embeddings(
        make_df(spark, SCHEMA, enumerate(points.tolist())),
        cell_rows=30,
        max_sample_rows=1,
    )
    assert values(result_df) == brute_force_links(points, 0.95)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [-math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors * 2, 100), (None, [1.0, 0.0])]
    rows += [
        (1, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
        (3, [1.0, 0.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    actual = values(
        link_embeddings(
            with_conflicting_columns(
                make_df(spark, SCHEMA, rows), "n_links", "vector", "node"
            )
        )
    )
    assert actual[:5] == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]
    assert actual[5:] == [(n, 0, n, True) for n in [*range(100, 114), None]]


def test_empty_input(spark):
    assert link_embeddings(make_df(spark, SCHEMA, [])).collect() == []
