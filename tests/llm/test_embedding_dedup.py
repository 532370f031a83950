import math
from collections import Counter

import numpy as np
import pytest

from quotemill.llm.embedding_dedup import (
    TileSearchConfig,
    find_embedding_duplicates,
    iter_candidate_pairs,
    quantise,
)
from tests.llm.support import (
    create_df,
    find_connected_components,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_similarity(rng, vectors, similarity):
    """For each unit vector, generate a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return similarity * vectors + math.sqrt(1 - similarity**2) * orthogonal


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_candidates_include_pairs_at_threshold_and_exclude_dissimilar_pairs(dimensions):
    rng = np.random.default_rng(dimensions)
    base_vectors = l2_normalize(rng.standard_t(3, size=(300, dimensions)))
    unit_vectors = np.vstack(
        [base_vectors, generate_vectors_at_similarity(rng, base_vectors, 0.95)]
    )
    is_candidate = np.zeros((600, 600), bool)
    for row_indices, col_indices, mask in iter_candidate_pairs(
        *quantise(unit_vectors), len(unit_vectors), 0.95
    ):
        is_candidate[np.ix_(row_indices, col_indices)] = mask
    similarities = np.triu(unit_vectors @ unit_vectors.T, 1)
    assert is_candidate[similarities >= 0.95 - 1e-12].all()
    assert not is_candidate[similarities < 0.75].any()


@pytest.mark.parametrize("block_rows", [8192, 50])
def test_duplicate_groups_match_brute_force_comparison(spark, block_rows):
    rng = np.random.default_rng(5)
    base_vectors = l2_normalize(rng.normal(size=(100, 16)))
    above_threshold = generate_vectors_at_similarity(
        rng, base_vectors[:50], 0.95 + 1e-9
    )
    below_threshold = generate_vectors_at_similarity(
        rng, base_vectors[50:], 0.95 - 1e-9
    )
    dense_cluster = base_vectors[0] + rng.normal(scale=0.06, size=(150, 16))
    vectors = np.vstack(
        [
            base_vectors,
            above_threshold,
            below_threshold,
            generate_vectors_at_similarity(rng, above_threshold, 0.96),
            dense_cluster,
            *[base_vectors[1:3]] * 20,
        ]
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = find_embedding_duplicates(
        create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())),
        TileSearchConfig(0.95, block_rows),
    )
    assert sorted(result_df.collect()) == [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in components.items()
    ]


def test_handles_invalid_and_extreme_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    duplicate_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-310, 1e-310]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
        (None, [2.0, 2.0]),
    ]
    df = create_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [*enumerate(invalid_vectors), *duplicate_rows, (30, [1.0, 1.0, 0.0])],
    )
    actual = find_embedding_duplicates(
        with_conflicting_columns(df, "vector", "kept")
    ).collect()
    expected_duplicates = [
        (vec_id, 4, 20, vec_id == 20) for vec_id, _ in duplicate_rows
    ]
    assert Counter(map(tuple, actual)) == Counter(
        [
            *((vec_id, 0, vec_id, True) for vec_id in [*range(12), 30]),
            *expected_duplicates,
        ]
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        find_embedding_duplicates(create_df(spark, EMBEDDINGS_SCHEMA, [])).collect()
        == []
    )


@pytest.mark.parametrize("first_block", [5000, 10_000])
def test_large_tile_yields_each_similar_pair_once(first_block):
    rng = np.random.default_rng(6)
    base_vectors = l2_normalize(rng.normal(size=(5000, 64)))
    permutation = rng.permutation(5000)
    unit_vectors = np.vstack(
        [
            base_vectors,
            generate_vectors_at_similarity(rng, base_vectors[permutation], 0.95),
        ]
    )
    pairs = [
        (row_indices[i], col_indices[j])
        for row_indices, col_indices, mask in iter_candidate_pairs(
            *quantise(unit_vectors), first_block, 0.95
        )
        for i, j in np.argwhere(mask)
    ]
    assert sorted(pairs) == sorted(zip(permutation, range(5000, 10_000), strict=True))


def test_block_count_depends_on_memory_and_cores():
    config = TileSearchConfig(block_rows=1000, block_components=64_000)
    assert [
        config.blocks(10_000, 10_000 * dimensions, cores=8)
        for dimensions in (2, 64, 640)
    ] == [10, 10, 100]
    assert config.blocks(10, 640, cores=8) == 5
