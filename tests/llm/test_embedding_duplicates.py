"""Tests of embedding links and connected components against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import to_sorted_pandas, get_sample_data_dir
from weekahead.llm import queries
from weekahead.llm.embedding_duplicates import CosineSearch, find_embedding_components
from weekahead.sources.tables import create_small_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_components(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return (adjacency.sum(axis=1) - 1).tolist(), list(components.values())


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(3, 16))
    angles = 0.3 * np.arange(12)
    vectors = np.vstack(
        [
            centres[0] + 0.02 * rng.normal(size=(250, 16)),
            centres[1] + 0.25 * rng.normal(size=(80, 16)),
            np.repeat([centres[1], centres[2], 3 * centres[2]], [220, 5, 2], axis=0),
            np.pad(
                np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 14)]
            ),
            rng.normal(size=(100, 16)),
        ]
    )[rng.permutation(669)]
    labels = (np.arange(669) % 29 == 0).astype(int)
    df = create_small_df(
        spark, zip(range(669), vectors.tolist(), labels.tolist()), EMBEDDINGS_SCHEMA
    )
    search = CosineSearch(recall=1 - 1e-6, block_vectors=40)
    actual = to_sorted_pandas(find_embedding_components(df, search), "vec_id")
    n_links, components = brute_force_components(vectors, labels)
    assert (
        actual["n_links"].tolist() == n_links
        and actual["component_id"].tolist() == components
    )
    assert actual["kept"].equals(actual["vec_id"] == actual["component_id"])


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    cosines = np.repeat([0.930001, 0.929999], [500, 100])
    bases = np.linalg.qr(rng.normal(size=(600, 64, 2)))[0]
    rotated = (
        cosines[:, None] * bases[..., 0]
        + np.sqrt(1 - cosines**2)[:, None] * bases[..., 1]
    )
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(np.vstack([bases[..., 0], rotated]).tolist())
    ]
    n_links = to_sorted_pandas(
        find_embedding_components(create_small_df(spark, rows, EMBEDDINGS_SCHEMA)),
        "vec_id",
    )["n_links"]
    assert (
        n_links[:500].mean() >= 0.97
        and n_links.max() == 1
        and not n_links[500:600].any()
    )


def test_invalid_vectors_are_kept_as_singletons(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 0)]
    rows += [(30, [1e300, 0.0], 0), (31, [1e-300, 0.0], 0), *[(32, [1.0, 0.1], 0)] * 2]
    df = create_small_df(spark, [*rows, (None, [1.0, 0.0], 0)], EMBEDDINGS_SCHEMA)
    actual = find_embedding_components(
        with_conflicting_columns(df, "id vector n_links kept digest")
    ).collect()
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(12), 20, 21, 22]
    ]
    expected_linked = [(30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)]
    assert sorted(map(tuple, actual)) == expected_singletons + expected_linked


def test_empty_input_returns_no_components(spark):
    assert (
        find_embedding_components(
            create_small_df(spark, [], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )


def test_sample_embedding_link_counts_match_brute_force(spark):
    data_dir = get_sample_data_dir("sf0.001")
    embeddings = to_sorted_pandas(
        queries.read_corpus_table(spark, data_dir, "embeddings"), "vec_id"
    )
    actual = to_sorted_pandas(
        queries.near_duplicate_embeddings(spark, data_dir), "vec_id"
    )
    vectors = np.stack(embeddings["embedding"]).astype(float)
    n_links, _ = brute_force_components(vectors, embeddings["label"].to_numpy())
    assert actual["n_links"].tolist() == n_links


def test_hash_table_count_and_granularity_grow_with_input_size():
    small_shape = CosineSearch().shape(1000)
    large_shape = CosineSearch().shape(10**9)
    assert small_shape[0] < large_shape[0] and small_shape[1] < large_shape[1]
    with pytest.raises(ValueError, match="between 0 and 1"):
        CosineSearch(threshold=1)
