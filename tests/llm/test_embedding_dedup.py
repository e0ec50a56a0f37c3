import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm.embedding_dedup import PStableLsh, embedding_duplicate_groups
from tests.helpers import NO_BROADCASTS, collect_sorted, settings
from tests.llm.made_up import make_df
from tests.llm.oracles import reference_connected_components

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize("block_rows", [16, 512])
def test_edges_and_groups_match_brute_force_on_skewed_data(spark, block_rows):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 24))[np.r_[[0] * 200, rng.integers(60, size=350)]]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0.05, 0.4, (550, 1)
    )
    vectors = rng.permutation(
        np.vstack([vectors, vectors[[0] * 30], 3 * vectors[300:320]])
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = reference_connected_components(
        len(vectors), zip(*np.nonzero(np.triu(adjacency, 1)))
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    ]

    embeddings_df = make_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    with settings(spark, NO_BROADCASTS):
        groups_df = embedding_duplicate_groups(
            embeddings_df, projections=6, miss_chance=1e-9, block_rows=block_rows
        )
    assert collect_sorted(groups_df) == expected


def test_lsh_collision_rate_is_high_at_threshold_and_low_for_unrelated_pairs():
    base, unrelated = (
        normalize_rows(np.random.default_rng(n).normal(size=(4000, 64))) for n in (1, 2)
    )
    orthogonal = normalize_rows(
        unrelated - base * (base * unrelated).sum(axis=1, keepdims=True)
    )
    similar = 0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal
    bucket_keys = PStableLsh.tuned(0.93, projections=12, miss_chance=1e-3).keys
    assert (bucket_keys(base) == bucket_keys(similar)).any(axis=1).mean() > 0.996
    assert (bucket_keys(base) == bucket_keys(unrelated)).any(axis=1).mean() < 0.005


def test_isolates_invalid_vectors_and_handles_duplicate_and_null_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 1.0], 1),
        (3, [1e-300, 0.0], 1),
    ]
    rows += [(4, [1.0, 0.0, 0.0], 1), (5, [1.0, 0.0], None), (6, [1.0, 0.0], None)]
    rows += [(None, [1.0, 0.0], 1)]
    conflicting_columns = dict.fromkeys(
        ["id", "vector", "copies", "kept", "n_links"], F.lit("x")
    )
    actual = collect_sorted(
        embedding_duplicate_groups(
            make_df(spark, rows, SCHEMA).withColumns(conflicting_columns)
        )
    )
    assert actual[:3] == [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    assert actual[3:] == [(n, 0, n, True) for n in (4, 5, 6, *range(10, 22))]


def test_compares_high_dimensional_vectors_across_labels_when_label_is_none(spark):
    embeddings_df = make_df(
        spark, [(n, [1.0] * 4095 + [float(n)], n) for n in (1, 2)], SCHEMA
    )
    groups_df = embedding_duplicate_groups(embeddings_df, label=None)
    assert collect_sorted(groups_df) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_empty_input_returns_no_groups(spark):
    groups_df = embedding_duplicate_groups(make_df(spark, [], SCHEMA))
    assert (
        groups_df.columns == ["vec_id", "n_links", "component_id", "kept"]
        and groups_df.isEmpty()
    )
