"""Test near-duplicate search using binary codes against all-pairs cosine similarity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from tabwright.frames import local_frame
from tabwright.llm.binary_codes import learn_rotation
from tabwright.llm.embedding_dedup import near_duplicate_vectors
from tests.helpers import index_rows_by_key
from tests.llm.corpus import (
    conflicting_columns_preserved,
    brute_force_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def test_high_recall_with_no_false_positives(spark):
    rng = np.random.default_rng(7)
    # Generate pairs near the threshold and a large cluster spanning several tiles, all far from the origin.
    centres = rng.normal(size=(301, 48)) + 0.7
    vectors = (
        np.repeat(centres, [2] * 300 + [150], axis=0)
        + rng.normal(size=(750, 48)) * 0.16
    )
    labels = np.where(rng.random(750) < 0.1, 1, 0)
    rows = zip(
        range(750),
        (vectors * rng.uniform(0.1, 9, (750, 1))).tolist(),
        labels.tolist(),
        strict=True,
    )
    results = index_rows_by_key(
        near_duplicate_vectors(
            local_frame(spark, rows, SCHEMA), group_col="label", tile_side=25
        ),
        "vec_id",
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_linked = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    expected_links, expected_components = np.transpose(
        brute_force_components(range(750), lambda i, j: is_linked[i, j])
    )
    actual_links, actual_components = np.transpose(
        [(results[i].n_links, results[i].component_id) for i in range(750)]
    )
    assert (actual_links <= expected_links).all() and (
        expected_components[actual_components] == expected_components
    ).all()
    for subset in slice(600), slice(600, None):
        assert actual_links[subset].sum() >= 0.95 * expected_links[subset].sum() > 200
    assert all(row.kept == (row.vec_id == row.component_id) for row in results.values())


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    singletons = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    singletons += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    duplicates = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    df = with_conflicting_columns(
        local_frame(spark, [*singletons, *duplicates, (None, [-1.0, 0.0], 1)], SCHEMA),
        "Kept",
    )
    results = near_duplicate_vectors(df, group_col="label").collect()
    expected = [(row[0], 0, row[0], True) for row in singletons] + [
        (row[0], 3, 30, row[0] == 30) for row in duplicates
    ]
    actual = Counter(
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in results
    )
    assert actual == Counter(
        [*expected, (None, 0, None, True)]
    ) and conflicting_columns_preserved(results)


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(local_frame(spark, [], SCHEMA)).collect() == []


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    vectors = np.random.default_rng(8).normal(size=(2000, 16)) * np.geomspace(
        1, 0.05, 16
    )
    initial, learned = (
        learn_rotation(vectors, np.random.default_rng(9), n_iterations)
        for n_iterations in (0, 20)
    )
    assert np.allclose(learned @ learned.T, np.eye(16))
    assert np.abs(vectors @ learned).sum() > np.abs(vectors @ initial).sum()
    assert np.abs((vectors @ learned > 0).mean(axis=0) - 0.5).max() < 0.05
