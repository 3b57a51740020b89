"""Tests for nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest

from tabwright.frames import local_frame
from tabwright.plans import prediction
from tabwright.plans.preparation_sql import TYPED_COLUMNS_SQL
from tests.helpers import index_rows_by_key, run_sql

POINT_SCHEMA = "id bigint, label int, point array<double>"


def assert_nearest_neighbours(results, queries, train_samples, approximation_factor):
    """Assert that neighbours are within ``approximation_factor`` of the exact KNN radius and votes match their labels.

    ``queries`` maps IDs to points, and ``train_samples`` maps IDs to ``(label, point)`` pairs.
    """
    ids = list(train_samples)
    points = np.array([point for _, point in train_samples.values()])
    assert results.keys() == queries.keys()
    for query_id, (_, neighbour_ids, max_distance, votes, predicted) in results.items():
        distances = np.linalg.norm(points - queries[query_id], axis=1)
        neighbour_distances = distances[
            [ids.index(neighbour_id) for neighbour_id in neighbour_ids]
        ]
        assert len(set(neighbour_ids)) == len(neighbour_ids) == min(5, len(ids))
        assert (
            np.diff(neighbour_distances) >= -1e-9
        ).all() and max_distance == pytest.approx(neighbour_distances[-1])
        assert (
            max_distance
            <= approximation_factor * np.sort(distances)[len(neighbour_distances) - 1]
            + 1e-9
        )
        assert votes == sum(
            train_samples[neighbour_id][0] for neighbour_id in neighbour_ids
        )
        assert predicted == (2 * votes > len(neighbour_distances))


@pytest.fixture(scope="module")
def random_patterns(spark):
    rng = np.random.default_rng(4)
    indicators = (rng.random((300, 9)) < 0.4) & (rng.random((300, 1)) < 2 / 3)
    folds = rng.integers(3, size=300)
    rows = [
        (row_id, row_id % 2, int(folds[row_id]), np.flatnonzero(row).tolist())
        for row_id, row in enumerate(indicators)
    ]
    return (
        indicators,
        folds,
        local_frame(spark, rows, "id bigint, label int, fold int, pattern array<int>"),
    )


def test_approx_knn_is_within_tolerance_of_brute_force(spark, data_dir):
    sql = f"""
        SELECT dataset, passenger_id, survived, [t.pclass, t.age, t.sibsp, t.parch, t.fare] AS point
        FROM ({TYPED_COLUMNS_SQL}) AS t LEFT JOIN passengers_train USING (passenger_id)"""
    rows = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    train_samples = {
        passenger_id: (label, point)
        for dataset, passenger_id, label, point in rows
        if dataset == "train" and label in (0, 1)
    }
    queries = {
        passenger_id: point
        for dataset, passenger_id, _, point in rows
        if dataset == "test"
    }
    assert_nearest_neighbours(
        index_rows_by_key(
            prediction.approx_knn_classifier(spark, data_dir), "passenger_id"
        ),
        queries,
        train_samples,
        1.1,
    )
