"""Tests for distributed forest predictions and checkpoint cleanup."""

from __future__ import annotations

import pytest

from tabwright.frames import local_frame
from tabwright.learning import tree_model
from tabwright.learning.forest import RandomForest
from tabwright.learning.patterns import PatternTable
from tabwright.operators.encode import IndicatorEncoder
from tabwright.storage import glob_paths
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def table(spark):
    df = local_frame(
        spark,
        [(n % 5, n % 7, int(n % 5 > n % 7)) for n in range(200)],
        "a int, b int, label int",
    )
    return PatternTable.count(df, IndicatorEncoder(["a", "b"]), "label")


def list_checkpoint_paths(spark) -> set[str]:
    return set(glob_paths(spark, f"{spark.sparkContext.getCheckpointDir()}/rdd-*"))


def test_forest_fit_retains_only_nodes_checkpoint(spark, table):
    initial_paths = list_checkpoint_paths(spark)
    model = RandomForest(5, 3).fit(table.whole())
    assert len(list_checkpoint_paths(spark) - initial_paths) == 1
    assert model.nodes.where("node = 1").count() == 5


@pytest.mark.parametrize("task_nodes", [1000, 0])
def test_distributed_prediction_does_not_retain_per_level_checkpoints(
    spark, monkeypatch, table, task_nodes
):
    model = RandomForest(5, 3).fit(table.whole())
    patterns_df = table.counts.select("pattern")
    expected = model.transform(patterns_df).toArrow()
    initial_paths = list_checkpoint_paths(spark)
    monkeypatch.setattr(tree_model, "MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(tree_model, "MAX_BROADCAST_LEVEL", 8)
    monkeypatch.setattr(tree_model, "MAX_TASK_NODES", task_nodes)
    monkeypatch.setattr(tree_model, "PATTERNS_PER_WALK", 10)
    predictions_df = tree_model.TreeModel(model.nodes, 5).transform(patterns_df)
    assert len(list_checkpoint_paths(spark) - initial_paths) <= 2
    assert_same_rows(predictions_df, expected)
