"""Decision trees, forests and boosting against row-by-row versions, in tasks and beyond their limit."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tabwright.learning import patterns, tree_levels
from tabwright.learning.draws import Resampler
from tabwright.learning.forest import RandomForest
from tabwright.learning.pattern_arrays import Sample
from tabwright.learning.tree_arrays import grow_trees, find_leaves
from tabwright.plans import evaluation
from tabwright.plans.passengers import (
    FEATURES,
    TUNING_FOLDS,
    count_patterns,
    load_prepared_train,
)
from tests.brute_force import (
    boosted_probabilities,
    fit_gini_tree,
    tree_fold_accuracies,
    predict_tree_probabilities,
)
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def prepared(spark, awkward_dir):
    return load_prepared_train(spark, awkward_dir)


@pytest.fixture(scope="module")
def table(prepared):
    return count_patterns(prepared, TUNING_FOLDS)


def rules_to_nodes(rules_df, feature_names):
    return {
        path: (None if name is None else feature_names.index(name), n_rows, n_positive)
        for path, name, n_rows, n_positive, _ in rules_df.collect()
    }


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.lists(st.integers(0, 1), min_size=5, max_size=5), min_size=1, max_size=60
    ),
    limits=st.tuples(st.integers(1, 5), st.integers(1, 4), st.integers(2, 9)),
)
def test_tree_on_pattern_counts_matches_row_level_reference(rows, limits):
    features = np.array(rows)[:, :-1]
    labels = np.array(rows)[:, -1]
    matrix, pattern_indices, counts = np.unique(
        features == 1, axis=0, return_inverse=True, return_counts=True
    )
    sample = Sample(
        np.arange(4),
        np.arange(4),
        matrix,
        counts,
        np.bincount(pattern_indices, labels),
        counts,
        counts,
    )
    tree = grow_trees(sample, sample.fit_rows[None], sample.fit_positive[None], *limits)
    expected = fit_gini_tree(features, labels, *limits)
    node_stats = zip(tree.node, tree.column, tree.weight, tree.total, strict=True)
    assert {
        f"r{node:b}".replace("r1", "r"): (None if c < 0 else c, n, s)
        for node, c, n, s in node_stats
    } == expected
    assert (
        tree.means()[find_leaves(tree.column, features == 1)[0]].tolist()
        == predict_tree_probabilities(expected, features).tolist()
    )


def test_decision_tree_nodes_match_reference(spark, data_dir, labelled):
    rules_df = evaluation.decision_tree_nodes(spark, data_dir)
    assert rules_to_nodes(rules_df, labelled.names) == fit_gini_tree(
        labelled.flags, labelled.labels, 5, 5, 40
    )
    assert all(
        row.prediction == (2 * row.n_survived > row.n_rows)
        for row in rules_df.collect()
    )


def test_empty_input_produces_root_only_tree(spark, empty_dir):
    assert evaluation.decision_tree_nodes(spark, empty_dir).collect() == [
        ("r", None, 0, 0, 0)
    ]


def test_full_tree_holdout_predictions_match_reference(spark, data_dir, labelled):
    is_holdout = labelled.is_holdout
    probs = predict_tree_probabilities(
        fit_gini_tree(
            labelled.flags[~is_holdout], labelled.labels[~is_holdout], 30, 1, 2
        ),
        labelled.flags[is_holdout],
    )
    expected = list(
        zip(
            labelled.ids[is_holdout],
            labelled.labels[is_holdout],
            probs,
            probs > 0.5,
            strict=True,
        )
    )
    assert (
        sorted(evaluation.decision_tree_holdout(spark, data_dir).collect()) == expected
    )


def test_tree_cross_validation_matches_reference(spark, data_dir, labelled):
    expected = tree_fold_accuracies(
        labelled.flags, labelled.labels, labelled.selection_fold, 5, 5, 40
    )
    folds = sorted(evaluation.tree_cv_accuracy(spark, data_dir).collect())
    assert [row.accuracy for row in folds] == pytest.approx(expected)
    assert [row.n_rows for row in folds] == np.bincount(
        labelled.selection_fold
    ).tolist()
    assert [row.mean_accuracy for row in folds] == pytest.approx(
        [np.mean(expected)] * 10
    )


def test_boosting_on_pattern_counts_matches_row_level_reference(
    spark, data_dir, labelled
):
    is_holdout = labelled.is_holdout
    labels = labelled.labels
    staged_probs = boosted_probabilities(labelled.flags, labels, ~is_holdout, 100)
    predictions = sorted(
        evaluation.gradient_boosting_holdout(spark, data_dir).collect()
    )
    assert [row.probability for row in predictions] == pytest.approx(
        staged_probs[-1, is_holdout]
    )

    curve = sorted(evaluation.boosting_rounds_curve(spark, data_dir).collect())
    losses = -np.log(np.where(labels == 1, staged_probs, 1 - staged_probs))[
        :, ~is_holdout
    ].mean(axis=1)
    assert [row.round_no for row in curve] == list(range(1, 101))
    assert [row.fit_log_loss for row in curve] == pytest.approx(losses)
    assert [row.holdout_accuracy for row in curve] == pytest.approx(
        ((staged_probs > 0.5) == labels)[:, is_holdout].mean(axis=1)
    )
    assert np.diff(losses).max() < 0


def test_forest_accuracy_meets_lookup_baseline_within_tolerance(
    spark, data_dir, labelled
):
    predictions = sorted(evaluation.random_forest_holdout(spark, data_dir).collect())
    assert [row.passenger_id for row in predictions] == labelled.ids[
        labelled.is_holdout
    ].tolist()
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in predictions
    )
    accuracy = np.mean([row.prediction == row.survived for row in predictions])
    assert accuracy >= labelled.lookup_hits(labelled.is_holdout).mean() - 0.02

    folds = evaluation.forest_cv_accuracy(spark, data_dir).collect()
    baseline_accuracy = np.mean(
        [
            labelled.lookup_hits(labelled.selection_fold == fold).mean()
            for fold in range(10)
        ]
    )
    assert sum(row.n_rows for row in folds) == len(labelled.labels)
    assert folds[0].mean_accuracy >= baseline_accuracy - 0.02


@pytest.mark.parametrize("is_compact", [True, False])
def test_forest_draws_bootstrap_sample_and_candidate_features_per_tree(
    table, awkward_rows, is_compact
):
    trials = replace(table.whole(), is_compact=is_compact)
    roots = (
        RandomForest(n_estimators=42, max_depth=1)
        .fit(trials)
        .nodes.where("node = 1")
        .collect()
    )
    train_labels = awkward_rows.labels[~awkward_rows.is_holdout]
    assert sorted(root.tree for root in roots) == list(range(42))
    sample_sizes = [root.n_rows for root in roots]
    assert np.mean(sample_sizes) == pytest.approx(len(train_labels), rel=0.02)
    assert np.std(sample_sizes) == pytest.approx(len(train_labels) ** 0.5, rel=0.3)
    assert np.std([root.value for root in roots]) == pytest.approx(
        train_labels.std() / len(train_labels) ** 0.5, rel=0.3
    )
    assert len({root.indicator for root in roots}) > 10


def test_forest_is_independent_of_parallelism(monkeypatch, table):
    forest = RandomForest(n_estimators=140, max_depth=4)
    expected_nodes = forest.fit(table.whole()).nodes
    expected_scores = forest.score([forest], table.fold_trials([FEATURES])).toArrow()
    monkeypatch.setattr(patterns, "task_slots", lambda spark: 1)
    monkeypatch.setattr(tree_levels, "parallelism", lambda spark: 1)
    assert_same_rows(forest.fit(table.whole()).nodes, expected_nodes)
    assert_same_rows(
        forest.score([forest], table.fold_trials([FEATURES])), expected_scores
    )


@pytest.mark.parametrize(
    ("share", "count"),
    [(None, 1), (None, 40), (None, 10**9), (0.7, 1), (0.7, 64), (0.9, 900)],
)
def test_hash_based_resampling_has_expected_mean_and_variance(share, count):
    draws = Resampler(1, share).draw(
        np.arange(200)[:, None], np.arange(200), 1, np.full(200, count)
    )
    mean, variance = (
        (count, count)
        if share is None
        else (count * share, count * share * (1 - share))
    )
    assert (draws.mean(), draws.var()) == (
        pytest.approx(mean, abs=variance**0.5 / 50),
        pytest.approx(variance, rel=0.04),
    )


@pytest.mark.parametrize("task_patterns", [0, 60])
def test_forest_nodes_are_unchanged_above_task_pattern_limit(
    monkeypatch, table, task_patterns
):
    forest = RandomForest(12, 4)
    trials = table.whole()
    expected_nodes = forest.fit(trials).nodes
    monkeypatch.setattr(patterns, "MAX_TASK_PATTERNS", task_patterns)
    monkeypatch.setattr(tree_levels, "MAX_BROADCAST_SPLITS", 20)
    assert_same_rows(
        forest.fit(
            replace(trials, samples=trials.samples.repartition(3), is_compact=False)
        ).nodes,
        expected_nodes,
    )
