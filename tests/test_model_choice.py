"""Tests for cross-validation, feature selection, grid search and model comparison."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tabwright import storage
from tabwright.frames import local_frame
from tabwright.learning import selection
from tabwright.learning.mllib import MllibLearner
from tabwright.learning.patterns import PatternTable
from tabwright.learning.search import Grid, grid_search, tuned_learner
from tabwright.learning.validation import Accuracy
from tabwright.operators.encode import IndicatorEncoder
from tabwright.plans import evaluation, preparation, tuning
from tabwright.plans.evaluation_sql import RULE_ACCURACY_SQL
from tabwright.plans.passengers import FEATURES, GRIDS, read_test, read_train
from tests.brute_force import (
    LabelledDataset,
    fit_gini_tree,
    knn_correct_mask,
    build_scaled_feature_matrix,
    tree_fold_accuracies,
    predict_tree_probabilities,
    build_feature_matrix,
)
from tests.helpers import index_rows_by_key, run_sql


def build_small_pattern_table(spark, flip_labels: int = 0) -> PatternTable:
    rows = [
        (
            n % 2,
            n % 3,
            "rare" if n == 1 else "usual",
            n % 2 ^ flip_labels,
            n % 5 or None,
        )
        for n in range(100)
    ]
    df = local_frame(spark, rows, "a int, b int, c string, label int, fold int")
    return PatternTable.count(
        df, IndicatorEncoder(["a", "b", "c"]), "label", F.col("fold")
    )


def assert_greedy_elimination(trace):
    """Assert that the trace follows greedy backward elimination on its own scores; return the last accepted row."""
    (current,) = [row for row in trace if row.round_no == 0]
    assert (current.removed, current.features, current.accepted) == (
        "none",
        ",".join(FEATURES),
        True,
    )
    for round_no in range(1, len(FEATURES)):
        remaining = current.features.split(",")
        candidates = sorted(
            (row for row in trace if row.round_no == round_no),
            key=lambda row: remaining.index(row.removed),
        )
        assert [row.features.split(",") for row in candidates] == [
            [f for f in remaining if f != removed] for removed in remaining
        ]
        best = max(candidates, key=lambda row: row.cv_accuracy)
        assert [row for row in candidates if row.accepted] == (
            [best] if best.cv_accuracy > current.cv_accuracy else []
        )
        if not best.accepted:
            break
        current = best
    assert max(row.round_no for row in trace) == round_no
    return current


def test_encoder_is_refitted_without_validation_fold(spark):
    table = build_small_pattern_table(spark)
    rare_index = [indicator.name for indicator in table.encoder.indicators].index(
        "c_rare"
    )
    trials = table.fold_trials([["a", "c"]]).members
    assert {trial.held_fold: rare_index in trial.indicators for trial in trials} == {
        1: False,
        2: True,
        3: True,
        4: True,
    }


def test_mean_accuracy_is_unweighted_and_preserves_exact_ties():
    assert (
        Accuracy(((10, 10), (1000, 500))).mean,
        Accuracy(((10, 10), (1000, 500))).std,
    ) == (0.75, 0.25)
    assert Accuracy(((10, 1), (10, 2))).mean == Accuracy(((10, 3), (10, 0))).mean


def test_tree_backward_selection_matches_brute_force(spark, data_dir, labelled):
    trace = tuning.tree_backward_selection(spark, data_dir).collect()
    assert_greedy_elimination(trace)
    for row in trace:
        indicators = labelled.flags[
            :, np.isin(labelled.features, row.features.split(","))
        ]
        expected = tree_fold_accuracies(
            indicators, labelled.labels, labelled.selection_fold, 5, 5, 40
        )
        assert row.cv_accuracy == pytest.approx(np.mean(expected), abs=1e-12)


def test_feature_selection_with_random_forest(spark, awkward_dir, tmp_path):
    trace = tuning.feature_selection(spark, awkward_dir, str(tmp_path)).collect()
    selected_features = assert_greedy_elimination(trace).features.split(",")
    assert (
        "title" in selected_features
        and tuning.load_selected_features(spark, str(tmp_path)) == selected_features
    )
    all_features_accuracy = (
        evaluation.forest_cv_accuracy(spark, awkward_dir).first().mean_accuracy
    )
    assert min(trace).cv_accuracy == pytest.approx(all_features_accuracy)
    expected_counts = {"normality": 2, "anova": 30, "cramers_v": 100, "correlation": 9}
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count()
        for name in expected_counts
    } == expected_counts


@pytest.fixture(scope="module")
def tuned(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tuning"))
    return output_dir, tuning.model_tuning(spark, awkward_dir, output_dir)


def test_tree_grid_search_matches_brute_force(spark, awkward_dir, awkward_rows):
    leaderboard = sorted(tuning.tree_grid_search(spark, awkward_dir).collect())
    indicators = awkward_rows.flags
    labels = awkward_rows.labels
    is_holdout = awkward_rows.is_holdout
    assert [row[1:4] for row in leaderboard] == list(
        product([5, 10, 20], [2, 5, 10, 20], [2, 10, 25, 40])
    )
    for row in leaderboard:
        expected = tree_fold_accuracies(
            indicators, labels, awkward_rows.tuning_fold, *row[1:4]
        )
        assert (row.mean_accuracy, row.std_accuracy) == pytest.approx(
            (np.mean(expected), np.std(expected))
        )
    (best,) = [row for row in leaderboard if row.is_best]
    probabilities = predict_tree_probabilities(
        fit_gini_tree(indicators[~is_holdout], labels[~is_holdout], *best[1:4]),
        indicators[is_holdout],
    )
    assert best.holdout_accuracy == ((probabilities > 0.5) == labels[is_holdout]).mean()


@pytest.mark.parametrize(
    ("model", "search", "size"),
    [
        ("Decision tree", tuning.tree_grid_search, 48),
        ("Random forest", tuning.forest_grid_search, 15),
        ("Gradient Boosting", tuning.boosting_grid_search, 36),
    ],
)
def test_tuning_summary_matches_each_leaderboard(
    spark, awkward_dir, awkward_rows, tuned, model, search, size
):
    output_dir, summary_df = tuned
    leaderboard = sorted(search(spark, awkward_dir, output_dir).collect())
    means = [row.mean_accuracy for row in leaderboard]
    best = leaderboard[means.index(max(means))]
    assert [row.candidate_no for row in leaderboard] == list(range(1, size + 1))
    assert [row.accuracy_rank for row in leaderboard] == [
        1 + sum(other > mean for other in means) for mean in means
    ]
    assert [
        row for row in leaderboard if row.is_best or row.holdout_accuracy is not None
    ] == [best]
    assert (
        best.holdout_accuracy
        >= awkward_rows.lookup_hits(awkward_rows.is_holdout).mean() - 0.02
    )

    row = index_rows_by_key(summary_df, "model")[model]
    learner = tuned_learner(summary_df, GRIDS, model)
    assert (row.candidates, row.cv_accuracy, row.holdout_accuracy) == (
        size,
        max(means),
        best.holdout_accuracy,
    )
    assert GRIDS[model].settings(learner) == {
        name: best[name] for name in GRIDS[model].names
    }


def test_best_tuned_model_is_selected_by_holdout_accuracy(tuned):
    summary = index_rows_by_key(tuned[1], "model")
    best_model = max(GRIDS, key=lambda model: summary[model].holdout_accuracy)
    assert [model for model, row in summary.items() if row.is_best] == [best_model]
    assert tuned_learner(tuned[1], GRIDS) == tuned_learner(tuned[1], GRIDS, best_model)


def test_grid_search_supports_custom_mllib_learner(spark):
    @dataclass(frozen=True)
    class Lasso(MllibLearner):
        penalty: float = 0.0

        def estimator(self):
            return LogisticRegression(
                regParam=self.penalty, elasticNetParam=1.0, maxIter=3
            )

    result = grid_search(
        build_small_pattern_table(spark), Grid(Lasso(), {"penalty": [9.0, 0.01]})
    )
    assert (result.best, result.holdout.mean) == (Lasso(0.01), 1.0)


def test_holdout_comparison_saves_best_model(
    spark, awkward_dir, awkward_rows, tmp_path
):
    report = index_rows_by_key(
        evaluation.compare_classifiers_holdout(spark, awkward_dir, str(tmp_path)),
        "model",
    )
    is_holdout = awkward_rows.is_holdout
    assert list(report) == ["Decision Tree", "Random Forest", "GBT", "KNN", "SVC"]
    assert (
        report["KNN"].n_correct
        == knn_correct_mask(awkward_rows.flags, awkward_rows.labels, is_holdout).sum()
    )
    assert all(
        row.holdout_rows == is_holdout.sum()
        and row.accuracy == row.n_correct / is_holdout.sum()
        for row in report.values()
    )
    best = max(report.values(), key=lambda row: row.accuracy)
    assert [row for row in report.values() if row.is_best] == [best]

    holdout_df = read_train(spark, awkward_dir).where(
        F.col("passenger_id").isin(awkward_rows.ids[is_holdout].tolist())
    )
    predictions_df = PipelineModel.load(str(tmp_path / "best_model")).transform(
        holdout_df
    )
    assert predictions_df.where("prediction = survived").count() == best.n_correct


def test_cv_comparison_against_reference_accuracies(spark, awkward_dir, awkward_rows):
    report = index_rows_by_key(
        evaluation.compare_classifiers_cv(spark, awkward_dir), "model"
    )
    folds = awkward_rows.selection_fold
    expected_accuracies = {
        "KNN": [
            knn_correct_mask(
                awkward_rows.flags, awkward_rows.labels, folds == fold
            ).mean()
            for fold in range(10)
        ],
        "Decision Tree": tree_fold_accuracies(
            awkward_rows.flags, awkward_rows.labels, folds, 30, 1, 2
        ),
    }
    for model, accuracies in expected_accuracies.items():
        assert report[model][3:] == pytest.approx(
            (np.mean(accuracies), np.std(accuracies))
        )
    lookup_accuracy = np.mean(
        [awkward_rows.lookup_hits(folds == fold).mean() for fold in range(10)]
    )
    assert all(
        row[1:3] == (10, len(folds)) and row.mean_accuracy >= lookup_accuracy - 0.02
        for row in report.values()
    )


def test_comparison_with_pipeline_stages_saves_best_model(spark, sample_dir, tmp_path):
    report = index_rows_by_key(
        evaluation.compare_classifiers_with_stages(spark, sample_dir, str(tmp_path)),
        "model",
    )
    rule_accuracies = {
        rule["rule_name"]: rule["accuracy"]
        for rule in run_sql(RULE_ACCURACY_SQL, sample_dir).to_pylist()
    }
    dataset = LabelledDataset.of(sample_dir)
    exact_knn_accuracy = knn_correct_mask(
        build_scaled_feature_matrix(sample_dir, ~dataset.is_holdout),
        dataset.labels,
        dataset.is_holdout,
    ).mean()
    best_baseline = max(exact_knn_accuracy, rule_accuracies["female"])
    baselines = {
        "Decision Tree": rule_accuracies["majority"],
        "Random Forest": rule_accuracies["female"],
        "GBT": rule_accuracies["female"],
        "KNN": best_baseline,
        "SVC": best_baseline,
    }
    assert list(report) == list(baselines)
    for model, row in report.items():
        assert (
            row.holdout_rows == dataset.is_holdout.sum()
            and row.accuracy >= baselines[model] - 0.02 - row.holdout_rows**-0.5
        )

    (best,) = [row for row in report.values() if row.is_best]
    holdout_df = read_train(spark, sample_dir).where(
        F.col("passenger_id").isin(dataset.ids[dataset.is_holdout].tolist())
    )
    predictions_df = PipelineModel.load(str(tmp_path / "best_model")).transform(
        holdout_df
    )
    assert predictions_df.where("prediction = survived").count() == best.n_correct


def test_saved_column_stages_are_fitted_without_holdout_rows(spark, data_dir, labelled):
    result = index_rows_by_key(
        preparation.apply_saved_column_stages(spark, data_dir),
        "dataset",
        "passenger_id",
    )
    feature_matrix = [
        [
            *result["train", passenger_id][2:-1],
            *result["train", passenger_id].indicators,
        ]
        for passenger_id in labelled.ids
    ]
    assert np.allclose(
        feature_matrix, build_scaled_feature_matrix(data_dir, ~labelled.is_holdout)
    )
    assert (
        len(result)
        == read_train(spark, data_dir).count() + read_test(spark, data_dir).count()
    )


def test_errors_by_level_reconcile_with_cv_accuracy(spark, awkward_dir, awkward_rows):
    report = index_rows_by_key(
        evaluation.model_errors_by_level(spark, awkward_dir),
        "column_name",
        "level_name",
    )
    overall = report["all", "all"]
    folds = evaluation.forest_cv_accuracy(spark, awkward_dir).collect()
    assert overall[2:4] == (len(awkward_rows.labels), awkward_rows.labels.sum())
    assert overall.accuracy == sum(fold.n_correct for fold in folds) / overall.n_rows
    assert {name for name, _ in report} == {"all", "sex", *FEATURES}
    for name in ("cabin", "title", "age_binned"):
        assert (
            tuple(
                np.sum(
                    [row[2:6] for row in report.values() if row.column_name == name],
                    axis=0,
                )
            )
            == overall[2:6]
        )
    for row in report.values():
        n_predicted_positive = row.true_positives + row.false_positives
        assert row.survived_precision == (
            row.true_positives / n_predicted_positive if n_predicted_positive else None
        )
        assert row.survived_recall == (
            row.true_positives / row.n_survived if row.n_survived else None
        )


def test_holdout_comparison_on_typed_columns(spark, sample_dir, monkeypatch):
    released_columns = []
    original_release = storage.release
    monkeypatch.setattr(
        storage,
        "release",
        lambda df: released_columns.append(df.columns) or original_release(df),
    )
    report = index_rows_by_key(
        evaluation.compare_classifiers_typed_columns(spark, sample_dir), "model"
    )
    assert any("is_holdout" in columns for columns in released_columns)
    rules = {
        rule["rule_name"]: rule
        for rule in run_sql(RULE_ACCURACY_SQL, sample_dir).to_pylist()
    }
    for model, row in report.items():
        rule = rules[
            "female" if model in ("Random Forest", "GBT", "SVC") else "majority"
        ]
        assert row.holdout_rows == rule["holdout_rows"]
        assert row.accuracy >= rule["accuracy"] - 0.02 - row.holdout_rows**-0.5, model


def test_cv_comparison_on_typed_columns(spark, awkward_dir, awkward_rows):
    report = index_rows_by_key(
        evaluation.compare_classifiers_typed_columns_cv(spark, awkward_dir), "model"
    )
    labels = awkward_rows.labels
    assert [row[1:3] for row in report.values()] == [(10, len(labels))] * 5

    # Unscaled age and fare dominate the distance but do not predict these labels, so even exact KNN
    # does not beat the majority-class baseline. Approximate KNN may differ from exact KNN on a few rows.
    fold_masks = [awkward_rows.selection_fold == fold for fold in range(10)]
    exact_knn_accuracies = [
        knn_correct_mask(build_feature_matrix(awkward_dir, ~mask), labels, mask).mean()
        for mask in fold_masks
    ]
    assert report.pop("KNN").mean_accuracy == pytest.approx(
        np.mean(exact_knn_accuracies), abs=0.01
    )
    assert (
        min(row.mean_accuracy for row in report.values())
        > max(labels.mean(), 1 - labels.mean()) + 0.1
    )
