"""Tests for support vector classifiers against an independently computed baseline."""

from __future__ import annotations

import numpy as np
import pytest
from tabwright.plans import evaluation
from tabwright.plans.passengers import (
    HOLDOUT_SHARE,
    count_holdout_patterns,
    load_prepared_train,
    build_splits,
)


def hinge_loss(margins, labels):
    return np.maximum(1 - (2 * labels - 1) * margins, 0).sum()


def build_holdout_trial(spark, data_dir):
    return count_holdout_patterns(
        build_splits(load_prepared_train(spark, data_dir)).with_holdout(HOLDOUT_SHARE)
    ).whole()


def test_kernel_svm_accuracy_is_comparable_to_lookup_baseline(
    spark, data_dir, labelled
):
    predictions = sorted(evaluation.kernel_svm_holdout(spark, data_dir).collect())
    assert [row.passenger_id for row in predictions] == labelled.ids[
        labelled.is_holdout
    ].tolist()
    accuracy = np.mean([row.prediction == row.survived for row in predictions])
    assert accuracy >= labelled.lookup_hits(labelled.is_holdout).mean() - 0.02
