"""Backward feature elimination by cross-validated accuracy."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame

from tabwright.frames import local_frame
from tabwright.learning.learner import Learner
from tabwright.learning.patterns import PatternTable
from tabwright.learning.validation import cross_validate, best_score_index

TRACE_SCHEMA = "round_no int, removed string, features string, cv_accuracy double, accepted boolean"


@dataclass(frozen=True)
class Selection:
    """The selected features and a ``trace`` with one row per evaluated feature set."""

    features: list[str]
    trace: DataFrame


def run_backward_elimination(
    table: PatternTable, learner: Learner, tolerance: float = 0.0
) -> Selection:
    """Repeatedly drop the feature whose removal gives the best score, until accuracy stops improving.

    Scores within ``tolerance`` are tied, and ties drop the earliest feature. The search also stops on a tie
    with the current best score or when one feature remains. Each step scores all its subsets in one job.
    """
    features = list(table.encoder.features)
    subsets = _leave_one_out_subsets(features)
    best_score, *scores = (
        accuracy.mean
        for accuracy in cross_validate(table, learner, [features, *subsets])
    )
    trace = [(0, "none", ",".join(features), best_score, True)]
    for step in count(1):
        if not subsets:
            break
        if step > 1:
            scores = [
                accuracy.mean for accuracy in cross_validate(table, learner, subsets)
            ]
        best_index = best_score_index(scores, tolerance)
        has_improved = scores[best_index] > best_score + tolerance
        trace += [
            (
                step,
                features[index],
                ",".join(subsets[index]),
                score,
                has_improved and index == best_index,
            )
            for index, score in enumerate(scores)
        ]
        if not has_improved:
            break
        features, best_score = subsets[best_index], scores[best_index]
        subsets = _leave_one_out_subsets(features)
    return Selection(features, local_frame(table.spark, trace, TRACE_SCHEMA))


def _leave_one_out_subsets(features: list[str]) -> list[list[str]]:
    if len(features) < 2:
        return []
    return [
        [feature for feature in features if feature != excluded]
        for excluded in features
    ]
