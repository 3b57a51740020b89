"""Holdout and cross-validation accuracy."""

from __future__ import annotations

import statistics
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tabwright.frames import column, int_array, local_frame
from tabwright.learning.learner import Learner
from tabwright.learning.patterns import PatternTable


@dataclass(frozen=True)
class Accuracy:
    """Per-fold counts of scored rows and correct predictions. A holdout is a single fold.

    Metrics are computed with exact fractions, so equal scores produce bit-identical floats.
    """

    folds: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, scores: Iterable[Row]) -> Accuracy:
        """Build from collected rows with ``n_rows`` and ``n_correct``, skipping empty folds."""
        return cls(
            tuple((score.n_rows, score.n_correct) for score in scores if score.n_rows)
        )

    @property
    def n_rows(self) -> int:
        """The total number of rows across all folds."""
        return sum(n_rows for n_rows, _ in self.folds)

    @property
    def n_correct(self) -> int:
        """The total number of correct predictions across all folds."""
        return sum(n_correct for _, n_correct in self.folds)

    @property
    def mean(self) -> float | None:
        """The unweighted mean of the per-fold accuracies."""
        return float(statistics.mean(self._shares)) if self.folds else None

    @property
    def std(self) -> float | None:
        """The population standard deviation of the per-fold accuracies."""
        return statistics.pstdev(self._shares) if self.folds else None

    @property
    def _shares(self) -> list[Fraction]:
        return [Fraction(n_correct, n_rows) for n_rows, n_correct in self.folds]


def best_score_index(scores: Sequence[float | None], tolerance: float = 0.0) -> int:
    """Return the index of the first score within ``tolerance`` of the maximum."""
    max_score = max(score or 0.0 for score in scores)
    return next(
        index
        for index, score in enumerate(scores)
        if (score or 0.0) >= max_score - tolerance
    )


def fit_classifier(table: PatternTable, learner: Learner) -> PipelineModel:
    """Fit a learner on all folds and return an encoder and classifier pipeline that scores raw feature rows."""
    return PipelineModel([table.encoder, learner.fit(table.whole())])


def prediction_counts(predictions: DataFrame, label_col: str) -> DataFrame:
    """Compute ``n_rows`` and ``n_correct`` from a DataFrame with label and ``prediction`` columns."""
    is_correct = F.col("prediction") == column(label_col)
    return predictions.agg(
        F.count("*").alias("n_rows"), F.count_if(is_correct).alias("n_correct")
    )


def accuracy_from_counts(predictions: DataFrame) -> Accuracy:
    """Compute per-fold accuracy from ``PatternTable.counts`` rows with a ``prediction`` column."""
    n_correct = F.when(F.col("prediction") == 1, F.col("n_positive")).otherwise(
        F.expr("n_rows - n_positive")
    )
    scores = predictions.groupBy("fold").agg(
        F.sum(n_correct).alias("n_correct"), F.sum("n_rows").alias("n_rows")
    )
    return Accuracy.of(scores.collect())


def fold_scores(table: PatternTable, learner: Learner) -> DataFrame:
    """Evaluate each ``fold`` with an encoder and a classifier fitted on the other folds.

    Returns ``n_rows``, ``n_correct`` and ``accuracy`` per fold, plus the ``mean_accuracy`` across folds.
    """
    if table.folds:
        scores = learner.score([learner], table.fold_trials([table.encoder.features]))
    else:
        scores = local_frame(
            table.spark, [], "trial int, n_rows bigint, n_correct bigint"
        )
    accuracy = F.col("n_correct") / F.col("n_rows")
    return scores.select(
        F.get(int_array(table.folds), "trial").alias("fold"),
        "n_rows",
        "n_correct",
        accuracy.alias("accuracy"),
        F.avg(accuracy).over(Window.partitionBy()).alias("mean_accuracy"),
    )


def cross_validate(
    table: PatternTable, learner: Learner, feature_sets: Sequence[Sequence[str]]
) -> list[Accuracy]:
    """Compute a learner's cross-validated accuracy for each feature set in a single job."""
    trials = table.fold_trials(feature_sets)
    scores_by_feature_set = defaultdict(list)
    for score in learner.score([learner], trials).collect():
        scores_by_feature_set[score.trial // len(table.folds)].append(score)
    return [
        Accuracy.of(scores_by_feature_set[index]) for index in range(len(feature_sets))
    ]
