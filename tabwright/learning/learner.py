"""The classifier interface used by cross-validation, feature selection and tuning."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Hashable, Sequence
from functools import partial
from itertools import product

from pyspark.ml import Model, PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabwright.frames import run_concurrently, union_all
from tabwright.learning.patterns import Trials
from tabwright.learning.points import Points, score_folds_concurrently
from tabwright.storage import checkpoint

DEFAULT_SEED = 123


class Learner(ABC):
    """Base class for binary classifiers.

    Subclasses are frozen dataclasses of hyperparameters and only need to implement ``fit``.
    """

    @abstractmethod
    def fit(self, trials: Trials) -> Model:
        """Fit the single trial in ``trials``. The model reads ``pattern`` and adds a ``prediction`` column."""

    @property
    def batch_key(self) -> Hashable:
        """Learners of the same class with equal keys can be batched in one ``score`` call."""
        return self

    @classmethod
    def score(cls, candidates: Sequence[Learner], trials: Trials) -> DataFrame:
        """Fit every candidate on every trial and score it on the trial's validation rows.

        Returns ``n_rows`` and ``n_correct`` per ``candidate`` and ``trial``, both zero-indexed.
        Override this if multiple fits can share a Spark job.
        """
        stored_trials = trials.stored()

        def fit_and_score(candidate_id: int, trial_id: int) -> DataFrame:
            single_trial = stored_trials.only(trial_id)
            predictions_df = (
                candidates[candidate_id]
                .fit(single_trial)
                .transform(single_trial.samples)
            )
            return checkpoint(
                aggregate_scores(
                    predictions_df.withColumns(
                        {"candidate": F.lit(candidate_id), "trial": F.lit(trial_id)}
                    )
                )
            )

        id_pairs = product(range(len(candidates)), range(len(trials.members)))
        return union_all(
            run_concurrently(
                trials.spark, [partial(fit_and_score, *pair) for pair in id_pairs]
            )
        )

    def fit_points(self, points: Points) -> PipelineModel:
        """Fit on the training points. The model reads ``point`` and adds a ``prediction`` column."""
        return PipelineModel([points.thresholds, self.fit(points.trial)])

    def score_points(self, points: Points) -> DataFrame:
        """Fit on the training points and return ``n_rows`` and ``n_correct`` for the validation points."""
        return self.score([self], points.trial)

    def score_folds(self, folds: Sequence[Points]) -> list[Row]:
        """Return the ``score_points`` result for each fold. Override this if folds can share passes over the data."""
        return score_folds_concurrently(
            folds, lambda points: self.score_points(points).first()
        )


def count_correct(prediction: Column) -> Column:
    """Count the validation rows of a pattern that ``prediction`` classifies correctly."""
    n_positive = F.col("held_positive")
    return F.when(prediction.cast("boolean"), n_positive).otherwise(
        F.col("held_rows") - n_positive
    )


def aggregate_scores(predictions_df: DataFrame) -> DataFrame:
    """Aggregate validation counts and their ``prediction`` into the output format of ``Learner.score``."""
    return predictions_df.groupBy("candidate", "trial").agg(
        F.sum("held_rows").alias("n_rows"),
        F.sum(count_correct(F.col("prediction"))).alias("n_correct"),
    )
