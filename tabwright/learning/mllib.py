"""Learners backed by MLlib, whose distributed training scales to any number of rows."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.frames import column, local_frame
from tabwright.learning.learner import Learner
from tabwright.learning.patterns import Trials, dense_flags
from tabwright.operators.ranking import repeat_rows
from tabwright.operators.stages import PersistableStageWithData, declare_param
from tabwright.storage import checkpoint


class MllibLearner(Learner):
    """Adapter for using an MLlib estimator in cross-validation, feature selection and tuning.

    Subclasses only need to implement ``estimator``.
    """

    @abstractmethod
    def estimator(self) -> ProbabilisticClassifier:
        """Return the MLlib estimator configured with this learner's hyperparameters."""

    @property
    def counts_rows(self) -> bool:
        """Whether the estimator samples or counts rows, in which case weights cannot replace duplicate rows."""
        return True

    def fit(self, trials: Trials) -> Model:
        (trial,) = trials.members
        n_positive = F.col("fit_positive")
        train_df = trials.samples.select(
            array_to_vector(dense_flags(trial.indicators)).alias("_features"),
            F.posexplode(F.array(F.col("fit_rows") - n_positive, n_positive)).alias(
                "label", "weight"
            ),
        ).where("weight > 0")
        if self.counts_rows:
            train_df = repeat_rows(train_df, F.col("weight"), "copy").withColumn(
                "weight", F.lit(1)
            )
        estimator = self.estimator().setParams(
            featuresCol="_features", weightCol="weight"
        )
        return MllibModel(estimator.fit(checkpoint(train_df)), trial.indicators)


class MllibModel(Model, PersistableStageWithData):
    """A fitted MLlib classifier that reads ``pattern`` and adds ``probability`` and ``prediction`` columns."""

    indicators = declare_param(
        "indicators", "the indicator behind each feature of the classifier"
    )

    def __init__(
        self,
        fitted: ProbabilisticClassificationModel | None = None,
        indicators: Sequence[int] = (),
    ):
        super().__init__()
        self.fitted = fitted
        self._set(indicators=list(indicators))

    def save_data(self, path: str) -> None:
        PipelineModel([self.fitted]).save(path)

    def load_data(self, spark: SparkSession, path: str) -> None:
        self.fitted = PipelineModel.load(path).stages[0]

    def importances(self) -> DataFrame:
        """Return the impurity-based ``importance`` of each ``indicator`` in a tree model."""
        feature_importances = self.fitted.featureImportances.toArray().tolist()
        rows = zip(self.getOrDefault("indicators"), feature_importances, strict=True)
        return local_frame(
            SparkSession.active(), rows, "indicator int, importance double"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # The probability vector has no entry for label 1 if that label was absent from the training data.
        probability = F.coalesce(
            F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0)
        )
        output_cols = [
            probability.alias("probability"),
            (probability > 0.5).cast("int").alias("prediction"),
        ]
        return self.fitted.transform(self._with_features(dataset)).select(
            *map(column, dataset.columns), *output_cols
        )

    def _with_features(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "_features", array_to_vector(dense_flags(self.getOrDefault("indicators")))
        )
