"""Jobs that train on all labelled passengers and score the unlabelled ones."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.learning.importance import feature_ranking, indicator_importances
from tabwright.learning.learner import Learner
from tabwright.learning.nearby import nearby_rows
from tabwright.learning.neighbours import with_nearest_rows
from tabwright.learning.validation import fit_classifier
from tabwright.operators.columns import numeric_columns
from tabwright.operators.impute import MissingValueImputer
from tabwright.plans.passengers import (
    DELIVERY_FORMAT,
    FEATURES,
    ID,
    LABEL_COL,
    LINES_TABLE,
    SUBMISSION_FORMAT,
    DEFAULT_FOREST,
    TEST_FILES,
    count_patterns,
    fit_preparation,
    build_feature_encoder,
    prepare_train_and_test,
    read_train_and_test,
    read_test,
    read_train,
)
from tabwright.sources.csv_lines import accepted_records, validate_lines
from tabwright.sources.tables import read_table
from tabwright.storage import resolve_output_folder, save_model, write_table


def fit_survival_model(
    train: DataFrame, learner: Learner = DEFAULT_FOREST, features: list[str] = FEATURES
) -> PipelineModel:
    """Fit the preprocessor, encoder and classifier as a single pipeline for raw passenger records."""
    preprocessor = fit_preparation(train)
    pattern_table = count_patterns(preprocessor.transform(train), features=features)
    if not pattern_table.folds:
        raise ValueError(f"No training row has {LABEL_COL} 0 or 1")
    return PipelineModel(
        [*preprocessor.stages, *fit_classifier(pattern_table, learner).stages]
    )


def predict_survival(model: PipelineModel, passengers: DataFrame) -> DataFrame:
    """Score a batch or stream of raw passenger records, storing the prediction in ``survived``."""
    return model.transform(passengers).withColumn(LABEL_COL, F.col("prediction"))


def write_importances(model: PipelineModel, folder: str) -> None:
    """Write a tree model's indicator ``importances`` and its ``feature_ranking``."""
    importances = write_table(indicator_importances(model), folder, "importances")
    write_table(feature_ranking(importances), folder, "feature_ranking")


def train_and_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = DEFAULT_FOREST,
    explain: bool = True,
) -> DataFrame:
    """Fit a model on all labelled rows and score every test passenger.

    Writes ``submission``. With ``explain``, which requires a tree model, also writes ``importances``
    and ``feature_ranking``.
    """
    folder = resolve_output_folder(spark, output_dir, "prediction")
    model = fit_survival_model(read_train(spark, data_dir), learner)
    if explain:
        write_importances(model, folder)
    return SUBMISSION_FORMAT.write(
        predict_survival(model, read_test(spark, data_dir)), folder
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default random forest's indicator importances, summed and ranked per feature."""
    return indicator_importances(fit_survival_model(read_train(spark, data_dir)))


def score_delivery(lines: DataFrame, model_path: str) -> DataFrame:
    """Score the accepted lines of the input test files using only a saved model."""
    passengers = accepted_records(validate_lines(lines, DELIVERY_FORMAT), TEST_FILES)
    return predict_survival(PipelineModel.load(model_path), passengers).select(
        "line_id", ID, "probability", LABEL_COL
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the default random forest as ``model``, then reload it to write ``predictions`` for the input test files."""
    folder = resolve_output_folder(spark, output_dir, "scoring")
    model_path = save_model(
        fit_survival_model(read_train(spark, data_dir)), folder, "model"
    )
    return write_table(
        score_delivery(read_table(spark, data_dir, LINES_TABLE), model_path),
        folder,
        "predictions",
    )


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test passenger by its five nearest labelled neighbours on the one-hot encoded features."""
    prepared = prepare_train_and_test(read_train_and_test(spark, data_dir))
    pattern = build_feature_encoder().fit(prepared["train"]).pattern()
    train, test = (df.withColumn("pattern", pattern) for df in prepared.values())
    return _select_neighbour_votes(with_nearest_rows(test, train, ID, LABEL_COL))


def approx_knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test passenger by five approximate nearest neighbours on class, age, family counts and fare.

    The distance to the fifth neighbour is at most 10% greater than in an exact search.
    """
    train, test = read_train_and_test(spark, data_dir).values()
    numeric_cols = numeric_columns(train, exclude=[ID, LABEL_COL])
    imputer = MissingValueImputer(numeric_cols, "mean", fillInfinite=True).fit(train)
    return _select_neighbour_votes(
        nearby_rows(
            imputer.transform(test),
            imputer.transform(train),
            F.array(*numeric_cols),
            ID,
            LABEL_COL,
        )
    )


def _select_neighbour_votes(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        ID,
        "neighbour_ids",
        "max_distance",
        "votes",
        F.col("prediction").alias(LABEL_COL),
    )
