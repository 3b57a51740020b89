"""Configuration and shared helpers for the passenger tables: schema, features, splits and models."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tabwright.frames import union_all
from tabwright.functions.numeric import bin_label
from tabwright.functions.text import (
    cabin_deck,
    extract_known_title,
    raw_title,
    ticket_prefix,
)
from tabwright.learning.boosting import GradientBoosting
from tabwright.learning.decision_tree import DecisionTree
from tabwright.learning.forest import RandomForest
from tabwright.learning.learner import DEFAULT_SEED
from tabwright.learning.patterns import PatternTable
from tabwright.learning.search import Grid
from tabwright.operators.columns import (
    declare_categorical,
    drop_columns,
    null_safe_equals,
    normalize_missing,
)
from tabwright.operators.encode import IndicatorEncoder
from tabwright.operators.impute import MissingValueImputer
from tabwright.operators.splits import FoldSpec, Splits
from tabwright.operators.stages import PersistableStage, declare_param
from tabwright.sources.csv_lines import DeliveryFormat, FileSpec
from tabwright.sources.submission import SubmissionFormat
from tabwright.sources.tables import read_table

TRAIN_TABLE = "passengers_train"
TEST_TABLE = "passengers_test"
LINES_TABLE = "manifest_lines"
UPDATES_TABLE = "passenger_updates"

ID = "passenger_id"
LABEL_COL = "survived"

# Passenger columns in file order, as (name, CSV header, data type).
COLUMNS = (
    ("passenger_id", "PassengerId", LongType()),
    ("survived", "Survived", IntegerType()),
    ("pclass", "Pclass", IntegerType()),
    ("full_name", "Name", StringType()),
    ("sex", "Sex", StringType()),
    ("age", "Age", DoubleType()),
    ("sibsp", "SibSp", IntegerType()),
    ("parch", "Parch", IntegerType()),
    ("ticket", "Ticket", StringType()),
    ("fare", "Fare", DoubleType()),
    ("cabin", "Cabin", StringType()),
    ("embarked", "Embarked", StringType()),
)
SCHEMA = StructType([StructField(name, data_type) for name, _, data_type in COLUMNS])
HEADERS = {name: header for name, header, _ in COLUMNS}

TRAIN_FILES = FileSpec("train", "train.csv", SCHEMA.names)
TEST_FILES = FileSpec(
    "test", "test.csv", [name for name in SCHEMA.names if name != LABEL_COL]
)
DELIVERY_FORMAT = DeliveryFormat(SCHEMA, ID, [TRAIN_FILES, TEST_FILES])
SUBMISSION_FORMAT = SubmissionFormat(ID, LABEL_COL, HEADERS)

# Ordering columns that determine the latest update of a record.
VERSION_COLS = ["changed_at", "update_id"]

# Titles frequent enough to be kept as separate levels.
TITLES = ["Mr", "Mrs", "Miss", "Master", "Rev", "Dr"]

# Bin edges and labels for each binned column.
BINS = {
    "fare": {"edges": [50, 100], "labels": ["Cheap", "Normal", "Expensive"]},
    "age": {"edges": [7, 16, 60], "labels": ["Kid", "Teen", "Adult", "Elder"]},
}

# Columns imputed with the training mode, and numeric columns that are not treated as categorical.
IMPUTED_COLS = ["embarked", "age_binned"]
NUMERIC_COLS = [ID, "age", "fare"]

# Columns excluded from the models because they are uninformative or collinear with another column.
IRRELEVANT_COLS = [ID, "age"]
COLLINEAR_COLS = ["sex", "fare"]

# Candidate features in order, each with the baseline level dropped during one-hot encoding.
BASELINE_LEVELS = {
    "pclass": 1,
    "sibsp": 5,
    "parch": 1,
    "cabin": False,
    "embarked": "Q",
    "title": "Other",
    "fare_binned": "Cheap",
    "age_binned": "Elder",
}
FEATURES = list(BASELINE_LEVELS)

# Columns whose cardinality is too high to encode.
FREE_TEXT_COLS = ["full_name", "ticket", "cabin"]

# A column is considered normally distributed if its p-value is at least this significance level.
NORMALITY_ALPHA = 0.03

# Feature selection uses all labelled rows; tuning reserves a holdout set to compare the best models.
HOLDOUT_SHARE = 0.1
SELECTION_FOLDS = FoldSpec(10)
TUNING_FOLDS = FoldSpec(5, HOLDOUT_SHARE)

# The model whose cross-validated accuracy drives feature selection.
SELECTION_MODEL = RandomForest()

# Models to tune and their hyperparameter grids.
TREE_GRID = Grid(
    DecisionTree(),
    {
        "max_depth": [5, 10, 20],
        "min_samples_leaf": [2, 5, 10, 20],
        "min_samples_split": [2, 10, 25, 40],
    },
)
FOREST_GRID = Grid(
    RandomForest(), {"max_depth": [5, 7, 10, 30, 100], "n_estimators": [50, 100, 500]}
)
BOOSTING_GRID = Grid(
    GradientBoosting(),
    {
        "learning_rate": [0.1, 0.01, 0.001],
        "n_estimators": [100, 200, 500],
        "subsample": [0.7, 0.8, 0.9, 1],
    },
)
GRIDS = {
    "Decision tree": TREE_GRID,
    "Random forest": FOREST_GRID,
    "Gradient Boosting": BOOSTING_GRID,
}
FINAL_MODEL = "Random forest"

# The default model for prediction without tuning, and a tree small enough to interpret.
DEFAULT_FOREST = RandomForest(n_estimators=100, max_depth=10)
INTERPRETABLE_TREE = DecisionTree(max_depth=5, min_samples_leaf=5, min_samples_split=40)


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled passenger records."""
    return read_table(spark, data_dir, TRAIN_TABLE)


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled passenger records to score."""
    return read_table(spark, data_dir, TEST_TABLE)


def read_train_and_test(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read both passenger tables, keyed by dataset name."""
    return {"train": read_train(spark, data_dir), "test": read_test(spark, data_dir)}


def union_datasets(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the tables, adding each table's name as a leading ``dataset`` column."""
    return union_all(
        df.select(F.lit(name).alias("dataset"), "*") for name, df in tables.items()
    )


def tokens() -> dict[str, Column]:
    """Return expressions that extract the title, deck and ticket prefix from the free-text columns."""
    return {
        "title": raw_title(F.col("full_name")),
        "deck": cabin_deck(F.col("cabin")),
        "ticket_prefix": ticket_prefix(F.col("ticket")),
    }


def outcome_label() -> Column:
    """Map the survival label to its display name. A missing label maps to ``Not Survived``."""
    return F.when(null_safe_equals(LABEL_COL, 1), "Survived").otherwise("Not Survived")


def female_rule() -> Column:
    """Return the baseline prediction: 1 for female passengers and 0 for all others."""
    return null_safe_equals("sex", "female").cast("int")


class PassengerFeatures(Transformer, PersistableStage):
    """Derive the title, cabin flag and bins, drop name and ticket, and mark the categorical columns.

    Titles and bins are ML params, so a saved model retains the values it was fitted with.
    """

    titles = declare_param("titles", "the titles that are levels of their own")
    bins = declare_param("bins", "the edges and labels of each binned column")

    def __init__(self, titles: list[str] = TITLES, bins: dict[str, dict] = BINS):
        super().__init__()
        self._set(titles=titles, bins=bins)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bins = self.getOrDefault("bins")
        derived_cols = {
            "cabin": F.isnotnull("cabin"),
            "title": extract_known_title(
                F.col("full_name"), self.getOrDefault("titles")
            ),
            **{
                f"{name}_binned": bin_label(F.col(name), **spec)
                for name, spec in bins.items()
            },
        }
        features = drop_columns(
            normalize_missing(dataset).withColumns(derived_cols),
            ["full_name", "ticket"],
        )
        candidate_cols = {*SCHEMA.names, *derived_cols} - set(NUMERIC_COLS)
        categorical_cols = [name for name in features.columns if name in candidate_cols]
        return declare_categorical(
            features, categorical_cols, levels={"fare_binned": bins["fare"]["labels"]}
        )


def fit_preparation(train: DataFrame) -> PipelineModel:
    """Fit the preprocessing pipeline's imputation values. The model transforms batches or streams without a shuffle."""
    return Pipeline(
        stages=[
            PassengerFeatures(),
            MissingValueImputer(IMPUTED_COLS, "mode", allowEmpty=True),
        ]
    ).fit(train)


def load_prepared_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and preprocess the training table."""
    train = read_train(spark, data_dir)
    return fit_preparation(train).transform(train)


def prepare_train_and_test(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Preprocess both passenger tables with a pipeline fitted on the training table only."""
    preprocessor = fit_preparation(tables["train"])
    return {name: preprocessor.transform(df) for name, df in tables.items()}


def build_feature_encoder(features: list[str] = FEATURES) -> IndicatorEncoder:
    """Build the one-hot encoder for the model features, dropping the baseline levels."""
    return IndicatorEncoder(features, BASELINE_LEVELS)


def build_splits(train: DataFrame, tiebreak_col: str | None = None) -> Splits:
    """Build the seeded row ordering shared by the holdout split and all folds."""
    return Splits(train, ID, LABEL_COL, DEFAULT_SEED, tiebreak_col)


def count_patterns(
    prepared: DataFrame,
    folds: FoldSpec | None = None,
    features: list[str] = FEATURES,
    tiebreak_col: str | None = None,
) -> PatternTable:
    """Count preprocessed training rows by feature pattern for the learners, per fold if ``folds`` is given."""
    if folds is None:
        return PatternTable.count(prepared, build_feature_encoder(features), LABEL_COL)
    with_folds = build_splits(prepared, tiebreak_col).with_folds(fold=folds)
    return PatternTable.count(
        with_folds, build_feature_encoder(features), LABEL_COL, F.col("fold")
    )


def count_holdout_patterns(prepared: DataFrame) -> PatternTable:
    """Count preprocessed training rows by feature pattern, split on their ``is_holdout`` column."""
    return PatternTable.count(
        prepared, build_feature_encoder(), LABEL_COL, F.when(~F.col("is_holdout"), 0)
    )
