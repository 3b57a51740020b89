"""Jobs that preprocess passenger records into model input. All stages are fitted on the training table only."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.frames import column
from tabwright.operators.column_stages import ColumnStages
from tabwright.operators.columns import drop_columns, has_binary_label
from tabwright.operators.encode import IndicatorEncoder
from tabwright.operators.impute import MissingValueImputer
from tabwright.operators.levels import level_counts
from tabwright.operators.typed_columns import TypedColumns
from tabwright.plans.passengers import (
    DELIVERY_FORMAT,
    FEATURES,
    FREE_TEXT_COLS,
    HOLDOUT_SHARE,
    ID,
    LABEL_COL,
    LINES_TABLE,
    SELECTION_FOLDS,
    TUNING_FOLDS,
    fit_preparation,
    build_feature_encoder,
    prepare_train_and_test,
    load_prepared_train,
    read_train_and_test,
    read_train,
    build_splits,
    union_datasets,
)
from tabwright.plans.review import survival_histograms
from tabwright.sources.csv_lines import ACCEPTED, validate_lines
from tabwright.sources.tables import read_table
from tabwright.storage import (
    checkpoint,
    resolve_output_folder,
    save_model,
    write_tables,
)


def prepare_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the title, cabin flag and bins for both tables, and impute ``embarked`` and ``age_binned``.

    Writes the preprocessed ``train`` and ``test`` tables, including column role metadata, and the
    ``histograms`` of fare and age.
    """
    tables = read_train_and_test(spark, data_dir)
    outputs = {
        **prepare_train_and_test(tables),
        "histograms": survival_histograms(tables["train"]),
    }
    saved = write_tables(outputs, resolve_output_folder(spark, output_dir, "prepare"))
    return union_datasets({dataset: saved[dataset] for dataset in tables})


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in both tables with the training mean."""
    return _impute_datasets(spark, data_dir, ["age", "fare", "sibsp", "parch"], "mean")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing string values in both tables with the training mode."""
    return _impute_datasets(
        spark, data_dir, ["sex", "ticket", "cabin", "embarked"], "mode"
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode four raw columns over all training levels, returning indicator values and active names.

    Writes ``train`` and ``test`` with those four columns replaced by one column per indicator, and
    ``indicators``, which maps the new columns to their indicators.
    """
    tables = read_train_and_test(spark, data_dir)
    encoder = IndicatorEncoder(["pclass", "sex", "parch", "embarked"]).fit(
        tables["train"]
    )
    encoded = {dataset: encoder.transform(df) for dataset, df in tables.items()}
    outputs = {**encoded, "indicators": encoder.column_map(encoded["train"])}
    write_tables(outputs, resolve_output_folder(spark, output_dir, "one-hot"))
    indicators = encoder.flags().alias("indicators")
    active_names = encoder.active_names().alias("active")
    return union_datasets(tables).select("dataset", ID, indicators, active_names)


def encode_model_input(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the candidate features of both tables, dropping the baseline levels.

    Writes ``train`` and ``test`` with the id, the label (train only) and one column per indicator, and
    ``indicators``, which maps the new columns to their indicators.
    """
    prepared = prepare_train_and_test(read_train_and_test(spark, data_dir))
    encoder = build_feature_encoder().fit(prepared["train"])
    outputs = {
        "train": encoder.transform(prepared["train"].select(ID, LABEL_COL, *FEATURES)),
        "test": encoder.transform(prepared["test"].select(ID, *FEATURES)),
    }
    outputs["indicators"] = encoder.column_map(outputs["train"])
    saved = write_tables(
        outputs, resolve_output_folder(spark, output_dir, "model-input")
    )
    indicators = F.array(
        *[column(name) for name in saved["test"].columns if name != ID]
    ).alias("indicators")
    return union_datasets({dataset: saved[dataset] for dataset in prepared}).select(
        "dataset", ID, LABEL_COL, indicators
    )


def indicator_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model's indicators with their position, feature, level and training row count."""
    pattern_counts = checkpoint(
        load_prepared_train(spark, data_dir).groupBy(FEATURES).count()
    )
    frequencies = level_counts(
        pattern_counts, FEATURES, n_rows=F.sum("count")
    ).withColumnRenamed("column_name", "feature")
    catalog = build_feature_encoder().fit(pattern_counts).catalog(spark)
    return catalog.join(frequencies, ["feature", "level_name"], "left").select(
        (F.col("indicator") + 1).alias("indicator_no"),
        "indicator_name",
        "feature",
        "level_name",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
    )


def typed_column_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-impute the numeric columns of both tables, and impute and encode the string columns."""
    tables = {
        dataset: drop_columns(df, FREE_TEXT_COLS)
        for dataset, df in read_train_and_test(spark, data_dir).items()
    }
    transformer = TypedColumns.fit(tables["train"], exclude=[ID, LABEL_COL])
    return transformer.transform(union_datasets(tables)).drop(LABEL_COL)


def apply_saved_column_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stages: ColumnStages | None = None,
) -> DataFrame:
    """Fit stages per column type on the non-holdout rows, save them as ``stages``, then reload and apply them.

    By default numeric columns are imputed and standardised, and string columns are imputed and encoded.
    Columns added by the stages are returned as the array ``indicators``.
    """
    tables = {
        dataset: drop_columns(df, FREE_TEXT_COLS)
        for dataset, df in read_train_and_test(spark, data_dir).items()
    }
    train_split = (
        build_splits(tables["train"])
        .with_holdout(HOLDOUT_SHARE)
        .where("NOT is_holdout")
        .drop("is_holdout")
    )
    fitted_model = (stages or ColumnStages()).fit(train_split, exclude=[ID, LABEL_COL])
    loaded_model = PipelineModel.load(
        save_model(
            fitted_model,
            resolve_output_folder(spark, output_dir, "column-stages"),
            "stages",
        )
    )
    added_cols = [
        name
        for name in loaded_model.stages[-1].features
        if name not in train_split.columns
    ]
    transformed = loaded_model.transform(union_datasets(tables))
    return transformed.withColumn("indicators", F.array(*map(column, added_cols))).drop(
        LABEL_COL, "point", *added_cols
    )


def save_preparation(train: DataFrame, folder: str) -> str:
    """Fit the preprocessor and encoder, save them as ``preparation`` and return the model path."""
    preprocessor = fit_preparation(train)
    encoder = build_feature_encoder().fit(preprocessor.transform(train))
    return save_model(
        PipelineModel([*preprocessor.stages, encoder]), folder, "preparation"
    )


def encode_delivery(lines: DataFrame, pipeline_path: str) -> DataFrame:
    """Encode accepted CSV lines as model input using only a saved preprocessing pipeline."""
    *stages, encoder = PipelineModel.load(pipeline_path).stages
    prepared = PipelineModel(stages).transform(
        validate_lines(lines, DELIVERY_FORMAT).where(F.col("status") == ACCEPTED)
    )
    return prepared.select(
        "line_id", ID, *encoder.features, encoder.flags().alias("indicators")
    )


def apply_saved_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the ``preparation`` pipeline fitted on the training table, then reload it to encode the input files."""
    pipeline_path = save_preparation(
        read_train(spark, data_dir),
        resolve_output_folder(spark, output_dir, "saved-preparation"),
    )
    return encode_delivery(read_table(spark, data_dir, LINES_TABLE), pipeline_path)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a seeded random 10% of the labelled rows to the ``holdout`` subset and the rest to ``fit``."""
    with_holdout = build_splits(
        read_train(spark, data_dir).where(has_binary_label(LABEL_COL))
    ).with_holdout(HOLDOUT_SHARE)
    return with_holdout.select(
        ID,
        LABEL_COL,
        F.when(F.col("is_holdout"), "holdout").otherwise("fit").alias("subset"),
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled row a feature selection fold and, unless it is in the holdout set, a tuning fold."""
    splits = build_splits(read_train(spark, data_dir).select(ID, LABEL_COL))
    return splits.with_folds(selection_fold=SELECTION_FOLDS, tuning_fold=TUNING_FOLDS)


def _impute_datasets(
    spark: SparkSession, data_dir: str, input_cols: list[str], strategy: str
) -> DataFrame:
    tables = read_train_and_test(spark, data_dir)
    imputer = MissingValueImputer(input_cols, strategy).fit(tables["train"])
    return imputer.transform(union_datasets(tables).select("dataset", ID, *input_cols))
