"""Exploratory data analysis and profiling of the passenger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.frames import union_all
from tabwright.functions.numeric import percentage
from tabwright.operators.columns import (
    categorical_columns,
    null_safe_equals,
    normalize_missing,
    select_columns,
    drop_missing,
)
from tabwright.operators.histogram import histogram_by_class
from tabwright.operators.levels import (
    describe_columns,
    level_counts,
    find_unseen_levels,
)
from tabwright.operators.profile import get_top_n_rows, profile, count_by_token
from tabwright.operators.sketches import (
    estimate_distinct,
    estimate_quantiles,
    frequent_values,
)
from tabwright.plans.passengers import (
    BINS,
    FEATURES,
    FREE_TEXT_COLS,
    ID,
    LABEL_COL,
    fit_preparation,
    outcome_label,
    prepare_train_and_test,
    load_prepared_train,
    read_train_and_test,
    read_train,
    union_datasets,
    tokens,
)
from tabwright.storage import resolve_output_folder, write_table, write_tables


def build_review_tables(
    train_df: DataFrame, *tiebreak_cols: str
) -> dict[str, DataFrame]:
    """Return a training table's profile as ``report`` and the ten rows with the lowest ids as ``preview``."""
    report_df = profile(train_df.drop(*tiebreak_cols), tokens(), ID, LABEL_COL)
    return {
        "report": report_df,
        "preview": get_top_n_rows(train_df, ID, *tiebreak_cols),
    }


def survival_histograms(train_df: DataFrame) -> DataFrame:
    """Count survivors and all other passengers in ten equal-width bins for each column in ``BINS``."""
    return histogram_by_class(
        train_df, list(BINS), null_safe_equals(LABEL_COL, 1)
    ).withColumnRenamed("n_positive", "n_survived")


def data_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the training table: shape, titles, decks, ticket prefixes, class balance and null counts.

    Saves the ``report`` and a ``preview`` of the first rows.
    """
    tables = build_review_tables(read_train(spark, data_dir))
    return write_tables(tables, resolve_output_folder(spark, output_dir, "review"))[
        "report"
    ]


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten training records with the lowest ids."""
    return get_top_n_rows(read_train(spark, data_dir), ID)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's role, distinct count and missing count at the ``raw`` and ``prepared`` stages."""
    train_df = read_train(spark, data_dir)
    stages = {
        "raw": train_df,
        "prepared": fit_preparation(train_df).transform(train_df),
    }
    return union_all(
        describe_columns(df, LABEL_COL).select(F.lit(stage).alias("stage"), "*")
        for stage, df in stages.items()
    )


def split_by_class(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: tuple[str, ...] = ("age", "fare"),
    required_col: str = "age",
) -> DataFrame:
    """Return the id, ``outcome`` and ``columns`` of training rows where ``required_col`` is not missing.

    Saves ``by_outcome``, partitioned by outcome (survivors and all other passengers).
    """
    filtered_df = drop_missing(read_train(spark, data_dir), required_col).withColumn(
        "outcome", outcome_label()
    )
    output_df = normalize_missing(
        select_columns(filtered_df, [ID, "outcome", *columns])
    )
    saved_df = write_table(
        output_df,
        resolve_output_folder(spark, output_dir, "by-class"),
        "by_outcome",
        ["outcome"],
    )
    return saved_df.select(output_df.columns)


def extract_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each passenger's raw title, cabin deck and ticket prefix."""
    token_cols = [token.alias(kind) for kind, token in tokens().items()]
    passengers_df = union_datasets(read_train_and_test(spark, data_dir))
    return passengers_df.select("dataset", ID, *token_cols).withColumnRenamed(
        "title", "raw_title"
    )


def survival_by_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate per title, deck and ticket prefix to assess them as candidate features."""
    raw_counts_df = count_by_token(
        read_train(spark, data_dir), tokens().items(), LABEL_COL
    )
    counts_df = raw_counts_df.toDF(
        "token_kind", "token", "n_rows", "n_labelled", "n_survived"
    )
    return counts_df.withColumn(
        "survived_pct", percentage(F.col("n_survived"), F.col("n_labelled"))
    )


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per level of each categorical column in the prepared training table."""
    prepared_df = load_prepared_train(spark, data_dir)
    return level_counts(prepared_df, categorical_columns(prepared_df)).drop("value")


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of fare and age by outcome to help choose bin edges."""
    return survival_histograms(read_train(spark, data_dir))


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature levels that occur in the test set but not in the training set."""
    prepared_tables = prepare_train_and_test(read_train_and_test(spark, data_dir))
    unseen_df = find_unseen_levels(
        prepared_tables["train"], prepared_tables["test"], FEATURES, ID
    )
    return unseen_df.toDF("feature", "level_name", "n_rows", "first_passenger_id")


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each training column to see which can be encoded."""
    train_df = read_train(spark, data_dir)
    return estimate_distinct(train_df, train_df.columns)


def approx_class_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of fare and age by outcome, giving bin edges that are robust to long tails."""
    train_df = read_train(spark, data_dir).withColumn("outcome", outcome_label())
    return estimate_quantiles(train_df, list(BINS), ["outcome"]).withColumnRenamed(
        "cut_no", "decile"
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names, tickets and cabins that occur in at least 0.1% of the training rows."""
    return frequent_values(read_train(spark, data_dir), FREE_TEXT_COLS)
