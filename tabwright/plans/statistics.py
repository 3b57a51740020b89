"""Statistical tests for feature relevance and collinearity in the passenger data."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.anova import anova
from tabwright.operators.association import (
    pivot_matrix,
    association,
    association_matrix,
    compute_target_association,
    count_contingency_cells,
    find_collinear_features,
    with_empty_cells,
)
from tabwright.operators.columns import (
    categorical_columns,
    null_safe_equals,
    numeric_columns,
)
from tabwright.operators.correlation import correlation_matrix
from tabwright.operators.missingness import missingness_test
from tabwright.operators.normality import estimate_shapiro_wilk, shapiro_wilk
from tabwright.operators.ranking import round_for_ranking, position_in_list, report_rank
from tabwright.plans.passengers import (
    BINS,
    FEATURES,
    ID,
    LABEL_COL,
    NUMERIC_COLS,
    NORMALITY_ALPHA,
    prepare_train_and_test,
    load_prepared_train,
    read_train_and_test,
    read_train,
    union_datasets,
)
from tabwright.sources.tables import read_table
from tabwright.storage import checkpoint

ASSOCIATION_COLS = ["n_rows", "chi2", "v_squared", "cramers_v"]


def get_report_builders(prepared_df: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each report that precedes feature selection. Columns are selected by role."""
    numeric_cols = numeric_columns(prepared_df)
    categorical_cols = categorical_columns(prepared_df)
    return {
        "normality": lambda: shapiro_wilk(prepared_df, list(BINS), NORMALITY_ALPHA),
        "anova": lambda: anova(prepared_df, numeric_cols, categorical_cols),
        "cramers_v": lambda: association_matrix(prepared_df, categorical_cols),
        "correlation": lambda: correlation_matrix(prepared_df, numeric_cols),
    }


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk test on fare and age over all training rows."""
    return shapiro_wilk(read_train(spark, data_dir), list(BINS), NORMALITY_ALPHA)


def normality_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk test on fare and age per passenger class to check ANOVA's normality assumption."""
    results_df = shapiro_wilk(
        read_train(spark, data_dir), list(BINS), NORMALITY_ALPHA, by=["pclass"]
    )
    return results_df.drop("p_approximate")


def approx_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every numeric feature with an estimate of the Shapiro-Wilk statistic."""
    train_df = read_train(spark, data_dir)
    return estimate_shapiro_wilk(
        train_df, numeric_columns(train_df, exclude=[ID, LABEL_COL])
    )


def anova_oneway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of fare by ticket, a high-cardinality column with nearly one group per row."""
    return anova(read_train(spark, data_dir), ["fare"], ["ticket"]).drop(
        "numeric_column", "group_column"
    )


def anova_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA for each numeric-categorical column pair in the prepared training table."""
    prepared_df = load_prepared_train(spark, data_dir)
    return anova(
        prepared_df, numeric_columns(prepared_df), categorical_columns(prepared_df)
    )


def anova_vs_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each numeric column's mean differs between known non-survivors and all other rows."""
    train_df = read_train(spark, data_dir)
    label_groups_df = train_df.withColumn(
        "side", F.when(null_safe_equals(LABEL_COL, 0), "zero").otherwise("rest")
    )
    group_means = {
        f"mean_{group}": F.max(F.when(F.col("level") == group, F.col("mean")))
        for group in ("zero", "rest")
    }
    results_df = anova(
        label_groups_df,
        numeric_columns(train_df, exclude=[LABEL_COL]),
        ["side"],
        **group_means,
    )
    return results_df.withColumnRenamed("numeric_column", "column_name").drop(
        "group_column"
    )


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of id, age and fare to detect collinearity."""
    return correlation_matrix(read_train(spark, data_dir), NUMERIC_COLS)


def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each pair of categorical columns in the prepared training table, including zero counts."""
    prepared_df = load_prepared_train(spark, data_dir)
    pairs = list(combinations(categorical_columns(prepared_df), 2))
    return with_empty_cells(checkpoint(count_contingency_cells(prepared_df, pairs)))


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test raw categorical columns, including ticket and cabin, for independence from survival."""
    categorical_cols = [
        "pclass",
        "sex",
        "sibsp",
        "parch",
        "ticket",
        "cabin",
        "embarked",
    ]
    results_df = compute_target_association(
        read_train(spark, data_dir), categorical_cols, LABEL_COL, merge_rows=False
    )
    return results_df.select("column_name", "n_rows", "chi2", "dof", "p_value")


def cramers_v_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the prepared categorical columns by the strength of their association with survival."""
    prepared_df = load_prepared_train(spark, data_dir)
    categorical_cols = categorical_columns(prepared_df)
    rank = report_rank(
        round_for_ranking(F.col("v_squared")).desc(),
        position_in_list(F.col("column_name"), categorical_cols),
    )
    return compute_target_association(prepared_df, categorical_cols, LABEL_COL).select(
        "column_name", *ASSOCIATION_COLS, rank.alias("strength_rank")
    )


def cramers_v_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cramer's V for each pair of categorical columns in the prepared training table."""
    prepared_df = load_prepared_train(spark, data_dir)
    return association_matrix(prepared_df, categorical_columns(prepared_df)).select(
        "column_a", "column_b", *ASSOCIATION_COLS
    )


def cramers_v_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot ``v_squared`` from ``cramers_v_matrix`` into a square table for display, one row per column."""
    prepared_df = load_prepared_train(spark, data_dir)
    categorical_cols = categorical_columns(prepared_df)
    pivoted_df = pivot_matrix(
        association_matrix(prepared_df, categorical_cols),
        "column_a",
        "column_b",
        categorical_cols,
        "v_squared",
    )
    return pivoted_df.withColumnRenamed("column_a", "column_name")


def collinear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each categorical feature with the feature it is most strongly associated with.

    A feature is flagged if its association with the label is the weaker of the two.
    """
    prepared_df = load_prepared_train(spark, data_dir)
    matrix_df = association_matrix(prepared_df, categorical_columns(prepared_df))
    return find_collinear_features(
        matrix_df, categorical_columns(prepared_df, exclude=[LABEL_COL]), LABEL_COL
    )


def missingness_vs_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each column's missingness for association with survival to identify useful missing-value indicators."""
    train_df = read_train(spark, data_dir)
    return missingness_test(
        train_df,
        [name for name in train_df.columns if name not in (ID, LABEL_COL)],
        LABEL_COL,
    )


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution shift between train and test, treating missing values as a level."""
    passengers_df = union_datasets(
        prepare_train_and_test(read_train_and_test(spark, data_dir))
    )
    results_df = compute_target_association(
        passengers_df, FEATURES, "dataset", missing_is_level=True
    )
    return results_df.select(F.col("column_name").alias("feature"), *ASSOCIATION_COLS)


def cramers_v_other_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cramer's V for document language and source against the quality and toxicity labels."""
    labelled_df = read_table(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    results_df = association(
        labelled_df, list(product(["lang", "source"], ["quality", "toxic"]))
    )
    return results_df.select(
        F.col("column_a").alias("column_name"),
        F.col("column_b").alias("label_name"),
        *ASSOCIATION_COLS,
    )
