"""Feature selection and hyperparameter tuning with cross-validation."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabwright.frames import local_frame, run_concurrently
from tabwright.learning.learner import Learner
from tabwright.learning.search import Grid, grid_search, tune_models, tuning_summary
from tabwright.learning.selection import run_backward_elimination
from tabwright.operators.columns import drop_columns
from tabwright.plans.passengers import (
    BOOSTING_GRID,
    COLLINEAR_COLS,
    FEATURES,
    FOREST_GRID,
    GRIDS,
    IRRELEVANT_COLS,
    LABEL_COL,
    INTERPRETABLE_TREE,
    SELECTION_FOLDS,
    SELECTION_MODEL,
    TREE_GRID,
    TUNING_FOLDS,
    count_patterns,
    load_prepared_train,
)
from tabwright.plans.statistics import get_report_builders
from tabwright.storage import resolve_output_folder, write_table, write_tables


def select_features(
    prepared_df: DataFrame,
    folder: str,
    learner: Learner = SELECTION_MODEL,
    tiebreak_col: str | None = None,
) -> DataFrame:
    """Run backward elimination and save its ``trace``, the ``selected`` features and the statistical reports.

    The reports are informational only; the lists of irrelevant and collinear columns are hard-coded.
    """
    spark = prepared_df.sparkSession
    passengers_df = prepared_df.drop(tiebreak_col) if tiebreak_col else prepared_df

    def eliminate_features() -> DataFrame:
        candidate_cols = drop_columns(
            passengers_df, [*IRRELEVANT_COLS, *COLLINEAR_COLS, LABEL_COL]
        ).columns
        selection = run_backward_elimination(
            count_patterns(prepared_df, SELECTION_FOLDS, candidate_cols, tiebreak_col),
            learner,
        )
        selected_df = local_frame(
            spark,
            enumerate(selection.features, start=1),
            "position int, feature string",
        )
        return write_tables(
            {"trace": selection.trace, "selected": selected_df}, folder
        )["trace"]

    def write_report(name: str, build_report: Callable[[], DataFrame]) -> DataFrame:
        return write_table(build_report(), folder, name)

    report_tasks = [
        partial(write_report, *item)
        for item in get_report_builders(passengers_df).items()
    ]
    return run_concurrently(spark, [eliminate_features, *report_tasks])[0]


def load_selected_features(spark: SparkSession, folder: str) -> list[str]:
    """Load the feature names that ``select_features`` saved in ``folder``."""
    return [
        feature
        for _, feature in sorted(spark.read.parquet(f"{folder}/selected").collect())
    ]


def tune(
    prepared_df: DataFrame,
    folder: str,
    features: list[str] = FEATURES,
    grids: Mapping[str, Grid] = GRIDS,
    tiebreak_col: str | None = None,
) -> DataFrame:
    """Run each grid search and save the candidates' ``scores``, a leaderboard per model and the ``summary``."""
    spark = prepared_df.sparkSession
    pattern_counts = count_patterns(prepared_df, TUNING_FOLDS, features, tiebreak_col)
    results = tune_models(pattern_counts, grids, f"{folder}/scores")
    leaderboards = {
        f"leaderboards/{model_name.lower().replace(' ', '_')}": result.leaderboard(
            spark
        )
        for model_name, result in results.items()
    }
    return write_tables(
        {"summary": tuning_summary(spark, results), **leaderboards}, folder
    )["summary"]


def feature_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Eliminate features one at a time while a random forest's cross-validated accuracy improves.

    Returns the ``trace``, whose last accepted row lists the selected features. Also saves ``selected``,
    ``normality``, ``anova``, ``cramers_v``, ``correlation`` and their shared input table, ``prepared``.
    """
    folder = resolve_output_folder(spark, output_dir, "selection")
    return select_features(
        write_table(load_prepared_train(spark, data_dir), folder, "prepared"), folder
    )


def tree_backward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward elimination with a small decision tree, which is deterministic and cheaper than a forest."""
    pattern_counts = count_patterns(
        load_prepared_train(spark, data_dir), SELECTION_FOLDS
    )
    return run_backward_elimination(
        pattern_counts, INTERPRETABLE_TREE, tolerance=1e-12
    ).trace


def tree_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune decision tree depth, leaf size and split size, and return the leaderboard."""
    return _build_leaderboard(spark, data_dir, TREE_GRID, output_dir)


def forest_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune random forest depth and number of trees, and return the leaderboard."""
    return _build_leaderboard(spark, data_dir, FOREST_GRID, output_dir)


def boosting_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune gradient boosting learning rate, number of trees and subsampling rate, and return the leaderboard.

    Like the other searches, it reuses completed ``scores`` when restarted with the same ``output_dir``.
    """
    return _build_leaderboard(spark, data_dir, BOOSTING_GRID, output_dir)


def model_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune tree, forest and boosting models on the same folds, and compare the best of each on the holdout."""
    return tune(
        load_prepared_train(spark, data_dir),
        resolve_output_folder(spark, output_dir, "tuning"),
    )


def _build_leaderboard(
    spark: SparkSession, data_dir: str, grid: Grid, output_dir: str | None
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir, "search")
    pattern_counts = count_patterns(load_prepared_train(spark, data_dir), TUNING_FOLDS)
    return write_table(
        grid_search(pattern_counts, grid, f"{folder}/scores").leaderboard(spark),
        folder,
        "leaderboard",
    )
