"""Tests that each job expressible in SQL matches its reference query on realistic, edge-case and empty inputs."""

from __future__ import annotations

from functools import partial

import pytest

from tabwright.frames import run_concurrently
from tabwright.plans import (
    evaluation,
    evaluation_sql,
    ingest,
    ingest_sql,
    prediction,
    prediction_sql,
    preparation,
    preparation_sql,
    review,
    review_sql,
    statistics,
    statistics_sql,
)
from tabwright.streaming import records, records_sql, reports, reports_sql
from tests.helpers import assert_same_rows, physical_plan, run_sql

REFERENCE_SQL_BY_JOB = {
    ingest.import_passenger_files: ingest_sql.ACCEPTED_LINES_SQL,
    ingest.rejected_lines: ingest_sql.REJECTED_LINES_SQL,
    ingest.infer_csv_types: ingest_sql.INFERRED_TYPES_SQL,
    ingest.delivery_review: ingest_sql.DELIVERY_REVIEW_SQL,
    ingest.csv_round_trip: ingest_sql.EXPORTED_PASSENGERS_SQL,
    ingest.write_submission: ingest_sql.FEMALE_RULE_SUBMISSION_SQL,
    ingest.check_submission: ingest_sql.SUBMISSION_ERRORS_SQL,
    ingest.merge_passenger_updates: ingest_sql.MERGED_PASSENGERS_SQL,
    review.data_review: review_sql.TRAINING_PROFILE_SQL,
    review.preview_rows: review_sql.FIRST_ROWS_SQL,
    review.column_roles: review_sql.COLUMN_ROLES_SQL,
    review.split_by_class: review_sql.KNOWN_AGES_BY_OUTCOME_SQL,
    review.extract_tokens: review_sql.TOKENS_SQL,
    review.survival_by_token: review_sql.SURVIVAL_BY_TOKEN_SQL,
    review.distinct_levels: review_sql.LEVEL_COUNTS_SQL,
    review.class_histogram: review_sql.CLASS_HISTOGRAM_SQL,
    review.unseen_levels: review_sql.UNSEEN_LEVELS_SQL,
    preparation.prepare_passengers: preparation_sql.PREPARED_PASSENGERS_SQL,
    preparation.impute_mean: preparation_sql.FILLED_WITH_MEANS_SQL,
    preparation.impute_mode: preparation_sql.FILLED_WITH_MODES_SQL,
    preparation.one_hot_encode: preparation_sql.ONE_HOT_SQL,
    preparation.encode_model_input: preparation_sql.MODEL_INPUT_SQL,
    preparation.indicator_catalog: preparation_sql.INDICATOR_CATALOG_SQL,
    preparation.typed_column_transform: preparation_sql.TYPED_COLUMNS_SQL,
    preparation.apply_saved_preparation: preparation_sql.ENCODED_DELIVERY_SQL,
    preparation.holdout_split: preparation_sql.HOLDOUT_SQL,
    preparation.stratified_folds: preparation_sql.FOLDS_SQL,
    statistics.anova_oneway: statistics_sql.FARE_BY_TICKET_STATISTICS_SQL,
    statistics.anova_matrix: statistics_sql.ANOVA_MATRIX_STATISTICS_SQL,
    statistics.anova_vs_label: statistics_sql.ANOVA_BY_LABEL_STATISTICS_SQL,
    statistics.pearson_matrix: statistics_sql.CORRELATION_MATRIX_SQL,
    statistics.contingency_tables: statistics_sql.CONTINGENCY_TABLES_SQL,
    statistics.chi_square_test: statistics_sql.CHI_SQUARE_STATISTICS_SQL,
    statistics.cramers_v_to_label: statistics_sql.ASSOCIATION_RANKING_SQL,
    statistics.cramers_v_matrix: statistics_sql.ASSOCIATION_MATRIX_SQL,
    statistics.cramers_v_grid: statistics_sql.ASSOCIATION_GRID_SQL,
    statistics.collinear_features: statistics_sql.COLLINEAR_PARTNERS_SQL,
    statistics.missingness_vs_label: statistics_sql.MISSINGNESS_STATISTICS_SQL,
    statistics.train_test_shift: statistics_sql.DATASET_SHIFT_SQL,
    statistics.cramers_v_other_table: statistics_sql.DOCUMENT_ASSOCIATION_SQL,
    evaluation.baseline_accuracy: evaluation_sql.RULE_ACCURACY_SQL,
    evaluation.indicator_split_scores: evaluation_sql.SPLIT_SCORES_SQL,
    prediction.knn_classifier: prediction_sql.NEIGHBOUR_VOTES_SQL,
    records.stream_import_files: ingest_sql.ACCEPTED_LINES_SQL,
    records.stream_prepare_passengers: records_sql.PREPARED_TEST_SQL,
    reports.stream_data_review: review_sql.TRAINING_PROFILE_SQL,
    reports.stream_label_association: reports_sql.LABEL_ASSOCIATION_SQL,
    reports.stream_daily_review: reports_sql.DAILY_REVIEW_SQL,
    reports.stream_corrected_class_balance: reports_sql.CORRECTED_BALANCE_SQL,
}

JOBS_REQUIRING_TRAINING_VALUES = [
    preparation.impute_mean,
    preparation.impute_mode,
    preparation.typed_column_transform,
]


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, job, sample_dir, awkward_dir, empty_dir):
    def assert_matches_reference(data_dir: str) -> None:
        result_df = job(spark, data_dir)
        assert "CartesianProduct" not in physical_plan(
            result_df
        ) and "NestedLoop" not in physical_plan(result_df)
        assert_same_rows(
            result_df.drop("p_value"), run_sql(REFERENCE_SQL_BY_JOB[job], data_dir)
        )

    data_dirs = (
        [sample_dir, awkward_dir]
        if job in JOBS_REQUIRING_TRAINING_VALUES
        else [sample_dir, awkward_dir, empty_dir]
    )
    run_concurrently(
        spark, [partial(assert_matches_reference, data_dir) for data_dir in data_dirs]
    )


@pytest.mark.parametrize("job", JOBS_REQUIRING_TRAINING_VALUES)
def test_imputation_raises_without_training_values(spark, job, empty_dir):
    with pytest.raises(ValueError, match="No training value"):
        job(spark, empty_dir)
