"""Streaming jobs that ingest, preprocess and score passenger records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.upsert import get_latest_records
from tabwright.plans.ingest import (
    DESTINATION_COL,
    union_accepted_records,
    route_lines,
    filter_valid_updates,
    with_null_version_columns,
)
from tabwright.plans.passengers import (
    ID,
    LABEL_COL,
    LINES_TABLE,
    TEST_TABLE,
    UPDATES_TABLE,
    VERSION_COLS,
    fit_preparation,
    read_test,
    read_train,
)
from tabwright.plans.prediction import fit_survival_model, predict_survival
from tabwright.sources.tables import stream_table
from tabwright.storage import (
    checkpoint,
    resolve_output_folder,
    release,
    save_model,
    run_stage_once,
)
from tabwright.streaming.batches import BatchTable, append_to_table, process_batches
from tabwright.streaming.current import UpsertTable


def stream_import_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming CSV lines to ``records`` in the batch import's layout; return all records accepted so far."""
    folder = resolve_output_folder(spark, output_dir, "stream-import")
    records_df = route_lines(stream_table(spark, data_dir, LINES_TABLE))
    return union_accepted_records(
        append_to_table(records_df, folder, "records", [DESTINATION_COL])
    )


def stream_prepare_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming test records to ``prepared``, imputed with values fitted before the stream started."""
    folder = resolve_output_folder(spark, output_dir, "stream-prepare")
    preprocessor = _load_or_fit_model(spark, data_dir, folder, fit_preparation)
    return append_to_table(
        preprocessor.transform(stream_table(spark, data_dir, TEST_TABLE)),
        folder,
        "prepared",
    )


def stream_score_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming test record with the same saved model and append the result to ``predictions``."""
    folder = resolve_output_folder(spark, output_dir, "stream-score")
    model = _load_or_fit_model(spark, data_dir, folder, fit_survival_model)
    test_df = stream_table(spark, data_dir, TEST_TABLE)
    predictions_table = BatchTable(spark, f"{folder}/predictions")

    def score(df: DataFrame) -> DataFrame:
        return predict_survival(model, df).select(ID, "probability", LABEL_COL)

    process_batches(
        test_df,
        folder,
        lambda batch_df, batch_id: predictions_table.write(score(batch_df), batch_id),
    )
    predictions_table.start_with(lambda: score(read_test(spark, data_dir).limit(0)))
    return predictions_table.everything()


def stream_rescore_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest prediction per test passenger as updates arrive, possibly out of order.

    ``predictions`` is initialized from the stored test records and always has one row per passenger. Each
    batch rewrites only the buckets that contain updated passengers.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-rescore")
    model = _load_or_fit_model(spark, data_dir, folder, fit_survival_model)
    updates_df = filter_valid_updates(
        stream_table(spark, data_dir, UPDATES_TABLE), "test"
    )

    def score(df: DataFrame) -> DataFrame:
        return predict_survival(model, df).select(ID, *VERSION_COLS, LABEL_COL)

    def score_initial_records() -> DataFrame:
        return score(with_null_version_columns(read_test(spark, data_dir), updates_df))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = checkpoint(score(get_latest_records(batch_df, [ID], VERSION_COLS)))
        predictions_table.upsert(scored_df, batch_id)
        release(scored_df)

    predictions_table = UpsertTable(
        spark, folder, "predictions", ID, VERSION_COLS, score_initial_records
    )
    process_batches(updates_df, folder, upsert_batch)
    return predictions_table.read().select(ID, "update_id", LABEL_COL)


def _load_or_fit_model(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    fit: Callable[[DataFrame], PipelineModel],
) -> PipelineModel:
    """Load the stream's model, fitting it only on the first run so results are consistent across restarts."""

    def fit_and_save(target_dir: str) -> None:
        save_model(fit(read_train(spark, data_dir)), target_dir, "model")

    stage_dir = run_stage_once(spark, f"{folder}/fitted", fit_and_save)
    return PipelineModel.load(f"{stage_dir}/model")
