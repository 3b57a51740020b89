"""Retrain on corrected records and decide whether to replace the current model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.frames import local_frame, run_concurrently
from tabwright.learning.validation import Accuracy, prediction_counts
from tabwright.operators.columns import has_binary_label
from tabwright.plans.ingest import save_merged_tables
from tabwright.plans.passengers import (
    HOLDOUT_SHARE,
    ID,
    LABEL_COL,
    SUBMISSION_FORMAT,
    read_train,
    build_splits,
)
from tabwright.plans.prediction import fit_survival_model
from tabwright.storage import resolve_output_folder, save_model, write_table


def retrain_after_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the corrections, fit a new random forest, and select it only if holdout accuracy improves.

    Both models are evaluated on the corrected records of the original holdout passengers. Returns both
    models' predictions for every merged test record, along with the decision. Saves the merged ``train``
    and ``test`` tables, ``quarantine``, ``old_model``, ``decision``, the selected ``model`` and its ``submission``.
    """
    folder = resolve_output_folder(spark, output_dir, "retraining")
    split_df = build_splits(read_train(spark, data_dir)).with_holdout(HOLDOUT_SHARE)
    old_model_path, merged = run_concurrently(
        spark,
        [
            lambda: save_model(
                fit_survival_model(split_df.where("NOT is_holdout")),
                folder,
                "old_model",
            ),
            lambda: save_merged_tables(spark, data_dir, folder),
        ],
    )
    holdout_ids_df = split_df.where("is_holdout").select(ID, "is_holdout")
    labelled_df = write_table(
        merged["train"]
        .where(has_binary_label(LABEL_COL))
        .join(holdout_ids_df, ID, "left"),
        folder,
        "labelled",
    )
    models = {
        "old": PipelineModel.load(old_model_path),
        "new": fit_survival_model(labelled_df.where("is_holdout IS NULL")),
    }
    holdout_df = labelled_df.where("is_holdout")
    old_accuracy, new_accuracy = (
        Accuracy.of(prediction_counts(model.transform(holdout_df), LABEL_COL).collect())
        for model in models.values()
    )

    best_version = "new" if new_accuracy.n_correct > old_accuracy.n_correct else "old"
    decision_row = (
        old_accuracy.n_rows,
        old_accuracy.mean,
        new_accuracy.mean,
        best_version == "new",
    )
    decision_df = local_frame(
        spark,
        [decision_row],
        "holdout_rows bigint, old_accuracy double, new_accuracy double, replaced boolean",
    )
    write_table(decision_df, folder, "decision")
    save_model(models[best_version], folder, "model")

    old_predictions_df, new_predictions_df = (
        model.transform(merged["test"]).select(
            ID, F.col("prediction").alias(f"{version}_{LABEL_COL}")
        )
        for version, model in models.items()
    )
    predictions_df = write_table(
        old_predictions_df.join(new_predictions_df, ID).withColumn(
            LABEL_COL, F.col(f"{best_version}_{LABEL_COL}")
        ),
        folder,
        "predictions",
    )
    SUBMISSION_FORMAT.write(predictions_df, folder)
    decision_fields = zip(decision_df.schema, decision_row, strict=True)
    return predictions_df.withColumns(
        {
            field.name: F.lit(value).cast(field.dataType)
            for field, value in decision_fields
        }
    )
