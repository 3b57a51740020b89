"""End-to-end pipeline from raw CSV lines to a submission file of predictions.

Each stage writes to its own subdirectory of the output directory and reads only the output of
earlier stages. Rerunning with the same output directory skips completed stages.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.frames import local_frame
from tabwright.learning.learner import Learner
from tabwright.learning.search import Grid, tuned_learner
from tabwright.plans.ingest import (
    DESTINATION_COL,
    QUARANTINE,
    route_csv_folder,
    route_lines,
    split_by_dataset,
)
from tabwright.plans.passengers import (
    FINAL_MODEL,
    GRIDS,
    ID,
    LABEL_COL,
    LINES_TABLE,
    SELECTION_MODEL,
    SUBMISSION_FORMAT,
    prepare_train_and_test,
)
from tabwright.plans.prediction import (
    fit_survival_model,
    predict_survival,
    write_importances,
)
from tabwright.plans.review import build_review_tables, survival_histograms
from tabwright.plans.tuning import select_features, load_selected_features, tune
from tabwright.sources.tables import read_table
from tabwright.storage import (
    resolve_output_folder,
    save_model,
    run_stage_once,
    table_once,
    write_table,
    write_tables,
)

log = logging.getLogger(__name__)

# Input files may contain duplicate passenger ids, so the line id is used as a tie-breaker.
TIEBREAK_COL = "line_id"


@dataclass(frozen=True)
class RunSettings:
    """Pipeline settings: the feature selection model, hyperparameter grids and final model name.

    With ``final_model=None``, the model with the best holdout accuracy is used for prediction.
    """

    selection_model: Learner = SELECTION_MODEL
    grids: Mapping[str, Grid] = field(default_factory=GRIDS.copy)
    final_model: str | None = FINAL_MODEL

    def __post_init__(self) -> None:
        if self.final_model is not None and self.final_model not in self.grids:
            raise ValueError(
                f"Unknown final model {self.final_model!r}; the grids are {list(self.grids)}"
            )


def predict_from_lines(
    lines_df: DataFrame,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Run every stage on a table of CSV lines and return one prediction per valid test line.

    The stages are ``import``, ``review``, ``preparation``, ``selection``, ``tuning`` and
    ``prediction``. Imputation and feature selection happen before the holdout split, so the
    holdout accuracies of the tuning stage are slightly optimistic.
    """
    return _run_pipeline(
        route_lines(lines_df),
        lines_df.select("line_id", "file_name", "line_no", "raw_line"),
        output_dir,
        settings,
    )


def predict_from_csv(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Run the pipeline on a directory of CSV files, matching columns by header. See ``predict_from_lines``."""
    records_df = route_csv_folder(spark, csv_dir)
    return _run_pipeline(
        records_df, records_df.drop(TIEBREAK_COL), output_dir, settings
    )


def _run_pipeline(
    records_df: DataFrame,
    source_df: DataFrame,
    output_dir: str | None,
    settings: RunSettings | None,
) -> DataFrame:
    spark = records_df.sparkSession
    run = _PipelineRun(
        spark,
        records_df,
        resolve_output_folder(spark, output_dir, "end-to-end"),
        settings or RunSettings(),
    )
    run.check_identity(source_df)
    stages = {
        "import": run.load,
        "review": run.review,
        "preparation": run.prepare,
        "selection": run.select,
        "tuning": run.tune,
        "prediction": run.predict,
    }
    for name, stage in stages.items():
        run_stage_once(spark, f"{run.folder}/{name}", stage)
    return run.saved("prediction/predictions").withColumn(
        "features", F.lit(",".join(run.features()))
    )


def survival_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the raw CSV lines in ``data_dir``. See ``predict_from_lines``.

    The submission file is written to ``prediction/submission``.
    """
    return predict_from_lines(read_table(spark, data_dir, LINES_TABLE), output_dir)


@dataclass(frozen=True)
class _PipelineRun:
    """The stages of a pipeline run. Each stage writes its output to ``stage_dir``."""

    spark: SparkSession
    records: DataFrame
    folder: str
    settings: RunSettings

    def check_identity(self, source_df: DataFrame) -> None:
        """Raise if the output directory contains a run with different input data or settings."""
        digest = F.bit_xor(F.xxhash64(*source_df.columns))
        fingerprint = (
            *source_df.agg(F.count("*"), digest).first(),
            repr(self.settings),
        )
        fingerprint_df = local_frame(
            self.spark, [fingerprint], "n_lines bigint, digest bigint, settings string"
        )
        if (
            table_once(self.spark, self.folder, "run", lambda: fingerprint_df).first()
            != fingerprint
        ):
            raise ValueError(
                f"{self.folder} holds a run with other input or settings; choose another output folder"
            )

    def saved(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def tables(self) -> dict[str, DataFrame]:
        return split_by_dataset(self.saved("import/records"))

    def features(self) -> list[str]:
        return load_selected_features(self.spark, f"{self.folder}/selection")

    def load(self, stage_dir: str) -> None:
        counts = dict(
            write_table(self.records, stage_dir, "records", [DESTINATION_COL])
            .groupBy(DESTINATION_COL)
            .count()
            .collect()
        )
        if QUARANTINE in counts:
            log.warning(
                "%d lines could not be loaded; the quarantine in %s says why",
                counts[QUARANTINE],
                stage_dir,
            )
        if "train" not in counts:
            raise ValueError("No training line could be loaded")

    def review(self, stage_dir: str) -> None:
        train_df = self.tables()["train"]
        write_tables(
            {
                **build_review_tables(train_df, TIEBREAK_COL),
                "histograms": survival_histograms(train_df),
            },
            stage_dir,
        )

    def prepare(self, stage_dir: str) -> None:
        write_tables(prepare_train_and_test(self.tables()), stage_dir)

    def select(self, stage_dir: str) -> None:
        select_features(
            self.saved("preparation/train"),
            stage_dir,
            self.settings.selection_model,
            TIEBREAK_COL,
        )

    def tune(self, stage_dir: str) -> None:
        tune(
            self.saved("preparation/train"),
            stage_dir,
            self.features(),
            self.settings.grids,
            TIEBREAK_COL,
        )

    def predict(self, stage_dir: str) -> None:
        learner = tuned_learner(
            self.saved("tuning/summary"), self.settings.grids, self.settings.final_model
        )
        model = fit_survival_model(self.tables()["train"], learner, self.features())
        save_model(model, stage_dir, "model")
        write_importances(model, stage_dir)
        predictions_df = predict_survival(model, self.tables()["test"]).select(
            TIEBREAK_COL, ID, LABEL_COL
        )
        SUBMISSION_FORMAT.write(
            write_table(predictions_df, stage_dir, "predictions"), stage_dir
        )
