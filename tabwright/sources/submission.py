"""Write and validate the submission CSV, which has one id and one 0/1 label per row."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.frames import column, union_all
from tabwright.sources.csv_files import read_csv, write_csv


@dataclass(frozen=True)
class SubmissionFormat:
    """The id and label columns of a submission and their CSV headers."""

    id_col: str
    label_col: str
    headers: Mapping[str, str]

    def write(
        self, predictions_df: DataFrame, folder: str, name: str = "submission"
    ) -> DataFrame:
        """Write predictions to the CSV ``name``, overwriting any existing one, and read them back."""
        submission_df = predictions_df.select(
            column(self.id_col).cast("bigint"), column(self.label_col).cast("int")
        )
        path = write_csv(submission_df, folder, name, self.headers)
        return read_csv(
            submission_df.sparkSession, path, submission_df.schema, self.headers
        )

    def problems(self, submission_df: DataFrame, expected_df: DataFrame) -> DataFrame:
        """Return one row per id and ``problem``: ``missing``, ``unknown``, ``repeated`` or ``bad_label``.

        ``n_rows`` counts the affected submission rows. Rows with a null id are handled by
        ``verdict``. Submitted and expected ids are unioned and aggregated together, so heavily
        duplicated ids are partially aggregated before the shuffle.
        """
        key = column(self.id_col)
        is_valid_label = F.coalesce(column(self.label_col).isin(0, 1), F.lit(False))
        combined_df = union_all(
            [
                submission_df.select(key, is_valid_label.alias("good")),
                expected_df.select(key, F.lit(True).alias("wanted")),
            ]
        )
        counts_df = (
            combined_df.where(key.isNotNull())
            .groupBy(key)
            .agg(
                F.count("good").alias("n_given"),
                F.count_if(~F.col("good")).alias("n_bad"),
                F.count("wanted").alias("n_wanted"),
            )
        )
        n_submitted = F.col("n_given")
        n_invalid = F.col("n_bad")
        checks = {
            "missing": F.when(n_submitted == 0, n_submitted),
            "unknown": F.when(F.col("n_wanted") == 0, n_submitted),
            "repeated": F.when(n_submitted > 1, n_submitted),
            "bad_label": F.when(n_invalid > 0, n_invalid),
        }
        results_df = counts_df.withColumns(checks).unpivot(
            key, list(checks), "problem", "n_rows"
        )
        return results_df.where(F.isnotnull("n_rows"))

    def verdict(self, submission_df: DataFrame, problems_df: DataFrame) -> DataFrame:
        """Return a one-row summary: ``n_without_id``, ``n_problems`` and ``is_fit`` (true when both are zero)."""
        null_ids_df = submission_df.where(column(self.id_col).isNull()).select(
            F.lit(True).alias("without_id")
        )
        return union_all([null_ids_df, problems_df.select("problem")]).agg(
            F.count("without_id").alias("n_without_id"),
            F.count("problem").alias("n_problems"),
            (F.count("*") == 0).alias("is_fit"),
        )
