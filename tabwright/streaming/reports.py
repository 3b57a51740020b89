"""Streaming jobs that incrementally maintain reports as labelled records and updates arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.frames import union_all
from tabwright.functions.numeric import nan_to_null, percentage
from tabwright.operators.association import (
    compute_association_from_cells,
    count_contingency_cells,
)
from tabwright.operators.columns import null_safe_equals
from tabwright.operators.profile import build_profile_report, compute_profile_counts
from tabwright.operators.upsert import get_latest_records
from tabwright.plans.ingest import filter_valid_updates, with_null_version_columns
from tabwright.plans.passengers import (
    ID,
    LABEL_COL,
    TRAIN_TABLE,
    UPDATES_TABLE,
    VERSION_COLS,
    read_train,
    tokens,
)
from tabwright.plans.statistics import ASSOCIATION_COLS
from tabwright.sources.tables import stream_table
from tabwright.storage import checkpoint, resolve_output_folder, release
from tabwright.streaming.batches import (
    BatchTable,
    write_streaming_report,
    process_batches,
    state_on_disk,
)
from tabwright.streaming.current import UpsertTable


def stream_data_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the training table's data profile in ``report``. The state holds one count per profile item."""
    train_df = stream_table(spark, data_dir, TRAIN_TABLE)
    counts_df = compute_profile_counts(train_df, tokens(), ID, LABEL_COL)
    folder = resolve_output_folder(spark, output_dir, "stream-review")
    return write_streaming_report(
        counts_df,
        folder,
        lambda df: build_profile_report(df, len(train_df.columns), LABEL_COL),
    )


def stream_label_association(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each categorical column's association with survival in ``report``.

    The state holds the contingency tables, from which the statistics are recomputed after every batch.
    """
    pairs = [
        (name, LABEL_COL) for name in ("pclass", "sex", "sibsp", "parch", "embarked")
    ]

    def build_report(cells_df: DataFrame) -> DataFrame:
        return compute_association_from_cells(cells_df, pairs).select(
            F.col("column_a").alias("column_name"), *ASSOCIATION_COLS
        )

    cells_df = count_contingency_cells(
        stream_table(spark, data_dir, TRAIN_TABLE), pairs, merge_rows=False
    )
    return write_streaming_report(
        cells_df,
        resolve_output_folder(spark, output_dir, "stream-association"),
        build_report,
    )


def stream_daily_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain update counts, missing value counts and class balance per change date in ``report``.

    There is no watermark, because every update must be counted once however late it arrives. The
    deduplication state therefore retains every id, so it is kept on executor disks rather than in memory.
    """
    daily_df = (
        stream_table(spark, data_dir, UPDATES_TABLE)
        .where(F.isnotnull("changed_at"))
        .select(
            "update_id",
            "changed_at",
            LABEL_COL,
            "age",
            F.isnull("cabin").alias("no_cabin"),
        )
        .dropDuplicates(["update_id"])
        .groupBy(F.col("changed_at").cast("date").alias("change_day"))
        .agg(
            F.count("*").alias("n_updates"),
            F.count_if(F.isnull(nan_to_null(F.col("age")))).alias("n_missing_age"),
            F.count_if("no_cabin").alias("n_missing_cabin"),
            percentage(
                F.count_if(null_safe_equals(LABEL_COL, 1)), F.count(LABEL_COL)
            ).alias("survived_pct"),
        )
    )
    with state_on_disk(spark):
        return write_streaming_report(
            daily_df,
            resolve_output_folder(spark, output_dir, "stream-days"),
            lambda df: df,
        )


def stream_corrected_class_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the class balance per passenger class in ``report`` as updates arrive.

    ``records`` holds each passenger's current class and label. Each batch reads only the affected buckets,
    subtracts their old counts from the previous report and adds the updated counts. The report is
    written before the records are upserted, so a replay never double-counts an update.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-balance")
    updates_df = filter_valid_updates(
        stream_table(spark, data_dir, UPDATES_TABLE), "train"
    )
    updates_df = updates_df.select(ID, "pclass", LABEL_COL, *VERSION_COLS)

    def load_initial_records() -> DataFrame:
        return with_null_version_columns(
            read_train(spark, data_dir), updates_df
        ).select(updates_df.columns)

    def apply_updates(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = checkpoint(get_latest_records(batch_df, [ID], VERSION_COLS))
        if batch_id not in report_table.batch_ids():
            existing_df = records_table.around(latest_df)
            count_dfs = [
                report_table.latest(before=batch_id),
                _to_signed_counts(existing_df, -1),
                _to_signed_counts(records_table.merged(existing_df, latest_df)),
            ]
            report_table.restate(
                _aggregate_class_balance(union_all(count_dfs)), batch_id
            )
        records_table.upsert(latest_df, batch_id)
        release(latest_df)

    records_table = UpsertTable(
        spark, folder, "records", ID, VERSION_COLS, load_initial_records
    )
    report_table = BatchTable(spark, f"{folder}/report")
    report_table.start_with(
        lambda: _aggregate_class_balance(_to_signed_counts(records_table.read()))
    )
    process_batches(updates_df, folder, apply_updates)
    return report_table.latest()


def _to_signed_counts(passengers_df: DataFrame, sign: int = 1) -> DataFrame:
    def signed_indicator(condition: Column) -> Column:
        return F.when(condition, sign).otherwise(0)

    return passengers_df.select(
        "pclass",
        F.lit(sign).alias("n_passengers"),
        signed_indicator(F.isnotnull(LABEL_COL)).alias("n_labelled"),
        signed_indicator(null_safe_equals(LABEL_COL, 1)).alias("n_survived"),
    )


def _aggregate_class_balance(counts_df: DataFrame) -> DataFrame:
    return (
        counts_df.where(F.isnotnull("pclass"))
        .groupBy("pclass")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_passengers", "n_labelled", "n_survived")
            ]
        )
        .where(F.col("n_passengers") > 0)
        .withColumn(
            "survived_pct", percentage(F.col("n_survived"), F.col("n_labelled"))
        )
    )
