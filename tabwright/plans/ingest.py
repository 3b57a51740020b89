"""Passenger data ingestion and export: CSV deliveries, exports, submissions and updates."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.numeric import percentage
from tabwright.operators.columns import normalize_missing, select_columns
from tabwright.operators.upsert import upsert
from tabwright.plans.passengers import (
    DELIVERY_FORMAT,
    HEADERS,
    ID,
    LABEL_COL,
    LINES_TABLE,
    SCHEMA,
    SUBMISSION_FORMAT,
    UPDATES_TABLE,
    VERSION_COLS,
    female_rule,
    read_train_and_test,
    read_test,
    union_datasets,
)
from tabwright.sources.csv_files import read_csv, write_csv
from tabwright.sources.csv_headers import (
    group_files_by_header,
    parse_header,
    read_by_header,
)
from tabwright.sources.csv_lines import (
    ACCEPTED,
    REJECTED,
    SKIPPED,
    infer_types,
    validate_lines,
    read_lines,
    rejected_records,
)
from tabwright.sources.tables import read_table
from tabwright.storage import resolve_output_folder, write_table, write_tables

log = logging.getLogger(__name__)

DESTINATION_COL = "destination"
QUARANTINE = "quarantine"


def route_lines(lines: DataFrame) -> DataFrame:
    """Validate raw CSV lines and assign each a ``destination``: ``train``, ``test`` or ``quarantine``.

    Writing the result partitioned by destination produces all three tables in a single pass.
    Accepted lines keep only their typed values, and rejected lines only their raw text and reason.
    """
    return _with_destinations(validate_lines(lines, DELIVERY_FORMAT))


def route_csv_folder(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Route a folder of CSV files like ``route_lines``, matching columns by header."""
    return _with_destinations(read_by_header(spark, csv_dir, DELIVERY_FORMAT, HEADERS))


def read_csv_folder_lines(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read raw lines from standalone CSV files. Parsing is positional, so non-standard headers raise an error."""
    for file_spec in DELIVERY_FORMAT.kinds:
        for header, paths in group_files_by_header(spark, csv_dir, file_spec).items():
            is_standard = parse_header(header) == [
                HEADERS[name] for name in file_spec.columns
            ]
            if invalid_paths := [
                path
                for path in paths
                if not (is_standard and path.endswith(file_spec.suffix))
            ]:
                raise ValueError(
                    f"{invalid_paths[0]} is not a single file with the standard header; read it by its header"
                )
    return read_lines(
        spark,
        csv_dir,
        "*{" + ",".join(file_spec.suffix for file_spec in DELIVERY_FORMAT.kinds) + "}",
    )


def _with_destinations(validated_lines: DataFrame) -> DataFrame:
    is_accepted = F.col("status") == ACCEPTED
    return validated_lines.where(F.col("status") != SKIPPED).select(
        "line_id",
        *[F.when(is_accepted, F.col(name)).alias(name) for name in SCHEMA.names],
        "file_name",
        "line_no",
        "reason",
        F.when(~is_accepted, F.col("raw_line")).alias("raw_line"),
        F.when(is_accepted, F.col("dataset"))
        .otherwise(QUARANTINE)
        .alias(DESTINATION_COL),
    )


def import_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write the result of ``route_lines`` to ``records``, partitioned by destination, and return it."""
    return write_table(route_lines(lines), folder, "records", [DESTINATION_COL])


def split_by_dataset(records: DataFrame) -> dict[str, DataFrame]:
    """Split routed records into ``train`` and ``test``, each with ``line_id`` and its source file's columns."""
    return {
        file_spec.dataset: records.where(
            F.col(DESTINATION_COL) == file_spec.dataset
        ).select("line_id", *file_spec.columns)
        for file_spec in DELIVERY_FORMAT.kinds
    }


def union_accepted_records(records: DataFrame) -> DataFrame:
    """Union the tables from ``split_by_dataset``, tagging each row with its ``dataset``."""
    return union_datasets(split_by_dataset(records)).select(
        "line_id", "dataset", *SCHEMA.names
    )


def import_passenger_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV lines into typed tables and return one row per accepted line.

    Writes ``records``, partitioned into train, test and quarantine.
    Lines and ids are not deduplicated.
    """
    lines = read_table(spark, data_dir, LINES_TABLE)
    return union_accepted_records(
        import_lines(lines, resolve_output_folder(spark, output_dir, "import"))
    )


def import_csv_folder(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``train.csv`` and ``test.csv`` (files or folders of part files), matching columns by header.

    Returns one row per accepted record, and writes ``records`` as ``import_passenger_files`` does.
    """
    folder = resolve_output_folder(spark, output_dir, "import")
    records = write_table(
        route_csv_folder(spark, csv_dir), folder, "records", [DESTINATION_COL]
    )
    return union_accepted_records(records).drop("line_id")


def rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return lines that fail validation, with rejection reasons for the data provider. Writes ``quarantine``."""
    rejected = rejected_records(
        validate_lines(read_table(spark, data_dir, LINES_TABLE), DELIVERY_FORMAT)
    )
    return write_table(
        rejected, resolve_output_folder(spark, output_dir, "rejected-lines"), QUARANTINE
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per input file, to reveal numeric columns that contain non-numeric values."""
    return infer_types(read_table(spark, data_dir, LINES_TABLE), DELIVERY_FORMAT)


def delivery_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each input file: line counts by status, distinct ids, missing ages and survival rate."""
    status = F.col("status")
    is_accepted = status == ACCEPTED
    label = F.when(is_accepted, F.col(LABEL_COL))
    return (
        validate_lines(read_table(spark, data_dir, LINES_TABLE), DELIVERY_FORMAT)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(status == SKIPPED).alias("n_skipped"),
            F.count_if(status == REJECTED).alias("n_rejected"),
            F.count_if(is_accepted).alias("n_accepted"),
            F.count_distinct(F.when(is_accepted, F.col(ID))).alias("n_passengers"),
            F.count_if(is_accepted & F.isnull("age")).alias("n_missing_age"),
            percentage(F.count_if(label == 1), F.count(label)).alias("survived_pct"),
        )
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both passenger tables as ``train.csv`` and ``test.csv`` and read them back.

    NaN and empty strings are read back as null; every other value is unchanged.
    """
    folder = resolve_output_folder(spark, output_dir, "export")
    tables = read_train_and_test(spark, data_dir)
    reloaded = {}
    for file_spec in DELIVERY_FORMAT.kinds:
        df = select_columns(tables[file_spec.dataset], file_spec.columns)
        reloaded[file_spec.dataset] = read_csv(
            spark, write_csv(df, folder, file_spec.suffix, HEADERS), df.schema, HEADERS
        )
    return union_datasets(reloaded)


def write_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a baseline ``submission`` predicting that only female passengers survive, and read it back."""
    predictions = read_test(spark, data_dir).select(ID, female_rule().alias(LABEL_COL))
    return SUBMISSION_FORMAT.write(
        predictions, resolve_output_folder(spark, output_dir, "baseline-sheet")
    )


def check_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the draft submission and return its errors per id. Writes ``problems`` and ``verdict``."""
    folder = resolve_output_folder(spark, output_dir, "sheet-check")
    draft = read_table(spark, data_dir, "draft_submission")
    errors = write_table(
        SUBMISSION_FORMAT.problems(draft, read_test(spark, data_dir)),
        folder,
        "problems",
    )
    summary = write_table(
        SUBMISSION_FORMAT.verdict(draft, errors), folder, "verdict"
    ).first()
    log.info(
        "The draft sheet has %d rows without an id and %d problems; fit to hand in: %s",
        *summary,
    )
    return errors


def update_rejection_reason() -> Column:
    """Return the rejection reason for an update, or null if it is valid."""
    is_known_dataset = F.coalesce(
        F.col("dataset").isin(
            [file_spec.dataset for file_spec in DELIVERY_FORMAT.kinds]
        ),
        F.lit(False),
    )
    return (
        F.when(F.isnull(ID), "no_id")
        .when(F.isnull("changed_at"), "no_time")
        .when(~is_known_dataset, "unknown_dataset")
    )


def filter_valid_updates(updates: DataFrame, dataset: str) -> DataFrame:
    """Return the updates for ``dataset`` that have a non-null id and timestamp."""
    return updates.where(
        (F.col("dataset") == dataset) & F.isnotnull(ID) & F.isnotnull("changed_at")
    )


def with_null_version_columns(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Add any missing version columns to ``target`` as nulls, typed to match ``updates``."""
    missing_cols = [name for name in VERSION_COLS if name not in target.columns]
    return target.select(
        "*",
        *[
            F.lit(None).cast(updates.schema[name].dataType).alias(name)
            for name in missing_cols
        ],
    )


def merge_updates(
    targets: dict[str, DataFrame], updates: DataFrame
) -> dict[str, DataFrame]:
    """Upsert updates into each dataset's table. The results can be used as targets of later merges."""
    return {
        dataset: normalize_missing(
            upsert(
                with_null_version_columns(target, updates),
                filter_valid_updates(updates, dataset),
                [ID],
                VERSION_COLS,
            )
        )
        for dataset, target in targets.items()
    }


def save_merged_tables(
    spark: SparkSession, data_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Write and return the merged ``train`` and ``test`` tables. Invalid updates go to ``quarantine``."""
    updates = read_table(spark, data_dir, UPDATES_TABLE)
    merged = merge_updates(read_train_and_test(spark, data_dir), updates)
    invalid_updates = updates.withColumn("reason", update_rejection_reason()).where(
        F.isnotnull("reason")
    )
    saved = write_tables({**merged, QUARANTINE: invalid_updates}, folder)
    return {dataset: saved[dataset] for dataset in merged}


def merge_passenger_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each passenger's latest update, and return all records with the applied ``update_id``.

    Writes the merged ``train`` and ``test`` tables, and the invalid updates as ``quarantine``.
    """
    merged = save_merged_tables(
        spark, data_dir, resolve_output_folder(spark, output_dir, "merge")
    )
    return union_datasets(merged).select("dataset", *SCHEMA.names, "update_id")
