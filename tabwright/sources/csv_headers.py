"""Read CSV files, mapping fields to columns by each file's header."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

from tabwright.frames import run_concurrently, union_all
from tabwright.sources.csv_fields import parse_number, null_if_missing
from tabwright.sources.csv_files import DIALECT
from tabwright.sources.csv_lines import ACCEPTED, REJECTED, DeliveryFormat, FileSpec
from tabwright.storage import list_files_recursive, first_line, literal_path


def read_by_header(
    spark: SparkSession,
    folder: str,
    delivery_format: DeliveryFormat,
    headers: Mapping[str, str],
) -> DataFrame:
    """Read a delivery's records, returning the same columns as ``validate_lines`` but with a null ``line_no``.

    Each file spec matches files with its suffix, and part files in folders with that suffix, at any depth.
    Files may have any column order, extra columns, a byte order mark, LF or CRLF line endings and
    multiline quoted values. Raises ``ValueError`` if a required column is missing or duplicated.
    """
    dfs = [
        _read_files_with_header(
            spark, paths, header, file_spec, delivery_format, headers
        )
        for file_spec in delivery_format.kinds
        for header, paths in group_files_by_header(spark, folder, file_spec).items()
    ]
    if not dfs:
        raise FileNotFoundError(
            f"{folder} holds none of {[file_spec.suffix for file_spec in delivery_format.kinds]}"
        )
    return union_all(dfs).withColumn("line_id", F.monotonically_increasing_id())


def group_files_by_header(
    spark: SparkSession, folder: str, file_spec: FileSpec
) -> dict[str, list[str]]:
    """Group the files matching ``file_spec`` by header line, skipping empty files."""
    paths = [
        path
        for path in list_files_recursive(spark, folder)
        if any(name.endswith(file_spec.suffix) for name in path.split("/")[-2:])
    ]
    first_lines = run_concurrently(
        spark, [partial(first_line, spark, path) for path in paths]
    )
    paths_by_header = defaultdict(list)
    for path, header in zip(paths, first_lines, strict=True):
        if header is not None:
            paths_by_header[header].append(path)
    return paths_by_header


def parse_header(header: str) -> list[str]:
    """Parse a header line into column names."""
    return next(csv.reader([header.removeprefix("\ufeff").removesuffix("\r")]))


def _read_files_with_header(
    spark: SparkSession,
    paths: list[str],
    header: str,
    file_spec: FileSpec,
    delivery_format: DeliveryFormat,
    headers: Mapping[str, str],
) -> DataFrame:
    header_names = parse_header(header)
    if invalid_cols := [
        headers[name]
        for name in file_spec.columns
        if header_names.count(headers[name]) != 1
    ]:
        raise ValueError(
            f"The header of {paths[0]} must name each of {invalid_cols} exactly once"
        )
    schema = ", ".join(
        [
            *(f"field_{index} string" for index in range(len(header_names))),
            "malformed string",
        ]
    )
    # An explicit LF line separator preserves the line endings inside quoted values.
    reader = spark.read.options(
        **DIALECT, multiLine=True, lineSep="\n", columnNameOfCorruptRecord="malformed"
    )
    fields = [F.col(f"field_{index}") for index in range(len(header_names))]
    if header.endswith("\r"):
        fields[-1] = F.regexp_replace(fields[-1], r"\r\z", "")

    values, has_invalid_number = {}, F.lit(False)
    for field in delivery_format.schema:
        is_present = field.name in file_spec.columns
        text = null_if_missing(
            (
                fields[header_names.index(headers[field.name])]
                if is_present
                else F.lit("")
            ),
            delivery_format.missing,
        )
        values[field.name] = _parse_field(text, field.dataType)
        has_invalid_number |= text.isNotNull() & values[field.name].isNull()
    rejection_reason = F.when(F.isnotnull("malformed"), "field_count").when(
        has_invalid_number, "number"
    )
    records_df = reader.csv(list(map(literal_path, paths)), schema).select(
        F.col("_metadata.file_path").alias("file_name"),
        # Read all fields in one generator to prevent column pruning; Spark only validates a record's
        # field count when it has to parse every field.
        F.inline(
            F.transform(
                F.array(F.lit(file_spec.dataset)),
                lambda dataset: F.struct(
                    dataset.alias("dataset"),
                    *[value.alias(name) for name, value in values.items()],
                    rejection_reason.when(
                        values[delivery_format.id_col].isNull(), "no_id"
                    ).alias("reason"),
                    F.coalesce(
                        "malformed", F.array_join(F.array(*fields), ",", "")
                    ).alias("raw_line"),
                ),
            )
        ),
    )
    status = F.when(F.isnull("reason"), ACCEPTED).otherwise(REJECTED)
    non_empty_df = records_df.where(F.btrim("raw_line", F.lit("\r\n")) != "")
    return non_empty_df.withColumns(
        {"status": status, "line_no": F.lit(None).cast("bigint")}
    )


def _parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``.

    Unlike the line-based parser, this accepts ``Infinity`` and ``-Infinity``, as exported by ``write_csv``.
    """
    if isinstance(data_type, DoubleType):
        return F.when(
            text.isin("Infinity", "-Infinity"), text.cast("double")
        ).otherwise(parse_number(text, data_type))
    return text if isinstance(data_type, StringType) else parse_number(text, data_type)
