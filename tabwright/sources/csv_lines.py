"""Parse and validate CSV files line by line, so that a malformed line never fails the whole file.

A lines DataFrame has the columns ``line_id``, ``file_name``, ``line_no`` (1 for the header) and
``raw_line``. Each line is validated independently, so validation needs no shuffle, does not depend
on file size, and works on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from tabwright.frames import column, int_array
from tabwright.operators.lookup import join_lookup
from tabwright.sources.csv_fields import (
    MISSING_TOKENS,
    infer_column_type,
    parse_number,
    null_if_missing,
)
from tabwright.storage import checkpoint

SKIPPED = "skipped"
ACCEPTED = "accepted"
REJECTED = "rejected"

# Both patterns expect a record with a comma appended, so that every field ends in one. Possessive
# quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r'[^",]*+'
_VALID_QUOTING_PATTERN = rf'\A(?:(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT}),)*+\z'
_FIELD_PATTERN = rf'\G"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?,'


@dataclass(frozen=True)
class FileSpec:
    """Maps files whose name ends in ``suffix`` to a ``dataset`` and its ordered ``columns``."""

    dataset: str
    suffix: str
    columns: Sequence[str]


@dataclass(frozen=True)
class DeliveryFormat:
    """The record schema and file specs of a CSV delivery. Each file uses the first matching spec
    in ``kinds``; the last spec is the fallback for unmatched files."""

    schema: StructType
    id_col: str
    kinds: Sequence[FileSpec]
    missing: Sequence[str] = MISSING_TOKENS


def read_lines(
    spark: SparkSession, folder: str, file_pattern: str = "*.csv"
) -> DataFrame:
    """Recursively read matching files into a lines DataFrame, numbered by file name and position.

    Large files are read in parallel blocks; only the per-block line counts move to a single partition.
    """
    text_df = spark.read.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=file_pattern
    )
    lines_df = checkpoint(
        text_df.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("raw_line"),
        )
    )
    size = F.col("size")
    block_offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(F.count("*").alias("size"), F.min("serial").alias("first_serial"))
        .withColumn(
            "in_file",
            F.sum(size).over(Window.partitionBy("file_name").orderBy("block")) - size,
        )
        .withColumn(
            "in_folder", F.sum(size).over(Window.orderBy("file_name", "block")) - size
        )
    )
    block_line_no = F.col("serial") - F.col("first_serial") + 1
    return join_lookup(lines_df, block_offsets_df, ["file_name", "block"]).select(
        (F.col("in_folder") + block_line_no).alias("line_id"),
        "file_name",
        (F.col("in_file") + block_line_no).alias("line_no"),
        "raw_line",
    )


def validate_lines(lines_df: DataFrame, csv_format: DeliveryFormat) -> DataFrame:
    """Add each line's ``dataset``, typed values, ``status`` and, if it is rejected, ``reason``.

    Headers and empty lines are skipped. The reason is the first failed check out of ``quoting``,
    ``field_count``, ``number`` and ``no_id``. Parsed values are only meaningful for accepted lines.
    """
    schema = csv_format.schema
    numeric_cols = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]

    def get_field_indices(spec: FileSpec) -> Column:
        return int_array(
            spec.columns.index(name) if name in spec.columns else -1
            for name in schema.names
        )

    def parse_record(raw_values: Column) -> Column:
        raw_by_name = {
            name: F.get(raw_values, i) for i, name in enumerate(schema.names)
        }
        values = [
            _parse_field(raw_by_name[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
        return F.struct(
            *values,
            _count_non_null(raw_by_name[name] for name in numeric_cols).alias(
                "_numbers_given"
            ),
        )

    raw_values = F.transform(
        _match_file_spec(csv_format, get_field_indices),
        lambda i: null_if_missing(F.get("_fields", i), csv_format.missing),
    )
    # Parsing inside a lambda keeps wide records out of whole-stage codegen, where the generated method
    # would exceed the JVM's size limit for compilation.
    record = F.inline(F.transform(F.array(raw_values), parse_record))
    is_data = F.col("_is_data")
    has_invalid_number = _count_non_null(map(column, numeric_cols)) < F.col(
        "_numbers_given"
    )
    value_error = F.when(has_invalid_number, "number").when(
        column(csv_format.id_col).isNull(), "no_id"
    )
    return (
        _split_lines(lines_df, csv_format)
        .select("*", record)
        .withColumn("reason", F.when(is_data, F.coalesce("_bad_shape", value_error)))
        .withColumn(
            "status",
            F.when(~is_data, SKIPPED)
            .when(F.isnull("reason"), ACCEPTED)
            .otherwise(REJECTED),
        )
        .drop("_fields", "_columns", "_is_data", "_bad_shape", "_numbers_given")
    )


def accepted_records(validated_df: DataFrame, spec: FileSpec) -> DataFrame:
    """Return the accepted records for a file spec, with ``line_id`` and the spec's typed columns."""
    condition = (F.col("status") == ACCEPTED) & (F.col("dataset") == spec.dataset)
    return validated_df.where(condition).select("line_id", *map(column, spec.columns))


def rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    rejected_df = validated_df.where(F.col("status") == REJECTED)
    return rejected_df.select("line_id", "file_name", "line_no", "reason", "raw_line")


def infer_types(lines_df: DataFrame, csv_format: DeliveryFormat) -> DataFrame:
    """Infer the type of each column in each file from its values.

    Uses every data line with valid quoting and the expected field count, even if its values are invalid.
    """
    well_formed_df = _split_lines(lines_df, csv_format).where(
        F.col("_is_data") & F.isnull("_bad_shape")
    )
    fields_df = well_formed_df.select(
        "file_name", F.inline(F.arrays_zip("_columns", "_fields"))
    )
    raw_value = null_if_missing(F.col("_fields"), csv_format.missing)
    return fields_df.groupBy("file_name", F.col("_columns").alias("column_name")).agg(
        infer_column_type(raw_value).alias("inferred_type"),
        F.count(raw_value).alias("n_values"),
        F.count_if(raw_value.isNull()).alias("n_missing"),
    )


def _split_lines(lines_df: DataFrame, csv_format: DeliveryFormat) -> DataFrame:
    """Add ``dataset``, the expected ``_columns``, the ``_fields`` without their outer quotes,
    ``_is_data``, and ``_bad_shape``, which holds any quoting or field count error."""
    raw = F.col("raw_line")
    record = F.when(raw.endswith("\r"), F.left(raw, F.length(raw) - 1)).otherwise(raw)
    fields = F.when(
        F.rlike("_record", F.lit(_VALID_QUOTING_PATTERN)),
        F.regexp_extract_all("_record", F.lit(_FIELD_PATTERN), 1),
    )
    count_mismatch = F.size("_fields") != F.size("_columns")
    derived_cols = {
        "dataset": _match_file_spec(csv_format, lambda spec: F.lit(spec.dataset)),
        "_columns": _match_file_spec(
            csv_format, lambda spec: F.lit(list(spec.columns))
        ),
        "_is_data": (F.col("line_no") != 1) & ~raw.isin("", "\r"),
        "_record": F.concat(record, F.lit(",")),
    }
    return (
        lines_df.withColumns(derived_cols)
        # The generator blocks predicate pushdown. Otherwise each pushed filter would split the line again.
        .withColumn("_fields", F.explode(F.array(fields)))
        .withColumn(
            "_bad_shape",
            F.when(F.isnull("_fields"), "quoting").when(count_mismatch, "field_count"),
        )
        .drop("_record")
    )


def _match_file_spec(
    csv_format: DeliveryFormat, get_value: Callable[[FileSpec], Column]
) -> Column:
    *specs, fallback = csv_format.kinds
    cases = [
        F.when(F.col("file_name").endswith(spec.suffix), get_value(spec))
        for spec in specs
    ]
    return F.coalesce(*cases, get_value(fallback))


def _parse_field(raw_value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return F.replace(raw_value, F.lit('""'), F.lit('"'))
    return parse_number(raw_value, data_type)


def _count_non_null(values: Iterable[Column]) -> Column:
    return sum((F.isnotnull(value).cast("int") for value in values), F.lit(0))
