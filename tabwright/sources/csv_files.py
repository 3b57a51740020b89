"""Read and write standard CSV files: a header row, comma delimiters and double quotes escaped by doubling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tabwright.frames import column
from tabwright.operators.columns import normalize_missing
from tabwright.sources.csv_fields import (
    MISSING_TOKENS,
    infer_column_type,
    null_if_missing,
)

# Multiline CSV files are not splittable (one task reads each), so cap the rows per exported file.
ROWS_PER_FILE = 2_000_000

DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    # The default is the NUL character, which would be dropped from values that contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, folder: str, name: str, headers: Mapping[str, str] | None = None
) -> str:
    """Write a DataFrame as CSV files under ``folder/name`` and return that path.

    ``headers`` maps column names to header names; unmapped columns keep their names. Nulls, NaN and
    empty strings are all written as an empty field.
    """
    path = f"{folder}/{name}"
    renamed_df = normalize_missing(df).toDF(
        *[(headers or {}).get(field, field) for field in df.columns]
    )
    writer = renamed_df.write.options(
        **DIALECT, lineSep="\n", emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, mode="overwrite")
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    headers: Mapping[str, str] | None = None,
    line_sep: str | None = "\n",
) -> DataFrame:
    """Read CSV files with a known schema, failing on a header mismatch or a malformed record.

    Only empty fields are read as null. The default ``line_sep`` round-trips ``write_csv`` output exactly;
    ``None`` detects each file's line ending and also normalizes it to a line feed inside values.
    """
    file_schema = StructType(
        [StructField((headers or {}).get(f.name, f.name), f.dataType) for f in schema]
    )
    reader = spark.read.options(
        **DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, schema=file_schema, lineSep=line_sep).toDF(*schema.names)


def read_csv_inferred(
    spark: SparkSession, path: str, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Read CSV files with an unknown schema, inferring each column's type from all its values."""
    raw_df = spark.read.options(**DIALECT, multiLine=True).csv(path)
    text_cols = {
        name: null_if_missing(column(name), missing_tokens) for name in raw_df.columns
    }
    inferred_types = raw_df.agg(
        *[infer_column_type(text) for text in text_cols.values()]
    ).first()
    return raw_df.select(
        [
            text_cols[name].cast(data_type).alias(name)
            for name, data_type in zip(text_cols, inferred_types, strict=True)
        ]
    )
