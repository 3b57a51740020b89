"""Column selection, row filtering, and classification of columns as categorical or numeric.

Spark has no categorical type. String and boolean columns are always treated as categorical; any
other column can be marked as categorical in its metadata, which survives a Parquet round trip.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from tabwright.frames import column, require_columns
from tabwright.functions.numeric import finite, nan_to_null

CATEGORICAL = "categorical"
NUMERIC = "numeric"
OTHER = "other"


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select the given columns, raising an error if any does not exist."""
    require_columns(df, cols)
    return df.select(*map(column, cols))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the given columns, raising an error if any does not exist."""
    require_columns(df, cols)
    return df.drop(*cols)


def replace_columns(df: DataFrame, replacements: Mapping[str, Column]) -> DataFrame:
    """Replace column values, preserving column order and metadata."""
    require_columns(df, replacements)
    return _select_with_replacements(
        df,
        {
            name: expr.alias(name, metadata=df.schema[name].metadata)
            for name, expr in replacements.items()
        },
    )


def present_value(field: StructField) -> Column:
    """Return the field's column, with NaN converted to null for floating-point types."""
    value = column(field.name)
    return nan_to_null(value) if _is_floating_point(field) else value


def normalize_missing(df: DataFrame) -> DataFrame:
    """Convert NaN to null in every floating-point column."""
    return replace_columns(
        df, {f.name: present_value(f) for f in df.schema if _is_floating_point(f)}
    )


def drop_missing(df: DataFrame, col_name: str) -> DataFrame:
    """Drop rows where the given column is null or NaN."""
    require_columns(df, [col_name])
    value = column(col_name)
    non_null_df = df.where(value.isNotNull())
    return (
        non_null_df.where(~value.isNaN())
        if _is_floating_point(df.schema[col_name])
        else non_null_df
    )


def unpivot_finite_values(
    df: DataFrame, cols: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot ``cols`` to one row per finite ``value``, with its ``column_name`` and the ``id_cols``."""
    require_columns(df, [*cols, *id_cols])
    entries = [
        F.struct(F.lit(name).alias("column_name"), finite(column(name)).alias("value"))
        for name in cols
    ]
    return df.select(*map(column, id_cols), F.inline(F.array(*entries))).where(
        F.isnotnull("value")
    )


def null_safe_equals(col_name: str, value: object) -> Column:
    """Test whether a column equals a value. The result is never null, so its negation keeps missing values."""
    return column(col_name).eqNullSafe(value)


def has_binary_label(label_col: str) -> Column:
    """Test whether a row's label is 0 or 1, as required to train a binary classifier."""
    return column(label_col).isin(0, 1)


def declare_categorical(
    df: DataFrame, cols: Iterable[str], levels: Mapping[str, Sequence] | None = None
) -> DataFrame:
    """Mark columns as categorical without changing their values.

    ``levels`` optionally declares the ordered levels per column; encoders then use exactly those.
    """
    metadata_updates = {name: {"role": CATEGORICAL} for name in cols}
    metadata_updates |= {
        name: {"role": CATEGORICAL, "levels": list(col_levels)}
        for name, col_levels in (levels or {}).items()
    }
    require_columns(df, metadata_updates)
    replacements = {
        name: column(name).alias(name, metadata=df.schema[name].metadata | update)
        for name, update in metadata_updates.items()
    }
    return _select_with_replacements(df, replacements)


def get_declared_levels(field: StructField) -> list | None:
    """Return the levels set by ``declare_categorical`` for a column, if any."""
    return field.metadata.get("levels")


def get_column_role(field: StructField) -> str:
    """Return ``CATEGORICAL``, ``NUMERIC``, or ``OTHER`` for types such as timestamps and arrays."""
    if field.metadata.get("role") == CATEGORICAL or isinstance(
        field.dataType, StringType | BooleanType
    ):
        return CATEGORICAL
    return NUMERIC if isinstance(field.dataType, NumericType) else OTHER


def categorical_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the categorical columns, in schema order."""
    return [
        f.name
        for f in df.schema
        if get_column_role(f) == CATEGORICAL and f.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        f.name
        for f in df.schema
        if get_column_role(f) == NUMERIC and f.name not in exclude
    ]


def _select_with_replacements(
    df: DataFrame, replacements: Mapping[str, Column]
) -> DataFrame:
    return df.select(
        [
            replacements[name] if name in replacements else column(name)
            for name in df.columns
        ]
    )


def _is_floating_point(field: StructField) -> bool:
    return isinstance(field.dataType, DoubleType | FloatType)
