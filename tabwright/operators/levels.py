"""Value counts for multiple columns, computed in one scan and one pre-aggregated shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabwright.frames import column, local_frame, require_columns, union_all
from tabwright.functions.text import format_category
from tabwright.operators.columns import present_value, get_column_role, select_columns


def value_counts(df: DataFrame, cols: Sequence[str], **aggregates: Column) -> DataFrame:
    """Return one row per ``column_name`` and distinct value, with ``n_rows`` and any extra aggregates.

    ``level_name`` is the value as a string, or null in the row that counts missing values. ``value``
    preserves the original type and sort order: it is a struct with one field per input data type,
    of which at most one is non-null. Use ``extract_level_value`` to read it from a collected row.
    """
    require_columns(df, cols)
    fields = [df.schema[name] for name in cols]
    data_types = dict.fromkeys(field.dataType for field in fields)
    slot_types = {
        f"_slot{index}": data_type for index, data_type in enumerate(data_types)
    }
    typed_nulls = {
        slot: F.lit(None).cast(data_type).alias(slot)
        for slot, data_type in slot_types.items()
    }
    entries = [
        F.struct(
            *[
                (
                    present_value(f).alias(s)
                    if slot_types[s] == f.dataType
                    else typed_nulls[s]
                )
                for s in slot_types
            ]
        )
        for f in fields
    ]
    aggregates = {"n_rows": F.count("*"), **aggregates}
    counts_df = (
        df.select("*", F.posexplode(F.array(*entries)).alias("_column", "_entry"))
        .groupBy(
            "_column", *[F.col(f"_entry.{slot}").alias(slot) for slot in slot_types]
        )
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )
    return counts_df.select(
        F.get(F.lit(list(cols)), "_column").alias("column_name"),
        F.coalesce(
            *[
                format_category(F.col(slot), data_type)
                for slot, data_type in slot_types.items()
            ]
        ).alias("level_name"),
        F.struct(*slot_types).alias("value"),
        *aggregates,
    )


def extract_level_value(value_struct: Row) -> object:
    """Extract the non-null field from a collected ``value`` struct produced by ``value_counts``."""
    return next(value for value in value_struct if value is not None)


def level_counts(df: DataFrame, cols: Sequence[str], **aggregates: Column) -> DataFrame:
    """Return ``value_counts`` excluding missing values."""
    return value_counts(df, cols, **aggregates).where(F.isnotnull("level_name"))


def describe_columns(df: DataFrame, label_col: str) -> DataFrame:
    """Return each column's role, whether it is the label, and its exact distinct and missing counts."""
    metadata_df = local_frame(
        df.sparkSession,
        [
            (field.name, get_column_role(field), field.name == label_col)
            for field in df.schema
        ],
        "column_name string, column_role string, is_label boolean",
    )
    counts_df = (
        value_counts(df, df.columns)
        .groupBy("column_name")
        .agg(
            F.count("level_name").alias("n_distinct"),
            F.sum(F.when(F.isnull("level_name"), F.col("n_rows"))).alias("n_missing"),
        )
    )
    return metadata_df.join(counts_df, "column_name", "left").fillna(0)


def find_unseen_levels(
    reference_df: DataFrame, new_df: DataFrame, cols: Sequence[str], id_col: str
) -> DataFrame:
    """Find levels in ``new_df`` but not ``reference_df``, with ``n_rows`` and the minimum ID as ``first_id``."""
    combined_df = union_all(
        [
            select_columns(reference_df, cols).withColumn("_known", F.lit(True)),
            select_columns(new_df, [id_col, *cols]),
        ]
    )
    counts_df = level_counts(
        combined_df, cols, n_known=F.count("_known"), first_id=F.min(column(id_col))
    )
    return counts_df.where(F.col("n_known") == 0).select(
        "column_name", "level_name", "n_rows", "first_id"
    )
