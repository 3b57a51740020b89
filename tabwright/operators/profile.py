"""Profile a labelled table: shape, token counts, class balance and missing values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.frames import column, local_frame
from tabwright.functions.numeric import percentage
from tabwright.operators.columns import (
    null_safe_equals,
    normalize_missing,
    present_value,
)

_COUNTS_SCHEMA = (
    "topic string, item string, n_rows bigint, n_labelled bigint, n_positive bigint"
)


def get_top_n_rows(df: DataFrame, *order_cols: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_cols``. Each task keeps only its local top ``n``."""
    return normalize_missing(df.orderBy(*map(column, order_cols)).limit(n))


def count_by_token(
    df: DataFrame, tokens: Iterable[tuple[str, Column]], label_col: str
) -> DataFrame:
    """Count rows, labelled rows and positive rows per ``topic`` and non-null ``item``.

    ``tokens`` contains (topic, item expression) pairs. All topics are computed in a single
    aggregation, which also supports streaming DataFrames.
    """
    token_structs = [
        F.struct(F.lit(topic).alias("topic"), item.alias("item"))
        for topic, item in tokens
    ]
    return (
        df.select(column(label_col).alias("label"), F.inline(F.array(*token_structs)))
        .where(F.isnotnull("item"))
        .groupBy("topic", "item")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("label").alias("n_labelled"),
            F.count_if(null_safe_equals("label", 1)).alias("n_positive"),
        )
    )


def compute_profile_counts(
    df: DataFrame, tokens: Mapping[str, Column], id_col: str, label_col: str
) -> DataFrame:
    """Compute the counts for ``build_profile_report``. They are additive, so a stream can update them incrementally."""
    return count_by_token(
        df,
        [
            ("shape", F.when(column(id_col).isNotNull(), "rows")),
            ("balance", F.lit(f"{label_col}_pct")),
            *tokens.items(),
            *[
                ("nulls", F.when(F.isnull(present_value(field)), field.name))
                for field in df.schema
            ],
        ],
        label_col,
    )


def build_profile_report(
    counts_df: DataFrame, n_columns: int, label_col: str
) -> DataFrame:
    """Aggregate the output of ``compute_profile_counts`` into one ``amount`` per ``topic`` and ``item``.

    Shape and class balance are reported even for an empty table.
    """
    default_rows = [
        ("shape", "columns", n_columns, 0, 0),
        ("shape", "rows", 0, 0, 0),
        ("balance", f"{label_col}_pct", 0, 0, 0),
    ]
    positive_pct = percentage(F.sum("n_positive"), F.sum("n_labelled"))
    return (
        counts_df.unionByName(
            local_frame(counts_df.sparkSession, default_rows, _COUNTS_SCHEMA)
        )
        .groupBy("topic", "item")
        .agg(
            F.when(F.col("topic") == "balance", positive_pct)
            .otherwise(F.sum("n_rows"))
            .alias("amount")
        )
    )


def profile(
    df: DataFrame, tokens: Mapping[str, Column], id_col: str, label_col: str
) -> DataFrame:
    """Profile a table in one scan: ``shape``, ``balance``, ``nulls`` and a topic for each token."""
    return build_profile_report(
        compute_profile_counts(df, tokens, id_col, label_col),
        len(df.columns),
        label_col,
    )
