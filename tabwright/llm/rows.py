"""Build join keys for input rows and attach result columns, regardless of the input schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.frames import column

# Replaces null ids so that they work as join keys and sort last.
NULL_ID_SENTINEL = 2**63 - 1

# Composite key that distinguishes rows with the same id. Rows with the same id and text share a key.
DOCUMENT_KEY = ["id", "digest"]


def non_null_id(name: str) -> Column:
    """Cast an id column to bigint, replacing nulls with ``NULL_ID_SENTINEL``."""
    return F.coalesce(column(name).cast("bigint"), F.lit(NULL_ID_SENTINEL))


def text_of(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def document_key_columns(id_col: str, text_col: str) -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns for a table of documents."""
    return [
        non_null_id(id_col).alias("id"),
        F.xxhash64(text_of(text_col)).alias("digest"),
    ]


def wrap_rows(df: DataFrame, *helper_cols: Column) -> DataFrame:
    """Nest all input columns in the struct ``row`` to avoid name collisions with the helper columns."""
    return df.select(F.struct("*").alias("row"), *helper_cols)


def unwrap_rows(wrapped: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Select the original columns followed by the result columns, which replace any of the same name."""
    result_names = {name.lower() for name in result_cols}
    passthrough_cols = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    # Selecting fields individually allows column pruning. Rename them last, since an original column could
    # otherwise shadow a helper column of the same name in the result expressions.
    return wrapped.select(
        *[F.col("row")[name] for name in passthrough_cols], *result_cols.values()
    ).toDF(*passthrough_cols, *result_cols)
