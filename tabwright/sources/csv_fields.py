"""Missing-value handling, numeric parsing and type inference for CSV fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, LongType

from tabwright.functions.numeric import finite

# Strings that represent a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"


def null_if_missing(
    text: Column, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Return the field's text, or null if it is one of ``missing_tokens``."""
    return F.when(~text.isin(*missing_tokens), text)


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse the field as a number of type ``data_type``, returning null if it is malformed or out of range.

    This is stricter than a cast, which would accept padding, ``Infinity`` or a trailing ``d``.
    """
    if isinstance(data_type, IntegralType):
        return F.when(
            text.rlike(_INTEGER_PATTERN), text.try_cast(data_type.simpleString())
        )
    if isinstance(data_type, DoubleType):
        return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))
    raise TypeError(
        f"Numbers in CSV fields are integers or doubles, not {data_type.simpleString()}"
    )


def infer_column_type(text: Column) -> Column:
    """Return an aggregate expression that infers a column's type as ``bigint``, ``double`` or ``string``.

    Integer columns containing nulls and all-null columns are inferred as ``double``.
    """
    not_integer = parse_number(text, LongType()).isNull()
    not_number = text.isNotNull() & parse_number(text, DoubleType()).isNull()
    return (
        F.when(F.count_if(not_integer) == 0, "bigint")
        .when(F.count_if(not_number) == 0, "double")
        .otherwise("string")
    )
