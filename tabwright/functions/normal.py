"""The standard normal quantile (inverse CDF) as a native Column expression, suitable for full tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.numeric import polynomial

# Numerator and denominator coefficients, lowest power first, of the three rational approximations
# in Wichura (1988), "Algorithm AS 241: The percentage points of the normal distribution".
_CENTRAL_COEFFICIENTS = (
    (3.387132872796366608, 1.0),
    (133.14166789178437745, 42.313330701600911252),
    (1971.5909503065514427, 687.1870074920579083),
    (13731.693765509461125, 5394.1960214247511077),
    (45921.953931549871457, 21213.794301586595867),
    (67265.770927008700853, 39307.89580009271061),
    (33430.575583588128105, 28729.085735721942674),
    (2509.0809287301226727, 5226.495278852854561),
)
_TAIL_COEFFICIENTS = (
    (1.42343711074968357734, 1.0),
    (4.6303378461565452959, 2.05319162663775882187),
    (5.7694972214606914055, 1.6763848301838038494),
    (3.64784832476320460504, 0.68976733498510000455),
    (1.27045825245236838258, 0.14810397642748007459),
    (0.24178072517745061177, 1.51986665636164571966e-2),
    (2.27238449892691845833e-2, 5.475938084995344946e-4),
    (7.7454501427834140764e-4, 1.05075007164441684324e-9),
)
_FAR_TAIL_COEFFICIENTS = (
    (6.6579046435011037772, 1.0),
    (5.4637849111641143699, 0.59983220655588793769),
    (1.7848265399172913358, 0.13692988092273580531),
    (0.29656057182850489123, 1.48753612908506148525e-2),
    (2.6532189526576123093e-2, 7.868691311456132591e-4),
    (1.2426609473880784386e-3, 1.8463183175100546818e-5),
    (2.71155556874348757815e-5, 1.4215117583164458887e-7),
    (2.01033439929228813265e-7, 2.04426310338993978564e-15),
)


def with_normal_quantile(
    df: DataFrame, probability: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the standard normal quantile of ``probability``, which must be in (0, 1).

    The result is accurate to about 15 digits. The polynomial arguments are stored in temporary
    columns so that the generated code computes each only once per row.
    """
    offset = F.col("_offset")
    centre = F.col("_centre")
    tail = F.col("_tail")
    temp_cols = {
        "_offset": probability - 0.5,
        "_centre": 0.180625 - (probability - 0.5) * (probability - 0.5),
        "_tail": F.sqrt(-F.log(F.least(probability, 1.0 - probability))),
    }
    quantile = (
        F.when(
            F.abs(offset) <= 0.425,
            offset * _evaluate_rational(centre, _CENTRAL_COEFFICIENTS),
        )
        .when(
            tail <= 5.0,
            F.signum(offset) * _evaluate_rational(tail - 1.6, _TAIL_COEFFICIENTS),
        )
        .otherwise(
            F.signum(offset) * _evaluate_rational(tail - 5.0, _FAR_TAIL_COEFFICIENTS)
        )
    )
    return df.withColumns(temp_cols).withColumn(output_col, quantile).drop(*temp_cols)


def _evaluate_rational(
    x: Column, coefficients: Sequence[tuple[float, float]]
) -> Column:
    numerator, denominator = zip(*coefficients, strict=True)
    return polynomial(x, numerator) / polynomial(x, denominator)
