"""Impute missing values using statistics learned from training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.frames import column, require_columns
from tabwright.functions.numeric import finite
from tabwright.operators.columns import (
    NUMERIC,
    present_value,
    replace_columns,
    get_column_role,
)
from tabwright.operators.levels import level_counts, extract_level_value
from tabwright.operators.stages import PersistableStage, declare_param

STRATEGIES = ("mean", "mode", "by_role")


def column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column's finite values, omitting columns that have none."""
    means = (
        df.agg(*[F.avg(finite(column(name))) for name in cols]).first() if cols else ()
    )
    return {
        name: mean for name, mean in zip(cols, means, strict=True) if mean is not None
    }


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Return the mode of each column that has non-missing values, breaking ties by the smallest value.

    Uses a distributed count followed by a reduction, because Spark's built-in ``mode`` would
    collect every distinct value of a column in a single task.
    """
    if not cols:
        return {}
    mode_expr = F.min(F.struct(-F.col("n_rows"), "value"))["value"]
    modes = level_counts(df, cols).groupBy("column_name").agg(mode_expr).collect()
    return {name: extract_level_value(value) for name, value in modes}


def require_fill_values(cols: Sequence[str], fill_values: Mapping[str, object]) -> None:
    """Raise ``ValueError`` if any column has no fill value from the training data."""
    if empty_cols := [name for name in cols if name not in fill_values]:
        raise ValueError(f"No training value to fill the columns {empty_cols} with")


class MissingValueImputer(Estimator, PersistableStage):
    """Learn a fill value per column using the ``mean``, ``mode`` or ``by_role`` strategy.
    ``by_role`` uses the mean for numeric columns and the mode for all others."""

    inputCols = declare_param("inputCols", "the columns to fill")
    strategy = declare_param("strategy", "mean, mode or by_role")
    fillInfinite = declare_param(
        "fillInfinite", "whether infinite values take the mean too"
    )
    allowEmpty = declare_param(
        "allowEmpty", "whether a column without values is left alone instead of refused"
    )

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        strategy: str = "by_role",
        fillInfinite: bool = False,
        allowEmpty: bool = False,
    ):
        super().__init__()
        if strategy not in STRATEGIES:
            raise ValueError(
                f"The strategy must be one of {STRATEGIES}, not {strategy!r}"
            )
        self._set(
            inputCols=list(inputCols),
            strategy=strategy,
            fillInfinite=fillInfinite,
            allowEmpty=allowEmpty,
        )

    def _fit(self, dataset: DataFrame) -> MissingValueImputerModel:
        cols = self.getOrDefault("inputCols")
        strategy = self.getOrDefault("strategy")
        require_columns(dataset, cols)
        if strategy == "by_role":
            mean_cols = [
                name
                for name in cols
                if get_column_role(dataset.schema[name]) == NUMERIC
            ]
        else:
            mean_cols = cols if strategy == "mean" else []
        means = column_means(dataset, mean_cols)
        modes = column_modes(dataset, [name for name in cols if name not in mean_cols])
        if not self.getOrDefault("allowEmpty"):
            require_fill_values(cols, {**means, **modes})
        return MissingValueImputerModel(means, modes, self.getOrDefault("fillInfinite"))


class MissingValueImputerModel(Model, PersistableStage):
    """Replace nulls and NaN with learned values. Mean-imputed columns are cast to double."""

    means = declare_param("means", "fill values that are means, by column")
    modes = declare_param("modes", "fill values that are modes, by column")
    fillInfinite = declare_param(
        "fillInfinite", "whether infinite values take the mean too"
    )

    def __init__(
        self,
        means: Mapping[str, float] | None = None,
        modes: Mapping[str, object] | None = None,
        fillInfinite: bool = False,
    ):
        super().__init__()
        self._set(
            means=dict(means or {}), modes=dict(modes or {}), fillInfinite=fillInfinite
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = self.getOrDefault("means")
        modes = self.getOrDefault("modes")
        schema = dataset.schema
        require_columns(dataset, [*means, *modes])
        replacements = {}
        for name, mean in means.items():
            valid_value = (
                finite(column(name))
                if self.getOrDefault("fillInfinite")
                else present_value(schema[name])
            )
            replacements[name] = F.coalesce(valid_value.cast("double"), F.lit(mean))
        for name, mode in modes.items():
            replacements[name] = F.coalesce(
                present_value(schema[name]), F.lit(mode).cast(schema[name].dataType)
            )
        return replace_columns(dataset, replacements)
