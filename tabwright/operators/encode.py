"""One-hot encoding with named indicators and a named baseline level per feature."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import count, groupby
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.frames import (
    collect_bounded,
    column,
    int_array,
    local_frame,
    require_columns,
)
from tabwright.operators.columns import get_declared_levels
from tabwright.operators.levels import level_counts, extract_level_value
from tabwright.operators.stages import PersistableStage, declare_param

MAX_LEVELS = 10_000


class Indicator(NamedTuple):
    """A 0/1 feature indicating whether the column ``feature`` equals ``level``."""

    feature: str
    level: object

    @property
    def name(self) -> str:
        """The name in ``<feature>_<level>`` format, such as ``cabin_True``."""
        return f"{self.feature}_{self.level}"


class IndicatorEncoder(Estimator, PersistableStage):
    """Learn one indicator per level of each column, except for the column's baseline level.

    Uses a column's declared levels if it has any, otherwise its distinct values in ascending order.
    Fitting fails if there are more than ``maxLevels`` levels in total, since high-cardinality
    columns are unsuitable for one-hot encoding.
    """

    inputCols = declare_param("inputCols", "the columns to encode")
    baselines = declare_param(
        "baselines", "the level that gets no indicator, by column"
    )
    maxLevels = declare_param(
        "maxLevels", "the most levels that all columns may have together"
    )

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        baselines: Mapping[str, object] | None = None,
        maxLevels: int = MAX_LEVELS,
    ):
        super().__init__()
        self._set(
            inputCols=list(inputCols),
            baselines=dict(baselines or {}),
            maxLevels=maxLevels,
        )

    @property
    def features(self) -> list[str]:
        """The columns to encode."""
        return self.getOrDefault("inputCols")

    def count_levels(self, dataset: DataFrame, **aggregates: Column) -> list[Row]:
        """Collect ``level_counts`` of the columns to encode."""
        if not self.features:
            return []
        counts_df = level_counts(dataset, self.features, **aggregates)
        return collect_bounded(
            counts_df, self.getOrDefault("maxLevels"), f"levels in {self.features}"
        )

    def from_levels(
        self, schema: StructType, level_rows: Iterable[Row]
    ) -> IndicatorModel:
        """Build a fitted model from a DataFrame's schema and its ``count_levels`` output."""
        observed_levels = {feature: [] for feature in self.features}
        for row in level_rows:
            observed_levels[row.column_name].append(extract_level_value(row.value))
        baselines = self.getOrDefault("baselines")
        indicators = [
            Indicator(feature, level)
            for feature in self.features
            for level in get_declared_levels(schema[feature])
            or sorted(observed_levels[feature])
            if level != baselines.get(feature)
        ]
        return IndicatorModel(self.features, indicators)

    def _fit(self, dataset: DataFrame) -> IndicatorModel:
        return self.from_levels(dataset.schema, self.count_levels(dataset))


class IndicatorModel(Model, PersistableStage):
    """A fitted one-hot encoder. Baseline, missing and unseen values are encoded as all zeros.

    ``transform`` replaces the features with one integer column per indicator. If ``outputCol`` is
    set, it adds the sparse ``pattern`` array under that name instead.
    """

    inputCols = declare_param("inputCols", "the encoded columns")
    levels = declare_param("levels", "the column and level of each indicator, in order")
    outputCol = declare_param(
        "outputCol", "the column for the pattern, or none for a column per indicator"
    )

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        levels: Sequence[Indicator] = (),
        outputCol: str | None = None,
    ):
        super().__init__()
        self._set(
            inputCols=list(inputCols),
            levels=[list(level) for level in levels],
            outputCol=outputCol,
        )

    @property
    def features(self) -> list[str]:
        """The encoded columns."""
        return self.getOrDefault("inputCols")

    @property
    def indicators(self) -> list[Indicator]:
        """All indicators. An indicator's index is its zero-based position in this list."""
        return [Indicator(*level) for level in self.getOrDefault("levels")]

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return one row per indicator: ``indicator``, ``indicator_name``, ``feature`` and ``level_name``."""
        rows = [
            (index, indicator.name, indicator.feature, str(indicator.level))
            for index, indicator in enumerate(self.indicators)
        ]
        return local_frame(
            spark,
            rows,
            "indicator int, indicator_name string, feature string, level_name string",
        )

    def column_map(self, encoded_df: DataFrame) -> DataFrame:
        """Return the ``catalog`` with each indicator's ``column_name`` in a transformed DataFrame."""
        indicator_cols = encoded_df.columns[
            len(encoded_df.columns) - len(self.indicators) :
        ]
        column_name = F.get(F.lit(indicator_cols).cast("array<string>"), "indicator")
        return self.catalog(encoded_df.sparkSession).withColumn(
            "column_name", column_name
        )

    def flags(self) -> Column:
        """Return a row's indicators as a dense 0/1 array."""
        return F.array(*self._flags()).cast("array<int>")

    def pattern(self) -> Column:
        """Return the indices of a row's active indicators in ascending order, at most one per feature."""
        active_indices, offset = [], 0
        for feature, feature_indicators in groupby(
            self.indicators, key=lambda indicator: indicator.feature
        ):
            levels = [indicator.level for indicator in feature_indicators]
            index_lookup = int_array([-1, *range(offset, offset + len(levels))])
            level_position = F.array_position(F.lit(levels), column(feature)).cast(
                "int"
            )
            active_indices.append(
                F.coalesce(F.get(index_lookup, level_position), F.lit(-1))
            )
            offset += len(levels)
        return F.array_remove(F.array(F.lit(-1), *active_indices), -1)

    def active_names(self) -> Column:
        """Return the names of a row's active indicators."""
        names = F.lit([indicator.name for indicator in self.indicators]).cast(
            "array<string>"
        )
        return F.transform(self.pattern(), lambda index: F.get(names, index))

    def _flags(self) -> list[Column]:
        values = {feature: column(feature) for feature in self.features}
        return [
            F.equal_null(values[feature], F.lit(level)).cast("int")
            for feature, level in self.indicators
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.features)
        if self.getOrDefault("outputCol"):
            return dataset.withColumn(self.getOrDefault("outputCol"), self.pattern())
        passthrough_cols = [
            name for name in dataset.columns if name not in self.features
        ]
        indicator_cols = _disambiguate_column_names(
            [indicator.name for indicator in self.indicators], passthrough_cols
        )
        flags = [
            flag.alias(name, metadata={"indicator": indicator.name})
            for flag, name, indicator in zip(
                self._flags(), indicator_cols, self.indicators, strict=True
            )
        ]
        return dataset.select(*map(column, passthrough_cols), *flags)


def _disambiguate_column_names(
    new_names: Sequence[str], existing_names: Sequence[str]
) -> list[str]:
    """Add numeric suffixes to names that collide under Spark's case-insensitive column resolution.

    For example, ``port_S`` and ``port_s`` become ``port_S__1`` and ``port_s__2``. Both are suffixed
    so that a reference to one level cannot silently resolve to the other.
    """
    name_counts = Counter(name.lower() for name in (*existing_names, *new_names))
    unique_names = []
    for name in new_names:
        if name_counts[name.lower()] > 1:
            name = next(
                f"{name}__{suffix}"
                for suffix in count(1)
                if not name_counts[f"{name.lower()}__{suffix}"]
            )
            name_counts[name.lower()] += 1
        unique_names.append(name)
    return unique_names
