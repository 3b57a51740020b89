"""DuckDB reference queries for the jobs in ``preparation``."""

from tabwright.plans.ingest_sql import VALIDATED_LINES
from tabwright.plans.passengers_sql import (
    ENCODED,
    FEATURES,
    MEAN,
    MODE,
    PASSENGERS,
    PREPARED,
    SPLITS,
    build_encoded_cte,
    build_prepared_cte,
)


def _render_select_list(template: str, col_names: list[str]) -> str:
    return ", ".join(template.replace("@name", name) for name in col_names)


_LEVELS = "(SELECT list(DISTINCT @name ORDER BY @name) FROM train WHERE @name IS NOT NULL) AS @name_levels"
_INDICATOR_VALUES = (
    "[(@name IS NOT DISTINCT FROM level)::INT FOR level IN @name_levels]"
)
_INDICATOR_NAMES = "['@name_' || level FOR level IN @name_levels IF level = @name]"
_ONE_HOT_COLS = ["pclass", "sex", "parch", "embarked"]
_NUMERIC_COLS = ["pclass", "age", "sibsp", "parch", "fare"]

PREPARED_PASSENGERS_SQL = f"WITH {PREPARED} SELECT * FROM prepared"

FILLED_WITH_MEANS_SQL = f"""
WITH {PASSENGERS}
SELECT dataset, passenger_id, {_render_select_list(f"coalesce(@name, {MEAN}) AS @name", ["age", "fare", "sibsp", "parch"])}
FROM passengers"""

FILLED_WITH_MODES_SQL = f"""
WITH {PASSENGERS}
SELECT dataset, passenger_id,
    {_render_select_list(f"coalesce(@name, {MODE}) AS @name", ["sex", "ticket", "cabin", "embarked"])}
FROM passengers"""

ONE_HOT_SQL = f"""
WITH {PASSENGERS}
SELECT dataset, passenger_id, flatten([{_render_select_list(_INDICATOR_VALUES, _ONE_HOT_COLS)}]) AS indicators,
    flatten([{_render_select_list(_INDICATOR_NAMES, _ONE_HOT_COLS)}]) AS active
FROM (SELECT *, {_render_select_list(_LEVELS, _ONE_HOT_COLS)} FROM passengers)"""

MODEL_INPUT_SQL = (
    f"WITH {ENCODED} SELECT dataset, passenger_id, survived, indicators FROM encoded"
)

INDICATOR_CATALOG_SQL = f"WITH {ENCODED} SELECT * EXCLUDE (place) FROM catalog"

TYPED_COLUMNS_SQL = f"""
WITH {PASSENGERS},
filled AS (
    SELECT dataset, passenger_id, {_render_select_list(f"if(isfinite(@name::DOUBLE), @name, {MEAN}) AS @name", _NUMERIC_COLS)},
        {_render_select_list(f"coalesce(@name, {MODE}) AS @name, {_LEVELS}", ["sex", "embarked"])}
    FROM passengers
)
SELECT dataset, passenger_id, {", ".join(_NUMERIC_COLS)}, flatten([{_render_select_list(_INDICATOR_VALUES, ["sex", "embarked"])}]) AS indicators
FROM filled"""

ENCODED_DELIVERY_SQL = f"""
WITH {ENCODED}, {VALIDATED_LINES},
{build_prepared_cte("prepared_lines", "accepted", "line_id")},
{build_encoded_cte("encoded_lines", "prepared_lines")}
SELECT line_id, passenger_id, {", ".join(FEATURES)}, indicators FROM encoded_lines"""

HOLDOUT_SQL = (
    f"WITH {PASSENGERS}, {SPLITS} SELECT passenger_id, survived, subset FROM splits"
)

FOLDS_SQL = f"WITH {PASSENGERS}, {SPLITS} SELECT * EXCLUDE (subset) FROM splits"
