"""DuckDB SQL equivalents of the jobs in ``review``."""

from tabwright.plans.passengers_sql import (
    CATEGORICAL_COLS,
    FEATURES,
    LEVEL_TEXT,
    OUTCOME,
    PASSENGERS,
    PREPARED,
    RECORD_COLS,
    build_union_all,
)

_TOKEN_RATES = build_union_all(
    """
    SELECT '@name' AS token_kind, @name AS token, count(*) AS n_rows, count(survived) AS n_labelled,
        count(*) FILTER (survived = 1) AS n_survived, 100 * avg((survived = 1)::INT) AS survived_pct
    FROM with_tokens WHERE dataset = 'train' AND @name IS NOT NULL GROUP BY @name""",
    ["title", "deck", "ticket_prefix"],
)
_NULL_COUNTS = build_union_all(
    "SELECT 'nulls', '@name', count(*) FROM train WHERE @name IS NULL HAVING count(*) > 0",
    RECORD_COLS,
)

TRAINING_PROFILE_SQL = f"""
WITH {PASSENGERS}
SELECT token_kind AS topic, token AS item, n_rows::DOUBLE AS amount FROM ({_TOKEN_RATES})
UNION ALL SELECT 'shape', 'columns', 12
UNION ALL SELECT 'shape', 'rows', count(passenger_id) FROM train
UNION ALL SELECT 'balance', 'survived_pct', 100 * avg((survived = 1)::INT) FROM train
UNION ALL {_NULL_COUNTS}"""

FIRST_ROWS_SQL = f"WITH {PASSENGERS} SELECT * FROM train ORDER BY passenger_id LIMIT 10"

_ROLE = """
    SELECT '@stage' AS stage, '@name' AS column_name, if('@name' IN @numeric, 'numeric', 'categorical') AS column_role,
        '@name' = 'survived' AS is_label, count(DISTINCT @name) AS n_distinct, count(*) - count(@name) AS n_missing
    FROM """
_RAW_NUMERIC_COLS = (
    "('passenger_id', 'survived', 'pclass', 'age', 'sibsp', 'parch', 'fare')"
)
_RAW_ROLE = _ROLE.replace("@stage", "raw").replace("@numeric", _RAW_NUMERIC_COLS)
_PREPARED_ROLE = _ROLE.replace("@stage", "prepared").replace(
    "@numeric", "('passenger_id', 'age', 'fare')"
)

COLUMN_ROLES_SQL = f"""
WITH {PREPARED}
{build_union_all(_RAW_ROLE + "train", RECORD_COLS)}
UNION ALL {build_union_all(_PREPARED_ROLE + "prepared_train", ["passenger_id", "age", "fare", *CATEGORICAL_COLS])}"""

KNOWN_AGES_BY_OUTCOME_SQL = f"""
WITH {PASSENGERS} SELECT passenger_id, {OUTCOME} AS outcome, age, fare FROM train WHERE age IS NOT NULL"""

TOKENS_SQL = f"""
WITH {PASSENGERS} SELECT dataset, passenger_id, title AS raw_title, deck, ticket_prefix FROM with_tokens"""

SURVIVAL_BY_TOKEN_SQL = f"WITH {PASSENGERS} {_TOKEN_RATES}"

_LEVEL_COUNTS = f"""
    SELECT '@name' AS column_name, {LEVEL_TEXT} AS level_name, count(*) AS n_rows
    FROM prepared_train WHERE @name IS NOT NULL GROUP BY @name"""

LEVEL_COUNTS_SQL = f"WITH {PREPARED} {build_union_all(_LEVEL_COUNTS, CATEGORICAL_COLS)}"

_FINITE_VALUES = "SELECT '@name' AS column_name, @name AS x, survived FROM passengers_train WHERE isfinite(@name)"

CLASS_HISTOGRAM_SQL = f"""
WITH measured AS ({build_union_all(_FINITE_VALUES, ["fare", "age"])}),
ranges AS (
    SELECT column_name, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo, max(x) + margin AS hi
    FROM measured GROUP BY column_name
),
bins AS (
    SELECT column_name, i::INT AS bin_no, lo + i * ((hi - lo) / 10) AS lower_edge,
        if(i = 9, hi, lo + (i + 1) * ((hi - lo) / 10)) AS upper_edge
    FROM (SELECT *, unnest(range(10)) AS i FROM ranges)
)
SELECT bins.*, count(x) FILTER (survived = 1) AS n_survived, count(x) FILTER (survived IS DISTINCT FROM 1) AS n_other
FROM bins
LEFT JOIN measured ON measured.column_name = bins.column_name AND x >= lower_edge AND (x < upper_edge OR bin_no = 9)
GROUP BY ALL"""

_UNSEEN_LEVELS = f"""
    SELECT '@name' AS feature, {LEVEL_TEXT} AS level_name, count(*) AS n_rows, min(passenger_id) AS first_passenger_id
    FROM prepared ANTI JOIN prepared_train USING (@name)
    WHERE dataset = 'test' AND @name IS NOT NULL GROUP BY @name"""

UNSEEN_LEVELS_SQL = f"WITH {PREPARED} {build_union_all(_UNSEEN_LEVELS, FEATURES)}"
