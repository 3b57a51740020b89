"""DuckDB SQL equivalents of the jobs in ``statistics``.

DuckDB has no distribution functions, so queries named ``*_STATISTICS_SQL`` omit the p-value.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations, product

from tabwright.plans.passengers_sql import (
    CATEGORICAL_COLS,
    FEATURES,
    LEVEL_TEXT,
    PASSENGERS,
    PREPARED,
    RECORD_COLS,
    build_union_all,
)


def build_contingency_ctes(
    source: str, pairs: Iterable[tuple[str, str]], level_template: str = LEVEL_TEXT
) -> str:
    """Build the CTEs ``cells`` (each pair's full contingency table) and ``strengths`` (association statistics)."""
    pairs = list(pairs)
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, {level_template.replace("@name", a)} AS level_a,
            {level_template.replace("@name", b)} AS level_b, count(*) AS n FROM {source} GROUP BY ALL"""
        for a, b in pairs
    )
    return f"""
occupied AS (SELECT * FROM ({counts_sql}) WHERE level_a IS NOT NULL AND level_b IS NOT NULL),
cells AS (
    SELECT column_a, column_b, level_a, level_b, coalesce(n, 0) AS n_rows, total_a * total_b / total AS expected
    FROM (SELECT column_a, column_b, sum(n) AS total FROM occupied GROUP BY ALL)
    NATURAL JOIN (SELECT column_a, column_b, level_a, sum(n) AS total_a FROM occupied GROUP BY ALL)
    NATURAL JOIN (SELECT column_a, column_b, level_b, sum(n) AS total_b FROM occupied GROUP BY ALL)
    NATURAL LEFT JOIN occupied
),
sums AS (
    SELECT column_a, column_b, coalesce(sum(n_rows), 0)::BIGINT AS total,
        count(DISTINCT level_a) AS r, count(DISTINCT level_b) AS c,
        sum((n_rows - expected) ** 2 / expected) AS plain,
        sum(greatest(abs(n_rows - expected) - 0.5, 0) ** 2 / expected) AS corrected
    FROM (VALUES {", ".join(map(str, pairs))}) AS pairs(column_a, column_b) NATURAL LEFT JOIN cells
    GROUP BY ALL
),
strengths AS (
    SELECT column_a, column_b, total AS n_rows, if(least(r, c) < 2, 0, (r - 1) * (c - 1)) AS dof,
        CASE WHEN dof = 1 THEN corrected WHEN dof > 1 THEN plain END AS chi2,
        chi2 / (total * (least(r, c) - 1)) AS v_squared, sqrt(v_squared) AS cramers_v
    FROM sums
)"""


def _build_anova_ctes(source: str, pairs: Iterable[tuple[str, str]]) -> str:
    pairs = list(pairs)
    observations_sql = " UNION ALL ".join(
        f"""SELECT '{numeric_col}' AS numeric_column, '{group_col}' AS group_column, {numeric_col}::DOUBLE AS x, {group_col}::VARCHAR AS g
            FROM {source}"""
        for numeric_col, group_col in pairs
    )
    return f"""
measured AS (
    SELECT *, avg(x) OVER test AS grand_mean, avg(x) OVER own AS group_mean, x > min(x) OVER own AS differs
    FROM ({observations_sql}) WHERE isfinite(x) AND g IS NOT NULL
    WINDOW test AS (PARTITION BY numeric_column, group_column),
        own AS (PARTITION BY numeric_column, group_column, g)
),
tested AS (
    SELECT numeric_column, group_column, count(x) AS n_rows, count(DISTINCT g) AS n_groups,
        avg(x) FILTER (g = 'zero') AS mean_zero, avg(x) FILTER (g = 'rest') AS mean_rest,
        CASE WHEN n_groups < 2 OR n_rows = n_groups OR min(x) = max(x) THEN NULL
            WHEN NOT bool_or(differs) THEN 'infinity'::DOUBLE
            ELSE (sum((group_mean - grand_mean) ** 2) / (n_groups - 1))
                / (sum((x - group_mean) ** 2) / (n_rows - n_groups)) END AS f_stat
    FROM (VALUES {", ".join(map(str, pairs))}) AS tests(numeric_column, group_column) NATURAL LEFT JOIN measured
    GROUP BY numeric_column, group_column
)"""


ASSOCIATION_COLS = "n_rows, chi2, v_squared, cramers_v"
_PREPARED_NUMERIC_COLS = ["passenger_id", "age", "fare"]
_RAW_NUMERIC_COLS = ["passenger_id", "pclass", "age", "sibsp", "parch", "fare"]
_RAW_CATEGORICAL_COLS = [
    "pclass",
    "sex",
    "sibsp",
    "parch",
    "ticket",
    "cabin",
    "embarked",
]
_ASSOCIATION_MATRIX_CTES = f"{PREPARED}, {build_contingency_ctes('prepared_train', product(CATEGORICAL_COLS, CATEGORICAL_COLS))}"

FARE_BY_TICKET_STATISTICS_SQL = f"""
WITH {_build_anova_ctes("passengers_train", [("fare", "ticket")])} SELECT n_rows, n_groups, f_stat FROM tested"""

ANOVA_MATRIX_STATISTICS_SQL = f"""
WITH {PREPARED}, {_build_anova_ctes("prepared_train", product(_PREPARED_NUMERIC_COLS, CATEGORICAL_COLS))}
SELECT * EXCLUDE (mean_zero, mean_rest) FROM tested"""

ANOVA_BY_LABEL_STATISTICS_SQL = f"""
WITH sides AS (SELECT *, if(survived = 0, 'zero', 'rest') AS side FROM passengers_train),
{_build_anova_ctes("sides", product(_RAW_NUMERIC_COLS, ["side"]))}
SELECT numeric_column AS column_name, * EXCLUDE (numeric_column, group_column) FROM tested"""

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM passengers_train WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)"""
    for a, b in product(_PREPARED_NUMERIC_COLS, _PREPARED_NUMERIC_COLS)
)

CONTINGENCY_TABLES_SQL = f"""
WITH {PREPARED}, {build_contingency_ctes("prepared_train", combinations(CATEGORICAL_COLS, 2))} SELECT * EXCLUDE (expected) FROM cells"""

CHI_SQUARE_STATISTICS_SQL = f"""
WITH {build_contingency_ctes("passengers_train", product(_RAW_CATEGORICAL_COLS, ["survived"]))}
SELECT column_a AS column_name, n_rows, chi2, dof FROM strengths"""

ASSOCIATION_RANKING_SQL = f"""
WITH {PREPARED}, {build_contingency_ctes("prepared_train", product(CATEGORICAL_COLS, ["survived"]))}
SELECT column_a AS column_name, {ASSOCIATION_COLS},
    (row_number() OVER (ORDER BY round(v_squared, 13) DESC NULLS LAST, list_position({CATEGORICAL_COLS}, column_a)))::INT
        AS strength_rank
FROM strengths"""

ASSOCIATION_MATRIX_SQL = f"WITH {_ASSOCIATION_MATRIX_CTES} SELECT column_a, column_b, {ASSOCIATION_COLS} FROM strengths"

ASSOCIATION_GRID_SQL = f"""
WITH {_ASSOCIATION_MATRIX_CTES}
SELECT column_a AS column_name,
    {", ".join(f"max(v_squared) FILTER (column_b = '{name}') AS {name}" for name in CATEGORICAL_COLS)}
FROM strengths GROUP BY column_a"""

COLLINEAR_PARTNERS_SQL = f"""
WITH {_ASSOCIATION_MATRIX_CTES},
to_label AS (SELECT column_a, v_squared FROM strengths WHERE column_b = 'survived' AND column_a <> 'survived'),
partners AS (
    SELECT * FROM strengths WHERE column_b NOT IN ('survived', column_a) AND v_squared IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY column_a ORDER BY round(v_squared, 13) DESC, list_position({CATEGORICAL_COLS}, column_b)
    ) = 1
)
SELECT own.column_a AS feature, partners.column_b AS partner, partners.v_squared AS pair_v_squared,
    own.v_squared AS label_v_squared, other.v_squared AS partner_label_v_squared,
    round(own.v_squared, 13) < round(other.v_squared, 13) AS is_weaker
FROM to_label AS own
LEFT JOIN partners ON partners.column_a = own.column_a
LEFT JOIN to_label AS other ON other.column_a = partners.column_b"""

_MISSINGNESS_COUNTS = """
    SELECT '@name' AS column_a, count(*) - count(@name) AS n_missing, count(@name) AS n_present,
        100 * avg(survived) FILTER (@name IS NULL) AS survived_pct_missing,
        100 * avg(survived) FILTER (@name IS NOT NULL) AS survived_pct_present
    FROM labelled"""

MISSINGNESS_STATISTICS_SQL = f"""
WITH {PASSENGERS},
labelled AS (SELECT * FROM train WHERE survived IN (0, 1)),
gaps AS (SELECT survived, {", ".join(f"{name} IS NULL AS {name}" for name in RECORD_COLS[2:])} FROM labelled),
{build_contingency_ctes("gaps", product(RECORD_COLS[2:], ["survived"]))}
SELECT column_a AS column_name, n_missing, n_present, survived_pct_missing, survived_pct_present, chi2
FROM ({build_union_all(_MISSINGNESS_COUNTS, RECORD_COLS[2:])}) JOIN strengths USING (column_a)"""

DATASET_SHIFT_SQL = f"""
WITH {PREPARED}, {build_contingency_ctes("prepared", product(FEATURES, ["dataset"]), "[@name::VARCHAR]")}
SELECT column_a AS feature, {ASSOCIATION_COLS} FROM strengths"""

DOCUMENT_ASSOCIATION_SQL = f"""
WITH labelled AS (SELECT * FROM documents JOIN labels USING (doc_id)),
{build_contingency_ctes("labelled", product(["lang", "source"], ["quality", "toxic"]))}
SELECT column_a AS column_name, column_b AS label_name, {ASSOCIATION_COLS} FROM strengths"""
