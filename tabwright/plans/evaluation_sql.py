"""DuckDB reference queries for the ``evaluation`` jobs that do not fit a model."""

from tabwright.plans.passengers_sql import (
    ENCODED,
    FEATURES,
    PREPARED,
    SPLITS,
    build_union_all,
)

_RULE_SCORE = """
    SELECT '@name' AS rule_name, count(*) AS holdout_rows, count(*) FILTER (@name::INT = survived) AS n_correct,
        avg((@name::INT = survived)::INT) AS accuracy
    FROM guesses WHERE subset = 'holdout'"""

RULE_ACCURACY_SQL = f"""
WITH {PREPARED}, {SPLITS},
guesses AS (
    SELECT survived, subset, if(subset = 'fit', survived, NULL) AS known,
        coalesce(avg(known) OVER () > 0.5, false) AS majority,
        coalesce(sex = 'female', false) AS female,
        coalesce(avg(known) OVER (PARTITION BY {", ".join(FEATURES)}) > 0.5, false) AS lookup
    FROM prepared_train JOIN splits USING (passenger_id, survived)
)
{build_union_all(_RULE_SCORE, ["majority", "female", "lookup"])}"""

SPLIT_SCORES_SQL = f"""
WITH {ENCODED},
flags AS (
    SELECT survived, unnest(indicators) AS flag, generate_subscripts(indicators, 1) AS indicator_no
    FROM encoded WHERE survived IN (0, 1)
),
sides AS (
    SELECT indicator_no, indicator_name,
        count(*) FILTER (flag = 1) AS n_on, count(*) FILTER (flag = 1 AND survived = 1) AS survived_on,
        count(*) FILTER (flag = 0) AS n_off, count(*) FILTER (flag = 0 AND survived = 1) AS survived_off,
        (2 * survived_on * (n_on - survived_on) / greatest(n_on, 1)
            + 2 * survived_off * (n_off - survived_off) / greatest(n_off, 1)) / nullif(n_on + n_off, 0) AS split_gini
    FROM catalog LEFT JOIN flags USING (indicator_no) GROUP BY indicator_no, indicator_name
)
SELECT * EXCLUDE (indicator_no), (row_number() OVER (ORDER BY split_gini, indicator_no))::INT AS split_rank
FROM sides"""
