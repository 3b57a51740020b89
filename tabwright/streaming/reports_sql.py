"""DuckDB reference queries for the output of the ``reports`` jobs once all input is processed.

The streaming profile matches ``tabwright.plans.review_sql.TRAINING_PROFILE_SQL``.
"""

from itertools import product

from tabwright.plans.ingest_sql import MERGED_PASSENGERS_SQL
from tabwright.plans.statistics_sql import ASSOCIATION_COLS, build_contingency_ctes

LABEL_ASSOCIATION_SQL = f"""
WITH {build_contingency_ctes("passengers_train", product(["pclass", "sex", "sibsp", "parch", "embarked"], ["survived"]))}
SELECT column_a AS column_name, {ASSOCIATION_COLS} FROM strengths"""

DAILY_REVIEW_SQL = """
SELECT changed_at::DATE AS change_day, count(*) AS n_updates,
    count(*) FILTER (age IS NULL OR isnan(age)) AS n_missing_age, count(*) FILTER (cabin IS NULL) AS n_missing_cabin,
    100 * avg((survived = 1)::INT) AS survived_pct
FROM (SELECT DISTINCT ON (update_id) * FROM passenger_updates)
WHERE changed_at IS NOT NULL GROUP BY change_day"""

CORRECTED_BALANCE_SQL = f"""
SELECT pclass, count(*) AS n_passengers, count(survived) AS n_labelled, count(*) FILTER (survived = 1) AS n_survived,
    100 * avg((survived = 1)::INT) AS survived_pct
FROM ({MERGED_PASSENGERS_SQL})
WHERE dataset = 'train' AND pclass IS NOT NULL GROUP BY pclass"""
