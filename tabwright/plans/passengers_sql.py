"""Building blocks of the DuckDB statements that spell out what the passenger jobs return.

Each ``*_sql`` module states the results of the module beside it in the plainest way, with no regard
for scale. The statements share no code or constants with the jobs, so the tests can compare the two.
They expect the input tables as views under their own names.
"""

from __future__ import annotations

from collections.abc import Iterable

RECORD_COLS = [
    "passenger_id",
    "survived",
    "pclass",
    "full_name",
    "sex",
    "age",
    "sibsp",
    "parch",
    "ticket",
    "fare",
    "cabin",
    "embarked",
]
FEATURES = [
    "pclass",
    "sibsp",
    "parch",
    "cabin",
    "embarked",
    "title",
    "fare_binned",
    "age_binned",
]
CATEGORICAL_COLS = ["survived", "pclass", "sex", *FEATURES[1:]]


def build_union_all(template: str, names: Iterable[str]) -> str:
    """One copy of a statement per name, stacked. ``@name`` stands for it and ``@place`` for its number."""
    copies = (
        template.replace("@name", name).replace("@place", str(place))
        for place, name in enumerate(names)
    )
    return " UNION ALL ".join(f"({copy})" for copy in copies)


NAN_AS_NULL = (
    "REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)"
)
LEVEL_TEXT = "if(typeof(@name) = 'BOOLEAN', upper(left(@name::VARCHAR, 1)) || substr(@name::VARCHAR, 2), @name::VARCHAR)"
OUTCOME = "if(survived = 1, 'Survived', 'Not Survived')"

PASSENGERS = rf"""
passengers AS (
    SELECT * {NAN_AS_NULL}
    FROM (
        SELECT 'train' AS dataset, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS dataset, * FROM passengers_test
    )
),
train AS (SELECT * EXCLUDE (dataset) FROM passengers WHERE dataset = 'train'),
with_tokens AS (
    SELECT *,
        regexp_extract_all(full_name, ', ([\pL\pN_]*)\.', 1)[1] AS title,
        if(cabin IS NULL, 'None', nullif(regexp_extract(cabin, '[A-Z]'), '')) AS deck,
        if(contains(ticket, ' '), split_part(ticket, ' ', 1), 'none') AS ticket_prefix
    FROM passengers
)"""


def build_prepared_cte(name: str, source: str, key: str) -> str:
    """The table expression ``name``: the records of ``source``, prepared with the values of ``fills``."""
    return rf"""
{name} AS (
    SELECT {key}, passenger_id, survived, pclass, sex, age, sibsp, parch, fare, cabin IS NOT NULL AS cabin,
        coalesce(embarked, port_fill) AS embarked,
        if(regexp_matches(full_name, ', (Mr|Mrs|Miss|Master|Rev|Dr)\.'),
            regexp_extract(full_name, ', ([\pL\pN_]*)\.', 1), 'Other') AS title,
        CASE WHEN fare <= 50 THEN 'Cheap' WHEN fare <= 100 THEN 'Normal' WHEN fare > 100 THEN 'Expensive' END
            AS fare_binned,
        coalesce({_AGE_BIN}, age_fill) AS age_binned
    FROM {source}, fills
)"""


def build_encoded_cte(name: str, source: str) -> str:
    """The table expression ``name``: the prepared rows of ``source`` with their ``indicators``."""
    levels = ", ".join(LEVEL_TEXT.replace("@name", feature) for feature in FEATURES)
    return f"""
{name} AS (
    SELECT * EXCLUDE (wanted, own),
        [(own[each.place + 1] IS NOT DISTINCT FROM each.level_name)::INT FOR each IN wanted] AS indicators
    FROM (
        SELECT *, [{levels}] AS own,
            (SELECT list({{'place': place, 'level_name': level_name}} ORDER BY indicator_no) FROM catalog) AS wanted
        FROM {source}
    )
)"""


_AGE_BIN = (
    "CASE WHEN age <= 7 THEN 'Kid' WHEN age <= 16 THEN 'Teen' WHEN age <= 60 THEN 'Adult' "
    "WHEN age > 60 THEN 'Elder' END"
)
MODE = "(SELECT @name AS v FROM train WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1)"
MEAN = "(SELECT avg(@name) FROM train WHERE isfinite(@name::DOUBLE))"

PREPARED = f"""{PASSENGERS},
fills AS (SELECT {MODE.replace("@name", "embarked")} AS port_fill, {MODE.replace("@name", _AGE_BIN)} AS age_fill),
{build_prepared_cte("prepared", "passengers", "dataset")},
prepared_train AS (SELECT * EXCLUDE (dataset) FROM prepared WHERE dataset = 'train')"""

_FEATURE_LEVELS = f"""
    SELECT @place AS place, '@name' AS feature, {LEVEL_TEXT} AS level_name,
        row_number() OVER (ORDER BY @name) AS level_no, count(*) AS n_rows
    FROM prepared_train WHERE @name IS NOT NULL AND feature <> 'fare_binned' GROUP BY @name"""

ENCODED = f"""{PREPARED},
feature_levels AS (
    {build_union_all(_FEATURE_LEVELS, FEATURES)}
    UNION ALL
    SELECT 6, 'fare_binned', band, level_no, (SELECT count(*) FROM prepared_train WHERE fare_binned = band)
    FROM (VALUES ('Cheap', 1), ('Normal', 2), ('Expensive', 3)) AS bands(band, level_no)
),
catalog AS (
    SELECT (row_number() OVER (ORDER BY place, level_no))::INT AS indicator_no,
        feature || '_' || level_name AS indicator_name, feature, level_name, n_rows, place
    FROM feature_levels
    WHERE indicator_name NOT IN ('pclass_1', 'sibsp_5', 'parch_1', 'cabin_False', 'embarked_Q', 'title_Other',
        'fare_binned_Cheap', 'age_binned_Elder')
),
{build_encoded_cte("encoded", "prepared")}"""

SPLITS = """
hashed AS (SELECT passenger_id, survived, md5('123:' || passenger_id) AS h FROM train WHERE survived IN (0, 1)),
subsets AS (
    SELECT *, if(row_number() OVER (ORDER BY h, passenger_id) <= (count(*) OVER () + 9) // 10, 'holdout', 'fit')
        AS subset
    FROM hashed
),
splits AS (
    SELECT passenger_id, survived, subset,
        ((row_number() OVER (ORDER BY survived, h, passenger_id) - 1) % 10)::INT AS selection_fold,
        if(subset = 'fit',
            (row_number() OVER (PARTITION BY subset ORDER BY survived, h, passenger_id) - 1) % 5, NULL)::INT
            AS tuning_fold
    FROM subsets
)"""
