"""DuckDB reference queries for the jobs in ``ingest``."""

from tabwright.plans.passengers_sql import NAN_AS_NULL, PASSENGERS, RECORD_COLS

_IS_INTEGER = "regexp_full_match(value, '[+-]?[0-9]+')"
_IS_NUMBER = (
    r"(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') "
    "AND coalesce(isfinite(try_cast(value AS DOUBLE)), false))"
)
_TYPES = {"passenger_id": "BIGINT", "age": "DOUBLE", "fare": "DOUBLE"}
_TYPES |= dict.fromkeys(["survived", "pclass", "sibsp", "parch"], "INT")
_TYPED_FIELDS = ", ".join(
    f"try_cast(max(value) FILTER (column_name = '{name}') AS {_TYPES.get(name, 'VARCHAR')}) AS {name}"
    for name in RECORD_COLS
)

VALIDATED_LINES = rf"""
lines AS (
    SELECT *, regexp_replace(raw_line, '\r\z', '') AS record, line_no <> 1 AND record <> '' AS is_data,
        if(ends_with(file_name, 'train.csv'), 'train', 'test') AS dataset,
        [name FOR name IN {RECORD_COLS} IF dataset = 'train' OR name <> 'survived'] AS names,
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces,
        CASE WHEN array_to_string(pieces, ',') <> record THEN 'quoting'
            WHEN len(pieces) <> len(names) THEN 'field_count' END AS bad_shape
    FROM manifest_lines
),
fields AS (
    SELECT *, if(starts_with(piece, '"'), replace(piece[2:-2], '""', '"'), piece) AS unquoted,
        if(unquoted IN ('', 'NA', 'N/A', 'NaN', 'NULL'), NULL, unquoted) AS value
    FROM (
        SELECT line_id, file_name, unnest(names) AS column_name, unnest(pieces) AS piece
        FROM lines WHERE is_data AND bad_shape IS NULL
    )
),
records AS (
    SELECT line_id, {_TYPED_FIELDS},
        bool_or(value IS NOT NULL AND NOT CASE
            WHEN column_name = 'passenger_id' THEN {_IS_INTEGER} AND try_cast(value AS BIGINT) IS NOT NULL
            WHEN column_name IN ('survived', 'pclass', 'sibsp', 'parch')
                THEN {_IS_INTEGER} AND try_cast(value AS INT) IS NOT NULL
            WHEN column_name IN ('age', 'fare') THEN {_IS_NUMBER}
            ELSE true END) AS bad_number
    FROM fields GROUP BY line_id
),
judged AS (
    SELECT *, CASE WHEN NOT is_data THEN NULL WHEN bad_shape IS NOT NULL THEN bad_shape
        WHEN bad_number THEN 'number' WHEN passenger_id IS NULL THEN 'no_id' END AS reason,
        is_data AND reason IS NULL AS is_accepted
    FROM lines LEFT JOIN records USING (line_id)
),
accepted AS (SELECT line_id, dataset, {", ".join(RECORD_COLS)} FROM judged WHERE is_accepted)"""

ACCEPTED_LINES_SQL = f"WITH {VALIDATED_LINES} SELECT * FROM accepted"

REJECTED_LINES_SQL = f"""
WITH {VALIDATED_LINES}
SELECT line_id, file_name, line_no, reason, raw_line FROM judged WHERE reason IS NOT NULL"""

INFERRED_TYPES_SQL = f"""
WITH {VALIDATED_LINES}
SELECT file_name, column_name,
    CASE WHEN bool_and(try_cast(value AS BIGINT) IS NOT NULL AND {_IS_INTEGER}) THEN 'bigint'
        WHEN bool_and(value IS NULL OR {_IS_NUMBER}) THEN 'double' ELSE 'string' END AS inferred_type,
    count(value) AS n_values, count(*) - count(value) AS n_missing
FROM fields GROUP BY file_name, column_name"""

DELIVERY_REVIEW_SQL = f"""
WITH {VALIDATED_LINES}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT is_data) AS n_skipped, count(reason) AS n_rejected,
    count(*) FILTER (is_accepted) AS n_accepted, count(DISTINCT passenger_id) FILTER (is_accepted) AS n_passengers,
    count(*) FILTER (is_accepted AND age IS NULL) AS n_missing_age,
    100 * avg((survived = 1)::INT) FILTER (is_accepted) AS survived_pct
FROM judged GROUP BY file_name"""

EXPORTED_PASSENGERS_SQL = f"""
WITH {PASSENGERS}
SELECT * REPLACE (nullif(full_name, '') AS full_name, nullif(sex, '') AS sex, nullif(ticket, '') AS ticket,
    nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked)
FROM passengers"""

FEMALE_RULE_SUBMISSION_SQL = (
    "SELECT passenger_id, if(sex = 'female', 1, 0) AS survived FROM passengers_test"
)

SUBMISSION_ERRORS_SQL = """
WITH draft AS (SELECT * FROM draft_submission WHERE passenger_id IS NOT NULL)
SELECT passenger_id, 'missing' AS problem, 0::BIGINT AS n_rows
FROM passengers_test ANTI JOIN draft USING (passenger_id)
UNION ALL
SELECT passenger_id, 'unknown', count(*) FROM draft ANTI JOIN passengers_test USING (passenger_id) GROUP BY 1
UNION ALL
SELECT passenger_id, 'repeated', count(*) FROM draft GROUP BY 1 HAVING count(*) > 1
UNION ALL
SELECT passenger_id, 'bad_label', count(*) FROM draft WHERE survived IS NULL OR survived NOT IN (0, 1) GROUP BY 1"""

MERGED_PASSENGERS_SQL = f"""
WITH {PASSENGERS},
versions AS (
    SELECT * FROM passengers
    UNION ALL BY NAME
    SELECT * {NAN_AS_NULL} FROM passenger_updates
    WHERE passenger_id IS NOT NULL AND changed_at IS NOT NULL AND dataset IN ('train', 'test')
)
SELECT * EXCLUDE (changed_at) REPLACE (if(dataset = 'train', survived, NULL) AS survived)
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY dataset, passenger_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
) = 1"""
