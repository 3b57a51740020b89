"""DuckDB reference query for the exact k-nearest neighbours classifier in ``prediction``."""

from tabwright.plans.passengers_sql import ENCODED

NEIGHBOUR_VOTES_SQL = f"""
WITH {ENCODED},
known AS (
    SELECT passenger_id, survived, indicators::DOUBLE[] AS point FROM encoded WHERE survived IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY indicators ORDER BY passenger_id) <= 5
),
asked AS (SELECT DISTINCT indicators FROM encoded WHERE dataset = 'test'),
answered AS (
    SELECT indicators, coalesce((
        SELECT min(candidate, 5) FROM (
            SELECT {{'distance': list_distance(point, indicators::DOUBLE[]), 'id': passenger_id, 'label': survived}}
                AS candidate
            FROM known
        )
    ), []) AS nearest
    FROM asked
)
SELECT passenger_id, [each.id FOR each IN nearest] AS neighbour_ids, nearest[-1].distance AS max_distance,
    len([each FOR each IN nearest IF each.label = 1])::INT AS votes, (2 * votes > len(nearest))::INT AS survived
FROM encoded JOIN answered USING (indicators) WHERE dataset = 'test'"""
