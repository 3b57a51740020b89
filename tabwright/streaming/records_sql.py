"""DuckDB reference queries for the output of the ``records`` jobs once all input is processed.

The streaming import matches ``tabwright.plans.ingest_sql.ACCEPTED_LINES_SQL``.
"""

from tabwright.plans.passengers_sql import PREPARED

PREPARED_TEST_SQL = f"WITH {PREPARED} SELECT * EXCLUDE (dataset, survived) FROM prepared WHERE dataset = 'test'"
