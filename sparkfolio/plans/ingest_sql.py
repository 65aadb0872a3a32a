"""Reference SQL (DuckDB dialect) for the loading jobs."""

from __future__ import annotations

from sparkfolio.functions.dates import month_series
from sparkfolio.plans.flights_sql import CONFORMED_FLIGHT_SELECT, DIMENSION_CTE
from sparkfolio.sources import schemas

# The airport dimension written by the dimension job.
AIRPORT_DIMENSION_SQL = f"WITH {DIMENSION_CTE} SELECT * FROM dim"

# Study flights: dimension airports with departures in the probe month.
SELECT_LANDED_FLIGHTS_SQL = f"""WITH {DIMENSION_CTE},
probe AS (SELECT DISTINCT origin_airport_id FROM flight WHERE year = 2019 AND month = 2)
SELECT {', '.join(schemas.columns(schemas.FLIGHT))} FROM flight
WHERE year * 100 + month >= 201901 AND year * 100 + month < 202004
  AND origin_airport_id IN (SELECT origin_airport_id FROM dim)
  AND origin_airport_id IN (SELECT origin_airport_id FROM probe)"""

# The conformed flight table.
LOAD_FLIGHT_TABLE_SQL = f"SELECT {CONFORMED_FLIGHT_SELECT} FROM flight"

_MONTHS = ", ".join(f"({y}, {m})" for y, m in month_series("2019-01", "2020-04"))

# Rows per month of the backfill range.
MONTHLY_FLIGHT_BACKFILL_SQL = f"""WITH months(year, month) AS (VALUES {_MONTHS}),
c AS (SELECT year, month, count(*) AS n FROM flight GROUP BY 1, 2)
SELECT CAST(months.year AS BIGINT) AS year, CAST(months.month AS BIGINT) AS month,
       CAST(coalesce(c.n, 0) AS BIGINT) AS rows_loaded
FROM months LEFT JOIN c ON months.year = c.year AND months.month = c.month"""

# Rows per loaded reference table.
LOAD_REFERENCE_TABLES_SQL = """SELECT 'aircraft' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM aircraft
UNION ALL SELECT 'airport_list', count(*) FROM airport_list
UNION ALL SELECT 'airport_weather', count(*) FROM airport_weather"""
