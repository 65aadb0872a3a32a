"""Reference SQL (DuckDB dialect) for the reporting layer."""

from __future__ import annotations

from sparkfolio.sources import schemas

_COLS = ", ".join(schemas.columns(schemas.FLIGHT))

REPORTING_CTE = f"""rf AS (
  SELECT {_COLS},
         CAST(CASE WHEN dep_delay_new > 0 AND NOT isnan(dep_delay_new) THEN 1 ELSE 0 END AS INTEGER)
           AS is_delayed
  FROM flight WHERE cancelled = 0)"""

COUNTS_CTE = REPORTING_CTE + """,
ryc AS (SELECT year, origin_airport_id, dest_airport_id, CAST(count(*) AS BIGINT) AS cnt,
               CAST(sum(is_delayed) AS BIGINT) AS delays
        FROM rf GROUP BY 1, 2, 3)"""


def _reliability(d: str, n: str) -> str:
    return f"CAST((200 * {d} + {n}) // (2 * {n}) AS BIGINT)"


# Non-cancelled flights flagged delayed when they left late at all.
REPORTING_FLIGHTS_SQL = f"WITH {REPORTING_CTE} SELECT * FROM rf"

# Flights and delays per year and directed route.
ROUTE_YEAR_COUNTS_SQL = f"WITH {COUNTS_CTE} SELECT * FROM ryc"

_RELIABLE = f"""{COUNTS_CTE},
busy AS (
  SELECT ryc.origin_airport_id, o.display_airport_name AS origin_airport_name, ryc.dest_airport_id,
         d.display_airport_name AS dest_airport_name, ryc.year, ryc.cnt,
         {_reliability('ryc.delays', 'ryc.cnt')} AS reliability
  FROM ryc JOIN airport_list o ON ryc.origin_airport_id = o.origin_airport_id
           JOIN airport_list d ON ryc.dest_airport_id = d.origin_airport_id
  WHERE ryc.cnt >= {{min_flights}})"""

# Busy routes per year with names, reliability and its dense rank.
TOP_RELIABILITY_ROUTES_SQL = f"""WITH {_RELIABLE.format(min_flights=10000)}
SELECT *, CAST(dense_rank() OVER (ORDER BY reliability) AS INTEGER) AS nb FROM busy"""

# Flights and reliability per year and month.
YEAR_TO_YEAR_SQL = f"""WITH {REPORTING_CTE}
SELECT year, month, CAST(count(*) AS BIGINT) AS flights_amount,
       {_reliability('sum(is_delayed)', 'count(*)')} AS reliability
FROM rf GROUP BY year, month"""

# Flights per year and weekday.
DAY_TO_DAY_SQL = f"""WITH {REPORTING_CTE}
SELECT year, day_of_week, CAST(count(*) AS BIGINT) AS flights_amount FROM rf GROUP BY 1, 2"""

# Reliability per calendar date.
DAILY_RELIABILITY_SQL = f"""WITH {REPORTING_CTE},
dated AS (SELECT try_cast(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS date,
                 is_delayed FROM rf)
SELECT date, {_reliability('sum(is_delayed)', 'count(*)')} AS reliability
FROM dated WHERE date IS NOT NULL GROUP BY date"""

# Row counts of the published reporting objects.
BUILD_REPORTING_SQL = f"""WITH {_RELIABLE.format(min_flights=10000)},
yy AS (SELECT year, month FROM rf GROUP BY 1, 2),
dd AS (SELECT year, day_of_week FROM rf GROUP BY 1, 2),
dr AS (SELECT try_cast(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS date
       FROM rf GROUP BY 1 HAVING date IS NOT NULL)
SELECT 'reporting_flights' AS object, 'table' AS kind, CAST(count(*) AS BIGINT) AS rows FROM rf
UNION ALL SELECT 'route_year_counts', 'table', count(*) FROM ryc
UNION ALL SELECT 'top_reliability_routes', 'table', count(*) FROM busy
UNION ALL SELECT 'top_reliability_routes_ranked', 'view', count(*) FROM busy
UNION ALL SELECT 'year_to_year', 'view', count(*) FROM yy
UNION ALL SELECT 'day_to_day', 'view', count(*) FROM dd
UNION ALL SELECT 'daily_reliability', 'view', count(*) FROM dr"""
