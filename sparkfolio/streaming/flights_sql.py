"""Reference SQL (DuckDB dialect) for the streaming flight load."""

from __future__ import annotations

# Rows per (year, month) present in the flight table.
STORED_ROWS_BY_MONTH_SQL = """SELECT year, month, CAST(count(*) AS BIGINT) AS rows_loaded
FROM flight GROUP BY year, month"""
