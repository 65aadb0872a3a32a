"""Reference SQL (DuckDB dialect) for revenue concentration."""

from __future__ import annotations

_SEGMENTS = """seg AS (
  SELECT actor_id, actor_payload,
         row_number() OVER (ORDER BY actor_payload DESC NULLS LAST, actor_id) AS position,
         count(*) OVER () AS n
  FROM actor_analytics)"""

# Actors split into the top revenue fifth and the rest.
REVENUE_SEGMENTS_SQL = f"""WITH {_SEGMENTS}
SELECT actor_id, actor_payload, CAST(position AS BIGINT) AS position,
       CASE WHEN position <= floor(0.2 * n) THEN '20%' ELSE '80%' END AS segment FROM seg"""

# Each actor with their segment's share of all revenue.
SEGMENT_SHARE_SQL = f"""WITH {_SEGMENTS},
lab AS (SELECT actor_id, actor_payload,
               CASE WHEN position <= floor(0.2 * n) THEN '20%' ELSE '80%' END AS segment FROM seg),
tot AS (SELECT CAST(sum(actor_payload) AS DOUBLE) AS t FROM actor_analytics)
SELECT actor_id, segment,
       100.0 * CAST(sum(actor_payload) OVER (PARTITION BY segment) AS DOUBLE) / (SELECT t FROM tot)
         AS segment_share
FROM lab"""

# Each actor's own share of all revenue.
REVENUE_SHARE_SQL = """SELECT actor_id,
       100.0 * CAST(actor_payload AS DOUBLE) / (SELECT CAST(sum(actor_payload) AS DOUBLE) FROM actor_analytics)
         AS revenue_share
FROM actor_analytics"""

# Cumulative revenue share against the share of actors, richest first.
CUMULATIVE_REVENUE_CURVE_SQL = """WITH k AS (SELECT * FROM actor_analytics WHERE actor_payload IS NOT NULL),
r AS (SELECT actor_id,
             row_number() OVER (ORDER BY actor_payload DESC, actor_id) AS position,
             sum(actor_payload) OVER (ORDER BY actor_payload DESC, actor_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             count(*) OVER () AS m
      FROM k)
SELECT CAST(position AS BIGINT) AS position, actor_id, CAST(position AS DOUBLE) / m AS actor_fraction,
       100.0 * CAST(cum AS DOUBLE) / (SELECT CAST(sum(actor_payload) AS DOUBLE) FROM k)
         AS cumulative_share
FROM r"""
