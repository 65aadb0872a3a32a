"""Reference SQL (DuckDB dialect) for the flight analyses.

Each constant states what one analysis returns, over views named after the
input tables.  The tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from sparkfolio.sources import schemas

_FIELDS = schemas.fields(schemas.FLIGHT)
_DOUBLES = {n for n, t in _FIELDS if t == "DOUBLE"}


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _rate(d: str, n: str, places: int = 2) -> str:
    s = 10 ** places
    return f"round_even(CAST({d} AS DOUBLE) / {n} * {s}.0, 0) / {s}.0"


# Flight rows with every NaN double as NULL.
CONFORMED_FLIGHT_SELECT = ", ".join(
    f"{_nan(n)} AS {n}" if n in _DOUBLES else n for n, _ in _FIELDS)

_CLEAN_SELECT = ", ".join(
    (f"{_nan(n)} AS {'dep_delay' if n == 'dep_delay_new' else n}" if n in _DOUBLES else n)
    for n, _ in _FIELDS)

CLEAN_CTE = f"""clean AS (
  SELECT {_CLEAN_SELECT},
         CAST(CASE WHEN {_nan('dep_delay_new')} > 15 THEN 1 ELSE 0 END AS INTEGER) AS is_delayed,
         CAST(CASE WHEN day_of_week > 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
  FROM flight WHERE year <> 2020 AND cancelled = 0)"""

BASE_CTE = CLEAN_CTE + """,
base AS (SELECT * FROM clean
         WHERE distance <= (SELECT quantile_cont(distance, 0.95) FROM clean))"""

DIMENSION_CTE = """dim AS (
  SELECT DISTINCT origin_airport_id, display_airport_name, origin_city_name, name
  FROM airport_list
  WHERE display_airport_name IS NOT NULL AND origin_city_name IS NOT NULL AND name IS NOT NULL
    AND origin_airport_id IN (SELECT origin_airport_id FROM flight))"""

LATEST_CTE = """latest AS (
  SELECT tail_num, max(manufacture_year) AS manufacture_year FROM aircraft
  WHERE tail_num IS NOT NULL GROUP BY tail_num)"""

WITH_AIRCRAFT_CTE = BASE_CTE + ",\n" + LATEST_CTE + """,
fwa AS (SELECT base.*, latest.manufacture_year FROM base
        LEFT JOIN latest ON base.tail_num = latest.tail_num)"""

WEATHER_CTE = DIMENSION_CTE + """,
wba AS (SELECT dim.origin_airport_id, w.station, w.name,
               try_cast(substr(w.date, 1, 10) AS DATE) AS date,
               """ + ", ".join(f"{_nan('w.' + c)} AS {c}" for c in ("prcp", "snow", "snwd", "tmax", "awnd")) + """
        FROM airport_weather w JOIN dim ON w.name = dim.name)"""

WITH_WEATHER_CTE = BASE_CTE + ",\n" + WEATHER_CTE + """,
fww AS (SELECT base.*, wba.date, wba.station, wba.prcp, wba.snow, wba.snwd, wba.tmax, wba.awnd
        FROM base LEFT JOIN wba
          ON wba.origin_airport_id = base.origin_airport_id
         AND wba.date = try_cast(printf('%04d-%02d-%02d', base.year, base.month,
                                        base.day_of_month) AS DATE))"""


def _describe(col: str, src: str) -> str:
    def r(x):
        return f"round_even(({x}) * 100.0, 0) / 100.0"
    pct = ", ".join(f"{r(f'quantile_cont({col}, {p})')} AS p{int(round(p * 100))}"
                    for p in (0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99))
    return (f"SELECT CAST(count({col}) AS BIGINT) AS count, {r(f'avg({col})')} AS mean, "
            f"{r(f'stddev_samp({col})')} AS std, {r(f'min({col})')} AS min, {pct}, "
            f"{r(f'max({col})')} AS max FROM {src}")


def _rate_by(keys: str, src: str) -> str:
    sel = f"{keys}, " if keys else ""
    grp = f" GROUP BY {keys}" if keys else ""
    return (f"SELECT {sel}CAST(count(*) AS BIGINT) AS flights, "
            f"CAST(coalesce(sum(is_delayed), 0) AS BIGINT) AS delayed, "
            f"{_rate('coalesce(sum(is_delayed), 0)', 'count(*)')} AS delay_rate FROM {src}{grp}")


# Clean flights: 2020 and cancelled flights dropped, delayed and weekend flags.
CLEAN_FLIGHTS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

# The working set: clean flights at or below the 95th distance percentile.
FLIGHT_ANALYSIS_BASE_SQL = f"WITH {BASE_CTE} SELECT * FROM base"

# Summary of departure delays of clean flights.
DELAY_STATISTICS_SQL = f"WITH {CLEAN_CTE} " + _describe("dep_delay", "clean")

# Summary of distances of clean flights.
DISTANCE_PROFILE_SQL = f"WITH {CLEAN_CTE} " + _describe("distance", "clean")

# Three histograms of departure delay in 10-minute bins.
DELAY_HISTOGRAMS_SQL = f"""WITH {CLEAN_CTE},
cut AS (SELECT quantile_cont(dep_delay, 0.95) AS c FROM clean),
bins AS (
  SELECT 'all' AS histogram, i AS bin, (i - 1) * 10 AS bin_lo, i * 10 AS bin_hi FROM range(1, 200) t(i)
  UNION ALL SELECT 'late', i, 1 + (i - 1) * 10, 1 + i * 10 FROM range(1, 201) t(i)
  UNION ALL SELECT 'late_p95', i, 1 + (i - 1) * 10, 1 + i * 10 FROM range(1, 10) t(i)),
vals AS (
  SELECT 'all' AS histogram, least(floor(dep_delay / 10) + 1, 199) AS bin FROM clean
   WHERE dep_delay >= 0 AND dep_delay <= 1990
  UNION ALL SELECT 'late', least(floor((dep_delay - 1) / 10) + 1, 200) FROM clean
   WHERE dep_delay > 0 AND dep_delay >= 1 AND dep_delay <= 2001
  UNION ALL SELECT 'late_p95', least(floor((dep_delay - 1) / 10) + 1, 9) FROM clean, cut
   WHERE dep_delay > 0 AND dep_delay <= cut.c AND dep_delay >= 1 AND dep_delay <= 91)
SELECT b.histogram, CAST(b.bin_lo AS BIGINT) AS bin_lo, CAST(b.bin_hi AS BIGINT) AS bin_hi,
       CAST(count(v.bin) AS BIGINT) AS flights
FROM bins b LEFT JOIN vals v ON b.histogram = v.histogram AND b.bin = v.bin
GROUP BY b.histogram, b.bin_lo, b.bin_hi"""

# Overall delay rate of clean flights.
DELAYED_RATIO_SQL = f"WITH {CLEAN_CTE} " + _rate_by("", "clean")

# Delay rate per month.
DELAY_BY_MONTH_SQL = f"WITH {CLEAN_CTE} " + _rate_by("month", "clean")

# Delay rate and on-time rate per weekday.
DELAY_BY_WEEKDAY_SQL = f"""WITH {CLEAN_CTE}, r AS ({_rate_by('day_of_week', 'clean')})
SELECT *, {_rate('flights - delayed', 'flights')} AS on_time_rate FROM r"""

# Delay rate on weekends against weekdays.
DELAY_BY_WEEKEND_SQL = f"WITH {CLEAN_CTE} " + _rate_by("is_weekend", "clean")

# Delay rate in 25 right-closed 100-mile bins of the working set.
DELAY_BY_DISTANCE_SQL = f"""WITH {BASE_CTE},
bins AS (SELECT i AS bin, (i - 1) * 100 AS bin_lo, i * 100 AS bin_hi FROM range(1, 26) t(i)),
agg AS (SELECT ceil(distance / 100.0) AS bin, count(*) AS n, sum(is_delayed) AS d
        FROM base WHERE distance > 0 AND distance <= 2500 GROUP BY 1)
SELECT '(' || bin_lo || ', ' || bin_hi || ']' AS distance_bin, CAST(bin_lo AS BIGINT) AS bin_lo,
       CAST(bin_hi AS BIGINT) AS bin_hi, CAST(coalesce(n, 0) AS BIGINT) AS flights,
       coalesce({_rate('d', 'n')}, 0.0) AS delay_rate
FROM bins LEFT JOIN agg ON bins.bin = agg.bin"""

# Least and greatest distance per distance group.
DISTANCE_GROUP_RANGES_SQL = f"""WITH {BASE_CTE}
SELECT distance_group, min(distance) AS min_distance, max(distance) AS max_distance
FROM base WHERE distance_group IS NOT NULL GROUP BY distance_group"""

# Delay rate per distance group.
DELAY_BY_DISTANCE_GROUP_SQL = (f"WITH {BASE_CTE} "
                               + _rate_by("distance_group", "base WHERE distance_group IS NOT NULL"))

# Extra manufacture years of tail numbers with several.
AIRCRAFT_CONFLICTS_SQL = """WITH pairs AS (
  SELECT tail_num, manufacture_year, min(id) AS f FROM aircraft
  WHERE tail_num IS NOT NULL GROUP BY tail_num, manufacture_year),
firsts AS (SELECT tail_num, min(f) AS tf FROM pairs GROUP BY tail_num)
SELECT p.tail_num, p.manufacture_year FROM pairs p JOIN firsts ON p.tail_num = firsts.tail_num
WHERE p.f > firsts.tf"""

# Newest known manufacture year per tail number.
AIRCRAFT_LATEST_YEAR_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"

# Working flights with their aircraft's newest known manufacture year.
FLIGHTS_WITH_AIRCRAFT_SQL = f"WITH {WITH_AIRCRAFT_CTE} SELECT * FROM fwa"

# Delay rate per manufacture year.
DELAY_BY_MANUFACTURE_YEAR_SQL = (f"WITH {WITH_AIRCRAFT_CTE} "
                                 + _rate_by("manufacture_year", "fwa WHERE manufacture_year IS NOT NULL"))

# Delay rate in ten three-year manufacture bins.
DELAY_BY_MANUFACTURE_PERIOD_SQL = f"""WITH {WITH_AIRCRAFT_CTE},
bins AS (SELECT i AS bin, 1987 + (i - 1) * 3 AS period_lo, 1987 + i * 3 AS period_hi FROM range(1, 11) t(i)),
agg AS (SELECT ceil((manufacture_year - 1987) / 3.0) AS bin, count(*) AS n, sum(is_delayed) AS d
        FROM fwa WHERE manufacture_year > 1987 AND manufacture_year <= 2017 GROUP BY 1)
SELECT '(' || period_lo || ', ' || period_hi || ']' AS period, CAST(period_lo AS BIGINT) AS period_lo,
       CAST(period_hi AS BIGINT) AS period_hi, CAST(coalesce(n, 0) AS BIGINT) AS flights,
       CAST(coalesce(d, 0) AS BIGINT) AS delayed, coalesce({_rate('d', 'n')}, 0.0) AS delay_rate
FROM bins LEFT JOIN agg ON bins.bin = agg.bin"""

# The five manufacture years with the most working flights.
TOP_MANUFACTURE_YEARS_SQL = f"""WITH {WITH_AIRCRAFT_CTE},
y AS (SELECT manufacture_year, count(*) AS flights FROM fwa
      WHERE manufacture_year IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY flights DESC, manufacture_year) AS INTEGER) AS position,
         manufacture_year, CAST(flights AS BIGINT) AS flights FROM y) WHERE position <= 5"""

# The airport dimension.
AIRPORT_DIMENSION_SQL = f"WITH {DIMENSION_CTE} SELECT * FROM dim"

# Working flights with both airports' names and cities.
FLIGHTS_WITH_AIRPORTS_SQL = f"""WITH {BASE_CTE}, {DIMENSION_CTE}
SELECT base.*, o.display_airport_name AS origin_airport_name, o.origin_city_name AS origin_city_name,
       d.display_airport_name AS dest_airport_name, d.origin_city_name AS dest_city_name
FROM base LEFT JOIN dim o ON base.origin_airport_id = o.origin_airport_id
          LEFT JOIN dim d ON base.dest_airport_id = d.origin_airport_id"""

# Departures per origin airport with its details.
BUSIEST_ORIGINS_SQL = f"""WITH {BASE_CTE}, {DIMENSION_CTE},
c AS (SELECT origin_airport_id, count(*) AS flights FROM base GROUP BY 1)
SELECT c.origin_airport_id, dim.display_airport_name, dim.origin_city_name,
       CAST(c.flights AS BIGINT) AS flights
FROM c LEFT JOIN dim ON c.origin_airport_id = dim.origin_airport_id"""

# Arrivals per destination airport.
BUSIEST_DESTINATIONS_SQL = f"""WITH {BASE_CTE}
SELECT dest_airport_id, CAST(count(*) AS BIGINT) AS flights FROM base GROUP BY 1"""

_ROUTES_CTE = f"""{BASE_CTE}, {DIMENSION_CTE},
r AS ({_rate_by('origin_airport_id, dest_airport_id', 'base')}),
routes AS (SELECT r.origin_airport_id, r.dest_airport_id, o.origin_city_name AS origin_city_name,
                  d.origin_city_name AS dest_city_name, r.flights, r.delayed, r.delay_rate
           FROM r LEFT JOIN dim o ON r.origin_airport_id = o.origin_airport_id
                  LEFT JOIN dim d ON r.dest_airport_id = d.origin_airport_id)"""

# Flights, delayed flights and delay rate per directed route.
ROUTE_STATISTICS_SQL = f"WITH {_ROUTES_CTE} SELECT * FROM routes"

# The ten best and ten worst busy routes by rounded delay rate.
ROUTE_EXTREMES_SQL = f"""WITH {_ROUTES_CTE},
busy AS (SELECT * FROM routes WHERE flights > 500),
ranked AS (
  SELECT 'best' AS kind, row_number() OVER (ORDER BY delay_rate, origin_airport_id, dest_airport_id) AS position, *
  FROM busy
  UNION ALL
  SELECT 'worst', row_number() OVER (ORDER BY delay_rate DESC, origin_airport_id, dest_airport_id), *
  FROM busy)
SELECT kind, CAST(position AS INTEGER) AS position, origin_airport_id, dest_airport_id,
       origin_city_name, dest_city_name, flights, delay_rate
FROM ranked WHERE position <= 10"""

# Daily weather per airport.
WEATHER_BY_AIRPORT_SQL = f"WITH {WEATHER_CTE} SELECT * FROM wba"

# Working flights with the origin's weather on the flight date.
FLIGHTS_WITH_WEATHER_SQL = f"WITH {WITH_WEATHER_CTE} SELECT * FROM fww"

# Summary of the origin's maximum temperature over working flights.
TEMPERATURE_STATISTICS_SQL = f"WITH {WITH_WEATHER_CTE} " + _describe("tmax", "fww")

# Delay rate per maximum temperature in degrees Celsius.
DELAY_BY_TEMPERATURE_SQL = f"""WITH {WITH_WEATHER_CTE},
t AS (SELECT round_even(5.0 * (tmax - 32.0) / 9.0 * 10.0, 0) / 10.0 AS tmax_celsius, is_delayed
      FROM fww WHERE tmax IS NOT NULL)
{_rate_by('tmax_celsius', 't')}"""

_REST = [n for n, _ in _FIELDS if n != "id"]

# Later copies of flight rows equal in every column but id.
FLIGHT_REDELIVERIES_SQL = f"""WITH g AS (
  SELECT {', '.join(_REST)}, min(id) AS first_id FROM flight
  GROUP BY {', '.join(_REST)} HAVING count(*) > 1)
SELECT f.id, g.first_id FROM flight f JOIN g ON {' AND '.join(f'f.{c} IS NOT DISTINCT FROM g.{c}' for c in _REST)}
WHERE f.id > g.first_id"""

_WEATHER_REST = [n for n, _ in schemas.fields(schemas.AIRPORT_WEATHER)
                 if n not in ("id", "station", "date")]

# Station-days delivered more than once, and whether the copies agree.
WEATHER_REPEATS_SQL = f"""SELECT station, date, CAST(count(*) AS BIGINT) AS rows,
       count(DISTINCT row({', '.join(_WEATHER_REST)})) = 1 AS identical
FROM airport_weather GROUP BY station, date HAVING count(*) > 1"""

_CLEAN_REST = [n.replace("dep_delay_new", "dep_delay") for n in _REST]

# Flights after their aircraft's own arrival, and whether both were late.
KNOCK_ON_DELAYS_SQL = f"""WITH c AS ({CLEAN_FLIGHTS_SQL}),
o AS (SELECT min(id) AS id, {', '.join(_CLEAN_REST)} FROM c
      WHERE tail_num IS NOT NULL AND crs_dep_time IS NOT NULL GROUP BY {', '.join(_CLEAN_REST)}),
w AS (SELECT *, lag(id) OVER d AS previous_id, lag(dest_airport_id) OVER d AS came_from,
             lag(arr_delay_new) OVER d AS inbound_delay
      FROM o WINDOW d AS (PARTITION BY tail_num, year, month, day_of_month ORDER BY crs_dep_time, id))
SELECT id, previous_id, tail_num, inbound_delay, dep_delay,
       CASE WHEN inbound_delay > 15 AND dep_delay > 15 THEN 1 ELSE 0 END AS knock_on
FROM w WHERE came_from = origin_airport_id"""
