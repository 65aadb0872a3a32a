"""Declared schemas of the input tables, as Spark DDL strings.

Column order is the declared order; every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Flight fact table: one row per scheduled flight.  Clock times are numbers
# (hhmm), delays and elapsed times are minutes, distance is miles.
FLIGHT = (
    "id BIGINT, month BIGINT, day_of_month BIGINT, day_of_week BIGINT, "
    "op_unique_carrier STRING, tail_num STRING, op_carrier_fl_num BIGINT, "
    "origin_airport_id BIGINT, dest_airport_id BIGINT, crs_dep_time BIGINT, "
    "dep_time DOUBLE, dep_delay_new DOUBLE, dep_time_blk STRING, "
    "crs_arr_time BIGINT, arr_time DOUBLE, arr_delay_new DOUBLE, "
    "arr_time_blk STRING, cancelled DOUBLE, crs_elapsed_time DOUBLE, "
    "actual_elapsed_time DOUBLE, distance DOUBLE, distance_group BIGINT, "
    "carrier_delay DOUBLE, weather_delay DOUBLE, nas_delay DOUBLE, "
    "security_delay DOUBLE, late_aircraft_delay DOUBLE, year BIGINT"
)

AIRCRAFT = "id BIGINT, manufacture_year BIGINT, tail_num STRING, number_of_seats DOUBLE"

AIRPORT_LIST = ("id BIGINT, origin_airport_id BIGINT, display_airport_name STRING, "
                "origin_city_name STRING, name STRING")

# Daily station weather; the date arrives as text such as 2019-01-05T00:00:00.
AIRPORT_WEATHER = (
    "id BIGINT, station STRING, name STRING, date STRING, awnd DOUBLE, "
    "pgtm DOUBLE, prcp DOUBLE, snow DOUBLE, snwd DOUBLE, tavg DOUBLE, "
    "tmax DOUBLE, tmin DOUBLE, wdf2 DOUBLE, wdf5 DOUBLE, wsf2 DOUBLE, "
    "wsf5 DOUBLE, wt01 DOUBLE, wt02 DOUBLE, wt03 DOUBLE, wt04 DOUBLE, "
    "wt05 DOUBLE, wt06 DOUBLE, wt07 DOUBLE, wt08 DOUBLE, wt09 DOUBLE, "
    "wesd DOUBLE, wt10 DOUBLE, psun DOUBLE, tsun DOUBLE, sn32 DOUBLE, "
    "sx32 DOUBLE, tobs DOUBLE, wt11 DOUBLE, wt18 DOUBLE"
)

LOAN = ("loan_id BIGINT, account_id BIGINT, date DATE, amount BIGINT, "
        "duration BIGINT, payments BIGINT, status STRING")
ACCOUNT = "account_id BIGINT, district_id BIGINT, frequency STRING, date DATE"
DISP = "disp_id BIGINT, client_id BIGINT, account_id BIGINT, type STRING"
CLIENT = "client_id BIGINT, gender STRING, birth_date DATE, district_id BIGINT"
CARD = "card_id BIGINT, disp_id BIGINT, type STRING, issued DATE"
DISTRICT = "district_id BIGINT, a2 STRING, a3 STRING"

SALARIES = "emp_no BIGINT, salary BIGINT, from_date DATE, to_date DATE"
EMPLOYEES = "emp_no BIGINT, gender STRING"
DEPT_EMP = "emp_no BIGINT, dept_no STRING, from_date DATE, to_date DATE"
DEPARTMENTS = "dept_no STRING, dept_name STRING"

ACTOR_ANALYTICS = "actor_id BIGINT, actor_payload DECIMAL(18,2)"

OFFER_PAGES = ("page_id BIGINT, crawl_id BIGINT, job STRING, page INT, "
               "fetched_at TIMESTAMP_NTZ, html STRING")

DECLARED = {
    "flight": FLIGHT,
    "aircraft": AIRCRAFT,
    "airport_list": AIRPORT_LIST,
    "airport_weather": AIRPORT_WEATHER,
    "loan": LOAN,
    "account": ACCOUNT,
    "disp": DISP,
    "client": CLIENT,
    "card": CARD,
    "district": DISTRICT,
    "actor_analytics": ACTOR_ANALYTICS,
    "offer_pages": OFFER_PAGES,
}


_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(), "DATE": T.DateType(), "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "TIMESTAMP": T.TimestampType(), "DECIMAL(18,2)": T.DecimalType(18, 2),
}


def fields(ddl: str) -> list[tuple[str, str]]:
    """``(name, type)`` pairs of a declared schema, in order."""
    out = []
    for part in ddl.replace("DECIMAL(18,2)", "DECIMAL(18;2)").split(","):
        name, typ = part.split()
        out.append((name, typ.replace(";", ",")))
    return out


def struct(ddl: str) -> T.StructType:
    """The ``StructType`` of a declared schema."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in fields(ddl)])


def columns(ddl: str) -> list[str]:
    """Column names of a declared schema, in order."""
    return [n for n, _ in fields(ddl)]
