"""Flight reporting layer.

Keeps every year and distance.  A flight counts as delayed when it left late
at all, and ``reliability`` is the whole-number percentage of delayed flights
(lower is better), rounded half away from zero with integer arithmetic.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkfolio.functions.dates import date_from_parts
from sparkfolio.functions.numeric import percent_half_up
from sparkfolio.operators.ranking import dense_rank_of
from sparkfolio.plans.ingest import committed_months, month_fingerprints
from sparkfolio.session import run_id, source_tag, unsorted_writes, work_dir
from sparkfolio.sources import schemas
from sparkfolio.sources.catalog import create_namespace, drop_entry, point_partitions, publish_view, replace_table
from sparkfolio.sources.tables import read_table

FLIGHT_COLUMNS = schemas.columns(schemas.FLIGHT)


def reporting_flights(flight: DataFrame, threshold: float = 0) -> DataFrame:
    """Every non-cancelled flight, columns unchanged, with ``is_delayed`` = 1
    when ``dep_delay_new`` exceeds ``threshold`` (NULL or NaN gives 0)."""
    d = F.col("dep_delay_new")
    late = F.when(~F.isnan(d) & (d > F.lit(float(threshold))), 1).otherwise(0).cast("int")
    return (flight.select(*FLIGHT_COLUMNS).where(F.col("cancelled") == F.lit(0.0))
                  .withColumn("is_delayed", late))


def route_year_counts(flights: DataFrame) -> DataFrame:
    """Flights (``cnt``) and delayed flights (``delays``) per year and directed
    route."""
    return (flights.groupBy("year", "origin_airport_id", "dest_airport_id")
                   .agg(F.count(F.lit(1)).alias("cnt"),
                        F.coalesce(F.sum("is_delayed"), F.lit(0)).cast("bigint").alias("delays")))


def reliable_routes(counts: DataFrame, airport_list: DataFrame,
                    min_flights: int = 10_000) -> DataFrame:
    """Routes with at least ``min_flights`` flights in a year, named by both
    airports (inner joins: unlisted airports drop the route, an airport listed
    twice gives a row per listing), with their ``reliability``."""
    busy = counts.where(F.col("cnt") >= F.lit(min_flights))
    origin = airport_list.select(F.col("origin_airport_id").alias("_o"),
                                 F.col("display_airport_name").alias("origin_airport_name"))
    dest = airport_list.select(F.col("origin_airport_id").alias("_d"),
                               F.col("display_airport_name").alias("dest_airport_name"))
    named = (busy.join(origin, busy["origin_airport_id"] == origin["_o"])
                 .join(dest, busy["dest_airport_id"] == dest["_d"]))
    return named.select("origin_airport_id", "origin_airport_name", "dest_airport_id",
                        "dest_airport_name", "year", "cnt",
                        percent_half_up("delays", "cnt").alias("reliability"))


def rank_reliability(routes: DataFrame) -> DataFrame:
    """Add ``nb``, the dense rank of ``reliability`` ascending over all rows.
    Ranks are computed on the distinct reliabilities (at most 101 values)."""
    return dense_rank_of(routes, "reliability", "nb").select(*routes.columns, "nb")


def top_reliability_routes(counts: DataFrame, airport_list: DataFrame,
                           min_flights: int = 10_000) -> DataFrame:
    """Busy routes per year with airport names, reliability and its dense rank."""
    return rank_reliability(reliable_routes(counts, airport_list, min_flights))


def year_to_year(flights: DataFrame) -> DataFrame:
    """Flights and reliability per year and month."""
    return (flights.groupBy("year", "month")
                   .agg(F.count(F.lit(1)).alias("flights_amount"), F.sum("is_delayed").alias("_d"))
                   .select("year", "month", "flights_amount",
                           percent_half_up("_d", "flights_amount").alias("reliability")))


def day_to_day(flights: DataFrame) -> DataFrame:
    """Flights per year and day of the week."""
    return flights.groupBy("year", "day_of_week").agg(F.count(F.lit(1)).alias("flights_amount"))


def daily_reliability(flights: DataFrame) -> DataFrame:
    """Reliability per calendar date; rows whose parts make no date are
    dropped."""
    days = flights.groupBy("year", "month", "day_of_month").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("is_delayed").alias("_d"))
    return (days.select(date_from_parts("year", "month", "day_of_month").alias("date"),
                        percent_half_up("_d", "_n").alias("reliability"))
                .where(F.col("date").isNotNull()))


def reliability_trend(counts: DataFrame, min_flights: int = 10_000) -> DataFrame:
    """Change in a route's delay percentage from one year to the next, for
    routes with at least ``min_flights`` flights in the earlier year."""
    rated = counts.withColumn("reliability", percent_half_up("delays", "cnt").cast("bigint"))
    route = ["origin_airport_id", "dest_airport_id"]
    earlier = (rated.where(F.col("cnt") >= min_flights)
               .select(*route, (F.col("year") + 1).alias("year"), F.col("cnt").alias("previous_cnt"),
                       F.col("reliability").alias("previous_reliability")))
    return rated.join(earlier, [*route, "year"]).select(
        *route, "year", "previous_cnt", "cnt", "previous_reliability", "reliability",
        (F.col("reliability") - F.col("previous_reliability")).alias("change"))


# Published objects of the reporting layer: name and kind.
REPORTING_OBJECTS = (
    ("reporting_flights", "table"),
    ("route_year_counts", "table"),
    ("top_reliability_routes", "table"),
    ("top_reliability_routes_ranked", "view"),
    ("year_to_year", "view"),
    ("day_to_day", "view"),
    ("daily_reliability", "view"),
)


# Tables stored month by month.  The others are derived from the two small ones.
MONTHLY_TABLES = ("reporting_flights", "route_month_counts", "day_counts")


def month_counts(flights: DataFrame) -> dict[str, DataFrame]:
    """Flights (``cnt``) and delayed flights (``delays``) of each month, by directed
    route and by day: all that the layer's summaries need."""
    counted = [F.count(F.lit(1)).alias("cnt"), F.sum("is_delayed").alias("delays")]
    return {"route_month_counts": flights.groupBy("year", "month", "origin_airport_id", "dest_airport_id").agg(*counted),
            "day_counts": flights.groupBy("year", "month", "day_of_month", "day_of_week").agg(*counted)}


def build_reporting(flight: DataFrame, airport_list: DataFrame, database: str,
                    location: str, min_flights: int = 10_000) -> DataFrame:
    """Publish the reporting layer in ``database`` (stored under ``location``)
    and return one row per object with its kind and row count.  A rerun computes
    and replaces every object; ``refresh_reporting`` does less.
    """
    spark = flight.sparkSession
    _publish(flight, airport_list, database, location, min_flights, rebuild=True)
    rows = [(name, kind, spark.table(f"`{database}`.`{name}`").count()) for name, kind in REPORTING_OBJECTS]
    return spark.createDataFrame(rows, "object string, kind string, rows bigint")


def refresh_reporting(flight: DataFrame, airport_list: DataFrame, database: str,
                      location: str, min_flights: int = 10_000) -> DataFrame:
    """Bring the layer that ``build_reporting`` published up to date with ``flight``.

    Only months whose rows differ from those last published are computed again.
    Returns, per month of ``flight``, its ``state`` ('new', 'changed' or 'unchanged')
    and its flights and delayed flights in the layer.
    """
    months = _publish(flight, airport_list, database, location, min_flights, rebuild=False)
    return flight.sparkSession.createDataFrame(
        months, "year bigint, month bigint, state string, flights_amount bigint, delays bigint")


def _publish(flight: DataFrame, airport_list: DataFrame, database: str, location: str,
             min_flights: int, rebuild: bool) -> list[tuple]:
    """Store the months that are new or changed (all, for a rebuild), then derive the rest.

    Months go to new folders, which the catalog gets once they are complete.  The log
    of published months is written last, so what a stopped run left undone is done by
    the next one.  The driver holds a few numbers per month.
    """
    spark = flight.sparkSession
    create_namespace(spark, database, location)
    source, log_path, version = flight.select(*FLIGHT_COLUMNS), f"{location}/_months", run_id()
    published = committed_months(spark, log_path, ["rows", "hashes", "version", "flights_amount", "delays"])
    prints = {(row["year"], row["month"]): (row["rows"], row["hashes"]) for row in month_fingerprints(source).collect()}
    states = {month: "new" if rebuild or not published.get(month, (0,))[0]
              else "unchanged" if published[month][:2] == found else "changed" for month, found in prints.items()}
    redo = [month for month, state in states.items() if state != "unchanged"]
    amounts = _store_months(source, redo, location, version) if redo else {}
    moved = {month: (*prints[month], version, *amounts.get(month, (0, 0))) for month in redo}
    moved |= {month: (0, None, version, 0, 0) for month, entry in published.items() if entry[0] and month not in prints}
    current = published | moved

    for table in MONTHLY_TABLES:
        name = f"{database}.{table}"
        if rebuild:
            drop_entry(spark, name)
        months = moved if spark.catalog.tableExists(name) else current
        folders = {(year, month): f"{location}/{table}/v={entry[2]}/year={year}/month={month}" if entry[3] else None
                   for (year, month), entry in months.items()}
        point_partitions(spark, name, _monthly_schema(source, table), ["year", "month"], folders, f"{location}/{table}")
    _derive(spark, airport_list, database, location, min_flights)

    if moved:
        entries = [(*month, *entry) for month, entry in moved.items()]
        (spark.createDataFrame(entries, "year bigint, month bigint, rows bigint, hashes decimal(38,0), version string, "
                                        "flights_amount bigint, delays bigint")
              .withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(log_path))
    return [(*month, state, *current[month][3:]) for month, state in states.items()]


def _monthly_schema(source: DataFrame, table: str) -> StructType:
    flights = reporting_flights(source)
    return flights.schema if table == "reporting_flights" else month_counts(flights)[table].schema


def _store_months(source: DataFrame, months: list[tuple[int, int]], location: str,
                  version: str) -> dict[tuple[int, int], tuple[int, int]]:
    """Write the flights and counts of ``months``; return each one's flights and delays."""
    spark = source.sparkSession
    by_year: dict[int, list[int]] = {}
    for year, month in months:
        by_year.setdefault(year, []).append(month)
    # Plain comparisons of the stored columns, which the Parquet reader can use.
    chosen = reduce(or_, [(F.col("year") == year) & F.col("month").isin(some) for year, some in by_year.items()])

    def store(rows: DataFrame, table: str) -> DataFrame:
        folder = f"{location}/{table}/v={version}"
        with unsorted_writes(spark):
            rows.write.partitionBy("year", "month").parquet(folder)
        return spark.read.schema(rows.schema).parquet(folder)

    flights = store(reporting_flights(source.where(chosen)), "reporting_flights")
    counts = {table: store(rows, table) for table, rows in month_counts(flights).items()}
    totals = counts["day_counts"].groupBy("year", "month").agg(F.sum("cnt").alias("cnt"), F.sum("delays").alias("delays"))
    return {(row["year"], row["month"]): (row["cnt"], row["delays"]) for row in totals.collect()}


def _derive(spark: SparkSession, airport_list: DataFrame, database: str, location: str, min_flights: int) -> None:
    """Publish the route tables and the comparison views from the stored counts."""
    def q(name: str) -> str:
        return f"`{database}`.`{name}`"

    counts = (spark.table(q("route_month_counts")).groupBy("year", "origin_airport_id", "dest_airport_id")
              .agg(F.sum("cnt").alias("cnt"), F.sum("delays").alias("delays")))
    counts = replace_table(counts, f"{database}.route_year_counts", f"{location}/route_year_counts")
    replace_table(reliable_routes(counts, airport_list, min_flights),
                  f"{database}.top_reliability_routes", f"{location}/top_reliability_routes")
    # The rank is computed over the distinct reliabilities only (at most 101
    # values) and joined back, so no window sees the route rows.
    publish_view(spark, f"{database}.top_reliability_routes_ranked",
                 f"SELECT t.origin_airport_id, t.origin_airport_name, t.dest_airport_id, "
                 f"t.dest_airport_name, t.year, t.cnt, t.reliability, r.nb "
                 f"FROM {q('top_reliability_routes')} t JOIN (SELECT reliability, "
                 f"DENSE_RANK() OVER (ORDER BY reliability) AS nb FROM (SELECT DISTINCT "
                 f"reliability FROM {q('top_reliability_routes')})) r "
                 f"ON t.reliability = r.reliability")
    days = q("day_counts")
    reliability = "(200 * SUM(delays) + SUM(cnt)) DIV (2 * SUM(cnt)) AS reliability"
    publish_view(spark, f"{database}.year_to_year",
                 f"SELECT year, month, SUM(cnt) AS flights_amount, {reliability} FROM {days} GROUP BY year, month")
    publish_view(spark, f"{database}.day_to_day",
                 f"SELECT year, day_of_week, SUM(cnt) AS flights_amount FROM {days} GROUP BY year, day_of_week")
    publish_view(spark, f"{database}.daily_reliability",
                 f"SELECT date, {reliability} FROM (SELECT try_to_date(format_string('%04d-%02d-%02d', "
                 f"CAST(year AS INT), CAST(month AS INT), CAST(day_of_month AS INT)), 'yyyy-MM-dd') AS date, "
                 f"cnt, delays FROM {days}) WHERE date IS NOT NULL GROUP BY date")


def _reporting(spark: SparkSession, folder: str) -> DataFrame:
    return reporting_flights(read_table(spark, folder, "flight"))


def run_reporting_flights(spark: SparkSession, folder: str) -> DataFrame:
    return _reporting(spark, folder)


def run_route_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    return route_year_counts(_reporting(spark, folder))


def run_reliability_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reliability_trend(route_year_counts(_reporting(spark, folder)))


def run_top_reliability_routes(spark: SparkSession, folder: str) -> DataFrame:
    return top_reliability_routes(route_year_counts(_reporting(spark, folder)),
                                  read_table(spark, folder, "airport_list"))


def run_year_to_year(spark: SparkSession, folder: str) -> DataFrame:
    return year_to_year(_reporting(spark, folder))


def run_day_to_day(spark: SparkSession, folder: str) -> DataFrame:
    return day_to_day(_reporting(spark, folder))


def run_daily_reliability(spark: SparkSession, folder: str) -> DataFrame:
    return daily_reliability(_reporting(spark, folder))


def run_build_reporting(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the reporting layer for the tables of ``folder`` in the
    ``reporting`` database, stored under the shared working folder."""
    location = work_dir(spark, "reporting", source_tag(folder))
    return build_reporting(read_table(spark, folder, "flight"),
                           read_table(spark, folder, "airport_list"), "reporting", location)
