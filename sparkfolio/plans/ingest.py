"""Loading landed flight data into conformed tables.

Landed extracts are fitted to their declared schemas (``conform``: declared
types, NaN as NULL, text unchanged) and written as Parquet tables.  The
flight table is partitioned by year and month, so month-level reads and
rewrites touch only their own folders.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.functions.dates import month_series
from sparkfolio.plans.flights import airport_dimension
from sparkfolio.session import source_tag, unsorted_writes, work_dir
from sparkfolio.sources import schemas
from sparkfolio.sources.catalog import append_load, replace_table
from sparkfolio.sources.files import read_json_records, read_landed_csv
from sparkfolio.sources.tables import conform, read_table

log = logging.getLogger(__name__)

FLIGHT_COLUMNS = schemas.columns(schemas.FLIGHT)


def _ym(year_col: str = "year", month_col: str = "month"):
    return F.col(year_col) * 100 + F.col(month_col)


def _ym_value(text: str) -> int:
    y, m = (int(p) for p in text.split("-"))
    return y * 100 + m


def select_landed_flights(flight: DataFrame, dimension: DataFrame, start: str = "2019-01",
                          stop: str = "2020-04", probe: str = "2019-02") -> DataFrame:
    """Flights of the study: departures from dimension airports in months
    ``[start, stop)``, from airports with at least one departure in the
    ``probe`` month.  Rows are returned unchanged, copies included.

    The eligible airports are a list bounded by the number of airports, so
    the final semi-join never shuffles the flights by a hot origin.
    """
    py, pm = (int(p) for p in probe.split("-"))
    probed = (flight.where((F.col("year") == py) & (F.col("month") == pm))
                    .select("origin_airport_id").distinct())
    eligible = (dimension.select("origin_airport_id").distinct()
                         .join(probed, "origin_airport_id", "left_semi"))
    in_range = flight.where((_ym() >= _ym_value(start)) & (_ym() < _ym_value(stop)))
    return in_range.join(eligible, "origin_airport_id", "left_semi").select(*FLIGHT_COLUMNS)


def _count_check(written: DataFrame, expected: int, what: str) -> None:
    got = written.count()
    if got != expected:
        raise RuntimeError(f"{what}: wrote {expected} rows but read back {got}")


def load_flight_table(flight: DataFrame, name: str, path: str) -> DataFrame:
    """Write the conformed flight rows as table ``name`` at ``path``,
    partitioned by year and month, replacing an earlier load; check the row
    count read back and return the stored rows in declared column order."""
    rows = conform(flight, schemas.FLIGHT)
    expected = rows.count()
    stored = replace_table(rows, name, path, partition_by=["year", "month"])
    _count_check(stored, expected, name)
    return stored.select(*FLIGHT_COLUMNS)


def load_landed_flights(spark: SparkSession, landed: str, name: str, path: str, load: str = "all") -> int:
    """Append the landed CSV files under ``landed`` to flight table ``name`` as one
    load, and return the rows it added: none if it was added before.  A load that
    differs from its files in row count stops the job."""
    return _append_landed(spark, landed, name, path, load)[1]


def _append_landed(spark: SparkSession, landed: str, name: str, path: str, load: str) -> tuple[int, int]:
    """The rows in the landed files, and how many of them the load added."""
    rows = read_landed_csv(spark, landed, schemas.FLIGHT)
    added, in_files = append_load(rows, name, path, load), rows.count()
    if added not in (0, in_files):
        raise RuntimeError(f"{name}: load {load} has {added} rows, its files have {in_files}")
    return in_files, added


def append_flight_deliveries(spark: SparkSession, deliveries: Sequence[tuple[int, str]], name: str,
                             path: str) -> DataFrame:
    """Append deliveries, given as year and folder, to flight table ``name`` in this
    order.  A year that is there already adds nothing.  Returns a row per delivery:
    ``load_no``, ``year``, ``rows_landed``, ``rows_added``, and the table's rows and
    distinct ids afterwards."""
    entries = []
    for number, (year, landed) in enumerate(deliveries, start=1):
        in_files, added = _append_landed(spark, landed, name, path, str(year))
        rows, ids = spark.table(name).agg(F.count(F.lit(1)), F.count_distinct("id")).first()
        entries.append((number, year, in_files, added, rows, ids))
        log.info("load %d (%d): %d of %d rows added", number, year, added, in_files)
    return spark.createDataFrame(entries, "load_no int, year bigint, rows_landed bigint, rows_added bigint, "
                                          "table_rows bigint, table_ids bigint")


def load_weather_responses(spark: SparkSession, landed: str) -> DataFrame:
    """The records of all monthly weather responses under ``landed``, as one extract."""
    return read_json_records(spark, landed, schemas.AIRPORT_WEATHER.removeprefix("id BIGINT, "))


def committed_months(spark: SparkSession, log_path: str,
                     fields: Sequence[str] = ("rows", "hashes")) -> dict[tuple[int, int], tuple]:
    """What each month was last committed with: its fingerprint, or the ``fields`` given."""
    try:
        entries = spark.read.parquet(log_path)
    except AnalysisException:
        return {}
    latest = entries.groupBy("year", "month").agg(F.max_by(F.struct(*fields), "committed_at").alias("last"))
    return {(row["year"], row["month"]): tuple(row["last"]) for row in latest.collect()}


def month_fingerprints(flight: DataFrame) -> DataFrame:
    """Per month the number of ``rows`` and the sum of their ``hashes``: equal for
    equal rows in any order, and almost surely different for any others."""
    # A hash passes over NULLs, so it also takes in where they are.
    nulls = F.array(*[F.isnull(name) for name in flight.columns])
    hashes = F.sum(F.xxhash64(*flight.columns, nulls).cast("decimal(20,0)")).cast("decimal(38,0)")
    return flight.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"), hashes.alias("hashes"))


def monthly_flight_backfill(flight: DataFrame, target: str, log_path: str, start: str = "2019-01",
                            stop: str = "2020-04", reload: Sequence[tuple[int, int]] = ()) -> DataFrame:
    """Load the months of a range into a table partitioned by year and month.

    All months without a commit are written in one pass over the flights, each to
    its own folder, and then recorded in the commit log at ``log_path`` with a
    fingerprint of their rows.  A restarted run skips committed months and writes
    the others again from scratch, so no month is ever partly or twice present.

    A committed month whose source has changed since is named in the log output and
    left as it is, unless ``reload`` lists it as (year, month).  Returns, per month
    of the range, the rows stored for it.
    """
    spark = flight.sparkSession
    months = month_series(start, stop)
    done = committed_months(spark, log_path)
    rows = conform(flight, schemas.FLIGHT).where((_ym() >= _ym_value(start)) & (_ym() < _ym_value(stop)))
    prints = {(row["year"], row["month"]): (row["rows"], row["hashes"]) for row in month_fingerprints(rows).collect()}
    nothing = (0, None)
    for year, month in months:
        if (year, month) in done and done[year, month] != prints.get((year, month), nothing):
            log.warning("%04d-%02d was committed with %d rows; its source now has %d, or others", year, month,
                        done[year, month][0], prints.get((year, month), nothing)[0])
    new = [month for month in months if month not in done]
    if new:
        with unsorted_writes(spark):
            (rows.where(_ym().isin([year * 100 + month for year, month in new]))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("year", "month").parquet(target))
    again = [month for month in months if month in done and month in set(reload)]
    for year, month in again:
        (rows.where((F.col("year") == year) & (F.col("month") == month)).drop("year", "month")
             .write.mode("overwrite").parquet(f"{target}/year={year}/month={month}"))
    if new or again:
        entries = [(*month, *prints.get(month, nothing)) for month in [*new, *again]]
        (spark.createDataFrame(entries, "year bigint, month bigint, rows bigint, hashes decimal(38,0)")
              .withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(log_path))
    grid = spark.createDataFrame(months, "year bigint, month bigint")
    try:
        stored = (spark.read.parquet(target).groupBy("year", "month")
                       .agg(F.count(F.lit(1)).alias("rows_loaded")))
    except AnalysisException:
        stored = spark.createDataFrame([], "year bigint, month bigint, rows_loaded bigint")
    return (grid.join(stored, ["year", "month"], "left")
                .select("year", "month",
                        F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded")))


# Reference extracts and their declared schemas.
REFERENCE_TABLES = (("aircraft", schemas.AIRCRAFT), ("airport_list", schemas.AIRPORT_LIST),
                    ("airport_weather", schemas.AIRPORT_WEATHER))


def load_reference_tables(tables: dict[str, DataFrame], location: str) -> DataFrame:
    """Write each reference extract, conformed, as a table under ``location``,
    replacing earlier loads; check the row counts read back and return one
    row per table with its stored row count."""
    spark = next(iter(tables.values())).sparkSession
    out = []
    for name, ddl in REFERENCE_TABLES:
        rows = conform(tables[name], ddl)
        expected = rows.count()
        stored = replace_table(rows, name, f"{location}/{name}")
        _count_check(stored, expected, name)
        out.append((name, expected))
    return spark.createDataFrame(out, "table_name string, rows bigint")


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------

def run_airport_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the airport dimension and store it as the table airport_dimension."""
    dim = airport_dimension(read_table(spark, folder, "flight"), read_table(spark, folder, "airport_list"))
    return replace_table(dim, "airport_dimension",
                         work_dir(spark, "airport_dimension", source_tag(folder)))


def run_select_landed_flights(spark: SparkSession, folder: str) -> DataFrame:
    flight = read_table(spark, folder, "flight")
    dim = airport_dimension(flight, read_table(spark, folder, "airport_list"))
    return select_landed_flights(flight, dim)


def run_load_flight_table(spark: SparkSession, folder: str) -> DataFrame:
    return load_flight_table(read_table(spark, folder, "flight"), "flight",
                             work_dir(spark, "tables", source_tag(folder), "flight"))


def run_monthly_flight_backfill(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "backfill", source_tag(folder))
    return monthly_flight_backfill(read_table(spark, folder, "flight"),
                                   f"{root}/flight", f"{root}/_month_commits")


def run_load_reference_tables(spark: SparkSession, folder: str) -> DataFrame:
    tables = {name: read_table(spark, folder, name) for name, _ in REFERENCE_TABLES}
    return load_reference_tables(tables, work_dir(spark, "tables", source_tag(folder)))
