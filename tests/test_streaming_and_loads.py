"""Streaming jobs against their batch results, with files arriving in stages
and out of date order, and restarts between stages; loading jobs rerun and
resumed."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

import oracle
from sparkfolio.plans import flights, ingest, offers, reporting
from sparkfolio.plans.reporting_sql import BUILD_REPORTING_SQL
from sparkfolio.streaming import flights as sflights
from sparkfolio.streaming import offers as soffers
from test_offers import _crawl


def _split(df, folder, parts, key):
    """Write ``df`` as ``parts`` files under ``folder`` and return their paths."""
    staging = folder + "_staging"
    df.repartition(parts, key).write.parquet(staging)
    return sorted(glob.glob(os.path.join(staging, "*.parquet")))


def _deliver(files, table_dir):
    os.makedirs(table_dir, exist_ok=True)
    for path in files:
        shutil.copy(path, os.path.join(table_dir, os.path.basename(path)))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_streams_match_batch_after_restart(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    flight = spark.read.parquet(f"{sf001}/flight.parquet")
    # Later months arrive first, so rows older than rows already seen count.
    files = _split(flight, os.path.join(scratch, "f"), 6, F.col("month"))
    table = os.path.join(src, "flight.parquet")
    roots = {name: os.path.join(scratch, name) for name in ("month", "daily", "load")}

    def run_all():
        return (sflights.stream_delay_by_month(spark, src, roots["month"], max_files_per_trigger=1),
                sflights.stream_daily_reliability(spark, src, roots["daily"], max_files_per_trigger=2),
                sflights.stream_flight_load(spark, src, roots["load"], max_files_per_trigger=1))

    _deliver(files[3:], table)
    run_all()
    _deliver(files[:3], table)
    by_month, daily, load = run_all()
    clean = flights.clean_flights(flight)
    cols = ["month", "flights", "delayed", "delay_rate"]
    assert _rows(by_month, cols) == _rows(flights.delay_by_month(clean), cols)
    assert _rows(daily, ["date", "reliability"]) == _rows(
        reporting.daily_reliability(reporting.reporting_flights(flight)), ["date", "reliability"])
    want = flight.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows_loaded"))
    assert _rows(load, ["year", "month", "rows_loaded"]) == _rows(want, ["year", "month", "rows_loaded"])

    # A restart with nothing new neither loses nor repeats rows.
    again = run_all()
    assert _rows(again[0], cols) == _rows(by_month, cols)
    assert _rows(again[2], ["year", "month", "rows_loaded"]) == _rows(want, ["year", "month", "rows_loaded"])


def test_offer_stream_handles_pages_that_change_the_selection(spark, scratch):
    pages = _crawl(spark)
    src = os.path.join(scratch, "src")
    table = os.path.join(src, "offer_pages.parquet")
    root = os.path.join(scratch, "stream")
    early = pages.where(F.col("page_id").isin(1, 2, 5))
    late = pages.where(F.col("page_id").isin(3, 4, 6, 7))
    _deliver(_split(early, os.path.join(scratch, "a"), 1, F.col("page_id")), table)
    first = soffers.stream_offer_extraction(spark, src, root)
    # Before the later fetch arrives, page 2 has no listing and ends the term.
    assert sorted(r.offer_id for r in first.collect()) == [1001, 1002, 1003]
    _deliver(_split(late, os.path.join(scratch, "b"), 2, F.col("page_id")), table)
    final = soffers.stream_offer_extraction(spark, src, root)
    want = offers.offers_table(pages)
    assert _rows(final, want.columns) == _rows(want, want.columns)


def test_backfill_resumes_without_losing_or_repeating_months(spark, sf001, scratch):
    flight = spark.read.parquet(f"{sf001}/flight.parquet")
    target, log = os.path.join(scratch, "t"), os.path.join(scratch, "log")
    # A first run stops after five months.
    ingest.monthly_flight_backfill(flight, target, log, "2019-01", "2019-06")
    # A month written without its commit is rewritten whole on restart.
    (flight.where((F.col("year") == 2019) & (F.col("month") == 6)).limit(10)
           .write.mode("append").partitionBy("year", "month").parquet(target))
    out = ingest.monthly_flight_backfill(flight, target, log)
    want = (flight.where((F.col("year") * 100 + F.col("month")).between(201901, 202003))
                  .groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows_loaded")))
    assert out.count() == 15
    assert _rows(out.where("rows_loaded > 0"), ["year", "month", "rows_loaded"]) == _rows(
        want, ["year", "month", "rows_loaded"])
    assert spark.read.parquet(target).count() == want.agg(F.sum("rows_loaded")).first()[0]


def test_loads_replace_on_rerun(spark, sf001, scratch):
    flight = spark.read.parquet(f"{sf001}/flight.parquet")
    n = flight.count()
    for _ in range(2):
        stored = ingest.load_flight_table(flight, "test_flight", os.path.join(scratch, "flight"))
        assert stored.count() == n
    tables = {name: spark.read.parquet(f"{sf001}/{name}.parquet")
              for name, _ in ingest.REFERENCE_TABLES}
    for _ in range(2):
        counts = {r.table_name: r.rows for r in
                  ingest.load_reference_tables(tables, os.path.join(scratch, "ref")).collect()}
    assert counts == {name: df.count() for name, df in tables.items()}


def test_build_reporting_is_rerunnable(spark, sf001, scratch):
    flight = spark.read.parquet(f"{sf001}/flight.parquet")
    airports = spark.read.parquet(f"{sf001}/airport_list.parquet")
    loc = os.path.join(scratch, "reporting")
    first = reporting.build_reporting(flight, airports, "test_reporting", loc, min_flights=20)
    second = reporting.build_reporting(flight, airports, "test_reporting", loc, min_flights=20)
    assert _rows(first, ["object", "kind", "rows"]) == _rows(second, ["object", "kind", "rows"])
    ranked = spark.table("test_reporting.top_reliability_routes_ranked")
    assert ranked.count() > 0
    direct = reporting.top_reliability_routes(reporting.route_year_counts(
        reporting.reporting_flights(flight)), airports, min_flights=20)
    cols = ranked.columns
    assert _rows(ranked, cols) == _rows(direct, cols)
    con = oracle.duck(sf001)
    assert oracle.diff(reporting.build_reporting(flight, airports, "test_reporting", loc),
                       con, BUILD_REPORTING_SQL) is None
