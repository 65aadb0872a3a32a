"""Refreshing the published reporting layer after its source changed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sparkfolio.plans import reporting


def _layer(spark, database):
    return {name: sorted(map(str, spark.table(f"{database}.{name}").select(
        *sorted(spark.table(f"{database}.{name}").columns)).collect())) for name, _ in reporting.REPORTING_OBJECTS}


def _states(months):
    return {(row.year, row.month): row.state for row in months.collect()}


def test_refresh_equals_a_full_build_and_computes_changed_months_only(spark, sf0001, scratch):
    flight = spark.read.parquet(f"{sf0001}/flight.parquet")
    airports = spark.read.parquet(f"{sf0001}/airport_list.parquet")
    january, may = (F.col("year") == 2019) & (F.col("month") == 1), (F.col("year") == 2019) & (F.col("month") == 5)
    # The first state has a month that is withdrawn later, lacks January and holds other delays in May.
    withdrawn = flight.where(may).withColumn("year", F.lit(2018).cast("bigint"))
    first = (flight.where(~january).unionByName(withdrawn)
             .withColumn("dep_delay_new", F.when(may, 99.0).otherwise(F.col("dep_delay_new"))))
    # All flights of a month can be cancelled.
    final = flight.withColumn("cancelled", F.when((F.col("year") == 2020) & (F.col("month") == 2), 1.0)
                              .otherwise(F.col("cancelled")))
    refreshed = "test_refreshed", os.path.join(scratch, "refreshed")
    reporting.build_reporting(first, airports, *refreshed, min_flights=5)
    months = reporting.refresh_reporting(final, airports, *refreshed, min_flights=5)
    states = _states(months)
    assert {month: state for month, state in states.items() if state != "unchanged"} == {
        (2019, 1): "new", (2019, 5): "changed", (2020, 2): "changed"}
    assert len(states) == flight.select("year", "month").distinct().count()
    amounts = {(r.year, r.month): (r.flights_amount, r.delays) for r in months.collect()}
    assert amounts[2020, 2] == (0, 0)
    assert sum(n for n, _ in amounts.values()) == final.where("cancelled = 0").count()

    reporting.build_reporting(final, airports, "test_built", os.path.join(scratch, "built"), min_flights=5)
    want = _layer(spark, "test_built")
    assert want["top_reliability_routes_ranked"] and _layer(spark, "test_refreshed") == want

    # Only the folders of the changed months are new.
    written = [sorted(os.path.join(year, month) for year in os.listdir(root) if "=" in year
                      for month in os.listdir(os.path.join(root, year)) if "=" in month)
               for root in (entry.path for entry in os.scandir(os.path.join(refreshed[1], "reporting_flights")))]
    assert ["year=2019/month=1", "year=2019/month=5"] in written and len(written) == 2

    assert set(_states(reporting.refresh_reporting(final, airports, *refreshed, min_flights=5)).values()) == {"unchanged"}
    assert _layer(spark, "test_refreshed") == want

    # A catalog that has lost its entries gets them back from the stored months.
    for name in reporting.MONTHLY_TABLES:
        spark.sql(f"DROP TABLE test_refreshed.{name}")
    reporting.refresh_reporting(final, airports, *refreshed, min_flights=5)
    assert _layer(spark, "test_refreshed") == want


def test_refresh_sees_a_value_that_moved_to_another_column(spark, sf0001, scratch):
    flight = spark.read.parquet(f"{sf0001}/flight.parquet").limit(1)
    airports = spark.read.parquet(f"{sf0001}/airport_list.parquet")
    nothing = F.lit(None).cast("double")
    first = flight.withColumn("weather_delay", F.lit(7.0)).withColumn("nas_delay", nothing)
    second = flight.withColumn("weather_delay", nothing).withColumn("nas_delay", F.lit(7.0))
    layer = "test_moved", os.path.join(scratch, "moved")
    reporting.build_reporting(first, airports, *layer)
    assert set(_states(reporting.refresh_reporting(second, airports, *layer)).values()) == {"changed"}
