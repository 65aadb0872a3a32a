"""Partitioned tables are written without sorting each task's rows in memory first."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from sparkfolio.plans import ingest, reporting
from sparkfolio.sources.schemas import AIRPORT_LIST, FLIGHT, struct
from sparkfolio.streaming import flights as stream_flights

KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture()
def flight(spark):
    fields = struct(FLIGHT)
    values = {"day_of_month": 1, "day_of_week": 2, "origin_airport_id": 1, "dest_airport_id": 2, "cancelled": 0.0, "year": 2019}
    rows = [tuple((values | {"id": number, "month": number % 3 + 1}).get(name) for name in fields.names) for number in range(9)]
    return spark.createDataFrame(rows, fields)


@pytest.fixture()
def open_files(spark, monkeypatch):
    """How many files a task might keep open in each write of a partitioned table."""
    seen, by, write = [], DataFrameWriter.partitionBy, DataFrameWriter.parquet

    def partition_by(writer, *columns):
        writer.partitioned = bool(columns)
        return by(writer, *columns)

    def parquet(writer, *args, **options):
        if getattr(writer, "partitioned", False):
            seen.append(int(spark.conf.get(KEY)))
        return write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return seen


def test_flight_table(spark, scratch, flight, open_files):
    assert ingest.load_flight_table(flight, "unsorted_flight", scratch).count() == 9
    assert open_files and min(open_files) > 0 and spark.conf.get(KEY) == "0"


def test_reporting_build(spark, scratch, flight, open_files):
    airports = spark.createDataFrame([], struct(AIRPORT_LIST))
    found = reporting.build_reporting(flight, airports, "unsorted_build", scratch)
    assert {row.object: row.rows for row in found.collect()}["reporting_flights"] == 9
    assert open_files and max(open_files) > 0 and open_files[0] > 0


def test_reporting_refresh(spark, scratch, flight, open_files):
    airports = spark.createDataFrame([], struct(AIRPORT_LIST))
    reporting.build_reporting(flight.where("month < 3"), airports, "unsorted_refresh", scratch)
    open_files.clear()
    found = reporting.refresh_reporting(flight, airports, "unsorted_refresh", scratch)
    assert {row.month: row.state for row in found.collect()} == {1: "unchanged", 2: "unchanged", 3: "new"}
    assert open_files and open_files[0] > 0


def test_backfill(scratch, flight, open_files):
    found = ingest.monthly_flight_backfill(flight, f"{scratch}/flight", f"{scratch}/log", "2019-01", "2019-04")
    assert {row.month: row.rows_loaded for row in found.collect()} == {1: 3, 2: 3, 3: 3}
    assert open_files and min(open_files) > 0


def test_stream(spark, scratch, flight, monkeypatch):
    seen, run = [], stream_flights._run_to_end
    monkeypatch.setattr(stream_flights, "_run_to_end", lambda query: (seen.append(int(spark.conf.get(KEY))), run(query)))
    flight.write.parquet(f"{scratch}/in/flight.parquet")
    found = stream_flights.stream_flight_load(spark, f"{scratch}/in", f"{scratch}/out")
    assert {row.month: row.rows_loaded for row in found.collect()} == {1: 3, 2: 3, 3: 3}
    assert min(seen) > 0
