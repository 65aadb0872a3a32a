"""Loading landed files: CSV matched by column name, appends, JSON responses and
saved pages.  All values are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from sparkfolio.plans import ingest, offers
from sparkfolio.sources.catalog import append_load
from sparkfolio.sources.schemas import AIRPORT_WEATHER, columns

DDL = "id BIGINT, name STRING, size DOUBLE, seats BIGINT"


def save(folder: str, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_appends_are_whole_and_happen_once(spark, scratch):
    name = "appended_" + os.path.basename(scratch).replace("-", "_")
    first = spark.range(0, 50, 1, 5).select(F.lit(None).cast("long").alias("id"), F.col("id").alias("v"))
    assert append_load(first, name, scratch, "it's 2019") == 50
    before = {row.v: row.id for row in spark.table(name).collect()}
    stop = F.when(F.col("v") == 49, F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.col("v"))
    with pytest.raises(Exception):
        append_load(first.withColumn("v", stop), name, scratch, "2020")
    assert {row.v: row.id for row in spark.table(name).collect()} == before
    assert append_load(first.withColumn("v", F.col("v") + 50), name, scratch, "2020") == 50
    assert append_load(first, name, scratch, "2020") == append_load(first, name, scratch, "it's 2019") == 0
    rows = spark.table(name).collect()
    assert sorted(row.v for row in rows) == list(range(100))
    assert len({row.id for row in rows} - {None}) == 100
    assert {row.v: row.id for row in rows if row.v < 50} == before


def test_deliveries_are_logged(spark, scratch):
    save(scratch, "in/2019/a.csv", ",YEAR,TAIL_NUM\n0,2019,N1\n1,2019,N1\n")
    save(scratch, "in/2020/a.csv", "TAIL_NUM,YEAR\nN2,2020\n")
    name = "delivered_" + os.path.basename(scratch).replace("-", "_")
    entries = ingest.append_flight_deliveries(
        spark, [(year, f"{scratch}/in/{year}") for year in (2019, 2020, 2020)], name, f"{scratch}/table")
    assert sorted(map(tuple, entries.collect())) == [(1, 2019, 2, 2, 2, 2), (2, 2020, 1, 1, 3, 3), (3, 2020, 1, 0, 3, 3)]


def test_weather_responses_may_lack_fields(spark, scratch):
    save(scratch, "01.json", json.dumps([{"station": "S1", "date": "2019-01-01T00:00:00", "tmax": 50, "awnd": 1.5},
                                         {"name": " A, \"B\" ", "station": "S1"}]))
    save(scratch, "02.json", json.dumps([{"snow": 0.1, "station": "S2"}] * 2, indent=1))
    save(scratch, "03.json", "[]")
    rows = ingest.load_weather_responses(spark, scratch)
    assert rows.columns == columns(AIRPORT_WEATHER)[1:]
    assert sorted((r.station, r.name, r.date, r.tmax, r.awnd, r.snow) for r in rows.fillna("").collect()) == [
        ("S1", "", "2019-01-01T00:00:00", 50.0, 1.5, None), ("S1", ' A, "B" ', "", None, None, None),
        ("S2", "", "", None, None, 0.1), ("S2", "", "", None, None, 0.1)]


def test_backfill_names_changed_months_and_reloads_them_on_request(spark, scratch, caplog):
    rows = [(1, 2019, 1), (2, 2019, 1), (3, 2019, 2)]
    flight = spark.createDataFrame(rows, "id long, year long, month long")
    late = flight.union(spark.createDataFrame([(4, 2019, 2)], flight.schema)).where("id <> 1 AND id <> 2")

    def run(source, **options):
        caplog.clear()
        out = ingest.monthly_flight_backfill(source, f"{scratch}/t", f"{scratch}/log", "2019-01", "2019-04", **options)
        return {r.month: r.rows_loaded for r in out.collect()}, [record.getMessage()[:7] for record in caplog.records]

    assert run(flight) == run(flight.repartition(3)) == ({1: 2, 2: 1, 3: 0}, [])
    assert run(late) == ({1: 2, 2: 1, 3: 0}, ["2019-01", "2019-02"])
    assert run(late, reload=[(2019, 1), (2019, 2)])[0] == {1: 0, 2: 2, 3: 0}
    assert run(late) == ({1: 0, 2: 2, 3: 0}, [])
