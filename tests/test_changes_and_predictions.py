"""Chains of late flights, changes between offer snapshots, and learned probabilities."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkfolio.operators import category_model
from sparkfolio.operators.category_model import outcome_probability
from sparkfolio.plans import flights, loans, offers

FLIGHT = ("id bigint, tail_num string, year bigint, month bigint, day_of_month bigint, crs_dep_time bigint, "
          "origin_airport_id bigint, dest_airport_id bigint, arr_delay_new double, dep_delay_new double")


def test_longest_chains_of_late_flights(spark):
    nan = float("nan")
    rows = [  # id, aircraft, day, departure, from, to, arrival delay, departure delay
        (1, "A", 1, 600, 10, 20, 30.0, 0.0), (2, "A", 1, 800, 20, 30, 20.0, 16.0), (3, "A", 1, 900, 30, 40, 15.0, 40.0),
        (4, "A", 1, 1000, 40, 50, 60.0, 90.0),  # the one before arrived 15 minutes late only
        (5, "A", 1, 1100, 50, 60, 60.0, 90.0), (6, "A", 1, 1200, 60, 70, None, 16.0), (7, "A", 1, 1300, 70, 80, 9.0, 99.0),
        (8, "B", 1, 600, 10, 20, nan, 0.0), (9, "B", 1, 700, 20, 30, 99.0, 99.0), (10, "B", 1, 800, 31, 40, 99.0, 99.0),
        (11, "B", 2, 100, 40, 50, 99.0, 99.0), (12, "B", 2, 100, 50, 60, 99.0, nan),
        (13, "A", 1, 600, 10, 20, 30.0, 0.0), (14, None, 1, 600, 10, 20, 30.0, 0.0)]
    df = spark.createDataFrame([(i, tail, 2019, 1, *rest) for i, tail, *rest in rows], FLIGHT)
    found = flights.knock_on_delay_chains(flights.aircraft_flights(df))
    assert sorted(map(tuple, found.collect())) == [("A", 2019, 1, 1, 1, 3, 2), ("A", 2019, 1, 1, 4, 6, 2)]


def test_changes_between_offer_snapshots(spark):
    schema = "job string, name string, company string, location string, salary_low bigint, salary_high bigint"
    earlier = spark.createDataFrame([("a", "x", None, "p", 5, 9), ("a", "x", None, "p", 4, 8), ("a", "y", "c", "p", 5, 9),
                                     ("a", "z", "c", "p", 5, 9), ("b", "n", "c", "p", None, None)], schema)
    later = spark.createDataFrame([("a", "x", None, "p", 4, 9), ("a", "y", "c", "p", 5, 10), ("a", "w", "c", "p", 1, 2),
                                   ("b", "n", "c", "p", None, None)], schema)
    found = {row.name: tuple(row)[4:] for row in offers.offer_changes(earlier, later).collect()}
    assert found == {"x": (4, 9, 4, 9, "unchanged"), "y": (5, 9, 5, 10, "repriced"), "z": (5, 9, None, None, "gone"),
                     "w": (None, None, 1, 2, "new"), "n": (None, None, None, None, "unchanged")}


def _learn(known, asked):
    found = outcome_probability(known, asked, {"kind": F.col("kind"), "empty": F.col("empty")}, F.col("y"), "id", "p")
    return {row.id: row.p for row in found.collect()}


def test_probabilities_follow_the_category_and_cover_unseen_values(spark):
    schema = "id bigint, kind string, empty string, y int"
    known = spark.createDataFrame([(i, "abc"[i % 3], None, int(i % 3 == 0)) for i in range(300)], schema)
    asked = spark.createDataFrame([(1, "a", None, None), (2, "b", None, None), (3, None, "new", None), (4, "new", None, None)], schema)
    p = _learn(known, asked)
    assert p[1] > 0.9 and p[2] < 0.1 and p[3] == p[4] and 0 < p[3] < 1
    assert set(_learn(known.where("y = 1"), asked).values()) == {1.0}
    assert set(_learn(known.where("id < 0"), asked).values()) == {0.5}


def test_late_departures_are_told_from_the_schedule_alone(spark, sf0001):
    flight = spark.read.parquet(f"{sf0001}/flight.parquet")
    late = F.col("crs_dep_time") < 1000
    given = flight.withColumn("dep_delay_new", F.when(late, 50.0).otherwise(0.0))
    p = flights.predict_late_departures(given).join(flight, "id")
    share, rows, error = p.agg(F.avg(late.cast("int")), F.count(F.lit(1)),
                               F.avg(F.pow(F.col("late_probability") - late.cast("int"), 2))).first()
    assert rows == flight.where("year = 2020 AND cancelled = 0").count()
    assert error < 0.2 * share * (1 - share)
    # What happened to the flights asked about does not count.
    happened = given.withColumn("dep_delay_new", F.when(F.col("year") == 2020, F.lit(None)).otherwise(F.col("dep_delay_new")))
    other = flights.predict_late_departures(happened).withColumnRenamed("late_probability", "other")
    assert p.join(other, "id").agg(F.max(F.abs(F.col("other") - F.col("late_probability")))).first()[0] < 1e-6


def test_unpaid_loans_are_told_from_the_account(spark):
    loan = spark.createDataFrame([(i, i % 40, 12, "ABCD"[(i % 2) + 2 * (i % 3 == 0)]) for i in range(600)] + [(600, None, None, "C")],
                                 "loan_id bigint, account_id bigint, duration bigint, status string")
    account = spark.createDataFrame([(i, 1, "odd" if i % 2 else "even") for i in range(40)],
                                    "account_id bigint, district_id bigint, frequency string")
    found = {row.loan_id: row.unpaid_probability for row in loans.predict_unpaid_loans(loan, account).collect()}
    assert len(found) == 201 and 0 < found[600] < 1
    assert all((p > 0.8) == (i % 2 == 1) for i, p in found.items() if i < 600)


def test_many_combinations_are_fitted_by_many_tasks(spark, monkeypatch):
    parts, fit = [], category_model.LogisticRegression.fit
    monkeypatch.setattr(category_model, "CELLS_PER_TASK", 2)
    monkeypatch.setattr(category_model.LogisticRegression, "fit",
                        lambda self, rows: (parts.append(rows.rdd.getNumPartitions()), fit(self, rows))[1])
    known = spark.range(200).selectExpr("id", "cast(id % 20 as string) AS kind", "cast(id % 3 = 0 as int) AS y").coalesce(1)
    found = outcome_probability(known, known, {"kind": F.col("kind")}, F.col("y"), "id", "p", strengths=[1.0])
    assert found.where("p BETWEEN 0 AND 1").count() == 200 and min(parts) >= 20


def test_chains_shuffle_the_flights_once(spark):
    fields = ("id long, tail_num string, year long, month long, day_of_month long, crs_dep_time long, "
              "origin_airport_id long, dest_airport_id long, arr_delay_new double, dep_delay_new double")
    found = flights.knock_on_delay_chains(flights.aircraft_flights(spark.createDataFrame([], fields)))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
