"""Column functions and small operators on hand-made rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkfolio.functions.dates import add_years, calendar_label, date_from_parts, month_series, parse_date
from sparkfolio.functions.numeric import (fahrenheit_to_celsius, percent_half_up, rate,
                                          round_half_even, round_half_up_ratio)
from sparkfolio.functions.text import clean_text, parse_salary
from sparkfolio.operators.binning import bin_table, histogram, left_closed_bin, right_closed_bin
from sparkfolio.operators.summary import describe, trim_to_percentile


def _one(spark, expr, schema="x double", rows=((None,),)):
    return spark.createDataFrame(list(rows), schema).select(expr.alias("v")).collect()


def test_round_half_even_matches_numpy_on_scaled_values(spark):
    vals = [0.575, 0.545, 0.125, 0.135, 2.675, -0.125, 1 / 8, 7 / 16]
    got = [r.v for r in _one(spark, round_half_even("x", 2), rows=[(v,) for v in vals])]
    assert got == [float(np.rint(v * 100) / 100) for v in vals]
    assert got[:2] == [0.57, 0.55]


def test_percent_half_up_and_rate_one_of_eight(spark):
    row = spark.createDataFrame([(1, 8)], "a long, b long").select(
        percent_half_up("a", "b").alias("pct"), rate("a", "b").alias("r")).first()
    assert (row.pct, row.r) == (13, 0.12)


def test_percent_half_up_known_counts(spark):
    df = spark.createDataFrame([(307, 348), (299, 334), (0, 0), (1, 2)], "a long, b long")
    got = [r.p for r in df.select(percent_half_up("a", "b").alias("p")).collect()]
    assert got == [88, 90, None, 50]


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=1, max_value=10_000))
def test_round_half_up_ratio_is_exact(spark, num, den):
    got = spark.range(1).select(round_half_up_ratio(F.lit(num), F.lit(den)).alias("v")).first().v
    assert got == (2 * num + den) // (2 * den)


def test_fahrenheit_to_celsius_rounds_half_even(spark):
    rows = [(32.0,), (212.0,), (50.9,), (None,)]
    got = [r.v for r in _one(spark, fahrenheit_to_celsius("x"), rows=rows)]
    assert got[:2] == [0.0, 100.0]
    assert got[2] == float(np.rint(5.0 * (50.9 - 32.0) / 9.0 * 10.0) / 10.0)
    assert got[3] is None


def test_dates(spark):
    df = spark.createDataFrame([(2019, 1, 5), (2019, 2, 30), (2020, 2, 29)], "y long, m long, d long")
    got = [r.v for r in df.select(date_from_parts("y", "m", "d").alias("v")).collect()]
    assert got == [dt.date(2019, 1, 5), None, dt.date(2020, 2, 29)]
    leap = spark.createDataFrame([(dt.date(1996, 2, 29),)], "d date").select(add_years("d", 3).alias("v"))
    assert leap.first().v == dt.date(1999, 2, 28)
    text = spark.createDataFrame([("2019-01-05T00:00:00",), ("junk",)], "t string")
    assert [r.v for r in text.select(parse_date("t").alias("v")).collect()] == [dt.date(2019, 1, 5), None]
    assert len(month_series("2019-01", "2020-04")) == 15
    names = spark.createDataFrame([(1,), (7,), (8,)], "n long").select(
        calendar_label("n", ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]).alias("v"))
    assert [r.v for r in names.collect()] == ["Mon", "Sun", None]


def test_parse_salary_cases(spark):
    # Salary texts made up for the test: no-break spaces, one amount, n/a.
    texts = ["12 000 – 18 000 PLN", "9 000 EUR", "n/a", None, " 7 500 PLN\n",
             "12 000 - 18 000 PLN"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_salary("t").alias("s"))
    got = [(r.s.low, r.s.high, r.s.currency) for r in df.collect()]
    assert got == [(12000, 18000, "PLN"), (9000, 9000, "EUR"), (None, None, None),
                   (None, None, None), (7500, 7500, "PLN"), (None, None, None)]


def test_clean_text_strips_all_white_space_and_lowers(spark):
    df = spark.createDataFrame([("\n  Senior Data ANALYST  ",), ("ŁÓDŹ",)], "t string")
    assert [r.v for r in df.select(clean_text("t").alias("v")).collect()] == ["senior data analyst", "łódź"]


def test_right_closed_bins_distance_edges(spark):
    df = spark.createDataFrame([(0.0,), (100.0,), (101.0,), (2500.0,), (2500.5,), (None,)], "x double")
    got = [r.v for r in df.select(right_closed_bin("x", 0, 2500, 100).alias("v")).collect()]
    assert got == [None, 1, 2, 25, None, None]


def test_right_closed_bins_manufacture_years(spark):
    df = spark.createDataFrame([(1987,), (1988,), (2017,), (2018,)], "x long")
    got = [r.v for r in df.select(right_closed_bin("x", 1987, 2017, 3).alias("v")).collect()]
    assert got == [None, 1, 10, None]


def test_bin_table_labels(spark):
    rows = bin_table(spark, 0, 300, 100, label_name="label").orderBy("bin").collect()
    assert [(r.bin, r.label, r.bin_lo, r.bin_hi) for r in rows] == [
        (1, "(0, 100]", 0, 100), (2, "(100, 200]", 100, 200), (3, "(200, 300]", 200, 300)]


def test_histogram_left_closed_last_bin_closed(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (20.0,), (21.0,), (-1.0,)], "x double")
    rows = histogram(df, "x", 0, 20, 10).orderBy("bin_lo").collect()
    assert [(r.bin_lo, r.bin_hi, r["count"]) for r in rows] == [(0, 10, 1), (10, 20, 2)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-20, max_value=120), min_size=0, max_size=60))
def test_histogram_matches_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r["count"] for r in histogram(df, "x", 0, 100, 10).orderBy("bin_lo").collect()]
    want, _ = np.histogram(np.array(values, dtype=float), bins=np.arange(0, 101, 10))
    assert got == list(want)


def test_histogram_by_group_lists_empty_bins(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 15.0)], "g string, x double")
    rows = histogram(df, "x", 0, 20, 10, by=["g"]).orderBy("g", "bin_lo").collect()
    assert [(r.g, r.bin_lo, r["count"]) for r in rows] == [("a", 0, 1), ("a", 10, 0), ("b", 0, 0), ("b", 10, 1)]


def test_left_closed_bin_outside_is_null(spark):
    df = spark.createDataFrame([(-0.5,), (100.0,), (100.5,)], "x double")
    got = [r.v for r in df.select(left_closed_bin("x", 0, 100, 10).alias("v")).collect()]
    assert got == [None, 10, None]


def test_describe_worked_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,), (float("nan"),)], "x double")
    r = describe(df, "x").first()
    assert r["count"] == 4 and r.mean == 4.25 and r.std == 4.03
    assert (r.p10, r.p50, r.p95) == (1.3, 3.0, 9.1)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=500), min_size=2, max_size=80))
def test_describe_matches_pandas(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    r = describe(df, "x", places=None).first()
    s = pd.Series(values, dtype=float)
    assert r["count"] == len(values)
    assert math.isclose(r.mean, s.mean(), rel_tol=1e-12, abs_tol=1e-9)
    assert math.isclose(r.std, s.std(), rel_tol=1e-9, abs_tol=1e-9)
    for p in (0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99):
        assert math.isclose(r[f"p{int(round(p * 100))}"], s.quantile(p), rel_tol=1e-12, abs_tol=1e-9)


def test_trim_to_percentile_keeps_values_at_cutoff(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 101)], "x double")
    assert trim_to_percentile(df, "x", 0.95).count() == 95
    assert trim_to_percentile(df, "x", cutoff=10).count() == 10


def test_percentiles_ignore_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,)], "x double")
    r = describe(df, "x", places=None).first()
    assert (r["count"], r.max, r.p50) == (2, 3.0, 2.0)


@pytest.mark.parametrize("d,expected", [(None, 0), (0.0, 0), (1.0, 0), (15.0, 0), (16.0, 1)])
def test_delay_flag_threshold(spark, d, expected):
    from sparkfolio.plans.flights import clean_flights
    from sparkfolio.sources import schemas
    row = {c: None for c in schemas.columns(schemas.FLIGHT)}
    row.update(id=1, year=2019, month=1, day_of_month=1, day_of_week=6, cancelled=0.0,
               dep_delay_new=d, distance=10.0)
    df = spark.createDataFrame([row], schemas.struct(schemas.FLIGHT))
    got = clean_flights(df).first()
    assert (got.is_delayed, got.is_weekend) == (expected, 1)
