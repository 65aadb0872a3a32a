"""Analyses on hand-made rows: the edge cases each one decides."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sparkfolio.plans import flights, loans, payroll, reporting, revenue
from sparkfolio.sources import schemas

D = dt.date


def _flights(spark, rows):
    base = {c: None for c in schemas.columns(schemas.FLIGHT)}
    full = []
    for i, r in enumerate(rows, start=1):
        row = dict(base, id=i, year=2019, month=1, day_of_month=1, day_of_week=1, cancelled=0.0,
                   origin_airport_id=1, dest_airport_id=2, distance=100.0)
        row.update(r)
        full.append(row)
    return spark.createDataFrame(full, schemas.struct(schemas.FLIGHT))


# ---------------------------------------------------------------- loans

def _bank(spark):
    client = spark.createDataFrame([
        (1, "M", D(1990, 12, 31), 10), (2, "F", D(1991, 1, 1), 10), (3, "F", D(1960, 5, 5), 20)],
        schemas.CLIENT)
    account = spark.createDataFrame([(100, 10, "m", D(1995, 1, 1)), (200, 20, "m", D(1995, 1, 1)),
                                     (300, 10, "m", D(1995, 1, 1))], schemas.ACCOUNT)
    disp = spark.createDataFrame([(1, 1, 100, "OWNER"), (2, 3, 100, "DISPONENT"), (3, 2, 200, "OWNER"),
                                  (4, 3, 300, "OWNER")], schemas.DISP)
    district = spark.createDataFrame([(10, "Alpha", "North"), (20, "Beta", "South")], schemas.DISTRICT)
    big = [(10 + i, 100, D(1996, 1, i + 1), 5000, 12, 100, "A") for i in range(6)]
    big += [(20 + i, 200, D(1997, 2, i + 1), 5000, 12, 100, "C") for i in range(6)]
    big += [(30, 300, D(1997, 3, 1), 1000, 12, 100, "B"), (31, 300, D(1997, 3, 2), 1000, 12, 100, None)]
    loan = spark.createDataFrame(big, schemas.LOAN)
    return loan, account, disp, client, district


def test_owner_and_disponent_loan_counts_once(spark):
    loan, account, disp, client, district = _bank(spark)
    by_gender = {r.gender: r.loans for r in loans.repaid_by_gender(loan, disp, client).collect()}
    assert by_gender == {"M": 6, "F": 6}
    ctl = loans.repaid_control_total(loan, disp, client).first()
    assert (ctl.joined_loans, ctl.plain_loans, ctl.difference) == (12, 12, 0)
    rate = {r.gender: (r.repaid, r.unpaid, r.repaid_pct)
            for r in loans.repayment_rate(loan, disp, client).collect()}
    assert rate == {"M": (6, 0, 100), "F": (6, 1, 86)}


def test_district_share_counts_matches_and_distinct_customers(spark):
    loan, account, disp, client, district = _bank(spark)
    rows = {r.district_id: r for r in loans.district_share(loan, disp, client, district).collect()}
    assert rows[10].customer_amount == 12 and rows[10].distinct_customers == 2
    assert abs(sum(r.amount_share for r in rows.values()) - 100.0) < 1e-9


def test_screen_clients_birth_year_boundary(spark):
    loan, account, disp, client, district = _bank(spark)
    got = [r.client_id for r in loans.screen_clients(loan, disp, client).collect()]
    assert got == [2]


def test_expired_cards_leap_day(spark):
    loan, account, disp, client, district = _bank(spark)
    card = spark.createDataFrame([(7, 1, "gold", D(1996, 2, 29))], schemas.CARD)
    on_day = loans.expired_cards(card, disp, client, district, as_of="1999-02-28").collect()
    next_day = loans.expired_cards(card, disp, client, district, as_of="1999-03-01").collect()
    assert on_day == [] and [(r.card_id, r.date_of_expired, r.address) for r in next_day] == [
        (7, D(1999, 2, 28), "North")]


def test_loan_rollup_subtotals_add_up(spark):
    loan, *_ = _bank(spark)
    rows = loans.loan_rollup(loan).collect()
    total = [r for r in rows if r.level == "total"][0]
    months = [r for r in rows if r.level == "month"]
    assert total.loans == sum(r.loans for r in months) == 14
    assert total.sum_amount == sum(r.sum_amount for r in months)
    assert {r.level for r in rows} == {"month", "quarter", "year", "total"}


def test_borrower_age_rounds_mean_birth_year(spark):
    loan, account, disp, client, district = _bank(spark)
    got = {r.gender: (r.loans, r.avg_age)
           for r in loans.borrower_age(loan, disp, client, as_of="2000-06-01").collect()}
    assert got == {"M": (6, 10), "F": (8, 2000 - round_half_up((6 * 1991 + 2 * 1960) / 8))}


def round_half_up(x: float) -> int:
    return int(Decimal(str(x)).quantize(Decimal("1"), rounding="ROUND_HALF_UP"))


# ---------------------------------------------------------------- payroll

def test_salary_in_force_and_strict_mode(spark):
    sal = spark.createDataFrame([
        (1, 100, D(1990, 1, 1), D(2000, 10, 11)), (1, 110, D(2000, 10, 11), D(9999, 1, 1)),
        (2, 200, D(2001, 1, 1), D(9999, 1, 1))], schemas.SALARIES)
    got = sorted((r.emp_no, r.salary) for r in payroll.salaries_on(sal, "2000-10-11").collect())
    assert got == [(1, 110), (2, 200)]
    strict = sorted((r.emp_no, r.salary) for r in payroll.salaries_on(sal, "2000-10-11", strict=True).collect())
    assert strict == [(1, 110)]


def test_payment_report_ratio_to_department(spark):
    sal = spark.createDataFrame([(1, 100, D(9999, 1, 1)), (2, 300, D(9999, 1, 1))],
                                "emp_no long, salary long, to_date date")
    emp = spark.createDataFrame([(1, "M"), (2, "F")], schemas.EMPLOYEES)
    de = spark.createDataFrame([(1, "d1"), (2, "d1")], "emp_no long, dept_no string")
    dep = spark.createDataFrame([("d1", "Sales")], schemas.DEPARTMENTS)
    rows = {r.gender: r for r in payroll.payment_report(sal, emp, de, dep, "2000-02-10").collect()}
    assert rows["M"].diff == 50.0 and rows["F"].diff == 150.0
    assert rows["M"].report_date == D(2000, 2, 29) and rows["M"].amount == 1


# ---------------------------------------------------------------- revenue

def _actors(spark, values):
    return spark.createDataFrame([(i + 1, None if v is None else Decimal(v)) for i, v in enumerate(values)],
                                 schemas.ACTOR_ANALYTICS)


def test_revenue_segments_top_fifth(spark):
    df = _actors(spark, [str(v) for v in range(1, 11)])
    top = sorted(r.actor_id for r in revenue.revenue_segments(df).collect() if r.segment == "20%")
    low = sorted(r.actor_id for r in revenue.revenue_segments(df, descending=False).collect()
                 if r.segment == "20%")
    assert (top, low) == ([9, 10], [1, 2])


def test_shares_sum_to_100_and_curve_ends_at_100(spark):
    df = _actors(spark, ["5.00", "5.00", "1.50", None, "8.25"])
    seg = revenue.segment_share(df).collect()
    assert abs(sum({r.segment: r.segment_share for r in seg}.values()) - 100.0) < 1e-9
    shares = revenue.revenue_share(df).collect()
    assert abs(sum(r.revenue_share for r in shares if r.revenue_share is not None) - 100.0) < 1e-9
    curve = revenue.cumulative_revenue_curve(df).orderBy("position").collect()
    assert [r.actor_id for r in curve] == [5, 1, 2, 3]
    assert abs(curve[-1].cumulative_share - 100.0) < 1e-9 and curve[-1].actor_fraction == 1.0


# ---------------------------------------------------------------- reporting

def test_reporting_delay_flag_and_reliability(spark):
    f = _flights(spark, [{"dep_delay_new": d} for d in (None, 0.0, 1.0, 15.0, 16.0)]
                 + [{"dep_delay_new": 50.0, "cancelled": 1.0}, {"dep_delay_new": float("nan")}])
    rf = reporting.reporting_flights(f)
    assert rf.count() == 6
    yy = reporting.year_to_year(rf).first()
    assert (yy.flights_amount, yy.reliability) == (6, 50)


def test_top_reliability_dense_rank_and_minimum(spark):
    counts = spark.createDataFrame(
        [(2019, 1, 2, 10, 1), (2019, 1, 3, 10, 2), (2019, 2, 3, 10, 2), (2019, 3, 1, 10, 3),
         (2019, 3, 2, 9, 0)], "year long, origin_airport_id long, dest_airport_id long, cnt long, delays long")
    airports = spark.createDataFrame([(1, 1, "A", "a", "sa"), (2, 2, "B", "b", "sb"), (3, 3, "C", "c", "sc")],
                                     schemas.AIRPORT_LIST)
    rows = reporting.top_reliability_routes(counts, airports, min_flights=10).collect()
    assert sorted((r.reliability, r.nb) for r in rows) == [(10, 1), (20, 2), (20, 2), (30, 3)]


# ---------------------------------------------------------------- flights

def test_newest_known_year_and_null_tails(spark):
    f = _flights(spark, [{"tail_num": "N1"}, {"tail_num": None}, {"tail_num": "N2"}])
    clean = flights.clean_flights(f)
    ac = spark.createDataFrame([(1, 1998, "N1", None), (2, 2001, "N1", None), (3, None, "N1", None),
                                (4, 1990, None, None)], schemas.AIRCRAFT)
    got = {r.id: r.manufacture_year for r in flights.with_aircraft(clean, ac).collect()}
    assert got == {1: 2001, 2: None, 3: None}


def test_null_year_and_temperature_groups_dropped(spark):
    f = flights.clean_flights(_flights(spark, [{"tail_num": "N9"}]))
    ac = spark.createDataFrame([(1, None, "N9", None)], schemas.AIRCRAFT)
    assert flights.delay_by_manufacture_year(flights.with_aircraft(f, ac)).count() == 0
    no_weather = f.withColumn("tmax", F.lit(None).cast("double"))
    assert flights.delay_by_temperature(no_weather).count() == 0


def test_route_minimum_is_strict_for_extremes(spark):
    routes = spark.createDataFrame([(1, 2, "a", "b", 500, 50, 0.1), (1, 3, "a", "c", 501, 50, 0.1)],
                                   "origin_airport_id long, dest_airport_id long, origin_city_name string, "
                                   "dest_city_name string, flights long, delayed long, delay_rate double")
    got = {(r.kind, r.dest_airport_id) for r in flights.route_extremes(routes).collect()}
    assert got == {("best", 3), ("worst", 3)}


def test_trim_drops_long_flight_from_working_set_only(spark):
    rows = [{"distance": float(d)} for d in range(1, 101)]
    clean = flights.clean_flights(_flights(spark, rows))
    assert flights.delay_by_month(clean).first().flights == 100
    assert flights.analysis_base(clean).count() == 95


def test_unlisted_destination_is_counted(spark):
    clean = flights.clean_flights(_flights(spark, [{"dest_airport_id": 999}, {}]))
    got = {r.dest_airport_id: r.flights for r in flights.busiest_destinations(clean).collect()}
    assert got == {999: 1, 2: 1}


def test_with_airports_rejects_a_repeated_airport(spark):
    base = flights.clean_flights(_flights(spark, [{}]))
    dim = spark.createDataFrame([(1, "A", "a", "s"), (1, "B", "b", "t")],
                                "origin_airport_id long, display_airport_name string, "
                                "origin_city_name string, name string")
    try:
        flights.with_airports(base, dim)
    except ValueError:
        return
    raise AssertionError("a repeated airport id must stop the join")
