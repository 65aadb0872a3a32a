"""Cases on hand-made rows that the given tables do not hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkfolio.operators.sampling import sample_rows
from sparkfolio.plans import flights, offers, payroll, reporting
from sparkfolio.sources.catalog import replace_table
from sparkfolio.sources.schemas import FLIGHT, OFFER_PAGES, columns, struct


def test_every_listing_element_of_a_page_is_read(spark):
    """The page is made up: an empty first list, offers in two later ones."""
    box = '<div class="list-container"><a><h3 class="posting-title__position">{}</h3></a></div>'
    page = ("<nfj-postings-list></nfj-postings-list><nfj-postings-list>" + box.format("One")
            + "</nfj-postings-list><nfj-postings-list>" + box.format("Two") + "</nfj-postings-list>")
    assert [(row[0], row[1]) for row in offers.listing_offers(page)] == [(1, "One"), (2, "Two")]
    outside = "<nfj-postings-list></nfj-postings-list>" + box
    nested = "<nfj-postings-list><nfj-postings-list></nfj-postings-list>" + box + "</nfj-postings-list>"
    commented = "<!-- <nfj-postings-list>" + box + "</nfj-postings-list> -->"
    rows = [(number, 1, "x", 1, None, html) for number, html in enumerate([page, outside, nested, commented, "", None])]
    scanned = offers.scan_pages(spark.createDataFrame(rows, struct(OFFER_PAGES))).orderBy("page_id").collect()
    assert [(row.has_listing, len(row.offers)) for row in scanned] == [
        (True, 2), (False, 0), (True, 1), (False, 0), (False, 0), (False, 0)]


def test_a_failed_rewrite_leaves_the_old_table(spark, scratch):
    rows = spark.range(6).select("id", (F.col("id") % 2).alias("year"))
    first = replace_table(rows, "rewritten", scratch, ["year"])
    broken = rows.withColumn("id", F.raise_error(F.lit("made to fail")).cast("bigint"))
    with pytest.raises(Exception):
        replace_table(broken, "rewritten", scratch, ["year"])
    assert spark.table("rewritten").count() == 6
    assert replace_table(rows.limit(2), "rewritten", scratch, ["year"]).count() == 2
    assert spark.table("rewritten").count() == 2 and first.count() == 6
    assert dict(first.dtypes) == {"id": "bigint", "year": "bigint"}


def test_samples_do_not_depend_on_partitions(spark):
    rows = spark.range(50_000)
    expected = rows.orderBy(F.xxhash64(F.lit(3), F.col("id")), "id").limit(100).collect()
    assert sample_rows(rows.repartition(40), 100, "id", 3).collect() == expected
    assert sample_rows(rows.limit(50), 100, "id", 3).count() == 50


@pytest.fixture()
def clean(spark):
    def flight(**values):
        row = dict.fromkeys(columns(FLIGHT)) | {"year": 2019, "month": 1, "day_of_month": 1, "day_of_week": 1,
                                                "cancelled": 0.0, "origin_airport_id": 1, "dest_airport_id": 2}
        return tuple((row | values).values())

    rows = [flight(op_unique_carrier="A", dep_delay_new=20.0, carrier_delay=30.0, nas_delay=10.0, dep_time_blk="0600-0659"),
            flight(op_unique_carrier="A", dep_delay_new=None, carrier_delay=float("nan"), dep_time_blk="0600-0659"),
            flight(op_unique_carrier="B", dep_delay_new=3.0, month=12, day_of_week=7)]
    return flights.clean_flights(spark.createDataFrame(rows, struct(FLIGHT)))


def test_comparisons_of_carriers_blocks_and_weekdays(clean):
    assert sorted(map(tuple, flights.delay_by_carrier(clean).collect())) == [("A", 2, 1, 0.5), ("B", 1, 0, 0.0)]
    assert list(map(tuple, flights.delay_by_time_block(clean).collect())) == [("0600-0659", 2, 1, 0.5)]
    assert sorted(map(tuple, flights.weekday_by_month_delay(clean).collect())) == [
        (1, "Styczeń", 1, "Pon", 2, 1, 0.5), (12, "Grudzień", 7, "Nd", 1, 0, 0.0)]
    causes = {(r.op_unique_carrier, r.cause): (r.flights, r.minutes, r.share)
              for r in flights.delay_causes_by_carrier(clean).collect()}
    assert len(causes) == 10 and causes["A", "carrier"] == (1, 30.0, 75.0)
    assert causes["A", "nas"] == (1, 10.0, 25.0) and causes["B", "nas"] == (0, 0.0, None)


def test_an_airport_with_two_records_counts_once(spark, clean):
    listed = spark.createDataFrame([(5, 1, "Late", "Y, ZZ", "s"), (4, 1, "First", "X, ZZ", "t")],
                                   "id long, origin_airport_id long, display_airport_name string, "
                                   "origin_city_name string, name string")
    dimension = flights.airport_dimension(clean, listed, with_id=True)
    assert list(map(tuple, flights.busiest_origins(clean, dimension).collect())) == [(1, "First", "X, ZZ", 3)]
    assert [(r.origin_city_name, r.flights) for r in flights.route_statistics(clean, dimension).collect()] == [("X, ZZ", 3)]


def test_reliability_trend_needs_a_busy_earlier_year(spark):
    counts = spark.createDataFrame([(1, 2, 2018, 200, 21), (1, 2, 2019, 10, 4), (1, 3, 2018, 9, 1), (1, 3, 2019, 99, 1)],
                                   "origin_airport_id long, dest_airport_id long, year long, cnt long, delays long")
    assert list(map(tuple, reporting.reliability_trend(counts, 100).collect())) == [(1, 2, 2019, 200, 10, 11, 40, 29)]


def test_strict_payment_report(spark, sf0001):
    report = payroll.run_strict_payment_report(spark, sf0001).collect()
    assert report and all(str(row.report_date) == "2000-10-31" for row in report)
