"""Offer extraction and offer analyses on hand-made pages.

Every page, company and salary here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import html as htmlmod

from sparkfolio.plans import offers
from sparkfolio.sources import schemas

NBSP = " "


def render_offer(o: dict) -> str:
    parts = [f'<a class="posting-list-item" href="/job/{o["i"]}">',
             '<div class="posting-info">',
             f'<h3 class="posting-title__position color-main">\n  {htmlmod.escape(o["name"])} </h3>',
             f'<h4 class="posting-title__company">{htmlmod.escape(o["company"])}</h4>',
             '</div><nfj-posting-item-tags class="tags">']
    if o.get("salary") is not None:
        parts.append(f'<span class="salary">{o["salary"]}</span>')
    for tech in o.get("tech", []):
        parts.append(f'<common-posting-item-tag><object><a href="/t" class="tag">{tech}</a>'
                     '</object></common-posting-item-tag>')
    parts.append('</nfj-posting-item-tags>')
    parts.append(f'<span class="tw-text-ellipsis tw-inline-block tw-text-right">{NBSP}{o["location"]} </span>')
    parts.append('<div class="posting-badges"><span class="badge">new</span></div></a>')
    return "\n".join(parts)


def render_page(offer_rows, listing=True) -> str:
    head = ('<!DOCTYPE html><html><head><meta charset="utf-8"><title>t</title>'
            '<script>var x = "<div class=\\"list-container\\">";</script></head><body>'
            '<nav><a href="/">menu</a></nav><main>')
    if not listing:
        return head + '<div class="no-results">none</div></main></body></html>'
    body = "".join(render_offer(o) for o in offer_rows)
    return (head + '<nfj-postings-list><div class="list-container ng-star-inserted">' + body
            + '</div></nfj-postings-list></main><footer><p>x</p></footer></body></html>')


OFFERS_P1 = [
    {"i": 1, "name": "Senior Data Analyst", "company": "Alpha & Co", "salary": f"12{NBSP}000 – 18 000 PLN",
     "tech": ["SQL", "Python"], "location": "Warsaw"},
    {"i": 2, "name": "Data Analyst", "company": "Beta", "salary": None, "tech": [], "location": "Zdalnie"},
    {"i": 3, "name": "BI Analyst", "company": "Gamma", "salary": "9 000 EUR", "tech": ["Tableau"],
     "location": "WROCLAW"},
]
OFFERS_P2 = [{"i": 4, "name": "Junior Analyst", "company": "Delta", "salary": "n/a", "tech": [],
              "location": "Kraków"}]


def test_listing_offers_reads_each_field_from_its_own_offer():
    got = offers.listing_offers(render_page(OFFERS_P1))
    assert got == [
        (1, "Senior Data Analyst", "Alpha & Co", "SQL", "Warsaw", f"12{NBSP}000 – 18 000 PLN"),
        (2, "Data Analyst", "Beta", None, "Zdalnie", None),
        (3, "BI Analyst", "Gamma", "Tableau", "WROCLAW", "9 000 EUR"),
    ]
    assert offers.listing_offers(render_page([], listing=False)) == []


def _pages(spark, rows):
    return spark.createDataFrame(rows, schemas.struct(schemas.OFFER_PAGES))


def _ts(minute):
    return dt.datetime(2023, 4, 22, 15, minute, 0)


def _crawl(spark):
    return _pages(spark, [
        (1, 1, "data analyst", 1, _ts(0), render_page(OFFERS_P1)),
        (2, 1, "data analyst", 2, _ts(1), render_page([], listing=False)),
        (3, 1, "data analyst", 2, _ts(5), render_page(OFFERS_P2)),
        (4, 1, "data analyst", 3, _ts(2), render_page([], listing=False)),
        (5, 1, "data analyst", 4, _ts(3), render_page(OFFERS_P2)),
        (6, 1, "data engineer", 1, _ts(4), render_page([], listing=False)),
        (7, 2, "data engineer", 100, _ts(4), render_page(OFFERS_P2)),
    ])


def test_pages_with_offers_rule(spark):
    got = sorted(r.page_id for r in offers.pages_with_offers(_crawl(spark)).collect())
    # Page 2 is superseded by a later fetch with a listing, page 3 ends the
    # term, page 100 is past the page limit.
    assert got == [1, 3]


def test_offers_table_round_trip(spark):
    rows = offers.offers_table(_crawl(spark)).orderBy("offer_id").collect()
    got = [(r.offer_id, r.position, r.name, r.technology, r.location, r.salary_low, r.salary_high,
            r.salary_currency, r.run_date) for r in rows]
    day = dt.date(2023, 4, 22)
    assert got == [
        (1001, 1, "Senior Data Analyst", "SQL", "Warsaw", 12000, 18000, "PLN", day),
        (1002, 2, "Data Analyst", None, "Zdalnie", None, None, None, day),
        (1003, 3, "BI Analyst", "Tableau", "WROCLAW", 9000, 9000, "EUR", day),
        (3001, 1, "Junior Analyst", None, "Kraków", None, None, None, day),
    ]
    assert [r.company for r in rows][0] == "Alpha & Co"


def test_clean_offers_and_foreign_currency(spark):
    table = offers.offers_table(_crawl(spark))
    assert [r.offer_id for r in offers.foreign_currency_offers(table).collect()] == [1003]
    clean = offers.clean_offers(table).collect()
    assert [(r.offer_id, r.name, r.location, r.salary_avg, r.is_senior) for r in clean] == [
        (1001, "senior data analyst", "warszawa", 15000.0, 1)]
    all_cur = {r.offer_id: r.location for r in offers.clean_offers(table, currency=None).collect()}
    assert all_cur[1003] == "wrocław" and all_cur[1002] == "zdalnie"


def _clean_rows(spark, rows):
    return spark.createDataFrame(rows, "offer_id long, job string, name string, company string, "
                                       "location string, salary_low long, salary_high long, "
                                       "salary_avg double, is_senior int")


def test_team_analyses(spark):
    rows = [(1, "data analyst", "a", "c", "x", 100, 200, 150.0, 0),
            (2, "data analyst", "b", "c", "x", 100, 300, 200.0, 1),
            (3, "data scientist", "c", "c", "x", 300, 400, 350.0, 0),
            (4, "data engineer", "d", "c", "x", 500, 900, 700.0, 0),
            (5, "data analyst", "e", "c", "y", 50, 60, 55.0, 0),
            (6, "data scientist", "f", "c", "y", 50, 60, 55.0, 0),
            (7, "data engineer", "g", "c", "zdalnie", 10, 20, 15.0, 0),
            (8, "data scientist", "h", "c", "zdalnie", 10, 20, 15.0, 0),
            (9, "data analyst", "i", "c", "zdalnie", 10, 20, 15.0, 0)]
    clean = _clean_rows(spark, rows)
    assert [r.location for r in offers.full_team_cities(clean).collect()] == ["x"]
    assert [(r.location, r.team_cost) for r in offers.team_cost_by_city(clean).collect()] == [("x", 900)]
    assert [r.location for r in offers.cheapest_team_overall(clean).collect()] == ["x"]
    cheap = sorted((r.job, r.offer_id) for r in offers.cheapest_offers(clean).collect())
    assert cheap == [("data analyst", 9), ("data engineer", 7), ("data scientist", 8)]
    best = [r.offer_id for r in offers.best_paid_offers(clean).collect()]
    assert best == [4]
    series = {r.offer_id: r.n for r in offers.salary_series(clean).collect()}
    assert (series[1], series[2], series[5], series[9]) == (1, 2, 3, 4)
    first = sorted(r.offer_id for r in offers.first_offers_per_job(clean, n=2).collect())
    assert first == [1, 2, 3, 4, 6, 7]
    pay = {(r.job, r.is_senior): r.offers for r in offers.senior_vs_regular_pay(clean).collect()}
    assert pay[("data analyst", 1)] == 1 and pay[("data analyst", 0)] == 3
    per_city = {r.location: r.offers for r in offers.offers_per_city(clean).collect()}
    assert per_city == {"x": 4, "y": 2}
    assert {r.job: r.offers for r in offers.offers_per_job(clean, min_salary=100).collect()} == {
        "data analyst": 2, "data scientist": 1, "data engineer": 1}


def test_salary_histogram_bins(spark):
    clean = _clean_rows(spark, [(1, "data analyst", "a", "c", "x", 0, 0, 5000.0, 0),
                                (2, "data analyst", "a", "c", "x", 0, 0, 29500.0, 0),
                                (3, "data analyst", "a", "c", "x", 0, 0, 29600.0, 0)])
    rows = offers.salary_histogram(clean).orderBy("bin_lo").collect()
    assert len(rows) == 49 and rows[0].offers == 1 and rows[-1].offers == 1
    assert (rows[-1].bin_lo, rows[-1].bin_hi) == (29000, 29500)


def test_extraction_survives_unrelated_pages(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "html")
    found = [offers.listing_offers(r.html) for r in pages.limit(20).collect()]
    assert all(isinstance(f, list) for f in found)


def test_suggested_range_is_the_median_of_both_ends(spark):
    ranges = [("a", 100, 200), ("a", 300, 201), ("a", 110, 900), ("b", 10, 20), ("b", 15, 20)]
    clean = _clean_rows(spark, [(n, job, "x", "c", "x", low, high, 0.0, 0) for n, (job, low, high) in enumerate(ranges)])
    assert sorted(map(tuple, offers.suggested_salary_range(clean).collect())) == [("a", 3, 110.0, 201.0), ("b", 2, 12.5, 20.0)]
