"""Job offers extracted from saved search-result pages.

Each page is read once, by the standard-library parser in a Pandas UDF, which says
whether the page has a listing and what offers that holds.  The rest works on these
small rows with built-in operations: the latest fetch of each (crawl, search term,
page) counts, and per crawl and term only the pages before the first page without a
listing (and up to page 99) are kept.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.functions import html as _html
from sparkfolio.functions.html import Element, clean_text, parse_html
from sparkfolio.functions.numeric import midpoint
from sparkfolio.functions.text import clean_text as clean_column
from sparkfolio.functions.text import parse_salary
from sparkfolio.operators.binning import histogram
from sparkfolio.operators.dedup import keep_latest
from sparkfolio.operators.joins import broadcast_if_small, groups_covering
from sparkfolio.operators.ranking import extreme_rows, global_positions, head_per_group
from sparkfolio.session import materialize, source_tag, work_dir
from sparkfolio.sources.files import write_csv, write_snapshot
from sparkfolio.sources.tables import read_table

# The three searched roles.
ROLES = ("data analyst", "data scientist", "data engineer")
# Location text meaning remote work.
REMOTE = "zdalnie"
# City spellings unified after lower-casing.
CITY_SPELLINGS = {"warsaw": "warszawa", "wroclaw": "wrocław"}

OFFER_COLUMNS = ["offer_id", "crawl_id", "job", "page", "position", "name", "company",
                 "technology", "location", "salary_low", "salary_high", "salary_currency",
                 "run_date"]

# ---------------------------------------------------------------------------
# Page selection
# ---------------------------------------------------------------------------

def pages_with_offers_from_index(index: DataFrame, max_page: int = 99) -> DataFrame:
    """``pages_with_offers`` over a page index (see ``page_index``).

    The latest fetch of every (crawl_id, job, page) counts, ties to the
    greatest page_id; it is found by an aggregate with map-side combining, so
    a page fetched many times costs one row per task.
    """
    counted = keep_latest(index, ["crawl_id", "job", "page"], ["fetched_at", "page_id"])
    ends = (counted.where(~F.col("has_listing")).groupBy("crawl_id", "job")
                   .agg(F.min("page").alias("_end")))
    kept = counted.join(ends, ["crawl_id", "job"], "left").where(
        (F.col("_end").isNull() | (F.col("page") < F.col("_end"))) & (F.col("page") <= max_page))
    return kept.select("page_id", "crawl_id", "job", "page")


def pages_with_offers(pages: DataFrame, max_page: int = 99) -> DataFrame:
    """Per crawl and search term, the counted pages before the first counted
    page without a listing, up to ``max_page``."""
    return pages_with_offers_from_index(materialize(scan_pages(pages).drop("offers")), max_page)


# ---------------------------------------------------------------------------
# Offer extraction (Python, one page at a time)
# ---------------------------------------------------------------------------

_OFFER_FIELDS = ("position int, name string, company string, technology string, location string, "
                 "salary_text string")


def _is_technology(e: Element) -> bool:
    p = e.parent
    return (e.tag == "a" and p is not None and p.tag == "object"
            and p.parent is not None and p.parent.tag == "common-posting-item-tag")


def _salary_span(offer: Element) -> Element | None:
    for tags in offer.descendants():
        if tags.tag == "nfj-posting-item-tags":
            span = next((c for c in tags.elements() if c.tag == "span"), None)
            if span is not None:
                return span
    return None


def listing_offers(html: str | None) -> list[tuple]:
    """``(position, name, company, technology, location, salary_text)`` for
    each direct ``a`` child of each listing container of a page, numbered
    throughout the page.  Every field is read inside its own offer; a missing
    element gives None."""
    return read_listing(html)[1]


def read_listing(html: str | None) -> tuple[bool, list[tuple]]:
    """Whether a page has a listing, which is a container inside a list element, and
    its ``listing_offers``."""
    root = parse_html(html)
    out: list[tuple] = []
    seen: set[Element] = set()
    for lst in (e for e in root.descendants() if e.tag == "nfj-postings-list"):
        for box in (e for e in lst.descendants() if e.tag == "div" and "list-container" in e.classes):
            if box in seen:  # lists can be nested
                continue
            seen.add(box)
            for offer in (c for c in box.elements() if c.tag == "a"):
                out.append((
                    len(out) + 1,
                    clean_text(offer.find(lambda e: e.has_classes("posting-title__position"))),
                    clean_text(offer.find(lambda e: e.has_classes("posting-title__company"))),
                    clean_text(offer.find(_is_technology)),
                    clean_text(offer.find(lambda e: e.has_classes("tw-text-ellipsis", "tw-text-right"))),
                    clean_text(_salary_span(offer)),
                ))
    return bool(seen), out


def scan_pages(pages: DataFrame) -> DataFrame:
    """Read each page once: its keys, fetch time, ``has_listing`` and ``offers``.

    The parsing code is shipped to the Python workers by value, so executors
    need only PySpark and pandas, not this package.
    """
    cloudpickle.register_pickle_by_value(_html)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    fields = [field.split()[0] for field in _OFFER_FIELDS.split(", ")]

    @F.pandas_udf(f"has_listing boolean, offers array<struct<{_OFFER_FIELDS.replace(' ', ':').replace(',:', ',')}>>")
    def read(html: pd.Series) -> pd.DataFrame:
        found = [read_listing(page) for page in html]
        return pd.DataFrame({"has_listing": [has for has, _ in found],
                             "offers": [[dict(zip(fields, offer)) for offer in some] for _, some in found]})

    keys = ["page_id", "crawl_id", "job", "page", "fetched_at"]
    return pages.select(*keys, read("html").alias("_read")).select(*keys, "_read.has_listing", "_read.offers")


def extracted_offers(scanned: DataFrame) -> DataFrame:
    """One row per offer of scanned pages: its position on the page and raw fields."""
    return scanned.select("page_id", "crawl_id", "job", "page", F.to_date("fetched_at").alias("run_date"),
                          F.inline("offers"))


def offers_from_extract(extracted: DataFrame) -> DataFrame:
    """The offers table from extracted rows: ``offer_id`` = page_id * 1000 +
    position and the salary parsed into low, high and currency."""
    s = parse_salary(F.col("salary_text"))
    return extracted.select(
        (F.col("page_id") * 1000 + F.col("position")).alias("offer_id"), "crawl_id", "job",
        "page", "position", "name", "company", "technology", "location",
        s["low"].alias("salary_low"), s["high"].alias("salary_high"),
        s["currency"].alias("salary_currency"), "run_date")


def offers_table(pages: DataFrame) -> DataFrame:
    """Offers of the selected pages as a flat table.

    The pages are read once, and what they hold is materialised, so page text is
    neither parsed twice nor shuffled.
    """
    scanned = materialize(scan_pages(pages))
    kept = pages_with_offers_from_index(scanned.drop("offers")).select("page_id")
    return offers_from_extract(extracted_offers(scanned.join(kept, "page_id", "left_semi")))


def offers_from_saved_pages(pages: DataFrame) -> DataFrame:
    """The offers of pages saved as files (``crawl_id``, ``job``, ``page``, ``html``;
    see ``read_html_pages``), by the same rules.  There is one file per page and no
    fetch time, so the rows have neither ``offer_id`` nor ``run_date``."""
    numbered = pages.select(F.monotonically_increasing_id().alias("page_id"), "*",
                            F.lit(None).cast("timestamp_ntz").alias("fetched_at"))
    return offers_table(numbered).drop("offer_id", "run_date")


# ---------------------------------------------------------------------------
# Cleaning and analyses
# ---------------------------------------------------------------------------

def suggested_salary_range(clean: DataFrame) -> DataFrame:
    """Per role the number of offers and the medians of both ends of their ranges.
    Salaries are few distinct values, which is all that the exact median keeps."""
    return clean.groupBy("job").agg(F.count(F.lit(1)).alias("offers"), F.median("salary_low").alias("range_low"),
                                    F.median("salary_high").alias("range_high"))


def offer_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Offers of two snapshots of clean offers, each 'new', 'gone', 'repriced' or 'unchanged'.

    An offer is known by its role, title, company and place (NULL equal to NULL), as
    every crawl numbers offers anew.  One listed several times in a snapshot has the
    widest range.  Both snapshots are counted together, in one shuffle."""
    keys = ["job", "name", "company", "location"]

    def side(offers: DataFrame, is_new: bool) -> DataFrame:
        return offers.select(*keys, "salary_low", "salary_high", F.lit(is_new).alias("is_new"))

    def ends(snapshot: str, rows: Column) -> list[Column]:
        return [F.min(F.when(rows, F.col("salary_low"))).cast("bigint").alias(f"{snapshot}_low"),
                F.max(F.when(rows, F.col("salary_high"))).cast("bigint").alias(f"{snapshot}_high")]

    is_new = F.col("is_new")
    both = side(earlier, False).unionByName(side(later, True)).groupBy(*keys).agg(
        *ends("old", ~is_new), *ends("new", is_new), F.every(is_new).alias("only_new"), F.every(~is_new).alias("only_old"))
    same = F.col("old_low").eqNullSafe(F.col("new_low")) & F.col("old_high").eqNullSafe(F.col("new_high"))
    change = (F.when(F.col("only_new"), "new").when(F.col("only_old"), "gone").when(same, "unchanged")
              .otherwise("repriced"))
    return both.select(*keys, "old_low", "old_high", "new_low", "new_high", change.alias("change"))


def foreign_currency_offers(offers: DataFrame) -> DataFrame:
    """Offers priced in a currency other than PLN."""
    c = F.col("salary_currency")
    return offers.where(c.isNotNull() & (c != "PLN"))


def clean_offers(offers: DataFrame, currency: str | None = "PLN") -> DataFrame:
    """Offers in ``currency`` (all offers when None) with title and city
    lower-cased and stripped, city spellings unified, the mean salary and a
    seniority flag."""
    kept = offers if currency is None else offers.where(F.col("salary_currency") == currency)
    loc = clean_column("location")
    for src, dst in CITY_SPELLINGS.items():
        loc = F.when(loc == src, F.lit(dst)).otherwise(loc)
    name = clean_column("name")
    return (kept.withColumn("name", name).withColumn("location", loc)
                .withColumn("salary_avg", midpoint("salary_low", "salary_high"))
                .withColumn("is_senior", F.when(F.col("name").contains("senior"), 1)
                            .otherwise(0).cast("int")))


def offers_per_job(clean: DataFrame, min_salary: float = 5000) -> DataFrame:
    """Offers per role with a mean salary above ``min_salary``."""
    return (clean.where(F.col("salary_avg") > F.lit(float(min_salary))).groupBy("job")
                 .agg(F.count(F.lit(1)).alias("offers")))


def salary_histogram(clean: DataFrame, start: int = 5000, stop: int = 29500,
                     width: int = 500) -> DataFrame:
    """Mean salary per role in ``[lo, lo + width)`` bins, the last closed,
    empty bins included."""
    return histogram(clean, "salary_avg", start, stop, width, by=["job"], count_name="offers")


def _in_city(clean: DataFrame) -> DataFrame:
    loc = F.col("location")
    return clean.where(loc.isNotNull() & (loc != REMOTE))


def offers_per_city(clean: DataFrame) -> DataFrame:
    """Offers per city, remote work excluded."""
    return _in_city(clean).groupBy("location").agg(F.count(F.lit(1)).alias("offers"))


def best_paid_offers(clean: DataFrame) -> DataFrame:
    """All offers with the highest top of range."""
    return extreme_rows(clean, "salary_high", "max").select(
        "offer_id", "job", "name", "company", "location", "salary_high")


def salary_series(clean: DataFrame) -> DataFrame:
    """Each role's mean salaries numbered 1, 2, ... in source order."""
    numbered = global_positions(clean.select("job", "offer_id", "salary_avg"),
                                [F.col("offer_id").asc()], partition_by=["job"], position="n")
    return numbered.select("job", F.col("n").cast("int").alias("n"), "offer_id", "salary_avg")


def cheapest_offers(clean: DataFrame) -> DataFrame:
    """Per role, all offers with that role's lowest bottom of range."""
    return extreme_rows(clean, "salary_low", "min", by=["job"], few_groups=True).select(
        "job", "offer_id", "name", "company", "location", "salary_low")


def full_team_cities(clean: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """Cities, remote excluded, with at least one offer of every role."""
    return groups_covering(_in_city(clean), ["location"], "job", roles)


def team_cost_by_city(clean: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """For cities offering every role: the sum of each role's lowest bottom of
    range, cheapest first."""
    cities = full_team_cities(clean, roles)
    cheapest = (_in_city(clean).where(F.col("job").isin(*roles)).groupBy("location", "job")
                .agg(F.min("salary_low").alias("_low")))
    return (cheapest.join(cities, "location", "left_semi").groupBy("location")
                    .agg(F.sum("_low").cast("bigint").alias("team_cost"))
                    .orderBy(F.col("team_cost").asc(), F.col("location").asc()))


def cheapest_team_overall(clean: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """The city or cities where a full team is cheapest."""
    return extreme_rows(team_cost_by_city(clean, roles), "team_cost", "min")


def senior_vs_regular_pay(clean: DataFrame) -> DataFrame:
    """Offers and mean salary per role, senior against other offers."""
    return clean.groupBy("job", "is_senior").agg(F.count(F.lit(1)).alias("offers"),
                                                 F.avg("salary_avg").alias("avg_salary"))


def first_offers_per_job(clean: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` offers of each role in source order."""
    return head_per_group(clean, ["job"], [F.col("offer_id").asc()], n).select(
        "job", "offer_id", "name", "company", "location", "salary_avg")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "offer_pages")


def _offers(spark: SparkSession, folder: str) -> DataFrame:
    """The offers table, parsed once per job: several analyses read it more
    than once (totals, minima, self-joins), and page parsing is the costly
    step, so the offer rows are materialised and reused."""
    return materialize(offers_table(_pages(spark, folder)))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_offers(_offers(spark, folder))


def run_pages_with_offers(spark: SparkSession, folder: str) -> DataFrame:
    return pages_with_offers(_pages(spark, folder))


def run_offers_table(spark: SparkSession, folder: str) -> DataFrame:
    """Offers of the saved pages, also stored partitioned by run date; a rerun
    replaces only the run dates it produces."""
    offers = _offers(spark, folder)
    write_snapshot(offers, work_dir(spark, "offers", source_tag(folder)))
    return offers


def run_foreign_currency_offers(spark: SparkSession, folder: str) -> DataFrame:
    return foreign_currency_offers(offers_table(_pages(spark, folder)))


def run_clean_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean offers, also saved as ';'-separated CSV."""
    clean = _clean(spark, folder)
    write_csv(clean, work_dir(spark, "clean_offers", source_tag(folder)), sep=";")
    return clean


def run_suggested_salary_range(spark: SparkSession, folder: str) -> DataFrame:
    return suggested_salary_range(_clean(spark, folder))


def run_offers_per_job(spark: SparkSession, folder: str) -> DataFrame:
    return offers_per_job(_clean(spark, folder))


def run_salary_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return salary_histogram(_clean(spark, folder))


def run_offers_per_city(spark: SparkSession, folder: str) -> DataFrame:
    return offers_per_city(_clean(spark, folder))


def run_best_paid_offers(spark: SparkSession, folder: str) -> DataFrame:
    return best_paid_offers(_clean(spark, folder))


def run_salary_series(spark: SparkSession, folder: str) -> DataFrame:
    return salary_series(_clean(spark, folder))


def run_cheapest_offers(spark: SparkSession, folder: str) -> DataFrame:
    return cheapest_offers(_clean(spark, folder))


def run_full_team_cities(spark: SparkSession, folder: str) -> DataFrame:
    return full_team_cities(_clean(spark, folder))


def run_team_cost_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return team_cost_by_city(_clean(spark, folder))


def run_cheapest_team_overall(spark: SparkSession, folder: str) -> DataFrame:
    return cheapest_team_overall(_clean(spark, folder))


def run_senior_vs_regular_pay(spark: SparkSession, folder: str) -> DataFrame:
    return senior_vs_regular_pay(_clean(spark, folder))


def run_first_offers_per_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_offers_per_job(_clean(spark, folder))
