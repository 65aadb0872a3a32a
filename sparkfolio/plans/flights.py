"""Flight delay analyses.

The pipeline: raw ``flight`` rows -> ``clean_flights`` (drop the excluded
year and cancelled flights, flag delayed and weekend flights) -> the working
set ``analysis_base`` (distances at or below their 95th percentile), which is
enriched with aircraft age, airport names and the origin's weather.
Untrimmed analyses read ``clean_flights``; all later ones read the working
set.

``delay_rate`` always means delayed flights / all flights, rounded half to
even to two places; a flight with an unknown delay counts as not delayed and
stays in the denominator.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sparkfolio.functions.dates import MONTH_NAMES, WEEKDAY_NAMES, calendar_label, parse_date
from sparkfolio.functions.numeric import fahrenheit_to_celsius, rate
from sparkfolio.operators.binning import bin_table, left_closed_bin, right_closed_bin
from sparkfolio.operators.category_model import outcome_probability
from sparkfolio.operators.dedup import copies, identical_within, repeated_keys, require_unique
from sparkfolio.operators.joins import broadcast_if_small, role_join
from sparkfolio.operators.ranking import top_k
from sparkfolio.operators.rates import rate_by, rate_by_bins
from sparkfolio.operators.sampling import sample_rows
from sparkfolio.operators.summary import (approx_percentiles, describe, percentile_of,
                                          trim_to_percentile)
from sparkfolio.session import materialize, source_tag, work_dir
from sparkfolio.sources import schemas
from sparkfolio.sources.files import write_csv
from sparkfolio.sources.tables import conform, read_table

log = logging.getLogger(__name__)

FLIGHT_COLUMNS = schemas.columns(schemas.FLIGHT)


# --------------------------------------------------------------------------
# Cleaning and the working set
# --------------------------------------------------------------------------

def clean_flights(flight: DataFrame, exclude_year: int = 2020, threshold: float = 15) -> DataFrame:
    """Flights of every year but ``exclude_year`` that were not cancelled, with
    ``dep_delay_new`` renamed ``dep_delay`` (NaN as NULL), ``is_delayed`` = 1
    when the delay exceeds ``threshold`` minutes and ``is_weekend`` = 1 on
    Saturday and Sunday."""
    # Filter the stored columns first so the predicates reach the Parquet
    # reader; NaN never equals 0, so this agrees with filtering after NaN
    # becomes NULL.
    kept = flight.where((F.col("year") != F.lit(exclude_year)) & (F.col("cancelled") == F.lit(0.0)))
    f = conform(kept, schemas.FLIGHT).withColumnRenamed("dep_delay_new", "dep_delay")
    return (f.withColumn("is_delayed", F.when(F.col("dep_delay") > F.lit(float(threshold)), 1)
                         .otherwise(0).cast("int"))
             .withColumn("is_weekend", F.when(F.col("day_of_week") > 5, 1).otherwise(0).cast("int")))


def analysis_base(clean: DataFrame, p: float = 0.95, cutoff: float | None = None) -> DataFrame:
    """The working flight set: clean flights with ``distance`` at or below its
    ``p`` percentile over all clean flights (or at or below ``cutoff``)."""
    return trim_to_percentile(clean, "distance", p, cutoff)


# --------------------------------------------------------------------------
# Untrimmed summaries of clean flights
# --------------------------------------------------------------------------

def delay_statistics(clean: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, percentiles and max of ``dep_delay``."""
    return describe(clean, "dep_delay")


def distance_profile(clean: DataFrame) -> DataFrame:
    """The same summary for ``distance``, before the long-flight trim."""
    return describe(clean, "distance")


# Histogram views of departure delay: name, first edge, last edge, bin width.
HISTOGRAM_VIEWS = (("all", 0, 1990, 10), ("late", 1, 2001, 10), ("late_p95", 1, 91, 10))


def delay_histograms(clean: DataFrame) -> DataFrame:
    """Counts of ``dep_delay`` in 10-minute ``[lo, lo + 10)`` bins for three
    views: every delay; delays above 0; delays above 0 and at most the 95th
    percentile of all delays.  Empty bins are listed with 0.

    One pass over the flights: each row contributes up to one bin per view,
    exploded and counted with map-side combining.
    """
    spark = clean.sparkSession
    d = F.col("dep_delay")
    cut = percentile_of(clean, "dep_delay", 0.95)
    keep = {"all": d.isNotNull(), "late": d > 0, "late_p95": (d > 0) & (d <= cut)}
    entries = F.array(*[
        F.when(keep[name], F.struct(F.lit(name).alias("histogram"),
                                    left_closed_bin(d, lo, hi, w).alias("bin")))
        for name, lo, hi, w in HISTOGRAM_VIEWS])
    counts = (clean.select(F.explode(entries).alias("e"))
                   .where(F.col("e").isNotNull() & F.col("e.bin").isNotNull())
                   .groupBy(F.col("e.histogram").alias("histogram"), F.col("e.bin").alias("bin"))
                   .agg(F.count(F.lit(1)).alias("flights")))
    bins = None
    for name, lo, hi, w in HISTOGRAM_VIEWS:
        b = bin_table(spark, lo, hi, w).withColumn("histogram", F.lit(name))
        bins = b if bins is None else bins.unionByName(b)
    out = F.broadcast(bins).join(counts, ["histogram", "bin"], "left")
    return out.select("histogram", "bin_lo", "bin_hi",
                      F.coalesce(F.col("flights"), F.lit(0)).cast("bigint").alias("flights"))


def delayed_ratio(clean: DataFrame) -> DataFrame:
    """Flights, delayed flights and the delay rate over all clean flights."""
    return rate_by(clean, [])


def delay_by_month(clean: DataFrame) -> DataFrame:
    """Delay rate per calendar month (years together)."""
    return rate_by(clean, ["month"])


def delay_by_weekday(clean: DataFrame) -> DataFrame:
    """Delay rate and on-time rate per day of the week (1 = Monday)."""
    return (rate_by(clean, ["day_of_week"])
            .withColumn("on_time_rate", rate(F.col("flights") - F.col("delayed"), "flights")))


def weekday_by_month_delay(clean: DataFrame) -> DataFrame:
    """Delay rate per month and day of the week, with their names."""
    grid = rate_by(clean, ["month", "day_of_week"])
    return grid.select("month", calendar_label("month", MONTH_NAMES).alias("month_name"), "day_of_week",
                       calendar_label("day_of_week", WEEKDAY_NAMES).alias("weekday_name"),
                       "flights", "delayed", "delay_rate")


def delay_by_time_block(clean: DataFrame) -> DataFrame:
    """Delay rate per scheduled departure hour block."""
    return rate_by(clean.where(F.col("dep_time_blk").isNotNull()), ["dep_time_blk"])


def delay_by_carrier(base: DataFrame) -> DataFrame:
    """Delay rate per operating carrier."""
    return rate_by(base, ["op_unique_carrier"])


DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")


def delay_causes_by_carrier(clean: DataFrame) -> DataFrame:
    """Each carrier's delay minutes by cause, and the cause's share of them.
    Unknown minutes add nothing."""
    minutes = {cause: F.coalesce(F.nanvl(f"{cause}_delay", F.lit(0.0)), F.lit(0.0)) for cause in DELAY_CAUSES}
    sums = clean.groupBy("op_unique_carrier").agg(*[
        F.struct(F.lit(cause).alias("cause"), F.count_if(value > 0).alias("flights"),
                 F.sum(value).alias("minutes")).alias(cause) for cause, value in minutes.items()])
    total = sum((F.col(cause)["minutes"] for cause in DELAY_CAUSES), F.lit(0.0))
    rows = sums.select("op_unique_carrier", F.nullif(total, F.lit(0.0)).alias("_total"),
                       F.explode(F.array(*DELAY_CAUSES)).alias("_c"))
    return rows.select("op_unique_carrier", "_c.cause", "_c.flights", "_c.minutes",
                       (100 * F.col("_c.minutes") / F.col("_total")).alias("share"))


def delay_by_weekend(clean: DataFrame) -> DataFrame:
    """Delay rate on weekends (``is_weekend`` = 1) against weekdays."""
    return rate_by(clean, ["is_weekend"])


def distance_delay_sample(clean: DataFrame, n: int = 10_000, seed: int = 42) -> DataFrame:
    """``n`` clean flights drawn at random (reproducibly for a seed) for a
    distance against delay scatter."""
    return sample_rows(clean.select("id", "distance", "dep_delay"), n, "id", seed)


def approx_delay_percentiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: the number of known delays and approximate 50th, 90th, 95th
    and 99th percentiles, each within ``count / accuracy`` ranks."""
    return approx_percentiles(clean, "dep_delay", ["month"], accuracy=accuracy)


# --------------------------------------------------------------------------
# Working-set analyses: distance
# --------------------------------------------------------------------------

def delay_by_distance(base: DataFrame, start: int = 0, stop: int = 2500, width: int = 100) -> DataFrame:
    """Delay rate in right-closed distance bins ``(lo, lo + width]``; every bin
    is listed, an empty one with 0 flights and rate 0."""
    bins = bin_table(base.sparkSession, start, stop, width, label_name="distance_bin")
    binned = base.select(right_closed_bin("distance", start, stop, width).alias("_bin"), "is_delayed")
    out = rate_by_bins(binned, "_bin", bins)
    return out.select("distance_bin", "bin_lo", "bin_hi", "flights", "delay_rate")


def distance_group_ranges(base: DataFrame) -> DataFrame:
    """Least and greatest distance per distance group."""
    return (base.where(F.col("distance_group").isNotNull()).groupBy("distance_group")
                .agg(F.min("distance").alias("min_distance"), F.max("distance").alias("max_distance")))


def delay_by_distance_group(base: DataFrame) -> DataFrame:
    """Delay rate per distance group."""
    return rate_by(base.where(F.col("distance_group").isNotNull()), ["distance_group"])


# --------------------------------------------------------------------------
# Aircraft
# --------------------------------------------------------------------------

def aircraft_conflicts(aircraft: DataFrame) -> DataFrame:
    """Extra manufacture years of tail numbers registered with more than one.

    Distinct (tail, year) pairs, a NULL year being a value of its own, are
    ordered per tail by the least register id carrying them; every pair but
    the first is returned.
    """
    pairs = (aircraft.where(F.col("tail_num").isNotNull())
                     .groupBy("tail_num", "manufacture_year").agg(F.min("id").alias("_first")))
    first = pairs.groupBy("tail_num").agg(F.min("_first").alias("_tail_first"))
    return (pairs.join(first, "tail_num").where(F.col("_first") > F.col("_tail_first"))
                 .select("tail_num", "manufacture_year"))


def aircraft_latest_year(aircraft: DataFrame) -> DataFrame:
    """One row per tail number with its newest known manufacture year."""
    return (aircraft.where(F.col("tail_num").isNotNull()).groupBy("tail_num")
                    .agg(F.max("manufacture_year").alias("manufacture_year")))


def with_aircraft(base: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Each flight with the newest known manufacture year of its tail number.
    The lookup has one row per tail, so the row count is unchanged; tail
    numbers match exactly and NULL matches nothing.  The lookup is broadcast
    when the register is proven small; otherwise this is a shuffle join, and
    flights without a tail number are spread by adaptive skew handling."""
    latest = broadcast_if_small(aircraft_latest_year(aircraft), bound=aircraft)
    return base.join(latest, "tail_num", "left").select(*base.columns, "manufacture_year")


def delay_by_manufacture_year(flights: DataFrame, min_flights: int | None = None) -> DataFrame:
    """Delay rate and flights per manufacture year, optionally only for years
    with more than ``min_flights`` flights."""
    known = flights.where(F.col("manufacture_year").isNotNull())
    return (rate_by(known, ["manufacture_year"], min_count=min_flights)
            .select("manufacture_year", "flights", "delayed", "delay_rate"))


def delay_by_manufacture_period(flights: DataFrame, start: int = 1987, stop: int = 2017,
                                width: int = 3) -> DataFrame:
    """Delay rate in right-closed manufacture-year bins ``(lo, lo + width]``;
    every bin is listed, an empty one with rate 0."""
    bins = (bin_table(flights.sparkSession, start, stop, width, lo_name="period_lo",
                      hi_name="period_hi", label_name="period"))
    binned = flights.select(right_closed_bin("manufacture_year", start, stop, width).alias("_bin"),
                            "is_delayed")
    return (rate_by_bins(binned, "_bin", bins)
            .select("period", "period_lo", "period_hi", "flights", "delayed", "delay_rate"))


def top_manufacture_years(flights: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` manufacture years with the most flights, ties to the earlier
    year."""
    years = delay_by_manufacture_year(flights)
    top = top_k(years, [F.col("flights").desc(), F.col("manufacture_year").asc()], k)
    return top.select(F.col("position").cast("int"), "manufacture_year", "flights")


# --------------------------------------------------------------------------
# Airports and routes
# --------------------------------------------------------------------------

def airport_dimension(flight: DataFrame, airport_list: DataFrame, with_id: bool = False) -> DataFrame:
    """Details of every airport that flights depart from, complete records
    only, each distinct record once; with the records' ids if asked.

    Departure airports are reduced to distinct ids before the semi-join, so
    the shuffle carries at most one row per airport from each task.
    """
    requested = flight.select("origin_airport_id").distinct()
    complete = airport_list.where(F.col("display_airport_name").isNotNull()
                                  & F.col("origin_city_name").isNotNull()
                                  & F.col("name").isNotNull())
    return (complete.join(requested, "origin_airport_id", "left_semi")
                    .select("origin_airport_id", "display_airport_name", "origin_city_name", "name",
                            *["id"] * with_id)
                    .distinct())


AIRPORT_ROLES = {"origin": "origin_airport_id", "dest": "dest_airport_id"}


def with_airports(base: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each flight with the names and cities of both airports.  Fails when the
    dimension repeats an id, rather than multiplying flights.  The dimension
    is broadcast when it is proven small, so the flights are not shuffled."""
    # One aggregate answers both questions: is the key unique, and how big is
    # the dimension (which decides the broadcast)?
    stats = (dimension.groupBy("origin_airport_id").agg(F.count(F.lit(1)).alias("n"))
                      .agg(F.max("n").alias("most"), F.sum("n").alias("rows")).first())
    if stats["most"] is not None and stats["most"] > 1:
        require_unique(dimension, ["origin_airport_id"], "airport dimension")
    rows = int(stats["rows"] or 0)
    return role_join(base, broadcast_if_small(dimension, rows=rows), "origin_airport_id",
                     AIRPORT_ROLES,
                     {"display_airport_name": "airport_name", "origin_city_name": "city_name"})


def first_airport_record(dimension: DataFrame) -> DataFrame:
    """One record per airport: of several complete ones, that with the least id,
    or without an id the first by name."""
    columns = sorted(set(dimension.columns) - {"origin_airport_id"}, key=lambda name: (name != "id", name))
    return (dimension.groupBy("origin_airport_id").agg(F.min(F.struct(*columns)).alias("_first"))
                     .select("origin_airport_id", "_first.*"))


def busiest_origins(base: DataFrame, dimension: DataFrame) -> DataFrame:
    """Departures per origin airport with its name and city, busiest first.
    Flights are counted before the airport details are attached."""
    dimension = first_airport_record(dimension)
    counts = base.groupBy("origin_airport_id").agg(F.count(F.lit(1)).alias("flights"))
    names = dimension.select("origin_airport_id", "display_airport_name", "origin_city_name")
    return (counts.join(names, "origin_airport_id", "left")
                  .select("origin_airport_id", "display_airport_name", "origin_city_name", "flights")
                  .orderBy(F.col("flights").desc(), F.col("origin_airport_id").asc()))


def busiest_destinations(base: DataFrame) -> DataFrame:
    """Arrivals per destination airport, listed or not, busiest first."""
    return (base.groupBy("dest_airport_id").agg(F.count(F.lit(1)).alias("flights"))
                .orderBy(F.col("flights").desc(), F.col("dest_airport_id").asc()))


def route_statistics(base: DataFrame, dimension: DataFrame) -> DataFrame:
    """Flights, delayed flights and delay rate per directed route, with both
    cities.  Routes are aggregated before the cities are attached."""
    routes = rate_by(base, ["origin_airport_id", "dest_airport_id"])
    named = role_join(routes, first_airport_record(dimension), "origin_airport_id", AIRPORT_ROLES,
                      {"origin_city_name": "city_name"})
    return named.select("origin_airport_id", "dest_airport_id", "origin_city_name",
                        "dest_city_name", "flights", "delayed", "delay_rate")


def route_extremes(routes: DataFrame, min_flights: int = 500, k: int = 10) -> DataFrame:
    """Among routes with more than ``min_flights`` flights, the ``k`` with the
    lowest rounded delay rate ('best') and the ``k`` with the highest
    ('worst'); ties go to the smaller origin, then destination id."""
    busy = routes.where(F.col("flights") > F.lit(min_flights))
    ids = [F.col("origin_airport_id").asc(), F.col("dest_airport_id").asc()]
    cols = ["origin_airport_id", "dest_airport_id", "origin_city_name", "dest_city_name",
            "flights", "delay_rate"]
    best = top_k(busy, [F.col("delay_rate").asc(), *ids], k).withColumn("kind", F.lit("best"))
    worst = top_k(busy, [F.col("delay_rate").desc(), *ids], k).withColumn("kind", F.lit("worst"))
    return best.unionByName(worst).select("kind", F.col("position").cast("int"), *cols)


# --------------------------------------------------------------------------
# Weather
# --------------------------------------------------------------------------

WEATHER_MEASURES = ["prcp", "snow", "snwd", "tmax", "awnd"]


def weather_by_airport(weather: DataFrame, dimension: DataFrame) -> DataFrame:
    """Daily weather per airport: station rows matched to airports by exact
    station name, the text date parsed, the measures the analyses use."""
    w = conform(weather, schemas.AIRPORT_WEATHER)
    airports = dimension.select("origin_airport_id", "name")
    return (w.join(airports, "name")
             .select("origin_airport_id", "station", "name",
                     parse_date(F.col("date")).alias("date"), *WEATHER_MEASURES))


def weather_key_repeats(airport_weather: DataFrame) -> DataFrame:
    """(airport, date) keys that occur more than once in daily airport weather;
    each such key multiplies the flights joined to it."""
    return repeated_keys(airport_weather, ["origin_airport_id", "date"])


def with_weather(base: DataFrame, airport_weather: DataFrame,
                 weather_rows: int | None = None) -> DataFrame:
    """Each flight with its origin's weather on the flight date.  A repeated
    weather row repeats the flight; a flight without weather appears once
    with NULL weather.  Daily weather is bounded by airports times days, so
    after a size check (``weather_rows`` when the caller has counted) it is
    broadcast and the flights are not shuffled."""
    # The date is split on the small side, so no flight needs one built.
    day = [part("date").cast("bigint").alias(name) for name, part in
           (("_year", F.year), ("_month", F.month), ("_day", F.day))]
    w = broadcast_if_small(airport_weather.select(
        F.col("origin_airport_id").alias("_w_origin"), F.col("date"), *day, "station", *WEATHER_MEASURES),
        rows=weather_rows)
    joined = base.join(w, (base["origin_airport_id"] == w["_w_origin"]) & (base["year"] == w["_year"])
                       & (base["month"] == w["_month"]) & (base["day_of_month"] == w["_day"]), "left")
    return joined.select(*base.columns, "date", "station", *WEATHER_MEASURES)


def temperature_statistics(flights_weather: DataFrame) -> DataFrame:
    """Summary of the origin's maximum temperature (degrees F) over flights."""
    return describe(flights_weather, "tmax")


def delay_by_temperature(flights_weather: DataFrame) -> DataFrame:
    """Delay rate per maximum temperature in degrees Celsius (one decimal)."""
    known = (flights_weather.where(F.col("tmax").isNotNull())
             .withColumn("tmax_celsius", fahrenheit_to_celsius("tmax")))
    return rate_by(known, ["tmax_celsius"])


# --------------------------------------------------------------------------
# Feed quality
# --------------------------------------------------------------------------

def flight_redeliveries(flight: DataFrame) -> DataFrame:
    """Flight rows delivered again under a new id: each later copy with the
    smallest id among its copies."""
    return copies(flight.select(*FLIGHT_COLUMNS), "id", "first_id")


def weather_repeats(weather: DataFrame) -> DataFrame:
    """Station-days delivered more than once, and whether the copies agree."""
    return identical_within(weather.select(*schemas.columns(schemas.AIRPORT_WEATHER)),
                            ["station", "date"], ignore=["id"])


AIRCRAFT_DAY = ("tail_num", "year", "month", "day_of_month")


def aircraft_day() -> WindowSpec:
    """An aircraft's flights of one day in the order planned."""
    return Window.partitionBy(*AIRCRAFT_DAY).orderBy("crs_dep_time", "id")


def aircraft_flights(flights: DataFrame) -> DataFrame:
    """The flights whose aircraft and scheduled departure are known.  Those delivered
    repeatedly, under new ids, count once under the least.

    Flights are dealt out by aircraft and day before they are compared, so each task
    holds those of some days only, and the windows over these need no further shuffle."""
    known = flights.where("tail_num IS NOT NULL AND crs_dep_time IS NOT NULL").repartition(*AIRCRAFT_DAY)
    return known.groupBy(*[name for name in known.columns if name != "id"]).agg(F.min("id").alias("id"))


def knock_on_delay_chains(flights: DataFrame, threshold: float = 15) -> DataFrame:
    """The longest chains of late flights per aircraft and day; equally long ones are all kept.

    In a chain each flight leaves from where the one directly before it landed, and
    that one's arrival and its own departure are both more than ``threshold`` minutes
    late.  ``flights`` has one row per flight (see ``aircraft_flights``).  A chain ends
    where a flight isn't held up, so counting such flights numbers the chains, and the
    flights are shuffled once."""
    def late(delay: str):
        return F.coalesce(F.nanvl(delay, F.lit(0.0)), F.lit(0.0)) > threshold

    keys = AIRCRAFT_DAY
    before = F.lag(F.struct("dest_airport_id", late("arr_delay_new").alias("late"))).over(aircraft_day())
    held_up = F.col("before.late") & late("dep_delay_new") & (F.col("before.dest_airport_id") == F.col("origin_airport_id"))
    chain = F.sum(F.when(held_up, 0).otherwise(1)).over(aircraft_day())
    place = F.struct("crs_dep_time", "id")
    chains = (flights.withColumn("before", before).withColumn("chain", chain).groupBy(*keys, "chain")
              .agg(F.min(place)["id"].alias("first_id"), F.max(place)["id"].alias("last_id"),
                   (F.count(F.lit(1)) - 1).alias("late_flights")).where("late_flights > 0"))
    longest = F.max("late_flights").over(Window.partitionBy(*keys))
    return (chains.withColumn("longest", longest).where("late_flights = longest")
            .select(*keys, "first_id", "last_id", "late_flights"))


def knock_on_delays(clean: DataFrame, threshold: float = 15) -> DataFrame:
    """Flights whose aircraft had just flown in, with the delay it arrived with and
    the delay it left with; ``knock_on`` is 1 when both exceed ``threshold``.

    Flights delivered repeatedly count once.  An aircraft's day is ordered by
    scheduled departure, and a flight counts when the one directly before it went to
    its origin.  The window holds one aircraft's flights of one day."""
    once = aircraft_flights(clean)
    before = F.lag(F.struct("id", "dest_airport_id", "arr_delay_new")).over(aircraft_day())
    late = (F.col("before.arr_delay_new") > threshold) & (F.col("dep_delay") > threshold)
    return (once.withColumn("before", before).where(F.col("before.dest_airport_id") == F.col("origin_airport_id"))
            .select("id", F.col("before.id").alias("previous_id"), "tail_num",
                    F.col("before.arr_delay_new").alias("inbound_delay"), "dep_delay",
                    F.when(late, 1).otherwise(0).alias("knock_on")))


def predict_late_departures(flight: DataFrame, learn_year: int = 2019, threshold: float = 15) -> DataFrame:
    """The probability that each flight of the year after ``learn_year`` leaves more than
    ``threshold`` minutes late, learned from that year's flights.

    Only the schedule counts: carrier, both airports, month, day of the week and the
    hour of departure.  Cancelled flights take no part."""
    flown = flight.where(F.col("cancelled") == F.lit(0.0))
    delay = F.col("dep_delay_new")
    hour = F.coalesce(F.floor(F.col("crs_dep_time") / 100), F.substring("dep_time_blk", 1, 2).try_cast("bigint"))
    schedule = {name: F.col(name) for name in
                ("op_unique_carrier", "origin_airport_id", "dest_airport_id", "month", "day_of_week")}
    return outcome_probability(
        flown.where((F.col("year") == learn_year) & delay.isNotNull() & ~F.isnan(delay)),
        flown.where(F.col("year") == learn_year + 1), schedule | {"hour": hour},
        F.when(delay > threshold, 1).otherwise(0), "id", "late_probability")


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------

def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_flights(read_table(spark, folder, "flight"))


def _base(spark: SparkSession, folder: str) -> DataFrame:
    return analysis_base(_clean(spark, folder))


def _dimension(spark: SparkSession, folder: str, with_id: bool = False) -> DataFrame:
    return airport_dimension(read_table(spark, folder, "flight"),
                             read_table(spark, folder, "airport_list"), with_id)


def _with_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return with_aircraft(_base(spark, folder), read_table(spark, folder, "aircraft"))


def _with_weather(spark: SparkSession, folder: str) -> DataFrame:
    daily = weather_by_airport(read_table(spark, folder, "airport_weather"), _dimension(spark, folder))
    return with_weather(_base(spark, folder), daily)


def run_clean_flights(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def run_flight_analysis_base(spark: SparkSession, folder: str) -> DataFrame:
    """The working flight set, also saved as CSV for later analyses."""
    base = materialize(_base(spark, folder))
    write_csv(base, work_dir(spark, "flight_analysis_base", source_tag(folder)))
    return base


def run_delay_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return delay_statistics(_clean(spark, folder))


def run_delay_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return delay_histograms(_clean(spark, folder))


def run_delayed_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return delayed_ratio(_clean(spark, folder))


def run_delay_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return delay_by_month(_clean(spark, folder))


def run_delay_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return delay_by_weekday(_clean(spark, folder))


def run_delay_by_weekend(spark: SparkSession, folder: str) -> DataFrame:
    return delay_by_weekend(_clean(spark, folder))


def run_weekday_by_month_delay(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_by_month_delay(_clean(spark, folder))


def run_delay_by_time_block(spark: SparkSession, folder: str) -> DataFrame:
    return delay_by_time_block(_clean(spark, folder))


def run_delay_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    return delay_by_carrier(_base(spark, folder))


def run_delay_causes_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    return delay_causes_by_carrier(_clean(spark, folder))


def run_knock_on_delays(spark: SparkSession, folder: str) -> DataFrame:
    return knock_on_delays(_clean(spark, folder))


def run_predict_late_departures(spark: SparkSession, folder: str) -> DataFrame:
    return predict_late_departures(read_table(spark, folder, "flight"))


def run_distance_profile(spark: SparkSession, folder: str) -> DataFrame:
    return distance_profile(_clean(spark, folder))


def run_distance_delay_sample(spark: SparkSession, folder: str) -> DataFrame:
    return distance_delay_sample(_clean(spark, folder))


def run_approx_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_delay_percentiles(_clean(spark, folder))


def run_delay_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    return delay_by_distance(_base(spark, folder))


def run_distance_group_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return distance_group_ranges(_base(spark, folder))


def run_delay_by_distance_group(spark: SparkSession, folder: str) -> DataFrame:
    return delay_by_distance_group(_base(spark, folder))


def run_aircraft_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return aircraft_conflicts(read_table(spark, folder, "aircraft"))


def run_aircraft_latest_year(spark: SparkSession, folder: str) -> DataFrame:
    return aircraft_latest_year(read_table(spark, folder, "aircraft"))


def run_flights_with_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Working flights with aircraft age, also saved as CSV."""
    out = materialize(_with_aircraft(spark, folder))
    write_csv(out, work_dir(spark, "flights_with_aircraft", source_tag(folder)))
    return out


def run_delay_by_manufacture_year(spark: SparkSession, folder: str) -> DataFrame:
    return delay_by_manufacture_year(_with_aircraft(spark, folder))


def run_delay_by_manufacture_period(spark: SparkSession, folder: str) -> DataFrame:
    return delay_by_manufacture_period(_with_aircraft(spark, folder))


def run_top_manufacture_years(spark: SparkSession, folder: str) -> DataFrame:
    return top_manufacture_years(_with_aircraft(spark, folder))


def run_flights_with_airports(spark: SparkSession, folder: str) -> DataFrame:
    return with_airports(_base(spark, folder), _dimension(spark, folder))


def run_busiest_origins(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_origins(_base(spark, folder), _dimension(spark, folder, with_id=True))


def run_busiest_destinations(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_destinations(_base(spark, folder))


def run_route_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return route_statistics(_base(spark, folder), _dimension(spark, folder, with_id=True))


def run_route_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return route_extremes(route_statistics(_base(spark, folder), _dimension(spark, folder, with_id=True)))


def run_weather_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    return weather_by_airport(read_table(spark, folder, "airport_weather"), _dimension(spark, folder))


def run_flights_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Working flights with origin weather.  Repeated (airport, date) weather
    keys, which multiply flights, are reported in the log."""
    daily = weather_by_airport(read_table(spark, folder, "airport_weather"), _dimension(spark, folder))
    # One aggregate gives both the repeated keys to report and the exact size
    # that decides whether the daily weather is broadcast.
    stats = (daily.groupBy("origin_airport_id", "date").agg(F.count(F.lit(1)).alias("n"))
                  .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                       F.count_if(F.col("n") > 1).alias("repeated_keys"),
                       F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                       .alias("repeated_rows")).first())
    if stats["repeated_keys"]:
        log.warning("%d airport-days have repeated weather rows (%d rows in all)",
                    stats["repeated_keys"], stats["repeated_rows"])
    return with_weather(_base(spark, folder), daily, weather_rows=int(stats["rows"]))


def run_temperature_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return temperature_statistics(_with_weather(spark, folder))


def run_delay_by_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return delay_by_temperature(_with_weather(spark, folder))


def run_flight_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return flight_redeliveries(read_table(spark, folder, "flight"))


def run_weather_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return weather_repeats(read_table(spark, folder, "airport_weather"))
