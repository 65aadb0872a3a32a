"""Date column functions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_parts(date) -> list[Column]:
    """Year, quarter and month of a date, as integers."""
    d = _col(date)
    return [F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month")]


def add_years(date, years: int) -> Column:
    """Calendar addition of whole years; 29 February becomes 28 February."""
    return F.add_months(_col(date), 12 * years)


def month_end(date) -> Column:
    """Last day of the date's month."""
    return F.last_day(_col(date))


def date_from_parts(year, month, day) -> Column:
    """The date of three integer columns, NULL when they make no valid date
    (ANSI ``make_date`` would raise instead)."""
    text = F.format_string("%04d-%02d-%02d", _col(year).cast("int"),
                           _col(month).cast("int"), _col(day).cast("int"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_date(text, fmt: str | None = None) -> Column:
    """Text to date, NULL when unparseable.  Without a format the leading
    ``yyyy-MM-dd`` of an ISO date or timestamp is used."""
    t = _col(text)
    if fmt:
        return F.try_to_date(t, fmt)
    return F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")


def as_date(value) -> Column:
    """A literal date column from a ``date`` or ISO text."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def month_series(start: str, stop: str):
    """``(year, month)`` pairs of the months in ``[start, stop)``, both given as
    ``YYYY-MM``.  A parameter list, bounded by its arguments."""
    y, m = (int(p) for p in start.split("-"))
    ys, ms = (int(p) for p in stop.split("-"))
    out = []
    while (y, m) < (ys, ms):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


# Polish month names and short weekday names, Monday (1) to Sunday (7), as the
# charts label them.
MONTH_NAMES = ["Styczeń", "Luty", "Marzec", "Kwiecień", "Maj", "Czerwiec", "Lipiec",
               "Sierpień", "Wrzesień", "Październik", "Listopad", "Grudzień"]
WEEKDAY_NAMES = ["Pon", "Wt", "Śr", "Czw", "Pt", "Sob", "Nd"]


def calendar_label(n, names: list[str]) -> Column:
    """Name of a 1-based month or weekday number; NULL when out of range."""
    idx = _col(n).cast("int")
    arr = F.array(*[F.lit(x) for x in names])
    return F.when((idx >= 1) & (idx <= len(names)), F.element_at(arr, idx))
