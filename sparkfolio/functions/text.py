"""Text column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space, which includes the no-break space U+00A0 and the
# newlines that Spark's ``trim`` keeps.
_WS = r"(?U)\s"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(text), rf"^{_WS}+|{_WS}+$", "")


def clean_text(text) -> Column:
    """Lower-case (full Unicode) and strip surrounding white space."""
    return F.lower(strip_space(text))


def remove_spaces(text) -> Column:
    """Remove every plain space and no-break space."""
    return F.regexp_replace(_col(text), r"[ \u00a0]", "")


def parse_salary(text) -> Column:
    """Salary text such as ``12 000 – 18 000 PLN`` as a struct
    ``(low, high, currency)``.

    Spaces and no-break spaces are removed; the currency is the last three
    characters; the rest must be one amount (low = high) or two amounts joined
    by an en dash.  Anything else, such as ``n/a``, gives NULL in all three.
    """
    compact = remove_spaces(strip_space(text))
    head = F.left(compact, F.length(compact) - F.lit(3))
    currency = F.right(compact, F.lit(3))
    pair = r"^([0-9]+)–([0-9]+)$"
    is_pair = head.rlike(pair)
    is_single = head.rlike(r"^[0-9]+$")
    ok = (F.length(compact) > 3) & (is_pair | is_single)
    low = F.when(is_pair, F.regexp_extract(head, pair, 1)).otherwise(head).try_cast("bigint")
    high = F.when(is_pair, F.regexp_extract(head, pair, 2)).otherwise(head).try_cast("bigint")
    return F.struct(F.when(ok, low).alias("low"), F.when(ok, high).alias("high"),
                    F.when(ok, currency).alias("currency"))
