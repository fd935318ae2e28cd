"""Release-date parsing and calendar bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store release-date layouts, tried in this order; month names are English.
RELEASE_DATE_FORMATS = [
    "MMM d, yyyy",
    "d MMM, yyyy",
    "MMMM d, yyyy",
    "MMM yyyy",
    "MMMM yyyy",
    "yyyy-MM-dd",
]


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space in the Unicode sense."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


# Text shapes that can match each layout; a text of another shape cannot parse,
# so it is not handed to the parser at all (failed parses are costly).
_SHAPES = [
    (r"^[A-Za-z]+ \d+, \d+$", ["MMM d, yyyy", "MMMM d, yyyy"]),
    (r"^\d+ [A-Za-z]+, \d+$", ["d MMM, yyyy"]),
    (r"^[A-Za-z]+ \d+$", ["MMM yyyy", "MMMM yyyy"]),
    (r"^\d+-\d+-\d+$", ["yyyy-MM-dd"]),
]


def parse_release_date(col: Column | str) -> Column:
    """Midnight of the date in free store text; NULL when no layout matches the whole text.

    Layouts are tried in ``RELEASE_DATE_FORMATS`` order; each text is only
    tried against the layouts its shape allows, which gives the same result.
    """
    text = strip_ws(F.col(col) if isinstance(col, str) else col)
    out = F.lit(None).cast("timestamp")
    for pattern, fmts in reversed(_SHAPES):
        parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in fmts])
        out = F.when(text.rlike(pattern), parsed).otherwise(out)
    return out


FREQUENCIES = ("D", "W", "M")


def bin_label(ts: Column | str, freq: str) -> Column:
    """Label of the calendar bin holding ``ts``.

    ``D``: the date; ``W``: the Sunday ending its Monday-to-Sunday week;
    ``M``: the last day of its month.
    """
    d = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    if freq == "D":
        return d
    if freq == "W":
        return F.date_add(d, 6 - F.weekday(d))
    if freq == "M":
        return F.last_day(d)
    raise ValueError(f"unsupported frequency {freq!r}; use one of {FREQUENCIES}")


def bin_step_sequence(first: Column, last: Column, freq: str) -> Column:
    """Every bin label from ``first`` to ``last`` inclusive, consecutive at ``freq``."""
    if freq == "D":
        return F.sequence(first, last, F.expr("INTERVAL 1 DAY"))
    if freq == "W":
        return F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))
    if freq == "M":
        starts = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
        return F.transform(starts, lambda d: F.last_day(d))
    raise ValueError(f"unsupported frequency {freq!r}; use one of {FREQUENCIES}")


def snapshot_key(ts: Column | str) -> Column:
    """Minute-resolution collection key, ``yyyy-MM-dd-HH-mm`` in the session zone (UTC)."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM-dd-HH-mm")
