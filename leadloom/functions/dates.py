"""Dates in the loose text forms vendors deliver, and whole-month ages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import by_name, col_of, utrim

# Funding-date formats, tried in order: `Sep 1, 2025`, `September 01, 2025`,
# `2025-09-01`, `Sep 2025`, `2025`.
FUNDING_DATE_FORMATS = ("MMM d, yyyy", "MMMM d, yyyy", "yyyy-MM-dd", "MMM yyyy", "yyyy")
# Start-date text of a profile position: `Mar 2025`, `March 2025`, `2025`.
START_TEXT_FORMATS = ("MMM yyyy", "MMMM yyyy", "yyyy")

MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct",
                       "nov", "dec")


@by_name
def parse_loose_date(c: Column | str, formats=FUNDING_DATE_FORMATS) -> Column:
    """First format that parses the trimmed text; years must have four digits."""
    t = utrim(col_of(c))
    # Spark's `yyyy` also takes shorter or longer years; insist on exactly four.
    four_digit_year = t.rlike(r"(?<![0-9])[0-9]{4}(?![0-9])") & ~t.rlike(r"[0-9]{5}")
    return F.when(four_digit_year, F.coalesce(*[F.try_to_date(t, f) for f in formats]))


def months_since(year: Column, month: Column, as_of: _dt.date) -> Column:
    """Whole calendar months from (year, month) to `as_of`, ignoring days."""
    return ((F.lit(as_of.year) - year) * 12 + (F.lit(as_of.month) - month)).cast("int")


@by_name
def month_number(c: Column | str) -> Column:
    """Month from a name (first three letters, any case) or a number text."""
    t = F.lower(utrim(col_of(c)))
    named = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                             F.substring(t, 1, 3))
    return F.when(named > 0, named.cast("int")).otherwise(t.try_cast("int"))
