"""Headcount and revenue bounds from bucket text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config
from .text import by_name, col_of, utrim


@by_name
def headcount_bounds(c: Column | str, open_max: int = config.OPEN_HEADCOUNT_MAX) -> tuple[Column, Column]:
    """(min, max) integers of headcount text such as `10 - 49`, `1,000+` or `7`.

    Commas are removed and the text trimmed. `n+` gives (n, open_max); two or
    more digit runs give the first two; one gives (n, n); none gives NULLs.
    """
    t = utrim(F.regexp_replace(col_of(c), ",", ""))
    nums = F.transform(F.regexp_extract_all(t, F.lit(r"[0-9]+"), 0),
                       lambda x: x.try_cast("int"))
    n = F.size(nums)
    first = F.get(nums, 0)
    plus = t.endswith("+")
    lo = F.when(t.isNull() | (t == ""), None).when(n >= 1, first)
    hi = (F.when(t.isNull() | (t == ""), None)
          .when(plus & (n >= 1), F.lit(open_max))
          .when(n >= 2, F.get(nums, 1))
          .when(n == 1, first))
    return lo.cast("int"), hi.cast("int")


@by_name
def revenue_bounds(c: Column | str, buckets=config.REVENUE_BUCKETS) -> tuple[Column, Column]:
    """(min, max) dollars of an exact registry revenue bucket, else NULLs."""
    t = utrim(col_of(c))
    lo = hi = None
    for text, (a, b) in buckets.items():
        lo = F.when(t == text, F.lit(a)) if lo is None else lo.when(t == text, F.lit(a))
        hi = F.when(t == text, F.lit(b)) if hi is None else hi.when(t == text, F.lit(b))
    return lo.cast("long"), hi.cast("long")


@by_name
def lenient_int(c: Column | str) -> Column:
    """Text read as a number and truncated toward zero; NULL when not numeric."""
    return utrim(col_of(c)).try_cast("double").try_cast("long")
