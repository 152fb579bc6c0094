"""Country codes and location text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config
from .text import blank_null, by_name, col_of, utrim


@by_name
def country_code(c: Column | str,
                 aliases=config.COUNTRY_ALIASES,
                 us_states=config.US_STATE_CODES,
                 ca_provinces=config.CA_PROVINCE_CODES) -> Column:
    """Map country text to US, UK, CA or AU; NULL otherwise.

    Names and abbreviations compare trimmed and lower-cased, in order; then the
    trimmed text is tested case-sensitively against US state codes (and DC) and
    Canadian province codes, so bare `CA` is Canada and `tx` is nothing.
    """
    t = utrim(col_of(c))
    low = F.lower(t)
    expr = None
    for code, names in aliases:
        cond = low.isin(*names)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    expr = expr.when(t.isin(*us_states), F.lit("US")).when(t.isin(*ca_provinces), F.lit("CA"))
    return expr.otherwise(F.lit(None).cast("string"))


@by_name
def split_location(c: Column | str) -> tuple[Column, Column, Column]:
    """(city, region, country) of comma-separated location text.

    Two parts are city and country; three or more give first, second and last.
    One part is a city only.
    """
    parts = F.transform(F.split(col_of(c), ","), lambda p: utrim(p))
    n = F.size(parts)
    city = blank_null(F.get(parts, 0))
    region = F.when(n >= 3, blank_null(F.get(parts, 1)))
    country = F.when(n >= 2, blank_null(F.element_at(parts, -1)))
    return city, region, country


@by_name
def location_country(c: Column | str) -> Column:
    """Country code of a directory location such as `San Diego, CA`: a US state code or a country's name after the last comma."""
    last = utrim(F.element_at(F.split(col_of(c), ","), -1))
    expr = F.when(last.isin(*config.US_STATE_CODES), "US")
    for name, code in config.LOCATION_COUNTRIES.items():
        expr = expr.when(F.lower(last) == name, code)
    return expr
