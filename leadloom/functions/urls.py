"""URL pieces: profile slugs and directory redirect targets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config
from .text import by_name, col_of, let, utrim

_SLUG_SUFFIX_RUN = "(?:" + "|".join(config.SLUG_SUFFIXES) + ")+$"


@by_name
def person_slug(c: Column | str) -> Column:
    """Lower-cased path segment after `/in/`; NULL without one."""
    seg = F.regexp_extract(col_of(c), r"/in/([^/?#]+)", 1)
    return F.nullif(F.lower(seg), F.lit(""))


@by_name
def company_slug(c: Column | str) -> Column:
    """Normalised company-page slug: the segment after `/company/`, lower-cased,
    letters and digits only, with corporate endings stripped repeatedly.

    One regex strips the whole run of trailing endings at once; because no
    ending is a suffix of another, this equals stripping them one by one.
    """
    return reduced_name(F.regexp_extract(col_of(c), r"/company/([^/?#]*)", 1))


def reduced_name(name: Column) -> Column:
    """The letters and digits of a company name, lower-cased, without corporate endings; NULL if nothing is left."""
    alnum = F.regexp_replace(F.lower(name), "[^a-z0-9]", "")
    return F.nullif(F.regexp_replace(alnum, _SLUG_SUFFIX_RUN, ""), F.lit(""))


def _query_param(url: Column, name: str) -> Column:
    """Raw value of a query parameter: NULL when absent, '' when it has no value."""
    pattern = rf"^[^#]*?[?&]{name}=([^&#]*)"
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))


def percent_decode(c: Column) -> Column:
    """`c` with every valid `%XX` decoded; a bare `%` and `+` stay as they are."""
    valid = F.regexp_replace(F.replace(c, F.lit("+"), F.lit("%2B")), "%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(valid)


@by_name
def resolve_redirect(c: Column | str, params=("u", "url", "provider_website")) -> Column:
    """Off-site target of a directory redirect link, else the trimmed link.

    The first present parameter of `params` is percent-decoded twice, trimmed and
    given `https://` when it lacks a scheme. Blank gives NULL.
    """
    def unwrap(w: Column) -> Column:
        target = F.coalesce(*[_query_param(w, p) for p in params])
        with_scheme = let(utrim(percent_decode(percent_decode(target))), lambda d: F.when(
            (d == "") | d.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"), d).otherwise(F.concat(F.lit("https://"), d)))
        return let(with_scheme, lambda t: F.coalesce(t, w))

    return let(utrim(col_of(c)), lambda w: F.nullif(unwrap(w), F.lit("")))
