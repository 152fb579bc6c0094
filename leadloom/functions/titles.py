"""Job-title rules: seniority tiers, recovery classes and contact flags.

Every rule is a regular expression compiled from the phrase lists in
`leadloom.config`, evaluated by Spark's `rlike` on the lower-cased title.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config
from .text import WORD_CHAR, by_name, col_of, contains_any, word_regex


def _low(title: Column | str) -> Column:
    return F.lower(col_of(title))


def tier_rank(title: Column | str, tiers, default: int = 4) -> Column:
    """First tier whose phrase occurs in the title; `default` otherwise (also for NULL)."""
    t = _low(title)
    expr = None
    for rank, phrases in tiers:
        cond = F.coalesce(contains_any(t, phrases), F.lit(False))
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(default)).cast("int")


@by_name
def discovery_rank(title: Column | str) -> Column:
    return tier_rank(title, config.DISCOVERY_TIERS)


@by_name
def qualify_rank(title: Column | str) -> Column:
    return tier_rank(title, config.QUALIFY_TIERS)


@by_name
def recovery_class(title: Column | str, classes=config.RECOVERY_CLASSES,
                   other: str = config.RECOVERY_OTHER) -> Column:
    """Founder/CEO, Sales Leader, Sales/Growth or Other (NULL title is Other)."""
    t = _low(title)
    expr = None
    for label, phrases, words in classes:
        cond = F.coalesce(contains_any(t, phrases, words), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


@by_name
def is_sales(title: Column | str) -> Column:
    t = _low(title)
    return F.coalesce(contains_any(t, config.SALES_SUBSTRINGS, config.SALES_WORDS), F.lit(False))


# A whole-word vp, svp or evp (a dot allowed after each letter) or a vice
# president title, followed anywhere later by the word "sales".
_VP_WORD = rf"(?<!{WORD_CHAR})(?:[se]\.?)?v\.?p\.?(?!{WORD_CHAR})"
_EXCLUDED_VP_SALES = (rf"(?sU)(?:{_VP_WORD}|vice president).*"
                      rf"(?<!{WORD_CHAR})sales(?!{WORD_CHAR})")


@by_name
def excluded_vp_sales(title: Column | str) -> Column:
    return F.coalesce(_low(title).rlike(_EXCLUDED_VP_SALES), F.lit(False))


@by_name
def is_contact(title: Column | str) -> Column:
    """Whether a title is a real outreach contact; the first rule that applies wins."""
    t = _low(title)
    f = F.lit(False)
    return (F.when(t.isNull(), f)
            .when(excluded_vp_sales(t), f)
            .when(t.contains("founder"), F.lit(True))
            .when(contains_any(t, config.NON_CONTACT_SUBSTRINGS, config.NON_CONTACT_WORDS), f)
            .when(contains_any(t, ("chief executive",), config.EXECUTIVE_WORDS), F.lit(True))
            .when(t.contains("president") & ~t.contains("vice president"), F.lit(True))
            .otherwise(is_sales(t)))


# Leader titles whose holders are checked for a recent start.
_LEADER = ("(?sU)head of sales|head of growth|head of revenue|head of business development"
           "|chief revenue|chief commercial|" + word_regex(("cro",))
           + "|(?:vp|vice president|director).*sales|vp.*growth")


@by_name
def is_leader_title(title: Column | str) -> Column:
    return F.coalesce(_low(title).rlike(_LEADER), F.lit(False))


@by_name
def seniority_label(rank: Column | str, labels=config.SENIORITY_LABELS) -> Column:
    r = col_of(rank)
    expr = None
    for k, v in labels.items():
        expr = F.when(r == k, F.lit(v)) if expr is None else expr.when(r == k, F.lit(v))
    return expr.otherwise(F.lit("Other"))
