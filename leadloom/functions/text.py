"""Text helpers built from Spark's built-in column functions.

All of them stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

# One Unicode white-space character (Java's \s under UNICODE_CHARACTER_CLASS
# plus the separators and the ASCII information separators that Python's
# str.strip() also removes).
WS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"
_EDGE_WS = rf"(?U)^{WS}+|{WS}+$"
_ANY_WS = rf"(?U){WS}+"
# A character that makes a word: letters, digits and underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"


def by_name(fn):
    """Memoise a Column builder when every argument is hashable (column names,
    rule sets, literals). Column expressions are immutable, so one built for
    `website` serves every DataFrame that has a `website` column; building a
    large expression costs many JVM round trips, so this keeps job set-up
    cheap when the same jobs run again."""
    @functools.lru_cache(maxsize=4096)
    def cached(_jvm, *args, **kwargs):
        return fn(*args, **kwargs)

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        # Columns wrap JVM objects: key the cache by the running JVM gateway.
        sc = SparkContext._active_spark_context
        token = id(sc._gateway) if sc is not None else None
        try:
            return cached(token, *args, **kwargs)
        except TypeError:
            return fn(*args, **kwargs)

    return wrapper


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body` (a function of one Column).

    Column expressions are trees: a sub-expression used three times is
    evaluated three times and triples the plan. Binding it as a lambda
    variable keeps both the plan and the per-row work linear.
    """
    return F.get(F.transform(F.array(value), body), 0)


@by_name
def utrim(c: Column | str) -> Column:
    """Trim Unicode white space from both ends (Spark's trim only drops spaces)."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


@by_name
def blank_null(c: Column | str) -> Column:
    """Trimmed text, or NULL when the value is NULL or only white space."""
    return F.nullif(utrim(c), F.lit(""))


@functools.cache
def _accented() -> tuple[str, str]:
    """Lower-case letters with accents, and the same letters without."""
    pairs = [(chr(c), unicodedata.normalize("NFD", chr(c))) for c in range(0xC0, 0x2000)]
    pairs = [(c, d[0]) for c, d in pairs if len(d) > 1 and c == c.lower() and all(unicodedata.combining(m) for m in d[1:])]
    return "".join(c for c, _ in pairs), "".join(d for _, d in pairs)


@by_name
def plain_letters(c: Column | str) -> Column:
    """Lower-cased text without accents, white space and apostrophes, for comparing names and addresses."""
    return F.regexp_replace(F.translate(F.lower(col_of(c)), *_accented()), rf"(?U)(?:{WS}|\p{{M}}|['’‘ʼ])+", "")


def first_non_blank(*cols) -> Column:
    """The first argument that is not blank, trimmed; NULL if all are."""
    return F.coalesce(*[blank_null(c) for c in cols])


@by_name
def is_blank(c: Column | str) -> Column:
    return blank_null(c).isNull()


@by_name
def collapse_ws(c: Column | str) -> Column:
    """Collapse every run of white space to one space and trim."""
    return utrim(F.regexp_replace(col_of(c), _ANY_WS, " "))


def _escape(word: str) -> str:
    out = []
    for ch in word:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\-/" else ch)
    return "".join(out)


def word_regex(words: tuple[str, ...] | list[str]) -> str:
    """Regex matching any of `words` not touching a letter, digit or underscore."""
    return rf"(?<!{WORD_CHAR})(?:" + "|".join(_escape(w) for w in words) + rf")(?!{WORD_CHAR})"


def contains_any(c: Column, phrases=(), words=()) -> Column:
    """True when lower-cased `c` contains any phrase (substring) or any whole word.

    `c` should already be lower-cased. NULL input gives NULL. Substrings use
    `contains` (a byte search inside generated code); a whole word needs a
    regex, which only runs when the word occurs as a substring at all.
    """
    cond = None
    for p in phrases:
        t = c.contains(p)
        cond = t if cond is None else (cond | t)
    for w in words:
        t = c.contains(w) & c.rlike(word_regex((w,)))
        cond = t if cond is None else (cond | t)
    return F.lit(False) if cond is None else cond
