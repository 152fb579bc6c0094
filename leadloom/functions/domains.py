"""Registrable domains from URLs, hosts and email addresses.

Spark has no public-suffix function. The rules arrive as a table (`suffix`,
`kind` in normal / wildcard / exception), a reference list that does not grow
with the data. They become one hashed constant inside the expression, so every row
resolves its domain in a projection, without a join or shuffle, and a row costs
the same whatever the number of rules.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import by_name, col_of, let, utrim


@dataclass(frozen=True)
class SuffixRules:
    normal: frozenset
    wildcard: frozenset  # the part after `*.`
    exception: frozenset

    @cached_property
    def buckets(self) -> list[str]:
        """The rules, each after a mark of its kind, dealt out by checksum."""
        marked = [(r, mark) for mark, rules in (("=", self.normal), ("*", self.wildcard), ("!", self.exception))
                  for r in sorted(rules)]
        found = [" "] * (1 + len(marked))
        for rule, mark in marked:
            found[zlib.crc32(rule.encode()) % len(found)] += f"{mark}{rule} "
        return found

    @staticmethod
    def from_rows(rows) -> "SuffixRules":
        normal, wildcard, exception = set(), set(), set()
        for suffix, kind in rows:
            if suffix is None:
                continue
            s = suffix.strip().lower()
            k = (kind or "normal").strip().lower()
            if k == "wildcard":
                wildcard.add(s[2:] if s.startswith("*.") else s)
            elif k == "exception":
                exception.add(s[1:] if s.startswith("!") else s)
            else:
                normal.add(s)
        return SuffixRules(frozenset(normal), frozenset(wildcard), frozenset(exception))

    @staticmethod
    def from_table(suffixes: DataFrame) -> "SuffixRules":
        """The rules of a table with the columns `suffix` and `kind`."""
        return SuffixRules.from_rows([(r[0], r[1]) for r in suffixes.select("suffix", "kind").collect()])


@by_name
def host_of(c: Column | str) -> Column:
    """Lower-case host of a URL, bare host or email address ('' when absent).

    Trims Unicode white space, lower-cases, drops a leading `scheme://`, keeps
    what follows the last `@`, cuts at the first `/`, `?`, `#` or `:` and drops
    trailing dots.
    """
    s = F.lower(utrim(col_of(c)))
    s = F.regexp_replace(s, r"^[a-z][a-z0-9+.\-]*://", "")
    s = F.regexp_replace(s, r"^.*@", "")
    s = F.regexp_extract(s, r"^[^/?#:]*", 0)
    return F.regexp_replace(s, r"\.+$", "")


@by_name
def registrable_domain(c: Column | str, rules: SuffixRules) -> Column:
    """Registrable domain (suffix plus one label) of `c`, or NULL.

    The public suffix is the longest trailing run of labels equal to a normal
    rule or matching a wildcard rule (`*` is one label, which may be empty); a matching exception rule wins and gives
    that rule minus its first label. NULL when no rule matches or no non-empty
    label precedes the suffix.
    """
    # One string literal, which Spark splits once while planning.
    buckets = F.split(F.lit("\n".join(rules.buckets)), "\n")

    def resolve(labels: Column) -> Column:
        # Each trailing run of labels with the few rules that share its checksum.
        runs = F.transform(labels, lambda _, i: let(
            F.array_join(F.slice(labels, i + 1, F.size(labels)), "."),
            lambda run: F.struct(run.alias("run"), F.get(buckets, (
                F.crc32(run.cast("binary")) % len(rules.buckets)).cast("int")).alias("near"))))

        def pick(runs: Column) -> Column:
            is_rule = lambda mark, r: F.coalesce(r["near"].contains(F.concat(F.lit(" " + mark), r["run"], F.lit(" "))), F.lit(False))
            excepted = F.array_position(F.transform(runs, lambda r: is_rule("!", r)), F.lit(True))
            matched = F.array_position(F.transform(
                runs, lambda r, i: is_rule("=", r) | is_rule("*", F.get(runs, i + 1))), F.lit(True))
            # Position of the label before the suffix, from 1.
            before = let(excepted, lambda e: F.when(e > 0, e).otherwise(matched - 1)).cast("int")
            return let(before, lambda b: F.when((b > 0) & (F.get(labels, b - 1) != ""), F.get(runs, b - 1)["run"]))

        return let(runs, pick)

    return let(F.split(host_of(c), r"\.", -1), resolve)
