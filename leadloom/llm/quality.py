"""Document quality by weak supervision.

Each rule looks at one property of a document and votes good (1), bad (-1) or
abstains (0). Expectation-maximisation over the counts of vote patterns
estimates how each rule votes on good and on bad documents, without labels,
and the posterior probability of `good` decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.text import BLANK_RUN, packed, words
from leadloom.session import cut_lineage

#: Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "on", "be", "this",
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "qui", "dans", "en",
    "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "von", "zu", "den",
    "el", "los", "las", "y", "una", "por", "para", "con", "del", "se",
)


@dataclass(frozen=True)
class Rule:
    """Votes bad where `value` is at least `bad`, good where it is at most
    `good`, and abstains between them; with `falling`, the other way round."""

    name: str
    value: Column
    good: float
    bad: float
    falling: bool = False

    def vote(self) -> Column:
        v = self.value
        low, high = (self.bad, self.good) if self.falling else (self.good, self.bad)
        at_low, at_high = (-1, 1) if self.falling else (1, -1)
        return F.when(v <= low, at_low).when(v >= high, at_high).otherwise(0)


def measures(text: Column) -> dict[str, Column]:
    """Counts that need the text itself, not its words."""
    count = lambda keep: F.char_length(F.regexp_replace(text, keep, "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "word_chars": count(BLANK_RUN),
        "n_symbols": count(r"[^#*$%&|<>]+"),
        "n_capitals": count(r"[^\p{Lu}]+"),
        "n_letters": count(r"[^\p{L}]+"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }


def rules() -> list[Rule]:
    """The rules over the measured columns."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return [
        Rule("symbols", F.col("n_symbols") / chars, 0.01, 0.05),
        Rule("capitals", F.col("n_capitals") / F.greatest(F.col("n_letters"), F.lit(1)), 0.08, 0.3),
        Rule("letters", F.col("n_letters") / chars, 0.9, 0.75, falling=True),
        Rule("function_words", F.col("n_function_words") / n, 0.15, 0.05, falling=True),
        Rule("repeated_words", F.col("n_repeat_words") / n, 0.05, 0.2),
        Rule("repeated_lines", F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.0, 0.2),
        Rule("word_length", F.abs(F.col("word_chars") / n - 6), 2.5, 5.0),
    ]


def measure(docs: DataFrame) -> DataFrame:
    """`row` (all input columns) and the counts that the rules read.

    `n_repeat_words` counts the words inside three-word windows that occur
    twice or more in the text. Windows are compared by 64-bit hashes within one
    document; only documents that repeat a window pay for ordering them.
    """
    text = F.coalesce(F.col("row")["text"], F.lit(""))
    df = packed(docs).withColumn("words", words(F.col("row")["text"])).withColumn(
        "windows", F.slice(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))),
                           F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))))
    df = df.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda w, i: w["h"] == F.get("placed", i)["h"]
    df = df.withColumn("starts", F.sort_array(F.transform(
        F.filter("placed", lambda w, i: F.coalesce(same(w, i - 1), F.lit(False)) | F.coalesce(same(w, i + 1), F.lit(False))),
        lambda w: w["i"])))
    covered = F.aggregate(
        F.transform("starts", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - p, F.lit(3)))),
        F.lit(0), lambda a, b: a + b)
    return df.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(*FUNCTION_WORDS))).cast("long").alias("n_function_words"),
        *[c.alias(name) for name, c in measures(text).items()])


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and for each rule the probability of every vote given the class."""

    prior: float
    given_good: list[dict[int, float]]
    given_bad: list[dict[int, float]]

    def log_odds(self, votes: list[Column]) -> Column:
        """Log odds of `good` for a document with these votes."""
        total = F.lit(math.log(self.prior / (1 - self.prior)))
        for vote, good, bad in zip(votes, self.given_good, self.given_bad, strict=True):
            weight = {v: math.log(good[v] / bad[v]) for v in (-1, 0, 1)}
            total = total + F.when(vote == -1, weight[-1]).when(vote == 1, weight[1]).otherwise(weight[0])
        return total


def fit_votes(patterns: Iterable[tuple[tuple[int, ...], int]], rounds: int = 50) -> VoteModel:
    """Fit the model to (votes, documents) counts by expectation-maximisation.

    It starts from the balance of votes. One added document per vote keeps
    every probability above zero. Abstaining says nothing about the class, so
    its probability is shared by both classes; and a rule never weighs against its own vote.
    """
    patterns = [(votes, n) for votes, n in patterns if n]
    if not patterns:
        return VoteModel(0.5, [], [])
    m, total = len(patterns[0][0]), sum(n for _, n in patterns)
    good = [1 / (1 + math.exp(-sum(votes))) for votes, _ in patterns]
    for _ in range(rounds):
        prior = min(0.99, max(0.01, sum(g * n for g, (_, n) in zip(good, patterns, strict=True)) / total))
        model = VoteModel(prior, [], [])
        for j in range(m):
            tally = {True: {-1: 1.0, 1: 1.0}, False: {-1: 1.0, 1: 1.0}}
            for g, (votes, n) in zip(good, patterns, strict=True):
                if votes[j]:
                    tally[True][votes[j]] += g * n
                    tally[False][votes[j]] += (1 - g) * n
            up = {c: t[1] / (t[1] + t[-1]) for c, t in tally.items()}
            up[False] = min(up[False], up[True])
            model.given_good.append({1: up[True], -1: 1 - up[True], 0: 1.0})
            model.given_bad.append({1: up[False], -1: 1 - up[False], 0: 1.0})
        start = math.log(prior / (1 - prior))
        good = [1 / (1 + math.exp(-max(-500, min(500, start + sum(
            math.log(model.given_good[j][v] / model.given_bad[j][v]) for j, v in enumerate(votes))))))
            for votes, _ in patterns]
    return model


def judge_quality(docs: DataFrame, columns: list[str] | None = None, min_words: int = 50,
                  max_repeat_share: float = 0.5, min_posterior: float = 0.5) -> DataFrame:
    """The given columns of `docs` (all by default) and a struct `quality` with the measures, the votes,
    `posterior`, `base_failed` and `kept`.

    `base_failed` marks documents of fewer than `min_words` words or with more
    than `max_repeat_share` of their words in repeated three-word windows; they are
    never kept and do not teach the model. The others are kept where the
    posterior probability of good quality is at least `min_posterior`.

    The driver sees only counts of vote patterns, at most three to the power of
    the number of rules. The measured table is written once, so that texts are
    read and split once. A null text has no words. Repeated rows are judged
    alike and all stay; an existing column `quality` is replaced; an empty table gives an empty table.
    """
    columns = [c for c in columns or docs.columns if c != "quality"]
    checks = rules()
    measured = measure(docs).withColumn("row", F.struct(*[F.col("row")[c].alias(c) for c in columns]))
    measured = measured.withColumns({f"vote_{r.name}": r.vote() for r in checks}).withColumn(
        "base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words")))
    measured = cut_lineage(measured, "quality")
    votes = [f"vote_{r.name}" for r in checks]
    counts = measured.where(~F.col("base_failed")).groupBy(*votes).count().collect()
    model = fit_votes((tuple(r[v] for v in votes), r["count"]) for r in counts)
    odds = model.log_odds([F.col(v) for v in votes]) if model.given_good else F.lit(0.0)
    judged = measured.withColumn("posterior", 1 / (1 + F.exp(-odds)))
    return judged.select(*[F.col("row")[c].alias(c) for c in columns], F.struct(
        *[c for c in measured.columns if c != "row"], "posterior",
        (~F.col("base_failed") & (F.col("posterior") >= min_posterior)).alias("kept")).alias("quality"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the base counts, whether it fails the base rules, and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    q = F.col("quality")
    return judge_quality(docs, ["doc_id"]).select(
        "doc_id", *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                            "base_failed", "kept", "posterior")])
