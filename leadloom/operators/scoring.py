"""Lead scores, rescaled deliverable scores, tiers, grades and the exports.

Scores are sums of `when` expressions (whole-stage code generated). Rescaling
needs one global (min, max): a single-row aggregate that is cross-joined as a
broadcast, never a collect. Ranks come from `ranking.global_rank`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from .ranking import global_rank


def lead_score(leads: DataFrame, w: config.ScoreWeights = config.ScoreWeights()) -> DataFrame:
    """Add `lead_score` (capped at 100) and `qualification_notes` in rule order."""
    def txt(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    parts: list[tuple[Column, Column, Column | None]] = [
        (F.col("hiring_signal") == "Yes", F.lit(w.hiring),
         F.concat(F.lit("Hiring:"), F.substring(txt("hiring_job_title"), 1, w.hiring_title_chars))),
        (F.col("tech_stack_tier") == "HIGH", F.lit(w.tech_high),
         F.concat(F.lit("Uses outbound tool:"), txt("tech_stack_tools"))),
        (F.col("tech_stack_tier") == "MED", F.lit(w.tech_med), F.concat(F.lit("CRM:"), txt("tech_stack_tools"))),
        (F.col("new_sales_hire_tier") == "HIGH", F.lit(w.new_hire_high),
         F.concat(F.lit("New sales leader<=6mo:"), txt("new_sales_hire_role"))),
        (F.col("new_sales_hire_tier") == "MED", F.lit(w.new_hire_med),
         F.concat(F.lit("New sales leader<=12mo:"), txt("new_sales_hire_role"))),
        (F.col("funding_intent") == "HIGH", F.lit(w.funding_high),
         F.concat(F.lit("Funded<=12mo:"), txt("last_funding_type"))),
        (F.col("funding_intent") == "MED", F.lit(w.funding_med), F.lit("Funded<=24mo")),
        (F.col("linkedin_post_topic") == "HIGH", F.lit(w.post_high),
         F.lit("Posts on cold-email/deliverability(HIGH)")),
        (F.col("linkedin_post_topic") == "MED", F.lit(w.post_med), F.lit("Posts on outbound/GTM(MED)")),
        (F.length(F.trim(txt("email"))) > 0, F.lit(w.email), F.lit("Verified email")),
    ]
    seniority = (F.when(F.col("contact_seniority") == "Sales Leader", w.sales_leader)
                 .when(F.col("contact_seniority").isin("Founder/CEO", "Sales/Growth"), w.founder_or_growth)
                 .otherwise(w.other_seniority))
    leader = F.when(F.coalesce(F.col("company_has_sales_leader"), F.lit(False)), w.has_sales_leader).otherwise(0)
    total = sum((F.when(F.coalesce(c, F.lit(False)), p).otherwise(0) for c, p, _ in parts), F.lit(0))
    total = total + seniority + leader
    notes = F.concat_ws(" | ", *[F.when(F.coalesce(c, F.lit(False)), n) for c, _, n in parts])
    return leads.withColumn("lead_score", F.least(F.lit(w.cap), total).cast("int")).withColumn(
        "qualification_notes", F.nullif(notes, F.lit("")))


def with_rescaled(df: DataFrame, score: str, out: str, r: config.Rescale = config.Rescale()) -> DataFrame:
    """Min-max rescale of `score` into [lo, hi], rounded half to even.

    A zero span counts as 1, so equal scores all map to `lo`.
    """
    bounds = df.agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    j = df.crossJoin(F.broadcast(bounds))
    span = (F.col("_hi") - F.col("_lo")).cast("double")
    span = F.when(span == 0, F.lit(1.0)).otherwise(span)
    raw = F.coalesce(F.col(score).cast("double"), F.lit(0.0))
    val = F.lit(r.lo) + (raw - F.col("_lo").cast("double")) / span * F.lit(r.hi - r.lo)
    return j.withColumn(out, F.bround(val, 0).cast("int")).drop("_lo", "_hi")


def tier(score: Column) -> Column:
    return (F.when(score >= 90, F.lit(config.TIER_HOT)).when(score >= 80, F.lit(config.TIER_WARM))
            .otherwise(F.lit(config.TIER_QUALIFIED)))


def grade(score: Column) -> Column:
    return (F.when(score <= 76, F.lit("C")).when(score <= 82, F.lit("B"))
            .when(score <= 90, F.lit("A")).otherwise(F.lit("A+")))


CONSOLIDATED_COLUMNS = ["rank", "lead_score", "tier", "company_name", "domain", "country",
                        "contact_name", "contact_title", "contact_seniority", "hiring_signal",
                        "tech_stack_tier", "funding_intent", "new_sales_hire_tier",
                        "linkedin_post_topic", "qualification_notes", "email", "email_status"]


def consolidated_export(scored: DataFrame) -> DataFrame:
    """One primary per company, score rescaled among them, three tiers, a rank."""
    p = scored.where(F.col("is_primary_contact") == "Yes")
    p = with_rescaled(p, "lead_score", "_scaled").drop("lead_score").withColumnRenamed("_scaled", "lead_score")
    p = p.withColumn("tier", tier(F.col("lead_score")))
    ranked = global_rank(p, [F.col("lead_score").desc(), F.col("domain").asc()], out="rank")
    return ranked.select(*CONSOLIDATED_COLUMNS)


def lead_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What changed between two consolidated exports: companies that came, went or changed tier, and signals won or lost."""
    held = {"hiring": F.col("hiring_signal") == "Yes", "tech_stack": F.col("tech_stack_tier").isNotNull(), "funding": F.col("funding_intent").isNotNull(),
            "new_hire": F.col("new_sales_hire_tier").isNotNull(), "post": F.col("linkedin_post_topic").isNotNull()}
    signals = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in held.items()]))
    side = lambda df, name: df.select("domain", *[c.alias(f"{name}_{what}") for what, c in
                                                  (("rank", F.col("rank")), ("tier", F.col("tier")), ("signals", signals))])
    j = side(old, "old").join(side(new, "new"), "domain", "full")
    # Tiers are numbered, the best with 1.
    change = (F.when(F.col("old_rank").isNull(), "new").when(F.col("new_rank").isNull(), "gone")
              .when(F.col("new_tier") < F.col("old_tier"), "up").when(F.col("new_tier") > F.col("old_tier"), "down").otherwise("same"))
    had, has = [F.coalesce(c, F.array().cast("array<string>")) for c in ("old_signals", "new_signals")]
    return j.select("domain", change.alias("change"), "old_rank", "new_rank", "old_tier", "new_tier",
                    F.array_except(has, had).alias("gained"), F.array_except(had, has).alias("lost"))


def best_per_company(scored: DataFrame) -> DataFrame:
    """The primary contact, or the top-scored contact where none is primary."""
    # min_by over (not primary, -score, name is NULL, name): the primary
    # first, then the highest score, then the smallest name with NULLs last.
    neg = F.struct((F.col("is_primary_contact") != "Yes").alias("a"), (-F.col("lead_score")).alias("b"),
                   F.col("contact_name").isNull().alias("c0"), F.col("contact_name").alias("c"))
    cols = [c for c in scored.columns if c != "domain"]
    b = scored.groupBy("domain").agg(F.min_by(F.struct(*cols), neg).alias("r"))
    return b.select("domain", "r.*")


def final_export(scored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The best contact per company, ranked and graded; columns named in `keep` are passed on."""
    best = best_per_company(scored)
    p = with_rescaled(best, "lead_score", "priority_score")
    p = p.withColumn("lead_score_tier", grade(F.col("priority_score")))
    ranked = global_rank(p, [F.col("priority_score").desc(), F.col("domain").asc()], out="rank")
    return ranked.select("rank", "priority_score", "lead_score", "lead_score_tier", "domain",
                         "contact_name", "email", *keep)


def full_export(scored: DataFrame) -> DataFrame:
    p = with_rescaled(scored, "lead_score", "priority_score")
    return p.select("priority_score", "lead_score", grade(F.col("priority_score")).alias("lead_score_tier"),
                    "domain", "contact_name", "is_primary_contact", "email", "qualification_notes")


def top_leads(scored: DataFrame, k: int = 15) -> DataFrame:
    """The k best contacts by raw score, non-primary first on equal scores."""
    order = [F.col("lead_score").desc(), F.col("is_primary_contact").asc(), F.col("domain").asc(),
             F.col("contact_name").asc_nulls_last()]
    top = scored.orderBy(*order).limit(k)
    # At most k rows remain, so a global window over them is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "domain", "contact_name", "lead_score", "is_primary_contact")


def score_summary(scored: DataFrame, consolidated: DataFrame) -> DataFrame:
    s = scored.agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.col("lead_score") >= 70).alias("score_70"),
        F.count_if(F.col("lead_score") >= 50).alias("score_50"),
        F.count_if(F.col("lead_score") >= 30).alias("score_30"),
        F.count_if(F.col("email").isNotNull() & (F.col("lead_score") >= 50)).alias("emailed_50"),
        F.min("lead_score").alias("min_score"), F.max("lead_score").alias("max_score"))
    t = consolidated.agg(
        F.count_if(F.col("tier") == config.TIER_HOT).alias("hot"),
        F.count_if(F.col("tier") == config.TIER_WARM).alias("warm"),
        F.count_if(F.col("tier") == config.TIER_QUALIFIED).alias("qualified"))
    j = s.crossJoin(t)
    return j.select(*[F.col(c).cast("long") for c in ("contacts", "score_70", "score_50", "score_30",
                                                      "emailed_50")],
                    F.col("min_score").cast("int"), F.col("max_score").cast("int"),
                    *[F.col(c).cast("long") for c in ("hot", "warm", "qualified")])


def signal_summary(signals: DataFrame) -> DataFrame:
    """Ten (signal, level) company counts, zero counts included."""
    checks = [
        ("hiring", "Yes", F.col("hiring_signal") == "Yes"),
        ("tech_stack", "HIGH", F.col("tech_stack_tier") == "HIGH"),
        ("tech_stack", "MED", F.col("tech_stack_tier") == "MED"),
        ("funding", "HIGH", F.col("funding_intent") == "HIGH"),
        ("funding", "MED", F.col("funding_intent") == "MED"),
        ("new_hire", "HIGH", F.col("new_sales_hire_tier") == "HIGH"),
        ("new_hire", "MED", F.col("new_sales_hire_tier") == "MED"),
        ("post", "HIGH", F.col("linkedin_post_topic") == "HIGH"),
        ("post", "MED", F.col("linkedin_post_topic") == "MED"),
        ("any", "Yes", (F.col("hiring_signal") == "Yes") | (F.col("linkedin_post_signal") == "Yes")
         | (F.col("new_sales_hire_signal") == "Yes") | (F.col("funding_intent") == "HIGH")
         | (F.col("tech_stack_tier") == "HIGH")),
    ]
    counts = signals.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(f"{s}:{lv}") for s, lv, c in checks])
    stack = ", ".join(f"'{s}', '{lv}', `{s}:{lv}`" for s, lv, _ in checks)
    return counts.selectExpr(f"stack({len(checks)}, {stack}) as (signal, level, companies)").select(
        "signal", "level", F.col("companies").cast("long"))


def score_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of the raw score (Greenwald-Khanna sketch, mergeable)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    a = scored.agg(F.percentile_approx("lead_score", qs, accuracy).alias("v"))
    return a.select(F.posexplode("v").alias("i", "lead_score")).select(
        F.round((F.col("i") + 1) / 10.0, 1).alias("q"), F.col("lead_score").cast("int"))
