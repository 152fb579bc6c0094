"""Emails: candidate lookup, the company-domain guard, primary contacts, the
lead sheet and the outside waterfall rounds that close remaining gaps.

Every lookup first reduces its candidate table to one row per join key (a
`min_by` aggregation with partial combining), so joins never fan out and a
person with many candidates never becomes a hot key.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import titles as T
from ..functions.domains import SuffixRules, registrable_domain
from ..functions.text import blank_null, is_blank, plain_letters, utrim
from ..functions.urls import company_slug, person_slug
from .components import connected_components

ADDED, REJECTED, NOT_FOUND = "added", "rejected", "not_found"


def email_domain(email: Column, rules: SuffixRules) -> Column:
    """Registrable domain of the text after the last `@`; NULL without `@`."""
    return F.when(email.contains("@"), registrable_domain(email, rules))


def email_domains(directory: DataFrame, rules: SuffixRules) -> DataFrame:
    email = F.lower(blank_null("email_address"))
    out = directory.select("seq", email.alias("email"),
                           registrable_domain("org_domain", rules).alias("org_domain"))
    out = out.withColumn("email_domain", email_domain(F.col("email"), rules))
    same = F.when(F.col("email_domain").isNotNull() & F.col("org_domain").isNotNull(),
                  F.col("email_domain") == F.col("org_domain"))
    return out.select("seq", "email", "email_domain", "org_domain", same.alias("same_company"))


def domain_aliases(notes: DataFrame, rules: SuffixRules) -> DataFrame:
    """One-way (email_domain -> company_domain) pairs from `alias` research notes."""
    return (notes.where(F.col("kind") == "alias")
            .select(registrable_domain("email_domain", rules).alias("alias_email_domain"),
                    registrable_domain("domain", rules).alias("alias_company_domain"))
            .where(F.col("alias_email_domain").isNotNull() & F.col("alias_company_domain").isNotNull())
            .distinct())


def with_guard(df: DataFrame, email_dom: str, company_dom: str, aliases: DataFrame | None,
               out: str = "accepted") -> DataFrame:
    """Add `out`: the email's domain is the company's, or an alias maps it there."""
    same = (F.col(email_dom).isNotNull() & F.col(company_dom).isNotNull()
            & (F.col(email_dom) == F.col(company_dom)))
    if aliases is None:
        return df.withColumn(out, F.coalesce(same, F.lit(False)))
    a = aliases.select(F.col("alias_email_domain").alias("_ae"),
                       F.col("alias_company_domain").alias("_ac"), F.lit(True).alias("_alias"))
    j = df.join(a, (F.col(email_dom) == F.col("_ae")) & (F.col(company_dom) == F.col("_ac")), "left")
    return j.withColumn(out, F.coalesce(same, F.lit(False)) | F.coalesce(F.col("_alias"), F.lit(False))
                        ).drop("_ae", "_ac", "_alias")


def email_domain_guard(directory: DataFrame, aliases: DataFrame, rules: SuffixRules) -> DataFrame:
    """Per candidate: accepted when its domain is the organisation's or an alias of it."""
    base = directory.select(
        "seq", blank_null("email_address").alias("_email"), "email_status",
        email_domain(utrim("email_address"), rules).alias("email_domain"),
        registrable_domain("org_domain", rules).alias("company_domain"))
    g = with_guard(base, "email_domain", "company_domain", aliases)
    status = (F.when(F.col("accepted"), F.coalesce(blank_null("email_status"),
                                                    F.lit(config.DEFAULT_EMAIL_STATUS)))
              .when(F.col("_email").isNull(), F.lit(NOT_FOUND))
              .otherwise(F.concat(F.lit("other_domain:"), F.coalesce("email_domain", F.lit("")))))
    return g.select("seq", "email_domain", "company_domain", "accepted",
                    F.when(F.col("accepted"), F.col("_email")).alias("email"), status.alias("status"))


def email_lookup(contacts: DataFrame, directory: DataFrame, rules: SuffixRules) -> DataFrame:
    """Candidate per contact: by profile slug, else by first and last name at
    the company domain (names need two tokens). Lowest seq wins each key."""
    cand = directory.where(~is_blank("email_address")).select(
        "seq", utrim("email_address").alias("email"), utrim("email_status").alias("status"),
        person_slug("person_linkedin_url").alias("slug"),
        F.lower(utrim("first_name")).alias("first"), F.lower(utrim("last_name")).alias("last"),
        registrable_domain("org_domain", rules).alias("org"))
    info = F.struct("seq", "email", "status")
    by_slug = (cand.where(F.col("slug").isNotNull()).groupBy("slug")
               .agg(F.min_by(info, F.col("seq")).alias("ps")))
    by_name = (cand.where(F.col("org").isNotNull()).groupBy("first", "last", "org")
               .agg(F.min_by(info, F.col("seq")).alias("ns")))
    tokens = F.split(utrim("full_name"), r"(?U)\s+")
    c = contacts.select(
        "*",
        F.when(F.size(tokens) >= 2, F.lower(F.get(tokens, 0))).alias("_first"),
        F.when(F.size(tokens) >= 2, F.lower(F.element_at(tokens, -1))).alias("_last"))
    # Contacts without a profile get keys of their own, so that they do not meet in one task.
    slug = F.coalesce(c["person_slug"], F.concat(F.lit("\x00"), F.xxhash64(c["domain"], c["full_name"]).cast("string")))
    j = (c.join(by_slug, slug == by_slug["slug"], "left")
         .join(by_name, (F.col("_first") == by_name["first"]) & (F.col("_last") == by_name["last"])
               & (c["domain"] == by_name["org"]), "left"))
    chosen = F.coalesce("ps", "ns")
    match = F.when(F.col("ps").isNotNull(), F.lit("profile")).when(F.col("ns").isNotNull(), F.lit("name"))
    return j.select(*[c[x] for x in contacts.columns], match.alias("match"),
                    chosen["seq"].alias("candidate_seq"), chosen["email"].alias("candidate_email"),
                    chosen["status"].alias("candidate_status"))


def email_enrichment(lookup: DataFrame, rules: SuffixRules) -> DataFrame:
    """Accept a found email only at the contact's own company domain."""
    cd = email_domain(F.col("candidate_email"), rules)
    df = lookup.withColumn("_cd", cd)
    ok = F.col("_cd").isNotNull() & (F.col("_cd") == F.col("domain"))
    email = F.when(F.col("candidate_seq").isNotNull() & ok, F.col("candidate_email"))
    status = (F.when(F.col("candidate_seq").isNull(), F.lit(NOT_FOUND))
              .when(ok, F.coalesce(blank_null("candidate_status"), F.lit(config.DEFAULT_EMAIL_STATUS)))
              .otherwise(F.concat(F.lit("other_domain:"), F.coalesce("_cd", F.lit("")))))
    return df.withColumn("email", email).withColumn("email_status", status).withColumn(
        "email_source", F.when(email.isNotNull(), F.lit(config.DIRECTORY_EMAIL_SOURCE))).drop("_cd")


def moved_contacts(enriched: DataFrame, aliases: DataFrame, master: DataFrame, sheet: DataFrame) -> DataFrame:
    """Contacts whose email is at another company, unless that domain is an alias of theirs.

    Says whether the new company is known and a lead, and how many emailed contacts the old one still has."""
    moved = enriched.select("domain", "full_name", F.regexp_extract("email_status", "^other_domain:(.+)$", 1).alias("new_domain")) \
        .where("new_domain != ''").join(aliases.select(F.col("alias_email_domain").alias("new_domain"), F.col("alias_company_domain").alias("domain")),
                                        ["new_domain", "domain"], "left_anti")
    by_company = sheet.groupBy("domain").agg(F.count("email").alias("replacements"))
    known = master.select(F.col("domain").alias("new_domain"), F.col("company_id").alias("new_company_id"))
    leads = by_company.select(F.col("domain").alias("new_domain"), F.lit(True).alias("lead"))
    return moved.join(known, "new_domain", "left").join(leads, "new_domain", "left").join(by_company, "domain", "left").select(
        "domain", "full_name", "new_domain", "new_company_id", F.coalesce("lead", F.lit(False)).alias("new_is_lead"),
        F.coalesce("replacements", F.lit(0)).cast("long").alias("replacements"))


def _local_parts(first: Column, last: Column) -> list[Column]:
    """The local part that each of `EMAIL_PATTERNS` gives for a name."""
    words = {"first": first, "last": last, "f": F.substring(first, 1, 1)}

    def local(pattern: str) -> Column:
        parts = re.findall(r"first|last|f|\.", pattern)
        return F.concat(*[words[p] if p in words else F.lit(p) for p in parts])
    return [local(p) for p in config.EMAIL_PATTERNS]


def email_guesses(sheet: DataFrame, enriched: DataFrame, directory: DataFrame, rules: SuffixRules) -> DataFrame:
    """Likely addresses of contacts without an email, by the pattern that most known addresses of their company follow.

    Contacts whose known email is at another company are left out, and so are names of which no letters remain."""
    address = plain_letters("email_address")
    known = directory.select(registrable_domain("org_domain", rules).alias("domain"), address.alias("address"),
                             plain_letters("first_name").alias("first"), plain_letters("last_name").alias("last")) \
        .where(F.substring_index("address", "@", -1) == F.col("domain")).where(F.contains("address", F.lit("@")))
    local = F.expr("left(address, char_length(address) - char_length(domain) - 1)")
    fits = F.array_position(F.array(*_local_parts(F.col("first"), F.col("last"))), local)
    patterns = known.where("first != '' and last != ''").select("domain", "address", fits.alias("n")).where("n > 0") \
        .groupBy("domain", "n").agg(F.count_distinct("address").alias("support")) \
        .groupBy("domain").agg(F.max_by(F.struct("n", "support"), F.struct("support", -F.col("n"))).alias("best"))
    moved = enriched.where(F.col("email_status").rlike("^other_domain:.")).select("domain", F.col("full_name").alias("contact_name"))
    tokens = F.split(utrim("contact_name"), r"(?U)\s+", 2)
    named = sheet.where("email is null").select("domain", "contact_name", plain_letters(F.get(tokens, 0)).alias("first"),
                                                plain_letters(F.get(tokens, 1)).alias("last")).where("first != '' and last != ''") \
        .join(moved, ["domain", "contact_name"], "left_anti").join(patterns, "domain")
    guessed = named.withColumn("guess", F.concat(F.get(F.array(*_local_parts(F.col("first"), F.col("last"))), F.col("best.n").cast("int") - 1),
                                                 F.lit("@"), "domain"))
    taken = known.select(F.col("address").alias("guess"), F.lit(True).alias("taken")).distinct()
    return guessed.join(taken, "guess", "left").select(
        "domain", "contact_name", "guess", F.get(F.array(*map(F.lit, config.EMAIL_PATTERNS)), F.col("best.n").cast("int") - 1).alias("pattern"),
        "best.support", F.coalesce("taken", F.lit(False)).alias("taken"))


def repeat_recipients(scored: DataFrame) -> DataFrame:
    """Contacts that share a profile or a mailbox with another, directly or through others, and which of them to write to.

    `recipient` is the least of their profile slugs and addresses; equal names alone link nobody."""
    # Slugs and addresses are kept apart by their endings, which sort before all other characters.
    slug = F.concat(person_slug("contact_linkedin_url"), F.lit("\0slug"))
    mail = F.concat(F.lower(blank_null("email")), F.lit("\0mail"))
    rows = scored.select("domain", "contact_name", "email", "lead_score", slug.alias("a"), mail.alias("b"),
                         F.struct(is_blank("email").alias("none"), (-F.col("lead_score")).alias("score"), arrival().alias("arrival"),
                                  "domain", "contact_name").alias("turn")).withColumn("key", F.coalesce("a", "b")).where("key is not null")
    roots = connected_components(rows.where("a is not null and b is not null").select("a", "b"))
    found = rows.join(roots, rows["key"] == roots["node"], "left").withColumn("root", F.coalesce("root", "key"))
    groups = found.groupBy("root").agg(F.count("*").alias("contacts"), F.min("turn").alias("first")).where("contacts > 1")
    return found.join(groups, "root").select(
        F.substring_index("root", "\0", 1).alias("recipient"), "domain", "contact_name", "email", "lead_score", "contacts",
        F.col("turn").eqNullSafe(F.col("first")).alias("mail"))


def stale_contacts(sheet: DataFrame, pages: DataFrame, employers: DataFrame) -> DataFrame:
    """Contacts who by their latest profile look-up left their company, where they went, and who could replace them.

    `pages` gives each company's `slug`. A role that ended beside one that goes on at the same company is no move."""
    looked = employers.where(F.size("positions") > 0).select(person_slug("profile_url").alias("person_slug"), "positions", "fetched_at", "seq") \
        .where("person_slug is not null").groupBy("person_slug") \
        .agg(F.max_by(F.struct("positions", "fetched_at"), F.struct("fetched_at", "seq")).alias("seen"))
    roles = F.transform("seen.positions", lambda p: F.struct(
        company_slug(p["company_linkedin_url"]).alias("slug"), p["company_name"].alias("name"), is_blank(p["end_date"]).alias("current")))
    here = sheet.join(looked, "person_slug", "left").join(pages.select("domain", "slug"), "domain", "left").withColumn("roles", roles)
    at = lambda current, same: F.exists("roles", lambda r: (r["current"] == current) & ((r["slug"] == F.col("slug")) == same))
    gone = F.coalesce(~F.coalesce(at(True, True), F.lit(False)) & (F.coalesce(at(False, True), F.lit(False)) | F.coalesce(at(True, False), F.lit(False))),
                      F.lit(False))
    here = here.withColumn("gone", gone)
    rank = F.array_position(F.array(*map(F.lit, [*config.SENIORITY_LABELS.values(), config.RECOVERY_OTHER])), F.col("contact_seniority"))
    order = F.struct(F.col("email").isNull().alias("none"), F.when(rank > 0, rank).otherwise(99).alias("rank"), arrival().alias("arrival"))
    others = here.where(~F.col("gone")).groupBy("domain").agg(F.min_by("contact_name", order).alias("replacement"))
    return here.where("gone").join(others, "domain", "left").select(
        "domain", "contact_name", "email", "is_primary_contact", F.col("seen.fetched_at").alias("seen_at"),
        F.get(F.filter("roles", lambda r: r["current"]), 0)["name"].alias("new_employer"), "replacement")


def arrival() -> Column:
    return F.struct("source_rank", "seq", "position")


def with_primary(contacts: DataFrame, email_col: str = "email") -> DataFrame:
    """Flag one primary per company: has an email, then most senior, then arrival.

    The winner per company comes from a `min_by` aggregation (partially
    combined, so a very large company is not sorted in one task) and is joined
    back on (domain, full_name).
    """
    order = F.struct(F.col(email_col).isNull().alias("_noemail"), F.col("seniority_rank"),
                     F.col("source_rank"), F.col("seq"), F.col("position"))
    win = contacts.groupBy("domain").agg(
        F.min_by(F.struct(F.col("full_name").alias("_pname")), order).alias("_w"))
    j = contacts.join(win, "domain", "left")
    return j.withColumn("is_primary", F.col("full_name").eqNullSafe(F.col("_w._pname"))).drop("_w")


def yes_no(c: Column) -> Column:
    return F.when(c, F.lit("Yes")).otherwise(F.lit("No"))


def lead_sheet(enriched: DataFrame, flags: DataFrame) -> DataFrame:
    """The contact-level lead sheet (plus internal arrival and rank columns)."""
    p = with_primary(enriched)
    f = flags.select("domain", "has_sales_leader")
    j = p.join(f, "domain", "left")
    has_email = F.col("email").isNotNull()
    return j.select(
        "company_id", "domain", "company_name",
        F.col("full_name").alias("contact_name"), F.col("title").alias("contact_title"),
        T.seniority_label("seniority_rank").alias("contact_seniority"),
        F.col("person_linkedin_url").alias("contact_linkedin_url"),
        "email", F.when(has_email, F.col("email_status")).alias("email_status"),
        F.when(has_email, F.col("email_source")).alias("email_source"),
        yes_no(F.col("is_primary")).alias("is_primary_contact"),
        yes_no(F.coalesce("has_sales_leader", F.lit(False))).alias("has_sales_leader"),
        F.col("source").alias("dm_source"),
        "seniority_rank", "source_rank", "seq", "position", "person_slug")


LEAD_SHEET_COLUMNS = ["company_id", "domain", "company_name", "contact_name", "contact_title",
                      "contact_seniority", "contact_linkedin_url", "email", "email_status",
                      "email_source", "is_primary_contact", "has_sales_leader", "dm_source"]


def lead_companies(sheet: DataFrame) -> DataFrame:
    return sheet.select("domain", "company_id", "company_name").distinct()


def waterfall_round_one(sheet: DataFrame, results: DataFrame, aliases: DataFrame,
                        rules: SuffixRules) -> tuple[DataFrame, DataFrame]:
    """Fold round-1 emails onto each company's primary contact after the guard.

    Returns (updated sheet, outcomes per company with `outcome`).
    """
    r1 = results.where(F.col("round") == 1).withColumn("_name", utrim("company_name"))
    last = r1.groupBy("_name").agg(F.max_by(F.struct("seq", "work_email"), F.col("seq")).alias("r"))
    names = company_names(sheet)
    m = last.join(names, last["_name"] == names["company_name"], "inner")
    m = m.select("domain", F.col("r.seq").alias("seq"), blank_null("r.work_email").alias("work_email"))
    m = m.withColumn("_ed", email_domain(F.col("work_email"), rules))
    g = with_guard(m, "_ed", "domain", aliases)
    outcome = (F.when(F.col("work_email").isNull(), F.lit(NOT_FOUND))
               .when(F.col("accepted"), F.lit(ADDED)).otherwise(F.lit(REJECTED)))
    outcomes = g.select("domain", "seq", "work_email", outcome.alias("outcome"))
    added = outcomes.where(F.col("outcome") == ADDED).select("domain", F.col("work_email").alias("_new"))
    return email_to_primary(sheet, added), outcomes


def email_to_primary(sheet: DataFrame, found: DataFrame) -> DataFrame:
    """The sheet with each company's found email (`domain`, `_new`) on its primary contact."""
    j = sheet.join(found, "domain", "left")
    hit = F.col("_new").isNotNull() & (F.col("is_primary_contact") == "Yes")
    return (j.withColumn("email", F.when(hit, F.col("_new")).otherwise(F.col("email")))
            .withColumn("email_status", F.when(hit, F.lit(config.WATERFALL_STATUS)).otherwise(F.col("email_status")))
            .withColumn("email_source", F.when(hit, F.lit(config.WATERFALL_SOURCE)).otherwise(F.col("email_source")))
            .drop("_new"))


def company_names(sheet: DataFrame) -> DataFrame:
    """`company_name`, `domain` of the lead companies whose name no other one has."""
    return (lead_companies(sheet).groupBy("company_name")
            .agg(F.count(F.lit(1)).alias("_n"), F.first("domain").alias("domain")).where(F.col("_n") == 1).drop("_n"))


def best_waterfall_contact(rows: DataFrame, aliases: DataFrame, rules: SuffixRules,
                           domain_col: Column | None = None) -> DataFrame:
    """Per company, the best guarded waterfall contact: Founder/CEO, Sales
    Leader, Sales/Growth, Other, then lowest seq."""
    d = domain_col if domain_col is not None else registrable_domain("domain", rules)
    base = rows.where(~is_blank("work_email")).select(
        d.alias("domain"), "seq", "contact_name", "contact_title", "contact_linkedin_url", "work_email",
        email_domain(utrim("work_email"), rules).alias("_ed"))
    g = with_guard(base.where(F.col("domain").isNotNull()), "_ed", "domain", aliases).where("accepted")
    cls = T.recovery_class("contact_title")
    pref = F.array_position(F.array(*[F.lit(x) for x in config.RECOVERY_PREFERENCE]), cls)
    g = g.withColumn("contact_class", cls).withColumn("_pref", pref)
    best = g.groupBy("domain").agg(F.min_by(
        F.struct("seq", "contact_name", "contact_title", "contact_class", "contact_linkedin_url",
                 "work_email"), F.struct("_pref", "seq")).alias("b"))
    return best.select("domain", "b.*")


def waterfall_round_two(sheet: DataFrame, winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert winners: update the first contact with the same person slug, else
    insert a new contact; either way it becomes the company's only primary.

    Returns (sheet, per-company action `updated` / `inserted`). Re-applying
    the same winners changes nothing.
    """
    companies = lead_companies(sheet)
    w = (winners.join(companies, "domain", "inner")
         .withColumn("_wslug", person_slug("contact_linkedin_url"))
         .withColumn("_wemail", utrim("work_email")))
    # First existing contact (by arrival) whose slug equals the winner's; a
    # contact is identified by its arrival key, unique within the sheet.
    key = F.struct("source_rank", "seq", "position")
    cand = (sheet.join(w.select("domain", "_wslug"), "domain")
            .where(F.col("person_slug").isNotNull() & (F.col("person_slug") == F.col("_wslug")))
            .groupBy("domain").agg(F.min(key).alias("_m")))
    # An identical contact inserted by an earlier application also matches.
    again = (sheet.where(F.col("dm_source") == config.WATERFALL_INSERT_SOURCE)
             .join(w.select("domain", F.col("contact_name").alias("_wname"), "_wemail"), "domain")
             .where(F.col("contact_name").eqNullSafe(F.col("_wname")) & (F.col("email") == F.col("_wemail")))
             .groupBy("domain").agg(F.min(key).alias("_m2")))
    plan = (w.join(cand, "domain", "left").join(again, "domain", "left")
            .withColumn("_target", F.coalesce("_m", "_m2"))
            .withColumn("_matched", F.col("_target").isNotNull()))
    upd = plan.select("domain", "_target", "_matched", "_wemail")
    j = sheet.join(upd, "domain", "left")
    touched = F.col("_matched").isNotNull()
    is_target = F.col("_matched") & (key == F.col("_target"))
    updated = j.select(
        *[F.col(c) for c in sheet.columns if c not in ("email", "email_status", "email_source",
                                                       "is_primary_contact")],
        F.when(touched & is_target, F.col("_wemail")).otherwise(F.col("email")).alias("email"),
        F.when(touched & is_target, F.lit(config.WATERFALL_STATUS)).otherwise(F.col("email_status")).alias("email_status"),
        F.when(touched & is_target, F.lit(config.WATERFALL_SOURCE)).otherwise(F.col("email_source")).alias("email_source"),
        F.when(touched, yes_no(F.coalesce(is_target, F.lit(False)))).otherwise(F.col("is_primary_contact")).alias("is_primary_contact"))
    flags = sheet.select("domain", "has_sales_leader").distinct()
    ins = plan.where(~F.col("_matched")).join(flags, "domain", "left").select(
        "company_id", "domain", "company_name", "contact_name", "contact_title",
        F.col("contact_class").alias("contact_seniority"), "contact_linkedin_url",
        F.col("_wemail").alias("email"),
        F.lit(config.WATERFALL_STATUS).alias("email_status"),
        F.lit(config.WATERFALL_SOURCE).alias("email_source"),
        F.lit("Yes").alias("is_primary_contact"), "has_sales_leader",
        F.lit(config.WATERFALL_INSERT_SOURCE).alias("dm_source"),
        F.lit(None).cast("int").alias("seniority_rank"), F.lit(2).alias("source_rank"),
        "seq", F.lit(0).alias("position"),
        person_slug("contact_linkedin_url").alias("person_slug"))
    out = updated.unionByName(ins.select(*updated.columns))
    actions = plan.select("domain", F.when(F.col("_matched"), F.lit("updated"))
                          .otherwise(F.lit("inserted")).alias("action"))
    return out, actions


def gap_domains(sheet: DataFrame) -> DataFrame:
    """Companies where every contact lacks an email."""
    return (sheet.groupBy("domain").agg(F.count("email").alias("_n"))
            .where(F.col("_n") == 0).select("domain"))


def email_coverage(sheet: DataFrame) -> DataFrame:
    per = sheet.groupBy("domain").agg(F.count("email").alias("_e"))
    comp = per.agg(F.count(F.lit(1)).alias("companies"),
                   F.count_if(F.col("_e") > 0).alias("covered_companies"))
    rows = sheet.agg(F.count(F.lit(1)).alias("contacts"),
                     F.count("email").alias("emailed_contacts"),
                     F.count_if(F.lower(F.col("email_status")).startswith("valid")).alias("valid_emails"))
    return rows.crossJoin(comp).select(
        *[F.col(c).cast("long") for c in ("contacts", "emailed_contacts", "valid_emails",
                                          "companies", "covered_companies")],
        (F.col("companies") - F.col("covered_companies")).cast("long").alias("gap_companies"))
