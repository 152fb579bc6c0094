"""A lead build: every stage of the pipeline over one input folder.

`LeadBuild(spark, folder)` composes the operators lazily. Each property is a
DataFrame; nothing runs until a result is written or collected, so Catalyst
plans a whole chain at once. A few stage tables that many later stages read
(the company master, the contact sheet, the company signals) are
materialised once in the shared checkpoint folder: that cuts lineage, makes
the run survive executor loss, and stops each consumer from re-running the
chain behind them.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.domains import SuffixRules
from ..functions.urls import person_slug
from ..operators import companies as co
from ..operators import emails as em
from ..operators import people as pe
from ..operators import scoring as sc
from ..operators import signals as sg
from ..session import cut_lineage
from ..sources.exports import export_records
from ..sources.pages import page_parts
from ..sources.tables import read_input, read_raw


class LeadBuild:
    """With `as_known_then`, rows collected on `as_of` or later are left out, so that a past day's lists come out as they did then."""

    def __init__(self, spark: SparkSession, folder: str, as_of=config.AS_OF,
                 materialise: bool = True, as_known_then: bool = False):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self.materialise = materialise
        self.as_known_then = as_known_then

    def _known(self, df: DataFrame) -> DataFrame:
        if self.as_known_then:
            midnight = dt.datetime.combine(self.as_of, dt.time(), dt.UTC).timestamp()
            for c in {"fetched_at", "scraped_at"} & set(df.columns):
                df = df.where(F.col(c) < F.timestamp_seconds(F.lit(int(midnight))))
        return df

    def table(self, name: str) -> DataFrame:
        return self._known(read_input(self.spark, self.folder, name))

    def raw(self, name: str) -> DataFrame:
        """The table as delivered, with copies."""
        return self._known(read_raw(self.spark, self.folder, name))

    def _stage(self, df: DataFrame, name: str = "stage") -> DataFrame:
        return cut_lineage(df, name) if self.materialise else df

    # ---- reference data -------------------------------------------------
    @cached_property
    def suffix_rules(self) -> SuffixRules:
        return SuffixRules.from_table(self.table("public_suffixes"))

    # ---- stored pages ---------------------------------------------------
    @cached_property
    def page_parts(self) -> DataFrame:
        """The pages' parsed parts: each page is parsed once for all jobs."""
        return self._stage(page_parts(self.table("crawl_pages")), "page_parts")

    @cached_property
    def export_records(self) -> DataFrame:
        """The records of all registry exports, parsed once for all jobs."""
        return self._stage(export_records(self.table("registry_exports")), "export_records")

    # ---- companies ------------------------------------------------------
    @cached_property
    def conformed_all(self) -> DataFrame:
        """Both company sources as delivered (verbatim copies included), with
        priority and filter. The per-domain master absorbs the copies, so the
        raw feeds are not shuffled once more just to drop them."""
        base = co.conform_companies(self.raw("registry_raw"), self.raw("directory_raw"), self.suffix_rules)
        return co.with_icp_filter(co.with_priority(base))

    @cached_property
    def conformed(self) -> DataFrame:
        """Both company sources, one row per (source, seq), with priority and filter."""
        return self.conformed_all.dropDuplicates(["source", "seq"])

    @cached_property
    def master(self) -> DataFrame:
        """Company master with every source attribute (company_master is its projection, with notes)."""
        return self._stage(co.company_master(self.conformed_all), "master")

    @cached_property
    def folded(self) -> DataFrame:
        """The rows that the master folded into others. Only jobs that show them need them."""
        return co.folded_rows(self.conformed_all, self.master)

    # ---- people ---------------------------------------------------------
    @cached_property
    def flat_a(self) -> DataFrame:
        return pe.people_flatten(self.table("people_feed_a"), self.suffix_rules)

    @cached_property
    def flat_b(self) -> DataFrame:
        return pe.people_normalize(self.table("people_feed_b"), self.suffix_rules)

    @cached_property
    def people_union(self) -> DataFrame:
        return pe.people_union(self.flat_a, self.flat_b)

    @cached_property
    def attached(self) -> DataFrame:
        return pe.people_attach(self.people_union, self.master)

    @cached_property
    def discovery(self) -> DataFrame:
        return self._stage(pe.people_discovery(self.attached), "people")

    @cached_property
    def contacts(self) -> DataFrame:
        return pe.qualified_contacts(self.discovery)

    @cached_property
    def flags(self) -> DataFrame:
        return pe.company_flags(self.discovery, self.contacts)

    # ---- emails ---------------------------------------------------------
    @cached_property
    def lookup(self) -> DataFrame:
        return em.email_lookup(self.contacts, self.table("email_directory"), self.suffix_rules)

    @cached_property
    def enriched(self) -> DataFrame:
        return em.email_enrichment(self.lookup, self.suffix_rules)

    @cached_property
    def sheet(self) -> DataFrame:
        """The lead sheet with internal arrival columns (materialised)."""
        return self._stage(em.lead_sheet(self.enriched, self.flags), "lead_sheet")

    @cached_property
    def leads(self) -> DataFrame:
        """One row per lead company: domain, company_id, company_name."""
        return self._stage(em.lead_companies(self.sheet), "leads")

    @cached_property
    def aliases(self) -> DataFrame:
        return em.domain_aliases(self.table("research_notes"), self.suffix_rules)

    @cached_property
    def round_one(self) -> tuple[DataFrame, DataFrame]:
        return em.waterfall_round_one(self.sheet, self.table("waterfall_results"), self.aliases,
                                      self.suffix_rules)

    @cached_property
    def winners(self) -> DataFrame:
        r2 = self.table("waterfall_results").where(F.col("round") == 2)
        return em.best_waterfall_contact(r2, self.aliases, self.suffix_rules)

    @cached_property
    def round_two(self) -> tuple[DataFrame, DataFrame]:
        return em.waterfall_round_two(self.round_one[0], self.winners)

    @cached_property
    def final_sheet(self) -> DataFrame:
        return self._stage(self.round_two[0], "final_sheet")

    # ---- signals --------------------------------------------------------
    @cached_property
    def targets(self) -> DataFrame:
        return self._stage(sg.signal_targets(self.master, self.sheet), "targets")

    @cached_property
    def notes_for_leads(self) -> tuple[DataFrame, DataFrame]:
        matched, unmatched = sg.notes_to_companies(self.table("research_notes"), self.leads,
                                                   self.suffix_rules)
        return self._stage(matched, "lead_notes"), unmatched

    @cached_property
    def jobs(self) -> DataFrame:
        # Copies sharing a seq are verbatim, so filtering first is exact and
        # only the kept postings are shuffled to drop the copies.
        raw = self.raw("job_postings")
        return sg.job_filter(raw, self.as_of).dropDuplicates(["seq"])

    @cached_property
    def jobs_matched(self) -> DataFrame:
        pages = sg.company_pages(self.sheet, self.master, self.table("people_feed_a"), self.suffix_rules)
        return sg.jobs_match(self.jobs, pages)

    @cached_property
    def best_job(self) -> DataFrame:
        return sg.best_job(self.jobs_matched)

    @cached_property
    def hiring(self) -> DataFrame:
        return sg.hiring_signal(self.leads.select("domain"), self.notes_for_leads[0], self.best_job)

    @cached_property
    def tech(self) -> DataFrame:
        return sg.tech_stack_signal(self.leads.select("domain"), self.notes_for_leads[0])

    @cached_property
    def funding(self) -> DataFrame:
        return sg.funding_signal(self.master, self.as_of)

    @cached_property
    def posts(self) -> DataFrame:
        # As for postings: classify first, then drop verbatim copies of hits only.
        raw = self.raw("social_posts")
        return sg.post_classify(raw).dropDuplicates(["seq"])

    @cached_property
    def best_post(self) -> DataFrame:
        return sg.best_post(self.posts, sg.slug_owners(self.targets, "posts", last=True))

    @cached_property
    def post(self) -> DataFrame:
        return sg.post_signal(self.leads.select("domain"), self.best_post)

    @cached_property
    def tenure(self) -> DataFrame:
        return sg.role_tenure(self.table("member_profiles"), self.as_of)

    @cached_property
    def best_new_hire(self) -> DataFrame:
        return sg.best_new_hire(self.tenure, sg.slug_owners(self.targets, "tenure", last=False))

    @cached_property
    def new_hire(self) -> DataFrame:
        return sg.new_hire_signal(self.leads.select("domain"), self.best_new_hire)

    @cached_property
    def evidence(self) -> DataFrame:
        """All evidence behind the signals; the signals themselves come from this table."""
        posts = self.posts.withColumn("slug", person_slug("target_url")).join(sg.slug_owners(self.targets, "posts", last=True), "slug")
        hires = self.tenure.withColumnRenamed("profile_slug", "slug").join(sg.slug_owners(self.targets, "tenure", last=False), "slug")
        return self._stage(sg.signal_evidence(self.jobs_matched, self.notes_for_leads[0], posts, hires, self.master, self.funding, self.leads), "evidence")

    @cached_property
    def signals(self) -> DataFrame:
        return self._stage(sg.company_signals(sg.signals_from_evidence(self.leads.select("domain"), self.evidence)), "signals")

    # ---- scores and deliverables -----------------------------------------
    @cached_property
    def scored(self) -> DataFrame:
        """Every final contact with company, signal and score columns (materialised)."""
        company = self.master.select("domain", F.col("company_name").alias("_master_name"), "country",
                                     "last_funding_type")
        flags = self.flags.select("domain", F.col("has_sales_leader").alias("company_has_sales_leader"))
        j = (self.final_sheet.join(self.signals, "domain", "left").join(flags, "domain", "left")
             .join(company, "domain", "left"))
        return self._stage(sc.lead_score(j), "scored")

    @cached_property
    def consolidated(self) -> DataFrame:
        return sc.consolidated_export(self.scored.withColumn("company_name", F.col("_master_name")))
