"""Operational reports a run prints for the people who feed it: evidence that
matched nothing, and what each waterfall round did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import queries as Q


def unmatched_research_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Hiring, allow-list and tech notes that belong to no lead company."""
    _, unmatched = Q._b(spark, folder).notes_for_leads
    return unmatched.where(F.col("kind").isin("hiring", "hiring_allow", "tech")).select(
        "seq", "kind", "company_name", "domain")


def round_one_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each resolved round-1 waterfall result labelled added, rejected or not_found."""
    return Q._b(spark, folder).round_one[1]


def round_two_actions(spark: SparkSession, folder: str) -> DataFrame:
    """How many round-2 winners updated an existing contact and how many were inserted."""
    actions = Q._b(spark, folder).round_two[1]
    return actions.groupBy("action").agg(F.count(F.lit(1)).cast("long").alias("companies"))
