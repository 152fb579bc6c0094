"""Directory listing quotas and the raw-feed column profile.

Strata are few (category x country), so per-stratum windows are small; the
listing sample first applies a literal per-stratum limit so Spark can cut
each stratum to at most the total quota before the shuffle
(`WindowGroupLimit`), whatever the size of a hot stratum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.text import is_blank, utrim


def quota_allocate(directory: DataFrame, targets=config.CATEGORY_TARGETS,
                   total: int = config.QUOTA_TOTAL) -> DataFrame:
    """Each category's target split evenly over its country strata, the
    remainder going to the first strata by country."""
    strata = (directory.select("category", "listing_country")
              .where(F.col("category").isNotNull() & F.col("listing_country").isNotNull()).distinct())
    ncat = strata.agg(F.count_distinct("category").alias("_ncat"))
    tgt = None
    for cat, n in targets.items():
        tgt = F.when(F.col("category") == cat, F.lit(n)) if tgt is None else tgt.when(F.col("category") == cat, F.lit(n))
    tgt = tgt.otherwise(F.floor(F.lit(total) / F.col("_ncat")))
    w = Window.partitionBy("category").orderBy("listing_country")
    wc = Window.partitionBy("category")
    s = strata.crossJoin(F.broadcast(ncat)).withColumn("_t", tgt.cast("int")).withColumn(
        "_i", F.row_number().over(w) - 1).withColumn("_n", F.count(F.lit(1)).over(wc))
    cap = F.floor(F.col("_t") / F.col("_n")) + F.when(F.col("_i") < F.col("_t") % F.col("_n"), 1).otherwise(0)
    return s.select("category", "listing_country", cap.cast("int").alias("cap"))


def quota_sample(directory: DataFrame, caps: DataFrame, limit: int = config.QUOTA_TOTAL) -> DataFrame:
    """At most each stratum's cap of distinct listings by first arrival, then
    the first `limit` of those by arrival."""
    listings = (directory.where(~is_blank("directory_url"))
                .groupBy("directory_url")
                .agg(F.min_by(F.struct("seq", "category", "listing_country"), F.col("seq")).alias("f"))
                .select("directory_url", "f.*"))
    w = Window.partitionBy("category", "listing_country").orderBy("seq")
    ranked = listings.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit)
    taken = ranked.join(caps, ["category", "listing_country"]).where(F.col("_rn") <= F.col("cap"))
    return (taken.orderBy("seq").limit(limit)
            .select("directory_url", "seq", "category", "listing_country"))


def column_profile(raw: DataFrame, key: str = "seq") -> DataFrame:
    """Per column: rows, filled rows, fill rate and distinct non-blank values.

    Rows sharing `key` count once. One unpivot turns the table into
    (column, value) pairs so every column is profiled in one aggregation.
    """
    df = raw.dropDuplicates([key])
    cols = [c for c in df.columns if c != key]
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (utrim(c) if c in text else F.col(c).cast("string")).alias("v"))
        for c in cols])).alias("p")).select("p.*")
    filled = F.col("v").isNotNull() & (F.col("v") != "")
    per = pairs.groupBy("column_name").agg(
        F.count_if(filled).alias("filled"),
        F.count_distinct(F.when(filled, F.col("v"))).alias("distinct_values"))
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    names = rows.select("rows", F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    j = names.join(per, "column_name", "left").fillna(0, ["filled", "distinct_values"])
    return j.select("column_name", F.col("rows").cast("long"), F.col("filled").cast("long"),
                    F.when(F.col("rows") > 0, F.col("filled") / F.col("rows")).otherwise(F.lit(0.0))
                    .alias("fill_rate"), F.col("distinct_values").cast("long"))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """How often each trimmed value occurs in each of `columns`, and its share of the rows."""
    pairs = df.select(F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.coalesce(F.nullif(utrim(F.col(c).cast("string")), F.lit("")), F.lit("(blank)"))
        .alias("value")) for c in columns])).alias("p")).select("p.*")
    counts = pairs.groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    total = df.agg(F.count("*").alias("total"))
    return counts.crossJoin(F.broadcast(total)).select("column_name", "value", "rows", (F.col("rows") / F.col("total")).alias("share"))


def quota_top_up(directory: DataFrame, targets=config.CATEGORY_TARGETS, caps=config.COUNTRY_CAPS,
                 countries=config.ICP_COUNTRIES) -> DataFrame:
    """How many listings each category and country may still add: the country's cap or
    what the category lacks, whichever is less."""
    first = directory.where(~is_blank("directory_url")).groupBy("directory_url").agg(F.min_by("category", "seq").alias("category"))
    have = first.groupBy("category").agg(F.count("*").alias("collected"))
    plan = directory.sparkSession.createDataFrame(
        [(c, n, caps[c], k) for c, n in targets.items() for k in countries], "category string, target bigint, most int, country string")
    lacking = F.col("target") - F.col("collected")
    return plan.join(have, "category", "left").fillna(0, ["collected"]).where(lacking > 0).select(
        "category", "country", "collected", lacking.alias("lacking"), F.least("most", lacking).cast("int").alias("cap"))
