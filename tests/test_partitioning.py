"""Results must not depend on how the data is partitioned."""

import os

from pyspark.sql import functions as F

from leadloom.operators.ranking import global_rank
from leadloom.plans.build import LeadBuild


def test_company_ids_independent_of_partitions(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            m = LeadBuild(spark, sf01).master
            out.append(sorted((r.company_id, r.domain, r.seq) for r in m.select("company_id", "domain", "seq").collect()))
        assert out[0] == out[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_global_rank_matches_sort_with_ties(spark):
    # Many equal leading keys (a hot value) with a unique tie-break.
    rows = [(i % 3, i) for i in range(500)] + [(7, 1000 + i) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, id long").repartition(5)
    ranked = global_rank(df, [F.col("k").desc(), F.col("id").asc()], out="pos", partitions=4)
    got = [(r.k, r.id) for r in ranked.orderBy("pos").collect()]
    assert got == sorted(rows, key=lambda t: (-t[0], t[1]))
    assert sorted(r.pos for r in ranked.collect()) == list(range(1, len(rows) + 1))
