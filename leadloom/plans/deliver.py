"""Write the deliverables of one build as CSV files.

Consolidated and final exports carry a byte-order mark (opened in
spreadsheets); the full export and the gap list are plain UTF-8 for upload.
Each file is written by Spark in ordered parts under its own folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import scoring as sc
from ..session import checkpoint_dir
from ..sources.csv import csv_sink, open_csv
from . import queries as Q

_BY_NAME = [(F.asc, "domain"), (F.asc_nulls_last, "contact_name")]

#: Whether the file starts with a byte-order mark, and the order of its rows.
FILES = {
    "consolidated": (True, [(F.asc, "rank")]),
    "final": (True, [(F.asc, "rank")]),
    "full": (False, [(F.desc, "priority_score"), (F.asc, "is_primary_contact"), *_BY_NAME]),
    "email_gaps": (False, [(F.desc, "priority_score"), *_BY_NAME]),
}


def write_deliverables(spark: SparkSession, folder: str, out_dir: str) -> dict:
    """Write the exports under `out_dir` and return tier counts and the emailed share."""
    consolidated = Q.consolidated_export(spark, folder)
    tables = {"consolidated": consolidated, "final": sc.final_export(Q._b(spark, folder).scored, keep=("qualification_notes",)),
              "full": Q.full_export(spark, folder), "email_gaps": Q.email_gap_list(spark, folder)}
    for name, (bom, order) in FILES.items():
        csv_sink(tables[name], os.path.join(out_dir, name), tables[name].columns, [by(column) for by, column in order], bom)
    report = consolidated.agg(*[F.count_if(F.col("tier") == t).alias(t) for t in
                                ("Tier 1 (Hot)", "Tier 2 (Warm)", "Tier 3 (Qualified)")],
                              F.avg(F.col("email").isNotNull().cast("double")).alias("emailed_share")).first()
    return report.asDict()


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deliverables to the shared checkpoint folder and read the three exports back, record by record."""
    out = os.path.join(checkpoint_dir(spark), f"leadloom-exports-{uuid.uuid4().hex}")
    write_deliverables(spark, folder, out)
    names = ["consolidated", "final", "full"]
    files = open_csv(spark, [os.path.join(out, name) for name in names])
    of_file = lambda values: F.get(F.array(*[F.lit(v) for v in values]), F.col("source"))
    return files.rows.select(
        of_file(names).alias("file"), of_file(files.marked).alias("has_bom"), of_file(files.headers).alias("header"), "position",
        F.when(F.col("source") == 0, files.column("lead_score")).otherwise(files.column("priority_score")).cast("int").alias("score"),
        *[files.column(c) for c in ("domain", "contact_name", "email", "qualification_notes")])
