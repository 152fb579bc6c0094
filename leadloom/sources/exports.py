"""Registry exports: whole CSV files kept as text, with display names as headers."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.geo import split_location
from ..functions.text import blank_null
from ..operators.ranking import global_rank

#: The display names that exports have used for each registry column copied as it is; the first one present counts.
DISPLAY_NAMES = {
    "company_name": ("Organization Name", "Company Name"),
    "website": ("Website",),
    "linkedin_url": ("LinkedIn",),
    "facebook_url": ("Facebook",),
    "hq_regions": ("Headquarters Regions",),
    "employee_range": ("Number of Employees",),
    "revenue_range": ("Estimated Revenue Range",),
    "industries": ("Industries",),
    "primary_industry": ("Primary Industry",),
    "description": ("Description", "Full Description"),
    "company_type": ("Company Type",),
    "last_funding_type": ("Last Funding Type",),
    "last_funding_amount": ("Last Funding Amount", "Last Funding Amount Currency (in USD)"),
    "last_funding_date": ("Last Funding Date",),
    "founders": ("Founders",),
    "num_founders": ("Number of Founders",),
    "registry_rank": ("Rank", "Rank (Company)"),
    "growth_confidence": ("Growth Confidence",),
    "growth_score_tier": ("Growth Score Tier",),
    "operating_status": ("Operating Status",),
}
URL_NAMES = ("Organization Name URL", "Organization URL")
#: What most values of a column of links hold, for exports that give it another name.
LINKS = {"registry_url": "/organization/", "linkedin_url": config.SOCIAL_HOSTS["linkedin_url"], "facebook_url": config.SOCIAL_HOSTS["facebook_url"]}

_RECORDS = pa.schema([("export_id", pa.int64()), ("file_name", pa.string()), ("position", pa.int64()),
                      ("cells", pa.map_(pa.string(), pa.string()))])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)  # descriptions can be longer than the default allows
    for batch in batches:
        for export in batch.to_pylist():
            lines = csv.reader(io.StringIO((export["content"] or "").removeprefix("﻿"), newline=""))
            header = [h.strip().lower() for h in next(lines, [])]
            found = []
            for position, line in enumerate(lines):
                if line:
                    # Of two columns with one name the first counts.
                    cells = dict(reversed(list(zip(header, line, strict=False))))
                    found.append({"export_id": export["export_id"], "file_name": export["file_name"],
                                  "position": position, "cells": list(cells.items())})
                if len(found) == 1000:
                    yield pa.RecordBatch.from_pylist(found, _RECORDS)
                    found = []
            yield pa.RecordBatch.from_pylist(found, _RECORDS)


def export_records(exports: DataFrame) -> DataFrame:
    """One row per record of every export: `export_id`, `file_name`, `position` in the
    file, and `cells`, the values by lower-case header."""
    return exports.select("export_id", "file_name", "content").mapInArrow(
        _records, "export_id bigint, file_name string, position bigint, cells map<string, string>")


def cell(name: str) -> Column:
    """A record's value under a display name; NULL when absent or blank."""
    return blank_null(F.col("cells")[name.lower()])


def any_cell(names: tuple[str, ...]) -> Column:
    """A record's value under the first of several display names that the export has."""
    cells, low = F.col("cells"), [n.lower() for n in names]
    return blank_null(F.coalesce(*[F.when(F.map_contains_key(cells, n), F.coalesce(cells[n], F.lit(""))) for n in low]))


def link_headers(records: DataFrame) -> DataFrame:
    """`export_id` and `links`: for each column of `LINKS` that an export has under no known name, the header
    over most of its links."""
    names = {"registry_url": URL_NAMES} | {c: DISPLAY_NAMES[c] for c in LINKS if c in DISPLAY_NAMES}
    unnamed = F.array(*[F.when(~reduce(or_, [F.map_contains_key("cells", n.lower()) for n in names[c]]), F.struct(
        F.lit(c).alias("column"), F.lit(mark).alias("mark"))) for c, mark in LINKS.items()])
    wanted = records.select("export_id", "cells", F.explode(F.array_compact(unnamed)).alias("w"))
    found = wanted.select("export_id", "w.*", F.explode("cells").alias("header", "value")).where(F.lower("value").contains(F.col("mark")))
    often = found.groupBy("export_id", "column", "header").agg(F.count("*").alias("n"))
    best = often.groupBy("export_id", "column").agg(F.max_by("header", F.struct("n", "header")).alias("header"))
    return best.groupBy("export_id").agg(F.map_from_entries(F.collect_list(F.struct("column", "header"))).alias("links"))


def registry_rows(records: DataFrame) -> DataFrame:
    """Records of all exports in the columns of the raw registry feed. `seq` is the position in the file; `newest` marks the
    export whose file name, which holds its time, sorts last.

    Columns are found by their names, those of links also by what they hold."""
    known = records.join(link_headers(records), "export_id", "left")
    last = records.agg(F.max(F.struct("file_name", "export_id")).alias("last"))  # one row
    found = lambda column: blank_null(F.col("cells")[F.col("links")[column]])
    city, region, country = split_location(any_cell(("Headquarters Location",)))
    link = F.coalesce(any_cell(URL_NAMES), found("registry_url"))
    copied = {column: any_cell(names) for column, names in DISPLAY_NAMES.items()}
    own = {
        "source": F.lit("registry"),
        # Some exports hold only the last part of the company's address.
        "registry_url": F.when(link.contains("/"), link).otherwise(F.concat(F.lit(config.REGISTRY_PAGES), link)),
        "hq_city": city, "hq_region": region, "hq_country": country,
        "founded_year": F.nullif(F.regexp_extract(any_cell(("Founded Date",)), "(?:19|20)[0-9]{2}", 0), F.lit("")),
    } | {column: F.coalesce(copied[column], found(column)) for column in LINKS if column in copied}
    return known.join(F.broadcast(last)).select(
        "export_id", F.col("position").alias("seq"), (F.col("export_id") == F.col("last.export_id")).alias("newest"),
        *[(copied | own)[column].alias(column) for column in config.REGISTRY_COLUMNS])


def listed_company() -> Column:
    """The company that a record is about: the last part of its registry address, in lower case."""
    link = F.lower(cell("Organization Name URL"))
    page = F.regexp_extract(link, "/organization/([^/?#]*)", 1)
    return blank_null(F.when(link.contains("/organization/"), page).otherwise(link))


def export_history(records: DataFrame, exports: DataFrame) -> DataFrame:
    """For each company the first and last export that lists it, in how many it is, and how many came since without it.

    Exports count in the order of their file names; those that list no company don't count."""
    listed = records.select(listed_company().alias("company"), "file_name", "export_id").where("company is not null").distinct()
    # One row for each file.
    numbered = global_rank(listed.select("file_name", "export_id").distinct(), [F.col("file_name"), F.col("export_id")], "number")
    files = numbered.join(exports.select("export_id", "exported_at"), "export_id")
    history = listed.join(files, ["file_name", "export_id"]).groupBy("company").agg(
        F.min_by("export_id", "number").alias("first_export"), F.max_by(F.struct("export_id", "exported_at"), "number").alias("last"),
        F.count("*").alias("listings"), F.max("number").alias("number"))
    return history.join(F.broadcast(numbered.agg(F.max("number").alias("files")))).select(
        "company", "first_export", F.col("last.export_id").alias("last_export"), F.col("last.exported_at").alias("last_listed"),
        "listings", (F.col("files") - F.col("number")).cast("bigint").alias("missed"))


def registry_changes(records: DataFrame) -> DataFrame:
    """Each time an export says something new about a company: the field, its old and its new value."""
    tracked = ("Number of Employees", "Last Funding Type", "Last Funding Date", "Operating Status")
    values = F.array(*[F.struct(F.lit(n).alias("field"), cell(n).alias("value")) for n in tracked])
    first = records.select(listed_company().alias("company"), "file_name", "export_id", "position", values.alias("v")) \
        .where("company is not null").groupBy("company", "file_name", "export_id").agg(F.min_by("v", "position").alias("v"))
    said = first.select("company", "file_name", "export_id", F.inline("v")).where("value is not null")
    before = F.expr("lag(value) over (partition by company, field order by file_name, export_id)")
    return said.withColumn("old_value", before).where("old_value != value").select(
        "company", "field", "export_id", "old_value", F.col("value").alias("new_value"))
