"""Jobs whose result SQL can state: the Spark job and the DuckDB statement
over the same input tables must return the same rows."""

import math
import os

import duckdb
import pytest

from leadloom.plans import queries as Q
from leadloom.plans import reference_sql as R

CASES = [
    ("country_normalize", R.COUNTRY_NORMALIZE_SQL, Q.country_normalize),
    ("headcount_bands", R.HEADCOUNT_BANDS_SQL, Q.headcount_bands),
    ("job_filter", R.JOB_FILTER_SQL, Q.job_filter),
    ("quota_allocate", R.QUOTA_ALLOCATE_SQL, Q.quota_allocate),
    ("profile_keys", R.PROFILE_KEYS_SQL, Q.profile_keys),
    ("company_priority", R.COMPANY_PRIORITY_SQL, Q.company_priority),
    ("quota_sample", R.QUOTA_SAMPLE_SQL, Q.quota_sample),
    ("post_classify", R.POST_CLASSIFY_SQL, Q.post_classify),
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def duck(folder, sql):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, sql, job, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.exists(os.path.join(folder, "registry_raw.parquet")):
        pytest.skip("no project tables at this scale")
    cols, expected = duck(folder, sql)
    got = job(spark, folder).select(*cols).collect()
    key = lambda r: tuple("" if x is None else str(x) for x in r)
    assert sorted((tuple(map(_norm, r)) for r in got), key=key) == \
        sorted((tuple(map(_norm, r)) for r in expected), key=key)
