"""Every job that has a SQL statement of its result is compared with DuckDB over the same tables.

Run at sf0.01 and on the folder of odd rows (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import importlib

import pytest

from support import assert_same, data_dir, duck, duck_rows, spark_rows

MODULES = [
    "casework.plans.batch",
    "casework.plans.dashboard",
    "casework.plans.decoding",
    "casework.plans.history",
    "casework.plans.statutes",
    "casework.plans.loads",
    "casework.plans.quality",
    "casework.plans.ingest",
    "casework.plans.maps",
    "casework.plans.exports",
    "casework.plans.panel",
    "casework.plans.analysis",
    "casework.plans.comparisons",
    "casework.plans.recurrence",
    "casework.streaming.deliveries",
]


def _jobs_with_sql():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                job = attr[: -len("_SQL")].lower()
                fn = getattr(mod, job, None)
                if callable(fn):
                    out.append((job, fn, getattr(mod, attr)))
    return sorted(out, key=lambda t: t[0])


JOBS = _jobs_with_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,fn,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, folder, job, fn, sql):
    base_dir = data_dir(folder)
    df = fn(spark, base_dir)
    got = spark_rows(df)
    want = duck_rows(duck(base_dir), sql, df.columns)
    assert_same(got, want, f"{job}@{folder}")


def test_many_jobs_are_checked():
    assert len(JOBS) >= 60
