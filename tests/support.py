"""Helpers shared by the tests: data folders, DuckDB views and result comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "case_records", "case_supplement", "history_wide", "record_lines", "layout_lines", "codebook_entries",
    "district_states", "office_codes", "office_places", "place_geocodes", "statute_list",
]


def data_dir(sf: str = "sf0.01") -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "isoformat"):
        return str(v)[:19] if hasattr(v, "hour") else str(v)
    return v


def rows_of(records, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in records)


def spark_rows(df, columns=None) -> Counter:
    columns = columns or df.columns
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql, columns) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    recs = [dict(zip(names, row)) for row in rel.fetchall()]
    return rows_of(recs, columns)


def assert_same(spark_counter: Counter, duck_counter: Counter, label: str = "") -> None:
    if spark_counter == duck_counter:
        return
    only_s = spark_counter - duck_counter
    only_d = duck_counter - spark_counter
    raise AssertionError(
        f"{label}: {sum(only_s.values())} rows only in Spark, {sum(only_d.values())} only in SQL\n"
        f"spark-only sample: {list(only_s)[:3]}\nsql-only sample: {list(only_d)[:3]}"
    )
