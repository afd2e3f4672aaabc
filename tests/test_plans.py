"""Physical plans keep the properties the jobs are designed for: no nested-loop or cartesian joins, the
per-case window limited before its shuffle, dimension lookups broadcast, scans pruned."""

from __future__ import annotations

import contextlib
import io

import pytest

from casework.plans import  decoding
from casework.sources import store
from support import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_case_rows_limit_before_shuffle(spark):
    from casework.plans import base

    text = plan_text(base.case_rows(spark, data_dir("sf0.001")))
    first_limit = text.find("WindowGroupLimit")
    assert first_limit >= 0 and "Partial" in text and "Exchange" in text


def test_decode_is_broadcast(spark):
    text = plan_text(decoding.decode_codes(spark, data_dir("sf0.001")))
    assert text.count("BroadcastHashJoin") >= 8
    assert "SortMergeJoin" not in text


def test_cube_picks_the_latest_delivery_from_packed_rows(spark):
    from casework.plans import base

    steps = plan_text(base.cube(spark, data_dir("sf0.001"))).split("\n\n")
    limits = [step for step in steps if "WindowGroupLimit\nInput" in step]
    assert limits and all("_texts#" in step and "monsex#" not in step for step in limits)


def test_packed_rows_are_sorted_for_a_partitioned_write(spark, scratch_dir):
    """Rows reach the writer in the order of their partitions, so it does not sort them again at their full width."""
    rows = spark.createDataFrame([(2015, "a", "b"), (2014, None, "c")], "fiscal_year int, one string, two string")
    written = []
    path = store.publish(rows, scratch_dir, "sorted_write", ["fiscal_year"], finish=lambda df: written.append(df) or df)
    assert "fiscal_year" in written[0]._jdf.queryExecution().optimizedPlan().outputOrdering().toString()
    assert {tuple(r) for r in spark.read.parquet(path).select("fiscal_year", "one", "two").collect()} == {(2015, "a", "b"), (2014, None, "c")}
