"""Property checks: generated inputs, each batch evaluated in one Spark job against plain Python."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from casework.functions.codes import code

CODE_TEXT = st.one_of(
    st.none(),
    st.text(alphabet=" 0123456789.+-xA", max_size=8),
    st.integers(min_value=-10**12, max_value=10**12).map(str),
)


def _code_py(v):
    if v is None:
        return None
    t = v.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if -(2**31) <= n < 2**31 else None


@settings(max_examples=15, deadline=None)
@given(st.lists(CODE_TEXT, min_size=1, max_size=60))
def test_code_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    assert [r[0] for r in df.select(code("v")).collect()] == [_code_py(v) for v in values]


STATUTE = st.text(alphabet="1289ABC", min_size=1, max_size=6)
