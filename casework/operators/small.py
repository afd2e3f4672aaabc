"""Size-checked broadcast of dimension tables, and value sets that the domain keeps small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_BYTES = 64 << 20


def small_side(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """`broadcast(df)` when the text of its rows takes at most `max_bytes`, else df unchanged (shuffled join).

    The size is measured at every use, so a lookup that grows past the bound is no longer broadcast.
    """
    size = df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def bounded_values(df: DataFrame, column: str) -> list:
    """Distinct values of a column with few values by its nature, such as years or key lengths."""
    return sorted((r[0] for r in df.select(column).distinct().collect()), key=lambda v: (v is None, v))


def among(column: str, values: list) -> Column:
    """Whether the column has one of the values; NULL counts as a value."""
    known = F.coalesce(F.col(column).isin([v for v in values if v is not None]), F.lit(False))
    return known | F.col(column).isNull() if None in values else known
