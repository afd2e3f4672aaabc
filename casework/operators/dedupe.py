"""Keeping one row per key, idempotent loads and duplicate reports.

Delivery order is (delivered_at, source_file, line_no): later files win, and within a file the later line.
"Latest per key" is a `row_number() = 1` window; Spark turns that filter into a partial group limit that
runs before the shuffle, so a key holding a large share of all rows is cut to one row per map task before
it reaches a single reducer. Rows whose key is NULL never enter the window (they would all hash to one
partition); they are handled apart and unioned back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions.packing import with_packed_texts
from casework.sources.tables import CASE_CONTENT_COLUMNS

DELIVERY_ORDER = ["delivered_at", "source_file", "line_no"]


def _order(cols: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = DELIVERY_ORDER, latest: bool = False
) -> DataFrame:
    """One row per non-NULL key: the earliest (or latest) in `order`. Rows with a NULL key are dropped."""
    nonnull = df
    for k in keys:
        nonnull = nonnull.filter(F.col(k).isNotNull())
    w = Window.partitionBy(*keys).orderBy(*_order(order, latest))
    return nonnull.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def one_row_per_case(records: DataFrame) -> DataFrame:
    """Case rows: one row per (usscidn, fiscal_year), the most recent delivery; NULL identifiers dropped."""
    return first_per_key(records, ["usscidn", "fiscal_year"], DELIVERY_ORDER, latest=True)


def distinct_content(records: DataFrame, columns: Sequence[str] = CASE_CONTENT_COLUMNS) -> DataFrame:
    """Distinct rows over the case content (delivery columns excluded); NULLs compare equal."""
    present = [c for c in columns if c in records.columns]
    return with_packed_texts(records.select(*present), DataFrame.distinct)


def append_distinct(store: DataFrame | None, batch: DataFrame, columns: Sequence[str] = CASE_CONTENT_COLUMNS) -> DataFrame:
    """Store united with a batch, each distinct content row once (first load: the distinct batch)."""
    new = distinct_content(batch, columns)
    if store is None:
        return new
    return with_packed_texts(store.unionByName(new, allowMissingColumns=True), DataFrame.distinct)


def rows_to_insert(store: DataFrame | None, batch: DataFrame, key: str = "usscidn", order: Sequence[str] = DELIVERY_ORDER) -> DataFrame:
    """Rows of a batch whose key is not stored yet, the earliest of each key, and all rows without a key."""
    firsts = first_per_key(batch, [key], order, latest=False)
    if store is not None:
        firsts = firsts.join(store.select(key).filter(F.col(key).isNotNull()), on=key, how="left_anti")
    return firsts.unionByName(batch.filter(F.col(key).isNull()))


def insert_ignore(store: DataFrame | None, batch: DataFrame, key: str = "usscidn", order: Sequence[str] = DELIVERY_ORDER) -> DataFrame:
    """Insert-or-ignore on `key`: stored keys win; within the batch the earliest row of a key wins.

    Rows with a NULL key are always inserted. Columns new in the batch are added (NULL for stored rows).
    """
    new = rows_to_insert(store, batch, key, order)
    return new if store is None else store.unionByName(new, allowMissingColumns=True)


def dedupe_keep_last(df: DataFrame, key: str = "usscidn", order: Sequence[str] = DELIVERY_ORDER) -> DataFrame:
    """Keep the last-loaded row of each non-NULL key; NULL-key rows stay as they are."""
    lasts = with_packed_texts(df, lambda rows: first_per_key(rows, [key], order, latest=True), apart=[key, *order])
    return lasts.unionByName(df.filter(F.col(key).isNull()))


def duplicate_keys(records: DataFrame, key: str = "usscidn", columns: Sequence[str] = CASE_CONTENT_COLUMNS) -> DataFrame:
    """Keys in more than one row: n_rows, n_distinct (distinct content rows) and n_years.

    Two aggregation levels, both with map-side partial aggregation: first per distinct content row
    (which collapses exact repeats of a hot key before the shuffle), then per key.
    """
    content = [c for c in columns if c in records.columns]
    known = records.filter(F.col(key).isNotNull()).select(*content)
    per_row = with_packed_texts(known, lambda rows: rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n")), apart=[key])
    return (
        per_row.groupBy(key)
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.countDistinct("fiscal_year").alias("n_years"),
        )
        .filter(F.col("n_rows") > 1)
        .select(key, F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"), F.col("n_years").cast("bigint"))
    )


def key_columns(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The identifying columns of kept delivered rows."""
    return df.select("usscidn", "fiscal_year", "source_file", "line_no", "delivered_at", *extra)
