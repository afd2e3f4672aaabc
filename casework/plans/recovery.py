"""Loads of yearly files that lost their documentation: a missing layout statement, or renamed columns."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators.column_match import Match, column_profiles, match_columns
from casework.sources import store
from casework.sources.fixed_width import collect_layouts, file_year, scan_fixed_width
from casework.sources.inferred_layout import FoundField, character_counts, infer_layout

FOUND_LAYOUT = "fiscal_year int, col_name string, start_pos int, end_pos int, confidence double"


def load_years_without_layout(spark: SparkSession, lines: DataFrame, positions: DataFrame, store_dir: str | None = None) -> DataFrame:
    """Fixed-width lines of the years that `positions` (the known layouts) lacks, cut by layouts inferred from the other years.

    Returns one row per year and field found: name, first and last position (from 1) and confidence.
    """
    counts = character_counts(lines)
    layouts, _ = collect_layouts(positions)
    found = {year: infer_layout(counts, year, layouts) for year in sorted(counts) if year not in layouts}
    return load_by_found_layouts(spark, lines, found, positions, store_dir)


def load_by_found_layouts(
    spark: SparkSession, lines: DataFrame, found: dict[int, list[FoundField]], positions: DataFrame, store_dir: str | None = None
) -> DataFrame:
    """Cut each year's lines by the fields found for it and write them, as text, with the lines that can't be cut apart.

    Whether a field is a number, text or a date follows from the layouts of the other years.
    """
    root = store.run_dir(spark, store_dir, "years_without_layout")
    rows = [(year, f.name, f.start, f.end, f.confidence) for year, fields in found.items() for f in fields]
    layout = spark.createDataFrame(rows, FOUND_LAYOUT)
    parts = []
    for year, fields in found.items():
        if fields:
            kinds = positions.where(file_year(F.col("file_name")) != year).groupBy("col_name")
            kinds = kinds.agg(F.max("is_text").alias("is_text"), F.max("is_date").alias("is_date"))
            own = layout.where(F.col("fiscal_year") == year).join(F.broadcast(kinds), "col_name")
            own = own.withColumn("file_name", F.lit(f"found_fy{year % 100:02d}"))
            parts.append(scan_fixed_width(lines.where(file_year(F.col("file_name")) == year), own))
    if parts:
        parsed = [cut.select(*[c if c == "fiscal_year" else F.col(c).cast("string").alias(c) for c in cut.columns]) for cut, _ in parts]
        whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parsed)
        store.publish(whole, root, "cases", partition_by=["fiscal_year"])
        store.publish(reduce(DataFrame.unionByName, [rest for _, rest in parts]), root, "quarantined_lines")
    store.publish(layout.coalesce(1), root, "layouts")
    return layout


def load_renamed_years(
    spark: SparkSession, renamed: DataFrame, known: DataFrame, columns: list[str], names: list[str], store_dir: str | None = None
) -> list[Match]:
    """Recognise the `columns` of each fiscal year of `renamed` among the `names` of the year before it in `known`.

    What one of the renamed columns holds may differ from year to year. Writes the rows under the names found (`cases`), with
    columns that no name clearly fits left out of them and kept as a map from delivered name to value (`doubtful`). Both
    tables have usscidn and fiscal_year.
    """
    own, before = column_profiles(renamed, columns), column_profiles(known, names)
    matches = []
    for year in sorted(own):
        earlier = [y for y in before if y < year]
        if earlier:
            matches += match_columns(year, own[year], columns, before[max(earlier)], names)
    root = store.run_dir(spark, store_dir, "renamed_years")
    of_year = {(m.name, m.year): m.column for m in matches if m.sure}
    years = sorted({m.year for m in matches})

    def named(rows: DataFrame) -> DataFrame:
        """The delivered values in the order of `names`, by one list of places for each year."""
        places = {y: [columns.index(of_year[n, y]) if (n, y) in of_year else None for n in names] for y in years}
        of_rows = [F.when(F.col("fiscal_year") == y, F.lit(json.dumps(own))) for y, own in places.items()]
        place = F.from_json(F.coalesce(*of_rows, F.lit("[]")), "array<int>")
        values = rows.select("usscidn", "fiscal_year", F.array(*columns).alias("_values"), place.alias("_places"))
        return values.select("usscidn", "fiscal_year", *[F.get("_values", F.get("_places", F.lit(i))).alias(n) for i, n in enumerate(names)])

    doubtful = {}
    for m in matches:
        if not m.sure:
            doubtful.setdefault(m.column, []).append(m.year)
    pairs = [F.when(F.col("fiscal_year").isin(years), F.struct(F.lit(c).alias("key"), F.col(c).alias("value"))) for c, years in doubtful.items()]
    rows = renamed.where(F.col("fiscal_year").isin(years))
    store.publish(rows, root, "cases", partition_by=["fiscal_year"], finish=named)
    if pairs:
        kept = F.map_from_entries(F.filter(F.array(*pairs), lambda p: p.isNotNull() & p["value"].isNotNull())).alias("delivered")
        store.publish(rows.select("usscidn", "fiscal_year", kept), root, "doubtful", partition_by=["fiscal_year"])
    return matches
