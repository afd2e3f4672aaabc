"""Fixed-width case files cut into typed columns by each year's layout.

The layouts (a few dozen positions per year) are collected to the driver as metadata and compiled into
one projection: for every column, a CASE over the file's fiscal year picks that year's character
positions. Every line is cut by a single narrow select, so the scan is splittable and needs no join or
shuffle. Lines that are empty or shorter than the year's last end position, and lines of a year without
a layout, are set apart with their file and line number.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions.codes import code, dmy_date

FY_IN_NAME = r"fy([0-9]{2})"


@dataclass(frozen=True)
class Field:
    name: str
    start: int
    end: int


@dataclass
class YearLayout:
    year: int
    fields: list[Field]

    @property
    def last_end(self) -> int:
        return max(f.end for f in self.fields)


def collect_layouts(positions: DataFrame) -> tuple[dict[int, YearLayout], dict[str, str]]:
    """Layouts per fiscal year and the type of every column ('string', 'int' or 'date').

    A column is a date when a layout marks it (DATE) or its name ends in 'dt'; text when any layout marks
    it text; an integer otherwise.
    """
    rows = positions.collect()
    layouts: dict[int, YearLayout] = {}
    kinds: dict[str, str] = {}
    for r in sorted(rows, key=lambda r: (r["file_name"], r["start_pos"])):
        m = re.search(FY_IN_NAME, r["file_name"])
        if not m:
            continue
        year = 2000 + int(m.group(1))
        layouts.setdefault(year, YearLayout(year, [])).fields.append(Field(r["col_name"], r["start_pos"], r["end_pos"]))
        name = r["col_name"]
        if r["is_date"] or name.endswith("dt"):
            kinds[name] = "date"
        elif r["is_text"] and kinds.get(name) != "date":
            kinds[name] = "string"
        else:
            kinds.setdefault(name, "int")
    return layouts, kinds


def file_year(name: Column) -> Column:
    yy = F.regexp_extract(name, FY_IN_NAME, 1)
    return F.when(yy != "", F.lit(2000) + yy.cast("int"))


def _field(line: Column, year: Column, layouts: dict[int, YearLayout], name: str) -> Column:
    expr = None
    for y, lay in layouts.items():
        for f in lay.fields:
            if f.name == name:
                cut = F.substring(line, f.start, f.end - f.start + 1)
                expr = F.when(year == y, cut) if expr is None else expr.when(year == y, cut)
    if expr is None:
        return F.lit(None).cast("string")
    t = F.trim(expr)
    return F.when(t != "", t)


def _typed(text: Column, kind: str) -> Column:
    if kind == "int":
        return code(text)
    if kind == "date":
        return dmy_date(text)
    return text


def column_order(layouts: dict[int, YearLayout]) -> list[str]:
    """Union of layout names, in the order of first appearance (earliest year, then position)."""
    out: list[str] = []
    for y in sorted(layouts):
        for f in sorted(layouts[y].fields, key=lambda f: f.start):
            if f.name not in out:
                out.append(f.name)
    return out


def scan_fixed_width(lines: DataFrame, positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, quarantined) from record lines (file_name, line_no, line) and layout positions.

    parsed: file_name, line_no, fiscal_year and every layout column, typed. quarantined: file_name,
    line_no, fiscal_year, reason ('empty', 'short' or 'no_layout') and the raw line.
    """
    layouts, kinds = collect_layouts(positions)
    year = file_year(F.col("file_name"))
    last_end = None
    for y, lay in layouts.items():
        last_end = F.when(year == y, F.lit(lay.last_end)) if last_end is None else last_end.when(year == y, F.lit(lay.last_end))
    last_end = last_end if last_end is not None else F.lit(None).cast("int")
    tagged = lines.withColumn("fiscal_year", year.cast("int")).withColumn(
        "_reason",
        F.when(last_end.isNull(), F.lit("no_layout"))
        .when(F.coalesce(F.trim("line"), F.lit("")) == "", F.lit("empty"))
        .when(F.length("line") < last_end, F.lit("short")),
    )
    names = column_order(layouts)
    parsed = tagged.filter(F.col("_reason").isNull()).select(
        "file_name", "line_no", "fiscal_year",
        *[_typed(_field(F.col("line"), F.col("fiscal_year"), layouts, n), kinds[n]).alias(n) for n in names],
    )
    quarantined = tagged.filter(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "fiscal_year", F.col("_reason").alias("reason"), "line"
    )
    return parsed, quarantined
