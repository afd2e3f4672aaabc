"""Ingest jobs for the older fixed-width files: layouts, typed scan, and the stack with delimited years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators import cube as C
from casework.operators.dedupe import first_per_key
from casework.plans import base
from casework.plans.loads import case_store
from casework.sources import store
from casework.sources.encodings import repaired_lines
from casework.sources.fixed_width import scan_fixed_width
from casework.sources.layout import layout_positions as parse_layouts
from casework.sources.tables import CASE_CONTENT_COLUMNS, read_table


def layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_layouts(read_table(spark, base_dir, "layout_lines"))


def layout_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """(file_name, col_name, start_pos, end_pos, is_text) of every layout statement."""
    return layouts(spark, base_dir).drop("is_date")


LAYOUT_POSITIONS_SQL = r"""
WITH l AS (SELECT file_name, line_no, trim(text) AS t FROM layout_lines),
s AS (SELECT file_name, min(CASE WHEN regexp_full_match(t, 'INPUT|DATA LIST FILE.*') THEN line_no END) AS start_line
      FROM l GROUP BY 1),
e AS (SELECT l.file_name,
             min(CASE WHEN (regexp_matches(t, '^(LENGTH|LABEL|VARIABLE LABELS|SAVE)') OR t IN (';', '.'))
                       AND l.line_no > s.start_line THEN l.line_no END) AS stop_line
      FROM l JOIN s USING (file_name) GROUP BY 1),
body AS (SELECT l.* FROM l JOIN s USING (file_name) JOIN e USING (file_name)
         WHERE l.line_no > s.start_line AND (e.stop_line IS NULL OR l.line_no < e.stop_line)),
ent AS (SELECT file_name, unnest(string_split_regex(t, '\s{3,}')) AS e FROM body),
p AS (SELECT file_name, lower(regexp_extract(e, '^\s*([^\s$]+)', 1)) AS col_name, regexp_replace(e, '^\s*\S+', '') AS rest
      FROM ent WHERE trim(e) <> '')
SELECT file_name, col_name, CAST(regexp_extract(rest, '([0-9]+)', 1) AS INTEGER) AS start_pos,
       CAST(coalesce(NULLIF(regexp_extract(rest, '[0-9]+\s*-\s*([0-9]+)', 1), ''), regexp_extract(rest, '([0-9]+)', 1)) AS INTEGER) AS end_pos,
       regexp_matches(rest, '\$|\(A\)|\(DATE\)') AS is_text
FROM p WHERE regexp_extract(rest, '([0-9]+)', 1) <> '' AND col_name <> ''"""


def fixed_width_rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return scan_fixed_width(read_table(spark, base_dir, "record_lines"), layouts(spark, base_dir))


def fixed_width_scan(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Typed columns of the fixed-width files; parsed rows and quarantined lines are both written."""
    parsed, quarantined = fixed_width_rows(spark, base_dir)
    root = store.run_dir(spark, store_dir, "fixed_width_scan")
    store.publish(quarantined, root, "quarantined_lines")
    path = store.publish(parsed, root, "fixed_width_cases", partition_by=["fiscal_year"])
    return spark.read.parquet(path).select(*parsed.columns)


def load_encoded_lines(spark: SparkSession, lines: DataFrame, layout_lines: DataFrame, store_dir: str | None = None) -> DataFrame:
    """Fixed-width lines given as bytes of mixed encodings: file_name, line_no, the repaired line and its repair.

    The repaired lines are written, and from that table their typed fields, the lines that can't be cut, and a report of every
    repaired line.
    """
    root = store.run_dir(spark, store_dir, "encoded_lines")
    path = store.publish(repaired_lines(lines).select("file_name", "line_no", "line", "repair"), root, "lines")
    repaired = spark.read.parquet(path)
    parsed, quarantined = scan_fixed_width(repaired.drop("repair"), parse_layouts(layout_lines))
    store.publish(parsed, root, "fixed_width_cases", partition_by=["fiscal_year"])
    store.publish(quarantined, root, "quarantined_lines")
    store.publish(repaired.where("repair <> 'none'"), root, "repaired_lines")
    return repaired


def _as_text(df: DataFrame, keep: tuple[str, ...] = ("fiscal_year",)) -> DataFrame:
    """Every column as text (integers in plain decimal, dates as YYYY-MM-DD), except `keep`."""
    return df.select(*[F.col(c) if c in keep else F.col(c).cast("string").alias(c) for c in df.columns])


def union_vintages(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fixed-width years stacked with the delimited case store, aligned by column name (text values).

    Both sides are cast to text before the union, so a type conflict between vintages can never widen or
    fail; the combined table is written partitioned by fiscal year.
    """
    parsed, _ = fixed_width_rows(spark, base_dir)
    fixed = _as_text(parsed).withColumn("source", F.lit("fixed"))
    delimited = _as_text(case_store(spark, base_dir)).withColumn("source", F.lit("delimited"))
    both = fixed.unionByName(delimited, allowMissingColumns=True)
    lead = ["source", "fiscal_year", "usscidn"]
    both = both.select(*lead, *[c for c in both.columns if c not in lead])
    root = store.store_root(spark, store_dir)
    path = store.publish(both, root, "case_table_all_vintages", partition_by=["fiscal_year"])
    return spark.read.parquet(path).select(*both.columns)


def cases_of_all_years(parsed: DataFrame, case_rows: DataFrame) -> DataFrame:
    """One row per person and fiscal year from both vintages, as text; a delimited row wins over a fixed-width one."""
    keys = ["usscidn", "fiscal_year"]
    older = _as_text(first_per_key(parsed, keys, ["file_name", "line_no"], latest=True)).drop("file_name", "line_no")
    return case_rows.unionByName(older.join(case_rows.select(keys), keys, "left_anti"), allowMissingColumns=True)


def all_years_cube(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The dashboard cube over every delivered year, from fixed-width and delimited files alike.

    The stacked cases are written first and the cube is built from that table; unreadable fixed-width lines are
    written apart. The new cube replaces the one before as a whole.
    """
    parsed, unreadable = fixed_width_rows(spark, base_dir)
    root = store.store_root(spark, store_dir)
    store.publish(unreadable, root, "unreadable_lines")
    cases = cases_of_all_years(parsed, base.whole_case_rows(spark, base_dir).select(*CASE_CONTENT_COLUMNS))
    stored = store.publish(cases, root, "cases_of_all_years", partition_by=["fiscal_year"])
    cube = C.build_cube(base.decode_for_cube(spark, base_dir, spark.read.parquet(stored)))
    path = store.publish(cube, root, "cube_of_all_years", partition_by=["fiscal_year"])
    return spark.read.parquet(path).select(*C.CUBE_DIMENSIONS, *C.FLAGS, "total_count")
