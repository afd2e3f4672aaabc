"""Exports: the summary table as a delimited file with readable headers and formatted numbers, followed
by a (Filter, Value) block describing the filter that produced it.

The exported table has one row per place, so it is written as a single ordered file; numbers are
formatted only in this last projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.functions.formatting import outcome_label, percentage, thousands
from casework.operators import metrics as M
from casework.plans import base
from casework.plans.dashboard import CUSTOM_AGGREGATE_SQL, DISPLAY_TABLE_SQL, custom_aggregate, display_table
from casework.plans.sqltext import DASHBOARD_WITH
from casework.sources import store

EXPORT_HEADERS = [
    ("geography", "Geography"),
    ("probation_sentence_count", "Probation Sentence Count"),
    ("supervised_release_count", "Supervised Release Count"),
    ("total_sentenced", "Total Sentenced"),
    ("supervised_release_rate", "Supervised Release Rate"),
    ("probation_sentence_rate", "Probation Sentence Rate"),
]


def percent_one_decimal(rate: Column) -> Column:
    """100 x rate rounded half away from zero to one decimal, then '%'; NULL rate gives ''."""
    return F.coalesce(F.concat(F.format_number(percentage(rate, 1), 1), F.lit("%")), F.lit(""))


def formatted_table(table: DataFrame) -> DataFrame:
    return table.select(
        F.col("geo_value").alias("geography"),
        thousands(F.col("probation_sentence_flag")).alias("probation_sentence_count"),
        thousands(F.col("supervised_release_flag")).alias("supervised_release_count"),
        thousands(F.col("total_sentenced")).alias("total_sentenced"),
        percent_one_decimal(F.col("supervised_release_rate")).alias("supervised_release_rate"),
        percent_one_decimal(F.col("probation_rate")).alias("probation_sentence_rate"),
        "row_order",
    )


LIST_TITLES = [
    ("race", "Race"),
    ("education", "Education"),
    ("sex", "Sex"),
    ("offense", "Offense Category"),
    ("sentence_type", "Sentence Type"),
]


def _list_text(values) -> str:
    if values is None or M.ALL in values:
        return "All"
    if len(values) == 0:
        return "None"
    return ", ".join(values)


def filter_block(rows: DataFrame, spec: M.FilterSpec | None, geo: str, outcome: str) -> DataFrame:
    """(filter, value) rows describing a filter spec; unset ranges show the data's min and max.

    The ranges come from one aggregation over the dashboard rows; all nine rows are built from that
    one-row result, in order (column `_order`).
    """
    spec = spec or M.FilterSpec()
    limits = rows.agg(
        F.min("age").alias("age_lo"), F.max("age").alias("age_hi"),
        F.min("fiscal_year").alias("year_lo"), F.max("fiscal_year").alias("year_hi"),
    )

    def rng(bounds, lo: str, hi: str) -> Column:
        b = M.closed_range(bounds)
        if b is not None:
            return F.lit(f"{b[0]} - {b[1]}")
        return F.concat(F.col(lo).cast("string"), F.lit(" - "), F.col(hi).cast("string"))

    entries = [("Age Range", rng(spec.age, "age_lo", "age_hi")), ("Fiscal Years", rng(spec.fiscal_year, "year_lo", "year_hi"))]
    entries += [(title, F.lit(_list_text(getattr(spec, attr)))) for attr, title in LIST_TITLES]
    entries += [("Geography", F.lit(geo)), ("Outcome", F.lit(outcome))]
    return limits.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_order"), F.lit(name).alias("filter"), value.alias("value"))
        for i, (name, value) in enumerate(entries)
    ])))


def filter_summary(spark: SparkSession, base_dir: str, spec: M.FilterSpec | None = None, geo: str = "state_name",
                   outcome: str = "supervised_release_rate") -> DataFrame:
    """The (Filter, Value) rows of an export under the same parameters."""
    return filter_block(base.dashboard_rows(spark, base_dir), spec, geo, outcome).select("filter", "value")


FILTER_SUMMARY_SQL = DASHBOARD_WITH + """,
l AS (SELECT min(age) AS a0, max(age) AS a1, min(fiscal_year) AS y0, max(fiscal_year) AS y1 FROM dash)
SELECT 'Age Range' AS filter, CAST(a0 AS VARCHAR) || ' - ' || CAST(a1 AS VARCHAR) AS value FROM l
UNION ALL SELECT 'Fiscal Years', CAST(y0 AS VARCHAR) || ' - ' || CAST(y1 AS VARCHAR) FROM l
UNION ALL SELECT 'Race', 'All' UNION ALL SELECT 'Education', 'All' UNION ALL SELECT 'Sex', 'All'
UNION ALL SELECT 'Offense Category', 'All' UNION ALL SELECT 'Sentence Type', 'All'
UNION ALL SELECT 'Geography', 'state_name' UNION ALL SELECT 'Outcome', 'supervised_release_rate'"""


def export_table(spark: SparkSession, base_dir: str, spec: M.FilterSpec | None = None, geo: str = "state_name",
                 outcome: str = "supervised_release_rate", store_dir: str | None = None) -> DataFrame:
    """The summary table formatted for export, written as one delimited file in row order.

    The file holds a header row, the data rows, then the filter block (its own header row Filter,
    Value). Returns the formatted data rows.
    """
    table = formatted_table(display_table(spark, base_dir, spec, geo, outcome)).persist()
    names = [n for n, _ in EXPORT_HEADERS]
    width = len(names)

    def line(order: Column, cells: list[Column]) -> Column:
        cells = cells + [F.lit(None).cast("string")] * (width - len(cells))
        return F.struct(order.alias("_k"), *[c.cast("string").alias(f"c{i}") for i, c in enumerate(cells)])

    header = table.sparkSession.range(1).select(F.inline(F.array(line(F.lit(0), [F.lit(t) for _, t in EXPORT_HEADERS]))))
    data = table.select(F.inline(F.array(line(F.col("row_order"), [F.col(n) for n in names]))))
    block = filter_block(base.dashboard_rows(spark, base_dir), spec, geo, outcome)
    big = 1 << 40
    block_header = table.sparkSession.range(1).select(F.inline(F.array(line(F.lit(big), [F.lit("Filter"), F.lit("Value")]))))
    block_rows = block.select(F.inline(F.array(line(F.lit(big + 1) + F.col("_order"), [F.col("filter"), F.col("value")]))))
    out = header.unionByName(data).unionByName(block_header).unionByName(block_rows).orderBy("_k").drop("_k")
    store.write_single_csv(out, store.store_root(spark, store_dir), "export_table", header=False)
    return table.orderBy("row_order").select(*names)


EXPORT_TABLE_SQL = f"""
WITH t AS ({DISPLAY_TABLE_SQL})
SELECT geo_value AS geography,
       format('{{:,}}', probation_sentence_flag) AS probation_sentence_count,
       format('{{:,}}', supervised_release_flag) AS supervised_release_count,
       format('{{:,}}', total_sentenced) AS total_sentenced,
       coalesce(printf('%.1f', round(CAST(supervised_release_rate AS DECIMAL(24,14)) * 100, 1)) || '%', '') AS supervised_release_rate,
       coalesce(printf('%.1f', round(CAST(probation_rate AS DECIMAL(24,14)) * 100, 1)) || '%', '') AS probation_sentence_rate
FROM t"""


CUSTOM_OUTCOMES = ["probation_sentence_flag", "supervised_release_flag", "total_sentenced", "probation_rate",
                   "supervised_release_rate"]


def custom_export(spark: SparkSession, base_dir: str, spec: M.FilterSpec | None = None, group: str = "offense_category",
                  facets=(), outcomes=tuple(CUSTOM_OUTCOMES), store_dir: str | None = None) -> DataFrame:
    """The custom page's table, sorted by every chosen outcome (largest first), written with readable
    headers and the filter block after the data.

    Rows are the custom aggregate (one per group and facet combination); row_order follows the outcomes
    in the given order, descending, NULLs last, then the group and facet values.
    """
    table = custom_aggregate(spark, base_dir, spec, group, facets)
    order = [F.col(o).desc_nulls_last() for o in outcomes] + [F.col(c).asc_nulls_last() for c in ("group_value", "facet1_value", "facet2_value")]
    table = table.withColumn("row_order", F.row_number().over(Window.orderBy(*order)).cast("int")).persist()
    keys = ["group_value", "facet1_value", "facet2_value"]
    chosen = [group, *facets]
    headers = [c.replace("_", " ").title() for c in chosen] + [outcome_label(o) for o in outcomes]
    cells = [F.col(c).cast("string") for c in keys[: len(chosen)] + list(outcomes)]
    width = len(cells)

    def line(k: Column, values: list[Column]) -> Column:
        values = values + [F.lit(None).cast("string")] * (width - len(values))
        return F.struct(k.alias("_k"), *[v.cast("string").alias(f"c{i}") for i, v in enumerate(values)])

    one = table.sparkSession.range(1)
    big = 1 << 40
    block = filter_block(base.dashboard_rows(spark, base_dir), spec, group, ", ".join(outcomes))
    out = (
        one.select(F.inline(F.array(line(F.lit(0), [F.lit(h) for h in headers]))))
        .unionByName(table.select(F.inline(F.array(line(F.col("row_order"), cells)))))
        .unionByName(one.select(F.inline(F.array(line(F.lit(big), [F.lit("Filter"), F.lit("Value")])))))
        .unionByName(block.select(F.inline(F.array(line(F.lit(big + 1) + F.col("_order"), [F.col("filter"), F.col("value")])))))
        .orderBy("_k").drop("_k")
    )
    store.write_single_csv(out, store.store_root(spark, store_dir), "custom_export", header=False)
    return table.select(*keys, *outcomes, "row_order")


CUSTOM_EXPORT_SQL = f"""
WITH t AS ({CUSTOM_AGGREGATE_SQL})
SELECT group_value, facet1_value, facet2_value, probation_sentence_flag, supervised_release_flag, total_sentenced,
       probation_rate, supervised_release_rate,
       CAST(row_number() OVER (ORDER BY probation_sentence_flag DESC NULLS LAST, supervised_release_flag DESC NULLS LAST,
            total_sentenced DESC NULLS LAST, probation_rate DESC NULLS LAST, supervised_release_rate DESC NULLS LAST,
            group_value NULLS LAST, facet1_value NULLS LAST, facet2_value NULLS LAST) AS INTEGER) AS row_order
FROM t"""
