"""Distinct persons and median age of any selection of states and years, answered from small stored summaries.

One summary per state and fiscal year holds the number of cases, a theta sketch of the persons and a quantile sketch of the
ages. Both sketches merge: the union of two cells counts a person who is in both once. So a selection costs as much as the cells
it covers, whatever the number of cases behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.codes import code
from casework.functions.labels import UNKNOWN
from casework.operators.decode import decode_office
from casework.plans import base
from casework.sources import store

TOTAL = "Total"
#: Persons up to 2**14 are counted exactly; beyond, the standard error is below 1 %.
PERSONS_LOG_SIZE = 14
#: Size of the age sketches; the rank of a median is off by about 0.6 % of the cases at most.
AGES_SIZE = 400


def known_state(cases: DataFrame) -> DataFrame:
    """Case rows with state_name, where a missing or blank one has a visible name."""
    return cases.withColumn("state_name", F.when(F.trim("state_name") != "", F.col("state_name")).otherwise(UNKNOWN))


def cell_summaries(cases: DataFrame) -> DataFrame:
    """One row per state_name and fiscal_year of case rows: n_cases, and the sketches `persons` and `ages`."""
    return cases.groupBy("state_name", "fiscal_year").agg(
        F.count("*").alias("n_cases"),
        F.theta_sketch_agg("usscidn", PERSONS_LOG_SIZE).alias("persons"),
        F.kll_sketch_agg_bigint(code("age").cast("long"), AGES_SIZE).alias("ages"),
    )


def merged(cells: DataFrame, *keys: str) -> DataFrame:
    """Cells with equal keys as one; persons in several of them count once."""
    return cells.groupBy(*keys).agg(
        F.sum("n_cases").alias("n_cases"),
        F.theta_union_agg("persons", PERSONS_LOG_SIZE).alias("persons"),
        F.kll_merge_agg_bigint("ages", AGES_SIZE).alias("ages"),
    )


def selection_figures(cells: DataFrame) -> DataFrame:
    """Figures of every state, and of all together, over every range of the cells' years that has a case."""
    years = cells.select("fiscal_year").distinct()
    ranges = years.select(F.col("fiscal_year").alias("first_year")).join(years.select(F.col("fiscal_year").alias("last_year")), F.col("first_year") <= F.col("last_year"))
    rows = cells.unionByName(merged(cells, "fiscal_year").withColumn("state_name", F.lit(TOTAL)))
    covered = rows.join(F.broadcast(ranges), F.col("fiscal_year").between(F.col("first_year"), F.col("last_year")))
    figures = merged(covered, "state_name", "first_year", "last_year")
    has_age = F.kll_sketch_get_n_bigint("ages") > 0
    return figures.select(
        "state_name",
        "first_year",
        "last_year",
        "n_cases",
        F.theta_sketch_estimate("persons").cast("double").alias("n_persons_est"),
        F.when(has_age, F.kll_sketch_get_quantile_bigint("ages", F.lit(0.5))).cast("int").alias("median_age"),
    )


def figures_for_any_selection(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write the summary of each state and year, and answer every state and range of years from the written table."""
    cases = known_state(decode_office(base.case_rows(spark, base_dir), base.offices(spark, base_dir)))
    path = store.publish(cell_summaries(cases), store.store_root(spark, store_dir), "selection_summaries")
    return selection_figures(spark.read.parquet(path))
