"""How soon sentenced persons are sentenced again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.functions import labels as L
from casework.operators.decode import supervised_release_flag
from casework.plans import base
from casework.plans.sqltext import CASE_ROWS_CTE, code_sql, offense_category_sql

GROUP = ["offense_category", "supervised_release_flag"]


def time_to_next_sentence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of persons sentenced again within t years of their first case, by offence category and supervised release.

    Persons whose first case is recent were followed for fewer years. So each year's chance is taken over those still followed
    and not yet back (`at_risk`), and the chances are multiplied up (the product-limit estimate). A row exists for each t
    with somebody at risk.
    """
    cases = base.case_rows(spark, base_dir).select(
        "usscidn", "fiscal_year", L.offense_category("offguide").alias(GROUP[0]), supervised_release_flag().alias(GROUP[1])
    )
    last = cases.agg(F.max("fiscal_year")).first()[0]
    by_year = Window.partitionBy("usscidn").orderBy("fiscal_year")
    first = cases.withColumns({"n": F.row_number().over(by_year), "next": F.lead("fiscal_year").over(by_year)}).where("n = 1")
    first = first.groupBy(*GROUP, "fiscal_year", (F.col("next") - F.col("fiscal_year")).alias("gap")).agg(F.count("*").alias("persons"))
    followed = first.withColumn("followed", F.lit(last).cast("int") - F.col("fiscal_year")).where("followed > 0")
    years = F.explode(F.sequence(F.lit(1), F.least("followed", F.coalesce("gap", "followed")))).alias("years_since")
    each = followed.select(*GROUP, "gap", "persons", years).groupBy(*GROUP, "years_since")
    counts = each.agg(
        F.sum("persons").alias("at_risk"), F.sum(F.when(F.col("gap") == F.col("years_since"), F.col("persons")).otherwise(0)).alias("returned")
    )
    so_far = F.collect_list(F.struct("at_risk", "returned")).over(Window.partitionBy(*GROUP).orderBy("years_since"))
    staying = F.aggregate(so_far, F.lit(1.0), lambda kept, y: kept * (1 - y["returned"] / y["at_risk"]))
    return counts.select(*GROUP, "years_since", "at_risk", "returned", (1 - staying).alias("share_returned"))


TIME_TO_NEXT_SENTENCE_SQL = "WITH " + CASE_ROWS_CTE + f""",
c AS (SELECT usscidn, fiscal_year, {offense_category_sql('offguide')} AS offense_category,
             CAST(CASE WHEN {code_sql('suprdum')} IS NULL THEN NULL WHEN {code_sql('suprdum')} = 1 THEN 1 ELSE 0 END AS INTEGER) AS flag
      FROM case_rows),
f AS (SELECT *, lead(fiscal_year) OVER (PARTITION BY usscidn ORDER BY fiscal_year) AS back FROM c
      QUALIFY row_number() OVER (PARTITION BY usscidn ORDER BY fiscal_year) = 1),
t AS (SELECT unnest(range(1, 100)) AS years_since),
r AS (SELECT offense_category, flag, years_since, count(*) AS at_risk, count(*) FILTER (back = fiscal_year + years_since) AS returned
      FROM f, t WHERE fiscal_year + years_since <= (SELECT max(fiscal_year) FROM c) AND (back IS NULL OR back >= fiscal_year + years_since)
      GROUP BY ALL)
SELECT offense_category, flag AS supervised_release_flag, CAST(years_since AS INTEGER) AS years_since, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY offense_category, flag ORDER BY years_since) AS share_returned FROM r"""
