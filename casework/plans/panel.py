"""The marijuana panel: a complete state x year x drug-category table with national totals.

State rows and national totals come from one aggregation with grouping sets (no second scan); the
complete grid is built from the distinct states of the result and the (few) years and categories
present, and the aggregate is left-joined onto it with zeros for missing cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.functions.codes import safe_rate
from casework.operators.small import bounded_values
from casework.plans import base
from casework.plans.sqltext import CASE_ROWS_CTE, CODEBOOK_CTE, OFFICES_CTE, code_sql

TOTAL = "Total"
MARIJUANA = "Marijuana"


def drug_category(drug: str = "combdrg2_description", guideline: str = "offguide_description") -> F.Column:
    """'Marijuana Trafficking', 'Marijuana Possession' or 'Other'."""
    is_mj = F.coalesce(F.col(drug) == MARIJUANA, F.lit(False))
    return (
        F.when(is_mj & F.coalesce(F.col(guideline) == "Drug Trafficking", F.lit(False)), F.lit("Marijuana Trafficking"))
        .when(is_mj & F.coalesce(F.col(guideline) == "Drug Possession", F.lit(False)), F.lit("Marijuana Possession"))
        .otherwise(F.lit("Other"))
    )


def complete_panel(decoded: DataFrame) -> DataFrame:
    rows = decoded.filter(F.col("state_name").isNotNull()).select(
        F.col("state_name").alias("state"), F.col("fiscal_year").alias("year"), drug_category().alias("drug_cat"),
        F.coalesce("probation_sentence_flag", F.lit(0)).alias("p"), F.coalesce("supervised_release_flag", F.lit(0)).alias("s"),
    )
    agg = rows.groupingSets([["state", "year", "drug_cat"], ["year", "drug_cat"]], "state", "year", "drug_cat").agg(
        F.grouping("state").alias("_g"),
        F.sum("p").cast("bigint").alias("probation_sentence_count"),
        F.sum("s").cast("bigint").alias("supervised_release_sentence_count"),
        F.count(F.lit(1)).cast("bigint").alias("total_sentence_count_by_drug_cat"),
    ).withColumn("state", F.when(F.col("_g") == 1, F.lit(TOTAL)).otherwise(F.col("state"))).drop("_g").persist()
    years = bounded_values(agg, "year")
    cats = bounded_values(agg, "drug_cat")
    grid = (
        agg.select("state").distinct()
        .withColumn("year", F.explode(F.array(*[F.lit(y) for y in years])))
        .withColumn("drug_cat", F.explode(F.array(*[F.lit(c) for c in cats])))
    )
    full = grid.join(agg, ["state", "year", "drug_cat"], "left")
    counts = ["probation_sentence_count", "supervised_release_sentence_count", "total_sentence_count_by_drug_cat"]
    full = full.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in counts})
    n = F.col("total_sentence_count_by_drug_cat")
    return full.select(
        "state", F.col("year").cast("int").alias("year"), "drug_cat", *counts,
        F.coalesce(safe_rate(F.col("probation_sentence_count"), n), F.lit(0.0)).alias("probation_sentence_rate"),
        F.coalesce(safe_rate(F.col("supervised_release_sentence_count"), n), F.lit(0.0)).alias("supervised_release_sentence_rate"),
        F.sum(n).over(Window.partitionBy("state", "year")).cast("bigint").alias("total_sentences_by_state_year"),
    )


def drug_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """State x year x drug category counts and rates, national 'Total' rows, complete grid with zeros."""
    return complete_panel(base.decode_all(spark, base_dir, base.case_rows(spark, base_dir)))


DRUG_PANEL_SQL = "WITH " + ",".join([CASE_ROWS_CTE, CODEBOOK_CTE, OFFICES_CTE]) + f""",
decoded AS (
  SELECT c.fiscal_year, o.state_name, cb.description AS combdrg2_description, og.description AS offguide_description,
         CASE WHEN {code_sql('c.suprdum')} IS NULL THEN NULL WHEN {code_sql('c.suprdum')} = 1 THEN 1 ELSE 0 END
           AS supervised_release_flag,
         CASE WHEN coalesce({code_sql('c.senttot0')} = 0, false) OR coalesce({code_sql('c.sentimp')} IN (3, 4), false)
           THEN 1 ELSE 0 END AS probation_sentence_flag
  FROM case_rows c
  LEFT JOIN offices o ON {code_sql('c.district')} = o.number AND trim(c.pooffice) = o.office
  LEFT JOIN book og ON og.codebook = 'OFFGUIDE' AND og.code = {code_sql('c.offguide')}
  LEFT JOIN book cb ON cb.codebook = 'COMBDRG2' AND cb.code = {code_sql('c.combdrg2')}
),
r AS (SELECT state_name AS state, fiscal_year AS year,
             CASE WHEN combdrg2_description = 'Marijuana' AND offguide_description = 'Drug Trafficking' THEN 'Marijuana Trafficking'
                  WHEN combdrg2_description = 'Marijuana' AND offguide_description = 'Drug Possession' THEN 'Marijuana Possession'
                  ELSE 'Other' END AS drug_cat,
             coalesce(probation_sentence_flag, 0) AS p, coalesce(supervised_release_flag, 0) AS s
      FROM decoded WHERE state_name IS NOT NULL),
a AS (SELECT state, year, drug_cat, sum(p) AS p, sum(s) AS s, count(*) AS n FROM r GROUP BY 1, 2, 3
      UNION ALL SELECT 'Total', year, drug_cat, sum(p), sum(s), count(*) FROM r GROUP BY 2, 3),
g AS (SELECT * FROM (SELECT DISTINCT state FROM a), (SELECT DISTINCT year FROM a), (SELECT DISTINCT drug_cat FROM a)),
f AS (SELECT g.state, g.year, g.drug_cat, coalesce(a.p, 0) AS p, coalesce(a.s, 0) AS s, coalesce(a.n, 0) AS n
      FROM g LEFT JOIN a ON g.state = a.state AND g.year = a.year AND g.drug_cat = a.drug_cat)
SELECT state, CAST(year AS INTEGER) AS year, drug_cat, CAST(p AS BIGINT) AS probation_sentence_count,
       CAST(s AS BIGINT) AS supervised_release_sentence_count, CAST(n AS BIGINT) AS total_sentence_count_by_drug_cat,
       CASE WHEN n = 0 THEN 0.0 ELSE p / n END AS probation_sentence_rate,
       CASE WHEN n = 0 THEN 0.0 ELSE s / n END AS supervised_release_sentence_rate,
       CAST(sum(n) OVER (PARTITION BY state, year) AS BIGINT) AS total_sentences_by_state_year
FROM f"""
