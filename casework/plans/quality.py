"""Data-quality jobs over the delivered case rows: quarantine, per-column profile, schema drift, late
files and the fiscal year implied by file names.

Profiles are computed as one wide aggregation per fiscal year (a few hundred aggregate expressions over
a single scan) and only the small per-year result is reshaped into rows; the case rows themselves are
never exploded per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.codes import INTEGER_TEXT, code, dmy_date
from casework.operators.dedupe import distinct_content
from casework.operators.small import small_side
from casework.plans.sqltext import code_sql, dmy_sql
from casework.sources import store
from casework.sources.tables import CASE_CODE_COLUMNS, read_table

PROFILED_COLUMNS = ["usscidn", *CASE_CODE_COLUMNS]
FY_IN_NAME = r"fy([0-9]{2})"


# ---------------------------------------------------------------- quarantine

def invalid_reasons(records: DataFrame, districts: DataFrame) -> DataFrame:
    """records with `_reasons`: array of 'missing_id', 'bad_district', 'bad_date' that apply."""
    codes = small_side(districts.select(F.col("district_code").cast("int").alias("_dk")).distinct())
    r = records.withColumn("_dc", code("district")).join(codes, F.col("_dc") == F.col("_dk"), "left")
    sentdt = F.trim("sentdt")
    reasons = F.array(
        F.when(F.coalesce(F.trim("usscidn") == "", F.lit(True)), F.lit("missing_id")),
        F.when(F.col("_dk").isNull(), F.lit("bad_district")),
        F.when((sentdt != "") & dmy_date("sentdt").isNull(), F.lit("bad_date")),
    )
    return r.withColumn("_reasons", F.filter(reasons, lambda x: x.isNotNull())).drop("_dc", "_dk")


def quarantine_invalid_records(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """(source_file, line_no, reason) of rows set aside.

    One pass writes every delivered row with its reasons, partitioned by `valid`; `valid=false` is the quarantine, and the
    returned report is read back from it. The valid rows, each distinct row once, are the new version of the case store.
    """
    checked = invalid_reasons(read_table(spark, base_dir, "case_records"), read_table(spark, base_dir, "district_states"))
    checked = checked.withColumn("valid", F.size("_reasons") == 0).withColumnRenamed("_reasons", "reasons")
    root = store.store_root(spark, store_dir)
    path = store.publish(checked, root, "checked_cases", partition_by=["valid"])
    store.publish(distinct_content(spark.read.parquet(path).where("valid = true")), root, "case_store", partition_by=["fiscal_year"])
    bad = spark.read.parquet(path).filter(~F.col("valid"))
    return bad.select("source_file", "line_no", F.explode("reasons").alias("reason")).distinct()


QUARANTINE_INVALID_RECORDS_SQL = f"""
WITH r AS (SELECT c.*, d.district_code AS dk FROM case_records c
           LEFT JOIN (SELECT DISTINCT CAST(district_code AS INTEGER) AS district_code FROM district_states) d
           ON {code_sql('c.district')} = d.district_code)
SELECT DISTINCT source_file, line_no, reason FROM (
  SELECT source_file, line_no, 'missing_id' AS reason FROM r WHERE usscidn IS NULL OR trim(usscidn) = ''
  UNION ALL SELECT source_file, line_no, 'bad_district' FROM r WHERE dk IS NULL
  UNION ALL SELECT source_file, line_no, 'bad_date' FROM r WHERE trim(sentdt) <> '' AND {dmy_sql('sentdt')} IS NULL)"""


# ---------------------------------------------------------------- profile and drift

def _profile_aggs(c: str, i: int) -> list[Column]:
    t = F.trim(F.col(c))
    return [
        F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}"),
        F.count(F.when(t == "", 1)).alias(f"b{i}"),
        F.count(F.when(t == ".", 1)).alias(f"d{i}"),
        F.count(F.when((t != "") & (t != ".") & ~t.rlike(INTEGER_TEXT), 1)).alias(f"x{i}"),
    ]


def data_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fiscal year and delivered column: rows, NULLs, blanks, '.' sentinels and non-integers."""
    records = read_table(spark, base_dir, "case_records")
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(PROFILED_COLUMNS):
        aggs += _profile_aggs(c, i)
    per_year = records.groupBy("fiscal_year").agg(*aggs)
    stacked = per_year.select("fiscal_year", "n_rows", F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("n_null"), F.col(f"b{i}").alias("n_blank"),
            F.col(f"d{i}").alias("n_dot"), F.col(f"x{i}").alias("n_non_integer"),
        )
        for i, c in enumerate(PROFILED_COLUMNS)
    ])))
    return stacked.select(
        "fiscal_year", "column_name", *[F.col(c).cast("bigint").alias(c) for c in ["n_rows", "n_null", "n_blank", "n_dot", "n_non_integer"]]
    )


DATA_QUALITY_PROFILE_SQL = "\nUNION ALL ".join(
    f"""SELECT fiscal_year, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - count({c}) AS BIGINT) AS n_null,
       CAST(count(CASE WHEN trim({c}) = '' THEN 1 END) AS BIGINT) AS n_blank,
       CAST(count(CASE WHEN trim({c}) = '.' THEN 1 END) AS BIGINT) AS n_dot,
       CAST(count(CASE WHEN trim({c}) <> '' AND trim({c}) <> '.' AND NOT regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN 1 END) AS BIGINT) AS n_non_integer
FROM case_records GROUP BY fiscal_year"""
    for c in PROFILED_COLUMNS
)


def schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """(fiscal_year, column_name) of delivered columns that are NULL in every row of that year."""
    records = read_table(spark, base_dir, "case_records")
    per_year = records.groupBy("fiscal_year").agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(PROFILED_COLUMNS)])
    stacked = per_year.select("fiscal_year", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("_n")) for i, c in enumerate(PROFILED_COLUMNS)
    ])))
    return stacked.filter(F.col("_n") == 0).select("fiscal_year", "column_name")


SCHEMA_DRIFT_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT fiscal_year, '{c}' AS column_name FROM case_records GROUP BY fiscal_year HAVING count({c}) = 0"
    for c in PROFILED_COLUMNS
)


# ---------------------------------------------------------------- deliveries and files

def late_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files with rows delivered on or after 1 January of fiscal_year + 2: counts and first/last times."""
    records = read_table(spark, base_dir, "case_records")
    deadline = F.make_timestamp_ntz(F.col("fiscal_year") + 2, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    late = records.filter(F.col("delivered_at") >= deadline)
    return late.groupBy("source_file", "fiscal_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
    )


LATE_DELIVERIES_SQL = """
SELECT source_file, fiscal_year, CAST(count(*) AS BIGINT) AS n_rows, min(delivered_at) AS first_delivered,
       max(delivered_at) AS last_delivered
FROM case_records WHERE delivered_at >= make_timestamp(fiscal_year + 2, 1, 1, 0, 0, 0)
GROUP BY 1, 2"""


def file_year(name: Column) -> Column:
    """2000 + YY when the name contains 'fy' followed by two digits, else NULL."""
    yy = F.regexp_extract(name, FY_IN_NAME, 1)
    return F.when(yy != "", F.lit(2000) + yy.cast("int"))


def year_from_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file name: the year its name implies, its rows and the rows whose year disagrees."""
    cases = read_table(spark, base_dir, "case_records").select(
        F.col("source_file").alias("file_name"), "fiscal_year"
    ).withColumn("file_year", file_year(F.col("file_name")))
    per_case_file = cases.groupBy("file_name", "file_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~F.col("fiscal_year").eqNullSafe(F.col("file_year")), 1)).alias("n_mismatch"),
    )
    fixed = read_table(spark, base_dir, "record_lines").groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"))
    per_fixed_file = fixed.select("file_name", file_year(F.col("file_name")).alias("file_year"), "n_rows", F.lit(0).alias("n_mismatch"))
    both = per_case_file.unionByName(per_fixed_file)
    return both.groupBy("file_name", "file_year").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.sum("n_mismatch").cast("bigint").alias("n_mismatch")
    )


YEAR_FROM_FILE_SQL = """
WITH f AS (
  SELECT source_file AS file_name, fiscal_year,
         CASE WHEN regexp_extract(source_file, 'fy([0-9]{2})', 1) <> '' THEN 2000 + CAST(regexp_extract(source_file, 'fy([0-9]{2})', 1) AS INTEGER) END AS file_year
  FROM case_records)
SELECT file_name, file_year, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(CASE WHEN fiscal_year IS DISTINCT FROM file_year THEN 1 END) AS BIGINT) AS n_mismatch
FROM f GROUP BY 1, 2
UNION ALL
SELECT file_name, CASE WHEN regexp_extract(file_name, 'fy([0-9]{2})', 1) <> '' THEN 2000 + CAST(regexp_extract(file_name, 'fy([0-9]{2})', 1) AS INTEGER) END,
       CAST(count(*) AS BIGINT), CAST(0 AS BIGINT)
FROM record_lines GROUP BY 1"""
