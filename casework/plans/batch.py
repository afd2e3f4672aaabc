"""The batch run from delivered rows to the dashboard tables, one written stage after another.

Each stage is written to the shared store as a committed version and the next stage reads that written
table, so lineage is cut at every stage: a lost executor or a failed later stage never recomputes the
earlier ones, and each stage's table is there for other jobs to read.

    case rows      latest delivery per (usscidn, fiscal_year), all delivered columns, by fiscal year
    decoded cases  code lists, districts, offices, labels, flags, offence category, statute match
    cube           eleven dimensions, two flag sums, case count, by fiscal year
    extract        zero-filled, renamed, places labelled; written as delimited files with a header
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casework.functions.codes import code
from casework.operators import cube as C
from casework.operators import decode as D
from casework.operators import statutes as S
from casework.plans import base
from casework.plans.dashboard import DASHBOARD_EXTRACT_SQL
from casework.plans.statutes import dictionary
from casework.sources import store


def write_stage(spark: SparkSession, df: DataFrame, root: str, name: str, partition_by=None, finish=None) -> DataFrame:
    """Write a stage as a new committed version and return the written table."""
    return spark.read.parquet(store.publish(df, root, name, partition_by=partition_by, finish=finish))


def decoded_with_statutes(spark: SparkSession, base_dir: str, case_rows: DataFrame) -> DataFrame:
    """Case rows decoded through every lookup, with the statute match of each case row."""
    decoded = base.decode_all(spark, base_dir, case_rows)
    decoded = D.origin_labels(D.sentence_labels(decoded)).withColumn("age", code("age"))
    return S.match_in_row(decoded, dictionary(spark, base_dir))


def build_dashboard_tables(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run case rows -> decoded cases -> cube -> extract, writing each stage; returns the extract.

    Each case row is decoded and matched by itself, after the rows of its year have met. The extract's rows are the
    dashboard rows every dashboard view reads.
    """
    root = store.store_root(spark, store_dir)
    case_rows = write_stage(spark, base.whole_case_rows(spark, base_dir), root, "case_table", ["fiscal_year"])
    decoded = write_stage(spark, case_rows, root, "decoded_cases", ["fiscal_year"],
                          finish=lambda rows: decoded_with_statutes(spark, base_dir, rows))
    cube = write_stage(spark, C.build_cube(decoded), root, "case_cube", ["fiscal_year"])
    extract = C.dashboard_extract(cube.select(*C.CUBE_DIMENSIONS, *C.FLAGS, "total_count"))
    path = f"{root}/dashboard_extract/{store.new_version()}"
    extract.write.mode("errorifexists").option("header", True).csv(path)
    return extract


def dashboard_tables(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The whole batch run (see `build_dashboard_tables`); its result is the dashboard extract."""
    return build_dashboard_tables(spark, base_dir, store_dir)


DASHBOARD_TABLES_SQL = DASHBOARD_EXTRACT_SQL
