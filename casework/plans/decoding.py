"""Jobs that reduce delivered rows to case rows and decode them column group by column group.

Each job returns one row per case row keyed by (usscidn, fiscal_year). `one_row_per_case` also writes
the case table (all delivered columns of the kept rows) as a committed store version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casework.functions import labels as L
from casework.functions.codes import code
from casework.functions.packing import with_packed_texts
from casework.operators import decode as D
from casework.operators import dedupe
from casework.plans import base
from casework.plans.sqltext import CASE_ROWS_CTE, CODEBOOK_CTE, OFFICES_CTE, code_sql, label_sql, offense_category_sql
from casework.sources import store
from casework.sources.tables import read_table

KEYS = ["usscidn", "fiscal_year"]


def one_row_per_case(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keep the most recent delivery per (usscidn, fiscal_year); write the case table with all columns.

    Returns the identifying columns of the kept rows, read back from the written table. Running the
    reduction again on its own output returns the same rows.
    """
    root = store.store_root(spark, store_dir)
    apart = ["usscidn", "fiscal_year", *dedupe.DELIVERY_ORDER]
    rows = with_packed_texts(base.case_records(spark, base_dir), dedupe.one_row_per_case, apart)
    path = store.publish(rows, root, "case_table", partition_by=["fiscal_year"])
    return dedupe.key_columns(spark.read.parquet(path))


ONE_ROW_PER_CASE_SQL = (
    "WITH " + CASE_ROWS_CTE + " SELECT usscidn, fiscal_year, source_file, line_no, delivered_at FROM case_rows"
)


def scan_codebook(spark: SparkSession, base_dir: str, drop_withheld: bool = False) -> DataFrame:
    """The code lists as one clean lookup (codebook, code, description)."""
    return D.scan_codebook(read_table(spark, base_dir, "codebook_entries"), drop_withheld=drop_withheld)


SCAN_CODEBOOK_SQL = "WITH " + CODEBOOK_CTE + " SELECT codebook, code, description FROM book"


def decode_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case rows decoded through the seven code lists and the district list."""
    out = D.decode_codes(
        base.case_rows(spark, base_dir), base.codebook(spark, base_dir), read_table(spark, base_dir, "district_states")
    )
    return out.select(*KEYS, *[f"{c}_description" for c in D.CODEBOOK_COLUMNS], "district_name", "district_state")


def _decode_codes_sql() -> str:
    joins = "\n".join(
        f"LEFT JOIN book b_{c} ON b_{c}.codebook = '{c.upper()}' AND b_{c}.code = {code_sql('c.' + c)}"
        for c in D.CODEBOOK_COLUMNS
    )
    cols = ", ".join(f"b_{c}.description AS {c}_description" for c in D.CODEBOOK_COLUMNS)
    return (
        "WITH " + CASE_ROWS_CTE + "," + CODEBOOK_CTE + """,
dist AS (SELECT CAST(district_code AS INTEGER) AS k, min(district_name) AS district_name,
                arg_min(state, district_name) AS district_state FROM district_states GROUP BY 1)
""" + f"SELECT c.usscidn, c.fiscal_year, {cols}, d.district_name, d.district_state FROM case_rows c\n{joins}\n"
        + f"LEFT JOIN dist d ON d.k = {code_sql('c.district')}"
    )


DECODE_CODES_SQL = _decode_codes_sql()


def decode_office(spark: SparkSession, base_dir: str) -> DataFrame:
    """State, district label and office name of each case row via (district, office code)."""
    out = D.decode_office(base.case_rows(spark, base_dir), base.offices(spark, base_dir))
    return out.select(*KEYS, "state_name", "state_district", "po_office")


DECODE_OFFICE_SQL = (
    "WITH " + CASE_ROWS_CTE + "," + OFFICES_CTE
    + f""" SELECT c.usscidn, c.fiscal_year, o.state_name, o.state_district, o.po_office FROM case_rows c
LEFT JOIN offices o ON {code_sql('c.district')} = o.number AND trim(c.pooffice) = o.office"""
)


def decode_case_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Race group, sex, age band and sentence type labels of each case row."""
    return D.case_labels(base.case_rows(spark, base_dir)).select(
        *KEYS, "newrace_description", "monsex_description", "age_cat_description", "sentence_type_description"
    )


DECODE_CASE_LABELS_SQL = "WITH " + CASE_ROWS_CTE + f""" SELECT usscidn, fiscal_year,
  {label_sql('newrace', L.NEWRACE)} AS newrace_description, {label_sql('monsex', L.MONSEX)} AS monsex_description,
  {label_sql('years', L.AGE_BAND)} AS age_cat_description, {label_sql('sentimp', L.SENTENCE_TYPE)} AS sentence_type_description
FROM case_rows"""


def decode_origin_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hispanic origin, detailed race and citizenship labels of each case row."""
    return D.origin_labels(base.case_rows(spark, base_dir)).select(
        *KEYS, "hisporig_description", "monrace_description", "newcit_description"
    )


DECODE_ORIGIN_LABELS_SQL = "WITH " + CASE_ROWS_CTE + f""" SELECT usscidn, fiscal_year,
  {label_sql('hisporig', L.HISPORIG)} AS hisporig_description, {label_sql('monrace', L.MONRACE)} AS monrace_description,
  {label_sql('newcit', L.NEWCIT)} AS newcit_description
FROM case_rows"""


def decode_sentence_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range position and point adjustment labels of each case row."""
    return D.sentence_labels(base.case_rows(spark, base_dir)).select(*KEYS, "sentrnge_description", "sentpts_description")


DECODE_SENTENCE_LABELS_SQL = "WITH " + CASE_ROWS_CTE + f""" SELECT usscidn, fiscal_year,
  {label_sql('sentrnge', L.SENTRNGE)} AS sentrnge_description, {label_sql('sentpts', L.SENTPTS)} AS sentpts_description
FROM case_rows"""


def decode_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supervised-release and probation flags and the cleaned dependants count of each case row."""
    return D.decode_flags(base.case_rows(spark, base_dir)).select(
        *KEYS, "supervised_release_flag", "probation_sentence_flag", "numdepen"
    )


DECODE_FLAGS_SQL = "WITH " + CASE_ROWS_CTE + f""" SELECT usscidn, fiscal_year,
  CAST(CASE WHEN {code_sql('suprdum')} IS NULL THEN NULL WHEN {code_sql('suprdum')} = 1 THEN 1 ELSE 0 END AS INTEGER) AS supervised_release_flag,
  CAST(CASE WHEN coalesce({code_sql('senttot0')} = 0, false) OR coalesce({code_sql('sentimp')} IN (3, 4), false) THEN 1 ELSE 0 END AS INTEGER) AS probation_sentence_flag,
  CAST(nullif({code_sql('numdepen')}, 97) AS INTEGER) AS numdepen
FROM case_rows"""


def offense_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard offence category of each case row."""
    return base.case_rows(spark, base_dir).select(*KEYS, L.offense_category("offguide").alias("offense_category"))


OFFENSE_CATEGORY_SQL = (
    "WITH " + CASE_ROWS_CTE + f" SELECT usscidn, fiscal_year, {offense_category_sql('offguide')} AS offense_category FROM case_rows"
)


def decoded_case_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every decode step at once on the case rows (codes, districts, office, all labels, flags, category)."""
    out = base.decode_all(spark, base_dir, base.case_rows(spark, base_dir))
    out = D.origin_labels(D.sentence_labels(out))
    return out.withColumn("age", code("age"))

