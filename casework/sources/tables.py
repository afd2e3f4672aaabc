"""Readers for the input tables, with explicit schemas.

Case files are always read with a fixed all-text schema (never inferred): codes arrive as text, and an
inferred type would turn '05' into 5 or fail on a sentinel. Delivery times carry no zone and are read as
TIMESTAMP_NTZ, so days and deadlines never shift with the session's time zone. Parquet inputs are read column-pruned by
Catalyst; filters on `fiscal_year` reach the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from casework.functions.formatting import clean_names
from casework.sources.store import input_files

# Delivered coded columns of a case extract, in delivery order (after the identifier).
CASE_CODE_COLUMNS = [
    "district", "pooffice", "age", "years", "monsex", "monrace", "hisporig", "newrace", "educatn", "neweduc",
    "newcit", "citizen", "citwhere", "numdepen", "offguide", "offtypsb", "combdrg2", "suprdum", "suprel",
    "senttot0", "sentimp", "sentpts", "sentrnge", "sentdt", "dobyr", "dobmon", "timeserv", "totchpts", "crimpts",
    "probatn", "supermax", "supermin", "reas1", "reas2", "reas3", "reas4", "reas5",
] + [f"nwstat{i}" for i in range(1, 21)]

# Columns that describe a delivery, not the case.
DELIVERY_COLUMNS = ["source_file", "line_no", "delivered_at"]

# The case content: identifier, year and every coded column (what "distinct rows" compares).
CASE_CONTENT_COLUMNS = ["usscidn", "fiscal_year"] + CASE_CODE_COLUMNS

CASE_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("usscidn", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("fiscal_year", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in CASE_CODE_COLUMNS]
)

CASE_SUPPLEMENT_SCHEMA = T.StructType(
    [
        T.StructField("usscidn", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("senspcap", T.StringType()),
        T.StructField("senttcap", T.StringType()),
        T.StructField("supermax", T.StringType()),
        T.StructField("supermin", T.StringType()),
        T.StructField("moncirc", T.StringType()),
        T.StructField("empty_note", T.StringType()),
    ]
)

# Stems of the repeated criminal-history groups and the number of slots delivered.
HISTORY_STEMS = ["chpts", "choff1", "chfed", "chage", "chsndt"]
HISTORY_SLOTS = 8


def _history_column(stem: str, n: int) -> str:
    return f"{stem}_{n}" if stem[-1].isdigit() else f"{stem}{n}"


HISTORY_WIDE_SCHEMA = T.StructType(
    [
        T.StructField("usscidn", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("eventnum", T.StringType()),
    ]
    + [T.StructField(_history_column(s, n), T.StringType()) for s in HISTORY_STEMS for n in range(1, HISTORY_SLOTS + 1)]
)

SCHEMAS = {
    "case_records": CASE_RECORDS_SCHEMA,
    "case_supplement": CASE_SUPPLEMENT_SCHEMA,
    "history_wide": HISTORY_WIDE_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table `<base_dir>/<name>.parquet`; the large case tables use their fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_case_extract_csv(spark: SparkSession, paths: str | list[str], encoding: str = "UTF-8") -> DataFrame:
    """Read delimited yearly case extracts with a header, every column as text (no inference).

    Each file is read by its own header, whose names are normalised to snake_case (`StateDistrictNumber` ->
    `state_district_number`), and the files are stacked by column name: order and number of columns may differ, and
    a column that a file lacks is NULL for it. Values keep their blanks and leading zeros. Use
    `encoding="ISO-8859-1"` for latin-1 deliveries (bytes are decoded, never dropped). A folder stands for its files.
    """
    frames = csv_frames(spark, paths, encoding=encoding)
    named = [frame.toDF(*clean_names(frame.columns)) for frame in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def csv_frames(spark: SparkSession, paths: str | list[str], **options) -> list[DataFrame]:
    """One frame for each delimited file, with the names of its own header and every column as delivered text."""
    given = [paths] if isinstance(paths, str) else paths
    files = [f for path in given for f, _, _ in input_files(spark, path) if not f.rsplit("/", 1)[-1].startswith(("_", "."))]
    reader = spark.read.options(header=True, inferSchema=False, **options)
    reader = reader.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return [reader.csv(file) for file in files]
