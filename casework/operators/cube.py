"""The dashboard cube and its flat extract.

The cube groups decoded case rows by eleven dimensions with two flag sums and a count. It is one hash
aggregation with map-side partial aggregation, so the shuffle carries at most one row per dimension
combination per map task, whatever the input size; a hot district only makes its partial groups larger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions.codes import blank_to_null, code
from casework.functions.labels import UNKNOWN

CUBE_DIMENSIONS = [
    "age",
    "state_name",
    "state_district",
    "po_office",
    "fiscal_year",
    "offguide_description",
    "neweduc_description",
    "newrace_description",
    "monsex_description",
    "sentence_type_description",
    "offense_category",
]
#: What the dimensions and flags are made of, besides the identifier and the year.
CASE_COLUMNS = [
    "district", "pooffice", "age", "years", "monsex", "newrace", "neweduc", "numdepen", "offguide", "suprdum", "senttot0", "sentimp",
]
FLAGS = ["supervised_release_flag", "probation_sentence_flag"]
PLACES = ["state_name", "state_district", "po_office"]


def build_cube(decoded: DataFrame) -> DataFrame:
    """Group decoded case rows by the eleven dimensions (NULL is a value of its own).

    Flag sums are NULL when every flag of the group is NULL; total_count counts case rows.
    """
    rows = decoded.withColumn("age", code("age"))
    return rows.groupBy(*CUBE_DIMENSIONS).agg(
        F.sum("supervised_release_flag").cast("bigint").alias("supervised_release_flag"),
        F.sum("probation_sentence_flag").cast("bigint").alias("probation_sentence_flag"),
        F.count(F.lit(1)).cast("bigint").alias("total_count"),
    )


def dashboard_extract(cube: DataFrame) -> DataFrame:
    """Flat extract: flag sums zero-filled, total_count renamed total_sentenced, missing places labelled."""
    places = {p: F.coalesce(F.when(blank_to_null(p).isNotNull(), F.col(p)), F.lit(UNKNOWN)) for p in PLACES}
    return cube.select(
        *[places.get(c, F.col(c)).alias(c) for c in CUBE_DIMENSIONS],
        F.coalesce("supervised_release_flag", F.lit(0)).cast("bigint").alias("supervised_release_flag"),
        F.coalesce("probation_sentence_flag", F.lit(0)).cast("bigint").alias("probation_sentence_flag"),
        F.col("total_count").alias("total_sentenced"),
    )
