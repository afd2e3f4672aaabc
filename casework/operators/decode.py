"""Decoding coded case columns: code lists, districts, offices, fixed labels and derived flags.

All lookups are dimension tables joined with size-checked broadcast hash joins, so the decode of a case
table is a single pipelined stage with no shuffle; a lookup is pre-aggregated to one row per key first,
so it can never multiply case rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions import labels as L
from casework.functions.codes import blank_to_null, code
from casework.operators.small import small_side

# Case columns decoded through the code lists (codebook name = upper-cased column name).
CODEBOOK_COLUMNS = ["offtypsb", "combdrg2", "offguide", "citizen", "citwhere", "educatn", "neweduc"]

WITHHELD = "*WITHHELD*"


def scan_codebook(entries: DataFrame, drop_withheld: bool = False) -> DataFrame:
    """Clean code lists: (codebook upper-cased, integer code, trimmed description), one row per pair.

    Sentinel rows ('.'), blank and non-integer codes are dropped; a repeated pair keeps the smallest
    description. The withheld marker is a description like any other unless `drop_withheld`.
    """
    e = entries.select(
        F.upper(F.trim("codebook")).alias("codebook"),
        code("code").alias("code"),
        F.trim("description").alias("description"),
    ).filter(F.col("code").isNotNull())
    if drop_withheld:
        e = e.filter(F.col("description") != WITHHELD)
    return e.groupBy("codebook", "code").agg(F.min("description").alias("description"))


def decode_codes(
    cases: DataFrame,
    codebook: DataFrame,
    districts: DataFrame | None = None,
    columns: Sequence[str] = CODEBOOK_COLUMNS,
) -> DataFrame:
    """Add `<col>_description` for each coded column, plus district_name and district_state.

    Unknown or NULL codes give NULL. One broadcast left join per code list; the case side is never
    shuffled.
    """
    book = small_side(codebook)
    out = cases
    for c in columns:
        lookup = book.filter(F.col("codebook") == c.upper()).select(
            F.col("code").alias(f"_k_{c}"), F.col("description").alias(f"{c}_description")
        )
        out = out.withColumn(f"_c_{c}", code(c)).join(lookup, F.col(f"_c_{c}") == F.col(f"_k_{c}"), "left")
        out = out.drop(f"_c_{c}", f"_k_{c}")
    if districts is not None:
        d = small_side(
            districts.groupBy("district_code").agg(
                F.min(F.struct("district_name", "state")).alias("_d")
            ).select(
                F.col("district_code").cast("int").alias("_k_district"),
                F.col("_d.district_name").alias("district_name"),
                F.col("_d.state").alias("district_state"),
            )
        )
        out = out.withColumn("_c_district", code("district")).join(d, F.col("_c_district") == F.col("_k_district"), "left")
        out = out.drop("_c_district", "_k_district")
    return out


def office_lookup(office_codes: DataFrame) -> DataFrame:
    """One row per (district number, trimmed office code): state, district label and office name.

    When several rows share a key the smallest office name wins. The district label is the state, or
    state + ' ' + district part when the trimmed part is present.
    """
    o = office_codes.select(
        F.col("state_district_number").cast("int").alias("number"),
        F.trim("office_code").alias("office"),
        F.col("office_name"),
        F.col("state"),
        blank_to_null("state_district").alias("part"),
    ).filter(F.col("number").isNotNull() & F.col("office").isNotNull())
    best = o.groupBy("number", "office").agg(F.min(F.struct("office_name", "state", "part")).alias("_o"))
    return best.select(
        "number",
        "office",
        F.col("_o.state").alias("state_name"),
        district_label(F.col("_o.state"), F.col("_o.part")).alias("state_district"),
        F.col("_o.office_name").alias("po_office"),
    )


def district_label(state: Column, part: Column) -> Column:
    """'Texas' or 'Texas Northern' from a state and an optional (already trimmed) district part."""
    return F.when(part.isNull() | (part == ""), state).otherwise(F.concat(state, F.lit(" "), part))


def decode_office(cases: DataFrame, offices: DataFrame) -> DataFrame:
    """Add state_name, state_district and po_office via (normalised district, trimmed office code)."""
    lk = small_side(offices.select(
        F.col("number").alias("_k_num"), F.col("office").alias("_k_off"), "state_name", "state_district", "po_office"
    ))
    out = cases.withColumn("_c_num", code("district")).withColumn("_c_off", F.trim("pooffice"))
    out = out.join(lk, (F.col("_c_num") == F.col("_k_num")) & (F.col("_c_off") == F.col("_k_off")), "left")
    return out.drop("_c_num", "_c_off", "_k_num", "_k_off")


def case_labels(cases: DataFrame) -> DataFrame:
    """Race group, sex, age band and sentence type labels with the dashboard wording."""
    return cases.withColumns(
        {
            "newrace_description": L.coded_label("newrace", L.NEWRACE),
            "monsex_description": L.coded_label("monsex", L.MONSEX),
            "age_cat_description": L.coded_label("years", L.AGE_BAND),
            "sentence_type_description": L.coded_label("sentimp", L.SENTENCE_TYPE),
        }
    )


def origin_labels(cases: DataFrame) -> DataFrame:
    """Hispanic origin, detailed race and citizenship labels with the documentation wording."""
    return cases.withColumns(
        {
            "hisporig_description": L.coded_label("hisporig", L.HISPORIG),
            "monrace_description": L.coded_label("monrace", L.MONRACE),
            "newcit_description": L.coded_label("newcit", L.NEWCIT),
        }
    )


def sentence_labels(cases: DataFrame) -> DataFrame:
    """Range position and point adjustment labels with the documentation wording."""
    return cases.withColumns(
        {
            "sentrnge_description": L.coded_label("sentrnge", L.SENTRNGE),
            "sentpts_description": L.coded_label("sentpts", L.SENTPTS),
        }
    )


def supervised_release_flag(suprdum: str | Column = "suprdum") -> Column:
    """NULL when suprdum is NULL, 1 when it is 1, else 0."""
    s = code(suprdum)
    return F.when(s.isNull(), F.lit(None).cast("int")).when(s == 1, F.lit(1)).otherwise(F.lit(0))


def probation_flag(senttot0: str | Column = "senttot0", sentimp: str | Column = "sentimp") -> Column:
    """1 when no prison months or a probation sentence type (3, 4); NULLs count as no."""
    cond = F.coalesce(code(senttot0) == 0, F.lit(False)) | F.coalesce(code(sentimp).isin(3, 4), F.lit(False))
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def decode_flags(cases: DataFrame) -> DataFrame:
    """supervised_release_flag, probation_sentence_flag and numdepen (97 = unknown -> NULL)."""
    return cases.withColumns(
        {
            "supervised_release_flag": supervised_release_flag(),
            "probation_sentence_flag": probation_flag(),
            "numdepen": F.nullif(code("numdepen"), F.lit(97)),
        }
    )


def add_offense_category(cases: DataFrame) -> DataFrame:
    return cases.withColumn("offense_category", L.offense_category("offguide"))
