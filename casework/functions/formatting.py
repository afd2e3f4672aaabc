"""Last-step text formatting for exports and map labels, and readable header names.

Numbers are sorted and compared as numbers everywhere; text is produced only at the end of a plan.
Rounding is half away from zero on the decimal value (Spark `round`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(c: Column) -> Column:
    """Whole number with thousands commas: 1234 -> '1,234'."""
    return F.format_number(c.cast("double"), 0)


def percentage(rate: Column, decimals: int) -> Column:
    """100 x rate, rounded half away from zero on the decimal value of the rate.

    The product of a floating-point rate can fall just below a tie; its shortest decimal text is the tie itself.
    """
    return F.round(rate.cast("decimal(24,14)") * 100, decimals)


def percent(rate: Column, decimals: int) -> Column:
    """Rate as a percentage: 0.12345 with 2 decimals -> '12.35%'; NULL stays NULL."""
    return F.concat(F.format_number(percentage(rate, decimals), decimals), F.lit("%"))


def percent_of(part: str, whole: str, decimals: int) -> Column:
    """Share of two whole-number columns as a percentage: 1 of 8 with 2 decimals -> '12.50%'; NULL of nothing.

    Rounded half away from zero in whole numbers, so that a tie is never missed.
    """
    total = F.nullif(F.col(whole), F.lit(0))
    units = F.call_function("div", F.col(part) * (200 * 10**decimals) + total, total * 2)
    return F.concat(F.format_number(units.cast("decimal(20,0)") / 10**decimals, decimals), F.lit("%"))


OUTCOME_LABELS = {
    "probation_sentence_flag": "Probation Sentence Count",
    "supervised_release_flag": "Supervised Release Count",
    "total_sentenced": "Total Sentenced",
    "probation_rate": "Probation Sentence Rate",
    "supervised_release_rate": "Supervised Release Rate",
}


def outcome_label(name: str) -> str:
    """Readable name of an outcome column: '_flag' -> ' Count', probation_rate -> 'Probation Sentence Rate'."""
    if name in OUTCOME_LABELS:
        return OUTCOME_LABELS[name]
    text = name.replace("_flag", "_count").replace("probation_rate", "probation_sentence_rate")
    return text.replace("_", " ").title()


def clean_name(name: str) -> str:
    """snake_case column name: 'StateDistrictNumber' -> 'state_district_number', 'U.S. Code Title' -> 'us_code_title'."""
    import re

    s = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name.strip())
    s = re.sub(r"\b([A-Za-z])\.(?=[A-Za-z]\.)", r"\1", s)
    s = s.replace(".", "")
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    return s or "x"


def clean_names(names: list[str]) -> list[str]:
    """clean_name over a header, de-duplicated with _2, _3 suffixes."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        base = clean_name(n)
        k = seen.get(base, 0) + 1
        seen[base] = k
        out.append(base if k == 1 else f"{base}_{k}")
    return out
