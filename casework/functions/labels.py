"""Fixed wording of the case-file code lists and the dashboard categories.

These values must read exactly as the case file documentation and the dashboard print them, so they are
kept here verbatim, in code order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casework.functions.codes import code, label

# Race group (newrace) as shown on the dashboard.
NEWRACE = {1: "White", 2: "Black", 3: "Hispanic", 6: "Other"}

# Sex (monsex).
MONSEX = {0: "Male", 1: "Female"}

# Age band (years).
AGE_BAND = {
    1: "< 21",
    2: "21 thru 25",
    3: "26 thru 30",
    4: "31 thru 35",
    5: "36 thru 40",
    6: "41 thru 50",
    7: "> 50",
}

# Sentence type (sentimp).
SENTENCE_TYPE = {
    0: "No Prison/Probation (Fine Only)",
    1: "Prison Only (No Alternatives)",
    2: "Prison + Confinement Conditions (Alternatives, Including Zone C Split Sentences)",
    3: "Probation + Confinement Conditions (Alternatives)",
    4: "Probation Only",
}

# Hispanic origin (hisporig).
HISPORIG = {
    0: "Information on Hispanic Origin Not Available",
    1: "Non-Hispanic",
    2: "Hispanic",
}

# Detailed race (monrace).
MONRACE = {
    1: "White/Caucasian",
    2: "Black/African American",
    3: "American Indian/Alaskan Native",
    4: "Asian or Pacific Islander",
    5: "Multi-racial",
    7: "Other",
    8: "Info on Race Not Available in Docs (FY07+)",
    9: "Non-US American Indians",
    10: "American Indians Citizenship Unknown",
}

# Citizenship (newcit).
NEWCIT = {
    1: "U.S. Citizen",
    2: "Resident/Legal Alien",
    3: "Illegal Alien",
    4: "Not a U.S. Citizen/Alien Status Unknown",
    5: "Extradited Alien",
}

# Position relative to the guideline range (sentrnge).
SENTRNGE = {
    0: "Within Range",
    1: "Upward Departure",
    2: "5K1.1/Substantial Assistance",
    3: "Early Disposition/5K3.1",
    4: "Government Sponsored Departure",
    5: "Downward Departure",
    6: "Above Range Variance",
    7: "Government Sponsored Variance",
    8: "Below Range Variance",
}

# Point adjustment (sentpts); the last label ends with a blank in the documentation.
SENTPTS = {
    0: "None",
    1: "Adjustment Applied (Only Valid Starting in AMENDYR 2023)",
    2: "Adjustment Applied (Only Valid Prior to AMENDYR 2023) ",
}

# Offence category from the primary guideline code (offguide); anything else is "Other".
OFFENSE_CATEGORY = [
    ("Drug Trafficking", [9, 10]),
    ("Immigration", [17]),
    ("Firearms", [13]),
    ("Fraud", [16]),
    ("Sexual Offense", [7, 27]),
    ("Violent Offense", [4, 19, 20, 22, 26, 28]),
]
OTHER_CATEGORY = "Other"

# Placeholders for missing places/labels.
UNKNOWN = "Unknown/Unreported"
MISSING = "Missing/Not Applicable"


def offense_category(offguide: str | Column) -> Column:
    """Seven dashboard offence categories from the (text) guideline code; never NULL."""
    g = code(offguide)
    expr = None
    for name, codes in OFFENSE_CATEGORY:
        cond = g.isin(codes)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_CATEGORY))


def coded_label(c: str | Column, mapping: dict[int, str]) -> Column:
    """Label of a delivered text code through a fixed mapping."""
    return label(code(c), mapping)
