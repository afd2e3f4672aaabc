"""Column expressions for the delivered text codes.

Every coded field arrives as text: blank padded, with leading zeros, the sentinel '.', empty strings or
junk. These helpers turn such text into typed values with JVM-side expressions only (no Python UDF), so
they stay inside whole-stage code generation and never fail a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits; leading zeros allowed.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Day, month name (any case), four-digit year: 05-Mar-2014, 05-MAR-2014.
DMY_TEXT = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: str | Column) -> Column:
    """Normalised integer code: trimmed; empty, '.', non-integer text or overflow give NULL; '05' gives 5."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def code_double(c: str | Column) -> Column:
    """The normalised code as DOUBLE (numeric columns after the merge are doubles)."""
    return code(c).cast("double")


def blank_to_null(c: str | Column) -> Column:
    """Text trimmed; NULL when empty after trimming."""
    t = F.trim(as_col(c))
    return F.when(t != "", t)


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL or empty after trimming (never NULL itself)."""
    return F.coalesce(F.trim(as_col(c)) == "", F.lit(True))


def dmy_date(c: str | Column) -> Column:
    """DATE from 'DD-Mon-YYYY' text, month name in any case; impossible or malformed dates give NULL."""
    t = F.trim(as_col(c))
    canonical = F.concat(
        F.substring(t, 1, 3), F.upper(F.substring(t, 4, 1)), F.lower(F.substring(t, 5, 2)), F.substring(t, 7, 5)
    )
    return F.when(t.rlike(DMY_TEXT), F.try_to_timestamp(canonical, F.lit("dd-MMM-yyyy")).cast("date"))


def statute(c: str | Column) -> Column:
    """Statute of conviction as matched: trimmed, upper-cased, NULL when empty."""
    return blank_to_null(F.upper(as_col(c)))


def label(c: Column, mapping: dict[int, str]) -> Column:
    """Map an integer code to its label; any other code or NULL gives NULL (no default branch)."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return expr


def safe_rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as DOUBLE, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
