"""Text of files whose lines mix encodings, repaired line by line from their bytes.

Everything runs in built-in functions: no Python code sees the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATIN1 = "ISO-8859-1"


def repaired_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """`lines` with its binary column as text, and `repair`: what it took to read it.

    * latin1: the bytes are no valid UTF-8 and were read as ISO-8859-1, where every byte is a character.
    * double: the text had been encoded in UTF-8 twice, and one encoding was undone.
    * none: plain UTF-8. A NULL line stays NULL and counts as this.

    A text is taken for doubly encoded if it has a non-ASCII character, none above U+00FF, and its characters as ISO-8859-1
    bytes are valid UTF-8. Blanks are kept.
    """
    text = F.col(column).cast("string")
    latin = F.decode(F.col(column), LATIN1)
    once = _narrow(text).cast("string")
    valid = F.is_valid_utf8(text)
    doubled = valid & text.rlike(r"[^\x00-\x7F]") & ~text.rlike(r"[^\x00-\x{FF}]") & F.is_valid_utf8(once)
    repair = F.when(~valid, "latin1").when(doubled, "double").otherwise("none")
    return lines.withColumn("repair", repair).withColumn(
        column, F.when(F.col("repair") == "latin1", latin).when(F.col("repair") == "double", once).otherwise(text)
    )


def _narrow(text: Column) -> Column:
    """The ISO-8859-1 bytes of a text; NULL if it has other characters."""
    return F.when(~text.rlike(r"[^\x00-\x{FF}]"), F.encode(text, LATIN1))
