"""Layout statements of fixed-width case files, read into column positions.

Two styles are understood: a SAS `INPUT` block and an SPSS `DATA LIST FILE` block. The column list runs
from the line after the start line to the first later stop line (LENGTH, LABEL, VARIABLE LABELS, SAVE,
or a line that is only ';' or '.'). Entries on a line are separated by three or more blanks; '$', '(A)'
and '(DATE)' mark text fields, a final '.' ends the list.

All files are handled in one job: the start and stop lines are found with windows partitioned by file,
and entries are cut with `split` + `explode` + regular expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START = r"^(INPUT|DATA LIST FILE.*)$"
STOP = r"^(LENGTH|LABEL|VARIABLE LABELS|SAVE).*|^[;.]$"
TEXT_MARK = r"\$|\(A\)|\(DATE\)"
DATE_MARK = r"\(DATE\)"


def layout_positions(layout_lines: DataFrame) -> DataFrame:
    """(file_name, col_name, start_pos, end_pos, is_text, is_date) from layout text lines."""
    text = F.trim("text")
    per_file = Window.partitionBy("file_name")
    lines = layout_lines.withColumn("_t", text).withColumn(
        "_start", F.min(F.when(F.col("_t").rlike(START), F.col("line_no"))).over(per_file)
    )
    lines = lines.withColumn(
        "_stop",
        F.min(F.when(F.col("_t").rlike(STOP) & (F.col("line_no") > F.col("_start")), F.col("line_no"))).over(per_file),
    )
    body = lines.filter(
        (F.col("line_no") > F.col("_start")) & (F.col("_stop").isNull() | (F.col("line_no") < F.col("_stop")))
    )
    entries = body.select("file_name", "line_no", F.posexplode(F.split("_t", r"\s{3,}")).alias("_pos", "_e"))
    entries = entries.filter(F.trim("_e") != "")
    rest = F.regexp_replace("_e", r"^\s*\S+", "")
    start = F.regexp_extract(rest, r"([0-9]+)", 1)
    end = F.regexp_extract(rest, r"[0-9]+\s*-\s*([0-9]+)", 1)
    parsed = entries.select(
        "file_name", "line_no", "_pos",
        F.lower(F.regexp_extract("_e", r"^\s*([^\s$]+)", 1)).alias("col_name"),
        F.when(start != "", start.cast("int")).alias("start_pos"),
        F.when(end != "", end.cast("int")).otherwise(F.when(start != "", start.cast("int"))).alias("end_pos"),
        rest.rlike(TEXT_MARK).alias("is_text"),
        rest.rlike(DATE_MARK).alias("is_date"),
    ).filter(F.col("start_pos").isNotNull() & (F.col("col_name") != ""))
    return parsed.select("file_name", "col_name", "start_pos", "end_pos", "is_text", "is_date")
