"""Shared derivations from the input tables of one data folder.

Every job of the package starts from the same few derived frames: the case rows (one per person and
fiscal year), the decoded case rows and the dashboard rows. They are defined once here. Within a session
the dashboard rows (the cube: one row per combination of eleven dimensions, far smaller than the cases)
are persisted the first time they are used, so the dashboard questions run over a cached cube as the
dashboard itself does; cached blocks lost with an executor are recomputed from lineage. Case-sized
frames are never cached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from casework.functions.packing import with_packed_texts
from casework.operators import cube as C
from casework.operators import decode as D
from casework.operators.dedupe import DELIVERY_ORDER, one_row_per_case
from casework.sources.store import input_files
from casework.sources.tables import read_table, table_path

CUBE_INPUTS = ("case_records", "codebook_entries", "office_codes")
#: Frames kept in the session, each with the input files (path, size, time) that it was built from.
_MEMO: dict[tuple, tuple[list, DataFrame]] = {}


def _memo(spark: SparkSession, base_dir: str, name: str, build) -> DataFrame:
    key = (id(spark), spark.sparkContext.applicationId, base_dir.rstrip("/"), name)
    files = [f for table in CUBE_INPUTS for f in input_files(spark, table_path(base_dir, table))]
    known, df = _MEMO.get(key, (None, None))
    if known != files:
        if df is not None:
            df.unpersist()
        df = build().persist(StorageLevel.MEMORY_AND_DISK)
        _MEMO[key] = (files, df)
    return df


def forget(spark: SparkSession | None = None) -> None:
    """Drop the memoised frames (unpersisting them)."""
    for key in list(_MEMO):
        if spark is None or key[0] == id(spark):
            _MEMO.pop(key)[1].unpersist()


def case_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "case_records")


def case_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (usscidn, fiscal_year): the most recent delivery, all delivered columns."""
    return one_row_per_case(case_records(spark, base_dir))


def whole_case_rows(spark: SparkSession, base_dir: str, columns: Sequence[str] = ("*",)) -> DataFrame:
    """The same rows for jobs that use all of `columns`: the texts of a row stand in one column while the latest is picked."""
    return with_packed_texts(case_records(spark, base_dir).select(*columns), one_row_per_case, apart=["usscidn", *DELIVERY_ORDER])


def codebook(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.scan_codebook(read_table(spark, base_dir, "codebook_entries"))


def offices(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.office_lookup(read_table(spark, base_dir, "office_codes"))


def decode_all(spark: SparkSession, base_dir: str, rows: DataFrame) -> DataFrame:
    """Code lists, districts, office, labels, flags and offence category on case rows."""
    out = D.decode_codes(rows, codebook(spark, base_dir), read_table(spark, base_dir, "district_states"))
    out = D.decode_office(out, offices(spark, base_dir))
    out = D.case_labels(out)
    out = D.decode_flags(out)
    return D.add_offense_category(out)


def decode_for_cube(spark: SparkSession, base_dir: str, rows: DataFrame) -> DataFrame:
    """The cube's labels, places and flags on case rows: two code lists and the offices are all it looks up."""
    out = D.decode_codes(rows, codebook(spark, base_dir), columns=["offguide", "neweduc"])
    return D.add_offense_category(D.decode_flags(D.case_labels(D.decode_office(out, offices(spark, base_dir)))))


def decoded_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded case rows (case-sized, so recomputed rather than cached)."""
    return decode_all(spark, base_dir, case_rows(spark, base_dir))


def cube(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = whole_case_rows(spark, base_dir, ["usscidn", "fiscal_year", *DELIVERY_ORDER, *C.CASE_COLUMNS])
    return C.build_cube(decode_for_cube(spark, base_dir, rows))


def dashboard_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the dashboard extract (persisted within the session)."""
    return _memo(spark, base_dir, "dashboard", lambda: C.dashboard_extract(cube(spark, base_dir)))
