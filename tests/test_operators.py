"""Operators on small frames built here, including odd rows, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from casework.functions.codes import code, dmy_date, statute
from casework.operators import dedupe as U
from casework.operators.metrics import FilterSpec, apply_filter
from casework.sources.layout import layout_positions


def test_code_normalisation(spark):
    values = ["05", " 7 ", ".", "", "  ", "X", None, "-3", "99999999999", "1.5"]
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = [r[0] for r in df.select(code("v")).collect()]
    assert got == [5, 7, None, None, None, None, None, -3, None, None]


def test_day_month_year_dates(spark):
    values = ["05-Mar-2014", "05-MAR-2014", " 07-aug-2009 ", "31-Feb-2019", "00-XXX-0000", "", None, "5-Mar-2014"]
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = [r[0] for r in df.select(dmy_date("v")).collect()]
    assert got == [dt.date(2014, 3, 5), dt.date(2014, 3, 5), dt.date(2009, 8, 7), None, None, None, None, None]


def test_statute_cleaning(spark):
    df = spark.createDataFrame([(" 21841b1a ",), ("",), (None,)], "v STRING")
    assert [r[0] for r in df.select(statute("v")).collect()] == ["21841B1A", None, None]


def _brute_match(cases, keys, policy):
    out = {}
    for cid, sts in cases.items():
        cleaned = {s.strip().upper() for s in sts if s is not None and s.strip()}
        hits = [(seq, k) for seq, k in keys if any(s.startswith(k) for s in cleaned)]
        if not hits:
            out[cid] = (0, None)
        elif policy == "first":
            out[cid] = (1, min(hits)[1])
        else:
            out[cid] = (1, sorted(hits, key=lambda h: (-len(h[1]), h[0]))[0][1])
    return out


CASE_SCHEMA = "usscidn STRING, source_file STRING, line_no BIGINT, delivered_at TIMESTAMP, fiscal_year INT, district STRING"


def _deliveries(spark):
    t = dt.datetime
    rows = [
        ("1", "f14.csv", 1, t(2015, 1, 1), 2014, "05"),
        ("1", "f14.csv", 1, t(2015, 1, 1), 2014, "05"),        # exact repeat
        ("1", "f14_r2.csv", 3, t(2015, 6, 1), 2014, "07"),     # correction
        ("1", "f15.csv", 2, t(2016, 1, 1), 2015, "07"),
        (None, "f15.csv", 5, t(2016, 1, 1), 2015, "01"),
        (None, "f15.csv", 5, t(2016, 1, 1), 2015, "01"),
        ("2", "f15.csv", 7, t(2016, 1, 1), 2015, None),
    ]
    return spark.createDataFrame(rows, CASE_SCHEMA)


def test_one_row_per_case_is_idempotent(spark):
    rows = _deliveries(spark)
    once = U.one_row_per_case(rows)
    twice = U.one_row_per_case(once)
    got = sorted((r["usscidn"], r["fiscal_year"], r["district"]) for r in once.collect())
    assert got == [("1", 2014, "07"), ("1", 2015, "07"), ("2", 2015, None)]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_append_distinct_laws(spark):
    cols = ["usscidn", "fiscal_year", "district"]
    rows = _deliveries(spark)
    batch = rows.filter(F.col("fiscal_year") == 2015)
    store = U.append_distinct(None, rows.filter(F.col("fiscal_year") == 2014), cols)
    once = U.append_distinct(store, batch, cols)
    twice = U.append_distinct(once, batch, cols)
    everything = U.distinct_content(rows, cols)
    def as_set(df):
        return sorted(map(tuple, df.select(*cols).collect()), key=str)

    assert as_set(once) == as_set(twice) == as_set(everything)


def test_insert_ignore_batch_split_law(spark):
    rows = _deliveries(spark)
    whole = U.insert_ignore(None, rows)
    first = U.insert_ignore(None, rows.filter(F.col("delivered_at") < dt.datetime(2015, 3, 1)))
    split = U.insert_ignore(first, rows.filter(F.col("delivered_at") >= dt.datetime(2015, 3, 1)))
    def key(df):
        return sorted(map(tuple, df.select("usscidn", "source_file", "line_no").collect()), key=str)

    assert key(whole) == key(split)
    assert sorted(r["line_no"] for r in whole.filter(F.col("usscidn") == "1").collect()) == [1]
    assert whole.filter(F.col("usscidn").isNull()).count() == 2


def test_dedupe_keep_last(spark):
    kept = U.dedupe_keep_last(_deliveries(spark))
    ones = kept.filter(F.col("usscidn") == "1").collect()
    assert [(r["source_file"], r["line_no"]) for r in ones] == [("f15.csv", 2)]
    assert kept.filter(F.col("usscidn").isNull()).count() == 2


def test_layout_statement_example(spark):
    # a small layout statement written for this test
    text = ["DATA cases;", "INPUT", " USSCIDN $ 1-8   AGE 9-10   MONSEX 11", " DOBMON 12-13", "LENGTH AGE 3;", "LABEL"]
    df = spark.createDataFrame([("layout_fy10.sas", i + 1, t) for i, t in enumerate(text)], "file_name STRING, line_no BIGINT, text STRING")
    got = sorted((r["col_name"], r["start_pos"], r["end_pos"], r["is_text"]) for r in layout_positions(df).collect())
    assert got == [("age", 9, 10, False), ("dobmon", 12, 13, False), ("monsex", 11, 11, False), ("usscidn", 1, 8, True)]


def test_filter_spec_semantics(spark):
    rows = spark.createDataFrame(
        [(30, 2020, "White"), (None, 2020, "White"), (40, 2021, None), (50, 2022, "Black")],
        "age INT, fiscal_year INT, newrace_description STRING",
    ).withColumns({c: F.lit("x") for c in ["neweduc_description", "monsex_description", "offense_category", "sentence_type_description"]})
    assert apply_filter(rows, FilterSpec()).count() == 3
    assert apply_filter(rows, FilterSpec(race=["White"])).count() == 1
    assert apply_filter(rows, FilterSpec(race=[])).count() == 0
    assert apply_filter(rows, FilterSpec(race=["All"], age=(30, 40))).count() == 2
    assert apply_filter(rows, FilterSpec(fiscal_year=2022)).count() == 1


def test_clean_names():
    from casework.functions.formatting import clean_names

    assert clean_names(["StateDistrictNumber", "U.S. Code Title", "office code", "Office Code"]) == [
        "state_district_number", "us_code_title", "office_code", "office_code_2"
    ]


def test_delimited_extract_reader_keeps_text(spark, scratch_dir):
    import os

    from casework.sources.tables import read_case_extract_csv

    path = os.path.join(scratch_dir, "cases_fy24_000.csv")
    # a made-up delivery: leading zeros, blanks, a sentinel and a latin-1 character
    with open(path, "wb") as f:
        f.write("USSCIDN,District,PoOffice,Name\n".encode("latin-1"))
        f.write("0001,05, 7,Mu\xf1oz\n".encode("latin-1"))
        f.write("0002,.,,x\n".encode("latin-1"))
    df = read_case_extract_csv(spark, path, encoding="ISO-8859-1")
    assert df.columns == ["usscidn", "district", "po_office", "name"]
    rows = sorted(map(tuple, df.collect()))
    assert rows == [("0001", "05", " 7", "Muñoz"), ("0002", ".", None, "x")]


def test_packed_rows_come_back_and_travel_as_one_text(spark):
    """Made-up values that a careless packing would mix up."""
    from pyspark.sql import DataFrame

    from casework.functions.packing import with_packed_texts

    values = [None, "", " ", "null", '"', '","', "a\nb\r", "\\", "é ", ",", "\x00", "0.10"]
    rows = [(i % 2, a, b, "k") for i, a in enumerate(values) for b in values]
    table = spark.createDataFrame(rows * 2, "n int, a string, b string, k string")
    found = with_packed_texts(table, DataFrame.distinct, apart=["k"])
    assert found.columns == table.columns and sorted(map(tuple, found.collect()), key=repr) == sorted(rows, key=repr)
    widths = []
    with_packed_texts(table, lambda packed: widths.append(len(packed.columns)) or packed, apart=["k"])
    assert widths == [3]


def test_distinct_content_compares_packed_rows(spark):
    from casework.operators.dedupe import distinct_content
    from casework.sources.tables import CASE_RECORDS_SCHEMA

    plan = distinct_content(spark.createDataFrame([], CASE_RECORDS_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    compared = next(line for line in plan.splitlines() if "Aggregate [" in line)
    assert "nwstat20" not in compared.split("Aggregate [")[1].split("]")[0]


def test_empty_columns_take_little_room_in_packed_rows(spark):
    """Made-up values, one of them with the mark for several empty columns."""
    from casework.functions.packing import with_packed_texts

    names = [f"c{k}" for k in range(30)]
    rows = [("a", *[None] * 28, "b"), ("\x1c", *[None] * 28, ""), (None,) * 30, ("", *[None] * 4, *["x"] * 25)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names))
    found = with_packed_texts(table, lambda packed: packed.withColumn("size", F.length(packed.columns[0]))).collect()
    assert [tuple(r)[:-1] for r in found] == rows
    assert found[0]["size"] <= 12


def test_packed_values_may_hold_the_marks_between_them(spark):
    """Made-up values with the characters that packing itself uses."""
    from pyspark.sql import DataFrame

    from casework.functions.packing import with_packed_texts

    values = [None, "", "\x1b", "\x1f", "\x1b\x1b", "a\x1fb", "[", "a"]
    rows = [(a, b) for a in values for b in values]
    found = with_packed_texts(spark.createDataFrame(rows * 2, "a string, b string"), DataFrame.distinct)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(rows, key=repr)


def test_packed_rows_take_one_character_more_for_each_value(spark):
    from casework.functions.packing import with_packed_texts

    seen = []
    table = spark.createDataFrame([("1", None, "23")], "a string, b string, c string")
    with_packed_texts(table, lambda packed: seen.append(len(packed.first()[0])) or packed)
    assert seen == [6]


def test_a_written_table_is_finished_after_its_rows_have_met(spark, tmp_path):
    from pyspark.sql import functions as F

    from casework.sources import store

    seen = []

    def finish(rows):
        seen.append("RebalancePartitions" in rows._jdf.queryExecution().optimizedPlan().toString())
        return rows.withColumn("label", F.concat("a", F.lit("!")))

    table = spark.createDataFrame([(2014, "x"), (2015, "y")], "fiscal_year int, a string")
    path = store.publish(table, str(tmp_path), "labelled", ["fiscal_year"], finish=finish)
    assert seen == [True]
    assert sorted(r["label"] for r in spark.read.parquet(path).collect()) == ["x!", "y!"]
