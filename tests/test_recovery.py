"""Damaged or undocumented input: misspelt names, mixed encodings, missing layouts, renamed columns, doubled persons."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from casework.operators.column_match import column_profiles, match_columns
from casework.operators.similar_names import known_places, most_similar_places
from casework.plans.recovery import load_renamed_years, load_years_without_layout
from casework.sources.encodings import repaired_lines
from casework.sources.layout import layout_positions


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_similar_names_equal_comparing_all_pairs(spark):
    """Made-up names of few letters, so that many are close to each other."""
    rng = random.Random(4)
    name = lambda: "".join(rng.choice("aAbn ") for _ in range(rng.choice([1, 2, 4, 5, 6, 10, 11, 15, 20])))
    places = [(name(), rng.choice(["X", "Y"]), float(i), 0.5, rng.choice([0, 1]), rng.choice([None, 5, 9])) for i in range(300)]
    places += [(None, "X", 0.0, 0.0, 0, None), (" ", "X", 0.0, 0.0, 0, None)]
    asked = {(name(), rng.choice(["X", "Y", "Z", None])) for _ in range(200)} | {(None, "X"), ("", "X")}
    table = spark.createDataFrame(places, "name string, state_name string, lat double, long double, source_rank int, match_score int")
    rows = most_similar_places(spark.createDataFrame([*asked, *asked], "po_office string, state_name string"), table).collect()
    assert len(rows) == len(asked)
    for row in rows:
        own = (row["po_office"] or "").strip(" ").lower()
        best = []
        for place, state, lat, long, source, match in places:
            other = (place or "").strip(" ").lower()
            if own and other and state == row["state_name"]:
                score = 1 - edits(own, other) / max(len(own), len(other))
                if score >= 0.8 - 1e-12:
                    best.append((-score, source, other, -(match or 0), lat, long, place.strip(" ")))
        want = (min(best)[6], min(best)[4], -min(best)[0]) if best else (None, None, None)
        assert (row["matched_name"], row["lat"], row["score"]) == want


def test_geocoded_places_without_position_or_state_are_left_out(spark):
    gazetteer = spark.createDataFrame([(" Adams ", "Ohio", "OH", 1.0, 2.0)], "po_office string, state_name string, state_abb string, lat double, long double")
    geocodes = [("Berlin, East, OH", 3.0, 4.0, 90), ("Cairo, OH", None, 4.0, 9), ("Dover, ZZ", 1.0, 1.0, 9), ("Erie", 1.0, 1.0, 9), (None, 1.0, 1.0, 9)]
    places = known_places(gazetteer, spark.createDataFrame(geocodes, "place string, lat double, long double, match_score int"))
    assert {(r["name"], r["state_name"], r["source_rank"]) for r in places.collect()} == {(" Adams ", "Ohio", 0), ("Berlin, East", "Ohio", 1)}


def test_lines_are_repaired_from_their_bytes(spark):
    """Deliberately damaged text: every way in which a line can be encoded."""
    cases = [
        ("plain ", b"plain ", "none"),
        ("é ü", "é ü".encode(), "none"),
        ("é ü", "é ü".encode("latin-1"), "latin1"),
        ("é ü", "é ü".encode().decode("latin-1").encode(), "double"),
        ("日本 é", "日本 é".encode(), "none"),
        ("\x80é", "\x80é".encode("latin-1"), "latin1"),
        ("", b"", "none"),
        (None, None, "none"),
    ]
    lines = spark.createDataFrame([(i, raw) for i, (_, raw, _) in enumerate(cases)], "line_no int, line binary")
    got = {r["line_no"]: (r["line"], r["repair"]) for r in repaired_lines(lines).collect()}
    assert got == {i: (text, repair) for i, (text, _, repair) in enumerate(cases)}


def test_missing_layout_is_found_from_other_years(spark, scratch_dir):
    """Two made-up years with the same fields in another order; one has no layout."""
    rng = random.Random(2)
    field = {"code": lambda: f"{rng.randint(1, 30):2d}", "flag": lambda: rng.choice("01"), "name": lambda: rng.choice(["Abe", "Bo ", "Cy "]), "year": lambda: f"19{rng.randint(40, 99)}"}
    order = {"fy09": ["code", "flag", "name", "year"], "fy10": ["year", "code", "name", "flag"]}
    lines = [(f"cases_{y}_0.dat", i, "".join(field[n]() for n in names)) for y, names in order.items() for i in range(700)]
    lines += [("cases_fy10_0.dat", 900, ""), ("cases_fy10_0.dat", 901, "19"), ("cases_fy10_0.dat", 902, "19é912Bo 1"), ("other.dat", 1, "x"), ("cases_fy10_0.dat", 903, None)]
    layout = ["INPUT", "   CODE 1-2   FLAG 3   NAME $ 4-6   YEAR 7-10", ";"]
    positions = layout_positions(spark.createDataFrame([("layout_fy09.sas", i, t) for i, t in enumerate(layout)], "file_name string, line_no long, text string"))
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    found = load_years_without_layout(spark, table, positions, store_dir=scratch_dir).collect()
    assert sorted((r["start_pos"], r["end_pos"], r["col_name"]) for r in found) == [(1, 4, "year"), (5, 6, "code"), (7, 9, "name"), (10, 10, "flag")]
    assert {r["fiscal_year"] for r in found} == {2010} and all(0 <= r["confidence"] <= 1 for r in found)


def test_renamed_columns_are_recognised_and_doubtful_ones_kept_apart(spark, scratch_dir):
    """A made-up file of three columns, of which two can't be told apart."""
    rng = np.random.default_rng(1)
    rows = [(str(i), y, str(rng.integers(1, 90)), "ab"[rng.integers(2)], "ab"[rng.integers(2)], None) for y in (2001, 2002) for i in range(3000)]
    known = spark.createDataFrame(rows, "usscidn string, fiscal_year int, age string, left string, right string, empty string")
    renamed = known.where("fiscal_year = 2002").select("usscidn", "fiscal_year", F.col("left").alias("c0"), F.col("empty").alias("c1"), F.col("age").alias("c2"), F.col("right").alias("c3"))
    names = ["age", "left", "right", "empty"]
    matches = {m.column: m for m in load_renamed_years(spark, renamed, known, ["c0", "c1", "c2", "c3"], names, store_dir=scratch_dir)}
    assert (matches["c2"].name, matches["c2"].sure) == ("age", True)
    assert {matches["c0"].name, matches["c3"].name} == {"left", "right"} and not matches["c0"].sure and not matches["c3"].sure
    assert matches["c1"].name is None
    profiles = column_profiles(known, names)
    assert [m.name for m in match_columns(2002, profiles[2002], names, profiles[2001], names)][0] == "age"
