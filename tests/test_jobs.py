"""Jobs without a SQL statement of their result: checked against brute-force Python over the same
tables, by their laws, or by held-out accuracy."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import re
import shutil
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from casework.functions.formatting import percentage
from casework.plans import analysis, base, dashboard, ingest, loads, maps, quality
from casework.sources import store
from casework.sources.tables import CASE_CONTENT_COLUMNS, read_case_extract_csv
from casework.streaming import deliveries
from support import data_dir

SF = "sf0.01"


def _pandas(base_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(base_dir, f"{table}.parquet"))


def _brute_layouts(layout_lines: pd.DataFrame) -> dict[str, list[tuple[str, int, int, bool, bool]]]:
    out = {}
    for name, grp in layout_lines.sort_values(["file_name", "line_no"]).groupby("file_name"):
        inside, fields = False, []
        for text in grp["text"]:
            t = text.strip()
            if not inside:
                inside = t == "INPUT" or t.startswith("DATA LIST FILE")
                continue
            if re.match(r"^(LENGTH|LABEL|VARIABLE LABELS|SAVE)", t) or t in (";", "."):
                break
            for entry in re.split(r"\s{3,}", t):
                if not entry.strip():
                    continue
                name_part = re.match(r"^\s*([^\s$]+)", entry).group(1).lower()
                rest = re.sub(r"^\s*\S+", "", entry)
                m = re.search(r"([0-9]+)(?:\s*-\s*([0-9]+))?", rest)
                if not m:
                    continue
                start = int(m.group(1))
                end = int(m.group(2)) if m.group(2) else start
                fields.append((name_part, start, end, bool(re.search(r"\$|\(A\)|\(DATE\)", rest)), "(DATE)" in rest))
        out[name] = fields
    return out


def _parse_int(s):
    s = s.strip() if s is not None else ""
    return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) and abs(int(s)) < 2**31 else None


def _parse_date(s):
    s = (s or "").strip()
    if not re.fullmatch(r"[0-9]{2}-[A-Za-z]{3}-[0-9]{4}", s):
        return None
    try:
        return dt.datetime.strptime(s[:3] + s[3].upper() + s[4:6].lower() + s[6:], "%d-%b-%Y").date()
    except ValueError:
        return None


@pytest.mark.parametrize("folder", [SF, "odd", "sf0.001"])
def test_fixed_width_scan_equals_brute_force(spark, folder):
    base_dir = data_dir(folder)
    layouts = _brute_layouts(_pandas(base_dir, "layout_lines"))
    by_year = {2000 + int(re.search(r"fy([0-9]{2})", f).group(1)): fields for f, fields in layouts.items()}
    kinds = {}
    for fields in by_year.values():
        for name, _, _, is_text, is_date in fields:
            if is_date or name.endswith("dt"):
                kinds[name] = "date"
            elif is_text and kinds.get(name) != "date":
                kinds[name] = "string"
            else:
                kinds.setdefault(name, "int")
    expected = {}
    for r in _pandas(base_dir, "record_lines").itertuples():
        year = 2000 + int(re.search(r"fy([0-9]{2})", r.file_name).group(1))
        fields = by_year.get(year)
        if not fields or not r.line.strip() or len(r.line) < max(f[2] for f in fields):
            continue
        row = {}
        for name, start, end, _, _ in fields:
            cut = r.line[start - 1:end].strip() or None
            kind = kinds[name]
            row[name] = _parse_int(cut) if kind == "int" else _parse_date(cut) if kind == "date" else cut
        expected[(r.file_name, r.line_no)] = row
    got = ingest.fixed_width_scan(spark, base_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        want = expected[(r["file_name"], r["line_no"])]
        for name, value in want.items():
            assert r[name] == value, (r["file_name"], r["line_no"], name)


def test_union_vintages_keeps_every_row(spark):
    base_dir = data_dir(SF)
    both = ingest.union_vintages(spark, base_dir)
    parsed, _ = ingest.fixed_width_rows(spark, base_dir)
    assert both.count() == parsed.count() + loads.case_store(spark, base_dir).count()
    assert dict(both.dtypes)["fiscal_year"] == "int"
    assert all(t == "string" for c, t in both.dtypes if c != "fiscal_year")


def _brute_classes(values: dict[str, float], k: int = 5):
    lo, hi = min(values.values()), max(values.values())
    if hi == lo:
        step = 1.0
    else:
        width = (hi - lo) / k
        step = min(float(f"{m}e{e}") for e in range(-12, 12) for m in (1, 2, 5) if float(f"{m}e{e}") >= width)
    start = math.floor(lo / step) * step
    out = {}
    for g, v in values.items():
        pos = (v - start) / step
        idx = math.floor(pos) + 1
        if v == hi and pos == math.floor(pos) and idx > 1:
            idx -= 1
        out[g] = idx
    return out


@pytest.mark.parametrize("folder", [SF, "odd"])
def test_map_classes_equal_brute_force(spark, folder):
    base_dir = data_dir(folder)
    for outcome in ("supervised_release_rate", "total_sentenced"):
        layer = {r["geo_value"]: r["value"] for r in maps.map_layer(spark, base_dir, outcome=outcome).collect()}
        got = {r["geo_value"]: (r["class_index"], r["class_low"], r["class_high"])
               for r in maps.map_classes(spark, base_dir, outcome=outcome).collect()}
        want = _brute_classes(layer)
        assert {g: v[0] for g, v in got.items()} == want
        for g, (idx, low, high) in got.items():
            assert low - 1e-9 <= layer[g] <= high + 1e-9


def test_map_points_radius_bounds(spark):
    pts = maps.map_points(spark, data_dir(SF)).toPandas()
    assert pts["radius"].between(4.0, 12.0).all()
    assert pts["radius"].min() == pytest.approx(4.0) and pts["radius"].max() == pytest.approx(12.0)


@pytest.mark.parametrize("folder", [SF, "odd"])
def test_approx_distinct_persons_within_error(spark, folder):
    base_dir = data_dir(folder)
    est = analysis.approx_distinct_persons(spark, base_dir).toPandas()
    rows = base.case_rows(spark, base_dir)
    from casework.operators.decode import decode_office

    exact = (decode_office(rows, base.offices(spark, base_dir))
             .groupBy("state_name", "fiscal_year").agg(F.countDistinct("usscidn").alias("n")).toPandas())
    merged = est.merge(exact, on=["state_name", "fiscal_year"], how="outer")
    assert merged["n"].notna().all() and merged["n_persons_est"].notna().all()
    small = merged[merged["n"] < 100]
    assert (small["n_persons_est"] == small["n"]).all()
    assert ((merged["n_persons_est"] - merged["n"]).abs() <= 0.05 * merged["n"]).all()


def test_approx_age_quartiles_rank_error(spark):
    base_dir = data_dir(SF)
    got = analysis.approx_age_quartiles(spark, base_dir).toPandas().set_index("offense_category")
    from casework.functions.codes import code
    from casework.functions.labels import offense_category

    ages = base.case_rows(spark, base_dir).select(offense_category("offguide").alias("c"), code("age").alias("a")) \
        .filter("a IS NOT NULL").toPandas()
    for cat, grp in ages.groupby("c"):
        values = sorted(grp["a"])
        n = len(values)
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = got.loc[cat, col]
            assert v in values
            lo_rank = values.index(v) + 1
            hi_rank = n - values[::-1].index(v)
            target = p * n
            assert lo_rank - 0.01 * n - 1 <= target <= hi_rank + 0.01 * n + 1, (cat, col)


def test_supervised_release_model_auc(spark, scratch_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    base_dir = data_dir(SF)
    scored = analysis.supervised_release_model(spark, base_dir, store_dir=scratch_dir)
    labels = base.decoded_cases(spark, base_dir).select("usscidn", "fiscal_year", "supervised_release_flag")
    joined = scored.join(labels, ["usscidn", "fiscal_year"]).select(
        F.col("probability").alias("rawPrediction"), F.col("supervised_release_flag").cast("double").alias("label")
    )
    assert scored.filter("fiscal_year <> 2025").count() == 0
    assert joined.filter("rawPrediction < 0 OR rawPrediction > 1").count() == 0
    assert BinaryClassificationEvaluator().evaluate(joined) >= 0.80
    assert glob.glob(os.path.join(scratch_dir, "runs", "supervised_release_model", "*", "model"))


def test_office_rate_shrinkage_moves_toward_prior(spark):
    out = analysis.office_rate_shrinkage(spark, data_dir(SF)).toPandas()
    mu = out["prior_mean"].iloc[0]
    assert ((out["shrunk_rate"] - mu).abs() <= (out["raw_rate"] - mu).abs() + 1e-12).all()
    assert out["n_cases"].sum() == base.decoded_cases(spark, data_dir(SF)).filter(
        "supervised_release_flag IS NOT NULL AND state_name IS NOT NULL AND po_office IS NOT NULL"
    ).count()


def test_cube_total_equals_case_rows(spark):
    base_dir = data_dir(SF)
    cube = dashboard.case_cube(spark, base_dir)
    assert cube.agg(F.sum("total_count")).collect()[0][0] == base.case_rows(spark, base_dir).count()


def test_yearly_load_resumes_after_stop(spark, scratch_dir):
    base_dir = data_dir(SF)
    records = base.case_records(spark, base_dir)
    root = os.path.join(scratch_dir, "yearly")
    assert loads.load_years(spark, records, root, stop_after=2) is False
    assert len(loads.committed_years(spark, root)) == 2
    assert loads.load_years(spark, records, root) is True
    assert loads.load_years(spark, records, root) is True
    final = loads.read_yearly_store(spark, root)
    want = loads.case_store(spark, base_dir)
    assert final.count() == want.count() and final.exceptAll(want).count() == 0


def test_store_versions_switch_atomically(spark, scratch_dir):
    root = os.path.join(scratch_dir, "versions")
    first = store.publish(spark.range(3), root, "t")
    assert store.current_version(spark, root, "t") == first
    second = store.publish(spark.range(5), root, "t")
    assert store.current_version(spark, root, "t") == second
    assert store.read_current(spark, root, "t").count() == 5


def _split_deliveries(spark, base_dir: str, folder: str, parts: int) -> None:
    """Write the delivered rows as `parts` separate parquet files in one folder (arrival in pieces)."""
    rows = base.case_records(spark, base_dir)
    for i in range(parts):
        chunk = rows.filter(F.abs(F.hash("source_file", "line_no")) % parts == i)
        chunk.coalesce(1).write.mode("append").parquet(folder)


def test_stream_ingest_any_split_and_restart(spark, scratch_dir):
    base_dir = data_dir("sf0.001")
    src = os.path.join(scratch_dir, "deliveries")
    _split_deliveries(spark, base_dir, src, 3)
    sink, cp = os.path.join(scratch_dir, "stream_store"), os.path.join(scratch_dir, "stream_cp")
    q = deliveries.ingest_stream(deliveries.delivered_rows(spark, src, "part-*.parquet", max_files=1), sink, cp)
    q.awaitTermination()
    q = deliveries.ingest_stream(deliveries.delivered_rows(spark, src, "part-*.parquet", max_files=1), sink, cp)
    q.awaitTermination()
    got = spark.read.parquet(sink).select(*loads.CASE_CONTENT_COLUMNS)
    want = loads.case_store(spark, base_dir)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_stream_counts_match_batch(spark, scratch_dir):
    base_dir = data_dir("sf0.001")
    src = os.path.join(scratch_dir, "deliveries_counts")
    _split_deliveries(spark, base_dir, src, 4)
    cp = os.path.join(scratch_dir, "counts_cp")
    for _ in range(2):
        deliveries.year_district_stream(deliveries.delivered_rows(spark, src, "part-*.parquet", max_files=1), cp).awaitTermination()
    got = {(r[0], r[1]): r[2] for r in deliveries.current_counts(spark, cp).collect()}
    from casework.functions.codes import code

    latest = base.case_rows(spark, base_dir).select("fiscal_year", code("district").alias("d"))
    want = {(r[0], r[1]): r[2] for r in latest.groupBy("fiscal_year", "d").count().collect()}
    assert got == want


def test_drug_panel_totals_and_grid(spark):
    from casework.plans import panel

    df = panel.drug_panel(spark, data_dir(SF)).toPandas()
    states = df["state"].nunique()
    assert len(df) == states * df["year"].nunique() * df["drug_cat"].nunique()
    counts = ["probation_sentence_count", "supervised_release_sentence_count", "total_sentence_count_by_drug_cat"]
    by_states = df[df["state"] != "Total"].groupby(["year", "drug_cat"])[counts].sum().sort_index()
    totals = df[df["state"] == "Total"].set_index(["year", "drug_cat"])[counts].sort_index()
    assert (by_states.values == totals.values).all()


def test_cube_metrics_equal_case_table_metrics(spark):
    from casework.operators.metrics import FilterSpec

    base_dir = data_dir(SF)
    got = {r["geo_value"]: r["value"] for r in
           dashboard.metric_by_geo(spark, base_dir, spec=FilterSpec(age=(25, 60)), outcome="total_sentenced").collect()}
    cases = base.decoded_cases(spark, base_dir).withColumn("age", F.expr("try_cast(trim(age) AS INT)"))
    cases = cases.filter("age BETWEEN 25 AND 60").fillna({"state_name": "Unknown/Unreported"})
    want = {r["state_name"]: float(r["n"]) for r in cases.groupBy("state_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


@pytest.mark.parametrize("geo,outcome", [("po_office", "total_sentenced"), ("state_district", "probation_rate")])
def test_metric_by_geo_other_parameters(spark, geo, outcome):
    from casework.operators.metrics import FilterSpec
    from casework.plans.sqltext import DASHBOARD_WITH, SUMS_SQL, outcome_sql
    from support import assert_same, duck, duck_rows, spark_rows

    base_dir = data_dir(SF)
    spec = FilterSpec(age=(30, 50), fiscal_year=(2016, 2020), race=["White", "Black"], sex=["Male"])
    df = dashboard.metric_by_geo(spark, base_dir, spec=spec, geo=geo, outcome=outcome)
    sql = DASHBOARD_WITH + f"""
SELECT geo_value, {outcome_sql(outcome)} AS value FROM (
  SELECT {geo} AS geo_value, {SUMS_SQL} FROM dash
  WHERE age BETWEEN 30 AND 50 AND fiscal_year BETWEEN 2016 AND 2020
    AND newrace_description IN ('White', 'Black') AND monsex_description = 'Male' GROUP BY 1)"""
    assert_same(spark_rows(df), duck_rows(duck(base_dir), sql, df.columns), f"{geo}/{outcome}")


def test_empty_selection_passes_nothing(spark):
    from casework.operators.metrics import FilterSpec

    assert dashboard.filter_cases(spark, data_dir(SF), spec=FilterSpec(offense=[])).count() == 0


def test_cube_refresh_rewrites_only_touched_years(spark, scratch_dir):
    base_dir = data_dir(SF)
    records = base.case_records(spark, base_dir)
    root = os.path.join(scratch_dir, "cube_refresh_law")
    early = records.filter(F.col("fiscal_year") <= 2020)
    analysis.refresh_cube_years(spark, base_dir, early, early, root)
    before = store.current_parts(spark, root, "case_cube")
    batch = records.filter(F.col("fiscal_year").isin(2019, 2023))
    touched = analysis.refresh_cube_years(spark, base_dir, records.filter(F.col("fiscal_year") <= 2023), batch, root)
    assert touched == [2019, 2023]
    after = store.current_parts(spark, root, "case_cube")
    assert {p for p in after if after[p] != before.get(p)} == {"fiscal_year=2019", "fiscal_year=2023"}
    full = analysis.cube_for_years(spark, base_dir, records.filter(F.col("fiscal_year").isin(2014, 2015, 2016, 2017, 2018, 2019, 2020, 2023)))
    got = store.read_parts(spark, root, "case_cube").select(*full.columns)
    assert got.count() == full.count() and got.exceptAll(full).count() == 0


def test_insert_ignore_adds_new_columns(spark):
    from casework.operators import dedupe as U

    stored = spark.createDataFrame([("1", "a")], "usscidn STRING, x STRING")
    batch = spark.createDataFrame([("1", "b", "n1"), ("2", "c", "n2"), (None, "d", None)], "usscidn STRING, x STRING, extra STRING")
    out = U.insert_ignore(stored, batch, order=["x"])
    rows = sorted(map(tuple, out.select("usscidn", "x", "extra").collect()), key=str)
    assert rows == sorted([("1", "a", None), ("2", "c", "n2"), (None, "d", None)], key=str)


def test_yearly_load_job_resumes_a_stopped_run(spark, scratch_dir):
    base_dir = data_dir("sf0.001")
    root = os.path.join(scratch_dir, "yearly_job")
    assert loads.yearly_load_with_restart(spark, base_dir, load_root=root, stop_after=4) is None
    final = loads.yearly_load_with_restart(spark, base_dir, load_root=root)
    want = loads.case_store(spark, base_dir)
    assert final.count() == want.count() and final.exceptAll(want).count() == 0


def test_delivery_days_do_not_depend_on_session_time_zone(spark):
    from casework.plans import quality
    from casework.streaming import deliveries
    from support import assert_same, duck, duck_rows, spark_rows

    base_dir = data_dir(SF)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for job, sql in ((quality.late_deliveries, quality.LATE_DELIVERIES_SQL),
                         (deliveries.stream_daily_deliveries, deliveries.STREAM_DAILY_DELIVERIES_SQL)):
            df = job(spark, base_dir)
            assert_same(spark_rows(df), duck_rows(duck(base_dir), sql, df.columns), job.__name__)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_continuous_counts_pick_up_new_files(spark, scratch_dir):
    base_dir = data_dir("sf0.001")
    src = os.path.join(scratch_dir, "continuous")
    rows = base.case_records(spark, base_dir)
    rows.filter(F.col("fiscal_year") <= 2019).coalesce(1).write.mode("append").parquet(src)
    cp = os.path.join(scratch_dir, "continuous_cp")
    query = deliveries.year_district_stream(deliveries.delivered_rows(spark, src, "part-*.parquet"), cp, processing_time="1 second")
    try:
        query.processAllAvailable()
        first = deliveries.current_counts(spark, cp).agg(F.sum("n_cases")).collect()[0][0]
        rows.filter(F.col("fiscal_year") > 2019).coalesce(1).write.mode("append").parquet(src)
        query.processAllAvailable()
        second = deliveries.current_counts(spark, cp).agg(F.sum("n_cases")).collect()[0][0]
    finally:
        query.stop()
    assert first == base.case_rows(spark, base_dir).filter("fiscal_year <= 2019").count()
    assert second == base.case_rows(spark, base_dir).count()


def test_export_file_layout(spark, scratch_dir):
    import csv

    from casework.plans import exports

    store_dir = os.path.join(scratch_dir, "export_store")
    table = exports.export_table(spark, data_dir(SF), store_dir=store_dir).collect()
    files = glob.glob(os.path.join(store_dir, "export_table", "*", "part-*.csv"))
    assert len(files) == 1
    with open(files[0], newline="") as f:
        lines = list(csv.reader(f))
    assert lines[0] == ["Geography", "Probation Sentence Count", "Supervised Release Count", "Total Sentenced",
                        "Supervised Release Rate", "Probation Sentence Rate"]
    data = lines[1:1 + len(table)]
    assert [row[0] for row in data] == [r["geography"] for r in table]
    block = lines[1 + len(table):]
    assert block[0][:2] == ["Filter", "Value"]
    assert [row[0] for row in block[1:]] == ["Age Range", "Fiscal Years", "Race", "Education", "Sex",
                                            "Offense Category", "Sentence Type", "Geography", "Outcome"]
    rates = [float(row[4].rstrip("%")) for row in data if row[4]]
    assert rates == sorted(rates, reverse=True)


def test_filter_summary_describes_a_spec(spark):
    from casework.operators.metrics import FilterSpec
    from casework.plans import exports

    spec = FilterSpec(age=(20, 30), race=["White", "Black"], sex=[], offense=["All", "Fraud"])
    got = dict(map(tuple, exports.filter_summary(spark, data_dir(SF), spec=spec, geo="po_office",
                                                  outcome="total_sentenced").collect()))
    years = base.dashboard_rows(spark, data_dir(SF)).agg(F.min("fiscal_year"), F.max("fiscal_year")).collect()[0]
    assert got == {
        "Age Range": "20 - 30", "Fiscal Years": f"{years[0]} - {years[1]}", "Race": "White, Black",
        "Education": "All", "Sex": "None", "Offense Category": "All", "Sentence Type": "All",
        "Geography": "po_office", "Outcome": "total_sentenced",
    }


def test_yearly_csv_files_are_stacked_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Usscidn,Age,District\n1,41,05\n")
    (tmp_path / "b.csv").write_text("District,Usscidn\n07,2\n")
    rows = read_case_extract_csv(spark, str(tmp_path)).orderBy("usscidn").collect()
    assert [(r.usscidn, r.age, r.district) for r in rows] == [("1", "41", "05"), ("2", None, "07")]


def test_percentages_round_exact_ties_away_from_zero(spark):
    ties = spark.range(1, 400).selectExpr("id", "2000 AS total", "id / 2000 AS rate")
    got = ties.select("id", percentage(F.col("rate"), 1).cast("string").alias("text")).collect()
    assert all(r.text == f"{(r.id + 1) // 2 / 10:.1f}" for r in got)


def test_cube_follows_files_and_streams_read_folders(spark, tmp_path):
    for path in Path(data_dir("sf0.001")).glob("*.parquet"):
        if path.name != "case_records.parquet":
            shutil.copyfile(path, tmp_path / path.name)
    records = spark.read.parquet(f"{data_dir('sf0.001')}/case_records.parquet")
    table = tmp_path / "case_records.parquet"
    records.where("line_no % 2 = 0").repartition(2).write.parquet(str(table))
    before = base.dashboard_rows(spark, str(tmp_path)).selectExpr("sum(total_sentenced)").first()[0]
    records.where("line_no % 2 = 1").write.mode("append").parquet(str(table))
    after = base.dashboard_rows(spark, str(tmp_path)).selectExpr("sum(total_sentenced)").first()[0]
    assert after > before
    for _ in range(2):
        counts = deliveries.stream_daily_deliveries(spark, str(tmp_path), store_dir=str(tmp_path / "store"))
        assert counts.selectExpr("sum(n_rows)").first()[0] == records.count()


def test_stopped_update_leaves_the_old_parts(spark, scratch_dir, monkeypatch):
    root = os.path.join(scratch_dir, "parts")
    first = spark.createDataFrame([(1, 2019), (2, 2020), (3, None)], "v INT, year INT")
    store.replace_parts(first, root, "t", "year")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the switch")

    update = spark.createDataFrame([(9, 2020), (8, 2021), (7, None)], "v INT, year INT")
    with monkeypatch.context() as patched:
        patched.setattr(store, "publish", stop)
        with pytest.raises(RuntimeError):
            store.replace_parts(update, root, "t", "year")
    assert sorted(store.read_parts(spark, root, "t").toPandas()["v"]) == [1, 2, 3]
    store.replace_parts(update, root, "t", "year")
    assert sorted(store.read_parts(spark, root, "t").toPandas()["v"]) == [1, 7, 8, 9]


def test_append_keeps_stored_rows_without_a_year(spark, scratch_dir):
    root = os.path.join(scratch_dir, "append_null_year")
    rows = base.case_records(spark, data_dir(SF)).withColumn("fiscal_year", F.lit(None).cast("int"))
    first, second = rows.where("line_no % 2 = 0"), rows.where("line_no % 2 = 1")
    for batch in (first, second, second):
        loads.append_batch(spark, root, batch)
    want = rows.where("line_no is not null").select(*loads.CASE_CONTENT_COLUMNS).distinct().count()
    assert store.read_parts(spark, root, "case_store").count() == want


def test_partitioned_writes_make_few_files(spark, scratch_dir):
    rows = spark.range(8000, numPartitions=8).withColumn("year", (F.col("id") % 5).cast("int"))
    path = store.publish(rows, os.path.join(scratch_dir, "few_files"), "t", partition_by=["year"])
    assert len(glob.glob(f"{path}/year=*/*.parquet")) == 5


def test_case_files_are_matched_by_column_name(spark, tmp_path):
    # rows made up for the test
    (tmp_path / "a.csv").write_text('USSCIDN,Age,district\n"1"," 041","a ""b"",\nc"\n"1"," 041","a ""b"",\nc"\n')
    (tmp_path / "b.csv").write_text('district,usscidn,unknown\n05,,x\n"",2,y\n')
    files = {2018: str(tmp_path / "a.csv"), 2019: str(tmp_path / "b.csv")}
    for _ in range(2):
        loaded = loads.load_case_files(spark, files, str(tmp_path / "store"))
        found = {tuple(r) for r in loaded.select("usscidn", "fiscal_year", "age", "district", "nwstat1").collect()}
        assert loaded.count() == 3
        assert found == {("1", 2018, " 041", 'a "b",\nc', None), (None, 2019, None, "05", None), ("2", 2019, None, None, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cube_of_all_years_counts_each_case_once(spark, folder):
    base_dir = data_dir(folder)
    cube = ingest.all_years_cube(spark, base_dir)
    parsed, _ = ingest.fixed_width_rows(spark, base_dir)
    older = {(str(r.usscidn), r.fiscal_year) for r in parsed.where("usscidn is not null").collect()}
    newer = {(r.usscidn, r.fiscal_year) for r in base.case_rows(spark, base_dir).select("usscidn", "fiscal_year").collect()}
    assert cube.agg(F.sum("total_count")).first()[0] == len(older | newer)
    alone = F.col("fiscal_year").isin(sorted({year for _, year in newer} - {year for _, year in older}))
    rows = [{tuple(r) for r in c.where(alone).collect()} for c in (cube, dashboard.case_cube(spark, base_dir))]
    assert rows[0] == rows[1] and rows[0]
    assert {year for _, year in older} <= {r.fiscal_year for r in cube.where("supervised_release_flag is not null").collect()}


def test_yearly_load_takes_rows_that_arrive_later(spark, scratch_dir):
    base_dir = data_dir(SF)
    records = base.case_records(spark, base_dir)
    root = os.path.join(scratch_dir, "yearly_late")
    early = records.where("source_file not like '%late%' and source_file not like '%r2%'")
    assert loads.load_years(spark, early, root) is True
    before = loads.committed_years(spark, root)
    assert loads.load_years(spark, records, root) is True
    final, want = loads.read_yearly_store(spark, root), loads.case_store(spark, base_dir)
    assert early.count() < records.count()
    assert final.count() == want.count() and final.exceptAll(want).count() == 0
    after = loads.committed_years(spark, root)
    unchanged = {r[0] for r in records.join(early.select("fiscal_year").distinct(), "fiscal_year").select("fiscal_year").distinct().collect()}
    unchanged -= {r[0] for r in records.exceptAll(early).select("fiscal_year").distinct().collect()}
    assert all(after[year] == before[year] for year in unchanged)


def test_merged_history_columns_are_cast(spark, scratch_dir):
    types = dict(loads.merge_case_sources(spark, data_dir(SF), store_dir=scratch_dir).dtypes)
    assert types["chsndt_crim_hist"] == "date"
    assert {types[f"{c}_crim_hist"] for c in ("chpts", "choff1", "chfed", "chage")} == {"double"}


def test_valid_rows_become_the_case_store(spark, scratch_dir):
    root = os.path.join(scratch_dir, "checked")
    quality.quarantine_invalid_records(spark, data_dir("odd"), store_dir=root)
    stored = store.read_current(spark, root, "case_store")
    checked = store.read_current(spark, root, "checked_cases")
    assert 0 < stored.count() == checked.where("valid = true").select(*CASE_CONTENT_COLUMNS).distinct().count()
    assert stored.where("usscidn is null").isEmpty()


def test_a_batch_only_adds_files(spark, scratch_dir):
    loads.insert_ignore(spark, data_dir(SF), store_dir=os.path.join(scratch_dir, "inserts"))
    folder = glob.glob(os.path.join(scratch_dir, "inserts", "**", "store"), recursive=True)[0]
    parts = store.current_parts(spark, os.path.dirname(folder), "store")
    assert sorted(parts) == ["batch=0", "batch=1"]
    sizes = [spark.read.parquet(f"{folder}/data/{path}").count() for path in parts.values()]
    assert sum(sizes) == loads.insert_ignore(spark, data_dir(SF), store_dir=scratch_dir).count()


def test_delimited_files_are_split_unless_values_hold_line_breaks(spark, scratch_dir):
    for name, value in (("plain", "Doe, 'J'"), ("broken", "two\nlines")):
        path = os.path.join(scratch_dir, f"{name}.csv")
        with open(path, "w") as file:
            file.write('USSCIDN,District\n' + "".join(f'{i},"{value}"\n' for i in range(50)))
        assert loads.has_broken_lines(spark, path) is (name == "broken")
        rows = loads.read_case_files(spark, {2020: path}).select("usscidn", "fiscal_year", "district").collect()
        assert sorted(rows, key=lambda r: int(r[0])) == [(str(i), 2020, value) for i in range(50)]
