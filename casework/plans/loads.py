"""Loading jobs: the case store, the supplement store, incremental appends and keyed inserts, yearly
commits with restart, rule-based selection and casting, column pruning and the source merge.

Stores are written under the shared store root (see `casework.sources.store`). Whole-store rebuilds are
new committed versions (atomic replace); incremental appends rewrite only the fiscal years a batch touches
and switch them at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.packing import with_packed_texts
from casework.operators import dedupe as U
from casework.operators import merge as G
from casework.operators import schema as R
from casework.operators.small import among, bounded_values
from casework.plans.history import EVENT_COLUMNS, EVENT_HISTORY_SQL, history_events
from casework.plans.sqltext import code_sql, dmy_sql
from casework.sources import store
from casework.sources.tables import CASE_CODE_COLUMNS, CASE_CONTENT_COLUMNS, csv_frames, read_table, table_path

DEFAULT_CUTOFF = "2020-01-01 00:00:00"
CONTENT = ", ".join(CASE_CONTENT_COLUMNS)


def case_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The case store's rows: distinct delivered content (not written)."""
    return U.distinct_content(read_table(spark, base_dir, "case_records"))


def load_case_extracts(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the delivered case rows as text, each distinct content row once, into a new store version.

    Explicit all-text schema, partitioned by fiscal year; rerunning writes an identical new version.
    """
    root = store.store_root(spark, store_dir)
    path = store.publish(case_store(spark, base_dir), root, "case_store", partition_by=["fiscal_year"])
    return spark.read.parquet(path).select(*CASE_CONTENT_COLUMNS)


LOAD_CASE_EXTRACTS_SQL = f"SELECT DISTINCT {CONTENT} FROM case_records"


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether a value of these delimited files may hold a line break: some line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_case_files(spark: SparkSession, files: Mapping[int, str]) -> DataFrame:
    """Case rows of delimited files, given by fiscal year, as text; a path is a file or a folder of files.

    Columns are matched by the name in each file's own header, whatever its case and their order. A column that a file
    lacks is NULL, and so is empty text; other columns are left out. Values may hold separators, quotes and line breaks. A file
    without line breaks inside values is split over tasks; only one with such values is read by a single task.
    """
    names = [c for c in CASE_CONTENT_COLUMNS if c != "fiscal_year"]
    rows = spark.createDataFrame([], ", ".join(f"{c} {'INT' if c == 'fiscal_year' else 'STRING'}" for c in CASE_CONTENT_COLUMNS))
    for year, path in sorted(files.items()):
        for frame in csv_frames(spark, path, multiLine=has_broken_lines(spark, path), escape='"'):
            given = {c.strip().lower(): F.nullif(frame[f"`{c}`"], F.lit("")) for c in frame.columns}
            values = [given.get(c, F.lit(None).cast("string")).alias(c) for c in names]
            rows = rows.unionByName(frame.select(F.lit(year).cast("int").alias("fiscal_year"), *values))
    return rows


def load_case_files(spark: SparkSession, files: Mapping[int, str], store_dir: str | None = None) -> DataFrame:
    """Load yearly delimited files into a new version of the case store, each distinct row once.

    Loading the same files again writes an equal version.
    """
    root = store.store_root(spark, store_dir)
    path = store.publish(U.distinct_content(read_case_files(spark, files)), root, "case_store_of_files", partition_by=["fiscal_year"])
    return spark.read.parquet(path).select(*CASE_CONTENT_COLUMNS)


SUPPLEMENT_COLUMNS = ["usscidn", "fiscal_year", "senspcap", "senttcap", "supermax", "supermin", "moncirc", "empty_note"]


def supplement_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct supplement rows without the columns that hold no value at all."""
    rows = read_table(spark, base_dir, "case_supplement").distinct()
    return R.prune_empty_columns(rows)


def load_case_supplement(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the supplement: distinct rows, empty columns dropped, written as a new store version."""
    root = store.store_root(spark, store_dir)
    path = store.publish(supplement_store(spark, base_dir), root, "supplement_store")
    out = spark.read.parquet(path)
    return out.select(*[c for c in SUPPLEMENT_COLUMNS if c in out.columns])


LOAD_CASE_SUPPLEMENT_SQL = (
    "SELECT DISTINCT usscidn, fiscal_year, senspcap, senttcap, supermax, supermin, moncirc FROM case_supplement"
)


def append_batch(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Append a batch to the case store below `root`, rewriting only the fiscal years the batch touches.

    The stored rows of those years are united with the batch and made distinct. All touched years switch at once,
    so readers and a stopped run see the store before the batch or after it.
    """
    new = U.distinct_content(batch)
    stored = store.read_parts(spark, root, "case_store")
    if stored is not None:
        stored = stored.where(among("fiscal_year", bounded_values(new, "fiscal_year")))
    store.replace_parts(U.append_distinct(stored, new), root, "case_store", "fiscal_year")


def append_distinct(
    spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF, store_dir: str | None = None
) -> DataFrame:
    """Store of the rows delivered before `cutoff`, then the batch delivered at or after it appended."""
    records = read_table(spark, base_dir, "case_records")
    root = store.run_dir(spark, store_dir, "append_distinct")
    before = records.filter(F.col("delivered_at") < F.to_timestamp_ntz(F.lit(cutoff)))
    after = records.filter(F.col("delivered_at") >= F.to_timestamp_ntz(F.lit(cutoff)))
    append_batch(spark, root, before)
    append_batch(spark, root, after)
    stored = store.read_parts(spark, root, "case_store")
    return (records.limit(0) if stored is None else stored).select(*CASE_CONTENT_COLUMNS)


APPEND_DISTINCT_SQL = LOAD_CASE_EXTRACTS_SQL

KEY_COLUMNS = ["usscidn", "fiscal_year", "source_file", "line_no", "delivered_at"]


def insert_ignore(
    spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF, store_dir: str | None = None
) -> DataFrame:
    """Insert the delivered rows in delivery order into a store keyed by usscidn (existing key wins).

    Two batches split at `cutoff` are inserted one after the other. A batch reads the stored keys only and adds its new rows
    as a part of its own; stored rows are never written again. Returns the identifying columns of the kept rows.
    """
    records = read_table(spark, base_dir, "case_records")
    root = store.run_dir(spark, store_dir, "insert_ignore")
    t = F.to_timestamp_ntz(F.lit(cutoff))
    for number, batch in enumerate([records.filter(F.col("delivered_at") < t), records.filter(F.col("delivered_at") >= t)]):
        new = U.rows_to_insert(store.read_parts(spark, root, "store"), batch)
        store.replace_parts(new.withColumn("batch", F.lit(number)), root, "store", "batch")
    stored = store.read_parts(spark, root, "store")
    return (records if stored is None else stored).select(*KEY_COLUMNS)


INSERT_IGNORE_SQL = f"""
SELECT {', '.join(KEY_COLUMNS)} FROM case_records WHERE usscidn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY usscidn ORDER BY delivered_at, source_file, line_no) = 1
UNION ALL SELECT {', '.join(KEY_COLUMNS)} FROM case_records WHERE usscidn IS NULL"""


def dedupe_keep_last(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keep the last-loaded row of each usscidn (NULL identifiers untouched); write the table back."""
    kept = U.dedupe_keep_last(read_table(spark, base_dir, "case_records"))
    path = store.publish(kept, store.store_root(spark, store_dir), "deduplicated_cases")
    return spark.read.parquet(path).select(*KEY_COLUMNS)


DEDUPE_KEEP_LAST_SQL = f"""
SELECT {', '.join(KEY_COLUMNS)} FROM case_records WHERE usscidn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY usscidn ORDER BY delivered_at DESC, source_file DESC, line_no DESC) = 1
UNION ALL SELECT {', '.join(KEY_COLUMNS)} FROM case_records WHERE usscidn IS NULL"""


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifiers in more than one delivered row, with distinct-row and year counts."""
    return U.duplicate_keys(read_table(spark, base_dir, "case_records"))


DUPLICATE_KEYS_SQL = f"""
WITH d AS (SELECT {CONTENT}, count(*) AS n FROM case_records WHERE usscidn IS NOT NULL GROUP BY ALL)
SELECT usscidn, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       CAST(count(DISTINCT fiscal_year) AS BIGINT) AS n_years
FROM d GROUP BY usscidn HAVING sum(n) > 1"""


# ---------------------------------------------------------------- yearly commits with restart

MARKER_SCHEMA = "fiscal_year INT, path STRING, covers STRING"


def delivered_by_year(records: DataFrame) -> dict[int, str]:
    """{fiscal_year: what was delivered for it}: the number of rows and a digest of their files and lines."""
    digest = F.sum(F.xxhash64("source_file", "line_no").cast("decimal(38,0)")).cast("string")
    covers = F.concat_ws(" ", F.count("*").cast("string"), digest)
    return dict(records.where("fiscal_year is not null").groupBy("fiscal_year").agg(covers).toLocalIterator())


def committed_years(spark: SparkSession, root: str) -> dict[int, tuple[str, str]]:
    """{fiscal_year: (data path, what it covers)} of the committed years of a yearly load."""
    years = [c for c in store.list_children(spark, f"{root}/commits") if c.startswith("fiscal_year=")]
    markers = [m for m in (store.current_version(spark, f"{root}/commits", year) for year in years) if m]
    rows = spark.read.schema(MARKER_SCHEMA).parquet(*markers).collect() if markers else []
    return {r["fiscal_year"]: (r["path"], r["covers"]) for r in rows}


def load_years(spark: SparkSession, records: DataFrame, root: str, stop_after: int | None = None) -> bool:
    """Load the case store one fiscal year at a time, ascending, skipping years committed with the same deliveries.

    The rows of all open years are split by year in one pass. Then each year is committed by a marker that names its folder
    and what it covers, so a half-written year is never visible, and a year that got more rows since is loaded again. A
    restart uses the split of the stopped run. Returns True when all years are committed, False when stopped after
    `stop_after` newly committed years.
    """
    delivered, done = delivered_by_year(records), committed_years(spark, root)
    todo = [year for year in sorted(delivered) if done.get(year, ("", ""))[1] != delivered[year]]
    if not todo:
        return True
    split = f"{root}/years/load={hashlib.sha256(repr(sorted(delivered.items())).encode()).hexdigest()[:16]}"
    whole = store.current_version(spark, split, "split")
    if whole is None:
        rows = U.distinct_content(records.where(F.col("fiscal_year").isin(todo)))
        whole = store.publish(rows, split, "split", partition_by=["fiscal_year"])
    for i, year in enumerate(todo):
        if stop_after is not None and i >= stop_after:
            return False
        marker = spark.createDataFrame([(year, f"{whole}/fiscal_year={year}", delivered[year])], MARKER_SCHEMA)
        store.publish(marker.coalesce(1), f"{root}/commits", f"fiscal_year={year}")
    return True


def read_yearly_store(spark: SparkSession, root: str) -> DataFrame | None:
    years = [
        spark.read.parquet(path).withColumn("fiscal_year", F.lit(year)).select(*CASE_CONTENT_COLUMNS)
        for year, (path, _) in sorted(committed_years(spark, root).items())
    ]
    return reduce(DataFrame.unionByName, years) if years else None


def yearly_load_with_restart(
    spark: SparkSession,
    base_dir: str,
    store_dir: str | None = None,
    load_root: str | None = None,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Yearly load with a commit per year; pass the `load_root` of a stopped run to resume it.

    Committed years are skipped unless rows were delivered for them since, and the rest are loaded, so the final store
    equals the one-pass load however often the job was stopped and rerun. `stop_after` stops after that many newly committed
    years (returns None); a new run goes to a fresh folder under the store root.
    """
    records = read_table(spark, base_dir, "case_records")
    root = load_root or store.job_dir(spark, store_dir, "yearly_load", table_path(base_dir, "case_records"))
    if not load_years(spark, records, root, stop_after=stop_after):
        return None
    return read_yearly_store(spark, root)


YEARLY_LOAD_WITH_RESTART_SQL = LOAD_CASE_EXTRACTS_SQL


# ---------------------------------------------------------------- selection, casting, pruning

def select_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered row with only the case columns named by the selection rule."""
    return R.select_by_rule(read_table(spark, base_dir, "case_records"))


SELECT_BY_RULE_SQL = "SELECT " + ", ".join(
    R.selected_columns(["usscidn", "source_file", "line_no", "delivered_at", "fiscal_year", *CASE_CODE_COLUMNS])
) + " FROM case_records"


def cast_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """The case store with dates parsed and numeric codes cast to DOUBLE by name rules."""
    return R.cast_by_rule(case_store(spark, base_dir))


def _cast_sql() -> str:
    exprs = []
    for c in CASE_CONTENT_COLUMNS:
        kind = R.cast_kind(c)
        if kind == "date":
            exprs.append(f"{dmy_sql(c)} AS {c}")
        elif kind == "double":
            exprs.append(f"CAST({code_sql(c)} AS DOUBLE) AS {c}")
        else:
            exprs.append(c)
    return f"SELECT {', '.join(exprs)} FROM (SELECT DISTINCT {CONTENT} FROM case_records)"


CAST_BY_RULE_SQL = _cast_sql()

PRUNE_YEARS = (2014, 2015)


def prune_empty_columns(
    spark: SparkSession, base_dir: str, years: Sequence[int] = PRUNE_YEARS, store_dir: str | None = None
) -> DataFrame:
    """Non-NULL counts of every store column over `years`; the pruned table is written as well."""
    restricted = case_store(spark, base_dir).filter(F.col("fiscal_year").isin(list(years)) if years else F.lit(False))
    counts = R.non_null_counts(restricted, CASE_CONTENT_COLUMNS).persist()
    pruned = R.prune_empty_columns(restricted, counts)
    root = store.store_root(spark, store_dir)
    store.publish(pruned, root, "pruned_case_store")
    return counts


PRUNE_EMPTY_COLUMNS_SQL = "WITH s AS (SELECT DISTINCT * FROM (SELECT " + CONTENT + " FROM case_records) WHERE fiscal_year IN (2014, 2015))\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null, count({c}) > 0 AS kept FROM s"
    for c in CASE_CONTENT_COLUMNS
)


# ---------------------------------------------------------------- merges

MERGE_OUTPUT = ["usscidn", "fiscal_year", "supermax", "supermin", "senspcap", "senttcap", "moncirc", "supermax_supp", "supermin_supp"]


def merged_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    supplement = supplement_store(spark, base_dir)
    apart = [*G.KEYS, *G.SUPPLEMENT_COLUMNS]
    return with_packed_texts(case_store(spark, base_dir), lambda cases: G.merge_supplement(cases, supplement), apart)


def merge_sources(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """2014-2017 cases joined to their supplement rows, later years stacked without; written."""
    path = store.publish(merged_sources(spark, base_dir), store.store_root(spark, store_dir), "merged_cases",
                         partition_by=["fiscal_year"])
    return spark.read.parquet(path).select(*MERGE_OUTPUT)


MERGE_SOURCES_SQL = f"""
WITH c AS (SELECT DISTINCT {CONTENT} FROM case_records),
s AS (SELECT DISTINCT usscidn, fiscal_year, senspcap, senttcap, moncirc, supermax AS supermax_supp, supermin AS supermin_supp
      FROM case_supplement)
SELECT c.usscidn, c.fiscal_year, c.supermax, c.supermin, s.senspcap, s.senttcap, s.moncirc, s.supermax_supp, s.supermin_supp
FROM c LEFT JOIN s ON c.usscidn = s.usscidn AND c.fiscal_year = s.fiscal_year AND c.fiscal_year BETWEEN 2014 AND 2017"""

SUFFIX_OUTPUT = ["usscidn", "fiscal_year"] + [f"{c}_crim_hist" for c in EVENT_COLUMNS[2:]]


def cases_with_events(spark: SparkSession, base_dir: str, cases: DataFrame) -> DataFrame:
    """Each case row once with the list of its events, for `merge.fan_out`."""
    events = history_events(spark, base_dir)
    return with_packed_texts(cases, lambda rows: G.with_events(rows, events), apart=G.KEYS)


def suffix_join(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Case store rows fanned out over their events, event columns suffixed; written."""
    rows = cases_with_events(spark, base_dir, case_store(spark, base_dir))
    path = store.publish(rows, store.store_root(spark, store_dir), "cases_with_history", partition_by=["fiscal_year"], finish=G.fan_out)
    return spark.read.parquet(path).select(*SUFFIX_OUTPUT)


SUFFIX_JOIN_SQL = f"""
WITH c AS (SELECT DISTINCT {CONTENT} FROM case_records), ev AS ({EVENT_HISTORY_SQL})
SELECT c.usscidn, c.fiscal_year, coalesce(ev.total_eventnum, 1) AS total_eventnum_crim_hist,
       coalesce(ev.eventnum, 1) AS eventnum_crim_hist, ev.chpts AS chpts_crim_hist, ev.choff1 AS choff1_crim_hist,
       ev.chfed AS chfed_crim_hist, ev.chage AS chage_crim_hist, ev.chsndt AS chsndt_crim_hist
FROM c LEFT JOIN ev ON c.usscidn = ev.usscidn AND c.fiscal_year = ev.fiscal_year"""


def merge_case_sources(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Whole merge job: supplement merge, fan-out over events, casts by rule; written as the merged table."""
    merged = cases_with_events(spark, base_dir, merged_sources(spark, base_dir))
    path = store.publish(merged, store.store_root(spark, store_dir), "merged_case_table", partition_by=["fiscal_year"],
                         finish=lambda rows: R.cast_by_rule(G.fan_out(rows)))
    return spark.read.parquet(path)
