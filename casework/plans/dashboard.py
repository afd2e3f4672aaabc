"""Dashboard jobs: the cube, its extract and every figure the dashboard pages show.

Each job takes (spark, base_dir, ...) where base_dir holds the input tables, and returns a DataFrame.
They all read the dashboard rows (the flat extract of the cube), apply a FilterSpec and aggregate. The
`*_SQL` constants state the same results in SQL over the input tables, for checking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.functions.labels import MISSING, UNKNOWN
from casework.operators import metrics as M
from casework.operators.cube import CUBE_DIMENSIONS
from casework.plans import base
from casework.plans.sqltext import DASHBOARD_WITH, RATES_SQL, SUMS_SQL, outcome_sql
from casework.sources import store

DEFAULT_STATE = "Texas"


# ---------------------------------------------------------------- cube and extract

def case_cube(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build the cube from the decoded case rows and write it as a new committed table version.

    The rebuild replaces the cube atomically: readers switch to the new version when its commit marker
    appears. Returns the written cube.
    """
    root = store.store_root(spark, store_dir)
    path = store.publish(base.cube(spark, base_dir), root, "case_cube", partition_by=["fiscal_year"])
    return spark.read.parquet(path).select(*CUBE_DIMENSIONS, "supervised_release_flag", "probation_sentence_flag", "total_count")


CASE_CUBE_SQL = DASHBOARD_WITH + " SELECT * FROM cube"


def dashboard_extract(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The flat extract the dashboard reads, also written as one delimited file with a header row."""
    rows = base.dashboard_rows(spark, base_dir)
    root = store.store_root(spark, store_dir)
    rows.write.mode("errorifexists").option("header", True).csv(f"{root}/dashboard_extract/{store.new_version()}")
    return rows


DASHBOARD_EXTRACT_SQL = DASHBOARD_WITH + " SELECT * FROM dash"


def filter_cases(spark: SparkSession, base_dir: str, spec: M.FilterSpec | None = None) -> DataFrame:
    """Dashboard rows passing the filter spec, unchanged."""
    return M.apply_filter(base.dashboard_rows(spark, base_dir), spec or M.FilterSpec())


FILTER_CASES_SQL = DASHBOARD_WITH + " SELECT * FROM dash WHERE age IS NOT NULL AND fiscal_year IS NOT NULL"


# Controls and the dashboard column each one lists.
DOMAIN_CONTROLS = [
    ("race", "newrace_description"),
    ("education", "neweduc_description"),
    ("sex", "monsex_description"),
    ("offense", "offense_category"),
    ("sentence_type", "sentence_type_description"),
    ("state", "state_name"),
]


def filter_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Choices of the dashboard controls: (control, value, sort_order).

    age/year limits come from one aggregation; the label lists from one distinct over (control, value),
    ranked within each control (the ranking sees only the distinct labels, a small set).
    """
    rows = base.dashboard_rows(spark, base_dir)
    limits = rows.agg(
        F.min("age").alias("age_min"), F.max("age").alias("age_max"),
        F.min("fiscal_year").alias("year_min"), F.max("fiscal_year").alias("year_max"),
    )
    limit_rows = limits.select(
        F.inline(F.array(*[
            F.struct(F.lit(n).alias("control"), F.col(n).cast("string").alias("value"), F.lit(1).alias("sort_order"))
            for n in ["age_min", "age_max", "year_min", "year_max"]
        ]))
    ).filter(F.col("value").isNotNull())
    pairs = rows.select(
        F.inline(F.array(
            *[F.struct(F.lit(ctl).alias("control"), F.col(c).cast("string").alias("value")) for ctl, c in DOMAIN_CONTROLS],
            F.struct(F.lit("fiscal_year").alias("control"), F.col("fiscal_year").cast("string").alias("value")),
        ))
    ).filter(F.col("value").isNotNull()).distinct()
    # binary text order for labels; latest year first for years
    order_key = F.when(F.col("control") == "fiscal_year", -F.col("value").cast("int")).otherwise(F.lit(0))
    w = Window.partitionBy("control").orderBy(order_key, F.col("value").cast("binary"))
    ranked = pairs.select("control", "value", F.row_number().over(w).cast("int").alias("sort_order"))
    return limit_rows.unionByName(ranked)


FILTER_DOMAINS_SQL = DASHBOARD_WITH + """,
lim AS (SELECT min(age) AS age_min, max(age) AS age_max, min(fiscal_year) AS year_min, max(fiscal_year) AS year_max FROM dash),
pairs AS (
  SELECT DISTINCT control, value FROM (
    SELECT 'race' AS control, newrace_description AS value FROM dash
    UNION ALL SELECT 'education', neweduc_description FROM dash
    UNION ALL SELECT 'sex', monsex_description FROM dash
    UNION ALL SELECT 'offense', offense_category FROM dash
    UNION ALL SELECT 'sentence_type', sentence_type_description FROM dash
    UNION ALL SELECT 'state', state_name FROM dash
  ) WHERE value IS NOT NULL
)
SELECT 'age_min' AS control, CAST(age_min AS VARCHAR) AS value, 1 AS sort_order FROM lim WHERE age_min IS NOT NULL
UNION ALL SELECT 'age_max', CAST(age_max AS VARCHAR), 1 FROM lim WHERE age_max IS NOT NULL
UNION ALL SELECT 'year_min', CAST(year_min AS VARCHAR), 1 FROM lim WHERE year_min IS NOT NULL
UNION ALL SELECT 'year_max', CAST(year_max AS VARCHAR), 1 FROM lim WHERE year_max IS NOT NULL
UNION ALL SELECT 'fiscal_year', CAST(fiscal_year AS VARCHAR),
       CAST(row_number() OVER (ORDER BY fiscal_year DESC) AS INTEGER)
       FROM (SELECT DISTINCT fiscal_year FROM dash WHERE fiscal_year IS NOT NULL)
UNION ALL SELECT control, value,
       CAST(row_number() OVER (PARTITION BY control ORDER BY CAST(value AS BLOB)) AS INTEGER) FROM pairs
"""


# ---------------------------------------------------------------- per place

def metric_by_geo(
    spark: SparkSession,
    base_dir: str,
    spec: M.FilterSpec | None = None,
    geo: str = "state_name",
    outcome: str = "supervised_release_rate",
) -> DataFrame:
    """One outcome per place over the filtered dashboard rows: (geo_value, value)."""
    return M.metric_by(base.dashboard_rows(spark, base_dir), geo, outcome, spec or M.FilterSpec())


METRIC_BY_GEO_SQL = DASHBOARD_WITH + f"""
SELECT geo_value, {outcome_sql('supervised_release_rate')} AS value FROM (
  SELECT state_name AS geo_value, {SUMS_SQL} FROM dash
  WHERE age IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY 1)
"""


def display_table(
    spark: SparkSession,
    base_dir: str,
    spec: M.FilterSpec | None = None,
    geo: str = "state_name",
    outcome: str = "supervised_release_rate",
) -> DataFrame:
    """Summary table per place: three sums, two rates, row_order by the outcome (largest first).

    The ordering window runs over the per-place result, whose size is bounded by the number of places.
    """
    rows = M.apply_filter(base.dashboard_rows(spark, base_dir), spec or M.FilterSpec())
    agg = M.summarize(rows, [M.labelled(geo, MISSING).alias("geo_value")])
    w = Window.orderBy(M.outcome_value(outcome).desc_nulls_last(), F.col("geo_value").asc())
    return agg.select(
        "geo_value", *M.MEASURES, "supervised_release_rate", "probation_rate",
        F.row_number().over(w).cast("int").alias("row_order"),
    )


DISPLAY_TABLE_SQL = DASHBOARD_WITH + f""",
agg AS (
  SELECT CASE WHEN state_name IS NULL OR trim(state_name) = '' THEN '{MISSING}' ELSE state_name END AS geo_value,
         {SUMS_SQL}
  FROM dash WHERE age IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY 1)
SELECT geo_value, probation_sentence_flag, supervised_release_flag, total_sentenced,
       {outcome_sql('supervised_release_rate')} AS supervised_release_rate,
       {outcome_sql('probation_rate')} AS probation_rate,
       CAST(row_number() OVER (ORDER BY {outcome_sql('supervised_release_rate')} DESC NULLS LAST, geo_value) AS INTEGER) AS row_order
FROM agg
"""


def district_breakdown(
    spark: SparkSession,
    base_dir: str,
    state: str = DEFAULT_STATE,
    years: tuple[int, int] | None = None,
    age: tuple[int, int] | None = None,
) -> DataFrame:
    """One state's sums and rates by judicial district."""
    spec = M.FilterSpec(age=age, fiscal_year=years, state=state)
    rows = M.apply_filter(base.dashboard_rows(spark, base_dir), spec)
    return M.summarize(rows, ["state_district"]).select(
        "state_district", *M.MEASURES, "probation_rate", "supervised_release_rate"
    )


DISTRICT_BREAKDOWN_SQL = DASHBOARD_WITH + f"""
SELECT state_district, probation_sentence_flag, supervised_release_flag, total_sentenced, {RATES_SQL} FROM (
  SELECT state_district, {SUMS_SQL} FROM dash
  WHERE state_name = '{DEFAULT_STATE}' AND age IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY 1)
"""


# ---------------------------------------------------------------- state against the nation

def _comparison(spark, base_dir, dim, state, years, outcome, unknown: bool, min_state_total=0, rank="state"):
    rows = base.dashboard_rows(spark, base_dir)
    dim_expr = M.labelled(dim, UNKNOWN) if unknown else None
    compared = M.state_vs_nation(rows, dim, state, years, dim_expr=dim_expr, min_state_total=min_state_total)
    ranked = M.rank_by_state_side(compared, dim, outcome) if rank == "state" else M.rank_by_mean(compared, dim, outcome)
    return ranked.withColumn("sort_key", F.col("sort_key").cast("int"))


def race_comparison(
    spark: SparkSession, base_dir: str, state: str = DEFAULT_STATE, years=None, outcome: str = "supervised_release_rate"
) -> DataFrame:
    """State and national sums/rates by race group; sort_key from the state side's outcome."""
    return _comparison(spark, base_dir, "newrace_description", state, years, outcome, unknown=True)


def gender_comparison(
    spark: SparkSession, base_dir: str, state: str = DEFAULT_STATE, years=None, outcome: str = "supervised_release_rate"
) -> DataFrame:
    """State and national sums/rates by sex; sort_key from the state side's outcome."""
    return _comparison(spark, base_dir, "monsex_description", state, years, outcome, unknown=True)


def offense_comparison(
    spark: SparkSession, base_dir: str, state: str = DEFAULT_STATE, years=None, outcome: str = "supervised_release_rate",
    min_state_total: int = 10,
) -> DataFrame:
    """State and national sums/rates by offence category, state categories below `min_state_total`
    sentenced hidden; sort_key by the mean outcome of each category's rows."""
    return _comparison(spark, base_dir, "offense_category", state, years, outcome, unknown=False,
                       min_state_total=min_state_total, rank="mean")


def _comparison_sql(dim: str, unknown: bool, min_state: int, rank: str) -> str:
    key = f"CASE WHEN {dim} IS NULL OR trim({dim}) = '' THEN '{UNKNOWN}' ELSE {dim} END" if unknown else dim
    ranking = (
        f"""ranks AS (SELECT {dim} AS lbl, row_number() OVER (ORDER BY {outcome_sql('supervised_release_rate')} NULLS LAST, {dim}) AS sort_key
                      FROM sides WHERE group_name = 'state')"""
        if rank == "state" else
        f"""ranks AS (SELECT lbl, row_number() OVER (ORDER BY m NULLS LAST, lbl) AS sort_key FROM
                      (SELECT {dim} AS lbl, avg({outcome_sql('supervised_release_rate')}) AS m FROM sides GROUP BY 1))"""
    )
    return DASHBOARD_WITH + f""",
k AS (SELECT {key} AS {dim}, * EXCLUDE ({dim}) FROM dash),
sides AS (
  SELECT 'national' AS group_name, {dim}, {SUMS_SQL} FROM k GROUP BY {dim}
  UNION ALL
  SELECT * FROM (SELECT 'state' AS group_name, {dim}, {SUMS_SQL} FROM k WHERE state_name = '{DEFAULT_STATE}' GROUP BY {dim})
  WHERE total_sentenced >= {min_state}
),
{ranking}
SELECT group_name, s.{dim}, probation_sentence_flag, supervised_release_flag, total_sentenced, {RATES_SQL},
       CAST(r.sort_key AS INTEGER) AS sort_key
FROM sides s LEFT JOIN ranks r ON s.{dim} IS NOT DISTINCT FROM r.lbl
"""


RACE_COMPARISON_SQL = _comparison_sql("newrace_description", True, 0, "state")
GENDER_COMPARISON_SQL = _comparison_sql("monsex_description", True, 0, "state")
OFFENSE_COMPARISON_SQL = _comparison_sql("offense_category", False, 10, "mean")


def state_vs_national_trend(spark: SparkSession, base_dir: str, state: str = DEFAULT_STATE, years=None) -> DataFrame:
    """Yearly sums and rates for one state next to the nation."""
    compared = M.state_vs_nation(base.dashboard_rows(spark, base_dir), "fiscal_year", state, years)
    return compared.select("fiscal_year", "group_name", *M.MEASURES, "probation_rate", "supervised_release_rate")


STATE_VS_NATIONAL_TREND_SQL = DASHBOARD_WITH + f""",
sides AS (
  SELECT fiscal_year, 'national' AS group_name, {SUMS_SQL} FROM dash GROUP BY 1
  UNION ALL
  SELECT fiscal_year, 'state', {SUMS_SQL} FROM dash WHERE state_name = '{DEFAULT_STATE}' GROUP BY 1)
SELECT fiscal_year, group_name, probation_sentence_flag, supervised_release_flag, total_sentenced, {RATES_SQL} FROM sides
"""

RATE_LABELS = {"probation_rate": "Probation Sentence Rate", "supervised_release_rate": "Supervised Release Rate"}


def _long_rates(agg: DataFrame, *keep: str) -> DataFrame:
    """Two rows per input row: (outcome label, rate value), keeping the `keep` columns."""
    return agg.select(
        *keep,
        F.inline(F.array(*[
            F.struct(F.lit(lbl).alias("outcome"), F.col(rate).alias("value")) for rate, lbl in RATE_LABELS.items()
        ])),
    )


def national_trend(spark: SparkSession, base_dir: str, years=None) -> DataFrame:
    """National yearly rates in long form: (fiscal_year, outcome, value)."""
    rows = base.dashboard_rows(spark, base_dir)
    if years is not None:
        lo, hi = M.closed_range(years)
        rows = rows.filter(F.col("fiscal_year").between(lo, hi))
    return _long_rates(M.summarize(rows, ["fiscal_year"]), "fiscal_year")


NATIONAL_TREND_SQL = DASHBOARD_WITH + f""",
agg AS (SELECT fiscal_year, {SUMS_SQL} FROM dash GROUP BY 1)
SELECT fiscal_year, 'Probation Sentence Rate' AS outcome, {outcome_sql('probation_rate')} AS value FROM agg
UNION ALL SELECT fiscal_year, 'Supervised Release Rate', {outcome_sql('supervised_release_rate')} FROM agg
"""


def national_offense_bars(spark: SparkSession, base_dir: str, years=None) -> DataFrame:
    """National rates by offence category, long form, ranked by the larger of the two rates."""
    rows = base.dashboard_rows(spark, base_dir)
    if years is not None:
        lo, hi = M.closed_range(years)
        rows = rows.filter(F.col("fiscal_year").between(lo, hi))
    agg = M.summarize(rows, ["offense_category"])
    agg = agg.withColumn(
        "max_rate",
        F.when(F.col("probation_rate").isNull() | F.col("supervised_release_rate").isNull(), F.lit(None).cast("double"))
        .otherwise(F.greatest("probation_rate", "supervised_release_rate")),
    )
    w = Window.orderBy(F.col("max_rate").asc_nulls_last(), F.col("offense_category").asc())
    agg = agg.withColumn("sort_key", F.row_number().over(w).cast("int"))
    return _long_rates(agg, "offense_category", "max_rate", "sort_key").select(
        "offense_category", "outcome", "value", "max_rate", "sort_key"
    )


NATIONAL_OFFENSE_BARS_SQL = DASHBOARD_WITH + f""",
agg AS (SELECT offense_category, {SUMS_SQL} FROM dash GROUP BY 1),
r AS (SELECT offense_category, {RATES_SQL} FROM agg),
m AS (SELECT *, CASE WHEN probation_rate IS NULL OR supervised_release_rate IS NULL THEN NULL
                     ELSE greatest(probation_rate, supervised_release_rate) END AS max_rate FROM r),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY max_rate NULLS LAST, offense_category) AS INTEGER) AS sort_key FROM m)
SELECT offense_category, 'Probation Sentence Rate' AS outcome, probation_rate AS value, max_rate, sort_key FROM k
UNION ALL SELECT offense_category, 'Supervised Release Rate', supervised_release_rate, max_rate, sort_key FROM k
"""


# ---------------------------------------------------------------- custom page

def custom_aggregate(
    spark: SparkSession,
    base_dir: str,
    spec: M.FilterSpec | None = None,
    group: str = "offense_category",
    facets: Sequence[str] = (),
) -> DataFrame:
    """Group by one dimension and up to two facets (values as text); three sums and both rates."""
    facets = list(facets)
    if len(facets) > 2 or group in facets or len(set(facets)) != len(facets):
        raise ValueError("at most two facets, distinct from the group and from each other")
    for c in [group, *facets]:
        if c not in M.GROUPABLE:
            raise ValueError(f"{c!r} is not groupable; one of {M.GROUPABLE}")
    rows = M.apply_filter(base.dashboard_rows(spark, base_dir), spec or M.FilterSpec())
    keys = [F.col(group).cast("string").alias("group_value")]
    for i in (1, 2):
        f = facets[i - 1] if len(facets) >= i else None
        keys.append((F.col(f).cast("string") if f else F.lit(None).cast("string")).alias(f"facet{i}_value"))
    agg = M.summarize(rows, keys)
    return agg.select("group_value", "facet1_value", "facet2_value", *M.MEASURES, "probation_rate", "supervised_release_rate")


CUSTOM_AGGREGATE_SQL = DASHBOARD_WITH + f"""
SELECT group_value, facet1_value, facet2_value, probation_sentence_flag, supervised_release_flag, total_sentenced, {RATES_SQL}
FROM (SELECT offense_category AS group_value, CAST(NULL AS VARCHAR) AS facet1_value, CAST(NULL AS VARCHAR) AS facet2_value,
             {SUMS_SQL}
      FROM dash WHERE age IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY 1, 2, 3)
"""


def box_stats(
    spark: SparkSession,
    base_dir: str,
    spec: M.FilterSpec | None = None,
    group: str = "offense_category",
    outcome: str = "supervised_release_rate",
) -> DataFrame:
    """Five-number summary of the outcome over (group, state, year) cells within each group.

    Quartiles use exact linear interpolation (`percentile`); the fences need the quartiles, so the cell
    values are aggregated twice: cells -> quartiles per group -> join back -> whiskers and outliers.
    Cells are bounded by groups x states x years.
    """
    if group not in M.GROUPABLE:
        raise ValueError(f"{group!r} is not groupable")
    rows = M.apply_filter(base.dashboard_rows(spark, base_dir), spec or M.FilterSpec())
    cells = rows.groupBy(F.col(group).cast("string").alias("group_value"), "state_name", "fiscal_year").agg(*M.measure_sums())
    cells = cells.select("group_value", M.outcome_value(outcome).alias("v")).filter(F.col("v").isNotNull())
    q = cells.groupBy("group_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cells"),
        F.percentile("v", [0.25, 0.5, 0.75]).alias("_q"),
    ).select("group_value", "n_cells", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    qk = q.withColumnRenamed("group_value", "_g")
    joined = cells.join(qk, F.col("group_value").eqNullSafe(F.col("_g"))).drop("_g")
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    return joined.groupBy("group_value", "n_cells", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
        F.count(F.when((F.col("v") < lo) | (F.col("v") > hi), F.lit(1))).cast("bigint").alias("n_outliers"),
    )


BOX_STATS_SQL = DASHBOARD_WITH + f""",
cells AS (
  SELECT group_value, v FROM (
    SELECT offense_category AS group_value, state_name, fiscal_year,
           CASE WHEN sum(total_sentenced) = 0 THEN NULL ELSE sum(supervised_release_flag) / sum(total_sentenced) END AS v
    FROM dash WHERE age IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY 1, 2, 3) WHERE v IS NOT NULL),
q AS (SELECT group_value, CAST(count(*) AS BIGINT) AS n_cells, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM cells GROUP BY 1)
SELECT q.group_value, n_cells, q1, median, q3,
       min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS lower_whisker,
       max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS upper_whisker,
       CAST(count(CASE WHEN v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1) THEN 1 END) AS BIGINT) AS n_outliers
FROM cells c JOIN q ON c.group_value IS NOT DISTINCT FROM q.group_value
GROUP BY q.group_value, n_cells, q1, median, q3
"""


# ---------------------------------------------------------------- labels and other views

LABEL_MISSING_COLUMNS = ["state_name", "state_district", "po_office", "newrace_description", "monsex_description"]


def label_missing(
    spark: SparkSession, base_dir: str, columns: Sequence[str] = LABEL_MISSING_COLUMNS, label: str = UNKNOWN
) -> DataFrame:
    """Dashboard rows with NULL or blank values of `columns` replaced by `label`."""
    rows = base.dashboard_rows(spark, base_dir)
    return rows.withColumns({c: M.labelled(c, label) for c in columns})


LABEL_MISSING_SQL = DASHBOARD_WITH + f"""
SELECT age, state_name, state_district, po_office, fiscal_year, offguide_description, neweduc_description,
       CASE WHEN newrace_description IS NULL OR trim(newrace_description) = '' THEN '{UNKNOWN}' ELSE newrace_description END AS newrace_description,
       CASE WHEN monsex_description IS NULL OR trim(monsex_description) = '' THEN '{UNKNOWN}' ELSE monsex_description END AS monsex_description,
       sentence_type_description, offense_category, supervised_release_flag, probation_sentence_flag, total_sentenced
FROM dash
"""


def year_over_year_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state and year: total and supervised-release rate next to the previous year's, with the change.

    The previous year is found by an equi-join on (state, year - 1) of the per-state-year aggregate, so
    a missing year gives NULL (a lag over rows would pick an older year instead).
    """
    agg = M.summarize(base.dashboard_rows(spark, base_dir), ["state_name", "fiscal_year"]).select(
        "state_name", "fiscal_year", "total_sentenced", "supervised_release_rate"
    )
    prev = agg.select(
        F.col("state_name").alias("_s"),
        (F.col("fiscal_year") + 1).alias("_y"),
        F.col("total_sentenced").alias("prev_total_sentenced"),
        F.col("supervised_release_rate").alias("prev_supervised_release_rate"),
    )
    out = agg.join(prev, F.col("state_name").eqNullSafe(F.col("_s")) & (F.col("fiscal_year") == F.col("_y")), "left")
    return out.select(
        "state_name", "fiscal_year", "total_sentenced", "supervised_release_rate", "prev_total_sentenced",
        "prev_supervised_release_rate",
        (F.col("supervised_release_rate") - F.col("prev_supervised_release_rate")).alias("rate_change"),
    )


YEAR_OVER_YEAR_CHANGE_SQL = DASHBOARD_WITH + f""",
agg AS (SELECT state_name, fiscal_year, CAST(sum(total_sentenced) AS BIGINT) AS total_sentenced,
               CASE WHEN sum(total_sentenced) = 0 THEN NULL ELSE sum(supervised_release_flag) / sum(total_sentenced) END AS supervised_release_rate
        FROM dash GROUP BY 1, 2)
SELECT a.state_name, a.fiscal_year, a.total_sentenced, a.supervised_release_rate,
       p.total_sentenced AS prev_total_sentenced, p.supervised_release_rate AS prev_supervised_release_rate,
       a.supervised_release_rate - p.supervised_release_rate AS rate_change
FROM agg a LEFT JOIN agg p ON a.state_name IS NOT DISTINCT FROM p.state_name AND p.fiscal_year = a.fiscal_year - 1
"""


def office_share_within_state(spark: SparkSession, base_dir: str, years=None) -> DataFrame:
    """Offices ranked within their state by sentenced cases, with each office's share of the state."""
    rows = base.dashboard_rows(spark, base_dir)
    if years is not None:
        lo, hi = M.closed_range(years)
        rows = rows.filter(F.col("fiscal_year").between(lo, hi))
    agg = rows.groupBy("state_name", "po_office").agg(F.sum("total_sentenced").cast("bigint").alias("total_sentenced"))
    by_state = Window.partitionBy("state_name")
    ranked = Window.partitionBy("state_name").orderBy(F.col("total_sentenced").desc(), F.col("po_office").asc())
    return agg.select(
        "state_name", "po_office", "total_sentenced",
        M.safe_rate(F.col("total_sentenced"), F.sum("total_sentenced").over(by_state)).alias("share_of_state"),
        F.row_number().over(ranked).cast("int").alias("office_rank"),
    )


OFFICE_SHARE_WITHIN_STATE_SQL = DASHBOARD_WITH + """,
agg AS (SELECT state_name, po_office, CAST(sum(total_sentenced) AS BIGINT) AS total_sentenced FROM dash GROUP BY 1, 2)
SELECT state_name, po_office, total_sentenced,
       total_sentenced / sum(total_sentenced) OVER (PARTITION BY state_name) AS share_of_state,
       CAST(row_number() OVER (PARTITION BY state_name ORDER BY total_sentenced DESC, po_office) AS INTEGER) AS office_rank
FROM agg
"""
