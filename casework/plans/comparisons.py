"""Comparisons between states, between a state and the nation, and between first and latest published figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.functions import labels as L
from casework.functions.codes import code, safe_rate
from casework.functions.formatting import outcome_label, percent_of, thousands
from casework.operators import decode as D
from casework.operators import metrics as M
from casework.operators.dedupe import DELIVERY_ORDER
from casework.plans import base
from casework.plans.analysis import HISTORY_CATEGORIES, TOP_HISTORY_CATEGORY, history_category
from casework.plans.dashboard import (
    DEFAULT_STATE,
    GENDER_COMPARISON_SQL,
    OFFENSE_COMPARISON_SQL,
    RACE_COMPARISON_SQL,
    STATE_VS_NATIONAL_TREND_SQL,
)
from casework.plans.sqltext import CASE_ROWS_CTE, OFFICES_CTE, blank_sql, code_sql, offense_category_sql

# ---------------------------------------------------------------- label texts

NATION = "National Average"


def comparison_labels(
    spark: SparkSession, base_dir: str, state: str = DEFAULT_STATE, years=None, outcome: str = "supervised_release_rate"
) -> DataFrame:
    """Label text of every bar and point that compares one state with the nation, by race, sex, offence and year.

    A label has three lines: what is shown, whose figure it is, and the figure as text. Rates are rounded from the
    sums themselves, so an exact tie is rounded away from zero.
    """
    if outcome not in M.OUTCOMES:
        raise ValueError(f"unknown outcome {outcome!r}; one of {M.OUTCOMES}")
    rows = base.dashboard_rows(spark, base_dir)
    views = [
        ("race", "newrace_description", M.labelled("newrace_description"), 0),
        ("sex", "monsex_description", M.labelled("monsex_description"), 0),
        ("offense", "offense_category", None, 10),
        ("year", "fiscal_year", None, 0),
    ]
    compared = [
        M.state_vs_nation(rows, column, state, years, dim_expr=label, min_state_total=least).select(
            F.lit(view).alias("view"), F.col(column).cast("string").alias("item"), "group_name", *M.MEASURES
        )
        for view, column, label, least in views
    ]
    side = F.when(F.col("group_name") == "state", F.lit(state)).otherwise(F.lit(NATION))
    value = thousands(F.col(outcome)) if outcome in M.MEASURES else percent_of(M.RATES[outcome], "total_sentenced", 2)
    by_year = F.concat(F.lit("Group: "), side, F.lit("\nYear: "), "item", F.lit("\nValue: "), value)
    by_label = F.concat("item", F.lit("\n"), side, F.lit(f"\n{outcome_label(outcome)}: "), value)
    return reduce(DataFrame.unionByName, compared).select(
        "view", "item", "group_name", side.alias("side"),
        F.when(F.col("view") == "year", by_year).otherwise(by_label).alias("label"),
    )


def _labels_sql() -> str:
    views = [
        ("race", "newrace_description", RACE_COMPARISON_SQL),
        ("sex", "monsex_description", GENDER_COMPARISON_SQL),
        ("offense", "offense_category", OFFENSE_COMPARISON_SQL),
        ("year", "fiscal_year", STATE_VS_NATIONAL_TREND_SQL),
    ]
    rows = "\nUNION ALL ".join(
        f"SELECT '{view}' AS view, CAST({column} AS VARCHAR) AS item, group_name, supervised_release_flag AS k, "
        f"total_sentenced AS n FROM ({sql})"
        for view, column, sql in views
    )
    return f"""
WITH compared AS ({rows}),
v AS (SELECT *, CASE group_name WHEN 'state' THEN '{DEFAULT_STATE}' ELSE '{NATION}' END AS side,
             printf('%.2f', ((20000 * k + n) // (2 * n)) / 100.0) || '%' AS value FROM compared)
SELECT view, item, group_name, side,
       CASE WHEN view = 'year' THEN 'Group: ' || side || chr(10) || 'Year: ' || item || chr(10) || 'Value: ' || value
            ELSE item || chr(10) || side || chr(10) || 'Supervised Release Rate: ' || value END AS label
FROM v"""


COMPARISON_LABELS_SQL = _labels_sql()


# ---------------------------------------------------------------- rates adjusted for the mix of cases

def adjusted_state_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supervised-release cases of each state against those expected from its mix of cases.

    Cases are put into strata of fiscal year, offence category and criminal-history category. A state's expected
    number applies each stratum's national rate to the state's own cases. A ratio above 1 means more supervised
    release than the mix explains; the adjusted rate is that ratio times the national rate. The case rows are
    aggregated once; everything after that works on one row per state and stratum.
    """
    cases = D.decode_flags(D.decode_office(base.case_rows(spark, base_dir), base.offices(spark, base_dir)))
    stratum = ["fiscal_year", "offense_category", "history_category"]
    cells = cases.select(
        M.labelled("state_name").alias("state_name"), "fiscal_year",
        L.offense_category("offguide").alias("offense_category"),
        history_category(code("totchpts")).alias("history_category"),
        F.coalesce("supervised_release_flag", F.lit(0)).alias("flag"),
    ).groupBy("state_name", *stratum).agg(F.count(F.lit(1)).alias("n"), F.sum("flag").alias("k"))
    nation = Window.partitionBy(*stratum)
    expected = F.col("n") * F.sum("k").over(nation) / F.sum("n").over(nation)
    states = cells.withColumn("expected", expected).groupBy("state_name").agg(
        F.sum("n").alias("total_sentenced"), F.sum("k").alias("observed"), F.sum("expected").alias("expected")
    )
    everywhere = Window.partitionBy(F.lit(0))
    ratio = F.try_divide(F.col("observed").cast("double"), F.col("expected"))
    national_rate = F.sum("observed").over(everywhere) / F.sum("total_sentenced").over(everywhere)
    return states.select(
        "state_name", "total_sentenced", "observed", "expected",
        (F.col("observed") / F.col("total_sentenced")).alias("observed_rate"),
        ratio.alias("ratio"), (ratio * national_rate).alias("adjusted_rate"),
    )


def _flag_sql(column: str) -> str:
    return f"(CASE WHEN {code_sql(column)} IS NULL THEN NULL WHEN {code_sql(column)} = 1 THEN 1 ELSE 0 END)"


def _history_sql(points: str) -> str:
    bands = " ".join(f"WHEN {points} <= {upper} THEN '{name}'" for name, upper in HISTORY_CATEGORIES)
    return f"(CASE WHEN {points} IS NULL THEN NULL {bands} ELSE '{TOP_HISTORY_CATEGORY}' END)"


_STATE_SQL = f"CASE WHEN {blank_sql('o.state_name')} THEN '{L.UNKNOWN}' ELSE o.state_name END"
_OFFICE_JOIN = f"LEFT JOIN offices o ON {code_sql('c.district')} = o.number AND trim(c.pooffice) = o.office"

ADJUSTED_STATE_RATES_SQL = f"""WITH {CASE_ROWS_CTE}, {OFFICES_CTE},
d AS (SELECT {_STATE_SQL} AS state_name, c.fiscal_year, {offense_category_sql('c.offguide')} AS offense_category,
             {_history_sql(code_sql('c.totchpts'))} AS history_category, coalesce({_flag_sql('c.suprdum')}, 0) AS flag
      FROM case_rows c {_OFFICE_JOIN}),
r AS (SELECT *, avg(flag) OVER (PARTITION BY fiscal_year, offense_category, history_category) AS rate FROM d),
s AS (SELECT state_name, count(*) AS total_sentenced, CAST(sum(flag) AS BIGINT) AS observed, sum(rate) AS expected FROM r GROUP BY 1)
SELECT *, observed / total_sentenced AS observed_rate, CASE WHEN expected > 0 THEN observed / expected END AS ratio,
       CASE WHEN expected > 0 THEN observed / expected END * (SELECT avg(flag) FROM d) AS adjusted_rate FROM s"""


# ---------------------------------------------------------------- revisions of published figures

def figure_revisions(spark: SparkSession, base_dir: str, month: int = 7, day: int = 1) -> DataFrame:
    """Each state's yearly figures as first published next to those of today, with cases added and revised since.

    The first figures count what was delivered before the given day of the year after the fiscal year. One
    aggregation per case finds its last delivery before that day and its last delivery of all, so the deliveries
    are read and shuffled once, and a case delivered very often is reduced before the shuffle.
    """
    records = base.case_records(spark, base_dir).filter(F.col("usscidn").isNotNull())
    decoded = D.decode_flags(D.decode_office(records, base.offices(spark, base_dir)))
    delivery = F.struct(
        *DELIVERY_ORDER, M.labelled("state_name").alias("state_name"), F.col("supervised_release_flag").alias("flag")
    )
    published = F.make_date(F.col("fiscal_year") + 1, F.lit(month), F.lit(day)).cast("timestamp_ntz")
    cases = decoded.groupBy("usscidn", "fiscal_year").agg(
        F.max(F.when(F.col("delivered_at") < published, delivery)).alias("first"), F.max(delivery).alias("latest")
    )
    known = F.col("first").isNotNull()
    same = (F.col("first.state_name") == F.col("latest.state_name")) & F.col("first.flag").eqNullSafe(F.col("latest.flag"))
    measures = ["first_total", "latest_total", "n_added", "n_revised", "first_flags", "latest_flags"]

    def side(name: str, *values) -> F.Column:
        counts = [F.coalesce(v, F.lit(0)).cast("bigint").alias(m) for m, v in zip(measures, values, strict=True)]
        return F.struct(F.col(f"{name}.state_name").alias("state_name"), *counts)

    none, one = F.lit(0), F.lit(1)
    sides = F.array(
        side("first", one, none, none, none, F.col("first.flag"), none),
        side("latest", none, one, (~known).cast("int"), (known & ~same).cast("int"), none, F.col("latest.flag")),
    )
    figures = cases.select("fiscal_year", F.inline(sides)).filter(F.col("state_name").isNotNull())
    figures = figures.groupBy("state_name", "fiscal_year").agg(*[F.sum(m).alias(m) for m in measures])
    first, latest = (safe_rate(F.col(f"{s}_flags"), F.col(f"{s}_total")) for s in ("first", "latest"))
    return figures.select(
        "state_name", "fiscal_year", *measures[:4],
        first.alias("first_rate"), latest.alias("latest_rate"), (latest - first).alias("rate_change"),
    )


_LAST_DELIVERY = """QUALIFY row_number() OVER (PARTITION BY usscidn, fiscal_year
                           ORDER BY delivered_at DESC, source_file DESC, line_no DESC) = 1"""

FIGURE_REVISIONS_SQL = f"""WITH {OFFICES_CTE},
d AS (SELECT c.usscidn, c.fiscal_year, c.delivered_at, c.source_file, c.line_no, {_STATE_SQL} AS state_name,
             {_flag_sql('c.suprdum')} AS flag
      FROM case_records c {_OFFICE_JOIN} WHERE c.usscidn IS NOT NULL),
early AS (SELECT * FROM d WHERE delivered_at < make_date(fiscal_year + 1, 7, 1) {_LAST_DELIVERY}),
late AS (SELECT * FROM d {_LAST_DELIVERY}),
f AS (SELECT state_name, fiscal_year, count(*) AS n, sum(coalesce(flag, 0)) AS k FROM early GROUP BY 1, 2),
l AS (SELECT b.state_name, b.fiscal_year, count(*) AS n, sum(coalesce(b.flag, 0)) AS k,
             count(*) FILTER (a.usscidn IS NULL) AS n_added,
             count(*) FILTER (a.usscidn IS NOT NULL AND (a.state_name <> b.state_name OR a.flag IS DISTINCT FROM b.flag)) AS n_revised
      FROM late b LEFT JOIN early a ON a.usscidn = b.usscidn AND a.fiscal_year = b.fiscal_year GROUP BY 1, 2)
SELECT state_name, fiscal_year, coalesce(f.n, 0) AS first_total, coalesce(l.n, 0) AS latest_total,
       coalesce(n_added, 0) AS n_added, coalesce(n_revised, 0) AS n_revised,
       f.k / f.n AS first_rate, l.k / l.n AS latest_rate, l.k / l.n - f.k / f.n AS rate_change
FROM f FULL JOIN l USING (state_name, fiscal_year)"""
