"""Filters, sums and rates over dashboard rows.

Dashboard rows carry three measures (two flag sums and total_sentenced). Every dashboard figure is a sum
of them or a rate of two sums; rates are NULL when the denominator is 0. All aggregations here are hash
aggregations with partial (map-side) aggregation; comparisons of one state with the nation read the rows
once and aggregate both sides in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions.codes import blank_to_null, safe_rate
from casework.functions.labels import UNKNOWN

MEASURES = ["probation_sentence_flag", "supervised_release_flag", "total_sentenced"]
RATES = {
    "supervised_release_rate": "supervised_release_flag",
    "probation_rate": "probation_sentence_flag",
}
OUTCOMES = MEASURES + list(RATES)
GEOS = ["state_name", "state_district", "po_office"]
GROUPABLE = GEOS + [
    "newrace_description",
    "neweduc_description",
    "monsex_description",
    "offense_category",
    "fiscal_year",
]

# Multi-select controls of the dashboard and the label column each one filters.
LIST_FILTERS = {
    "race": "newrace_description",
    "education": "neweduc_description",
    "sex": "monsex_description",
    "offense": "offense_category",
    "sentence_type": "sentence_type_description",
}
ALL = "All"


def closed_range(value) -> tuple[int, int] | None:
    """(lo, hi) from a closed range or a single year; None stays None (no restriction)."""
    if value is None:
        return None
    if isinstance(value, int):
        return (value, value)
    lo, hi = value
    return (int(lo), int(hi))


@dataclass(frozen=True)
class FilterSpec:
    """The dashboard's filter controls.

    age, fiscal_year: closed ranges (a single year means [y, y]); None means the data's full range, which
    still rejects rows whose value is NULL. List fields: None or a list containing 'All' apply no filter,
    an empty list passes nothing, otherwise the row's label must be in the list (a NULL label never is).
    state: optional exact state_name.
    """

    age: tuple[int, int] | None = None
    fiscal_year: tuple[int, int] | int | None = None
    race: Sequence[str] | None = (ALL,)
    education: Sequence[str] | None = (ALL,)
    sex: Sequence[str] | None = (ALL,)
    offense: Sequence[str] | None = (ALL,)
    sentence_type: Sequence[str] | None = (ALL,)
    state: str | None = None

    def predicate(self) -> Column:
        cond = _range_predicate("age", closed_range(self.age)) & _range_predicate("fiscal_year", closed_range(self.fiscal_year))
        for attr, column in LIST_FILTERS.items():
            cond = cond & _list_predicate(column, getattr(self, attr))
        if self.state is not None:
            cond = cond & F.coalesce(F.col("state_name") == self.state, F.lit(False))
        return cond

    def lists(self) -> dict[str, Sequence[str] | None]:
        return {attr: getattr(self, attr) for attr in LIST_FILTERS}


def _range_predicate(column: str, bounds: tuple[int, int] | None) -> Column:
    c = F.col(column)
    if bounds is None:
        return c.isNotNull()
    return F.coalesce(c.between(bounds[0], bounds[1]), F.lit(False))


def _list_predicate(column: str, values: Sequence[str] | None) -> Column:
    if values is None or ALL in values:
        return F.lit(True)
    if len(values) == 0:
        return F.lit(False)
    return F.coalesce(F.col(column).isin(list(values)), F.lit(False))


def apply_filter(rows: DataFrame, spec: FilterSpec | None) -> DataFrame:
    return rows if spec is None else rows.filter(spec.predicate())


def measure_sums(prefix: str = "", when: Column | None = None) -> list[Column]:
    """The three measure sums as BIGINT (0 over no rows), optionally restricted by `when`."""
    out = []
    for m in MEASURES:
        v = F.col(m) if when is None else F.when(when, F.col(m))
        out.append(F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias(prefix + m))
    return out


def rate_columns(prefix: str = "") -> dict[str, Column]:
    return {
        prefix + rate: safe_rate(F.col(prefix + flag), F.col(prefix + "total_sentenced")) for rate, flag in RATES.items()
    }


def outcome_value(outcome: str, prefix: str = "") -> Column:
    """The outcome from aggregated measure columns: a sum, or a rate of two sums (DOUBLE)."""
    if outcome in RATES:
        return safe_rate(F.col(prefix + RATES[outcome]), F.col(prefix + "total_sentenced"))
    if outcome in MEASURES:
        return F.col(prefix + outcome).cast("double")
    raise ValueError(f"unknown outcome {outcome!r}; one of {OUTCOMES}")


def summarize(rows: DataFrame, dims: Sequence[str | Column]) -> DataFrame:
    """Three sums and both rates per group."""
    return rows.groupBy(*dims).agg(*measure_sums()).withColumns(rate_columns())


def metric_by(rows: DataFrame, geo: str = "state_name", outcome: str = "supervised_release_rate", spec: FilterSpec | None = None) -> DataFrame:
    """(geo_value, value): the outcome per place over the filtered rows."""
    if geo not in GEOS:
        raise ValueError(f"geo must be one of {GEOS}")
    agg = apply_filter(rows, spec).groupBy(F.col(geo).alias("geo_value")).agg(*measure_sums())
    return agg.select("geo_value", outcome_value(outcome).alias("value"))


def labelled(column: str, label: str = UNKNOWN) -> Column:
    """The column with NULL or blank values replaced by `label` (other values unchanged)."""
    return F.when(blank_to_null(column).isNull(), F.lit(label)).otherwise(F.col(column))


def state_vs_nation(
    rows: DataFrame,
    dim: str,
    state: str,
    years: tuple[int, int] | int | None = None,
    dim_expr: Column | None = None,
    min_state_total: int = 0,
) -> DataFrame:
    """State and national sums/rates per value of `dim`, from one scan and one aggregation.

    Output: (group_name, dim, three sums, both rates). The state side has a row only where the state has
    rows for that value (and at least `min_state_total` sentenced); the national side always.
    """
    r = rows
    yr = closed_range(years)
    if yr is not None:
        r = r.filter(F.col("fiscal_year").between(yr[0], yr[1]))
    in_state = F.coalesce(F.col("state_name") == state, F.lit(False))
    key = (dim_expr if dim_expr is not None else F.col(dim)).alias(dim)
    agg = r.groupBy(key).agg(
        *measure_sums("n_"),
        *measure_sums("s_", when=in_state),
        F.count(F.when(in_state, F.lit(1))).alias("_state_rows"),
    )
    keep_state = (F.col("_state_rows") > 0) & (F.col("s_total_sentenced") >= min_state_total)
    sides = F.array(
        F.struct(F.lit("state").alias("group_name"), keep_state.alias("_keep"), *[F.col("s_" + m).alias(m) for m in MEASURES]),
        F.struct(F.lit("national").alias("group_name"), F.lit(True).alias("_keep"), *[F.col("n_" + m).alias(m) for m in MEASURES]),
    )
    stacked = agg.select(dim, F.inline(sides)).filter("_keep").drop("_keep")
    return stacked.withColumns(rate_columns()).select(
        "group_name", dim, *MEASURES, "probation_rate", "supervised_release_rate"
    )


def rank_by_state_side(compared: DataFrame, dim: str, outcome: str) -> DataFrame:
    """sort_key = rank of each label by ascending state-side outcome (ties by label); NULL when the label
    has no state row. The ranking runs over the per-label result, whose size is the label count."""
    state_rows = compared.filter(F.col("group_name") == "state").select(
        F.col(dim).alias("_label"), outcome_value(outcome).alias("_v")
    )
    ranked = state_rows.select(
        "_label",
        F.row_number().over(Window.orderBy(F.col("_v").asc_nulls_last(), F.col("_label").asc_nulls_last())).alias("sort_key"),
    )
    return compared.join(ranked, compared[dim].eqNullSafe(ranked["_label"]), "left").drop("_label")


def rank_by_mean(compared: DataFrame, dim: str, outcome: str) -> DataFrame:
    """sort_key = rank of each label by ascending mean outcome over its output rows (ties by label)."""
    means = compared.groupBy(F.col(dim).alias("_label")).agg(F.avg(outcome_value(outcome)).alias("_m"))
    ranked = means.select(
        "_label",
        F.row_number().over(Window.orderBy(F.col("_m").asc_nulls_last(), F.col("_label").asc_nulls_last())).alias("sort_key"),
    )
    return compared.join(ranked, compared[dim].eqNullSafe(ranked["_label"]), "left").drop("_label")
