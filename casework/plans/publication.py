"""Figures fit for publication: counts without small ones, and rates with their uncertainty."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions import labels as L
from casework.operators.decode import decode_office, supervised_release_flag
from casework.operators.suppression import SMALLEST_SHOWN, hidden_figures
from casework.plans import base
from casework.plans.selections import TOTAL, known_state

#: Redrawn populations behind each interval.
DRAWS = 4000


def publishable_counts(spark: SparkSession, base_dir: str, smallest_shown: int = SMALLEST_SHOWN) -> DataFrame:
    """Cases per year, state and offence category with all totals; NULL where a count is hidden.

    Spark counts the cases. What to hide is decided per year, over a table of states and categories.
    """
    cases = known_state(decode_office(base.case_rows(spark, base_dir), base.offices(spark, base_dir)))
    counts = cases.groupBy("fiscal_year", "state_name", L.offense_category("offguide").alias("offense_category")).count()

    def published(year: pd.DataFrame) -> pd.DataFrame:
        table = year.pivot(index="state_name", columns="offense_category", values="count").fillna(0).astype("int64")
        table[TOTAL] = table.sum(axis=1)
        table.loc[TOTAL] = table.sum(axis=0)
        shown = table.astype("Int64").mask(hidden_figures(table.to_numpy(), smallest_shown))
        long = shown.rename_axis(columns="offense_category").stack(future_stack=True).rename("total_sentenced").reset_index()
        return long.assign(fiscal_year=year["fiscal_year"].iloc[0])[["fiscal_year", "state_name", "offense_category", "total_sentenced"]]

    return counts.groupBy("fiscal_year").applyInPandas(
        published, "fiscal_year int, state_name string, offense_category string, total_sentenced bigint"
    )


def state_rate_intervals(spark: SparkSession, base_dir: str, draws: int = DRAWS) -> DataFrame:
    """Each state's supervised-release rate and its gap to the national rate, with 95 % intervals.

    The intervals come from populations redrawn by person, with all cases of each. Persons with the same cases (so many per state,
    so many of them with release) are interchangeable, so a redrawn population is just a random number for each such kind of
    person. The work depends on the number of kinds, not of persons. The numbers are seeded by the kind: a rerun gives the same.
    """
    cases = known_state(decode_office(base.case_rows(spark, base_dir), base.offices(spark, base_dir)))
    per_state = cases.groupBy("usscidn", "state_name").agg(
        F.count("*").alias("cases"), F.sum(F.coalesce(supervised_release_flag(), F.lit(0))).alias("flagged")
    )
    kinds = per_state.groupBy("usscidn").agg(F.array_sort(F.collect_list(F.struct("state_name", "cases", "flagged"))).alias("kind"))
    kinds = kinds.groupBy("kind").agg(F.count("*").alias("persons")).withColumn("seed", F.xxhash64(F.to_json("kind")))
    drawn = kinds.select("persons", "seed", "kind.state_name", "kind.cases", "kind.flagged").mapInPandas(
        lambda batches: _drawn(batches, draws), "state_name string, cases array<double>, flagged array<double>"
    )
    columns = "state_name string, total_sentenced bigint, " + ", ".join(f"{c} double" for c in INTERVAL_COLUMNS)
    summed = drawn.select("state_name", F.posexplode(F.arrays_zip("cases", "flagged")).alias("draw", "n"))
    summed = summed.groupBy("state_name", "draw").agg(F.sum("n.cases").alias("cases"), F.sum("n.flagged").alias("flagged"))
    whole = summed.groupBy("draw").agg(F.sum("cases").alias("all_cases"), F.sum("flagged").alias("all_flagged"))
    return summed.join(whole, "draw").groupBy("state_name").applyInPandas(_interval, columns)


INTERVAL_COLUMNS = ["rate", "rate_low", "rate_high", "gap", "gap_low", "gap_high"]


def _drawn(batches: Iterator[pd.DataFrame], draws: int) -> Iterator[pd.DataFrame]:
    """Cases and flagged cases of each state: the true numbers first, then those of each redrawn population."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for row in batch.itertuples(index=False):
            random = np.random.default_rng(row.seed & (2**64 - 1))
            times = np.concatenate([[row.persons], random.poisson(row.persons, draws)]).astype(np.float64)
            for state, cases, flagged in zip(row.state_name, row.cases, row.flagged, strict=True):
                total = sums.setdefault(state, np.zeros((2, draws + 1)))
                total[0] += times * cases
                total[1] += times * flagged
    if sums:
        yield pd.DataFrame({"state_name": list(sums), "cases": [s[0] for s in sums.values()], "flagged": [s[1] for s in sums.values()]})


def _interval(state: pd.DataFrame) -> pd.DataFrame:
    """The 2.5 % and 97.5 % points over the draws in which the state has a case; draw 0 is the truth."""
    state = state[(state["cases"] > 0) & (state["all_cases"] > 0)].sort_values("draw")
    rate = (state["flagged"] / state["cases"]).to_numpy()
    gap = rate - (state["all_flagged"] / state["all_cases"]).to_numpy()
    found = {"state_name": state["state_name"].iloc[0], "total_sentenced": int(state["cases"].iloc[0])}
    for name, values in (("rate", rate), ("gap", gap)):
        low, high = np.quantile(values[1:], [0.025, 0.975]) if len(values) > 1 else (values[0], values[0])
        found |= {name: values[0], f"{name}_low": low, f"{name}_high": high}
    return pd.DataFrame([found])[["state_name", "total_sentenced", *INTERVAL_COLUMNS]]
