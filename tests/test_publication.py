"""Figures for publication: no hidden count can be worked out, and the stated errors hold."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casework.operators.suppression import hidden_figures
from casework.plans import base, publication, selections
from support import data_dir


def with_totals(inner):
    table = np.array(inner)
    table = np.concatenate([table, table.sum(axis=1, keepdims=True)], axis=1)
    return np.concatenate([table, table.sum(axis=0, keepdims=True)])


def possible_values(table, hidden, most):
    """All values that each hidden figure can have, by trying all inner tables up to `most`."""
    rows, columns = table.shape[0] - 1, table.shape[1] - 1
    free = [(r, c) for r in range(rows) for c in range(columns) if hidden[r, c]]
    values = {tuple(cell): set() for cell in np.argwhere(hidden)}
    for filled in itertools.product(range(most + 1), repeat=len(free)):
        inner = table[:-1, :-1].copy()
        for cell, value in zip(free, filled, strict=True):
            inner[cell] = value
        whole = with_totals(inner)
        if (whole[~hidden] == table[~hidden]).all():
            for cell in values:
                values[cell].add(int(whole[cell]))
    return values


def test_hidden_counts_stay_open_and_none_is_hidden_in_vain():
    rng = random.Random(3)
    for turn in range(40):
        columns, most = (3, 7) if turn == 0 else (2, 9)
        table = with_totals([[rng.choice([0, 0, 1, 2, 3, 4, 5, 7]) for _ in range(columns)] for _ in range(2)])
        hidden = hidden_figures(table, smallest_shown=3)
        small = (table > 0) & (table < 3)
        assert hidden[small].all()
        assert all(len(values) > 1 for values in possible_values(table, hidden, most).values())
        for cell in np.argwhere(hidden & ~small):
            fewer = hidden.copy()
            fewer[tuple(cell)] = False
            assert any(len(values) < 2 for values in possible_values(table, fewer, most).values())


def test_published_counts_are_true_and_complete(spark):
    base_dir = data_dir("sf0.01")
    rows = publication.publishable_counts(spark, base_dir).toPandas()
    whole = rows[(rows["state_name"] == "Total") & (rows["offense_category"] == "Total")]
    want = {r[0]: r[1] for r in base.case_rows(spark, base_dir).groupBy("fiscal_year").count().collect()}
    assert dict(zip(whole["fiscal_year"], whole["total_sentenced"], strict=True)) == want
    assert not rows["total_sentenced"].between(1, 9).any() and not rows.duplicated(["fiscal_year", "state_name", "offense_category"]).any()


def test_intervals_match_redrawing_persons(spark):
    base_dir = data_dir("sf0.01")
    got = publication.state_rate_intervals(spark, base_dir).toPandas().set_index("state_name").sort_index()
    again = publication.state_rate_intervals(spark, base_dir).toPandas().set_index("state_name").sort_index()
    assert got.equals(again)
    cases = selections.known_state(publication.decode_office(base.case_rows(spark, base_dir), base.offices(spark, base_dir)))
    flag = F.coalesce(publication.supervised_release_flag(), F.lit(0)).alias("flag")
    rows = cases.select("usscidn", "state_name", flag).toPandas()
    person, state = rows["usscidn"].factorize()[0], rows["state_name"].astype("category")
    rng, rates = np.random.default_rng(0), []
    for _ in range(2000):
        times = np.bincount(rng.integers(0, person.max() + 1, person.max() + 1), minlength=person.max() + 1)[person]
        n = np.bincount(state.cat.codes, times, len(state.cat.categories))
        rates.append(np.bincount(state.cat.codes, times * rows["flag"], len(n)) / np.where(n, n, np.nan))
    low, high = np.nanquantile(rates, [0.025, 0.975], axis=0)
    allowed = 0.15 * (high - low) + 1 / got["total_sentenced"].to_numpy()
    assert list(got.index) == list(state.cat.categories)
    assert (abs(got["rate_low"] - low) <= allowed).all() and (abs(got["rate_high"] - high) <= allowed).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_selections_are_answered_within_the_stated_error(spark, scratch_dir, folder):
    base_dir = data_dir(folder)
    figures = selections.figures_for_any_selection(spark, base_dir, store_dir=scratch_dir).toPandas()
    cases = selections.known_state(publication.decode_office(base.case_rows(spark, base_dir), base.offices(spark, base_dir)))
    rows = cases.select("usscidn", "state_name", "fiscal_year", selections.code("age").alias("age")).toPandas()
    assert not figures.duplicated(["state_name", "first_year", "last_year"]).any()
    for f in figures.sample(400, random_state=1).itertuples():
        chosen = rows[rows["fiscal_year"].between(f.first_year, f.last_year) & ((rows["state_name"] == f.state_name) | (f.state_name == "Total"))]
        exact, ages = chosen["usscidn"].nunique(), np.sort(chosen["age"].dropna())
        assert f.n_cases == len(chosen)
        assert abs(f.n_persons_est - exact) <= (0.05 * exact if exact >= 100 else 0)
        if len(ages):
            low, high = np.searchsorted(ages, f.median_age, "left") + 1, np.searchsorted(ages, f.median_age, "right")
            assert low <= high and low - (1 + 0.02 * len(ages)) <= len(ages) / 2 <= high + 1 + 0.02 * len(ages)
        else:
            assert np.isnan(f.median_age)
