"""Columns of a yearly file recognised by their values, where their names changed from one year to the next.

A coded column keeps its distribution: how often it is filled, its values, and the shape of its values (digits, letters). Spark
counts these per year and column, with the values dealt into a fixed number of buckets, so the counts stay small whatever the
number of rows. Columns of neighbouring years are then paired one to one, the closest first.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS, SHAPES = 512, 64
#: A pair further apart than this is no match (0: equal distributions, 1: nothing in common).
FARTHEST = 0.6
#: A match is sure if every other candidate is at least this many times as far away.
CLEARLY = 1.8
_DIGITS, _LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Match:
    year: int
    column: str
    name: str | None
    sure: bool


def column_profiles(rows: DataFrame, columns: list[str]) -> dict[int, np.ndarray]:
    """Per fiscal year: columns x (values, shapes, blank), each as shares of the year's rows. A blank value counts as none."""
    value = F.lower(F.trim("value"))
    shape = F.translate(value, _DIGITS + _LETTERS, "9" * 10 + "a" * 26)
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).alias("value")) for i, c in enumerate(columns)]))
    filled = F.coalesce(value != "", F.lit(False))
    # Equal values are counted before they are looked at: a coded column has few.
    per_value = rows.select("fiscal_year", cells.alias("cell")).select("fiscal_year", "cell.*").groupBy("fiscal_year", "column", "value")
    counts = (
        per_value.agg(F.count("*").alias("n"))
        .groupBy(
            "fiscal_year",
            "column",
            F.when(filled, F.pmod(F.xxhash64(value), F.lit(BUCKETS))).otherwise(-1).cast("int").alias("bucket"),
            F.when(filled, F.pmod(F.xxhash64(shape), F.lit(SHAPES))).otherwise(-1).cast("int").alias("shape"),
        )
        .agg(F.sum("n"))
        .where("fiscal_year is not null")
    )
    profiles: dict[int, np.ndarray] = {}
    for year, column, bucket, kind, count in counts.toLocalIterator():
        table = profiles.setdefault(year, np.zeros((len(columns), BUCKETS + SHAPES + 1)))
        if bucket < 0:
            table[column, -1] += count
        else:
            table[column, bucket] += count
            table[column, BUCKETS + kind] += count
    return {year: table / (table[:, :BUCKETS].sum(axis=1) + table[:, -1])[:, None] for year, table in profiles.items()}


def match_columns(year: int, own: np.ndarray, columns: list[str], known: np.ndarray, names: Iterable[str]) -> list[Match]:
    """Each column of a year with the name of the closest column of another year; every name is used once at most.

    A column without any value in its year has no match, nor does a name without any value.
    """
    names = list(names)
    distance = np.array([_distances(row, known) for row in own])
    distance[own[:, -1] >= 1] = np.inf
    distance[:, known[:, -1] >= 1] = np.inf
    matched: dict[int, int] = {}
    for at in np.argsort(distance, axis=None, kind="stable"):
        i, j = divmod(int(at), len(names))
        if distance[i, j] <= FARTHEST and i not in matched and j not in matched.values():
            matched[i] = j
    found = []
    for i, column in enumerate(columns):
        j = matched.get(i)
        if j is None:
            found.append(Match(year, column, None, False))
            continue
        others = min(np.delete(distance[i], j).min(initial=np.inf), np.delete(distance[:, j], i).min(initial=np.inf))
        found.append(Match(year, column, names[j], bool(others >= CLEARLY * distance[i, j])))
    return found


def _distances(row: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Distance of one profile to each of the known ones: Hellinger distance of values and of shapes, blanks included."""
    values = np.r_[0:BUCKETS, BUCKETS + SHAPES]
    shapes = np.r_[BUCKETS : BUCKETS + SHAPES + 1]
    apart = [1 - np.sqrt(row[part] * known[:, part]).sum(axis=1) for part in (values, shapes)]
    return np.sqrt(np.maximum(0, (apart[0] + apart[1]) / 2))
