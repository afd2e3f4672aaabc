"""Layouts of fixed-width files whose layout statement is missing, inferred from the characters at each position.

A field keeps its kind of content from year to year, even where it moves. Spark counts, over all lines, which characters stand
at each position of each year: a small table, whatever the number of lines. The fields of the other years, whose positions
are known, give each name an expected distribution for each of its characters. The missing layout is the sequence of names,
each used once and none overlapping, that explains the year's own counts best. Positions that no name explains stay free.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.sources.fixed_width import YearLayout, file_year

LONGEST_LINE = 2000
#: What a free position costs, in the same unit (nats) as a character that differs from its expected distribution.
FREE_COST = 0.35
#: What it costs if a field doesn't follow the field that it follows in another year.
MOVED_COST = 0.02
BEAM = 100
_ALPHABET = 97


@dataclass(frozen=True)
class FoundField:
    name: str
    start: int
    end: int
    confidence: float


def character_counts(lines: DataFrame) -> dict[int, np.ndarray]:
    """How often each printable ASCII character, and any other, stands at each position: positions x characters, per year.

    Empty and truncated lines count with the positions that they have. Positions beyond LONGEST_LINE are not counted.
    """
    text = F.substring("line", 1, LONGEST_LINE)
    at = lines.select(file_year(F.col("file_name")).cast("int").alias("year"), F.posexplode(F.split(text, "")).alias("at", "character"))
    code = F.when(F.col("character").rlike("^[ -~]$"), F.ascii("character") - 32).otherwise(_ALPHABET - 2).cast("int")
    rows = at.where("year is not null and character <> ''").groupBy("year", "at", code.alias("code")).count()
    found: dict[int, np.ndarray] = {}
    for year, position, character, count in rows.toLocalIterator():
        table = found.setdefault(year, np.zeros((LONGEST_LINE, _ALPHABET)))
        table[position, character] = count
    return {year: table[: np.flatnonzero(table.sum(axis=1) * 2 >= table.sum(axis=1).max())[-1] + 1] for year, table in found.items()}


def infer_layout(counts: dict[int, np.ndarray], year: int, layouts: dict[int, YearLayout]) -> list[FoundField]:
    """The fields of a year without a layout, from its counts and the layouts and counts of other years.

    The year's own layout, if it is among `layouts`, is not read. Confidence is near 1 where no other name fits the place.
    """
    own = _shares(counts[year]) if year in counts else np.zeros((0, _ALPHABET))
    names, costs = [], []
    followed: set[tuple[str | None, str]] = set()
    for other, layout in layouts.items():
        if other == year or other not in counts:
            continue
        known, before = _shares(counts[other]), None
        for field in sorted(layout.fields, key=lambda f: f.start):
            followed.add((before, field.name))
            before = field.name
            expected = known[field.start - 1 : field.end]
            width = field.end - field.start + 1
            if len(expected) < width or width > len(own):
                continue
            starts = np.arange(len(own) - width + 1)
            cost = sum(_divergence(own[starts + i], expected[i]) for i in range(width))
            names.append((field.name, width))
            costs.append(np.concatenate([cost, np.full(width - 1, np.inf)]))
    choices = sorted(set(names))
    if not choices:
        return []
    cost = np.array([np.min([c for n, c in zip(names, costs, strict=True) if n == choice], axis=0) for choice in choices])
    return _best_sequence(choices, cost, followed)


def _shares(counts: np.ndarray) -> np.ndarray:
    """Share of each character at each position; a little of all characters keeps unseen ones possible."""
    return (counts + 0.01) / (counts + 0.01).sum(axis=1, keepdims=True)


def _divergence(own: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """How far each row lies from the expected distribution: Jensen-Shannon divergence, as a distance."""
    middle = (own + expected) / 2
    return np.sqrt(np.maximum(0, ((own * np.log(own / middle)).sum(axis=1) + (expected * np.log(expected / middle)).sum(axis=1)) / 2))


def _best_sequence(choices: list[tuple[str, int]], cost: np.ndarray, followed: set) -> list[FoundField]:
    """The cheapest way from the first position to the last over fields and free positions, by a beam search."""
    length = cost.shape[1]
    ways: list[dict] = [{} for _ in range(length + 1)]
    ways[0] = {(frozenset(), None): (0.0, ())}
    for at in range(length):
        for (used, last), (total, path) in sorted(ways[at].items(), key=lambda w: w[1][0])[:BEAM]:
            steps = [(at + 1, (used, last), total + FREE_COST, path)]
            for k, (name, width) in enumerate(choices):
                if name not in used and np.isfinite(cost[k, at]):
                    spent = total + cost[k, at] + (0 if (last, name) in followed else MOVED_COST)
                    steps.append((at + width, (used | {name}, name), spent, (*path, (k, at))))
            for end, state, spent, way in steps:
                if end <= length and spent < ways[end].get(state, (np.inf,))[0]:
                    ways[end][state] = (spent, way)
    path = min(ways[length].values(), key=lambda way: way[0])[1]
    found = []
    for k, at in path:
        name, width = choices[k]
        others = [cost[i, at] / w for i, (n, w) in enumerate(choices) if n != name]
        nearest, mine = min([FREE_COST, *others]), cost[k, at] / width
        found.append(FoundField(name, at + 1, at + width, float(np.clip(nearest / (nearest + mine + 1e-12), 0, 1))))
    return found
