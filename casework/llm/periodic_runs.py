"""Runs of words that repeat with a period, found by seeds and diagonals.

A run is a stretch of consecutive words in which words q apart are identical, for its smallest period q, that is long
enough and can't be made longer. A run of length L matches itself shifted by q words over L - q words. So for a group of
periods there is a guaranteed overlap of k words, and every run with such a period holds a seed: two equal k-word sequences
q words apart.

* The k-word sequences of a text are sorted by hash. A seed is a pair of neighbouring occurrences: while k is at least
  the period, no further occurrence can lie between two of the same run. So there are never more seeds than words.
* Seeds with the same lag lie on one diagonal. Each is extended from the furthest word that the diagonal has covered,
  and a seed within the covered part only carries it on: a run is extended once, however long it is.
* Each group of periods is about three times as wide as the one before (for four repeats), so a text of n words takes
  about log(n) sorts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.words import GRAM_BASE, Spans, Words, mix, ranges, slices


def collapse_runs(
    docs: DataFrame, min_words: int = 6, repeats: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The runs of each text, and the text without their repetitions: one row per input row.

    Returns the id, `n_words`, `runs`, a list of (start, length, period) by start, then period, counted in words from 0, and
    `collapsed`, the words joined by one space without those that repeat an earlier part of a run: of each run only the first
    `period` words stay, unless another run drops them. A run has at least `min_words` words and `repeats` (3 or more) times
    its period. Null, empty and blank texts have no runs and collapse to an empty text. Null and repeated ids stay as they
    are. Other columns are not read.
    """
    if repeats < 3:
        raise ValueError("runs are found from three repeats on")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    columns = f"id {id_type}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    found = rows.mapInArrow(lambda batches: _collapsed(batches, min_words, repeats), columns)
    return found.withColumnRenamed("id", id_column)


def _collapsed(batches: Iterator[pa.RecordBatch], min_words: int, repeats: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(batch.column("text"))
        start, length, period = word_runs(words.hashes(), words.first, min_words, repeats)
        dropped = np.zeros(len(words.starts) + 1, dtype=np.int64)
        np.add.at(dropped, start + period, 1)
        np.add.at(dropped, start + length, -1)
        row = np.searchsorted(words.first, start, side="right") - 1
        numbers = [start - words.first[row], length, period]
        runs = pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in numbers], ["start", "length", "period"])
        offsets = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
        collapsed = pa.array(words.joined(np.cumsum(dropped)[:-1] == 0), pa.string())
        yield pa.record_batch(
            [batch.column("id"), np.diff(words.first), pa.ListArray.from_arrays(offsets, runs), collapsed],
            ["id", "n_words", "runs", "collapsed"],
        )


def period_groups(longest: int, min_words: int, repeats: int) -> Iterator[tuple[int, int]]:
    """(lowest period, k) for groups of periods up to k; a run of each guarantees an overlap of k words with its shift."""
    low = 1
    while max(min_words, repeats * low) <= longest:
        k = min(max(min_words, repeats * q) - q for q in range(low, max(low, min_words) + 1))
        yield low, k
        low = k + 1


def word_runs(words: np.ndarray, first: np.ndarray, min_words: int, repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, by start and period; the words of text i are first[i]:first[i + 1]."""
    sizes = np.diff(first)
    spans = Spans(words, GRAM_BASE)
    runs = [np.zeros((3, 0), dtype=np.int64)]
    for low, k in period_groups(int(sizes.max(initial=0)), min_words, repeats):
        texts = np.flatnonzero(sizes >= k + low)
        at = ranges(first[texts], sizes[texts] - k + 1)
        grams = mix(spans.raw(at, at + k) + mix(np.repeat(texts, sizes[texts] - k + 1).astype(np.uint64)))
        order = np.argsort(grams, kind="stable")
        seed, lag = at[order[:-1]], np.diff(at[order])
        real = (grams[order[1:]] == grams[order[:-1]]) & (lag >= low) & (lag <= k)
        seed, lag = seed[real], lag[real]
        order = np.lexsort((seed, lag))
        seed, lag = seed[order], lag[order]
        covered = seed + k
        begins = np.ones(len(seed), dtype=bool)
        begins[1:] = (lag[1:] != lag[:-1]) | (seed[1:] > covered[:-1])
        start, period = seed[begins], lag[begins]
        length = covered[np.append(begins[1:], True)[: len(seed)]] + period - start
        enough = length >= np.maximum(min_words, repeats * period)
        runs.append(np.stack([start, length, period])[:, enough])
    found = np.concatenate(runs, axis=1)
    return tuple(found[:, np.lexsort((found[2], found[0]))])


def run_digest(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest of them, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
