"""Collocations: phrases of two to four words that occur together more often than their parts explain, per language.

1. Words are counted. Only words that are frequent enough get an id, since no part of a frequent phrase is rarer than it.
2. Texts become sequences of word ids. Sequences of two, then three, then four ids are counted in quotient filters
   (`quotient_filter`), which are exact. A sequence is counted only if both of its shorter parts may be frequent.
3. Each phrase is scored at its weakest cut: how often the phrase occurs against how often its two parts do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.llm.components import checkpointed
from casework.llm.quotient_filter import SLOT_BITS, frequent_sequences, sequence_keys
from casework.llm.sketch import marked_bits, maybe_repeated
from casework.llm.words import Words, mix, ranges, slices, text_bytes
from casework.operators.small import small_side

LONGEST = 4
NO_LANGUAGE = "und"
KEYS_AT_ONCE = 1 << 22
_CELLS = 1 << 25
_RANGE_WORDS = 1 << 22
_PARTS = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SEPARATOR = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])
_OUTSIDE = _SEPARATOR | np.isin(np.arange(256), [9, 32])


def collocations(docs: DataFrame, least: int = 30, contained_percent: int = 80, per_language: int = 2000) -> DataFrame:
    """The `per_language` best phrases of each language.

    `docs` has text and lang; other columns are not read. Texts are lower-cased (A-Z) and split at `.,;:!?` and line ends;
    phrases never reach over such a split. Returns lang, rank, phrase, and the exact counts a (the phrase), l and r (its two
    parts at the cut with the lowest score, the first of equal ones) and n (all words of the language), and the score
    2,000,000 * a / (l + r), rounded down. Phrases occur `least` times or more. A phrase goes if a longer one that contains it
    has at least `contained_percent` of its occurrences. Order: score, then a, largest first, then phrase. A null
    language is "und", a null text is empty, and every repeated row counts.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    counted = texts.mapInArrow(_word_counts, "lang string, word string, key bigint, times bigint")
    counted = checkpointed(counted.groupBy("lang", "word", "key").agg(F.sum("times").alias("times")))
    totals = counted.groupBy("lang").agg(F.sum("times").alias("n"))
    words, sequences = _numbered(texts, counted.where(F.col("times") >= least))
    n_words = counted.agg(F.sum("times")).first()[0] or 0
    n_ranges = min(n_words // _RANGE_WORDS + 1, 1 << SLOT_BITS)

    known, found, shared = [words.select(F.array("id").alias("ids"), "times")], None, None
    for n in range(2, LONGEST + 1):
        if found is not None:
            shared = words.sparkSession.sparkContext.broadcast(marked_bits(found.select("key"), _CELLS))
        found = checkpointed(frequent_sequences(sequences, _sequences_of(n, shared), n, least, n_ranges))
        known.append(found.select("ids", "times"))
    phrases = reduce(DataFrame.unionByName, known[1:])

    inner = F.expr(
        "flatten(transform(sequence(2, size(ids) - 1), n -> transform(sequence(1, size(ids) - n + 1), i -> slice(ids, i, n))))"
    )
    within = phrases.where(F.size("ids") > 2).select(F.explode(inner).alias("ids"), "times")
    within = within.groupBy("ids").agg(F.max("times").alias("longer"))
    hidden = F.col("longer").cast("decimal(38,0)") * 100 >= F.col("a").cast("decimal(38,0)") * contained_percent
    standing = phrases.withColumnRenamed("times", "a").join(within, "ids", "left").where(~F.coalesce(hidden, F.lit(False)))
    scored = _scored(standing.select("ids", "a"), reduce(DataFrame.unionByName, known))

    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    lookup = words.select("id", "lang", "word")
    best = scored.withColumn("id", F.col("ids")[0]).join(small_side(lookup), "id").drop("id", "word")
    # The best of each language are among the best of its parts, so that no task sorts all phrases of a language.
    by_part = Window.partitionBy("lang", F.pmod(F.xxhash64("ids"), F.lit(_PARTS))).orderBy(F.desc("score"), F.desc("a"))
    for order in (by_part, by_score):
        best = best.withColumn("place", F.rank().over(order)).where(F.col("place") <= per_language)
    spelt = best.select("ids", F.posexplode("ids").alias("at", "id")).join(small_side(lookup), "id")
    spelt = spelt.groupBy("ids").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("parts"))
    spelt = spelt.select("ids", F.array_join("parts.word", " ").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = best.join(spelt, "ids").withColumn("rank", rank).where(F.col("rank") <= per_language)
    return ranked.join(small_side(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language of `documents`."""
    return collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))


def _scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """Phrases (ids, a) with l, r and score of their weakest cut; `known` has the times of all parts."""
    cuts = phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("slice(ids, 1, k)"), "right": F.expr("slice(ids, k + 1, size(ids))")})
    for side, times in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select(F.col("ids").alias(side), F.col("times").alias(times)), side)
    score = F.expr("2000000 * cast(a as decimal(25, 0)) div (cast(l as decimal(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return cuts.groupBy("ids", "a").agg(weakest.alias("cut")).select("ids", "a", "cut.l", "cut.r", "cut.score")


class PieceWords(Words):
    """Lower-cased words of a slice of texts that also end at punctuation; `begins` marks the first word after such an end."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        self.data = _LOWER[self.data]
        self.inside = ~_OUTSIDE[self.data]
        around = np.concatenate([[False], self.inside, [False]])
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.offsets] = True
        self.starts = np.flatnonzero(self.inside & (~around[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(self.inside & (~around[2:] | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.begins = np.diff(np.cumsum(_SEPARATOR[self.data])[self.starts], prepend=-1) != 0
        self.begins[self.first[:-1][np.diff(self.first) > 0]] = True

    def keys(self, languages: pa.Array) -> np.ndarray:
        """Hash of each word together with the language of its row."""
        named = languages.dictionary_encode()
        codes = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in named.dictionary.to_pylist()]
        return mix(self.hashes() + np.array(codes, dtype=np.uint64)[named.indices.to_numpy()][self.rows()])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = PieceWords(batch.column("text"))
        keys, at, times = np.unique(words.keys(batch.column("lang")), return_index=True, return_counts=True)
        sizes = (words.ends - words.starts)[at]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        letters = words.data[ranges(words.starts[at], sizes)] if len(at) else np.zeros(0, dtype=np.uint8)
        spelt = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(letters))
        languages = batch.column("lang").take(pa.array(words.rows()[at]))
        yield pa.record_batch([languages, spelt, keys.view(np.int64), times], ["lang", "word", "key", "times"])


def _numbered(texts: DataFrame, frequent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The frequent words with an id from 1, and each text as int32 ids (`ids`, binary).

    Words without an id are 0, and the first word of each piece is negative. Tasks look up at most some KEYS_AT_ONCE words
    at a time; a larger vocabulary takes further passes over the texts.
    """
    context = texts.sparkSession.sparkContext
    passes = frequent.count() // KEYS_AT_ONCE + 1
    rows = texts.withColumn("ids", F.lit(None).cast("binary"))
    words, before = [], 0
    for turn in range(passes):
        in_turn = F.floor((F.col("key") / 2.0**64 + 0.5) * passes).cast("int")
        part = frequent.where(F.least(in_turn, F.lit(passes - 1)) == turn)
        keys = np.unique(part.select("key").toArrow()["key"].to_numpy())
        shared = context.broadcast((keys, before))
        words.append(part.mapInArrow(_with_id(shared), "lang string, word string, times bigint, id bigint"))
        rows = checkpointed(rows.mapInArrow(_with_ids(shared, turn == 0, turn == passes - 1), "lang string, text string, ids binary"))
        before += len(keys)
    return checkpointed(reduce(DataFrame.unionByName, words)), rows.select("ids")


def _with_id(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, before = shared.value
        for batch in batches:
            ids = np.searchsorted(keys, batch.column("key").to_numpy()) + before + 1
            yield pa.record_batch([batch.column("lang"), batch.column("word"), batch.column("times"), ids], ["lang", "word", "times", "id"])

    return numbered


def _with_ids(shared, first: bool, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fill in the ids of the words among the shared keys; the texts themselves are dropped after the last pass."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, before = shared.value
        for batch in slices(batches):
            words = PieceWords(batch.column("text"))
            own = words.keys(batch.column("lang")).view(np.int64)
            at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
            found = keys[at] == own if len(keys) else np.zeros(len(own), dtype=bool)
            ids = np.where(found, (at + before + 1) * np.where(words.begins, -1, 1), 0).astype(np.int32)
            if not first:
                ids += np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype=np.int32)
            offsets = (words.first * 4).astype(np.int32)
            filled = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            text = pa.nulls(batch.num_rows, pa.string()) if last else batch.column("text")
            yield pa.record_batch([batch.column("lang"), text, filled], ["lang", "text", "ids"])

    return numbered


def _sequences_of(n: int, shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]:
    """All sequences of n ids within pieces; with a sketch of frequent shorter ones, those whose two shorter parts are in it."""

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slices(batches, "ids"):
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype=np.int32)
            if len(ids) < n:
                continue
            word = np.abs(ids).astype(np.int64)
            joined = (word[:-1] > 0) & (ids[1:] > 0)
            whole = reduce(np.logical_and, [joined[i : len(ids) - n + 1 + i] for i in range(n - 1)])
            at = np.flatnonzero(whole)
            rows = word[at[:, None] + np.arange(n)]
            if shared is not None:
                first, second = (maybe_repeated(sequence_keys(part), shared.value, _CELLS) for part in (rows[:, :-1], rows[:, 1:]))
                rows = rows[first & second]
            yield rows

    return sequences
