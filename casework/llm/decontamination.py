"""Documents that contain test items of a benchmark, found by greedy string tiling.

Every sequence of SEED words that a document shares with an item is a seed. Seeds that follow each other in both
texts join into matches. The longest match whose words are still free in both texts becomes a tile and takes its
words; what it cuts off other matches stays available while it has SEED words. An item counts as contained when
tiles cover `coverage` of its words, in whatever order its passages stand in the document. An item of fewer than SEED
words is a single seed: it is contained where all its words stand together.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.sketch import marked_bits, maybe_repeated
from casework.llm.words import GRAM_BASE, Words, gram_hashes, slices, spans_hash

SEED = 5
CELLS = 1 << 24


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Pairs of a document and a contained item: doc_id, item_id, covered (share of the item's words), tiles, and the
    number of words of both (doc_words, item_words).

    `docs` has doc_id and text, `benchmark` item_id and text; other columns are not read. Words are runs of letters
    and digits without regard to case. Null and empty texts match nothing. A repeated row of either table adds no
    second result. A tile is its first word in the item, its first word in the document, and its length.
    """
    items = benchmark.select("item_id", "text").mapInArrow(
        lambda batches: _seeds(batches, "item_id"), _seed_schema(benchmark, "item_id")
    )
    items = items.toDF("seed", "item_id", "item_version", "item_at", "item_words")
    short = sorted(row["item_words"] for row in items.where(F.col("item_words") < SEED).select("item_words").distinct().collect())
    marked = docs.sparkSession.sparkContext.broadcast(marked_bits(items.select("seed"), CELLS))
    seeds = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _seeds(batches, "doc_id", marked.value, [*short, SEED]), _seed_schema(docs, "doc_id")
    )
    shared = (
        seeds.withColumnRenamed("words", "doc_words")
        .join(items, "seed")
        .groupBy("doc_id", "version", "doc_words", "item_id", "item_version", "item_words")
        .agg(F.collect_set(F.struct("item_at", "at")).alias("pairs"))
        .where(F.size("pairs") * F.least("item_words", F.lit(SEED)) >= F.col("item_words") * F.lit(coverage))
    )
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, covered double, tiles array<array<int>>, "
        "doc_words int, item_words int"
    )
    tiled = shared.select("doc_id", "item_id", "doc_words", "item_words", "pairs.item_at", "pairs.at").mapInArrow(_tiled, schema)
    return tiled.where(F.col("covered") >= coverage).dropDuplicates(["doc_id", "item_id"])


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of `documents` that contains 80 % or more of an item of `benchmark`, with the item."""
    read = spark.read.parquet
    return benchmark_matches(read(f"{base_dir}/documents.parquet"), read(f"{base_dir}/benchmark.parquet"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """The documents that contain no item of the benchmark, with all their columns.

    Words that make up a short item also stand in texts that have nothing to do with it, so a document goes for an
    item of fewer than SEED words only if it has no other words.
    """
    matches = benchmark_matches(docs, benchmark, coverage)
    found = matches.where((F.col("item_words") >= SEED) | (F.col("item_words") == F.col("doc_words"))).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def _seed_schema(df: DataFrame, id_column: str) -> str:
    return f"seed long, {id_column} {df.schema[id_column].dataType.simpleString()}, version long, at int, words int"


def _seeds(
    batches: Iterator[pa.RecordBatch], id_column: str, bits: np.ndarray | None = None, sizes: Sequence[int] | None = None
) -> Iterator[pa.RecordBatch]:
    """Seeds of each text; `version` tells texts with the same id apart.

    Seeds have each number of words in `sizes`; without it they have SEED words, or all words of a shorter text.
    """
    for batch in slices(batches):
        words = Words(pc.utf8_lower(batch.column("text")), split_punctuation=True)
        hashes, rows, counts = words.hashes(), words.rows(), np.diff(words.first)
        places, found = [], []
        for size in sizes or range(1, SEED + 1):
            seeds = gram_hashes(hashes, size)
            row = rows[: len(seeds)]
            keep = np.arange(len(seeds)) + size <= words.first[row + 1]
            if sizes is None and size < SEED:
                keep &= counts[row] == size
            if bits is not None:
                keep &= maybe_repeated(seeds, bits, CELLS)
            places.append(np.flatnonzero(keep))
            found.append(seeds[keep])
        at = np.concatenate(places)
        row = rows[at]
        version = spans_hash(hashes, words.first[:-1], words.first[1:], GRAM_BASE).view(np.int64)
        columns = [
            pa.array(np.concatenate(found).view(np.int64)),
            batch.column(id_column).take(pa.array(row)),
            pa.array(version[row]),
            pa.array((at - words.first[row]).astype(np.int32)),
            pa.array(counts[row].astype(np.int32)),
        ]
        yield pa.record_batch(columns, ["seed", id_column, "version", "at", "words"])


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        covered, tiles = [], []
        for row in batch.select(["item_words", "item_at", "at"]).to_pylist():
            found = greedy_tiles(list(zip(row["item_at"], row["at"], strict=True)), min(SEED, row["item_words"]))
            covered.append(sum(t[2] for t in found) / row["item_words"])
            tiles.append(found)
        ids, sizes = (batch.select(names).columns for names in (["doc_id", "item_id"], ["doc_words", "item_words"]))
        yield pa.record_batch(
            [*ids, pa.array(covered, pa.float64()), pa.array(tiles, pa.list_(pa.list_(pa.int32()))), *sizes],
            ["doc_id", "item_id", "covered", "tiles", "doc_words", "item_words"],
        )


def greedy_tiles(seeds: list[tuple[int, int]], size: int = SEED) -> list[list[int]]:
    """Tiles [item position, document position, length] from the positions of shared `size`-word seeds."""
    matches: list[tuple[int, int, int]] = []
    for a, b in sorted(seeds, key=lambda p: (p[1] - p[0], p[0])):
        if matches and b - a == matches[-1][1] - matches[-1][0] and a == matches[-1][0] + matches[-1][2] - size + 1:
            matches[-1] = (*matches[-1][:2], matches[-1][2] + 1)
        else:
            matches.append((a, b, size))
    waiting = [(-n, a, b) for a, b, n in matches]
    heapq.heapify(waiting)
    taken_a: set[int] = set()
    taken_b: set[int] = set()
    tiles = []
    while waiting:
        n, a, b = heapq.heappop(waiting)
        free = [k for k in range(-n) if a + k not in taken_a and b + k not in taken_b]
        if len(free) == -n:
            tiles.append([a, b, -n])
            taken_a.update(range(a, a - n))
            taken_b.update(range(b, b - n))
            continue
        start = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= size:
                    heapq.heappush(waiting, (start - k, a + free[start], b + free[start]))
                start = k
    return sorted(tiles)
