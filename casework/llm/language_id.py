"""Language of texts from averaged hashed subword embeddings.

A text is the average of the embeddings of its subwords: runs of three and of four UTF-8 bytes of the lower-cased
text, hashed into BUCKETS rows. A linear softmax over that average gives the language. Embeddings and weights are
trained together by stochastic gradient descent on a bounded sample of labelled texts. A part of the sample that
training does not see sets the temperature of the softmax and the score below which a text is rejected as being in
none of the learned languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from casework.llm.words import FINE_SLICE_BYTES, slices, text_bytes

BUCKETS, WIDTH = 1 << 15, 8
UNDETERMINED = "und"
_JOINED = np.arange(256, dtype=np.uint8)
_JOINED[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass
class LanguageModel:
    """Trained parameters; `score_floor` is the score below which a text is rejected."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    score_floor: float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        grams, first = subwords(texts)
        return averaged(self.embeddings, grams, first) @ self.weights / self.temperature


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords of each text, and where each text's begin. Only letters count, in words joined by
    single spaces."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    data = _JOINED[data]
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    data = data[keep].astype(np.uint32)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    buckets, owners = [], []
    code = data[: max(0, len(data) - 1)] << 8 | data[1:]
    for size in (3, 4):
        code = (code[:-1] << 8 | data[size - 1 :]) if len(data) >= size else code[:0]
        inside = rows[: len(code)] == rows[size - 1 :][: len(code)]
        hashed = (code * np.uint32(2654435761) + np.uint32(size * 40503)) >> np.uint32(17)
        buckets.append(hashed[inside])
        owners.append(rows[: len(code)][inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(buckets)[order].astype(np.int64), np.searchsorted(owner[order], np.arange(len(texts) + 1))


def _narrow(grams: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subwords in two bytes each: those of the whole sample are in memory at once."""
    return grams.astype(np.uint16), first


def averaged(embeddings: np.ndarray, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean embedding of each text's subwords; zero without any."""
    sizes = np.diff(first)
    out = np.zeros((len(sizes), embeddings.shape[1]))
    some = sizes > 0
    if some.any():
        # one dimension at a time: a long text has millions of subwords
        for k in range(embeddings.shape[1]):
            out[some, k] = np.add.reduceat(embeddings[:, k][grams], first[:-1][some]) / sizes[some]
    return out


def train(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 4.0, rejected_share: float = 0.002) -> LanguageModel:
    """Fit a model; every fifth text calibrates it instead of training it."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    rng = np.random.default_rng(7)
    order = rng.permutation(len(texts))
    held, used = order[::5], np.setdiff1d(order, order[::5]) if len(order) > 10 else order
    embeddings = np.zeros((BUCKETS, WIDTH))
    model = LanguageModel(languages, embeddings, rng.normal(0, 1, (WIDTH, len(languages))))
    parts = [_narrow(*subwords(pa.array(texts[k : k + 64], pa.string()))) for k in range(0, len(texts), 64)]
    grams = np.concatenate([part for part, _ in parts])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(heads) for _, heads in parts]))])
    batch = 32
    steps = epochs * -(-len(used) // batch)
    for step in range(steps):
        if step * batch % max(1, len(used)) < batch:
            rng.shuffle(used)
        at = used[(np.arange(batch) + step * batch) % len(used)]
        sizes = first[at + 1] - first[at]
        own = np.concatenate([grams[first[k] : first[k + 1]] for k in at])
        mean = averaged(embeddings, own, np.concatenate([[0], np.cumsum(sizes)]))
        error = softmax(mean @ model.weights)
        error[np.arange(batch), target[at]] -= 1
        pace = rate * (1 - step / steps) / batch
        pull = np.repeat(error @ model.weights.T / np.maximum(sizes, 1)[:, None], sizes, axis=0) * pace * 20
        model.weights -= pace * mean.T @ error
        for k in range(WIDTH):
            embeddings[:, k] -= np.bincount(own, pull[:, k], BUCKETS)
    raw = np.concatenate(
        [model.logits(pa.array([texts[k] for k in held[a : a + 256]], pa.string())) for a in range(0, len(held), 256)]
    )
    losses = {t: -np.log(softmax(raw / t)[np.arange(len(held)), target[held]] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
    model.temperature = float(min(losses, key=losses.get))
    chosen = softmax(raw / model.temperature)
    right = chosen.argmax(axis=1) == target[held]
    if right.any():
        chance = 1 / len(languages)
        floor = np.quantile(chosen.max(axis=1)[right], rejected_share)
        model.score_floor = float(min(floor, chance + 0.5 * (1 - chance)))
    return model


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train_on(docs: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Fit a model on about `per_language` labelled rows of each language (columns doc_id, text, lang).

    Of each sampled text it learns one excerpt of up to 1,000 characters and one of 20 to 200 characters, both from
    a random place. Without any labelled row the model knows no language. Counts come to the driver by language, as
    the model's weights do, so that the sample is drawn within the scan and no text is shuffled for it.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, WIDTH)), np.zeros((WIDTH, 0)))
    rows = F.create_map(*[F.lit(value) for size in sizes for value in (size["lang"], size["count"])])[F.col("lang")]
    chance = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) * rows
    place = F.pmod(F.xxhash64("doc_id", F.lit(6)), F.lit(1_000_003)) / 1_000_003
    length = F.lit(20) + F.pmod(F.xxhash64("doc_id", F.lit(8)), F.lit(181))
    cut = lambda size: F.substring("text", (place * F.greatest(F.length("text") - size, F.lit(0))).cast("int") + 1, size)
    sample = (
        labelled.where(chance < per_language * 1_000_000)
        .select("doc_id", "lang", cut(F.lit(1000)).alias("long"), cut(length.cast("int")).alias("short"))
        .orderBy("doc_id", "long")
        .collect()
    )
    return train([r.long for r in sample] + [r.short for r in sample], [r.lang for r in sample] * 2)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs with `lang_pred`, `score` (0 to 1) and `lang_rejected`, from the column text alone.

    `lang_pred` is "und", with score 0 and rejected, where the text is null or has no letter, or if the model knows
    no language. Other columns are kept; columns that already have one of the three names are replaced.
    """
    names = ["lang_pred", "score", "lang_rejected"]
    docs = docs.drop(*names)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [StructField(n, t) for n, t in zip(names, (StringType(), DoubleType(), BooleanType()), strict=True)]
    columns = [*docs.columns, *names]
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lang_pred")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches, size=FINE_SLICE_BYTES):
            found = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False) & bool(known.languages)
            best, score = np.full(batch.num_rows, UNDETERMINED, dtype=object), np.zeros(batch.num_rows)
            if found.any():
                chances = softmax(known.logits(batch.column("text")))
                best[found] = np.array(known.languages, dtype=object)[chances.argmax(axis=1)][found]
                score[found] = chances.max(axis=1)[found]
            added = [pa.array(best, pa.string()), pa.array(score), pa.array(~found | (score < known.score_floor))]
            yield pa.record_batch([*batch.columns[:-1], *added], columns)

    return docs.select("*", has_letter).mapInArrow(scored, StructType([*docs.schema.fields, *fields]))


def held_out() -> Column:
    """Whether a document is kept from training: the CRC-32 of its id, as text, is divisible by 5."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every text of `documents`; every fifth document is held out from training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train_on(docs.where(~held_out()))
    return predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_rejected"
    )
