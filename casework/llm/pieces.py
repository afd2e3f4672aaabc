"""SentencePiece encoding and decoding in numpy batches.

Texts are cut into units that no piece can cross: a run of word separators with the word after it. Distinct units of
equal length advance together. Substrings are hashed from running sums and looked up among the sorted hashes of the
pieces. For a unigram vocabulary a Viterbi search keeps, for every position, the best score and a backpointer. A BPE
vocabulary orders merges by its scores instead of weighing segmentations, so there each step joins the best pair of
every unit. Characters without a piece become byte pieces. Both give the ids that the vocabulary's own library gives.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from casework.llm.words import FINE_SLICE_BYTES, GRAM_BASE, Spans, code_points, mix, ranges, slices

SEPARATOR = "▁"
_LONG = 64
_NORMAL, _UNKNOWN, _CONTROL, _USER, _UNUSED, _BYTE = range(1, 7)


class Vocabulary:
    """Pieces as (text, score, type) in id order; `merges` for a BPE vocabulary."""

    def __init__(self, pieces: list[tuple[str, float, int]], merges: bool):
        self.merges = merges
        self.pieces = pieces
        words = [(text, score, k) for k, (text, score, kind) in enumerate(pieces) if kind in (_NORMAL, _USER)]
        lengths = np.array([len(text) for text, _, _ in words])
        ends = np.cumsum(lengths)
        keys = Spans(_values(code_points("".join(w[0] for w in words))), GRAM_BASE).hashes(ends - lengths, ends)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.scores = np.array([w[1] for w in words])[order]
        self.ids = np.array([w[2] for w in words])[order]
        self.longest = int(lengths.max())
        self.known = np.zeros(0x110000, dtype=bool)
        self.known[[ord(text) for text, _, _ in words if len(text) == 1]] = True
        self.bytes = {int(text[3:5], 16): k for k, (text, _, kind) in enumerate(pieces) if kind == _BYTE}
        self.unknown = next((k for k, p in enumerate(pieces) if p[2] == _UNKNOWN), 0)
        self.pairs = np.unique([ord(a) << 21 | ord(b) for text, _, _ in words for a, b in zip(text, text[1:], strict=False)])

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece .model file that normalises nothing."""
        from sentencepiece import sentencepiece_model_pb2

        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError(f"{path}: only vocabularies without normalisation and with a leading separator can be used")
        return cls([(p.piece, p.score, p.type) for p in model.pieces], model.trainer_spec.model_type == 2)

    def find(self, spans: Spans, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of the piece that equals each span, and whether there is one."""
        wanted = spans.hashes(starts, ends)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return at, self.keys[at] == wanted

    def score(self, spans: Spans, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        at, found = self.find(spans, starts, ends)
        return np.where(found, self.scores[at], -np.inf)

    @cached_property
    def spelled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all pieces as they appear in text, with the first byte and size of each."""
        texts = [
            bytes([int(text[3:5], 16)]) if kind == _BYTE else b"" if kind in (_CONTROL, _UNUSED) else text.replace(SEPARATOR, " ").encode()
            for text, _, kind in self.pieces
        ]
        sizes = np.array([len(t) for t in texts])
        return np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the number of ids of each."""
        padded = [SEPARATOR + t.replace(" ", SEPARATOR) if t else "" for t in texts]
        chars = code_points("".join(padded))
        if not len(chars):
            return np.zeros(0, dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        text_ends = np.cumsum([len(p) for p in padded])
        starts = self._unit_starts(chars, text_ends)
        sizes = np.diff(np.append(starts, len(chars)))
        spans = Spans(_values(chars), GRAM_BASE)
        _, pick, unit = np.unique(spans.hashes(starts, starts + sizes), return_index=True, return_inverse=True)
        heads = np.zeros(len(chars) + 1, dtype=bool)
        for size in np.unique(sizes[pick]):
            same = starts[pick][sizes[pick] == size]
            cut = self._merged if self.merges else self._best_path
            heads[same[:, None] + np.arange(size)] = cut(spans, chars, same, int(size))
        # Symbols of the distinct units, then their ids: one for a piece, several for the bytes of a character.
        inside = ranges(starts[pick], sizes[pick])
        last = np.repeat(starts[pick] + sizes[pick], sizes[pick])[heads[inside]]
        owner = np.repeat(np.arange(len(pick)), sizes[pick])[heads[inside]]
        begin = inside[heads[inside]]
        end = np.append(begin[1:], 0)
        end[np.append(owner[1:] != owner[:-1], True)] = last[np.append(owner[1:] != owner[:-1], True)]
        row, found = self.find(spans, begin, end)
        pool, place, count = [self.ids], np.where(found, row, 0), np.ones(len(row), dtype=np.int64)
        free = len(self.ids)
        missing = np.flatnonzero(~found)
        letters, which = np.unique(chars[begin[missing]], return_inverse=True)
        for k, letter in enumerate(letters):
            spelled = [self.bytes.get(b, self.unknown) for b in chr(letter).encode("utf-8", "replace")] if self.bytes else [self.unknown]
            place[missing[which == k]], count[missing[which == k]] = free, len(spelled)
            pool.append(np.array(spelled))
            free += len(spelled)
        ids = np.concatenate(pool)[ranges(place, count)]
        unit_sizes = np.bincount(owner, count, len(pick)).astype(np.int64)
        unit_starts = np.cumsum(unit_sizes) - unit_sizes
        totals = np.concatenate([[0], np.cumsum(unit_sizes[unit])])[np.searchsorted(starts, text_ends)]
        return ids[ranges(unit_starts[unit], unit_sizes[unit])], np.diff(totals, prepend=0)

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Texts of ids given one text after the other."""
        data, first, length = self.spelled
        out = data[ranges(first[ids], length[ids])]
        ends = np.concatenate([[0], np.cumsum(length[ids])])[np.concatenate([[0], np.cumsum(sizes)])]
        texts = (out[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False))
        return [t.removeprefix(" ") for t in texts]

    def _unit_starts(self, chars: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        separator, known = chars == ord(SEPARATOR), self.known[chars]
        cut = np.ones(len(chars) + 1, dtype=bool)
        cut[1:-1] = (separator[1:] & ~separator[:-1]) | ~known[1:] | ~known[:-1]
        cut[text_ends] = True
        starts = np.flatnonzero(cut)
        for k in np.flatnonzero(np.diff(starts) > _LONG):
            own = chars[starts[k] : starts[k + 1]].astype(np.int64)
            cut[starts[k] + 1 : starts[k + 1]] |= ~np.isin(own[:-1] << 21 | own[1:], self.pairs)
        return np.flatnonzero(cut[:-1])

    def _best_path(self, spans: Spans, chars: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """First characters of the symbols of the best segmentation of each unit."""
        best = np.full((size + 1, len(starts)), -np.inf)
        best[0] = 0
        back = np.zeros((size + 1, len(starts)), dtype=np.int64)
        for end in range(1, size + 1):
            for k in range(max(0, end - self.longest), end):
                worth = self.score(spans, starts + k, starts + end)
                if k == end - 1:
                    worth = np.where(np.isinf(worth), self.scores.min() - 10, worth)
                better = best[k] + worth > best[end]
                best[end] = np.where(better, best[k] + worth, best[end])
                back[end] = np.where(better, k, back[end])
        heads, at = np.zeros((len(starts), size), dtype=bool), np.full(len(starts), size)
        while at.any():
            left = np.flatnonzero(at)
            at[left] = back[at[left], left]
            heads[left, at[left]] = True
        return heads

    def _merged(self, spans: Spans, chars: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """First characters of the symbols left when no pair of any unit can be joined."""
        if size > _LONG:
            return np.array([self._merged_long(spans, int(s), size) for s in starts])
        n = len(starts)
        heads = np.ones((n, size), dtype=bool)
        after = np.tile(np.arange(1, size + 2), (n, 1))
        before = np.tile(np.arange(-1, size), (n, 1))
        worth = np.full((n, size), -np.inf)
        for k in range(size - 1):
            worth[:, k] = self.score(spans, starts + k, starts + k + 2)
        rows = np.arange(n)
        while len(rows):
            at = worth[rows].argmax(axis=1)
            open_ = worth[rows, at] > -np.inf
            rows, at = rows[open_], at[open_]
            middle = after[rows, at]
            end = after[rows, middle]
            heads[rows, middle] = False
            worth[rows, middle] = -np.inf
            after[rows, at], before[rows, end] = end, at
            worth[rows, at] = -np.inf
            more = end < size
            r, a = rows[more], at[more]
            worth[r, a] = self.score(spans, starts[r] + a, starts[r] + after[r, end[more]])
            more = at > 0
            r, a = rows[more], before[rows, at][more]
            worth[r, a] = self.score(spans, starts[r] + a, starts[r] + end[more])
        return heads

    def _merged_long(self, spans: Spans, start: int, size: int) -> np.ndarray:
        """The same for one long unit, with a queue of pairs."""
        after, before, heads = list(range(1, size + 2)), list(range(-1, size)), np.ones(size, dtype=bool)
        at = start + np.arange(size - 1)
        queue = [(-w, k, k + 2) for k, w in enumerate(self.score(spans, at, at + 2)) if w > -np.inf]
        heapq.heapify(queue)
        while queue:
            _, k, end = heapq.heappop(queue)
            if not heads[k] or after[k] >= size or after[after[k]] != end:
                continue
            heads[after[k]] = False
            after[k], before[end] = end, k
            for a, b in ((k, after[end] if end < size else 0), (before[k], end)):
                if a >= 0 and b:
                    worth = self.score(spans, np.array([start + a]), np.array([start + b]))[0]
                    if worth > -np.inf:
                        heapq.heappush(queue, (-worth, a, b))
        return heads


def _values(chars: np.ndarray) -> np.ndarray:
    return mix(chars.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """docs with `tokens` (ids of the column text) and `restored` (whether decoding them gives the text again).

    Null and empty texts have no tokens. Only a text that itself holds the separator character is not restored.
    Other columns are kept; columns that already have one of the two names are replaced.
    """
    docs = docs.drop("tokens", "restored")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = [*docs.columns, "tokens", "restored"]
    added = [StructField("tokens", ArrayType(IntegerType())), StructField("restored", BooleanType())]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=2 * FINE_SLICE_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids, sizes = shared.value.encode(texts)
            same = [a == b for a, b in zip(shared.value.decode(ids, sizes), texts, strict=True)]
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), ids.astype(np.int32))
            yield pa.record_batch([*batch.columns, lists, pa.array(same)], names)

    return docs.mapInArrow(encoded, StructType([*docs.schema.fields, *added]))


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    """The 32,000-piece vocabulary of a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return Vocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every text of `documents`, their number, and whether they decode to the text."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, default_vocabulary()).select(
        "doc_id", "tokens", F.size("tokens").alias("n_tokens"), "restored"
    )
