"""Canonical chat turns from transcripts, with speaker roles recovered by a hidden Markov model.

A row's text may hold several turns: a line that opens with a speaker marker ("User:", "### Assistant:") begins a new
one. The hidden states are the roles. What is seen of a turn is its marker (from the text, else the row's role
label), the length of its text, its number of lines and whether it ends in a question. Start, transition and
feature probabilities are counted by Spark over turns with a known marker. The Viterbi path through a
conversation gives each turn its role, also where markers are missing or odd.

Rows are sorted over all tasks by conversation and turn, so a long conversation may lie in several. Each task sums up
the conversations at its two ends in a small matrix of best scores. From these follow the scores with which the
next task goes on and the role with which each ends: the path is that of one pass through the whole conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.components import checkpointed

ROLES = ("system", "user", "assistant")
#: Names under which speakers appear in transcripts.
MARKERS = {
    "system": "system", "instructions": "system",
    "user": "user", "human": "user", "customer": "user", "question": "user", "prompter": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "model": "assistant", "gpt": "assistant",
    "answer": "assistant", "agent": "assistant",
}
#: Names that also head lines of ordinary texts. They mark speakers only in a text that begins with a marker.
EVERYDAY = {"instructions", "customer", "question", "model", "answer", "agent"}
#: Share of markers that name the right speaker.
TRUST = 0.995
OUTPUT_ROWS = 2_000
_LENGTHS, _LINES = 16, 4
_SPEAKER = re.compile(rf"^[#*\[<|\s]*({'|'.join(MARKERS)})[*\]>|\s]*:[*\s]*", re.IGNORECASE | re.MULTILINE)


@dataclass
class RoleModel:
    """Log probabilities: start (role), moves (role, next role), features (role, length, lines, question)."""

    start: np.ndarray
    moves: np.ndarray
    features: np.ndarray

    def emitted(self, markers: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Score of what is seen of each turn, by role; `markers` holds role numbers, or -1 without a marker."""
        named = np.log(np.where(markers[:, None] == np.arange(len(ROLES)), TRUST, (1 - TRUST) / 2))
        return self.features[:, seen].T + np.where(markers[:, None] >= 0, named, 0)

    def decode(
        self, markers: np.ndarray, seen: np.ndarray, before: np.ndarray | None = None, last: int | None = None
    ) -> np.ndarray:
        """Most probable roles of consecutive turns.

        `before` has the scores of the turn before the first, by role, if the conversation began earlier; `last` is the
        role of the last turn if it is settled by later ones.
        """
        emitted = self.emitted(markers, seen)
        score = (self.start if before is None else (before[:, None] + self.moves).max(axis=0)) + emitted[0]
        back = np.zeros((len(markers), len(ROLES)), dtype=np.int8)
        for k in range(1, len(markers)):
            reach = score[:, None] + self.moves
            back[k] = reach.argmax(axis=0)
            score = reach.max(axis=0) + emitted[k]
        path = np.empty(len(markers), dtype=np.int64)
        path[-1] = score.argmax() if last is None else last
        for k in range(len(markers) - 1, 0, -1):
            path[k - 1] = back[k, path[k]]
        return path

    def summary(self, markers: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Best scores that end in each role (columns), by the role before the first turn; last row: no turn before."""
        emitted = self.emitted(markers, seen)
        scores = np.vstack([self.moves, self.start]) + emitted[0]
        for turn in emitted[1:]:
            scores = (scores[:, :, None] + self.moves).max(axis=1) + turn
        return scores


def split_turns(text: str | None, label: str | None) -> list[tuple[int, str]]:
    """Turns in a text as (role number of the marker or -1, text without the marker).

    A text whose label names a role is one turn; only a first marker that repeats the label goes. In other texts each
    role goes by the first name that marks it. Lines that open with any further name belong to the turn around them.
    """
    text, label = text or "", (label or "").strip().lower()
    found = list(_SPEAKER.finditer(text))
    opens = bool(found) and not text[: found[0].start()].strip()
    if label in MARKERS:
        repeated = opens and found[0][1].lower() == label
        return [(ROLES.index(MARKERS[label]), text[found[0].end() if repeated else 0 :].strip())]
    names: dict[str, str] = {}
    speakers = []
    for marker in found:
        name = marker[1].lower()
        if (opens or name not in EVERYDAY) and names.setdefault(MARKERS[name], name) == name:
            speakers.append(marker)
    starts = [*(marker.start() for marker in speakers), len(text)]
    turns = [(-1, text[: starts[0]])] if not speakers or text[: starts[0]].strip() else []
    for marker, end in zip(speakers, starts[1:], strict=True):
        turns.append((ROLES.index(MARKERS[marker[1].lower()]), text[marker.end() : end]))
    return [(role, part.strip()) for role, part in turns]


def feature(text: str) -> int:
    """Number of the feature combination of a turn's text."""
    lines = min(text.count("\n"), _LINES - 1)
    return (min(len(text).bit_length(), _LENGTHS - 1) * _LINES + lines) * 2 + text.endswith("?")


@dataclass
class _Run:
    """Consecutive turns of one conversation within a task."""

    conv_id: object
    turn: list
    part: list[int]
    text: list[str]
    markers: np.ndarray
    seen: np.ndarray


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[_Run]:
    """The conversations of sorted rows; a row without a conv_id is one of its own."""
    rows = (row for batch in batches for row in batch.to_pylist())
    single = count()
    for (conv_id, _), own in groupby(rows, lambda r: (r["conv_id"], next(single) if r["conv_id"] is None else None)):
        turns = [
            (row["turn"], part, text, marker)
            for row in own
            for part, (marker, text) in enumerate(split_turns(row["text"], row["role"]))
        ]
        turn, part, text, markers = (list(column) for column in zip(*turns, strict=True))
        yield _Run(conv_id, turn, part, text, np.array(markers), np.array([feature(t) for t in text]))


def _in_order(turns: DataFrame) -> DataFrame:
    """Rows sorted over all tasks by conversation and turn, written once so that later passes find the same tasks."""
    keys = ["conv_id", "turn", "tie"]
    rows = turns.select("conv_id", "turn", "role", "text", F.xxhash64("role", "text").alias("tie"))
    return checkpointed(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)).withColumn("task", F.spark_partition_id())


def train_roles(turns: DataFrame) -> RoleModel:
    """Count starts, moves and features over turns with a marker; every count starts at one."""
    return _trained(_in_order(turns))


def _trained(ordered: DataFrame) -> RoleModel:
    size, features = len(ROLES), _LENGTHS * _LINES * 2

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, moves, seen = np.zeros(size, int), np.zeros((size, size), int), np.zeros((size, features), int)
        for run in _runs(batches):
            known = run.markers >= 0
            np.add.at(seen, (run.markers[known], run.seen[known]), 1)
            both = known[1:] & known[:-1]
            np.add.at(moves, (run.markers[:-1][both], run.markers[1:][both]), 1)
            if known[0] and run.turn[0] == 0:
                start[run.markers[0]] += 1
        counts = np.concatenate([start, moves.ravel(), seen.ravel()])
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(at), pa.array(counts[at])], ["at", "n"])

    counts = np.ones(size + size * size + size * features)
    for row in ordered.drop("task").mapInArrow(counted, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[row["at"]] += row["n"]
    start, moves, seen = np.split(counts, [size, size + size * size])
    moves, seen = moves.reshape(size, size), seen.reshape(size, features)
    return RoleModel(
        np.log(start / start.sum()), np.log(moves / moves.sum(1, keepdims=True)), np.log(seen / seen.sum(1, keepdims=True))
    )


def canonical_turns(turns: DataFrame, model: RoleModel) -> DataFrame:
    """Turns in canonical form: conv_id, turn, part, role, `rendered` ("<|role|>", a newline, the text).

    `turns` has conv_id, turn, role (a speaker label or null) and text; other columns are not read. A row whose text
    holds several turns gives several parts. Null texts are empty turns. Turns without a number come first, repeated
    rows stay, and a row without a conv_id is a conversation of its own. Conversations may have any length.
    """
    return _decoded(_in_order(turns), model)


def _decoded(ordered: DataFrame, model: RoleModel) -> DataFrame:
    joints = _joints(ordered, model)
    id_type, turn_type = (ordered.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    schema = f"conv_id {id_type}, turn {turn_type}, part int, role string, rendered string"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        while first is not None and not first.num_rows:
            first = next(batches, None)
        if first is None:
            return
        before, last = joints.get(first["task"][0].as_py(), (None, None))
        types = [first.schema.field("conv_id").type, first.schema.field("turn").type, pa.int32(), pa.string(), pa.string()]
        columns: list[list] = [[] for _ in types]
        runs = _runs(_chained(first, batches))
        run = next(runs)
        while run is not None:
            following = next(runs, None)
            path = model.decode(run.markers, run.seen, before, last if following is None else None)
            roles = [ROLES[k] for k in path]
            rendered = [f"<|{role}|>\n{text}" for role, text in zip(roles, run.text, strict=True)]
            for column, more in zip(columns, ([run.conv_id] * len(roles), run.turn, run.part, roles, rendered), strict=True):
                column.extend(more)
            run, before = following, None
            if run is None or len(columns[0]) >= OUTPUT_ROWS:
                arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
                yield pa.record_batch(arrays, ["conv_id", "turn", "part", "role", "rendered"])
                columns = [[] for _ in types]

    return ordered.mapInArrow(decode, schema)


def _chained(first: pa.RecordBatch, others: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from others


def _joints(ordered: DataFrame, model: RoleModel) -> dict[int, tuple[np.ndarray | None, int | None]]:
    """For tasks that share a conversation with a neighbour: the scores before their first turn, the role of their last.

    At most two summaries of 12 numbers for each task come to the driver.
    """

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = []

        def noted() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                task.extend(batch["task"][:1].to_pylist())
                yield batch

        first = last = None
        for last in _runs(noted()):
            first = first or last
        if first is not None:
            runs = [first] if first is last else [first, last]
            summaries = [model.summary(run.markers, run.seen).ravel().tolist() for run in runs]
            ids = [None if run.conv_id is None else str(run.conv_id) for run in runs]
            yield pa.record_batch([pa.array([task[0]], pa.int32()), pa.array([ids], pa.list_(pa.string())), pa.array([summaries])], ["task", "ids", "scores"])

    rows = ordered.mapInArrow(ends, "task int, ids array<string>, scores array<array<double>>").collect()
    rows.sort(key=lambda row: row["task"])
    scores = [[np.array(s).reshape(-1, len(ROLES)) for s in row["scores"]] for row in rows]
    goes_on = [a["ids"][-1] is not None and a["ids"][-1] == b["ids"][0] for a, b in pairwise(rows)]
    before: list[np.ndarray | None] = [None] * len(rows)
    for k, joined in enumerate(goes_on):
        if joined:
            through = before[k] is not None and len(scores[k]) == 1
            before[k + 1] = (before[k][:, None] + scores[k][0][:-1]).max(axis=0) if through else scores[k][-1][-1]
    last: list[int | None] = [None] * len(rows)
    for k in reversed(range(len(goes_on))):
        if goes_on[k]:
            reach = before[k + 1][:, None] + scores[k + 1][0][:-1]
            settled = last[k + 1] if len(scores[k + 1]) == 1 else None
            end = reach.max(axis=0).argmax() if settled is None else settled
            last[k] = int(reach[:, end].argmax())
    return {row["task"]: (b, e) for row, b, e in zip(rows, before, last, strict=True) if b is not None or e is not None}


def conversation_turns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every turn of `conversations` in canonical form, with roles by a model trained on the labelled turns."""
    ordered = _in_order(spark.read.parquet(f"{base_dir}/conversations.parquet"))
    return _decoded(ordered, _trained(ordered))
