"""Speaker turns against a search over all role paths and one pass through a whole conversation.

All chat turns are made up for the tests.
"""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from casework.llm import chat_turns

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(3)
    start, moves, seen = rng.random(3), rng.random((3, 3)), rng.random((3, 128))
    return chat_turns.RoleModel(np.log(start), np.log(moves), np.log(seen))


@pytest.fixture
def many_tasks(spark):
    """Sorted rows stay in as many tasks as there are shuffle partitions."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_path_is_the_best_of_all(model):
    chosen = random.Random(1)
    for size in (1, 2, 6):
        markers = np.array(chosen.choices([-1, 0, 1, 2], k=size))
        seen = np.array(chosen.choices(range(128), k=size))
        emitted = model.emitted(markers, seen)

        def score(path):
            steps = sum(model.moves[a, b] for a, b in itertools.pairwise(path))
            return model.start[path[0]] + steps + sum(emitted[k, role] for k, role in enumerate(path))

        assert model.decode(markers, seen).tolist() == list(max(itertools.product(range(3), repeat=size), key=score))


def test_conversation_over_many_tasks_equals_one_pass(spark, model, many_tasks):
    chosen = random.Random(2)
    lengths = {1: 3, 5: 25_000, 6: 2, 7: 4_000}
    turns = [
        (conv_id, turn, chosen.choice([None, None, "user", "assistant"]), "x" * chosen.choice([1, 9, 70]) + chosen.choice(["", "?"]))
        for conv_id, size in lengths.items()
        for turn in range(size)
    ]
    found = {}
    for row in chat_turns.canonical_turns(spark.createDataFrame(turns, SCHEMA), model).collect():
        found.setdefault(row.conv_id, {})[row.turn] = row.role
    for conv_id in lengths:
        own = [t for t in turns if t[0] == conv_id]
        markers = np.array([-1 if role is None else chat_turns.ROLES.index(role) for _, _, role, _ in own])
        path = model.decode(markers, np.array([chat_turns.feature(text) for *_, text in own]))
        assert [found[conv_id][k] for k in range(len(own))] == [chat_turns.ROLES[k] for k in path]


def test_rows_without_conversation_spread_over_tasks(spark, model, many_tasks):
    turns = [(None, k, "user", f"Text {k}") for k in range(4_000)] + [(None, None, None, None)] * 3
    ordered = chat_turns._in_order(spark.createDataFrame(turns, SCHEMA))
    assert max(row["count"] for row in ordered.groupBy("task").count().collect()) < 2_000
    found = chat_turns._decoded(ordered, model).collect()
    assert len(found) == len(turns)
    assert sum(row.turn is None and row.rendered.endswith("|>\n") for row in found) == 3


@pytest.mark.parametrize(
    ("label", "text", "turns"),
    [
        ("assistant", "An FAQ:\nQuestion: How?\nAnswer: So.", [(2, "An FAQ:\nQuestion: How?\nAnswer: So.")]),
        ("assistant", "Assistant: Hello", [(2, "Hello")]),
        ("user", "Question: How?", [(1, "Question: How?")]),
        (None, "An FAQ:\nQuestion: How?\nAnswer: So.", [(-1, "An FAQ:\nQuestion: How?\nAnswer: So.")]),
        (None, "Question: How?\nAnswer: So.", [(1, "How?"), (2, "So.")]),
        (None, "User: Write an FAQ\n### Assistant: Here:\nQuestion: How?", [(1, "Write an FAQ"), (2, "Here:\nQuestion: How?")]),
        (None, "Hello\nBot: Hi\nHuman: Bye", [(-1, "Hello"), (2, "Hi"), (1, "Bye")]),
        ("narrator", None, [(-1, "")]),
    ],
)
def test_only_speakers_begin_turns(label, text, turns):
    assert chat_turns.split_turns(text, label) == turns


def test_empty_table(spark, model):
    turns = spark.createDataFrame([], SCHEMA)
    assert chat_turns.canonical_turns(turns, chat_turns.train_roles(turns)).count() == 0
