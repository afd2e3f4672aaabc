"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import hashlib
import random

import pytest

from casework.llm.periodic_runs import collapse_runs, run_digest


def all_runs(words, min_words, repeats):
    found = []
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            run = words[i : i + length]
            if j > i and length >= max(min_words, repeats * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def without_repetitions(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def invented_texts(seed, n):
    """Made-up texts of few words, in which periodic stretches meet, overlap and nest."""
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "a", "a " * 9000, "Über x " * 7, "a b " * 6]
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 7)):
            part = [rng.choice(["a", "b", "ab", "é", "C", "c"][: rng.choice([2, 3, 6])]) for _ in range(rng.randint(1, 25))]
            words += (part * 7)[: rng.randint(1, len(part) * 6)]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


@pytest.mark.parametrize(("min_words", "repeats"), [(6, 4), (2, 3), (12, 5)])
def test_runs_equal_trying_all_periods(spark, min_words, repeats):
    texts = invented_texts(repeats, 600)
    docs = spark.createDataFrame([(i % 500, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    rows = collapse_runs(docs, min_words, repeats).collect()
    want = []
    for i, text in enumerate(texts):
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        runs = all_runs(words, min_words, repeats)
        want.append((i % 500, len(words), runs, without_repetitions(words, runs)))
    got = [(r["doc_id"], r["n_words"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(len(runs) for _, _, runs, _ in want) > 300


def test_digest(spark):
    docs = spark.createDataFrame([(1, "x a b a b a b a b a c c c c c c"), (None, "no run"), (3, None)], "doc_id bigint, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, run_digest(docs).collect()), key=repr) == [
        (1, 2, 1, 9, 2, 4500, sha("1,9,2\n10,6,1\n"), sha("x a b c")),
        (3, 0, None, None, None, None, sha(""), sha("")),
        (None, 0, None, None, None, None, sha(""), sha("no run")),
    ]


def test_empty_table(spark):
    assert run_digest(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
