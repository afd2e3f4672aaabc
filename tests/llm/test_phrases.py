"""Collocations against counting every phrase in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from casework.llm import phrases, quotient_filter


def counted_phrases(rows, least, percent, most):
    """The same report by plain counting."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in found.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i : i + n]] = max(longer[p[i : i + n]], a)
        scored = []
        for p, a in found.items():
            if longer[p] and 100 * longer[p] >= percent * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def invented_rows(seed, n=2000):
    rng = random.Random(seed)
    words = ["new", "New", "york", "city", "über", "a", "the", "of", "state", "supreme", "court", "x1"]
    rows = []
    for _ in range(n):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\x0b"]) for _ in range(rng.randint(0, 30)))
        rows.append((text + rng.choice(["", " the supreme court of new york"]), rng.choice(["en", "de", None, "und", ""])))
    return [*rows, (None, "en"), ("", None), ("  \n ", "fr"), ("of the " * 5000, "en"), ("of the " * 5000, "en")]


@pytest.mark.parametrize("per_language", [2000, 7])
def test_phrases_equal_plain_counts(spark, monkeypatch, per_language):
    rows = invented_rows(1)
    docs = spark.createDataFrame([(*row, 1, "k") for row in rows], "text string, lang string, ids int, key string")
    want = counted_phrases(rows, 30, 80, per_language)
    assert len(want) > 20
    assert sorted(map(tuple, phrases.collocations(docs, per_language=per_language).collect())) == want
    # A vocabulary that takes several passes gives the same phrases.
    monkeypatch.setattr(phrases, "KEYS_AT_ONCE", 5)
    assert sorted(map(tuple, phrases.collocations(docs, per_language=per_language).collect())) == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(docs).collect() == []


@pytest.mark.parametrize("n", [2, 3, 4])
def test_filters_are_lossless(n):
    rng = np.random.default_rng(n)
    ids = rng.integers(1, 2**31, (500, n))[rng.integers(0, 500, 4000)]
    values, counts = quotient_filter.summed(quotient_filter.permuted(ids), np.ones(len(ids), dtype=np.int64))
    rows = quotient_filter.packed_filters(values, counts, 7).to_pylist()
    back = [quotient_filter.unpacked_filter(*list(row.values())[1:]) for row in rows]
    found = quotient_filter.restored(np.concatenate([v for v, _ in back]), n)
    assert Counter(map(tuple, ids.tolist())) == dict(zip(map(tuple, found.tolist()), np.concatenate([c for _, c in back]).tolist(), strict=True))
