"""Text operations against brute-force versions, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from casework.llm import (
    chat_turns,
    decontamination,
    language_id,
    licence_scan,
    line_duplicates,
    main_text,
    near_duplicates,
    pieces,
    repeated_passages,
)

DOCS = "doc_id long, text string, anchor string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, size: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=chosen.randint(2, 7))) for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    """Texts with shared passages, copies, near copies, nulls, blanks, a long text and a repeated row."""
    shared = prose(1, 45)
    near = prose(2, 120).split()
    changed = [*near[:60], "other", *near[61:]]
    texts = [prose(k, 80) for k in range(10, 18)]
    texts += [f"{prose(30, 20)} {shared} {prose(31, 9)}", f"{shared}\n{prose(32, 50)}", " ".join(near), " ".join(changed).upper()]
    texts += [None, "", " \n\t", "one two", "one two", prose(40, 20_000), "a " * 200, texts[0]]
    rows = [(k, text, "extra") for k, text in enumerate(texts)]
    return [*rows, rows[3]]


def test_repeated_passages_equal_brute_force(spark, rows):
    window = 35
    words = [WORD.findall(text or "") for _, text, _ in rows]
    seen = Counter(tuple(w[k : k + window]) for w in words for k in range(len(w) - window + 1))
    expected = Counter()
    for (doc_id, _, _), own in zip(rows, words, strict=True):
        gone = set()
        for k in range(len(own) - window + 1):
            if seen[tuple(own[k : k + window])] > 1:
                gone.update(range(k, k + window))
        expected[doc_id, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)] += 1
    found = repeated_passages.strip_repeated_passages(spark.createDataFrame(rows, DOCS), window, cells=1 << 20)
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found.collect()) == expected


def test_near_duplicate_groups_equal_brute_force(spark, rows):
    sets = {}
    for doc_id, text, _ in rows:
        own = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a, of_a in sets.items():
            for b, of_b in sets.items():
                if of_a and 100 * len(of_a & of_b) >= 85 * len(of_a | of_b):
                    group[a] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in sets
    }


def test_lines_one_edit_apart_keep_the_earliest(spark):
    line = "The quick brown fox jumps over the lazy dog"
    texts = [line, line.upper() + "\nshort", line[:-1], line.replace("quick", "slow"), None, "", "A" + line, "short"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, _note string")
    found = {r.doc_id: (r.text, r._note) for r in line_duplicates.without_repeated_lines(docs).collect()}
    expected = [line, "short", "", texts[3], None, "", "", ""]
    assert found == {k: (t, "x") for k, t in enumerate(expected)}


def test_lines_of_long_batches_take_bounded_memory():
    """A megabyte of text is not turned into numbers at once, and still gives the content of equal lines once."""
    texts = ["\n".join([prose(k, 12) for k in range(40)] + [prose(1000 + 20 * n + k, 12) for k in range(20)]) for n in range(200)]
    numbers = pa.array(range(len(texts)))
    batch = pa.record_batch([numbers, numbers, pa.array(texts)], ["doc_id", "_key", "text"])
    assert 500_000 < batch.column("text").nbytes < 1_000_000
    bits = np.full((2, line_duplicates.CELLS // 8), 255, dtype=np.uint8)
    tracemalloc.start()
    try:
        found = pa.Table.from_batches(line_duplicates._open_lines(iter([batch]), 20, bits))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.num_rows == 200 * 60
    assert len(found["content"].drop_null()) == len(found["l1"].unique()) == 40 + 200 * 20
    assert peak < 30_000_000


def test_lines_equal_brute_force(spark):
    def near(a: str, b: str) -> bool:
        if len(a) > len(b):
            a, b = b, a
        k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
        return len(a) >= 20 and (a[k:] == b[k + 1 :] or a[k + 1 :] == b[k + 1 :])

    chosen = random.Random(8)
    pool = [prose(k, chosen.randint(1, 9)) for k in range(60)] + ["}", "---", "", "Chapter 1", "Chapter 2", "1", "é"]
    docs = []
    for doc_id in range(60):
        lines = []
        for line in chosen.choices(pool, k=chosen.randint(0, 14)):
            at, edit = chosen.randrange(len(line) + 1), chosen.choice(["", "", "x", "drop", "upper"])
            changed = {"x": line[:at] + "x" + line[at:], "drop": line[:at] + line[at + 1 :], "upper": f" {line.upper()}  "}
            lines.append(changed.get(edit, line))
        docs.append((doc_id, "\n".join(lines)))
    earlier, expected = [], {}
    for doc_id, text in docs:
        kept = []
        for line in text.split("\n"):
            content = " ".join(line.lower().split())
            compared = len(content) >= 20 or any(map(str.isalnum, content))
            if not (compared and any(content == other or near(content, other) for other in earlier)):
                kept.append(line)
            if compared:
                earlier.append(content)
        expected[doc_id] = "\n".join(kept)
    found = line_duplicates.without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {row.doc_id: row.text for row in found.collect()} == expected


def test_benchmark_items_equal_brute_force(spark):
    """Items that stand whole in a text, at every length; longer ones also with a word put in between."""
    chosen = random.Random(9)
    items = [(k, prose(100 + k, k % 12 + 1)) for k in range(48)]
    docs = []
    for k in range(80):
        (_, first), (_, second) = chosen.sample(items, 2)
        docs.append((k, f"{prose(200 + k, 15)} {first.upper()}, {second} {prose(300 + k, 15)}" if k % 4 else first))
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if f" {item} " in f" {text.lower().replace(',', '')} "
    }
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_matches(*tables).collect()
    whole = {(r.doc_id, r.item_id) for r in found if r.covered == 1}
    assert whole == expected
    gone = {r.doc_id for r in found if r.item_words >= 5 or r.item_words == r.doc_words}
    assert {r.doc_id for r in decontamination.without_contaminated(*tables).collect()} == {k for k, _ in docs} - gone
    assert gone >= {k for k, _ in docs if k % 4 == 0}


def test_reordered_benchmark_passages_are_found(spark):
    item = prose(5, 40).split()
    texts = [
        " ".join([*prose(6, 30).split(), *item[20:], "then", *item[:20]]),
        " ".join(item[:20]),
        None,
        prose(7, 200),
        " ".join(item).upper(),
    ]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.covered) for r in found} == {(0, 1, 1.0), (4, 1, 1.0)}
    assert decontamination.without_contaminated(docs, items).count() == 3


def test_token_ids_equal_the_library_and_decode_to_the_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["", " ", "Hello  world ", "a\n\nb\t c", "日本語 🙂 é", "a" * 300 + " " + "ab" * 90, "<s> </s>", prose(3, 500)]
    vocabulary = pieces.default_vocabulary()
    ids, sizes = vocabulary.encode(texts)
    ends = sizes.cumsum()
    assert [ids[e - n : e].tolist() for e, n in zip(ends, sizes, strict=True)] == [library.encode(t) for t in texts]
    assert vocabulary.decode(ids, sizes) == texts


def test_unigram_vocabulary_takes_the_best_path():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -2.5, "▁a": -2.2, "ba": -1.0, "bab": -6.0}
    vocabulary = pieces.Vocabulary([("<unk>", 0.0, 2), *[(p, s, 1) for p, s in scores.items()]], merges=False)
    names = ["<unk>", *scores]

    def best(text: str) -> float:
        return max((scores[text[:k]] + best(text[k:]) for k in range(1, len(text) + 1) if text[:k] in scores), default=-1e9) if text else 0.0

    for text in ("a", "abab", "baba ab", "bbaab"):
        ids, _ = vocabulary.encode([text])
        unit = "▁" + text.replace(" ", "▁")
        assert "".join(names[k] for k in ids) == unit
        assert sum(scores[names[k]] for k in ids) == pytest.approx(best(unit))


def test_languages_are_told_apart_and_strange_texts_rejected(spark):
    words = {"aa": "the and with from this that have", "bb": "der die und nicht eine sich auch", "cc": "les des une dans pour avec sur"}
    chosen = random.Random(4)
    docs = [(k, " ".join(chosen.choices(words[lang].split(), k=30)), lang) for k in range(300) for lang in [list(words)[k % 3]]]
    model = language_id.train([d[1] for d in docs[60:]], [d[2] for d in docs[60:]])
    table = spark.createDataFrame([*docs[:60], (900, None, "aa"), (901, "123 ?!", "aa")], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language_id.predict(table, model).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in docs[:60])
    assert all(found[k].lang_pred == "und" and found[k].score == 0 and found[k].lang_rejected for k in (900, 901))


def test_main_text_leaves_out_everything_beside_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
    <nav><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></nav><div class="ad-box"><p>Buy now</p></div>
    <article><h1>A &amp; B</h1><p>First  <b>para</b>graph&nbsp;here.<p>Yes.<div class=share>Share</div>
    <form><input><p>Mail</p></form><p>Last one.</p></article><section id="comments"><p>Great text!</p></section>
    <footer>Imprint</footer></body></html>"""
    assert main_text.main_text(page) == "A & B\n\nFirst paragraph here.\n\nYes.\n\nLast one."
    assert main_text.main_text(None) == main_text.main_text("") == ""


def test_main_text_keeps_every_part_of_the_article():
    first, second = (f"<p>{prose(k, 30)}</p><p>{prose(k + 1, 30)}</p>" for k in (50, 52))
    texts = [prose(k, 30) for k in range(50, 54)]
    sources = "<ul>" + "".join(f"<li><a href={k}>Source {k}</a></li>" for k in range(5)) + "</ul>"
    names = [f"Source {k}" for k in range(5)]
    title = "<h1><a href=/>Title</a></h1>"
    nav = "<nav><a href=/>Home</a></nav><div><p>Slogan</p></div><nav><a href=/>Top</a></nav>"
    links = "<div><ul>" + "<li><a href=/>Elsewhere</a></li>" * 6 + "</ul></div>"
    advert = "<div class=ad>Buy</div><aside>Aside</aside>"

    def blocks(page: str) -> list[str]:
        return main_text.main_text(f"<html><body>{nav}{page}{links}</body></html>").split("\n\n")

    for opening, closing in (("<article>", "</article>"), ("<main>", "</main>"), ("<div id=text>", "</div>"), ("", "")):
        assert blocks(opening + title + first + sources + second + closing) == ["Title", *texts[:2], *names, *texts[2:]]
        assert blocks(opening + first + advert + second + closing) == texts
    assert blocks(f"<article>{first}{second}{sources}</article>") == [*texts, *names]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>Hello</p>", "Hello"),
        ("plain text", "plain text"),
        ("<p>One.</p><p>Two.</p><footer>Imprint</footer>", "One.\n\nTwo."),
        ("<p title='a hidden gem'>Seen</p>", "Seen"),
        ('<div class="text-lg hidden md:block"><p>Seen on wide screens</p></div>', "Seen on wide screens"),
        ("<p>Seen</p><p hidden>Not</p><p hidden=''>Not</p><p style='color:red; display: none'>Not</p>", "Seen"),
        ("<div class=share-buttons>Tweet</div><p>Text of it</p><div id=comments>Nice!</div>", "Text of it"),
    ],
)
def test_main_text_of_pages_without_article(page, text):
    assert main_text.main_text(page) == text
    assert main_text.main_text(f"<html><body>{page}</body></html>") == text


def test_main_text_keeps_parts_named_like_page_furniture():
    texts = [prose(k, 30) for k in range(60, 63)]
    parts = f"""<h2 id="search">Search</h2><p>{texts[0]}</p><section id="related-work"><p>{texts[1]}</p></section>
    <div class="market-share"><p>{texts[2]}</p></div>"""
    for page in (f"<article>{parts}</article>", f"<div>{parts}</div>", f"<form id=all action=/><div>{parts}</div></form>"):
        assert main_text.main_text(f"<body>{page}</body>") == "\n\n".join(["Search", *texts])


def test_licences_by_wording(spark):
    texts = ["x\nLicensed under the Apache License, Version 2.0.\ny", licence_scan._PERMISSION, "nothing here", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licence for r in licence_scan.find_licences(docs).collect()}
    assert found == {0: "Apache-2.0", 1: "MIT", 2: None, 3: None, 4: None}


def test_similar_licences_are_told_apart(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version."
    commons = "This work is licensed under a Creative Commons Attribution-{} 4.0 International License."
    opening, clauses, names = licence_scan._BSD_OPENING, licence_scan._BSD_CLAUSES, licence_scan._BSD_NAMES
    texts = [
        (gnu.format("program", "General", 2), "GPL-2.0"),
        (gnu.format("program", "General", 3), "GPL-3.0"),
        (gnu.format("program", "Affero General", 3), "AGPL-3.0"),
        (gnu.format("program", "Lesser General", 3), "LGPL-3.0"),
        (gnu.format("library", "Lesser General", 2.1), "LGPL-2.1"),
        (commons.format("NonCommercial-ShareAlike"), "CC-BY-NC-SA-4.0"),
        (commons.format("NonCommercial-NoDerivatives"), "CC-BY-NC-ND-4.0"),
        (commons.format("NoDerivatives"), "CC-BY-ND-4.0"),
        (f"{opening}\n\n{clauses}", "BSD-2-Clause"),
        (f"{opening}\n\n{clauses}\n\n{names}", "BSD-3-Clause"),
        (opening + clauses, "BSD-2-Clause"),
        (opening + clauses + names, "BSD-3-Clause"),
    ]
    texts += [(text, name) for name, wordings in licence_scan.TEMPLATES.items() if name != licence_scan._BSD for text in wordings]
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licence_scan.find_licences(docs).collect()}
    assert found == {k: [name] for k, (_, name) in enumerate(texts)}


def test_licences_within_longer_lines(spark):
    texts = [
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
        (f"{prose(60, 50)} {licence_scan._gnu('Lesser General', '3')} {prose(61, 50)}", ["LGPL-3.0"]),
        (f"{prose(62, 50)} Licensed under CC BY-NC-SA 4.0. {prose(63, 9)} {licence_scan._PERMISSION} x", ["CC-BY-NC-SA-4.0", "MIT"]),
        ("MIT License", []),
        ("Permits licenses; the general public may visit the creative commons room.", []),
    ]
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licence_scan.find_licences(docs).collect()}
    assert found == {k: names for k, (_, names) in enumerate(texts)}


def test_roles_are_recovered_without_markers(spark):
    turns = []
    for k in range(60):
        turns += [(k, 0, "user", f"Question {k}?"), (k, 1, "assistant", prose(k, 40)), (k, 2, "user", "And then?"), (k, 3, "assistant", prose(-k, 50))]
    schema = "conv_id long, turn long, role string, text string"
    model = chat_turns.train_roles(spark.createDataFrame(turns, schema))
    bare = [(c, t, None, text) for c, t, _, text in turns[:40]] + [(99, 0, None, "Human: Hi\nBot: Hello"), (98, None, "odd", None)]
    found = chat_turns.canonical_turns(spark.createDataFrame(bare, schema), model).collect()
    roles = {(r.conv_id, r.turn, r.part): r.role for r in found}
    assert all(roles[c, t, 0] == role for c, t, role, _ in turns[:40])
    assert (roles[99, 0, 0], roles[99, 0, 1]) == ("user", "assistant")


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert repeated_passages.strip_repeated_passages(docs, cells=1 << 20).count() == 0
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert line_duplicates.without_repeated_lines(docs).count() == 0
    assert licence_scan.find_licences(docs).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_matches(docs, items).count() == 0
