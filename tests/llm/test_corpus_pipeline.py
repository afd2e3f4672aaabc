"""Stages of the corpus pipeline on small written tables. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed: int, size: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choices("abcdefghij", k=chosen.randint(4, 9))) for _ in range(size)]


def kept(spark, folder: str, rows: list[tuple]) -> list[tuple]:
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(folder)
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.read.parquet(folder), "")
    assert found.columns == ["doc_id", "text"]
    return [tuple(r) for r in found.collect()]


def test_copies_from_a_similarity_of_four_fifths_go(spark, scratch_dir):
    rows = []
    for k in range(20):
        words = prose(k, 95)
        # 82 of 100 shingles are shared by a text and its copy with a new end: 0.82 of all.
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[:86] + prose(100 + k, 9)))]
    assert len(kept(spark, f"{scratch_dir}/four-fifths", rows)) == 20


def test_near_duplicates_are_told_apart_by_row(spark, scratch_dir):
    one, two, three, four = (" ".join(prose(k, 60)) for k in range(200, 204))
    near = " ".join(two.split()[:58])
    rows = [(None, one), (None, three), (5, two), (5, two), (5, four), (6, near), (7, None), (7, "")]
    found = kept(spark, f"{scratch_dir}/by-row", rows)
    assert sorted(text for _, text in found if text) == sorted([one, three, four, next(t for _, t in found if t in (two, near))])
    assert {(None, one), (None, three), (5, four), (7, None), (7, "")} <= set(found)


def test_contaminated_rows_go_whatever_their_id(spark, scratch_dir):
    item, one, two, three = (" ".join(prose(k, 40)) for k in range(300, 304))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/bench/benchmark.parquet")
    rows = [(None, f"{one} {item}"), (5, f"{two} {item}"), (5, two), (None, three), (6, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/bench/docs")
    found = corpus_pipeline.drop_contaminated(spark, spark.read.parquet(f"{scratch_dir}/bench/docs"), f"{scratch_dir}/bench")
    assert {tuple(r) for r in found.collect()} == {(5, two), (None, three), (6, None)}


def test_documents_without_any_label_are_kept(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2


def test_all_stages_in_a_row(spark, scratch_dir):
    """Two languages with invented words; a copy, a contaminated text, a repeated line and odd rows."""
    words = {"aa": "balo miru tesa kono vadi relu".split(), "bb": "xyrk ghwt pfsk zzug qwert hjkl".split()}
    chosen = random.Random(1)
    text = lambda lang, n=60: " ".join(chosen.choices(words[lang], k=n)) + " " + " ".join(prose(chosen.randrange(10**6), 12))
    item = " ".join(prose(77, 30))
    rows = [(k, text(lang), lang, "s") for k, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(200, rows[0][1], "aa", "s"), (201, f"{text('aa')} {item}", None, None), (202, None, None, None), (None, text("bb"), None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch_dir}/all/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/all/benchmark.parquet")
    found = [r.doc_id for r in corpus_pipeline.run(spark, f"{scratch_dir}/all").collect()]
    assert len({0, 200} & set(found)) == 1 and 201 not in found and 202 not in found
    assert len(set(found) & set(range(1, 120))) >= 110 and None in found


def test_lines_are_taken_out_once(spark):
    docs = spark.createDataFrame([(1, "one line\nanother line"), (2, "one line")], "doc_id long, text string")
    found = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [tuple(r) for r in found.collect()] == [(1, "one line\nanother line")]
