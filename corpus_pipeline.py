"""Corpus preparation from raw documents to token ids, stage by stage.

Each stage takes the documents that its predecessor kept and returns those it keeps, with all their columns. Every
result is written and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm import decontamination, language_id, line_duplicates, near_duplicates, pieces
from casework.llm.components import shared_folder


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text, and the other columns out of the way of any name that a stage uses."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*[F.col("text") if c == "text" else F.col("_row").getField(c).alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in one of the languages that their labelled part teaches; all of them if no document has a label."""
    model = language_id.train_on(docs)
    if not model.languages:
        return docs
    found = language_id.predict(_packed(docs), model)
    return _unpacked(found.where("not lang_rejected"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line; those with nothing else left go."""
    stripped = line_duplicates.without_repeated_lines(_packed(docs))
    return _unpacked(stripped.where("n_lines_removed = 0 or trim(text) <> ''"), docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """text, the other columns as `_row`, and `_key`: a number for each row of written documents.

    It is made of the row's file and its place in that file, so it stays the same however often the rows are read.
    """
    file = F.col("_metadata.file_path").alias("_file")
    names = sorted(row[0] for row in docs.select(file).distinct().collect())
    # An Arrow table reaches the executors without Python workers of its own, which a list of rows would need.
    table = pa.table({"_number": pa.array(range(len(names)), pa.int64()), "_file": pa.array(names, pa.string())})
    numbers = docs.sparkSession.createDataFrame(table)
    rows = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"), file, F.col("_metadata.row_index").alias("_at"))
    key = F.shiftleft("_number", 40) + F.col("_at")
    return rows.join(F.broadcast(numbers), "_file").select("text", "_row", key.alias("_key"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, linked from a similarity of 0.8, whatever the rows' doc_id."""
    rows = _numbered(docs)
    kept = near_duplicates.near_duplicate_groups(rows, percent=80, id_column="_key").where("kept").select("_key")
    return _unpacked(rows.join(kept, "_key", "left_semi"), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without test items of the benchmark, whatever the rows' doc_id."""
    rows = _numbered(docs).withColumnRenamed("_key", "doc_id")
    return _unpacked(decontamination.without_contaminated(rows, spark.read.parquet(f"{base_dir}/benchmark.parquet")), docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with the token ids of their texts."""
    return pieces.encode_documents(docs, pieces.default_vocabulary())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over `documents`; results are written below the session's shared checkpoint folder."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
