"""Versioned table directories on a shared file system.

A store table lives under `<root>/<name>/`. Each rebuild writes a fresh version directory
`v<time>_<id>`; Spark writes `_SUCCESS` only after the job commit, so a version becomes visible to readers
at that moment and readers always take the newest committed version. A stopped or failed write leaves an
uncommitted directory that no reader picks up, and a rerun simply writes a new version: replacing a table
is atomic without deleting anything.

A table that is updated by parts (`replace_parts`) keeps its rows below `data/` and a small manifest that names the
current folder of each part. The manifest is itself a versioned table: committing it switches all parts of an update
at once, and parts that the update does not touch are neither read nor written.

The root comes from the caller, else from the session setting `spark.casework.store.dir`, else from
`spark.checkpoint.dir` (the shared folder the cluster names for lineage cuts), else from the session's
table warehouse folder. Nothing is ever written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casework.functions.packing import with_packed_texts

STORE_DIR_CONF = "spark.casework.store.dir"


def store_root(spark: SparkSession, root: str | None = None) -> str:
    """Shared folder for written tables (see module doc)."""
    if root:
        return root.rstrip("/")
    for key in (STORE_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/") + ("" if key == STORE_DIR_CONF else "/casework")
    cp = spark.sparkContext.getCheckpointDir()
    if cp:
        return cp.rstrip("/") + "/casework"
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    local_path = not warehouse or warehouse.startswith(("/", "file:"))
    if warehouse and (spark.sparkContext.master.startswith("local") or not local_path):
        return warehouse.rstrip("/") + "/casework"
    raise RuntimeError(
        "No shared folder for written tables: set spark.checkpoint.dir (or spark.casework.store.dir) "
        "on the session, or pass a store directory."
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def new_version() -> str:
    return f"v{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"


def is_committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def publish(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> str:
    """Write `df` as a new version of table `name` and return the version path.

    `finish` is applied to the rows after those of a partition have met, so what it adds to a row is never moved between tasks.
    It works row by row and keeps the partition columns.
    """
    path = f"{root}/{name}/{new_version()}"
    _write(df, path, partition_by or [], fmt, finish)
    return path


def _write(
    df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", finish: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Write df; the rows of a partition meet in files of even size, instead of one small file per task.

    A task writes its rows in the order of their partitions. They are sorted while packed: once unpacked, they take several times
    the memory.
    """
    if partition_by:
        gathered = lambda rows: rows.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by)
        df = with_packed_texts(df, gathered, apart=partition_by)
    if finish:
        df = finish(df)
    df.write.mode("errorifexists").format(fmt).partitionBy(*partition_by).save(path)


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest committed version of table `name`, or None."""
    base = f"{root}/{name}"
    for child in reversed(list_children(spark, base)):
        if child.startswith("v") and is_committed(spark, f"{base}/{child}"):
            return f"{base}/{child}"
    return None


def read_current(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame | None:
    path = current_version(spark, root, name)
    return None if path is None else spark.read.format(fmt).load(path)


MANIFEST_SCHEMA = "part STRING, folder STRING"


def current_parts(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """The parts of table `name` (such as `fiscal_year=2019`) and the folder below `data/` that holds each."""
    path = current_version(spark, f"{root}/{name}", "manifest")
    return {} if path is None else dict(map(tuple, spark.read.schema(MANIFEST_SCHEMA).parquet(path).collect()))


def replace_parts(df: DataFrame, root: str, name: str, key: str) -> None:
    """Replace the parts of table `name` whose `key` values occur in df, all at once; other parts stay as they are.

    `key` has few values, such as years. NULL is a part of its own. One writer at a time.
    """
    spark = df.sparkSession
    folder = f"store_version={new_version()}"
    parts = current_parts(spark, root, name)
    _write(df, f"{root}/{name}/data/{folder}", [key])
    written = [c for c in list_children(spark, f"{root}/{name}/data/{folder}") if c.startswith(f"{key}=")]
    parts |= {part: f"{folder}/{part}" for part in written}
    publish(spark.createDataFrame(sorted(parts.items()), MANIFEST_SCHEMA).coalesce(1), f"{root}/{name}", "manifest")


def read_parts(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The current rows of a table written by `replace_parts`, or None before its first rows."""
    data = f"{root}/{name}/data"
    folders = [f"{data}/{folder}" for folder in current_parts(spark, root, name).values()]
    return spark.read.option("basePath", data).parquet(*folders).drop("store_version") if folders else None


def write_single_csv(df: DataFrame, root: str, name: str, header: bool = True) -> str:
    """Write a small, already ordered result as one delimited file (a new committed version directory).

    Only for results bounded by a dimension (places, statutes), never for case-level data.
    """
    path = f"{root}/{name}/{new_version()}"
    df.coalesce(1).write.mode("errorifexists").option("header", header).option("emptyValue", "").csv(path)
    return path


def job_dir(spark: SparkSession, root: str | None, job: str, input_path: str) -> str:
    """The folder of a job over one input: the same at every call, so that a stopped job resumes.

    An input that was replaced as a whole (its oldest file is another one) gets a new folder.
    """
    oldest = min(input_files(spark, input_path), key=lambda f: (f[2], f[0]), default=(input_path, 0, 0))
    name = hashlib.sha256(repr((input_path.rstrip("/"), oldest)).encode()).hexdigest()[:16]
    return f"{store_root(spark, root)}/jobs/{job}/{name}"


def input_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of every file of a table that is one file or a folder of files."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        status = files.next()
        found.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
    return sorted(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def run_dir(spark: SparkSession, root: str | None, job: str) -> str:
    """A fresh folder for one run of a job under the store root."""
    return f"{store_root(spark, root)}/runs/{job}/{new_version()}"
