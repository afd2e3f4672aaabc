"""Structured Streaming jobs over delivered case rows.

Deliveries arrive as files; a streaming file source picks up new files in the delivery folder. Each job
keeps its progress (offsets and operator state) in a checkpoint folder under the shared store root, so a
stopped job restarts where it stopped and a re-executed micro-batch never counts twice:

* stream_case_ingest: distinct content rows appended to a file sink. Duplicates are dropped with
  streaming deduplication keyed by a SHA-256 digest of the row content, so the state holds 32 bytes per
  stored row rather than the row. No watermark: rows are never dropped for arriving late.
* stream_year_district_counts: distinct cases per (fiscal year, district) where the latest delivery of a
  case decides its district. A streaming aggregation keeps the latest delivery per case in the state
  store; the counts are read from that state (Spark's state data source) whenever they are asked for.
* stream_daily_deliveries: rows, files and fiscal years per day of delivery, from a streaming
  aggregation keyed by (day, file, fiscal year) whose state is read and rolled up to days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.codes import code
from casework.sources import store
from casework.sources.tables import CASE_CONTENT_COLUMNS, CASE_RECORDS_SCHEMA, table_path

CASE_FILE_GLOB = "case_records.parquet"


def delivered_rows(spark: SparkSession, folder: str, glob: str = CASE_FILE_GLOB, max_files: int | None = None) -> DataFrame:
    """Streaming source of delivered case rows: parquet files in `folder` matching `glob`."""
    reader = spark.readStream.schema(CASE_RECORDS_SCHEMA).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def delivered_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming source of the case table of a data folder, whether it is one file or a folder of part files."""
    path = table_path(base_dir, "case_records")
    return delivered_rows(spark, path, "*.parquet") if store.is_folder(spark, path) else delivered_rows(spark, base_dir)


def content_digest() -> F.Column:
    """SHA-256 of the row content (delivery columns excluded); NULL and empty text stay distinct."""
    return F.sha2(F.to_json(F.struct(*CASE_CONTENT_COLUMNS)), 256)


# ---------------------------------------------------------------- ingest

def _trigger(writer, processing_time: str | None):
    """Run once over what has arrived (default) or continuously every `processing_time`."""
    return writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)


def ingest_stream(rows: DataFrame, sink: str, checkpoint: str, processing_time: str | None = None):
    """Start the deduplicating ingest of a stream of delivered rows into a parquet sink."""
    distinct = rows.withColumn("_digest", content_digest()).dropDuplicates(["_digest"]).select(*CASE_CONTENT_COLUMNS)
    writer = distinct.writeStream.format("parquet").option("checkpointLocation", checkpoint).partitionBy("fiscal_year")
    return _trigger(writer, processing_time).start(sink)


def stream_case_ingest(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest the delivered rows as a stream into the case store; returns the store after all arrived."""
    root = store.job_dir(spark, store_dir, "stream_case_ingest", table_path(base_dir, "case_records"))
    query = ingest_stream(delivered_table(spark, base_dir), f"{root}/case_store", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/case_store").select(*CASE_CONTENT_COLUMNS)


STREAM_CASE_INGEST_SQL = "SELECT DISTINCT " + ", ".join(CASE_CONTENT_COLUMNS) + " FROM case_records"


# ---------------------------------------------------------------- live counts per year and district

def latest_per_case(rows: DataFrame) -> DataFrame:
    """Streaming aggregation: per (usscidn, fiscal_year) the latest delivery and its normalised district.

    max() over a struct ordered (delivered_at, source_file, line_no, district) picks the latest row; rows
    tying on the first three are copies. The aggregation runs on the JVM with its state in the state
    store (one small struct per case), so late rows update their case whenever they arrive.
    """
    cases = rows.filter(F.col("usscidn").isNotNull())
    return cases.groupBy("usscidn", "fiscal_year").agg(
        F.max(F.struct("delivered_at", "source_file", "line_no", code("district").alias("district"))).alias("latest")
    )


def year_district_stream(rows: DataFrame, checkpoint: str, processing_time: str | None = None):
    """Start the per-case aggregation; its state is the live case table the counts are read from."""
    writer = latest_per_case(rows).writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    return _trigger(writer, processing_time).start()


def current_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Distinct cases per (fiscal_year, district) from the committed state of the per-case aggregation.

    The state is read with Spark's state data source at its latest committed batch, so the counts are
    current at any moment (also while the stream runs) and never count a re-executed batch twice.
    """
    state = spark.read.format("statestore").load(checkpoint)
    buffer = state.schema["value"].dataType.fieldNames()[0]
    per_case = state.select(F.col("key.fiscal_year").alias("fiscal_year"), F.col("value")[buffer]["district"].alias("district"))
    return per_case.groupBy("fiscal_year", "district").agg(F.count(F.lit(1)).cast("bigint").alias("n_cases"))


def stream_year_district_counts(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Distinct cases per (fiscal year, district), the latest delivery of a case deciding its district."""
    root = store.job_dir(spark, store_dir, "stream_year_district_counts", table_path(base_dir, "case_records"))
    year_district_stream(delivered_table(spark, base_dir), f"{root}/checkpoint").awaitTermination()
    return current_counts(spark, f"{root}/checkpoint")


STREAM_YEAR_DISTRICT_COUNTS_SQL = """
WITH latest AS (
  SELECT fiscal_year, CASE WHEN regexp_full_match(trim(district), '[+-]?[0-9]+') THEN TRY_CAST(trim(district) AS INTEGER) END AS district
  FROM case_records WHERE usscidn IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY usscidn, fiscal_year ORDER BY delivered_at DESC, source_file DESC, line_no DESC) = 1)
SELECT fiscal_year, district, CAST(count(*) AS BIGINT) AS n_cases FROM latest GROUP BY 1, 2"""


# ---------------------------------------------------------------- daily deliveries

def daily_stream(rows: DataFrame, checkpoint: str, processing_time: str | None = None):
    """Start the streaming count of rows per (delivery day, file, fiscal year); its state is the result."""
    with_day = rows.withColumn("delivery_day", F.to_date("delivered_at"))
    per_file = with_day.groupBy("delivery_day", "source_file", "fiscal_year").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    writer = per_file.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    return _trigger(writer, processing_time).start()


def daily_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Rows, files and fiscal years per delivery day, from the committed state of the daily stream.

    The state has one small entry per (day, file, fiscal year), so the roll-up to days is cheap.
    """
    state = spark.read.format("statestore").load(checkpoint)
    buffer = state.schema["value"].dataType.fieldNames()[0]
    per_file = state.select("key.delivery_day", "key.source_file", "key.fiscal_year", F.col("value")[buffer].alias("n"))
    return per_file.groupBy("delivery_day").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.countDistinct("source_file").cast("bigint").alias("n_files"),
        F.countDistinct("fiscal_year").cast("bigint").alias("n_fiscal_years"),
    )


def stream_daily_deliveries(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rows, files and fiscal years received per calendar day of delivery, kept over the stream."""
    root = store.job_dir(spark, store_dir, "stream_daily_deliveries", table_path(base_dir, "case_records"))
    daily_stream(delivered_table(spark, base_dir), f"{root}/checkpoint").awaitTermination()
    return daily_counts(spark, f"{root}/checkpoint")


STREAM_DAILY_DELIVERIES_SQL = """
SELECT CAST(delivered_at AS DATE) AS delivery_day, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT source_file) AS BIGINT) AS n_files, CAST(count(DISTINCT fiscal_year) AS BIGINT) AS n_fiscal_years
FROM case_records GROUP BY 1"""
