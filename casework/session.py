"""Spark session helpers.

`build_session` is for local runs and tests; on a cluster the session comes from the platform and only
`tune_session` is applied. The settings favour the plans in this package: adaptive execution (coalescing
small shuffle partitions, splitting skewed join partitions), UTC session time (timestamps in the case
files carry no zone) and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str = "local[8]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "casework",
    driver_memory: str = "8g",
) -> SparkSession:
    """Create (or reuse) a local session configured for this package."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the package defaults to an existing session (only keys that are runtime-settable)."""
    for key, value in SESSION_DEFAULTS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static confs of a running session cannot change; keep the platform's value
            pass
    return spark
