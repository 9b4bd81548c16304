"""Session construction and shared output locations.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "velotide",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    Times are naive wall-clock values (``TIMESTAMP_NTZ``); the session zone is UTC so
    that instants from weather feeds render unambiguously.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Streaming weather ingest keeps every observation seen; RocksDB keeps that
               # state on local disk instead of the executor heap.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state."
                       "RocksDBStateStoreProvider")
               .config("spark.log.structuredLogging.enabled", "false"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables, from ``spark.checkpoint.dir``.

    Executors write there and the driver reads it back, so on a cluster it must be
    storage that all of them reach. Without the setting this raises ``RuntimeError``.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage when the session starts")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A path under the checkpoint root that no other run of ``job`` uses."""
    return f"{checkpoint_root(spark)}/runs/{job}/{uuid.uuid4().hex}"
