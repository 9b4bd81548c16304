"""Persist the pipeline's tables as partitioned Parquet.

Writes use dynamic partition overwrite: a rerun replaces exactly the partitions (for
example the trip periods) present in the new data and leaves the others, so loading
a month twice never appends duplicates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_cols: tuple[str, ...]) -> None:
    """Overwrite the partitions of ``path`` that ``df`` holds. Small partition values share
    a writer and get one file; large ones are split over several tasks and files."""
    (df.hint("rebalance", *partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_trips(trips: DataFrame, path: str) -> None:
    """The trip table, by provider and source period."""
    write_partitioned(trips, path, ("provider", "period"))


def read_trips(spark: SparkSession, path: str, start: datetime | None = None) -> DataFrame:
    """The stored trip table, for trips that start at ``start`` or later.

    A monthly file holds trips of its own month, and late ones of months before, so the periods
    before ``start`` are neither listed nor opened. Late rows are in later periods and count.
    """
    trips = read_stored(spark, path)
    return trips if start is None else trips.where(F.col("period") >= f"{start:%Y%m}")


def write_snapshots(snapshots: DataFrame, path: str) -> None:
    """Snapshots by city and month of the reading."""
    write_partitioned(snapshots.withColumn("month", F.date_format("ts", "yyyyMM")), path,
                      ("city", "month"))


def write_by(df: DataFrame, path: str, column: str) -> None:
    """A table partitioned by one column (provider or city)."""
    write_partitioned(df, path, (column,))


def read_written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written here with the schema of the frame that was written, so
    partition values stay text (periods such as ``202201`` must not become numbers)."""
    return spark.read.schema(like.schema).parquet(path)


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there yet. Works on
    any file system Spark reads (the check is the read itself)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned table whose writer is not at hand, keeping partition values
    as text (ids and periods such as ``202201`` must not become numbers)."""
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        schema = spark.read.parquet(path).schema
    finally:
        spark.conf.set(key, before)
    return spark.read.schema(schema).parquet(path)
