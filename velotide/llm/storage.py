"""Intermediate tables of multi-step operators, kept in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from velotide.session import run_folder


class Workspace:
    """A run's own folder. ``keep`` writes a table there and reads it back, so later steps
    neither recompute it nor depend on executors that may be lost."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)

    def keep(self, table: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
