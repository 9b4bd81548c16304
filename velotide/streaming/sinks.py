"""Idempotent micro-batch sinks.

``UpsertLog`` keeps, per micro-batch, the rows whose values changed, in a folder of
its own (``_batch=<id>``). A replayed batch overwrites its own folder, so replays add
nothing. Reading the table keeps, for every key, the row of the latest batch that
wrote it: an upsert by key, resolved at read time with one aggregation.

``SumLog`` keeps the counts of each micro-batch by itself; reading adds them up by key, so a
batch costs what it holds and no running total has to be kept in memory.

``GroupReplaceLog`` is the same for results recomputed per group (for example all
bins of a station): the latest batch that wrote a group replaces all its rows.

All compact: every ``compact_every`` batches the resolved table is stored as a
snapshot (``<path>_compacted/_upto=<id>``), and reads take the latest snapshot plus
only the batches after it, so the cost of a read follows the recent batches, not
the length of the stream. A snapshot is written under its batch id, so a replay
rewrites the same snapshot.

``FirstLog`` stores the rows whose key no earlier batch held, and hands them on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotide.sinks.tables import try_read

COMPACT_EVERY = 20


class _BatchLog:
    def __init__(self, path: str, compact_every: int = COMPACT_EVERY):
        self.path = path
        self.snapshots = path.rstrip("/") + "_compacted"
        self.compact_every = compact_every

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(self.path, f"_batch={batch_id}"))

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, then compact when it is time (a ``foreachBatch`` sink)."""
        self.write(batch, batch_id)
        self.maybe_compact(batch.sparkSession, batch_id)

    def _entries(self, spark: SparkSession) -> DataFrame | None:
        """Rows of the latest snapshot (as batch ``upto``) and of every later batch."""
        log = try_read(spark, self.path)
        if log is None:
            return None
        snaps = try_read(spark, self.snapshots)
        upto = snaps.agg(F.max("_upto")).first()[0] if snaps is not None else None
        if upto is None:
            return log
        base = (snaps.where(F.col("_upto") == upto).drop("_upto")
                .withColumn("_batch", F.lit(upto).cast(log.schema["_batch"].dataType)))
        return base.unionByName(log.where(F.col("_batch") > upto), allowMissingColumns=True)

    def resolved(self, spark: SparkSession) -> DataFrame | None:
        raise NotImplementedError

    def maybe_compact(self, spark: SparkSession, batch_id: int) -> None:
        """Store the resolved table after every ``compact_every``-th batch."""
        if (batch_id + 1) % self.compact_every:
            return
        table = self.resolved(spark)
        if table is not None:
            table.write.mode("overwrite").parquet(
                os.path.join(self.snapshots, f"_upto={batch_id}"))


class UpsertLog(_BatchLog):
    def __init__(self, path: str, keys: list[str], compact_every: int = COMPACT_EVERY):
        super().__init__(path, compact_every)
        self.keys = keys

    def resolved(self, spark: SparkSession) -> DataFrame | None:
        log = self._entries(spark)
        if log is None:
            return None
        values = [c for c in log.columns if c not in self.keys and c != "_batch"]
        latest = (log.groupBy(*self.keys)
                  .agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v")))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def read(self, spark: SparkSession) -> DataFrame | None:
        return self.resolved(spark)


class SumLog(_BatchLog):
    def __init__(self, path: str, keys: list[str], compact_every: int = COMPACT_EVERY):
        super().__init__(path, compact_every)
        self.keys = keys

    def resolved(self, spark: SparkSession) -> DataFrame | None:
        log = self._entries(spark)
        if log is None:
            return None
        values = [c for c in log.columns if c not in self.keys and c != "_batch"]
        return log.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in values])

    def read(self, spark: SparkSession) -> DataFrame | None:
        return self.resolved(spark)


class GroupReplaceLog(_BatchLog):
    def __init__(self, path: str, group: list[str], compact_every: int = COMPACT_EVERY):
        super().__init__(path, compact_every)
        self.group = group

    def write_groups(self, rows: DataFrame, groups: DataFrame, batch_id: int) -> None:
        """Write the recomputed ``rows`` and a marker per recomputed group."""
        marker = groups.select(*self.group, F.lit(True).alias("_marker"))
        data = rows.withColumn("_marker", F.lit(False))
        self.write(data.unionByName(marker, allowMissingColumns=True), batch_id)
        self.maybe_compact(rows.sparkSession, batch_id)

    def resolved(self, spark: SparkSession) -> DataFrame | None:
        log = self._entries(spark)
        if log is None:
            return None
        last = Window.partitionBy(*self.group)
        return (log.withColumn("_latest_batch", F.max("_batch").over(last))
                .where((F.col("_batch") == F.col("_latest_batch"))
                       & ~F.coalesce(F.col("_marker"), F.lit(False)))
                .drop("_batch", "_latest_batch", "_marker"))

    def read(self, spark: SparkSession) -> DataFrame | None:
        return self.resolved(spark)


class FirstLog:
    """Rows by micro-batch, each ``key`` once over all batches. Null counts as a key."""

    def __init__(self, path: str, key: str):
        self.path = path
        self.key = key

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the rows of ``batch`` with new keys and return them as stored.

        Only the keys of earlier batches are read. A replayed batch does not meet itself.
        """
        # Dealt by key first, rows are sorted once rather than before and after the shuffle.
        new = batch.repartition(self.key).dropDuplicates([self.key])
        earlier = try_read(batch.sparkSession, self.path) if batch_id else None
        if earlier is not None:
            seen = earlier.where(F.col("_batch") < batch_id).select(F.col(self.key).alias("_seen"))
            new = new.join(seen, F.col(self.key).eqNullSafe(F.col("_seen")), "left_anti")
        stored = os.path.join(self.path, f"_batch={batch_id}")
        new.write.mode("overwrite").parquet(stored)
        return batch.sparkSession.read.schema(batch.schema).parquet(stored)
