"""Rewrite trip source files as CSV chunks of bounded row count.

Rows are numbered within each (provider, period) group without gathering a group in
one task: every input partition counts its rows per group, a running sum over those
small counts gives each partition's offset, and a row's chunk is
``(offset + position in its partition) // max_rows``. Chunks are then written one per
task, with ``maxRecordsPerFile`` as a hard bound, so a period of ``n`` rows becomes
exactly ``ceil(n / max_rows)`` files and a hot month spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from velotide.functions.ids import period_of_file
from velotide.sources.legacy_lines import CSV_OPTIONS

MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CHUNK_ROWS = 10_000
GROUP_COLS = ("provider", "period")


def assign_chunks(rows: DataFrame, group_cols: tuple[str, ...], max_rows: int) -> DataFrame:
    """Add ``_chunk``: consecutive blocks of at most ``max_rows`` rows per group."""
    tagged = (rows.withColumn("_part", F.spark_partition_id())
              .withColumn("_rid", F.monotonically_increasing_id()))
    local = Window.partitionBy(*group_cols, "_part").orderBy("_rid")
    numbered = tagged.withColumn("_pos", F.row_number().over(local) - 1)
    counts = numbered.groupBy(*group_cols, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*group_cols).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*group_cols, "_part",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(offsets, [*group_cols, "_part"])
            .withColumn("_chunk", F.floor((F.col("_offset") + F.col("_pos")) / max_rows))
            .drop("_part", "_rid", "_pos", "_offset"))


def write_chunks(rows: DataFrame, out: str, group_cols: tuple[str, ...] = GROUP_COLS,
                 max_rows: int = CHUNK_ROWS) -> None:
    """Write ``rows`` as header-carrying CSV files under ``out/<group>=<value>/``."""
    chunked = assign_chunks(rows, group_cols, max_rows)
    (chunked.repartition(*group_cols, "_chunk").drop("_chunk")
     .write.mode("overwrite").option("header", True).option("maxRecordsPerFile", max_rows)
     .options(**CSV_OPTIONS, timestampFormat=MICROSECONDS, timestampNTZFormat=MICROSECONDS)
     .partitionBy(*group_cols).csv(out))


def chunk_report(spark: SparkSession, out: str, data_columns: list[str],
                 group_cols: tuple[str, ...] = GROUP_COLS) -> DataFrame:
    """Rows and files per group, read back from the written chunks."""
    schema = StructType([StructField(c, StringType()) for c in [*data_columns, *group_cols]])
    written = spark.read.option("header", True).option("multiLine", True).options(**CSV_OPTIONS).schema(schema).csv(out)
    return (written.select(*group_cols, F.col("_metadata.file_path").alias("_file"))
            .groupBy(*group_cols)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("_file").cast("long").alias("n_chunks")))


def rechunk_trip_records(spark: SparkSession, trip_records: DataFrame, out: str,
                         max_rows: int = CHUNK_ROWS) -> DataFrame:
    """Rewrite every trip row (repeats included) as chunks per provider and source
    month; return rows and chunks written per (provider, period)."""
    rows = trip_records.withColumn("period", period_of_file(F.col("source_file")))
    data_columns = [c for c in rows.columns if c not in GROUP_COLS]
    write_chunks(rows, out, GROUP_COLS, max_rows)
    return chunk_report(spark, out, data_columns)
