"""Streaming jobs over the stored source tables.

Each ``start_*`` function starts a query reading its sources as streams (a bounded
number of files per micro-batch) and returns the ``StreamingQuery``; a run with the
same folders resumes from the checkpoint. ``*_result`` reads the table the job
maintains.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velotide.functions.ids import clean_station_id, period_of_file, provider_of_file
from velotide.operators import demand as dm
from velotide.operators import flows as fl
from velotide.operators import occupancy as oc
from velotide.operators import weather as wx
from velotide.operators.trips import with_duration
from velotide.profiles import LEGACY_COLUMNS
from velotide.sources.legacy_lines import CSV_OPTIONS, FIFTEEN_FIELDS, _CSV_SCHEMA
from velotide.sources.tables import table_path
from velotide.streaming.sinks import FirstLog, GroupReplaceLog, SumLog, UpsertLog

# The quoted header line of the legacy layout; inside a stream a line equal to it is
# a (repeated) header.
LEGACY_HEADER = ",".join(f'"{c}"' for c in LEGACY_COLUMNS)


def read_stream(spark: SparkSession, source: str, max_files: int = 16) -> DataFrame:
    """A Parquet table or folder as a stream, with the schema of its current files.

    A file stream watches a folder; a table stored as a single file is streamed from
    its folder with a filter on its file name.
    """
    table = spark.read.parquet(source)
    reader = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max_files)
    # Spark tells what the path holds, so any store that it reads can be streamed.
    files = [unquote(urlparse(f).path) for f in table.inputFiles()]
    if files == [urlparse(source).path.rstrip("/")]:
        folder, name = os.path.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _folders(out: str) -> dict[str, str]:
    return {n: os.path.join(out, n) for n in ("table", "rejects", "failed", "checkpoint",
                                               "checkpoint_rejects", "checkpoint_failed",
                                               "store", "lasts")}


def trip_stream(trip_records: DataFrame, trip_file_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed trips, copies included, and rejected legacy lines."""
    modern = trip_records.select(
        "ride_id", "provider", period_of_file(F.col("source_file")).alias("period"),
        F.col("started_at").alias("start_time"), F.col("ended_at").alias("stop_time"),
        "start_station_id", F.col("end_station_id").alias("stop_station_id"))
    # Parsed inside a generator so each line is parsed once (see legacy_lines).
    parsed = F.inline(F.array(F.struct(F.from_csv(F.col("text"), _CSV_SCHEMA, CSV_OPTIONS).alias("_f"))))
    lines = (trip_file_lines.where(F.col("text") != LEGACY_HEADER)
             .select("*", parsed)
             .withColumn("start_time", F.expr("try_cast(_f.f1 AS TIMESTAMP_NTZ)"))
             .withColumn("stop_time", F.expr("try_cast(_f.f2 AS TIMESTAMP_NTZ)"))
             .withColumn("reason", F.when(~F.col("text").rlike(FIFTEEN_FIELDS), "fields")
                         .when(F.col("start_time").isNull() | F.col("stop_time").isNull(), "time")))
    rejects = lines.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no",
                                                              "reason")
    legacy = lines.where(F.col("reason").isNull()).select(
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("ride_id"),
        provider_of_file(F.col("file_name")).alias("provider"),
        period_of_file(F.col("file_name")).alias("period"), "start_time", "stop_time",
        F.col("_f.f3").alias("start_station_id"), F.col("_f.f7").alias("stop_station_id"))
    trips = modern.unionByName(legacy).select(
        "ride_id", "provider", "period", "start_time", "stop_time",
        clean_station_id(F.col("start_station_id")).alias("start_station_id"),
        clean_station_id(F.col("stop_station_id")).alias("stop_station_id"))
    return with_duration(trips), rejects


def _start_rides(trips: DataFrame, folders: dict[str, str],
                 on_rides: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Pass each micro-batch's new rides to ``on_rides``, every ride once across all batches."""
    rides = FirstLog(folders["store"], "ride_id")
    return (trips.writeStream.option("checkpointLocation", folders["checkpoint"])
            .foreachBatch(lambda batch, i: on_rides(rides.add(batch, i), i))
            .trigger(availableNow=True).start())


def start_trip_ingest(spark: SparkSession, records: str, lines: str, out: str) -> list[StreamingQuery]:
    """Trips appended once per ride to ``out/table`` (partitioned by micro-batch, provider and
    period); rejected legacy lines to ``out/rejects``. A replayed batch replaces its own files."""
    f = _folders(out)
    trips, rejects = trip_stream(read_stream(spark, records), read_stream(spark, lines))

    def on_rides(rides: DataFrame, batch_id: int) -> None:
        (rides.where(F.col("stop_time") > F.col("start_time")).write.mode("overwrite")
         .partitionBy("provider", "period").parquet(os.path.join(f["table"], f"_batch={batch_id}")))

    q1 = _start_rides(trips, f, on_rides)
    q2 = (rejects.writeStream.format("parquet").option("path", f["rejects"])
          .option("checkpointLocation", f["checkpoint_rejects"]).trigger(availableNow=True).start())
    return [q1, q2]


# What one row of the maintained counts stands for.
DEMAND_KEYS = ["provider", "date", "station", "operation"]
FLOW_KEYS = ["provider", "index", "station_id"]

# Tables written by the ingest jobs, read back with partition values kept as text.
TRIP_TABLE_SCHEMA = ("ride_id string, start_time timestamp_ntz, stop_time timestamp_ntz, "
                     "start_station_id string, stop_station_id string, duration_s bigint, "
                     "provider string, period string")
REJECT_TABLE_SCHEMA = "line_id bigint, file_name string, line_no int, reason string"
SNAPSHOT_TABLE_SCHEMA = ("station_id string, ts timestamp_ntz, capacity int, bikes int, "
                         "ebikes int, empty_slots int, source_order bigint, city string, "
                         "month string")


def trip_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(TRIP_TABLE_SCHEMA).parquet(_folders(out)["table"]).drop("_batch")


def reject_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(REJECT_TABLE_SCHEMA).parquet(_folders(out)["rejects"])


def snapshot_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_TABLE_SCHEMA).parquet(_folders(out)["table"]).drop("month")


def start_snapshot_ingest(spark: SparkSession, readings: str, out: str) -> list[StreamingQuery]:
    """Snapshots appended to ``out/table`` partitioned by city and month."""
    f = _folders(out)
    snaps = oc.ingest_snapshots(read_stream(spark, readings)) \
        .withColumn("month", F.date_format("ts", "yyyyMM"))
    q = (snaps.writeStream.format("parquet").option("path", f["table"])
         .option("checkpointLocation", f["checkpoint"]).partitionBy("city", "month")
         .trigger(availableNow=True).start())
    return [q]


def start_weather_ingest(spark: SparkSession, weather_obs: str, out: str) -> list[StreamingQuery]:
    """Observations upserted by (city, station, instant), smallest obs_row winning;
    failed responses appended to ``out/failed`` as they arrive."""
    f = _folders(out)
    obs = read_stream(spark, weather_obs)
    ok = obs.where((F.col("status_code") == 200) & F.col("valid_time_gmt").isNotNull())
    best = (ok.groupBy("city", "obs_id", "valid_time_gmt")
            .agg(F.min_by(F.struct("obs_name", "time_zone", "temp", "wspd", "wx_phrase",
                                   "obs_row"), F.col("obs_row")).alias("o")))
    log = UpsertLog(f["table"], ["city", "obs_id", "valid_time_gmt"])
    q1 = (best.writeStream.outputMode("update").option("checkpointLocation", f["checkpoint"])
          .foreachBatch(lambda df, i: log.append(df.select("city", "obs_id", "valid_time_gmt", "o"), i))
          .trigger(availableNow=True).start())
    failed = obs.where(F.col("status_code") != 200).select("obs_row", "city", "status_code")
    q2 = (failed.writeStream.format("parquet").option("path", f["failed"])
          .option("checkpointLocation", f["checkpoint_failed"]).trigger(availableNow=True).start())
    return [q1, q2]


def weather_result(spark: SparkSession, out: str) -> DataFrame:
    log = UpsertLog(_folders(out)["table"], ["city", "obs_id", "valid_time_gmt"]).read(spark)
    flat = log.select("city", "obs_id", "valid_time_gmt", "o.*").withColumn("status_code", F.lit(200))
    w = wx.ingest_weather(flat)
    return w.select("city", "station_id", "time_utc", "time_str", "temperature", "wind_speed",
                    "condition", "source_order")


def start_demand_counts(spark: SparkSession, records: str, lines: str, out: str) -> list[StreamingQuery]:
    """Start and end counts per 4-hour bucket, summed across batches."""
    f = _folders(out)
    trips, _ = trip_stream(read_stream(spark, records), read_stream(spark, lines))
    log = SumLog(f["table"], DEMAND_KEYS)
    return [_start_rides(trips, f, lambda rides, i: log.append(dm.bucket_counts(rides), i))]


def demand_result(spark: SparkSession, out: str) -> DataFrame:
    return SumLog(_folders(out)["table"], DEMAND_KEYS).read(spark)


def start_flow_counts(spark: SparkSession, records: str, lines: str, stations: DataFrame,
                      out: str) -> list[StreamingQuery]:
    """Arrival and spilling-departure counts per bin and station, summed across batches.

    ``stations`` is the static catalogue (provider, station_key); each batch joins
    it with a broadcast semi join.
    """
    f = _folders(out)
    trips, _ = trip_stream(read_stream(spark, records), read_stream(spark, lines))
    log = SumLog(f["table"], FLOW_KEYS)

    def on_rides(rides: DataFrame, batch_id: int) -> None:
        kept = rides.where(F.col("stop_time") > F.col("start_time"))
        log.append(fl.station_bins(fl.with_bins(fl.select_trips(kept, stations))), batch_id)

    return [_start_rides(trips, f, on_rides)]


def flow_result(spark: SparkSession, out: str) -> DataFrame:
    return SumLog(_folders(out)["table"], FLOW_KEYS).read(spark)


def start_occupancy_changes(spark: SparkSession, readings: str, stations: DataFrame,
                            out: str) -> list[StreamingQuery]:
    """Occupancy changes kept current while readings stream in.

    Readings are cut into blocks of bins (chunks). Each micro-batch is stored by chunk;
    for every station it touches, the chunks from the earliest one the batch touches
    onwards are recomputed from the stored readings, and replace that station's rows
    of those chunks. The reading before the earliest chunk comes from a small log of
    each chunk's last reading, so a batch of new readings costs the chunks it touches,
    not the station's whole history, while a late reading still updates the
    differences of its neighbours in earlier bins.
    """
    f = _folders(out)
    keys = ["city", "station_id", "chunk"]
    changes = GroupReplaceLog(f["table"], keys)
    lasts_log = GroupReplaceLog(f["lasts"], keys)
    stations = stations.select("city", "station_id")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = oc.kept_readings(oc.ingest_snapshots(batch), stations)
        fresh.write.mode("overwrite").partitionBy("chunk").parquet(
            os.path.join(f["store"], f"_batch={batch_id}"))
        written = session.read.parquet(os.path.join(f["store"], f"_batch={batch_id}"))
        first = written.groupBy("city", "station_id").agg(F.min("chunk").alias("_c0"))
        lowest = first.agg(F.min("_c0")).first()[0]
        if lowest is None:
            return
        stored = (session.read.parquet(f["store"]).drop("_batch")
                  .where(F.col("chunk") >= lowest)
                  .join(first, ["city", "station_id"])
                  .where(F.col("chunk") >= F.col("_c0")).drop("_c0"))
        previous = lasts_log.read(session)
        carry = None
        if previous is not None:
            carry = (previous.join(first, ["city", "station_id"])
                     .where(F.col("chunk") < F.col("_c0"))
                     .groupBy("city", "station_id")
                     .agg(F.max_by("_last", "chunk").alias("_last"), F.max("chunk").alias("chunk")))
        diffs = oc.differences(stored, stations, carry=carry)
        rows = (diffs.where(F.col("d") != 0).groupBy(*keys, "index")
                .agg(F.max_by("d", F.struct("ts", "source_order")).cast("int").alias("change")))
        groups = stored.select(*keys).distinct()
        changes.write_groups(rows, groups, batch_id)
        lasts_log.write_groups(oc.chunk_lasts(stored), groups, batch_id)

    q = (read_stream(spark, readings).writeStream.option("checkpointLocation", f["checkpoint"])
         .foreachBatch(on_batch).trigger(availableNow=True).start())
    return [q]


def occupancy_result(spark: SparkSession, out: str) -> DataFrame:
    rows = GroupReplaceLog(_folders(out)["table"], ["city", "station_id", "chunk"]).read(spark)
    return rows.select("city", "index", "station_id", "change")


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
