"""Trip ingest and trip-level audits.

Modern trip rows and legacy CSV lines are harmonised into one table
``(ride_id, provider, period, start_time, stop_time, start_station_id,
stop_station_id, duration_s)``. Copies of a ride (same ``ride_id``) are whole-row
copies, so they collapse with ``distinct`` over the projected columns: a hash
aggregation that combines map-side, so a ride repeated many times never reaches one
reducer whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotide.functions.ids import clean_station_id, period_of_file
from velotide.sources.legacy_lines import legacy_ends, legacy_trips_raw

TRIP_COLUMNS = ("ride_id", "provider", "period", "start_time", "stop_time",
                "start_station_id", "stop_station_id")


def modern_trips_raw(trip_records: DataFrame) -> DataFrame:
    """Modern-layout rows renamed to the trip columns, one row per ``ride_id``."""
    return (trip_records
            .select("ride_id", "provider", "source_file", "started_at", "ended_at",
                    "start_station_id", "end_station_id")
            .distinct()
            .select("ride_id", "provider",
                    period_of_file(F.col("source_file")).alias("period"),
                    F.col("started_at").alias("start_time"),
                    F.col("ended_at").alias("stop_time"),
                    "start_station_id",
                    F.col("end_station_id").alias("stop_station_id")))


def with_duration(trips: DataFrame) -> DataFrame:
    """Whole seconds from start to stop, counting whole days, truncated toward zero."""
    return trips.withColumn(
        "duration_s", F.timestamp_diff("SECOND", F.col("start_time"), F.col("stop_time")))


def parsed_trips(trip_records: DataFrame, trip_file_lines: DataFrame) -> DataFrame:
    """Every parsed trip, each ``ride_id`` once, before the stop-after-start rule."""
    raw = modern_trips_raw(trip_records).unionByName(legacy_trips_raw(trip_file_lines))
    return with_duration(raw.select(
        "ride_id", "provider", "period", "start_time", "stop_time",
        clean_station_id(F.col("start_station_id")).alias("start_station_id"),
        clean_station_id(F.col("stop_station_id")).alias("stop_station_id")))


def ingest_trips(trip_records: DataFrame, trip_file_lines: DataFrame) -> DataFrame:
    """The trip table: parsed trips that stop strictly after they start."""
    return parsed_trips(trip_records, trip_file_lines).where(
        F.col("stop_time") > F.col("start_time"))


def late_trip_rows(trip_records: DataFrame) -> DataFrame:
    """Per provider and file period: rows, and rows that started in an earlier month."""
    rides = trip_records.select("ride_id", "provider", "source_file", "started_at").distinct()
    fp = period_of_file(F.col("source_file"))
    sp = F.date_format(F.col("started_at"), "yyyyMM")
    return (rides.groupBy("provider", fp.alias("file_period"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(sp < fp).alias("n_late")))


def trip_duration_check(trips: DataFrame) -> DataFrame:
    """Compare the total-seconds duration with one that drops whole days."""
    d = F.col("duration_s")
    return (trips.groupBy("provider")
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.count_if(d >= 86_400).alias("n_over_day"),
                 F.count_if(d < 60).alias("n_short_total"),
                 F.count_if(F.pmod(d, F.lit(86_400)) < 60).alias("n_short_wrapped")))


def _class_counts(ends: DataFrame, known: DataFrame, groups: list[str]) -> DataFrame:
    """Counts of empty, nan (null), missing and valid values per group.

    ``ends`` holds each distinct (groups, value) with its count ``n`` and ``known`` the distinct
    values that are valid, so the join is small however skewed the trips are.
    """
    joined = ends.join(known.withColumn("_known", F.lit(True)), [*groups, "value"], "left")
    value, n = F.col("value"), F.col("n")
    cls = (F.when(value == "", "empty").when(value.isNull(), "nan")
           .when(F.col("_known").isNull(), "missing").otherwise("valid"))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("cls") == name, n)), F.lit(0)).cast("long").alias(name)

    return (joined.withColumn("cls", cls).groupBy(*groups)
            .agg(F.sum(n).cast("long").alias("total"),
                 *map(total, ("empty", "nan", "missing", "valid"))))


def identifier_audit(trip_records: DataFrame, trip_file_lines: DataFrame,
                     station_keys: DataFrame) -> DataFrame:
    """Classify both ends of every raw trip row: empty, nan (null), missing, valid."""
    modern = trip_records.select("provider", F.array("start_station_id", "end_station_id").alias("ids"))
    ends = (modern.unionByName(legacy_ends(trip_file_lines).select("provider", "ids"))
            .select("provider", F.explode("ids").alias("value"))
            .groupBy("provider", "value").agg(F.count(F.lit(1)).alias("n")))
    known = station_keys.select("provider", F.col("station_key").alias("value")).distinct()
    return _class_counts(ends, known, ["provider"])


def station_field_audit(trip_records: DataFrame, trip_file_lines: DataFrame,
                        dock_stations: DataFrame) -> DataFrame:
    """Classify both ends of every raw trip row against each feed field it may refer to: trip
    ids against the feed's ``station_id`` and ``short_name``, trip names against its ``name``.

    The field with the most valid ends is the one that a provider's trip files use.
    """
    modern = trip_records.select(
        "provider", F.array("start_station_id", "end_station_id").alias("ids"),
        F.array("start_station_name", "end_station_name").alias("names"))
    pairs = F.concat(F.transform("ids", lambda v: F.struct(F.lit("id").alias("kind"), v.alias("value"))),
                     F.transform("names", lambda v: F.struct(F.lit("name").alias("kind"), v.alias("value"))))
    fields = F.when(F.col("kind") == "id", F.array(F.lit("station_id"), F.lit("short_name"))) \
        .otherwise(F.array(F.lit("name")))
    ends = (modern.unionByName(legacy_ends(trip_file_lines)).select("provider", F.inline(pairs))
            .groupBy("provider", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
            .select("provider", F.explode(fields).alias("verify_field"), "value", "n"))
    listed = F.array(*[F.struct(F.lit(f).alias("verify_field"), F.col(f).alias("value"))
                       for f in ("station_id", "short_name", "name")])
    known = dock_stations.select("provider", F.inline(listed)).distinct()
    return _class_counts(ends, known, ["provider", "verify_field"])


def active_stations_per_day(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per provider and day: approximate distinct active stations and exact trip starts.

    A station is active on a day when a trip starts there (by start day) or ends there
    (by stop day). Each trip emits its two (day, station) events; the distinct count
    is a HyperLogLog++ sketch (``approx_count_distinct``), which merges map-side, so
    neither a hot station nor a hot day gathers its rows in one task. ``rsd`` is the
    sketch's relative standard deviation.
    """
    start = F.struct(F.to_date("start_time").alias("day"),
                     F.col("start_station_id").alias("station"), F.lit(1).alias("starts"))
    stop = F.struct(F.to_date("stop_time").alias("day"),
                    F.col("stop_station_id").alias("station"), F.lit(0).alias("starts"))
    events = trips.select("provider", F.inline(F.array(start, stop)))
    return (events.groupBy("provider", "day")
            .agg(F.approx_count_distinct("station", rsd).alias("n_active"),
                 F.sum("starts").cast("long").alias("n_trips")))
