"""Occupancy changes from periodic dock snapshots.

For each station the readings are ordered by ``(ts, source_order)`` and each gets
``d = bikes - previous bikes``. Readings fall into bins labelled by their *end*:
``index = max(1, ceil((ts - t0) / w))``, so bin 0 is always empty.

The successive difference needs each reading's predecessor. Ordering a station's
whole history in one task would let one busy station stall a stage, so readings are
cut into day-long chunks of bins: the difference is taken within a chunk, and a
chunk's first reading looks back to the last reading of the nearest earlier chunk,
found from a per-chunk aggregate that is tiny next to the readings.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions import timegrid as tg
from velotide.profiles import OCCUPANCY_BIN_SECONDS, OCCUPANCY_END, OCCUPANCY_START

BINS_PER_CHUNK = 144


def ingest_snapshots(dock_readings: DataFrame) -> DataFrame:
    """Typed snapshots, one per reading, repeats and conflicts kept."""
    return dock_readings.select(
        "city", F.col("tfl_id").cast("string").alias("station_id"),
        F.col("timestamp").alias("ts"), F.col("total_docks").alias("capacity"),
        "bikes", "ebikes", F.col("spaces").alias("empty_slots"),
        F.col("reading_row").alias("source_order"))


def kept_readings(snapshots: DataFrame, stations: DataFrame,
                  start: datetime = OCCUPANCY_START, end: datetime = OCCUPANCY_END,
                  width_s: int = OCCUPANCY_BIN_SECONDS,
                  bins_per_chunk: int = BINS_PER_CHUNK) -> DataFrame:
    """Readings that count: catalogue stations, non-null bikes, ``t0 <= ts <= t_(N-1)``,
    with their bin ``index`` and ``chunk`` (block of ``bins_per_chunk`` bins)."""
    n = tg.n_bins(start, end, width_s)
    last_label = tg.bin_start(start, width_s, F.lit(n - 1))
    r = (snapshots
         .where(F.col("bikes").isNotNull() & (F.col("ts") >= tg.ntz(start))
                & (F.col("ts") <= last_label))
         .join(stations.select("city", "station_id"), ["city", "station_id"], "left_semi")
         .select("city", "station_id", "ts", "source_order", "bikes",
                 F.greatest(F.lit(1).cast("long"), tg.ceil_bin(start, width_s, F.col("ts")))
                 .alias("index")))
    return r.withColumn("chunk", F.floor((F.col("index") - 1) / bins_per_chunk).cast("long"))


def chunk_lasts(readings: DataFrame) -> DataFrame:
    """The last reading's bikes (``_last``) per (city, station, chunk)."""
    return (readings.groupBy("city", "station_id", "chunk")
            .agg(F.max_by("bikes", F.struct("ts", "source_order")).alias("_last")))


def differences(snapshots: DataFrame, stations: DataFrame,
                start: datetime = OCCUPANCY_START, end: datetime = OCCUPANCY_END,
                width_s: int = OCCUPANCY_BIN_SECONDS,
                bins_per_chunk: int = BINS_PER_CHUNK,
                carry: DataFrame | None = None) -> DataFrame:
    """Readings of catalogue stations within the span, with ``d``, ``index`` and
    ``chunk``.

    Kept readings have non-null bikes and ``t0 <= ts <= t_(N-1)``. The first reading
    of a station has a null ``d``. ``carry`` (city, station_id, chunk, _last) supplies
    the last reading of chunks not among ``snapshots``, for recomputing a station from
    a later chunk on.
    """
    r = kept_readings(snapshots, stations, start, end, width_s, bins_per_chunk)
    lasts = chunk_lasts(r)
    if carry is not None:
        lasts = lasts.unionByName(carry.select("city", "station_id", "chunk", "_last"))
    prev = lasts.select(
        "city", "station_id", "chunk",
        F.lag("_last").over(Window.partitionBy("city", "station_id").orderBy("chunk"))
        .alias("_prev_chunk_last"))
    within = Window.partitionBy("city", "station_id", "chunk").orderBy("ts", "source_order")
    return (r.join(prev, ["city", "station_id", "chunk"])
            .withColumn("d", F.col("bikes") - F.coalesce(F.lag("bikes").over(within),
                                                         F.col("_prev_chunk_last")))
            .drop("_prev_chunk_last"))


def last_changes(diffs: DataFrame) -> DataFrame:
    """The latest non-zero difference per (city, index, station)."""
    return (diffs.where(F.col("d") != 0)
            .groupBy("city", "station_id", "chunk", "index")
            .agg(F.max_by("d", F.struct("ts", "source_order")).cast("int").alias("change"))
            .select("city", "index", "station_id", "change"))


def net_changes(diffs: DataFrame) -> DataFrame:
    """Sum of differences per (city, index, station) with at least one non-zero d."""
    return (diffs.where(F.col("d").isNotNull())
            .groupBy("city", "station_id", "chunk", "index")
            .agg(F.sum("d").cast("long").alias("net_change"),
                 F.count_if(F.col("d") != 0).alias("_moves"))
            .where(F.col("_moves") > 0)
            .select("city", "index", "station_id", "net_change"))


def frames(cities: DataFrame, changes: DataFrame, start: datetime = OCCUPANCY_START,
           end: datetime = OCCUPANCY_END, width_s: int = OCCUPANCY_BIN_SECONDS) -> DataFrame:
    """Every bin ``0..N-1`` per city, labelled by its end, with its changed stations."""
    n = tg.n_bins(start, end, width_s)
    counts = changes.groupBy("city", "index").agg(F.count(F.lit(1)).alias("n_stations"))
    return (tg.spine(cities.select("city").distinct(), n)
            .join(counts, ["city", "index"], "left")
            .select("city", "index",
                    tg.iso_label(tg.bin_start(start, width_s, F.col("index"))).alias("date"),
                    F.coalesce(F.col("n_stations"), F.lit(0)).cast("long").alias("n_stations")))


WEATHER_TYPE = "struct<condition:string,temperature:double,wind_speed:double>"


def documents(cities: DataFrame, changes: DataFrame) -> DataFrame:
    """``dataset`` with the weather field of flow documents, null for snapshot cities."""
    return dataset(cities, changes).select("city", "index", "date", "n_stations",
                                           F.lit(None).cast(WEATHER_TYPE).alias("weather"),
                                           "stations")


def dataset(cities: DataFrame, changes: DataFrame, start: datetime = OCCUPANCY_START,
            end: datetime = OCCUPANCY_END, width_s: int = OCCUPANCY_BIN_SECONDS) -> DataFrame:
    """Every bin ``0..N-1`` per city with its station -> change map, in one aggregation."""
    maps = (changes.groupBy("city", "index")
            .agg(F.map_from_entries(F.collect_list(F.struct("station_id", "change")))
                 .alias("changed")))
    stations = F.coalesce("changed", F.create_map().cast("map<string,int>"))
    return (tg.spine(cities.select("city").distinct(), tg.n_bins(start, end, width_s))
            .join(maps, ["city", "index"], "left")
            .select("city", "index",
                    tg.iso_label(tg.bin_start(start, width_s, F.col("index"))).alias("date"),
                    F.size(stations).cast("long").alias("n_stations"),
                    stations.alias("stations")))


def hourly_profile(changes: DataFrame, start: datetime = OCCUPANCY_START,
                   width_s: int = OCCUPANCY_BIN_SECONDS) -> DataFrame:
    """Number and mean of the changes per city, station and hour of the bin's label."""
    return (changes.groupBy("city", "station_id",
                            F.hour(tg.bin_start(start, width_s, F.col("index"))).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_changes"), F.avg("change").alias("mean_change")))


def outage_spells(snapshots: DataFrame) -> DataFrame:
    """Unbroken runs of readings without a bike (``empty``) or without a free dock (``full``).

    Of several readings at one station and time the last in source order counts. A run lasts
    until the station's next reading in another state (``ended_at``, null if none came).
    A station's readings are numbered and compared month by month, each month carrying on
    from the one before; only the readings where a state changes are then sorted together.
    """
    station = ["city", "station_id"]
    r = (snapshots.where(F.col("bikes").isNotNull()).groupBy(*station, "ts")
         .agg(F.max_by(F.struct("bikes", "ebikes", "empty_slots"), "source_order").alias("r"))
         .select(*station, "ts", F.trunc("ts", "month").alias("month"),
                 ((F.col("r.bikes") == 0) & (F.coalesce("r.ebikes", F.lit(0)) == 0))
                 .alias("empty"),
                 F.coalesce(F.col("r.empty_slots") <= 0, F.lit(False)).alias("full")))
    months = Window.partitionBy(*station).orderBy("month")
    carried = (r.groupBy(*station, "month")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.max_by(F.struct("empty", "full"), "ts").alias("last"))
               .select(*(F.col(c).alias(f"of_{c}") for c in [*station, "month"]),
                       (F.sum("n").over(months) - F.col("n")).alias("earlier"),
                       F.sum("n").over(Window.partitionBy(*station)).alias("total"),
                       F.lag("last").over(months).alias("last")))
    within = Window.partitionBy(*station, "month").orderBy("ts")
    was = lambda state: F.coalesce(F.lag(state).over(within), F.col(f"last.{state}"),
                                   F.lit(False))
    state = lambda name: F.struct(F.lit(name).alias("state"), F.col(name).alias("now"),
                                  was(name).alias("before"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in [*station, "month"]]
    turns = (r.join(carried, same)
             .select(*station, "ts", "total",
                     (F.col("earlier") + F.row_number().over(within)).alias("place"),
                     F.array(state("empty"), state("full")).alias("states"))
             .select(*station, "ts", "total", "place", F.inline("states"))
             .where("now <> before"))
    later = Window.partitionBy(*station, "state").orderBy("ts")
    return (turns.withColumn("ended_at", F.lead("ts").over(later))
            .withColumn("stop", F.coalesce(F.lead("place").over(later), F.col("total") + 1))
            .where("now")
            .select(*station, "state", F.col("ts").alias("started_at"), "ended_at",
                    (F.col("stop") - F.col("place")).alias("n_readings")))


def gap_report(dock_readings: DataFrame, start: datetime = OCCUPANCY_START,
               end: datetime = OCCUPANCY_END, width_s: int = OCCUPANCY_BIN_SECONDS) -> DataFrame:
    """Per station: covered and missing slots, repeated and conflicting readings.

    A later reading at the same station and time as an earlier one is *repeated* when
    its counts equal any earlier reading's, and *conflicting* when its bikes differ from
    any earlier reading's. It can be both.
    """
    n = tg.n_bins(start, end, width_s)
    r = dock_readings.select("city", F.col("tfl_id").alias("station_id"), "timestamp",
                             "reading_row", "bikes", "ebikes", "total_docks", "spaces")
    slot = tg.floor_bin(start, width_s, F.col("timestamp"))
    slots = (r.select("city", "station_id", slot.alias("slot"))
             .where((F.col("slot") >= 0) & (F.col("slot") < n))
             .groupBy("city", "station_id", "slot").agg(F.lit(1).alias("_one"))
             .groupBy("city", "station_id").agg(F.count(F.lit(1)).alias("n_slots_covered")))
    earlier = (Window.partitionBy("city", "station_id", "timestamp").orderBy("reading_row")
               .rowsBetween(Window.unboundedPreceding, -1))
    alike = Window.partitionBy("city", "station_id", "timestamp", "bikes", "ebikes",
                               "total_docks", "spaces").orderBy("reading_row")
    # Null bikes are a value of their own: earlier readings all agree with this one only if the
    # least and the greatest of them do.
    bikes = F.struct("bikes")
    other = ~(F.min(bikes).over(earlier).eqNullSafe(bikes) & F.max(bikes).over(earlier).eqNullSafe(bikes))
    flagged = r.select("city", "station_id", (F.row_number().over(alike) > 1).alias("rep"),
                       (other & F.min(bikes).over(earlier).isNotNull()).alias("con"))
    dup = (flagged.groupBy("city", "station_id")
           .agg(F.count_if("rep").alias("n_repeated"), F.count_if("con").alias("n_conflicting")))
    return (dup.join(slots, ["city", "station_id"], "left")
            .select("city", "station_id",
                    F.coalesce(F.col("n_slots_covered"), F.lit(0)).cast("long")
                    .alias("n_slots_covered"),
                    (F.lit(n) - F.coalesce(F.col("n_slots_covered"), F.lit(0))).cast("long")
                    .alias("n_slots_missing"),
                    "n_repeated", "n_conflicting"))
