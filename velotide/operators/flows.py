"""Origin-destination flows in fixed time bins.

A trip that starts in bin ``s = floor((start - t0) / w)`` *spills* when it stops
after the end of that bin, ``stop > t0 + (s + 1) w``. It arrives in
``floor((stop - t0) / w)`` when it spills and in ``s`` otherwise, so a trip stopping
exactly on the end of its own bin arrives there, and one stopping on a later edge
arrives in the bin starting at that edge.

Per bin and station the dataset counts arrivals (``in_interval``) and spilling
departures (``out_interval``, in the start bin only), and per destination the
origins of the arriving trips. All of it is arithmetic on each trip followed by
hash aggregation, which combines map-side and so tolerates very hot stations.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotide.functions import timegrid as tg
from velotide.profiles import FLOW_BIN_SECONDS, FLOW_END, FLOW_START, MIN_TRIP_SECONDS


def select_trips(trips: DataFrame, stations: DataFrame, start: datetime = FLOW_START,
                 end: datetime = FLOW_END, min_seconds: int = MIN_TRIP_SECONDS,
                 group_cols: tuple[str, ...] = ("provider",)) -> DataFrame:
    """Trips with both ends among ``stations`` (group columns + station_key), long
    enough, starting at or after ``start`` and stopping before ``end``.

    ``stations`` is a dimension; the planner broadcasts it for the two semi joins.
    """
    keys = stations.select(*group_cols, "station_key").distinct()
    start_keys = keys.withColumnRenamed("station_key", "start_station_id")
    stop_keys = keys.withColumnRenamed("station_key", "stop_station_id")
    return (trips
            .where((F.col("duration_s") >= min_seconds)
                   & (F.col("start_time") >= tg.ntz(start)) & (F.col("stop_time") < tg.ntz(end)))
            .join(start_keys, [*group_cols, "start_station_id"], "left_semi")
            .join(stop_keys, [*group_cols, "stop_station_id"], "left_semi"))


def with_bins(trips: DataFrame, start: datetime = FLOW_START,
              width_s: int = FLOW_BIN_SECONDS) -> DataFrame:
    """Add ``start_index``, ``spills`` and ``arrival_index``."""
    return with_bins_from(trips, tg.ntz(start), width_s)


def with_bins_from(trips: DataFrame, origin: Column,
                   width_s: int = FLOW_BIN_SECONDS) -> DataFrame:
    """``with_bins`` with a per-row origin, for datasets whose variants start apart."""
    w_us = width_s * tg.MICROS
    s_us = F.timestamp_diff("MICROSECOND", origin, F.col("start_time"))
    e_us = F.timestamp_diff("MICROSECOND", origin, F.col("stop_time"))
    start_index = F.floor(s_us / F.lit(w_us)).cast("long")
    return (trips.withColumn("start_index", start_index)
            .withColumn("spills", e_us > (F.col("start_index") + 1) * F.lit(w_us))
            .withColumn("arrival_index",
                        F.when(F.col("spills"), F.floor(e_us / F.lit(w_us)).cast("long"))
                        .otherwise(F.col("start_index"))))


def od_counts(binned: DataFrame, group_cols: tuple[str, ...] = ("provider",)) -> DataFrame:
    """Bikes per (group, arrival bin, destination, origin)."""
    return (binned.groupBy(*group_cols, F.col("arrival_index").alias("index"),
                           "stop_station_id", "start_station_id")
            .agg(F.count(F.lit(1)).alias("n_bikes")))


def station_bins(binned: DataFrame, group_cols: tuple[str, ...] = ("provider",)) -> DataFrame:
    """Arrivals and spilling departures per (group, bin, station), positive rows only.

    Each trip emits one arrival contribution and, when it spills, one departure
    contribution; one aggregation sums both, first inside each task, so only counts
    are shuffled.
    """
    arrival = F.struct(F.col("arrival_index").alias("index"),
                       F.col("stop_station_id").alias("station_id"),
                       F.lit(1).alias("i"), F.lit(0).alias("o"))
    departure = F.struct(F.col("start_index").alias("index"),
                         F.col("start_station_id").alias("station_id"),
                         F.lit(0).alias("i"), F.lit(1).alias("o"))
    contrib = F.when(F.col("spills"), F.array(arrival, departure)).otherwise(F.array(arrival))
    return (binned.select(*group_cols, F.inline(contrib))
            .groupBy(*group_cols, "index", "station_id")
            .agg(F.sum("i").cast("long").alias("in_interval"),
                 F.sum("o").cast("long").alias("out_interval")))


def bin_summary(binned: DataFrame, group_cols: tuple[str, ...] = ("provider",),
                with_trips: bool = False) -> DataFrame:
    """Trips and longest duration per (group, start bin); with ``with_trips``, also
    the bin's trips in start order (a 10-minute bin holds few trips)."""
    aggs = [F.count(F.lit(1)).alias("n_trips"), F.max("duration_s").alias("max_duration_s")]
    if with_trips:
        fields = [c for c in ("start_time", "ride_id", "stop_time", "start_station_id",
                              "stop_station_id", "duration_s") if c in binned.columns]
        trip = F.struct(*fields)
        aggs.append(F.sort_array(F.collect_list(trip)).alias("trips"))
    return binned.groupBy(*group_cols, F.col("start_index").alias("index")).agg(*aggs)


def frames(keys: DataFrame, bins: DataFrame, n: int, start: datetime = FLOW_START,
           width_s: int = FLOW_BIN_SECONDS,
           group_cols: tuple[str, ...] = ("provider",)) -> DataFrame:
    """Dense frame series: every index ``0..n-1`` per group with its active stations.

    ``bins`` holds one row per active (group, index, station), so the count of rows
    per bin is the number of active stations.
    """
    active = bins.groupBy(*group_cols, "index").agg(F.count(F.lit(1)).alias("n_stations"))
    spine = tg.spine(keys.select(*group_cols).distinct(), n)
    return (spine.join(active, [*group_cols, "index"], "left")
            .select(*group_cols, "index",
                    tg.iso_label(tg.bin_start(start, width_s, F.col("index"))).alias("date"),
                    F.coalesce(F.col("n_stations"), F.lit(0)).cast("long").alias("n_stations")))


def select_variant_trips(trips: DataFrame, selections: DataFrame, ranges: list[tuple[str, datetime, datetime]],
                         min_seconds: int = MIN_TRIP_SECONDS) -> DataFrame:
    """Trips of every dataset variant, tagged with the variant and its origin ``t0``.

    ``selections`` holds (provider, n, station_key): the stations of each subset size.
    ``ranges`` names the time ranges ``(split, start, end)``; a trip belongs to a range
    when it starts at or after its start and stops before its end, so one crossing a
    cut is in neither. The ranges are a literal array filtered per trip (no join),
    and the selection, a small dimension, is joined on the start station and then
    semi-joined on the stop station, both broadcast.
    """
    splits = F.array(*[F.struct(F.lit(name).alias("split"), tg.ntz(a).alias("t0"),
                                tg.ntz(b).alias("t_max")) for name, a, b in ranges])
    inside = F.filter(splits, lambda r: (F.col("start_time") >= r["t0"])
                      & (F.col("stop_time") < r["t_max"]))
    # The widest span reaches the scan as a filter; the array cannot.
    ranged = (trips.where(F.col("duration_s") >= min_seconds)
              .where((F.col("start_time") >= tg.ntz(min(a for _, a, _ in ranges)))
                     & (F.col("stop_time") < tg.ntz(max(b for _, _, b in ranges))))
              .select("*", F.explode(inside).alias("_r"))
              .select("*", "_r.split", "_r.t0").drop("_r"))
    start_sel = selections.select("provider", "n", F.col("station_key").alias("start_station_id"))
    stop_sel = selections.select("provider", "n", F.col("station_key").alias("stop_station_id"))
    return (ranged.join(F.broadcast(start_sel), ["provider", "start_station_id"])
            .join(F.broadcast(stop_sel), ["provider", "n", "stop_station_id"], "left_semi"))


def variant_spine(providers: DataFrame, sizes: tuple[int, ...],
                  ranges: list[tuple[str, datetime, datetime]],
                  width_s: int = FLOW_BIN_SECONDS) -> DataFrame:
    """Every index and date label of every dataset variant (provider, ``n``, ``split``).

    The variants come from ``providers``, ``sizes`` and ``ranges``, so one without any trip is there
    as well. Indexes start at 0 in each.
    """
    splits = F.array(*[F.struct(F.lit(name).alias("split"), tg.ntz(a).alias("t0"),
                                F.lit(tg.n_bins(a, b, width_s)).cast("long").alias("bins"))
                       for name, a, b in ranges])
    date = F.timestamp_add("SECOND", F.col("index") * F.lit(width_s), F.col("t0"))
    return (providers.select("provider").distinct()
            .select("provider", F.explode(F.array(*map(F.lit, sizes))).alias("n"))
            .select("provider", "n", F.inline(splits))
            .select("provider", "n", "split", "t0",
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("bins") - 1)).alias("index"))
            .select("provider", "n", "split", "index", tg.iso_label(date).alias("date")))


def variant_frames(spine: DataFrame, bins: DataFrame) -> DataFrame:
    """The number of active stations in every bin of a ``variant_spine``, idle bins included.

    ``bins`` holds one row per active (provider, n, split, index, station).
    """
    keys = ["provider", "n", "split", "index"]
    active = bins.groupBy(*keys).agg(F.count(F.lit(1)).alias("active"))
    return (spine.join(active, keys, "left")
            .select(*keys, "date", F.coalesce("active", F.lit(0)).cast("long").alias("n_stations")))


STATION_ENTRY_TYPE = ("struct<started:struct<in_interval:bigint,out_interval:bigint>,"
                      "ended:map<string,bigint>>")


def bin_documents(binned: DataFrame, group_cols: tuple[str, ...] = ("provider",)) -> DataFrame:
    """Per (group, index): the number of active stations and the station map
    ``station -> {started: {in_interval, out_interval}, ended: {origin: n_bikes}}``.

    Each trip emits an arrival (at its destination, with its origin) and, when it
    spills, a departure (at its origin). They are summed per origin inside each task
    before anything is shuffled; the station and bin maps then gather counts only.
    """
    arrival = F.struct(F.col("arrival_index").alias("index"),
                       F.col("stop_station_id").alias("station_id"),
                       F.col("start_station_id").alias("origin"),
                       F.lit(1).alias("a"), F.lit(0).alias("d"))
    departure = F.struct(F.col("start_index").alias("index"),
                         F.col("start_station_id").alias("station_id"),
                         F.lit(None).cast("string").alias("origin"),
                         F.lit(0).alias("a"), F.lit(1).alias("d"))
    contrib = F.when(F.col("spills"), F.array(arrival, departure)).otherwise(F.array(arrival))
    per_origin = (binned.select(*group_cols, F.inline(contrib))
                  .groupBy(*group_cols, "index", "station_id", "origin")
                  .agg(F.sum("a").cast("long").alias("n_arr"),
                       F.sum("d").cast("long").alias("n_dep")))
    origins = F.filter(F.collect_list(F.struct("origin", "n_arr")),
                       lambda e: e["origin"].isNotNull())
    per_station = (per_origin.groupBy(*group_cols, "index", "station_id")
                   .agg(F.sum("n_arr").alias("in_interval"), F.sum("n_dep").alias("out_interval"),
                        F.map_from_entries(origins).alias("ended")))
    entry = F.struct(F.col("station_id"),
                     F.struct(F.struct("in_interval", "out_interval").alias("started"),
                              F.col("ended")).cast(STATION_ENTRY_TYPE))
    return (per_station.groupBy(*group_cols, "index")
            .agg(F.count(F.lit(1)).alias("n_stations"),
                 F.map_from_entries(F.collect_list(entry)).alias("stations")))


def daily_od(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per (provider, day of start, origin, destination), for
    trips with both station ids. A hash aggregation with map-side combining, so a busy
    pair is summed in pieces."""
    return (trips.where(F.col("start_station_id").isNotNull()
                        & F.col("stop_station_id").isNotNull())
            .groupBy("provider", F.to_date("start_time").alias("day"), "start_station_id",
                     "stop_station_id")
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.avg("duration_s").alias("mean_duration_s")))
