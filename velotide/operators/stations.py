"""Station catalogues, fleet statistics and station distance matrices.

The catalogues are dimensions: one row per station, small next to trips and
snapshots. They are built with aggregations (``max_by``) rather than sorts, so
duplicates resolve with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions.geo import haversine_m
from velotide.operators.pairs import ordered_pairs
from velotide.profiles import (FEED_ID_KEYED_PROVIDERS, HISTORY_MIN_CAPACITY,
                               STATION_EARTH_RADIUS_M)

FEED_FIELDS = ("station_id", "short_name", "name", "capacity", "lon", "lat",
               "region_id", "legacy_id", "external_id", "feed_pos")


def feed_key(feed_keyed: tuple[str, ...] = FEED_ID_KEYED_PROVIDERS):
    """The station key trip files use: short_name, or station_id for some providers."""
    return (F.when(F.col("provider").isin(*feed_keyed), F.col("station_id"))
            .otherwise(F.col("short_name")))


def keyed_feed(dock_stations: DataFrame,
               feed_keyed: tuple[str, ...] = FEED_ID_KEYED_PROVIDERS) -> DataFrame:
    return (dock_stations.withColumn("station_key", feed_key(feed_keyed))
            .where(F.col("station_key").isNotNull()))


def station_catalogue_feed(dock_stations: DataFrame,
                           feed_keyed: tuple[str, ...] = FEED_ID_KEYED_PROVIDERS) -> DataFrame:
    """One row per (provider, station_key); the feed entry with the greatest feed_pos wins."""
    kept = (keyed_feed(dock_stations, feed_keyed)
            .groupBy("provider", "station_key")
            .agg(F.max_by(F.struct(*FEED_FIELDS), F.col("feed_pos")).alias("s")))
    return kept.select(
        "provider", "station_key", F.col("s.station_id").alias("feed_station_id"),
        "s.short_name", "s.name", "s.capacity", "s.lon", "s.lat", "s.region_id",
        "s.legacy_id", "s.external_id", "s.feed_pos")


def catalogue_columns(cat: DataFrame) -> DataFrame:
    return cat.drop("feed_pos")


def feed_key_duplicates(dock_stations: DataFrame,
                        feed_keyed: tuple[str, ...] = FEED_ID_KEYED_PROVIDERS) -> DataFrame:
    """Keys occurring more than once in a provider's feed, and the entry that is kept."""
    return (keyed_feed(dock_stations, feed_keyed)
            .groupBy("provider", "station_key")
            .agg(F.count(F.lit(1)).alias("n_entries"),
                 F.max_by("station_id", "feed_pos").alias("kept_station_id"))
            .where(F.col("n_entries") > 1))


def station_distances(stations: DataFrame, group_col: str, key_col: str,
                      radius_m: float = STATION_EARTH_RADIUS_M,
                      tiles: int | None = None) -> DataFrame:
    """Every ordered pair of stations within a group with haversine metres and rank.

    ``rank`` is dst's 1-based position among src's rows by (meters, dst).
    """
    pts = stations.select(group_col, key_col, "lat", "lon")
    pairs = ordered_pairs(pts, [group_col], key_col, ["lat", "lon"], tiles)
    meters = haversine_m(F.col("src_lat"), F.col("src_lon"), F.col("dst_lat"),
                         F.col("dst_lon"), radius_m)
    w = Window.partitionBy(group_col, "src").orderBy("meters", "dst")
    return (pairs.select(group_col, "src", "dst", meters.alias("meters"))
            .withColumn("rank", F.row_number().over(w)))


def neighbour_lists(distances: DataFrame, group_col: str) -> DataFrame:
    """Per (group, src): every dst with metres, nearest first."""
    ordered = F.sort_array(F.collect_list(F.struct("rank", "dst", "meters")))
    return (distances.groupBy(group_col, "src")
            .agg(ordered.alias("_n"))
            .select(group_col, "src",
                    F.transform("_n", lambda e: F.struct(e["dst"].alias("station_id"),
                                                         e["meters"].alias("meters")))
                    .alias("neighbours")))


def pivot_stations(catalogue: DataFrame) -> DataFrame:
    """Default pivot per provider: the kept feed row with the smallest feed_pos."""
    return (catalogue.groupBy("provider")
            .agg(F.min_by(F.struct("station_key", "lat", "lon"), F.col("feed_pos")).alias("p"))
            .select("provider", F.col("p.station_key").alias("pivot"),
                    F.col("p.lat").alias("pivot_lat"), F.col("p.lon").alias("pivot_lon")))


def distances_from_pivot(catalogue: DataFrame, pivots: DataFrame,
                         radius_m: float = STATION_EARTH_RADIUS_M) -> DataFrame:
    """Metres and rank of every station of a provider from its pivot.

    The pivot table has one row per provider, so the join is a broadcast lookup.
    """
    meters = haversine_m(F.col("pivot_lat"), F.col("pivot_lon"), F.col("lat"), F.col("lon"),
                         radius_m)
    w = Window.partitionBy("provider").orderBy("meters", "station_key")
    return (catalogue.join(F.broadcast(pivots), "provider")
            .select("provider", "pivot", "station_key", meters.alias("meters"))
            .withColumn("rank", F.row_number().over(w)))


def nearest_stations(catalogue: DataFrame, sizes: tuple[int, ...],
                     pivots: DataFrame | None = None) -> DataFrame:
    """The ``n`` stations nearest each provider's pivot, pivot included, for each n."""
    if pivots is None:
        pivots = pivot_stations(catalogue)
    # Filtering on the largest size right above the ranking window lets Spark keep
    # only the top rows per partition before the shuffle (a window group limit).
    ranked = distances_from_pivot(catalogue, pivots).where(F.col("rank") <= max(sizes))
    ns = F.explode(F.array(*[F.lit(n) for n in sizes]))
    return (ranked.select("*", ns.alias("n")).where(F.col("rank") <= F.col("n"))
            .select("provider", "n", "station_key", "meters", "rank"))


def subset_distances(catalogue: DataFrame, selection: DataFrame,
                     radius_m: float = STATION_EARTH_RADIUS_M) -> DataFrame:
    """Distances among each (provider, n) selection, re-ranked within the selection.

    A selection holds at most ``n`` stations, so its pairs are bounded by ``n^2``.
    """
    sel = (selection.select("provider", "n", "station_key")
           .join(catalogue.select("provider", "station_key", "lat", "lon"),
                 ["provider", "station_key"]))
    s = sel.select("provider", "n", F.col("station_key").alias("src"),
                   F.col("lat").alias("src_lat"), F.col("lon").alias("src_lon"))
    d = sel.select("provider", "n", F.col("station_key").alias("dst"),
                   F.col("lat").alias("dst_lat"), F.col("lon").alias("dst_lon"))
    meters = haversine_m(F.col("src_lat"), F.col("src_lon"), F.col("dst_lat"),
                         F.col("dst_lon"), radius_m)
    w = Window.partitionBy("provider", "n", "src").orderBy("meters", "dst")
    return (s.join(d, ["provider", "n"])
            .select("provider", "n", "src", "dst", meters.alias("meters"))
            .withColumn("rank", F.row_number().over(w)))


# ---------------------------------------------------------------- fleet statistics

STAT_NAMES = ("bikes", "docks", "stations")


def fleet_stats_pivot(fleet_stats: DataFrame) -> DataFrame:
    """One row per provider and date holding integer bikes, docks and stations.

    The latest entry (greatest entry_id) of each statistic wins; a date lacking any
    of the three, or with a value that is not an integer, is left out.
    """
    latest = (fleet_stats.where(F.col("stat").isin(*STAT_NAMES))
              .groupBy("provider", "sdate", "stat")
              .agg(F.max_by("svalue", "entry_id").alias("v")))
    wide = (latest.groupBy("provider", "sdate")
            .agg(*[F.max(F.when(F.col("stat") == s, F.col("v"))).alias(s) for s in STAT_NAMES]))
    parsed = wide.select(
        "provider", F.expr("try_cast(sdate AS DATE)").alias("sdate"),
        *[F.expr(f"try_cast(trim({s}) AS BIGINT)").alias(s) for s in STAT_NAMES])
    return parsed.dropna(subset=["sdate", *STAT_NAMES])


def fill_ratio_from_stats(pivot: DataFrame) -> DataFrame:
    """Unweighted mean of daily bikes/docks per provider, skipping docks = 0."""
    return (pivot.where(F.col("docks") != 0).groupBy("provider")
            .agg(F.avg(F.col("bikes") / F.col("docks")).alias("bikes_percentage")))


def fill_ratio_from_summary(system_summary: DataFrame) -> DataFrame:
    """Mean of (bikes + ebikes) / total_docks per city over usable summary rows."""
    ok = system_summary.where(F.col("bikes").isNotNull() & F.col("ebikes").isNotNull()
                              & F.col("total_docks").isNotNull() & (F.col("total_docks") != 0))
    return (ok.groupBy("city")
            .agg(F.avg((F.col("bikes") + F.col("ebikes")) / F.col("total_docks"))
                 .alias("bikes_percentage")))


def initial_bikes(catalogue: DataFrame, pivot: DataFrame) -> DataFrame:
    """Estimated bikes per station and statistics date.

    ``capacity * ((bikes * 100 / docks) / 100)`` in doubles, rounded half to even. The
    dates side is one row per provider and day; the join spreads over the stations.
    """
    ratio = (F.col("bikes").cast("double") * 100.0 / F.col("docks").cast("double")) / 100.0
    avail = F.when(F.col("capacity").isNull() | (F.col("docks") == 0), F.lit(None)) \
        .otherwise(F.bround(F.col("capacity").cast("double") * ratio, 0))
    return (catalogue.select("provider", "station_key", "capacity")
            .join(pivot, "provider")
            .select("provider", "station_key", "sdate",
                    avail.cast("double").alias("available_bikes"),
                    F.col("bikes").alias("total_bikes"), F.col("docks").alias("total_docks"),
                    F.col("stations").alias("total_stations")))


# ---------------------------------------------------------------- station history

def _strictly_valid(c, bound: float):
    return (~F.isnan(c)) & (c > -bound) & (c < bound)


def _inclusive_valid(c, bound: float):
    return c.isNotNull() & (~F.isnan(c)) & (c >= -bound) & (c <= bound)


def observed_station_ids(dock_readings: DataFrame) -> DataFrame:
    """Distinct (city, station id) in the readings, with count and time range."""
    return (dock_readings.groupBy("city", F.col("tfl_id").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))


def coordinate_repair(station_versions: DataFrame) -> DataFrame:
    """Out-of-range coordinates take the nearest earlier strictly valid version's value."""
    w = (Window.partitionBy("city", "ucl_id").orderBy("version_row")
         .rowsBetween(Window.unboundedPreceding, -1))
    lat, lon = F.col("lat"), F.col("lon")
    prev_lat = F.last(F.when(_strictly_valid(lat, 90.0), lat), ignorenulls=True).over(w)
    prev_lon = F.last(F.when(_strictly_valid(lon, 180.0), lon), ignorenulls=True).over(w)
    fix_lat = (~_inclusive_valid(lat, 90.0)) & prev_lat.isNotNull()
    fix_lon = (~_inclusive_valid(lon, 180.0)) & prev_lon.isNotNull()
    return station_versions.select(
        "version_row", "city", "ucl_id", "curr_size",
        F.when(fix_lon, prev_lon).otherwise(lon).alias("lon"),
        F.when(fix_lat, prev_lat).otherwise(lat).alias("lat"),
        "updated_dt", (fix_lat | fix_lon).alias("repaired"))


def station_catalogue_history(station_versions: DataFrame, observed: DataFrame,
                              min_capacity: int = HISTORY_MIN_CAPACITY,
                              repair: bool = False) -> DataFrame:
    """Latest valid version of each station seen in the readings.

    With ``repair``, out-of-range coordinates first take the previous valid version's
    values (``coordinate_repair``), so a repaired version can still be chosen.

    A null-dated version replaces dated ones (the latest null-dated row wins);
    otherwise the newest date wins and a tie keeps the earlier row.
    """
    if repair:
        station_versions = coordinate_repair(station_versions)
    cand = (station_versions
            .where((F.col("curr_size") > min_capacity)
                   & _inclusive_valid(F.col("lat"), 90.0) & _inclusive_valid(F.col("lon"), 180.0))
            .join(observed.select("city", F.col("station_id").alias("ucl_id")),
                  ["city", "ucl_id"], "left_semi"))
    no_date = F.col("updated_dt").isNull()
    order = F.struct(no_date.alias("a"),
                     F.coalesce(F.col("updated_dt"), F.lit("1970-01-01").cast("timestamp_ntz"))
                     .alias("b"),
                     F.when(no_date, F.col("version_row")).otherwise(-F.col("version_row"))
                     .alias("c"))
    kept = (cand.groupBy("city", "ucl_id")
            .agg(F.max_by(F.struct("curr_size", "lon", "lat", "updated_dt"), order).alias("v")))
    return kept.select("city", F.col("ucl_id").alias("station_id"),
                       F.col("v.curr_size").alias("capacity"), "v.lon", "v.lat",
                       F.col("v.updated_dt").alias("updated_at"))
