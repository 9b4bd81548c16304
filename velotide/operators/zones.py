"""Geographic zones of stations and the tables that describe them.

Zoning partitions each group's stations (a provider's or a city's) with k-means on
raw (lon, lat) degrees. Descriptions are ordinary aggregations: members in table
order, mean and ring centroids, distances between centroids, audits and capacity
profiles.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions.geo import haversine_m
from velotide.operators.balanced import balanced_zones
from velotide.operators.kmeans import kmeans
from velotide.operators.pairs import ordered_pairs
from velotide.profiles import (DEFAULT_ZONES, EQUAL_ZONE_RESTARTS, KMEANS_MAX_ITER,
                               KMEANS_RESTARTS, KMEANS_SEED, SNAPSHOT_SMALL_ZONE, SNAPSHOT_ZONES, ZONE_EARTH_RADIUS_M)
from velotide.session import run_folder


def _relabel(assigned: DataFrame, group: str, key: str, offset: int = 0) -> DataFrame:
    """Number zones per group by their smallest member key, from ``offset``."""
    first = assigned.groupBy(group, "zone").agg(F.min(key).alias("_first"))
    order = Window.partitionBy(group).orderBy("_first")
    labels = first.select(group, "zone",
                          (F.row_number().over(order) - 1 + offset).alias("_label"))
    return assigned.join(labels, [group, "zone"]).drop("zone").withColumnRenamed("_label", "zone")


def zone_stations(stations: DataFrame, group: str, key: str, k: int | Column = DEFAULT_ZONES,
                  restarts: int = KMEANS_RESTARTS, max_iter: int = KMEANS_MAX_ITER,
                  seed: int = KMEANS_SEED) -> DataFrame:
    """Assign every station (group, key, lon, lat) to a k-means zone.

    Output: group, key, zone_id (text '0'..'k-1'), centroid_lon, centroid_lat.
    """
    pts = stations.select(group, key, "lon", "lat")
    by_position = kmeans(pts, group, k, restarts, max_iter, seed)
    joined = pts.join(by_position, [group, "lon", "lat"])
    labelled = _relabel(joined, group, key)
    return labelled.select(group, key, F.col("zone").cast("string").alias("zone_id"),
                           F.col("cx").alias("centroid_lon"), F.col("cy").alias("centroid_lat"))


def equal_zones(stations: DataFrame, group: str, key: str, k: int = DEFAULT_ZONES,
                restarts: int = EQUAL_ZONE_RESTARTS, seed: int = KMEANS_SEED) -> DataFrame:
    """Assign every station to one of ``k`` compact zones whose sizes differ by one at most.

    Output: group, key, zone_id (text from '0'), n_stations, centroid_lon, centroid_lat.
    """
    labelled = _relabel(balanced_zones(stations, group, key, k, restarts, seed), group, key)
    zone = Window.partitionBy(group, "zone")
    return labelled.join(stations.select(group, key, "lon", "lat"), [group, key]).select(
        group, key, F.col("zone").cast("string").alias("zone_id"),
        F.count(F.lit(1)).over(zone).alias("n_stations"),
        F.avg("lon").over(zone).alias("centroid_lon"), F.avg("lat").over(zone).alias("centroid_lat"))


def check_zone_size(assigned: DataFrame, group: str, k: int, zone_size: int) -> None:
    """Fail when a group's station count differs from ``k * zone_size`` (a zoning
    asked for zones of a given size)."""
    bad = (assigned.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") != k * zone_size).limit(5).collect())
    if bad:
        raise ValueError(f"{k} zones of {zone_size} stations do not cover the stations: "
                         + ", ".join(f"{r[group]} has {r['n']}" for r in bad))


def two_pass_zones(stations: DataFrame, group: str, key: str, k: int | Column = SNAPSHOT_ZONES,
                   small: int | Column = SNAPSHOT_SMALL_ZONE, restarts: int = KMEANS_RESTARTS,
                   max_iter: int = KMEANS_MAX_ITER, seed: int = KMEANS_SEED) -> DataFrame:
    """Keep first-pass zones of at most ``small`` stations as ``0..m-1``; pool all
    other stations and cluster them once more with the same k, numbered from ``m``.

    ``k`` and ``small`` may be expressions of the ``group`` column. A group without a zone to
    keep (or with a null ``small``) has its first zones as its zones. Output: group, key,
    first_zone, zone_id, centroid_lon, centroid_lat, pass.
    """
    # The first pass feeds several branches of the second; store it once so the
    # clustering is not recomputed for each.
    spark = stations.sparkSession
    stored = os.path.join(run_folder(spark, "two_pass_zones"), "first")
    zone_stations(stations, group, key, k, restarts, max_iter, seed).write.parquet(stored)
    first = spark.read.parquet(stored)
    limit = small if isinstance(small, Column) else F.lit(small)
    sizes = (first.groupBy(group, "zone_id").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_keep", F.coalesce(F.col("_n") <= limit, F.lit(False))))
    order = Window.partitionBy(group, "_keep").orderBy(F.col("zone_id").cast("int"))
    labels = (sizes.withColumn("_new", F.row_number().over(order) - 1)
              .withColumn("_m", F.sum(F.col("_keep").cast("int")).over(Window.partitionBy(group))))
    marked = first.join(labels, [group, "zone_id"])
    settled = marked.where(F.col("_keep") | (F.col("_m") == 0)).select(
        group, key, F.col("zone_id").alias("first_zone"), F.col("_new").cast("string").alias("zone_id"),
        "centroid_lon", "centroid_lat", F.lit(1).alias("pass"))
    pooled = marked.where(~F.col("_keep") & (F.col("_m") > 0)).select(
        group, key, F.col("zone_id").alias("first_zone"), "_m")
    rest = stations.select(group, key, "lon", "lat").join(pooled, [group, key], "left_semi")
    second = zone_stations(rest, group, key, k, restarts, max_iter, seed)
    again = second.join(pooled, [group, key]).select(
        group, key, "first_zone",
        (F.col("zone_id").cast("long") + F.col("_m")).cast("string").alias("zone_id"),
        "centroid_lon", "centroid_lat", F.lit(2).alias("pass"))
    return settled.unionByName(again)


def check_zoning(assigned: DataFrame, stations: DataFrame, group: str, key: str) -> None:
    """Fail when a station is in no zone or in several."""
    broken = zone_audit(assigned, stations, group, key).limit(5).collect()
    if broken:
        raise ValueError("stations not in exactly one zone: "
                         + ", ".join(f"{r[group]} {r[key]} ({r['kind']})" for r in broken))


def zone_summary(members: DataFrame, group: str, key: str, order_col: str) -> DataFrame:
    """Per zone: members in ``order_col`` order, size, mean and ring centroids.

    The ring is closed through the members in that order; its area centroid comes
    from shoelace sums on coordinates shifted to the zone's mean (to avoid
    cancellation). With fewer than 3 members or zero area the mean is used.
    """
    zkeys = [group, "zone_id"]
    zone_w = Window.partitionBy(*zkeys)
    ordered = zone_w.orderBy(order_col, key)
    m = (members
         .withColumn("_mx", F.avg("lon").over(zone_w))
         .withColumn("_my", F.avg("lat").over(zone_w))
         .withColumn("_x", F.col("lon") - F.col("_mx"))
         .withColumn("_y", F.col("lat") - F.col("_my")))
    nx = F.coalesce(F.lead("_x").over(ordered), F.first("_x").over(ordered))
    ny = F.coalesce(F.lead("_y").over(ordered), F.first("_y").over(ordered))
    m = m.withColumn("_nx", nx).withColumn("_ny", ny) \
        .withColumn("_cross", F.col("_x") * F.col("_ny") - F.col("_nx") * F.col("_y"))
    agg = m.groupBy(*zkeys).agg(
        F.sort_array(F.collect_list(F.struct(order_col, key))).alias("_members"),
        F.count(F.lit(1)).alias("n_nodes"),
        F.first("_mx").alias("mean_lon"), F.first("_my").alias("mean_lat"),
        F.sum("_cross").alias("_a2"),
        F.sum((F.col("_x") + F.col("_nx")) * F.col("_cross")).alias("_cx6"),
        F.sum((F.col("_y") + F.col("_ny")) * F.col("_cross")).alias("_cy6"))
    use_ring = (F.col("n_nodes") >= 3) & (F.col("_a2") != 0)
    ring_lon = F.col("mean_lon") + F.col("_cx6") / (3.0 * F.col("_a2"))
    ring_lat = F.col("mean_lat") + F.col("_cy6") / (3.0 * F.col("_a2"))
    return agg.select(
        *zkeys, F.transform("_members", lambda e: e[key]).alias("nodes"),
        F.col("n_nodes").cast("int").alias("n_nodes"), "mean_lon", "mean_lat",
        F.when(use_ring, ring_lon).otherwise(F.col("mean_lon")).alias("ring_lon"),
        F.when(use_ring, ring_lat).otherwise(F.col("mean_lat")).alias("ring_lat"))


def zone_distances(summary: DataFrame, group: str,
                   radius_m: float = ZONE_EARTH_RADIUS_M) -> DataFrame:
    """Haversine metres between every ordered pair of zone mean centroids, ranked."""
    pts = summary.select(group, "zone_id", F.col("mean_lon").alias("lon"),
                         F.col("mean_lat").alias("lat"))
    pairs = ordered_pairs(pts, [group], "zone_id", ["lat", "lon"], tiles=1)
    meters = haversine_m(F.col("src_lat"), F.col("src_lon"), F.col("dst_lat"), F.col("dst_lon"),
                         radius_m)
    w = Window.partitionBy(group, "src").orderBy("meters", "dst")
    return (pairs.select(group, F.col("src").alias("src_zone"), F.col("dst").alias("dst_zone"),
                         meters.alias("meters"), F.col("dst").alias("dst"), F.col("src").alias("src"))
            .withColumn("rank", F.row_number().over(w)).drop("src", "dst"))


def zone_export(summary: DataFrame, distances: DataFrame, group: str) -> DataFrame:
    """Zones with members, size, centroid [lon, lat] and a map of distances to every zone."""
    dmap = (distances.groupBy(group, F.col("src_zone").alias("zone_id"))
            .agg(F.map_from_entries(F.collect_list(F.struct("dst_zone", "meters")))
                 .alias("distances")))
    return (summary.join(dmap, [group, "zone_id"], "left")
            .select(group, "zone_id", "nodes", "n_nodes",
                    F.array("mean_lon", "mean_lat").alias("centroid"), "distances"))


def zone_audit(membership: DataFrame, stations: DataFrame, group: str, key: str) -> DataFrame:
    """Stations listed in several zones or in none; any row means the zoning is broken."""
    listings = (membership.groupBy(group, key)
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.sort_array(F.collect_set("zone_id")).alias("zones")))
    used = stations.select(group, key).distinct()
    allk = used.join(listings, [group, key], "full")
    n = F.coalesce(F.col("_n"), F.lit(0))
    return (allk.where(n != 1)
            .select(group, key,
                    F.when(n == 0, "unassigned").otherwise("duplicated").alias("kind"),
                    n.cast("int").alias("n_listings"),
                    F.coalesce(F.col("zones"), F.array().cast("array<string>")).alias("zones")))


def zone_profile(assigned: DataFrame, stations: DataFrame, group: str, key: str) -> DataFrame:
    """Each zoned station with zone size and capacity, and its zone's capacity statistics."""
    j = assigned.select(group, key, "zone_id").join(stations.select(group, key, "capacity"),
                                                    [group, key], "left")
    stats = (j.groupBy(group, "zone_id")
             .agg(F.count(F.lit(1)).cast("int").alias("zone_size"),
                  F.avg("capacity").alias("zone_capacity_mean"),
                  F.stddev_samp("capacity").alias("zone_capacity_stddev"),
                  F.min("capacity").alias("zone_capacity_min"),
                  F.max("capacity").alias("zone_capacity_max"),
                  F.median("capacity").cast("double").alias("zone_capacity_median")))
    return j.join(stats, [group, "zone_id"]).select(
        group, key, "zone_id", "zone_size", "capacity", "zone_capacity_mean",
        "zone_capacity_stddev", "zone_capacity_min", "zone_capacity_max", "zone_capacity_median")


def approx_capacity_quantiles(assigned: DataFrame, stations: DataFrame, group: str, key: str,
                              quantiles: tuple[float, ...] = (0.25, 0.5, 0.75),
                              accuracy: int = 1000) -> DataFrame:
    """Approximate capacity quantiles per zone (rank error at most 1/accuracy)."""
    j = (assigned.select(group, key, "zone_id")
         .join(stations.select(group, key, "capacity"), [group, key])
         .where(F.col("capacity").isNotNull()))
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = (j.groupBy(group, "zone_id")
           .agg(F.percentile_approx("capacity", qs, accuracy).alias("_v"),
                F.count(F.lit(1)).alias("n_members")))
    return agg.select(group, "zone_id", F.posexplode("_v").alias("_i", "value"), "n_members") \
        .select(group, "zone_id", qs[F.col("_i")].alias("q"), F.col("value").cast("int"),
                "n_members")


def stations_by_zone(membership: DataFrame, group: str, key: str, order_col: str,
                     zone_ids: list[str] | None = None) -> DataFrame:
    """Members of the listed zones in file order (zones by numeric id, then members).

    Each station counts once, at its first listing; its zone is the first that
    lists it.
    """
    m = membership
    if zone_ids is not None:
        m = m.where(F.col("zone_id").isin(*zone_ids))
    rank = F.struct(F.col("zone_id").cast("long").alias("z"), F.col(order_col).alias("o"),
                    F.col("zone_id").alias("zid"))
    first = m.groupBy(group, key).agg(F.min(rank).alias("_f"))
    w = Window.partitionBy(group).orderBy("_f")
    return first.select(group, key, F.col("_f.zid").alias("zone_id"),
                        F.row_number().over(w).alias("position"))
