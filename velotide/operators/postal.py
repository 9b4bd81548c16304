"""Postal areas: point-in-polygon assignment, merged-shape centroids, sweep order.

Polygons arrive as GeoJSON coordinate text (Polygon or MultiPolygon). They are
flattened to ring edges. Candidate (station, area) pairs come from an equi-join on
grid cells (each area is listed under the cells its bounding box covers), so no
station is compared with areas far from it. Containment is an even-odd crossing
count per ring plus an on-edge test: a point is in an area when it is inside or on
some part's outer ring and not strictly inside one of that part's holes.

A station outside every area takes the area with the nearest ring edge. That search
groups the edges by place and leaves out every group whose bounding box lies farther
from the station than some edge must.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from velotide.session import run_folder


CELL_DEGREES = 0.01
ON_EDGE_EPS = 1e-12
# Groups of edges along each side of the area that they cover.
SEARCH_SIDE = 40

_POLY = "array<array<array<double>>>"
_MULTI = "array<array<array<array<double>>>>"


def ring_points(areas: DataFrame) -> DataFrame:
    """One row per vertex: area_id, part, ring (0 = outer), vertex position, x, y."""
    parts = F.when(F.col("geom_type") == "MultiPolygon", F.from_json("coordinates", _MULTI)) \
        .otherwise(F.array(F.from_json("coordinates", _POLY)))
    return (areas.select("area_id", "postal_code", F.posexplode(parts).alias("part", "rings"))
            .select("area_id", "postal_code", "part",
                    F.posexplode("rings").alias("ring", "pts"))
            .select("area_id", "postal_code", "part", "ring",
                    F.posexplode("pts").alias("v", "xy"))
            .select("area_id", "postal_code", "part", "ring", "v",
                    F.col("xy")[0].alias("x"), F.col("xy")[1].alias("y")))


def ring_edges(areas: DataFrame) -> DataFrame:
    """Edges between consecutive vertices of each (closed) ring."""
    pts = ring_points(areas)
    w = Window.partitionBy("area_id", "part", "ring").orderBy("v")
    return (pts.withColumn("x2", F.lead("x").over(w)).withColumn("y2", F.lead("y").over(w))
            .where(F.col("x2").isNotNull())
            .select("area_id", "postal_code", "part", "ring", F.col("x").alias("x1"),
                    F.col("y").alias("y1"), "x2", "y2"))


def _cells(xmin, xmax, ymin, ymax, cell: float):
    gx = F.sequence(F.floor(xmin / cell).cast("long"), F.floor(xmax / cell).cast("long"))
    gy = F.sequence(F.floor(ymin / cell).cast("long"), F.floor(ymax / cell).cast("long"))
    return F.flatten(F.transform(gx, lambda i: F.transform(gy, lambda j: F.struct(
        i.alias("cx"), j.alias("cy")))))


def _point_cell(x, y, cell: float):
    return F.struct(F.floor(x / cell).cast("long").alias("cx"),
                    F.floor(y / cell).cast("long").alias("cy"))


def _segment_distance(px, py, x1, y1, x2, y2):
    dx, dy = x2 - x1, y2 - y1
    len2 = dx * dx + dy * dy
    t = F.when(len2 == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - x1) * dx + (py - y1) * dy) / len2)))
    return F.sqrt(F.pow(px - (x1 + t * dx), 2) + F.pow(py - (y1 + t * dy), 2))


def containing_areas(points: DataFrame, edges: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """(station_key, area_id) for every area that contains the point (boundary counts)."""
    boxes = (edges.groupBy("area_id")
             .agg(F.min(F.least("x1", "x2")).alias("xmin"), F.max(F.greatest("x1", "x2")).alias("xmax"),
                  F.min(F.least("y1", "y2")).alias("ymin"), F.max(F.greatest("y1", "y2")).alias("ymax")))
    area_cells = boxes.select("area_id", "xmin", "xmax", "ymin", "ymax",
                              F.explode(_cells(F.col("xmin"), F.col("xmax"), F.col("ymin"),
                                               F.col("ymax"), cell)).alias("cell"))
    pc = points.select("station_key", "x", "y", _point_cell(F.col("x"), F.col("y"), cell).alias("cell"))
    cand = (pc.join(area_cells, "cell")
            .where((F.col("x") >= F.col("xmin")) & (F.col("x") <= F.col("xmax"))
                   & (F.col("y") >= F.col("ymin")) & (F.col("y") <= F.col("ymax")))
            .select("station_key", "x", "y", "area_id"))
    e = cand.join(edges, "area_id")
    px, py = F.col("x"), F.col("y")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    crosses = ((y1 > py) != (y2 > py)) & (px < (x2 - x1) * (py - y1) / (y2 - y1) + x1)
    on_edge = _segment_distance(px, py, x1, y1, x2, y2) <= ON_EDGE_EPS
    per_ring = (e.groupBy("station_key", "area_id", "part", "ring")
                .agg((F.sum(F.when(crosses, 1).otherwise(0)) % 2 == 1).alias("odd"),
                     F.max(on_edge).alias("touch")))
    per_part = (per_ring.groupBy("station_key", "area_id", "part")
                .agg(F.max(F.when(F.col("ring") == 0, F.col("odd") | F.col("touch"))).alias("in_outer"),
                     F.max(F.when(F.col("ring") > 0, F.col("odd") & ~F.col("touch"))).alias("in_hole")))
    return (per_part.where(F.col("in_outer") & ~F.coalesce(F.col("in_hole"), F.lit(False)))
            .select("station_key", "area_id").distinct())


def nearest_areas(points: DataFrame, edges: DataFrame) -> DataFrame:
    """(station_key, area_id) of the nearest ring edge, ties to the smaller id.

    Edges are grouped by a grid of ``SEARCH_SIDE`` squared cells over all of them, and each group is
    known by its bounding box. The nearest edge is no farther than the far corner of any box, so only
    groups with a box within the least such distance can hold it. The boxes, bounded by the grid, go
    to every task; the edges meet the stations in a join on the group.
    """
    x = F.struct(F.min(F.least("x1", "x2")).alias("low"), F.max(F.greatest("x1", "x2")).alias("high"))
    y = F.struct(F.min(F.least("y1", "y2")).alias("low"), F.max(F.greatest("y1", "y2")).alias("high"))
    extent = edges.agg(x.alias("x"), y.alias("y")).first()
    if extent.x.low is None:
        return points.select("station_key", F.lit(None).cast("long").alias("area_id")).limit(0)

    def place(a: str, b: str, side: Row) -> Column:
        share = ((F.col(a) + F.col(b)) / 2 - side.low) / max(side.high - side.low, 1e-300)
        return F.least(F.floor(share * SEARCH_SIDE), F.lit(SEARCH_SIDE - 1))

    grouped = edges.withColumn("cell", place("x1", "x2", extent.x) * SEARCH_SIDE
                               + place("y1", "y2", extent.y))
    boxes = grouped.groupBy("cell").agg(x.alias("x"), y.alias("y")).agg(
        F.collect_list(F.struct("cell", "x", "y"))).scalar()

    def near(at: str, side: Column) -> Column:
        return F.greatest(side["low"] - F.col(at), F.col(at) - side["high"], F.lit(0.0))

    def far(at: str, side: Column) -> Column:
        return F.greatest(F.abs(side["low"] - F.col(at)), F.abs(side["high"] - F.col(at)))

    bound = F.array_min(F.transform("boxes", lambda b: F.hypot(far("x", b["x"]), far("y", b["y"]))))
    probes = (points.select("station_key", "x", "y", boxes.alias("boxes"))
              .withColumn("bound", bound * (1 + 1e-9))
              .select("station_key", "x", "y", F.explode(F.filter("boxes", lambda b: F.hypot(
                  near("x", b["x"]), near("y", b["y"])) <= F.col("bound")).getField("cell")).alias("cell")))
    distance = _segment_distance(F.col("x"), F.col("y"), F.col("x1"), F.col("y1"), F.col("x2"),
                                 F.col("y2"))
    return (probes.join(grouped, "cell").groupBy("station_key")
            .agg(F.min(F.struct(distance.alias("distance"), "area_id"))["area_id"].alias("area_id")))


def assign_areas(stations: DataFrame, areas: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """Each station's containing area (smallest id), else its nearest area."""
    spark, folder = areas.sparkSession, run_folder(areas.sparkSession, "postal_areas")
    ring_edges(areas).write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    pts = stations.select("station_key", F.col("lon").alias("x"), F.col("lat").alias("y"))
    (containing_areas(pts, edges, cell).groupBy("station_key")
     .agg(F.min("area_id").alias("area_id")).withColumn("inside", F.lit(True))
     .write.parquet(f"{folder}/inside"))
    inside = spark.read.parquet(f"{folder}/inside")
    outside = pts.join(inside, "station_key", "left_anti")
    near = nearest_areas(outside, edges).withColumn("inside", F.lit(False))
    props = areas.select("area_id", "postal_code", "po_name", "state", "borough")
    return (inside.unionByName(near).join(props, "area_id")
            .select("station_key", "area_id", "postal_code", "po_name", "state", "borough",
                    "inside"))


def code_centroids(areas: DataFrame, codes: DataFrame) -> DataFrame:
    """Planar area centroid of the union of each code's parts (holes removed).

    Shoelace sums per ring on coordinates shifted to the ring's first vertex; outer
    rings add their absolute area and holes subtract theirs.
    """
    pts = ring_points(areas.join(codes, "postal_code", "left_semi"))
    w = Window.partitionBy("area_id", "part", "ring").orderBy("v")
    p = (pts.withColumn("x0", F.first("x").over(w)).withColumn("y0", F.first("y").over(w))
         .withColumn("x2", F.lead("x").over(w)).withColumn("y2", F.lead("y").over(w))
         .where(F.col("x2").isNotNull())
         .withColumn("ax", F.col("x") - F.col("x0")).withColumn("ay", F.col("y") - F.col("y0"))
         .withColumn("bx", F.col("x2") - F.col("x0")).withColumn("by", F.col("y2") - F.col("y0"))
         .withColumn("c", F.col("ax") * F.col("by") - F.col("bx") * F.col("ay")))
    rings = (p.groupBy("postal_code", "area_id", "part", "ring")
             .agg(F.first("x0").alias("x0"), F.first("y0").alias("y0"),
                  (F.sum("c") / 2).alias("a"),
                  (F.sum((F.col("ax") + F.col("bx")) * F.col("c")) / 6).alias("mx"),
                  (F.sum((F.col("ay") + F.col("by")) * F.col("c")) / 6).alias("my")))
    sign = F.when(F.col("ring") == 0, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.signum("a")
    signed = rings.select("postal_code",
                          (sign * F.col("a")).alias("a"),
                          (sign * (F.col("mx") + F.col("a") * F.col("x0"))).alias("mx"),
                          (sign * (F.col("my") + F.col("a") * F.col("y0"))).alias("my"))
    return (signed.groupBy("postal_code")
            .agg(F.sum("a").alias("area"), F.sum("mx").alias("_mx"), F.sum("my").alias("_my"))
            .select("postal_code", (F.col("_mx") / F.col("area")).alias("centroid_lon"),
                    (F.col("_my") / F.col("area")).alias("centroid_lat"), "area"))


def sweep_order(assignment: DataFrame, centroids: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations ordered area by area outward from the southernmost centroid.

    Only the table of postal codes (one row per code) is ordered as a whole: it gives
    each code its rank and the number of stations before it. Stations are numbered
    within their own code, so the station ordering is spread over the codes.
    """
    every = Window.partitionBy()
    southmost = F.min(F.struct("centroid_lat", "postal_code", "centroid_lon")).over(every)
    d = F.sqrt(F.pow(F.col("centroid_lon") - F.col("_s.centroid_lon"), 2)
               + F.pow(F.col("centroid_lat") - F.col("_s.centroid_lat"), 2))
    located = (assignment.select("station_key", "postal_code")
               .join(stations.select("station_key", "lon", "lat"), "station_key"))
    sizes = located.groupBy("postal_code").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy("_d", "postal_code")
    ranked = (centroids.withColumn("_s", southmost).withColumn("_d", d)
              .join(sizes, "postal_code")
              .withColumn("area_rank", F.row_number().over(order))
              .withColumn("_before", F.coalesce(
                  F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select("postal_code", "area_rank", "_before", "centroid_lon", "centroid_lat"))
    j = located.join(ranked, "postal_code")
    j = j.withColumn("_sd", F.sqrt(F.pow(F.col("lon") - F.col("centroid_lon"), 2)
                                   + F.pow(F.col("lat") - F.col("centroid_lat"), 2)))
    within = Window.partitionBy("postal_code").orderBy("_sd", "station_key")
    return j.select("station_key", "postal_code", F.col("area_rank").cast("int"),
                    (F.col("_before") + F.row_number().over(within)).cast("int")
                    .alias("position"))
