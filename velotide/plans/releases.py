"""Release datasets: the complete set of files that users of each dataset receive.

Every dataset has its own folder, named by kind, source, variant and split. In it, ``part=dataset``
holds the frames as one document keyed by index, ``part=nodes`` the stations with their distances
within the dataset, zone and fill ratio, ``part=zones`` the zones, and ``part=stations``, for flow
datasets, the stations as GeoJSON points.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.operators import exports as ex
from velotide.operators import flows as fl
from velotide.operators import stations as st
from velotide.plans import exports, flows, inputs, occupancy, stations, zones
from velotide.plans.datasets import NODE_PROPERTIES, city_zones
from velotide.profiles import FLOW_SPLITS, OCCUPANCY_SPLITS
from velotide.session import run_folder
from velotide.sinks import files as sink
from velotide.sources.files import read_document

DATASET_KEYS = ("kind", "source", "variant", "split", "part")
FLOW_STATIONS = f"map<string,{fl.STATION_ENTRY_TYPE}>"
OCCUPANCY_STATIONS = "map<string,int>"


def flow_variant_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every frame of every variant of the flow dataset family, with its station map."""
    keys = [*flows.FAMILY_KEYS, "index"]
    bins = fl.bin_documents(flows.variant_trips(spark, base), flows.FAMILY_KEYS)
    return (flows.variant_spine(spark, base).join(bins, keys, "left")
            .select(*keys, "date", F.coalesce("n_stations", F.lit(0)).cast("long").alias("n_stations"),
                    F.coalesce("stations", F.create_map().cast(FLOW_STATIONS)).alias("stations")))


def _nodes_document(nodes: DataFrame, key: str, fields: tuple[str, ...]) -> DataFrame:
    """``{ids: [...], nodes: {id: station}}`` per ``dataset``, distances nearest first."""
    distances = F.map_from_entries("neighbours").alias("distances")
    node = F.struct(key, *fields, distances, "bikes_percentage", "zone_id")
    entries = F.array_sort(F.collect_list(F.struct(key, node.alias("node"))),
                           lambda a, b: F.when(a[key] < b[key], -1).when(a[key] > b[key], 1).otherwise(0))
    document = F.struct(F.transform("entries", lambda e: e[key]).alias("ids"),
                        F.map_from_entries("entries").alias("nodes"))
    return (nodes.groupBy("dataset").agg(entries.alias("entries"))
            .select("dataset", F.to_json(document, {"ignoreNullFields": "false"}).alias("value")))


def _keep(table: DataFrame, name: str) -> DataFrame:
    """Store a small table that several files are made from, so that their plans stay small."""
    path = run_folder(table.sparkSession, f"release_{name}")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _flow_files(spark: SparkSession, base: str) -> Iterator[tuple[str, DataFrame]]:
    """Nodes, zones and GeoJSON points of every provider and subset size."""
    dataset = F.struct(F.col("provider").alias("source"), F.col("n").cast("string").alias("variant"))
    picked = _keep(stations.nearest_stations(spark, base).select("provider", "n", "station_key")
                   .join(inputs.feed_catalogue(spark, base), ["provider", "station_key"])
                   .withColumn("dataset", dataset), "stations")
    zoned = picked.select("dataset", "provider", "station_key").join(
        zones.zoning_kmeans(spark, base), ["provider", "station_key"])
    ratio = picked.select("dataset", "provider").distinct().join(
        _keep(stations.fill_ratio_from_stats(spark, base), "ratio"), "provider").drop("provider")
    # A subset has a few dozen stations, so its distances need no tiles.
    near = st.neighbour_lists(st.station_distances(picked, "dataset", "station_key", tiles=1), "dataset")
    fields = ("name", "capacity", "lon", "lat", "region_id", "short_name")
    yield "nodes", _nodes_document(
        ex.node_rows(picked, near, zoned, ratio, "dataset", "station_key", fields), "station_key", fields)
    used = _keep(zones.zone_export(spark, base), "zones").join(
        zoned.select("dataset", "provider", "zone_id").distinct(), ["provider", "zone_id"])
    yield "zones", sink.zones_document(used, "dataset")
    yield "stations", sink.feature_collections(picked, "dataset", "station_key", NODE_PROPERTIES)


def _occupancy_files(spark: SparkSession, base: str) -> Iterator[tuple[str, DataFrame]]:
    """Nodes and zones of every snapshot city, the same for all its splits."""
    dataset = F.struct(F.col("city").alias("source"), F.lit("all").alias("variant"))
    nodes = exports.occupancy_node_export(spark, base).withColumn("dataset", dataset)
    yield "nodes", _nodes_document(nodes, "station_id", ("capacity", "lon", "lat"))
    zone_rows = city_zones(spark, base, zones.zoning_two_pass(spark, base))
    yield "zones", sink.zones_document(zone_rows.withColumn("dataset", dataset), "dataset")


def write_releases(spark: SparkSession, base: str, out: str) -> None:
    """Write every flow and occupancy dataset with its files below ``out``, a new folder."""
    keys = DATASET_KEYS[1:]
    for kind, frames, files, splits in (
            ("flow", flow_variant_documents(spark, base).withColumnsRenamed(
                {"provider": "source", "n": "variant"}), _flow_files(spark, base), FLOW_SPLITS),
            ("occupancy", occupancy.occupancy_split_datasets(spark, base)
             .withColumnRenamed("city", "source").withColumn("variant", F.lit("all")),
             _occupancy_files(spark, base), OCCUPANCY_SPLITS)):
        folder = f"{out}/kind={kind}"
        sink.write_documents(frames.withColumn("part", F.lit("dataset")), folder, keys)
        names = F.explode(F.array(*(F.lit(s.name) for s in splits))).alias("split")
        for part, documents in files:
            (documents.select("dataset.*", "value", names).withColumn("part", F.lit(part))
             .write.mode("append").partitionBy(*keys).text(folder))


def release_report(spark: SparkSession, out: str) -> DataFrame:
    """What the documents written by ``write_releases`` hold, one row for each dataset."""
    keys = DATASET_KEYS[:4]

    def frames(kind: str, stations_type: str, total: Column) -> DataFrame:
        read = read_document(spark, out, f"index long, date string, n_stations long, "
                                         f"stations {stations_type}", DATASET_KEYS)
        return (read.where((F.col("kind") == kind) & (F.col("part") == "dataset"))
                .select(*keys, F.size("frame.stations").alias("size"), total.alias("total")))

    add = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)
    station_values = F.map_values("frame.stations")
    counts = frames("flow", FLOW_STATIONS, add(F.transform(
        station_values, lambda s: add(F.map_values(s["ended"]))))).unionByName(
        frames("occupancy", OCCUPANCY_STATIONS, add(station_values)))
    nodes = (spark.read.schema(", ".join(f"{c} string" for c in ("value", *DATASET_KEYS))).text(out)
             .where("part = 'nodes'")
             .select(*keys, F.size(F.from_json("value", "ids array<string>")["ids"])
                     .cast("long").alias("n_nodes")))
    return (counts.groupBy(*keys).agg(
                F.count("*").alias("n_frames"), F.count_if(F.col("size") > 0).alias("n_active_frames"),
                F.sum("size").alias("n_entries"), F.sum("total").alias("total"))
            .join(nodes, [*keys], "left")
            .withColumn("n_nodes", F.coalesce("n_nodes", F.lit(0).cast("long"))))


def dataset_release(spark: SparkSession, base: str) -> DataFrame:
    """Write all datasets with their files into a new run folder, read them back and report."""
    out = run_folder(spark, "dataset_release")
    write_releases(spark, base, out)
    return release_report(spark, out)
