"""Write datasets and their side files as JSON.

Frames are written as JSON Lines, one record per bin in index order, split into as
many files as the data needs (file names keep the order). Null fields are written as
JSON null so every record has the same keys. Station feature collections are
written one document per provider or city: a catalogue is a dimension, so one
provider's features fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions.geo import point_geometry


FRAMES_PER_FILE = 10_000


def write_frames(frames: DataFrame, path: str, bins: int,
                 group_cols: tuple[str, ...] = ("provider",), keep_others: bool = False) -> None:
    """Dataset frames as JSON Lines under ``path/<group>=<value>/``, ordered by index.

    ``bins`` is the number of frames that a group is expected to have. It tells each frame's file
    from its index, so nothing is sampled or computed twice to find the ranges. With
    ``keep_others``, folders of groups that ``frames`` lacks stay as they are.
    """
    files = max(1, -(-bins // FRAMES_PER_FILE))
    file = F.least(F.floor(F.col("index") / FRAMES_PER_FILE), F.lit(files - 1)).cast("int")
    (frames.repartitionById(files, file).sortWithinPartitions(*group_cols, "index")
     .write.mode("overwrite").option("ignoreNullFields", False)
     .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
     .partitionBy(*group_cols).json(path))


def write_documents(frames: DataFrame, path: str, keys: tuple[str, ...]) -> None:
    """Each dataset's ``frames`` as one JSON document ``{index: frame}`` in index order, in its own
    folder ``path/<key>=<value>/...``.

    ``frames`` has the ``keys``, ``index`` and other fields of a frame. A document is one file, so one
    task streams it, a frame at a time; datasets spread over tasks. Every frame starts a line, by
    which ``sources.files.read_document`` splits the file again.
    """
    order = Window.partitionBy(*keys).orderBy("index")
    fields = F.struct("index", *[c for c in frames.columns if c not in (*keys, "index")])
    first, last = F.lag("index").over(order).isNull(), F.lead("index").over(order).isNull()
    line = F.concat(F.when(first, "{\n").otherwise(""), F.lit('  "'), F.col("index"), F.lit('": '),
                    F.to_json(fields, {"ignoreNullFields": "false"}),
                    F.when(last, "\n}").otherwise(","))
    (frames.select(*keys, "index", line.alias("value")).sortWithinPartitions(*keys, "index")
     .select(*keys, "value").write.partitionBy(*keys).text(path))


def write_records(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Any side table (nodes, zones, used stations, weather statistics) as JSON Lines."""
    writer = df.write.mode("overwrite").option("ignoreNullFields", False)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.json(path)


def feature_collections(catalogue: DataFrame, group: str, key: str,
                        properties: tuple[str, ...]) -> DataFrame:
    """One GeoJSON FeatureCollection (JSON text) per group, features ordered by key."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        point_geometry(F.col("lon"), F.col("lat")).alias("geometry"),
        F.struct(*[F.col(c) for c in properties]).alias("properties"))
    collected = (catalogue.groupBy(group)
                 .agg(F.sort_array(F.collect_list(F.struct(F.col(key).alias("_k"),
                                                           feature.alias("f"))))
                      .alias("_fs")))
    doc = F.struct(F.lit("FeatureCollection").alias("type"),
                   F.transform("_fs", lambda e: e["f"]).alias("features"))
    return collected.select(group, F.to_json(doc, {"ignoreNullFields": "false"}).alias("value"))


def write_feature_collections(catalogue: DataFrame, path: str, group: str, key: str,
                              properties: tuple[str, ...]) -> None:
    """Write ``path/<group>=<value>/part-*.txt``, each holding one FeatureCollection."""
    (feature_collections(catalogue, group, key, properties)
     .write.mode("overwrite").partitionBy(group).text(path))


def zones_document(zone_rows: DataFrame, group: str) -> DataFrame:
    """The zones file per group: ``{zones: [{zone, n_nodes, nodes, centroid,
    distances}, ...]}`` with zones in numeric order, as JSON text."""
    z = F.struct(F.col("zone_id").cast("long").alias("_o"),
                 F.struct(F.col("zone_id").alias("zone"), "n_nodes", "nodes", "centroid",
                          "distances").alias("z"))
    # Zone records hold a map, which cannot be compared, so order by the zone number only.
    by_zone = F.array_sort(F.collect_list(z), lambda a, b: F.when(a["_o"] < b["_o"], -1)
                           .when(a["_o"] > b["_o"], 1).otherwise(0))
    return (zone_rows.groupBy(group).agg(by_zone.alias("_zs"))
            .select(group, F.to_json(F.struct(F.transform("_zs", lambda e: e["z"])
                                              .alias("zones"))).alias("value")))
