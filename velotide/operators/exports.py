"""Export shapes: GeoJSON features, node descriptions and nested frame documents.

Each export is a DataFrame first; writers in ``velotide.sinks`` turn them into files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions import timegrid as tg
from velotide.functions.geo import point_geometry, point_geometry_json
from velotide.operators.flows import STATION_ENTRY_TYPE

FEATURE_PROPERTIES = ("station_key", "name", "capacity", "region_id", "short_name",
                      "legacy_id", "external_id")

WEATHER_TYPE = "struct<condition:string,temperature:double,wind_speed:double>"


def geojson_features(catalogue: DataFrame) -> DataFrame:
    """One GeoJSON Point Feature (JSON text) per station, nulls kept as JSON null."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        point_geometry(F.col("lon"), F.col("lat")).alias("geometry"),
        F.struct(*[F.col(c) for c in FEATURE_PROPERTIES]).alias("properties"))
    return catalogue.select("provider", "station_key",
                            F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def stations_in_use(catalogue: DataFrame, trips: DataFrame) -> DataFrame:
    """Catalogue rows of the stations at either end of a flow dataset's ``trips``, with a
    GeoJSON point."""
    ends = F.explode(F.array("start_station_id", "stop_station_id"))
    used = trips.select("provider", ends.alias("station_key")).distinct()
    return (catalogue.join(used, ["provider", "station_key"], "left_semi")
            .select("provider", "station_key", "name", "capacity", "lon", "lat",
                    point_geometry_json(F.col("lon"), F.col("lat")).alias("geometry")))


def node_rows(catalogue: DataFrame, neighbours: DataFrame, zones: DataFrame,
              ratio: DataFrame, group: str, key: str, fields: tuple[str, ...]) -> DataFrame:
    """Station fields with nearest-first neighbours, zone and the group's fill ratio.

    A station that several zones list belongs to the first of them.
    """
    nb = neighbours.withColumnRenamed("src", key)
    listing = F.struct(F.col("zone_id").try_cast("long"), F.col("zone_id").alias("zone_id"))
    z = zones.groupBy(group, key).agg(F.min(listing)["zone_id"].alias("zone_id"))
    r = ratio.withColumnRenamed(ratio.columns[0], group)
    return (catalogue.select(group, key, *fields)
            .join(nb, [group, key], "left")
            .join(z, [group, key], "left")
            .join(r, group, "left")
            .select(group, key, *fields, "neighbours", "zone_id", "bikes_percentage"))


def flow_documents(spine: DataFrame, weather: DataFrame, bin_docs: DataFrame,
                   start, width_s: int) -> DataFrame:
    """One nested record per provider and bin of ``spine``: date, active stations,
    weather record and the station map (empty for idle bins)."""
    empty = F.create_map().cast(f"map<string,{STATION_ENTRY_TYPE}>")
    return (spine.join(bin_docs, ["provider", "index"], "left")
            .join(weather.select("provider", "index", "weather"), ["provider", "index"], "left")
            .select("provider", "index",
                    tg.iso_label(tg.bin_start(start, width_s, F.col("index"))).alias("date"),
                    F.coalesce(F.col("n_stations"), F.lit(0)).cast("long").alias("n_stations"),
                    F.col("weather").cast(WEATHER_TYPE).alias("weather"),
                    F.coalesce(F.col("stations"), empty).alias("stations")))
