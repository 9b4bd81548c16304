"""Geographic expressions: great-circle distance and GeoJSON points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float) -> Column:
    """Great-circle distance in metres between two (lat, lon) points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def point_geometry(lon: Column, lat: Column) -> Column:
    """GeoJSON Point struct, longitude first."""
    return F.struct(F.lit("Point").alias("type"),
                    F.array(lon.cast("double"), lat.cast("double")).alias("coordinates"))


def point_geometry_json(lon: Column, lat: Column) -> Column:
    return F.to_json(point_geometry(lon, lat))
