"""Postal-area queries for the northharbor stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.operators import postal as po
from velotide.plans import inputs
from velotide.sources.tables import read_table

POSTAL_PROVIDER = "northharbor"


def _stations(spark: SparkSession, base: str, provider: str = POSTAL_PROVIDER) -> DataFrame:
    return inputs.feed_catalogue(spark, base).where(F.col("provider") == provider)


def postal_area_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Each station's containing postal area, else the nearest one."""
    return po.assign_areas(_stations(spark, base), read_table(spark, base, "postal_areas"))


def postal_area_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Centroid and area of the merged shape of each postal code holding a station."""
    codes = postal_area_assignment(spark, base).select("postal_code").distinct()
    return po.code_centroids(read_table(spark, base, "postal_areas"), codes)


def postal_sweep_order(spark: SparkSession, base: str) -> DataFrame:
    """Stations in sweep order: areas outward from the southernmost, then by distance."""
    assignment = postal_area_assignment(spark, base)
    areas = read_table(spark, base, "postal_areas")
    cents = po.code_centroids(areas, assignment.select("postal_code").distinct())
    return po.sweep_order(assignment, cents, _stations(spark, base))
