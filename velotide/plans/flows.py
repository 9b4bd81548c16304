"""Flow dataset queries: per-bin arrivals, departures and origin-destination counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.functions import timegrid as tg
from velotide.operators import flows as fl
from velotide.operators import flow_updates as updates
from velotide.operators import forecast
from velotide.plans import inputs
from velotide.plans import stations
from velotide.profiles import (FLOW_BIN_SECONDS, FLOW_END, FLOW_SPLITS, FLOW_START, MODEL_SPLITS,
                               SUBSET_SIZES)
from velotide.session import run_folder
from velotide.sinks.tables import read_stored


def binned_trips(spark: SparkSession, base: str) -> DataFrame:
    """Selected trips of the full flow range with their bin indexes."""
    cat = inputs.feed_catalogue(spark, base)
    return fl.with_bins(fl.select_trips(inputs.trips(spark, base), cat))


def flow_station_bins(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals and still-riding departures per provider, 10-minute bin and station."""
    bins = fl.station_bins(binned_trips(spark, base))
    return bins.select("provider", "index",
                       tg.bin_start(FLOW_START, FLOW_BIN_SECONDS, F.col("index")).alias("date"),
                       "station_id", "in_interval", "out_interval")


def flow_od_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bikes per provider, arrival bin, destination and origin."""
    return fl.od_counts(binned_trips(spark, base))


def trip_bin_summary(spark: SparkSession, base: str) -> DataFrame:
    """Selected trips and their longest duration per provider and start bin."""
    return fl.bin_summary(binned_trips(spark, base))


def flow_frames(spark: SparkSession, base: str) -> DataFrame:
    """Every 10-minute frame per provider with its number of active stations."""
    cat = inputs.feed_catalogue(spark, base)
    bins = fl.station_bins(binned_trips(spark, base))
    n = tg.n_bins(FLOW_START, FLOW_END, FLOW_BIN_SECONDS)
    return fl.frames(cat, bins, n)


FAMILY_KEYS = ("provider", "n", "split")


FLOW_RANGES = [(s.name, s.start, s.end) for s in FLOW_SPLITS]


def variant_trips(spark: SparkSession, base: str) -> DataFrame:
    """Trips of every dataset variant, each tagged with its variants and binned from their start."""
    selections = stations.nearest_stations(spark, base).select("provider", "n", "station_key")
    return fl.with_bins_from(fl.select_variant_trips(inputs.trips(spark, base), selections, FLOW_RANGES),
                             F.col("t0"))


def flow_dataset_family(spark: SparkSession, base: str) -> DataFrame:
    """Flow station bins for every provider, subset size (10, 20, 40 nearest stations)
    and named range (training, evaluation); indexes restart at 0 in each variant.

    All variants run in one plan: each trip is tagged with the variants it belongs to
    and the usual flow aggregation groups by the variant columns as well.
    """
    return fl.station_bins(variant_trips(spark, base), FAMILY_KEYS).select(
        *FAMILY_KEYS, "index", "station_id", "in_interval", "out_interval")


def variant_spine(spark: SparkSession, base: str) -> DataFrame:
    """Every bin of every variant of ``flow_dataset_family``."""
    return fl.variant_spine(inputs.feed_catalogue(spark, base), SUBSET_SIZES, FLOW_RANGES)


def flow_split_frames(spark: SparkSession, base: str) -> DataFrame:
    """Every 10-minute frame of each variant of ``flow_dataset_family``, with its number of
    active stations."""
    return fl.variant_frames(variant_spine(spark, base), flow_dataset_family(spark, base))


def monthly_flow_update(spark: SparkSession, base: str) -> DataFrame:
    """Station counts of published months that the trip files of each later month change.

    The counts are stored by provider, month and source period in a new run folder.
    """
    store = run_folder(spark, "monthly_flow_update")
    updates.add_trips(inputs.trips(spark, base), inputs.feed_catalogue(spark, base), store)
    return updates.revisions(read_stored(spark, store))


def arrival_forecast_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Each station's arrivals forecast from its usual week, and the error on later data."""
    cat = inputs.feed_catalogue(spark, base)
    bins = [fl.station_bins(fl.with_bins(
        fl.select_trips(inputs.trips(spark, base), cat, s.start, s.end), s.start))
        for s in MODEL_SPLITS]
    return forecast.usual_week_errors(cat, *bins, *MODEL_SPLITS)


def od_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """The daily origin-destination matrix of the ingested trips: trips and mean
    duration per provider, day, origin and destination."""
    return fl.daily_od(inputs.trips(spark, base))
