"""Keep stored flow counts current as monthly trip files arrive.

A month's files hold trips of that month and late ones of months already published. Counts are
stored per month of the bin and per source period, so an arriving period only adds its own
partitions: nothing stored is read or rewritten, months that it does not touch stay as they are,
and a repeated delivery replaces itself. The current counts are the sums over the periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions import timegrid as tg
from velotide.operators import flows as fl
from velotide.profiles import FLOW_BIN_SECONDS, FLOW_START
from velotide.sinks.tables import write_partitioned

STORE_PARTITIONS = ("provider", "month", "period")


def add_trips(trips: DataFrame, stations: DataFrame, store: str) -> None:
    """Add the flow counts of ``trips``, all trips of one or more source periods, to ``store``."""
    bins = fl.station_bins(fl.with_bins(fl.select_trips(trips, stations)), ("provider", "period"))
    date = tg.bin_start(FLOW_START, FLOW_BIN_SECONDS, F.col("index"))
    write_partitioned(bins.withColumn("date", date)
                      .withColumn("month", F.date_format("date", "yyyyMM")), store, STORE_PARTITIONS)


def current_counts(stored: DataFrame) -> DataFrame:
    """Arrivals and still-riding departures per provider, bin and station over all periods."""
    return (stored.groupBy("provider", "index", "date", "station_id")
            .agg(F.sum("in_interval").alias("in_interval"), F.sum("out_interval").alias("out_interval")))


def revisions(stored: DataFrame, period: str | None = None) -> DataFrame:
    """Counts of published bins before and after each source period that adds to them.

    A bin is published for a period if its month is earlier. With ``period``, only what that period
    changes is returned, and only months before it and periods up to it are read.
    """
    if period is not None:
        stored = stored.where((F.col("month") < period) & (F.col("period") <= period))
    so_far = (Window.partitionBy("provider", "index", "station_id").orderBy("period")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = (stored.withColumn("in_after", F.sum("in_interval").over(so_far))
              .withColumn("out_after", F.sum("out_interval").over(so_far))
              .where(F.col("month") < F.col("period")))
    if period is not None:
        totals = totals.where(F.col("period") == period)
    return totals.select("provider", "period", "index", "date", "station_id",
                         (F.col("in_after") - F.col("in_interval")).alias("in_before"), "in_after",
                         (F.col("out_after") - F.col("out_interval")).alias("out_before"),
                         "out_after")
