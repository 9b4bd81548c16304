"""The usual week as a forecast, and its error: the mark that trained models must beat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotide.functions import timegrid as tg
from velotide.profiles import FLOW_BIN_SECONDS, Split

WEEK_SECONDS = 7 * 86_400


def usual_week_errors(stations: DataFrame, training: DataFrame, evaluation: DataFrame,
                      train: Split, held: Split, width_s: int = FLOW_BIN_SECONDS) -> DataFrame:
    """Per station of ``stations``: arrivals in the ``held`` range, their forecast and its mean
    absolute error per bin.

    ``training`` and ``evaluation`` are the station bins of the two ranges. The forecast of a
    bin is the station's mean arrivals over the training bins at the same time of the week, idle
    bins included; a time of the week that training lacks is forecast as 0. Idle bins are counted
    and never made into rows, so the work grows with the active bins.
    """
    shift = int((held.start - train.start).total_seconds())
    if WEEK_SECONDS % width_s or shift % width_s:
        raise ValueError("bins must divide a week, and both ranges must start on a bin edge")
    week, first = WEEK_SECONDS // width_s, shift // width_s
    n_held = tg.n_bins(held.start, held.end, width_s)

    def bins_in_slot(n: int, start: int) -> Column:
        """How many of ``n`` bins, the first of them in slot ``start``, fall into ``slot``."""
        extra = F.pmod(F.col("slot") - F.lit(start), F.lit(week)) < n % week
        return F.lit(n // week) + extra.cast("int")

    none = F.lit(None).cast("long")
    rows = (training.select("provider", "station_id", F.pmod("index", F.lit(week)).alias("slot"),
                            F.col("in_interval").alias("trained"), none.alias("seen"))
            .unionByName(evaluation.select(
                "provider", "station_id", F.pmod(F.col("index") + first, F.lit(week)).alias("slot"),
                none.alias("trained"), F.col("in_interval").alias("seen"))))
    mean = F.coalesce(F.try_divide("trained", bins_in_slot(
        tg.n_bins(train.start, train.end, width_s), 0)), F.lit(0.0))
    # A slot holds one count for each week of the evaluation range at most.
    slots = (rows.groupBy("provider", "station_id", "slot")
             .agg(F.sum("trained").alias("trained"), F.sum("seen").alias("arrivals"),
                  F.collect_list("seen").alias("seen"))
             .select("*", mean.alias("mean"), bins_in_slot(n_held, first).alias("bins")))
    missed = F.aggregate("seen", F.lit(0.0), lambda total, n: total + F.abs(F.col("mean") - n))
    idle = (F.col("bins") - F.size("seen")) * F.col("mean")
    judged = (slots.groupBy("provider", F.col("station_id").alias("station_key"))
              .agg(F.sum("arrivals").alias("arrivals"),
                   F.sum(F.col("bins") * F.col("mean")).alias("forecast"),
                   F.sum(missed + idle).alias("error")))
    return (stations.select("provider", "station_key")
            .join(judged, ["provider", "station_key"], "left")
            .select("provider", "station_key",
                    F.coalesce("arrivals", F.lit(0)).cast("long").alias("n_arrivals"),
                    F.coalesce("forecast", F.lit(0.0)).alias("forecast_arrivals"),
                    (F.coalesce("error", F.lit(0.0)) / n_held).alias("mean_abs_error")))
