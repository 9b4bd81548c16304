"""Time-bin arithmetic on naive wall-clock timestamps.

Bins are anchored at an explicit origin ``t0`` and have a fixed width ``w``. All
arithmetic is in integer microseconds, so edges are exact: bin ``i`` is
``[t0 + i*w, t0 + (i+1)*w)``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000
EPOCH = datetime(1970, 1, 1)


def ntz(value: datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros_since(origin: datetime, ts: Column) -> Column:
    """Signed microseconds from ``origin`` to ``ts``."""
    return F.timestamp_diff("MICROSECOND", ntz(origin), ts)


def floor_bin(origin: datetime, width_s: int, ts: Column) -> Column:
    """Index of the bin holding ``ts`` (floor), valid for any sign."""
    us = micros_since(origin, ts)
    w = F.lit(width_s * MICROS)
    return ((us - F.pmod(us, w)) / w).cast("long")


def ceil_bin(origin: datetime, width_s: int, ts: Column) -> Column:
    """Smallest index ``i`` with ``t0 + i*w >= ts``."""
    us = micros_since(origin, ts)
    w = F.lit(width_s * MICROS)
    floor = (us - F.pmod(us, w)) / w
    return (floor + F.when(F.pmod(us, w) > 0, 1).otherwise(0)).cast("long")


def bin_start(origin: datetime, width_s: int, index: Column) -> Column:
    """Label ``t0 + index*w`` as a ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", index * F.lit(width_s), ntz(origin))


def bucket_start(width_s: int, ts: Column) -> Column:
    """Start of the ``width_s`` bucket holding ``ts``, aligned to midnight."""
    return bin_start(EPOCH, width_s, floor_bin(EPOCH, width_s, ts))


# Bin units a dataset may be built with, in seconds.
UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def width_seconds(unit: str, size: int) -> int:
    """Bin width of ``size`` units; only seconds, minutes, hours and days are bins of
    fixed length, so other units are refused."""
    if unit not in UNIT_SECONDS:
        raise ValueError(f"bin unit must be one of {sorted(UNIT_SECONDS)}, not {unit!r}")
    if size <= 0:
        raise ValueError("bin size must be positive")
    return UNIT_SECONDS[unit] * size


def n_bins(start: datetime, end: datetime, width_s: int) -> int:
    """``ceil((end - start) / w)``."""
    total = int((end - start).total_seconds() * MICROS)
    w = width_s * MICROS
    return -(-total // w)


def iso_label(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, the label of flow and occupancy frames."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def spaced_label(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, the label of demand frames."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def hour_key(ts: Column) -> Column:
    """``yyyy-MM-dd HH``, the local-hour key that joins bins to weather."""
    return F.date_format(ts, "yyyy-MM-dd HH")


def spine(keys: DataFrame, n: int, index_col: str = "index") -> DataFrame:
    """Every index ``0..n-1`` for every row of ``keys`` (a small dimension).

    Generated with ``sequence`` + ``explode`` per key row, so no join is needed and the
    output spreads over as many tasks as ``keys`` has partitions.
    """
    return keys.select(*keys.columns,
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
                       .alias(index_col))
