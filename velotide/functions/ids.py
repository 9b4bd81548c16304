"""Station identifier cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_station_id(c: Column) -> Column:
    """Station ids are kept as written, except empty text and the literal NULL."""
    return F.when((c == "") | (c == "NULL"), F.lit(None).cast("string")).otherwise(c)


def period_of_file(file_name: Column) -> Column:
    """``YYYYMM`` period: the text of a source file name before its first '-'."""
    return F.substring_index(file_name, "-", 1)


def provider_of_file(file_name: Column) -> Column:
    """Provider named in ``YYYYMM-<provider>-tripdata_<n>.csv``."""
    return F.regexp_extract(file_name, r"^[^-]*-([^-]+)-", 1)
