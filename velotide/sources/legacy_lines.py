"""Parse raw lines of legacy-layout trip CSV files.

Each file starts with a quoted header line. A data line must consist of exactly 15
CSV fields (quoted or bare) and carry parseable start and stop times. Lines equal to
their file's header are repeated headers and are skipped; every other line that fails
is kept as a reject with its reason instead of silently dropping a chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotide.functions.ids import clean_station_id, period_of_file, provider_of_file
from velotide.profiles import LEGACY_COLUMNS

# One CSV field: quoted (with "" escapes) or bare; possessive so lines never backtrack.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"]*+)'
FIFTEEN_FIELDS = rf"^{_FIELD}(?:,{_FIELD}){{{len(LEGACY_COLUMNS) - 1}}}+$"
# A quote inside a quoted field is doubled, and a backslash is an ordinary character.
CSV_OPTIONS = {"escape": '"'}
_CSV_SCHEMA = ", ".join(f"f{i} STRING" for i in range(len(LEGACY_COLUMNS)))


def _tag(df: DataFrame) -> DataFrame:
    start = F.expr("try_cast(_f.f1 AS TIMESTAMP_NTZ)")
    stop = F.expr("try_cast(_f.f2 AS TIMESTAMP_NTZ)")
    return (df.withColumn("start_time", start).withColumn("stop_time", stop)
            .withColumn("status", F.when(F.col("text") == F.col("_header"), "header")
                        .when(~F.col("text").rlike(FIFTEEN_FIELDS), "fields")
                        .when(F.col("start_time").isNull() | F.col("stop_time").isNull(), "time")
                        .otherwise("ok")))


def legacy_lines(lines: DataFrame) -> DataFrame:
    """Lines with their header attached, parsed fields and a status column."""
    headers = (lines.where(F.col("line_no") == 0)
               .select("file_name", F.col("text").alias("_header")))
    # The parse runs inside a generator: filters on the parsed fields cannot be pushed
    # below it, so each line is parsed once instead of once per condition and field.
    parsed = F.inline(F.array(F.struct(F.from_csv(F.col("text"), _CSV_SCHEMA, CSV_OPTIONS).alias("_f"))))
    df = (lines.join(headers, "file_name", "left")
          .select("line_id", "file_name", "line_no", "text", "_header", parsed))
    return _tag(df)


def legacy_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither headers nor parseable, with ``reason`` fields/time."""
    return (legacy_lines(lines).where(F.col("status").isin("fields", "time"))
            .select("line_id", "file_name", "line_no", F.col("status").alias("reason")))


def legacy_ends(lines: DataFrame) -> DataFrame:
    """The provider of each parsed data line with the station ids and names of both ends
    (arrays ``ids`` and ``names``), null where the field is empty or NULL."""
    ok = legacy_lines(lines).where(F.col("status") == "ok")

    def ends(start: str, stop: str) -> Column:
        return F.array(clean_station_id(F.col(start)), clean_station_id(F.col(stop)))

    return ok.select(provider_of_file(F.col("file_name")).alias("provider"),
                     ends("_f.f3", "_f.f7").alias("ids"), ends("_f.f4", "_f.f8").alias("names"))


def legacy_trips_raw(lines: DataFrame) -> DataFrame:
    """Parsed data lines as raw trips, station ids exactly as the CSV parser gives them.

    ``ride_id`` is ``file_name:line_no``; the provider and period come from the file
    name. Columns: ride_id, provider, period, start_time, stop_time, start_station_id,
    stop_station_id.
    """
    ok = legacy_lines(lines).where(F.col("status") == "ok")
    return ok.select(
        F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string")).alias("ride_id"),
        provider_of_file(F.col("file_name")).alias("provider"),
        period_of_file(F.col("file_name")).alias("period"),
        "start_time", "stop_time",
        F.col("_f.f3").alias("start_station_id"),
        F.col("_f.f7").alias("stop_station_id"),
    )
