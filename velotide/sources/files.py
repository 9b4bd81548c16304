"""Read the raw source files into the stored table shapes.

Each reader returns a DataFrame with the columns of one stored table, so the
operators run the same on files fresh from a provider and on the Parquet tables:

- modern-layout CSV lines of archives (``sources.archives``) -> ``trip_records`` rows bound by
  each file's own header,
- trip CSV files with the modern header -> ``trip_records``,
- dock snapshot, station history and system summary CSV files,
- station feeds, fleet statistics and weather responses as JSON,
- postal-area GeoJSON, with coordinates kept as JSON text.

Row order matters for several rules (the last feed entry wins, the first stored
observation of an hour wins), so every reader records a position: the array index
for JSON, and for CSV the file name and line position within the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotide.functions.ids import provider_of_file
from velotide.sources.legacy_lines import CSV_OPTIONS


def _with_position(df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``_block``, the start of the file split a row came in."""
    return (df.withColumn("source_file", F.col("_metadata.file_name"))
            .withColumn("_block", F.col("_metadata.file_block_start")))


def _order_rows(df: DataFrame, name: str) -> DataFrame:
    """Number rows 0, 1, 2, ... in file order (file name, split, row in split) as ``name``.

    Rows of one split are read in sequence within one task, so their
    ``monotonically_increasing_id`` values are consecutive. Each split's row count and
    first id are aggregated into a table with one row per split; a running sum over
    that small table gives each split's offset, and a row's number is its split's
    offset plus its distance from the split's first id. No task ever holds more than
    one split's rows.
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    splits = (tagged.groupBy("source_file", "_block")
              .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = (Window.orderBy("source_file", "_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("source_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(offsets, ["source_file", "_block"])
            .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long"))
            .drop("_block", "_mid", "_first", "_offset"))


# Modern trip files: the header names of the columns the trip table keeps.
MODERN_TRIP_COLUMNS = ("ride_id", "rideable_type", "started_at", "ended_at", "start_station_id",
                       "start_station_name", "end_station_id", "end_station_name",
                       "member_casual")


def read_trip_csv(spark: SparkSession, paths: str | list[str],
                  header_map: dict[str, str] | None = None,
                  multi_line: bool = False) -> DataFrame:
    """Modern-layout trip CSV files as ``trip_records`` rows.

    Every column is read as text (station ids such as ``3000.00`` must stay text);
    times are parsed afterwards. ``header_map`` renames the header of a provider or
    year to the modern names. The provider comes from the file name
    ``YYYYMM-<provider>-tripdata_<n>.csv``. Files with another layout must be read
    in a separate call: one read binds columns by position. Files are split across
    tasks unless ``multi_line`` is set for quoted fields that hold line breaks.
    """
    raw = _csv(spark, paths, multi_line)
    for src, dst in (header_map or {}).items():
        raw = raw.withColumnRenamed(src, dst)
    raw = _with_position(raw)
    out = raw.select(
        "ride_id", provider_of_file(F.col("source_file")).alias("provider"), "source_file",
        "rideable_type",
        F.expr("try_cast(started_at AS TIMESTAMP_NTZ)").alias("started_at"),
        F.expr("try_cast(ended_at AS TIMESTAMP_NTZ)").alias("ended_at"),
        "start_station_id", "start_station_name", "end_station_id", "end_station_name",
        "member_casual")
    return out


# Null marker for CSV reads: a bare empty field is null and a quoted empty field ("")
# is empty text, which station ids need to keep apart.
NULL_MARK = "\u0000"


def trip_rows_from_lines(lines: DataFrame, header_map: dict[str, str] | None = None) -> DataFrame:
    """Raw lines of modern-layout trip files (``file_name, line_no, text``, as
    ``read_trip_archives`` gives them) as ``trip_records`` rows.

    Each file is read by its own header (line 0), so files whose columns come in
    another order, or carry extra columns, bind by name; ``header_map`` renames header
    names of older years to the modern ones. Lines equal to their file's header are
    skipped. Quoted empty fields stay empty text, bare empty fields are null.
    """
    # No header has more fields than commas and one.
    max_fields = (lines.where(F.col("line_no") == 0)
                  .agg(F.max(F.size(F.split("text", ",")))).first()[0]) or 1
    schema = ", ".join(f"f{i} STRING" for i in range(max_fields))
    opts = {"nullValue": NULL_MARK, **CSV_OPTIONS}

    def fields(text: Column) -> Column:
        parsed = F.from_csv(text, schema, opts)
        return F.array(*[parsed[f"f{i}"] for i in range(max_fields)])

    names = fields(F.col("text"))
    if header_map:
        mapping = F.create_map(*[F.lit(x) for kv in header_map.items() for x in kv])
        names = F.transform(names, lambda h: F.coalesce(F.element_at(mapping, h), h))
    headers = (lines.where(F.col("line_no") == 0)
               .select("file_name", names.alias("_names"), F.col("text").alias("_header")))
    data = (lines.where(F.col("line_no") > 0)
            .join(headers, "file_name")
            .where(F.col("text") != F.col("_header"))
            .select("file_name", "_names", fields(F.col("text")).alias("_values")))

    def pick(name: str) -> Column:
        pos = F.array_position(F.col("_names"), name).cast("int")
        return F.when(pos > 0, F.element_at(F.col("_values"), pos))

    return data.select(
        pick("ride_id").alias("ride_id"),
        provider_of_file(F.col("file_name")).alias("provider"),
        F.col("file_name").alias("source_file"),
        pick("rideable_type").alias("rideable_type"),
        pick("started_at").alias("_started"), pick("ended_at").alias("_ended"),
        pick("start_station_id").alias("start_station_id"),
        pick("start_station_name").alias("start_station_name"),
        pick("end_station_id").alias("end_station_id"),
        pick("end_station_name").alias("end_station_name"),
        pick("member_casual").alias("member_casual")).select(
        "ride_id", "provider", "source_file", "rideable_type",
        _ts("_started").alias("started_at"), _ts("_ended").alias("ended_at"),
        "start_station_id", "start_station_name", "end_station_id", "end_station_name",
        "member_casual")


def _csv(spark: SparkSession, paths: str | list[str], multi_line: bool = False) -> DataFrame:
    """CSV with a header, every column as text."""
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("multiLine", multi_line).option("escape", '"')
            .option("nullValue", NULL_MARK).csv(paths))


def _int(c: str) -> Column:
    return F.expr(f"try_cast(try_cast({c} AS DOUBLE) AS INT)")


def _double(c: str) -> Column:
    return F.expr(f"try_cast({c} AS DOUBLE)")


def _ts(c: str) -> Column:
    return F.expr(f"try_cast({c} AS TIMESTAMP_NTZ)")


def read_snapshot_csv(spark: SparkSession, paths: str | list[str], city: str) -> DataFrame:
    """Dock snapshot files (``tfl_id, timestamp, total_docks, bikes, ebikes, spaces``)
    as ``dock_readings`` rows; ``reading_row`` follows file order."""
    raw = _with_position(_csv(spark, paths))
    rows = raw.select(F.lit(city).alias("city"), F.col("tfl_id").cast("string").alias("tfl_id"),
                      _ts("timestamp").alias("timestamp"), _int("total_docks").alias("total_docks"),
                      _int("bikes").alias("bikes"), _int("ebikes").alias("ebikes"),
                      _int("spaces").alias("spaces"), "source_file", "_block")
    return _order_rows(rows, "reading_row").drop("source_file").select(
        "reading_row", "city", "tfl_id", "timestamp", "total_docks", "bikes", "ebikes", "spaces")


def read_station_history_csv(spark: SparkSession, paths: str | list[str],
                             city: str) -> DataFrame:
    """Dated station versions (``ucl_id, operator_name, curr_size, lon, lat,
    updated_dt``) as ``station_versions`` rows; NaN coordinates stay NaN (the catalogue
    rejects them)."""
    raw = _with_position(_csv(spark, paths))
    rows = raw.select(F.lit(city).alias("city"), F.col("ucl_id").cast("string").alias("ucl_id"),
                      "operator_name", _int("curr_size").alias("curr_size"),
                      _double("lon").alias("lon"), _double("lat").alias("lat"),
                      _ts("updated_dt").alias("updated_dt"), "source_file", "_block")
    return _order_rows(rows, "version_row").drop("source_file").select(
        "version_row", "city", "ucl_id", "operator_name", "curr_size", "lon", "lat", "updated_dt")


def read_system_summary_csv(spark: SparkSession, paths: str | list[str], city: str) -> DataFrame:
    """Fleet-wide totals over time as ``system_summary`` rows."""
    raw = _with_position(_csv(spark, paths))
    rows = raw.select(F.lit(city).alias("city"), _ts("timestamp").alias("timestamp"),
                      _int("bikes").alias("bikes"), _int("ebikes").alias("ebikes"),
                      _int("total_docks").alias("total_docks"), "source_file", "_block")
    return _order_rows(rows, "summary_row").drop("source_file").select(
        "summary_row", "city", "timestamp", "bikes", "ebikes", "total_docks")


STATION_FEED_SCHEMA = (
    "data struct<stations: array<struct<station_id: string, short_name: string, name: string, "
    "capacity: int, lon: double, lat: double, region_id: string, legacy_id: string, "
    "external_id: string>>>")


def read_station_feed(spark: SparkSession, path: str, provider: str) -> DataFrame:
    """A station-information feed document as ``dock_stations`` rows, ``feed_pos``
    being the position in the feed's station array."""
    doc = spark.read.schema(STATION_FEED_SCHEMA).option("multiLine", True).json(path)
    return (doc.select(F.posexplode("data.stations").alias("feed_pos", "s"))
            .select("s.station_id", F.lit(provider).alias("provider"), "s.short_name", "s.name",
                    "s.capacity", "s.lon", "s.lat", "s.region_id", "s.legacy_id",
                    "s.external_id", F.col("feed_pos").cast("int")))


def read_feed_discovery(spark: SparkSession, path: str) -> DataFrame:
    """The feeds listed by a discovery document (``name``, ``url``), to find the
    station-information feed among them."""
    doc = (spark.read.schema("data struct<en: struct<feeds: array<struct<name: string, "
                             "url: string>>>>").option("multiLine", True).json(path))
    return doc.select(F.inline("data.en.feeds"))


def read_fleet_stats(spark: SparkSession, path: str, provider: str) -> DataFrame:
    """A statistics document ``{stats: [{sdate, stat, svalue}]}`` as ``fleet_stats``
    rows, ``entry_id`` being the position in the array."""
    doc = (spark.read.schema("stats array<struct<sdate: string, stat: string, svalue: string>>")
           .option("multiLine", True).json(path))
    return (doc.select(F.posexplode("stats").alias("entry_id", "s"))
            .select(F.col("entry_id").cast("long"), F.lit(provider).alias("provider"),
                    "s.sdate", "s.stat", "s.svalue"))


WEATHER_RESPONSE_SCHEMA = (
    "metadata struct<status_code: int>, observations array<struct<obs_id: string, "
    "obs_name: string, valid_time_gmt: bigint, temp: double, wspd: double, wx_phrase: string>>")


def read_weather_responses(spark: SparkSession, paths: str | list[str], city: str,
                           time_zone: str) -> DataFrame:
    """Weather responses, one JSON document per line, as ``weather_obs`` rows.

    A failed response (status not 200, or no observations) keeps one row with null
    observation fields so failures can be reported; ``obs_row`` follows the order of
    responses and of observations within each.
    """
    docs = _with_position(spark.read.schema(WEATHER_RESPONSE_SCHEMA).json(paths))
    exploded = docs.select("source_file", "_block",
                           F.col("metadata.status_code").alias("status_code"),
                           F.explode_outer("observations").alias("o"))
    return _order_rows(exploded, "obs_row").select(
        "obs_row", F.lit(city).alias("city"), "status_code", "o.obs_id", "o.obs_name",
        "o.valid_time_gmt", F.lit(time_zone).alias("time_zone"), "o.temp", "o.wspd",
        "o.wx_phrase")


POSTAL_SCHEMA = (
    "features array<struct<properties: struct<OBJECTID: bigint, postalCode: string, "
    "PO_NAME: string, STATE: string, borough: string>, geometry: struct<type: string, "
    "coordinates: string>>>")


def read_postal_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Postal-area GeoJSON as ``postal_areas`` rows. Coordinates stay JSON text because
    Polygons and MultiPolygons nest to different depths; the operators parse them by
    ``geom_type``."""
    doc = spark.read.schema(POSTAL_SCHEMA).option("multiLine", True).json(path)
    return (doc.select(F.inline("features"))
            .select(F.col("properties.OBJECTID").alias("area_id"),
                    F.col("properties.postalCode").alias("postal_code"),
                    F.col("properties.PO_NAME").alias("po_name"),
                    F.col("properties.STATE").alias("state"),
                    F.col("properties.borough").alias("borough"),
                    F.col("geometry.type").alias("geom_type"),
                    F.regexp_replace(F.col("geometry.coordinates"), r"\s+", "")
                    .alias("coordinates")))


ZONES_SCHEMA = ("zones array<struct<zone: string, n_nodes: int, nodes: array<string>, "
                "centroid: array<double>, distances: map<string, double>>>")


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """A saved zones document as membership rows ``(zone_id, station_key, member_pos,
    zone_pos)``, positions following the file."""
    doc = spark.read.schema(ZONES_SCHEMA).option("multiLine", True).json(path)
    return (doc.select(F.posexplode("zones").alias("zone_pos", "z"))
            .select("zone_pos", F.col("z.zone").alias("zone_id"),
                    F.posexplode("z.nodes").alias("member_pos", "station_key"))
            .select("zone_id", "station_key", "member_pos", "zone_pos"))


def read_frames(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Dataset frames written as JSON Lines (one record per bin) back as a DataFrame."""
    return spark.read.schema(schema).json(path)


def read_document(spark: SparkSession, path: str | list[str], frame: str,
                  partitions: tuple[str, ...] = ()) -> DataFrame:
    """One indented JSON document ``{key: frame}`` or many, one row ``(key, frame)`` for each frame.

    A large document is split over tasks: only a line with a key of the outermost object begins
    with two blanks and a quote, as text cannot hold a raw line break. ``frame`` is the type of a
    frame; ``partitions`` are the text columns that the folders name.
    """
    schema = ", ".join(["value string", *(f"{c} string" for c in partitions)])
    pieces = spark.read.schema(schema).option("lineSep", '\n  "').text(path)
    key = r'(?s)^((?:[^"\\]++|\\.)*+)":'
    return (pieces.where(F.col("value").rlike(key))
            .select(*partitions, F.regexp_extract("value", key, 1).alias("key"),
                    F.from_json(F.regexp_replace("value", key + r"\s*", ""), frame).alias("frame")))
