"""DuckDB SQL stating what the trip queries return, over views named after the tables.

The SQL parses legacy lines with one anchored regular expression of 15 CSV fields,
a different route from the Spark CSV parser the queries use, so the two check each
other.
"""

from velotide.plans.stations_sql import FEED_CATALOGUE_CTE

# One CSV field, quoted (with "" escapes) or bare.
_FIELD = '"(?:[^"]|"")*"|[^,"]*'
# A legacy data line: exactly 15 fields, each captured (group n is field n, 1-based).
LEGACY_LINE_PATTERN = "^(" + _FIELD + ")" + ("(?:,(" + _FIELD + "))" ) * 14 + "$"


def _unquote(field: str) -> str:
    return (f"CASE WHEN {field} LIKE '\"%' THEN replace(substr({field}, 2, length({field}) - 2),"
            f" '\"\"', '\"') ELSE {field} END")


def _station(field: str) -> str:
    return f"CASE WHEN {field} = '' OR {field} = 'NULL' THEN NULL ELSE {field} END"


# Legacy lines with their file's header, split into fields, and a status.
LEGACY_LINES_CTE = f"""
legacy_hdr AS (
  SELECT file_name, text AS header FROM trip_file_lines WHERE line_no = 0
),
legacy_split AS (
  SELECT l.line_id, l.file_name, l.line_no, l.text, h.header,
         regexp_full_match(l.text, '{LEGACY_LINE_PATTERN}') AS has15,
         {_unquote(f"regexp_extract(l.text, '{LEGACY_LINE_PATTERN}', 2)")} AS f_start,
         {_unquote(f"regexp_extract(l.text, '{LEGACY_LINE_PATTERN}', 3)")} AS f_stop,
         {_unquote(f"regexp_extract(l.text, '{LEGACY_LINE_PATTERN}', 4)")} AS f_from,
         {_unquote(f"regexp_extract(l.text, '{LEGACY_LINE_PATTERN}', 8)")} AS f_to
  FROM trip_file_lines l LEFT JOIN legacy_hdr h USING (file_name)
),
legacy_status AS (
  SELECT *, TRY_CAST(f_start AS TIMESTAMP) AS t_start, TRY_CAST(f_stop AS TIMESTAMP) AS t_stop,
         CASE WHEN text = header THEN 'header'
              WHEN NOT has15 THEN 'fields'
              WHEN TRY_CAST(f_start AS TIMESTAMP) IS NULL
                   OR TRY_CAST(f_stop AS TIMESTAMP) IS NULL THEN 'time'
              ELSE 'ok' END AS status
  FROM legacy_split
)"""

# Every parsed trip, each ride once, before the stop-after-start rule.
PARSED_TRIPS_CTE = LEGACY_LINES_CTE + f""",
modern_rides AS (
  SELECT DISTINCT ride_id, provider, split_part(source_file, '-', 1) AS period,
         started_at AS start_time, ended_at AS stop_time,
         start_station_id AS s_from, end_station_id AS s_to
  FROM trip_records
),
legacy_rides AS (
  SELECT file_name || ':' || CAST(line_no AS VARCHAR) AS ride_id, 'lakeview' AS provider,
         split_part(file_name, '-', 1) AS period, t_start AS start_time, t_stop AS stop_time,
         f_from AS s_from, f_to AS s_to
  FROM legacy_status WHERE status = 'ok'
),
parsed_trips AS (
  SELECT ride_id, provider, period, start_time, stop_time,
         {_station('s_from')} AS start_station_id, {_station('s_to')} AS stop_station_id,
         CAST(trunc((epoch_us(stop_time) - epoch_us(start_time)) / 1000000) AS BIGINT)
           AS duration_s
  FROM (SELECT * FROM modern_rides UNION ALL SELECT * FROM legacy_rides)
),
ingested_trips AS (
  SELECT * FROM parsed_trips WHERE stop_time > start_time
)"""

INGEST_TRIPS_SQL = f"""
WITH {PARSED_TRIPS_CTE}
SELECT ride_id, provider, period, start_time, stop_time, start_station_id, stop_station_id,
       duration_s
FROM ingested_trips"""

LEGACY_LINE_REJECTS_SQL = f"""
WITH {LEGACY_LINES_CTE}
SELECT line_id, file_name, line_no, status AS reason
FROM legacy_status WHERE status IN ('fields', 'time')"""

LATE_TRIP_ROWS_SQL = """
WITH rides AS (
  SELECT DISTINCT ride_id, provider, source_file, started_at FROM trip_records
)
SELECT provider, split_part(source_file, '-', 1) AS file_period,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE strftime(started_at, '%Y%m') < split_part(source_file, '-', 1))
            AS BIGINT) AS n_late
FROM rides GROUP BY 1, 2"""

TRIP_DURATION_CHECK_SQL = f"""
WITH {PARSED_TRIPS_CTE}
SELECT provider, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(count(*) FILTER (WHERE duration_s >= 86400) AS BIGINT) AS n_over_day,
       CAST(count(*) FILTER (WHERE duration_s < 60) AS BIGINT) AS n_short_total,
       CAST(count(*) FILTER (WHERE duration_s % 86400 < 60) AS BIGINT) AS n_short_wrapped
FROM ingested_trips GROUP BY provider"""


IDENTIFIER_AUDIT_SQL = f"""
WITH {PARSED_TRIPS_CTE}, {FEED_CATALOGUE_CTE},
ends AS (
  SELECT provider, start_station_id AS k FROM trip_records
  UNION ALL SELECT provider, end_station_id FROM trip_records
  UNION ALL SELECT 'lakeview', {_station('f_from')} FROM legacy_status WHERE status = 'ok'
  UNION ALL SELECT 'lakeview', {_station('f_to')} FROM legacy_status WHERE status = 'ok'
),
classed AS (
  SELECT e.provider,
         CASE WHEN e.k = '' THEN 'empty' WHEN e.k IS NULL THEN 'nan'
              WHEN c.station_key IS NULL THEN 'missing' ELSE 'valid' END AS cls
  FROM ends e LEFT JOIN feed_catalogue c ON c.provider = e.provider AND c.station_key = e.k
)
SELECT provider, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE cls = 'empty') AS BIGINT) AS empty,
       CAST(count(*) FILTER (WHERE cls = 'nan') AS BIGINT) AS nan,
       CAST(count(*) FILTER (WHERE cls = 'missing') AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE cls = 'valid') AS BIGINT) AS valid
FROM classed GROUP BY provider"""

# The streaming ingest ends with the batch ingest's table.
STREAMING_TRIP_INGEST_SQL = INGEST_TRIPS_SQL
