"""DuckDB SQL stating what the weather queries return, over views named after the tables."""

from velotide.plans.flows_sql import FLOW_SPINE_CTE

INGESTED_WEATHER_CTE = """
ok_obs AS (
  SELECT * FROM weather_obs WHERE status_code = 200 AND valid_time_gmt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city, obs_id, valid_time_gmt ORDER BY obs_row) = 1
),
ingested_weather AS (
  SELECT city, obs_id AS station_id, obs_name AS station_name,
         make_timestamp(valid_time_gmt * 1000000) AS time_utc,
         strftime(timezone(time_zone, to_timestamp(valid_time_gmt)), '%Y-%m-%d %H') AS time_str,
         time_zone AS time_timezone, temp AS temperature, wspd AS wind_speed,
         wx_phrase AS condition, obs_row AS source_order
  FROM ok_obs
)"""

INGEST_WEATHER_SQL = f"""
WITH {INGESTED_WEATHER_CTE}
SELECT * FROM ingested_weather"""

WEATHER_STATS_SQL = f"""
WITH {INGESTED_WEATHER_CTE}
SELECT city, list_sort(list(DISTINCT condition) FILTER (WHERE condition IS NOT NULL))
         AS conditions,
       max(temperature) AS max_temperature, min(temperature) AS min_temperature,
       max(wind_speed) AS max_wind_speed, min(wind_speed) AS min_wind_speed
FROM ingested_weather GROUP BY city"""

# Every flow bin of every weather city with its local hour key, and the first stored
# observation of that hour when there is one.
WEATHER_BINS_CTE = INGESTED_WEATHER_CTE + ", " + FLOW_SPINE_CTE + """,
weather_cities AS (SELECT DISTINCT city FROM weather_obs),
hour_first AS (
  SELECT city, time_str, condition, temperature, wind_speed FROM ingested_weather
  QUALIFY row_number() OVER (PARTITION BY city, time_str ORDER BY source_order) = 1
),
weather_bins AS (
  SELECT c.city, s.idx, strftime(s.bin_start, '%Y-%m-%d %H') AS hour_key
  FROM weather_cities c CROSS JOIN flow_spine s
)"""

WEATHER_FRAMES_SQL = f"""
WITH {WEATHER_BINS_CTE},
looked AS (
  SELECT b.city, b.idx, h.time_str IS NOT NULL AS matched, h.condition, h.temperature,
         h.wind_speed,
         max(CASE WHEN h.time_str IS NOT NULL THEN b.idx END)
           OVER (PARTITION BY b.city ORDER BY b.idx ROWS UNBOUNDED PRECEDING) AS src_idx
  FROM weather_bins b LEFT JOIN hour_first h ON h.city = b.city AND h.time_str = b.hour_key
)
SELECT l.city AS provider, l.idx AS "index", m.condition, m.temperature, m.wind_speed, l.matched
FROM looked l LEFT JOIN looked m ON m.city = l.city AND m.idx = l.src_idx"""

WEATHER_GAP_FLAGS_SQL = f"""
WITH {WEATHER_BINS_CTE},
hours AS (SELECT DISTINCT city, hour_key FROM weather_bins),
marked AS (
  SELECT h.city, h.hour_key, f.time_str IS NOT NULL AS matched,
         row_number() OVER (PARTITION BY h.city ORDER BY h.hour_key) AS pos
  FROM hours h LEFT JOIN (SELECT DISTINCT city, time_str FROM hour_first) f
    ON f.city = h.city AND f.time_str = h.hour_key
),
runs AS (
  SELECT *, pos - coalesce(max(CASE WHEN matched THEN pos END)
                             OVER (PARTITION BY city ORDER BY pos ROWS UNBOUNDED PRECEDING), 0)
              AS run
  FROM marked
)
SELECT city AS provider, hour_key, matched, CAST(run AS INT) AS missing_run, run > 2 AS flagged
FROM runs"""

WEATHER_FAILURES_SQL = """
SELECT city, CAST(count(*) AS BIGINT) AS n_failed, list_sort(list(DISTINCT status_code))
         AS status_codes,
       min(obs_row) AS first_row, max(obs_row) AS last_row
FROM weather_obs WHERE status_code <> 200 GROUP BY city"""

STREAMING_WEATHER_INGEST_SQL = f"""
WITH {INGESTED_WEATHER_CTE}
SELECT city, station_id, time_utc, time_str, temperature, wind_speed, condition, source_order
FROM ingested_weather"""
