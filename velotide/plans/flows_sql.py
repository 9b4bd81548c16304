"""DuckDB SQL stating what the flow queries return, over views named after the tables.

Bins are found by a range join against an explicit spine of bin edges, where the
queries use integer bin arithmetic, so the two routes check each other.
"""

from velotide.plans.stations_sql import FEED_CATALOGUE_CTE, FEED_DISTANCES_CTE, NEAREST_CTE
from velotide.plans.trips_sql import PARSED_TRIPS_CTE

# The flow span: 10-minute bins from 2022-01-01 up to 2023-01-01 (52,560 bins).
FLOW_SPINE_CTE = """
flow_spine AS (
  SELECT CAST(i AS BIGINT) AS idx,
         TIMESTAMP '2022-01-01 00:00:00' + INTERVAL 10 MINUTE * i AS bin_start,
         TIMESTAMP '2022-01-01 00:00:00' + INTERVAL 10 MINUTE * (i + 1) AS bin_end
  FROM range(0, 52560) t(i)
)"""

# Selected trips with their start bin, whether they spill and their arrival bin.
FLOW_TRIPS_CTE = PARSED_TRIPS_CTE + ", " + FEED_CATALOGUE_CTE + ", " + FLOW_SPINE_CTE + """,
selected AS (
  SELECT t.* FROM ingested_trips t
  WHERE t.duration_s >= 60
    AND t.start_time >= TIMESTAMP '2022-01-01 00:00:00'
    AND t.stop_time < TIMESTAMP '2023-01-01 00:00:00'
    AND EXISTS (SELECT 1 FROM feed_catalogue c
                WHERE c.provider = t.provider AND c.station_key = t.start_station_id)
    AND EXISTS (SELECT 1 FROM feed_catalogue c
                WHERE c.provider = t.provider AND c.station_key = t.stop_station_id)
),
started AS (
  SELECT t.*, s.idx AS start_index, t.stop_time > s.bin_end AS spills
  FROM selected t JOIN flow_spine s ON t.start_time >= s.bin_start AND t.start_time < s.bin_end
),
flow_trips AS (
  SELECT t.*, CASE WHEN t.spills THEN a.idx ELSE t.start_index END AS arrival_index
  FROM started t JOIN flow_spine a ON t.stop_time >= a.bin_start AND t.stop_time < a.bin_end
)"""

STATION_BINS_CTE = FLOW_TRIPS_CTE + """,
contributions AS (
  SELECT provider, arrival_index AS idx, stop_station_id AS station_id, 1 AS arr, 0 AS dep
  FROM flow_trips
  UNION ALL
  SELECT provider, start_index, start_station_id, 0, 1 FROM flow_trips WHERE spills
),
station_bins AS (
  SELECT provider, idx, station_id, CAST(sum(arr) AS BIGINT) AS in_interval,
         CAST(sum(dep) AS BIGINT) AS out_interval
  FROM contributions GROUP BY provider, idx, station_id
)"""

FLOW_STATION_BINS_SQL = f"""
WITH {STATION_BINS_CTE}
SELECT b.provider, b.idx AS "index", s.bin_start AS date, b.station_id, b.in_interval,
       b.out_interval
FROM station_bins b JOIN flow_spine s USING (idx)"""

FLOW_OD_COUNTS_SQL = f"""
WITH {FLOW_TRIPS_CTE}
SELECT provider, arrival_index AS "index", stop_station_id, start_station_id,
       CAST(count(*) AS BIGINT) AS n_bikes
FROM flow_trips GROUP BY provider, arrival_index, stop_station_id, start_station_id"""

TRIP_BIN_SUMMARY_SQL = f"""
WITH {FLOW_TRIPS_CTE}
SELECT provider, start_index AS "index", CAST(count(*) AS BIGINT) AS n_trips,
       max(duration_s) AS max_duration_s
FROM flow_trips GROUP BY provider, start_index"""

FLOW_FRAMES_SQL = f"""
WITH {STATION_BINS_CTE},
providers AS (SELECT DISTINCT provider FROM feed_catalogue),
active AS (SELECT provider, idx, CAST(count(*) AS BIGINT) AS n FROM station_bins GROUP BY 1, 2)
SELECT p.provider, s.idx AS "index", strftime(s.bin_start, '%Y-%m-%dT%H:%M:%S') AS date,
       coalesce(a.n, 0) AS n_stations
FROM providers p CROSS JOIN flow_spine s
LEFT JOIN active a ON a.provider = p.provider AND a.idx = s.idx"""

STATIONS_IN_USE_SQL = f"""
WITH {STATION_BINS_CTE},
used AS (
  SELECT provider, station_id FROM station_bins
  UNION SELECT provider, start_station_id FROM flow_trips
)
SELECT c.provider, c.station_key, c.name, c.capacity, c.lon, c.lat,
       '{{"type":"Point","coordinates":[' || CAST(c.lon AS VARCHAR) || ','
         || CAST(c.lat AS VARCHAR) || ']}}' AS geometry
FROM feed_catalogue c JOIN used u ON u.provider = c.provider AND u.station_id = c.station_key"""

FAMILY_CTE = f"""{PARSED_TRIPS_CTE}, {FEED_CATALOGUE_CTE}, {FEED_DISTANCES_CTE}, {NEAREST_CTE},
family_ranges AS (
  SELECT * FROM (VALUES ('train', TIMESTAMP '2022-01-01', TIMESTAMP '2022-06-03'),
                        ('eval', TIMESTAMP '2022-06-03', TIMESTAMP '2022-07-04')) t(split, t0, t_max)
),
fam AS (
  SELECT t.*, r.split, r.t0, s.n,
         (epoch_us(t.start_time) - epoch_us(r.t0)) // 600000000 AS si,
         (epoch_us(t.stop_time) - epoch_us(r.t0)) // 600000000 AS ei
  FROM ingested_trips t
  JOIN family_ranges r ON t.start_time >= r.t0 AND t.stop_time < r.t_max
  JOIN nearest s ON s.provider = t.provider AND s.station_key = t.start_station_id
  JOIN nearest e ON e.provider = t.provider AND e.station_key = t.stop_station_id AND e.n = s.n
  WHERE t.duration_s >= 60
),
fam_binned AS (
  SELECT *, stop_time > t0 + INTERVAL 10 MINUTE * (si + 1) AS spills FROM fam
),
fam_contrib AS (
  SELECT provider, n, split, CASE WHEN spills THEN ei ELSE si END AS idx,
         stop_station_id AS station_id, 1 AS arr, 0 AS dep FROM fam_binned
  UNION ALL
  SELECT provider, n, split, si, start_station_id, 0, 1 FROM fam_binned WHERE spills
)"""

FLOW_DATASET_FAMILY_SQL = f"""
WITH {FAMILY_CTE}
SELECT provider, n, split, CAST(idx AS BIGINT) AS "index", station_id,
       CAST(sum(arr) AS BIGINT) AS in_interval, CAST(sum(dep) AS BIGINT) AS out_interval
FROM fam_contrib GROUP BY provider, n, split, idx, station_id"""

FLOW_SPLIT_FRAMES_SQL = f"""
WITH {FAMILY_CTE},
active AS (
  SELECT provider, n, split, idx, count(DISTINCT station_id) AS active FROM fam_contrib
  GROUP BY ALL
),
variants AS (
  SELECT p.provider, s.n, r.split, r.t0, r.t_max
  FROM (SELECT DISTINCT provider FROM feed_catalogue) p
  CROSS JOIN (VALUES (10), (20), (40)) s(n) CROSS JOIN family_ranges r
),
spine AS (
  SELECT *, unnest(range(t0, t_max, INTERVAL 10 MINUTE)) AS label FROM variants
),
placed AS (SELECT *, date_diff('minute', t0, label) // 10 AS idx FROM spine)
SELECT v.provider, v.n, v.split, CAST(v.idx AS BIGINT) AS "index",
       strftime(v.label, '%Y-%m-%dT%H:%M:%S') AS date,
       CAST(coalesce(a.active, 0) AS BIGINT) AS n_stations
FROM placed v LEFT JOIN active a USING (provider, n, split, idx)"""

STREAMING_FLOW_COUNTS_SQL = f"""
WITH {STATION_BINS_CTE}
SELECT provider, idx AS "index", station_id, in_interval, out_interval FROM station_bins"""

OD_DAILY_COUNTS_SQL = f"""
WITH {PARSED_TRIPS_CTE}
SELECT provider, CAST(start_time AS DATE) AS day, start_station_id, stop_station_id,
       CAST(count(*) AS BIGINT) AS n_trips, avg(duration_s) AS mean_duration_s
FROM ingested_trips
WHERE start_station_id IS NOT NULL AND stop_station_id IS NOT NULL
GROUP BY 1, 2, 3, 4"""

MONTHLY_FLOW_UPDATE_SQL = f"""
WITH {FLOW_TRIPS_CTE},
added AS (
  SELECT provider, period, arrival_index AS idx, stop_station_id AS station_id, 1 AS arr, 0 AS dep
  FROM flow_trips
  UNION ALL
  SELECT provider, period, start_index, start_station_id, 0, 1 FROM flow_trips WHERE spills
),
changed AS (
  SELECT DISTINCT a.provider, a.period, a.idx, a.station_id, s.bin_start
  FROM added a JOIN flow_spine s USING (idx) WHERE strftime(s.bin_start, '%Y%m') < a.period
)
SELECT c.provider, c.period, c.idx AS "index", c.bin_start AS date, c.station_id,
       CAST(coalesce(sum(a.arr) FILTER (a.period < c.period), 0) AS BIGINT) AS in_before,
       CAST(sum(a.arr) AS BIGINT) AS in_after,
       CAST(coalesce(sum(a.dep) FILTER (a.period < c.period), 0) AS BIGINT) AS out_before,
       CAST(sum(a.dep) AS BIGINT) AS out_after
FROM changed c JOIN added a ON a.provider = c.provider AND a.idx = c.idx
  AND a.station_id = c.station_id AND a.period <= c.period
GROUP BY ALL"""
