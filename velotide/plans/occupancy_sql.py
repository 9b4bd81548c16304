"""DuckDB SQL stating what the occupancy queries return, over views named after the tables.

A reading's bin is found by a range join against the spine of bin labels (each bin
covers ``(t_(i-1), t_i]``), where the queries use a ceiling of integer arithmetic.
"""

from velotide.plans.stations_sql import HISTORY_CATALOGUE_CTE

# 10-minute bins from 2022-01-01 up to 2022-04-01 (12,960 bins), labelled by their end.
OCCUPANCY_SPINE_CTE = """
occ_spine AS (
  SELECT CAST(i AS BIGINT) AS idx,
         TIMESTAMP '2022-01-01 00:00:00' + INTERVAL 10 MINUTE * i AS label
  FROM range(0, 12960) t(i)
)"""

CHANGES_CTE = HISTORY_CATALOGUE_CTE + ", " + OCCUPANCY_SPINE_CTE + """,
occ_readings AS (
  SELECT r.city, r.tfl_id AS station_id, r."timestamp" AS ts, r.bikes, r.reading_row
  FROM dock_readings r
  JOIN history_catalogue h ON h.city = r.city AND h.station_id = r.tfl_id
  WHERE r.bikes IS NOT NULL AND r."timestamp" >= TIMESTAMP '2022-01-01 00:00:00'
    AND r."timestamp" <= TIMESTAMP '2022-03-31 23:50:00'
),
occ_diffs AS (
  SELECT *, bikes - lag(bikes) OVER (PARTITION BY city, station_id ORDER BY ts, reading_row) AS d
  FROM occ_readings
),
occ_binned AS (
  SELECT d.*, s.idx
  FROM occ_diffs d JOIN occ_spine s
    ON (s.idx = 1 AND d.ts <= s.label) OR (s.idx > 1 AND d.ts > s.label - INTERVAL 10 MINUTE
                                           AND d.ts <= s.label)
  WHERE d.d IS NOT NULL AND d.d <> 0
),
occ_changes AS (
  SELECT city, idx, station_id, CAST(arg_max(d, (ts, reading_row)) AS INT) AS change,
         CAST(sum(d) AS BIGINT) AS net
  FROM occ_binned GROUP BY city, idx, station_id
),
occ_net AS (
  SELECT d.city, s.idx, d.station_id, CAST(sum(d.d) AS BIGINT) AS net_change,
         bool_or(d.d <> 0) AS any_change
  FROM occ_diffs d JOIN occ_spine s
    ON (s.idx = 1 AND d.ts <= s.label) OR (s.idx > 1 AND d.ts > s.label - INTERVAL 10 MINUTE
                                           AND d.ts <= s.label)
  WHERE d.d IS NOT NULL
  GROUP BY 1, 2, 3
)"""

OCCUPANCY_CHANGES_SQL = f"""
WITH {CHANGES_CTE}
SELECT city, idx AS "index", station_id, change FROM occ_changes"""

OCCUPANCY_NET_CHANGE_SQL = f"""
WITH {CHANGES_CTE}
SELECT city, idx AS "index", station_id, net_change FROM occ_net WHERE any_change"""

OCCUPANCY_FRAMES_SQL = f"""
WITH {CHANGES_CTE},
cities AS (SELECT DISTINCT city FROM dock_readings),
active AS (SELECT city, idx, count(*) AS n FROM occ_changes GROUP BY 1, 2)
SELECT c.city, s.idx AS "index", strftime(s.label, '%Y-%m-%dT%H:%M:%S') AS date,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_stations
FROM cities c CROSS JOIN occ_spine s LEFT JOIN active a ON a.city = c.city AND a.idx = s.idx"""

OCCUPANCY_DATASET_DOCUMENT_SQL = f"""
WITH {CHANGES_CTE},
cities AS (SELECT DISTINCT city FROM dock_readings),
maps AS (
  SELECT city, idx, count(*) AS n,
         map(list(station_id ORDER BY station_id), list(change ORDER BY station_id)) AS stations
  FROM occ_changes GROUP BY 1, 2
)
SELECT c.city, s.idx AS "index", strftime(s.label, '%Y-%m-%dT%H:%M:%S') AS date,
       CAST(coalesce(m.n, 0) AS BIGINT) AS n_stations,
       CAST(NULL AS STRUCT(condition VARCHAR, temperature DOUBLE, wind_speed DOUBLE)) AS weather,
       coalesce(m.stations, MAP {{}}) AS stations
FROM cities c CROSS JOIN occ_spine s LEFT JOIN maps m ON m.city = c.city AND m.idx = s.idx"""

OCCUPANCY_DATASET_ALL_CITIES_SQL = f"""
WITH {CHANGES_CTE},
sizes AS (SELECT city, CAST(count(*) AS BIGINT) AS n FROM history_catalogue GROUP BY city)
SELECT c.city, c.idx AS "index", c.station_id, c.change, s.n AS n_city_stations
FROM occ_changes c JOIN sizes s USING (city)"""

SNAPSHOT_GAP_REPORT_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY city, tfl_id, "timestamp", bikes, ebikes, total_docks,
                               spaces ORDER BY reading_row) AS alike
  FROM dock_readings
),
dups AS (
  SELECT city, tfl_id,
    count(*) FILTER (WHERE alike > 1) AS n_repeated,
    count(*) FILTER (WHERE EXISTS (
      SELECT 1 FROM dock_readings e WHERE e.city = n.city AND e.tfl_id = n.tfl_id
        AND e."timestamp" = n."timestamp" AND e.reading_row < n.reading_row
        AND e.bikes IS DISTINCT FROM n.bikes)) AS n_conflicting
  FROM numbered n GROUP BY 1, 2
),
slots AS (
  SELECT city, tfl_id, count(DISTINCT date_diff('minute', TIMESTAMP '2022-01-01', time_bucket(
           INTERVAL 10 MINUTE, "timestamp", TIMESTAMP '2022-01-01'))) AS covered
  FROM dock_readings
  WHERE "timestamp" >= TIMESTAMP '2022-01-01' AND "timestamp" < TIMESTAMP '2022-04-01'
  GROUP BY 1, 2
)
SELECT d.city, d.tfl_id AS station_id, CAST(coalesce(s.covered, 0) AS BIGINT) AS n_slots_covered,
       CAST(12960 - coalesce(s.covered, 0) AS BIGINT) AS n_slots_missing,
       CAST(d.n_repeated AS BIGINT) AS n_repeated, CAST(d.n_conflicting AS BIGINT) AS n_conflicting
FROM dups d LEFT JOIN slots s USING (city, tfl_id)"""

OCCUPANCY_HOURLY_PROFILE_SQL = f"""
WITH {CHANGES_CTE}
SELECT c.city, c.station_id, CAST(hour(s.label) AS INT) AS hour,
       CAST(count(*) AS BIGINT) AS n_changes, avg(c.change) AS mean_change
FROM occ_changes c JOIN occ_spine s USING (idx) GROUP BY 1, 2, 3"""

OCCUPANCY_SPLIT_DATASETS_SQL = f"""
WITH {HISTORY_CATALOGUE_CTE},
splits AS (
  SELECT * FROM (VALUES ('training', TIMESTAMP '2022-01-01', TIMESTAMP '2022-03-01'),
                        ('evaluation', TIMESTAMP '2022-03-01', TIMESTAMP '2022-04-01'))
    t(split, t0, t_max)
),
diffs AS (
  SELECT r.city, s.split, r.tfl_id AS station_id, r."timestamp" AS ts, r.reading_row,
         greatest(1, CAST(ceil(date_diff('microsecond', s.t0, r."timestamp") / 6e8) AS BIGINT))
           AS idx,
         r.bikes - lag(r.bikes) OVER (PARTITION BY r.city, r.tfl_id, s.split
                                      ORDER BY r."timestamp", r.reading_row) AS d
  FROM dock_readings r
  JOIN history_catalogue h ON h.city = r.city AND h.station_id = r.tfl_id
  JOIN splits s ON r."timestamp" >= s.t0 AND r."timestamp" <= s.t_max - INTERVAL 10 MINUTE
  WHERE r.bikes IS NOT NULL
),
changes AS (
  SELECT city, split, idx, station_id, CAST(arg_max(d, (ts, reading_row)) AS INT) AS change
  FROM diffs WHERE d <> 0 GROUP BY ALL
),
maps AS (
  SELECT city, split, idx, count(*) AS n,
         map(list(station_id ORDER BY station_id), list(change ORDER BY station_id)) AS stations
  FROM changes GROUP BY ALL
),
spine AS (
  SELECT c.city, s.split, s.t0, unnest(range(s.t0, s.t_max, INTERVAL 10 MINUTE)) AS label
  FROM (SELECT DISTINCT city FROM history_catalogue) c CROSS JOIN splits s
),
placed AS (SELECT *, date_diff('minute', t0, label) // 10 AS idx FROM spine)
SELECT p.city, p.split, CAST(p.idx AS BIGINT) AS "index",
       strftime(p.label, '%Y-%m-%dT%H:%M:%S') AS date,
       CAST(coalesce(m.n, 0) AS BIGINT) AS n_stations, coalesce(m.stations, MAP {{}}) AS stations
FROM placed p LEFT JOIN maps m USING (city, split, idx)"""

# Numbering all readings and those of one state apart: the difference names the run.
STATION_OUTAGE_SPELLS_SQL = """
WITH latest AS (
  SELECT city, tfl_id, "timestamp" AS ts, bikes, ebikes, spaces FROM dock_readings
  WHERE bikes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city, tfl_id, ts ORDER BY reading_row DESC) = 1
),
states AS (
  SELECT city, tfl_id, ts, 'empty' AS state, bikes = 0 AND coalesce(ebikes, 0) = 0 AS active
  FROM latest
  UNION ALL SELECT city, tfl_id, ts, 'full', coalesce(spaces <= 0, false) FROM latest
),
runs AS (
  SELECT *, lead(ts) OVER (PARTITION BY city, tfl_id, state ORDER BY ts) AS next_ts,
         row_number() OVER (PARTITION BY city, tfl_id, state ORDER BY ts)
         - row_number() OVER (PARTITION BY city, tfl_id, state, active ORDER BY ts) AS run
  FROM states
)
SELECT city, tfl_id AS station_id, state, min(ts) AS started_at, arg_max_null(next_ts, ts) AS ended_at,
       CAST(count(*) AS BIGINT) AS n_readings
FROM runs WHERE active GROUP BY city, tfl_id, state, run"""

INGEST_SNAPSHOTS_SQL = """
SELECT city, tfl_id AS station_id, "timestamp" AS ts, total_docks AS capacity, bikes, ebikes,
       spaces AS empty_slots, reading_row AS source_order
FROM dock_readings"""

# Streaming jobs end with the batch results.
STREAMING_SNAPSHOT_INGEST_SQL = INGEST_SNAPSHOTS_SQL
STREAMING_OCCUPANCY_CHANGES_SQL = OCCUPANCY_CHANGES_SQL
