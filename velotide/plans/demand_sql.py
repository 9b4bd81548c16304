"""DuckDB SQL stating what the demand queries return, over views named after the tables."""

from velotide.plans.stations_sql import FEED_CATALOGUE_CTE, FEED_DISTANCES_CTE, NEAREST_CTE
from velotide.plans.trips_sql import PARSED_TRIPS_CTE

# Start and end counts per 4-hour bucket (aligned to midnight) and station, over every
# parsed trip before the stop-after-start rule.
BUCKET_COUNTS_CTE = PARSED_TRIPS_CTE + ", " + FEED_CATALOGUE_CTE + """,
events AS (
  SELECT provider, start_time AS t, start_station_id AS station, 'start' AS operation
  FROM parsed_trips WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT provider, stop_time, stop_station_id, 'end' FROM parsed_trips
  WHERE stop_station_id IS NOT NULL
),
bucket_counts AS (
  SELECT provider,
         date_trunc('day', t) + INTERVAL 4 HOUR * CAST(floor(hour(t) / 4) AS INT) AS date,
         station, operation, CAST(count(*) AS BIGINT) AS value
  FROM events GROUP BY 1, 2, 3, 4
),
net AS (
  SELECT b.provider, b.date, b.station,
         CAST(coalesce(sum(value) FILTER (WHERE operation = 'start'), 0) AS BIGINT)
           AS started_rides,
         CAST(coalesce(sum(value) FILTER (WHERE operation = 'end'), 0) AS BIGINT) AS ended_rides
  FROM bucket_counts b GROUP BY 1, 2, 3
),
net_demand AS (
  SELECT n.*, n.started_rides - n.ended_rides AS slots_necessary, c.capacity
  FROM net n LEFT JOIN feed_catalogue c ON c.provider = n.provider AND c.station_key = n.station
),
offenders AS (
  SELECT DISTINCT provider, station FROM net_demand
  WHERE capacity IS NOT NULL AND abs(slots_necessary) > capacity
),
demand_buckets AS (
  SELECT provider, date,
         CAST(row_number() OVER (PARTITION BY provider ORDER BY date) - 1 AS BIGINT) AS idx
  FROM (SELECT DISTINCT provider, date FROM net_demand)
),
demand_entries AS (
  SELECT n.* FROM net_demand n
  WHERE n.capacity IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM offenders o WHERE o.provider = n.provider
                    AND o.station = n.station)
)"""

DEMAND_BUCKET_COUNTS_SQL = f"""
WITH {BUCKET_COUNTS_CTE}
SELECT provider, date, CAST(month(date) AS INT) AS month, CAST(day(date) AS INT) AS day,
       CAST(isodow(date) - 1 AS INT) AS weekday, CAST(hour(date) AS INT) AS hour, station,
       operation, value
FROM bucket_counts"""

NET_DEMAND_SQL = f"""
WITH {BUCKET_COUNTS_CTE}
SELECT provider, date, station, started_rides, ended_rides, slots_necessary, capacity
FROM net_demand"""

CAPACITY_LOOKUP_SQL = f"""
WITH {BUCKET_COUNTS_CTE}
SELECT b.provider, b.date, b.station, b.operation, b.value, c.capacity, c.name,
       c.station_key IS NOT NULL AS known
FROM bucket_counts b
LEFT JOIN feed_catalogue c ON c.provider = b.provider AND c.station_key = b.station"""

MISSING_STATION_REPORT_SQL = f"""
WITH {BUCKET_COUNTS_CTE}
SELECT provider, station, CAST(count(DISTINCT date) AS BIGINT) AS n_buckets
FROM net_demand WHERE capacity IS NULL GROUP BY provider, station"""

OVER_CAPACITY_STATIONS_SQL = f"""
WITH {BUCKET_COUNTS_CTE}
SELECT provider, station, CAST(count(*) AS BIGINT) AS n_buckets_over,
       CAST(max(abs(slots_necessary) - capacity) AS BIGINT) AS worst_excess,
       min(date) AS first_date
FROM net_demand WHERE capacity IS NOT NULL AND abs(slots_necessary) > capacity
GROUP BY provider, station"""

DEMAND_DATASET_SQL = f"""
WITH {BUCKET_COUNTS_CTE},
maps AS (
  SELECT provider, date, count(*) AS n,
         map(list(station ORDER BY station),
             list({{'started_rides': started_rides, 'ended_rides': ended_rides,
                    'capacity': capacity, 'slots_necessary': slots_necessary}}
                  ORDER BY station)) AS stations
  FROM demand_entries GROUP BY provider, date
)
SELECT b.provider, b.idx AS "index", strftime(b.date, '%Y-%m-%d %H:%M:%S') AS date,
       CAST(coalesce(m.n, 0) AS BIGINT) AS n_stations, coalesce(m.stations, MAP {{}}) AS stations
FROM demand_buckets b LEFT JOIN maps m ON m.provider = b.provider AND m.date = b.date"""

SUBSET_DEMAND_DATASET_SQL = f"""
WITH {BUCKET_COUNTS_CTE}, {FEED_DISTANCES_CTE}, {NEAREST_CTE},
kept AS (
  SELECT e.* FROM demand_entries e
  JOIN nearest s ON s.provider = e.provider AND s.station_key = e.station AND s.n = 10
),
maps AS (
  SELECT provider, date, count(*) AS n,
         map(list(station ORDER BY station),
             list({{'started_rides': started_rides, 'ended_rides': ended_rides,
                    'capacity': capacity, 'slots_necessary': slots_necessary}}
                  ORDER BY station)) AS stations
  FROM kept GROUP BY provider, date
)
SELECT provider,
       CAST(row_number() OVER (PARTITION BY provider ORDER BY date) - 1 AS BIGINT) AS "index",
       strftime(date, '%Y-%m-%d %H:%M:%S') AS date, CAST(n AS BIGINT) AS n_stations, stations
FROM maps"""

STATION_DAILY_BALANCE_SQL = f"""
WITH {PARSED_TRIPS_CTE},
ev AS (
  SELECT provider, CAST(start_time AS DATE) AS day, start_station_id AS station, 1 AS s, 0 AS e
  FROM ingested_trips
  UNION ALL
  SELECT provider, CAST(stop_time AS DATE), stop_station_id, 0, 1 FROM ingested_trips
)
SELECT provider, day, station, CAST(sum(s) AS BIGINT) AS n_started,
       CAST(sum(e) AS BIGINT) AS n_ended, CAST(sum(e) - sum(s) AS BIGINT) AS net
FROM ev WHERE station IS NOT NULL AND station <> '' GROUP BY provider, day, station"""

STREAMING_DEMAND_COUNTS_SQL = f"""
WITH {BUCKET_COUNTS_CTE}
SELECT provider, date, station, operation, value FROM bucket_counts"""
