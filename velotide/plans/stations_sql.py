"""DuckDB SQL stating what the station queries return, over views named after the tables."""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius: float) -> str:
    """Great-circle metres between two (lat, lon) points given in degrees."""
    h = (f"power(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * power(sin(radians({lon2} - {lon1}) / 2), 2)")
    return f"(2 * {radius} * asin(sqrt(least({h}, 1.0))))"


STATION_RADIUS = 6378100.0

# The trip providers' catalogues: key is the feed station_id for cedarbay, else
# short_name; the greatest feed_pos wins a repeated key.
FEED_CATALOGUE_CTE = """
feed_rows AS (
  SELECT *, CASE WHEN provider = 'cedarbay' THEN station_id ELSE short_name END AS station_key
  FROM dock_stations
),
feed_catalogue AS (
  SELECT provider, station_key, station_id AS feed_station_id, short_name, name, capacity,
         lon, lat, region_id, legacy_id, external_id, feed_pos
  FROM feed_rows WHERE station_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider, station_key ORDER BY feed_pos DESC) = 1
)"""

STATION_CATALOGUE_FEED_SQL = f"""
WITH {FEED_CATALOGUE_CTE}
SELECT provider, station_key, feed_station_id, short_name, name, capacity, lon, lat, region_id,
       legacy_id, external_id
FROM feed_catalogue"""

FEED_KEY_DUPLICATES_SQL = f"""
WITH {FEED_CATALOGUE_CTE}
SELECT provider, station_key, CAST(count(*) AS BIGINT) AS n_entries,
       arg_max(station_id, feed_pos) AS kept_station_id
FROM feed_rows WHERE station_key IS NOT NULL
GROUP BY provider, station_key HAVING count(*) > 1"""

FLEET_PIVOT_CTE = """
latest_stats AS (
  SELECT provider, sdate, stat, svalue FROM fleet_stats
  WHERE stat IN ('bikes', 'docks', 'stations')
  QUALIFY row_number() OVER (PARTITION BY provider, sdate, stat ORDER BY entry_id DESC) = 1
),
fleet_pivot AS (
  SELECT provider, CAST(sdate AS DATE) AS sdate,
         max(CASE WHEN stat = 'bikes' THEN TRY_CAST(trim(svalue) AS BIGINT) END) AS bikes,
         max(CASE WHEN stat = 'docks' THEN TRY_CAST(trim(svalue) AS BIGINT) END) AS docks,
         max(CASE WHEN stat = 'stations' THEN TRY_CAST(trim(svalue) AS BIGINT) END) AS stations
  FROM latest_stats GROUP BY provider, sdate
  HAVING bikes IS NOT NULL AND docks IS NOT NULL AND stations IS NOT NULL
)"""

FLEET_STATS_PIVOT_SQL = f"""
WITH {FLEET_PIVOT_CTE}
SELECT provider, sdate, bikes, docks, stations FROM fleet_pivot"""

FILL_RATIO_FROM_STATS_SQL = f"""
WITH {FLEET_PIVOT_CTE}
SELECT provider, avg(CAST(bikes AS DOUBLE) / docks) AS bikes_percentage
FROM fleet_pivot WHERE docks <> 0 GROUP BY provider"""

FILL_RATIO_FROM_SUMMARY_SQL = """
SELECT city, avg(CAST(bikes + ebikes AS DOUBLE) / total_docks) AS bikes_percentage
FROM system_summary
WHERE bikes IS NOT NULL AND ebikes IS NOT NULL AND total_docks IS NOT NULL AND total_docks <> 0
GROUP BY city"""

INITIAL_BIKES_SQL = f"""
WITH {FEED_CATALOGUE_CTE}, {FLEET_PIVOT_CTE}
SELECT c.provider, c.station_key, p.sdate,
       CASE WHEN c.capacity IS NULL OR p.docks = 0 THEN NULL
            ELSE round_even(c.capacity * ((CAST(p.bikes AS DOUBLE) * 100 / p.docks) / 100), 0)
       END AS available_bikes,
       p.bikes AS total_bikes, p.docks AS total_docks, p.stations AS total_stations
FROM feed_catalogue c JOIN fleet_pivot p ON c.provider = p.provider"""

FEED_DISTANCES_CTE = f"""
feed_distances AS (
  SELECT a.provider, a.station_key AS src, b.station_key AS dst,
         {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon', STATION_RADIUS)} AS meters
  FROM feed_catalogue a JOIN feed_catalogue b ON a.provider = b.provider
),
feed_ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY provider, src ORDER BY meters, dst) AS INT)
              AS rank
  FROM feed_distances
)"""

STATION_DISTANCES_SQL = f"""
WITH {FEED_CATALOGUE_CTE}, {FEED_DISTANCES_CTE}
SELECT provider, src, dst, meters, rank FROM feed_ranked"""

NEAREST_CTE = """
pivots AS (
  SELECT provider, arg_min(station_key, feed_pos) AS pivot FROM feed_catalogue GROUP BY provider
),
sizes AS (SELECT CAST(n AS INT) AS n FROM (VALUES (10), (20), (40)) t(n)),
nearest AS (
  SELECT r.provider, s.n, r.dst AS station_key, r.meters, r.rank
  FROM feed_ranked r JOIN pivots p ON r.provider = p.provider AND r.src = p.pivot
  JOIN sizes s ON r.rank <= s.n
)"""

NEAREST_STATIONS_SQL = f"""
WITH {FEED_CATALOGUE_CTE}, {FEED_DISTANCES_CTE}, {NEAREST_CTE}
SELECT provider, n, station_key, meters, rank FROM nearest"""

SUBSET_DISTANCES_SQL = f"""
WITH {FEED_CATALOGUE_CTE}, {FEED_DISTANCES_CTE}, {NEAREST_CTE}
SELECT r.provider, a.n, r.src, r.dst, r.meters,
       CAST(row_number() OVER (PARTITION BY r.provider, a.n, r.src ORDER BY r.meters, r.dst)
            AS INT) AS rank
FROM feed_ranked r
JOIN nearest a ON a.provider = r.provider AND a.station_key = r.src
JOIN nearest b ON b.provider = r.provider AND b.station_key = r.dst AND b.n = a.n"""

OBSERVED_STATION_IDS_SQL = """
SELECT city, tfl_id AS station_id, CAST(count(*) AS BIGINT) AS n_readings,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM dock_readings GROUP BY city, tfl_id"""

# Latest valid version of each observed snapshot-city station.
HISTORY_CATALOGUE_CTE = """
observed AS (SELECT DISTINCT city, tfl_id AS ucl_id FROM dock_readings),
candidates AS (
  SELECT v.* FROM station_versions v JOIN observed o USING (city, ucl_id)
  WHERE v.curr_size > 5 AND NOT isnan(v.lat) AND NOT isnan(v.lon)
    AND v.lat BETWEEN -90 AND 90 AND v.lon BETWEEN -180 AND 180
),
history_catalogue AS (
  SELECT city, ucl_id AS station_id, curr_size AS capacity, lon, lat, updated_dt AS updated_at
  FROM candidates
  QUALIFY row_number() OVER (
    PARTITION BY city, ucl_id
    ORDER BY (updated_dt IS NULL) DESC, updated_dt DESC,
             CASE WHEN updated_dt IS NULL THEN -version_row ELSE version_row END) = 1
)"""

STATION_CATALOGUE_HISTORY_SQL = f"""
WITH {HISTORY_CATALOGUE_CTE}
SELECT city, station_id, capacity, lon, lat, updated_at FROM history_catalogue"""

HISTORY_STATION_DISTANCES_SQL = f"""
WITH {HISTORY_CATALOGUE_CTE},
d AS (
  SELECT a.city, a.station_id AS src, b.station_id AS dst,
         {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon', STATION_RADIUS)} AS meters
  FROM history_catalogue a JOIN history_catalogue b ON a.city = b.city
)
SELECT city, src, dst, meters,
       CAST(row_number() OVER (PARTITION BY city, src ORDER BY meters, dst) AS INT) AS rank
FROM d"""

COORDINATE_REPAIR_SQL = """
WITH prev AS (
  SELECT *,
    last_value(CASE WHEN lat > -90 AND lat < 90 AND NOT isnan(lat) THEN lat END IGNORE NULLS)
      OVER w AS prev_lat,
    last_value(CASE WHEN lon > -180 AND lon < 180 AND NOT isnan(lon) THEN lon END IGNORE NULLS)
      OVER w AS prev_lon,
    (isnan(lat) OR lat < -90 OR lat > 90) AS bad_lat,
    (isnan(lon) OR lon < -180 OR lon > 180) AS bad_lon
  FROM station_versions
  WINDOW w AS (PARTITION BY city, ucl_id ORDER BY version_row
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT version_row, city, ucl_id, curr_size,
       CASE WHEN bad_lon AND prev_lon IS NOT NULL THEN prev_lon ELSE lon END AS lon,
       CASE WHEN bad_lat AND prev_lat IS NOT NULL THEN prev_lat ELSE lat END AS lat,
       updated_dt,
       (bad_lon AND prev_lon IS NOT NULL) OR (bad_lat AND prev_lat IS NOT NULL) AS repaired
FROM prev"""

GEOJSON_EXPORT_SQL = f"""
WITH {FEED_CATALOGUE_CTE}
SELECT provider, station_key,
       CAST(to_json({{'type': 'Feature',
                      'geometry': {{'type': 'Point', 'coordinates': [lon, lat]}},
                      'properties': {{'station_key': station_key, 'name': name,
                                      'capacity': capacity, 'region_id': region_id,
                                      'short_name': short_name, 'legacy_id': legacy_id,
                                      'external_id': external_id}}}}) AS VARCHAR) AS feature
FROM feed_catalogue"""
