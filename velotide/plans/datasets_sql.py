"""DuckDB SQL stating what the queries over the training and evaluation ranges return, over
views named after the tables."""

from velotide.plans.stations_sql import FEED_CATALOGUE_CTE
from velotide.plans.trips_sql import LEGACY_LINES_CTE, PARSED_TRIPS_CTE, _station, _unquote
from velotide.plans.trips_sql import LEGACY_LINE_PATTERN
from velotide.plans.weather_sql import WEATHER_BINS_CTE

# Every 10-minute bin of both ranges, numbered from 0 in each.
MODEL_BINS_CTE = """
model_ranges AS (
  SELECT * FROM (VALUES ('training', TIMESTAMP '2022-03-01', TIMESTAMP '2022-08-01'),
                        ('evaluation', TIMESTAMP '2022-08-01', TIMESTAMP '2022-09-01'))
    t(split, t0, t_max)
),
model_bins AS (
  SELECT split, t0, CAST(date_diff('minute', t0, label) // 10 AS BIGINT) AS idx, label
  FROM (SELECT *, unnest(range(t0, t_max, INTERVAL 10 MINUTE)) AS label FROM model_ranges)
)"""


def _model_trips(stations: str) -> str:
    """Trips between ``stations`` within one range, with their start and arrival bins."""
    known = f"SELECT provider, station_key FROM {stations}"
    return f"""
model_selected AS (
  SELECT t.provider, t.start_station_id, t.stop_station_id, r.split,
         date_diff('minute', r.t0, time_bucket(INTERVAL 10 MINUTE, t.start_time)) // 10 AS si,
         date_diff('minute', r.t0, time_bucket(INTERVAL 10 MINUTE, t.stop_time)) // 10 AS ei,
         t.stop_time > time_bucket(INTERVAL 10 MINUTE, t.start_time) + INTERVAL 10 MINUTE AS spills
  FROM ingested_trips t JOIN model_ranges r ON t.start_time >= r.t0 AND t.stop_time < r.t_max
  WHERE t.duration_s >= 60 AND (t.provider, t.start_station_id) IN ({known})
    AND (t.provider, t.stop_station_id) IN ({known})
),
model_trips AS (SELECT *, CASE WHEN spills THEN ei ELSE si END AS ai FROM model_selected)"""


ZONE_FLOW_DATASETS_SQL = f"""
WITH {PARSED_TRIPS_CTE}, {FEED_CATALOGUE_CTE}, {MODEL_BINS_CTE}, {WEATHER_BINS_CTE},
chosen AS (
  SELECT * FROM feed_catalogue
  WHERE capacity > 0 AND region_id IN ('70', '71', '73', '74', '76', '77')
), {_model_trips("chosen")},
origins AS (
  SELECT provider, split, ai AS idx, stop_station_id AS station, start_station_id AS origin,
         CAST(count(*) AS BIGINT) AS n
  FROM model_trips GROUP BY ALL
),
arrived AS (
  SELECT provider, split, idx, station, CAST(sum(n) AS BIGINT) AS n,
         map_from_entries(list(row(origin, n))) AS ended
  FROM origins GROUP BY ALL
),
left_riding AS (
  SELECT provider, split, si AS idx, start_station_id AS station, CAST(count(*) AS BIGINT) AS n
  FROM model_trips WHERE spills GROUP BY ALL
),
entries AS (
  SELECT provider, split, idx, station,
         {{'started': {{'in_interval': coalesce(a.n, 0), 'out_interval': coalesce(d.n, 0)}},
           'ended': coalesce(a.ended, CAST(MAP {{}} AS MAP(VARCHAR, BIGINT)))}} AS entry
  FROM arrived a FULL JOIN left_riding d USING (provider, split, idx, station)
),
active AS (
  SELECT provider, split, idx, count(*) AS n, map_from_entries(list(row(station, entry))) AS stations
  FROM entries GROUP BY ALL
),
looked AS (
  SELECT p.provider, b.split, b.idx, b.label,
         CASE WHEN h.time_str IS NOT NULL THEN
           {{'condition': h.condition, 'temperature': h.temperature, 'wind_speed': h.wind_speed}}
         END AS record
  FROM (SELECT DISTINCT provider FROM feed_catalogue) p CROSS JOIN model_bins b
  LEFT JOIN hour_first h ON h.city = p.provider AND h.time_str = strftime(b.label, '%Y-%m-%d %H')
)
SELECT l.provider, l.split, l.idx AS "index", strftime(l.label, '%Y-%m-%dT%H:%M:%S') AS date,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_stations,
       last_value(l.record IGNORE NULLS) OVER (PARTITION BY l.provider, l.split ORDER BY l.idx
                                               ROWS UNBOUNDED PRECEDING) AS weather,
       CASE WHEN a.n IS NULL THEN MAP {{}} ELSE a.stations END AS stations
FROM looked l LEFT JOIN active a ON a.provider = l.provider AND a.split = l.split AND a.idx = l.idx"""

ARRIVAL_FORECAST_BASELINE_SQL = f"""
WITH {PARSED_TRIPS_CTE}, {FEED_CATALOGUE_CTE}, {MODEL_BINS_CTE}, {_model_trips("feed_catalogue")},
clock AS (SELECT *, dayofweek(label) AS dow, strftime(label, '%H:%M') AS tod FROM model_bins),
arrivals AS (
  SELECT t.provider, t.stop_station_id AS station_key, c.split, c.idx, c.dow, c.tod, count(*) AS n
  FROM model_trips t JOIN clock c ON c.split = t.split AND c.idx = t.ai GROUP BY ALL
),
weekly_bins AS (SELECT dow, tod, count(*) AS bins FROM clock WHERE split = 'training' GROUP BY ALL),
usual AS (
  SELECT a.provider, a.station_key, a.dow, a.tod, sum(a.n) / max(w.bins) AS forecast
  FROM arrivals a JOIN weekly_bins w USING (dow, tod) WHERE a.split = 'training' GROUP BY ALL
),
judged AS (
  SELECT s.provider, s.station_key, coalesce(a.n, 0) AS n, coalesce(u.forecast, 0) AS forecast
  FROM feed_catalogue s CROSS JOIN (SELECT * FROM clock WHERE split = 'evaluation') c
  LEFT JOIN arrivals a ON a.provider = s.provider AND a.station_key = s.station_key
                      AND a.split = c.split AND a.idx = c.idx
  LEFT JOIN usual u ON u.provider = s.provider AND u.station_key = s.station_key
                   AND u.dow = c.dow AND u.tod = c.tod
)
SELECT provider, station_key, CAST(sum(n) AS BIGINT) AS n_arrivals,
       CAST(sum(forecast) AS DOUBLE) AS forecast_arrivals,
       CAST(avg(abs(forecast - n)) AS DOUBLE) AS mean_abs_error
FROM judged GROUP BY provider, station_key"""


def _legacy(field: int) -> str:
    text = _unquote(f"regexp_extract(text, '{LEGACY_LINE_PATTERN}', {field})")
    return _station(f"({text})")


STATION_FIELD_AUDIT_SQL = f"""
WITH {LEGACY_LINES_CTE},
legacy_ok AS (SELECT * FROM legacy_status WHERE status = 'ok'),
ends AS (
  SELECT provider, 'id' AS kind, unnest([start_station_id, end_station_id]) AS v FROM trip_records
  UNION ALL
  SELECT provider, 'name', unnest([start_station_name, end_station_name]) FROM trip_records
  UNION ALL
  SELECT 'lakeview', 'id', unnest([{_legacy(4)}, {_legacy(8)}]) FROM legacy_ok
  UNION ALL
  SELECT 'lakeview', 'name', unnest([{_legacy(5)}, {_legacy(9)}]) FROM legacy_ok
),
checks AS (
  SELECT * FROM (VALUES ('id', 'station_id'), ('id', 'short_name'), ('name', 'name'))
    t(kind, verify_field)
),
listed AS (
  SELECT DISTINCT provider, 'station_id' AS verify_field, station_id AS v FROM dock_stations
  UNION SELECT provider, 'short_name', short_name FROM dock_stations
  UNION SELECT provider, 'name', name FROM dock_stations
),
classed AS (
  SELECT e.provider, c.verify_field,
         CASE WHEN e.v = '' THEN 'empty' WHEN e.v IS NULL THEN 'nan'
              WHEN l.v IS NULL THEN 'missing' ELSE 'valid' END AS cls
  FROM ends e JOIN checks c USING (kind)
  LEFT JOIN listed l ON l.provider = e.provider AND l.verify_field = c.verify_field AND l.v = e.v
)
SELECT provider, verify_field, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE cls = 'empty') AS BIGINT) AS empty,
       CAST(count(*) FILTER (WHERE cls = 'nan') AS BIGINT) AS nan,
       CAST(count(*) FILTER (WHERE cls = 'missing') AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE cls = 'valid') AS BIGINT) AS valid
FROM classed GROUP BY provider, verify_field"""
