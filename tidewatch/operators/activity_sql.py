"""Reference SQL (DuckDB dialect) for fishing effort, silences, encounters and the audit of raw reports."""

from tidewatch.operators.cleaning_sql import CLEAN_TRACKS, NORMALIZED_MMSI, PARSED_TIME
from tidewatch.operators.features_sql import TRIP_LABEL_SUMMARY
from tidewatch.operators.spatial_sql import POINT_ZONE_ATTRIBUTES

_WITH_PREVIOUS = f"""
SELECT *, lag(msg_id) OVER w AS pm, lag(timestamp) OVER w AS pt, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
FROM ({CLEAN_TRACKS}) WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp, msg_id)
"""

FISHING_EFFORT_GRID = f"""
SELECT CAST(timestamp AS DATE) AS day, CAST(floor(4 * lat) AS INTEGER) AS lat_cell, CAST(floor(4 * lon) AS INTEGER) AS lon_cell,
       sum(CASE WHEN timestamp - pt <= INTERVAL 4 HOUR THEN (epoch_us(timestamp) - epoch_us(pt)) / 3.6e9 ELSE 0 END) AS fishing_hours,
       CAST(count(*) AS BIGINT) AS fishing_points, CAST(count(DISTINCT mmsi) AS BIGINT) AS vessels
FROM ({_WITH_PREVIOUS}) WHERE is_fishing > 0 GROUP BY ALL
"""

SILENT_PERIODS = f"""
WITH z AS (SELECT msg_id, WDPAID FROM ({POINT_ZONE_ATTRIBUTES}))
SELECT mmsi, pm AS last_msg_id, s.msg_id AS next_msg_id, pt AS gap_start, timestamp AS gap_end,
       (epoch_us(timestamp) - epoch_us(pt)) / 3.6e9 AS gap_hours,
       sqrt((lat - plat) * (lat - plat) + (lon - plon) * (lon - plon)) AS distance_deg,
       b.WDPAID AS zone_before, a.WDPAID AS zone_after
FROM ({_WITH_PREVIOUS}) s LEFT JOIN z b ON s.pm = b.msg_id LEFT JOIN z a ON s.msg_id = a.msg_id
WHERE timestamp - pt > INTERVAL 4 HOUR
"""

VESSEL_ENCOUNTERS = f"""
WITH c AS MATERIALIZED ({CLEAN_TRACKS}),
met AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.msg_id AS ia, b.msg_id AS ib, a.timestamp AS ta, b.timestamp AS tb,
         sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS apart
  FROM c a JOIN c b ON b.timestamp BETWEEN a.timestamp - INTERVAL 30 MINUTE AND a.timestamp + INTERVAL 30 MINUTE AND a.mmsi < b.mmsi
  WHERE sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) <= 0.02
),
r AS (
  SELECT mmsi_a, mmsi_b, i, t, of_a, min(apart) AS apart
  FROM (SELECT mmsi_a, mmsi_b, ia AS i, ta AS t, true AS of_a, apart FROM met UNION ALL SELECT mmsi_a, mmsi_b, ib, tb, false, apart FROM met)
  GROUP BY ALL
),
s AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY t, i) > INTERVAL 4 HOUR, true) AS starts FROM r),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY t, i) AS no FROM s)
SELECT mmsi_a, mmsi_b, min(t) AS start_time, max(t) AS end_time, (epoch_us(max(t)) - epoch_us(min(t))) / 6e7 AS duration_minutes,
       CAST(count(*) FILTER (WHERE of_a) AS BIGINT) AS reports_a, CAST(count(*) FILTER (WHERE NOT of_a) AS BIGINT) AS reports_b,
       min(apart) AS min_distance_deg
FROM n GROUP BY mmsi_a, mmsi_b, no
"""

MERGE_STATION_COPIES = f"""
WITH p AS (
  SELECT msg_id, received_at, {NORMALIZED_MMSI} AS m, {PARSED_TIME} AS t,
         {", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}_" for c in ("lat", "lon", "speed", "course", "distance_from_shore", "distance_from_port", "is_fishing"))}
  FROM positions
)
SELECT arg_min(msg_id, (received_at, msg_id)) AS msg_id, m AS mmsi, t AS timestamp, lat_ AS lat, lon_ AS lon, speed_ AS speed, course_ AS course,
       distance_from_shore_ AS distance_from_shore, distance_from_port_ AS distance_from_port, is_fishing_ AS is_fishing,
       min(received_at) AS received_at, CAST(count(DISTINCT msg_id) AS BIGINT) AS copies
FROM p GROUP BY m, t, lat_, lon_, speed_, course_, distance_from_shore_, distance_from_port_, is_fishing_, CASE WHEN t IS NULL THEN msg_id END
"""

VESSEL_ID_ALIASES = f"SELECT raw_mmsi, {NORMALIZED_MMSI} AS mmsi, row_count FROM (SELECT mmsi AS raw_mmsi, mmsi, CAST(count(*) AS BIGINT) AS row_count FROM positions GROUP BY mmsi)"

TRIP_OVERVIEW = f"""
SELECT CAST(count(*) AS BIGINT) AS trips, CAST(count(DISTINCT mmsi) AS BIGINT) AS vessels, avg(point_count) AS mean_point_count,
       avg(duration_hours) AS mean_duration_hours, avg(fishing_proportion) AS mean_fishing_proportion,
       quantile_cont(CAST(point_count AS DOUBLE), 0.5) AS median_point_count, quantile_cont(duration_hours, 0.5) AS median_duration_hours
FROM ({TRIP_LABEL_SUMMARY})
"""

_ALL_REPORTS = "(SELECT * FROM positions UNION ALL BY NAME SELECT * FROM harbour_positions WHERE msg_id NOT IN (SELECT msg_id FROM positions))"

PORT_CALLS = f"""
WITH c AS MATERIALIZED ({CLEAN_TRACKS.replace("FROM positions", f"FROM {_ALL_REPORTS}")}),
measured AS (SELECT DISTINCT msg_id FROM {_ALL_REPORTS} WHERE distance_from_port >= 0 AND NOT isnan(distance_from_port)),
f AS (
  SELECT *, max(CASE WHEN is_fishing > 0 THEN timestamp END) OVER (PARTITION BY mmsi ORDER BY timestamp, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fished,
         distance_from_port <= 5000 AS near
  FROM c
),
r AS (SELECT *, near AND NOT coalesce(lag(near) OVER (PARTITION BY mmsi ORDER BY timestamp, msg_id), false) AS starts FROM f SEMI JOIN measured USING (msg_id)),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY mmsi ORDER BY timestamp, msg_id) AS stay_no FROM r)
SELECT mmsi, CAST(stay_no AS INTEGER) AS stay_no, min(timestamp) AS arrival_time, max(timestamp) AS departure_time,
       arg_min(struct_pack(t := fished), (timestamp, msg_id)).t AS last_fishing_time,
       (epoch_us(min(timestamp)) - epoch_us(arg_min(struct_pack(t := fished), (timestamp, msg_id)).t)) / 3.6e9 AS hours_since_fishing
FROM n WHERE near GROUP BY mmsi, stay_no
"""

_SHARES = ", ".join(
    f"avg(CASE WHEN is_fishing_binary = {flag} THEN CAST({band} AS DOUBLE) END) AS {name}_{b}"
    for name, flag in (("fishing", 1), ("other", 0))
    for b, band in (("slow", "(speed <= 5)"), ("medium", "(speed > 5 AND speed <= 7)"), ("fast", "(speed > 7)"))
)
SPEED_BY_ACTIVITY = f"""
SELECT *, fishing_slow < other_slow AS labels_suspect
FROM (SELECT mmsi, count_if(is_fishing_binary = 1)::BIGINT AS fishing_reports, count_if(is_fishing_binary = 0)::BIGINT AS other_reports, {_SHARES}
      FROM (SELECT *, CAST(is_fishing > 0 AS INTEGER) AS is_fishing_binary FROM ({CLEAN_TRACKS}) WHERE is_fishing >= 0)
      WHERE msg_id IN (SELECT msg_id FROM positions WHERE speed BETWEEN 0 AND 100) GROUP BY mmsi)
"""
