"""Reference SQL (DuckDB dialect) for requests, map data and zone reports."""

from tidewatch.operators.cleaning_sql import CLEAN_TRACKS
from tidewatch.operators.features_sql import LABELLED_TRIPS
from tidewatch.operators.spatial_sql import LABEL_ZONE_VIOLATIONS, ZONE_RISK

NORMALIZED_ID = """CASE WHEN trim({c}) = '' THEN NULL
  ELSE coalesce(CAST(CAST(floor(TRY_CAST(trim({c}) AS DECIMAL(38,6))) AS DECIMAL(38,0)) AS VARCHAR), trim({c})) END"""

REQUEST_VESSELS = f"""
SELECT DISTINCT ON (request_id, mmsi) request_id, mmsi, hours_back, requested_at,
       coalesce(length(mmsi) >= 5, false) AS valid_id,
       coalesce(hours_back BETWEEN 1 AND 168, false) AS valid_window
FROM (SELECT request_id, hours_back, requested_at, {NORMALIZED_ID.format(c='item')} AS mmsi
      FROM (SELECT request_id, hours_back, requested_at, unnest(string_split(mmsi_list, ',')) AS item FROM requests))
WHERE mmsi IS NOT NULL
"""

POSITION_VESSELS = f"SELECT DISTINCT {NORMALIZED_ID.format(c='mmsi')} AS mmsi FROM positions"

VALIDATE_REQUESTS = f"""
WITH v AS ({REQUEST_VESSELS}), k AS ({POSITION_VESSELS}),
c AS (
  SELECT request_id, count(*) AS distinct_ids,
         count(*) FILTER (WHERE regexp_full_match(mmsi, '[0-9]{{9}}')) AS strict_ids,
         count(*) FILTER (WHERE valid_id) AS relaxed_ids,
         count(*) FILTER (WHERE valid_id AND mmsi NOT IN (SELECT mmsi FROM k WHERE mmsi IS NOT NULL)) AS no_data
  FROM v GROUP BY request_id
)
SELECT r.request_id, CAST(coalesce(distinct_ids, 0) AS BIGINT) AS distinct_ids, CAST(coalesce(strict_ids, 0) AS BIGINT) AS strict_ids,
       CAST(coalesce(relaxed_ids, 0) AS BIGINT) AS relaxed_ids, CAST(coalesce(no_data, 0) AS BIGINT) AS no_data,
       coalesce(r.hours_back BETWEEN 1 AND 168, false) AS valid_window
FROM requests r LEFT JOIN c USING (request_id)
"""

SELECT_VESSELS = f"""
WITH ids AS (SELECT DISTINCT mmsi FROM ({REQUEST_VESSELS}) WHERE valid_id),
p AS (SELECT DISTINCT msg_id, {NORMALIZED_ID.format(c='mmsi')} AS mmsi FROM positions)
SELECT p.mmsi, p.msg_id, true AS has_data FROM p JOIN ids USING (mmsi)
UNION ALL
SELECT ids.mmsi, CAST(NULL AS BIGINT), false FROM ids WHERE mmsi NOT IN (SELECT mmsi FROM p WHERE mmsi IS NOT NULL)
"""


def recent_points_sql(n: int) -> str:
    from tidewatch.operators.cleaning_sql import PARSED_REPORTS

    return f"""
SELECT msg_id, mmsi, timestamp, lat, lon, speed, course, distance_from_shore, distance_from_port, is_fishing FROM (
  SELECT d.msg_id, p.mmsi, p.timestamp, d.lat, d.lon, d.speed, d.course, d.distance_from_shore, d.distance_from_port, d.is_fishing,
         row_number() OVER (PARTITION BY p.mmsi ORDER BY p.timestamp DESC NULLS LAST, d.msg_id DESC) AS rk
  FROM (SELECT DISTINCT ON (msg_id) * FROM positions ORDER BY msg_id) d JOIN ({PARSED_REPORTS}) p USING (msg_id)
  WHERE p.mmsi IS NOT NULL
) WHERE rk <= {n}
"""


RECENT_POINTS = recent_points_sql(1000)

INDEXED_TRACKS = f"""
SELECT *, row_number() OVER w - 1 AS i, count(*) OVER (PARTITION BY mmsi) AS n,
       lag(lat) OVER w AS plat, lag(lon) OVER w AS plon,
       sum(CASE WHEN is_fishing > 0 THEN 0 ELSE 1 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS other_count
FROM ({CLEAN_TRACKS}) WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp, msg_id)
"""

TRACK_BEARINGS = f"""
SELECT mmsi, CAST(i AS INTEGER) AS point_index, lat, lon,
       degrees(atan2(sin(radians(lon - plon)) * cos(radians(lat)),
                     cos(radians(plat)) * sin(radians(lat)) - sin(radians(plat)) * cos(radians(lat)) * cos(radians(lon - plon)))) AS bearing
FROM ({INDEXED_TRACKS})
WHERE n > 10 AND i > 0 AND i % (n // 10) = 0 AND i < n - 1
"""

TRIP_VECTORS = f"""
SELECT trip_id, CAST(i AS INTEGER) AS point_index, lon, lat, nlon - lon AS dlon, nlat - lat AS dlat, is_fishing_binary
FROM (SELECT *, row_number() OVER w - 1 AS i, count(*) OVER (PARTITION BY trip_id) AS n,
             lead(lat) OVER w AS nlat, lead(lon) OVER w AS nlon
      FROM ({LABELLED_TRIPS}) WINDOW w AS (PARTITION BY trip_id ORDER BY timestamp, msg_id))
WHERE n >= 5 AND i % greatest(1, n // 20) = 0 AND i < n - 1
"""

THIN_POINTS = f"""
SELECT msg_id, mmsi, lat, lon, coalesce(is_fishing > 0, false) AS fishing FROM ({INDEXED_TRACKS})
WHERE coalesce(is_fishing > 0, false) OR other_count % 5 = 0
"""

TRACK_GEOMETRY = f"""
SELECT mmsi, list({{'lat': lat, 'lon': lon}} ORDER BY timestamp, msg_id) AS path,
       arg_min(lat, (timestamp, msg_id)) AS first_lat, arg_min(lon, (timestamp, msg_id)) AS first_lon,
       arg_max(lat, (timestamp, msg_id)) AS latest_lat, arg_max(lon, (timestamp, msg_id)) AS latest_lon,
       max(timestamp) AS latest_time
FROM ({CLEAN_TRACKS}) GROUP BY mmsi
"""

TRACK_EXTENT = f"""
SELECT mmsi, avg(lat) AS center_lat, avg(lon) AS center_lon, min(lat) AS min_lat, max(lat) AS max_lat,
       min(lon) AS min_lon, max(lon) AS max_lon, (min(lat) + max(lat)) / 2 AS box_center_lat, (min(lon) + max(lon)) / 2 AS box_center_lon,
       CAST(CASE WHEN greatest(max(lat) - min(lat), max(lon) - min(lon)) > 50 THEN 3
                 WHEN greatest(max(lat) - min(lat), max(lon) - min(lon)) > 20 THEN 4
                 WHEN greatest(max(lat) - min(lat), max(lon) - min(lon)) > 10 THEN 5
                 WHEN greatest(max(lat) - min(lat), max(lon) - min(lon)) > 5 THEN 6 ELSE 7 END AS INTEGER) AS zoom
FROM ({CLEAN_TRACKS}) GROUP BY mmsi
"""

ZONE_ANALYSIS = f"""
WITH r AS ({ZONE_RISK}), v AS (SELECT mmsi, list(mpa_id ORDER BY mpa_id) AS ids FROM ({LABEL_ZONE_VIOLATIONS}) GROUP BY mmsi)
SELECT r.mmsi, TIMESTAMP '2024-06-01 00:00:00' AS analysis_time, r.f AS total_fishing_points, r.z AS fishing_in_mpa_points,
       CASE WHEN r.f = 0 THEN 0.0 ELSE 100.0 * r.z / r.f END AS violation_percentage,
       coalesce(len(v.ids) > 0, false) AS violation_detected, coalesce(v.ids, []::VARCHAR[]) AS violations, r.zone_risk AS risk_score
FROM r LEFT JOIN v USING (mmsi)
"""
