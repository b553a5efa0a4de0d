"""Reference SQL (DuckDB dialect) stating what the cleaning operators return.

Tests run these over the same tables, registered as views under their
names, and compare with the Spark operators. Later reference queries build
on ``CLEAN_TRACKS`` as a sub-query.
"""

# Vessel id as normalised text, and report time parsed from its text forms.
NORMALIZED_MMSI = """CASE WHEN trim(mmsi) = '' THEN NULL
            ELSE coalesce(CAST(CAST(floor(TRY_CAST(trim(mmsi) AS DECIMAL(38,6))) AS DECIMAL(38,0)) AS VARCHAR), trim(mmsi))
       END"""

PARSED_TIME = """coalesce(
         CASE WHEN TRY_CAST(trim(timestamp) AS DOUBLE) IS NOT NULL
                   AND NOT isnan(TRY_CAST(trim(timestamp) AS DOUBLE))
                   AND abs(TRY_CAST(trim(timestamp) AS DOUBLE)) <= 253402300799
              THEN make_timestamp(CAST(TRY_CAST(trim(timestamp) AS DOUBLE) * 1000000 AS BIGINT)) END,
         CASE WHEN regexp_full_match(trim(timestamp), '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}Z?')
              THEN TRY_STRPTIME(substr(trim(timestamp), 1, 10) || ' ' || substr(trim(timestamp), 12, 8), '%Y-%m-%d %H:%M:%S') END
       )"""

# Reports parsed as the operators parse them; each msg_id once.
PARSED_REPORTS = f"""
SELECT msg_id,
       {NORMALIZED_MMSI} AS mmsi,
       {PARSED_TIME} AS timestamp,
       CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
       CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
       CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed,
       CASE WHEN isnan(course) THEN NULL ELSE course END AS course,
       CASE WHEN isnan(distance_from_shore) THEN NULL ELSE distance_from_shore END AS distance_from_shore,
       CASE WHEN isnan(distance_from_port) THEN NULL ELSE distance_from_port END AS distance_from_port,
       CASE WHEN isnan(is_fishing) THEN NULL ELSE is_fishing END AS is_fishing
FROM (SELECT DISTINCT ON (msg_id) * FROM positions ORDER BY msg_id)
"""

# Reports passing the row rules (time parses, coordinates in range).
KEPT_REPORTS = f"""
SELECT * FROM ({PARSED_REPORTS}) p
WHERE timestamp IS NOT NULL AND mmsi IS NOT NULL
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
"""

CLEAN_TRACKS = f"""
WITH kept AS ({KEPT_REPORTS}),
flagged AS (
  SELECT *,
         CASE WHEN speed BETWEEN 0 AND 100 THEN speed END AS speed_ok,
         CASE WHEN course BETWEEN 0 AND 360 THEN course END AS course_ok,
         CASE WHEN distance_from_shore >= 0 THEN distance_from_shore END AS shore_ok,
         CASE WHEN distance_from_port >= 0 THEN distance_from_port END AS port_ok
  FROM kept
),
stats AS (
  SELECT mmsi, count(*) AS n, median(speed_ok) AS ms, median(shore_ok) AS msh, median(port_ok) AS mpo
  FROM flagged GROUP BY mmsi
)
SELECT f.msg_id, f.mmsi, f.timestamp, f.lat, f.lon,
       coalesce(f.speed_ok, s.ms, 5.0) AS speed,
       coalesce(
         last_value(f.course_ok IGNORE NULLS) OVER (PARTITION BY f.mmsi ORDER BY f.timestamp, f.msg_id
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         first_value(f.course_ok IGNORE NULLS) OVER (PARTITION BY f.mmsi ORDER BY f.timestamp, f.msg_id
                                                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
         0.0) AS course,
       coalesce(f.shore_ok, s.msh, 50000.0) AS distance_from_shore,
       coalesce(f.port_ok, s.mpo, 100000.0) AS distance_from_port,
       f.is_fishing
FROM flagged f JOIN stats s USING (mmsi)
WHERE s.n >= 5
"""

TRACK_QUALITY = f"""
SELECT mmsi, count(*) AS point_count,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 3.6e9 AS span_hours,
       count(*) >= 5 AS valid,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 3.6e9 < 0.5 AS short_span,
       (max(lat) - min(lat)) < 0.001 AND (max(lon) - min(lon)) < 0.001 AS stationary
FROM ({KEPT_REPORTS}) k GROUP BY mmsi
"""

TRIM_SPEED_OUTLIERS = """
WITH d AS (SELECT DISTINCT ON (msg_id) * FROM positions ORDER BY msg_id),
lim AS (SELECT quantile_cont(speed, 0.999) AS q FROM d WHERE speed IS NOT NULL AND NOT isnan(speed))
SELECT msg_id, mmsi, speed FROM d, lim
WHERE speed IS NOT NULL AND NOT isnan(speed) AND speed >= 0 AND speed <= lim.q
"""

BINARIZE_LABELS = f"""
SELECT msg_id, mmsi, timestamp, is_fishing, CAST(is_fishing > 0 AS INTEGER) AS is_fishing_binary
FROM ({CLEAN_TRACKS}) c WHERE is_fishing >= 0
"""

CALENDAR_PARTS = f"""
SELECT msg_id, CAST(hour(timestamp) AS INTEGER) AS hour,
       CAST((dayofweek(timestamp) + 6) % 7 AS INTEGER) AS day_of_week,
       CAST(month(timestamp) AS INTEGER) AS month
FROM ({CLEAN_TRACKS}) c
"""
