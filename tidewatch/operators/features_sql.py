"""Reference SQL (DuckDB dialect) for motion, trips and features."""

from tidewatch.operators.cleaning_sql import BINARIZE_LABELS, CLEAN_TRACKS


def _with_steps(rows_sql: str, keys: str) -> str:
    """Rows with the previous row's values within ``keys`` and the step measures."""
    return f"""
SELECT *, (epoch_us(timestamp) - epoch_us(pt)) / 3.6e9 AS hours,
       lat - plat AS dlat, lon - plon AS dlon,
       sqrt((lat - plat) * (lat - plat) + (lon - plon) * (lon - plon)) AS step_distance,
       least(abs(course - pc), 360 - abs(course - pc)) AS course_diff,
       abs(speed - ps) AS speed_change
FROM (
  SELECT *, lag(timestamp) OVER w AS pt, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon,
         lag(course) OVER w AS pc, lag(speed) OVER w AS ps
  FROM ({rows_sql}) r
  WINDOW w AS (PARTITION BY {keys} ORDER BY timestamp, msg_id)
)
"""


CLEAN_STEPS = _with_steps(CLEAN_TRACKS, "mmsi")

STEP_DELTAS = f"""
SELECT msg_id, mmsi, hours, dlat, dlon, step_distance,
       CASE WHEN pt IS NULL THEN NULL WHEN hours > 0 THEN step_distance / hours ELSE 0.0 END AS derived_speed
FROM ({CLEAN_STEPS})
"""

COURSE_CHANGE = f"SELECT msg_id, mmsi, course_diff FROM ({CLEAN_STEPS})"

SEGMENT_TRIPS_ROWS = f"""
SELECT *, CAST(sum(CASE WHEN pt IS NULL OR epoch_us(timestamp) - epoch_us(pt) > 14400000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY mmsi ORDER BY timestamp, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS trip_no
FROM (SELECT *, lag(timestamp) OVER (PARTITION BY mmsi ORDER BY timestamp, msg_id) AS pt
      FROM (SELECT c.*, CAST(c.is_fishing > 0 AS INTEGER) AS is_fishing_binary FROM ({CLEAN_TRACKS}) c WHERE c.is_fishing >= 0))
"""

LABELLED_TRIPS = f"SELECT * EXCLUDE (pt), mmsi || '_' || CAST(trip_no AS VARCHAR) AS trip_id FROM ({SEGMENT_TRIPS_ROWS})"

SEGMENT_TRIPS = f"SELECT msg_id, mmsi, trip_no, trip_id FROM ({LABELLED_TRIPS})"

ALL_TRIPS_ROWS = f"""
SELECT * EXCLUDE (pt), CAST(sum(CASE WHEN pt IS NULL OR epoch_us(timestamp) - epoch_us(pt) > 14400000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY mmsi ORDER BY timestamp, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS trip_no
FROM (SELECT *, lag(timestamp) OVER (PARTITION BY mmsi ORDER BY timestamp, msg_id) AS pt FROM ({CLEAN_TRACKS}))
"""

VALID_TRIP_ROWS = f"""
WITH t AS ({ALL_TRIPS_ROWS}),
s AS (SELECT mmsi, trip_no FROM t GROUP BY mmsi, trip_no HAVING count(*) >= 5),
r AS (SELECT mmsi, trip_no, CAST(dense_rank() OVER (PARTITION BY mmsi ORDER BY trip_no) - 1 AS INTEGER) AS trip_index FROM s)
SELECT t.*, r.trip_index FROM t JOIN r USING (mmsi, trip_no)
"""

VALID_TRIPS = f"SELECT msg_id, mmsi, trip_index FROM ({VALID_TRIP_ROWS})"

TRIP_SUMMARY = f"""
SELECT mmsi, trip_index, min(timestamp) AS start_time, max(timestamp) AS end_time,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 3.6e9 AS duration_hours,
       CAST(count(*) AS BIGINT) AS point_count, avg(speed) AS avg_speed, avg(distance_from_shore) AS avg_distance_from_shore
FROM ({VALID_TRIP_ROWS}) GROUP BY mmsi, trip_index
"""

TRIP_LABEL_SUMMARY = f"""
SELECT trip_id, mmsi, min(timestamp) AS start_time, max(timestamp) AS end_time,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 3.6e9 AS duration_hours,
       CAST(count(*) AS BIGINT) AS point_count, avg(is_fishing_binary) AS fishing_proportion,
       CAST(sum(is_fishing_binary) AS BIGINT) AS fishing_points
FROM ({LABELLED_TRIPS}) GROUP BY trip_id, mmsi
"""


def _serving(steps_sql: str, keys: str, extra: str = "") -> str:
    return f"""
SELECT {keys}{extra},
       min(speed) AS speed_min,
       CASE WHEN (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) > 0
            THEN count(*) FILTER (WHERE course_diff > 30) / ((epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 3.6e9)
            ELSE 0.0 END AS course_changes_per_hour,
       quantile_cont(speed, 0.25) AS speed_q25,
       CASE WHEN avg(speed) > 0 THEN 1 - coalesce(stddev_samp(speed), 0) / avg(speed) ELSE 1.0 END AS speed_consistency,
       coalesce(stddev_samp(speed), 0.0) AS speed_std,
       coalesce(stddev_samp(course_diff), 0.0) AS course_diff_std,
       (max(lat) - min(lat)) * (max(lon) - min(lon)) AS area_covered,
       quantile_cont(distance_from_port, 0.25) AS distance_from_port_q25,
       quantile_cont(distance_from_shore, 0.25) AS distance_from_shore_q25,
       min(distance_from_shore) AS distance_from_shore_min,
       max(lon) - min(lon) AS lon_range,
       min(distance_from_port) AS distance_from_port_min,
       max(course_diff) AS course_diff_max,
       avg(course_diff) AS course_diff_mean,
       avg(speed) AS speed_mean
FROM ({steps_sql}) GROUP BY {keys} HAVING count(*) >= 3
"""


SERVING_FEATURES = _serving(CLEAN_STEPS, "mmsi")

_TRIP_SERVING = _serving(
    _with_steps(VALID_TRIP_ROWS, "mmsi, trip_index"),
    "mmsi, trip_index",
    ", min(timestamp) AS start_time, max(timestamp) AS end_time, "
    "(epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 3.6e9 AS duration_hours, CAST(count(*) AS BIGINT) AS point_count",
)

TRIP_SERVING_FEATURES = f"""
SELECT mmsi, trip_index, start_time, end_time, duration_hours, point_count, speed_mean, speed_min, speed_std, speed_q25,
       speed_consistency, course_diff_mean, course_diff_max, course_diff_std, course_changes_per_hour,
       distance_from_shore_min, distance_from_shore_q25, distance_from_port_min, distance_from_port_q25, lon_range, area_covered
FROM ({_TRIP_SERVING})
"""

POINT_FEATURES = f"""
SELECT c.msg_id, f.* FROM ({CLEAN_TRACKS}) c JOIN ({SERVING_FEATURES}) f USING (mmsi)
"""


def _seven(col: str) -> str:
    return (
        f"avg({col}) AS {col}_mean, stddev_samp({col}) AS {col}_std, min({col}) AS {col}_min, max({col}) AS {col}_max, "
        f"quantile_cont({col}, 0.5) AS {col}_median, quantile_cont({col}, 0.25) AS {col}_q25, "
        f"quantile_cont({col}, 0.75) AS {col}_q75"
    )


BASIC_STATS = f"""
SELECT mmsi, avg(speed) AS mean, stddev_samp(speed) AS std, min(speed) AS min, max(speed) AS max,
       quantile_cont(speed, 0.5) AS median, quantile_cont(speed, 0.25) AS q25, quantile_cont(speed, 0.75) AS q75
FROM ({CLEAN_TRACKS}) GROUP BY mmsi
"""

TRIP_STEPS = _with_steps(LABELLED_TRIPS, "trip_id")

_MOVEMENT_COLUMNS = f"""
       {_seven('speed')}, {_seven('course_diff')},
       avg(speed_change) AS speed_changes,
       CAST(count(*) FILTER (WHERE course_diff > 30) AS BIGINT) AS major_course_changes,
       CASE WHEN epoch_us(max(timestamp)) > epoch_us(min(timestamp))
            THEN count(*) FILTER (WHERE course_diff > 30) / ((epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 3.6e9)
            ELSE 0.0 END AS course_changes_per_hour,
       CASE WHEN sum(step_distance) > 0
            THEN sqrt(power(arg_max(lat, (timestamp, msg_id)) - arg_min(lat, (timestamp, msg_id)), 2)
                    + power(arg_max(lon, (timestamp, msg_id)) - arg_min(lon, (timestamp, msg_id)), 2)) / sum(step_distance)
            ELSE 1.0 END AS path_efficiency,
       CASE WHEN avg(speed) > 0 THEN 1 - stddev_samp(speed) / avg(speed) ELSE 1.0 END AS speed_consistency,
       avg(hours) AS avg_time_between_points
"""

_TEMPORAL_COLUMNS = """
       avg(CAST(hour(timestamp) < 6 AS DOUBLE)) AS night_proportion,
       avg(CAST(hour(timestamp) >= 6 AND hour(timestamp) < 12 AS DOUBLE)) AS morning_proportion,
       avg(CAST(hour(timestamp) >= 12 AND hour(timestamp) < 18 AS DOUBLE)) AS afternoon_proportion,
       avg(CAST(hour(timestamp) >= 18 AS DOUBLE)) AS evening_proportion,
       avg(hour(timestamp)) AS hour_mean, stddev_samp(hour(timestamp)) AS hour_std,
       avg(CAST(isodow(timestamp) >= 6 AS DOUBLE)) AS weekend_proportion
"""

_SPATIAL_COLUMNS = f"""
       {_seven('distance_from_shore')}, {_seven('distance_from_port')},
       max(lat) - min(lat) AS lat_range, max(lon) - min(lon) AS lon_range,
       (max(lat) - min(lat)) * (max(lon) - min(lon)) AS area_covered
"""

MOVEMENT_FEATURES = f"SELECT trip_id, {_MOVEMENT_COLUMNS} FROM ({TRIP_STEPS}) GROUP BY trip_id HAVING count(*) >= 3"

TEMPORAL_FEATURES = f"SELECT trip_id, {_TEMPORAL_COLUMNS} FROM ({LABELLED_TRIPS}) GROUP BY trip_id"

SPATIAL_FEATURES = f"SELECT trip_id, {_SPATIAL_COLUMNS} FROM ({LABELLED_TRIPS}) GROUP BY trip_id"

TRIP_FEATURES = f"""
SELECT trip_id, mmsi, min(timestamp) AS start_time, max(timestamp) AS end_time,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 3.6e9 AS duration_hours,
       CAST(count(*) AS BIGINT) AS point_count, avg(is_fishing_binary) AS fishing_proportion,
       avg(is_fishing_binary) > 0.5 AS is_fishing,
       {_MOVEMENT_COLUMNS}, {_TEMPORAL_COLUMNS}, {_SPATIAL_COLUMNS}
FROM ({TRIP_STEPS}) GROUP BY trip_id, mmsi HAVING count(*) >= 5
"""

VALIDATE_FEATURES = f"""
SELECT mmsi,
       CASE WHEN list_bool_or(list_transform(v, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'nonfinite'
            WHEN list_bool_or(list_transform(v, lambda x: x < 0)) THEN 'negative' END AS problem,
       NOT coalesce(list_bool_or(list_transform(v, lambda x: x IS NULL OR isnan(x) OR isinf(x))), false) AS ok
FROM (SELECT mmsi, [speed_min, course_changes_per_hour, speed_q25, speed_consistency, speed_std, course_diff_std,
                    area_covered, distance_from_port_q25, distance_from_shore_q25, distance_from_shore_min, lon_range,
                    distance_from_port_min, course_diff_max, course_diff_mean, speed_mean] AS v
      FROM ({SERVING_FEATURES}))
"""

_IMPUTE_BASE = f"""
SELECT m.*, t.* EXCLUDE (trip_id), s.* EXCLUDE (trip_id)
FROM ({MOVEMENT_FEATURES}) m JOIN ({SPATIAL_FEATURES}) s USING (trip_id) JOIN ({TEMPORAL_FEATURES}) t USING (trip_id)
"""


def impute_median_sql(columns: list[str]) -> str:
    """Each column's nulls and NaN replaced by its median over all trips."""
    base = f"SELECT trip_id, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in columns)} FROM ({_IMPUTE_BASE})"
    meds = ", ".join(f"quantile_cont(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, 0.5) AS m_{c}" for c in columns)
    fills = ", ".join(f"coalesce(CASE WHEN isnan(b.{c}) THEN NULL ELSE b.{c} END, m.m_{c}) AS {c}" for c in columns)
    return f"WITH b AS ({base}), m AS (SELECT {meds} FROM b) SELECT b.trip_id, {fills} FROM b, m"
