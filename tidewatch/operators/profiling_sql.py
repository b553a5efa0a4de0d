"""Reference SQL (DuckDB dialect) for the profiling jobs."""

from tidewatch.operators.cleaning_sql import BINARIZE_LABELS, CLEAN_TRACKS
from tidewatch.operators.features_sql import TRIP_FEATURES, TRIP_LABEL_SUMMARY

POSITION_COLUMNS = [
    ("msg_id", False), ("mmsi", False), ("timestamp", False), ("lat", True), ("lon", True), ("speed", True),
    ("course", True), ("distance_from_shore", True), ("distance_from_port", True), ("is_fishing", True), ("received_at", False),
]


def _profile_row(col: str, numeric: bool) -> str:
    if numeric:
        v = f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"
        return (
            f"SELECT '{col}' AS column_name, CAST(count(*) FILTER (WHERE {v} IS NULL) AS BIGINT) AS nulls, "
            f"CAST(count({v}) AS BIGINT) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, min({v}) AS min, max({v}) AS max, "
            f"quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.75) AS q75 FROM positions"
        )
    return (
        f"SELECT '{col}' AS column_name, CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS count, "
        "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, "
        "CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q75 FROM positions"
    )


COLUMN_PROFILE = "\nUNION ALL\n".join(_profile_row(c, n) for c, n in POSITION_COLUMNS)

DATASET_OVERVIEW = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT mmsi) AS BIGINT) AS vessels, min(timestamp) AS first_time,
       max(timestamp) AS last_time, CAST(count(*) FILTER (WHERE is_fishing_binary = 1) AS BIGINT) AS positives,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_fishing_binary = 1) / count(*) END AS positive_share
FROM ({BINARIZE_LABELS})
"""

LABEL_COUNTS = """
WITH d AS (SELECT DISTINCT ON (msg_id) * FROM positions ORDER BY msg_id)
SELECT 'raw' AS kind, is_fishing AS value, CAST(count(*) AS BIGINT) AS count FROM d GROUP BY is_fishing
UNION ALL
SELECT 'binary', CAST(is_fishing > 0 AS DOUBLE), CAST(count(*) AS BIGINT) FROM d WHERE is_fishing >= 0 GROUP BY CAST(is_fishing > 0 AS DOUBLE)
"""

HOURLY_ACTIVITY = f"""
SELECT CAST(hour(timestamp) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS rows, avg(is_fishing_binary) AS fishing_share
FROM ({BINARIZE_LABELS}) GROUP BY hour(timestamp)
"""

HISTOGRAM = f"""
WITH d AS (SELECT speed, CAST(is_fishing > 0 AS INTEGER) AS is_fishing_binary FROM ({CLEAN_TRACKS}) WHERE is_fishing >= 0),
r AS (SELECT min(speed) AS lo, max(speed) AS hi, (max(speed) - min(speed)) / 30 AS w FROM d),
grid AS (SELECT c.c AS is_fishing_binary, b.b AS bin FROM (VALUES (0), (1)) c(c), range(1, 31) b(b)),
counts AS (
  SELECT d.is_fishing_binary, g.bin, count(*) AS n
  FROM d, r, grid g
  WHERE g.is_fishing_binary = d.is_fishing_binary
    AND CASE WHEN r.w > 0 THEN d.speed >= r.lo + (g.bin - 1) * r.w AND (g.bin = 30 OR d.speed < r.lo + g.bin * r.w) ELSE g.bin = 1 AND d.speed IS NOT NULL END
  GROUP BY ALL
)
SELECT g.is_fishing_binary, CAST(g.bin AS INTEGER) AS bin, r.lo + (g.bin - 1) * r.w AS lo,
       CASE WHEN g.bin = 30 THEN r.hi ELSE r.lo + g.bin * r.w END AS hi, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g CROSS JOIN r LEFT JOIN counts c ON c.is_fishing_binary = g.is_fishing_binary AND c.bin = g.bin
"""

EXAMPLE_TRIPS = f"""
SELECT band, min(trip_id) AS trip_id FROM (
  SELECT trip_id, CASE WHEN fishing_proportion > 0.8 THEN 'fishing'
                       WHEN fishing_proportion > 0.4 AND fishing_proportion < 0.6 THEN 'mixed'
                       WHEN fishing_proportion < 0.2 THEN 'transit' END AS band
  FROM ({TRIP_LABEL_SUMMARY})
) WHERE band IS NOT NULL GROUP BY band
"""

SAMPLE_ROWS = f"""
SELECT msg_id, mmsi, speed FROM ({CLEAN_TRACKS})
ORDER BY CAST(concat('0x', substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8)) AS BIGINT), msg_id LIMIT 1000
"""

ROW_SPLIT = f"""
SELECT msg_id, CASE WHEN CAST(concat('0x', substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8)) AS BIGINT) < 0.2 * 4294967296
                    THEN 'test' ELSE 'train' END AS split
FROM ({BINARIZE_LABELS})
"""

VESSEL_SPLIT = f"""
WITH v AS (SELECT DISTINCT mmsi FROM ({BINARIZE_LABELS})),
h AS (SELECT mmsi, row_number() OVER (ORDER BY CAST(concat('0x', substr(md5('42:' || mmsi), 1, 8)) AS BIGINT), mmsi) AS rk,
             count(*) OVER () AS n FROM v)
SELECT mmsi, CASE WHEN rk <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM h
"""

DAILY_VESSEL_COUNTS = f"""
SELECT CAST(timestamp AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT mmsi) AS BIGINT) AS vessels
FROM ({CLEAN_TRACKS}) GROUP BY CAST(timestamp AS DATE)
"""


def target_correlations_sql(features: list[str]) -> str:
    def r(f: str) -> str:
        both = f"{f} IS NOT NULL AND fishing_proportion IS NOT NULL"
        x, y = f"CASE WHEN {both} THEN CAST({f} AS DOUBLE) END", f"CASE WHEN {both} THEN fishing_proportion END"
        return (f"SELECT '{f}' AS feature, CASE WHEN count({x}) >= 2 AND stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 "
                f"THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END AS r FROM t")
    body = " UNION ALL ".join(r(f) for f in features)
    return f"""
WITH t AS ({TRIP_FEATURES}), c AS ({body})
SELECT feature, r,
       CAST(CASE WHEN r IS NOT NULL THEN row_number() OVER (ORDER BY r DESC NULLS LAST, feature) END AS INTEGER) AS rank_desc,
       CAST(CASE WHEN r IS NOT NULL THEN row_number() OVER (ORDER BY r ASC NULLS LAST, feature) END AS INTEGER) AS rank_asc
FROM c
"""
