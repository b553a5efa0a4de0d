"""Reference SQL (DuckDB dialect) for zone loading and the spatial joins.

The containment test is written independently of the grid join: every
point is tested against every edge of each part whose bounding box holds
it, by the same ray-casting and on-edge rules.
"""

from tidewatch.operators.cleaning_sql import CLEAN_TRACKS

LOAD_ZONES = """
WITH marine AS (
  SELECT DISTINCT WDPAID FROM zone_attributes WHERE TRY_CAST(trim(MARINE) AS DOUBLE) > 0
),
conv AS (
  SELECT z.* REPLACE (
    CASE WHEN crs = 'EPSG:3857' THEN
      list_transform(geometry, lambda p: list_transform(p, lambda r: list_transform(r, lambda v:
        {'x': degrees(v.x / 6378137.0), 'y': degrees(2.0 * atan(exp(v.y / 6378137.0)) - pi() / 2)})))
    ELSE geometry END AS geometry)
  FROM zones z WHERE WDPAID IN (SELECT WDPAID FROM marine)
)
SELECT WDPAID, PA_DEF, NO_TAKE, NAME, DESIG, DESIG_TYPE, IUCN_CAT, GIS_AREA, ACTIVITE_REG, REGULATI_1, geometry,
       list_min(list_transform(flatten(flatten(geometry)), lambda v: v.x)) AS min_x,
       list_max(list_transform(flatten(flatten(geometry)), lambda v: v.x)) AS max_x,
       list_min(list_transform(flatten(flatten(geometry)), lambda v: v.y)) AS min_y,
       list_max(list_transform(flatten(flatten(geometry)), lambda v: v.y)) AS max_y
FROM conv
"""

# The zone table as the zone loader returns it.
ZONE_TABLE = f"""
SELECT WDPAID, PA_DEF, NO_TAKE, NAME, ACTIVITE_REG, REGULATI_1, geometry, min_x, max_x, min_y, max_y FROM ({LOAD_ZONES})
"""

# (zid, part) rows and their edges.
ZONE_EDGES = f"""
WITH zl AS (SELECT row_number() OVER () AS zid, * FROM ({LOAD_ZONES})),
parts AS (
  SELECT zid, pidx, part,
         list_min(list_transform(flatten(part), lambda v: v.x)) AS pminx,
         list_max(list_transform(flatten(part), lambda v: v.x)) AS pmaxx,
         list_min(list_transform(flatten(part), lambda v: v.y)) AS pminy,
         list_max(list_transform(flatten(part), lambda v: v.y)) AS pmaxy
  FROM (SELECT zid, unnest(geometry) AS part, generate_subscripts(geometry, 1) AS pidx FROM zl)
),
rings AS (SELECT zid, pidx, pminx, pmaxx, pminy, pmaxy, unnest(part) AS ring FROM parts),
closed AS (
  SELECT * REPLACE (CASE WHEN len(ring) > 0 AND ring[1] <> ring[len(ring)] THEN list_append(ring, ring[1]) ELSE ring END AS ring)
  FROM rings
)
SELECT zid, pidx, pminx, pmaxx, pminy, pmaxy,
       ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
FROM closed, LATERAL (SELECT unnest(range(1, len(closed.ring))) AS i)
WHERE len(ring) >= 2
"""


def containment(points_sql: str) -> str:
    """Distinct (msg_id, zid) with the point strictly inside a part of zone row zid."""
    return f"""
SELECT DISTINCT msg_id, zid FROM (
  SELECT p.msg_id, e.zid, e.pidx,
         count(*) FILTER (WHERE ((e.y1 > p.lat) <> (e.y2 > p.lat))
                            AND p.lon < (e.x2 - e.x1) * (p.lat - e.y1) / (e.y2 - e.y1) + e.x1) AS crossings,
         bool_or(p.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND p.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
                 AND (e.x2 - e.x1) * (p.lat - e.y1) - (e.y2 - e.y1) * (p.lon - e.x1) = 0) AS on_edge
  FROM ({points_sql}) p JOIN ({ZONE_EDGES}) e
    ON p.lon BETWEEN e.pminx AND e.pmaxx AND p.lat BETWEEN e.pminy AND e.pmaxy
  GROUP BY p.msg_id, e.zid, e.pidx
) WHERE crossings % 2 = 1 AND NOT on_edge
"""


ZONES_WITH_ID = f"SELECT row_number() OVER () AS zid, * FROM ({LOAD_ZONES})"

ZONE_JOIN = f"""
WITH c AS ({CLEAN_TRACKS}),
hits AS ({containment(CLEAN_TRACKS)}),
z AS ({ZONES_WITH_ID})
SELECT c.msg_id, c.mmsi, z.WDPAID, z.PA_DEF, z.NO_TAKE
FROM c LEFT JOIN hits h ON c.msg_id = h.msg_id LEFT JOIN z ON h.zid = z.zid
"""

IN_ZONE = f"""
WITH c AS ({CLEAN_TRACKS}), hits AS ({containment(CLEAN_TRACKS)})
SELECT c.msg_id, EXISTS (SELECT 1 FROM hits h WHERE h.msg_id = c.msg_id) AS in_zone FROM c
"""

_FIRST_ZONE = f"""
WITH c AS ({CLEAN_TRACKS}), hits AS ({containment(CLEAN_TRACKS)}), z AS ({ZONES_WITH_ID}),
ranked AS (
  SELECT h.msg_id, z.*, row_number() OVER (PARTITION BY h.msg_id ORDER BY z.WDPAID, z.NAME NULLS LAST) AS rk
  FROM hits h JOIN z ON h.zid = z.zid
)
"""

POINT_ZONE_ATTRIBUTES = _FIRST_ZONE + """
SELECT c.msg_id, r.WDPAID, r.NAME, r.DESIG, r.DESIG_TYPE, r.IUCN_CAT, r.NO_TAKE, r.GIS_AREA
FROM c LEFT JOIN ranked r ON c.msg_id = r.msg_id AND r.rk = 1
"""

PROHIBITED_ACTIVITIES = _FIRST_ZONE + """
, texts AS (
  SELECT msg_id, CASE WHEN trim(ACTIVITE_REG) <> '' THEN ACTIVITE_REG
                      WHEN trim(REGULATI_1) <> '' THEN REGULATI_1 END AS txt
  FROM ranked WHERE rk = 1
)
SELECT c.msg_id,
       CASE WHEN t.txt IS NOT NULL THEN
         list_filter(list_transform(string_split(t.txt, ';'), lambda s: trim(s)), lambda s: s <> '') END AS activities
FROM c LEFT JOIN texts t ON c.msg_id = t.msg_id
"""

NEAREST_ZONE_DISTANCE = f"""
WITH c AS ({CLEAN_TRACKS}), hits AS ({containment(CLEAN_TRACKS)}),
e AS (SELECT DISTINCT x1, y1, x2, y2 FROM ({ZONE_EDGES})),
d AS (
  SELECT c.msg_id, min(
    CASE WHEN c.lon BETWEEN least(x1, x2) AND greatest(x1, x2) AND c.lat BETWEEN least(y1, y2) AND greatest(y1, y2)
              AND (x2 - x1) * (c.lat - y1) - (y2 - y1) * (c.lon - x1) = 0 THEN 0.0
         ELSE sqrt(power(c.lon - (x1 + t * (x2 - x1)), 2) + power(c.lat - (y1 + t * (y2 - y1)), 2)) END) AS dist
  FROM c, (SELECT *, 0.0 AS t0 FROM e) e2,
       LATERAL (SELECT CASE WHEN (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) > 0
                            THEN greatest(0.0, least(1.0, ((c.lon - x1) * (x2 - x1) + (c.lat - y1) * (y2 - y1))
                                                        / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))))
                            ELSE 0.0 END AS t)
  GROUP BY c.msg_id
)
SELECT c.msg_id, CASE WHEN EXISTS (SELECT 1 FROM hits h WHERE h.msg_id = c.msg_id) THEN 0.0 ELSE d.dist END AS distance_deg
FROM c LEFT JOIN d ON c.msg_id = d.msg_id
"""


def violations_sql(fishing_points_sql: str) -> str:
    """Violations over points given as (msg_id, mmsi, timestamp, lon, lat) rows that are fishing."""
    return f"""
WITH fp AS ({fishing_points_sql}), hits AS ({containment(fishing_points_sql)}), z AS ({ZONES_WITH_ID}),
g AS (
  SELECT fp.mmsi, z.WDPAID, min(z.PA_DEF) AS mpa_name, min(fp.timestamp) AS entry_time, max(fp.timestamp) AS exit_time,
         CAST(count(DISTINCT fp.msg_id) AS BIGINT) AS fishing_points, bool_or(coalesce(z.NO_TAKE = 'All', false)) AS no_take
  FROM fp JOIN hits h ON fp.msg_id = h.msg_id JOIN z ON h.zid = z.zid
  GROUP BY fp.mmsi, z.WDPAID HAVING count(DISTINCT fp.msg_id) >= 3
)
SELECT mmsi, CAST(WDPAID AS VARCHAR) AS mpa_id, mpa_name, entry_time, exit_time, fishing_points,
       (epoch_us(exit_time) - epoch_us(entry_time)) / 60000000.0 AS duration_minutes,
       CASE WHEN no_take AND fishing_points >= 10 THEN 'high' WHEN no_take AND fishing_points >= 5 THEN 'medium'
            WHEN fishing_points >= 10 THEN 'medium' ELSE 'low' END AS severity
FROM g
"""


LABELLED_FISHING_POINTS = f"SELECT * FROM ({CLEAN_TRACKS}) WHERE is_fishing > 0"

LABEL_ZONE_VIOLATIONS = violations_sql(LABELLED_FISHING_POINTS)

ZONE_RISK = f"""
WITH j AS ({ZONE_JOIN}), c AS ({CLEAN_TRACKS}),
jf AS (SELECT j.*, c.is_fishing > 0 AS fishing FROM j JOIN c USING (msg_id)),
a AS (
  SELECT mmsi, CAST(count(*) FILTER (WHERE fishing) AS BIGINT) AS f,
         CAST(count(*) FILTER (WHERE fishing AND WDPAID IS NOT NULL) AS BIGINT) AS z,
         CAST(count(*) FILTER (WHERE fishing AND WDPAID IS NOT NULL AND NO_TAKE = 'All') AS BIGINT) AS t
  FROM jf GROUP BY mmsi
)
SELECT mmsi, f, z, t, CASE WHEN f = 0 THEN 0.0 ELSE least(1.0, z / f + 0.3 * t / f) END AS zone_risk FROM a
"""

DAILY_ZONE_FISHING = f"""
WITH j AS ({ZONE_JOIN}), c AS ({CLEAN_TRACKS})
SELECT j.WDPAID, CAST(c.timestamp AS DATE) AS day, CAST(count(*) AS BIGINT) AS fishing_points,
       CAST(count(DISTINCT j.mmsi) AS BIGINT) AS vessels
FROM j JOIN c USING (msg_id)
WHERE j.WDPAID IS NOT NULL AND c.is_fishing > 0
GROUP BY j.WDPAID, CAST(c.timestamp AS DATE)
"""

ZONE_VISITS = f"""
WITH c AS ({CLEAN_TRACKS}), hits AS ({containment(CLEAN_TRACKS)}), z AS ({ZONES_WITH_ID}),
n AS (
  SELECT msg_id, mmsi, timestamp, is_fishing, row_number() OVER w AS place,
         coalesce(timestamp - lag(timestamp) OVER w > INTERVAL 4 HOUR, true) AS silence
  FROM c WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp, msg_id)
),
inside AS (SELECT DISTINCT n.*, z.WDPAID FROM n JOIN hits h ON n.msg_id = h.msg_id JOIN z ON h.zid = z.zid),
entries AS (
  SELECT *, silence OR coalesce(place - lag(place) OVER v > 1, true) AS enters
  FROM inside WINDOW v AS (PARTITION BY mmsi, WDPAID ORDER BY place)
),
numbered AS (SELECT *, sum(enters::INT) OVER (PARTITION BY mmsi, WDPAID ORDER BY place) AS visit_no FROM entries)
SELECT mmsi, CAST(WDPAID AS VARCHAR) AS mpa_id, CAST(visit_no AS INTEGER) AS visit_no,
       min(timestamp) AS entry_time, max(timestamp) AS exit_time,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 60000000.0 AS duration_minutes,
       CAST(count(*) AS BIGINT) AS point_count, CAST(count(*) FILTER (WHERE is_fishing > 0) AS BIGINT) AS fishing_points
FROM numbered GROUP BY mmsi, WDPAID, visit_no
"""
