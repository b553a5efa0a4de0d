"""Point-in-polygon and nearest-zone joins between reports and zones.

Spark has no spatial predicate, so both joins are equi-joins on grid cells
followed by exact geometry in built-in expressions:

* **Containment** cuts each polygon part into latitude bands, and each band into
  stretches that edges touch and stretches that none does. The latter are wholly
  inside or outside, so a point there needs no edge test. In the former, an
  eastward ray is tested against the edges of that stretch alone, and what lies
  beyond it is known. An odd number of crossings is inside (holes flip it back),
  and edges are outside.
* **Nearest distance** searches a pyramid of coarser grids: the first level
  whose 3x3 neighbourhood around the point's cell holds an edge bounds the
  distance, and only edges within that bound are measured exactly.

Zones are never collected or broadcast by size assumption; adaptive
execution may broadcast the edge table when it measures it small. ``salt``
spreads a hot grid cell (a busy fishing ground) over several tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ZONE_KEY = "zone_key"
DEFAULT_CELL_DEG = 1.0
DEFAULT_BAND_DEG = 0.5
#: Bands for joins with many points: the thinner a band, the fewer edges a point in it is tested against.
JOIN_BAND_DEG = 0.1
#: Stretches reach this far beyond their edges, against rounding.
MARGIN_DEG = 1e-9
NEAREST_BASE_DEG = 0.25
NEAREST_LEVELS = 12


def with_zone_key(zones: DataFrame) -> DataFrame:
    """Give each zone row a key over all its columns; only rows that are wholly equal share one."""
    if ZONE_KEY in zones.columns:
        return zones
    return zones.withColumn(ZONE_KEY, F.xxhash64(*zones.columns))


def zone_edges(zones: DataFrame) -> DataFrame:
    """One row per ring edge (x1, y1) -> (x2, y2); zone rows with the same key count once."""
    parts = with_zone_key(zones).select(ZONE_KEY, "geometry").dropDuplicates([ZONE_KEY]).select(ZONE_KEY, F.posexplode("geometry").alias("part_idx", "part"))
    rings = parts.select(ZONE_KEY, "part_idx", F.explode("part").alias("ring"))
    ring = F.col("ring")
    closed = F.when(
        (F.size(ring) > 0) & (F.element_at(ring, 1) != F.element_at(ring, -1)), F.concat(ring, F.array(F.element_at(ring, 1)))
    ).otherwise(ring)
    rings = rings.withColumn("ring", closed).filter(F.size("ring") >= 2)
    pairs = F.transform(
        F.sequence(F.lit(1), F.size("ring") - 1),
        lambda i: F.struct(
            F.element_at("ring", i)["x"].alias("x1"),
            F.element_at("ring", i)["y"].alias("y1"),
            F.element_at("ring", i + 1)["x"].alias("x2"),
            F.element_at("ring", i + 1)["y"].alias("y2"),
        ),
    )
    edges = rings.select(ZONE_KEY, "part_idx", F.explode(pairs).alias("e"))
    return edges.select(ZONE_KEY, "part_idx", "e.x1", "e.y1", "e.x2", "e.y2")


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def zone_index(zones: DataFrame, cell_deg: float = DEFAULT_CELL_DEG, band_deg: float = DEFAULT_BAND_DEG) -> DataFrame:
    """What decides in each (``cx``, ``band``) whether a point is inside a polygon part.

    A row holds for points from ``west`` up to ``east``. Without an edge
    (``x1`` is null), they are all inside. Else the row is one of the edges that
    an eastward ray can cross before ``east``, and ``beyond`` says whether the
    part goes on there.
    """
    size = F.lit(float(band_deg))
    bands = F.sequence(_cell(F.least("y1", "y2"), band_deg), _cell(F.greatest("y1", "y2"), band_deg))
    edges = zone_edges(zones).withColumn("band", F.explode(bands))

    def x_at(y: Column) -> Column:
        within = F.greatest(F.col("band") * size, F.least((F.col("band") + 1) * size, y))
        return F.col("x1") + (within - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))

    level = F.col("y1") == F.col("y2")
    ends = [F.when(level, F.col(x)).otherwise(x_at(F.col(y))) for x, y in (("x1", "y1"), ("x2", "y2"))]
    edges = edges.withColumn("_from", F.least(*ends) - MARGIN_DEG).withColumn("_to", F.greatest(*ends) + MARGIN_DEG)

    # Edges whose ranges overlap form a stretch; ranges are taken from west to east.
    part = Window.partitionBy(ZONE_KEY, "part_idx", "band")
    from_west = part.orderBy("_from", "_to")
    apart = F.col("_from") > F.max("_to").over(from_west.rowsBetween(Window.unboundedPreceding, -1))
    edges = edges.withColumn("_new", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("_stretch", F.sum("_new").over(from_west.rowsBetween(Window.unboundedPreceding, 0)))
    # No edge touches the room between two stretches, so one height tells for the whole band.
    middle = (F.col("band") + 0.5) * size
    crossed = ((F.col("y1") > middle) != (F.col("y2") > middle)).cast("int")
    further = F.sum(crossed).over(part.orderBy(F.desc("_stretch")).rangeBetween(Window.unboundedPreceding, -1))
    stretch = Window.partitionBy(ZONE_KEY, "part_idx", "band", "_stretch")
    edges = edges.withColumn("beyond", F.coalesce(further, F.lit(0)) % 2 == 1)
    edges = edges.withColumn("west", F.min("_from").over(stretch)).withColumn("east", F.max("_to").over(stretch))

    keys = [ZONE_KEY, "part_idx", "band"]
    places = edges.groupBy(*keys, "_stretch", "beyond").agg(F.min("_from").alias("_west"), F.max("_to").alias("west"))
    rooms = places.withColumn("east", F.lead("_west").over(Window.partitionBy(*keys).orderBy("_stretch"))).where("beyond")
    no_edge = [F.lit(None).cast("double").alias(c) for c in ("x1", "y1", "x2", "y2")]
    clear = rooms.select(*keys, "west", "east", "beyond", *no_edge, F.col("east").alias("_to"))
    placed = edges.select(*keys, "west", "east", "beyond", "x1", "y1", "x2", "y2", "_to").unionByName(clear)
    return placed.withColumn("cx", F.explode(F.sequence(_cell(F.col("west"), cell_deg), _cell(F.col("_to"), cell_deg)))).drop("_to")


def in_cell(x: Column, y: Column, cell_deg: float = DEFAULT_CELL_DEG, band_deg: float = DEFAULT_BAND_DEG) -> tuple[Column, Column]:
    """``cx`` and ``band`` of a point."""
    return _cell(x, cell_deg).alias("cx"), _cell(y, band_deg).alias("band")


def crossing_and_on_edge(px: Column, py: Column, edge: Column | None = None) -> tuple[Column, Column]:
    """Whether an eastward ray from a point crosses an edge, and whether the point lies on it.

    The edge's ends are the columns ``x1``, ``y1``, ``x2`` and ``y2``, or fields of ``edge``.
    """
    x1, y1, x2, y2 = (F.col(c) if edge is None else edge[c] for c in ("x1", "y1", "x2", "y2"))
    crosses = ((y1 > py) != (y2 > py)) & (px < (x2 - x1) * (py - y1) / (y2 - y1) + x1)
    on_edge = (
        px.between(F.least(x1, x2), F.greatest(x1, x2))
        & py.between(F.least(y1, y2), F.greatest(y1, y2))
        & ((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0)
    )
    return crosses, on_edge


def containing_zones(
    points: DataFrame,
    zones: DataFrame,
    point_key: str = "msg_id",
    x: str = "lon",
    y: str = "lat",
    cell_deg: float = DEFAULT_CELL_DEG,
    band_deg: float = JOIN_BAND_DEG,
    salt: int = 1,
) -> DataFrame:
    """Distinct (point_key, zone_key) pairs where the point is strictly inside a part of the zone row."""
    index = zone_index(zones, cell_deg, band_deg)
    pts = points.select(
        F.col(point_key).alias("_pk"), F.col(x).alias("_px"), F.col(y).alias("_py")
    ).filter(F.col("_px").isNotNull() & F.col("_py").isNotNull())
    pts = pts.select("*", *in_cell(F.col("_px"), F.col("_py"), cell_deg, band_deg))
    keys = ["cx", "band"]
    if salt > 1:
        pts = pts.withColumn("_salt", F.pmod(F.xxhash64("_pk"), F.lit(salt)))
        index = index.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
        keys.append("_salt")
    near = pts.join(index, keys).filter((F.col("_px") >= F.col("west")) & (F.col("_px") < F.col("east")))
    crosses, on_edge = crossing_and_on_edge(F.col("_px"), F.col("_py"))
    found = near.groupBy("_pk", ZONE_KEY, "part_idx").agg(
        (F.count_if(crosses) + F.max(F.col("beyond").cast("int"))).alias("_crossings"), F.coalesce(F.bool_or(on_edge), F.lit(False)).alias("_on_edge")
    )
    inside = found.filter((F.col("_crossings") % 2 == 1) & ~F.col("_on_edge"))
    return inside.select(F.col("_pk").alias(point_key), ZONE_KEY).distinct()


ZONE_JOIN_COLUMNS = ("WDPAID", "PA_DEF", "NO_TAKE")


def zone_join(
    points: DataFrame,
    zones: DataFrame,
    zone_columns: tuple[str, ...] = ZONE_JOIN_COLUMNS,
    point_key: str = "msg_id",
    **grid,
) -> DataFrame:
    """Every point with each zone row that strictly contains it; unmatched points keep nulls.

    A point in two zone rows gives two rows, also when both share a WDPAID.
    """
    z = with_zone_key(zones)
    hits = containing_zones(points, z, point_key=point_key, **grid)
    attrs = z.select(ZONE_KEY, *zone_columns)
    matched = hits.join(attrs, ZONE_KEY).drop(ZONE_KEY)
    return points.join(matched, point_key, "left")


def in_zone(points: DataFrame, zones: DataFrame, point_key: str = "msg_id", **grid) -> DataFrame:
    """Each point with ``in_zone``: whether any zone strictly contains it."""
    hits = containing_zones(points, zones, point_key=point_key, **grid).select(point_key).distinct().withColumn("_hit", F.lit(True))
    return points.join(hits, point_key, "left").withColumn("in_zone", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


ATTRIBUTE_COLUMNS = ("WDPAID", "NAME", "DESIG", "DESIG_TYPE", "IUCN_CAT", "NO_TAKE", "GIS_AREA")


def first_containing_zone(points: DataFrame, zones: DataFrame, columns: tuple[str, ...], point_key: str = "msg_id", **grid) -> DataFrame:
    """Per point, the columns of the containing zone row with the lowest WDPAID (then NAME)."""
    z = with_zone_key(zones)
    hits = containing_zones(points, z, point_key=point_key, **grid)
    cols = [c for c in dict.fromkeys(("WDPAID", "NAME", *columns))]
    rows = hits.join(z.select(ZONE_KEY, *cols), ZONE_KEY)
    rank = F.struct(F.col("WDPAID"), F.col("NAME").isNull(), F.col("NAME"), F.col(ZONE_KEY))
    best = rows.groupBy(point_key).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_z"))
    best = best.select(point_key, *[F.col("_z")[c].alias(c) for c in columns])
    return points.join(best, point_key, "left")


def point_zone_attributes(points: DataFrame, zones: DataFrame, point_key: str = "msg_id", **grid) -> DataFrame:
    """Descriptive attributes of the zone containing each point (null outside all zones)."""
    return first_containing_zone(points, zones, ATTRIBUTE_COLUMNS, point_key=point_key, **grid)


def activity_list(primary: Column, fallback: Column) -> Column:
    """Regulated activities: the primary text unless blank, else the fallback, split on ';'."""
    text = F.when(F.trim(primary) != "", primary).otherwise(F.when(F.trim(fallback) != "", fallback))
    items = F.transform(F.split(text, ";"), lambda s: F.trim(s))
    return F.when(text.isNotNull(), F.filter(items, lambda s: s != ""))


def prohibited_activities(points: DataFrame, zones: DataFrame, point_key: str = "msg_id", **grid) -> DataFrame:
    """Activities regulated in the zone each point lies in (null outside zones or without text)."""
    picked = first_containing_zone(points, zones, ("ACTIVITE_REG", "REGULATI_1"), point_key=point_key, **grid)
    return picked.withColumn("activities", activity_list(F.col("ACTIVITE_REG"), F.col("REGULATI_1"))).drop(
        "ACTIVITE_REG", "REGULATI_1"
    )


def _segment_distance(px: Column, py: Column) -> Column:
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    dx, dy = x2 - x1, y2 - y1
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - x1) * dx + (py - y1) * dy) / len2))).otherwise(F.lit(0.0))
    cx, cy = x1 + t * dx, y1 + t * dy
    return F.sqrt((px - cx) * (px - cx) + (py - cy) * (py - cy))


def _within_reach(cell_edges: DataFrame, cell_deg: float) -> DataFrame:
    """Each cell's distinct edges without those that are nearest to no point of the cell.

    No point of a cell is farther from its nearest edge than the cell's
    farthest corner is from any one vertex. So an edge whose bounding box is
    farther from the cell than the least such distance can go.
    """
    size = F.lit(cell_deg)
    west, south = F.col("bcx") * size, F.col("bcy") * size
    farthest = lambda v, low: F.greatest(F.abs(v - low), F.abs(v - low - size))
    apart = lambda a, b, low: F.greatest(F.lit(0.0), F.least(a, b) - low - size, low - F.greatest(a, b))
    reach = F.min(F.hypot(farthest(F.col("x1"), west), farthest(F.col("y1"), south))).over(Window.partitionBy("bcx", "bcy"))
    away = F.hypot(apart(F.col("x1"), F.col("x2"), west), apart(F.col("y1"), F.col("y2"), south))
    near = cell_edges.withColumn("_reach", reach).filter(away <= F.col("_reach") + 1e-9)
    return near.drop("_reach").distinct()


def nearest_zone_distance(
    points: DataFrame,
    zones: DataFrame,
    point_key: str = "msg_id",
    x: str = "lon",
    y: str = "lat",
    base_deg: float = NEAREST_BASE_DEG,
    levels: int = NEAREST_LEVELS,
    **grid,
) -> DataFrame:
    """Least planar distance in degrees from each point to any zone; 0 inside or on an edge.

    Per occupied grid cell (a bounded set, independent of the number of
    reports), the first pyramid level whose 3x3 neighbourhood holds an edge
    bounds the distance by two cell diagonals, which makes a 7x7 neighbourhood
    at that level enough. Of its edges, only those that can be nearest to some
    point of the cell are then measured exactly per point.
    """
    edges = zone_edges(zones).select(ZONE_KEY, "x1", "y1", "x2", "y2")
    level_col = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")
    size = F.lit(base_deg) * F.pow(F.lit(2.0), F.col("level"))
    # Long edges are cut into pieces no longer than a base cell so that each
    # piece covers at most 2x2 cells at any level; every row keeps its
    # original edge, which is what gets measured.
    pieces = F.greatest(F.lit(1), F.ceil(F.greatest(F.abs(F.col("x2") - F.col("x1")), F.abs(F.col("y2") - F.col("y1"))) / F.lit(base_deg)))
    e = edges.withColumn("_k", F.explode(F.sequence(F.lit(0), pieces.cast("int") - 1))).withColumn("_n", pieces)
    t0, t1 = F.col("_k") / F.col("_n"), (F.col("_k") + 1) / F.col("_n")
    ax, bx = F.col("x1") + t0 * (F.col("x2") - F.col("x1")), F.col("x1") + t1 * (F.col("x2") - F.col("x1"))
    ay, by = F.col("y1") + t0 * (F.col("y2") - F.col("y1")), F.col("y1") + t1 * (F.col("y2") - F.col("y1"))
    e = e.select("*", F.least(ax, bx).alias("_lx"), F.greatest(ax, bx).alias("_hx"), F.least(ay, by).alias("_ly"), F.greatest(ay, by).alias("_hy"))
    e = e.select("*", level_col).withColumn("_s", size)
    e = e.withColumn("ecx", F.explode(F.sequence(F.floor(F.col("_lx") / F.col("_s")), F.floor(F.col("_hx") / F.col("_s"))))).withColumn(
        "ecy", F.explode(F.sequence(F.floor(F.col("_ly") / F.col("_s")), F.floor(F.col("_hy") / F.col("_s"))))
    )
    e = e.select("level", F.col("ecx").cast("long").alias("ecx"), F.col("ecy").cast("long").alias("ecy"), ZONE_KEY, "x1", "y1", "x2", "y2")
    # Cells holding a vertex, per level: a vertex in the 3x3 neighbourhood of
    # a point's cell is within two cell diagonals of the point.
    occupied = (
        edges.select("x1", "y1", level_col)
        .withColumn("_s", size)
        .select("level", F.floor(F.col("x1") / F.col("_s")).cast("long").alias("ecx"), F.floor(F.col("y1") / F.col("_s")).cast("long").alias("ecy"))
        .distinct()
    )

    pts = points.select(F.col(point_key).alias("_pk"), F.col(x).alias("_px"), F.col(y).alias("_py"))
    pts = pts.withColumn("bcx", F.floor(F.col("_px") / F.lit(base_deg)).cast("long")).withColumn(
        "bcy", F.floor(F.col("_py") / F.lit(base_deg)).cast("long")
    )
    base_cells = pts.select("bcx", "bcy").distinct()
    offsets3 = F.explode(F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
    probe = (
        base_cells.select("bcx", "bcy", level_col)
        .withColumn("ccx", F.floor(F.col("bcx") / F.pow(F.lit(2.0), F.col("level"))).cast("long"))
        .withColumn("ccy", F.floor(F.col("bcy") / F.pow(F.lit(2.0), F.col("level"))).cast("long"))
        .select("*", offsets3.alias("o"))
        .select("bcx", "bcy", "level", "ccx", "ccy", (F.col("ccx") + F.col("o.dx")).alias("ecx"), (F.col("ccy") + F.col("o.dy")).alias("ecy"))
    )
    found = probe.join(occupied, ["level", "ecx", "ecy"], "left_semi").groupBy("bcx", "bcy").agg(F.min("level").alias("level"))
    offsets7 = F.explode(F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i in range(-3, 4) for j in range(-3, 4)]))
    search = (
        found.withColumn("ccx", F.floor(F.col("bcx") / F.pow(F.lit(2.0), F.col("level"))).cast("long"))
        .withColumn("ccy", F.floor(F.col("bcy") / F.pow(F.lit(2.0), F.col("level"))).cast("long"))
        .select("*", offsets7.alias("o"))
        .select("bcx", "bcy", "level", (F.col("ccx") + F.col("o.dx")).alias("ecx"), (F.col("ccy") + F.col("o.dy")).alias("ecy"))
    )
    cell_edges = _within_reach(search.join(e, ["level", "ecx", "ecy"]).select("bcx", "bcy", "x1", "y1", "x2", "y2"), base_deg)
    _, on_edge = crossing_and_on_edge(F.col("_px"), F.col("_py"))
    measured = F.when(on_edge, F.lit(0.0)).otherwise(_segment_distance(F.col("_px"), F.col("_py")))
    dist = pts.join(cell_edges, ["bcx", "bcy"]).groupBy("_pk").agg(F.min(measured).alias("_edge_dist"))
    inside = containing_zones(points, zones, point_key=point_key, x=x, y=y, **grid).select(
        F.col(point_key).alias("_pk")
    ).distinct().withColumn("_inside", F.lit(True))
    out = (
        pts.select("_pk")
        .join(dist, "_pk", "left")
        .join(inside, "_pk", "left")
        .select(
            F.col("_pk").alias(point_key),
            F.when(F.col("_inside"), F.lit(0.0)).otherwise(F.col("_edge_dist")).alias("distance_deg"),
        )
    )
    return points.join(out, point_key, "left")
