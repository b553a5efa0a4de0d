"""Points in polygons against testing every edge, and zone rows that are alike.

The polygons are made up for the test.
"""

from __future__ import annotations

import inspect
import math
import random

import pytest
from pyspark.sql import functions as F

from tidewatch.operators import spatial
from tidewatch.plans import fleet

ZONES = "WDPAID long, NO_TAKE string, PA_DEF string, source_file string, geometry array<array<array<struct<x:double,y:double>>>>"


def _star(rng, x, y, size, corners):
    """A closed ring around a point, with corners at uneven distances; some on round coordinates."""
    ring = []
    for k in range(corners):
        r, turn = size * rng.uniform(0.3, 1), 2 * math.pi * k / corners
        ring.append((round(x + r * math.cos(turn), rng.choice([0, 1, 6])), round(y + r * math.sin(turn), rng.choice([0, 1, 6]))))
    return [*ring, ring[0]]


def _strictly_inside(x, y, part):
    inside = False
    for ring in part:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:], strict=False):
            if min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2) and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
                return False
            inside ^= (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1
    return inside


@pytest.mark.parametrize("grid", [{}, {"cell_deg": 0.3, "band_deg": 0.2}, {"cell_deg": 7.0, "band_deg": 5.0, "salt": 3}])
def test_points_are_inside_as_if_every_edge_were_tested(spark, grid):
    rng = random.Random(11)
    box = lambda a, b: [(a, a), (b, a), (b, b), (a, b), (a, a)]
    parts = [[box(-3.0, 3.0), box(-2.0, 2.0), box(-1.0, 1.0)], [box(0.5, 0.75)], [[(0.0, 0.0), (4.0, 0.0), (0.0, 4.0), (0.0, 0.0)]]]
    parts += [[_star(rng, rng.uniform(-5, 5), rng.uniform(-5, 5), size, corners)] for size, corners in ((6, 40), (0.4, 9), (3, 5), (9, 300))]
    zones = [(i, None, None, "f", [p]) for i, p in enumerate(parts)] + [(99, None, None, "f", parts[:2] + parts[3:4])]
    points = [(rng.choice([-1, 1]) * rng.choice([rng.uniform(0, 6), rng.randrange(6) / 2]), rng.choice([rng.uniform(-6, 6), rng.randrange(-12, 12) / 2])) for _ in range(1500)]
    expected = {(k, i) for k, (x, y) in enumerate(points) for i, *_, of_zone in zones if any(_strictly_inside(x, y, p) for p in of_zone)}
    keyed = spatial.with_zone_key(spark.createDataFrame(zones, ZONES))
    table = spark.createDataFrame([(k, x, y) for k, (x, y) in enumerate(points)], "msg_id long, lon double, lat double")
    hits = spatial.containing_zones(table, keyed, **grid).join(keyed, spatial.ZONE_KEY)
    found = [(r.msg_id, r.WDPAID) for r in hits.collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_cells_inside_a_zone_hold_no_edges(spark):
    zone = spark.createDataFrame([(1, None, None, "f", [[[(0.0, 0.0), (20.0, 0.0), (20.0, 20.0), (0.0, 20.0), (0.0, 0.0)]]])], ZONES)
    index = spatial.zone_index(zone).where("cx between 1 and 18 and band between 1 and 38")
    assert index.count() == 18 * 38 and index.where(F.col("x1").isNotNull()).isEmpty()


def test_rows_that_differ_in_one_attribute_are_zones_of_their_own(spark):
    shape = [[[(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (0.0, 0.0)]]]
    rows = [(1, "All", "1", "f", shape), (1, "None", "1", "f", shape), (2, "All", "1", "f", shape), (2, "All", "1", "f", shape)]
    point = spark.createDataFrame([(7, 1.0, 1.0), (8, 5.0, 5.0)], "msg_id long, lon double, lat double")
    zones = spark.createDataFrame(rows, ZONES)
    found = sorted((r.msg_id, r.WDPAID or 0, r.NO_TAKE or "") for r in spatial.zone_join(point, zones).collect())
    assert found == [(7, 1, "All"), (7, 1, "None"), (7, 2, "All"), (7, 2, "All"), (8, 0, "")]
    assert {r.msg_id: r.distance_deg for r in spatial.nearest_zone_distance(point, zones).collect()} == {7: 0.0, 8: pytest.approx(3 * math.sqrt(2))}


def test_a_point_near_a_detailed_coast_meets_few_edges(spark):
    ring = [(3 * math.cos(math.pi * k / 1800), 3 * math.sin(math.pi * k / 1800)) for k in range(3600)]
    zone = spark.createDataFrame([(1, None, None, "f", [[[*ring, ring[0]]]])], ZONES)
    grid = {n: p.default for n, p in inspect.signature(spatial.containing_zones).parameters.items() if n in ("cell_deg", "band_deg")}
    spots = [(3.0 * math.cos(a), 3.0 * math.sin(a)) for a in (random.Random(5).uniform(-1, 1) for _ in range(500))]
    points = spark.createDataFrame(spots, "x double, y double").select("x", *spatial.in_cell(F.col("x"), F.col("y"), **grid))
    met = points.join(spatial.zone_index(zone, **grid), ["cx", "band"]).where("x >= west and x < east").count()
    assert 0 < met < 40 * len(spots)


def test_only_fishing_reports_are_matched_to_zones(spark):
    zone = spark.createDataFrame([(1, "All", "1", "f", [[[(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (0.0, 0.0)]]])], ZONES)
    scored = spark.sql("select id as msg_id, 'v' as mmsi, timestamp'2024-03-01' as timestamp, double(id) as lon, 1D as lat, id % 2 = 1 as is_fishing from range(4)")
    found = {r.msg_id: r.WDPAID for r in fleet.fishing_in_zones(scored, zone, ["mmsi"]).collect()}
    assert found == {1: 1, 3: None}
