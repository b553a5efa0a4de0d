"""Protected-zone table used by the spatial joins."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED_ZONE_COLUMNS = ("WDPAID", "MARINE", "PA_DEF")
EARTH_RADIUS_M = 6378137.0
KNOWN_CRS = ("EPSG:4326", "EPSG:3857")
GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"

ZONE_TABLE_COLUMNS = [
    "WDPAID",
    "PA_DEF",
    "NO_TAKE",
    "NAME",
    "ACTIVITE_REG",
    "REGULATI_1",
    "geometry",
    "min_x",
    "max_x",
    "min_y",
    "max_y",
]


def marine_zone_ids(attributes: DataFrame) -> DataFrame:
    """Distinct ids marked marine (MARINE read as a number above 0) in the attribute sheet."""
    marine = F.trim(F.col("MARINE")).try_cast("double")
    return attributes.filter(marine > 0).select("WDPAID").distinct()


def _to_degrees(geometry: Column, crs: Column) -> Column:
    """Vertices in degrees: Web Mercator metres are inverted, degrees pass through."""

    def vertex(v: Column) -> Column:
        x = F.degrees(v["x"] / F.lit(EARTH_RADIUS_M))
        y = F.degrees(F.lit(2.0) * F.atan(F.exp(v["y"] / F.lit(EARTH_RADIUS_M))) - F.lit(math.pi / 2))
        return F.struct(x.alias("x"), y.alias("y"))

    mercator = F.transform(geometry, lambda part: F.transform(part, lambda ring: F.transform(ring, vertex)))
    return (
        F.when(crs == "EPSG:4326", geometry)
        .when(crs == "EPSG:3857", mercator)
        .otherwise(F.raise_error(F.concat(F.lit("unknown zone crs: "), F.coalesce(crs, F.lit("null")))).cast(GEOMETRY_TYPE))
    )


def load_zones(zones: DataFrame, attributes: DataFrame | None = None) -> DataFrame:
    """Marine zones with vertices in degrees and bounding boxes.

    With an attribute sheet, a zone is kept when its id is marine there (any of
    the id's rows); the zones table's own MARINE is then ignored. Without one,
    zones with MARINE above 0 are kept. A zone in a CRS other than EPSG:4326
    or EPSG:3857 fails the job when the rows are read.
    """
    missing = [c for c in REQUIRED_ZONE_COLUMNS if c not in zones.columns]
    if missing:
        raise ValueError(f"zone table lacks required columns {missing}")
    if attributes is not None:
        missing = [c for c in ("WDPAID", "MARINE") if c not in attributes.columns]
        if missing:
            raise ValueError(f"zone attribute table lacks required columns {missing}")
        kept = zones.join(marine_zone_ids(attributes), "WDPAID", "left_semi")
    else:
        kept = zones.filter(F.col("MARINE") > 0)
    crs = F.col("crs") if "crs" in zones.columns else F.lit("EPSG:4326")
    out = kept.withColumn("geometry", _to_degrees(F.col("geometry"), crs))
    xs = F.flatten(F.flatten(F.transform("geometry", lambda p: F.transform(p, lambda r: F.transform(r, lambda v: v["x"])))))
    ys = F.flatten(F.flatten(F.transform("geometry", lambda p: F.transform(p, lambda r: F.transform(r, lambda v: v["y"])))))
    out = out.withColumn("_xs", xs).withColumn("_ys", ys)
    out = (
        out.withColumn("min_x", F.array_min("_xs"))
        .withColumn("max_x", F.array_max("_xs"))
        .withColumn("min_y", F.array_min("_ys"))
        .withColumn("max_y", F.array_max("_ys"))
        .drop("_xs", "_ys")
    )
    for c in ("NO_TAKE", "NAME", "ACTIVITE_REG", "REGULATI_1", "DESIG", "DESIG_TYPE", "IUCN_CAT"):
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    if "GIS_AREA" not in out.columns:
        out = out.withColumn("GIS_AREA", F.lit(None).cast("double"))
    return out
