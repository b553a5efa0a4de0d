"""Protected zones from GeoJSON files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.zones import REQUIRED_ZONE_COLUMNS
from tidewatch.sources.tables import ZONES_SCHEMA

FEATURE = "type string, geometry struct<type:string, coordinates:string>, properties map<string,string>"
POSITIONS = "array<array<array<array<double>>>>"
_IS_FEATURE = r'^\s*\{.*"type"\s*:\s*"Feature"'


def _features(lines: DataFrame) -> DataFrame:
    """Each feature of the lines, which hold one feature or a whole collection each."""
    text = F.regexp_replace("value", r",?\s*$", "")
    collection = F.from_json(text, "type string, features array<string>")
    each = F.when(collection["type"] == "FeatureCollection", collection["features"]).otherwise(F.array(text))
    found = lines.select(F.explode(each).alias("feature")).where(F.col("feature").rlike(_IS_FEATURE))
    return found.select(F.from_json("feature", FEATURE, {"mode": "FAILFAST"}).alias("feature")).select("feature.*")


def _polygons(geometry: Column) -> Column:
    """Parts, rings and vertices of a Polygon or MultiPolygon; null for anything else. Heights are dropped."""
    nested = F.when(geometry["type"] == "Polygon", F.concat(F.lit("["), geometry["coordinates"], F.lit("]"))).when(geometry["type"] == "MultiPolygon", geometry["coordinates"])
    vertex = lambda position: F.struct(position[0].alias("x"), position[1].alias("y"))
    return F.transform(F.from_json(nested, POSITIONS), lambda part: F.transform(part, lambda ring: F.transform(ring, vertex)))


def read_zones_geojson(spark: SparkSession, folder: str, layer: str | None = None) -> DataFrame:
    """The marine zones (MARINE above 0) of all GeoJSON files under ``folder``, or of ``<layer>.geojson`` there.

    A line holds one feature, as in GeoJSON text sequences and most exports of
    collections, or a whole collection. Properties are found by name; a missing
    one is null, and numbers may be given as text. Coordinates are kept as they
    are, so ``crs`` must say how to read them. A missing layer, a damaged
    feature, and a required property that no feature has are errors.
    """
    path = folder if layer is None else f"{folder}/{layer}.geojson"
    features = _features(spark.read.option("recursiveFileLookup", "true").text(path))
    named = features.agg(*[F.coalesce(F.bool_or(F.map_contains_key("properties", c)), F.lit(False)).alias(c) for c in REQUIRED_ZONE_COLUMNS]).first()
    missing = [c for c in REQUIRED_ZONE_COLUMNS if not named[c]]
    if missing:
        raise ValueError(f"no zone in {path} has properties {missing}")
    columns = [
        (_polygons(F.col("geometry")) if f.name == "geometry" else F.try_element_at("properties", F.lit(f.name)).try_cast(f.dataType)).alias(f.name)
        for f in ZONES_SCHEMA.fields
    ]
    return features.select(*columns).where("MARINE > 0")
