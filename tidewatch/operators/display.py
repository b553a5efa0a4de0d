"""Map-ready data: thinned points, paths, bearings, arrows and frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.rules import zoom_level
from tidewatch.operators import scan


def track_bearings(tracks: DataFrame, markers: int = 10) -> DataFrame:
    """Great-circle bearing at about ``markers`` evenly spaced points of each track.

    With n points indexed from 0 and step = n div markers, only tracks with
    n > markers: every positive multiple i of step with i < n - 1 gives the
    initial bearing from point i - 1 to point i, in (-180, 180].
    """
    prev = scan.previous_values(tracks, ["lat", "lon"], keys=["mmsi"])
    idx = scan.sequence_index(prev, keys=["mmsi"])
    step = F.floor(F.col("point_total") / F.lit(markers))
    keep = (
        (F.col("point_total") > markers)
        & (F.col("point_index") > 0)
        & (F.col("point_index") % step == 0)
        & (F.col("point_index") < F.col("point_total") - 1)
    )
    lat1, lat2 = F.radians("prev_lat"), F.radians("lat")
    dlon = F.radians(F.col("lon") - F.col("prev_lon"))
    bearing = F.degrees(F.atan2(F.sin(dlon) * F.cos(lat2), F.cos(lat1) * F.sin(lat2) - F.sin(lat1) * F.cos(lat2) * F.cos(dlon)))
    return idx.filter(keep).select("mmsi", F.col("point_index").cast("int").alias("point_index"), "lat", "lon", bearing.alias("bearing"))


def trip_vectors(trips: DataFrame, arrows: int = 20, min_points: int = 5) -> DataFrame:
    """Offset to the next point at every max(1, n div ``arrows``)-th point of each trip of n >= 5 points."""
    nxt = scan.next_values(trips, ["lat", "lon"], keys=["mmsi", "trip_no"])
    idx = scan.sequence_index(nxt, keys=["mmsi", "trip_no"])
    step = F.greatest(F.lit(1), F.floor(F.col("point_total") / F.lit(arrows)))
    keep = (F.col("point_total") >= min_points) & (F.col("point_index") % step == 0) & (F.col("point_index") < F.col("point_total") - 1)
    return idx.filter(keep).select(
        "trip_id",
        F.col("point_index").cast("int").alias("point_index"),
        "lon",
        "lat",
        (F.col("next_lon") - F.col("lon")).alias("dlon"),
        (F.col("next_lat") - F.col("lat")).alias("dlat"),
        "is_fishing_binary",
    )


def thin_points(tracks: DataFrame, flag: str = "fishing", every: int = 5) -> DataFrame:
    """Every flagged point and every ``every``-th unflagged point per vessel, in time order."""
    marked = tracks.withColumn("_other", ~F.col(flag))
    counted = scan.sequence_index(marked, keys=["mmsi"], index="_other_count", size=None, flag="_other")
    keep = F.col(flag) | (F.col("_other_count") % every == 0)
    return counted.filter(keep).select("msg_id", "mmsi", "lat", "lon", F.col(flag).alias(flag))


def track_geometry(tracks: DataFrame) -> DataFrame:
    """Per vessel: the time-ordered (lat, lon) path, first and latest position.

    Path pieces are sorted per time chunk first and then joined in chunk
    order, so sorting never needs a whole track in one task; the finished
    path is one value per vessel by design.
    """
    point = F.struct("timestamp", "msg_id", "lat", "lon")
    pieces = tracks.groupBy("mmsi", scan.CHUNK).agg(F.sort_array(F.collect_list(point)).alias("_piece"))
    paths = pieces.groupBy("mmsi").agg(F.sort_array(F.collect_list(F.struct(scan.CHUNK, "_piece"))).alias("_pieces"))
    path = F.flatten(F.transform("_pieces", lambda p: p["_piece"]))
    ends = tracks.groupBy("mmsi").agg(
        F.min_by(F.struct("lat", "lon"), F.struct("timestamp", "msg_id")).alias("_first"),
        F.max_by(F.struct("lat", "lon", "timestamp"), F.struct("timestamp", "msg_id")).alias("_last"),
    )
    return paths.join(ends, "mmsi").select(
        "mmsi",
        F.transform(path, lambda p: F.struct(p["lat"].alias("lat"), p["lon"].alias("lon"))).alias("path"),
        F.col("_first.lat").alias("first_lat"),
        F.col("_first.lon").alias("first_lon"),
        F.col("_last.lat").alias("latest_lat"),
        F.col("_last.lon").alias("latest_lon"),
        F.col("_last.timestamp").alias("latest_time"),
    )


def track_extent(tracks: DataFrame, keys: tuple[str, ...] = ("mmsi",)) -> DataFrame:
    """Map frame per group: mean centre, bounds, box centre and a zoom level by extent."""
    agg = tracks.groupBy(*keys).agg(
        F.avg("lat").alias("center_lat"),
        F.avg("lon").alias("center_lon"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
    )
    extent = F.greatest(F.col("max_lat") - F.col("min_lat"), F.col("max_lon") - F.col("min_lon"))
    return agg.select(
        *keys,
        "center_lat",
        "center_lon",
        "min_lat",
        "max_lat",
        "min_lon",
        "max_lon",
        ((F.col("min_lat") + F.col("max_lat")) / 2).alias("box_center_lat"),
        ((F.col("min_lon") + F.col("max_lon")) / 2).alias("box_center_lon"),
        zoom_level(extent).alias("zoom"),
    )
