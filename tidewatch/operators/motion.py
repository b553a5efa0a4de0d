"""Per-report motion since the previous report of the same track."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators import scan

MAJOR_TURN_DEG = 30.0


def with_previous(tracks: DataFrame, keys: Sequence[str] = ("mmsi",)) -> DataFrame:
    """Add the previous report's time, position, speed and course (null on a group's first row)."""
    return scan.previous_values(tracks, ["timestamp", "lat", "lon", "speed", "course"], keys=keys)


def motion_columns(df: DataFrame) -> DataFrame:
    """Step measures from the ``prev_*`` columns added by :func:`with_previous`.

    hours, dlat, dlon, step_distance (planar degrees), derived_speed (0 unless
    hours > 0), course_diff (the turn, in [0, 180]) and speed_change (absolute).
    """
    hours = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / F.lit(3.6e9)
    dlat = F.col("lat") - F.col("prev_lat")
    dlon = F.col("lon") - F.col("prev_lon")
    turn = F.abs(F.col("course") - F.col("prev_course"))
    out = (
        df.withColumn("hours", hours)
        .withColumn("dlat", dlat)
        .withColumn("dlon", dlon)
        .withColumn("step_distance", F.sqrt(F.col("dlat") * F.col("dlat") + F.col("dlon") * F.col("dlon")))
        .withColumn(
            "derived_speed",
            F.when(F.col("prev_timestamp").isNull(), F.lit(None).cast("double"))
            .when(F.col("hours") > 0, F.col("step_distance") / F.col("hours"))
            .otherwise(F.lit(0.0)),
        )
        .withColumn("course_diff", F.least(turn, F.lit(360.0) - turn))
        .withColumn("speed_change", F.abs(F.col("speed") - F.col("prev_speed")))
    )
    return out


def step_deltas(tracks: DataFrame, keys: Sequence[str] = ("mmsi",)) -> DataFrame:
    """Time, position change, planar distance and derived speed since the previous report."""
    return motion_columns(with_previous(tracks, keys))


def course_change(tracks: DataFrame, keys: Sequence[str] = ("mmsi",)) -> DataFrame:
    """Turn in degrees from the previous report's course: min(d, 360 - d)."""
    prev = scan.previous_values(tracks, ["course"], keys=keys)
    turn = F.abs(F.col("course") - F.col("prev_course"))
    return prev.withColumn("course_diff", F.least(turn, F.lit(360.0) - turn))
