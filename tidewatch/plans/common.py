"""Shared building blocks of the jobs: cleaned tracks, trips and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import cleaning, motion, scan, trips, zones
from tidewatch.session import stored, use_utc
from tidewatch.sources.tables import file_state, read_positions, read_zone_attributes, read_zones


def raw_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_positions(spark, tables_dir)


def stored_key(spark: SparkSession, tables_dir: str, *names: str) -> tuple:
    """Names a result of the session by the state of the tables it was made from."""
    return (spark.sparkContext.applicationId, tables_dir, *[file_state(spark, tables_dir, name) for name in names])


_stored_tracks: dict[tuple, DataFrame] = {}


def tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tracks (with the ``chunk`` partitioning column), stored once per session and state of the table.

    Most jobs start from the cleaned tracks; the first one in a session
    writes them to the checkpoint folder and later ones read that copy, so
    cleaning runs once and lost executors recompute from storage.
    """
    key = stored_key(spark, tables_dir, "positions")
    if key not in _stored_tracks:
        _stored_tracks[key] = materialize(cleaning.clean_tracks(raw_positions(spark, tables_dir)))
    return _stored_tracks[key]


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.binarize_labels(tracks(spark, tables_dir))


def labelled_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled cleaned reports numbered into trips."""
    return trips.segment_trips(labelled(spark, tables_dir))


def labelled_trip_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled trip reports with step measures restarting at each trip, stored along with the tracks.

    Trip features read them more than once: for trips of different sizes, and for large trips.
    """
    key = ("trip steps", *stored_key(spark, tables_dir, "positions"))
    if key not in _stored_tracks:
        _stored_tracks[key] = materialize(trips.trip_steps(labelled(spark, tables_dir)))
    return _stored_tracks[key]


def vessel_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return motion.step_deltas(tracks(spark, tables_dir), keys=["mmsi"])


_stored_zones: dict[tuple, DataFrame] = {}


def zone_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marine zones in degrees with bounding boxes, stored once per session and state of the tables.

    Spatial joins read the zones several times (edges, attributes, parts);
    the stored copy is read instead of re-parsing and re-projecting polygons.
    """
    key = stored_key(spark, tables_dir, "zones", "zone_attributes")
    if key not in _stored_zones:
        _stored_zones[key] = materialize(zones.load_zones(read_zones(spark, tables_dir), read_zone_attributes(spark, tables_dir)))
    return _stored_zones[key]


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(scan.CHUNK)


def points_with_label_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("fishing", F.coalesce(F.col("is_fishing") > 0, F.lit(False)))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used before iterative work (model fits, repeated passes) so that each pass
    reads a stored table instead of recomputing, and so that lost executors
    recompute from storage rather than from the raw reports.
    """
    return stored(df)
