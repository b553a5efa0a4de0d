"""Jobs producing map-ready data for vessel tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import display
from tidewatch.plans import common


def track_bearings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return display.track_bearings(common.tracks(spark, tables_dir))


def trip_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return display.trip_vectors(common.labelled_trips(spark, tables_dir))


def thin_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return display.thin_points(common.points_with_label_flag(common.tracks(spark, tables_dir)))


def track_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return display.track_geometry(common.tracks(spark, tables_dir))


def track_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return display.track_extent(common.tracks(spark, tables_dir))
