"""Jobs over cleaned tracks: cleaning, trips, motion and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import cleaning, features, motion, trips
from tidewatch.plans import common
from tidewatch.session import work_path

IMPUTE_COLUMNS = features.MOVEMENT_FEATURES + features.TEMPORAL_FEATURES + [
    c for c in features.SPATIAL_FEATURES if c not in ("lon_range", "area_covered")
]


def _vessel_sizes(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """The stored cleaned tracks keyed by vessel: their counts bound every vessel or trip group."""
    return common.tracks(spark, tables_dir), ["mmsi"]


def clean_tracks(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the cleaned track table and the rejected vessels; return the written tracks.

    ``output_dir`` defaults to a fresh folder under the session's checkpoint
    folder. Writing cuts the lineage for jobs that read the tracks again.
    """
    raw = common.raw_positions(spark, tables_dir)
    out = output_dir or work_path(spark, "clean_tracks")
    cleaning.clean_tracks(raw).write.mode("overwrite").parquet(f"{out}/tracks")
    cleaning.rejected_vessels(raw).write.mode("overwrite").parquet(f"{out}/rejected_vessels")
    return spark.read.parquet(f"{out}/tracks").select(*cleaning.TRACK_COLUMNS)


def clean_tracks_lazy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned tracks as a lazy plan, without writing."""
    return common.drop_helpers(common.tracks(spark, tables_dir))


def track_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.track_quality(common.raw_positions(spark, tables_dir))


def trim_speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.trim_speed_outliers(common.raw_positions(spark, tables_dir)).select("msg_id", "mmsi", "speed")


def binarize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.labelled(spark, tables_dir).select("msg_id", "mmsi", "timestamp", "is_fishing", "is_fishing_binary")


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.calendar_parts(common.tracks(spark, tables_dir)).select("msg_id", "hour", "day_of_week", "month")


def step_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.vessel_steps(spark, tables_dir).select("msg_id", "mmsi", "hours", "dlat", "dlon", "step_distance", "derived_speed")


def course_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return motion.course_change(common.tracks(spark, tables_dir)).select("msg_id", "mmsi", "course_diff")


def segment_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.labelled_trips(spark, tables_dir).select("msg_id", "mmsi", "trip_no", "trip_id")


def valid_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.valid_trips(common.tracks(spark, tables_dir))


def valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_trip_rows(spark, tables_dir).select("msg_id", "mmsi", "trip_index")


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_summary(valid_trip_rows(spark, tables_dir))


def trip_label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_label_summary(common.labelled_trips(spark, tables_dir))


def trip_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many labelled trips and vessels there are, and what is typical of a trip."""
    return trips.trip_overview(common.materialize(trip_label_summary(spark, tables_dir)))


def merge_station_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reports with those that several stations received merged into one."""
    return cleaning.merge_station_copies(common.raw_positions(spark, tables_dir))


def vessel_id_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All spellings of vessel ids in the raw reports, to audit how they are normalised."""
    return cleaning.vessel_id_aliases(common.raw_positions(spark, tables_dir))


def serving_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.serving_features(common.vessel_steps(spark, tables_dir), sizes=_vessel_sizes(spark, tables_dir))


TRIP_SERVING_COLUMNS = [
    "mmsi", "trip_index", "start_time", "end_time", "duration_hours", "point_count", "speed_mean", "speed_min",
    "speed_std", "speed_q25", "speed_consistency", "course_diff_mean", "course_diff_max", "course_diff_std",
    "course_changes_per_hour", "distance_from_shore_min", "distance_from_shore_q25", "distance_from_port_min",
    "distance_from_port_q25", "lon_range", "area_covered",
]


def trip_serving_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    steps = trips.trip_steps(common.tracks(spark, tables_dir))
    found = features.serving_features(
        steps, keys=["mmsi", "trip_no"], min_points=trips.MIN_TRIP_POINTS, extra=True, sizes=_vessel_sizes(spark, tables_dir)
    )
    return trips.index_trips(found).select(*TRIP_SERVING_COLUMNS)


def point_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    steps = common.vessel_steps(spark, tables_dir)
    per_vessel = features.serving_features(steps, sizes=_vessel_sizes(spark, tables_dir))
    return steps.select("msg_id", "mmsi").join(per_vessel, "mmsi").select("msg_id", "mmsi", *features.SERVING_FEATURES)


def basic_stats(spark: SparkSession, tables_dir: str, column: str = "speed") -> DataFrame:
    return features.basic_stats(common.tracks(spark, tables_dir), column, ["mmsi"], sizes=_vessel_sizes(spark, tables_dir))


def movement_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.movement_features(common.labelled_trip_steps(spark, tables_dir), sizes=_vessel_sizes(spark, tables_dir))


def temporal_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.temporal_features(common.labelled_trips(spark, tables_dir))


def spatial_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.spatial_features(common.labelled_trips(spark, tables_dir), sizes=_vessel_sizes(spark, tables_dir))


def trip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 52-column trip table over labelled trips of five or more reports."""
    return features.trip_features(common.labelled_trip_steps(spark, tables_dir), sizes=_vessel_sizes(spark, tables_dir))


def build_trip_features(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the trip feature table and return it as read back."""
    out = output_dir or work_path(spark, "trip_features")
    trip_features(spark, tables_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def trip_feature_store(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the per-trip serving feature table and read it back with its stored types.

    The write replaces any table already at ``output_dir``; the read-back
    uses the written schema, so names, types, values and nulls round-trip.
    """
    out = output_dir or work_path(spark, "trip_feature_store")
    trip_serving_features(spark, tables_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def trip_feature_inputs(spark: SparkSession, tables_dir: str, min_points: int = 3) -> DataFrame:
    """Movement, temporal and spatial features of labelled trips of at least ``min_points`` reports.

    One aggregation per trip gives all three groups at once.
    """
    return features.trip_features(common.labelled_trip_steps(spark, tables_dir), min_points=min_points, sizes=_vessel_sizes(spark, tables_dir))


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    # One row per trip, stored: the medians and the filled rows both read it.
    table = common.materialize(trip_feature_inputs(spark, tables_dir).select("trip_id", *IMPUTE_COLUMNS))
    return features.impute_median(table, IMPUTE_COLUMNS)


def validate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.validate_features(serving_features(spark, tables_dir))
