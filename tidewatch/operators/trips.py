"""Splitting tracks into trips at long reporting gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators import motion, scan
from tidewatch.operators.quantiles import aggregate_with_quantiles

MAX_GAP_HOURS = 4.0
MIN_TRIP_POINTS = 5


def segment_trips(tracks: DataFrame, max_gap_hours: float = MAX_GAP_HOURS) -> DataFrame:
    """Number each vessel's trips from 1; a trip starts after a gap above ``max_gap_hours``.

    A gap of exactly ``max_gap_hours`` stays in the trip. Adds ``trip_no`` and
    ``trip_id`` (``<mmsi>_<trip_no>``).
    """
    return _numbered(scan.previous_values(tracks, ["timestamp"], keys=["mmsi"]), max_gap_hours).drop("_start", "prev_timestamp")


def trip_steps(tracks: DataFrame, max_gap_hours: float = MAX_GAP_HOURS) -> DataFrame:
    """:func:`segment_trips` with the step measures of each report, which restart at each trip.

    The previous report that tells where a trip starts also gives the measures.
    """
    trips = _numbered(motion.with_previous(tracks), max_gap_hours)
    inside = [F.when(F.col("_start") == 0, F.col(c)).alias(c) for c in trips.columns if c.startswith("prev_")]
    return motion.motion_columns(trips.select(*[c for c in trips.columns if c != "_start" and not c.startswith("prev_")], *inside))


def _numbered(prev: DataFrame, max_gap_hours: float) -> DataFrame:
    """Trip numbers of reports that know the time of the previous one."""
    gap = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    starts = prev.withColumn(
        "_start", (F.col("prev_timestamp").isNull() | (gap > F.lit(int(max_gap_hours * 3.6e9)))).cast("int")
    )
    numbered = scan.running_sum(starts, "_start", "trip_no", keys=["mmsi"])
    return numbered.withColumn("trip_no", F.col("trip_no").cast("int")).withColumn(
        "trip_id", F.concat_ws("_", F.col("mmsi"), F.col("trip_no").cast("string"))
    )


def trip_sizes(trips: DataFrame) -> DataFrame:
    return trips.groupBy("mmsi", "trip_no").agg(F.count(F.lit(1)).alias("trip_points"))


def index_trips(trips: DataFrame) -> DataFrame:
    """Add ``trip_index``, the gap-free number from 0 of each trip of a vessel, to a table with one row per trip."""
    return trips.withColumn("trip_index", (F.dense_rank().over(Window.partitionBy("mmsi").orderBy("trip_no")) - 1).cast("int"))


def valid_trips(
    tracks: DataFrame, max_gap_hours: float = MAX_GAP_HOURS, min_trip_points: int = MIN_TRIP_POINTS
) -> DataFrame:
    """Trips of at least ``min_trip_points`` reports, with ``trip_index`` from 0 per vessel.

    The trip table (one row per trip) carries the sizes and the gap-free index
    and is joined back to the reports.
    """
    trips = segment_trips(tracks, max_gap_hours)
    sizes = index_trips(trip_sizes(trips).filter(F.col("trip_points") >= min_trip_points))
    return trips.join(sizes, ["mmsi", "trip_no"]).drop("trip_points")


def trip_summary(valid: DataFrame) -> DataFrame:
    """Per valid trip: times, duration, size, mean speed and mean distance from shore."""
    return valid.groupBy("mmsi", "trip_index").agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        ((F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))) / F.lit(3.6e9)).alias("duration_hours"),
        F.count(F.lit(1)).alias("point_count"),
        F.avg("speed").alias("avg_speed"),
        F.avg("distance_from_shore").alias("avg_distance_from_shore"),
    )


def trip_label_summary(labelled_trips: DataFrame) -> DataFrame:
    """Per labelled trip (short ones included): times, size and fishing share and count."""
    return labelled_trips.groupBy("trip_id", "mmsi").agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        ((F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))) / F.lit(3.6e9)).alias("duration_hours"),
        F.count(F.lit(1)).alias("point_count"),
        F.avg("is_fishing_binary").alias("fishing_proportion"),
        F.sum("is_fishing_binary").cast("long").alias("fishing_points"),
    )


def trip_overview(summary: DataFrame) -> DataFrame:
    """One row over all trips of :func:`trip_label_summary`: counts, means and medians, each trip weighing the same."""
    columns = ["point_count", "duration_hours", "fishing_proportion"]
    aggs = [F.count(F.lit(1)).alias("trips"), F.count_distinct("mmsi").alias("vessels"), *[F.avg(c).alias(f"mean_{c}") for c in columns]]
    medians = [(c, 0.5, f"median_{c}") for c in columns[:2]]
    names = [f"mean_{c}" for c in columns] + [name for *_, name in medians]
    # The outer aggregate gives a row where there are no trips.
    found = aggregate_with_quantiles(summary, [], aggs, medians)
    return found.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("trips", "vessels")], *[F.max(c).alias(c) for c in names])
