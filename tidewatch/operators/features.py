"""Model inputs per vessel and per trip, each computed in one aggregation.

Rows must carry the step columns of :mod:`tidewatch.operators.motion`
(``course_diff``, ``hours``, ``step_distance``, ``speed_change``), computed
within the same grouping so that the first row of each group has none.
Quantiles are exact and interpolate linearly; the percentile aggregate is
combined map-side, so a busy group never sits whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.motion import MAJOR_TURN_DEG
from tidewatch.operators.quantiles import aggregate_with_quantiles, quantiles

# The fifteen serving features in the order the trained model expects them.
SERVING_FEATURES = [
    "speed_min",
    "course_changes_per_hour",
    "speed_q25",
    "speed_consistency",
    "speed_std",
    "course_diff_std",
    "area_covered",
    "distance_from_port_q25",
    "distance_from_shore_q25",
    "distance_from_shore_min",
    "lon_range",
    "distance_from_port_min",
    "course_diff_max",
    "course_diff_mean",
    "speed_mean",
]

STATS = ("mean", "std", "min", "max", "median", "q25", "q75")

MOVEMENT_FEATURES = [f"speed_{s}" for s in STATS] + [f"course_diff_{s}" for s in STATS] + [
    "speed_changes",
    "major_course_changes",
    "course_changes_per_hour",
    "path_efficiency",
    "speed_consistency",
    "avg_time_between_points",
]

TEMPORAL_FEATURES = [
    "night_proportion",
    "morning_proportion",
    "afternoon_proportion",
    "evening_proportion",
    "hour_mean",
    "hour_std",
    "weekend_proportion",
]

SPATIAL_FEATURES = (
    [f"distance_from_shore_{s}" for s in STATS]
    + [f"distance_from_port_{s}" for s in STATS]
    + ["lat_range", "lon_range", "area_covered"]
)

TRIP_DESCRIPTORS = ["trip_id", "mmsi", "start_time", "end_time", "duration_hours", "point_count", "fishing_proportion", "is_fishing"]


def _hours_between(first: Column, last: Column) -> Column:
    return (F.unix_micros(last) - F.unix_micros(first)) / F.lit(3.6e9)


def seven_stats(col: str) -> tuple[list[Column], list, list[Column]]:
    """Aggregates, quantile specs and the projection giving ``<col>_<stat>`` for the seven stats."""
    aggs = [
        F.avg(col).alias(f"{col}_mean"),
        F.stddev_samp(col).alias(f"{col}_std"),
        F.min(col).alias(f"{col}_min"),
        F.max(col).alias(f"{col}_max"),
    ]
    specs = [(col, 0.5, f"{col}_median"), (col, 0.25, f"{col}_q25"), (col, 0.75, f"{col}_q75")]
    post = [F.col(f"{col}_{s}") for s in STATS]
    return aggs, specs, post


def basic_stats(df: DataFrame, column: str = "speed", keys: Sequence[str] = ("mmsi",), sizes: tuple | None = None) -> DataFrame:
    """mean, std (sample), min, max, median, q25, q75 of ``column`` per group.

    ``sizes`` is an optional ``(table, keys)`` whose per-key row counts bound
    the groups' sizes (see :func:`aggregate_with_quantiles`).
    """
    aggs, specs, post = seven_stats(column)
    out = _aggregate(df, keys, aggs, specs, sizes).select(*keys, *post)
    return out.select(*keys, *[F.col(f"{column}_{s}").alias(s) for s in STATS])


def _aggregate(df: DataFrame, keys: Sequence[str], aggs: list[Column], specs: list, sizes: tuple | None) -> DataFrame:
    if sizes is None:
        return aggregate_with_quantiles(df, keys, aggs, specs)
    source, size_keys = sizes
    return aggregate_with_quantiles(df, keys, aggs, specs, size_source=source, size_keys=size_keys)


def _consistency(mean: Column, std: Column) -> Column:
    return F.when(mean > 0, F.lit(1.0) - std / mean).otherwise(F.lit(1.0))


def serving_features(
    steps: DataFrame, keys: Sequence[str] = ("mmsi",), min_points: int = 3, extra: bool = False, sizes: tuple | None = None
) -> DataFrame:
    """The fifteen serving features per group of at least ``min_points`` rows.

    With ``extra``, adds start_time, end_time, duration_hours and point_count.
    """
    major = F.col("course_diff") > MAJOR_TURN_DEG
    aggs = [
        F.count(F.lit(1)).alias("point_count"),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.avg("speed").alias("speed_mean"),
        F.min("speed").alias("speed_min"),
        F.stddev_samp("speed").alias("_speed_std"),
        F.avg("course_diff").alias("course_diff_mean"),
        F.max("course_diff").alias("course_diff_max"),
        F.stddev_samp("course_diff").alias("_course_diff_std"),
        F.count_if(major).alias("_major"),
        F.min("distance_from_shore").alias("distance_from_shore_min"),
        F.min("distance_from_port").alias("distance_from_port_min"),
        (F.max("lon") - F.min("lon")).alias("lon_range"),
        (F.max("lat") - F.min("lat")).alias("_lat_range"),
    ]
    specs = [
        ("speed", 0.25, "speed_q25"),
        ("distance_from_shore", 0.25, "distance_from_shore_q25"),
        ("distance_from_port", 0.25, "distance_from_port_q25"),
    ]
    agg = _aggregate(steps, keys, aggs, specs, sizes)
    agg = agg.filter(F.col("point_count") >= min_points)
    hours = _hours_between(F.col("start_time"), F.col("end_time"))
    speed_std = F.coalesce(F.col("_speed_std"), F.lit(0.0))
    out = agg.select(
        *keys,
        "start_time",
        "end_time",
        hours.alias("duration_hours"),
        "point_count",
        "speed_mean",
        "speed_min",
        speed_std.alias("speed_std"),
        "speed_q25",
        F.coalesce(_consistency(F.col("speed_mean"), speed_std), F.lit(0.0)).alias("speed_consistency"),
        "course_diff_mean",
        "course_diff_max",
        F.coalesce(F.col("_course_diff_std"), F.lit(0.0)).alias("course_diff_std"),
        F.coalesce(F.when(hours > 0, F.col("_major") / hours).otherwise(F.lit(0.0)), F.lit(0.0)).alias("course_changes_per_hour"),
        "distance_from_shore_min",
        "distance_from_shore_q25",
        "distance_from_port_min",
        "distance_from_port_q25",
        "lon_range",
        (F.col("_lat_range") * F.col("lon_range")).alias("area_covered"),
    )
    if extra:
        return out
    return out.select(*keys, *SERVING_FEATURES)


def movement_features(steps: DataFrame, keys: Sequence[str] = ("trip_id",), min_points: int = 3, sizes: tuple | None = None) -> DataFrame:
    """Twenty movement measures per trip of at least ``min_points`` rows."""
    speed_aggs, speed_specs, speed_post = seven_stats("speed")
    turn_aggs, turn_specs, turn_post = seven_stats("course_diff")
    order = F.struct("timestamp", "msg_id")
    aggs = [
        F.count(F.lit(1)).alias("_n"),
        *speed_aggs,
        *turn_aggs,
        F.avg("speed_change").alias("speed_changes"),
        F.count_if(F.col("course_diff") > MAJOR_TURN_DEG).alias("major_course_changes"),
        _hours_between(F.min("timestamp"), F.max("timestamp")).alias("_hours"),
        F.min_by(F.struct("lat", "lon"), order).alias("_first"),
        F.max_by(F.struct("lat", "lon"), order).alias("_last"),
        F.sum("step_distance").alias("_path"),
        F.avg("hours").alias("avg_time_between_points"),
    ]
    agg = _aggregate(steps, keys, aggs, speed_specs + turn_specs, sizes)
    agg = agg.filter(F.col("_n") >= min_points)
    dlat = F.col("_last.lat") - F.col("_first.lat")
    dlon = F.col("_last.lon") - F.col("_first.lon")
    direct = F.sqrt(dlat * dlat + dlon * dlon)
    return agg.select(
        *keys,
        *speed_post,
        *turn_post,
        "speed_changes",
        F.col("major_course_changes").cast("long").alias("major_course_changes"),
        F.when(F.col("_hours") > 0, F.col("major_course_changes") / F.col("_hours")).otherwise(F.lit(0.0)).alias("course_changes_per_hour"),
        F.when(F.col("_path") > 0, direct / F.col("_path")).otherwise(F.lit(1.0)).alias("path_efficiency"),
        _consistency(F.col("speed_mean"), F.col("speed_std")).alias("speed_consistency"),
        "avg_time_between_points",
    )


def temporal_features(rows: DataFrame, keys: Sequence[str] = ("trip_id",)) -> DataFrame:
    """Shares of reports by time of day and at weekends, and the hour's mean and std (UTC)."""
    h = F.hour("timestamp")

    def share(cond: Column) -> Column:
        return F.avg(cond.cast("double"))

    return rows.groupBy(*keys).agg(
        share((h >= 0) & (h < 6)).alias("night_proportion"),
        share((h >= 6) & (h < 12)).alias("morning_proportion"),
        share((h >= 12) & (h < 18)).alias("afternoon_proportion"),
        share((h >= 18) & (h < 24)).alias("evening_proportion"),
        F.avg(h).alias("hour_mean"),
        F.stddev_samp(h).alias("hour_std"),
        share(F.weekday("timestamp") >= 5).alias("weekend_proportion"),
    )


def spatial_features(rows: DataFrame, keys: Sequence[str] = ("trip_id",), sizes: tuple | None = None) -> DataFrame:
    """Seven stats of both distances, coordinate ranges and the covered box area."""
    shore_aggs, shore_specs, shore_post = seven_stats("distance_from_shore")
    port_aggs, port_specs, port_post = seven_stats("distance_from_port")
    aggs = [
        *shore_aggs,
        *port_aggs,
        (F.max("lat") - F.min("lat")).alias("lat_range"),
        (F.max("lon") - F.min("lon")).alias("lon_range"),
    ]
    agg = _aggregate(rows, keys, aggs, shore_specs + port_specs, sizes)
    return agg.select(*keys, *shore_post, *port_post, "lat_range", "lon_range", (F.col("lat_range") * F.col("lon_range")).alias("area_covered"))


def trip_features(steps: DataFrame, min_points: int = 5, label_share: float = 0.5, sizes: tuple | None = None) -> DataFrame:
    """The 52-column trip table: descriptors and label, movement, temporal and spatial features.

    ``steps`` are labelled trip rows (``trip_id``, ``is_fishing_binary``) with
    per-trip step columns. All expressions run in one aggregation per trip.
    """
    speed_aggs, speed_specs, speed_post = seven_stats("speed")
    turn_aggs, turn_specs, turn_post = seven_stats("course_diff")
    shore_aggs, shore_specs, shore_post = seven_stats("distance_from_shore")
    port_aggs, port_specs, port_post = seven_stats("distance_from_port")
    order = F.struct("timestamp", "msg_id")
    h = F.hour("timestamp")

    def share(cond: Column) -> Column:
        return F.avg(cond.cast("double"))

    aggs = [
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("point_count"),
        F.avg("is_fishing_binary").alias("fishing_proportion"),
        *speed_aggs,
        *turn_aggs,
        F.avg("speed_change").alias("speed_changes"),
        F.count_if(F.col("course_diff") > MAJOR_TURN_DEG).alias("major_course_changes"),
        F.min_by(F.struct("lat", "lon"), order).alias("_first"),
        F.max_by(F.struct("lat", "lon"), order).alias("_last"),
        F.sum("step_distance").alias("_path"),
        F.avg("hours").alias("avg_time_between_points"),
        share((h >= 0) & (h < 6)).alias("night_proportion"),
        share((h >= 6) & (h < 12)).alias("morning_proportion"),
        share((h >= 12) & (h < 18)).alias("afternoon_proportion"),
        share((h >= 18) & (h < 24)).alias("evening_proportion"),
        F.avg(h).alias("hour_mean"),
        F.stddev_samp(h).alias("hour_std"),
        share(F.weekday("timestamp") >= 5).alias("weekend_proportion"),
        *shore_aggs,
        *port_aggs,
        (F.max("lat") - F.min("lat")).alias("lat_range"),
        (F.max("lon") - F.min("lon")).alias("lon_range"),
    ]
    specs = speed_specs + turn_specs + shore_specs + port_specs
    agg = _aggregate(steps, ["trip_id", "mmsi"], aggs, specs, sizes)
    agg = agg.filter(F.col("point_count") >= min_points)
    hours = _hours_between(F.col("start_time"), F.col("end_time"))
    dlat = F.col("_last.lat") - F.col("_first.lat")
    dlon = F.col("_last.lon") - F.col("_first.lon")
    direct = F.sqrt(dlat * dlat + dlon * dlon)
    return agg.select(
        "trip_id",
        "mmsi",
        "start_time",
        "end_time",
        hours.alias("duration_hours"),
        "point_count",
        "fishing_proportion",
        (F.col("fishing_proportion") > label_share).alias("is_fishing"),
        *speed_post,
        *turn_post,
        "speed_changes",
        F.col("major_course_changes").cast("long").alias("major_course_changes"),
        F.when(hours > 0, F.col("major_course_changes") / hours).otherwise(F.lit(0.0)).alias("course_changes_per_hour"),
        F.when(F.col("_path") > 0, direct / F.col("_path")).otherwise(F.lit(1.0)).alias("path_efficiency"),
        _consistency(F.col("speed_mean"), F.col("speed_std")).alias("speed_consistency"),
        "avg_time_between_points",
        *TEMPORAL_FEATURES,
        *shore_post,
        *port_post,
        "lat_range",
        "lon_range",
        (F.col("lat_range") * F.col("lon_range")).alias("area_covered"),
    )


def numeric_feature_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint")
    return [n for n, t in df.dtypes if t in numeric and n not in exclude]


def impute_median(df: DataFrame, columns: Sequence[str] | None = None, medians: dict | None = None) -> DataFrame:
    """Fill nulls and NaN in each numeric column with that column's median over all rows.

    The medians are one row of aggregates (partial per task), read once; pass
    ``medians`` to apply values fitted elsewhere (e.g. on training rows only).
    A column without values stays null.
    """
    cols = list(columns) if columns is not None else numeric_feature_columns(df)
    if medians is None:
        medians = fit_medians(df, cols)
    out = []
    for n in df.columns:
        if n in cols:
            c = F.col(n).cast("double")
            clean = F.when(~F.isnan(c), c)
            m = medians.get(n)
            out.append((F.coalesce(clean, F.lit(m)) if m is not None else clean).alias(n))
        else:
            out.append(F.col(n))
    return df.select(*out)


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict:
    """Median of each column's non-null, non-NaN values (one aggregate row)."""
    if not columns:
        return {}
    return quantiles(df, [(c, 0.5, c) for c in columns])


def validate_features(features: DataFrame, columns: Sequence[str] = tuple(SERVING_FEATURES), keys: Sequence[str] = ("mmsi",)) -> DataFrame:
    """Per row: 'nonfinite' if any feature is null, NaN or infinite, else 'negative' if any is below 0."""
    cols = [F.col(c).cast("double") for c in columns]
    nonfinite = F.exists(F.array(*cols), lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    negative = F.exists(F.array(*cols), lambda v: v < 0)
    problem = F.when(nonfinite, F.lit("nonfinite")).when(negative, F.lit("negative"))
    return features.select(*keys, problem.alias("problem")).withColumn(
        "ok", F.coalesce(F.col("problem") != "nonfinite", F.lit(True))
    )


def require_valid_features(features: DataFrame, columns: Sequence[str] = tuple(SERVING_FEATURES)) -> DataFrame:
    """Fail the job, when rows are read, if any feature is null, NaN or infinite."""
    cols = [F.col(c).cast("double") for c in columns]
    bad = F.exists(F.array(*cols), lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    failure = F.when(bad, F.raise_error(F.lit("feature validation failed: missing, NaN or infinite serving feature")))
    return features.filter(failure.isNull())
