"""Profiling and exploration jobs over positions and trips."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import cleaning, features, profiling, sampling, trips
from tidewatch.plans import common
from tidewatch.plans import tracks as track_jobs
from tidewatch.session import work_path
from tidewatch.sources.tables import POSITIONS_SCHEMA, table_path

CORRELATION_FEATURES = (
    ["duration_hours", "point_count"] + features.MOVEMENT_FEATURES + features.TEMPORAL_FEATURES + features.SPATIAL_FEATURES
)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_profile(common.raw_positions(spark, tables_dir))


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_profile(common.raw_positions(spark, tables_dir), approximate=True)


def incremental_column_profile(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The approximate column profile of the positions, reading only files that are new or changed since the last run.

    ``store_dir`` keeps a small profile of each file. Files that are gone no
    longer count.
    """
    store = store_dir or work_path(spark, "file_profiles")
    path = table_path(tables_dir, "positions")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    here = common.materialize(listed.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("changed")))
    try:
        known = spark.read.schema(profiling.FILE_PROFILE).parquet(store)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], profiling.FILE_PROFILE)
    new = [r.file for r in here.join(known, ["file", "changed"], "left_anti").select(F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))).alias("file")).collect()]
    if new:
        added = spark.read.schema(POSITIONS_SCHEMA).parquet(*new)
        profiling.file_profiles(added).write.mode("append").parquet(store)
    return profiling.merged_profile(spark.read.schema(profiling.FILE_PROFILE).parquet(store).join(here, ["file", "changed"], "left_semi"))


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.dataset_overview(common.labelled(spark, tables_dir))


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.label_counts(cleaning.distinct_messages(common.raw_positions(spark, tables_dir)))


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.hourly_activity(common.labelled(spark, tables_dir))


def histogram(spark: SparkSession, tables_dir: str, column: str = "speed", bins: int = 30) -> DataFrame:
    return profiling.histogram(common.materialize(common.labelled(spark, tables_dir).select(column, "is_fishing_binary")), column, bins)


def trip_correlation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return track_jobs.trip_features(spark, tables_dir)


def target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.target_correlations(trip_correlation_table(spark, tables_dir), CORRELATION_FEATURES)


def correlation_matrix(spark: SparkSession, tables_dir: str, size: int = 20) -> DataFrame:
    """Correlations among the target and the ``size - 1`` features most correlated with it."""
    table = common.materialize(trip_correlation_table(spark, tables_dir))
    ranked = profiling.target_correlations(table, CORRELATION_FEATURES)
    top = [
        r["feature"]
        for r in ranked.filter(F.col("r").isNotNull()).orderBy(F.abs("r").desc(), "feature").limit(size - 1).collect()
    ]
    return profiling.correlation_matrix(table, ["fishing_proportion", *top])


def example_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.example_trips(trips.trip_label_summary(common.labelled_trips(spark, tables_dir)))


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return sampling.sample_rows(common.tracks(spark, tables_dir), n, seed).select("msg_id", "mmsi", "speed")


def approx_fleet_vessel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.daily_vessel_counts(common.tracks(spark, tables_dir))
