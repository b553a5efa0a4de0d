"""Jobs over analysis requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import requests as req
from tidewatch.plans import common
from tidewatch.session import use_utc
from tidewatch.sources.tables import read_requests


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_requests(spark, tables_dir)


def request_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.request_vessels(_requests(spark, tables_dir))


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.validate_requests(_requests(spark, tables_dir), common.raw_positions(spark, tables_dir))


def select_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.select_vessels(_requests(spark, tables_dir), common.raw_positions(spark, tables_dir))


def recent_points(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    pts = req.recent_points(common.raw_positions(spark, tables_dir), n)
    return pts.select("msg_id", "mmsi", "timestamp", "lat", "lon", "speed", "course", "distance_from_shore", "distance_from_port", "is_fishing")
