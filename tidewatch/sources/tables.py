"""Typed readers for the raw input tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``; CSV copies
with a header are read with the same declared schema (no inference).
Readers select only the columns the jobs use, so Parquet scans prune the rest.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.sources.csv_files import read_csv_table

POSITIONS_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("mmsi", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("course", T.DoubleType()),
        T.StructField("distance_from_shore", T.DoubleType()),
        T.StructField("distance_from_port", T.DoubleType()),
        T.StructField("is_fishing", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("WDPAID", T.LongType()),
        T.StructField("MARINE", T.IntegerType()),
        T.StructField("PA_DEF", T.StringType()),
        T.StructField("NO_TAKE", T.StringType()),
        T.StructField("NAME", T.StringType()),
        T.StructField("DESIG", T.StringType()),
        T.StructField("DESIG_TYPE", T.StringType()),
        T.StructField("IUCN_CAT", T.StringType()),
        T.StructField("GIS_AREA", T.DoubleType()),
        T.StructField("ACTIVITE_REG", T.StringType()),
        T.StructField("REGULATI_1", T.StringType()),
        T.StructField("geometry", GEOMETRY),
        T.StructField("crs", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

ZONE_ATTRIBUTES_SCHEMA = T.StructType(
    [
        T.StructField("WDPAID", T.LongType()),
        T.StructField("MARINE", T.StringType()),
        T.StructField("STATUS", T.StringType()),
        T.StructField("STATUS_YR", T.IntegerType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("mmsi_list", T.StringType()),
        T.StructField("hours_back", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "positions": POSITIONS_SCHEMA,
    "harbour_positions": POSITIONS_SCHEMA,
    "zones": ZONES_SCHEMA,
    "zone_attributes": ZONE_ATTRIBUTES_SCHEMA,
    "requests": REQUESTS_SCHEMA,
}


def table_path(folder: str, name: str, kind: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{kind}")


def file_state(spark: SparkSession, folder: str, name: str) -> tuple:
    """Number, size and latest change of a table's files: differs once the table has changed."""

    def listed(kind: str) -> tuple:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(folder, name, kind))
        return tuple(files.agg(F.count(F.lit(1)), F.sum("length"), F.max("modificationTime")).first())

    try:
        return listed("parquet")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return listed("csv")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (or ``.csv``) with its declared columns."""
    schema = SCHEMAS.get(name)
    try:
        df = spark.read.parquet(table_path(folder, name))
    except AnalysisException as exc:
        if schema is None or exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_csv_table(spark, table_path(folder, name, "csv"), schema)
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_positions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "positions")


def read_harbour_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Reports that harbours' own receivers heard."""
    return read_table(spark, folder, "harbour_positions")


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zone rows as exported; columns other than the required ones may be absent."""
    df = spark.read.parquet(table_path(folder, "zones"))
    return df


def read_zone_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "zone_attributes")


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "requests")
