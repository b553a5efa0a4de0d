"""Zone tables exported as several files whose columns differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.zones import REQUIRED_ZONE_COLUMNS
from tidewatch.sources.tables import ZONES_SCHEMA


def merge_zone_exports(spark: SparkSession, path: str) -> DataFrame:
    """The marine zones (MARINE above 0) of all Parquet exports under ``path``, as one table.

    Columns are matched by name. One that an export lacks is null for its
    rows, and one that all lack is null throughout, but WDPAID, MARINE and
    PA_DEF must be in some export. Rows that are alike in two exports both stay.
    """
    merged = spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(path)
    missing = [c for c in REQUIRED_ZONE_COLUMNS if c not in merged.columns]
    if missing:
        raise ValueError(f"no zone export in {path} has columns {missing}")
    columns = [(F.col(f.name) if f.name in merged.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in ZONES_SCHEMA.fields]
    return merged.where(F.col("MARINE") > 0).select(*columns)
