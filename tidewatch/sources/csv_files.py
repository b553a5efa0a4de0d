"""CSV folders read as typed tables, with columns found by their header names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.parsing import nan_to_null


def _layouts(spark: SparkSession, path: str, required: list[str]) -> list[tuple[list[str], bool, list[str]]]:
    """Header names, whether fields hold line breaks, and files of each kind; every file that is not empty must have all required names."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select("value", F.col("_metadata.file_path").alias("file"))
    names = F.transform(F.split(F.regexp_replace("value", '["\ufeff\r]', ""), ","), F.trim)
    is_header = F.col("value").contains(required[0]) & (F.size(F.array_except(F.array(*[F.lit(c) for c in required]), names)) == 0)
    # A field that goes on in the next line leaves a quote open.
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    files = lines.groupBy("file").agg(F.max(F.when(is_header, names)).alias("names"), F.bool_or(quotes % 2 == 1).alias("broken"))
    file = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    found = files.groupBy("names", "broken").agg(F.collect_set(file).alias("files")).collect()
    lacking = sum(len(r.files) for r in found if r.names is None)
    if lacking:
        raise ValueError(f"{lacking} of {sum(len(r.files) for r in found)} CSV files in {path} lack one of the columns {required}")
    return [(list(r.names), r.broken, list(r.files)) for r in found]


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A row for each record of the CSV files under ``path``, on local or shared storage.

    Files may order their columns differently and hold more than ``schema``
    names; what is more is dropped. Empty fields and NaN numbers are null, and
    other text is kept as it is, with spaces, quotes and line breaks. The
    session must run in UTC. One pass over the text finds the headers, and
    files with the same header are then read together, by many tasks each
    unless fields hold line breaks.
    """

    def typed(field: T.StructField):
        value = F.nullif(F.col(f"`{field.name}`"), F.lit("")).cast(field.dataType)
        return (nan_to_null(value) if isinstance(field.dataType, T.DoubleType) else value).alias(field.name)

    table = spark.createDataFrame([], schema)
    for names, broken, files in _layouts(spark, path, schema.fieldNames()):
        text = T.StructType([T.StructField(name, T.StringType()) for name in names])
        rows = spark.read.schema(text).csv(files, header=True, multiLine=broken, escape='"')
        table = table.union(rows.select(*[typed(f) for f in schema.fields]))
    return table
