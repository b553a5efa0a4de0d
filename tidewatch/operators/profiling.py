"""Data profiling: column statistics, label counts, histograms and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.operators.quantiles import aggregate_with_quantiles


def _clean(c: str, dtype: str) -> F.Column:
    col = F.col(c)
    if dtype in ("double", "float"):
        return F.when(~F.isnan(col), col)
    return col


#: Size of a stored quantile sketch; the rank error of a quantile is below 0.1 % of the values (at 99 % confidence).
SKETCH_SIZE = 8_192
FILE_PROFILE = (
    "file string, changed timestamp, column_name string, nulls bigint, count bigint, mean double, spread double, min double, max double, sketch binary"
)


def file_profiles(df: DataFrame) -> DataFrame:
    """One row per file of ``df`` and column, from which the profile of any set of files can be put together.

    ``spread`` is the sum of squares around the mean, and ``sketch`` holds the
    quantiles. Both, like the mean, are null for columns that are no numbers.
    """
    aggs, rows = [], []
    for i, (name, dtype) in enumerate(df.dtypes):
        v, number = _clean(name, dtype), dtype in ("double", "float")
        found = {"nulls": F.count_if(v.isNull())}
        if number:
            found |= {"count": F.count(v), "mean": F.avg(v), "spread": F.var_pop(v) * F.count(v), "min": F.min(v), "max": F.max(v), "sketch": F.kll_sketch_agg_double(v.cast("double"), F.lit(SKETCH_SIZE))}
        aggs += [x.alias(f"{what}_{i}") for what, x in found.items()]
        values = [(F.col(f"{part}_{i}") if part in found else F.lit(None)).cast(kind).alias(part) for part, kind in (c.split() for c in FILE_PROFILE.split(", ")[3:])]
        rows.append(F.struct(F.lit(name).alias("column_name"), *values))
    per_file = df.groupBy(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("changed")).agg(*aggs)
    return per_file.select("file", "changed", F.inline(F.array(*rows)))


def merged_profile(profiles: DataFrame) -> DataFrame:
    """The profile of all files of ``profiles`` together, with the columns of ``column_profile``."""
    n = F.col("count")
    whole = Window.partitionBy("column_name")
    centred = profiles.withColumn("centre", F.sum(n * F.col("mean")).over(whole) / F.nullif(F.sum(n).over(whole), F.lit(0)))
    spread = F.sum(F.col("spread") + n * (F.col("mean") - F.col("centre")) ** 2)
    merged = centred.groupBy("column_name").agg(
        F.sum("nulls").alias("nulls"), F.sum("count").alias("count"), F.max("centre").alias("mean"), spread.alias("spread"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double(F.when(n > 0, F.col("sketch"))).alias("sketch"),
    )
    quantile = lambda q: F.when(n > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q)))
    return merged.select(
        "column_name", "nulls", "count", "mean", F.when(n > 1, F.sqrt(F.col("spread") / (n - 1))).alias("std"), "min", "max",
        quantile(0.5).alias("median"), quantile(0.25).alias("q25"), quantile(0.75).alias("q75"),
    )


def column_profile(df: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """One row per column: null count (NaN counted as null) and, for double columns,
    count, mean, sample std, min, max, median, q25 and q75 of the non-null values.

    All statistics come from a single aggregation over the table; with
    ``approximate`` the quantiles use a bounded-memory sketch whose rank
    error is at most count / ``accuracy``.
    """
    aggs = []
    numeric = []
    specs = []
    for name, dtype in df.dtypes:
        v = _clean(name, dtype)
        aggs.append(F.count_if(v.isNull()).alias(f"{name}__nulls"))
        if dtype in ("double", "float"):
            numeric.append(name)
            aggs += [
                F.count(v).alias(f"{name}__count"),
                F.avg(v).alias(f"{name}__mean"),
                F.stddev_samp(v).alias(f"{name}__std"),
                F.min(v).alias(f"{name}__min"),
                F.max(v).alias(f"{name}__max"),
            ]
            if approximate:
                aggs.append(F.percentile_approx(v, [0.5, 0.25, 0.75], accuracy).cast("array<double>").alias(f"{name}__q"))
            else:
                specs += [(name, p, f"{name}__q{i}") for i, p in enumerate((0.5, 0.25, 0.75))]
    if approximate:
        wide = df.agg(*aggs)
    else:
        # Exact quantiles of the whole table come from the size-aware selection.
        wide = aggregate_with_quantiles(df, [], aggs, specs)
        wide = wide.select(
            "*", *[F.array(*[F.col(f"{n}__q{i}") for i in range(3)]).alias(f"{n}__q") for n in numeric]
        )
    rows = []
    for name, dtype in df.dtypes:
        if name in numeric:
            rows.append(
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"{name}__nulls").cast("long").alias("nulls"),
                    F.col(f"{name}__count").cast("long").alias("count"),
                    F.col(f"{name}__mean").alias("mean"),
                    F.col(f"{name}__std").alias("std"),
                    F.col(f"{name}__min").cast("double").alias("min"),
                    F.col(f"{name}__max").cast("double").alias("max"),
                    F.col(f"{name}__q")[0].alias("median"),
                    F.col(f"{name}__q")[1].alias("q25"),
                    F.col(f"{name}__q")[2].alias("q75"),
                )
            )
        else:
            nulls = [F.lit(None).cast("double")] * 7
            rows.append(
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"{name}__nulls").cast("long").alias("nulls"),
                    F.lit(None).cast("long").alias("count"),
                    *[n.alias(a) for n, a in zip(nulls, ("mean", "std", "min", "max", "median", "q25", "q75"))],
                )
            )
    return wide.select(F.inline(F.array(*rows)))


def dataset_overview(labelled: DataFrame) -> DataFrame:
    """Rows, distinct vessels, time range, positives and their share."""
    return labelled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("mmsi").alias("vessels"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_if(F.col("is_fishing_binary") == 1).alias("positives"),
    ).select(
        "rows", "vessels", "first_time", "last_time", F.col("positives").cast("long").alias("positives"),
        F.when(F.col("rows") > 0, F.col("positives") / F.col("rows")).alias("positive_share"),
    )


def label_counts(reports: DataFrame) -> DataFrame:
    """Frequency of each raw label value (null included) and of each binary label."""
    raw = reports.groupBy(F.col("is_fishing").alias("value")).count().select(F.lit("raw").alias("kind"), "value", "count")
    binary = (
        reports.filter(F.col("is_fishing") >= 0)
        .groupBy((F.col("is_fishing") > 0).cast("double").alias("value"))
        .count()
        .select(F.lit("binary").alias("kind"), "value", "count")
    )
    return raw.unionByName(binary).select("kind", "value", F.col("count").cast("long").alias("count"))


def hourly_activity(labelled: DataFrame) -> DataFrame:
    """Rows and fishing share per UTC hour of day."""
    return labelled.groupBy(F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("is_fishing_binary").alias("fishing_share")
    )


def histogram(df: DataFrame, column: str = "speed", bins: int = 30, by: str = "is_fishing_binary", classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Equal-width bin counts of ``column`` per class, empty bins included.

    Bin b holds lo_b <= x < hi_b and the last bin also holds the maximum; if
    all values are equal they fall in bin 1. The range is one aggregate row.
    """
    spark: SparkSession = df.sparkSession
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    grid = spark.createDataFrame([(int(c), b) for c in classes for b in range(1, bins + 1)], f"{by} int, bin int")
    if lo is None:
        return grid.select(by, "bin", F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"), F.lit(0).cast("long").alias("count"))
    width = (hi - lo) / bins
    x = F.col(column)
    # The bin is found with the same edges that are returned, so that rounding cannot part them.
    starts = F.array(*[F.lit(lo + i * width) for i in range(bins)])
    b = F.size(F.filter(starts, lambda start: start <= x)) if width > 0 else F.lit(1)
    counts = df.filter(x.isNotNull()).groupBy(F.col(by).cast("int").alias(by), b.cast("int").alias("bin")).count()
    edges = grid.select(
        by, "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        F.when(F.col("bin") == bins, F.lit(float(hi))).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
    )
    return edges.join(counts, [by, "bin"], "left").select(by, "bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def _pearson(a: F.Column, b: F.Column) -> F.Column:
    """Pearson r over rows where both are non-null; null for fewer than 2 rows or a constant side."""
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a), F.when(both, b)
    cov = F.covar_samp(x, y)
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when((F.count(x) >= 2) & (sx > 0) & (sy > 0), cov / (sx * sy))


def target_correlations(table: DataFrame, features: Sequence[str], target: str = "fishing_proportion") -> DataFrame:
    """Pearson r of each feature with ``target``, ranked both ways (ties by name)."""
    row = table.agg(*[_pearson(F.col(f).cast("double"), F.col(target).cast("double")).alias(f) for f in features])
    long = row.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("r")) for f in features])))
    ranked = long.withColumn(
        "rank_desc", F.when(F.col("r").isNotNull(), F.row_number().over(Window.orderBy(F.col("r").desc_nulls_last(), "feature")))
    ).withColumn(
        "rank_asc", F.when(F.col("r").isNotNull(), F.row_number().over(Window.orderBy(F.col("r").asc_nulls_last(), "feature")))
    )
    return ranked.select("feature", "r", F.col("rank_desc").cast("int"), F.col("rank_asc").cast("int"))


def correlation_matrix(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` (diagonal included), in long form, from one aggregation."""
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    row = table.agg(*[_pearson(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r{k}") for k, (a, b) in enumerate(pairs)])
    cells = []
    for k, (a, b) in enumerate(pairs):
        cells.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"r{k}").alias("r")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), F.col(f"r{k}").alias("r")))
    return row.select(F.inline(F.array(*cells)))


def example_trips(summary: DataFrame) -> DataFrame:
    """The first trip_id (text order) per behaviour band: fishing > 0.8, mixed in (0.4, 0.6), transit < 0.2."""
    p = F.col("fishing_proportion")
    band = F.when(p > 0.8, "fishing").when((p > 0.4) & (p < 0.6), "mixed").when(p < 0.2, "transit")
    return summary.withColumn("band", band).filter(F.col("band").isNotNull()).groupBy("band").agg(F.min("trip_id").alias("trip_id"))


def daily_vessel_counts(tracks: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Rows (exact) and distinct vessels (HyperLogLog estimate) per UTC day."""
    return tracks.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("mmsi", relative_error).alias("vessels")
    )
