"""Clustering of trips: scaling, k-means and cluster quality scores.

Vectors are ``array<double>`` columns for the operators written here and
ML ``Vector`` columns only at the boundary of Spark ML estimators.

All-pairs measures (silhouettes) never emit pair rows: rows are dealt into
blocks, each (left block, right block) pair meets in one task through a
cogrouped shuffle, and the task returns per-row, per-cluster distance sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators import ward
from tidewatch.operators.quantiles import aggregate_with_quantiles

SEED = 42
VECTOR = "features"

# Rows in one block of the blocked all-pairs computations. Each row is sent to
# every block of the other side, so large tables get larger blocks, not more.
BLOCK_ROWS = 4096
USUAL_BLOCKS = 16
MAX_BLOCK_ROWS = 65_536

# Rows that one task of a k-means pass takes. A fit makes many short passes, and
# with fewer rows a task costs more to start than to run.
KMEANS_TASK_ROWS = 20_000

# Groups of rows that a hierarchical tree joins.
MICRO_CLUSTERS = 1_000


def standardize(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("trip_id",)) -> DataFrame:
    """z-scores with the population standard deviation; a constant column becomes 0.

    One global aggregate gives every mean and deviation (partial per task);
    its single row of numbers becomes literals of the scaling projection.
    """
    stats = df.agg(
        *[F.avg(c).alias(f"_m_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"_s_{i}") for i, c in enumerate(columns)],
    ).first()
    out = []
    for i, c in enumerate(columns):
        m, s = stats[f"_m_{i}"], stats[f"_s_{i}"]
        if m is None or s is None or not s > 0:
            z = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            z = (F.col(c).cast("double") - F.lit(float(m))) / F.lit(float(s))
        out.append(z.alias(c))
    return df.select(*keys, *out)


def as_array(df: DataFrame, columns: Sequence[str], name: str = VECTOR) -> DataFrame:
    return df.withColumn(name, F.array(*[F.col(c).cast("double") for c in columns]))


def _ml_vectors(df: DataFrame, vector: str) -> DataFrame:
    return df.withColumn("_vec", array_to_vector(F.col(vector)))


def kmeans_fit(df: DataFrame, k: int, vector: str = VECTOR, starts: int = 10, seed: int = SEED, max_iter: int = 100):
    """Best of ``starts`` seeded k-means fits by within-cluster sum of squares."""
    tasks = max(1, math.ceil(df.count() / KMEANS_TASK_ROWS))
    data = _ml_vectors(df, vector).select("_vec").coalesce(tasks)

    def fit(i: int):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, featuresCol="_vec", predictionCol="cluster").fit(data)
        return model, model.summary.trainingCost

    # The starts are independent fits; threads let Spark run their jobs side by side.
    with ThreadPoolExecutor(max_workers=starts) as pool:
        fits = list(pool.map(fit, range(starts)))
    best = None
    for model, cost in fits:
        if best is None or cost < best[1]:
            best = (model, cost)
    return best


def kmeans(df: DataFrame, k: int = 4, vector: str = VECTOR, keys: Sequence[str] = ("trip_id",), starts: int = 10, seed: int = SEED) -> DataFrame:
    """Cluster per row (0..k-1) from the best of ``starts`` k-means fits."""
    model, _ = kmeans_fit(df, k, vector, starts, seed)
    return model.transform(_ml_vectors(df, vector)).select(*keys, F.col("cluster").cast("int").alias("cluster"))


def hierarchical_clusters(df: DataFrame, k: int = 4, vector: str = VECTOR, key: str = "trip_id", seed: int = SEED) -> DataFrame:
    """At most ``k`` clusters of Ward's tree over all rows, numbered from 1.

    The tree joins up to MICRO_CLUSTERS small groups, found by one k-means fit,
    and each row goes where its group goes. With fewer distinct rows than
    groups, each is a group of its own, and the tree is Ward's own.
    """
    filled = F.transform(vector, lambda x: F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0)))
    rows = df.select(F.col(key).alias("name"), filled.alias("v")).checkpoint(eager=True)
    if rows.select("v").distinct().limit(MICRO_CLUSTERS + 1).count() <= MICRO_CLUSTERS:
        grouped = rows.withColumn("group", F.min("name").over(Window.partitionBy("v")))
    else:
        data = rows.withColumn("_vec", array_to_vector("v"))
        model = KMeans(k=MICRO_CLUSTERS, seed=seed, maxIter=10, featuresCol="_vec", predictionCol="_near").fit(data)
        grouped = model.transform(data).withColumn("group", F.min("name").over(Window.partitionBy("_near"))).drop("_vec")
    grouped = grouped.select("name", "group", "v").checkpoint(eager=True)
    sizes = {r.group: r.n for r in grouped.groupBy("group").agg(F.count(F.lit(1)).alias("n")).collect()}
    means = {g: [] for g in sizes}
    for r in grouped.select("group", F.posexplode("v").alias("i", "x")).groupBy("group", "i").agg(F.avg("x").alias("x")).orderBy("i").collect():
        means[r.group].append(r.x)
    names = sorted(sizes)
    merges = ward.merge_all(names, np.array([sizes[g] for g in names]), np.array([means[g] for g in names])) if names else []
    numbers = ward.ward_clusters([(absorbed, kept, height) for absorbed, kept, _, height in merges], names, k)
    table = df.sparkSession.createDataFrame(list(numbers.items()), "group string, cluster int")
    return grouped.join(F.broadcast(table), "group").select(F.col("name").alias(key), "cluster")


def pca(df: DataFrame, vector: str = VECTOR, keys: Sequence[str] = ("trip_id",), components: int = 2) -> DataFrame:
    """Projections on the leading principal components and their explained variance ratios.

    The input is expected centred (standardised), so projections have mean 0.
    """
    data = _ml_vectors(df, vector)
    model = PCA(k=components, inputCol="_vec", outputCol="_pc").fit(data)
    ratios = [float(x) for x in model.explainedVariance.toArray()]
    pcs = vector_to_array(F.col("_pc"))
    return model.transform(data).select(
        *keys,
        *[pcs[i].alias(f"pc{i + 1}") for i in range(components)],
        *[F.lit(ratios[i]).alias(f"explained_ratio_{i + 1}") for i in range(components)],
    )


def _distance_sums(left: np.ndarray, right: np.ndarray, member: np.ndarray) -> np.ndarray:
    """For each left row and each column of ``member``, the sum of distances to the right rows in it."""
    centre = right.mean(axis=0)
    left, right = left - centre, right - centre
    long_left, long_right = (left * left).sum(axis=1), (right * right).sum(axis=1)
    out = np.empty((len(left), member.shape[1]))
    # Left rows per step, so that the step's distances stay near 32 MB.
    step = max(1, (1 << 22) // len(right))
    for start in range(0, len(left), step):
        rows = slice(start, start + step)
        lengths = long_left[rows, None] + long_right
        squares = lengths - 2 * (left[rows] @ right.T)
        # What is left of equal vectors after rounding is no distance.
        out[rows] = np.sqrt(np.where(squares > 1e-13 * lengths, squares, 0.0)) @ member
    return out


def block_count(rows: int) -> int:
    """Blocks for ``rows`` rows: ``USUAL_BLOCKS`` at most, unless these would pass ``MAX_BLOCK_ROWS`` rows."""
    return max(1, min(USUAL_BLOCKS, math.ceil(rows / BLOCK_ROWS)), math.ceil(rows / MAX_BLOCK_ROWS))


def silhouettes(df: DataFrame, clusterings: Sequence[str], key: str = "trip_id", vector: str = VECTOR, scored: DataFrame | None = None) -> DataFrame:
    """One row: for each column of cluster numbers, the mean silhouette with Euclidean distance.

    All clusterings share one pass over the pairs of rows. ``scored`` limits
    the rows that are scored, each against all rows of ``df``. A row alone in
    its cluster scores 0; with fewer than two clusters the result is null.
    Blocks of rows (:func:`block_count`) meet in one cogrouped shuffle, which
    returns sums of distances for each row and cluster, never a pair.
    """

    def slim(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(key).cast("string").alias("row_id"), F.array(*[F.col(c).cast("int") for c in clusterings]).alias("clusters"), F.col(vector).alias("vec"))

    left, right = slim(df if scored is None else scored), slim(df)
    sizes = [(r.which, r.cluster, r.n) for r in right.select(F.posexplode("clusters").alias("which", "cluster")).groupBy("which", "cluster").agg(F.count(F.lit(1)).alias("n")).collect()]
    sizes = sorted(x for x in sizes if x[1] is not None)
    place = {(which, cluster): i for i, (which, cluster, _) in enumerate(sizes)}
    bl, br = (block_count(rows.count()) for rows in (left, right))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("row_id"), F.lit(n)).cast("int")

    lhs = left.withColumn("_bl", block(bl)).withColumn("_br", F.explode(F.sequence(F.lit(0), F.lit(br - 1))))
    rhs = right.withColumn("_br", block(br)).withColumn("_bl", F.explode(F.sequence(F.lit(0), F.lit(bl - 1))))
    sums = [f"s{i}" for i in range(len(sizes))]

    def pair(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        if lp.empty or rp.empty:
            return pd.DataFrame({c: [] for c in ["row_id", "clusters", *sums]})
        member = np.zeros((len(rp), len(sizes)))
        for i, clusters in enumerate(rp["clusters"]):
            for which, cluster in enumerate(clusters):
                if (which, cluster) in place:
                    member[i, place[which, cluster]] = 1
        xl, xr = (np.vstack(side["vec"].to_numpy()).astype(float) for side in (lp, rp))
        found = pd.DataFrame(_distance_sums(xl, xr, member), columns=sums)
        return pd.concat([lp[["row_id", "clusters"]].reset_index(drop=True), found], axis=1)

    schema = ", ".join(["row_id string", "clusters array<int>", *[f"{c} double" for c in sums]])
    found = lhs.groupBy("_bl", "_br").cogroup(rhs.groupBy("_bl", "_br")).applyInPandas(pair, schema)
    total = found.groupBy("row_id", "clusters").agg(*[F.sum(c).alias(c) for c in sums]) if sums else found

    def score(which: int) -> Column:
        """The silhouette of a row: how much nearer its own cluster is than the nearest other."""
        mine = F.col("clusters")[which]
        there = [(cluster, n, F.col(f"s{place[w, cluster]}")) for w, cluster, n in sizes if w == which]
        if len(there) < 2:
            return F.lit(None).cast("double")
        a = F.coalesce(*[F.when(mine == cluster, total_distance / (n - 1) if n > 1 else F.lit(-1.0)) for cluster, n, total_distance in there])
        b = F.least(*[F.when(mine != cluster, total_distance / n) for cluster, n, total_distance in there])
        return F.when((a < 0) | (F.greatest(a, b) == 0), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))

    return total.agg(*[F.avg(score(i)).alias(c) for i, c in enumerate(clusterings)])


def silhouette(df: DataFrame, key: str = "trip_id", vector: str = VECTOR, cluster: str = "cluster") -> DataFrame:
    """One row: mean silhouette with Euclidean distance; null with fewer than two clusters."""
    return silhouettes(df, [cluster], key, vector).select(F.col(cluster).alias("silhouette"))


def sample_by_hash(df: DataFrame, key: str, n: int, seed: int = SEED) -> DataFrame:
    """The ``n`` rows with the lowest seeded hash of ``key`` (all rows if fewer)."""
    h = F.xxhash64(F.lit(seed), F.col(key).cast("string"))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def silhouette_estimate(df: DataFrame, key: str = "trip_id", vector: str = VECTOR, cluster: str = "cluster", sample: int = 10_000, seed: int = SEED) -> DataFrame:
    """Mean silhouette over a seeded hash sample of rows, each scored against all rows."""
    picked = sample_by_hash(df, key, sample, seed)
    scores = silhouettes(df, [cluster], key, vector, scored=picked)
    return scores.select(F.col(cluster).alias("silhouette"), F.lit(picked.count()).cast("long").alias("sampled_trips"))


def _long_form(df: DataFrame, vector: str, cluster: str) -> DataFrame:
    return df.select(F.col(cluster).alias("cluster"), F.posexplode(vector).alias("dim", "x"))


def calinski_harabasz(df: DataFrame, vector: str = VECTOR, cluster: str = "cluster") -> DataFrame:
    """(B / (k - 1)) / (W / (n - k)) from grouped means and variances; null if k < 2 or W = 0."""
    long = _long_form(df, vector, cluster)
    per = long.groupBy("cluster", "dim").agg(F.count("x").alias("nc"), F.avg("x").alias("mc"), F.var_pop("x").alias("vc"))
    overall = long.groupBy("dim").agg(F.avg("x").alias("m"))
    terms = per.join(overall, "dim").agg(
        F.sum(F.col("nc") * (F.col("mc") - F.col("m")) * (F.col("mc") - F.col("m"))).alias("B"),
        F.sum(F.col("nc") * F.col("vc")).alias("W"),
        F.sum(F.when(F.col("dim") == 0, F.col("nc"))).alias("n"),
        F.count_distinct("cluster").alias("k"),
    )
    n, k = F.col("n"), F.col("k")
    score = F.when((k >= 2) & (F.col("W") > 0) & (n > k), (F.col("B") / (k - 1)) / (F.col("W") / (n - k)))
    return terms.select(score.alias("calinski_harabasz"))


def inertia(df: DataFrame, vector: str = VECTOR, cluster: str = "cluster") -> DataFrame:
    """Within-cluster sum of squared distances to the cluster means."""
    long = _long_form(df, vector, cluster)
    per = long.groupBy("cluster", "dim").agg(F.count("x").alias("nc"), F.var_pop("x").alias("vc"))
    return per.agg(F.coalesce(F.sum(F.col("nc") * F.col("vc")), F.lit(0.0)).alias("inertia"))


def one_hot(df: DataFrame, cluster: str = "cluster", keys: Sequence[str] = ("trip_id",)) -> DataFrame:
    """Indicator array over the sorted distinct cluster values (none dropped), and those values."""
    values = df.agg(F.sort_array(F.collect_set(F.col(cluster).cast("int"))).alias("values")).withColumn("_one", F.lit(1))
    # One row of distinct cluster values, attached to every row by a broadcast equi-join.
    joined = df.withColumn("_one", F.lit(1)).join(F.broadcast(values), "_one")
    indicators = F.transform("values", lambda v: (v == F.col(cluster)).cast("int"))
    return joined.select(*keys, "values", indicators.alias("indicators"))



# ---------------------------------------------------------------- cluster descriptions

def cluster_profile(trips: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Per cluster: size, share, fishing rate, and means of movement and distance measures."""
    total = trips.agg(F.count(F.lit(1)).alias("_n")).first()["_n"]
    agg = trips.groupBy(F.col(cluster).cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg((F.col("fishing_proportion") > 0.5).cast("double")).alias("fishing_rate"),
        F.avg("fishing_proportion").alias("fishing_proportion_mean"),
        F.stddev_samp("fishing_proportion").alias("fishing_proportion_std"),
        F.avg("duration_hours").alias("duration_mean"),
        F.stddev_samp("duration_hours").alias("duration_std"),
        F.avg("point_count").alias("point_count_mean"),
        F.avg("speed_mean").alias("speed_mean"),
        F.avg("speed_std").alias("speed_std_mean"),
        F.avg("path_efficiency").alias("path_efficiency_mean"),
        F.avg("course_changes_per_hour").alias("course_changes_per_hour_mean"),
        F.avg("distance_from_shore_mean").alias("distance_from_shore_mean"),
        F.avg("distance_from_port_mean").alias("distance_from_port_mean"),
    )
    return agg.select(
        "cluster",
        F.col("trips").cast("long").alias("trips"),
        (F.col("trips") / F.lit(float(total or 1))).alias("share"),
        "fishing_rate",
        "fishing_proportion_mean",
        "fishing_proportion_std",
        "duration_mean",
        "duration_std",
        "point_count_mean",
        "speed_mean",
        "speed_std_mean",
        "path_efficiency_mean",
        "course_changes_per_hour_mean",
        "distance_from_shore_mean",
        "distance_from_port_mean",
    )


def cluster_box_stats(trips: DataFrame, feature: str = "speed_mean", cluster: str = "cluster") -> DataFrame:
    """Per cluster: quartiles (linear), 1.5 IQR whiskers and the number of values outside them."""
    rows = trips.select(F.col(cluster).cast("int").alias("cluster"), F.col(feature).cast("double").alias("x")).filter(F.col("x").isNotNull())
    quart = aggregate_with_quantiles(rows, ["cluster"], [], [("x", 0.25, "q1"), ("x", 0.5, "median"), ("x", 0.75, "q3")])
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    inside = (F.col("x") >= lo) & (F.col("x") <= hi)
    return rows.join(quart, "cluster").groupBy("cluster", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("x"))).alias("upper_whisker"),
        F.count_if(~inside).cast("long").alias("outliers"),
    )


def interpret_clusters(profile: DataFrame) -> DataFrame:
    """A behaviour name per cluster from fishing rate, mean speed and path efficiency."""
    r, s, e = F.col("fishing_rate"), F.col("speed_mean"), F.col("path_efficiency_mean")
    name = (
        F.when((r > 0.8) & (s < 5) & (e < 0.7), F.lit("Active Fishing Operations"))
        .when((r > 0.7) & (s < 6) & (e < 0.8), F.lit("Mixed Fishing/Transit"))
        .when((r < 0.4) & (s > 7) & (e > 0.9), F.lit("Pure Transit/Travel"))
        .when((r > 0.6) & (s < 4), F.lit("Intensive Fishing (Slow)"))
        .otherwise(F.lit("Mixed Operations"))
    )
    return profile.select("cluster", name.alias("interpretation"))


def cluster_anova(trips: DataFrame, features: Sequence[str], cluster: str = "cluster") -> DataFrame:
    """One-way ANOVA per feature across clusters: F, its upper-tail p and significance stars."""
    from tidewatch.functions.stats import f_upper_tail

    long = trips.select(
        F.col(cluster).cast("int").alias("cluster"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])).alias("_fx"),
    ).select("cluster", "_fx.feature", "_fx.x").filter(F.col("x").isNotNull())
    groups = long.groupBy("feature", "cluster").agg(F.count("x").alias("nc"), F.avg("x").alias("mc"), F.var_pop("x").alias("vc"))
    overall = long.groupBy("feature").agg(F.avg("x").alias("m"))
    parts = groups.join(overall, "feature").groupBy("feature").agg(
        F.sum(F.col("nc") * (F.col("mc") - F.col("m")) * (F.col("mc") - F.col("m"))).alias("between"),
        F.sum(F.col("nc") * F.col("vc")).alias("within"),
        F.sum("nc").alias("n"),
        F.count(F.lit(1)).alias("g"),
    )
    ok = (F.col("g") >= 2) & (F.col("within") > 0) & (F.col("n") > F.col("g"))
    f_stat = F.when(ok, (F.col("between") / (F.col("g") - 1)) / (F.col("within") / (F.col("n") - F.col("g"))))
    scored = parts.select(
        "feature", f_stat.alias("f_stat"), (F.col("g") - 1).cast("double").alias("d1"), (F.col("n") - F.col("g")).cast("double").alias("d2")
    )
    p = F.when(F.col("f_stat").isNotNull(), f_upper_tail(F.col("f_stat"), F.col("d1"), F.col("d2")))
    with_p = scored.withColumn("p_value", p)
    stars = (
        F.when(F.col("p_value") < 0.001, F.lit("***"))
        .when(F.col("p_value") < 0.01, F.lit("**"))
        .when(F.col("p_value") < 0.05, F.lit("*"))
        .otherwise(F.lit(""))
    )
    feats = trips.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _order int")
    return F.broadcast(feats).join(with_p, "feature", "left").orderBy("_order").select("feature", "f_stat", "p_value", stars.alias("stars"))
