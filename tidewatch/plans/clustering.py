"""Jobs that group trips by behaviour.

Two inputs are used:

* the scaled trip table: every numeric trip feature (median-imputed, the
  fishing share left out) as z-scores, for k-means, PCA and the
  hierarchical split;
* behaviour vectors: z-scored mean speed, speed spread and duration of
  trips of five or more reports, a low-dimensional space in which density
  clusters and silhouettes are computed.

Tables that iterative steps read many times are checkpointed to the shared
checkpoint folder first.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import clustering as C
from tidewatch.operators import density, evaluation, features, learning, ward
from tidewatch.plans import common, models
from tidewatch.plans import tracks as track_jobs

SCALED_COLUMNS = track_jobs.IMPUTE_COLUMNS
BEHAVIOUR_COLUMNS = ["speed_mean", "speed_std", "duration_hours"]
DBSCAN_EPS = (0.3, 0.5, 0.7, 1.0)
KS = tuple(range(2, 11))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every numeric trip feature as a z-score (population deviation); constant columns 0."""
    table = common.materialize(track_jobs.impute_median(spark, tables_dir))
    return C.standardize(table, SCALED_COLUMNS)


def scaled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scaled trip table as one array column per trip, stored for repeated passes."""
    return common.materialize(C.as_array(standardize(spark, tables_dir), SCALED_COLUMNS).select("trip_id", C.VECTOR))


def kmeans(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """k-means clusters of the scaled trips, best of ten seeded starts."""
    return C.kmeans(scaled_vectors(spark, tables_dir), k)


def _k_scores(spark: SparkSession, tables_dir: str, ks: tuple[int, ...] = KS) -> tuple[DataFrame, DataFrame]:
    """Scores per k, and the stored trips with a column ``k<k>`` of cluster numbers for each k."""
    vectors = scaled_vectors(spark, tables_dir)
    # Each k is independent; a few are fitted side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        fits = list(pool.map(lambda k: C.kmeans_fit(vectors, k), ks))
    clustered = vectors.withColumn("_vec", C.array_to_vector(C.VECTOR))
    for k, (model, _) in zip(ks, fits, strict=True):
        clustered = model.transform(clustered).withColumn(f"k{k}", F.col("cluster").cast("int")).drop("cluster")
    clustered = common.materialize(clustered.drop("_vec"))
    apart = C.silhouettes(clustered, [f"k{k}" for k in ks]).first()
    rows = [(k, float(cost), apart[f"k{k}"], C.calinski_harabasz(clustered, cluster=f"k{k}").first()[0]) for k, (_, cost) in zip(ks, fits, strict=True)]
    known = [(-sil, k) for k, _, sil, _ in rows if sil is not None]
    chosen = min(known)[1] if known else None
    table = spark.createDataFrame([(*r, r[0] == chosen) for r in rows], "k int, inertia double, silhouette double, calinski_harabasz double, chosen boolean")
    return table, clustered


def choose_k(spark: SparkSession, tables_dir: str, ks: tuple[int, ...] = KS) -> DataFrame:
    """Inertia, silhouette and Calinski-Harabasz for each k; the best silhouette is chosen."""
    return _k_scores(spark, tables_dir, ks)[0]


def pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled trips projected on their two leading principal components."""
    return C.pca(scaled_vectors(spark, tables_dir))


def hierarchical_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """At most ``k`` hierarchical clusters of the scaled trips by Ward's method, numbered from 1."""
    return C.hierarchical_clusters(scaled_vectors(spark, tables_dir), k)


def ward_merge_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the scaled trips join into ever larger groups, one row per merge, and at what height."""
    return ward.ward_merges(scaled_vectors(spark, tables_dir))


def trip_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of five or more reports with the measures the cluster reports describe."""
    return common.materialize(track_jobs.trip_features(spark, tables_dir))


def behaviour_vectors(trips: DataFrame) -> DataFrame:
    """Trips with ``features``: z-scored mean speed, speed spread and duration."""
    scaled = C.standardize(trips, BEHAVIOUR_COLUMNS)
    return C.as_array(scaled, BEHAVIOUR_COLUMNS).select("trip_id", C.VECTOR)


def trip_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.materialize(behaviour_vectors(trip_table(spark, tables_dir)))


def dbscan(spark: SparkSession, tables_dir: str, eps: float = 0.5, min_samples: int = 10) -> DataFrame:
    """Density clusters of the behaviour vectors (noise -1) with the core flag."""
    return density.dbscan(trip_vectors(spark, tables_dir), eps, min_samples)


def dbscan_sweep(spark: SparkSession, tables_dir: str, eps_values: tuple[float, ...] = DBSCAN_EPS, min_samples: int = 10) -> DataFrame:
    """Cluster count, noise count and silhouette (noise left out) for each eps."""
    vectors = trip_vectors(spark, tables_dir)
    rows = []
    for eps in eps_values:
        labels = common.materialize(density.dbscan(vectors, eps, min_samples))
        counts = labels.agg(
            F.count_distinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).alias("n_clusters"),
            F.count_if(F.col("cluster") < 0).alias("n_noise"),
            F.count_if(F.col("cluster") >= 0).alias("n_kept"),
        ).first()
        sil = -1.0
        if counts["n_clusters"] > 1 and counts["n_kept"] > 10:
            kept = vectors.join(labels.filter(F.col("cluster") >= 0), "trip_id")
            value = C.silhouette(kept).first()["silhouette"]
            sil = -1.0 if value is None else float(value)
        rows.append((float(eps), int(counts["n_clusters"]), int(counts["n_noise"]), sil))
    top = max(r[3] for r in rows)
    best_eps = next(r[0] for r in rows if r[3] == top)
    return spark.createDataFrame(
        [(e, n, z, s, e == best_eps) for e, n, z, s in rows],
        "eps double, n_clusters bigint, n_noise bigint, silhouette double, best boolean",
    )


def one_hot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster indicators from the density clusters at eps 0.5, noise included."""
    return C.one_hot(dbscan(spark, tables_dir, 0.5))


def cluster_feature_lift(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Test accuracy of the trip forest with and without k-means cluster indicators.

    Both forests train on the same training vessels and are scored on the
    same test trips. Clusters come from the scaled trip features without the
    fishing share.
    """
    table = models.trip_table(spark, tables_dir)
    cols = models.SELECTION_FEATURES
    imputed = features.impute_median(table, cols).na.fill(0.0, cols)
    clusters = C.kmeans(C.as_array(C.standardize(imputed, cols), cols).select("trip_id", C.VECTOR), k)
    hot = C.one_hot(clusters).select("trip_id", "indicators")
    enriched = imputed.join(hot, "trip_id").select(
        "*", *[F.col("indicators")[i].cast("double").alias(f"cluster_{i}") for i in range(k)]
    )
    enriched = common.materialize(enriched)
    train = enriched.filter(F.col("split") == "train")
    test = enriched.filter(F.col("split") == "test")
    results = []
    for inputs in (cols, cols + [f"cluster_{i}" for i in range(k)]):
        model = learning.forest(inputs, trees=100, depth=10).fit(train)
        scored = learning.fishing_probability(model, test).withColumn("predicted", evaluation.predicted_class("p"))
        results.append(evaluation.accuracy_and_f1(scored, actual="label").first())
    base, enhanced = results
    return spark.createDataFrame(
        [(int(base["n"]), float(base["accuracy"]), float(enhanced["accuracy"]), float(enhanced["accuracy"]) - float(base["accuracy"]))],
        "test_trips bigint, baseline_accuracy double, enhanced_accuracy double, difference double",
    )


def cluster_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale, choose k by silhouette, cluster, then profile and name each cluster.

    One row per cluster: the chosen k, the profile measures and a behaviour name.
    """
    scores, clustered = _k_scores(spark, tables_dir)
    k = scores.filter("chosen").first()["k"]
    clusters = clustered.select("trip_id", F.col(f"k{k}").alias("cluster"))
    trips = trip_table(spark, tables_dir).join(clusters, "trip_id")
    profile = common.materialize(C.cluster_profile(trips))
    names = C.interpret_clusters(profile)
    return profile.join(names, "cluster").select(F.lit(k).alias("k"), "*")
