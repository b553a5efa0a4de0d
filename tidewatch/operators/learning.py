"""Fishing classifiers on Spark ML: training, feature selection, validation and scoring."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.rules import DEFAULT_CONFIDENCE, DEFAULT_THRESHOLD, confidence_level, fishing_flag
from tidewatch.operators import evaluation
from tidewatch.session import ensure_checkpoint_dir

LABEL = "label"
SEED = 42
POINT_MODEL_INPUTS = ["speed", "course", "distance_from_shore", "distance_from_port", "hour", "day_of_week", "month", "lat", "lon"]
DEFAULT_MODEL_VERSION = "1.0"


def forest(features: Sequence[str], trees: int = 100, depth: int = 10, min_instances: int = 5, seed: int = SEED) -> Pipeline:
    """Assembler plus random forest over ``features`` with a 0/1 ``label`` column."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    rf = RandomForestClassifier(
        featuresCol="features",
        labelCol=LABEL,
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=min_instances,
        seed=seed,
        probabilityCol="probability",
        # Each pass over the rows takes as many nodes as fit this memory, and finds each row's nodes stored.
        maxMemoryInMB=1024,
        cacheNodeIds=True,
    )
    return Pipeline(stages=[assembler, rf])


def fishing_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``p``, the probability of class 1; the model's own columns are dropped."""
    scored = model.transform(rows)
    # A forest fitted on one class only has a one-element probability vector: P(fishing) is then 0.
    p = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
    return scored.withColumn("p", p).drop("features", "rawPrediction", "probability", "prediction")


def importances(model: PipelineModel, features: Sequence[str], spark: SparkSession) -> DataFrame:
    """Impurity importance per feature, ranked from 1 (ties by name)."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    df = spark.createDataFrame([(f, float(v)) for f, v in zip(features, values)], "feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature")))
    return df.withColumn("rank", rank.cast("int"))


def select_features(trips: DataFrame, features: Sequence[str], keep: int = 15, trees: int = 100) -> DataFrame:
    """Rank features by a forest's impurity importance; the top ``keep`` are kept.

    The ranking is one row per feature, a table as small as the feature list.
    """
    model = forest(features, trees=trees).fit(trips)
    ranked = importances(model, features, trips.sparkSession)
    return ranked.withColumn("kept", F.col("rank") <= keep)


def kept_features(ranking: DataFrame) -> list[str]:
    return [r["feature"] for r in ranking.filter("kept").orderBy("rank").collect()]


def fold_quotas(vessels_by_size: Sequence[tuple[int, int]], k: int) -> list[tuple[int, int, int, int]]:
    """How many vessels of each trip count every fold gets: rows of trip count, fold, first and last rank.

    The largest vessels are dealt first, each to the fold with the fewest trips.
    """
    totals, out = [0] * k, []
    for size, vessels in sorted(vessels_by_size, reverse=True):
        got = [0] * k
        while vessels:
            low = min(range(k), key=lambda f: totals[f])
            # Folds that are level take turns, so whole turns can be dealt at once.
            turns, to = (vessels // k, range(k)) if vessels >= k and max(totals) - totals[low] < size else (1, [low])
            for f in to:
                got[f] += turns
                totals[f] += turns * size
            vessels -= turns * len(to)
        first = 1
        for f in range(k):
            if got[f]:
                out.append((size, f + 1, first, first + got[f] - 1))
            first += got[f]
    return out


def deal_folds(trips: DataFrame, k: int = 5, vessel: str = "mmsi") -> DataFrame:
    """Fold number 1..k per vessel, with trip counts as even as dealing whole vessels allows.

    The driver sees one row per distinct trip count, not the vessels.
    """
    sizes = trips.groupBy(vessel).agg(F.count(F.lit(1)).alias("_trips"))
    quotas = fold_quotas([(r["_trips"], r["count"]) for r in sizes.groupBy("_trips").count().collect()], k)
    table = trips.sparkSession.createDataFrame(quotas, "_trips bigint, fold int, _first bigint, _last bigint")
    ranked = sizes.withColumn("_rank", F.row_number().over(Window.partitionBy("_trips").orderBy(vessel)))
    return ranked.join(table, "_trips").where("_rank between _first and _last").select(vessel, "fold")


def cross_validate(trips: DataFrame, features: Sequence[str], k: int = 5, trees: int = 200, depth: int = 10, vessel: str = "mmsi") -> DataFrame:
    """Vessel-disjoint k-fold validation: per fold test trips, accuracy and class-1 F1, plus fold 0 with means and population stds."""
    folds = deal_folds(trips, k, vessel)
    # Every fit reads its rows several times, so folds are dealt once and stored.
    # A checkpoint keeps the order of the rows, on which a forest's draws depend.
    ensure_checkpoint_dir(trips.sparkSession)
    data = trips.join(folds, vessel).select("fold", LABEL, *features).checkpoint(eager=True)

    def run_fold(fold: int) -> tuple[int, int, float, float]:
        train = data.filter(F.col("fold") != fold)
        test = data.filter(F.col("fold") == fold)
        model = forest(features, trees=trees, depth=depth).fit(train)
        scored = fishing_probability(model, test).withColumn("predicted", evaluation.predicted_class("p"))
        m = evaluation.accuracy_and_f1(scored, actual=LABEL).first()
        return fold, int(m["n"]), float(m["accuracy"]), float(m["f1"])

    # Folds are independent fits; submitting them from threads lets Spark run their jobs side by side.
    with ThreadPoolExecutor(max_workers=k) as pool:
        rows = list(pool.map(run_fold, range(1, k + 1)))
    spark = trips.sparkSession
    per_fold = spark.createDataFrame(rows, "fold int, test_trips bigint, accuracy double, f1 double")
    summary = per_fold.agg(
        F.lit(0).alias("fold"),
        F.sum("test_trips").cast("long").alias("test_trips"),
        F.avg("accuracy").alias("accuracy"),
        F.avg("f1").alias("f1"),
        F.stddev_pop("accuracy").alias("accuracy_std"),
        F.stddev_pop("f1").alias("f1_std"),
    )
    per_fold = per_fold.withColumn("accuracy_std", F.lit(None).cast("double")).withColumn("f1_std", F.lit(None).cast("double"))
    return summary.unionByName(per_fold)


def save_model(model: PipelineModel, path: str, metadata: dict) -> None:
    """Write the fitted pipeline and its metadata (feature order, metrics, thresholds)."""
    model.write().overwrite().save(os.path.join(path, "model"))
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(metadata),)], "metadata string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "metadata")
    )


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """Load a saved model; missing metadata gives the defaults. A missing model fails."""
    model_dir = os.path.join(path, "model")
    try:
        model = PipelineModel.load(model_dir)
    except Exception as exc:
        raise RuntimeError(f"fishing model could not be loaded from {model_dir}") from exc
    meta: dict = {}
    try:
        text = spark.read.text(os.path.join(path, "metadata")).first()
        if text is not None:
            meta = json.loads(text[0])
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    meta.setdefault("model_version", DEFAULT_MODEL_VERSION)
    meta.setdefault("classification_threshold", DEFAULT_THRESHOLD)
    thresholds = dict(DEFAULT_CONFIDENCE)
    thresholds.update(meta.get("confidence_thresholds") or {})
    meta["confidence_thresholds"] = thresholds
    if "feature_names" not in meta:
        meta["feature_names"] = list(model.stages[0].getInputCols())
    meta["feature_count"] = len(meta["feature_names"])
    return model, meta


def score_groups(model: PipelineModel, meta: dict, features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One probability per group from its feature row, with flag and confidence.

    Each group is scored once (its features are constant over its points),
    then joined to the points by the caller.
    """
    names = meta["feature_names"]
    missing = [n for n in names if n not in features.columns]
    if missing:
        raise ValueError(f"features {missing} are not available for scoring")
    scored = fishing_probability(model, features.select(*dict.fromkeys([*keys, *names])))
    th = meta["confidence_thresholds"]
    return scored.select(
        *keys,
        F.col("p").alias("fishing_probability"),
        fishing_flag("p", meta["classification_threshold"]).alias("is_fishing"),
        confidence_level("p", th["high"], th["medium"]).alias("confidence"),
        F.lit(str(meta["model_version"])).alias("model_version"),
    )
