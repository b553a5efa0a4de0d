"""Jobs that train, validate, store and apply the fishing classifiers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.rules import DEFAULT_CONFIDENCE, DEFAULT_THRESHOLD
from tidewatch.operators import cleaning, evaluation, features, learning, sampling, trips
from tidewatch.operators.quantiles import aggregate_with_quantiles
from tidewatch.plans import common
from tidewatch.plans import tracks as track_jobs
from tidewatch.session import work_path

DESCRIPTORS = {"trip_id", "mmsi", "start_time", "end_time", "fishing_proportion", "is_fishing"}
TRIP_MODEL_FEATURES = [c for c in features.TRIP_DESCRIPTORS if c in ("duration_hours", "point_count")] + (
    features.MOVEMENT_FEATURES + features.TEMPORAL_FEATURES + features.SPATIAL_FEATURES
)
SELECTION_FEATURES = track_jobs.IMPUTE_COLUMNS
DEFAULT_PREDICTION_TIME = dt.datetime(2024, 6, 1)

_trained: dict[tuple, str] = {}


def labelled_vessel_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test split of the vessels with labelled cleaned reports."""
    return sampling.vessel_split(common.labelled(spark, tables_dir).select("mmsi"))


def vessel_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_vessel_split(spark, tables_dir)


def row_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.row_split(common.labelled(spark, tables_dir)).select("msg_id", "split")


def trip_table(spark: SparkSession, tables_dir: str, min_points: int = 3) -> DataFrame:
    """Features of all trips of at least ``min_points`` reports, with a 0/1 ``label`` and each trip's vessel split."""
    table = track_jobs.trip_feature_inputs(spark, tables_dir, min_points).withColumn("label", F.col("is_fishing").cast("double"))
    return common.materialize(table.join(labelled_vessel_split(spark, tables_dir), "mmsi"))


def _impute_fit_on_train(table: DataFrame, columns: list[str]) -> DataFrame:
    medians = features.fit_medians(table.filter(F.col("split") == "train"), columns)
    medians = {k: (0.0 if v is None else v) for k, v in medians.items()}
    return features.impute_median(table, columns, medians)


def select_features(spark: SparkSession, tables_dir: str, keep: int = 15) -> DataFrame:
    """Importance ranking of the trip features on the training vessels; the top ``keep`` kept."""
    table = trip_table(spark, tables_dir)
    cols = SELECTION_FEATURES
    imputed = features.impute_median(table, cols).na.fill(0.0, cols)
    return learning.select_features(imputed.filter(F.col("split") == "train"), cols, keep=keep)


def train_trip_model(
    spark: SparkSession,
    tables_dir: str,
    candidates: list[str] | None = None,
    output_dir: str | None = None,
    keep: int = 15,
    validate: bool = True,
) -> DataFrame:
    """Train the trip classifier, keep its top features, cross-validate by vessel and save it.

    It learns from the trips of the stored feature table, those of five or
    more reports. Returns one row of the stored metadata. ``candidates`` limits the
    features considered (the serving model uses the fifteen serving
    features, which a vessel's track can always provide). Without
    ``validate`` there is no cross-validation, and its figures stay empty.
    """
    cols = list(candidates or TRIP_MODEL_FEATURES)
    table = _impute_fit_on_train(trip_table(spark, tables_dir, min_points=5), cols).na.fill(0.0, cols)
    train = table.filter(F.col("split") == "train")
    test = table.filter(F.col("split") == "test")
    chosen = learning.kept_features(learning.select_features(train, cols, keep=keep)) if len(cols) > keep else cols
    model = learning.forest(chosen, trees=200, depth=10).fit(train)
    scored = learning.fishing_probability(model, test).withColumn("predicted", evaluation.predicted_class("p"))
    test_metrics = evaluation.accuracy_and_f1(scored, actual="label").first()
    cv = learning.cross_validate(train, chosen).filter("fold = 0").first() if validate else None
    final_importance = learning.importances(model, chosen, spark).orderBy("rank").collect()
    metadata = {
        "model_version": learning.DEFAULT_MODEL_VERSION,
        "model_type": "RandomForestClassifier",
        "feature_names": chosen,
        "feature_count": len(chosen),
        "training_date": dt.date.today().isoformat(),
        "test_accuracy": float(test_metrics["accuracy"]),
        "cv_accuracy_mean": float(cv["accuracy"]) if cv else None,
        "cv_accuracy_std": float(cv["accuracy_std"]) if cv else None,
        "cv_f1_mean": float(cv["f1"]) if cv else None,
        "classification_threshold": DEFAULT_THRESHOLD,
        "confidence_thresholds": dict(DEFAULT_CONFIDENCE),
        "feature_importance": [[r["feature"], float(r["importance"])] for r in final_importance],
    }
    path = output_dir or work_path(spark, "models")
    learning.save_model(model, path, metadata)
    return model_metadata_row(spark, metadata)


def model_metadata_row(spark: SparkSession, meta: dict) -> DataFrame:
    return spark.createDataFrame(
        [
            (
                str(meta["model_version"]),
                list(meta["feature_names"]),
                int(meta["feature_count"]),
                meta.get("test_accuracy"),
                meta.get("cv_accuracy_mean"),
                meta.get("cv_accuracy_std"),
                meta.get("cv_f1_mean"),
                float(meta["classification_threshold"]),
                {k: float(v) for k, v in meta["confidence_thresholds"].items()},
            )
        ],
        "model_version string, feature_names array<string>, feature_count int, test_accuracy double, "
        "cv_accuracy_mean double, cv_accuracy_std double, cv_f1_mean double, classification_threshold double, "
        "confidence_thresholds map<string,double>",
    )


def serving_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Path of a trip model over the serving features, for scoring without a model of one's own.

    It is fitted once per session and state of the positions.
    """
    key = common.stored_key(spark, tables_dir, "positions")
    if key not in _trained:
        path = work_path(spark, "serving_model")
        train_trip_model(spark, tables_dir, candidates=features.SERVING_FEATURES, output_dir=path, validate=False)
        _trained[key] = path
    return _trained[key]


def model_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the trained model, load it back and report its stored metadata and the zone count."""
    path = serving_model_path(spark, tables_dir)
    _, meta = learning.load_model(spark, path)
    zone_count = common.zone_table(spark, tables_dir).count()
    return spark.createDataFrame(
        [(str(meta["model_version"]), list(meta["feature_names"]), int(meta["feature_count"]), float(meta["classification_threshold"]), int(zone_count))],
        "model_version string, feature_names array<string>, feature_count int, classification_threshold double, zone_count bigint",
    )


def score_tracks(
    spark: SparkSession,
    tracks: DataFrame,
    model_path: str,
    keys: tuple[str, ...] = ("mmsi",),
    prediction_time: dt.datetime = DEFAULT_PREDICTION_TIME,
) -> DataFrame:
    """Score cleaned tracks: each group's serving features through the stored model, joined to its points."""
    from tidewatch.operators import motion

    model, meta = learning.load_model(spark, model_path)
    steps = motion.step_deltas(tracks, keys=list(keys))
    per_group = features.require_valid_features(features.serving_features(steps, keys=list(keys), sizes=(tracks, list(keys))))
    scores = learning.score_groups(model, meta, per_group, list(keys))
    return tracks.drop("is_fishing").join(scores, list(keys)).withColumn("prediction_time", F.lit(prediction_time).cast("timestamp"))


SCORE_COLUMNS = ["mmsi", "msg_id", "timestamp", "lat", "lon", "fishing_probability", "is_fishing", "confidence", "model_version", "prediction_time"]


def score_fleet(spark: SparkSession, tables_dir: str, model_path: str | None = None, prediction_time: dt.datetime = DEFAULT_PREDICTION_TIME) -> DataFrame:
    """Every cleaned report with its vessel's fishing probability, flag and confidence."""
    path = model_path or serving_model_path(spark, tables_dir)
    return score_tracks(spark, common.tracks(spark, tables_dir), path, prediction_time=prediction_time).select(*SCORE_COLUMNS)


def trip_scores(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every valid trip with its own fishing probability, flag and confidence."""
    model, meta = learning.load_model(spark, model_path or serving_model_path(spark, tables_dir))
    per_trip = features.require_valid_features(track_jobs.trip_serving_features(spark, tables_dir))
    about = ["mmsi", "trip_index", "start_time", "end_time", "duration_hours", "point_count"]
    return learning.score_groups(model, meta, per_trip, about)


def group_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five vessel-disjoint folds over the trip table with the fifteen selected features."""
    table = trip_table(spark, tables_dir)
    cols = SELECTION_FEATURES
    imputed = features.impute_median(table, cols).na.fill(0.0, cols)
    chosen = learning.kept_features(learning.select_features(imputed.filter(F.col("split") == "train"), cols))
    out = learning.cross_validate(imputed, chosen)
    return out.select("fold", "test_trips", "accuracy", "f1", "accuracy_std", "f1_std")


def point_model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled cleaned reports whose speed as received was no outlier, with calendar parts."""
    usual = cleaning.trim_speed_outliers(common.raw_positions(spark, tables_dir)).select("msg_id")
    rows = cleaning.calendar_parts(common.labelled(spark, tables_dir)).join(usual, "msg_id", "left_semi")
    return rows.withColumn("label", F.col("is_fishing_binary").cast("double"))


def _point_model_runs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> list[tuple[str, DataFrame]]:
    rows = common.materialize(point_model_rows(spark, tables_dir))
    by_row = sampling.row_split(rows)
    by_vessel = rows.join(labelled_vessel_split(spark, tables_dir), "mmsi")
    runs = []
    for kind, split in (("row", by_row), ("vessel", by_vessel)):
        model = learning.forest(learning.POINT_MODEL_INPUTS, trees=100, depth=10).fit(split.filter(F.col("split") == "train"))
        model.write().overwrite().save(f"{output_dir}/{kind}" if output_dir else work_path(spark, "point_model", kind))
        scored = learning.fishing_probability(model, split.filter(F.col("split") == "test"))
        runs.append((kind, scored.withColumn("predicted", evaluation.predicted_class("p"))))
    return runs


def train_point_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split kind: test rows, accuracy and the majority-class share of the test side."""
    out = None
    for kind, scored in _point_model_runs(spark, tables_dir):
        row = scored.agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.avg((F.col("predicted") == F.col("label").cast("int")).cast("double")).alias("accuracy"),
            F.avg("label").alias("_pos"),
        ).select(
            F.lit(kind).alias("split_kind"),
            F.col("test_rows").cast("long").alias("test_rows"),
            F.coalesce(F.col("accuracy"), F.lit(0.0)).alias("accuracy"),
            F.coalesce(F.greatest(F.col("_pos"), F.lit(1.0) - F.col("_pos")), F.lit(0.0)).alias("majority_accuracy"),
        ).where("test_rows > 0")
        out = row if out is None else out.unionByName(row)
    return out


def split_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The point model's test accuracy and confusion counts under a row split and a vessel split."""
    out = None
    for kind, scored in _point_model_runs(spark, tables_dir):
        m = evaluation.accuracy_and_f1(scored, actual="label").select(
            F.lit(kind).alias("split_kind"), "accuracy", F.col("tn").cast("long").alias("tn"), F.col("fp").cast("long").alias("fp"),
            F.col("fn").cast("long").alias("fn"), F.col("tp").cast("long").alias("tp"),
        )
        out = m if out is None else out.unionByName(m)
    return out


def duration_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of trip duration over the test vessels' trips of five or more reports."""
    summary = trips.trip_label_summary(common.labelled_trips(spark, tables_dir)).filter(F.col("point_count") >= 5)
    test = summary.join(labelled_vessel_split(spark, tables_dir).filter(F.col("split") == "test"), "mmsi", "left_semi")
    specs = [("duration_hours", 0.25, "q25"), ("duration_hours", 0.5, "q50"), ("duration_hours", 0.75, "q75")]
    # The outer aggregate gives a row of nulls where there are no trips.
    return aggregate_with_quantiles(test, [], [], specs).agg(*[F.max(q).alias(q) for q in ("q25", "q50", "q75")])
