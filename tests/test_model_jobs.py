"""Laws of the jobs that train, select, validate and compare models, and of reports over them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.operators import fleet as fleet_reports
from tidewatch.operators import learning
from tidewatch.plans import clustering, models, profiles, tracks


@pytest.fixture(scope="module")
def fewer_trees():
    """Forests of ten trees keep every law and take a tenth of the time."""
    full = learning.forest
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(learning, "forest", lambda columns, trees=100, depth=10, **more: full(columns, trees=trees // 10, depth=depth, **more))
        yield


def test_trip_model_learns_from_stored_trips_and_beats_the_majority(spark, small_dir, tmp_path, fewer_trees):
    used = []
    with pytest.MonkeyPatch.context() as patch:
        whole = models.trip_table
        patch.setattr(models, "trip_table", lambda *a, **k: used.append(whole(*a, **k)) or used[-1])
        about = models.train_trip_model(spark, small_dir, output_dir=f"{tmp_path}/model", validate=False).first()
    (table,) = used
    stored = tracks.build_trip_features(spark, small_dir, f"{tmp_path}/trips")
    assert {r.trip_id for r in table.select("trip_id").collect()} == {r.trip_id for r in stored.select("trip_id").collect()}
    fishing = [r.label for r in table.where("split = 'test'").select("label").collect()]
    share = np.mean(fishing)
    assert about.test_accuracy >= max(share, 1 - share)
    assert table.groupBy("mmsi").agg(F.count_distinct("split").alias("n")).where("n > 1").isEmpty()


def test_fifteen_features_are_kept(spark, small_dir, fewer_trees):
    ranking = models.select_features(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in ranking] == list(range(1, len(models.SELECTION_FEATURES) + 1))
    assert {r.feature for r in ranking} == set(models.SELECTION_FEATURES)
    assert [r.kept for r in ranking] == [r["rank"] <= 15 for r in ranking]
    assert sum(r.importance for r in ranking) == pytest.approx(1) and ranking == sorted(ranking, key=lambda r: (-r.importance, r.feature))


def test_folds_cover_all_trips(spark, small_dir, fewer_trees):
    found = {r.fold: r for r in models.group_cross_validation(spark, small_dir).collect()}
    assert set(found) == {0, 1, 2, 3, 4, 5}
    folds = [found[i] for i in range(1, 6)]
    assert sum(r.test_trips for r in folds) == tracks.impute_median(spark, small_dir).count()
    for measure in ("accuracy", "f1"):
        values = [r[measure] for r in folds]
        assert all(0 <= v <= 1 for v in values)
        assert found[0][measure] == pytest.approx(np.mean(values)) and found[0][f"{measure}_std"] == pytest.approx(np.std(values))


def test_point_models_are_as_good_as_the_majority(spark, small_dir, fewer_trees):
    found = {r.split_kind: r for r in models.train_point_model(spark, small_dir).collect()}
    assert set(found) == {"row", "vessel"}
    assert found["row"].accuracy >= found["row"].majority_accuracy - 0.02
    assert all(0 <= r.accuracy <= 1 and r.majority_accuracy >= 0.5 for r in found.values())


def test_cluster_indicators_are_judged_on_the_same_trips(spark, small_dir, fewer_trees):
    found = clustering.cluster_feature_lift(spark, small_dir, 3).first()
    assert found.test_trips == models.trip_table(spark, small_dir).where("split = 'test'").count()
    assert all(0 <= x <= 1 for x in (found.baseline_accuracy, found.enhanced_accuracy))
    assert found.difference == found.enhanced_accuracy - found.baseline_accuracy


def test_density_sweep_matches_each_clustering(spark, small_dir):
    found = clustering.dbscan_sweep(spark, small_dir, (0.7, 1.0), 4).collect()
    for row in found:
        labels = [r.cluster for r in clustering.dbscan(spark, small_dir, row.eps, 4).collect()]
        assert (row.n_clusters, row.n_noise) == (len(set(labels) - {-1}), labels.count(-1))
        assert -1 <= row.silhouette <= 1
    assert [r.eps for r in found if r.best] == [max(found, key=lambda r: (r.silhouette, -r.eps)).eps]


def test_correlations_match_numpy(spark, small_dir):
    found = {(r.a, r.b): r.r for r in profiles.correlation_matrix(spark, small_dir).collect()}
    names = sorted({a for a, _ in found})
    assert len(names) == 20 and len(found) == 400 and "fishing_proportion" in names
    trips = tracks.trip_features(spark, small_dir).select(*[F.col(c).cast("double") for c in names]).toPandas()
    for (a, b), r in found.items():
        both = trips[[a, b]].dropna().to_numpy() if a != b else trips[[a]].dropna().to_numpy().repeat(2, axis=1)
        spread = both.std(axis=0) if len(both) else np.zeros(2)
        if len(both) < 2 or not spread.all():
            assert r is None
        else:
            assert r == pytest.approx(np.corrcoef(both.T)[0, 1], abs=1e-9) and r == found[b, a]


def test_fleet_summary_of_known_results(spark):
    results = spark.createDataFrame([(True, True, 40.0), (True, False, 20.0), (False, None, None), (False, None, None)], "success boolean, violation_detected boolean, fishing_percentage double")
    row = fleet_reports.fleet_summary(results).first().asDict()
    assert (row["requested"], row["successful"], row["violating"]) == (4, 2, 1)
    assert (row["mean_fishing_percentage"], row["success_rate"], row["violation_rate"]) == (30.0, 0.5, 0.25)
    none = fleet_reports.fleet_summary(results.limit(0)).first()
    assert (none.requested, none.success_rate, none.violation_rate, none.mean_fishing_percentage) == (0, 0.0, 0.0, None)
