"""Laws of jobs whose results depend on a fitted model, and of the fleet analysis built on them."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.operators import clustering as C
from tidewatch.operators import learning
from tidewatch.plans import clustering, fleet, models, requests, tracks


def test_every_requested_vessel_has_a_result_or_a_reason(spark, small_dir):
    found = fleet.analyze_fleet(spark, small_dir).collect()
    asked = {(r.request_id, r.mmsi): r for r in requests.request_vessels(spark, small_dir).collect()}
    assert len(found) == len(asked) and {(r.request_id, r.mmsi) for r in found} == set(asked)
    known = {r.mmsi for r in tracks.vessel_id_aliases(spark, small_dir).collect()}
    for r in found:
        vessel = asked[r.request_id, r.mmsi]
        if len(r.mmsi) < 5:
            assert r.error_message == "Invalid MMSI format"
        elif not vessel.valid_window:
            assert r.error_message == "Invalid time window"
        elif r.mmsi not in known:
            assert r.error_message == "Empty AIS data"
        else:
            assert r.error_message in (None, "AIS data preprocessing failed")
        assert r.success == (r.error_message is None)
        if r.success:
            assert 5 <= r.total_ais_points <= 4 * vessel.hours_back
            assert r.fishing_percentage == pytest.approx(100 * r.fishing_points / r.total_ais_points)
            assert r.risk_level == ("HIGH" if r.risk_score >= 0.8 else "MEDIUM" if r.risk_score >= 0.5 else "LOW")
        else:
            assert (r.risk_score, r.risk_level, r.total_ais_points, r.violation_detected) == (0.0, "LOW", None, None)
    assert any(r.success for r in found) and len({r.error_message for r in found}) >= 4


def test_a_saved_model_scores_as_before(spark, small_dir, tmp_path):
    about = models.train_trip_model(spark, small_dir, output_dir=f"{tmp_path}/model", validate=False).first()
    model, meta = learning.load_model(spark, f"{tmp_path}/model")
    assert list(about.feature_names) == meta["feature_names"] and about.feature_count == len(set(about.feature_names)) == 15
    assert 0 <= about.test_accuracy <= 1 and about.classification_threshold == 0.5
    trips = models.trip_table(spark, small_dir).na.fill(0.0, meta["feature_names"])
    score = lambda m: {r.trip_id: r.p for r in learning.fishing_probability(m, trips).collect()}
    model.write().save(f"{tmp_path}/again")
    assert score(model) == score(type(model).load(f"{tmp_path}/again"))


def test_point_models_count_their_test_rows(spark, small_dir):
    found = {r.split_kind: r for r in models.split_comparison(spark, small_dir).collect()}
    assert set(found) == {"row", "vessel"}
    rows = models.point_model_rows(spark, small_dir)
    test = models.labelled_vessel_split(spark, small_dir).where("split = 'test'")
    assert sum(found["vessel"][c] for c in ("tn", "fp", "fn", "tp")) == rows.join(test, "mmsi", "left_semi").count()
    for r in found.values():
        assert r.accuracy == pytest.approx((r.tn + r.tp) / (r.tn + r.fp + r.fn + r.tp))
    # Speeds are judged as received, before they are repaired.
    usual = {r.msg_id for r in tracks.trim_speed_outliers(spark, small_dir).collect()}
    assert {r.msg_id for r in rows.select("msg_id").collect()} <= usual


def test_trips_are_nearest_to_their_own_cluster(spark, small_dir):
    vectors = {r.trip_id: np.array(r[C.VECTOR]) for r in clustering.scaled_vectors(spark, small_dir).collect()}
    label = {r.trip_id: r.cluster for r in clustering.kmeans(spark, small_dir, 3).collect()}
    assert set(label) == set(vectors) and set(label.values()) == {0, 1, 2}
    means = [np.mean([v for t, v in vectors.items() if label[t] == k], axis=0) for k in range(3)]
    for trip, v in vectors.items():
        distances = [np.linalg.norm(v - m) for m in means]
        assert distances[label[trip]] <= min(distances) + 1e-6


def test_components_are_centred_and_uncorrelated(spark, small_dir):
    r = clustering.pca(spark, small_dir).agg(
        F.avg("pc1").alias("m1"), F.avg("pc2").alias("m2"), F.corr("pc1", "pc2").alias("r"), F.var_pop("pc1").alias("v1"), F.var_pop("pc2").alias("v2"),
        F.max(F.col("explained_ratio_1") + F.col("explained_ratio_2")).alias("explained"),
    ).first()
    assert max(abs(r.m1), abs(r.m2), abs(r.r)) < 1e-6 and r.v1 >= r.v2 and 0 <= r.explained <= 1 + 1e-9


def test_the_best_silhouette_is_chosen(spark, small_dir):
    scores = clustering.choose_k(spark, small_dir, (2, 3, 4)).collect()
    assert [r.k for r in scores if r.chosen] == [max(scores, key=lambda r: (r.silhouette, -r.k)).k]
    assert all(-1 <= r.silhouette <= 1 and math.isfinite(r.inertia) for r in scores)
