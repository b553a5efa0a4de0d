"""Laws of the model, clustering and report jobs."""

from __future__ import annotations

from tidewatch.operators import learning, profiling
from tidewatch.plans import fleet, models, tracks


def test_folds_are_even_and_vessels_stay_whole(spark):
    sizes = [30, 20, 11, 10, 9, 5, 5, 5, 3, 2] + [1] * 12
    trips = spark.createDataFrame([(f"v{v}",) for v, n in enumerate(sizes) for _ in range(n)], "mmsi string")
    folds = {r.mmsi: r.fold for r in learning.deal_folds(trips, 5).collect()}
    assert len(folds) == len(sizes)
    totals = [sum(n for v, n in enumerate(sizes) if folds[f"v{v}"] == f) for f in range(1, 6)]
    assert max(totals) == 30 and max(totals[1:]) - min(totals[1:]) <= 1


def test_model_trips_are_those_with_imputed_features(spark, small_dir):
    assert models.trip_table(spark, small_dir).count() == tracks.impute_median(spark, small_dir).count()


def test_every_value_lies_in_its_bin(spark):
    values = [0.1 * i for i in range(400)]
    df = spark.createDataFrame([(v, 0) for v in values], "speed double, is_fishing_binary int")
    for r in profiling.histogram(df).where("is_fishing_binary = 0").collect():
        assert r["count"] == sum(r.lo <= v and (v < r.hi or r.bin == 30) for v in values)


def test_duration_quartiles_of_no_trips(spark, small_dir, monkeypatch):
    empty = models.labelled_vessel_split(spark, small_dir).limit(0)
    monkeypatch.setattr(models, "labelled_vessel_split", lambda *_: empty)
    assert [tuple(r) for r in models.duration_quartiles(spark, small_dir).collect()] == [(None, None, None)]


def test_reports_are_nested_documents(spark, small_dir, tmp_path):
    found = fleet.fleet_report_json(spark, small_dir, f"{tmp_path}/reports").select("document.*")
    row = found.first()
    assert row.mmsi and "T" in row.analysis_time
    assert '"document":{' in spark.read.text(f"{tmp_path}/reports").first().value


def test_trips_are_scored_like_tracks(spark, small_dir):
    trips = {(r.mmsi, r.trip_index): r for r in models.trip_scores(spark, small_dir).collect()}
    served = tracks.trip_serving_features(spark, small_dir).collect()
    assert set(trips) == {(r.mmsi, r.trip_index) for r in served}
    assert all(0 <= r.fishing_probability <= 1 for r in trips.values())
    fleet_scores = {r.mmsi: r for r in models.score_fleet(spark, small_dir).dropDuplicates(["mmsi"]).collect()}
    sizes = {r.mmsi: r["count"] for r in tracks.clean_tracks(spark, small_dir).groupBy("mmsi").count().collect()}
    whole = [r for r in trips.values() if r.point_count == sizes[r.mmsi]]
    assert whole
    for r in whole:
        s = fleet_scores[r.mmsi]
        assert (r.fishing_probability, r.is_fishing, r.confidence) == (s.fishing_probability, s.is_fishing, s.confidence)


def test_folds_are_dealt_once_and_stored_for_all_fits(spark, monkeypatch):
    rows = [(f"v{i % 12}", float(i % 7), float(i % 7 > 3)) for i in range(120)]
    trips = spark.createDataFrame(rows, "mmsi string, speed double, label double")
    plans, fit = [], learning.Pipeline.fit
    monkeypatch.setattr(learning.Pipeline, "fit", lambda self, data: plans.append(data._jdf.queryExecution().toString()) or fit(self, data))
    found = learning.cross_validate(trips, ["speed"], k=3, trees=2, depth=2)
    assert {r.fold: r.test_trips for r in found.collect()} == {0: 120, 1: 40, 2: 40, 3: 40}
    assert len(plans) == 3 and not any("Join" in plan for plan in plans)
