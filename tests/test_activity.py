"""Encounters, silences and fishing effort on rows built here, at the limits of each rule."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tidewatch.operators import cleaning, predictions, scan, trips

START = dt.datetime(2024, 3, 1)
SCHEMA = "msg_id long, mmsi string, timestamp timestamp, lat double, lon double, is_fishing double"


def _tracks(spark, rows):
    """Rows of vessel, minutes since START, lat, lon and, if given, the fishing label."""
    full = [(i, v, START + dt.timedelta(minutes=m), lat, lon, label[0] if label else 0.0) for i, (v, m, lat, lon, *label) in enumerate(rows)]
    return scan.add_time_chunk(spark.createDataFrame(full, SCHEMA))


def test_station_copies_are_merged(spark):
    late, early = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 1)
    same = ("1709251200", 1.0, 2.0, float("nan"), None, 0.0, 0.0, 1.0)
    rows = [
        (1, "123456789", *same, late), (2, " 123456789.0", *same, early), (2, " 123456789.0", *same, early),
        (3, "123456789", None, *same[1:], early), (4, "123456789", None, *same[1:], early), (5, "123456789", "1709251201", *same[1:], late),
    ]
    raw = spark.createDataFrame(rows, "msg_id long, mmsi string, timestamp string, lat double, lon double, speed double, course double, distance_from_shore double, distance_from_port double, is_fishing double, received_at timestamp")
    found = {r.msg_id: r for r in cleaning.merge_station_copies(raw).collect()}
    assert {i: r.copies for i, r in found.items()} == {2: 2, 3: 1, 4: 1, 5: 1}
    assert found[2].mmsi == "123456789" and found[2].received_at == early and found[2].speed is None
    aliases = {r.raw_mmsi: (r.mmsi, r.row_count) for r in cleaning.vessel_id_aliases(raw).collect()}
    assert aliases == {"123456789": ("123456789", 4), " 123456789.0": ("123456789", 2)}


def test_overview_of_no_trips(spark):
    none = spark.createDataFrame([], "mmsi string, point_count long, duration_hours double, fishing_proportion double")
    assert tuple(trips.trip_overview(none).first()) == (0, 0, None, None, None, None, None)


def test_invalid_predictions_go_to_quarantine(spark, tmp_path):
    # Probabilities and levels are made up for the test, some of them invalid.
    rows = [(1, 0.0, "low"), (2, 1.0, "high"), (3, 1.01, "low"), (4, float("nan"), "low"), (5, None, None), (6, 0.5, "High"), (7, 0.5, None), (8, 0.5, "low ")]
    made_up = spark.createDataFrame(rows, "msg_id long, fishing_probability double, confidence string").selectExpr("*", "'v' as mmsi")
    reasons = {r.msg_id: r.reason for r in predictions.publish_predictions(made_up, str(tmp_path)).collect()}
    assert reasons == {1: None, 2: None, 3: "probability", 4: "probability", 5: "probability", 6: "confidence", 7: "confidence", 8: "confidence"}
    assert spark.read.parquet(f"{tmp_path}/predictions").count() == 2
    with pytest.raises(ValueError, match="confidence"):
        predictions.validate_predictions(made_up.drop("confidence"))
