"""Streaming jobs: replays add nothing, late rows count, and a restart resumes without repeats.

The reports below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tidewatch.sources.tables import POSITIONS_SCHEMA
from tidewatch.streaming import positions as streams

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def _report(msg_id, mmsi, minutes, lat=10.0, lon=20.0, speed=3.0, course=90.0, fishing=1.0, received=0):
    ts = str(int((T0 + dt.timedelta(minutes=minutes)).replace(tzinfo=dt.timezone.utc).timestamp()))
    return (msg_id, mmsi, ts, lat, lon, speed, course, 1000.0, 2000.0, fishing, T0 + dt.timedelta(minutes=received))


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, POSITIONS_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_ingest_and_latest_positions_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    first = [
        _report(1, "111111111", 0),
        _report(2, "111111111", 10),
        _report(3, "222222222", 5, lat=95.0),
        _report(4, "222222222", 6, speed=float("nan")),
        _report(5, "222222222", 7),
    ]
    _land(spark, landing, "part-0000", first)
    out_dir = os.path.join(root, "ingest")
    table = streams.ingest_positions(spark, landing + "/*", out_dir)
    assert table.count() == 5
    reasons = {r["msg_id"]: r["reason"] for r in table.collect()}
    assert reasons == {1: None, 2: None, 3: "lat", 4: "speed", 5: None}

    # A replayed batch, a late report older than the vessel's latest, and a newer one.
    second = [first[0], first[1], _report(6, "111111111", 5, received=300), _report(7, "111111111", 20, received=301)]
    _land(spark, landing, "part-0001", second)
    table = streams.ingest_positions(spark, landing + "/*", out_dir)
    assert sorted(r["msg_id"] for r in table.collect()) == [1, 2, 3, 4, 5, 6, 7]

    latest_dir = os.path.join(root, "latest")
    latest = {r["mmsi"]: r for r in streams.latest_vessel_positions(spark, landing + "/*", latest_dir).collect()}
    assert latest["111111111"]["msg_id"] == 7 and latest["111111111"]["report_count"] == 4
    assert latest["222222222"]["msg_id"] == 5 and latest["222222222"]["report_count"] == 1

    # Running again over the same landing folder changes nothing.
    again = {r["mmsi"]: r for r in streams.latest_vessel_positions(spark, landing + "/*", latest_dir).collect()}
    assert again == latest


def test_alerts_count_a_report_once_in_overlapping_parcels_and_survive_restart(spark):
    def square(west, east):
        ring = [(west, 9.0), (east, 9.0), (east, 11.0), (west, 11.0), (west, 9.0)]
        return [[ring]]

    zones = spark.createDataFrame(
        [(1, "a", square(19.0, 21.0)), (1, "b", square(19.5, 22.0)), (2, "a", square(30.0, 31.0))],
        "WDPAID long, source_file string, geometry array<array<array<struct<x:double,y:double>>>>",
    )
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "alerts")
    _land(spark, landing, "part-0000", [_report(1, "111111111", 0), _report(2, "111111111", 10), _report(3, "111111111", 5, lon=25.0)])
    assert streams.live_zone_alerts(spark, landing + "/*", zones, out).count() == 0
    late = [_report(2, "111111111", 10), _report(4, "111111111", 30, received=60), _report(5, "111111111", 2, received=61)]
    _land(spark, landing, "part-0001", late)
    (alert,) = streams.live_zone_alerts(spark, landing + "/*", zones, out).collect()
    minutes = [(t - T0).total_seconds() / 60 for t in (alert.first_time, alert.alert_time, alert.last_time)]
    assert (alert.mmsi, alert.WDPAID, alert.fishing_points, minutes) == ("111111111", 1, 4, [0, 10, 30])
