"""Thresholds and parsing rules on small rows built here, edge values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewatch.functions.parsing import normalize_vessel_id, parse_report_time
from tidewatch.functions.rules import confidence_level, fishing_flag, risk_level, vessel_risk_score, vessel_status, violation_severity
from tidewatch.functions.stats import f_survival, regularized_beta


def test_confidence_levels_use_double_arithmetic(spark):
    df = spark.createDataFrame([(p,) for p in (0.1, 0.2, 0.5, 0.8, 0.9, 0.0, 1.0)], "p double")
    got = {r["p"]: (r["f"], r["c"]) for r in df.select("p", fishing_flag("p").alias("f"), confidence_level("p").alias("c")).collect()}
    assert got[0.1] == (False, "high")
    assert got[0.2] == (False, "low")
    assert got[0.5] == (True, "low")
    assert got[0.8] == (True, "medium")
    assert got[0.9] == (True, "high")


def test_violation_severity(spark):
    rows = [("All", 10, "high"), ("All", 9, "medium"), ("All", 5, "medium"), ("All", 4, "low"),
            ("Part", 10, "medium"), ("Part", 9, "low"), (None, 12, "medium"), ("all", 12, "medium")]
    df = spark.createDataFrame(rows, "no_take string, n int, want string")
    for r in df.select("want", violation_severity("no_take", "n").alias("got")).collect():
        assert r["got"] == r["want"]


def test_risk_score_and_level(spark):
    df = spark.createDataFrame([(0.6, 0.52, True), (0.6, 0.52, False), (0.9, 1.0, True), (0.3, None, True)], "m double, zr double, v boolean")
    out = df.select(vessel_risk_score("m", "zr", "v").alias("s")).select("s", risk_level("s").alias("l")).collect()
    assert abs(out[0]["s"] - 0.808) < 1e-12 and out[0]["l"] == "HIGH"
    assert out[1]["s"] == 0.6 and out[1]["l"] == "MEDIUM"
    assert out[2]["s"] == 1.0
    assert out[3]["s"] == 0.3 and out[3]["l"] == "LOW"


def test_vessel_status(spark):
    df = spark.createDataFrame([(True, 0.0), (False, 30.0), (False, 30.5), (None, 50.0)], "v boolean, pct double")
    got = [r[0] for r in df.select(vessel_status("v", "pct")).collect()]
    assert got == ["violation", "clean", "fishing", "fishing"]


def test_vessel_id_forms(spark):
    rows = ["273000010.0", "2.73000010E8", " 273000010", "12345", "12639560807591", "abc", "", None]
    df = spark.createDataFrame([(r,) for r in rows], "m string")
    got = [r[0] for r in df.select(normalize_vessel_id("m")).collect()]
    assert got == ["273000010", "273000010", "273000010", "12345", "12639560807591", "abc", None, None]


def test_report_time_forms(spark):
    rows = ["1709251200", "1709251200.0", "2024-03-01 00:00:00", "2024-03-01T00:00:00Z", "N/A", "", None, "1e18"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r[0] for r in df.select(parse_report_time("t")).collect()]
    want = dt.datetime(2024, 3, 1)
    assert got[:4] == [want] * 4
    assert got[4:] == [None] * 4


def test_f_distribution_tail():
    # Known values: F(1, 10) at 4.96 has upper tail near 0.05; F(2, 30) at 3.32 near 0.05.
    assert abs(f_survival(4.9646, 1, 10) - 0.05) < 1e-3
    assert abs(f_survival(3.3158, 2, 30) - 0.05) < 1e-3
    assert f_survival(0.0, 3, 10) == 1.0
    assert abs(regularized_beta(0.5, 2.0, 2.0) - 0.5) < 1e-12
