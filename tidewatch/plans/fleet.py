"""Fleet analysis: every requested vessel cleaned, scored, joined to zones and reported.

For each requested vessel its latest ``4 x hours_back`` raw reports are cleaned
as one track, scored with the serving model, matched to zones and summarised.
Requests that ask for the same hours of a vessel share that work, so a vessel
that everyone asks for is analysed once for each possible number of hours at
most. Stage failures become rows with the first failing stage's message.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.rules import risk_level, vessel_risk_score
from tidewatch.operators import cleaning, fleet, requests as req, spatial, violations
from tidewatch.plans import common, models
from tidewatch.session import work_path
from tidewatch.sources.tables import read_requests

KEYS = ("request_id", "mmsi")
WINDOW = ("hours_back", "mmsi")
ANALYSIS_TIME = dt.datetime(2024, 6, 1)
RESULT_COLUMNS = [
    "request_id", "mmsi", "success", "error_message", "time_period_start", "time_period_end", "total_ais_points",
    "fishing_points", "fishing_percentage", "avg_fishing_probability", "violation_detected", "risk_score", "risk_level",
]


def fishing_in_zones(scored: DataFrame, zones: DataFrame, vessel: Sequence[str], point_key: str = "msg_id") -> DataFrame:
    """Reports flagged as fishing with the zones around them; no other report counts for violations or zone risk."""
    pts = scored.filter("is_fishing").withColumn("fishing", F.col("is_fishing"))
    return spatial.zone_join(pts.select(point_key, *vessel, "timestamp", "lon", "lat", "fishing"), zones, point_key=point_key)


def fleet_stages(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> dict[str, DataFrame]:
    """The intermediate tables of a fleet analysis, keyed by stage.

    Reports are worked on per window (a vessel and its hours); what the
    requests need of a window is then given to each of them.
    """
    raw = common.raw_positions(spark, tables_dir)
    vessels = common.materialize(req.request_vessels(read_requests(spark, tables_dir)))
    valid = vessels.filter(F.col("valid_id") & F.col("valid_window"))
    recent = common.materialize(req.requested_recent_points(valid.select(*WINDOW).distinct(), raw))
    tracks = common.materialize(cleaning.clean_tracks(recent, keys=WINDOW, parsed=True))
    path = model_path or models.serving_model_path(spark, tables_dir)
    scored = common.materialize(models.score_tracks(spark, tracks, path, keys=WINDOW, prediction_time=ANALYSIS_TIME))
    pts = scored.withColumn("_pk", F.concat_ws(":", F.col("hours_back").cast("string"), F.col("msg_id").cast("string")))
    joined = common.materialize(fishing_in_zones(pts, common.zone_table(spark, tables_dir), WINDOW, point_key="_pk"))

    def per_request(of_window: DataFrame) -> DataFrame:
        return valid.select("request_id", *WINDOW).join(of_window, list(WINDOW)).drop("hours_back")

    return {
        "vessels": vessels,
        "present": per_request(recent.select(*WINDOW).distinct()).withColumn("_has_rows", F.lit(True)),
        "violations": per_request(violations.zone_violations(joined, vessel=list(WINDOW), point="_pk")),
        "risk": per_request(violations.zone_risk(joined, scored.select(*WINDOW).distinct(), vessel=list(WINDOW))),
        "summary": per_request(fleet.fishing_summary(scored, WINDOW)),
    }


def analyze_fleet(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """One result row per requested vessel, failures included."""
    s = fleet_stages(spark, tables_dir, model_path)
    return _results(s)


def _results(s: dict[str, DataFrame]) -> DataFrame:
    keys = list(KEYS)
    flagged = s["violations"].select(*keys).distinct().withColumn("_violation", F.lit(True))
    out = (
        s["vessels"]
        .join(s["present"], keys, "left")
        .join(s["summary"], keys, "left")
        .join(s["risk"].select(*keys, "zone_risk"), keys, "left")
        .join(flagged, keys, "left")
    )
    error = (
        F.when(~F.col("valid_id"), F.lit("Invalid MMSI format"))
        .when(~F.col("valid_window"), F.lit("Invalid time window"))
        .when(F.col("_has_rows").isNull(), F.lit("Empty AIS data"))
        .when(F.col("total_ais_points").isNull(), F.lit("AIS data preprocessing failed"))
    )
    ok = error.isNull()
    detected = F.coalesce(F.col("_violation"), F.lit(False))
    score = vessel_risk_score(F.col("avg_fishing_probability"), F.col("zone_risk"), detected)

    def when_ok(c):
        return F.when(ok, c)

    return out.select(
        "request_id",
        "mmsi",
        ok.alias("success"),
        error.alias("error_message"),
        when_ok(F.col("time_period_start")).alias("time_period_start"),
        when_ok(F.col("time_period_end")).alias("time_period_end"),
        when_ok(F.col("total_ais_points")).alias("total_ais_points"),
        when_ok(F.col("fishing_points")).alias("fishing_points"),
        when_ok(F.col("fishing_percentage")).alias("fishing_percentage"),
        when_ok(F.col("avg_fishing_probability")).alias("avg_fishing_probability"),
        when_ok(detected).alias("violation_detected"),
        F.when(ok, score).otherwise(F.lit(0.0)).alias("risk_score"),
        F.when(ok, risk_level(score)).otherwise(F.lit("LOW")).alias("risk_level"),
    )


def fleet_summary(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    return fleet.fleet_summary(analyze_fleet(spark, tables_dir, model_path))


def fleet_report_json(spark: SparkSession, tables_dir: str, output_dir: str | None = None, model_path: str | None = None) -> DataFrame:
    """Write one nested JSON result document per requested vessel; return the documents as read back."""
    s = fleet_stages(spark, tables_dir, model_path)
    results = common.materialize(_results(s))
    docs = fleet.result_documents(results, s["violations"], s["risk"], ANALYSIS_TIME, KEYS)
    out = output_dir or work_path(spark, "fleet_reports")
    docs.write.mode("overwrite").json(out)
    return spark.read.schema(docs.schema).json(out)


def zone_violations(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Violations from model predictions over every cleaned report of every vessel."""
    scored = models.score_fleet(spark, tables_dir, model_path)
    return violations.zone_violations(fishing_in_zones(scored, common.zone_table(spark, tables_dir), ["mmsi"]))
