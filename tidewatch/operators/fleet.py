"""Per-vessel fishing summaries, risk and fleet reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.rules import confidence_level, fishing_flag, risk_level, vessel_risk_score, vessel_status

ISO_TIME = "yyyy-MM-dd'T'HH:mm:ss"


def classify_probability(scored: DataFrame, p: str = "p", threshold: float = 0.5, high: float = 0.9, medium: float = 0.8) -> DataFrame:
    """Add ``fishing`` (p at or above the threshold) and ``confidence`` (high, medium or low)."""
    return scored.withColumn("fishing", fishing_flag(p, threshold)).withColumn("confidence", confidence_level(p, high, medium))


def fishing_summary(scored: DataFrame, keys: Sequence[str] = ("mmsi",)) -> DataFrame:
    """Per group: reports, flagged fishing reports, their percentage, mean probability and hours covered."""
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_ais_points"),
        F.count_if(F.col("is_fishing")).alias("fishing_points"),
        F.avg("fishing_probability").alias("avg_fishing_probability"),
        F.min("timestamp").alias("time_period_start"),
        F.max("timestamp").alias("time_period_end"),
    )
    return agg.select(
        *keys,
        F.col("total_ais_points").cast("long").alias("total_ais_points"),
        F.col("fishing_points").cast("long").alias("fishing_points"),
        (F.lit(100.0) * F.col("fishing_points") / F.col("total_ais_points")).alias("fishing_percentage"),
        "avg_fishing_probability",
        ((F.unix_micros("time_period_end") - F.unix_micros("time_period_start")) / F.lit(3.6e9)).alias("time_period_hours"),
        "time_period_start",
        "time_period_end",
    )


def vessel_risk(summary: DataFrame, violations: DataFrame, risk: DataFrame, keys: Sequence[str] = ("mmsi",)) -> DataFrame:
    """Risk score and level per group: mean probability plus 0.4 x zone risk when a violation exists."""
    keys = list(keys)
    flagged = violations.select(*keys).distinct().withColumn("_v", F.lit(True))
    out = summary.join(flagged, keys, "left").join(risk.select(*keys, "zone_risk"), keys, "left")
    detected = F.coalesce(F.col("_v"), F.lit(False))
    score = vessel_risk_score(F.col("avg_fishing_probability"), F.col("zone_risk"), detected)
    return out.select(*keys, detected.alias("violation_detected"), score.alias("risk_score"), risk_level(score).alias("risk_level"), "fishing_percentage")


def status(risk: DataFrame, keys: Sequence[str] = ("mmsi",)) -> DataFrame:
    """'violation', 'fishing' (over 30 % fishing) or 'clean' per group."""
    return risk.select(*keys, vessel_status(F.col("violation_detected"), F.col("fishing_percentage")).alias("status"))


def fleet_summary(results: DataFrame) -> DataFrame:
    """One row: requested, successful and violating vessels, mean fishing percentage and rates."""
    agg = results.agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.col("success")).alias("successful"),
        F.count_if(F.coalesce(F.col("violation_detected"), F.lit(False))).alias("violating"),
        F.avg(F.when(F.col("success"), F.col("fishing_percentage"))).alias("mean_fishing_percentage"),
    )
    return agg.select(
        F.col("requested").cast("long"),
        F.col("successful").cast("long"),
        F.col("violating").cast("long"),
        "mean_fishing_percentage",
        F.when(F.col("requested") > 0, F.col("successful") / F.col("requested")).otherwise(F.lit(0.0)).alias("success_rate"),
        F.when(F.col("requested") > 0, F.col("violating") / F.col("requested")).otherwise(F.lit(0.0)).alias("violation_rate"),
    )


def _iso(c: str) -> F.Column:
    return F.date_format(F.col(c), ISO_TIME)


def result_documents(results: DataFrame, violations: DataFrame, zone_counts: DataFrame, analysis_time, keys: Sequence[str] = ("request_id", "mmsi")) -> DataFrame:
    """One JSON document per analysed vessel: fishing summary, zone analysis and violations.

    Sections are omitted when absent (failed vessels have only the request
    part and the error). Times are ISO text; zone ids and zone risk are not
    written. Violations are collected per vessel, a list bounded by the
    number of zones the vessel entered.
    """
    keys = list(keys)
    v = violations.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("mpa_name"),
                    _iso("entry_time").alias("entry_time"),
                    _iso("exit_time").alias("exit_time"),
                    F.col("fishing_points"),
                    F.col("severity"),
                    F.col("duration_minutes"),
                )
            )
        ).alias("_violations")
    )
    joined = results.join(v, keys, "left").join(zone_counts, keys, "left")
    fishing = F.when(
        F.col("success"),
        F.struct(
            F.col("total_ais_points"),
            F.col("fishing_points"),
            F.col("fishing_percentage"),
            F.col("avg_fishing_probability"),
            ((F.unix_micros("time_period_end") - F.unix_micros("time_period_start")) / F.lit(3.6e9)).alias("time_period_hours"),
        ),
    )
    zone = F.when(
        F.col("success") & F.col("f").isNotNull(),
        F.struct(
            F.col("mmsi"),
            F.date_format(F.lit(analysis_time).cast("timestamp"), ISO_TIME).alias("analysis_time"),
            F.col("f").alias("total_fishing_points"),
            F.col("z").alias("fishing_in_mpa_points"),
            F.col("violation_detected"),
            F.coalesce(F.col("_violations"), F.array()).alias("violations"),
            F.when(F.col("f") > 0, F.lit(100.0) * F.col("z") / F.col("f")).otherwise(F.lit(0.0)).alias("violation_percentage"),
        ),
    )
    doc = F.struct(
        F.col("mmsi"),
        F.date_format(F.lit(analysis_time).cast("timestamp"), ISO_TIME).alias("analysis_time"),
        F.col("success"),
        _iso("time_period_start").alias("time_period_start"),
        _iso("time_period_end").alias("time_period_end"),
        fishing.alias("fishing_summary"),
        zone.alias("mpa_analysis"),
        F.col("violation_detected"),
        F.col("risk_score"),
        F.col("risk_level"),
        F.col("error_message"),
    )
    return joined.select(*keys, doc.alias("document"))
