"""Scoring and labelling rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Confidence levels and the fishing threshold a stored model uses by default.
DEFAULT_THRESHOLD = 0.5
DEFAULT_CONFIDENCE = {"high": 0.9, "medium": 0.8, "low": 0.6}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fishing_flag(p: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    return _c(p) >= F.lit(float(threshold))


def confidence_level(p: Column | str, high: float = 0.9, medium: float = 0.8) -> Column:
    """'high', 'medium' or 'low' from the distance of p to 0.5, computed in doubles.

    The bounds are ``high - 0.5`` and ``medium - 0.5`` as double arithmetic,
    so p = 0.8 is medium while p = 0.2 is low.
    """
    d = F.abs(_c(p) - F.lit(0.5))
    return (
        F.when(d >= F.lit(float(high)) - F.lit(0.5), F.lit("high"))
        .when(d >= F.lit(float(medium)) - F.lit(0.5), F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def violation_severity(no_take: Column | str, fishing_points: Column | str) -> Column:
    """No-take 'All' zones: high at 10+ points, medium at 5+; others: medium at 10+; else low."""
    all_zone = F.coalesce(_c(no_take) == "All", F.lit(False))
    n = _c(fishing_points)
    return (
        F.when(all_zone & (n >= 10), F.lit("high"))
        .when(all_zone & (n >= 5), F.lit("medium"))
        .when(n >= 10, F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def risk_level(score: Column | str) -> Column:
    s = _c(score)
    return F.when(s >= 0.8, F.lit("HIGH")).when(s >= 0.5, F.lit("MEDIUM")).otherwise(F.lit("LOW"))


def vessel_risk_score(mean_probability: Column | str, zone_risk: Column | str, violation: Column | str, bonus: float = 0.4) -> Column:
    """min(1, mean probability + bonus x zone risk when a violation exists)."""
    m = _c(mean_probability)
    extra = F.when(_c(violation), F.lit(bonus) * F.coalesce(_c(zone_risk), F.lit(0.0))).otherwise(F.lit(0.0))
    return F.least(F.lit(1.0), m + extra)


def vessel_status(violation: Column | str, fishing_percentage: Column | str, fishing_share_limit: float = 30.0) -> Column:
    return (
        F.when(F.coalesce(_c(violation), F.lit(False)), F.lit("violation"))
        .when(_c(fishing_percentage) > fishing_share_limit, F.lit("fishing"))
        .otherwise(F.lit("clean"))
    )


def seeded_hash(value: Column | str, seed: int = 42) -> Column:
    """Unsigned 32-bit hash: the first 8 hex digits of md5('<seed>:<value>')."""
    text = F.concat(F.lit(f"{seed}:"), _c(value).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def zoom_level(extent: Column | str) -> Column:
    r = _c(extent)
    return (
        F.when(r > 50, F.lit(3)).when(r > 20, F.lit(4)).when(r > 10, F.lit(5)).when(r > 5, F.lit(6)).otherwise(F.lit(7))
    )
