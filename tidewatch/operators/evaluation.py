"""Classifier evaluation as aggregates over (actual, probability) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def predicted_class(p: str = "p", threshold: float = 0.5) -> F.Column:
    return (F.col(p) >= F.lit(float(threshold))).cast("int")


def confusion_matrix(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Counts per (actual, predicted) over classes 0 and 1, zero cells included."""
    spark = scored.sparkSession
    cells = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "actual int, predicted int")
    counts = scored.groupBy(F.col(actual).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted")).count()
    return cells.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means, and accuracy.

    A ratio with a zero denominator is 0. Computed from the four cell counts
    in one aggregate row.
    """
    c = confusion.agg(
        *[
            F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == b), F.col("count")).otherwise(0)).alias(f"c{a}{b}")
            for a in (0, 1)
            for b in (0, 1)
        ]
    )

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    def f1(p, r):
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    c00, c01, c10, c11 = F.col("c00"), F.col("c01"), F.col("c10"), F.col("c11")
    p0, r0 = ratio(c00, c00 + c10), ratio(c00, c00 + c01)
    p1, r1 = ratio(c11, c11 + c01), ratio(c11, c11 + c10)
    s0, s1 = c00 + c01, c10 + c11
    total = s0 + s1
    wide = c.select(
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        total.alias("n"), ratio(c00 + c11, total).alias("acc"),
    )

    def weighted(a, b):
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(label, precision, recall, f1_score, support):
        return F.struct(
            F.lit(label).alias("label"),
            precision.alias("precision"),
            recall.alias("recall"),
            f1_score.alias("f1"),
            support.cast("long").alias("support"),
        )

    c = F.col
    rows = F.array(
        row("0", c("p0"), c("r0"), c("f0"), c("s0")),
        row("1", c("p1"), c("r1"), c("f1"), c("s1")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1")) / 2, c("n")),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), c("n")),
        row("accuracy", c("acc"), c("acc"), c("acc"), c("n")),
    )
    out = wide.select(F.inline(rows))
    return out.select("label", "precision", "recall", "f1", F.col("support").cast("long").alias("support"))


CALIBRATION_BANDS = (("low", 0.0, 0.3), ("medium", 0.3, 0.7), ("high", 0.7, 1.0))


def calibration_bands(scored: DataFrame, p: str = "p", actual: str = "actual", close_last: bool = False) -> DataFrame:
    """Count and true rate per probability band; p = 1.0 is in no band unless ``close_last``."""
    spark: SparkSession = scored.sparkSession
    band = F.lit(None).cast("string")
    for i, (name, lo, hi) in enumerate(reversed(CALIBRATION_BANDS)):
        upper = F.col(p) < F.lit(hi)
        if close_last and i == 0:
            upper = F.col(p) <= F.lit(hi)
        band = F.when((F.col(p) >= F.lit(lo)) & upper, F.lit(name)).otherwise(band)
    agg = scored.withColumn("band", band).filter(F.col("band").isNotNull()).groupBy("band").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(F.col(actual).cast("double")).alias("rate")
    )
    bands = spark.createDataFrame([(b,) for b, _, _ in CALIBRATION_BANDS], "band string")
    return bands.join(agg, "band", "left").select(
        "band", F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"), F.coalesce(F.col("rate"), F.lit(0.0)).alias("rate")
    )


def confidence_accuracy(scored: DataFrame, p: str = "p", actual: str = "actual", predicted: str = "predicted", thresholds=(0.9, 0.7, 0.5)) -> DataFrame:
    """Count and accuracy among predictions with p >= t or p <= 1 - t, per threshold t."""
    aggs = []
    for i, t in enumerate(thresholds):
        sure = (F.col(p) >= F.lit(t)) | (F.col(p) <= F.lit(1.0) - F.lit(t))
        aggs += [F.count_if(sure).alias(f"n{i}"), F.count_if(sure & (F.col(actual) == F.col(predicted))).alias(f"ok{i}")]
    row = scored.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"n{i}").alias("trips"), F.col(f"ok{i}").alias("ok")) for i, t in enumerate(thresholds)])
    out = row.select(F.inline(rows))
    return out.select(
        "threshold",
        F.col("trips").cast("long").alias("trips"),
        F.when(F.col("trips") > 0, F.col("ok") / F.col("trips")).otherwise(F.lit(0.0)).alias("accuracy"),
    )


def accuracy_and_f1(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: rows, accuracy and the F1 of class 1."""
    a, b = F.col(actual).cast("int"), F.col(predicted).cast("int")
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(a == b).alias("ok"),
        F.count_if((a == 1) & (b == 1)).alias("tp"),
        F.count_if((a == 0) & (b == 1)).alias("fp"),
        F.count_if((a == 1) & (b == 0)).alias("fn"),
    )
    return agg.select(
        F.col("n").cast("long").alias("n"),
        F.when(F.col("n") > 0, F.col("ok") / F.col("n")).otherwise(F.lit(0.0)).alias("accuracy"),
        F.when(2 * F.col("tp") + F.col("fp") + F.col("fn") > 0, 2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).otherwise(F.lit(0.0)).alias("f1"),
        "tp", "fp", "fn", (F.col("n") - F.col("tp") - F.col("fp") - F.col("fn")).alias("tn"),
    )


# Feature categories and the case-sensitive name fragments that place a
# feature in them; a feature may fall in several categories.
FEATURE_CATEGORIES = (
    ("Speed", ("speed",)),
    ("Course", ("course",)),
    ("Distance", ("distance",)),
    ("Temporal", ("hour", "night", "morning", "afternoon", "evening", "weekend")),
    ("Movement", ("path_efficiency", "changes_per_hour", "area_covered")),
    ("Trip", ("duration", "point_count")),
)


def importance_by_category(importances: DataFrame, feature: str = "feature", importance: str = "importance") -> DataFrame:
    """Total importance and top feature (ties to the lower name) per non-empty category.

    The category list is a small literal table joined by substring match, so
    the importance table (one row per feature) is never collected.
    """
    spark = importances.sparkSession
    pairs = [(cat, frag) for cat, frags in FEATURE_CATEGORIES for frag in frags]
    cats = spark.createDataFrame(pairs, "category string, fragment string")
    matched = (
        importances.select(F.col(feature).alias("feature"), F.col(importance).cast("double").alias("importance"))
        .join(F.broadcast(cats), F.col("feature").contains(F.col("fragment")))
        .select("category", "feature", "importance")
        .distinct()
    )
    return matched.groupBy("category").agg(
        F.sum("importance").alias("total_importance"),
        F.min_by("feature", F.struct(-F.col("importance"), F.col("feature"))).alias("top_feature"),
    ).select("category", "total_importance", "top_feature")
