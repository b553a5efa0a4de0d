"""Checks of predictions before they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.parsing import nan_to_null

PREDICTION_COLUMNS = ["msg_id", "mmsi", "fishing_probability", "confidence"]
CONFIDENCE_LEVELS = ["low", "medium", "high"]


def validate_predictions(predictions: DataFrame) -> DataFrame:
    """Predictions with ``reason``, the first check that fails: ``probability`` or ``confidence``; null if valid.

    A probability lies in [0, 1], and a confidence level is spelled exactly as
    in CONFIDENCE_LEVELS. Nothing is repaired, but NaN becomes null.
    """
    missing = [c for c in PREDICTION_COLUMNS if c not in predictions.columns]
    if missing:
        raise ValueError(f"predictions lack columns {missing}")
    rows = predictions.select(*PREDICTION_COLUMNS).withColumn("fishing_probability", nan_to_null("fishing_probability"))
    likely = F.coalesce(F.col("fishing_probability").between(0.0, 1.0), F.lit(False))
    known = F.coalesce(F.col("confidence").isin(CONFIDENCE_LEVELS), F.lit(False))
    return rows.withColumn("reason", F.when(~likely, "probability").when(~known, "confidence"))


def publish_predictions(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Write valid predictions to ``predictions`` and the others to ``quarantine`` under ``output_dir``; return both as read back."""
    checked = validate_predictions(predictions)
    paths = {"predictions": F.col("reason").isNull(), "quarantine": F.col("reason").isNotNull()}
    for name, belongs in paths.items():
        checked.where(belongs).write.mode("overwrite").parquet(f"{output_dir}/{name}")
    return checked.sparkSession.read.schema(checked.schema).parquet(*[f"{output_dir}/{name}" for name in paths])
