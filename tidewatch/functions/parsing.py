"""Parsing of raw report fields into typed columns.

All expressions are built-in Spark functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds beyond year 9999 cannot be represented as timestamps.
MAX_EPOCH_SECONDS = 253402300799.0

PLAIN_ID = "^[1-9][0-9]{0,17}$"
DATE_TIME_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_vessel_id(c: Column | str) -> Column:
    """Trimmed vessel id; text that reads as a number becomes the integer's digits.

    ``273000010.0`` and ``2.73000010E8`` both give ``273000010``. Other text is
    kept as trimmed, with its case. Blank text gives null.
    """
    text = F.trim(_col(c))
    as_number = text.try_cast("decimal(38,6)")
    digits = F.floor(as_number).cast("decimal(38,0)").cast("string")
    # Most ids are plain digits already and need no arithmetic.
    return F.when(text.rlike(PLAIN_ID), text).when(text == "", F.lit(None).cast("string")).otherwise(F.coalesce(digits, text))


def parse_report_time(c: Column | str) -> Column:
    """Report time as a UTC timestamp, or null when unparseable.

    Numeric text is epoch seconds; ``YYYY-MM-DD HH:MM:SS``, optionally with a
    ``T`` separator and a trailing ``Z``, is read as UTC (the session must run
    in UTC, see :func:`tidewatch.session.use_utc`).
    """
    raw = F.trim(_col(c).cast("string"))
    seconds = raw.try_cast("double")
    from_epoch = F.when(
        seconds.isNotNull() & ~F.isnan(seconds) & (F.abs(seconds) <= F.lit(MAX_EPOCH_SECONDS)),
        F.timestamp_seconds(seconds),
    )
    # Text with a date is never read as a number first: each failed attempt costs more than all other parsing of a report.
    return F.when(raw.rlike(DATE_TIME_TEXT), raw.try_cast("timestamp")).otherwise(from_epoch)


def nan_to_null(c: Column | str) -> Column:
    """NaN compares above every number in Spark; treat it as missing."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def epoch_seconds(c: Column | str) -> Column:
    """Timestamp as fractional epoch seconds (double)."""
    return F.unix_micros(_col(c)) / F.lit(1_000_000.0)
