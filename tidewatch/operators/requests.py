"""Analysis requests: typed vessel lists turned into vessel rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.parsing import normalize_vessel_id, parse_report_time

MIN_ID_LENGTH = 5
MIN_HOURS_BACK = 1
MAX_HOURS_BACK = 168
POINTS_PER_HOUR = 4


def valid_id(mmsi: F.Column) -> F.Column:
    """The id check in use: at least five characters."""
    return F.coalesce(F.length(mmsi) >= MIN_ID_LENGTH, F.lit(False))


def strict_id(mmsi: F.Column) -> F.Column:
    """The strict id check: exactly nine digits."""
    return F.coalesce(mmsi.rlike(r"^[0-9]{9}$"), F.lit(False))


def valid_window(hours_back: F.Column) -> F.Column:
    return F.coalesce(hours_back.between(MIN_HOURS_BACK, MAX_HOURS_BACK), F.lit(False))


def request_vessels(requests: DataFrame) -> DataFrame:
    """One row per request and distinct normalised id in its list, with validity flags.

    The list is split on commas; items are trimmed, blanks dropped, numeric
    text becomes the integer's digits. A request with no items gives no rows.
    """
    items = requests.select(
        "request_id", "hours_back", "requested_at", F.explode(F.split(F.col("mmsi_list"), ",")).alias("_item")
    )
    items = items.withColumn("mmsi", normalize_vessel_id(F.col("_item"))).filter(F.col("mmsi").isNotNull())
    vessels = items.select("request_id", "mmsi", "hours_back", "requested_at").dropDuplicates(["request_id", "mmsi"])
    return vessels.withColumn("valid_id", valid_id(F.col("mmsi"))).withColumn("valid_window", valid_window(F.col("hours_back")))


def position_vessels(raw_positions: DataFrame) -> DataFrame:
    """Distinct normalised vessel ids present in the position table (any row)."""
    return raw_positions.select(normalize_vessel_id("mmsi").alias("mmsi")).filter(F.col("mmsi").isNotNull()).distinct()


def validate_requests(requests: DataFrame, raw_positions: DataFrame) -> DataFrame:
    """Per request: distinct, strict, relaxed and no-data id counts, and whether the window is valid."""
    vessels = request_vessels(requests)
    known = position_vessels(raw_positions).withColumn("_known", F.lit(True))
    flagged = vessels.join(known, "mmsi", "left")
    counts = flagged.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(strict_id(F.col("mmsi"))).alias("strict_ids"),
        F.count_if(F.col("valid_id")).alias("relaxed_ids"),
        F.count_if(F.col("valid_id") & F.col("_known").isNull()).alias("no_data"),
    )
    out = requests.select("request_id", "hours_back").join(counts, "request_id", "left")
    return out.select(
        "request_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("distinct_ids", "strict_ids", "relaxed_ids", "no_data")],
        valid_window(F.col("hours_back")).alias("valid_window"),
    )


def select_vessels(requests: DataFrame, raw_positions: DataFrame) -> DataFrame:
    """Positions of every validly requested vessel (each message once), plus one row per requested id without data."""
    ids = request_vessels(requests).filter("valid_id").select("mmsi").distinct()
    reports = raw_positions.select("msg_id", normalize_vessel_id("mmsi").alias("mmsi"))
    found = reports.join(ids, "mmsi", "left_semi").dropDuplicates(["msg_id"])
    missing = ids.join(reports.select("mmsi").distinct(), "mmsi", "left_anti")
    return found.select("mmsi", "msg_id", F.lit(True).alias("has_data")).unionByName(
        missing.select("mmsi", F.lit(None).cast("long").alias("msg_id"), F.lit(False).alias("has_data"))
    )


def ranked_recent(raw_positions: DataFrame, n_max: int) -> DataFrame:
    """Each vessel's ``n_max`` newest raw reports with their rank (1 = newest).

    Unparseable times rank as oldest; ties go to the larger msg_id. The row
    limit per vessel is applied per task before the shuffle, so a busy vessel
    moves at most ``n_max`` rows per task.
    """
    reports = raw_positions.withColumn("mmsi", normalize_vessel_id("mmsi")).withColumn(
        "timestamp", parse_report_time("timestamp")
    )
    reports = reports.filter(F.col("mmsi").isNotNull()).dropDuplicates(["mmsi", "msg_id"])
    w = Window.partitionBy("mmsi").orderBy(F.col("timestamp").desc_nulls_last(), F.col("msg_id").desc())
    return reports.withColumn("recent_rank", F.row_number().over(w)).filter(F.col("recent_rank") <= n_max)


def recent_points(raw_positions: DataFrame, n: int = 1000) -> DataFrame:
    """Each vessel's latest ``n`` raw reports (all if fewer); mmsi normalised, time parsed."""
    return ranked_recent(raw_positions, n).drop("recent_rank")


def requested_recent_points(windows: DataFrame, raw_positions: DataFrame, points_per_hour: int = POINTS_PER_HOUR) -> DataFrame:
    """For each window (``mmsi``, ``hours_back``), the vessel's latest ``points_per_hour x hours_back`` raw reports.

    Vessels are ranked once, up to the largest window there can be, and each
    window keeps its own prefix; the vessel is not read again for it.
    """
    asked = windows.select("mmsi", "hours_back", (F.col("hours_back") * F.lit(points_per_hour)).alias("_n"))
    ranked = ranked_recent(raw_positions.join(asked.select("mmsi").distinct().withColumnRenamed("mmsi", "_m"),
                                              normalize_vessel_id(F.col("mmsi")) == F.col("_m"), "left_semi"),
                           MAX_HOURS_BACK * points_per_hour)
    return ranked.join(asked, "mmsi").filter(F.col("recent_rank") <= F.col("_n")).drop("_n", "recent_rank")
