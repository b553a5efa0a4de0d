"""Cleaning of raw position reports into vessel tracks.

The steps follow the order in which reports are repaired: parse ids and
times, drop reports without a usable time or position, de-duplicate replayed
messages, repair speed, course and distances per vessel, and drop vessels
left with too few reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.parsing import nan_to_null, normalize_vessel_id, parse_report_time
from tidewatch.operators import scan
from tidewatch.operators.quantiles import aggregate_with_quantiles, quantiles
from tidewatch.session import stored

TRACK_COLUMNS = [
    "msg_id",
    "mmsi",
    "timestamp",
    "lat",
    "lon",
    "speed",
    "course",
    "distance_from_shore",
    "distance_from_port",
    "is_fishing",
]

MAX_SPEED_KNOTS = 100.0
DEFAULT_SPEED = 5.0
DEFAULT_SHORE_METRES = 50_000.0
DEFAULT_PORT_METRES = 100_000.0
MIN_TRACK_POINTS = 5


MEASURES = ("lat", "lon", "speed", "course", "distance_from_shore", "distance_from_port", "is_fishing")


def parse_reports(raw: DataFrame) -> DataFrame:
    """Typed reports: normalised ``mmsi``, parsed ``timestamp``, NaN read as null."""
    return _parse_with(raw, [])


def _parse_with(raw: DataFrame, extra: list[str]) -> DataFrame:
    return raw.select(
        *extra,
        "msg_id",
        normalize_vessel_id("mmsi").alias("mmsi"),
        parse_report_time("timestamp").alias("timestamp"),
        *[nan_to_null(c).alias(c) for c in MEASURES],
    )


def valid_position_rule() -> F.Column:
    """A report is kept when its time parses and its coordinates are in range."""
    return (
        F.col("timestamp").isNotNull()
        & F.col("mmsi").isNotNull()
        & F.col("lat").between(-90.0, 90.0)
        & F.col("lon").between(-180.0, 180.0)
    )


def _placed_reports(raw: DataFrame, chunk_seconds: int, keys: tuple[str, ...] = ("mmsi",), parsed: bool = False) -> DataFrame:
    """Reports passing the row rules, copies included, clustered by (mmsi, chunk)."""
    extra = [k for k in keys if k != "mmsi"]
    if parsed:
        reports = raw.select(*[c for c in raw.columns if c not in MEASURES], *[nan_to_null(c).alias(c) for c in MEASURES])
    else:
        reports = _parse_with(raw, extra)
    reports = reports.filter(valid_position_rule())
    reports = scan.add_time_chunk(reports, "timestamp", chunk_seconds)
    return reports.repartition(*keys, scan.CHUNK)


def kept_reports(raw: DataFrame, chunk_seconds: int = scan.DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Reports passing the row rules, each ``msg_id`` once, clustered by (mmsi, chunk).

    Replayed messages are identical rows, so they share vessel and time chunk;
    de-duplicating within the (mmsi, chunk) partitioning costs no extra shuffle.
    """
    return _placed_reports(raw, chunk_seconds).dropDuplicates(["mmsi", scan.CHUNK, "msg_id"])


def _vessel_stats(kept: DataFrame, keys: tuple[str, ...] = ("mmsi",)) -> DataFrame:
    """Per vessel: kept row count and medians of the valid measurements."""
    speed_ok = F.when(F.col("speed").between(0.0, MAX_SPEED_KNOTS), F.col("speed"))
    shore_ok = F.when(F.col("distance_from_shore") >= 0, F.col("distance_from_shore"))
    port_ok = F.when(F.col("distance_from_port") >= 0, F.col("distance_from_port"))
    valid = kept.select(*keys, speed_ok.alias("_speed_ok"), shore_ok.alias("_shore_ok"), port_ok.alias("_port_ok"))
    specs = [("_speed_ok", 0.5, "_speed_median"), ("_shore_ok", 0.5, "_shore_median"), ("_port_ok", 0.5, "_port_median")]
    return aggregate_with_quantiles(valid, keys, [F.count(F.lit(1)).alias("kept_rows")], specs)


def clean_tracks(
    raw: DataFrame,
    min_points: int = MIN_TRACK_POINTS,
    chunk_seconds: int | None = None,
    keep_chunk: bool = True,
    keys: tuple[str, ...] = ("mmsi",),
    parsed: bool = False,
) -> DataFrame:
    """Clean, de-duplicated tracks with repaired measurements.

    * speed outside [0, 100] knots or missing takes the vessel's median valid
      speed, else 5.0;
    * course outside [0, 360] or missing takes the latest earlier valid course
      in time order, else the earliest later one, else 0;
    * a negative or missing distance takes the vessel's median, else 50,000 m
      (shore) or 100,000 m (port);
    * vessels with fewer than ``min_points`` kept rows are dropped.

    The result carries a ``chunk`` column (time bucket) used to partition the
    ordered scans of later operators; drop it with ``keep_chunk=False``. By
    default the chunk width adapts to the busiest vessel's report rate.
    ``keys`` names the track (by default the vessel; the fleet analysis
    cleans each (request, vessel) window separately). With ``parsed`` the
    input already has normalised ids and parsed times.
    """
    keys = tuple(keys)
    if chunk_seconds is None:
        chunk_seconds = scan.adaptive_chunk_seconds(raw) if "received_at" in raw.columns else scan.DEFAULT_CHUNK_SECONDS
    placed = _placed_reports(raw, chunk_seconds, keys, parsed)
    placed = placed.withColumn("_course_ok", F.when(F.col("course").between(0.0, 360.0), F.col("course")))
    # Copies of a message are equal, so they follow one another in time order.
    message = F.struct("msg_id")
    copy = F.lag(message).over(scan.local_window(keys)).eqNullSafe(message)
    ordered = scan.latest_values(placed, "_course_ok", keys).withColumn("_copy", copy).where(~F.col("_copy")).drop("_copy", "course")
    # Several steps read the kept reports, each a few columns: they are parsed, sorted and de-duplicated once.
    kept = stored(ordered)
    # What is known of a vessel reaches its reports through the small per-chunk table.
    chunks = scan.carried_values(kept, "_course_ok", keys).join(_vessel_stats(kept, keys), list(keys))
    out = kept.join(chunks, [*keys, scan.CHUNK]).filter(F.col("kept_rows") >= min_points)
    speed = F.when(F.col("speed").between(0.0, MAX_SPEED_KNOTS), F.col("speed"))
    shore = F.when(F.col("distance_from_shore") >= 0, F.col("distance_from_shore"))
    port = F.when(F.col("distance_from_port") >= 0, F.col("distance_from_port"))
    cols = [
        *[F.col(k) for k in keys if k != "mmsi"],
        F.col("msg_id"),
        F.col("mmsi"),
        F.col("timestamp"),
        F.col("lat"),
        F.col("lon"),
        F.coalesce(speed, F.col("_speed_median"), F.lit(DEFAULT_SPEED)).alias("speed"),
        scan.filled_value(0.0).alias("course"),
        F.coalesce(shore, F.col("_shore_median"), F.lit(DEFAULT_SHORE_METRES)).alias("distance_from_shore"),
        F.coalesce(port, F.col("_port_median"), F.lit(DEFAULT_PORT_METRES)).alias("distance_from_port"),
        F.col("is_fishing"),
    ]
    if keep_chunk:
        cols.append(F.col(scan.CHUNK))
    return out.select(*cols)


def rejected_vessels(raw: DataFrame, min_points: int = MIN_TRACK_POINTS) -> DataFrame:
    """Vessels dropped for having fewer than ``min_points`` kept rows, with the count (0 if none was kept)."""
    kept = kept_reports(raw).groupBy("mmsi").agg(F.count(F.lit(1)).alias("kept_rows"))
    vessels = raw.select(normalize_vessel_id("mmsi").alias("mmsi")).filter(F.col("mmsi").isNotNull()).distinct()
    return vessels.join(kept, "mmsi", "left").na.fill(0, ["kept_rows"]).filter(F.col("kept_rows") < min_points)


def track_quality(raw: DataFrame, min_points: int = MIN_TRACK_POINTS, min_span_hours: float = 0.5, min_range_deg: float = 0.001) -> DataFrame:
    """Per vessel: whether the kept reports make a usable track.

    ``valid`` needs ``min_points`` rows; ``short_span`` warns when first to last
    time is under ``min_span_hours``; ``stationary`` when both coordinate
    ranges are under ``min_range_deg``.
    """
    kept = kept_reports(raw)
    agg = kept.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("point_count"),
        ((F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))) / F.lit(3.6e9)).alias("span_hours"),
        (F.max("lat") - F.min("lat")).alias("_lat_range"),
        (F.max("lon") - F.min("lon")).alias("_lon_range"),
    )
    return agg.select(
        "mmsi",
        "point_count",
        "span_hours",
        (F.col("point_count") >= min_points).alias("valid"),
        (F.col("span_hours") < min_span_hours).alias("short_span"),
        ((F.col("_lat_range") < min_range_deg) & (F.col("_lon_range") < min_range_deg)).alias("stationary"),
    )


def distinct_messages(raw: DataFrame) -> DataFrame:
    """Raw rows with each ``msg_id`` once (replays are identical copies)."""
    return raw.dropDuplicates(["msg_id"])


def merge_station_copies(raw: DataFrame) -> DataFrame:
    """One row per report, however many stations received it, with ``copies`` (its message ids).

    Reports are the same if they agree in vessel, time and all measures, which
    stay as received. The copy that arrived first gives ``msg_id`` and
    ``received_at``. Without a readable time, only equal message ids are copies.
    """
    parsed = _parse_with(raw, ["received_at"])
    content = ["mmsi", "timestamp", *MEASURES]
    merged = parsed.groupBy(*content, F.when(F.col("timestamp").isNull(), F.col("msg_id")).alias("_alone")).agg(
        F.min(F.struct("received_at", "msg_id")).alias("first"), F.count_distinct("msg_id").alias("copies")
    )
    return merged.select("first.msg_id", *content, "first.received_at", "copies")


def vessel_id_aliases(raw: DataFrame) -> DataFrame:
    """Every spelling of a vessel id as received, its normalised form and its number of rows."""
    spellings = raw.groupBy(F.col("mmsi").alias("raw_mmsi")).agg(F.count(F.lit(1)).alias("row_count"))
    return spellings.select("raw_mmsi", normalize_vessel_id("raw_mmsi").alias("mmsi"), "row_count")


def trim_speed_outliers(raw: DataFrame, q: float = 0.999, approximate: bool = False, accuracy: int = 100_000) -> DataFrame:
    """Reports with 0 <= speed <= the table-wide ``q`` quantile of speed.

    The quantile is taken over all non-null, non-NaN speeds (each message once)
    before any row is removed. It is one number, computed by a single global
    aggregate (partial per task) and applied as a literal filter.
    ``approximate=True`` swaps the exact interpolated percentile for a
    bounded-memory sketch at fleet scale.
    """
    rows = distinct_messages(raw)
    speed = nan_to_null("speed")
    if approximate:
        limit = rows.agg(F.percentile_approx(speed, q, accuracy).cast("double")).first()[0]
    else:
        limit = quantiles(rows.select(speed.alias("_speed")), [("_speed", q, "limit")])["limit"]
    if limit is None:
        return rows.filter(F.lit(False))
    return rows.filter(~F.isnan("speed") & (F.col("speed") >= 0) & (F.col("speed") <= F.lit(float(limit))))


def binarize_labels(tracks: DataFrame) -> DataFrame:
    """Labelled reports only, with ``is_fishing_binary`` = 1 when the label is above 0."""
    return tracks.filter(F.col("is_fishing") >= 0).withColumn(
        "is_fishing_binary", (F.col("is_fishing") > 0).cast("int")
    )


def calendar_parts(tracks: DataFrame) -> DataFrame:
    """Hour (0-23), day of week (Monday 0 to Sunday 6) and month of each report, in UTC."""
    return (
        tracks.withColumn("hour", F.hour("timestamp"))
        .withColumn("day_of_week", F.weekday("timestamp"))
        .withColumn("month", F.month("timestamp"))
    )
