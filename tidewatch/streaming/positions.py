"""Structured Streaming jobs over a landing folder of position reports.

Reports arrive as Parquet files in a landing folder (the position table's
columns). Every job runs one streaming query with an ``availableNow``
trigger: it processes everything that has landed, in file order, as a series
of micro-batches, and stops. Run again, it resumes from its checkpoint and
handles only new files.

Outputs are written by ``foreachBatch`` into per-batch folders
(``<table>/batch=<id>``) in overwrite mode. A micro-batch replayed after a
failure rewrites the same folder, so a restart neither loses nor repeats
rows. Keyed tables (one row per vessel, one per vessel and zone) are stored
as an upsert log: each batch writes the new versions of the keys it
touched, and the current table is the row from the highest batch per key.

State is kept by Spark's state store: the set of message ids already seen
(``dropDuplicates``) and, for zone alerts, a bounded per-(vessel, zone)
record of counts, first and last times and the three earliest reports.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewatch.functions.parsing import normalize_vessel_id, parse_report_time
from tidewatch.operators import spatial
from tidewatch.session import ensure_checkpoint_dir
from tidewatch.sources.tables import POSITIONS_SCHEMA

MAX_SPEED_KNOTS = 100.0

REPORT_COLUMNS = [
    "msg_id", "mmsi", "event_time", "received_at", "lat", "lon", "speed", "course",
    "distance_from_shore", "distance_from_port", "is_fishing", "reason",
]
REPORT_SCHEMA = (
    "msg_id bigint, mmsi string, event_time timestamp, received_at timestamp, lat double, lon double, speed double, "
    "course double, distance_from_shore double, distance_from_port double, is_fishing double, reason string"
)
LATEST_SCHEMA = "mmsi string, msg_id bigint, event_time timestamp, lat double, lon double, speed double, course double, report_count bigint"
ALERT_SCHEMA = "mmsi string, WDPAID bigint, alert_time timestamp, first_time timestamp, last_time timestamp, fishing_points bigint"


def _bad(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def rejection_reason() -> Column:
    """The first failed check: time, lat, lon, speed, course; null when the report is valid."""
    return (
        F.when(F.col("event_time").isNull(), F.lit("time"))
        .when(_bad("lat") | ~F.col("lat").between(-90.0, 90.0), F.lit("lat"))
        .when(_bad("lon") | ~F.col("lon").between(-180.0, 180.0), F.lit("lon"))
        .when(_bad("speed") | ~F.col("speed").between(0.0, MAX_SPEED_KNOTS), F.lit("speed"))
        .when(_bad("course") | ~F.col("course").between(0.0, 360.0), F.lit("course"))
    )


def validated_reports(raw: DataFrame) -> DataFrame:
    """Parsed id and time with a rejection reason; measurements are left as received."""
    parsed = raw.select(
        "msg_id",
        normalize_vessel_id("mmsi").alias("mmsi"),
        parse_report_time("timestamp").alias("event_time"),
        "received_at", "lat", "lon", "speed", "course", "distance_from_shore", "distance_from_port", "is_fishing",
    )
    return parsed.withColumn("reason", rejection_reason()).select(*REPORT_COLUMNS)


def report_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Reports from the landing folder, oldest files first, each message id once."""
    raw = (
        spark.readStream.schema(POSITIONS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )
    return validated_reports(raw).dropDuplicates(["msg_id"])


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Run the stream over all that has landed; message ids and running answers are kept on disk, not in memory."""
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows of a per-batch table (with its ``batch`` column)."""
    return spark.read.schema(f"{schema}, batch long").parquet(root)


def current_rows(spark: SparkSession, root: str, schema: str, keys: list[str]) -> DataFrame:
    """The current table of an upsert log: per key, the row written by the highest batch."""
    log = read_batches(spark, root, schema)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in cols if c not in keys]), F.col("batch")).alias("_row"))
    return latest.select(*keys, "_row.*").select(*cols)


def ingest_positions(spark: SparkSession, landing_dir: str, output_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream reports into a position table (valid rows) and a quarantine (rows with a reason).

    Returns both tables as read back, one row per distinct message id.
    """
    valid_dir, quarantine_dir = os.path.join(output_dir, "positions"), os.path.join(output_dir, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.filter(F.col("reason").isNull()).write.mode("overwrite").parquet(_batch_path(valid_dir, batch_id))
        batch.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(_batch_path(quarantine_dir, batch_id))
        batch.unpersist()

    _run(report_stream(spark, landing_dir, files_per_trigger), write, os.path.join(output_dir, "_checkpoint"))
    return read_batches(spark, valid_dir, REPORT_SCHEMA).unionByName(read_batches(spark, quarantine_dir, REPORT_SCHEMA)).drop("batch")


def latest_vessel_positions(spark: SparkSession, landing_dir: str, output_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Keep one row per vessel: its newest valid report by (event_time, msg_id) and its report count.

    A streaming aggregation per vessel holds the current answer in the state
    store; each micro-batch upserts the vessels it changed.
    """
    reports = report_stream(spark, landing_dir, files_per_trigger).filter(F.col("reason").isNull())
    order = F.struct("event_time", "msg_id")
    latest = reports.groupBy("mmsi").agg(
        F.max_by(F.struct("msg_id", "event_time", "lat", "lon", "speed", "course"), order).alias("_r"),
        F.count(F.lit(1)).alias("report_count"),
    ).select("mmsi", "_r.*", "report_count")
    table = os.path.join(output_dir, "vessels")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(table, batch_id))

    _run(latest, upsert, os.path.join(output_dir, "_checkpoint"), output_mode="update")
    return current_rows(spark, table, LATEST_SCHEMA, ["mmsi"])


def _zone_cells(zones: DataFrame) -> DataFrame:
    """For each grid cell and zone id, what decides whether a report of the cell is inside (a static join side).

    ``stretches`` has the edges of each stretch of a polygon part on their own.
    One row for a cell and zone id, so that a report meets a zone once even
    where parcels of it overlap.
    """
    keyed = spatial.with_zone_key(zones)
    index = spatial.zone_index(keyed).join(keyed.select(spatial.ZONE_KEY, "WDPAID").distinct(), spatial.ZONE_KEY)
    edge = F.when(F.col("x1").isNotNull(), F.struct("x1", "y1", "x2", "y2"))
    stretch = index.groupBy("cx", "band", "WDPAID", spatial.ZONE_KEY, "part_idx", "west", "east", "beyond").agg(F.collect_list(edge).alias("edges"))
    return stretch.groupBy("cx", "band", "WDPAID").agg(F.collect_list(F.struct("west", "east", "beyond", "edges")).alias("stretches"))


def _strictly_inside(x: Column, y: Column) -> Column:
    """Whether a ray from the point leaves some part an odd number of times, and the point is on none of its edges."""

    def inside(stretch: Column) -> Column:
        edges = stretch["edges"]
        crossed = F.size(F.filter(edges, lambda e: spatial.crossing_and_on_edge(x, y, e)[0])) + stretch["beyond"].cast("int")
        on_edge = F.exists(edges, lambda e: spatial.crossing_and_on_edge(x, y, e)[1])
        return (x >= stretch["west"]) & (x < stretch["east"]) & (crossed % 2 == 1) & ~on_edge

    return F.exists("stretches", inside)


def _alert_updates(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold new reports of one (vessel, zone) into its bounded state; emit the alert once due."""
    if state.exists:
        count, first_us, last_us, e1, m1, e2, m2, e3, m3 = state.get
        earliest = [(e, m) for e, m in ((e1, m1), (e2, m2), (e3, m3)) if e is not None]
    else:
        count, first_us, last_us, earliest = 0, None, None, []
    for pdf in frames:
        if pdf.empty:
            continue
        times = pdf["event_us"].astype("int64")
        count += len(pdf)
        first_us = int(times.min()) if first_us is None else min(first_us, int(times.min()))
        last_us = int(times.max()) if last_us is None else max(last_us, int(times.max()))
        earliest = sorted(earliest + list(zip(times.tolist(), pdf["msg_id"].astype("int64").tolist())))[:3]
    padded = earliest + [(None, None)] * (3 - len(earliest))
    state.update((count, first_us, last_us, *[v for pair in padded for v in pair]))
    if count >= 3:
        yield pd.DataFrame(
            {
                "mmsi": [key[0]],
                "WDPAID": [int(key[1])],
                "alert_us": [int(earliest[2][0])],
                "first_us": [int(first_us)],
                "last_us": [int(last_us)],
                "fishing_points": [int(count)],
            }
        )


def live_zone_alerts(
    spark: SparkSession, landing_dir: str, zones: DataFrame, output_dir: str, files_per_trigger: int = 1
) -> DataFrame:
    """Alerts per (vessel, zone) once three valid fishing reports lie strictly inside the zone.

    ``alert_time`` is the event time of the third report in (event_time,
    msg_id) order, so late reports can move it earlier; counts and first and
    last times follow every later report. Reports meet zones through a
    stream-static equi-join on grid cells, then an exact ray-casting test over
    the few edges that matter in the cell. The cells are stored once, not
    worked out again for every micro-batch.
    """
    reports = report_stream(spark, landing_dir, files_per_trigger).filter(
        F.col("reason").isNull() & (F.col("is_fishing") > 0)
    )
    ensure_checkpoint_dir(spark)
    cells = _zone_cells(zones).checkpoint(eager=True)
    pts = reports.select(
        "msg_id", "mmsi", "lat", "lon", F.unix_micros("event_time").alias("event_us"),
        *spatial.in_cell(F.col("lon"), F.col("lat")),
    )
    hits = (
        pts.join(cells, ["cx", "band"])
        .filter(_strictly_inside(F.col("lon"), F.col("lat")))
        .select("mmsi", "WDPAID", "msg_id", "event_us")
    )
    state_schema = (
        "count long, first_us long, last_us long, e1 long, m1 long, e2 long, m2 long, e3 long, m3 long"
    )
    alerts = hits.groupBy("mmsi", "WDPAID").applyInPandasWithState(
        _alert_updates,
        outputStructType="mmsi string, WDPAID long, alert_us long, first_us long, last_us long, fishing_points long",
        stateStructType=state_schema,
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    table = os.path.join(output_dir, "alerts")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "mmsi", "WDPAID",
            F.timestamp_micros("alert_us").alias("alert_time"),
            F.timestamp_micros("first_us").alias("first_time"),
            F.timestamp_micros("last_us").alias("last_time"),
            "fishing_points",
        ).write.mode("overwrite").parquet(_batch_path(table, batch_id))

    _run(alerts, upsert, os.path.join(output_dir, "_checkpoint"), output_mode="update")
    return current_rows(spark, table, ALERT_SCHEMA, ["mmsi", "WDPAID"])
