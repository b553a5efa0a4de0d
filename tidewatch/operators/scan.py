"""Ordered scans over vessel tracks without putting a whole track in one task.

A track is ordered by ``(timestamp, msg_id)``. A plain window partitioned by
vessel would hand a busy vessel's whole history to a single task, so every
ordered computation here is a two-level scan:

1. rows are hash-partitioned by ``(keys..., chunk)``, where ``chunk`` is a
   fixed-width time bucket of the report time, and the window runs inside
   each chunk;
2. a small per-chunk table (one row per key and chunk) is scanned in chunk
   order to carry values across chunk boundaries, and is joined back on
   ``(keys..., chunk)``. The row side keeps its partitioning, so the join only
   moves the small table (or broadcasts it when adaptive execution measures
   it as small).

Windows partitioned by ``(keys..., chunk)`` reuse a hash partitioning on
``(vessel, chunk)``, so a chain of scans over the same track costs one
shuffle of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "chunk"

# Width of a time chunk where report rates are unknown. Smaller chunks split a
# busy vessel over more tasks, but give the per-chunk table more rows.
DEFAULT_CHUNK_SECONDS = 6 * 3600

# Width where no vessel needs splitting: a chunk then holds its whole track.
WIDEST_CHUNK_SECONDS = 100 * 365 * 86_400

ORDER = ("timestamp", "msg_id")


# Target rows in one (vessel, chunk) window partition, and the narrowest chunk allowed.
TARGET_CHUNK_ROWS = 200_000
MIN_CHUNK_SECONDS = 60


def adaptive_chunk_seconds(
    raw: DataFrame,
    key: str = "mmsi",
    time: str = "received_at",
    target_rows: int | None = None,
    widest: int = WIDEST_CHUNK_SECONDS,
) -> int:
    """A chunk width that keeps the busiest vessel's chunks near ``target_rows`` rows (by default ``TARGET_CHUNK_ROWS``).

    Only vessels with more rows than that need splitting. The report rate of
    the densest of them (rows per second over its span of arrival times) comes
    from one aggregate per vessel, combined map-side; the width is
    ``target_rows`` divided by that rate, between one minute and ``widest``.
    Chunk width only splits work; it never changes results.
    """
    target_rows = target_rows or TARGET_CHUNK_ROWS
    per_vessel = raw.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        (F.unix_seconds(F.max(time)) - F.unix_seconds(F.min(time))).alias("_span"),
    )
    rate = per_vessel.where(F.col("_n") > target_rows).agg(F.max(F.col("_n") / F.greatest(F.col("_span"), F.lit(1)))).first()[0]
    if not rate:
        return widest
    return int(max(MIN_CHUNK_SECONDS, min(widest, target_rows / rate)))


def time_chunk(ts: Column | str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(chunk_seconds * 1_000_000)).cast("long")


def add_time_chunk(df: DataFrame, ts: str = "timestamp", chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    return df.withColumn(CHUNK, time_chunk(ts, chunk_seconds))


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def local_window(keys: Sequence[str], order: Sequence[str] = ORDER) -> Window:
    return Window.partitionBy(*keys, CHUNK).orderBy(*order)


def previous_values(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = ("mmsi",),
    order: Sequence[str] = ORDER,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><col>``: the value on the previous row of the same key group.

    Null on a group's first row. ``df`` must carry a ``chunk`` column.
    """
    keys = list(keys)
    rec = F.struct(*[F.col(c).alias(c) for c in cols])
    local = df.withColumn("_prev_local", F.lag(rec).over(local_window(keys, order)))
    tails = (
        df.groupBy(*keys, CHUNK)
        .agg(F.max_by(rec, _order_struct(order)).alias("_tail"))
        .withColumn("_prev_tail", F.lag("_tail").over(Window.partitionBy(*keys).orderBy(CHUNK)))
        .select(*keys, CHUNK, "_prev_tail")
    )
    joined = local.join(tails, [*keys, CHUNK], "left")
    prev = F.coalesce(F.col("_prev_local"), F.col("_prev_tail"))
    out = joined.select(*df.columns, *[prev[c].alias(prefix + c) for c in cols])
    return out


def next_values(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = ("mmsi",),
    order: Sequence[str] = ORDER,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``<prefix><col>``: the value on the next row of the same key group."""
    keys = list(keys)
    rec = F.struct(*[F.col(c).alias(c) for c in cols])
    local = df.withColumn("_next_local", F.lead(rec).over(local_window(keys, order)))
    heads = (
        df.groupBy(*keys, CHUNK)
        .agg(F.min_by(rec, _order_struct(order)).alias("_head"))
        .withColumn("_next_head", F.lead("_head").over(Window.partitionBy(*keys).orderBy(CHUNK)))
        .select(*keys, CHUNK, "_next_head")
    )
    joined = local.join(heads, [*keys, CHUNK], "left")
    nxt = F.coalesce(F.col("_next_local"), F.col("_next_head"))
    return joined.select(*df.columns, *[nxt[c].alias(prefix + c) for c in cols])


def sequence_index(
    df: DataFrame,
    keys: Sequence[str] = ("mmsi",),
    order: Sequence[str] = ORDER,
    index: str = "point_index",
    size: str | None = "point_total",
    flag: str | None = None,
) -> DataFrame:
    """Add a 0-based position of each row within its key group, and the group size.

    With ``flag`` (a boolean column), the index counts only flagged rows at or
    before the row (1-based, a running count), and ``size`` is the number of
    flagged rows in the group.
    """
    keys = list(keys)
    w = local_window(keys, order)
    if flag is None:
        unit = F.lit(1)
        local = F.row_number().over(w) - 1
    else:
        unit = F.col(flag).cast("long")
        local = F.sum(unit).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = df.groupBy(*keys, CHUNK).agg(F.sum(unit).alias("_n"))
    wc = Window.partitionBy(*keys).orderBy(CHUNK)
    counts = counts.select(
        *keys,
        CHUNK,
        F.coalesce(F.sum("_n").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("_total"),
    )
    out = df.withColumn("_local", local).join(counts, [*keys, CHUNK], "left")
    cols = [*df.columns, (F.col("_offset") + F.col("_local")).cast("long").alias(index)]
    if size:
        cols.append(F.col("_total").cast("long").alias(size))
    return out.select(*cols)


def running_sum(
    df: DataFrame,
    value: str,
    name: str,
    keys: Sequence[str] = ("mmsi",),
    order: Sequence[str] = ORDER,
) -> DataFrame:
    """Add ``name``: the inclusive running sum of ``value`` within the key group."""
    keys = list(keys)
    w = local_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = df.groupBy(*keys, CHUNK).agg(F.sum(value).alias("_s"))
    wc = Window.partitionBy(*keys).orderBy(CHUNK)
    sums = sums.select(
        *keys, CHUNK, F.coalesce(F.sum("_s").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset")
    )
    out = df.withColumn("_local", F.sum(value).over(w)).join(sums, [*keys, CHUNK], "left")
    return out.select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name))


def latest_values(df: DataFrame, value: str, keys: Sequence[str] = ("mmsi",), order: Sequence[str] = ORDER) -> DataFrame:
    """Add ``_latest``, the latest non-null ``value`` of the chunk up to each row, and ``_seen``, how many there were."""
    so_far = local_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select("*", F.last(value, ignorenulls=True).over(so_far).alias("_latest"), F.count(value).over(so_far).alias("_seen"))


def carried_values(latest: DataFrame, value: str, keys: Sequence[str] = ("mmsi",)) -> DataFrame:
    """Per chunk of :func:`latest_values`: ``_carried``, the latest value of earlier chunks, and ``_earliest``, the group's first."""
    place = F.when(F.col(value).isNotNull(), F.col("_seen"))
    edges = latest.groupBy(*keys, CHUNK).agg(
        F.max(F.when(place == 1, F.col(value))).alias("_first_valid"), F.max_by(value, place).alias("_last_valid")
    )
    wc = Window.partitionBy(*keys).orderBy(CHUNK)
    return edges.select(
        *keys,
        CHUNK,
        F.last("_last_valid", ignorenulls=True).over(wc.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"),
        F.first("_first_valid", ignorenulls=True).over(wc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_earliest"),
    )


def filled_value(default: float) -> Column:
    """The value of a row of :func:`latest_values` joined to its chunk's :func:`carried_values`."""
    return F.coalesce(F.col("_latest"), F.col("_carried"), F.col("_earliest"), F.lit(default))


def fill_nearest(
    df: DataFrame,
    value: str,
    name: str,
    default: float,
    keys: Sequence[str] = ("mmsi",),
    order: Sequence[str] = ORDER,
) -> DataFrame:
    """Add ``name``: ``value`` if non-null, else the latest earlier non-null value
    of the group, else its earliest later one, else ``default``.

    Only rows before a group's first non-null value look ahead, so that value
    comes from the per-chunk table, and no row reads the rows after it.
    """
    keys = list(keys)
    latest = latest_values(df, value, keys, order)
    out = latest.join(carried_values(latest, value, keys), [*keys, CHUNK], "left")
    return out.select(*[c for c in df.columns if c != name], filled_value(default).alias(name))
