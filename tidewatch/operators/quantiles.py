"""Exact grouped quantiles that stay bounded when one group holds a large share of the rows.

Spark's ``percentile`` aggregate is exact and interpolates linearly, but each
group's buffer keeps one entry per distinct value and is merged in one task.
That is fine for ordinary groups and not for a vessel with a third of all
reports. :func:`aggregate_with_quantiles` therefore splits groups by size:

* groups of at most ``max_group_rows`` rows use ``percentile`` directly;
* larger groups use a distributed selection: their distinct values are counted
  and stored once, the wanted ranks are located by summing the counts per value
  bucket (a map-side combined aggregate), the bucket holding each rank becomes
  the next, narrower interval, and the search stops when an interval holds a
  single distinct value. Each round reads only the values still inside an
  interval, stored to the checkpoint folder.

So the plan of the rows runs twice where there are large groups, whatever their
number and the rounds: once for these values, and once for all other results.

The small table of wanted ranks meets the rows through a broadcast join. It has
two rows at most for each large group and quantile, and above a limit the large
groups are handled in batches; so the rows of a large group are never shuffled
to one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_GROUP_ROWS = 2_000_000
BUCKETS = 1024
MAX_ROUNDS = 64
MAX_BROADCAST_TARGETS = 200_000

Spec = tuple[str, float, str]


def _with_group(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn("_group", F.lit(0)), ["_group"]


def heavy_groups(df: DataFrame, keys: Sequence[str], max_group_rows: int) -> DataFrame | None:
    """Groups with more than ``max_group_rows`` rows, stored, or None when there are none."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > max_group_rows)
    return _stored_if_any(counts.select(*keys))


def _stored(df: DataFrame) -> DataFrame:
    from tidewatch.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _stored_if_any(df: DataFrame) -> DataFrame | None:
    kept = _stored(df)
    return None if kept.isEmpty() else kept


def _percentiles(specs: Sequence[Spec], where: Column | None = None) -> tuple[list[Column], list[Column]]:
    """One exact ``percentile`` aggregate per column (all its probabilities), and the projection naming each."""
    by_column: dict[str, list[tuple[float, str]]] = {}
    for v, p, name in specs:
        by_column.setdefault(v, []).append((float(p), name))
    aggs, post = [], []
    for j, (v, wanted) in enumerate(by_column.items()):
        c = F.col(v).cast("double")
        counts = ~F.isnan(c) if where is None else where & ~F.isnan(c)
        aggs.append(F.percentile(F.when(counts, c), [p for p, _ in wanted]).alias(f"_pq{j}"))
        post += [F.col(f"_pq{j}")[i].alias(name) for i, (_, name) in enumerate(wanted)]
    return aggs, post


def _counted_values(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Each distinct value ``_v`` of each group and column ``_c``, with its number of rows ``_w``."""
    entries = F.array(*[F.struct(F.lit(i).alias("_c"), F.col(c).cast("double").alias("_v")) for i, c in enumerate(columns)])
    long = df.select(*keys, F.explode(entries).alias("_e")).select(*keys, "_e._c", "_e._v")
    return long.filter(F.col("_v").isNotNull() & ~F.isnan("_v")).groupBy(*keys, "_c", "_v").agg(F.count(F.lit(1)).alias("_w"))


def _attach(rows: DataFrame, targets: DataFrame, on: list[str]) -> DataFrame:
    """Join rows to a small target table without shuffling the rows."""
    return rows.join(F.broadcast(targets), on)


def _select_ranks(long: DataFrame, keys: list[str], ranks: DataFrame) -> DataFrame:
    """Value at each (group, column, rank) by iterated bucket counting."""
    on = [*keys, "_c"]
    bounds = long.groupBy(*on).agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    state = ranks.join(bounds, on).withColumn("below", F.lit(0).cast("long")).checkpoint(eager=True)
    done = None
    candidates = long
    for _ in range(MAX_ROUNDS):
        finished = state.filter(F.col("lo") == F.col("hi")).select(*on, "_rank", F.col("lo").alias("_value"))
        done = finished if done is None else done.unionByName(finished)
        open_ = state.filter(F.col("lo") < F.col("hi"))
        if open_.limit(1).count() == 0:
            return done
        open_ = open_.checkpoint(eager=True)
        width = F.col("hi") - F.col("lo")
        inside = _attach(candidates, open_, on).filter(F.col("_v").between(F.col("lo"), F.col("hi")))
        bucket = F.least(F.lit(BUCKETS - 1), F.floor((F.col("_v") - F.col("lo")) / width * F.lit(BUCKETS)).cast("int"))
        per_bucket = inside.groupBy(*on, "_rank", "below", bucket.alias("_b")).agg(
            F.sum("_w").alias("_n"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax")
        )
        w = Window.partitionBy(*on, "_rank").orderBy("_b")
        before = F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        located = per_bucket.withColumn("_before", before).filter(
            (F.col("below") + F.col("_before") <= F.col("_rank")) & (F.col("_rank") < F.col("below") + F.col("_before") + F.col("_n"))
        )
        state = located.select(
            *on, "_rank", F.col("_bmin").alias("lo"), F.col("_bmax").alias("hi"), (F.col("below") + F.col("_before")).alias("below")
        ).checkpoint(eager=True)
        intervals = state.filter(F.col("lo") < F.col("hi")).groupBy(*on).agg(
            F.collect_set(F.struct("lo", "hi")).alias("_ranges")
        )
        if intervals.limit(1).count() == 0:
            candidates = candidates.limit(0)
            continue
        # Values inside any open interval of their group, each once.
        candidates = (
            _attach(candidates, intervals, on)
            .filter(F.exists("_ranges", lambda r: F.col("_v").between(r["lo"], r["hi"])))
            .select(*on, "_v", "_w")
            .checkpoint(eager=True)
        )
    raise RuntimeError(f"quantile selection did not converge in {MAX_ROUNDS} rounds")


def _value_columns(specs: Sequence[Spec]) -> list[str]:
    return list(dict.fromkeys(v for v, _, _ in specs))


def _heavy_quantiles(long: DataFrame, keys: list[str], specs: Sequence[Spec]) -> DataFrame:
    columns = _value_columns(specs)
    on = [*keys, "_c"]
    counts = long.groupBy(*on).agg(F.sum("_w").alias("_n"))
    wanted = []
    for i, (v, p, _) in enumerate(specs):
        c = columns.index(v)
        h = (F.col("_n") - 1) * F.lit(float(p))
        wanted.append(
            F.when(
                F.col("_c") == c,
                F.struct(
                    F.lit(i).alias("_spec"),
                    F.floor(h).cast("long").alias("_r0"),
                    F.least(F.floor(h).cast("long") + 1, F.col("_n") - 1).alias("_r1"),
                    (h - F.floor(h)).alias("_frac"),
                ),
            )
        )
    targets = counts.select(*on, F.explode(F.filter(F.array(*wanted), lambda x: x.isNotNull())).alias("_t")).select(*on, "_t.*")
    targets = targets.checkpoint(eager=True)
    ranks = targets.select(*on, F.explode(F.array("_r0", "_r1")).alias("_rank")).distinct()
    values = _select_ranks(long, keys, ranks)
    v0 = values.select(*on, F.col("_rank").alias("_r0"), F.col("_value").alias("_v0"))
    v1 = values.select(*on, F.col("_rank").alias("_r1"), F.col("_value").alias("_v1"))
    interpolated = targets.join(v0, [*on, "_r0"]).join(v1, [*on, "_r1"]).select(
        *keys, "_spec", (F.col("_v0") + (F.col("_v1") - F.col("_v0")) * F.col("_frac")).alias("_q")
    )
    return interpolated.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_spec") == i, F.col("_q"))).alias(name) for i, (_, _, name) in enumerate(specs)]
    )


def _batched_heavy_quantiles(long: DataFrame, keys: list[str], heavy: DataFrame, specs: Sequence[Spec]) -> DataFrame:
    """Quantiles of the large groups, in batches small enough to broadcast their targets."""
    batches = max(1, math.ceil(heavy.count() * 2 * len(specs) / MAX_BROADCAST_TARGETS))
    out = None
    for b in range(batches):
        part = heavy if batches == 1 else heavy.filter(F.pmod(F.xxhash64(*keys), F.lit(batches)) == b)
        result = _heavy_quantiles(_attach(long, part, keys), keys, specs)
        out = result if out is None else out.unionByName(result)
    return out


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    specs: Sequence[Spec],
    max_group_rows: int | None = None,
    size_source: DataFrame | None = None,
    size_keys: Sequence[str] | None = None,
) -> DataFrame:
    """``groupBy(keys).agg(*aggs)`` plus exact linear quantiles ``(value column, p, name)``.

    Groups of ``max_group_rows`` rows or fewer are aggregated in one pass;
    larger groups get their quantiles from the distributed selection.
    Nulls and NaN are skipped; a group with no value gets null.

    Group sizes are counted on ``size_source`` grouped by ``size_keys`` (by
    default ``df`` and ``keys``). A cheaper table whose counts bound the
    groups' sizes may be given, e.g. stored tracks keyed by vessel for groups
    that are trips of those vessels; ``size_keys`` must be a subset of ``keys``.
    Only within keys that are large there are the groups themselves counted.
    """
    df, group = _with_group(df, keys)
    limit = DEFAULT_MAX_GROUP_ROWS if max_group_rows is None else max_group_rows
    if size_source is None or not keys:
        source, skeys = df, group
    else:
        source, skeys = size_source, list(size_keys or keys)
    heavy = heavy_groups(source, skeys, limit) if specs else None
    if heavy is not None:
        long = _stored(_counted_values(_attach(df, heavy, skeys), group, _value_columns(specs)))
        # A large vessel can consist of small trips: only groups that are large themselves count.
        sizes = long.groupBy(*group, "_c").agg(F.sum("_w").alias("_rows")).filter(F.col("_rows") > limit)
        heavy = _stored_if_any(sizes.select(*group).distinct())
    if heavy is None:
        q_aggs, q_post = _percentiles(specs)
        out = df.groupBy(*group).agg(*aggs, *q_aggs)
        out = out.select(*[c for c in out.columns if not c.startswith("_pq")], *q_post)
    else:
        q_aggs, q_post = _percentiles(specs, F.col("_large").isNull())
        marked = df.join(F.broadcast(heavy.withColumn("_large", F.lit(True))), group, "left")
        small = marked.groupBy(*group).agg(*aggs, *q_aggs)
        small = small.select(*[c for c in small.columns if not c.startswith("_pq")], *q_post)
        large = _stored(_batched_heavy_quantiles(long, group, heavy, specs))
        names = [name for *_, name in specs]
        large = large.select(*group, *[F.col(n).alias(f"_large_{n}") for n in names])
        out = small.join(F.broadcast(large), group, "left").select(
            *[c for c in small.columns if c not in names], *[F.coalesce(n, f"_large_{n}").alias(n) for n in names]
        )
    return out if keys else out.drop("_group")


def quantiles(df: DataFrame, specs: Sequence[Spec], max_group_rows: int | None = None) -> dict[str, float | None]:
    """Table-wide exact quantiles as numbers (one row of results)."""
    row = aggregate_with_quantiles(df, [], [], specs, max_group_rows).first()
    return {name: (None if row is None else row[name]) for _, _, name in specs}
