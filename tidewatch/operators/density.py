"""Density clusters (DBSCAN) over a grid whose cells are so small that all rows of one are neighbours.

A cell of side eps / sqrt(dimensions) has no two rows more than eps apart.
So all rows of a cell with enough of them are core rows, without a single
distance, and the core rows of any cell share a cluster. Distances are only
measured for rows of sparse cells, of which each has but a few, and between
parts of neighbouring cells that are not yet known to be linked. Clusters are then
connected components of cells, not of rows, and no pairs of rows are stored.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How often cells are halved in the search for close rows before the rest is compared row by row.
MAX_HALVINGS = 12


def _near(a: Column | str, b: Column | str, eps: float) -> Column:
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)) <= F.lit(float(eps))


def _around(cell: str, dims: int, halved: bool = False) -> Column:
    """The cells that can hold a neighbour of a row in ``cell``; ``halved`` names each pair of different cells from one side."""
    # Cells are a hair narrower than eps / sqrt(dims), so a neighbour can be one cell further than its root says.
    reach = math.isqrt(dims) + 1
    steps = [s for s in itertools.product(range(-reach, reach + 1), repeat=dims) if sum(max(0, abs(x) - 1) ** 2 for x in s) <= dims]
    if halved:
        steps = [s for s in steps if s > (0,) * dims]
    offsets = F.array(*[F.array(*map(F.lit, s)) for s in steps])
    return F.explode(F.transform(offsets, lambda step: F.zip_with(cell, step, lambda c, s: c + s)))


def connected_components(edges: DataFrame, nodes: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``id`` and ``label`` (the least node of its component) for every node, by spreading least labels.

    Each round takes the least label among a node and its neighbours over
    ``edges`` (``src``, ``dst``), then jumps to the label's own label. Labels
    are checkpointed every round to cut lineage.
    """
    both = edges.select("src", "dst").union(edges.select("dst", "src")).checkpoint(eager=True)
    labels = nodes.select("id", F.col("id").alias("label"))
    for _ in range(max_rounds):
        via = both.join(labels.withColumnsRenamed({"id": "dst", "label": "nl"}), "dst").groupBy(F.col("src").alias("id")).agg(F.min("nl").alias("nl"))
        step = labels.join(via, "id", "left").select("id", F.col("label").alias("old"), F.least("label", "nl").alias("label"))
        jump = step.select(F.col("id").alias("label"), F.col("label").alias("ll"))
        jumped = step.join(jump, "label", "left").select("id", "old", F.least("label", "ll").alias("label")).checkpoint(eager=True)
        labels = jumped.select("id", "label")
        if jumped.where("label <> old").isEmpty():
            return labels
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def _close_pairs(pairs: DataFrame, cores: DataFrame, dims: int, eps: float, side: float) -> DataFrame:
    """Which of the cells ``src`` and ``dst`` have core rows within ``eps`` of each other.

    Cells are halved again and again along every axis. Two parts whose bounds
    are further apart than ``eps`` are left out, and two that lie within
    ``eps`` as a whole settle their cells, so only rows along a border that
    runs at just this distance are ever compared.
    """
    cells = pairs.select(F.col("src").alias("cell")).union(pairs.select("dst")).distinct()
    rows = cores.join(cells, "cell", "left_semi").select("v").checkpoint(eager=True)

    def box(level: int) -> Column:
        return F.transform("v", lambda x: F.floor(x / F.lit(side / 2**level)))

    def length(sides: list[Column]) -> Column:
        return F.sqrt(sum((x * x for x in sides), F.lit(0.0)))

    left, settled = pairs.select("src", "dst", F.col("src").alias("a"), F.col("dst").alias("b")), []
    for level in range(1, MAX_HALVINGS + 1):
        bounds = [F.min(F.col("v")[i]).alias(f"lo{i}") for i in range(dims)] + [F.max(F.col("v")[i]).alias(f"hi{i}") for i in range(dims)]
        parts = rows.groupBy(box(level).alias("box")).agg(*bounds).withColumn("within", F.transform("box", lambda x: F.floor(x / 2)))
        of = lambda name: parts.select(F.col("within").alias(name), F.struct("box", *[f"{end}{i}" for end in ("lo", "hi") for i in range(dims)]).alias(f"part_{name}"))
        one, other = F.col("part_a"), F.col("part_b")
        least = length([F.greatest(F.lit(0.0), other[f"lo{i}"] - one[f"hi{i}"], one[f"lo{i}"] - other[f"hi{i}"]) for i in range(dims)])
        most = length([F.greatest(other[f"hi{i}"] - one[f"lo{i}"], one[f"hi{i}"] - other[f"lo{i}"]) for i in range(dims)])
        near = left.join(of("a"), "a").join(of("b"), "b").where(least <= eps)
        near = near.select("src", "dst", F.col("part_a.box").alias("a"), F.col("part_b.box").alias("b"), (most <= eps).alias("close")).checkpoint(eager=True)
        settled.append(near.where("close").select("src", "dst").distinct())
        left = near.join(settled[-1], ["src", "dst"], "left_anti").drop("close").checkpoint(eager=True)
        if left.isEmpty():
            break
    else:
        of = lambda name, v: rows.select(box(MAX_HALVINGS).alias(name), F.col("v").alias(v))
        settled.append(left.join(of("a", "x"), "a").join(of("b", "y"), "b").where(_near("x", "y", eps)).select("src", "dst").distinct())
    return reduce(DataFrame.union, settled)


def _linked_cells(cores: DataFrame, dims: int, eps: float, side: float) -> DataFrame:
    """``id`` (a cell with core rows) and ``label`` (its component).

    Each cell shows its outermost rows along every axis. Most linked cells are
    found by these alone. Only cells that are still in different components
    then look for close rows among all of theirs.
    """
    outermost = F.array(*[pick("v", F.col("v")[i]) for i in range(dims) for pick in (F.min_by, F.max_by)])
    cells = cores.groupBy("cell").agg(outermost.alias("ends")).checkpoint(eager=True)
    pairs = cells.select(F.col("cell").alias("src"), F.col("ends").alias("x"), _around("cell", dims, halved=True).alias("dst")).join(
        cells.select(F.col("cell").alias("dst"), F.col("ends").alias("y")), "dst"
    )
    touching = F.exists("x", lambda a: F.exists("y", lambda b: _near(a, b, eps)))
    pairs = pairs.select("src", "dst", touching.alias("linked")).checkpoint(eager=True)
    nodes = cells.select(F.col("cell").alias("id"))
    links = pairs.where("linked")
    found = connected_components(links, nodes)

    of = lambda end: found.withColumnsRenamed({"id": end, "label": f"{end}_label"})
    unsure = pairs.where("not linked").join(of("src"), "src").join(of("dst"), "dst").where("src_label <> dst_label").select("src", "dst")
    more = _close_pairs(unsure.checkpoint(eager=True), cores, dims, eps, side).checkpoint(eager=True)
    return found if more.isEmpty() else connected_components(links.select("src", "dst").union(more), nodes)


def _numbered(values: DataFrame, column: str) -> DataFrame:
    """Distinct values with ``cluster``, their place in ascending order from 0, counted range by range."""
    ranged = values.repartitionByRange(column).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(column)) - 1
    return ranged.withColumn("_place", place).join(starts, "_range").withColumn("cluster", (F.col("_start") + F.col("_place")).cast("int")).drop("_range", "_place", "_start")


def dbscan(df: DataFrame, eps: float = 0.5, min_samples: int = 10, key: str = "trip_id", vector: str = "features") -> DataFrame:
    """One row per input row with its ``cluster`` (-1 for noise) and ``is_core``.

    A row is core if ``min_samples`` rows, itself included, lie within ``eps``.
    Core rows within ``eps`` of each other share a cluster, directly or through
    others. Another row joins the lowest-numbered cluster with a core row
    within ``eps``. Clusters are numbered from 0 by their least core key. Rows
    with a missing number in their vector are noise. Made for vectors of few
    dimensions.
    """
    ids = df.select(F.col(key).cast("string").alias("id"), F.col(vector).alias("v"))
    first = ids.where("v is not null").first()
    dims = len(first.v) if first else 1
    side = eps / math.sqrt(dims) * (1 - 1e-9)
    whole = ids.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x)))
    placed = whole.withColumn("cell", F.transform("v", lambda x: F.floor(x / F.lit(side))))
    dense = placed.groupBy("cell").agg((F.count(F.lit(1)) >= min_samples).alias("dense"))
    points = placed.join(dense, "cell").checkpoint(eager=True)

    looking = points.where(~F.col("dense")).select("id", "v", _around("cell", dims).alias("cell"))
    near = looking.join(points.select("cell", F.col("v").alias("w")), "cell").where(_near("v", "w", eps))
    enough = near.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_samples).select("id")
    cores = points.where("dense").select("id", "v", "cell").union(points.join(enough, "id", "left_semi").select("id", "v", "cell")).checkpoint(eager=True)

    components = _linked_cells(cores, dims, eps, side).withColumnRenamed("id", "cell")
    labelled = cores.join(components, "cell")
    numbers = _numbered(labelled.groupBy("label").agg(F.min("id").alias("least")), "least")
    clustered = labelled.join(numbers, "label").select("id", "v", "cell", "cluster").checkpoint(eager=True)

    others = looking.join(clustered.select("id"), "id", "left_anti")
    reached = others.join(clustered.select("cell", F.col("v").alias("w"), "cluster"), "cell").where(_near("v", "w", eps))
    placed_in = clustered.select("id", "cluster", F.lit(True).alias("is_core")).union(reached.groupBy("id").agg(F.min("cluster"), F.lit(False)))
    return ids.join(placed_in, "id", "left").select(
        F.col("id").alias(key), F.coalesce("cluster", F.lit(-1)).alias("cluster"), F.coalesce("is_core", F.lit(False)).alias("is_core")
    )
