"""Cluster scores and density clusters against brute force on rows built here."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.operators import clustering as C
from tidewatch.operators import density


def _rows(seed: int, n: int, dims: int, clusters: int):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        c = i % clusters
        v = rng.normal(loc=c * 1.5, scale=0.6, size=dims)
        out.append((f"t{i:03d}", c, [float(x) for x in v]))
    # Odd rows: an exact duplicate vector and a singleton cluster.
    out.append(("dup", 0, list(out[0][2])))
    out.append(("alone", clusters, [9.0] * dims))
    return out


def _brute_silhouette(rows):
    xs = np.array([r[2] for r in rows])
    cl = np.array([r[1] for r in rows])
    d = np.sqrt(((xs[:, None, :] - xs[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(len(rows)):
        same = (cl == cl[i])
        same[i] = False
        if same.sum() == 0:
            s.append(0.0)
            continue
        a = d[i, same].mean()
        b = min(d[i, cl == c].mean() for c in set(cl.tolist()) if c != cl[i])
        s.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return float(np.mean(s))


def test_silhouette_matches_brute_force(spark, monkeypatch):
    rows = _rows(1, 60, 3, 3)
    df = spark.createDataFrame(rows, "trip_id string, cluster int, features array<double>")
    want = _brute_silhouette(rows)
    assert math.isclose(C.silhouette(df).first()[0], want, rel_tol=1e-9)
    # Several blocks per side must give the same sums as one block.
    monkeypatch.setattr(C, "BLOCK_ROWS", 7)
    assert math.isclose(C.silhouette(df).first()[0], want, rel_tol=1e-9)
    est = C.silhouette_estimate(df, sample=20).first()
    assert est["sampled_trips"] == 20 and -1.0 <= est["silhouette"] <= 1.0


def test_many_clusterings_are_scored_in_one_pass(spark, monkeypatch):
    monkeypatch.setattr(C, "BLOCK_ROWS", 25)
    rows = _rows(5, 70, 4, 3)
    others = {"half": lambda i: i % 2, "one": lambda i: 7, "each": lambda i: i, "few": lambda i: min(i, 2)}
    df = spark.createDataFrame([(*r, *[f(i) for f in others.values()]) for i, r in enumerate(rows)], f"trip_id string, own int, features array<double>, {', '.join(f'{c} int' for c in others)}")
    found = C.silhouettes(df, ["own", *others]).first()
    assert found.one is None and found.each == 0.0
    for name, label in (("own", None), ("half", others["half"]), ("few", others["few"])):
        want = _brute_silhouette([(r[0], r[1] if label is None else label(i), r[2]) for i, r in enumerate(rows)])
        assert math.isclose(found[name], want, rel_tol=1e-9)
    same = df.withColumn("features", F.array(F.lit(0.1), F.lit(0.2)))
    assert C.silhouettes(same, ["own"]).first().own == 0.0


def test_calinski_harabasz_matches_numpy(spark):
    rows = _rows(2, 50, 4, 3)
    df = spark.createDataFrame(rows, "trip_id string, cluster int, features array<double>")
    xs = np.array([r[2] for r in rows])
    cl = np.array([r[1] for r in rows])
    m = xs.mean(axis=0)
    labels = sorted(set(cl.tolist()))
    b = sum((cl == c).sum() * ((xs[cl == c].mean(axis=0) - m) ** 2).sum() for c in labels)
    w = sum(((xs[cl == c] - xs[cl == c].mean(axis=0)) ** 2).sum() for c in labels)
    n, k = len(rows), len(labels)
    want = (b / (k - 1)) / (w / (n - k))
    assert math.isclose(C.calinski_harabasz(df).first()[0], want, rel_tol=1e-9)


def _brute_dbscan(rows, eps, min_samples):
    ids = [r[0] for r in rows]
    xs = np.array([r[2] for r in rows])
    d = np.sqrt(((xs[:, None, :] - xs[None, :, :]) ** 2).sum(axis=2))
    nb = d <= eps
    core = nb.sum(axis=1) >= min_samples
    comp = list(range(len(rows)))

    def find(i):
        while comp[i] != i:
            comp[i] = comp[comp[i]]
            i = comp[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        if core[i] and core[j] and nb[i, j]:
            comp[find(i)] = find(j)
    roots = {}
    for i in range(len(rows)):
        if core[i]:
            r = find(i)
            roots[r] = min(roots.get(r, ids[i]), ids[i])
    order = {r: n for n, r in enumerate(sorted(roots, key=lambda r: roots[r]))}
    labels = {}
    for i in range(len(rows)):
        if core[i]:
            labels[ids[i]] = (order[find(i)], True)
        else:
            near = [order[find(j)] for j in range(len(rows)) if core[j] and nb[i, j]]
            labels[ids[i]] = (min(near) if near else -1, False)
    return labels


def _dbscan(df, eps, min_samples):
    return {r["trip_id"]: (r["cluster"], r["is_core"]) for r in density.dbscan(df, eps, min_samples).collect()}


def test_dbscan_matches_brute_force(spark):
    rows = _rows(3, 80, 3, 3)
    df = spark.createDataFrame(rows, "trip_id string, cluster int, features array<double>").drop("cluster")
    for eps in (0.5, 0.9):
        assert _dbscan(df, eps, 5) == _brute_dbscan(rows, eps, 5)


def test_dbscan_of_dense_and_touching_groups(spark):
    """Heaps of equal rows, groups linked by one pair of rows only, and rows exactly eps apart."""
    rng = np.random.default_rng(8)
    heaps = [[0.0, 0.0]] * 12 + [[0.5, 0.0]] * 12 + [[1.5, 0.0]] * 12 + [[2.0, 0.0], [1.0, 0.5]]
    rings = [[5 + math.cos(t) * r, math.sin(t) * r] for r in (0.4, 1.0) for t in np.linspace(0, 6.2, 60)]
    cloud = rng.normal([9.0, 3.0], 0.7, (120, 2)).tolist()
    rows = [(f"t{i:03d}", 0, [float(x) for x in v]) for i, v in enumerate(heaps + rings + cloud)]
    df = spark.createDataFrame(rows, "trip_id string, cluster int, features array<double>").drop("cluster").repartition(5)
    for eps, least in ((0.5, 10), (0.3, 4)):
        assert _dbscan(df, eps, least) == _brute_dbscan(rows, eps, least)


@pytest.mark.parametrize("halvings", [12, 1])
def test_dbscan_of_dense_fronts_at_a_distance(spark, monkeypatch, halvings):
    """Two crowded lines just over eps apart stay apart, and one closer pair of rows links two others."""
    monkeypatch.setattr(density, "MAX_HALVINGS", halvings)
    rng = np.random.default_rng(9)
    line = lambda x: [[x, float(y)] for y in rng.uniform(0, 0.3, 150)]
    rows = line(0.0) + line(0.5001) + line(10.0) + line(10.5001) + [[10.0, 0.15], [10.4999, 0.15]]
    rows = [(f"t{i:03d}", 0, v) for i, v in enumerate(rows)]
    df = spark.createDataFrame(rows, "trip_id string, cluster int, features array<double>").drop("cluster")
    found = _dbscan(df, 0.5, 10)
    assert found == _brute_dbscan(rows, 0.5, 10) and len(set(found.values())) == 3


def test_dbscan_of_odd_rows(spark):
    df = spark.createDataFrame([("a", [None, 1.0]), ("b", None), ("c", [float("nan"), 0.0]), ("d", [1.0, 1.0])], "trip_id string, features array<double>")
    assert _dbscan(df, 0.5, 1) == {"a": (-1, False), "b": (-1, False), "c": (-1, False), "d": (0, True)}
    assert _dbscan(df.limit(0), 0.5, 1) == {}


def test_standardize_laws(spark):
    df = spark.createDataFrame([(f"t{i}", float(i), 3.0, None if i == 2 else float(i * i)) for i in range(6)], "trip_id string, a double, b double, c double")
    out = C.standardize(df, ["a", "b", "c"]).agg(F.avg("a"), F.stddev_pop("a"), F.max(F.abs("b")), F.count("c")).first()
    assert abs(out[0]) < 1e-12 and abs(out[1] - 1.0) < 1e-12 and out[2] == 0.0 and out[3] == 5


def test_one_hot_keeps_every_value(spark):
    df = spark.createDataFrame([("a", -1), ("b", 0), ("c", 2), ("d", 0)], "trip_id string, cluster int")
    got = {r["trip_id"]: (r["values"], r["indicators"]) for r in C.one_hot(df).collect()}
    assert got["a"] == ([-1, 0, 2], [1, 0, 0])
    assert got["c"] == ([-1, 0, 2], [0, 0, 1])


def test_rows_are_sent_to_no_more_blocks_as_tables_grow():
    assert [C.block_count(n) for n in (0, 4_000, 40_000, 80_000, 800_000)] == [1, 1, 10, 16, 16]
    assert C.block_count(10_000_000) * C.MAX_BLOCK_ROWS >= 10_000_000


def test_kmeans_passes_over_a_small_table_take_one_task(spark, monkeypatch):
    df = spark.createDataFrame(_rows(5, 40, 3, 2), "trip_id string, cluster int, features array<double>").repartition(8)
    seen, fit = [], C.KMeans.fit
    monkeypatch.setattr(C.KMeans, "fit", lambda self, data: seen.append(data.rdd.getNumPartitions()) or fit(self, data))
    C.kmeans_fit(df, 2, starts=2)
    assert seen == [1, 1]
