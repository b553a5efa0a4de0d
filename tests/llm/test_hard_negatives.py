"""Hard negatives against comparing all rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tidewatch.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _expected(rows):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in sorted(rows, key=lambda r: (r[0] is None, r[0], r[2] is None, r[2]), reverse=True)
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in rows.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in rows.items() if i != a)
        for p, positive in [(-s, i) for s, i in scores if rows[i][0] == label][:5]:
            found = [(i, -s) for s, i in scores if rows[i][0] != label and 30 * p <= -100 * s <= 90 * p][:10]
            out |= {(a, positive, k + 1, i, p, s) for k, (i, s) in enumerate(found)}
    return out


@pytest.mark.parametrize("scale", [0.25, 2.0**20])
def test_negatives_match_comparing_all(spark, monkeypatch, scale):
    for name, value in {"SAMPLE_ROWS": 120, "LEAF_SAMPLE": 9, "PART_ROWS": 20, "PART_ANCHORS": 9, "SPLIT_POINTS": 4}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(7)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [int(64 * (x + rng.gauss(0, 0.3))) / 64 * scale for x in rng.choice(centres)], rng.randrange(4), "own") for i in range(300)]
    # Copies of one vector, a short one, rows that take no part, and repeated ids.
    rows += [(i, rows[0][1], i % 4, None) for i in range(300, 380)] + [(380, [1.0], 1, None), (390, [], 2, None), (391, [0.0] * 6, 2, None)]
    rows += [(400, None, 1, None), (410, [None, 1.0], 1, None), (420, [math.nan], 1, None), (430, [math.inf], 1, None), (440, [1.0], None, None), (None, [1.0], 1, None)]
    rows += [rows[10], (20, [9.0] * 6, 9, None)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _expected(rows)


def test_distant_leaves_are_left_out():
    import numpy as np

    rng = np.random.default_rng(2)
    vectors = np.concatenate([np.eye(8)[k] * 1000 + rng.integers(-9, 9, (100, 8)) for k in range(8)])
    tree = hard_negatives.Tree(vectors, np.arange(800), np.zeros(800))
    lengths = (vectors * vectors).sum(1)
    for place, at, apart, child in tree.descend(vectors):
        node = tree.nodes[place]
        for k in set(child):
            mine = child == k
            node.nearest[:, k], node.farthest[:, k] = apart[mine].min(0), apart[mine].max(0)
            node.shortest[k], node.longest[k] = lengths[at[mine]].min(), lengths[at[mine]].max()
    near = tree.reachable(vectors[:1], np.array([900_000.0]), np.array([2e6]))
    holding = set(tree.leaf(vectors[vectors @ vectors[0] >= 900_000]))
    assert holding <= set(np.flatnonzero(near[0])) and near.sum() < tree.leaves / 2


def test_no_rows_have_no_negatives(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(10, [1.0], 1, None)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(alone, F.col("vec_id") % 10 == 0).count() == 0
