"""Hard negatives for contrastive training: rows of another label that are almost as close as a positive.

Rows are indexed by a tree of split points. A row goes to the nearest split
point of each node, and each split point keeps the range of its distances to
every sibling's rows. A search asks for scores within a window, which is a ring
around the anchor; siblings whose ranges cannot meet the ring are left out, and
all rows of the remaining leaves are compared exactly. The tree is fitted on a
bounded sample but holds every row, so results are those of a full comparison.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.storage import stored

#: A component x counts as floor(SCALE * x), so that scores are whole numbers.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores from 30 to 90 % of the positive.
LOW_PERCENT, HIGH_PERCENT = 30, 90
#: The tree is fitted on up to so many rows, with this many split points a node, until a leaf has few of them.
SAMPLE_ROWS = 2_048
SPLIT_POINTS = 8
LEAF_SAMPLE = 64
#: Rows of a leaf, and anchors, that one task compares at a time.
PART_ROWS = 8_192
PART_ANCHORS = 2_048
_LEAST, _MOST = -(2**63), 2**63 - 1


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors in whole steps as rows of a matrix; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    out = np.zeros((len(column), width))
    lengths = np.asarray(column.value_lengths(), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.floor(SCALE * np.asarray(column.flatten(), np.float64))
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows; those beyond 64 bits count as the nearest 64-bit number."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, _LEAST, _MOST).astype(np.int64)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)))


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, best first; ties go to the smaller id."""
    if len(scores) > most:
        limit = np.partition(scores, len(scores) - most)[len(scores) - most]
        near = np.flatnonzero(scores >= limit)
        return near[np.lexsort((ids[near], -scores[near]))[:most]]
    return np.lexsort((ids, -scores))


@dataclass
class Node:
    """Split points, where each leads (a node, or a leaf as -1 - leaf), and the ranges known of what lies there."""

    points: np.ndarray
    leads: list[int]
    nearest: np.ndarray = field(init=False)
    farthest: np.ndarray = field(init=False)
    #: Squared lengths of each child's rows.
    shortest: np.ndarray = field(init=False)
    longest: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        m = len(self.points)
        self.nearest, self.farthest = np.full((m, m), np.inf), np.full((m, m), -np.inf)
        self.shortest, self.longest = np.full(m, np.inf), np.full(m, -np.inf)


class Tree:
    """The split points, and a sample of rows that gives searches a first limit."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        self.vectors, self.ids, self.labels = vectors, ids, labels
        self.nodes: list[Node] = []
        self.leaves = 0
        self._grow(vectors)

    def _grow(self, vectors: np.ndarray) -> int:
        """Add a node for these vectors with split points far from each other, and say where it is."""
        points = vectors[:1]
        apart = _distances(vectors, points)[:, 0]
        while len(points) < SPLIT_POINTS and apart.max() > 0 and (len(vectors) > LEAF_SAMPLE or not self.nodes):
            points = np.concatenate([points, vectors[[apart.argmax()]]])
            apart = np.minimum(apart, _distances(vectors, points[-1:])[:, 0])
        if len(points) == 1 and self.nodes:
            self.leaves += 1
            return -self.leaves
        place = len(self.nodes)
        self.nodes.append(Node(points, []))
        near = _distances(vectors, points).argmin(1)
        self.nodes[place].leads = [self._grow(vectors[near == k] if len(points) > 1 else vectors[:1]) for k in range(len(points))]
        return place

    def descend(self, vectors: np.ndarray):
        """For each node on the way of some vectors: the node, which vectors, their distances to its points, and their child."""
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            place, rows = waiting.pop()
            if len(rows):
                node = self.nodes[place]
                apart = _distances(vectors[rows], node.points)
                child = apart.argmin(1)
                yield place, rows, apart, child
                waiting += [(lead, rows[child == k]) for k, lead in enumerate(node.leads) if lead >= 0]

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        found = np.zeros(len(vectors), np.int64)
        for place, rows, _, child in self.descend(vectors):
            leads = np.array(self.nodes[place].leads)[child]
            found[rows[leads < 0]] = -1 - leads[leads < 0]
        return found

    def reachable(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each vector and its window of scores, which leaves can hold a row with such a score."""
        found = np.zeros((len(vectors), self.leaves), bool)
        lengths = (vectors * vectors).sum(1)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            place, rows = waiting.pop()
            node = self.nodes[place]
            apart = _distances(vectors[rows], node.points)
            slack = 1e-6 * (1 + apart.max(initial=0))
            for k, lead in enumerate(node.leads):
                if node.longest[k] < 0 or not len(rows):
                    continue
                outer = lengths[rows] + node.longest[k] - 2 * low[rows]
                inner = np.sqrt(np.maximum(0, lengths[rows] + node.shortest[k] - 2 * high[rows]))
                least = np.maximum(node.nearest[:, k] - apart, apart - node.farthest[:, k]).max(1)
                most = (apart + node.farthest[:, k]).min(1)
                # Squares of large numbers lose their last digits.
                meets = (outer >= -slack**2 - 1e-9 * lengths[rows]) & (least <= np.sqrt(np.maximum(0, outer)) + slack) & (most >= inner - slack)
                if lead < 0:
                    found[rows[meets], -1 - lead] = True
                else:
                    waiting.append((lead, rows[meets]))
        return found


def _fitted(rows: DataFrame, width: int) -> Tree | None:
    """A tree over a bounded, repeatable sample, with the ranges of all rows; None without rows."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    if not sample.num_rows:
        return None
    tree = Tree(_matrix(sample["embedding"], width), np.asarray(sample["vec_id"]), np.asarray(sample["label"]))

    def measure(batches):
        for batch in batches:
            vectors = _matrix(batch.column("embedding"), width)
            lengths, found = (vectors * vectors).sum(1), []
            for place, at, apart, child in tree.descend(vectors):
                for k in np.unique(child):
                    mine = child == k
                    found += [(place, int(k), i, *ends) for i, ends in enumerate(zip(apart[mine].min(0).tolist(), apart[mine].max(0).tolist(), strict=True))]
                    found.append((place, int(k), -1, float(lengths[at[mine]].min()), float(lengths[at[mine]].max())))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], ["node", "child", "point", "low", "high"])

    ranges = rows.select("embedding").mapInArrow(measure, "node bigint, child bigint, point bigint, low double, high double")
    for r in ranges.groupBy("node", "child", "point").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
        node = tree.nodes[r.node]
        if r.point < 0:
            node.shortest[r.child], node.longest[r.child] = r.low, r.high
        else:
            node.nearest[r.point, r.child], node.farthest[r.point, r.child] = r.low, r.high
    return tree


def _in_leaves(rows: DataFrame, tree: Tree, width: int) -> tuple[DataFrame, list[int]]:
    """All rows with their leaf and part of it, stored, and the number of parts of each leaf."""

    @F.arrow_udf("int")
    def leaf(column: pa.Array) -> pa.Array:
        return pa.array(tree.leaf(_matrix(column, width)), pa.int32())

    placed = stored(rows.withColumn("leaf", leaf("embedding")), "leaves")
    parts = [1] * tree.leaves
    for r in placed.groupBy("leaf").agg(F.count("*").alias("n")).collect():
        parts[r.leaf] = -(-r.n // PART_ROWS)
    return placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)[F.col("leaf")]).cast("int")), parts


def _search(tree: Tree, width: int, rows: DataFrame, parts: list[int], asks: DataFrame, groups: int, same: bool, most: int) -> DataFrame:
    """The ``most`` best rows for every window of scores of every anchor.

    ``asks`` has ``anchor_id``, ``label``, ``embedding`` and ``windows`` of
    (``ask``, ``low``, ``high``). Rows have the anchor's label if ``same``,
    else another. Returns ``anchor_id``, ``ask``, ``vec_id``, ``score`` and ``rank``.
    """
    window_type = pa.list_(pa.struct([("ask", pa.int64()), ("low", pa.int64()), ("high", pa.int64())]))

    def route(batches):
        for batch in batches:
            vectors, windows = _matrix(batch.column("embedding"), width), batch.column("windows").to_pylist()
            ids, labels = np.asarray(batch.column("anchor_id")), np.asarray(batch.column("label"))
            for start in range(0, len(ids), 256):
                scores = _scores(vectors[start : start + 256], tree.vectors)
                for i, mine in enumerate(scores, start):
                    fits = ((tree.labels == labels[i]) == same) & (tree.ids != ids[i])
                    for window in windows[i]:
                        # With enough sampled rows in the window, the worst of the best is the least worth finding.
                        inside = mine[fits & (mine >= window["low"]) & (mine <= window["high"])]
                        if len(inside) >= most:
                            window["low"] = int(np.partition(inside, len(inside) - most)[len(inside) - most])
            owner = np.repeat(np.arange(len(ids)), [len(w) for w in windows])
            low, high = (np.array([w[end] for mine in windows for w in mine], float) for end in ("low", "high"))
            near = np.zeros((len(ids), tree.leaves), bool)
            np.logical_or.at(near, owner, tree.reachable(vectors[owner], low, high))
            leaves = pa.array([np.flatnonzero(x).tolist() for x in near], pa.list_(pa.int32()))
            columns = {c: batch.column(c) for c in ("anchor_id", "label", "embedding")}
            yield pa.RecordBatch.from_pydict(columns | {"windows": pa.array(windows, window_type), "leaves": leaves})

    schema = "anchor_id bigint, label bigint, embedding array<float>, windows array<struct<ask:bigint,low:bigint,high:bigint>>"
    routed = asks.select("anchor_id", "label", "embedding", "windows").mapInArrow(route, f"{schema}, leaves array<int>").withColumn("leaf", F.explode("leaves"))
    routed = routed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts)[F.col("leaf")] - 1))).drop("leaves")
    routed = routed.withColumn("group", F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int"))
    copied = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def compare(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "ask": [], "vec_id": [], "score": []}
        if asked.num_rows and there.num_rows:
            vectors, ids, labels = _matrix(there["embedding"], width), np.asarray(there["vec_id"]), np.asarray(there["label"])
            anchors, anchor_ids, anchor_labels = _matrix(asked["embedding"], width), np.asarray(asked["anchor_id"]), np.asarray(asked["label"])
            windows = asked["windows"].to_pylist()
            for start in range(0, len(anchors), 256):
                for i, mine in enumerate(_scores(anchors[start : start + 256], vectors), start):
                    fits = np.flatnonzero(((labels == anchor_labels[i]) == same) & (ids != anchor_ids[i]) & (mine >= min(w["low"] for w in windows[i])))
                    for window in windows[i]:
                        inside = fits[(mine[fits] >= window["low"]) & (mine[fits] <= window["high"])]
                        chosen = inside[_best(mine[inside], ids[inside], most)]
                        found["anchor_id"].append(np.full(len(chosen), anchor_ids[i]))
                        found["ask"].append(np.full(len(chosen), window["ask"]))
                        found["vec_id"].append(ids[chosen])
                        found["score"].append(mine[chosen])
        return pa.table({c: np.concatenate([np.empty(0, np.int64), *x]).astype(np.int64) for c, x in found.items()})

    keys = ["leaf", "part", "group"]
    found = routed.groupBy(*keys).cogroup(copied.groupBy(*keys)).applyInArrow(compare, "anchor_id bigint, ask bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("anchor_id", "ask").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its closest positives, the closest rows of other labels within the window.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; closeness is the
    inner product in whole steps, and ties go to the smaller id. An anchor has
    up to POSITIVES positives, each up to NEGATIVES negatives that score from
    LOW_PERCENT to HIGH_PERCENT of it. Rows without an id, label or vector, or
    with a component that is null or not finite, take no part. Of rows that
    share an id, the one with the smallest label and vector counts. Shorter
    vectors are taken to end in zeros.
    """
    spark, infinite = rows.sparkSession, F.lit(float("inf"))
    usable = rows.where("vec_id is not null and label is not null and embedding is not null")
    usable = usable.where(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite)))
    typed = usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), F.col("embedding").cast("array<float>").alias("embedding"))
    once = stored(typed.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"), "vectors")
    width = once.agg(F.max(F.size("embedding"))).first()[0] or 0
    tree = _fitted(once, width)
    if tree is None:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    placed, parts = _in_leaves(once, tree, width)
    anchors = once.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    groups = max(1, -(-anchors.count() // PART_ANCHORS))

    def window(ask, low, high):
        return F.struct(ask.cast("bigint").alias("ask"), low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))

    everything = anchors.withColumn("windows", F.array(window(F.lit(0), F.lit(_LEAST), F.lit(_MOST))))
    positives = stored(_search(tree, width, placed, parts, everything, groups, True, POSITIVES), "positives")
    score = F.col("score").cast("decimal(19,0)")
    low, high = F.ceil(score * LOW_PERCENT / 100), F.floor(score * HIGH_PERCENT / 100)
    # A positive below zero leaves no room between its limits.
    windows = positives.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(window(F.col("vec_id"), low, high)).alias("windows"))
    negatives = _search(tree, width, placed, parts, anchors.join(windows, "anchor_id"), groups, False, NEGATIVES)
    known = positives.select("anchor_id", F.col("vec_id").alias("ask"), F.col("score").alias("positive_score"))
    return negatives.join(known, ["anchor_id", "ask"]).select(
        "anchor_id", F.col("ask").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
