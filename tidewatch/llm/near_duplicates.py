"""Near-duplicate documents: MinHash bands propose pairs, odd sketches sift them, full sets confirm them.

A document is the set of its word shingles. Its MinHash samples are banded:
documents that agree in a whole band are candidates. The same samples are
folded into a parity bitmap, the odd sketch; the number of bits in which two
sketches differ estimates high similarities closely, so that most false
candidates go before any text is read. The rest is compared on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components
from tidewatch.llm.storage import stored
from tidewatch.llm.words import LOWER, mix, slices, utf8, window_hashes, word_hashes

#: Bands and sketches are laid out for links of at least this similarity; below it they would miss many.
MIN_PERCENT = 80
#: With 40 bands of 6 samples, a pair of similarity 0.8 is missed once in 190,000 times.
BANDS, BAND_SAMPLES = 40, 6
SKETCH_BITS = 512
#: Sketches of a pair of similarity 0.8 differ in 80 bits on average; more than this in less than one pair of a million.
MAX_DIFFERING_BITS = 130

#: Documents on the two sides of a block in which all are compared.
ASKING, ANSWERING = 128, 256

_SAMPLES = BANDS * BAND_SAMPLES
_SEEDS = mix(np.arange(1, 2 * _SAMPLES + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[:_SAMPLES] | np.uint64(1)).astype(np.uint32)
_OFFSETS = _SEEDS[_SAMPLES:].astype(np.uint32)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of every text's shingles of ``size`` words.

    A text of fewer words, but not none, has its whole sequence as its only shingle.
    """
    words, borders = word_hashes([t.translate(LOWER) for t in texts])
    return [np.unique(window_hashes(words[a:b], min(size, b - a))) if b > a else words[:0] for a, b in zip(borders[:-1], borders[1:], strict=True)]


def _samples(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash samples of nonempty sets, a row for each."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), _SAMPLES), np.uint32)
    for k in range(_SAMPLES):
        out[:, k] = np.minimum.reduceat(values * _FACTORS[k] + _OFFSETS[k], starts)
    return out


def _band_keys(samples: np.ndarray) -> np.ndarray:
    bands = samples.reshape(len(samples), BANDS, BAND_SAMPLES).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for k in range(BAND_SAMPLES):
        keys = mix(keys ^ bands[:, :, k])
    return keys.view(np.int64)


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Each sample flips one bit; samples that two sets share flip the same bit in both."""
    bits = mix(samples.astype(np.uint64) << np.uint64(16) | np.arange(_SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    flat = bits.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(flat.ravel(), minlength=len(samples) * SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(odd.reshape(len(samples), SKETCH_BITS), axis=1).view(np.int64)


def _sketch(size: int):
    """Set size, set fingerprint, band keys and odd sketch of each text."""

    @F.arrow_udf("struct<n:bigint,set_a:bigint,set_b:bigint,bands:array<bigint>,odd:array<bigint>>")
    def sketch(column: pa.Array) -> pa.Array:
        texts = utf8(column)
        count, set_a, set_b = (np.zeros(len(texts), np.int64) for _ in range(3))
        bands, odd = np.zeros((len(texts), BANDS), np.int64), np.zeros((len(texts), SKETCH_BITS // 64), np.int64)
        for first, last in slices(texts):
            sets = shingle_sets(texts[first:last], size)
            full = [i for i, s in enumerate(sets) if len(s)]
            if not full:
                continue
            at, found = np.array(full) + first, [sets[i] for i in full]
            samples = _samples(found)
            count[at] = [len(s) for s in found]
            set_a[at] = np.array([s.sum() for s in found], np.uint64).view(np.int64)
            set_b[at] = np.array([mix(s).sum() for s in found], np.uint64).view(np.int64)
            bands[at], odd[at] = _band_keys(samples), _odd_sketches(samples)
        lists = lambda m: pa.ListArray.from_arrays(np.arange(0, m.size + 1, m.shape[1], dtype=np.int32), m.ravel())
        return pa.StructArray.from_arrays([pa.array(count), pa.array(set_a), pa.array(set_b), lists(bands), lists(odd)], ["n", "set_a", "set_b", "bands", "odd"])

    return sketch


def _confirm(size: int):
    """Numbers of shingles that two texts share, and that they have together."""

    @F.arrow_udf("struct<shared:bigint,together:bigint>")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        shared, together = [], []
        a, b = utf8(left), utf8(right)
        for first, last in slices([x + y for x, y in zip(a, b, strict=True)]):
            for x, y in zip(shingle_sets(a[first:last], size), shingle_sets(b[first:last], size), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                shared.append(both)
                together.append(len(x) + len(y) - both)
        return pa.StructArray.from_arrays([pa.array(shared, pa.int64()), pa.array(together, pa.int64())], ["shared", "together"])

    return compare


def _differing_bits(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)


def _plausible(percent: int) -> Column:
    """Whether the set sizes and odd sketches of rows ``a`` and ``b`` allow a link."""
    sizes = F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent
    return sizes & (_differing_bits(F.col("a.odd"), F.col("b.odd")) <= MAX_DIFFERING_BITS)


def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    found = pairs.select("a", "b", _confirm(size)("text_a", "text_b").alias("sets"))
    return stored(found.where(F.col("sets.shared") * 100 >= F.col("sets.together") * percent).select("a", "b"), "confirmed-links")


def _compare_blocks(size: int, percent: int):
    """Links between the asking and the answering documents of a block that are in different groups."""

    def compare(block: pa.Table) -> pa.Table:
        ids, groups, n, asks = (block.column(c).to_numpy() for c in ("id", "group", "n", "asks"))
        odd = np.array(block.column("odd").to_pylist(), np.int64).view(np.uint64)
        pairs = []
        for i in np.flatnonzero(asks):
            fits = ~asks & (groups != groups[i]) & (np.minimum(n, n[i]) * 100 >= np.maximum(n, n[i]) * percent)
            near = np.flatnonzero(fits)
            near = near[np.bitwise_count(odd[near] ^ odd[i]).sum(axis=1) <= MAX_DIFFERING_BITS]
            if len(near):
                pairs.append((i, near))
        found: list[tuple[int, int]] = []
        if pairs:
            rows = np.unique(np.concatenate([np.append(near, i) for i, near in pairs]))
            texts = utf8(block.column("text").combine_chunks().take(pa.array(rows)))
            sets = dict(zip(rows, (s for a, b in slices(texts) for s in shingle_sets(texts[a:b], size)), strict=True))
            for i, near in pairs:
                linked = set()
                for j in near:
                    if groups[j] not in linked:
                        both = np.isin(sets[i], sets[j], assume_unique=True, kind="sort").sum()
                        if both * 100 >= (n[i] + n[j] - both) * percent:
                            linked.add(groups[j])
                            found.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return compare


def _links_across(members: DataFrame, groups: DataFrame, sketches: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between documents that share a band with the same ``hub`` but are not in one group yet.

    Every document outside the hub's group asks all others around that hub.
    Both sides are dealt into blocks of bounded size, and a block returns one
    link at most for a document and a group. So the rows stay far below the
    number of pairs even if thousands of documents gather around a hub.
    """
    grouped = groups.withColumnsRenamed({"node": "id", "component": "group"})
    placed = members.join(grouped, "id", "left").join(grouped.withColumnsRenamed({"id": "hub", "group": "main"}), "hub", "left")
    placed = placed.select("hub", "id", F.coalesce("group", "id").alias("group"), (F.coalesce("group", "id") != F.coalesce("main", "hub")).alias("outside"))
    blocks = lambda count, most: F.ceil(count / most).cast("int")
    # The hub itself has been compared with all of them, so two more documents are needed for a new link.
    hubs = placed.where("id <> hub").groupBy("hub").agg(F.count("*").alias("all"), F.count_if("outside").alias("out")).where("out > 0 and all > 1")
    hubs = hubs.select("hub", blocks(F.col("out"), ASKING).alias("askers"), blocks(F.col("all"), ANSWERING).alias("answerers"))
    around = stored(placed.where("id <> hub").join(hubs, "hub"), "split-neighbourhoods")
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    asking = around.where("outside").select("hub", "id", "group", F.lit(True).alias("asks"), own("askers").alias("i"), every("answerers").alias("j"))
    answering = around.select("hub", "id", "group", F.lit(False).alias("asks"), every("askers").alias("i"), own("answerers").alias("j"))
    rows = asking.union(answering).join(sketches, "id").join(texts, "id")
    return stored(rows.groupBy("hub", "i", "j").applyInArrow(_compare_blocks(size, percent), "a bigint, b bigint").distinct(), "links-across")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents are linked if they share at least ``percent`` of all their
    shingles; ``component_id`` is the smallest id that a document is linked to,
    directly or through others, and only that document is kept. Texts without
    a word are linked with nothing. Rows with the same id count as one
    document, and a row without id is kept and linked with nothing.
    ``percent`` must be MIN_PERCENT or more.

    Documents with equal sets are one node from the start. In each band the
    smallest document is compared with the others first, which gathers large
    groups with one comparison a document. Only documents that then share a
    band but no group are compared with each other, in blocks.
    """
    if percent < MIN_PERCENT:
        raise ValueError(f"percent must be {MIN_PERCENT} or more")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = stored(source.select("id", _sketch(words)("text").alias("s")).select("id", "s.*"), "sketches")
    same = ["n", "set_a", "set_b"]
    comparable = sketched.where("id is not null and n > 0")
    nodes = stored(comparable.select("id", *same).join(comparable.groupBy(same).agg(F.min("id").alias("node")), same).select("id", "node"), "equal-sets")
    own = stored(comparable.join(nodes.where("id = node").select("id").distinct(), "id", "left_semi").select("id", "n", "odd", "bands"), "distinct-sets")
    sketches = own.select("id", "n", "odd")

    keys = own.select("id", F.explode("bands").alias("key"))
    firsts = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("key", "first")
    shared = stored(keys.join(firsts, "key"), "shared-bands")
    texts = source.where("id is not null")

    stars = shared.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    sifted = (
        stars.join(sketches.select(F.col("id").alias("a"), F.struct("n", "odd").alias("x")), "a")
        .join(sketches.select(F.col("id").alias("b"), F.struct("n", "odd").alias("y")), "b")
        .select(F.struct(F.col("a").alias("id"), "x.*").alias("a"), F.struct(F.col("b").alias("id"), "y.*").alias("b"))
        .where(_plausible(percent))
        .select("a.id", F.col("b.id").alias("b"))
        .withColumnRenamed("id", "a")
    )
    links = _linked(sifted, texts, words, percent)
    groups = stored(connected_components(links), "first-groups")

    more = _links_across(shared.select(F.col("first").alias("hub"), "id").distinct(), groups, sketches, texts, words, percent)
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    whole = nodes.join(groups, "node", "left").select("id", F.coalesce("component", "node").alias("component")).groupBy("id").agg(F.min("component").alias("component"))
    return sketched.join(whole, "id", "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that :func:`near_duplicates` keeps, with their own columns."""
    gone = near_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(F.col("doc_id").alias(id_col))
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
