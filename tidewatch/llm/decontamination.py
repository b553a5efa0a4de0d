"""Benchmark decontamination: Wu-Manber search for benchmark passages in documents.

The patterns are windows of consecutive words of the benchmark items. A shift
table over pairs of words tells how far the search may jump, a bucket for each
closing pair holds the patterns that could end there, and a direct comparison
confirms each occurrence.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.storage import stored
from tidewatch.llm.words import plain_words, utf8

WINDOW = 10
#: Words in a block of the shift table.
BLOCK = 2
#: The search tables of one pass hold about so many bytes of benchmark text.
PASS_BYTES = 8 << 20

Item = tuple[str | None, bytes]


class WuManber:
    """Search for patterns that all have ``size`` words."""

    def __init__(self, size: int, patterns: dict[tuple[bytes, ...], set]):
        self.size, self.block = size, min(BLOCK, size)
        self.jump = size - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets = defaultdict(list)
        for words, owners in patterns.items():
            for end in range(self.block, size + 1):
                part = words[end - self.block : end]
                self.shift[part] = min(size - end, self.shift.get(part, self.jump))
            self.buckets[words[-self.block :]].append((list(words), owners))

    def find(self, words: list[bytes]):
        """Start and owners of every occurrence, in order."""
        size, block, jump, shift = self.size, self.block, self.jump, self.shift.get
        end, last = size, len(words)
        while end <= last:
            part = tuple(words[end - block : end])
            step = shift(part, jump)
            if step:
                end += step
                continue
            window = words[end - size : end]
            for pattern, owners in self.buckets[part]:
                if pattern == window:
                    yield end - size, owners
            end += 1


def search_tables(items: list[Item], window: int = WINDOW) -> list[WuManber]:
    """One search for each length of pattern; items shorter than a window are one pattern."""
    by_size: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = tuple(plain_words(text))
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            by_size[size][words[start : start + size]].add(item_id)
    return [WuManber(size, patterns) for size, patterns in sorted(by_size.items())]


def _search(items: list[Item], window: int):
    """Spans of hit words, and the ids of the items with occurring windows."""

    @F.arrow_udf("struct<n_words:bigint,spans:array<struct<start:int,stop:int>>,items:array<string>>")
    def search(texts: pa.Array) -> pa.Array:
        tables = search_tables(items, window)
        rows = []
        for text in utf8(texts):
            words, found, owners = plain_words(text), [], set()
            for table in tables:
                for start, ids in table.find(words):
                    found.append((start, start + table.size))
                    owners |= ids
            spans: list[list[int]] = []
            for start, stop in sorted(found):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(stop, spans[-1][1])
                else:
                    spans.append([start, stop])
            rows.append({"n_words": len(words), "spans": [{"start": a, "stop": b} for a, b in spans], "items": sorted(x for x in owners if x is not None)})
        span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Add ``leak`` to every row: ``n_words``, ``n_hit``, ``spans`` and ``items``.

    A word is hit if it lies inside any occurrence of a benchmark window;
    ``items`` are the ids (as text, sorted) of the items whose windows occur.
    Texts are read whole; a null text has no words. Items without a word match
    nothing, and items without an id are searched for but not listed.

    The benchmark is dealt into passes of bounded size, so that search tables
    fit into memory whatever its size: usually that is one pass.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text")).where(F.length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-total // PASS_BYTES))
    out = docs
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        found = _search([(r.item_id, r.text.encode()) for r in part.collect()], window)(text_col)
        if k == 0:
            out = docs.withColumn("leak", found)
        else:
            out = stored(out, "benchmark-pass").withColumn("_more", found)
            both = F.array_sort(F.concat("leak.spans", "_more.spans"))
            out = out.withColumn("leak", F.struct(F.col("leak.n_words"), both.alias("spans"), F.array_sort(F.array_union("leak.items", "_more.items")).alias("items"))).drop("_more")
    hit = F.aggregate(
        "leak.spans",
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda a, s: F.struct(
            (a.words + F.greatest(F.lit(0), s.stop - F.greatest(a.upto, s.start))).alias("words"),
            F.greatest(a.upto, s.stop).alias("upto"),
        ),
        lambda a: a.words.cast("long"),
    )
    return out.withColumn("leak", F.col("leak").withField("n_hit", hit))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text holds no benchmark window, with all their own columns."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    return find_passages(rows, benchmark).where(F.col("leak.n_hit") == 0).select("row.*")
