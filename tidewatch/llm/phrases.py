"""Phrases whose words stand together far more often than apart, per language.

A phrase of two or three words scores by how much of its parts' occurrences it
takes up. The search grows phrases best first: the counts of a pair and of its
first word bound the score of everything that begins with the pair, so only
pairs whose bound reaches the current limit are looked up with a third word.
The limit falls until the wanted number of phrases above it is settled.

Words are carried as 64-bit hashes of language and word, and spelled out at
the end.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.storage import stored
from tidewatch.llm.words import LOWER, mix, slices, utf8, word_hashes

MIN_COUNT = 10
MOST = 2_000
#: A phrase goes if a longer candidate around it has at least this share of its occurrences.
ABSORBED_PERCENT = 50
SCALE = 1_000_000
#: The first limit lets so many times the wanted number of pairs through, each further one GROWTH times as many.
FIRST_SHARE = 3
GROWTH = 8
#: Texts of a language are counted together up to this many bytes.
COUNTED_BYTES = 1 << 23
#: Bits of a filter of words or pairs. A full one lets all through, which costs time but changes no result.
FILTER_BITS = 1 << 25
_BITMAP_BITS = 1 << 15
#: Counts below 10**13, whose products keep to 38 digits.
COUNT = "decimal(13,0)"

#: Lower-cases A-Z and turns every mark that ends a piece into a line break.
_PIECES = bytes(10 if c in b".,;:!?\n\x0b\x0c\r" else LOWER[c] for c in range(256))


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of a batch by language, in parts of about COUNTED_BYTES, cut into pieces."""
    texts = defaultdict(list)
    for lang, text in zip(batch.column("lang").to_pylist(), utf8(batch.column("text")), strict=True):
        texts["und" if lang is None else lang].append(text)
    for lang, found in texts.items():
        start = size = 0
        for i, text in enumerate(found):
            size += len(text)
            if size >= COUNTED_BYTES or i == len(found) - 1:
                yield lang, b"\n".join(found[start : i + 1]).translate(_PIECES).split(b"\n")
                start, size = i + 1, 0


def _words(lang: str, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and whether each begins a piece."""
    of_lang = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()))
    hashes, begins = [np.empty(0, np.uint64)], [np.empty(0, bool)]
    for first, last in slices(pieces):
        found, borders = word_hashes(pieces[first:last])
        begin = np.zeros(len(found) + 1, bool)
        begin[borders] = True
        hashes.append(found)
        begins.append(begin[:-1])
    return mix(np.concatenate(hashes) ^ of_lang), np.concatenate(begins)


def _count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``id``, ``word`` and ``n`` of every frequent word; without ``id``, all words of the language."""

    def count(batches):
        for batch in batches:
            for lang, pieces in _parts(batch):
                hashes, _ = _words(lang, pieces)
                ids, first, often = np.unique(hashes, return_index=True, return_counts=True)
                words = b" ".join(pieces).split()
                spelled = pa.array([words[i] for i in first], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(ids), pa.string()), "id": ids.view(np.int64), "word": spelled, "n": often})
                yield pa.RecordBatch.from_pydict({"lang": [lang], "id": pa.nulls(1, pa.int64()), "word": pa.nulls(1, pa.string()), "n": [len(hashes)]})

    counts = docs.mapInArrow(count, "lang string, id bigint, word string, n bigint").groupBy("lang", "id", "word").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= MIN_COUNT) | F.col("id").isNull())


def _bits(keys: DataFrame, key: Column) -> np.ndarray:
    """A filter of FILTER_BITS bits in which those of all keys are set."""
    place = key.bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    maps = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in maps.collect():
        start = (row.part - 1) * _BITMAP_BITS // 8
        bits[start : start + _BITMAP_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def _is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(FILTER_BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _pair_key(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(F.shiftrightunsigned(b, 1))


def _pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a ^ (b >> np.uint64(1))


def _count_phrases(docs: DataFrame, size: int, wanted: Callable[..., np.ndarray]) -> DataFrame:
    """``n`` of all frequent phrases of ``size`` words for whose word hashes ``wanted`` holds."""
    columns = [f"w{k + 1}" for k in range(size)]

    def count(batches):
        for batch in batches:
            for lang, pieces in _parts(batch):
                hashes, begins = _words(lang, pieces)
                starts = np.arange(max(0, len(hashes) - size + 1))
                for k in range(1, size):
                    starts = starts[~begins[starts + k]]
                starts = starts[wanted(*[hashes[starts + k] for k in range(size)])]
                key = hashes[starts]
                for k in range(1, size):
                    key = mix(key) ^ hashes[starts + k]
                _, first, often = np.unique(key, return_index=True, return_counts=True)
                found = hashes.view(np.int64)
                yield pa.RecordBatch.from_pydict({c: found[starts[first] + k] for k, c in enumerate(columns)} | {"n": often})

    schema = ", ".join(f"{c} bigint" for c in [*columns, "n"])
    return docs.mapInArrow(count, schema).groupBy(*columns).agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _score(a: str, left: str, right: str) -> Column:
    """How much of its parts' occurrences a phrase takes up, in exact decimals."""
    return F.expr(f"{SCALE} * CAST({a} AS {COUNT}) * CAST({a} AS {COUNT}) div (CAST({left} AS {COUNT}) * CAST({right} AS {COUNT}))")


def _scored_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs with ``l``, ``r``, ``score``, and ``bound``, the highest score that a phrase beginning with the pair can have."""
    left = words.select(F.col("id").alias("w1"), "lang", F.col("n").alias("l"))
    right = words.select(F.col("id").alias("w2"), F.col("n").alias("r"))
    bound = F.expr(f"{SCALE} * CAST(n AS {COUNT}) div CAST(l AS {COUNT})")
    return pairs.join(left, "w1").join(right, "w2").withColumns({"score": _score("n", "l", "r"), "bound": bound})


def _scored_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Triples with ``l``, ``r`` and ``score`` of their lowest-scoring cut."""
    first = pairs.select("w1", "w2", "lang", F.col("l").alias("n_1"), F.col("n").alias("n_12"))
    last = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("n_23"), F.col("r").alias("n_3"))
    cuts = [F.struct(_score("n", a, b).alias("score"), F.lit(k).alias("k"), F.col(a).alias("l"), F.col(b).alias("r")) for k, a, b in ((1, "n_1", "n_23"), (2, "n_12", "n_3"))]
    return triples.join(first, ["w1", "w2"]).join(last, ["w2", "w3"]).withColumn("cut", F.least(*cuts)).select("lang", "w1", "w2", "w3", "n", "cut.l", "cut.r", "cut.score")


def _without_absorbed(pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """Pairs that no triple around them takes over."""
    around = triples.select("w1", "w2", "n").union(triples.select("w2", "w3", "n")).groupBy("w1", "w2").agg(F.max("n").alias("longer"))
    return pairs.join(around, ["w1", "w2"], "left").where(F.coalesce(100 * F.col("longer") < ABSORBED_PERCENT * F.col("n"), F.lit(True))).drop("longer")


def mine_phrases(docs: DataFrame, most: int = MOST) -> DataFrame:
    """The ``most`` best phrases of each ``lang`` in the column ``text``, with ``rank``, counts and ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its lowest-scoring
    cut, and ``n`` all words of the language. Phrases keep to a piece between
    punctuation marks or line breaks and occur at least MIN_COUNT times. Ties
    in score go to the more frequent phrase, then to the first in byte order.
    A null language is ``und``, and null and empty texts have no words.
    """
    docs = docs.select("lang", "text")
    counted = stored(_count_words(docs), "words")
    words, totals = counted.where("id is not null"), counted.where("id is null").select("lang", F.col("n").alias("total"))
    known = _bits(words, F.col("id"))
    pairs = stored(_scored_pairs(_count_phrases(docs, 2, lambda a, b: _is_set(known, a) & _is_set(known, b)), words), "pairs")

    best_first = Window.partitionBy("lang").orderBy(F.desc("score"))
    open_langs, settled, share = totals.select("lang"), [], FIRST_SHARE * most
    while True:
        # Pairs above the limit are in doubt until all triples around them are counted.
        top = pairs.join(open_langs, "lang").withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= share)
        limits = stored(top.groupBy("lang").agg(F.when(F.count("*") == share, F.min("score")).otherwise(0).alias("limit")), "limits")
        if limits.isEmpty():
            break
        limited = pairs.join(limits, "lang")
        key = _pair_key(F.col("w1"), F.col("w2"))
        growing, doubted = _bits(limited.where("bound >= limit"), key), _bits(limited.where("score >= limit"), key)

        def wanted(a, b, c, growing=growing, doubted=doubted):
            return _is_set(growing, _pair_keys(a, b)) | _is_set(doubted, _pair_keys(b, c))

        triples = stored(_scored_triples(_count_phrases(docs, 3, wanted), pairs), "triples")
        alone = _without_absorbed(limited.where("score >= limit"), triples).select("lang", "w1", "w2", F.lit(None).cast("bigint").alias("w3"), "n", "l", "r", "score", "limit")
        found = stored(alone.unionByName(triples.join(limits, "lang").where("score >= limit")), "phrases")
        enough = found.groupBy("lang", "limit").agg(F.count("*").alias("found")).where((F.col("found") >= most) | (F.col("limit") == 0)).select("lang")
        settled.append(found.join(enough, "lang"))
        open_langs = stored(limits.where("limit > 0").join(enough, "lang", "left_anti").select("lang"), "open-languages")
        if open_langs.isEmpty():
            break
        share *= GROWTH

    if not settled:
        return docs.sparkSession.createDataFrame([], "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint")
    found = settled[0]
    for more in settled[1:]:
        found = found.union(more)
    for k in (1, 2, 3):
        found = found.join(words.select(F.col("id").alias(f"w{k}"), F.col("word").alias(f"word{k}")), f"w{k}", "left")
    found = found.withColumn("phrase", F.concat_ws(" ", "word1", "word2", "word3"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase"))).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")
