"""Quality rules: simple counts, and a likelihood ratio between trusted texts and the whole corpus.

Words and pairs of words are hashed into buckets. Two multinomial models, one
of trusted texts and one of all texts, give every document the mean log ratio
of its n-grams: texts unlike the trusted ones fall below the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.words import LOWER, SPACES, mix, slices, utf8, window_hashes, word_hashes

BUCKETS = 1 << 16
#: The trusted model is learned from up to so many labelled documents.
TRUSTED_DOCUMENTS = 20_000
#: Documents whose mean log ratio is lower are dropped.
MIN_RATIO = -0.12
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_SYMBOLS = b"#*$%&|<>"


def _buckets(words: np.ndarray) -> np.ndarray:
    """Buckets of a text's words and pairs of neighbouring words."""
    return (np.concatenate([mix(words), window_hashes(words, 2)]) % np.uint64(BUCKETS)).astype(np.int64)


def trusted_ids(labels: DataFrame, most: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """The ids of a bounded, repeatable sample of the documents labelled good and not toxic."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def learn_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """For each bucket, the log ratio of its share in trusted texts and in all texts.

    All documents are counted; each task sends one row for a bucket it has
    seen. Without trusted texts all ratios are 0.
    """
    trusted = F.broadcast(trusted_ids(labels).withColumn("trusted", F.lit(True)))

    def count(batches):
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            texts, good = utf8(batch.column("text")), batch.column("trusted").to_pylist()
            for first, last in slices(texts):
                words, borders = word_hashes([t.translate(LOWER) for t in texts[first:last]])
                found = [_buckets(words[a:b]) for a, b in zip(borders[:-1], borders[1:], strict=True)]
                totals[0] += np.bincount(np.concatenate(found), minlength=BUCKETS)
                if chosen := [x for x, is_good in zip(found, good[first:last], strict=True) if is_good]:
                    totals[1] += np.bincount(np.concatenate(chosen), minlength=BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[0, seen]), pa.array(totals[1, seen])], ["bucket", "n_all", "n_good"])

    rows = docs.select("doc_id", "text").join(trusted, "doc_id", "left").select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    counts = rows.mapInArrow(count, "bucket bigint, n_all bigint, n_good bigint").groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_good").alias("n_good"))
    totals = np.zeros((2, BUCKETS))
    for row in counts.collect():
        totals[:, row.bucket] = row.n_all, row.n_good
    if not totals[1].any():
        return np.zeros(BUCKETS)
    everything, good = (totals + 1) / (totals.sum(axis=1, keepdims=True) + BUCKETS)
    return np.log(good / everything)


def _counts(text: bytes, words: np.ndarray) -> tuple[int, int, int, int]:
    """Characters in words, symbols, repeated lines and words in repeated three-word windows."""
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    windows = window_hashes(words, 3)
    _, which, often = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(often[which] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[starts + k] = True
    return len(text.translate(None, SPACES).decode()), symbols, len(lines) - len(set(lines)), int(covered.sum())


def judge_quality(docs: DataFrame, ratios: np.ndarray, text_col: str = "text") -> DataFrame:
    """Add ``quality`` to every row: the counts, ``ratio``, ``base_failed`` and ``kept``.

    A document fails the base rules with under MIN_WORDS words, or if over
    MAX_REPEATED_PERCENT of its words lie in repeated three-word windows. It is
    kept if it passes them and its mean log ratio reaches MIN_RATIO. A null
    text has no words, and ratio 0.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.arrow_udf("struct<" + ",".join(f"{c}:bigint" for c in counts) + ",ratio:double>")
    def measure(column: pa.Array) -> pa.Array:
        texts, rows, means = utf8(column), [], []
        for first, last in slices(texts):
            part = texts[first:last]
            words, borders = word_hashes(part)
            lower, _ = word_hashes([t.translate(LOWER) for t in part])
            for text, a, b in zip(part, borders[:-1], borders[1:], strict=True):
                rows.append((b - a, *_counts(text, words[a:b])))
                means.append(ratios[_buckets(lower[a:b])].mean() if b > a else 0.0)
        columns = np.array(rows, np.int64).reshape(-1, len(counts)).T
        return pa.StructArray.from_arrays([*map(pa.array, columns), pa.array(means, pa.float64())], [*counts, "ratio"])

    measured = docs.withColumn("quality", measure(text_col))
    words, repeated = F.col("quality.n_words"), F.col("quality.n_repeat_words")
    failed = (words < MIN_WORDS) | (repeated * 100 > words * MAX_REPEATED_PERCENT)
    kept = ~failed & (F.col("quality.ratio") >= MIN_RATIO)
    return measured.withColumn("quality", F.col("quality").withField("base_failed", failed).withField("kept", kept))
