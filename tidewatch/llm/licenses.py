"""License scan: ordered signature rules over the words of a text.

Only rules whose keyword occurs in the text are tried. Where detections
overlap, those of lower priority that lie inside another detection are
suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.license_rules import Rule, license_rules
from tidewatch.llm.words import PLAIN, utf8

_SPAN = "array<struct<start:int,stop:int,label:string,fixed:boolean>>"


def _by_keyword(rules: list[Rule]) -> dict[bytes, list[tuple[int, Rule, re.Pattern]]]:
    """Compiled rules with their place in the order, under their keyword."""
    out = defaultdict(list)
    for order, rule in enumerate(rules):
        out[rule.keyword.encode()].append((order, rule, re.compile(b"(?<![^ ])(?:" + rule.pattern.encode() + b")(?![^ ])")))
    return out


def detect(text: bytes, rules: dict[bytes, list[tuple[int, Rule, re.Pattern]]]) -> tuple[int, list[dict]]:
    """Number of words, and the detections that remain, as word positions with an exclusive end.

    Among the rules other than fixed ones, the better detection has the higher
    priority, then the longer span, then the earlier rule. A detection that
    lies wholly inside a better one is suppressed.
    """
    words = text.translate(PLAIN).split()
    tried = [x for keyword in rules.keys() & set(words) for x in rules[keyword]]
    if not tried:
        return len(words), []
    plain = b" ".join(words)
    starts = [0]
    for word in words:
        starts.append(starts[-1] + len(word) + 1)
    fixed, others = [], []
    for order, rule, pattern in tried:
        for match in pattern.finditer(plain):
            start, stop = bisect_left(starts, match.start()), bisect_left(starts, match.end())
            found = {"start": start, "stop": stop, "label": rule.label, "fixed": rule.fixed}
            (fixed if rule.fixed else others).append((-rule.priority, start - stop, order, start, found))
    kept_starts, kept_stops = [], []  # ascending, as no kept span contains another
    for _, _, _, start, found in sorted(others, key=lambda x: x[:4]):
        at = bisect_right(kept_starts, start)
        if at and kept_stops[at - 1] >= found["stop"]:
            continue
        first = bisect_left(kept_starts, start)
        last = first
        while last < len(kept_stops) and kept_stops[last] <= found["stop"]:
            last += 1
        kept_starts[first:last], kept_stops[first:last] = [start], [found["stop"]]
        fixed.append((0, 0, 0, start, found))
    return len(words), sorted((x[-1] for x in fixed), key=lambda f: (f["start"], f["stop"], f["label"]))


def scan_licenses(docs: DataFrame, text_col: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Add ``licenses`` (``n_words`` and ``spans`` of detected license text) to every row.

    A null or empty text has no words and no spans. Texts are read whole.
    """
    chosen = license_rules() if rules is None else rules

    @F.arrow_udf(f"struct<n_words:bigint,spans:{_SPAN}>")
    def scan(texts: pa.Array) -> pa.Array:
        ready = _by_keyword(chosen)
        rows = [dict(zip(("n_words", "spans"), detect(text, ready), strict=True)) for text in utf8(texts)]
        span = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("label", pa.string()), ("fixed", pa.bool_())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span))]))

    return docs.withColumn("licenses", scan(text_col))


def license_summary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Per document: its license labels, where license text begins, and how much of the text it is.

    The three base phrases (``fixed`` rules) are counted at every place where
    they stand; ``labels`` also holds what the other rules found. ``score`` is
    the share of the text's words that detections cover.
    """
    scanned = scan_licenses(docs, text_col)
    spans = F.col("licenses.spans")
    base = F.filter(spans, lambda s: s.fixed)
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda s: s.label))), ",")
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda a, s: F.struct(
            (a.words + F.greatest(F.lit(0), s.stop - F.greatest(a.upto, s.start))).alias("words"),
            F.greatest(a.upto, s.stop).alias("upto"),
        ),
        lambda a: a.words,
    )
    return scanned.select(
        "doc_id",
        F.col("licenses.n_words").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s.start)).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda s: s.start)).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(spans).alias("labels"),
        F.when(F.size(spans) > 0, covered / F.col("licenses.n_words")).otherwise(0.0).alias("score"),
        F.transform(spans, lambda s: F.struct(s.start, s.stop, s.label)).alias("spans"),
    )
