"""Secret scan: known shapes of credentials, and strings whose characters are too evenly mixed for text.

Everything is Spark SQL. Positions are characters from 0 with an exclusive end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known shapes: kind, pattern, the group that holds the secret, and its least length.
SHAPES = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 18),
    ("hex", r"([0-9a-f]{16,})", 1, 16),
]

#: Candidate strings of at least a window's length.
CANDIDATE = r"([A-Za-z0-9+/_-]{20,})"
WINDOW = 20
#: Character classes, tried in this order: pattern of the whole candidate, and the bits a character from which it is a secret.
#: Words, names and numbers fall in none of them.
CLASSES = [
    (r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    (r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$", 3.4),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).+$", 3.7),
    # Small letters with several digits between them, after up to two names such as "sk_live_".
    (r"^(?:[a-z]+[_-]){0,2}(?=(?:[a-z]*[0-9]){3})(?=[0-9]*[a-z])[0-9a-z]{20,}$", 3.5),
    # Letters only: capitals that start no word tell them from names in camel case.
    (r"^(?=(?:.*?[A-Z](?![a-z]{2})){4})(?=.*[a-z])[A-Za-z]+$", 3.7),
]
#: Strings that look random but are no secrets: placeholders, counting sequences, paths and names joined by dashes.
ALLOWED = r"(?i)example|sample|placeholder|your[_-]|xxxx|0123456789|123456789|abcdefgh|^/?([a-z]+[/_-]){3,}|(.)\2{5}"
#: Folders before a name; what follows them is judged by itself.
FOLDERS = r"^/?(?:[a-z]+/)+"


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _spans(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """All matches from left to right whose group is long enough.

    Splitting at the pattern gives the text between the matches, and so the
    place of each match. A list is copied whenever it grows, so n matches are
    gathered in lists of about sqrt(n), which are joined at the end.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,order:int,stop:int,kind:string,value:string>>")

    def add(state: Column, part: Column) -> Column:
        start = state.upto + F.length(part.before)
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), (start + F.length(part.match)).alias("stop"), F.lit(kind).alias("kind"), part.value.alias("value"))
        return F.struct((start + F.length(part.match)).alias("upto"), F.when(F.length(part.value) >= least, F.array_append(state.found, span)).otherwise(state.found).alias("found"))

    def add_stretch(state: Column, stretch: Column) -> Column:
        start = F.struct(state.upto.alias("upto"), none.alias("found"))
        return F.aggregate(stretch, start, add, lambda s: F.struct(s.upto.alias("upto"), F.array_append(state.found, s.found).alias("found")))

    def stretches(matches: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(matches))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(matches), length), lambda first: F.slice(matches, first, length))

    matches = _bound(F.filter(parts, lambda p: p.match.isNotNull()), stretches)
    start = F.struct(F.lit(0).alias("upto"), F.array().cast("array<array<struct<start:int,order:int,stop:int,kind:string,value:string>>>").alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(matches, start, add_stretch, lambda s: F.flatten(s.found))).otherwise(none)


def _count_until(ascending: Column, limit: Column, steps: Column) -> Column:
    """How many of the ascending numbers are at most ``limit``, found by halving; ``steps`` are falling powers of two."""
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(ascending, n + step - 1) <= limit, n + step).otherwise(n))


def _apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others.

    Others that overlap a span are those that start before its end, less those that end before its start.
    """
    ends = F.struct(
        F.array_sort(F.transform(others, lambda k: k.start)).alias("starts"),
        F.array_sort(F.transform(others, lambda k: k.stop)).alias("stops"),
        F.transform(F.sequence(F.log2(F.size(others) + 1).cast("int"), F.lit(0)), lambda p: F.pow(F.lit(2), p).cast("int")).alias("steps"),
    )
    return _bound(ends, lambda e: F.filter(spans, lambda c: _count_until(e.starts, c.stop - 1, e.steps) == _count_until(e.stops, c.start, e.steps)))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` characters in a row.

    The window moves by one character at a time. Only the counts of the
    character that enters and of the one that leaves change, and with them two
    terms of the sum of n * log2(n). Shorter strings have entropy 0.
    """
    letters = F.filter(F.split(value, ""), lambda c: c != "")
    alphabet = F.array_distinct(letters)
    term = lambda n: F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)

    def move(state: Column, i: Column) -> Column:
        enters = F.array_position(state.alphabet, F.get(state.letters, i)).cast("int") - 1
        leaves = F.coalesce(F.array_position(state.alphabet, F.get(state.letters, i - window)).cast("int") - 1, F.lit(-1))
        more, less = F.get(state.counts, enters), F.coalesce(F.get(state.counts, leaves), F.lit(0))
        change = F.when(enters == leaves, 0.0).otherwise(term(more + 1) - term(more) + term(less - 1) - term(less))
        total = state.total + change
        counts = F.transform(state.counts, lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int"))
        best = F.when(i >= window - 1, F.greatest(state.best, F.log2(F.lit(float(window))) - total / window)).otherwise(state.best)
        return F.struct(state.letters.alias("letters"), state.alphabet.alias("alphabet"), counts.alias("counts"), total.alias("total"), best.alias("best"))

    start = F.struct(letters.alias("letters"), alphabet.alias("alphabet"), F.transform(alphabet, lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(0), F.length(value) - 1), start, move, lambda s: s.best)


def _is_random(value: Column) -> Column:
    """Whether the value is a secret, or what follows its folders, or any part between slashes."""
    parts = F.array_distinct(F.concat(F.array(value, F.regexp_replace(value, FOLDERS, "")), F.split(value, "/")))
    return F.when(value.contains("/"), F.exists(parts, lambda part: (F.length(part) >= WINDOW) & _is_random_part(part))).otherwise(_is_random_part(value))


def _is_random_part(value: Column) -> Column:
    needed = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        needed = F.when(value.rlike(pattern), bits).otherwise(needed)
    return F.when(value.rlike(ALLOWED) | needed.isNull(), False).otherwise(highest_entropy(value) >= needed)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``known`` and ``random``: arrays of spans with start, order, stop, kind and value.

    ``known`` has the matches of the known shapes, sorted by start and kind.
    ``random`` has candidate strings of high entropy that are not on the allow
    list and do not touch a known one. A null text has neither.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.array_sort(F.concat(*[_spans(text, kind, k, pattern, group, least) for k, (kind, pattern, group, least) in enumerate(SHAPES)]))
    candidates = _spans(text, "entropy", len(SHAPES), CANDIDATE, 1, WINDOW)
    found = docs.withColumn("known", known).withColumn("random", candidates)
    return found.withColumn("random", F.filter(_apart(F.col("random"), F.col("known")), lambda c: _is_random(c.value)))


def secret_summary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Per document: how many secrets of each known shape it holds, and where all secrets are."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s.kind == kind)).cast("long")
    return find_secrets(docs, text_col).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind, *_ in SHAPES],
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )
