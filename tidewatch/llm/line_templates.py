"""Line deduplication with a tree of log templates: lines that recur across documents are dropped.

The tree has a fixed depth: the number of words of a line, then its leading
words. Under a leaf, words that many lines have in the same place stay, and
the others become variable fields. What is left is the line's template.

Everything is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components
from tidewatch.llm.storage import stored

#: Leading words that lead to a leaf.
LEADING = 3
#: A template of a short line is recurring if it stands in so many documents that are no copies of each other.
MIN_PLACES = 10
#: Long lines hardly recur by chance: for every so many words over MIN_PLACES, one document less is needed, down to two.
WORDS_A_PLACE = 5
#: Short lines may well recur by chance: every word under so many doubles the number of documents needed.
SHORT_WORDS = 5
#: Share of the words after the leading ones that a template keeps at least.
KEPT_PERCENT = 80
FIELD = "<*>"

#: A document's sketch has its smallest hashes of two words in a row, up to so many.
SKETCH_HASHES = 32
#: Documents are compared if two neighbouring hashes among so many agree.
COMPARED_HASHES = 16
#: Documents are copies if their sketches share this part of the larger one. Texts that share 80 % of all their
#: shingles have about 89 % of their own in common; texts that share less are no near duplicates.
COPIED_PERCENT = 80

#: The lines to look at again are marked in so many bitmaps of 4 KB, whatever their number.
BITMAPS = 256
_BITS = BITMAPS * 32768


def _lines(docs: DataFrame, text_col: str) -> DataFrame:
    """Lines that are not blank, with their leaf and the number of documents ``needed`` to make them recurring.

    Words are what stands between spaces, and each number in them counts as the same.
    """
    lines = F.split(F.regexp_replace(text_col, "[0-9]+", "#"), "\n")
    split = docs.select(F.col("doc_id"), F.xxhash64(text_col).alias("text_key"), lines.alias("lines"))
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    short = MIN_PLACES * F.pow(F.lit(2), SHORT_WORDS - 1 - F.col("spaces"))
    fewer = MIN_PLACES - F.floor((F.col("spaces") + 1 - MIN_PLACES) / WORDS_A_PLACE)
    needed = F.when(F.col("spaces") + 1 < SHORT_WORDS, short).otherwise(F.greatest(F.lit(2), F.least(F.lit(MIN_PLACES), fewer)))
    return (
        split.select("*", F.posexplode("lines").alias("at", "line"))
        .select("doc_id", "text_key", "at", "line", spaces.alias("spaces"))
        .where(F.col("line").rlike(r"\S"))
        .withColumn("leaf", F.xxhash64("spaces", F.substring_index("line", " ", LEADING)))
        .withColumn("line_key", F.xxhash64("line"))
        .withColumn("needed", needed.cast("short"))
        .drop("spaces")
    )


def _marked(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """The lines whose ``line_key`` is among ``keys``, and a few others with the same mark.

    The marks have a fixed size, so they can go to every task; this keeps most
    lines out of the exact join that follows.
    """
    number = F.pmod("line_key", F.lit(_BITS)) + 1
    marks = keys.groupBy(F.bitmap_bucket_number(number).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("marks"))
    placed = lines.withColumn("bucket", F.bitmap_bucket_number(number)).withColumn("bit", F.bitmap_bit_position(number))
    found = placed.join(F.broadcast(marks), "bucket")
    return found.where("getbit(cast(conv(hex(substring(marks, int(bit div 8) + 1, 1)), 16, 10) as bigint), int(bit % 8)) = 1").drop("bucket", "bit", "marks")


def _copies(docs: DataFrame, text_col: str) -> DataFrame:
    """``text_key`` and ``original`` (the same for all copies) of texts that are nearly the same as another.

    Among the texts that agree in neighbouring hashes of their sketches, each is
    compared with the first. So a large group of copies takes one comparison
    a text.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.xxhash64(text_col).alias("text_key"), F.split(F.replace(F.col(text_col), F.lit("\n"), F.lit(" ")), " ").alias("words"))
    pairs = F.transform("words", lambda word, at: F.xxhash64(word, F.get("words", at + 1)))
    sketches = stored(texts.select("text_key", F.slice(F.sort_array(F.array_distinct(pairs)), 1, SKETCH_HASHES).alias("sketch")), "text-sketches")

    neighbours = F.transform(F.slice("sketch", 1, COMPARED_HASHES), lambda h, at: F.xxhash64(h, F.get("sketch", at + 1)))
    keys = sketches.select("text_key", F.explode(neighbours).alias("key"))
    firsts = keys.groupBy("key").agg(F.min("text_key").alias("first"), F.max("text_key").alias("last")).where("first < last").select("key", "first")
    met = keys.join(firsts, "key").where("text_key <> first").select("text_key", "first").distinct()
    each = sketches.dropDuplicates(["text_key"])
    both = met.join(each, "text_key").join(each.select(F.col("text_key").alias("first"), F.col("sketch").alias("other")), "first")
    alike = F.size(F.array_intersect("sketch", "other")) * 100 >= F.greatest(F.size("sketch"), F.size("other")) * COPIED_PERCENT
    links = stored(both.where(alike).select(F.col("text_key").alias("a"), F.col("first").alias("b")), "copied-texts")
    return connected_components(links).withColumnsRenamed({"node": "text_key", "component": "original"})


def _recurring(places: DataFrame, key: str, copies: DataFrame) -> DataFrame:
    """Keys found in as many documents as needed, where all copies of a document count as one.

    ``places`` has a row for each key and document.
    """
    often = places.groupBy(key, "needed").agg(F.count("*").alias("documents")).where("documents >= needed").select(key)
    original = F.coalesce("original", "text_key")
    counted = places.join(often, key, "left_semi").join(copies, "text_key", "left").groupBy(key, "needed").agg(F.countDistinct(original).alias("originals"))
    return counted.where("originals >= needed").select(key)


def _templates(lines: DataFrame) -> DataFrame:
    """``line_key`` and ``template`` for distinct lines with ``leaf``, ``words`` and ``weight`` (documents).

    A word's support is the weight of all lines of the leaf that have it in the
    same place. A line keeps the KEPT_PERCENT best supported of the words after
    the leading ones, with all that are supported as well; so lines made from
    one template agree on it, whatever their fields hold.
    """
    words = lines.select("leaf", "line_key", "weight", F.posexplode("words").alias("at", "word")).where(F.col("at") >= LEADING)
    support = words.groupBy("leaf", "at", "word").agg(F.sum("weight").alias("support"))
    rated = words.join(support, ["leaf", "at", "word"]).groupBy("leaf", "line_key").agg(F.sort_array(F.collect_list(F.struct("at", "word", "support"))).alias("tail"))
    best = F.sort_array(F.transform("tail", lambda t: t.support), asc=False)
    needed = F.get(best, F.ceil(F.size("tail") * KEPT_PERCENT / 100).cast("int") - 1)
    # As an argument, the limit is worked out once a line and not for every word.
    kept = F.transform(F.array(needed), lambda least: F.transform("tail", lambda t: F.when(t.support >= least, t.word).otherwise(FIELD)))
    return rated.select("line_key", F.xxhash64("leaf", kept).alias("template"))


def recurring_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and ``dropped`` (positions of recurring lines, from 0)."""
    found = _lines(docs, text_col)
    lines = stored(found.drop("line"), "lines")
    places = lines.select("leaf", "line_key", "text_key", "needed").distinct()
    copies = _copies(docs, text_col)

    # Leaves whose lines could share a template: seen in enough places, with different lines.
    leaves = places.groupBy("leaf", "needed").agg(F.count("*").alias("n"), F.min("line_key").alias("low"), F.max("line_key").alias("high"))
    leaves = leaves.where((F.col("n") >= F.col("needed")) & (F.col("low") < F.col("high"))).select("leaf")
    open_places = stored(places.join(leaves, "leaf", "left_semi"), "open-leaves")
    weights = open_places.groupBy("line_key").agg(F.count("*").alias("weight"))
    texts = _marked(found.select("leaf", "line_key", "line"), weights).dropDuplicates(["line_key"])
    distinct = texts.join(weights, "line_key").withColumn("words", F.split("line", " "))
    templates = stored(_templates(distinct), "templates")
    by_template = open_places.join(templates, "line_key").select("template", "text_key", "needed").distinct()

    recurring = _recurring(places, "line_key", copies).union(templates.join(_recurring(by_template, "template", copies), "template", "left_semi").select("line_key")).distinct()
    return lines.join(recurring, "line_key", "left_semi").groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("at")).alias("dropped"))


def drop_recurring_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row with its text shortened by recurring lines, and with ``n_lines`` and ``n_dropped``.

    The other lines stay as they are. A null text stays null and has no lines.
    Rows that are repeated are treated alike and count as one document.
    Columns named ``n_lines`` and ``n_dropped`` in the input are replaced.
    """
    dropped = recurring_lines(docs, text_col).withColumnsRenamed({"doc_id": "_id", "text_key": "_key", "dropped": "_dropped"})
    keyed = docs.withColumn("_text_key", F.xxhash64(text_col))
    joined = keyed.join(dropped, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left")
    lines = F.split(text_col, "\n")
    left = F.array_join(F.filter(lines, lambda line, at: ~F.array_contains("_dropped", at)), "\n")
    return (
        joined.withColumn("n_lines", F.coalesce(F.when(F.col(text_col).isNotNull(), F.size(lines)), F.lit(0)))
        .withColumn("n_dropped", F.coalesce(F.when(F.col("_dropped").isNotNull(), F.size("_dropped")), F.lit(0)))
        .withColumn(text_col, F.when(F.col("_dropped").isNull(), F.col(text_col)).otherwise(left))
        .drop("_text_key", "_id", "_key", "_dropped")
    )
