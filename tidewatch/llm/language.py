"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language
gets a raw-content dictionary made of labelled texts; every text is encoded
with each dictionary, and the smallest total wins. If the second language
comes almost as close, the decision is rejected.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.words import PLAIN, utf8

#: The dictionary of a language holds excerpts of up to so many texts, each of so many characters.
#: Many short excerpts keep a passage in a foreign language from weighing much.
SAMPLE_TEXTS = 256
SAMPLE_CHARS = 250
#: Texts are encoded in pieces of this size, so that the dictionary counts in every part of a long text.
PIECE_BYTES = 2048
LEVEL = 6
#: Shortest match in bytes; word endings tell languages apart, so short matches count.
MIN_MATCH = 4
#: A decision is rejected if the best language saves less than this share of the second one's bytes.
MIN_MARGIN = 0.005
UNKNOWN = "und"
_LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in PLAIN)


def _letters(text: bytes) -> bytes:
    return b" ".join(text.translate(_LETTERS_ONLY).split())


def learn_dictionaries(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """One dictionary for each language, from a bounded sample of the labelled rows.

    Ids are spread over SAMPLE_TEXTS hash buckets, and each language takes the
    row with the smallest hash of each bucket. So at most SAMPLE_TEXTS *
    SAMPLE_CHARS characters a language reach the driver. Rows without text,
    label or id are not used.
    """
    key = F.xxhash64(id_col)
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = rows.groupBy(lang_col, F.pmod(key, F.lit(SAMPLE_TEXTS))).agg(F.min(key).alias("key")).select("key")
    keys = [r.key for r in chosen.collect()]
    excerpt = F.col(text_col).substr((F.length(text_col) / 3).cast("int") + 1, F.lit(SAMPLE_CHARS))
    texts = rows.where(key.isin(keys)).select(F.col(lang_col).alias("lang"), excerpt.alias("text"), key.alias("key"))
    samples: dict[str, dict[int, bytes]] = {}
    for row in texts.collect():
        if found := _letters((row.text or "").encode()):
            samples.setdefault(row.lang, {})[row.key] = found
    return {lang: b" ".join(x for _, x in sorted(found.items())) for lang, found in sorted(samples.items())}


def _encoders(dictionaries: Mapping[str, bytes]) -> list[zstandard.ZstdCompressor]:
    """A compressor for each language, without header fields that would blur small sizes."""
    params = zstandard.ZstdCompressionParameters.from_level(LEVEL, min_match=MIN_MATCH, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False)
    out = []
    for content in dictionaries.values():
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=params)
        out.append(zstandard.ZstdCompressor(dict_data=words, compression_params=params))
    return out


def identify(docs: DataFrame, dictionaries: Mapping[str, bytes], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` for the whole text of every row.

    Columns of these names in the input are replaced.

    ``score`` is the share of bytes by which the best language beats the
    second (1 if only one language is known). Ties go to the first language
    in alphabetical order with score 0. Null texts and texts without a letter
    are ``und`` with score 0 and are rejected, and so is every text if no
    language was learned.
    """
    names = list(dictionaries)
    kind = "struct<lang_pred:string,score:double>"

    @F.arrow_udf(kind)
    def smallest(texts: pa.Array) -> pa.Array:
        encoders = _encoders(dictionaries)
        langs, scores = [], []
        for text in map(_letters, utf8(texts)):
            pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
            sizes = sorted((sum(len(e.compress(p)) for p in pieces), k) for k, e in enumerate(encoders))
            langs.append(names[sizes[0][1]])
            scores.append(1.0 if len(sizes) == 1 else 1 - sizes[0][0] / max(1, sizes[1][0]))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    # Else a filter on the verdict would encode every text a second time.
    smallest = smallest.asNondeterministic()
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = F.when(has_letter, smallest(text_col)).otherwise(unknown) if names else unknown
    judged = docs.withColumn("_found", found)
    return (
        judged.withColumn("lang_pred", F.col("_found.lang_pred"))
        .withColumn("score", F.col("_found.score"))
        .withColumn("rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("score") < MIN_MARGIN))
        .drop("_found")
    )


def keep_identified(docs: DataFrame, dictionaries: Mapping[str, bytes], text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows whose language is clear, with their own columns; a missing language is filled in."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    kept = identify(rows, dictionaries).where(~F.col("rejected"))
    return kept.select(F.col("row").withField(lang_col, F.coalesce(f"row.{lang_col}", "lang_pred")).alias("row")).select("row.*")
