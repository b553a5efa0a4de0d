"""Toxicity of texts, judged by the labelled examples nearest to them.

Terms are words and their first letters, so that inflected forms meet. Terms
that toxic examples hold far more often than clean ones span the space; every
text and example is a TF-IDF vector over them. The examples lie in blocks of
similar ones, and an inverted index keeps the highest weight of each term in
each block. A text visits blocks from the highest possible cosine downwards
and stops once no other block can hold a nearer example, so its neighbours are
those of a full comparison. Their votes, weighted by closeness, give the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.storage import stored
from tidewatch.llm.words import PLAIN, slices, utf8, word_hashes

#: The examples are learned from up to so many labelled documents of each kind.
TOXIC_DOCUMENTS = 8_000
CLEAN_DOCUMENTS = 12_000
#: Leading bytes of a word that count as a term of their own.
STEM_BYTES = 5
#: The index holds up to so many terms, each with at least this log-likelihood ratio between the kinds.
MAX_TERMS = 4_096
MIN_EVIDENCE = 15.0
#: Toxic texts hold a term at least so many times as often as clean ones; words of all long texts are no sign.
MIN_LIFT = 4
NEIGHBOURS = 10
BLOCK = 64
#: Texts with this score or more are toxic.
THRESHOLD = 0.3
#: A vote weighs the cosine to this power, so that near examples outvote many that share one term.
VOTE_POWER = 3
#: The vote for the toxic share of texts without any term.
PRIOR_WEIGHT = 0.25
EVIDENCE = "array<struct<doc_id:bigint,similarity:double,toxic:boolean>>"


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of several texts, and the text that each is from."""
    plain = [t.translate(PLAIN) for t in texts]
    words, borders = word_hashes(plain)
    stems, _ = word_hashes(plain, STEM_BYTES)
    rows = np.repeat(np.arange(len(texts)), np.diff(borders))
    longer = stems != words
    return np.concatenate([words, stems[longer]]).view(np.int64), np.concatenate([rows, rows[longer]])


@dataclass
class Examples:
    """Labelled examples as vectors over ``terms``, and the block-max index over them."""

    terms: np.ndarray
    idf: np.ndarray
    #: Toxic share of the labelled texts that hold no term.
    prior: float
    ids: np.ndarray | None = None
    toxic: np.ndarray | None = None
    votes: np.ndarray | None = None
    #: Entries (example, term, weight) by block, where each block's begin, and the highest weights.
    entries: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
    starts: np.ndarray | None = None
    highest: np.ndarray | None = None
    #: Examples in a block.
    block: int = BLOCK

    def vectors(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """TF-IDF vectors of length 1 as entries (text, term, weight), sorted by text."""
        n_terms = max(1, len(self.terms))
        keys = [np.empty(0, np.int64)]
        for first, last in slices(texts):
            hashes, rows = _terms(texts[first:last])
            at = np.minimum(np.searchsorted(self.terms, hashes), n_terms - 1)
            known = self.terms[at] == hashes if len(self.terms) else np.zeros(len(at), bool)
            keys.append((rows[known] + first) * n_terms + at[known])
        found, often = np.unique(np.concatenate(keys), return_counts=True)
        rows, terms = found // n_terms, found % n_terms
        weights = (1 + np.log(often)) * self.idf[terms] if len(found) else np.empty(0)
        lengths = np.sqrt(np.bincount(rows, weights**2, len(texts)))
        return rows, terms, weights / lengths[rows]

    def index(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, toxic: np.ndarray, votes: np.ndarray) -> None:
        """Put examples with the same strongest term next to each other, and cut them into blocks."""
        strongest = np.zeros(len(ids), np.int64)
        order = np.lexsort((weights, rows))
        strongest[rows[order]] = terms[order]
        by_term = np.lexsort((ids, strongest))
        place = np.empty(len(ids), np.int64)
        place[by_term] = np.arange(len(ids))
        self.ids, self.toxic, self.votes = ids[by_term], toxic[by_term], votes[by_term]
        at = place[rows]
        order = np.argsort(at, kind="stable")
        self.entries = at[order], terms[order], weights[order]
        blocks = -(-len(ids) // self.block)
        self.starts = np.searchsorted(self.entries[0], np.arange(blocks + 1) * self.block)
        self.highest = np.zeros((len(self.terms), blocks))
        np.maximum.at(self.highest, (terms, at // self.block), weights)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, most: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the highest cosine above 0 and these cosines; ties go to the smaller id."""
        bounds = weights @ self.highest[terms]
        query = np.zeros(len(self.terms))
        query[terms] = weights
        best, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(best) == most and bounds[block] < cosines[-1] - 1e-9):
                break
            a, b = self.starts[block : block + 2]
            rows, known, values = (x[a:b] for x in self.entries)
            first = block * self.block
            found = np.round(np.bincount(rows - first, query[known] * values), 12)
            near = np.flatnonzero(found > 0)
            best, cosines = np.concatenate([best, near + first]), np.concatenate([cosines, found[near]])
            order = np.lexsort((self.ids[best], -cosines))[:most]
            best, cosines = best[order], cosines[order]
        return best, cosines

    def judge(self, terms: np.ndarray, weights: np.ndarray) -> tuple[float, list[dict]]:
        """The score of a text and its nearest examples."""
        if not len(terms) or self.ids is None:
            return self.prior, []
        near, cosines = self.nearest(terms, weights)
        votes = cosines**VOTE_POWER * self.votes[near]
        score = (votes @ self.toxic[near] + PRIOR_WEIGHT * self.prior) / (votes.sum() + PRIOR_WEIGHT)
        evidence = [{"doc_id": int(self.ids[i]), "similarity": float(c), "toxic": bool(self.toxic[i])} for i, c in zip(near, cosines, strict=True)]
        return float(score), evidence


def _labelled_texts(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[bool, float]]:
    """Texts of a bounded, repeatable sample of labelled documents, and how many labelled ones each stands for."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    totals = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    most = {True: TOXIC_DOCUMENTS, False: CLEAN_DOCUMENTS}
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for kind, n in most.items()]
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    # Copies of a text tell no more than the text itself.
    once = texts.groupBy(F.xxhash64("text"), "toxic").agg(F.min(F.struct("doc_id", "text")).alias("first"))
    return stored(once.select("first.*", "toxic"), "labelled-texts"), {kind: n / min(n, most[kind]) for kind, n in totals.items()}


def _telling_terms(texts: DataFrame, n_toxic: int, n_clean: int) -> list:
    """The terms that speak most clearly for toxic texts, with how many texts hold them."""

    def count(batches):
        for batch in batches:
            column, toxic = utf8(batch.column("text")), np.array(batch.column("toxic").to_pylist(), bool)
            for first, last in slices(column):
                hashes, rows = _terms(column[first:last])
                pairs = np.unique(np.rec.fromarrays([hashes, rows]))
                terms, which = np.unique(pairs.f0, return_inverse=True)
                bad = np.bincount(which, toxic[first + pairs.f1], len(terms)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(bad), pa.array(np.bincount(which, minlength=len(terms)) - bad)], ["term", "bad", "good"])

    counts = texts.select("text", "toxic").mapInArrow(count, "term bigint, bad bigint, good bigint").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    bad, good, total = F.col("bad"), F.col("good"), n_toxic + n_clean

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    held, free = bad + good, total - bad - good
    ratio = 2 * (
        part(bad, held * n_toxic / total) + part(good, held * n_clean / total)
        + part(n_toxic - bad, free * n_toxic / total) + part(n_clean - good, free * n_clean / total)
    )
    telling = counts.where((bad >= 2) & (bad * n_clean > MIN_LIFT * good * n_toxic)).withColumn("ratio", ratio).where(F.col("ratio") >= MIN_EVIDENCE)
    return telling.orderBy(F.desc("ratio"), "term").limit(MAX_TERMS).collect()


def learn_examples(docs: DataFrame, labels: DataFrame) -> Examples:
    """Examples from ``docs`` with ``labels`` (doc_id, toxic; above 0 is toxic).

    Rows without an id or label tell nothing, a document with several labels
    is toxic if one says so, and copies of a text count once. Without both
    toxic and clean texts there are no examples, and all texts score the
    toxic share of the labelled ones (0 without any).
    """
    texts, stand_for = _labelled_texts(docs, labels)
    sizes = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    rows = _telling_terms(texts, n_toxic, n_clean) if n_toxic and n_clean else []
    rows.sort(key=lambda r: r.term)
    terms = np.array([r.term for r in rows], np.int64)
    idf = np.log(1 + (n_toxic + n_clean) / np.array([r.bad + r.good for r in rows], float))
    examples = Examples(terms, idf, 0.0, block=BLOCK)

    def convert(batches):
        for batch in batches:
            found, at, weights = examples.vectors(utf8(batch.column("text")))
            borders = np.searchsorted(found, np.arange(batch.num_rows + 1))
            lists = [pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(x)) for x in (at, weights)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("toxic"), *lists], ["doc_id", "toxic", "terms", "weights"])

    vectors = texts.mapInArrow(convert, "doc_id bigint, toxic boolean, terms array<bigint>, weights array<double>")
    found = vectors.where(F.size("terms") > 0).orderBy("doc_id", "toxic").collect()
    plain = {kind: stand_for.get(kind, 0) * (sizes.get(kind, 0) - sum(r.toxic == kind for r in found)) for kind in (True, False)}
    examples.prior = plain[True] / max(1, sum(plain.values()))
    if found:
        sizes = [len(r.terms) for r in found]
        toxic = np.array([r.toxic for r in found])
        examples.index(
            np.repeat(np.arange(len(found)), sizes), np.concatenate([r.terms for r in found]), np.concatenate([r.weights for r in found]),
            np.array([r.doc_id for r in found]), toxic, np.where(toxic, stand_for.get(True, 1), stand_for.get(False, 1)),
        )
    return examples


def score_toxicity(docs: DataFrame, examples: Examples, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` to every row: ``score`` from 0 to 1, ``toxic`` and the nearest examples as ``evidence``.

    A text without any telling term, also a null or empty one, scores the
    toxic share of such texts among the labelled ones and has no evidence.
    Whole texts count, however long.
    """

    @F.arrow_udf(f"struct<score:double,evidence:{EVIDENCE}>")
    def judge(column: pa.Array) -> pa.Array:
        rows, terms, weights = examples.vectors(utf8(column))
        borders = np.searchsorted(rows, np.arange(len(column) + 1))
        judged = [examples.judge(terms[a:b], weights[a:b]) for a, b in zip(borders[:-1], borders[1:], strict=True)]
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.bool_())]))
        return pa.StructArray.from_arrays([pa.array([s for s, _ in judged], pa.float64()), pa.array([e for _, e in judged], kind)], ["score", "evidence"])

    judged = docs.withColumn("toxicity", judge(text_col))
    return judged.withColumn("toxicity", F.col("toxicity").withField("toxic", F.col("toxicity.score") >= THRESHOLD))
