"""Toxicity scores: neighbours against comparing all examples, held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from rows import ODD, documents, prose

from tidewatch.llm import toxicity

LABELS = "doc_id long, toxic int, text string"


@pytest.fixture(scope="module")
def labelled():
    """Texts made up for the test; toxic ones hold an insult among ordinary words."""
    rng = random.Random(4)
    insults = ["numbskull", "numbskulls", "dimwit", "dimwitted", "blockhead"]
    texts, toxic = {}, {}
    for i in range(400):
        words = prose(i, 60).split()
        toxic[i] = i % 4 == 0
        if toxic[i]:
            words[rng.randrange(60)] = rng.choice(insults)
            words[rng.randrange(60)] = rng.choice(insults)
        texts[i] = " ".join(words)
    return texts, toxic


def test_held_out_texts_are_judged(spark, labelled, monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 4)
    texts, toxic = labelled
    labels = spark.createDataFrame([(i, int(toxic[i]), "x") for i in range(300)] + [(None, 1, "x"), (5, None, "x"), (1, 0, "x")], LABELS)
    examples = toxicity.learn_examples(documents(spark, texts), labels)
    found = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(documents(spark, texts | {i: ODD[i] for i in ODD}), examples).collect()}
    assert all(found[i].toxic == toxic[i] for i in range(300, 400))
    assert all(0 <= r.score <= 1 for r in found.values())
    assert all(found[i].score == examples.prior and not found[i].evidence for i in ODD)

    # The block-max search finds what comparing all examples finds.
    rows, terms, weights = examples.vectors([texts[i].encode() for i in range(0, 400, 4)])
    matrix = np.zeros((len(examples.ids), len(examples.terms)))
    matrix[examples.entries[0], examples.entries[1]] = examples.entries[2]
    for row in np.unique(rows):
        near, cosines = examples.nearest(terms[rows == row], weights[rows == row])
        all_cosines = np.round(matrix[:, terms[rows == row]] @ weights[rows == row], 12)
        order = np.lexsort((examples.ids, -np.round(all_cosines, 9)))[: toxicity.NEIGHBOURS]
        order = order[all_cosines[order] > 0]
        assert np.allclose(cosines, all_cosines[order]) and len(near) == len(order)


def test_nothing_is_learned_from_one_kind(spark, labelled):
    docs = documents(spark, labelled[0])
    for rows, score in (([], 0.0), ([(1, 0, "x"), (2, 0, "x")], 0.0), ([(4, 1, "x")], 1.0)):
        examples = toxicity.learn_examples(docs, spark.createDataFrame(rows, LABELS))
        assert toxicity.score_toxicity(docs, examples).first().toxicity.score == score
    assert toxicity.score_toxicity(docs.limit(0), examples).count() == 0
