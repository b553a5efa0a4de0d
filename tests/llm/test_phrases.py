"""Phrase mining against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from rows import ODD

from tidewatch.llm import phrases


def _expected(rows, most):
    """All phrases counted, scored, sifted and ranked in plain Python."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= 10:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            found[lang, *words] = a, *min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
    for phrase, (a, *_) in list(found.items()):
        if len(phrase) == 4:
            for inner in (phrase[:3], (phrase[0], *phrase[2:])):
                if inner in found and 100 * a >= 50 * counts[inner]:
                    found.pop(inner)
    out = []
    for lang in totals:
        best = sorted((-score, -a, " ".join(p[1:]).encode(), l, r) for p, (a, score, _, l, r) in found.items() if p[0] == lang)
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score) for i, (score, a, p, l, r) in enumerate(best[:most])]
    return sorted(out)


@pytest.mark.parametrize("most", [5, 40, 2000])
def test_phrases_match_counting_all(spark, monkeypatch, most):
    monkeypatch.setattr(phrases, "FIRST_SHARE", 1)
    rng = random.Random(3)
    vocabulary = ["The", "of", "é", "new york", "united arab emirates", "a\tb", "x.", "fa so la", "so la", "no\nway", "und", "well,"] + [f"w{i}" for i in range(9)]
    rows = [(rng.choice(["en", None, "und", ""]), " ".join(rng.choices(vocabulary, weights=[9, 9] + [3] * 19, k=120))) for _ in range(60)]
    rows += [("odd", text) for text in ODD.values()] + [("rare", "one two")]
    docs = spark.createDataFrame([(i, *row, 0) for i, row in enumerate(rows)], "doc_id long, lang string, text string, n long")
    found = phrases.mine_phrases(docs, most)
    assert sorted(map(tuple, found.collect())) == _expected(rows, most)


def test_no_documents_have_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([("en", None), (None, "a b")], "lang string, text string")).count() == 0
