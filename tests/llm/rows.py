"""Documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, leak string"
SYLLABLES = {"en": ["the", "ing", "and", "tion", "er", "of"], "de": ["sch", "ein", "ung", "der", "heit", "ü"]}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Invented words in the manner of a language."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def documents(spark, texts: dict):
    """A documents table with more columns than the operators know, some with names that they use."""
    rows = [(i, t, None, "s", len(t or ""), "own score", "own leak") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


ODD = {900: None, 901: "", 902: " \n\t\n ", 903: "?!", 904: "é", 905: "x" * 300_000, 906: "a b " * 40_000, 907: "ab", 908: "ab"}
