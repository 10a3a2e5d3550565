"""Spelling variants, compared with all pairs of a small vocabulary. All words
are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from mintscope.llm import spellings


def edits(word: str, alphabet: str) -> set[str]:
    """All strings one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in alphabet}
            | {a + c + b for a, b in cuts for c in alphabet}) - {word}


def expected(texts, min_length=7, min_count=2, ratio=10):
    count = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    count = {w: n for w, n in count.items() if len(w) >= min_length and n >= min_count}
    alphabet = "".join(sorted({c for w in count for c in w}))
    near = {w: sorted((v for v in edits(w, alphabet) if v in count), key=lambda v: (-count[v], v)) for w in count}
    form = {w: v[0] if v and count[v[0]] >= ratio * count[w] else None for w, v in near.items()}
    rows = {}
    for word in count:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (form[word], root, count[word], len(near[word]), count.get(form[word]))
    return rows


def crowd(seed: int) -> list[str]:
    """Words from few letters, so that many are near each other, with runs of
    equal letters, very long ones, and counts that chain."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(5, 9))) for _ in range(700)]
    words += ["a" * k for k in range(5, 13)] + ["x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499]
    texts = [" ".join(w for w in words for _ in range(draw.choice([1, 2, 3, 25]))) for _ in range(3)]
    chain = "lantern " * 2000 + "lanterns " * 150 + "lanternss " * 12 + "lanternsss," * 1
    return [*texts, chain * 2, None, "", "Ab1Cdefghij_ZYXWVUTS zyxwvuts İstanbulİ", texts[0]]


@pytest.mark.parametrize("crowded", [40_000, 20])
def test_forms_equal_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(spellings, "CROWDED", crowded)
    monkeypatch.setattr(spellings, "CHUNK_WORDS", 500)
    texts = crowd(crowded)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r[0]: tuple(r[1:]) for r in spellings.spelling_forms(docs).collect()}
    assert got == expected(texts)
    assert got["lanternss"][:2] == ("lanterns", "lantern")


def test_no_words_give_no_forms(spark):
    assert spellings.spelling_forms(spark.createDataFrame([("short", 1), (None, 2)], "text string, size int")).count() == 0
