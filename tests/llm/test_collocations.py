"""Collocations, compared with plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from mintscope.llm import collocations

DOCS = "lang string, text string, n int, key int"


def counted(docs, longest):
    f, n = Counter(), Counter()
    for lang, text, *_ in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                f.update((lang or "und", *words[i:i + size]) for i in range(len(words) - size + 1))
    return f, n


def expected(docs, longest=3, least=10, percent=50, top=2000):
    f, n = counted(docs, longest)
    chosen = {p for p, a in f.items() if len(p) > 2 and a >= least}
    inside = Counter()
    for lang, *words in chosen:
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i:i + size])
                inside[part] = max(inside[part], f[(lang, *words)])
    rows = {}
    for p in chosen:
        if 100 * inside[p] < percent * f[p] or not inside[p]:
            cuts = [(1000000 * f[p] ** 2 // (f[p[:k]] * f[p[:1] + p[k:]]), k, f[p[:k]], f[p[:1] + p[k:]])
                    for k in range(2, len(p))]
            score, _, left, right = min(cuts)
            rows.setdefault(p[0], []).append((-score, -f[p], " ".join(p[1:]).encode(), left, right))
    return {(lang, rank, text.decode(), -a, left, right, n[lang], -score) for lang, found in rows.items()
            for rank, (score, a, text, left, right) in enumerate(sorted(found)[:top], 1)}


def speech(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    words = ["the", "The", "of", "sea", "SALT", "wind", "éa", "日本", "-", "a b", *(f"w{k}" for k in range(40))]
    docs = []
    for k in range(400):
        text = "".join(draw.choice(words[:1 + int(draw.random() ** 2 * 49)]) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"])
                       for _ in range(draw.randint(0, 60)))
        docs.append((draw.choice(["en", "de", None]), text, 1, 2))
    return [*docs, ("en", None, 1, 1), ("fr", "", 1, 1), (None, "?!\n", 1, 1), ("es", "solo", 1, 1), *docs[:5],
            ("und", "aa " * 30, 1, 1)]


@pytest.mark.parametrize("shards", [1, 2, 3])
def test_phrases_equal_plain_counts_however_many_shards(spark, shards):
    docs = speech(shards)
    phrases, sizes = collocations.frequent_phrases(spark.createDataFrame(docs, DOCS), 4, 7, shards)
    f, n = counted(docs, 4)
    assert {(r.lang, *r.phrase.split(" ")): r.f for r in phrases.collect()} == {p: a for p, a in f.items() if a >= 7}
    assert dict(sizes.collect()) == {lang: a for lang, a in n.items() if a}


@pytest.mark.parametrize("longest,top", [(3, 2000), (4, 25)])
def test_ranked_phrases_equal_plain_version(spark, longest, top):
    docs = speech(longest)
    got = collocations.collocations(spark.createDataFrame(docs, DOCS), longest=longest, top=top).collect()
    assert len(got) == len(set(got)) > 50
    assert {tuple(r) for r in got} == expected(docs, longest=longest, top=top)


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_texts_of_phrases_are_looked_up_in_few_documents(spark, monkeypatch):
    found = []

    def store(df):
        found.append(kept(df))
        return found[-1]

    kept = collocations.store
    monkeypatch.setattr(collocations, "store", store)
    common = " ".join(f"word{k}" for k in range(40))
    docs = spark.createDataFrame([("en", f"{common}. {k}", 1, 1) for k in range(640)], DOCS).repartition(16)
    phrases, _ = collocations.frequent_phrases(docs)
    assert phrases.count() == 40 + 39 + 38
    texts = [df.where("key is not null").count() for df in found if {"key", "phrase"} <= set(df.columns)]
    assert 117 <= sum(texts) <= 8 * 117


def test_phrases_looked_up_in_several_turns(spark, monkeypatch):
    docs = speech(9)
    monkeypatch.setattr(collocations, "NAMED_AT_ONCE", 1000)
    phrases, sizes = collocations.frequent_phrases(spark.createDataFrame(docs, DOCS), 3, 7)
    f, n = counted(docs, 3)
    assert {(r.lang, *r.phrase.split(" ")): r.f for r in phrases.collect()} == {p: a for p, a in f.items() if a >= 7}
    assert dict(sizes.collect()) == {lang: a for lang, a in n.items() if a}
