"""Texts that are hard on language and personal data search. All persons and
numbers are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from mintscope.llm import language, personal_data, repeats

SEPARATORS = [" ", ", ", ". ", " - "]


def made_up_find(draw: random.Random) -> str:
    kind = draw.randrange(4)
    if kind == 0:
        return f"{draw.choice(['ann', 'bo.li', 'k_9'])}@{draw.choice(['mail', 'web-3'])}.example.org"
    if kind == 1:
        return ".".join(str(draw.randint(0, 255)) for _ in range(4))
    if kind == 2:
        digits = [draw.randint(0, 9) for _ in range(15)]
        total = sum(sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(digits))
        return "".join(map(str, [*digits, -total % 10]))
    return f"+{draw.randint(1, 99)} {draw.randint(100, 999)} {draw.randint(100, 999)} {draw.randint(1000, 9999)}"


def letter(seed: int) -> str:
    """A text with personal data between other words and numbers."""
    draw, parts = random.Random(seed), []
    for _ in range(draw.randint(3, 9)):
        parts += ["".join(draw.choice("abdeilmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(draw.randint(4, 20))]
        parts.append(draw.choice([made_up_find(draw), made_up_find(draw), str(draw.randint(1, 2100)), f"{draw.randint(1, 99)}.5",
                                  f"{draw.randint(1, 31)}.{draw.randint(1, 12)}.2024", f"v{draw.randint(1, 9)}.{draw.randint(1, 9)}"]))
    return " ".join(parts)


def test_finds_in_looser_forms_are_added_and_others_left_alone(spark):
    texts = [letter(k) for k in range(900)]
    model = personal_data.fit(spark.createDataFrame(list(enumerate(texts[:600])), "doc_id long, text string"))
    wanted = found = wrong = 0
    for seed, text in enumerate(texts[600:]):
        loose, spans = personal_data.loosened(text, personal_data.certain(text), seed)
        added = model.added(loose, personal_data.certain(loose))
        wanted += len(spans)
        found += sum(any(s < end and e > start for _, s, e in added) for _, start, end in spans)
        wrong += sum(all(s >= end or e <= start for _, start, end in spans) for _, s, e in added)
    assert wanted > 500 and found >= 0.9 * wanted and wrong <= 0.02 * found, (wanted, found, wrong)


def test_long_runs_take_seconds_and_no_number_is_too_long(spark):
    texts = ["1" * 5000 + ".1.1.1", "1" * 5000 + "@x.com", "0" * 5000 + "1.2.3.4", "x" * 1_000_000, "7" * 1_000_000, "a." * 500_000,
             "a@" * 300_000, "+1" * 300_000, "1.2." * 200_000 + "x"]
    docs = spark.createDataFrame([(k, letter(k)) for k in range(300)], "doc_id long, text string")
    model, begun = personal_data.fit(docs), time.time()
    for text in texts:
        known = personal_data.certain(text)
        model.added(text, known)
        plain = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text[:20_000])
                 if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
        assert [k[1:] for k in known if k[0] == 1 and k[2] < 20_000] == [p for p in plain if p[1] < 20_000]
    assert time.time() - begun < 60


def test_marks_alone_have_no_language_and_own_columns_stay(spark):
    rows = [(1, "the cat and the dog", "en", 7), (2, "der hund und die katze", "de", 8), (3, "❤️", None, 9), (4, "12", None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, language.train(docs)).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert sorted((r.doc_id, r.score) for r in language.keep_recognised(docs).collect()) == [(1, 7), (2, 8)]


def test_columns_of_the_caller_outlive_the_removal_of_passages(spark):
    passage = " ".join(f"word{k}" for k in range(60))
    rows = [(1, passage + " end", "a", "b", "c"), (2, "start " + passage, "d", "e", "f"), (3, passage, "g", "h", "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _cut string, repeats_of string, _doc string")
    kept = repeats.drop_repeats(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], (2, "start", "d", "e", "f")]
