"""Text preparation operators on small tables made up for the tests, compared
with plain Python versions, exact round trips or held-out accuracy."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from mintscope.llm import (bpe, contamination, fingerprints, language, main_text, near_copies, personal_data, repeats,
                           url_rules, warc)
from mintscope.llm.components import components

DOC = "doc_id long, text string, n_chars int, lang string, a string"


def docs_of(spark, texts, langs=None):
    """Rows with a column ``a`` whose name also occurs inside the operators."""
    rows = [(i, t, len(t or ""), langs[i] if langs else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


def prose(seed: int, words: int) -> list[str]:
    """Made-up words; few repeat."""
    draw = random.Random(seed)
    return ["".join(draw.choice("abdeilmnorstu") for _ in range(draw.randint(2, 7))) for _ in range(words)]


def test_components_of_chains_stars_and_null_ends(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, k) for k in range(40, 50)] + [(7, 7), (None, 3), (60, 61), (60, 61)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(21)}, **{k: 40 for k in range(40, 51)}, 60: 60, 61: 60}


def test_near_copies_equal_brute_force(spark):
    texts = [None, "", " \n", "one two", "ONE  two", "a b c d e", "a b c d e"]
    for seed in range(6):
        base = prose(seed, 60 + 40 * seed)
        for edits in range(12):
            copy = list(base)
            for k in random.Random(edits).sample(range(len(base)), edits // 2):
                copy[k] = f"new{edits}x{k}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    part = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                part = [part[b] if p == part[a] else p for p in part] if part[b] < part[a] else \
                    [part[a] if p == part[b] else p for p in part]
    got = {r[0]: (r[1], r[2]) for r in near_copies.near_copies(docs_of(spark, texts), 4, 85).collect()}
    assert got == {i: (len(s), part[i]) for i, s in enumerate(sets)}


def test_a_large_group_just_below_the_threshold_keeps_every_link(spark):
    # Copies of one text with random edits: most pairs share many words but not
    # enough to link, while some do.
    base, draw, texts = prose(7, 90), random.Random(7), []
    for k in range(150):
        copy = list(base)
        for place in draw.sample(range(90), draw.choice([1, 2, 3, 4])):
            copy[place] = f"new{k}x{place}"
        texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i:i + 4]) for i in range(87)} for t in texts]
    part = list(range(150))
    for a, b in itertools.combinations(range(150), 2):
        if part[a] != part[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((part[a], part[b]))
            part = [low if p == high else p for p in part]
    got = {r[0]: r[2] for r in near_copies.near_copies(docs_of(spark, texts), 4, 85).collect()}
    assert got == dict(enumerate(part)) and 1 < len(set(part)) < 150


def test_one_of_each_group_stays_and_rows_without_id_too(spark):
    text = " ".join(prose(1, 50))
    rows = [(3, text), (5, text), (5, text), (None, text), (8, None), (9, "")]
    kept = near_copies.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r[0] is None, r[0] or 0) for r in kept) == [(False, 3), (False, 8), (False, 9), (True, 0)]


@pytest.mark.parametrize("operator", [
    lambda d: near_copies.near_copies(d), lambda d: repeats.remove_repeats(d), lambda d: bpe.digests(d, bpe.default_vocabulary()),
    lambda d: language.identify(d, language.train(d)), lambda d: fingerprints.fingerprints(d, ["doc_id"], {"text": "p"}),
    lambda d: personal_data.find(d, personal_data.fit(d)),
    lambda d: contamination.contaminated(d, d.withColumnRenamed("doc_id", "item_id"))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(docs_of(spark, ["x"]).where("doc_id < 0")).count() == 0


def test_token_ids_equal_the_tokenizers_library(spark):
    texts = [None, "", "don't 'tis we'll x''s  's\n\n  b\t", "a<|endoftext|>b <|endoftext|>", "aaaaaaaaa aaa " * 50,
             "日本語 123½ é x \x85", "🙂🙂 'S 't!", " ".join(prose(3, 5000)), "x" * 3000]
    want = Tokenizer.from_file(bpe.default_vocabulary())
    got = {r.doc_id: r for r in bpe.digests(docs_of(spark, texts), bpe.default_vocabulary()).collect()}
    for i, text in enumerate(texts):
        ids = want.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_repeated_passage_goes_from_later_documents_only(spark):
    sentences = [" ".join(prose(k, 12)) + "." for k in range(20)]
    passage, own = " ".join(sentences[:5]), [" ".join(prose(90 + k, 30)) + "." for k in range(4)]
    texts = [own[0] + " " + passage, own[1] + "\n" + passage + "\n" + own[2], passage, own[3] + " " + sentences[0], None, ""]
    got = {r.doc_id: r for r in repeats.remove_repeats(docs_of(spark, texts)).collect()}
    assert [got[i].text for i in (0, 3, 4, 5)] == [texts[i] for i in (0, 3, 4, 5)]
    assert got[1].text.split() == (own[1] + " " + own[2]).split() and got[1].repeats_of == [0]
    assert got[1].n_chars == len(got[1].text)
    assert got[2].text == ""
    left = repeats.drop_repeats(docs_of(spark, texts))
    assert sorted(r[0] for r in left.collect()) == [0, 1, 3, 4, 5] and left.columns == docs_of(spark, texts).columns


def test_repeats_within_one_text_keep_the_first(spark):
    passage = "\n".join(" ".join(prose(k, 15)) + "." for k in range(3))
    got = repeats.remove_repeats(docs_of(spark, [passage + "\n" + passage])).first()
    assert got.text == passage


def test_repeats_that_begin_and_end_anywhere_equal_brute_force(spark):
    draw, texts = random.Random(3), []
    for seed in range(40):
        text = prose(seed, draw.randint(0, 90))
        for _ in range(draw.randint(0, 3) if texts else 0):  # pieces of earlier texts, around the least length
            source = draw.choice(texts)
            begin = draw.randint(0, len(source))
            text += source[begin:begin + draw.randint(35, 70)] + prose(100 + seed, draw.randint(0, 5))
        texts.append(text)
    texts += [["same"] * 130, prose(7, 11) * 12]
    first, left = {}, []
    for i, text in enumerate(texts):
        gone = set()
        for k in range(len(text) - 39):
            doc, place = first.setdefault(tuple(text[k:k + 40]), (i, k))
            if doc < i or place + 40 <= k:
                gone.update(range(k, k + 40))
        left.append([word for k, word in enumerate(text) if k not in gone])
    assert sum(map(len, left)) < sum(map(len, texts)) - 1000
    got = repeats.remove_repeats(docs_of(spark, [" ".join(t) for t in texts])).collect()
    assert {r.doc_id: r.text.split() for r in got} == dict(enumerate(left))


def test_language_accuracy_on_held_out_texts(spark):
    alphabets = {"ba": "abcde ", "zy": "vwxyz ", "öä": "öäüaz "}
    draw = random.Random(5)
    texts, langs = [], []
    for i in range(240):
        langs.append(draw.choice(sorted(alphabets)))
        texts.append("".join(draw.choice(alphabets[langs[-1]]) for _ in range(60)))
    docs = docs_of(spark, texts + [None, "", "123 !?"], langs + [None] * 3)
    got = language.identify(docs, language.train(docs.where("doc_id < 120"))).orderBy("doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in got[120:240]) >= 118
    assert [(r.lang_pred, r.score) for r in got[240:]] == [("und", 0.0)] * 3


def test_rules_prefer_the_longest_fit(spark):
    urls = ["http://WWW.Example.org/es/1?q", "https://a.example.org/en/12#x", "http://example.org/en/2", "http://x.com/de/",
            "http://x.com", "http://notexample.org/es/", None, "no scheme", "http://example.org?/es/", "http://net/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES + [(None, "/", "block")], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(pages, rules).collect()}
    assert got == {
        0: ("www.example.org", "/es/1", "example.org/es/", "block"), 1: ("a.example.org", "/en/12", "example.org/en/1", "block"),
        2: ("example.org", "/en/2", "org/", "allow"), 3: ("x.com", "/de/", "com/de/", "block"), 4: ("x.com", "", None, "allow"),
        5: ("notexample.org", "/es/", "org/", "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("example.org", "", None, "allow"), 9: ("net", "/a", None, "allow")}


def test_tiles_cover_moved_passages_longest_first():
    item = np.arange(1, 31, dtype=np.uint64)
    doc = np.concatenate([item[20:], [99], item[:12], [98], item[12:20]]).astype(np.uint64)
    tiles = contamination.tile(item, doc)
    assert sorted(tiles) == [(0, 11, 12), (12, 24, 8), (20, 0, 10)]
    assert contamination.tile(item, np.zeros(0, np.uint64)) == []


def test_documents_that_quote_items_are_found(spark):
    items = [" ".join(prose(k, 30)) for k in range(5)] + [None, "too short"]
    quoted = items[1].split()
    texts = [" ".join(prose(50, 40)) + " " + items[0].upper(), " ".join(quoted[15:] + prose(51, 9) + quoted[:15]),
             " ".join(quoted[:10]), " ".join(prose(52, 900)), "too short", None]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = docs_of(spark, texts)
    assert {(r[0], r[1]) for r in contamination.contaminated(docs, bench).collect()} == {(0, 0), (1, 1)}
    assert sorted(r[0] for r in contamination.drop_contaminated(docs, bench).collect()) == [2, 3, 4, 5]


def elements_of(text: str) -> list[tuple]:
    """Runs of three words, each with its number among equal ones."""
    words, seen, out = text.split(" ") if " " in text else list(text) or [""], {}, []
    for i in range(len(words)):
        run = tuple(words[i:i + 3])
        seen[run] = seen.get(run, -1) + 1
        out.append((run, seen[run]))
    return out


def test_likeness_is_that_of_the_pairs_two_texts_share_in_order(spark):
    base, draw = prose(1, 300), random.Random(3)
    pairs = [(" ".join(base), " ".join(base)), (None, ""), ("x", "x"), ("x", "y"), ("a a a a b", "a a a a b a"),
             (" ".join(base), " ".join(base[150:] + base[:150])), ("日本語の文です" * 9, "日本語の文です" * 8 + "終わり。"),
             *((" ".join(base), " ".join(base[:300 - k] + prose(k, k))) for k in (10, 40, 100, 299))]
    df = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "k int, a string, b string")
    found = fingerprints.fingerprints(df, ["k"], {"a": "p", "b": "q"})
    got = {r[0]: r[1] for r in found.select("k", fingerprints.likeness("p", "q")).collect()}
    for k, (a, b) in enumerate(pairs):
        a, b = elements_of(a or ""), elements_of(b or "")
        both, hits = sorted(set(a) | set(b)), 0
        for _ in range(2000):  # the first and last of all elements in a random order
            ends = draw.sample(both, 2) if len(both) > 1 else both
            hits += (all(x in a and x in b for x in ends)
                     and sorted(ends, key=a.index) == sorted(ends, key=b.index))
        assert abs(got[k] - hits / 2000) < 0.22, k
    assert got[0] == got[1] == got[2] == 1 and got[3] == 0


def test_few_changes_in_long_texts_lower_the_likeness(spark):
    pairs = []
    for seed in range(40):
        text = prose(seed, 2300)
        edited = list(text)
        for k in random.Random(seed).sample(range(len(text)), 8):
            edited[k] = "changed"
        pairs.append((" ".join(text), " ".join(edited)))
    df = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "k int, a string, b string")
    prints = fingerprints.fingerprints(df, ["k"], {"a": "p", "b": "q"})
    found = [r[0] for r in prints.select(fingerprints.likeness("p", "q")).collect()]
    assert sum(x == 1 for x in found) < 10 and min(found) > 0.8


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = ("<html><head><title>t</title><script>x('</p>')</script></head><body><nav><a>Home</a></nav><article><h1>Head &amp; "
            "line</h1><p>One <b>two</b>\n three<p>Four&#39;s<div class='comments'>Nice!</div></article><footer>f</footer>")
    plain = [f"<body><div>Same on all pages</div><div>Also the same</div><div>Body {k} text</div></body>" for k in range(6)]
    rows = [(0, "http://a.org/", page), (1, None, None), (2, "x", "")] + [
        (10 + k, "http://b.org/", p) for k, p in enumerate(plain)]
    got = {r.page_id: r for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
           .collect()}
    assert got[0].text == "Head & line\nOne two three\nFour's" and got[0].n_chars == len(got[0].text)
    assert got[1].text == got[2].text == ""
    assert [got[10 + k].text for k in range(6)] == [f"Body {k} text" for k in range(6)]


def test_archive_returns_what_was_written(spark, tmp_path):
    rows = [(1, "http://a/ b\n", "same"), (2, None, "same"), (3, "http://c", None), (4, "u", ""), (5, "u", "é" * 5000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_archive(warc.mark_revisits(pages), f"file://{tmp_path}/archive", file_bytes=10)
    assert manifest.selectExpr("sum(records)").first()[0] == 5
    got = {r.page_id: r for r in warc.read_archive(spark, f"file://{tmp_path}/archive").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    assert bytes(got[5].payload).decode() == "é" * 5000 and got[1].payload_bytes == 4
    again = warc.write_archive(warc.mark_revisits(pages), f"file://{tmp_path}/again", file_bytes=10)
    assert sorted(again.collect()) == sorted(manifest.collect())


def test_strict_formats_of_personal_data():
    # Invented addresses and numbers.
    def found(text):
        return [(personal_data.KINDS[k], text[s:e]) for k, s, e in personal_data.certain(text)]

    assert found("ü a.b@c.example.com.x@y.org, 1.2.3.4.5; 300.1.1.1; 4111 1111-1111 1111, 4111111111111112, "
                 "+1 (017) 555-7713 +12 @x.y") == [
        ("email", "a.b@c.example.com.x"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (017) 555-7713")]
    # Numbers with only a blank between them are one run of digits, here too long for a card.
    assert found("4111 1111-1111 1111 4111111111111112") == []


def test_addresses_equal_those_of_the_plain_pattern():
    # Invented text around at signs, where a leftmost search is easily got wrong.
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for letters in itertools.product("a.@ -", repeat=7):
        text = "".join(letters)
        assert [(s, e) for k, s, e in personal_data.certain(text) if k == 0] == [m.span() for m in pattern.finditer(text)]
