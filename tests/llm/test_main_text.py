"""Main text of made-up pages whose layouts give their parts no telling names."""

from __future__ import annotations

import random

from mintscope.llm import main_text

PAGES = "page_id long, url string, html string, own long"


def sentence(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choice("abdeilmnorstu") for _ in range(draw.randint(2, 7))) for _ in range(words)) + "."


def site(host: str, count: int, first: int):
    """Pages with a menu, a notice on all of them, changing adverts, links to
    other pages and a footer, all in plain ``div`` elements, and their articles."""
    draw = random.Random(host)
    notice = sentence(draw, 80)
    for k in range(count):
        article = [sentence(draw, 5)] + [sentence(draw, draw.randint(20, 60)) for _ in range(draw.randint(2, 6))]
        links = "".join(f"<li><a href=/{i}>{sentence(draw, 12)}</a>" for i in range(9))
        yield (first + k, f"http://{host}/{k}", "<html><body><div><ul><li><a>Home</a><li><a>About us</a></ul></div>"
               f"<div><p>{notice}</p></div><div>{sentence(draw, 4)}</div>"
               f"<div><h2>{article[0]}</h2><p>{'<p>'.join(article[1:])}<ul>{links}</ul></div>"
               f"<div>&copy; {host} {k}</div></body></html>", 1), "\n".join(article)


def test_the_article_is_found_without_telling_names(spark):
    made = [*site("busy.example", 60, 0), *site("small.example", 6, 100)]
    rows = [row for row, _ in made]
    got = main_text.main_text(spark.createDataFrame(rows + rows[:2], PAGES).repartition(5)).collect()
    assert len(got) == len(rows) + 2
    found = {r.page_id: r.text for r in got}
    assert found == {row[0]: article for row, article in made}


def test_a_page_unlike_the_others_is_taken_by_itself(spark):
    rows = [row for row, _ in site("a.example", 9, 0)]
    rows.append((50, "http://a.example/x", "<main><p>Only here.</p><div class='comments'>Nice</div></main>", 1))
    rows.append((51, "http://a.example/y", "<div><a>One</a></div>" + "<div>" * 3000 + "Deep", 1))
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert (got[50], got[51]) == ("Only here.", "Deep")


def test_tables_without_pages_have_no_texts(spark):
    assert main_text.main_text(spark.createDataFrame([], PAGES)).collect() == []


def test_tokens_found_on_the_same_pages_nest():
    elements, blocks = main_text.parse("<div><p>One<p>Number two <a>three</a></div><div><a>Home</a></div>")
    assert [(b.text, b.linked) for b in blocks] == [("One", False), ("Number two three", False), ("Home", True)]
    assert elements[2].key == elements[3].key and elements[1].key != elements[4].key
    article, left_out = main_text.deduce([t for t, _ in main_text.tokens(elements, blocks) if t.kind != main_text.TEXT])
    assert article == elements[1].key and left_out == [elements[4].key]
