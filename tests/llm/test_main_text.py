"""Main text of invented pages, of layouts that the model hasn't seen, and of broken markup."""

import random
import time

import numpy as np

from starmart.llm import main_text

PAGE = """<html><head><title>No</title><script>var t="</p>";</script></head><body><div id="cookie-bar">We use cookies.
<button>OK</button></div><header><a href="/">Site</a></header><div class="left-sidebar"><h3>Popular</h3><ul><li><a href=x>One
</a></ul></div><div class="story-body"><h1>Title &amp; more</h1><p>First paragraph with a <a href="x">link</a>
and some more words to read here.<p>Second&nbsp;one <b>bold</b>, with enough words to be a paragraph.
<div class="ad-slot">Buy now!</div><p>Third short.</p></div><section id="comments"><div class="comment"><p>I think this is a
very good article, thanks for writing it!</p></div></section><footer>&copy; 2020</footer>"""


def test_page_of_another_layout():
    assert main_text.extract([PAGE], main_text.node_model()) == [
        "Title & more\nFirst paragraph with a link and some more words to read here.\n"
        "Second one bold, with enough words to be a paragraph.\nThird short."]


def test_unseen_invented_pages():
    rng, exact = random.Random(99), 0
    for _ in range(100):
        page = main_text.training_page(rng)
        nodes = main_text.in_order(main_text.parse(page))
        want = main_text.text_of(nodes, [True, *["data-main" in n.attributes for n in nodes[1:]]])
        exact += main_text.extract([page.replace(" data-main", "")], main_text.node_model()) == [want]
    assert exact >= 90


def test_nothing_is_kept_below_a_dropped_node():
    nodes = main_text.in_order(main_text.parse(PAGE))
    rng = random.Random(5)
    for _ in range(50):
        kept = main_text.decode(nodes, np.array([rng.random() for _ in nodes]))
        of = dict(zip(map(id, nodes), kept))
        assert all(of[id(n.up)] for n, k in zip(nodes[1:], kept[1:]) if k)


def test_odd_rows(spark):
    schema = "page_id long, url string, html string, text string"
    assert main_text.extract_pages(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None, None, "clash"), (2, "u", "", ""), (2, "u", "", ""), (3, "u", "<", ""), (4, "u", "</p></div><p", ""),
            (5, "u", "<article>" + "<p>Many words stand in this line of text.</p>" * 20_000 + "</article>", ""), (None, "u", "<script>x", "")]
    out = main_text.extract_pages(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 7
    assert {r.page_id: r.text for r in out}[5].count("\n") == 19_999
    assert all(r.n_chars == len(r.text) for r in out)


def test_siblings_are_numbered_on_long_pages():
    nodes = main_text.in_order(main_text.parse("<p>Some text.</p>" * 200))
    place = main_text.described(nodes)[1:, -5]
    assert np.allclose(place, np.arange(200) / 200)


def test_quotes_in_unquoted_attributes_are_letters():
    page = ("<article><h1>A title</h1><p data-x=it's>One paragraph that has enough words in it.</p><p title='a>b' id=\"x>y\">It's another "
            "paragraph, which isn't short either.</p></article>")
    assert main_text.extract([page], main_text.node_model()) == [
        "A title\nOne paragraph that has enough words in it.\nIt's another paragraph, which isn't short either."]


def test_stray_closing_tags_cost_no_walk_through_all_open_ones():
    def seconds(n):
        start = time.perf_counter()
        main_text.parse("<div>" * n + "</section>" * n)
        return time.perf_counter() - start
    seconds(1000)
    assert min(seconds(20_000) for _ in range(3)) < 40 * min(seconds(2000) for _ in range(3))


def test_a_heading_that_repeats_one_word_before_a_long_article():
    text = "\n".join(f"Paragraph {i} of a long article, with as many words as such a paragraph has." for i in range(200))
    page = "<body><nav><ul><li><a href=x>Home</a></li></ul></nav><article><h1>" + "Word " * 10 + "</h1><p>" + text.replace("\n", "</p><p>") + "</p></article>"
    assert main_text.extract([page], main_text.node_model()) == [("Word " * 10).strip() + "\n" + text]
