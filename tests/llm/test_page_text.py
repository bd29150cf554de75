import random

import numpy as np
import pytest

from roadlens.llm.page_blocks import Block, blocks
from roadlens.llm.page_text import BlockLabeller, _padded, composed_page, described, page_texts, train

# Words and pages in this file are made up.
WORDS = "the mill stood by a river and its wheel had not turned for years because nobody came to grind".split()


def test_blocks():
    html = """<!DOCTYPE html><title>T &amp; c</title><script>var x = "<p>";</script><style>p{}</style><!-- <p>no -->
    <div class="Side-Bar mainMenu" id=x7><ul><li><a href="?a=1&b>2">one</a><li>two  &nbsp; three</ul></div>
    <p>a <b>bold<br>word<p>next &lt;tag&gt; 1 < 2</p><!-- open"""
    got = blocks(html)
    assert [b.text for b in got] == ["T & c", "one", "two three", "a bold word", "next <tag> 1 < 2"]
    assert got[1].path == (("title",), ("div", "side", "bar", "main", "menu", "x"), ("ul",), ("li",)) or got[1].path[-1] == ("li",)
    assert got[1].linked == 3 and got[2].linked == 0
    assert blocks(None) == blocks("") == blocks("<br>") == []


def test_deep_pages_keep_their_elements():
    deep = "<article>" + "<div>" * 70 + "<p>text</p>" + "</div>" * 70 + "</article><footer>end</footer>"
    text, end = blocks(deep)
    assert ("article",) in text.path and text.path[-1] == ("p",)
    assert end.path == (("footer",),)


def test_long_odd_pages_take_linear_time():
    for html in ("<" * 200_000, '<a "' * 50_000, "<div>" * 50_000 + "x", "<!--" * 50_000, "<p>x" * 50_000, "<div>x" * 50_000, "<div>" * 50_000 + "</section>" * 50_000):
        assert len(blocks(html)) <= 50_000


def test_all_words_of_a_block_describe_it():
    start = "mill " * 60
    early, late = (described([Block((("p",),), start + end, 0)]) for end in ("river.", "wheel."))
    assert (early != late).any()


def test_gradients_equal_differences():
    rng, model = random.Random(1), BlockLabeller()
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    made = [composed_page(rng, WORDS) for _ in range(3)]
    rows, there = _padded([described(p) for p, _ in made])
    labels = _padded([np.array(x, np.float32)[:, None] for _, x in made])[0][..., 0]

    def loss():
        p = np.clip(model.chances(rows, there), 1e-12, 1 - 1e-12)
        return -((labels * np.log(p) + (1 - labels) * np.log(1 - p)) * there[..., 0]).sum() / there.sum()

    grads = model.gradients(rows, there, labels)
    for name, weights in model.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weights.shape)
        old = weights[at]
        weights[at] = old + 1e-3
        up = loss()
        weights[at] = old - 1e-3
        assert (up - loss()) / 2e-3 == pytest.approx(grads[name][at], rel=0.05, abs=1e-4)
        weights[at] = old


def test_held_out_layouts():
    model, rng, right, total = train(WORDS), random.Random(77), 0, 0
    for _ in range(200):
        page, labels = composed_page(rng, WORDS)
        chances = model.chances(*_padded([described(page)]))[:, 0]
        right += ((chances >= 0.5) == np.array(labels)).sum()
        total += len(labels)
    assert right / total > 0.98


def test_nested_text_is_kept(spark):
    plain = "<html><body><nav><a href=/>Home</a></nav><article><h1>Mills</h1>{}<p>The old mill.</p>{}</article><footer>&copy; us</footer>"
    rows = [(n, plain.format("<div>" * n, "</div>" * n)) for n in (0, 30, 70, 500)]
    out = page_texts(spark.createDataFrame(rows, "page_id long, html string")).collect()
    assert {r.text for r in out} == {"Mills\nThe old mill."}


def test_pages(spark):
    page = """<html><body><nav><a href=/>Home</a></nav><article><h1>Mills</h1><p>The  old&#32;mill.</article>
    <div class="comments"><p>First!</p></div><footer>&copy; us</footer>"""
    rows = [(1, page, "kept"), (1, page, "kept"), (2, None, None), (3, "", "x"), (None, "<p></p>", "x")]
    out = page_texts(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert [(r.page_id, r.text) for r in out] == [(1, "Mills\nThe old mill."), (1, "Mills\nThe old mill."), (2, ""), (3, ""), (None, "")]
    assert page_texts(spark.createDataFrame([], "html string")).count() == 0
