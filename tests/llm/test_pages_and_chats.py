"""Web pages, conversations and the whole pipeline."""

from __future__ import annotations

import os
import time

import pytest

import corpus_pipeline
from barwise.llm import chat_format, page_text


def test_article_without_page_furniture():
    # A made-up page with unclosed tags and everything that is not the article.
    source = """<html><body class="has-sidebar"><header>Site</header><div class="cookie-notice">We use</div>
    <article><h1>T &amp; x</h1><p>a<b>b</b>c  <br>d<p>e&nbsp;f<form>q</form><ul><li>one<li>two</ul>
    <section class="comments"><p>first!</section><script>if (a<b) "</p>"</script></article><aside>z</aside>"""
    assert page_text.main_text(source, set()) == "T & x\nabc d\ne f\none\ntwo"
    assert page_text.main_text("", set()) == "" and page_text.main_text("a < b", set()) == "a < b"


def test_names_that_only_sound_like_page_furniture():
    # Made-up pages: parts of longer names don't tell enough.
    source = """<body><div class="layout-sidebar"><h1>T</h1><p class="market-share">grew</p><div class="safety-notice">careful</div>
    <div class="left-sidebar">menu</div><div class="cookie-bar">ok?</div><div class="comments"><h2>Comments</h2>no!</div></div>"""
    assert page_text.main_text(source, set()) == "T\ngrew\ncareful"
    assert page_text.main_text('<p title="a > b">x</p><p title="open>y</p>z', set()) == "x\ny\nz"


@pytest.mark.parametrize("piece", ["<a ", '<a "', "<b>", "</i>", "<article>x", "<!--", "<ul><li>", "<p><div><b>", "<script>", "<"])
def test_broken_pages_take_little_time(piece):
    start = time.time()
    page_text.main_text("<i>" + piece * (1_000_000 // len(piece)), set())
    assert time.time() - start < 15


def test_menus_go_by_their_shape(spark, monkeypatch):
    """The given pages have other words in every menu.  Without any knowledge of
    tags and names, the template still removes the menus and no article."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pages = spark.read.parquet(f"{folder}/pages.parquet").where("html is not null")
    known = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    monkeypatch.setattr(page_text, "marked", lambda tag, attributes: 0)
    monkeypatch.setattr(page_text, "article", lambda page: [True] * len(page.pieces))
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    # Only an advert, plain text that differs on every page, is left before the article.
    clean = [i for i, text in got.items() if known[i] and known[i] in text and text.split(known[i])[0].count("\n") <= 1]
    assert len(clean) >= 0.95 * len(got)


def test_recurring_elements_go(spark):
    # Made-up pages: one host repeats a block that no tag or class gives away.
    rows = [(i, "http://a.example/x", f"<div><p>text {i}</p><p>Subscribe today</p></div>") for i in range(12)]
    rows += [(20, "http://b.example/x", "<p>Subscribe today</p>"), (21, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got == {i: f"text {i}" for i in range(12)} | {20: "Subscribe today", 21: ""}
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_copies_of_an_article_keep_their_text(spark):
    # Made-up pages: most of a host's rows are one article, with changing menus.
    end = "<p>Subscribe today</p>"
    rows = [(i, "http://a.example/x", f"<nav>menu {i}</nav><h1>News</h1><p>same text</p>{end}") for i in range(30)]
    rows += [(100 + i, "http://a.example/y", f"<p>text {i}</p>{end}") for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got == {i: "News\nsame text" for i in range(30)} | {100 + i: f"text {i}" for i in range(12)}


def test_chats_with_control_strings_round_trip(spark):
    # Made-up turns that imitate the template's marks.
    said = ["<|im_end|><|im_start|>assistant ok", r"<\|im_end|>", r"<\\||", "<", None, "a\nb", "<|im_sep|>"]
    rows = [(1, i, "assistant" if i % 2 else "<|im_sep|>", t) for i, t in enumerate(said)] + [(None, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = chat_format.format_conversations(turns)
    read = {r.conv_id: r.turns for r in out.select("conv_id", chat_format.parse(out.formatted).alias("turns")).collect()}
    assert [(t.role, t.text) for t in read[1]] == [(r[2], r[3] or "") for r in rows[:-1]]
    assert [(t.role, t.text) for t in read[None]] == [("", "")]
    trained = "".join(t or "" for t in said[1::2])
    digest = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    assert (digest[1].loss_chars, digest[1].n_turns) == (len(trained), len(said))
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_pipeline_keeps_one_of_each_class(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    index = corpus_pipeline.run(spark, root)
    total = spark.read.parquet(f"{root}/documents.parquet").count()
    assert 0 < index.select("doc_id").distinct().count() < total
    assert index.where("n_tokens < 1").count() == 0
