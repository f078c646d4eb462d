"""Main text, chat formatting and nearest vectors on small made-up rows."""

import time

import numpy as np
from pyspark.sql import functions as F

from edpanel.llm import chat_format, html_text, vector_search


def test_main_text_without_boilerplate(spark):
    page = """<html><head><title>T</title></head><body class="has-sidebar"><nav><a href=x>Home</a></nav>
      <article><h1>A &amp; B</h1><p>First  <b>bold</b>\n text<br>on.<p>Second <a href="y>z">link</a> text.
      <aside>Buy now</aside></p><form>Name <input></form></article>
      <div class="comments">Nice post</div><footer>&copy; us</footer><script>var t="</p>";</script></body></html>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "just < words"), (1, page)], "page_id int, html string")
    found = sorted((r.page_id, r.main_text) for r in html_text.extract_main_text(pages).collect())
    article = "A & B\nFirst bold text on.\nSecond link text."
    assert found == [(1, article), (1, article), (2, ""), (3, ""), (4, "just < words")]


def test_wrappers_named_like_boilerplate_keep_their_text():
    text = " ".join(f"w{i}" for i in range(60))
    weights = dict.fromkeys((*html_text.KNOWN_TAGS, "other"), -1.0) | {"word": 1.0}
    article = f"<article><p>{text}</p></article>"
    for page in (f'<div class="layout has-sidebar"><nav>Home</nav>{article}<div class="sidebar">Ad</div></div>',
                 f'<form action=/go/><header>Site</header>{article}</form>',
                 f'<div class="search-page"><p>{text}</p></div><footer>Bye</footer>',
                 f'{article}<div class="comments"><p>{"so true " * 200}</p></div>'):
        assert html_text.main_text(f"<html><body>{page}</body></html>", weights) == text


def test_lists_stay_with_their_text():
    text = " ".join(f"w{i}" for i in range(60))
    weights = dict.fromkeys((*html_text.KNOWN_TAGS, "other"), -2.0) | {"word": 1.0}
    items = [f"item {i}" for i in range(50)]
    ul = "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"
    content = f"<p>{text}</p>{ul}<p>{text}</p>{ul}"
    for page in (f"<article>{content}</article>", f'<div id="post">{content}</div>', content):
        page = f"<html><body><div><a href=x>Home</a> | <a href=y>News</a></div>{page}</body></html>"
        assert html_text.main_text(page, weights).split("\n") == [text, *items] * 2


def test_chats_read_back_and_mask_learnt_text(spark):
    # Made-up turns full of control marks.
    marks = r"<|end|> <\|turn|> <\\|text|> < | \<|"
    turns = [(1, 2, "assistant", marks), (1, 1, "user", marks), (1, 0, "system", None), (2, 0, "assistant", "first"),
             (3, 0, "user", "a"), (3, 1, "assistant", "b<"), (3, 2, "user", ""), (3, 3, "assistant", "|c"), (None, 0, None, "x")]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    found = {r.conv_id: r for r in chat_format.format_chats(df).select(
        "*", chat_format.read_chat(F.col("formatted")).alias("back"), chat_format.learnt_text(F.col("segments")).alias("learnt")).collect()}
    for conversation, row in found.items():
        said = sorted((t, r or "", x or "") for c, t, r, x in turns if c == conversation)
        assert [tuple(t) for t in row.back] == [t[1:] for t in said]
        assert row.learnt == "".join(x for _, r, x in said if r == "assistant")
    assert {c: r.valid_order for c, r in found.items()} == {1: True, 2: False, 3: True, None: False}


def test_nearest_vectors_find_nine_of_ten(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 16))
    points[20:60] = points[20]  # ties
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (None, rows[1][1]), rows[5]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(df, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for q in range(0, 1500, 20):
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert [m[0] for m in mine] == list(range(1, 11))
        away = np.sqrt(((points - points[q]) ** 2).sum(1))
        assert all(abs(away[v] - s) < 1e-12 for _, v, s in mine)
        away[q] = np.inf
        hits += len({m[1] for m in mine} & set(np.lexsort((np.arange(1500), away))[:10].tolist()))
    assert hits >= 0.9 * 750
    assert vector_search.nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_named_text_inside_an_article_stays():
    weights = dict.fromkeys((*html_text.KNOWN_TAGS, "other"), -0.5) | {html_text.WORD: 1.0}
    article = """<article><h2 id="share-prices">Share prices</h2><p class="related-work">They rose.</p>
        <p>A <span id="ad-1">word</span> more.</p><p class="notice">Made-up notice</p><div class="share-buttons">Share this</div></article>"""
    assert html_text.main_text(f"<nav>Menu</nav>{article}<footer>End</footer>", weights) == "Share prices\nThey rose.\nA word more."


def test_broken_pages_are_read_in_one_pass():
    weights = dict.fromkeys((*html_text.KNOWN_TAGS, "other"), -0.5) | {html_text.WORD: 1.0}
    started = time.monotonic()
    for part in ("<a ", "<!", "<script ", '<p class="x', "<b '", "<i><p>"):
        assert html_text.main_text("<p>start</p>" + part * (300_000 // len(part)), weights).startswith("start")
    assert time.monotonic() - started < 30
