"""Main text of made-up pages in several layouts."""

from __future__ import annotations

import pytest

from shelfspark.llm.pages import extract_text, main_text
from tests.llm.conftest import invented

BLOCKS = ["A title of its own", invented(1, 60), "Short.", invented(2, 90), "No.", invented(3, 40)]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{b}</p>" for b in BLOCKS[1:])
MENU = "<ul>" + "".join(f'<li><a href="/{k}">topic number {k}</a></li>' for k in range(9)) + "</ul>"
OTHER = invented(4, 70)

LAYOUTS = {
    "semantic": f"<header><a href='/'>Site</a></header><nav>{MENU}</nav><main><article>{ARTICLE}<footer>by someone</footer></article><aside>{OTHER}</aside></main><footer>{OTHER}</footer>",
    "named": f"<div id=top class='site-header'>Site</div><div class=sideBar>{OTHER}</div><div class='post has-comments'>{ARTICLE}</div><div class='cookie-notice'>{OTHER}</div>"
             f"<section id=comments><p>{OTHER}</p></section><form><label>{OTHER}</label></form>",
    "article header": f"<nav>{MENU}</nav><article><header><h1>{BLOCKS[0]}</h1></header>{ARTICLE.split('</h1>')[1]}<div class='ad'>{OTHER}</div></article>",
    "comments as articles": f"<article>{ARTICLE}</article><div class=comments><article class=comment><p>{OTHER}</p></article></div>",
    "teasers": f"<main><article>{ARTICLE}</article><article><a href=/1>More</a></article><article><a href=/2>{OTHER[:50]}</a></article></main>",
    "unmarked": f"{MENU}<div>{ARTICLE}</div>{MENU}",
    "never ended": f"<nav>{MENU}<article>{ARTICLE.replace('</p>', '')}",
    "whole page a form": f"<form><nav>{MENU}</nav><main>{ARTICLE}</main></form>",
    "cut off": f"<article>{ARTICLE}</article><footer>all rights <a hre",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_is_whole_and_alone(layout):
    for page in (LAYOUTS[layout], f"<!DOCTYPE html><html><head><title>t</title><script>'<p>no</p>'</script></head><body class='no-sidebar'>{LAYOUTS[layout]}"):
        assert main_text(page) == "\n\n".join(BLOCKS)


def test_white_space_references_and_odd_pages(spark):
    pages = [(1, "<article><p> a&nbsp;b \n c<br>d <b>e</b>f &lt;p&gt; &amp;amp; &#128578;</p>tail<!-- no --></article>"), (2, None), (3, ""), (4, "  "), (5, "just text"),
             (6, "<nav>menu</nav>"), (6, "<nav>menu</nav>"), (None, "<p>x"), (7, "<" * 1000), (8, "<div>" * 20_000 + "deep"), (9, "<article>" + "<p>word" * 50_000),
             (10, "<article></article><footer>f</footer>"), (11, "<a<!--" * 20_000)]
    df = spark.createDataFrame([(i, "u", h, "x", 1) for i, h in pages], "page_id long, url string, html string, text string, n_chars int")
    got = extract_text(df)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    rows = sorted(((r.page_id or 0), r.text, r.n_chars) for r in got.collect())
    assert [(i, t) for i, t, _ in rows] == [(0, "x"), (1, "a b c d ef <p> &amp; 🙂\n\ntail"), (2, ""), (3, ""), (4, ""), (5, "just text"), (6, ""), (6, ""), (7, "<" * 1000),
                                            (8, "deep"), (9, "\n\n".join(["word"] * 50_000)), (10, ""), (11, "")]
    assert all(len(t) == n for _, t, n in rows)
    assert extract_text(df.limit(0)).count() == 0
