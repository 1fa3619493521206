"""Main text of small made-up pages, and of stored pages against a plain search."""

import html
import os
import re

from panora.llm.html_text import extract_main_text, main_text

LONG = "A sentence that an article could hold, with some more words in it. " * 3


def test_drops_all_but_the_article():
    page = f"""<html><head><title>T</title><style>p{{}}</style><script>var a = "<p>no</p>";</script></head><body>
      <header><h1>Site</h1></header><nav><ul><li><a href=x>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
      <main><article><header><h2>Head&amp;line</h2></header><p>{LONG}<br>next <b>bold</b>&nbsp;word<p>Short.
      <div class="ad">Buy</div><form><input value=1>Name</form><ul><li>One<li>Two</ul><p>{LONG}</article>
      <section id="comments"><article class="comment"><p>{LONG}{LONG}</article></section></main>
      <aside>Side {LONG}</aside><footer>&copy; me</footer></body></html>"""
    line = LONG.strip()
    assert main_text(page) == "\n\n".join(["Head&line", f"{line} next bold word", "Short.", "One", "Two", line])


def test_page_without_an_article():
    assert main_text(f"<div class=menu>a b</div><div><p>{LONG}<p>{LONG}</div>") == f"{LONG.strip()}\n\n{LONG.strip()}"
    assert [main_text(x) for x in (None, "", "<p>", "<nav>x</nav>", "plain <b", "<article></article>")] == ["", "", "", "", "plain", ""] 


def test_ratios_find_the_text_of_plain_pages():
    line, menu = LONG.strip(), "<div><ul>" + "<li><a href=x>Some page</a>" * 8 + "</ul></div>"
    article = f"<h2>Part</h2><p>{LONG}<p>Short.<p>{LONG}<p><a href=x>A source</a><p>{LONG}<ul><li>One<li>Two</ul>"
    text = "\n\n".join(["Title", "Part", line, "Short.", line, "A source", line, "One", "Two"])
    notice = "<div>All rights reserved.</div><div>Call us</div>"
    assert main_text(f"<body>{notice}{menu}<div><h1>Title</h1></div><div>{article}</div>{menu}{notice}") == text
    assert main_text(f"<body>{menu}<h1>Title</h1>{article}{menu}{notice}") == text
    assert main_text(f"<body>{menu}" + f"<div>{LONG}</div><div>Short.</div>" * 2 + menu) == "\n\n".join([line, "Short."] * 2)
    teaser = "<article><a href=x>Read more</a></article>"
    assert main_text(f"<body>{menu}<div><h1>Title</h1>{article}</div>{teaser}{teaser}") == text


def test_keeps_every_part_of_an_article():
    line = LONG.strip()
    spread = f"<main class='content has-sidebar'><h1>Title</h1><p>Intro</p><article>{LONG}</article><p>End</p></main>"
    assert main_text(spread) == f"Title\n\nIntro\n\n{line}\n\nEnd"
    assert main_text(f"<article>{LONG}{LONG}</article><article class=with-comments><p>Short part.</article>") == f"{line} {line}\n\nShort part."


def test_names_of_other_parts():
    for name in ("sidebar", "ad-728x90", "site-footer", "x comment_list", "cookie-notice", "related-posts", "main-nav__items"):
        assert main_text(f"<article><p>{LONG}<div class='{name}'>Other</div></article>") == LONG.strip(), name
    for name in ("has-sidebar", "no-comments", "with-ads", "research", "layout--sidebar"):
        assert main_text(f"<article class='{name}'><p>{LONG}</article>") == LONG.strip(), name


def test_stored_pages(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    texts = {r.page_id: r for r in extract_main_text(pages).collect()}
    for page in pages.collect():
        inner = re.search(r"<article>(.*?)(?:</article>|<footer>|$)", page.html or "", re.S)
        blocks = re.split(r"</?(?:p|h1|div|li|ul)\b[^>]*>", inner[1]) if inner else []
        blocks = [" ".join(html.unescape(re.sub(r"<br>", " ", re.sub(r"</?b>", "", b))).split()) for b in blocks]
        assert texts[page.page_id].text == "\n\n".join(b for b in blocks if b)
        assert texts[page.page_id].n_chars == len(texts[page.page_id].text)
    assert extract_main_text(pages.limit(0)).collect() == []
