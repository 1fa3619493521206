"""The main text of web pages.

Python's own HTML parser streams a page's events into lines, one for each block of text.  A line's
text-to-tag ratio is its characters outside links over its tags; smoothed with a Gaussian, the
ratios of an article stand out from those of link lists and notices.  A threshold parts the two
clusters, and the elements that hold lines above it are the page's content, with their short lines.
Article and main elements are taken whole where they hold most of the text above the threshold;
where they don't, they are teasers or the like, and the ratios alone decide.  Parts that markup
names as something else are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panora.llm.packing import with_columns

#: Elements that end a block of text, those without an end tag, and those that hold no article text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object option script select style svg template textarea title".split()
)
#: Words in a class, id or role that name menus, notices, adverts and comments, and words that may stand beside them.
NAMED = re.compile(
    r"ads?|advert.*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|masthead|menu|modal|nav|navbar"
    r"|navigation|newsletter|notice|pagination|popup|promo.*|related|replies|search|share|sharing|sidebar|social|sponsor.*|subscribe|toolbar|widget"
)
BESIDE = re.compile(
    r"area|articles?|bar|block|bottom|box|buttons?|container|content|entry|form|global|header|icons?|inner|items?|left|links?|lists?|main|media"
    r"|page|posts?|primary|right|secondary|section|site|slot|stories|text|top|unit|wrap|wrapper|\d.*"
)
REGIONS = ("article", "main")
#: Elements that part a page.
PARTS = frozenset(("div", "section", *REGIONS))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
SMOOTHING = 1.0
_ENDS_P = BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "html", "body"}


@lru_cache(maxsize=10_000)
def names_other(names: str) -> bool:
    """Whether one of the names is that of a part beside the article.

    A name with any further word, such as has-sidebar, tells of a layout instead.
    """
    for name in names.split():
        words = [w for w in re.split(r"[\W_]+", name) if w]
        named = [bool(NAMED.fullmatch(w)) for w in words]
        if (any(named) or "site-header" in name) and all(n or BESIDE.fullmatch(w) for n, w in zip(named, words)):
            return True
    return False


class _Element(NamedTuple):
    name: str
    dropped: bool = False
    marked: bool = False  # in an article or main element
    linked: bool = False
    part: int = 0


class _Line(NamedTuple):
    text: str
    tags: int
    linked: int  # characters in links
    heading: bool
    marked: bool
    part: int

    @property
    def is_link(self) -> bool:
        return 2 * self.linked > len(self.text)


class _Lines(HTMLParser):
    """Collects a page's lines."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("")]
        self.n_parts = 1
        self.lines: list[_Line] = []
        self.texts: list[str] = []
        self.tags = self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.texts).split())
        if text:
            heading = any(e.name in HEADINGS for e in self.open[-3:])
            self.lines.append(_Line(text, self.tags, self.linked, heading, self.open[-1].marked, self.open[-1].part))
        self.texts, self.tags, self.linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            if tag in _ENDS_P and self.open[-1].name == "p":
                self.open.pop()
        elif tag == "br":
            self.texts.append(" ")
        if tag in VOID:
            return
        _, dropped, marked, linked, part = self.open[-1]
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        inside = marked or tag != "header"
        hidden = any(k == "hidden" or (k, v) == ("aria-hidden", "true") for k, v in attrs)
        dropped = dropped or tag in DROPPED or not inside or hidden or bool(names and tag not in ("html", "body", "main") and names_other(names))
        if tag in PARTS:
            part, self.n_parts = self.n_parts, self.n_parts + 1
        linked = linked or tag == "a" and any(k == "href" for k, _ in attrs)
        self.open.append(_Element(tag, dropped, marked or tag in REGIONS, linked, part))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].name == tag:
                del self.open[at:]
                return
            if self.open[at].name in BLOCKS and tag not in BLOCKS:
                return  # a stray inline end tag closes no block

    def handle_data(self, data: str) -> None:
        if not self.open[-1].dropped:
            self.texts.append(data)
            if self.open[-1].linked:
                self.linked += len(data.strip())


def _smoothed(ratios: np.ndarray) -> np.ndarray:
    reach = np.arange(-int(3 * SMOOTHING), int(3 * SMOOTHING) + 1)
    weights = np.exp(-(reach**2) / (2 * SMOOTHING**2))
    padded = np.pad(ratios, len(reach) // 2, mode="edge")
    return np.convolve(padded, weights / weights.sum(), mode="valid")


def _threshold(values: np.ndarray) -> float:
    """The border of two clusters, each value being nearer to its own cluster's mean."""
    low, high = values.min(), values.max()
    for _ in range(20):
        border = (low + high) / 2
        above = values > border
        if above.all() or not above.any():
            break
        low, high = values[~above].mean(), values[above].mean()
    return (low + high) / 2 if high > low else low - 1


def _content(lines: list[_Line]) -> list[_Line]:
    """The lines of the elements that hold text above the threshold."""
    ratios = _smoothed(np.array([max(0, len(line.text) - line.linked) / max(1, line.tags) for line in lines]))
    dense = [line for line, above in zip(lines, ratios > _threshold(ratios)) if above and not line.is_link]
    marked = [line for line in lines if line.marked]
    if marked and 2 * sum(len(line.text) for line in dense if line.marked) >= sum(len(line.text) for line in dense):
        return marked
    parts = {line.part for line in dense}
    kept = [line.part in parts and not line.is_link for line in lines]
    places = [i for i, keep in enumerate(kept) if keep]
    for start, end in zip(places, places[1:]):
        if sum(line.is_link for line in lines[start + 1 : end]) < 2:  # more are a list of links
            kept[start:end] = [True] * (end - start)
    for i in range(len(lines) - 2, -1, -1):
        kept[i] = kept[i] or kept[i + 1] and lines[i].heading
    return [line for line, keep in zip(lines, kept) if keep]


def main_text(html: str | None) -> str:
    """The article's blocks, joined by an empty line; empty if there is none."""
    html, page = html or "", _Lines()
    last = html.rfind("<")
    if last > html.rfind(">") and re.match("<[a-zA-Z/]", html[last : last + 2]):
        html = html[:last]  # a page may break off inside a tag
    page.feed(html)
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    return "\n\n".join(line.text for line in _content(page.lines))


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with the main text and its code points in place of the HTML.

    White space in a block is one space.  A null, empty or article-less page has an empty text.
    Added columns replace columns of the same name.
    """
    schema = with_columns(pages, text="string", n_chars="long")
    keep = [n for n in schema.names if n != html_column]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(html_column)]
            new = {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}
            yield pa.record_batch([new[n] if n in new else batch.column(n) for n in keep], names=keep)

    return pages.mapInArrow(extract, type(schema)([schema[n] for n in keep]))
