"""Main text of web pages.

The standard library's parser reads a page as a stream of events, which become lines: one
for each block of text, whatever line breaks the markup has. A line's ratio is its text
outside links for each tag it takes. Articles have long runs of high ratios and menus have
low ones, so ratios are smoothed with a Gaussian and split by a threshold (their standard
deviation), and the region that holds most text above it is the article. Inside it every
line counts, however short, but for parts that the markup itself names as something else.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfspark.llm.scratch import Scratch
from shelfspark.llm.texts import slices

_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead title tr ul""".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Elements that a new one of the same kind ends, and those that keep it from doing so.
_SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}

#: Elements without text of the page's own.
_UNSEEN = frozenset("audio canvas datalist embed head iframe math noscript object script style svg template title video".split())
#: What surrounds an article: elements and ARIA roles, then words in the names (class, id) that pages give to such parts.
_PARTS = {
    "menu": ("nav menu navigation menubar toolbar", "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip"),
    "header": ("header banner", "banner header masthead topbar"),
    "footer": ("footer contentinfo", "colophon copyright footer"),
    "sidebar": ("aside complementary", "aside recommended related sidebar trending widget widgets"),
    "notice": ("dialog alert alertdialog", "alert consent cookie cookies disclaimer gdpr modal newsletter notice notification overlay paywall popup subscribe"),
    "advert": ("ins", "ad ads advert advertisement advertising adverts promo promoted promotion sponsor sponsored"),
    "form": ("form search button select textarea fieldset", "form login search signup"),
    "sharing": ("", "share sharing social"),
    "comments": ("", "comment commentlist comments discussion disqus replies respond"),
}
_BY_TAG = {tag: part for part, (tags, _) in _PARTS.items() for tag in tags.split()}
_BY_NAME = {word: part for part, (_, words) in _PARTS.items() for word in words.split()}
#: Names that begin so tell what a part does or lacks, as in ``has-sidebar``.
_ABOUT = frozenset("has hide is js no show with without".split())
#: Parts that an article may stand in, because a page wraps all of itself in them or never ends them.
_AROUND = frozenset("menu header notice advert form".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TAG = re.compile(r"<[a-zA-Z/!?]")


class Line(NamedTuple):
    text: str
    ratio: float
    region: int  # number of the article or main element around it, 0 outside
    part: str | None  # what it is, if no part of an article
    heading: bool


class _Open(NamedTuple):
    tag: str
    part: str | None
    region: int


class Lines(HTMLParser):
    """Collects ``lines`` from parser events. Elements that pages leave open end where HTML lets them end."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open = [_Open("", None, 0)]
        self.within: dict[str, int] = defaultdict(int)
        self.regions = 0
        self.said: list[str] = []
        self.linked = self.tags = 0
        # A tag that the page's end cuts off takes the rest with it.
        cut_off = _TAG.search(html, html.rfind(">") + 1)
        self.feed(html[:cut_off.start()] if cut_off else html)
        self.close()
        self.end_line()

    def updatepos(self, i: int, j: int) -> int:
        return j  # nobody asks for line numbers

    def end_line(self) -> None:
        if not self.said:
            return
        text = " ".join("".join(self.said).split())
        if text:
            top = self.open[-1]
            ratio = max(len(text) - self.linked, 0) / max(self.tags, 1)
            self.lines.append(Line(text, ratio, top.region, top.part, any(self.within[h] for h in _HEADINGS)))
            self.tags = 0
        self.said, self.linked = [], 0

    def leave(self, tags: set[str], around: set[str] = frozenset()) -> None:
        """End the innermost open element of ``tags`` with all in it, unless one of ``around`` is nearer."""
        for tag in tags:
            if self.within[tag]:
                break
        else:
            return
        at = len(self.open) - 1
        while self.open[at].tag not in tags:
            if self.open[at].tag in around:
                return
            at -= 1
        for element in self.open[at:]:
            self.within[element.tag] -= 1
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in _BLOCKS:
            self.end_line()
            self.leave({"p"})
            if tag in _SIBLINGS:
                self.leave(*_SIBLINGS[tag])
        elif tag == "br":
            self.said.append(" ")
        if tag in _EMPTY:
            return
        top = self.open[-1]
        region, part = top.region, top.part
        if tag in ("article", "main"):
            if part in _AROUND:
                part = None
            if not region or tag == "article" and self.within["main"] and not self.within["article"]:
                self.regions += 1
                region = self.regions
        self.open.append(_Open(tag, part or self.part_of(tag, dict(attrs)), region))
        self.within[tag] += 1

    def part_of(self, tag: str, attrs: dict[str, str | None]) -> str | None:
        if tag in _UNSEEN or "hidden" in attrs:
            return "unseen"
        if not attrs and tag not in _BY_TAG:
            return None
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()
        words = [w for w in ([x.lower() for x in _WORD.findall(name)] for name in names) if w and w[0] not in _ABOUT]
        named = {_BY_NAME[x] for w in words for x in (*w, "".join(w)) if x in _BY_NAME}
        if tag in ("html", "body", "main", "article", *_HEADINGS):
            return "comments" if "comments" in named else None
        part = _BY_TAG.get((attrs.get("role") or "").lower()) or _BY_TAG.get(tag) or min(named, default=None)
        # An article's own header holds its title.
        own = self.within["article"] or any(x in ("article", "entry", "post", "story") for w in words for x in w)
        return None if part == "header" and own else part

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in _BLOCKS:
            self.end_line()
            self.leave({tag})
        else:  # never ends the block around it
            self.leave({tag}, _BLOCKS)

    def handle_data(self, data: str) -> None:
        if self.open[-1].part != "unseen":
            self.said.append(data)
            if self.within["a"]:
                self.linked += len(data)


def dense(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to long runs of text: smoothed ratios of at least their standard deviation."""
    kernel = np.exp(-np.arange(-2, 3) ** 2 / 2)
    padded = np.convolve(ratios, kernel)[2:-2] / np.convolve(np.ones(len(ratios)), kernel)[2:-2]
    return padded >= padded.std()


def main_text(html: str | None) -> str:
    """The article's blocks, joined by an empty line; empty if there is none."""
    lines = Lines(html or "").lines
    if not lines:
        return ""
    content = dense(np.array([x.ratio for x in lines]))
    held = Counter({x.region: 0 for x in lines if not x.part})
    for line, above in zip(lines, content):
        if above and not line.part:
            held[line.region] += len(line.text)
    if not held:
        return ""
    region = max(held, key=lambda r: (held[r], r > 0, -r))
    inside = [i for i, x in enumerate(lines) if x.region == region and not x.part]
    if not region:
        # Nothing marks where the article begins and ends: from the first dense line, with headings right before it, to the last.
        core = [k for k, i in enumerate(inside) if content[i]] or range(len(inside))
        first, last = core[0], core[-1]
        while first and lines[inside[first - 1]].heading:
            first -= 1
        inside = [i for i in inside[first:last + 1] if lines[i].ratio or lines[i].heading]
    return "\n\n".join(lines[i].text for i in inside)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for each row of ``pages``, from all of its ``html``.

    A page that is null or empty, or has no article, gets an empty text. Rows that repeat stay.
    """
    Scratch(pages.sparkSession, "pages")  # bounds the bytes of a batch

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(html) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(work, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
