"""Main text of web pages.

The standard library's streaming parser turns a page into lines: one for each run
of text between block-level tags.  Article text has many characters for each tag,
menus and footers few, so the text-to-tag ratio of the lines, smoothed with a
Gaussian so that a short paragraph among long ones counts with them, is cut at a
threshold into content and the rest.  The smallest block of the page that holds all
content is its text, and all lines in it are kept in page order, short ones too.  What
the markup itself declares to be something else - menus, footers, forms, adverts,
comments - never takes part.

A null or empty page has an empty text.  Broken markup is read as far as it goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that begin and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table "
    "tbody td tfoot th thead title tr ul".split())
#: Elements whose text is never part of an article.
SKIPPED = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg "
    "template textarea title".split())
#: Elements that can hold an article, and those that say so.
REGIONS = frozenset("article body div main section td".split())
ARTICLES = frozenset(("article", "main"))
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark a part of the page as something else.
OTHER = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments commentlist "
    "complementary consent contentinfo cookie cookies discussion disqus disclaimer footer gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice notices notification pagination popup promo promoted recommended related "
    "replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar "
    "widget".split())
#: Those that an article cannot be the main one with: readers' comments are articles too.
REMARKS = frozenset("comment comments commentlist discussion disqus replies".split())
WORD = re.compile(r"[a-z]+")
#: Which open elements a start tag ends, and the elements that it does not look beyond.
_CELL, _TERM = frozenset(("td", "th")), frozenset(("dt", "dd"))
IMPLIED = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))), "option": (frozenset(("option",)), frozenset(("select", "datalist"))),
    "dt": (_TERM, frozenset(("dl",))), "dd": (_TERM, frozenset(("dl",))), "td": (_CELL, frozenset(("table",))), "th": (_CELL, frozenset(("table",))),
    "tr": (_CELL | {"tr"}, frozenset(("table",))),
} | dict.fromkeys(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split(), (frozenset(("p",)), _CELL | {"button", "caption", "object", "table"}))

SIGMA = 1.0


class Lines(HTMLParser):
    """Collects lines of text with the tags before and in them and the region they stand in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.tags: list[int] = []
        self.regions: list[int] = []
        self.region_is_article: list[bool] = [False]
        self.around: list[int] = [0]  # the region in which each one stands
        self._open: list[tuple[str, int, bool]] = []  # name, region, skipped
        self._region, self._skipped = 0, False
        self._parts: list[str] = []
        self._n_tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        self._parts.clear()
        if text:
            self.texts.append(text)
            self.tags.append(self._n_tags)
            self.regions.append(self._region)
            self._n_tags = 0

    def end_implied(self, tag: str) -> None:
        """End the elements whose end tags may be left out before this one."""
        ended, within = IMPLIED[tag]
        first = None
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] in within:
                break
            if self._open[i][0] in ended:
                first = i
        if first is not None:
            _, self._region, self._skipped = self._open[first]
            del self._open[first:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            if tag in IMPLIED:
                self.end_implied(tag)
        elif tag == "br":
            self._parts.append(" ")
        self._n_tags += 1
        if tag in VOID or tag not in REGIONS and tag not in SKIPPED and not attrs and tag not in ("dl", "header", "ol", "table", "ul"):
            return
        in_article = self.region_is_article[self._region]
        # An article's own header holds its title.
        other = REMARKS if tag in ARTICLES else OTHER - {"header"} if in_article else OTHER
        skipped = self._skipped or tag in SKIPPED or tag == "header" and not in_article or tag != "body" and any(
            value and name in ("class", "id", "role") and not other.isdisjoint(WORD.findall(value.lower()))
            for name, value in attrs)
        self._open.append((tag, self._region, self._skipped))
        if tag in REGIONS and not in_article:
            self.around.append(self._region)
            self._region = len(self.region_is_article)
            self.region_is_article.append(tag in ARTICLES)
        self._skipped = skipped

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Browsers ignore the slash of <div/>, but not that of <br/>.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self._n_tags += 1
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                _, self._region, self._skipped = self._open[i]
                del self._open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._parts.append(data)


def smoothed(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian smoothing; at the ends the weights that fall outside are left out."""
    reach = int(np.ceil(2 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    middle = slice(reach, reach + len(ratios))
    return np.convolve(ratios, weights)[middle] / np.convolve(np.ones(len(ratios)), weights)[middle]


def main_text(page: str | None) -> str:
    """The article's blocks in page order, an empty line between them."""
    parser = Lines()
    parser.feed(page or "")
    parser.close()
    parser.end_line()
    if not parser.texts:
        return ""
    lengths = np.array([len(t) for t in parser.texts], float)
    ratios = smoothed(lengths / np.maximum(parser.tags, 1))
    content = ratios >= min(ratios.std(), ratios.max())
    held = np.bincount(parser.regions, weights=content, minlength=len(parser.around))
    # A region has a higher number than those around it.
    for region in range(len(held) - 1, 0, -1):
        held[parser.around[region]] += held[region]
    smallest = int(np.flatnonzero(held == content.sum())[-1])
    kept = [region == smallest for region in range(len(held))]
    for region in range(smallest + 1, len(held)):
        kept[region] = kept[parser.around[region]]
    return "\n\n".join(t for t, region in zip(parser.texts, parser.regions) if kept[region])


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``key`` and the main ``text`` of each page."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["key", "text"])

    kind = pages.schema[key].dataType.simpleString()
    return pages.select(F.col(key).alias("key"), F.col(html)).mapInArrow(
        extracted, f"key {kind}, text string").withColumnRenamed("key", key)


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select(F.struct("page_id", "url").alias("page"), "html")
    return extract_text(pages, "page").select(
        "page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
