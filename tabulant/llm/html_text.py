"""Main text of HTML pages.

A streaming parser cuts a page into lines: the text between block elements.
For each line the ratio of text to tags is taken, and the ratios are smoothed
along the page with a Gaussian, so that a short paragraph between long ones
counts as content. Lines above a threshold form the content clusters.

The clusters choose the regions. If the page names its article, all lines of it
are returned. Otherwise these are the lines of the element that holds most of
the clusters' text, and of all others around it but lists of links outside the
clusters. Where this element holds most of its text itself, boxes between its
paragraphs are left out unless a cluster reaches into them.

Menus, forms and the like are left out by their tags. Parts whose class, id or
role says nothing but what they are, such as ``cookie-notice``, are left out
too. Where such a word is only part of a name, as in ``side-by-side``, the
clusters decide.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulant.llm.texts import with_computed

#: Elements without text to read.
SILENT = set("script style noscript template select textarea iframe object svg canvas head title audio video".split())
#: Elements whose text is never part of an article.
OUTSIDE = SILENT | set("nav footer header aside form button menu dialog".split())
#: Words in a class, id or role that mark such a part.
MARKS = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr"
    " notice notices notification alert popup modal overlay newsletter subscribe signup sidebar side menu navbar navigation nav"
    " breadcrumb breadcrumbs pagination pager footer header masthead comment comments discussion disqus reply replies"
    " share sharing social related recommended complementary contentinfo search form dialog toolbar widget".split()
)
#: Words that add nothing to such a name.
PLAIN = set(
    "area bar block body bottom box button buttons container content group inner item items left link links list outer"
    " panel right row section text title top wrap wrapper".split()
)
#: Elements that end a line.
BLOCKS = set(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that may hold an article.
REGIONS = set("article body div main section td".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
#: Standard deviation of the smoothing, in lines.
SMOOTHING = 2.0


def _told(attrs: list[tuple[str, str | None]]) -> int:
    """2 if a name says that the element is outside the article, 1 if part of a name does, else 0."""
    found = 0
    for name in " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).split():
        words = {w.lower() for w in _WORD.findall(name)}
        if words & MARKS:
            found = max(found, 1 if words - MARKS - PLAIN else 2)
    return found


class _Lines(HTMLParser):
    """Collects lines with their tags and the regions around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Tag, whether it is outside the article, silent, its region, and the doubtful element around it.
        self.open: list[tuple[str, bool, bool, int, int]] = [("", False, False, 0, 0)]
        self.parent, self.kind, self.doubts = [0], [""], 0
        # Text, tags, characters in links, whether outside, region, doubtful element.
        self.lines: list[tuple[str, int, int, bool, int, int]] = []
        self.text: list[str] = []
        self.tags = self.linked = 0
        self.in_link = False

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, outside, _, region, doubt = self.open[-1]
            self.lines.append((text, self.tags, self.linked, outside, region, doubt))
            self.tags = 0
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        told = 0 if tag in ("html", "body", "article", "main") else _told(attrs)
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        out = told == 2 or hidden or tag in OUTSIDE
        if tag in BLOCKS or out and tag not in VOID and not self.open[-1][1]:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag == "a" or tag in REGIONS:  # a link left open ends with its region
            self.in_link = tag == "a" and any(k == "href" for k, _ in attrs)
        if tag in VOID:
            return
        _, outside, silent, region, doubt = self.open[-1]
        if tag in REGIONS:
            self.parent.append(region)
            self.kind.append(tag)
            region = len(self.parent) - 1
        elif not (told or out) and tag in ("p", "li", "a", "b", "i", "em", "strong", "span", "u", "tr", "dt", "dd", "option"):
            return  # often left open, and of no weight here
        if told == 1 and not doubt:
            self.doubts += 1
            doubt = self.doubts
        self.open.append((tag, outside or out, silent or hidden or tag in SILENT, region, doubt))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag == "a" or tag in REGIONS:
            self.in_link = False
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                if self.open[i][1] and not self.open[i - 1][1]:
                    self.end_line()
                del self.open[i:]
                break
            if self.open[i][0] in REGIONS and tag not in REGIONS | OUTSIDE:
                break  # a stray end tag does not close the region around it

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)
            if self.in_link:
                self.linked += len(" ".join(data.split()))


def content_lines(length: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines lie in clusters of dense text."""
    ratio = length / np.maximum(tags, 1)
    reach = int(3 * SMOOTHING)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    smooth = np.convolve(ratio, weights)[reach:-reach] / np.convolve(np.ones_like(ratio), weights)[reach:-reach]
    return smooth >= min(smooth.mean(), np.median(smooth))


def main_text(page: str | None) -> str:
    """The article's text, a line for each block; empty if there is none."""
    if not page:
        return ""
    parser = _Lines()
    parser.feed(page)
    parser.close()
    parser.end_line()
    if not parser.lines:
        return ""
    texts = [line[0] for line in parser.lines]
    tags, linked, outside, regions, doubts = (np.array(c) for c in list(zip(*parser.lines))[1:])
    length = np.array([len(t) for t in texts], float)
    content = content_lines(length - np.minimum(linked, length), tags)
    # Doubtful elements stay if clusters hold half of their text.
    held, total = (np.bincount(doubts, w, parser.doubts + 1) for w in (length * content, length))
    inside = ~outside & ((doubts == 0) | (2 * held >= total)[doubts])
    length = length * inside
    # Text of each region and its part in clusters: its own, and with inner regions.
    n = len(parser.parent)
    own, links, dense = (np.bincount(regions, w, n) for w in (length, linked * inside, length * content))
    held = dense.copy()
    for i in range(n - 1, 0, -1):
        held[parser.parent[i]] += held[i]
    named = [i for i, k in enumerate(parser.kind) if k in ("article", "main") and held[i] >= 0.3 * held[0]]
    if named:
        best = {max(named, key=lambda i: (parser.kind[i] == "article", held[i]))}
        if parser.kind[min(best)] == "article":
            best = {i for i in named if parser.kind[i] == "article"}
    else:
        best = {max((i for i in range(n) if held[i] >= 0.6 * held[0]), default=0)}
    within = [i in best for i in range(n)]
    for i in range(1, n):
        within[i] = within[i] or within[parser.parent[i]]
    if not named:
        core = min(best)
        boxes = within if 2 * dense[core] > held[core] else [False] * n
        menus = (2 * links > own) & (2 * dense < own)
        within = [i == core or (dense[i] > 0 if boxes[i] else within[i] or not menus[i]) for i in range(n)]
    return "\n".join(t for t, r, i in zip(texts, regions, inside) if i and within[r])


def extract_text(pages: DataFrame, html_column: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all but the page itself if not given) of each page
    with its main ``text`` and ``n_chars``, the number of its characters.

    A NULL or empty page, or one without an article, has an empty text. Pages
    that are cut off are read as far as they go. Columns of ``pages`` that are
    named like the new ones are replaced.
    """
    keep = [c for c in (keep or pages.columns) if c.lower() not in (html_column.lower(), "text", "n_chars")]

    def compute(texts: list[bytes | None]) -> list:
        found = [main_text((t or b"").decode(errors="replace")) for t in texts]
        return [found, [len(t) for t in found]]

    done = with_computed(pages, html_column, keep, compute, "text string, n_chars long")
    return done.select(*[F.col("doc").getField(c).alias(c) for c in keep], "text", "n_chars")


def extract_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main texts of all ``pages``."""
    return extract_text(spark.read.parquet(f"{base_dir}/pages.parquet"), keep=["page_id", "url"])
