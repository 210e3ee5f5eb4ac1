"""Main text of HTML pages by the ratio of text to tags.

A page is read as a stream of parser events and laid out in lines, one for each block of text. Lines
of an article hold much text and few tags, lines of menus the reverse. The ratios are smoothed with
a Gaussian kernel, so that short paragraphs inside an article keep their place, and the regions that
hold lines above a threshold are the content; where some of them are articles, those are. A heading belongs
to the region that follows it.

Text that is as dense as an article's, such as notices, adverts or comments, is told apart by the names in its
markup. Such names are also given to wrappers around a whole page, so a named part is left out only if
there is dense text outside it.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.llm.words import with_document
from isotherm.session import ship_package

#: Elements whose text is never content.
DROPPED = frozenset(
    "script style noscript template head title nav aside footer form button select textarea iframe svg canvas object "
    "dialog menu".split()
)

#: Words in a class, an id or a role that name a part of the page other than its article.
OTHER_PARTS = frozenset(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert popup modal overlay sidebar comment comments disqus replies respond share sharing social "
    "related recommended newsletter subscribe signup breadcrumb breadcrumbs menu nav navbar navigation footer header "
    "masthead toolbar pagination pager widget widgets search login complementary contentinfo".split()
)

#: Words that say no more than where or how such a part is placed.
PLACES = frozenset("site list box area section wrapper container block bar top bottom left right main global inner".split())

#: Elements that begin and end a line of their own.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

#: Blocks that hold other blocks; the nearest one around a line is its region.
REGIONS = frozenset("article blockquote body div html main section table td".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: A line's smoothed ratio must reach this part of the page's mean to mark its region as content.
THRESHOLD = 0.5

#: A named part with most of the page's text is a wrapper of the content unless the dense lines outside it hold this
#: part of its text.
OUTSIDE_SHARE = 0.1


class Line(NamedTuple):
    """A block's text, the tags before and in it, and where it stands.

    ``parts`` has the other parts of the page around it, outermost first.
    """

    text: str
    tags: int
    region: int
    article: bool
    heading: bool
    parts: tuple[int, ...]


def names_other_part(name: str) -> bool:
    """Whether a class, id or role as a whole names another part: ``site-footer`` does, ``has-sidebar`` doesn't."""
    words = {word for word in re.split(r"[^a-z]+", name.lower()) if word}
    return not OTHER_PARTS.isdisjoint(words) and words <= OTHER_PARTS | PLACES


class _Lines(HTMLParser):
    """Lays a page out as lines."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        # name, dropped, other parts around, region, in an article
        self._open: list[tuple[str, bool, tuple[int, ...], int, bool]] = [("", False, (), 0, False)]
        self._regions = self._parts = 0
        self._text: list[str] = []
        self._tags = 0

    def parse_html_declaration(self, i: int) -> int:
        return self.parse_bogus_comment(i)

    def end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            tag, _, parts, region, article = self._open[-1]
            self.lines.append(Line(text, self._tags, region, article, tag in HEADINGS, parts))
            self._tags = 0
        self._text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += not self._open[-1][1]  # tags around text that is never content say nothing about the next line
        if tag == "br":
            self._text.append(" ")
        if tag in BLOCKS or tag in DROPPED:
            self.end_line()
        if tag in VOID or tag == "p" or (tag not in BLOCKS and tag not in DROPPED):
            return
        _, dropped, parts, region, article = self._open[-1]
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).split()
        body = tag in ("main", "body", "html") or (tag == "article" and not article)
        if tag == "form" or (not body and any(map(names_other_part, names))):
            self._parts += 1
            parts = (*parts, self._parts)
        dropped = dropped or (tag in DROPPED and tag != "form") or (tag == "header" and not article)
        if tag in REGIONS and not article:  # an article is one region with all that it holds
            self._regions += 1
            region = self._regions
        self._open.append((tag, dropped, parts, region, article or tag in ("article", "main")))

    def handle_endtag(self, tag: str) -> None:
        self._tags += not self._open[-1][1]
        if tag in BLOCKS or tag in DROPPED:
            self.end_line()
            for i in range(len(self._open) - 1, 0, -1):
                if self._open[i][0] == tag:
                    del self._open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1]:
            self._text.append(data)


def smoothed_ratios(lines: list[Line]) -> np.ndarray:
    """Characters of text for each tag, line by line, smoothed over two neighbours on either side in the region."""
    ratios = np.array([len(line.text) / max(1, line.tags) for line in lines])
    regions = np.array([line.region for line in lines])
    total, weights = ratios.copy(), np.ones(len(lines))
    for step in (1, 2):
        weight = np.exp(-0.5 * step**2) * (regions[step:] == regions[:-step])
        total[step:] += weight * ratios[:-step]
        total[:-step] += weight * ratios[step:]
        weights[step:] += weight
        weights[:-step] += weight
    return total / weights


def dense_lines(lines: list[Line]) -> list[Line]:
    """The lines whose smoothed ratio reaches the threshold."""
    ratios = smoothed_ratios(lines)
    return [line for line, ratio in zip(lines, ratios, strict=True) if ratio >= THRESHOLD * ratios.mean()]


def without_other_parts(lines: list[Line]) -> list[Line]:
    """The lines outside other parts of the page.

    A part with most of the page's text counts as a wrapper of the content, and not as another part, while
    neither an article nor enough dense text lies outside all parts.
    """
    held = Counter()
    for line in lines:
        held.update(dict.fromkeys(line.parts, len(line.text)))
    length = sum(len(line.text) for line in lines)
    for wrapper in sorted(part for part, n in held.items() if 2 * n > length):  # outermost first
        outside = [line for line in dense_lines(lines) if not line.parts]
        if any(line.article for line in lines if not line.parts) or sum(len(line.text) for line in outside) >= OUTSIDE_SHARE * held[wrapper]:
            break
        lines = [line._replace(parts=tuple(part for part in line.parts if part != wrapper)) for line in lines]
    return [line for line in lines if not line.parts]


def with_headings_below(lines: list[Line]) -> list[Line]:
    """The lines, with each heading in the region of the line after it."""
    placed = []
    for line in reversed(lines):
        if line.heading and placed:
            line = line._replace(region=placed[-1].region)
        placed.append(line)
    return placed[::-1]


def _whole_tags(html: str) -> str:
    """The page without a tag that its end cuts off."""
    at = html.rfind("<")
    return html[:at] if at >= 0 and ">" not in html[at:] and re.match(r"<[a-zA-Z/!]", html[at:]) else html


def main_text(html: str | None) -> str:
    """The page's main text: its blocks in page order, separated by an empty line."""
    parser = _Lines()
    parser.feed(_whole_tags(html or ""))
    parser.close()
    parser.end_line()
    lines = without_other_parts(parser.lines)
    if not lines:
        return ""
    if not any(line.article for line in lines):
        lines = with_headings_below(lines)
    dense = dense_lines(lines)
    content = {line.region for line in dense if line.article} or {line.region for line in dense}
    return "\n\n".join(line.text for line in lines if line.region in content)


@F.pandas_udf(T.StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None).astype(object)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``main_text`` to every page, beside the input row as ``document``.

    Character references are decoded and white space within a block is one space. Null and empty
    pages, and pages without content, give an empty text. Malformed markup is read as far as a
    parser can; text without any markup is one block.
    """
    ship_package(pages.sparkSession)
    return with_document(pages, _main_texts(F.col("html")).alias("main_text"))
