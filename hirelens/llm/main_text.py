"""The main text of web pages, found by scoring the page's tree.

Each paragraph earns points for its length and its commas and passes them on to
the elements around it, half as many with every level. An element's score is
discounted by the share of its text that lies in links. The best container and
those beside it that score well are kept; menus, footers, sidebars, notices,
adverts, forms and reader comments inside them are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.sources.tables import read_table

# A comment, a declaration or a tag with its attributes. What is not closed runs
# to the end of the page; no part is tried twice, so the time is linear.
_MARKUP = re.compile(
    r"""<!--(?:-?>|(?s:.*?)(?:--!?>|\Z))|<[!?][^>]*+(?:>|\Z)|</[^a-zA-Z][^>]*+(?:>|\Z)
    |<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|</?\Z""", re.VERBOSE)
_NAMING = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?<![\w-])(?:hidden(?![\w-])(?!\s*=\s*["']?until-found)|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is no markup, and none of it is article text.
RAW = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section summary "
    "table tbody td tfoot th thead tr ul caption".split())
# Elements that hold text rather than further blocks are no containers.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre caption figcaption summary legend".split())
# An element's start tag closes open ones of these names, up to the nearest boundary.
_SCOPE = frozenset("html table td th button template caption object".split())
CLOSED_BY = {
    "li": (frozenset(["li"]), frozenset("ul ol menu".split())),
    "dt": (frozenset("dt dd".split()), frozenset(["dl"])), "dd": (frozenset("dt dd".split()), frozenset(["dl"])),
    "td": (frozenset("td th".split()), frozenset("tr table".split())),
    "th": (frozenset("td th".split()), frozenset("tr table".split())),
    "tr": (frozenset(["tr"]), frozenset(["table"])), "option": (frozenset(["option"]), frozenset(["select"])),
}

# What surrounds an article: elements, and words in the class, id or role of others.
SURROUNDING_TAGS = frozenset("aside button dialog footer form head header menu nav search select svg template".split())
SURROUNDING_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter notice notices "
    "paywall popup promo promotion related search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
COMMENT_NAMES = frozenset("comment comments disqus discussion replies reply respond responses".split())

# Points that a container has before any paragraph.
HEAD_START = {"article": 25.0, "main": 15.0, "section": 5.0, "div": 5.0}
# A sibling stays with this share of the best score, a heading or paragraph with few links.
SIBLING_SHARE, SIBLING_LINKS = 0.2, 0.25
# A list or box whose text is nearly all links is a menu.
MENU_LINKS, MENU_SHARE = 3, 0.9


class Page:
    """The elements of a page in document order and the runs of text in them."""

    def __init__(self, html: str):
        # Per element: name, number of the element around it, words of class, id and role, in a link or not.
        self.tags, self.parents, self.names, self.linked = ["html"], [0], [frozenset()], [False]
        # (element, text); a run without text ends a block.
        self.runs: list[tuple[int, str | None]] = []
        self._open, self._count = [0], Counter(["html"])
        at = 0
        while markup := _MARKUP.search(html, at):
            self._text(html[at: markup.start()])
            at = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["end"]:
                self._end(tag)
            elif tag:
                self._start(tag, markup["attributes"])
                if tag in RAW:
                    end = re.compile(f"</{tag}(?![^\\s/>])", re.IGNORECASE).search(html, at)
                    at = end.start() if end else len(html)
        self._text(html[at:])

    def _text(self, text: str) -> None:
        if text:
            self.runs.append((self._open[-1], unescape(text)))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._close(frozenset(["p"]), _SCOPE)
            self.runs.append((self._open[-1], None))
        if tag in CLOSED_BY:
            self._close(*CLOSED_BY[tag])
        if tag in VOID:
            if tag == "br":
                self.runs.append((self._open[-1], " "))
            return
        if tag in ("html", "body") and self._count[tag]:
            return
        words = {part.lower() for found in _NAMING.findall(attributes) for part in _NAME_PART.findall("".join(found))}
        if "=" not in attributes and not attributes.strip():
            words = frozenset()
        elif _HIDDEN.search(attributes):
            words.add("hidden")
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        self.names.append(frozenset(words))
        self.linked.append(tag == "a" or self.linked[self._open[-1]])
        self._open.append(len(self.tags) - 1)
        self._count[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCKS:
            self.runs.append((self._open[-1], None))
        if tag not in ("html", "body"):
            self._close(frozenset([tag]), frozenset(["html"]) if tag in BLOCKS else BLOCKS)

    def _close(self, tags: frozenset, boundaries: frozenset) -> None:
        """Close the innermost open element of these names, and all inside it, unless a boundary comes first."""
        if not any(self._count[tag] for tag in tags):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in tags:
                for element in self._open[depth:]:
                    self._count[self.tags[element]] -= 1
                del self._open[depth:]
                return
            if tag in boundaries:
                return

    def around(self, element: int) -> Iterator[int]:
        """The element and all those around it, innermost first."""
        while element:
            yield element
            element = self.parents[element]
        yield 0


def _left_out(page: Page) -> list[bool]:
    """Whether each element is, or lies in, something that surrounds articles.

    An element that holds the page's main element or first article, or else its
    first heading, is a wrapper, whatever its name.
    """
    def first(tag: str) -> int | None:
        return next((i for i, t in enumerate(page.tags) if t == tag and not any(
            page.names[e] & COMMENT_NAMES for e in page.around(i))), None)

    subject = next((found for tag in ("main", "article", "h1") if (found := first(tag)) is not None), None)
    wrappers = set(page.around(subject)) if subject is not None else {0}
    out = []
    for i, (tag, parent, names) in enumerate(zip(page.tags, page.parents, page.names)):
        # An article's own header holds its title.
        titled = tag == "header" and any(page.tags[e] in ("article", "main") for e in page.around(i))
        surrounding = not titled and tag in SURROUNDING_TAGS or bool(names & SURROUNDING_NAMES)
        out.append(bool(i and out[parent]) or tag in RAW or tag == "head" or "hidden" in names
                   or bool(names & COMMENT_NAMES) and tag not in ("html", "body")
                   or surrounding and i not in wrappers)
    return out


def _blocks(page: Page, out: list[bool]) -> Iterator[tuple[int, str, int]]:
    """(element, text, characters in links) of each stretch of text between block boundaries."""
    pieces: list[tuple[int, str]] = []
    for element, text in [*page.runs, (0, None)]:
        if text is not None:
            if not out[element]:
                pieces.append((element, text))
            continue
        if joined := " ".join("".join(text for _, text in pieces).split()):
            holder = next(e for e, text in pieces if text.strip())
            links = sum(len(text.strip()) for e, text in pieces if page.linked[e])
            yield next(e for e in page.around(holder) if page.tags[e] in BLOCKS), joined, min(links, len(joined))
        pieces = []


def main_text(html: str) -> str:
    """The article of a page, one line per block of text; empty if the page has none."""
    page = Page(html)
    blocks = list(_blocks(page, _left_out(page)))
    size = len(page.tags)
    points, chars, links, boxes = [0.0] * size, [0] * size, [0] * size, [0] * size
    for element, text, in_links in blocks:
        points[element] += 1 + text.count(",") + len(text) / 100
        chars[element] += len(text)
        links[element] += in_links
        boxes[element] += in_links > 0
    # Children come after their parents.
    for i in range(size - 1, 0, -1):
        up = page.parents[i]
        points[up] += points[i] / 2
        chars[up] += chars[i]
        links[up] += links[i]
        boxes[up] += boxes[i]
    score = [(points[i] + HEAD_START.get(page.tags[i], 0.0)) * (1 - links[i] / chars[i]) if chars[i] else 0.0
             for i in range(size)]
    containers = [i for i in range(size) if chars[i] and page.tags[i] in BLOCKS and page.tags[i] not in TEXT_BLOCKS]
    best = max(containers, key=score.__getitem__, default=0)
    # A part of an article stands for the whole.
    article = next((e for tag in ("article", "main") for e in page.around(best) if page.tags[e] == tag), None)
    best = best if article is None else article

    def stays(i: int) -> bool:
        if page.tags[i] in TEXT_BLOCKS:
            return article is None and chars[i] > 0 and links[i] < SIBLING_LINKS * chars[i]
        return score[i] >= SIBLING_SHARE * score[best] > 0

    kept = [False] * size
    for i in range(size):
        beside = best and i and page.parents[i] == page.parents[best] and stays(i)
        menu = (page.tags[i] in ("ul", "ol", "div", "section", "table") and i != best
                and boxes[i] >= MENU_LINKS and links[i] >= MENU_SHARE * chars[i])
        kept[i] = (i == best or beside or bool(i) and kept[page.parents[i]]) and not menu
    return "\n".join(text for element, text, _ in blocks if kept[element])


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages``.

    Null pages and pages without text give an empty text; repeated rows are
    extracted separately. Other columns of ``pages`` are not read.
    """
    read = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    return read.mapInArrow(_extract_batches, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of the ``pages`` table."""
    return extracted(read_table(spark, tables_dir, "pages"))
