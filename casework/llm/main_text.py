"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element is a line. Lines in containers that never hold the article (menus,
forms, adverts, comments and so on) are dropped, and the edges of sections leave empty lines. Summing the text
lengths over a sliding window of WINDOW lines gives a curve that surges where the article begins and dives to zero
where it ends. Link text has no length of its own, so link lists do not raise the curve.

The stretch between a surge and a dive with the most text shows which container holds the article: the innermost one
with over half of that text. The article reaches from the first to the last text in that container, with all that
stands in between, such as lists of links. An <article> element is taken whole.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from casework.llm.words import slices

WINDOW = 3
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|math|object|textarea|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-zA-Z][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_VALUE = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|[^\s>]+)""")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|/|$)", re.IGNORECASE)
_NOT_SHOWN = re.compile(
    r"""(?:^|\s)(?:style\s*=\s*(?:"[^"]*|'[^']*|)display\s*:\s*none|aria-hidden\s*=\s*["']?true)""", re.IGNORECASE
)
_FORM_END = re.compile(r"</form\b", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that begin a new line.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that never hold the article.
_ASIDE = frozenset("nav footer aside form menu dialog button head".split())
#: Words in a class, id or role that mark a container as not being part of the article, whatever stands beside them.
_ASIDE_NAMES = frozenset(
    "ads advert advertisement adverts adsense breadcrumb breadcrumbs comments complementary consent contentinfo cookie "
    "cookies disqus footer gdpr login modal nav navbar navigation newsletter pager pagination popup sidebar signup "
    "sponsored subscribe toolbar".split()
)
#: Words that do so only among themselves and words for parts of a page: "share-buttons", but not "market-share".
_MAYBE_ASIDE_NAMES = frozenset(
    "ad alert banner comment menu notice promo promotion recommended related replies respond search share sharing social "
    "sponsor widget widgets".split()
)
_PAGE_PARTS = frozenset(
    "area articles bar block bottom box buttons container content form group header icons inner item items left links list "
    "main outer page panel posts primary right row secondary section site stories thread top wrap wrapper".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ARTICLE = ("article", "main")
_CONTAINERS = frozenset(("div", "section", *_ARTICLE))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose names say nothing about whether they belong to the article.
_NAMED_AT_WILL = frozenset(("html", "body", "main", "a", "p", "span", *_HEADINGS))


class Line(NamedTuple):
    """A line, the length of its text outside links, the number of its container, and whether it is a heading."""

    text: str
    length: int
    container: int
    heading: bool = False


class Containers:
    """Containers of a page, numbered as they open; those within container k are k + 1 to end[k] - 1. 0 is the page."""

    def __init__(self) -> None:
        self.tags, self.parents, self.end, self.open = [""], [0], [0], [0]

    def enter(self, tag: str) -> None:
        self.parents.append(self.open[-1])
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.end.append(0)

    def leave(self, tag: str) -> None:
        """Close the innermost open container of this kind and all within it."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[k]] == tag:
                self._close(k)
                break

    def finish(self) -> None:
        self._close(0)

    def _close(self, k: int) -> None:
        for number in self.open[k:]:
            self.end[number] = len(self.tags)
        del self.open[k:]


def main_text(page: str | None) -> str:
    """Blocks of the article in page order, joined by empty lines; white space within a block is one space."""
    lines, containers = _lines(page or "")
    lengths = np.array([line.length for line in lines] + [0] * WINDOW)
    curve = np.convolve(lengths, np.ones(WINDOW, dtype=np.int64))[: len(lengths)]
    best, start, total = (0, 0, 0), None, 0
    for k, level in enumerate(curve):
        if level and start is None:
            start, total = k, 0
        total += int(lengths[k])
        if not level and start is not None:
            best = max(best, (total, start, k), key=lambda run: run[0])
            start = None
    total, start, end = best
    start, end = _limits(lines, containers, total, start, min(end, len(lines))) if total else (0, 0)
    return "\n\n".join(line.text for line in lines[start:end] if line.text)


def _limits(lines: list[Line], containers: Containers, total: int, start: int, end: int) -> tuple[int, int]:
    """First line of the article and the one after its last, from the stretch of lines with the most text."""
    held = [0] * len(containers.tags)
    for line in lines[start:end]:
        held[line.container] += line.length
    for k in range(len(held) - 1, 0, -1):
        held[containers.parents[k]] += held[k]
    home = max(k for k, size in enumerate(held) if 2 * size > total)
    article = home
    while article and containers.tags[article] != "article":
        article = containers.parents[article]
    home = article or home
    # Directly in the page stand all its parts, so there only lines outside any other container count.
    inside = [home <= line.container < (containers.end[home] if home else 1) for line in lines]
    own = [k for k, line in enumerate(lines) if inside[k] and (line.text if article else line.length)]
    while end > start and not lines[end - 1].length:
        end -= 1
    start, end = min([start, *own[:1]]), max([end, *(k + 1 for k in own[-1:])])
    if article:
        return start, end

    # A few links next to the text belong to it, such as a linked headline; more of them are a list of links.
    first, last = start, end
    while first and inside[first - 1] and lines[first - 1].text:
        first -= 1
    while last < len(lines) and inside[last] and lines[last].text:
        last += 1
    if start - first >= WINDOW or not home:
        first = min((k for k in range(max(first, start - WINDOW), start) if lines[k].heading), default=start)
    return first, last if last - end < WINDOW else end


def _lines(page: str) -> tuple[list[Line], Containers]:
    """Lines of a page and its containers; empty lines at the edges of sections."""
    lines: list[Line] = []
    containers = Containers()
    parts: list[str] = []
    skipped, depth, inside, links, unlinked = "", 0, 0, 0, 0
    heading, dropped = False, False

    def flush(gap: bool = False) -> None:
        nonlocal unlinked, heading, dropped
        text, container = " ".join(html.unescape("".join(parts)).split()), containers.open[-1]
        if text:
            # What is dropped between two paragraphs of a container does not part them.
            if dropped and lines and lines[-1].container != container:
                lines.extend([Line("", 0, container)] * WINDOW)
            lines.append(Line(text, min(unlinked, len(text)), container, heading))
            dropped = False
        if gap and lines:
            lines.extend([Line("", 0, container)] * WINDOW)
        parts.clear()
        unlinked, heading = 0, False

    def add(text: str) -> None:
        nonlocal unlinked
        if text and not skipped:
            parts.append(text)
            unlinked += 0 if links else len(text.strip())

    at = 0
    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        if not token["tag"]:
            continue
        tag, closing = token["tag"].lower(), bool(token["end"])
        if skipped:
            if tag in _ARTICLE and not closing and skipped not in ("div", "section", *_ARTICLE):
                skipped = ""
            else:
                depth += (-1 if closing else 1) if tag == skipped else 0
                if depth <= 0:
                    skipped = ""
                continue
        if tag == "form" and not closing and _wraps_page(page, at):
            continue
        if not closing and tag not in _VOID and _beside(tag, token["rest"], inside):
            flush()
            skipped, depth, dropped = tag, 1, dropped or not inside
            continue
        if tag == "a":
            links = 0 if closing else 1
        elif tag in _ARTICLE:
            flush(gap=True)
            inside = max(0, inside + (-1 if closing else 1))
        elif tag in _BLOCKS:
            flush()
            links = 0
            heading = tag in _HEADINGS and not closing
        elif tag in ("br", "td", "th"):
            add(" ")
        if tag in _CONTAINERS:
            containers.leave(tag) if closing else containers.enter(tag)
    add(page[at:])
    flush()
    containers.finish()
    return lines, containers


def _wraps_page(page: str, start: int) -> bool:
    """Whether a form that opens here holds most of the page, as some sites put one around everything."""
    closing = _FORM_END.search(page, start)
    return 2 * ((closing.start() if closing else len(page)) - start) > len(page)


def _beside(tag: str, rest: str, inside: int) -> bool:
    """Whether an element is no part of the article."""
    if tag in _ASIDE or (tag == "header" and not inside) or _HIDDEN.search(_VALUE.sub(" ", rest)) or _NOT_SHOWN.search(rest):
        return tag not in ("html", "body")
    if tag in _NAMED_AT_WILL or "=" not in rest:
        return False
    return any(_is_aside_name(name) for found in _NAMES.findall(rest) for name in "".join(found).split())


def _is_aside_name(name: str) -> bool:
    words = {word.lower() for word in _PART.findall(name)}
    if {"with", "has", "no", "article"} & words:
        return False
    return bool(words & _ASIDE_NAMES or (words & _MAYBE_ASIDE_NAMES and words <= _MAYBE_ASIDE_NAMES | _PAGE_PARTS))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page (columns page_id, url, html): page_id, url, text, n_chars.

    A null or empty page, and one without an article, has an empty text. Repeated rows each give a row; other
    columns are not read.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.record_batch(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes],
                ["page_id", "url", "text", "n_chars"],
            )

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extracted, f"page_id {id_type}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page of `pages`."""
    return extract_main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
