"""Main text of web pages by text-to-tag ratio.

A page is read as a stream of parser events and cut into lines, one per
block-level element.  Lines rich in text against their tags, after smoothing
over their neighbours, form the content cluster; the smallest element that
holds all of that cluster is the article, with the borders of an article or
main element where one holds it.  All its lines are returned but those of
menus, forms, notices and the like.  Such parts are known by their tags and by
words in their classes, but themes put the same words on wrappers of whole
pages (``layout has-sidebar``), so a part that holds most of a page's text is
taken for a wrapper.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose content is never article text.
SKIPPED = frozenset("head title script style noscript template nav header footer aside button select textarea iframe object svg canvas dialog menu".split())
#: Elements that hold blocks and are tracked to find the article.
CONTAINERS = frozenset("html body main article section div td ul ol dl table blockquote figure details".split())
#: Containers that are a part of an article, however much of its text they hold.
PARTS = frozenset("td ul ol dl table blockquote figure details".split())
#: Elements that start and end a line.
BLOCKS = SKIPPED | CONTAINERS | frozenset("form p h1 h2 h3 h4 h5 h6 li dt dd pre tr th thead tbody tfoot caption hr address figcaption hgroup fieldset legend summary center".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words in class, id or role that mark an element as something other than the article.
MARKED = frozenset(
    "ad ads adv advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert popup modal overlay "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs header footer masthead "
    "share sharing social related recommended newsletter subscribe subscription signup login search pagination pager toolbar widget complementary contentinfo".split()
)
#: Words that mark reader comments, which may well be longer than the article.
COMMENTS = frozenset("comment comments reply replies respond disqus discussion".split())
#: Words before and after a marking word that make it tell of a page's features: has-sidebar, comments-open.
BEFORE, AFTER = frozenset("has no with without".split()), frozenset("open closed enabled disabled".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _marks(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    """Marking words of an element.  An article has many classes for its topics, so only their first words count."""
    found = set()
    for name in " ".join(value for name, value in attrs if name in ("class", "id", "role") and value).split():
        words = [w.lower() for w in _WORD.findall(name)]
        for before, word, after in zip(["", *words], words[: 1 if tag == "article" else None], [*words[1:], ""]):
            if (word in MARKED or word in COMMENTS) and before not in BEFORE and after not in AFTER:
                found.add(word)
    return found


class _Lines(HTMLParser):
    """Lines of a page: text, tags seen within, and the path of open containers."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.kinds: dict[int, str] = {}
        self.suspects: dict[int, bool] = {}  # marked elements, and whether they hold a title, article or main element
        self.comments: set[int] = set()
        self.titled = False  # whether such an element stands outside all marked ones
        self.open: list[tuple[str, int, bool]] = []  # tag, number, whether its content is skipped
        self.text: list[str] = []
        self.tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, tuple(n for _, n, _ in self.open)))
        self.text, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
            if self.open and self.open[-1][0] == "p":  # a paragraph ends where the next block starts
                self.open.pop()
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        skipped = bool(self.open and self.open[-1][2]) or tag in SKIPPED
        marks = set() if skipped or tag in ("html", "body", "main") else _marks(tag, attrs)
        if not skipped and not marks and tag in ("main", "article", "h1"):
            around = [n for _, n, _ in self.open if n in self.suspects]
            self.suspects.update(dict.fromkeys(around, True))
            self.titled |= not around
        if skipped or marks or tag in CONTAINERS or tag == "form":
            number = len(self.kinds)
            self.kinds[number] = tag
            if not skipped and tag in BLOCKS and (marks or tag == "form"):
                self.suspects[number] = False
                if not COMMENTS.isdisjoint(marks):
                    self.comments.add(number)
            self.open.append((tag, number, skipped or bool(marks) and tag not in BLOCKS))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self.tags += 1
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)

    def article_lines(self) -> list[tuple[str, int, tuple[int, ...]]]:
        """Lines outside marked elements, wrappers of the article not counted.

        A wrapper holds over half of the text, and the title if there is one; comments without a title never are one.
        """
        held = dict.fromkeys(self.suspects, 0)
        for text, _, path in self.lines:
            for n in held.keys() & path:
                held[n] += len(text)
        half = sum(len(text) for text, _, _ in self.lines) / 2
        wrappers = {n for n, title in self.suspects.items() if held[n] > half and (title or not self.titled and n not in self.comments)}
        parts = self.suspects.keys() - wrappers
        return [line for line in self.lines if parts.isdisjoint(line[2])]


def _content(lines: list[tuple[str, int, tuple[int, ...]]], sigma: float) -> np.ndarray:
    """Marks the lines of the content cluster: smoothed text-to-tag ratio at or above half the mean."""
    ratio = np.array([len(text) / max(tags, 1) for text, tags, _ in lines])
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weight = np.convolve(np.ones(len(ratio)), kernel)[reach : reach + len(ratio)]
    smooth = np.convolve(ratio, kernel)[reach : reach + len(ratio)] / weight
    return smooth >= 0.5 * smooth.mean()


def _region(lines: list[tuple[str, int, tuple[int, ...]]], kinds: dict[int, str], sigma: float) -> int | None:
    """Number of the element that holds the article; None stands for the whole page."""

    def outermost(tag: str, path: tuple[int, ...]) -> int | None:
        return next((n for n in path if kinds[n] == tag), None)

    content = [line for line, dense in zip(lines, _content(lines, sigma)) if dense]
    # Every article element is a story of its own, and so is the text outside them; the one with most of the content counts alone.
    for tag in ("main", "article"):
        held: dict[int | None, int] = {}
        for text, _, path in content:
            number = outermost(tag, path)
            held[number] = held.get(number, 0) + len(text)
        most = max(held, key=held.get)
        if held[most] > 0.75 * sum(held.values()):
            content = [line for line in content if outermost(tag, line[2]) == most]
            if tag == "article" and most is not None:
                return most
    # Containers are numbered in page order, so the last one that holds every line of the content is the smallest.
    shared = sorted(set(content[0][2]).intersection(*(path for _, _, path in content)))
    sections = list(takewhile(lambda n: kinds[n] not in PARTS, shared))
    inner = sections[-1] if sections else None
    main = next((n for n in sections if kinds[n] == "main"), None)
    # A main element ends where the article does, unless it holds other stories too.
    if main is not None and all(inner in path or outermost("article", path) is None for _, _, path in lines if main in path):
        return main
    return inner


def main_text(html: str | None, sigma: float = 1.0, piece: int = 1 << 16) -> str:
    """The article's blocks, white space made single spaces, joined by blank lines; empty if there is none."""
    parser = _Lines()
    for at in range(0, len(html or ""), piece):
        parser.feed(html[at : at + piece])
    parser.close()
    parser._end_line()
    lines = parser.article_lines()
    if not lines:
        return ""
    region = _region(lines, parser.kinds, sigma)
    return "\n\n".join(text for text, _, path in lines if region is None or region in path)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html; other columns ignored).

    Pages are read whole.  A missing or empty html, or a page without article
    text, gives an empty text; repeated rows are kept.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(html.as_py()) for html in batch.column("html")), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
