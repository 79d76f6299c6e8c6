"""The main text of web pages by tag-path ratios.

All blocks of a page that share a path from the root are judged together: a path
scores by how much text and punctuation its blocks hold on average and how little
of it is links. Scores are smoothed over neighbouring blocks, and weakened where an
element's names speak of comments, adverts and the like. Paths above the page's
threshold mark the content. The element that holds most of it gives the text, with
all its headings, lists and short or linked paragraphs; only parts with such names that stay
below the threshold are left out. Without an article or main element, elements beside it that
are mostly content belong to the text too.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span "
    "strike strong sub sup time tt u var wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp".split())
NOT_CONTENT = frozenset(
    "aside audio button canvas datalist dialog embed fieldset footer form head iframe input menu nav noscript object option "
    "script select style svg template textarea title video".split())
NOT_CONTENT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
# Words in the names of elements that rarely hold content, if all other words in such a name are among the plain ones.
WARY_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies "
    "copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup "
    "promo promotion recommended recommendations related respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget widgets".split())
PLAIN_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content form group icons inner item items left links list "
    "main module outer page panel post posts right section site stories thread top user wrap wrapper".split())
WARY = 0.1  # what is left of a score there
# Elements that an opening tag of the same group ends.
ENDS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
        "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
BOUNDARIES = frozenset("article body div dl html main ol section table td th ul".split())
ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：]")


@dataclass
class Element:
    """An element with its parent's number (its own for the root) and the number of its path from the root."""

    tag: str
    parent: int
    path: int
    content: bool
    wary: bool
    in_article: bool


@dataclass
class Block:
    element: int
    text: str
    linked: int


@lru_cache(maxsize=10_000)
def is_wary(names: str) -> bool:
    """Whether one of an element's classes or its id is made of wary and plain words alone, with a wary one among them."""
    for name in names.split():
        words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        if words & WARY_WORDS and words <= WARY_WORDS | PLAIN_WORDS:
            return True
    return False


class Page:
    """The elements of a page and its blocks of text in order, read in one pass whose steps don't grow with the depth."""

    def __init__(self, markup: str):
        self.elements = [Element("", 0, 0, True, False, False)]
        self.blocks: list[Block] = []
        self.paths: dict[tuple[int, str], int] = {}
        self.stack = [0]  # numbers of the open elements
        self.open: dict[str, list[int]] = defaultdict(list)  # places in the stack, by tag
        self.boundaries = [0]
        self.blocky = [0]  # open elements that are not inline
        self.pieces: list[str] = []
        self.linked = 0
        self._read(markup)

    def _flush(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.blocks.append(Block(self.blocky[-1], text, self.linked))
        self.pieces.clear()
        self.linked = 0

    def _close(self, at: int) -> None:
        if self.blocky[-1] >= self.stack[at]:
            self._flush()
        while len(self.stack) > at:
            number = self.stack.pop()
            self.open[self.elements[number].tag].pop()
            if self.boundaries[-1] == len(self.stack):
                self.boundaries.pop()
            if self.blocky[-1] == number:
                self.blocky.pop()

    def _push(self, tag: str, attributes: str) -> None:
        parent = self.elements[self.stack[-1]]
        found = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
        names = f"{found.get('class', '')} {found.get('id', '')}".strip()
        excluded = (tag in NOT_CONTENT or tag == "header" and not parent.in_article or found.get("role", "").lower() in NOT_CONTENT_ROLES
                    or bool(attributes) and bool(HIDDEN.search(attributes)))
        path = parent.path if tag in INLINE else self.paths.setdefault((parent.path, f"{tag}.{names}"), len(self.paths) + 1)
        self.open[tag].append(len(self.stack))
        if tag in BOUNDARIES:
            self.boundaries.append(len(self.stack))
        number = len(self.elements)
        if tag not in INLINE:
            self.blocky.append(number)
        self.elements.append(Element(tag, self.stack[-1], path, parent.content and not excluded, parent.wary or is_wary(names),
                                     parent.in_article or tag in ARTICLES))
        self.stack.append(number)

    def _add(self, text: str) -> None:
        if text and self.elements[self.stack[-1]].content:
            text = html.unescape(text) if "&" in text else text
            self.pieces.append(text)
            self.linked += len(text) if self.open["a"] else 0

    def _read(self, markup: str) -> None:
        at = 0
        while m := MARKUP.search(markup, at):
            self._add(markup[at:m.start()])
            at = m.end()
            if m["tag"] is None:
                continue
            tag = m["tag"].lower()
            if m["end"]:
                if self.open[tag]:
                    self._close(self.open[tag][-1])
                continue
            if tag in VOID:
                if tag == "br":
                    self.pieces.append(" ")
                elif tag not in INLINE:
                    self._flush()
                continue
            if tag not in INLINE:
                self._flush()
                ended = max((self.open[t][-1] for t in ENDS.get(tag, ("p",)) if self.open[t]), default=0)
                if ended and ended >= self.boundaries[-1]:
                    self._close(ended)
            if m["attributes"].endswith("/") and tag not in INLINE and tag not in RAW:
                continue
            if tag in RAW:
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(markup, at)
                at = end.end() if end else len(markup)
                continue
            self._push(tag, m["attributes"])
        self._add(markup[at:])
        self._flush()


def path_scores(page: Page) -> np.ndarray:
    """Each block's score: its path's text and punctuation per block less the linked share, smoothed, and weakened by wary names."""
    total: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(4))
    elements = [page.elements[b.element] for b in page.blocks]
    for b, e in zip(page.blocks, elements, strict=True):
        total[e.path] += (len(b.text), len(PUNCTUATION.findall(b.text)), b.linked, 1)
    # Texts without any punctuation, such as verse or tables, still count by their length.
    score = {p: np.log1p(t / n) * (0.5 + np.log1p(m / n)) * max(0.0, 1 - linked / t) for p, (t, m, linked, n) in total.items()}
    padded = np.pad(np.array([score[e.path] for e in elements]), 1, mode="edge")
    smooth = 0.25 * padded[:-2] + 0.5 * padded[1:-1] + 0.25 * padded[2:]
    return smooth * np.where([e.wary for e in elements], WARY, 1.0)


def _text_root(page: Page, chosen: list[bool]) -> int:
    """The innermost section with over half of the chosen text, or the article around it."""
    weight = [0] * len(page.elements)
    for b, hit in zip(page.blocks, chosen, strict=True):
        weight[b.element] += len(b.text) if hit else 0
    for number in range(len(weight) - 1, 0, -1):
        weight[page.elements[number].parent] += weight[number]
    root = max((i for i, e in enumerate(page.elements) if 2 * weight[i] > weight[0] and (e.tag in BOUNDARIES or not i)), default=0)
    around = root
    while around and page.elements[around].tag not in ARTICLES:
        around = page.elements[around].parent
    return around or root


def main_text(markup: str | None) -> str:
    """The page's article, its blocks joined by single spaces; empty if the page has no text."""
    page = Page(markup or "")
    if not page.blocks:
        return ""
    scores = path_scores(page)
    chosen = (scores >= max(scores.mean() - scores.std(), scores.max() / 4)).tolist()
    root = _text_root(page, chosen)
    above = {0}
    number = root
    while number:
        above.add(number)
        number = page.elements[number].parent
    # Every element's branch: the root, or the outermost element beside it or its ancestors.
    branch = list(range(len(page.elements)))
    for number, e in enumerate(page.elements):
        if number not in above and (e.parent == root or e.parent not in above):
            branch[number] = branch[e.parent]
    balance: dict[int, int] = defaultdict(int)
    for b, hit in zip(page.blocks, chosen, strict=True):
        balance[branch[b.element]] += len(b.text) if hit else -len(b.text)
    kept, followed, alone = [], False, page.elements[root].in_article
    for b, hit in zip(reversed(page.blocks), reversed(chosen), strict=True):
        e, own = page.elements[b.element], branch[b.element]
        heading = e.tag in HEADINGS
        keep = (own == root or not alone and (balance[own] > 0 or heading and followed)) and (hit or not e.wary)
        followed = keep or followed and not heading
        if keep:
            kept.append(b.text)
    return " ".join(reversed(kept))


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(lambda p: main_text(p if isinstance(p, str) else ""))


def extract_main_text(page: Column) -> Column:
    """The main text of a column of HTML pages; null and empty pages give an empty text."""
    return _main_text(page)
