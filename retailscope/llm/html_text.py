"""Main text of web pages.

A page is read as a flat list of text blocks.  Each block is described by its number
of words and the share of them in links, the same of the blocks before and after it,
and whether its elements are page furniture or article.  A decision tree, trained on
the small labelled table below, says which blocks belong to the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Attributes up to the end of a tag.  Quotes count only after "=", and all may stay open to the end of the page, so
#: no place is read twice and the time grows with the page's length.
_ATTRIBUTES = r"(?:=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))|[^>])*+"
_MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)"
    rf"|<(?:svg|math)\b{_ATTRIBUTES}(?<=/)>"
    rf"|<(?P<raw>script|style|noscript|template|textarea|title|select|svg|math|iframe|object|canvas)\b{_ATTRIBUTES}(?:>|\Z).*?(?:</(?P=raw)\b[^>]*+(?:>|\Z)|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|</?[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: Blocks that a page may leave open; the next block ends them.
_SELF_ENDING = set("p li dt dd tr td th hr option h1 h2 h3 h4 h5 h6 html body head thead tbody tfoot caption".split())
_FURNITURE_TAGS = set("nav footer aside form menu dialog button fieldset".split())
_ALWAYS_FURNITURE = _FURNITURE_TAGS - {"form", "fieldset"} | {"header"}
_ARTICLE_TAGS = {"article", "main"}
_NAMES = re.compile(r"\b(class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Words that pages use in names of furniture.
_FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment comments complementary consent "
    "contentinfo cookie cookies copyright disclaimer disqus feedback footer form gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice notification pager pagination popup privacy promo promotion related reply replies respond "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe subscription teaser toolbar warning widget".split()
)
#: Names that mark the same inside an article.
_COMMENT_NAMES = set("comments disqus disqus_thread respond".split())
_ARTICLE_NAMES = set("article articlebody content entry main post story".split())

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "article"]
#: Labelled blocks: the features in the order above, then 1 for main text.
LABELLED_BLOCKS = [
    (12, 0.0, 6, 1.0, 80, 0.0, 0, 1, 1), (5, 0.0, 2, 1.0, 40, 0.0, 0, 1, 1), (80, 0.0, 12, 0.0, 60, 0.0, 0, 1, 1),
    (45, 0.1, 80, 0.0, 2, 0.0, 0, 1, 1), (2, 0.0, 60, 0.0, 70, 0.0, 0, 1, 1), (1, 0.0, 40, 0.0, 8, 0.0, 0, 1, 1),
    (1, 0.0, 3, 0.0, 12, 1.0, 0, 1, 1), (8, 0.0, 1, 0.0, 14, 0.1, 0, 1, 1), (3, 1.0, 50, 0.0, 45, 0.0, 0, 1, 1),
    (150, 0.05, 9, 0.0, 0, 0.0, 0, 1, 1), (6, 0.5, 30, 0.0, 25, 0.0, 0, 1, 1), (4, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1),
    (2, 1.0, 1, 1.0, 1, 1.0, 0, 1, 1), (3, 1.0, 60, 0.0, 2, 1.0, 0, 1, 1), (1, 1.0, 2, 1.0, 30, 0.0, 0, 1, 1),
    (2, 0.0, 1, 0.0, 2, 0.0, 0, 1, 1), (3, 0.0, 2, 0.0, 20, 0.3, 0, 1, 1), (2, 0.0, 3, 0.0, 9, 0.0, 0, 1, 1),
    (5, 0.0, 9, 0.0, 1, 1.0, 0, 1, 1), (1, 0.0, 1, 0.0, 4, 0.0, 0, 1, 1), (4, 0.0, 7, 0.5, 3, 0.0, 0, 1, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0), (2, 1.0, 0, 0.0, 3, 1.0, 1, 0, 0), (8, 0.0, 1, 1.0, 12, 0.0, 1, 0, 0),
    (40, 0.0, 90, 0.0, 0, 0.0, 1, 0, 0), (15, 0.3, 60, 0.0, 0, 0.0, 1, 0, 0), (9, 0.0, 50, 0.0, 70, 0.0, 1, 1, 0),
    (60, 0.0, 45, 0.0, 55, 0.0, 1, 1, 0), (25, 0.0, 2, 0.0, 30, 0.0, 1, 1, 0), (3, 0.0, 40, 0.0, 1, 0.0, 1, 1, 0),
    (120, 0.0, 30, 0.0, 25, 0.0, 1, 1, 0), (4, 0.5, 8, 0.0, 6, 0.0, 1, 0, 0), (30, 0.1, 3, 1.0, 40, 0.0, 1, 0, 0),
    (60, 0.0, 10, 0.0, 75, 0.0, 0, 0, 1), (90, 0.05, 60, 0.0, 4, 0.0, 0, 0, 1), (35, 0.0, 3, 1.0, 30, 0.0, 0, 0, 1),
    (22, 0.1, 50, 0.0, 3, 1.0, 0, 0, 1), (4, 0.0, 45, 0.0, 60, 0.0, 0, 0, 1), (2, 0.0, 35, 0.0, 28, 0.0, 0, 0, 1),
    (7, 0.0, 2, 1.0, 55, 0.0, 0, 0, 1), (9, 0.0, 0, 0.0, 70, 0.0, 0, 0, 1), (5, 0.0, 80, 0.0, 0, 0.0, 0, 0, 1),
    (4, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (2, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    (1, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0), (2, 1.0, 70, 0.0, 1, 1.0, 0, 0, 0), (5, 1.0, 0, 0.0, 4, 1.0, 0, 0, 0),
    (30, 0.9, 5, 1.0, 4, 1.0, 0, 0, 0), (18, 0.7, 40, 0.0, 6, 0.8, 0, 0, 0), (3, 0.0, 1, 1.0, 2, 1.0, 0, 0, 0),
    (4, 0.0, 3, 1.0, 0, 0.0, 0, 0, 0), (2, 0.0, 2, 0.0, 3, 1.0, 0, 0, 0), (3, 0.0, 4, 0.0, 2, 0.0, 0, 0, 0),
    (6, 0.0, 2, 1.0, 5, 0.5, 0, 0, 0), (1, 0.0, 0, 0.0, 1, 1.0, 0, 0, 0), (12, 0.8, 90, 0.0, 80, 0.0, 0, 0, 0),
]


@dataclass
class Block:
    text: str
    links: float
    furniture: int
    article: int


@dataclass
class Element:
    """An element with its marks, the number of the one around it, and its words outside links."""

    tag: str
    furniture: int
    article: int
    parent: int
    in_article: bool = False
    words: float = 0.0
    article_words: float = 0.0


def _kind(tag: str, attributes: str, in_article: bool) -> tuple[int, int]:
    """Whether an element starts page furniture, and whether it starts an article.

    Inside an article names are often made from its headings, so there only a
    whole class name marks furniture, and of ids only those of reader comments.
    """
    names: set[str] = set()
    for m in _NAMES.finditer(attributes) if "=" in attributes else ():
        value = m[2] or m[3] or m[4] or ""
        whole = set(value.lower().split())
        if not in_article:
            names |= {part.lower() for part in _NAME_PARTS.findall(value)}
        elif m[1].lower() in ("class", "role"):
            names |= whole
        else:
            names |= whole & _COMMENT_NAMES
    furniture = tag in _FURNITURE_TAGS or bool(names & (_FURNITURE_NAMES | _COMMENT_NAMES))
    return int(furniture), int(not furniture and (tag in _ARTICLE_TAGS or bool(names & _ARTICLE_NAMES)))


def mark_blocks(blocks: list[Block], elements: list[Element], inside: list[int]) -> None:
    """Pass the marks of elements on to the blocks in them.

    A form or a named element is no furniture if it holds most of the page's text, or
    mostly an article, unless the page has an article elsewhere.
    """
    for block, i in zip(blocks, inside):
        words = len(block.text.split()) * (1 - block.links)
        elements[i].words += words
        elements[i].article_words += words * elements[i].in_article
    for e in reversed(elements[1:]):
        elements[e.parent].words += e.words
        elements[e.parent].article_words += e.article_words
    page = elements[0]
    for e in elements[1:]:
        if e.furniture and e.tag not in _ALWAYS_FURNITURE and 10 * (page.article_words - e.article_words) <= page.words:
            if 2 * e.words > page.words or 2 * e.article_words > e.words:
                e.furniture, e.article = 0, int(e.tag in _ARTICLE_TAGS)
        e.furniture |= elements[e.parent].furniture
        e.article |= elements[e.parent].article
    for block, i in zip(blocks, inside):
        block.furniture |= elements[i].furniture
        block.article |= elements[i].article


def text_blocks(page: str | None) -> list[Block]:
    """Blocks of text in page order, with references decoded and white space reduced to single spaces."""
    blocks: list[Block] = []
    elements: list[Element] = [Element("", 0, 0, -1)]
    open_elements: list[int] = [0]
    open_tags: Counter[str] = Counter()
    inside: list[int] = []  # the innermost element of each block
    parts: list[tuple[str, bool]] = []
    in_link, at = False, 0
    page = page or ""

    def close() -> None:
        text = " ".join(html.unescape("".join(t for t, _ in parts)).split())
        if text:
            linked = sum(len(html.unescape(t).split()) for t, link in parts if link)
            blocks.append(Block(text, min(1.0, linked / len(text.split())), 0, 0))
            inside.append(open_elements[-1])
        parts.clear()

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append((page[at : m.start()], in_link))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "a":
            in_link = not m["end"]
        elif tag == "br":
            parts.append((" ", False))
        elif tag in _BLOCKS:
            close()
            in_link = False
            if tag in _SELF_ENDING:
                continue  # names of headings, paragraphs and items say nothing about them
            if not m["end"]:
                around = elements[open_elements[-1]].in_article
                furniture, article = _kind(tag, m["attributes"], around)
                if tag == "header" and not around:
                    furniture, article = 1, 0
                inside_one = around or bool(article) or tag in _ARTICLE_TAGS
                elements.append(Element(tag, furniture, article, open_elements[-1], inside_one))
                open_elements.append(len(elements) - 1)
                open_tags[tag] += 1
            elif open_tags[tag]:
                while True:
                    closed = elements[open_elements.pop()].tag
                    open_tags[closed] -= 1
                    if closed == tag:
                        break
    parts.append((page[at:], in_link))
    close()
    mark_blocks(blocks, elements, inside)
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row per block, in the order of FEATURES."""
    sizes = np.array([[len(b.text.split()), b.links] for b in blocks], dtype=float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), sizes, np.zeros((1, 2))])
    kinds = np.array([[b.furniture, b.article] for b in blocks], dtype=float).reshape(-1, 2)
    return np.hstack([sizes, around[:-2], around[2:], kinds])


def grow_tree(x: np.ndarray, y: np.ndarray) -> tuple | float:
    """Binary decision tree (feature, limit, tree up to the limit, tree above), split by Gini impurity down to pure leaves."""
    if y.min() == y.max():
        return float(y[0])
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, limit, low)
    if best is None:
        return float(y.mean())
    _, feature, limit, low = best
    return feature, float(limit), grow_tree(x[low], y[low]), grow_tree(x[~low], y[~low])


def train_tree(labelled: list[tuple] = LABELLED_BLOCKS) -> tuple | float:
    table = np.array(labelled, dtype=float)
    return grow_tree(table[:, :-1], table[:, -1])


def is_main(tree: tuple | float, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree >= 0.5


def main_text(page: str | None, tree: tuple | float) -> str:
    """The page's main blocks, one per line."""
    blocks = text_blocks(page)
    return "\n".join(b.text for b, row in zip(blocks, block_features(blocks)) if is_main(tree, row))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages(page_id, url, html)``.

    A null or empty page has the empty text.  Columns other than these three play no part.
    """
    tree = train_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, tree) for page in batch["html"].to_pylist()]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
