"""Extracting the main text of web pages by classifying their text blocks."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.labelled_pages import LABELLED_PAGES

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")
#: Elements that do not end a block of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold page furniture, and words in their class, id or role that say so.
_FURNITURE_TAGS = frozenset("nav header footer aside form button dialog menu".split())
_FURNITURE_WORDS = re.compile(
    r"(?i)ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|header"
    r"|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|reply|respond|share|sharing|sidebar"
    r"|signup|social|sponsor\w*|subscribe|toolbar|widget"
)
#: Words in names that say nothing about what an element holds, besides those of one or two letters.
_PLAIN_WORDS = frozenset(
    "area article bar block body bottom box button buttons container content entry form global group inner item items left link links"
    " list main outer page panel post posts primary right row secondary section site text title top wrap wrapper".split()
)
_BODY_TAGS = frozenset(("article", "main"))
#: Elements whose class tells of the page's layout ("with-sidebar"), not of their own content.
_LAYOUT_TAGS = frozenset(("html", "body", "main"))
#: An article's class tells of its layout too ("comments-open"), unless it says that the article is a comment.
_COMMENT = re.compile("(?i)comment|reply")
_HEADER = re.compile("(?i)header")
FEATURES = (
    "words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after", "in_furniture", "in_body", "furniture_name",
)


@dataclass
class Element:
    """An element that sets what the blocks in it are."""

    tag: str
    parent: Element | None = None
    #: Whether its tag makes it furniture, and how much its names say so.
    by_tag: bool = False
    by_name: float = 0.0
    names: str = ""
    #: Whether an article began before it.
    late: bool = False
    body: bool = False


@dataclass
class Block:
    """A run of text between block-level tags."""

    place: Element | None = None
    furniture: bool = False
    body: bool = False
    name: float = 0.0
    pieces: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)
    text: str = ""
    words: int = 0
    link_density: float = 0.0


def _furniture_share(names: str, furniture: re.Pattern = _FURNITURE_WORDS) -> float:
    """The largest share of furniture words in any one name: 1 for "share-buttons", a half for "share-price"."""
    shares = [0.0]
    for name in names.split():
        words = [w for w in re.split("[_-]+", name) if len(w) > 2 or furniture.fullmatch(w)]
        found = sum(bool(furniture.fullmatch(w)) for w in words)
        if found:
            shares.append(found / (found + sum(not furniture.fullmatch(w) and w.lower() not in _PLAIN_WORDS for w in words)))
    return max(shares)


def text_blocks(html: str | None) -> list[Block]:
    """The page's text blocks in order, with character references decoded and white space made single spaces."""
    html = html or ""
    blocks: list[Block] = []
    page = Element("")
    elements, stack = [page], [page]  # all that set what a block is, and the open ones
    spared: set[str] = set()
    late = False
    links = at = 0
    block = Block(page)

    def add(text: str) -> None:
        if text:
            block.pieces.append(text)
            if links:
                block.linked.append(text)

    for m in _MARKUP.finditer(html):
        add(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                add(" ")
            elif tag == "a":
                links = 0 if m[2] else 1
            continue
        blocks.append(block)
        if not m[2] and tag == "p" and stack[-1].tag == "p":  # a paragraph ends where the next one begins
            stack.pop()
        if m[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
        elif tag not in _EMPTY and not m[4].endswith("/"):
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[4])) if m[4] and tag not in _LAYOUT_TAGS else ""
            around = stack[-1]
            # The header of an article is its headline, not the page's header.
            headline = tag == "header" and around.body
            by_tag = tag in _FURNITURE_TAGS and not headline
            words = _COMMENT if tag == "article" else _FURNITURE_WORDS
            by_name = 0.0 if headline or not names else _furniture_share(_HEADER.sub("", names) if around.body else names, words)
            if tag in _BODY_TAGS or by_tag or by_name or tag in ("div", "section", "ul", "ol", "table"):
                stack.append(Element(tag, around, by_tag, by_name, names, late, around.body or tag in _BODY_TAGS))
                elements.append(stack[-1])
            if tag in _BODY_TAGS and not by_name:
                late |= _spare_wrappers(stack[:-1], tag, spared) and tag == "article"
        block = Block(stack[-1])
    add(html[at:])
    blocks.append(block)

    for e in elements[1:]:
        e.by_tag |= e.parent.by_tag
        e.by_name = max(e.by_name, e.parent.by_name)
    out = []
    for b in blocks:
        b.furniture, b.body, b.name = b.place.by_tag, b.place.body, b.place.by_name
        b.text = _SPACE.sub(" ", unescape("".join(b.pieces))).strip()
        if b.text:
            b.words = len(b.text.split(" "))
            b.link_density = len(_SPACE.sub(" ", unescape("".join(b.linked))).split()) / b.words
            out.append(b)
    return out


def _spare_wrappers(around: list[Element], tag: str, spared: set[str]) -> bool:
    """Let the open elements around a new article or main element not be furniture by their names; False if it is in furniture.

    Articles in a named element that comes after another article, or in one, are comments or teasers, and it stays
    furniture, unless an element with the same names was spared before.
    """
    for e in reversed(around):
        if e.by_tag:
            return False
        if e.by_name:
            if e.tag == "article" or (tag == "article" and e.late and e.names not in spared):
                return False
            e.by_name = 0.0
            spared.add(e.names)
    return True


def block_features(blocks: list[Block]) -> list[list[float]]:
    """FEATURES of each block; a page's first and last blocks have empty neighbours."""
    edge = Block()
    around = zip([edge, *blocks], blocks, [*blocks[1:], edge], strict=False)
    return [
        [float(x) for x in (b.words, b.link_density, p.words, p.link_density, n.words, n.link_density, b.furniture, b.body, b.name)] for p, b, n in around
    ]


Tree = tuple | bool


def train_tree(spark: SparkSession, pages: tuple[tuple[str, tuple[str, ...]], ...] = LABELLED_PAGES, depth: int = 8) -> Tree:
    """Fit a decision tree to the blocks of labelled pages: (html, texts of the blocks that are main text).

    Returns nested tuples (feature, threshold, tree up to it, tree above it), with True for main text.
    """
    rows = []
    for html, kept in pages:
        blocks = text_blocks(html)
        rows += [(f, float(b.text in kept)) for f, b in zip(block_features(blocks), blocks, strict=True)]
    table = spark.createDataFrame(rows, "features array<double>, label double").coalesce(1)
    learner = DecisionTreeClassifier(maxDepth=depth, minInstancesPerNode=5, seed=1)
    model = learner.fit(table.select(array_to_vector("features").alias("features"), "label"))

    def read(node) -> Tree:
        if node.numDescendants() == 0:
            return node.prediction() > 0.5
        return node.split().featureIndex(), node.split().threshold(), read(node.leftChild()), read(node.rightChild())

    return read(model._call_java("rootNode"))


def _is_main(tree: Tree, features: list[float]) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, low, high = tree
        tree = low if features[feature] <= threshold else high
    return tree


def main_text(html: str | None, tree: Tree) -> str:
    """The page's main text, one block a line; empty for a null or empty page and for one without main text."""
    blocks = text_blocks(html)
    return "\n".join(b.text for b, f in zip(blocks, block_features(blocks), strict=True) if _is_main(tree, f))


def extract_main_text(html: Column | str, tree: Tree) -> Column:
    """Column of the main text of pages, by a tree from `train_tree`."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, tree) for p in pages], dtype=object)

    return extracted(html)
