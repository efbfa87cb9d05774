"""The main text of web pages, from flat text blocks and a decision tree.

A page is read once into a flat list of text blocks: the text between two tags
that start a new line. Each block knows how many words it has, which share of
them is linked, the same of the blocks before and after it, whether it is a
heading, and whether an element around it says that it is the article or not. A
decision tree learns from ``EXAMPLES``, a small table of labelled blocks, which
blocks are main text; its rules then filter the blocks of every page.

Menus, headers, footers, sidebars, notices, adverts, forms and reader comments
are known by their elements or by the names in ``class``, ``id`` and ``role``;
where a page names nothing, words and links decide. Scripts, styles and other
hidden elements never become blocks.

Defined results: a null or empty page has an empty text, and so has a page
without main text. Character references are decoded as browsers do, also without
their semicolon. Every run of white space, no-break spaces included, becomes one
space. Tags that are never closed, comments that never end and text after the
last tag do no harm. Repeated rows are separate pages.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ATTRIBUTES = r"""((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)"""
_MARKUP = re.compile(  # what is not closed goes on to the end of the page
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|iframe|noscript|template)(?=[\s/>])" + _ATTRIBUTES +
    r"(?:>.*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)" + _ATTRIBUTES + r"(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Elements that do not start a new line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split())
# Elements that have no end tag.
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE_ELEMENTS = frozenset("article main".split())
OTHER_ELEMENTS = frozenset("aside button dialog footer header menu nav select svg".split())
# First or last words of class names and ids, for the article and for everything around it.
ARTICLE_NAMES = frozenset("article content entry main post story".split())
OTHER_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "copyright disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo promotion recommended related replies reply search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
_LAYOUT_WORDS = frozenset("has no with without".split())

# A form is set apart from other elements because some pages put everything into one.
ARTICLE, UNMARKED, OTHER, FORM = 1, 0, -1, -2
FEATURES = ["place", "heading", "words", "links", "words_before", "links_before", "words_after", "links_after"]
BLOCKS = "array<struct<text string, " + ", ".join(f"{name} double" for name in FEATURES) + ">>"

# Blocks of typical pages, labelled by hand. A line is a page; a block is its place (a: in the article, o: in
# another marked element, u: unmarked), h for a heading, its words, "/" and its linked words, and + for main text.
EXAMPLES = """
o1/1 o1/1 o2/2 o1/1 o11/0 ah8/0+ a74/0+ a1/0+ a52/0+ a2/0+ a130/0+ o9/0
o2/2 o1/1 o35/0 ah5/0+ a3/0+ a2/0+ a1/0+ a6/0+ a41/1+ o40/2 o60/0 o12/3
o12/0 ah11/0+ a210/4+ a9/9+ a95/0+ ah3/0+ a33/0+ a1/1 a1/1 a1/1 a2/2 o25/0
o4/4 o3/3 oh2/0 o70/0 ah6/0+ a18/6+ a64/20+ a1/0+ a7/0+ a6/6 a8/8 a7/7 oh2/0 o45/0 o3/0 o80/1
o7/1 ah5/0+ a60/0+ a21/21+ a30/0+ a22/22+ a19/0+ o5/0
ah7/0+ a1/0+
a1/0+
ah4/0+ a12/0+ a5/0+ a4/0+ o7/0
u1/1 u1/1 u1/1 u2/2 u5/4 uh9/0+ u85/0+ u60/2+ u4/0+ u71/0+ u12/0+ u48/0+ u3/3 u4/4 u6/1
u2/2 u1/1 u3/3 u1/1 uh6/0+ u44/0+ uh3/0+ u90/3+ u38/0+ u2/0+ u66/0+ u6/6 u7/7 u5/5 u8/2 u4/1
u3/0 u1/1 u1/1 u1/1 uh10/0+ u150/5+ u35/0+ u28/1+ u1/1 u1/1 u9/0
u6/5 u4/4 u2/2 uh2/0 u8/8 u9/9 u7/7 uh2/0 u6/6 u7/7 u3/0 u5/3
uh5/0+ u40/0+ u55/0+
u120/0+
"""


def _named_place(names: list[str]) -> int | None:
    """Where the words of an element's names put it, if they do."""
    found = None
    for name in " ".join(names).split():
        parts = [part.lower() for part in _NAME_PARTS.findall(name)]
        if parts and not _LAYOUT_WORDS.intersection(parts):
            if parts[0] in OTHER_NAMES or parts[-1] in OTHER_NAMES:
                return OTHER
            if parts[0] in ARTICLE_NAMES or parts[-1] in ARTICLE_NAMES:
                found = ARTICLE
    return found


def _place(tag: str, attributes: str, around: int) -> int:
    """Where the text of an element belongs, given the place of what is around it."""
    named = None
    if "=" in attributes and tag != "body":
        named = _named_place(["".join(match) for match in _NAMES.findall(attributes)])
    if tag in ARTICLE_ELEMENTS and named != OTHER and around != OTHER:
        return ARTICLE
    if around in (OTHER, FORM) or tag == "form":
        return OTHER if around == OTHER else FORM
    if around == ARTICLE and (tag == "header" or tag in HEADINGS):
        return ARTICLE
    if tag in OTHER_ELEMENTS:
        return OTHER
    return around if named is None else named


def page_blocks(page: str) -> list[tuple[str, int, bool, int, int]]:
    """Text, place, whether it is a heading, words and linked words of each block of a page."""
    blocks, pieces, linked = [], [], 0
    open_elements = [("", UNMARKED)]
    in_link, heading, at = False, False, 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text.split()) if in_link else 0

    def finish() -> None:
        nonlocal linked
        words = "".join(pieces).split()
        if words:
            place = max(open_elements[-1][1], OTHER)
            blocks.append((" ".join(words), place, heading, len(words), min(linked, len(words))))
        pieces.clear()
        linked = 0

    for match in _MARKUP.finditer(page):
        add(page[at:match.start()])
        at = match.end()
        tag = (match[4] or "").lower()
        closing = bool(match[3])
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            pieces.append(" ")
        if not tag or tag in INLINE:
            continue
        finish()
        if tag in HEADINGS:
            heading = not closing
        if closing:
            opened = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == tag), None)
            if opened is not None:
                del open_elements[opened:]
        elif tag not in EMPTY:
            around = open_elements[-1][1]
            place = _place(tag, match[5], around)
            if tag != "p" or place != around:  # paragraphs often lack their end tag
                open_elements.append((tag, place))
    add(page[at:])
    finish()
    return blocks


def with_neighbours(pages: list[list[tuple]]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Bounds of the pages in all their blocks, and the features of each block."""
    bounds = np.cumsum([0, *map(len, pages)])
    place, heading, words, linked = np.array(
        [block[1:] for blocks in pages for block in blocks], np.float64).reshape(-1, 4).T
    links = linked / np.maximum(words, 1)
    first, last = np.zeros(len(words) + 1, bool), np.zeros(len(words) + 1, bool)
    first[bounds[:-1]], last[bounds[1:] - 1] = True, True
    features = {"place": place, "heading": heading, "words": words, "links": links}
    for name, values in (("words", words), ("links", links)):
        features[f"{name}_before"] = np.where(first[:-1], 0, np.roll(values, 1))
        features[f"{name}_after"] = np.where(last[:-1], 0, np.roll(values, -1))
    return bounds, features


def _blocks_column(pages: pa.Array) -> pa.Array:
    read = [page_blocks(page or "") for page in pages.to_pylist()]
    bounds, features = with_neighbours(read)
    texts = pa.array([block[0] for blocks in read for block in blocks], pa.string())
    rows = pa.StructArray.from_arrays([texts, *(pa.array(features[name]) for name in FEATURES)], ["text", *FEATURES])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)


def text_blocks(pages: Column) -> Column:
    """All text blocks of each page with their features."""
    return F.arrow_udf(_blocks_column, BLOCKS)(pages)


def labelled_blocks(spark: SparkSession, examples: str = EXAMPLES) -> DataFrame:
    """The features of the labelled blocks, and ``label``: whether a block is main text."""
    block = re.compile(r"([aou])(h?)(\d+)/(\d+)(\+?)")
    place = {"a": ARTICLE, "u": UNMARKED, "o": OTHER}
    pages = [block.findall(line) for line in examples.strip().splitlines()]
    _, features = with_neighbours([[("", place[p], bool(h), int(words), int(linked)) for p, h, words, linked, _ in page]
                                   for page in pages])
    labels = [float(bool(main)) for page in pages for *_, main in page]
    rows = np.column_stack([*(features[name] for name in FEATURES), labels]).tolist()
    return spark.createDataFrame(rows, ", ".join(f"{name} double" for name in [*FEATURES, "label"]))


def _rule(node, block: Column) -> Column:
    """A node of the tree as a condition on a block."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(node.prediction() == 1)
    split = node.split()
    left = block[FEATURES[split.featureIndex()]] <= split.threshold()
    return F.when(left, _rule(node.leftChild(), block)).otherwise(_rule(node.rightChild(), block))


def learn_main_text(labelled: DataFrame):
    """Learns from labelled blocks; returns a condition on a block that tells main text."""
    learner = DecisionTreeClassifier(maxDepth=8, maxBins=128, seed=1)
    model = learner.fit(labelled.select(array_to_vector(F.array(*FEATURES)).alias("features"), "label"))
    root = model._call_java("rootNode")
    return lambda block: _rule(root, block)


def main_text(pages: Column, is_main) -> Column:
    """The main text of each page, its blocks parted by an empty line."""
    return F.array_join(F.transform(F.filter(text_blocks(pages), is_main), lambda block: block["text"]), "\n\n")


def extract_pages(pages: DataFrame, examples: str = EXAMPLES) -> DataFrame:
    """``page_id``, ``url`` and the main text of every page."""
    is_main = learn_main_text(labelled_blocks(pages.sparkSession, examples))
    return pages.select("page_id", "url", main_text(F.col("html"), is_main).alias("text"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What every web page has to say, without the page around it."""
    return (extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))
            .withColumn("n_chars", F.length("text").cast("long")))
