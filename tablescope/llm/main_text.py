"""The main text of web pages, as a maximum-scoring stretch of the page.

A page is read as a sequence of words and tags.  Words add to the score and tags take
from it, by weights learned from pages that mark their own article: how often a word
in such an element, or such a tag, lies inside the article.  One linear scan finds the
contiguous stretch with the highest sum.  Menus, forms, adverts, comments and the like
never give text, also when they stand inside that stretch.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages to learn from at most, chosen by a hash of their id.
SAMPLE = 2_000
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
SPACING = {"br", "td", "th"}
#: Elements that hold no article text.
BESIDE = {"aside", "button", "datalist", "dialog", "embed", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "select", "svg", "template", "textarea"}
#: A class, id or role that says the same: such a word alone, behind other words, or with a word for a part of a page
#: behind it.  So "site-footer" and "share-buttons" count, but not "has-sidebar" or "share-price".
BESIDE_NAMES = re.compile(
    r"(?<!\S)(?!(?:has|with|no|without)[_-])(?:[^\s_-]+[_-]+)*?"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|comments?|disqus|replies|related|share|social|login|search|complementary|contentinfo)"
    r"(?:[_-]+(?:\d+|area|bar|block|body|box|buttons?|container|content|form|inner|items?|links?|list|panel|posts?|section|slot|stories|text|unit|widget|wrap|wrapper))*(?!\S)",
    re.IGNORECASE,
)
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Piece(NamedTuple):
    """A block of text, or a tag (text is None)."""

    key: str
    text: str | None
    in_article: bool


def read_page(page: str) -> list[Piece]:
    """Blocks and tags of a page in order; elements beside the article give tags alone.

    An element whose names put it beside the article still counts if it holds the article.
    """
    pieces: list[Piece] = []
    doubts_of: list[tuple[int, ...]] = []  # for each piece, the elements around it that are beside by name
    holds_article: list[bool] = []  # for each such element
    open_elements: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]  # name, key, beside the article, doubts
    text: list[str] = []

    def end_block() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            key = next(x[1] for x in reversed(open_elements) if x[0] not in INLINE)
            pieces.append(Piece(key, block, in_article()))
            doubts_of.append(open_elements[-1][3])

    def in_article() -> bool:
        return any(x[0] in ("article", "main") for x in open_elements)

    def close(name: str) -> None:
        for k in range(len(open_elements) - 1, 0, -1):
            if open_elements[k][0] == name:
                del open_elements[k:]
                return

    at = 0
    for token in _TOKEN.finditer(page):
        if not open_elements[-1][2]:
            text.append(page[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        name = token[3].lower()
        if name in SPACING:
            text.append(" ")
        elif name not in INLINE:
            end_block()
        if token[2]:
            close(name)
            continue
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(token[4])) if "=" in token[4] else ""
        if name not in INLINE:  # a new block ends an open paragraph, and a new item the one before
            for k in range(len(open_elements) - 1, 0, -1):
                if open_elements[k][0] == "p" or open_elements[k][0] == name == "li":
                    del open_elements[k:]
                    break
                if open_elements[k][0] not in INLINE:
                    break
        key = f"{name}.{names.split()[0].lower()}" if names.split() else name
        pieces.append(Piece(key, None, in_article()))
        doubts_of.append(())
        if name not in VOID:
            beside = open_elements[-1][2] or name in BESIDE or name == "header" and not in_article()
            doubts = open_elements[-1][3]
            if name in ("article", "main"):
                for i in doubts:
                    holds_article[i] = True
            elif names and name not in ("html", "body") and BESIDE_NAMES.search(names):
                beside = beside or name in INLINE
                doubts = *doubts, len(holds_article)
                holds_article.append(False)
            open_elements.append((name, key, beside, doubts))
    if not open_elements[-1][2]:
        text.append(page[at:])
    end_block()
    return [x for x, doubts in zip(pieces, doubts_of, strict=True) if x.text is None or all(holds_article[i] for i in doubts)]


def learn_weights(pages: DataFrame, sample: int = SAMPLE) -> dict[str, float]:
    """Log odds of lying in the article for words ("word p") and tags ("tag li"), from pages that mark it."""
    marked = pages.select("page_id", "html").where(F.col("html").rlike(r"(?i)<(article|main)[\s>]")).orderBy(F.xxhash64("page_id"), "html").limit(sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch["html"].to_pylist():
                for piece in read_page(page):
                    kind = "tag " if piece.text is None else "word "
                    seen[kind + piece.key, piece.in_article] += 1 if piece.text is None else len(piece.text.split())
        keys = list(seen)
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in keys], pa.string()), pa.array([i for _, i in keys], pa.bool_()), pa.array([seen[k] for k in keys], pa.int64())], ["key", "inside", "n"])

    counts = marked.mapInArrow(count, "key string, inside boolean, n long").groupBy("key").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)), F.sum("n"))
    return {key: math.log((inside + 0.5) / (n - inside + 0.5)) for key, inside, n in counts.collect()}


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum over 0, the first and longest of equals."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > 0 and total >= best and (total > best or start == found[0]):
            best, found = total, (start, i + 1)
    return found


def extract(page: str | None, weights: dict[str, float]) -> str:
    """The main text of a page: its blocks, joined by an empty line."""
    pieces = read_page(page or "")
    scores = []
    for piece in pieces:
        if piece.text is None:
            scores.append(min(-0.1, weights.get("tag " + piece.key, -0.1)))
        else:
            scores.append(len(piece.text.split()) * max(0.5, min(4.0, weights.get("word " + piece.key, 1.0))))
    start, end = best_stretch(scores)
    return "\n\n".join(piece.text for piece in pieces[start:end] if piece.text)


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """page_id, url and text of every row of pages, which has page_id, url and html.

    Other columns are ignored.  A null or empty page, or one without words outside
    menus and the like, gives an empty text; repeated rows give repeated rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(x, weights) for x in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(run, f"{kinds}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_main_text(pages, learn_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))
