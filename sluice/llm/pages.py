"""Main text of web pages by a linear-chain conditional random field.

A page is read as a row of leaf blocks: runs of text between block-level tags.
Features of a block are the tags and telling names of its ancestors, its length,
its share of link text and its punctuation.  The field scores every block as
article or other matter, with a weight for each change between the two, and
Viterbi decoding picks the best labelling of the whole page.

Pages whose markup names its parts label themselves: blocks under ``article``
or ``main`` are article text unless an element in between says otherwise.  The
field learns from a sample of these, each with and without what its markup tells, and
is applied to all pages.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator
from html import unescape

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is never text of the page.
HIDDEN = {"script", "style", "title", "noscript", "template", "svg", "textarea", "select", "iframe",
          "object", "canvas", "math"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
# An open element that the start of another one ends.
ENDED_BY = {"p": {"p", "div", "ul", "ol", "table", "section", "article", "aside", "footer", "header",
                  "nav", "form", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "main"},
            "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
ARTICLE_TAGS = {"article", "main"}
OTHER_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "button", "dialog", "fieldset"}
# Words in class, id and role names that tell what an element holds.
OTHER_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "complementary", "contentinfo", "cookie", "cookies", "disqus", "footer",
               "form", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
               "newsletter", "notice", "pagination", "popup", "promo", "recommended", "related",
               "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
               "subscribe", "toolbar", "widget"}
ARTICLE_NAMES = {"article", "body", "content", "entry", "main", "post", "story", "text"}
# What a page may tell of its parts; pages without it are learned from too.
TELLING = re.compile(r"in:|name:|declared|tag:(?:" + "|".join(sorted(ARTICLE_TAGS | OTHER_TAGS)) + r")\Z")
# Elements that hold the rest of the page when they are not closed.
RAW = {"script", "style", "textarea", "title"}
START = {"in:article": 2.0, "in:other": -4.0, "prose": 1.0, "links": -1.0}  # weights before training


def read_blocks(html: str) -> list[tuple[str, frozenset, float]]:
    """Leaf blocks in page order: text, ancestor features, share of link text."""
    blocks, parts, linked = [], [], 0
    stack: list[tuple[str, frozenset]] = [("", frozenset())]
    places: dict[str, list[int]] = {}  # of the open elements of each name
    solid = [0]                        # places of those that are not inline
    unclosed: set[str] = set()         # hidden elements that no later tag closes
    at = 0

    def finish() -> None:
        nonlocal parts, linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, stack[-1][1], min(linked / len(text), 1.0)))
        parts, linked = [], 0

    def add(piece: str) -> None:
        nonlocal linked
        parts.append(piece)
        if any(tag == "a" for tag, _ in stack[-4:]):
            linked += len(piece)

    def close(depth: int) -> None:
        while len(stack) > depth:
            places[stack.pop()[0]].pop()
        while solid[-1] >= depth:
            solid.pop()

    while match := TOKEN.search(html, at):
        add(html[at:match.start()])
        at = match.end()
        if match[2] is None:
            continue
        tag, closing = match[2].lower(), bool(match[1])
        if tag in HIDDEN:
            if not closing and not match[3].endswith("/") and tag not in unclosed:
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                if end:
                    at = end.end()
                elif tag in RAW:
                    at = len(html)
                else:
                    unclosed.add(tag)
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            finish()
        if closing:
            # An inline element does not reach out of the block around its end.
            if places.get(tag) and (tag not in INLINE or places[tag][-1] > solid[-1]):
                close(places[tag][-1])
        elif tag not in VOID:
            if tag not in INLINE and tag in ENDED_BY.get(stack[solid[-1]][0], ()):
                close(solid[-1])
            if tag not in INLINE:
                solid.append(len(stack))
            places.setdefault(tag, []).append(len(stack))
            stack.append((tag, _features(stack[-1][1], tag, match[3])))
    add(html[at:])
    finish()
    return blocks


def _features(parent: frozenset, tag: str, attributes: str) -> frozenset:
    if tag in INLINE:
        return parent
    own = {f"tag:{tag}"} if tag.isalnum() and len(tag) < 12 else set()
    values = [v.lower() for found in NAMED.findall(attributes) for v in found] if attributes else []
    # Of an article's names only whole ones count: "comment", but not "share-enabled".
    names = {word for value in values for word in (
        value.split() if tag in ARTICLE_TAGS else re.findall("[a-z]+", value))}
    if tag in OTHER_TAGS or names & OTHER_NAMES and tag != "main":
        parent = parent - {"in:article"}
        own |= {"in:other", *(f"name:{n}" for n in names & OTHER_NAMES)}
    elif tag in ARTICLE_TAGS or names & ARTICLE_NAMES:
        own |= {"in:article", *(f"name:{n}" for n in names & ARTICLE_NAMES)}
    if tag in ARTICLE_TAGS:
        own.add("declared")
    return parent | own


def block_features(block: tuple[str, frozenset, float]) -> list[str]:
    text, around, linked = block
    words = text.lower().split() if len(text) < 100 else []
    return [*around, f"length:{min(int(math.log2(len(text))), 10)}", f"linked:{round(linked * 4)}",
            *{f"word:{word.strip('.,:;!?')}" for word in words},
            *(["links"] if linked > 0.5 else []),
            *(["prose"] if text[-1] in ".!?:\"'»”…" and " " in text else [])]


def untold(blocks: list) -> list:
    """The blocks of a page as if its markup did not tell what its parts are."""
    return [(text, frozenset(f for f in around if not TELLING.match(f)), linked)
            for text, around, linked in blocks]


def own_labels(blocks: list) -> list[int] | None:
    """Labels from the page's own markup; None if it declares no article."""
    if not any("declared" in around for _, around, _ in blocks):
        return None
    return [int("declared" in around and "in:other" not in around) for _, around, _ in blocks]


class BlockField:
    """Weights of features for "article", and of label changes."""

    def __init__(self):
        self.weights, self.turns = dict(START), [[0.5, -0.5], [-0.5, 0.5]]

    def scores(self, blocks: list) -> list[float]:
        return [sum(self.weights.get(f, 0.0) for f in block_features(b)) for b in blocks]

    def decode(self, blocks: list) -> list[int]:
        """The labels of the best-scoring row (Viterbi)."""
        best, back = [0.0, 0.0], []
        for at, score in enumerate(self.scores(blocks)):
            ways = [[best[a] + (self.turns[a][b] if at else 0.0) for a in (0, 1)] for b in (0, 1)]
            back.append([int(way[1] > way[0]) for way in ways])
            best = [max(ways[0]), max(ways[1]) + score]
        labels, label = [], int(best[1] > best[0])
        for choice in reversed(back):
            labels.append(label)
            label = choice[label]
        return labels[::-1]

    def learn(self, pages: list[tuple[list, list[int]]], epochs: int = 8, rate: float = 0.2) -> None:
        """Raise the likelihood of the labels by stochastic gradient steps."""
        for epoch in range(epochs):
            step = rate / (1 + epoch)
            for blocks, labels in pages:
                single, double = self._expected(self.scores(blocks))
                for at, (block, label) in enumerate(zip(blocks, labels)):
                    for feature in block_features(block):
                        self.weights[feature] = self.weights.get(feature, 0.0) + step * (
                            label - single[at])
                    if at:
                        for a in (0, 1):
                            for b in (0, 1):
                                seen = float((labels[at - 1], label) == (a, b))
                                self.turns[a][b] += step * (seen - double[at - 1][a][b])

    def _expected(self, scores: list[float]) -> tuple[list[float], list[list[list[float]]]]:
        """Probability of "article" per block and of each label pair, by the
        forward-backward sums, scaled at every block."""
        gain = [[math.exp(x) for x in row] for row in self.turns]
        local = [(1.0, math.exp(max(-30.0, min(30.0, s)))) for s in scores]
        ahead, behind = [], [(1.0, 1.0)]
        for at, own in enumerate(local):
            into = (1.0, 1.0) if not at else tuple(
                ahead[-1][0] * gain[0][b] + ahead[-1][1] * gain[1][b] for b in (0, 1))
            total = into[0] * own[0] + into[1] * own[1]
            ahead.append((into[0] * own[0] / total, into[1] * own[1] / total))
        for own in reversed(local[1:]):
            out = [sum(gain[a][b] * own[b] * behind[-1][b] for b in (0, 1)) for a in (0, 1)]
            behind.append((out[0] / sum(out), out[1] / sum(out)))
        behind.reverse()
        single = [f[1] * b[1] / (f[0] * b[0] + f[1] * b[1]) for f, b in zip(ahead, behind)]
        double = []
        for at in range(1, len(local)):
            pair = [[ahead[at - 1][a] * gain[a][b] * local[at][b] * behind[at][b] for b in (0, 1)]
                    for a in (0, 1)]
            total = sum(map(sum, pair))
            double.append([[x / total for x in row] for row in pair])
        return single, double


def train_field(pages: DataFrame, max_pages: int = 400, max_chars: int = 200_000) -> BlockField:
    """Learn from at most ``max_pages`` pages that declare their article, taken
    in the order of a hash; pages over ``max_chars`` are not used for this."""
    sample = (pages.select(F.col("html").cast("string").alias("html"))
              .where(F.length("html") <= max_chars).where("lower(html) rlike '<(article|main)[ >]'")
              .select(F.xxhash64("html").alias("order"), "html").orderBy("order", "html").limit(max_pages))
    labelled = []
    for row in sample.toLocalIterator():
        blocks = read_blocks(row["html"])
        labels = own_labels(blocks)
        if labels:
            labelled += [(blocks, labels), (untold(blocks), labels)]
    field = BlockField()
    field.learn(labelled)
    return field


def extract_text(pages: DataFrame, field: BlockField) -> DataFrame:
    """Main text of every page (page_id, url, html; more columns are ignored).

    Returns page_id, url and text: the article's blocks in page order, one a
    line, character references decoded and white space turned into single
    spaces.  A null or empty page, or one without an article, has empty text.
    """
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts = []
            for html in batch.column(2):
                blocks = read_blocks(html.as_py() or "")
                texts.append("\n".join(b[0] for b, label in zip(blocks, field.decode(blocks)) if label))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string")
