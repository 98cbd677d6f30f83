"""The main text of web pages, by a graphical model over the page's element tree.

Every element that can hold a block of text is a node that is article or not.  Its
tag, names, length and links speak for one or the other, and a potential ties it to
its parent.  Messages passed up the tree and down again (sum-product) give every
node's exact probability.  The weights are trained on labelled pages by following the
gradient of their likelihood, which needs the same messages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.batches import slices, utf8
from tripmart.llm.page_samples import MARK, labelled_pages

TRAINING_PAGES = 1200
#: Share of their parts that no tag or name gives away, so that names stay a hint.
UNNAMED = 0.2
EPOCHS = 12

#: Elements without an end tag, and elements whose content is not text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style noscript template textarea title iframe object svg canvas select option button head".split())
RAW = frozenset("script style textarea title iframe noscript".split())
#: Elements that can stand in a head; any other, or text, ends a head without an end tag.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: A start tag ends an open element of these names (up to the nearest container).
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("ul ol dl table tbody thead body html div article section main aside nav header footer form".split())

#: A quote opens a value only after "="; any other one is a character like the rest, and the tag ends at the next ">".
_TAG = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|$))|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)*+)>|<[!?][^>]*>""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[^\W\d_]+")
_HREF = re.compile(r"\bhref\s*=", re.I)


class Node:
    """A block element with the runs of text that are its own."""

    __slots__ = ("tag", "names", "parent", "main", "text", "linked", "share", "density", "under")

    def __init__(self, tag: str, attributes: str, parent: int) -> None:
        self.tag, self.parent = tag, parent
        self.names = [w for m in _NAMES.finditer(attributes) for w in _WORD.findall((m[1] or m[2] or m[3] or "").lower())] if attributes else []
        self.main = MARK in attributes
        self.text: list[tuple[int, str]] = []  # place in the page, characters
        self.linked = 0
        self.under = ""  # the parent's tag
        #: The subtree's share of the page's text outside links, and the share of links in the subtree.
        self.share = self.density = 0.0


def parse(page: str) -> list[Node]:
    """The block elements of a page, parents before children, with their texts."""
    nodes = [Node("html", "", -1)]
    # Open elements with the node that gets their text, and whether they link somewhere.
    stack: list[tuple[str, int, bool]] = [("html", 0, False)]
    links = silent = at = place = 0

    def add(text: str) -> None:
        if stack[-1][0] == "head" and text.strip():
            close(len(stack) - 1)
        if text and not silent:
            node = nodes[stack[-1][1]]
            node.text.append((place, text))
            if links:
                node.linked += len(text)

    def close(down_to: int) -> None:
        nonlocal links, silent
        for tag, _, is_link in stack[down_to:]:
            links -= is_link
            silent -= tag in SILENT
        del stack[down_to:]

    while found := _TAG.search(page, at):
        add(page[at : found.start()])
        at, place = found.end(), place + 1
        if not found[2]:
            continue
        tag = found[2].lower()
        if stack[-1][0] == "head" and not found[1] and tag not in IN_HEAD:
            close(len(stack) - 1)
        if found[1]:
            opened = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if opened:
                close(opened)
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                add(" ")
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag not in INLINE:
            # A new block ends an open paragraph, and list items and cells end each other.
            ended = CLOSED_BY.get(tag, ()) if tag in CLOSED_BY else ()
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == "p" or stack[i][0] in ended:
                    close(i)
                    if stack[i - 1][0] not in ended:
                        break
                elif stack[i][0] in CONTAINERS:
                    break
            nodes.append(Node(tag, found[3], stack[-1][1]))
            stack.append((tag, len(nodes) - 1, False))
        else:
            if tag == "a" and links:  # links don't nest
                close(next(i for i, x in enumerate(stack) if x[2]))
            stack.append((tag, stack[-1][1], tag == "a" and bool(_HREF.search(found[3]))))
        links += stack[-1][2]
        silent += tag in SILENT
    add(page[at:])
    weigh(nodes)
    return nodes


def weigh(nodes: list[Node]) -> None:
    """Give every element its subtree's share of the page's text and of links."""
    lengths = [sum(len(x) for _, x in n.text) for n in nodes]
    linked = [n.linked for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        lengths[nodes[i].parent] += lengths[i]
        linked[nodes[i].parent] += linked[i]
    plain = max(1, lengths[0] - linked[0])
    for node, length, links in zip(nodes, lengths, linked, strict=True):
        node.under = nodes[node.parent].tag if node.parent >= 0 else ""
        node.share, node.density = (length - links) / plain, links / max(1, length)


def features(node: Node) -> list[str]:
    length = sum(len(x) for _, x in node.text)
    named = [f"name {x}" for x in dict.fromkeys(node.names)]
    size = 0 if not length else 1 + min(4, length.bit_length() // 2)
    links = 0 if not length else 1 + int(3 * node.linked / length)
    share, density = int(6 * node.share**0.5), int(3 * node.density)
    return ["any", f"tag {node.tag}", f"size {size}", f"links {links}", f"share {share}", f"density {density}", f"{node.tag} in {node.under}", *named]


Weights = dict[str, float]


def marginals(nodes: list[Node], weights: Weights) -> tuple[list[float], list[tuple[float, float, float, float]]]:
    """Each node's probability of being article, and its joint one with its parent.

    Joint probabilities are ordered (parent, node): 00, 01, 10, 11; the root's are unused.
    Nodes must follow their parents.  Logarithms keep deep trees from underflowing.
    """
    same = [[weights.get(f"pair {a}{b}", 0.0) for b in (0, 1)] for a in (0, 1)]

    def total(a: float, b: float) -> float:
        high, low = (a, b) if a > b else (b, a)
        return high + log(1 + exp(low - high))

    own = [[0.0, sum(weights.get(x, 0.0) for x in features(n))] for n in nodes]
    sent = [(0.0, 0.0)] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):  # upward: what the subtree says to the parent
        low, high = own[i]
        sent[i] = (total(same[0][0] + low, same[0][1] + high), total(same[1][0] + low, same[1][1] + high))
        above = own[nodes[i].parent]
        above[0] += sent[i][0]
        above[1] += sent[i][1]
    belief = [(0.0, 0.0)] * len(nodes)
    belief[0] = (own[0][0], own[0][1])
    joint = [(0.0, 0.0, 0.0, 0.0)] * len(nodes)
    for i in range(1, len(nodes)):  # downward: what the rest of the page says
        above = belief[nodes[i].parent]
        rest = (above[0] - sent[i][0], above[1] - sent[i][1])
        low, high = own[i]
        cells = (rest[0] + same[0][0] + low, rest[0] + same[0][1] + high, rest[1] + same[1][0] + low, rest[1] + same[1][1] + high)
        top = max(cells)
        scale = top + log(sum(exp(x - top) for x in cells))
        joint[i] = tuple(exp(x - scale) for x in cells)
        belief[i] = (total(cells[0], cells[2]), total(cells[1], cells[3]))
    return [1 / (1 + exp(max(-700.0, min(700.0, a - b)))) for a, b in belief], joint


def train(pages: list[str], epochs: int = EPOCHS, rate: float = 0.3) -> Weights:
    """Weights that make the labels (elements with ``MARK``) of the pages likely."""
    trees = [parse(x) for x in pages]
    weights: Weights = defaultdict(float)
    squares: Weights = defaultdict(lambda: 1e-3)
    for _ in range(epochs):
        for nodes in trees:
            slope: Weights = defaultdict(float)
            chances, joint = marginals(nodes, weights)
            for i, node in enumerate(nodes):
                for x in features(node):
                    slope[x] += node.main - chances[i]
                if i:
                    for cell, chance in zip(("00", "01", "10", "11"), joint[i], strict=True):
                        slope[f"pair {cell}"] += (cell == f"{nodes[node.parent].main:d}{node.main:d}") - chance
            for x, g in slope.items():
                g -= 0.0005 * weights[x]
                squares[x] += g * g
                weights[x] += rate * g / squares[x] ** 0.5
    return dict(weights)


@lru_cache(maxsize=1)
def default_weights() -> Weights:
    return train(labelled_pages(TRAINING_PAGES, unnamed=UNNAMED))


def main_text(page: str, weights: Weights) -> str:
    """The article's blocks in page order, joined by one space; '' if there is none."""
    nodes = parse(page)
    runs = []
    for node, chance in zip(nodes, marginals(nodes, weights)[0], strict=True):
        if node.text and chance >= 0.5:
            runs += [(place, id(node), text) for place, text in node.text]
    runs.sort(key=lambda x: x[0])
    blocks: list[str] = []
    last = None
    for _, owner, text in runs:
        if owner == last:
            blocks[-1] += text
        else:
            blocks.append(text)
        last = owner
    return " ".join(word for block in blocks for word in unescape(block).split())


def with_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of every page and its ``n_chars``.

    A NULL page is an empty one and has the text ''.  Rows stay as they are, repeated
    ones and ones without a ``page_id`` included.
    """
    sent = pages.sparkSession.sparkContext.broadcast(weights or default_weights())
    kind = dict(pages.dtypes)["page_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [main_text(x.decode("utf-8", "replace"), sent.value) for x in utf8(batch, "html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars bigint")
