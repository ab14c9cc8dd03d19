"""Main text of web pages by minimum-cut labelling of their blocks.

A page is read into blocks of text, one for each innermost block element.  A linear classifier
over a block's surroundings (the elements, classes and ids around it, how much of the page they
hold, its links and length) gives the cost of calling it content and of calling it boilerplate.
These costs are the capacities from the source and to the sink; neighbours in reading order and
blocks under one parent are tied by smoothness edges.  The minimum cut, found by augmenting paths,
is the cheapest labelling of the whole page.

Scripts, styles, form controls and other text that a browser doesn't show as such never make
blocks.  White space inside a block, line breaks included, becomes one space.  A null or empty
page, or one without text, gives an empty text.  Unclosed and stray tags are closed as browsers
do, for the elements that matter here.  Rows that repeat give repeated results.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text isn't part of a page's reading text.
HIDDEN = set("""script style noscript template head title svg annotation annotation-xml iframe object canvas select textarea
button datalist audio video""".split())
# What may stand in a page's head; anything else ends it, as its closing tag may be left out.
IN_HEAD = set("base basefont bgsound link meta title noscript noframes style script template head".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin and end a block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
tbody tfoot thead tr ul""".split())
# An opening tag that closes an open element of these kinds, unless a container lies between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "tbody": {"thead", "tbody", "tr"}, "tfoot": {"tbody", "tr"}}
CONTAINERS = {"ul", "ol", "menu", "dl", "table"}

#: Classifier weights: positive for content, negative for boilerplate.
ELEMENT_WEIGHTS = {"article": 4.0, "main": 3.0, "nav": -8.0, "footer": -8.0, "aside": -8.0, "header": -6.0, "form": -8.0,
                   "menu": -8.0, "dialog": -8.0, "search": -8.0, "fieldset": -8.0, "address": -2.0}
CONTENT_NAMES = re.compile(r"^(article|content|post|entry|story|main|text|body)$")
BOILERPLATE_NAMES = re.compile(
    r"^(ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|disqus|replies|reply|respond|cookies?|consent|gdpr|notice|alert|popup|"
    r"modal|overlay|newsletter|subscribe|signup|login|menu|nav\w*|breadcrumbs?|sidebar|side|widget\w*|footer|header|masthead|"
    r"topbar|related|recommended|share|sharing|social|toolbar|pagination|pager|tags|copyright|legal|skip|search|form)$")
# Such names hold for whole pages and articles too; others there describe the layout or the topic.
APART_NAMES = re.compile(r"^(ads?|advert\w*|sponsor\w*|promo\w*|comments?|repl(y|ies)|related|recommended)$")
# Words that tell which parts a page has, such as no-sidebar, say nothing about the element that bears them.
LAYOUT_WORDS = re.compile(r"(?<![^\s_-])(no|has|have|with|without|hide|show)[_-]\S*")
# Such as sidebar-right: a sidebar, or a wrapper around all columns.  An article inside tells that it is a wrapper.
_PART, _PLACE = r"(sidebar|header|footer|menu|nav\w*|topbar|toolbar)", r"(left|right|top|fixed|sticky|static|open|closed|collapsed|expanded)"
WRAPPER_WORDS = re.compile(rf"(?<!\S)({_PART}[_-]+{_PLACE}|{_PLACE}[_-]+{_PART})(?!\S)")
# Ids are often made from the words of a heading, such as side-effects.  One that names a part of the page consists
# of that part's words and of words like these.
PLAIN_ID_WORDS = re.compile(
    r"^(\d*|\w|box|wrap(per)?|container|section|block|list|area|bar|panel|inner|outer|site|page|global|top|bottom|left|right|"
    r"primary|secondary|posts?|links?|icons?|buttons?|slot|col(umn)?|row|region|module|group|items?|policy|message)$")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
NAME_WEIGHTS = 2.0, -8.0
#: A form with more than this share of a page's text is a wrapper around the page.
WRAPPING_SHARE = 0.5
BIAS, LINK_WEIGHT, LENGTH_WEIGHT = 1.5, -5.0, 0.3
#: Costs of different labels for neighbours in reading order, and for blocks next to each other under one parent.
NEIGHBOUR_COST, SIBLING_COST = 0.3, 0.8


@dataclass
class Element:
    parent: int
    tag: str = ""
    names: str = ""  # classes, id and role, in lower case
    inside: bool = False  # an article
    hides: bool = False
    length: int = 0  # of the text in it


@dataclass
class Block:
    parent: int
    element: int
    weight: float = 0.0
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def part_names(tag: str, attributes: dict[str, str]) -> str:
    """An element's classes, role and id, without an id that names a topic rather than a part of the page."""
    own = attributes.get("id", "").lower()
    words = [w for w in re.split(r"[\s_-]+", own) if w]
    parts = [w for w in words if BOILERPLATE_NAMES.match(w)]
    if parts and not any(map(APART_NAMES.match, parts)) and (
            tag in HEADINGS or not all(BOILERPLATE_NAMES.match(w) or PLAIN_ID_WORDS.match(w) for w in words)):
        own = ""
    return LAYOUT_WORDS.sub(" ", f"{attributes.get('class', '')} {own} {attributes.get('role', '')}".lower())


class PageReader(HTMLParser):
    """Collects a page's elements and its blocks of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element(0)]
        self.open = [0]
        self.places: dict[str, list[int]] = defaultdict(list)  # of the open elements of each kind; "" for all blocks but p
        self.blocks: list[Block] = []
        self.hidden = 0
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.elements[self.open[-1]].tag == "head" and tag not in IN_HEAD:
            self.close_any({"head"})
        if tag in VOID:
            if tag == "hr":
                self.fresh = True
            elif tag == "br" or tag == "img":
                self.add(" ")
            return
        if tag in BLOCKS:
            self.close_any({"p"}, {""})
            self.fresh = True
        if tag in CLOSES:
            self.close_any(CLOSES[tag], CONTAINERS)
        if tag in ("td", "th"):
            self.add(" ")
        found = {k: v or "" for k, v in attrs}
        hides = tag in HIDDEN or "hidden" in found or bool(re.search(r"display\s*:\s*none", found.get("style", "")))
        inside = bool(self.places["article"] or self.places["main"])
        for kind in self.kinds(tag):
            self.places[kind].append(len(self.open))
        self.open.append(len(self.elements))
        self.elements.append(Element(self.open[-2], tag, part_names(tag, found) if found else "", inside, hides))
        self.hidden += hides

    @staticmethod
    def kinds(tag: str) -> tuple[str, ...]:
        return (tag, "") if tag in BLOCKS and tag != "p" else (tag,)

    def nearest(self, kinds: set[str]) -> int:
        """Place of the innermost open element of some kinds, 0 if there is none."""
        return max((self.places[k][-1] for k in kinds if self.places[k]), default=0)

    def close_any(self, tags: set[str], stop: set[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags`` and all in it, unless one of ``stop`` is in it."""
        place = self.nearest(tags)
        if not place or place < self.nearest(stop):
            return
        while len(self.open) > place:
            element = self.elements[self.open.pop()]
            for kind in self.kinds(element.tag):
                self.places[kind].pop()
            self.hidden -= element.hides
            self.fresh |= element.tag in BLOCKS

    def handle_endtag(self, tag: str) -> None:
        inline = tag not in BLOCKS and tag not in HIDDEN
        self.close_any({tag}, {"", "p"} if inline else frozenset())

    def handle_data(self, data: str) -> None:
        if self.elements[self.open[-1]].tag == "head" and data.strip():
            self.close_any({"head"})
        self.add(data)

    def add(self, data: str) -> None:
        if self.hidden:
            return
        length = len(data.strip())
        if self.fresh:
            if not length:
                return
            place = self.nearest({"", "p"})
            self.blocks.append(Block(self.open[max(0, place - 1)], self.open[-1]))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        self.elements[self.open[-1]].length += length
        if self.places["a"]:
            self.blocks[-1].linked += length


def within(outer: float, own: float) -> float:
    """Boilerplate inside an article is boilerplate all the same: what speaks for the article doesn't count."""
    return min(outer, 0.0) + own if own < 0 else outer + own


def name_weight(e: Element, names: str, weight: float) -> float:
    """What an element's names add to ``weight``."""
    words = re.split(r"[\s_-]+", names)
    boilerplate = APART_NAMES if e.tag in ("article", "main") or e.inside and "header" in words else BOILERPLATE_NAMES
    if e.tag not in ("html", "body") and any(map(boilerplate.match, words)):
        return within(weight, NAME_WEIGHTS[1]) - weight
    return NAME_WEIGHTS[0] if any(map(CONTENT_NAMES.match, words)) else 0.0


def element_weights(elements: list[Element]) -> list[float]:
    """Weight of each element and all around it, given how much of the page's text it holds."""
    for e in reversed(elements[1:]):
        elements[e.parent].length += e.length
    weights = [0.0]
    for_articles = [0.0]  # the weight that an article in the element starts from
    for e in elements[1:]:
        weight, start = weights[e.parent], for_articles[e.parent]
        if e.tag in ("article", "main"):
            weight = start
        around_all = e.tag == "form" and e.length > WRAPPING_SHARE * elements[0].length
        if not around_all and not (e.tag == "header" and e.inside):  # an article's own header holds its title
            own = ELEMENT_WEIGHTS.get(e.tag, 0.0)
            weight, start = within(weight, own), within(start, own)
        if not around_all and e.names:
            weight += name_weight(e, e.names, weight)
            start += name_weight(e, WRAPPER_WORDS.sub(" ", e.names), start)
        weights.append(weight)
        for_articles.append(start)
    return weights


def read_blocks(html: str) -> list[Block]:
    reader = PageReader()
    reader.feed(html)
    reader.close()
    weights = element_weights(reader.elements)
    for b in reader.blocks:
        b.weight = weights[b.element]
    return [b for b in reader.blocks if b.text()]


def content_score(block: Block) -> float:
    """Log-odds of content over boilerplate."""
    length = len(block.text())
    return BIAS + block.weight + LINK_WEIGHT * min(1.0, block.linked / length) + LENGTH_WEIGHT * math.log(length / 20)


def minimum_cut(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source.

    A positive score is the capacity from the source to a node, a negative one that from the node to
    the sink.  A node whose score outweighs all its ties has its label in any minimum cut; it is
    settled first, and its ties go over to its neighbours' scores.  Augmenting paths do the rest.
    """
    scores, near = list(scores), [{} for _ in scores]
    for a, b, cost in ties:
        near[a][b] = near[a].get(b, 0.0) + cost
        near[b][a] = near[b].get(a, 0.0) + cost
    label: list[bool | None] = [None] * len(scores)
    queue = deque(range(len(scores)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(scores[i]) >= sum(near[i].values()):
            label[i] = scores[i] > 0
            for j, cost in near[i].items():
                scores[j] += cost if label[i] else -cost
                del near[j][i]
                queue.append(j)
            near[i] = {}
    rest = [i for i, x in enumerate(label) if x is None]
    source, sink = -1, -2
    room = {i: dict(near[i]) for i in rest} | {source: {}, sink: {}}
    for i in rest:
        a, b = (source, i) if scores[i] > 0 else (i, sink)
        room[a][b], room[b][a] = abs(scores[i]), 0.0
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            a = queue.popleft()
            for b, free in room[a].items():
                if free > 1e-9 and b not in came:
                    came[b] = a
                    queue.append(b)
        if sink not in came:
            return [i in came if x is None else x for i, x in enumerate(label)]
        path, b = [], sink
        while b != source:
            path.append((came[b], b))
            b = came[b]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(html: str | None) -> str:
    """Content blocks of a page, joined by an empty line."""
    blocks = read_blocks(html or "")
    ties, last = [], {}
    for i, b in enumerate(blocks):
        if i:
            ties.append((i - 1, i, NEIGHBOUR_COST))
        if b.parent in last:
            ties.append((last[b.parent], i, SIBLING_COST))
        last[b.parent] = i
    content = minimum_cut([content_score(b) for b in blocks], ties)
    return "\n\n".join(b.text() for b, kept in zip(blocks, content) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text, n_chars."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
