"""Extract the main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text. Each block's surroundings, length and links
give the cost of calling it content or boilerplate; these costs become the
capacities from the source and to the sink of a flow network. Edges between
neighbouring blocks, stronger inside one parent element, make it costly to
label them differently. The minimum cut is the cheapest labelling, so a short
line inside an article stays and a long notice beside it goes.

An element's name is only a guess about it: a wrapper that holds the page's
article is not boilerplate, whatever it is called.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession

from hedonic.llm.batches import map_columns
from hedonic.storage import read_table

#: Elements whose text is never shown as running text.
UNSEEN = frozenset("script style noscript template head title svg iframe object canvas select textarea button datalist audio video annotation".split())
#: Elements that do not break a line; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter output picture progress q "
    "rp rt ruby s samp small source span strike strong sub sup time track tt u var wbr br "
    "math semantics annotation mrow mi mn mo ms mtext mspace mfrac msqrt mroot msub msup msubsup munder mover munderover mstyle".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that can stand in a page's head, and those of them that can hold others there.
HEAD_TAGS = frozenset("head title meta link base style script noscript template".split())
HEAD_HOLDERS = ("noscript", "template")
#: Elements, roles and words in class or id that mark boilerplate, and those that mark the article.
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog header".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner sponsor sponsored promo promotion sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer masthead topbar cookie cookies consent gdpr notice alert popup modal overlay comment comments disqus replies respond "
    "share sharing social related recommended newsletter subscribe signup login search pagination pager widget toolbar skip".split()
)
#: Words that stand beside them in the names of page parts. A name with any other word, such as social-history, may name a topic.
LAYOUT_WORDS = frozenset(
    "site page main top bottom left right upper lower global primary secondary post posts article articles section area block box bar list item "
    "items link links button buttons icon icons wrapper wrap container inner outer content group row col column slot unit form field thread "
    "reader user latest more this view widgets header head title text message policy".split()
)
ARTICLE_TAGS = frozenset(("article", "main"))

#: Costs: of calling marked boilerplate content, or text whose name only hints at it; of calling article text boilerplate.
MARKED_BOILERPLATE, HINTED_BOILERPLATE, MARKED_ARTICLE = 30.0, 4.0, 6.0
#: The cost of links, below that of an article, so that an article which is one link stays.
LINKS = 4.5
#: Costs of parting neighbours, and those inside one element.
PART_NEIGHBOURS, PART_SIBLINGS = 0.3, 1.5
#: A short text alone says little: the least evidence that length gives.
SHORT_TEXT = -0.5

#: Where a tag or comment starts; any other < is text. A comment can also be empty, and ends with the page at the latest.
_TAG_START = re.compile(r"<(?:[A-Za-z/!?]|\Z)")
_COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))", re.DOTALL)
_NAME_WORDS = re.compile(r"[a-z]+")
#: Names that tell what a page has or lacks, such as has-sidebar, not what the element is.
_STATES = re.compile(r"(?<![^\s])(?:has|no|with|without)[-_]\S+")


@dataclass
class Block:
    """Text between two line breaks of the page and what surrounds it."""

    parent: int
    marked: bool
    in_article: bool
    named: int
    article: int
    hinted: bool = False
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0


@dataclass(frozen=True)
class Surroundings:
    """What the open elements say about text inside them."""

    tag: str = ""
    element: int = 0  # the innermost one that breaks lines, and the one around it
    parent: int = 0
    unseen: bool = False
    marked: bool = False
    hinted: bool = False
    in_article: bool = False
    in_link: bool = False
    named: int = 0  # the innermost one named like boilerplate
    article: int = 0  # the innermost article element


class PageBlocks(HTMLParser):
    """Collects the blocks of a page; unclosed and misplaced tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Surroundings()]
        self.open_tags: Counter[str] = Counter()
        self.elements = 0
        self.named_around: dict[int, int] = {}  # for each element named like boilerplate, the next such one around it
        self.fresh = True

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Skip the comment that starts at a place of the page, as browsers do."""
        return _COMMENT.match(self.rawdata, i).end()

    def close(self) -> None:
        """Read what is left of the page, but for a tag that it ends in."""
        if _TAG_START.match(self.rawdata):
            self.rawdata = ""
        super().close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open_tags["head"] and tag not in HEAD_TAGS and (tag == "body" or not any(self.open_tags[t] for t in HEAD_HOLDERS)):
            self.handle_endtag("head")  # its end tag can be omitted
        if tag == "br":
            self.handle_data(" ")
            return
        if tag not in INLINE:
            self.fresh = True
        if tag in VOID:
            return
        if tag in ("p", "li") and self.open[-1].tag == tag:  # a new one ends the last
            self.handle_endtag(tag)
        outer = self.open[-1]
        self.elements += 1
        in_article = outer.in_article or tag in ARTICLE_TAGS
        values = dict(attrs)
        marked = outer.marked or (tag in BOILERPLATE_TAGS and not (tag == "header" and in_article)) or (bool(attrs) and marks_boilerplate(values))
        named, hinted = outer.named, outer.hinted
        told = names_boilerplate(tag, values) if attrs else 0.0
        if tag == "main":
            named, hinted = 0, False
        elif 0 < told < 1:
            hinted = True
        elif tag == "form" or told:
            named = self.elements
            self.named_around[named] = outer.named
        article = self.elements if tag == "article" else outer.article
        element, parent = (outer.element, outer.parent) if tag in INLINE else (self.elements, outer.element)
        unseen, in_link = outer.unseen or tag in UNSEEN, outer.in_link or tag == "a"
        self.open.append(Surroundings(tag, element, parent, unseen, marked, hinted, in_article, in_link, named, article))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.fresh = True
        if self.open_tags[tag]:
            while True:
                closed = self.open.pop().tag
                self.open_tags[closed] -= 1
                if closed == tag:
                    return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not data.isspace():
            self.handle_endtag("head")
        at = self.open[-1]
        if at.unseen:
            return
        if self.fresh:
            if data.isspace():
                return
            self.blocks.append(Block(at.parent, at.marked, at.in_article, at.named, at.article, at.hinted))
            self.fresh = False
        block = self.blocks[-1]
        block.parts.append(data)
        if at.in_link:
            block.link_chars += len(data)


def marks_boilerplate(attrs: dict[str, str | None]) -> bool:
    """Whether an element's attributes hide it or give it a role beside the page's article."""
    if "hidden" in attrs or attrs.get("aria-hidden") == "true" or attrs.get("role") in BOILERPLATE_ROLES:
        return True
    return "display:none" in (attrs.get("style") or "").replace(" ", "").lower()


def names_boilerplate(tag: str, attrs: dict[str, str | None]) -> float:
    """How surely an element is named like a part of the page beside its article: 0, 1, or between for a mere hint."""
    if tag in ("html", "body"):
        return 0.0
    if attrs.get("role") == "form":
        return 1.0
    told = 0.0
    for name in _STATES.sub(" ", f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower()).split():
        words = _NAME_WORDS.findall(name)
        if not BOILERPLATE_WORDS.isdisjoint(words):
            told = max(told, 1.0 if all(w in BOILERPLATE_WORDS or w in LAYOUT_WORDS for w in words) else 0.5)
    return told


def evidence(block: Block, text: str) -> float:
    """Cost of calling the block boilerplate minus the cost of calling it content."""
    if block.marked:
        return -MARKED_BOILERPLATE
    prose = max(SHORT_TEXT, 3 * math.log1p(len(text) / 25) - 3) - LINKS * min(1.0, block.link_chars / len(text))
    return prose + MARKED_ARTICLE * block.in_article - HINTED_BOILERPLATE * block.hinted


def mark_named(blocks: list[Block], texts: list[str], named_around: dict[int, int]) -> None:
    """Mark the blocks in elements named like boilerplate, except for wrappers around the page's article.

    Such a wrapper holds the only article element and most of the prose, or the
    page has no article outside it and the prose inside outweighs the mark.
    """
    own, last_article = dict.fromkeys((0, *named_around), 0.0), dict.fromkeys((0, *named_around), 0)
    for block, text in zip(blocks, texts):
        if not block.marked:
            own[block.named] += max(0.0, evidence(block, text))
            last_article[block.named] = max(last_article[block.named], block.article)
    inside = dict(own)
    for element, around in reversed(named_around.items()):
        inside[around] += inside[element]
        last_article[around] = max(last_article[around], last_article[element])
    articles = {b.article for b in blocks if b.article and not b.marked}
    outside, clear = own[0], {0}
    for element, around in named_around.items():
        has_article = last_article[element] >= element
        only_article = has_article and len(articles) == 1 and inside[element] > outside
        no_other = outside < SHORT_TEXT + MARKED_ARTICLE and (has_article or inside[element] > MARKED_BOILERPLATE)
        if around in clear and (only_article or no_other):
            clear.add(element)
            outside += own[element]
    for block in blocks:
        block.marked = block.marked or block.named not in clear


def minimum_cut(balance: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label each node of a network: True on the sink's side of the minimum cut.

    A positive balance is the capacity from the source, a negative one that to
    the sink. Each sink node draws flow along shortest paths; when no source
    reaches it any more, all nodes that still reach it lie on its side.
    """
    capacity: list[dict[int, float]] = [{} for _ in balance]
    for i, j, weight in edges:
        capacity[i][j] = capacity[i].get(j, 0.0) + weight
        capacity[j][i] = capacity[j].get(i, 0.0) + weight
    balance, cut_off = list(balance), [False] * len(balance)
    for sink in range(len(balance)):
        while balance[sink] < -1e-9 and not cut_off[sink]:
            towards, source = {sink: sink}, None
            queue = [sink]
            for node in queue:
                if balance[node] > 1e-9:
                    source = node
                    break
                for other in capacity[node]:
                    if other not in towards and not cut_off[other] and capacity[other][node] > 1e-9:
                        towards[other] = node
                        queue.append(other)
            if source is None:
                for node in queue:
                    cut_off[node] = True
                break
            path = [source]
            while path[-1] != sink:
                path.append(towards[path[-1]])
            steps = list(zip(path, path[1:]))
            flow = min(balance[source], -balance[sink], *(capacity[i][j] for i, j in steps))
            balance[source] -= flow
            balance[sink] += flow
            for i, j in steps:
                capacity[i][j] -= flow
                capacity[j][i] += flow
    return cut_off


def main_text(html: str | None) -> str:
    """The article of a page as one line: its blocks in order, white space collapsed; empty without one."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    blocks, texts = [], []
    for block in page.blocks:
        if text := " ".join("".join(block.parts).split()):
            blocks.append(block)
            texts.append(text)
    mark_named(blocks, texts, page.named_around)
    edges, last_child = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, PART_NEIGHBOURS))
        family = (block.parent, block.marked)
        if (sibling := last_child.get(family)) is not None:
            edges.append((sibling, i, PART_SIBLINGS))
        last_child[family] = i
    dropped = minimum_cut([evidence(b, t) for b, t in zip(blocks, texts)], edges)
    return " ".join(t for t, drop in zip(texts, dropped) if not drop)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each page: page_id, url, text and n_chars (code points).

    ``pages`` needs page_id, url and html; other columns are ignored. A null or
    empty page, or one without an article, has an empty text. Repeated rows are
    extracted alike, and long pages whole.
    """

    def run(page_ids: list, urls: list, pages: list) -> list[list]:
        texts = [main_text(html) for html in pages]
        return [page_ids, urls, texts, [len(t) for t in texts]]

    return map_columns(pages.select("page_id", "url", "html"), run, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of the whole pages table."""
    return extract_text(read_table(spark, data_dir, "pages"))
