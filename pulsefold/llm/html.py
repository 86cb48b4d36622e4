"""Main text of web pages by composite text density."""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.llm.common import table

# A comment or declaration, or a tag with its attributes (which may hold ">" in quotes).
MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*)>""", re.S)
# The same for a page with a quote that never closes: any ">" ends a tag.
UNQUOTED = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
ATTRIBUTES = re.compile(r"""(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=[\s/]|$)""", re.I)

# Elements by their role in HTML.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe svg math select object canvas".split())
ASIDE = frozenset("nav header footer aside menu dialog button".split()) | RAW
BLOCKS = frozenset("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr
ul""".split())
# Elements that end an open element of the given kinds when their end tag was left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FLOW = frozenset("blockquote dl figure ol p pre table ul".split())  # running text rather than parts of a page

# How surely a part stands beside the article: by its place on the page, as an advert, as readers'
# comments, or by its element.  All but the last are hints, which a part that holds the article overrules.
PLACE, ADVERT, COMMENT, CERTAIN = 1, 2, 3, 4
# Names in class, id or role that give such a hint.
NAMES = dict.fromkeys("""banner breadcrumb breadcrumbs complementary contentinfo cookie cookies footer masthead menu modal
nav navbar navigation newsletter notice pagination popup promo related search share sharing sidebar social subscribe
widget""".split(), PLACE)
NAMES |= dict.fromkeys("ad ads advert advertisement adverts advertising sponsor sponsored".split(), ADVERT)
NAMES |= dict.fromkeys("comment comments disqus".split(), COMMENT)
# Words that leave the meaning of such a name as it is: "comments-area" are comments, "comments-open" is not.
PLAIN = frozenset("""area bar block box buttons container icons inner left links list outer panel posts right section
signup site slot unit wrap wrapper""".split())
WHITE = re.compile(r"[\s\x1c-\x1f]+")


class Node:
    """An element with the counts that its density needs, its subtree included."""

    __slots__ = ("tag", "parent", "parts", "look", "beside", "wide", "chars", "tags", "link_chars", "links", "density", "below")

    def __init__(self, tag: str, parent: Node | None, attributes: str = ""):
        self.tag, self.parent, self.beside = tag, parent, beside(tag, attributes)
        self.look = look(attributes)
        self.wide = tag in BLOCKS  # a block, or an element around blocks
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.links = 0
        self.density = self.below = 0.0


@functools.lru_cache(maxsize=4096)
def named_beside(names: str) -> int:
    """The surest hint among whole names; a name counts if all its words are hints, plain words or numbers."""
    surest = 0
    for name in names.lower().split():
        words = [w for w in re.split(r"[-_]+", name) if w]
        if all(w in NAMES or w in PLAIN or w.isdecimal() for w in words):
            surest = max([surest, *(NAMES.get(w, 0) for w in words)])
    return surest


def beside(tag: str, attributes: str) -> int:
    """How surely an element stands beside the article; 0 if nothing says so."""
    if tag in ASIDE:
        return CERTAIN
    surest = PLACE if tag == "form" else 0
    for name, value in ATTRIBUTES.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (name == "aria-hidden" and value.lower() == "true"):
            return CERTAIN
        # The id of a heading or section is often made from its title, which may be any word.
        if name in ("class", "role") or (name == "id" and tag != "section" and tag not in HEADINGS):
            surest = max(surest, named_beside(value))
    return surest


def look(attributes: str) -> str:
    """An element's class, and whether it has an id: parts of one text usually share both."""
    own = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTES.findall(attributes)} if attributes else {}
    return f"{own.get('class', '')}{'#' if 'id' in own else ''}"


def parse(html: str) -> tuple[Node, list[Node]]:
    """The tree of a page and its nodes in page order; missing end tags are filled in."""
    root = Node("html", None)
    here, nodes, at, end = root, [root], 0, len(html)
    last, markup = html.rfind(">"), MARKUP
    inside: Counter[str] = Counter()  # open elements by tag

    def leave(node: Node) -> Node:
        """Closes all elements up to ``node``, which stays open."""
        up = here
        while up is not node:
            inside[up.tag] -= 1
            up = up.parent
        return node

    while at < end:
        start = html.find("<", at)
        if start < 0 or (start > last and not html.startswith("<!--", start)):
            here.parts.append(html[at:])  # no markup ends after this
            break
        found = markup.match(html, start)
        if found is None and markup is MARKUP and html[start + 1:start + 3].strip("/")[:1].isalpha():
            markup = UNQUOTED
            found = markup.match(html, start)
        if found is None:
            here.parts.append(html[at:start + 1])
            at = start + 1
            continue
        if start > at:
            here.parts.append(html[at:start])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag or tag in ("html", "head", "body"):
            continue
        if found[1]:
            if inside[tag] > 0:
                node = here
                while node.tag != tag:
                    node = node.parent
                here = leave(node.parent)
            continue
        if tag in BLOCKS and inside["p"] > 0:
            # A block inside an unclosed <b> or the like still ends an open paragraph around it.
            node = here
            while node.parent and node.tag not in BLOCKS:
                node = node.parent
            if node.tag == "p":
                here = leave(node.parent)
        ends = ENDS.get(tag, ())
        if any(inside[t] > 0 for t in ends):
            node = outer = here
            while node.parent and node.tag not in ("ul", "ol", "dl", "table", "select"):
                node, outer = node.parent, node.parent if node.tag in ends else outer
            here = leave(outer)
        node = Node(tag, here, found[3])
        nodes.append(node)
        here.parts.append(node)
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = close.end() if close else end
        elif tag not in EMPTY:
            here = node
            inside[tag] += 1
    return root, nodes


def weigh(nodes: list[Node]) -> None:
    """Composite text density of every node: characters per tag, lowered where links make up the text.

    ``nodes`` are in page order; what is not among them does not count.
    """
    for node in nodes:
        node.chars = sum(len(p.strip()) for p in node.parts if p.__class__ is str)
        node.tags = node.link_chars = node.links = 0
        node.density = node.below = 0.0
    for node in reversed(nodes):  # children before their parents
        if node.tag == "a":
            node.link_chars, node.links = node.chars, node.links + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.links += node.links
            up.wide |= node.wide
    body = nodes[0]
    share = body.link_chars / max(body.chars, 1)
    for node in nodes:
        c, t, lc, lt = node.chars, max(node.tags, 1), node.link_chars, max(node.links, 1)
        if c:
            base = log(c * lc / max(c - lc, 1) + share * c + e)
            node.density = c / t * log(max(c / max(lc, 1) * t / lt, 1.0), max(base, 1.0001))
        if node.parent:
            node.parent.below += node.density


def within(nodes: list[Node], surest: int) -> list[Node]:
    """The nodes that are in no part marked more surely than ``surest``."""
    left_out, found = set(), []
    for node in nodes:
        if node.beside > surest or node.parent in left_out:
            left_out.add(node)
        else:
            found.append(node)
    return found


def overrule_hints(nodes: list[Node]) -> None:
    """Takes the hints from all parts that hold the article.

    That is a main element or a long article element, if the page has one outside
    of comments, and else the longest paragraph, links not counted.
    """
    if not any(0 < node.beside < CERTAIN for node in nodes):
        return
    weigh(within(nodes, COMMENT))
    own = [n for n in within(nodes, ADVERT) if n.tag in ("main", "article") and n.chars]
    # Teasers of other articles are short.
    longest = max((n.chars for n in own), default=0)
    held = [n for n in own if n.tag == "main" or 2 * n.chars >= longest]
    for surest in (PLACE, COMMENT):
        if not held:
            own_text = {n: n.chars - n.link_chars for n in within(nodes, surest)}
            for node in own_text:
                if node.wide and node.parent:
                    own_text[node.parent] -= node.chars - node.link_chars
            held = [n for n in [max(own_text, key=own_text.get)] if own_text[n]]
    for node in held:
        while node:
            node.beside, node = 0, node.parent


def keep_article(root: Node, nodes: list[Node]) -> None:
    """Takes away what is not part of the article, which is the subtree with the greatest density sum.

    Where the page has article elements, they are its articles, whole, with the heading
    before them.  Elsewhere the text may go on beside that subtree, so a neighbour on the way down
    from the body stays if it is as dense as the least dense node of that way, or
    looks like the neighbour that holds the subtree, or is plain running text; in no case if it is mostly links.
    """
    own = [n for n in nodes if n.tag == "article" and n.chars]
    longest = max((n.chars for n in own), default=0)
    whole = {n for n in own if 2 * n.chars >= longest} or {max(nodes, key=lambda n: n.below)}  # teasers are short
    way: set[Node] = set()
    for node in whole:
        while node and node not in way:
            way.add(node)
            node = node.parent
    threshold = min((n.density for n in way if n.density), default=0.0)
    open_ = [root] if root not in whole else []
    while open_:
        node = open_.pop()
        looks = {(p.tag, p.look) for p in node.parts if p in way}
        kept: list[Node | str] = []
        run: list[Node | str] = []  # text and inline elements between two blocks
        follows = False  # whether the next block stays

        def end_run() -> None:
            chars = sum(len(p.strip()) if p.__class__ is str else p.chars for p in run)
            if not own and 2 * sum(p.link_chars for p in run if p.__class__ is not str) <= chars:
                kept.extend(run)
            run.clear()

        for part in reversed(node.parts):
            if part.__class__ is str or not (part.wide or part in way):
                if part.__class__ is str or not part.beside:
                    run.append(part)
                continue
            end_run()
            if part in way:
                follows = True
                if part not in whole:
                    open_.append(part)
            elif part.beside or not part.chars:
                continue
            elif part.tag in HEADINGS:
                if not follows:
                    continue
            else:
                text = part.chars - part.link_chars
                linked = part.link_chars > text and not (part.tag == "p" and text > 2 * part.links)
                alike = (part.tag, part.look) in looks or (part.tag in FLOW and not part.look)
                follows = not own and not linked and (alike or part.density >= threshold)
                if not follows:
                    continue
            kept.append(part)
        end_run()
        node.parts = kept[::-1]


def blocks_of(top: Node) -> list[str]:
    """The blocks below a node in page order, without the parts beside the article."""
    blocks, open_ = [], []

    def close() -> None:
        text = WHITE.sub(" ", unescape("".join(open_))).strip()
        open_.clear()
        if text:
            blocks.append(text)

    stack: list[tuple[Node, int]] = [(top, 0)]
    while stack:
        node, i = stack.pop()
        if i == len(node.parts):
            if node.tag in BLOCKS:
                close()
            continue
        stack.append((node, i + 1))
        part = node.parts[i]
        if part.__class__ is str:
            open_.append(part)
        elif part.tag == "br":
            open_.append(" ")
        elif not part.beside:
            if part.tag in BLOCKS:
                close()
            stack.append((part, 0))
        elif part.tag in BLOCKS:
            close()
    close()
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page, one block a line; empty if the page has no text."""
    if not html:
        return ""
    root, nodes = parse(html)
    overrule_hints(nodes)
    nodes = within(nodes, 0)
    weigh(nodes)
    keep_article(root, nodes)
    return "\n".join(blocks_of(root))


def _extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for html in batches:
        yield html.map(main_text, na_action=None)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without ``html``, with the main ``text`` of each page and its ``n_chars``.

    A null or empty page gives an empty text.  All rows stay, repeated ones too.
    Columns named ``text`` or ``n_chars`` are replaced.
    """
    main = F.pandas_udf(_extracted, "string")
    return (pages.withColumn("text", main(F.col(html).cast("string"))).drop(*([html] if html != "text" else []))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract(table(spark, folder, "pages").select("page_id", "url", "html"))
