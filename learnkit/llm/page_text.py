"""Main text of web pages by tree scoring.

Paragraphs earn points for their length and commas and pass them to their
parent and, by half, to the elements above it; links discount an element's
points.  The element with the most points leads to the whole article: the
article or main element around it, or all blocks that go on with it.  They are
kept without the boilerplate inside them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>", re.S)
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "annotation", "annotation-xml", "object", "canvas", "audio", "video", "select", "button", "xmp"}
TO_THE_END = {"script", "style"}  # without an end tag, these hold the rest of the page
DEEPEST = 400  # levels of elements that are told apart
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
    "math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "mspace", "mfrac", "msqrt", "mroot", "msub", "msup", "msubsup", "munder", "mover",
    "munderover", "mmultiscripts", "mstyle", "mpadded", "mphantom", "menclose", "merror", "mfenced", "mtable", "mtr", "mtd",
}
CLOSES_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4",
    "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}
SAME_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "dialog", "head"}
PARAGRAPHS = {"p", "pre", "blockquote", "td", "li", "dd", "div", "section", "article", "main", "body"}
PROSE = {"p", "pre", "blockquote", "ul", "ol", "dl", "table", "figure", "h1", "h2", "h3", "h4", "h5", "h6"}
_UNWANTED = re.compile(
    r"(?:^|[\s_\-])(?:ad|ads|adv|advert\w*|adsense|sponsor\w*|promo\w*|banner|comment\w*|disqus\w*|repl(?:y|ies)|respond|sidebar\w*|side|rail|"
    r"nav\w*|menu\w*|breadcrumb\w*|foot\w*|masthead|topbar|toolbar|cookie\w*|consent|gdpr|notice\w*|alert|popup|modal|overlay|newsletter|"
    r"subscri\w*|signup|login|share\w*|sharing|social\w*|related\w*|recommend\w*|widget\w*|pager|pagination|search|form|complementary|navigation|contentinfo)(?=$|[\s_\-\d])", re.I)
# Labels that may just as well name a part of an article, such as its related work or a section on side effects.
_DOUBTFUL = re.compile(r"side|rail|nav\w*|menu\w*|breadcrumb\w*|foot\w*|related\w*|recommend\w*|widget\w*|pager|pagination|search|form", re.I)
_THREAD = re.compile(r"comment|disqus|repl(?:y|ies)|respond", re.I)
_PAGE_HEADER = re.compile(r"(?:^|[\s_\-])(?:site|page|top|main)?[_\-]?header(?=$|[\s_\-])", re.I)


# Why an element is unwanted: its tag, a label, a label of a discussion, or a doubtful label inside an article.
BY_TAG, BY_LABEL, BY_THREAD, IN_DOUBT = 1, 2, 3, 4


class Node:
    __slots__ = ("tag", "up", "parts", "unwanted", "points", "chars", "linked")

    def __init__(self, tag: str, up: Node | None, unwanted: int = 0):
        self.tag, self.up, self.unwanted = tag, up, unwanted
        self.parts: list[Node | str] = []
        self.points, self.chars, self.linked = 0.0, 0, 0


def _unwanted(tag: str, attributes: str, inside_article: bool) -> int:
    if tag in BOILERPLATE or (tag == "header" and not inside_article):
        return BY_TAG
    labels = " ".join(a or b or c for a, b, c in _LABEL.findall(attributes)) if attributes and "=" in attributes else ""
    if not labels or tag in ("body", "html", "article", "main"):
        return 0
    if found := [m[0].strip(" \t\n\r\f_-") for m in _UNWANTED.finditer(labels)]:
        if _THREAD.search(labels):
            return BY_THREAD
        return IN_DOUBT if inside_article and all(map(_DOUBTFUL.fullmatch, found)) else BY_LABEL
    return BY_LABEL if not inside_article and _PAGE_HEADER.search(labels) else 0


def _spare_wrappers(root: Node) -> int:
    """Want elements that wrap the page's article after all; returns about how long the article is.

    These hold the longest article or main element, or most of the text outside
    links.  A discussion may be longer than its article, as may an advertisement
    beside an article element, so these and forms must hold nearly all.
    """
    longest: dict[str, tuple[int, Node]] = {}
    removed: list[tuple[int, Node]] = []

    def measure(node: Node) -> int:
        size = linked = 0
        for part in node.parts:
            if isinstance(part, str):
                size += len(part.strip())
            elif part.tag != "a":
                size += measure(part)
                linked += part.linked
            else:
                linked += measure(part) + part.linked
        node.linked = linked
        if node.unwanted == IN_DOUBT:  # prose stays, lists of links go
            node.unwanted = BY_LABEL if linked >= size else 0
        if node.tag in ("article", "main") and size > longest.get(node.tag, (0, node))[0]:
            longest[node.tag] = size, node
        if node.unwanted:
            removed.append((size, node))
        return 0 if node.unwanted == BY_TAG and node.tag not in ("form", "head") else size

    total = measure(root)
    for size, node in removed:
        if size > total * (0.5 if node.unwanted == BY_LABEL and not longest else 0.9) and (node.unwanted != BY_TAG or node.tag in ("form", "head")):
            node.unwanted = 0
    for _, node in longest.values():
        while node is not None:
            node.unwanted, node = 0, node.up
    return max((size for size, _ in longest.values()), default=total)


def parse(page: str, labels: bool = True) -> Node:
    """A tree of elements and decoded text; missing and stray end tags are tolerated.

    Without ``labels``, only tags tell what is unwanted.
    """
    root = at = Node("html", None)
    place, articles, depth = 0, 0, 0
    endless = set()  # tags that no end tag follows any more
    flat: list[str] = []  # open elements below the deepest level, whose text counts for that level
    while found := _TAG.search(page, place):
        if found.start() > place:
            at.parts.append(html.unescape(page[place:found.start()]))
        place = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if tag in flat:
                while flat.pop() != tag:
                    pass
                continue
            node = at
            while node is not root and node.tag != tag:
                node = node.up
            if node is not root:
                while at is not node.up:
                    articles -= at.tag in ("article", "main")
                    depth -= 1
                    at = at.up
            continue
        if tag in RAW:
            if tag in endless or tag == "svg" and found[3].endswith("/"):
                continue
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, place)
            if end:
                place = end.end()
            elif tag in TO_THE_END:
                place = len(page)
            else:
                endless.add(tag)
            continue
        if tag in VOID or found[3].endswith("/") and tag not in CLOSES_PARAGRAPH:
            at.parts.append(" " if tag in ("br", "wbr") else Node(tag, at) if tag == "hr" else "")
            continue
        if tag in ("html", "body"):
            continue
        ends = {"p"} if tag in CLOSES_PARAGRAPH else SAME_CLOSES.get(tag, ())
        node = at
        while ends and node is not root and (node.tag in INLINE or node.tag in ends):
            if node.tag in ends:
                while at is not node.up:
                    depth -= 1
                    at = at.up
                node = at
            else:
                node = node.up
        if depth >= DEEPEST:
            flat.append(tag)
            at.parts.append("" if tag in INLINE else " ")
        else:
            node = Node(tag, at, _unwanted(tag, found[3] if labels else "", articles > 0))
            at.parts.append(node)
            at = node
            depth += 1
            articles += tag in ("article", "main")
    if place < len(page):
        at.parts.append(html.unescape(page[place:]))
    return root


def _score(node: Node, link: bool, scored: list[Node]) -> str:
    """Count text and links below a node, pass a paragraph's points on; returns its inline text."""
    own, node.linked = [], 0
    for part in node.parts:
        if isinstance(part, str):
            own.append(part)
            size = len(" ".join(part.split()))
            node.chars += size
            node.linked += size * link
        elif not part.unwanted:
            text = _score(part, link or part.tag == "a", scored)
            node.chars += part.chars
            node.linked += part.linked
            if part.tag in INLINE:
                own.append(text)
    text = " ".join("".join(own).split())
    if text and node.tag in PARAGRAPHS:
        points = min(1.0, len(text) / 25) + text.count(",") + text.count("，") + min(len(text) / 100, 3.0)
        holder, share = (node if node.tag in ("div", "section", "article", "main", "body") else node.up), 1.0
        while holder is not None and share >= 0.125:
            holder.points += points * share
            share = share / 2 if holder.up is None or share == 1.0 else share / 1.5
            holder = holder.up
    scored.append(node)
    return text if node.tag in INLINE else ""


def _value(node: Node) -> float:
    return node.points * (1 - node.linked / node.chars) if node.chars else 0.0


def _blocks(node: Node, out: list[list[str]]) -> None:
    for part in node.parts:
        if isinstance(part, str):
            out[-1].append(part)
        elif not part.unwanted:
            if part.tag not in INLINE:
                out.append([])
            _blocks(part, out)
            if part.tag not in INLINE:
                out.append([])


def main_text(page: str | None) -> str:
    """The article of a page: blocks in page order joined by newlines, white space in each made single spaces."""
    if not page:
        return ""
    root = parse(page)
    expected = _spare_wrappers(root)
    text = _article(root)
    if 5 * len(text) < expected:  # the labels may have misled
        root = parse(page, labels=False)
        _spare_wrappers(root)
        text = max(text, _article(root), key=len)
    return text


def _reads_on(node: Node) -> bool:
    """Whether a block holds paragraphs, headings, lists or tables that are not mostly links."""
    if node.unwanted or 2 * node.linked >= node.chars:
        return False
    return node.tag in PROSE or any(isinstance(part, Node) and _reads_on(part) for part in node.parts)


def _whole(best: Node) -> Node:
    """The element that holds all of the article that ``best`` is the richest part of.

    That is the article or main element around it, or else the highest element
    in which other blocks or bare text go on with it.  Blocks beside it that do
    not are marked as unwanted.
    """
    least, home, node = max(2.0, 0.2 * _value(best)), None, best
    while node is not None:
        if node.tag == "article" or node.tag == "main" and home is None:
            home = node
        node = node.up
    top = node = home or best
    while node.up is not None:
        bare = home is None and node.up.up is not None and any(isinstance(part, str) and part.strip() for part in node.up.parts)
        for part in node.up.parts:
            if part is node:
                continue
            if isinstance(part, str):
                goes_on = bare
            elif home is not None:
                goes_on = _value(part) >= least or (part.tag in ("p", "h1") and 4 * part.linked < part.chars)
            else:
                goes_on = _value(part) >= least or _reads_on(part) or (bare and part.tag in INLINE) or (node is best and node.up.up is not None and 2 * part.linked < part.chars)
            if isinstance(part, Node) and not part.unwanted:
                if goes_on:
                    top = node.up
                else:
                    part.unwanted = BY_TAG
            elif isinstance(part, str) and goes_on:
                top = node.up
        if home is not None:
            if top is node.up:
                top.parts = [part for part in top.parts if isinstance(part, Node)]
            break
        node = node.up
    return top


def _article(root: Node) -> str:
    scored: list[Node] = []
    _score(root, False, scored)
    best = max(scored, key=_value)
    if not best.chars:
        return ""
    while best.tag in INLINE or best.tag in ("p", "td", "th", "tr", "tbody") and best.up is not None:
        best = best.up
    out: list[list[str]] = [[]]
    _blocks(_whole(best), out)
    return "\n".join(t for b in out if (t := " ".join("".join(b).split())))


def extract(pages: DataFrame, source: str = "html", dropped: tuple[str, ...] = ()) -> DataFrame:
    """Add the main ``text`` of every page and its length ``n_chars``.

    Null and empty pages, and those without an article, get an empty text.
    Input columns of these names are replaced; ``source`` and those in
    ``dropped`` are not carried on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py()) for p in batch.column(batch.num_columns - 1)]
            out = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(out, names=[*batch.schema.names[:-1], "text", "n_chars"])

    kept = pages.select(*[c for c in pages.columns if c not in ("text", "n_chars", source, *dropped)], F.col(source).cast("string").alias("_read"))
    schema = kept.drop("_read").withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema
    return kept.mapInArrow(run, schema)
