"""Web pages as small trees of regions with their text blocks, and the alignment
of such trees.

Only elements that lay out a page (divisions, lists, tables, articles and so on)
become nodes. Paragraphs, headings and list items are blocks of text in the
region around them, so a tree stays small however long its article is.
"""

from __future__ import annotations

import re
from html import unescape
from zlib import crc32

REGIONS = frozenset("body div section article main nav header footer aside form ul ol dl table figure details dialog menu center fieldset".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
BLOCKS = REGIONS | HEADINGS | frozenset("html p li dt dd tr td th caption pre blockquote address figcaption summary legend hr hgroup tbody thead tfoot".split())
#: Start tags that end an open element of the same kind.
ENDS_ITSELF = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
VOID = frozenset("br hr img input link meta area base col embed source track wbr param".split())
#: Elements whose text is never shown as part of a page's text.
HIDDEN = "script|style|title|noscript|template|textarea|select|button|iframe|object|svg|math|canvas|audio|video"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})\b[^>]*+>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*+)>|<[a-z/!?][^>]*+(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Regions that frame an article, by element and by the words in their class, id or role.
FRAME_TAGS = frozenset(("nav", "footer", "aside", "form", "header", "menu", "dialog"))
FRAME_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related replies search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar".split())
#: Elements nested deeper than this count to the region around them.
MAX_DEPTH = 60


class Region:
    """A node: what kind of region it is and how much text it holds itself, on
    how many pages. ``same`` is by how many pages the text ``digest`` leads over
    all others. ``joined`` is the region that a folded one became part of."""

    __slots__ = ("label", "framing", "pages", "chars", "linked", "headings", "digest", "same", "children", "joined")

    def __init__(self, label: str, framing: bool = False, pages: int = 1):
        self.label, self.framing, self.pages = label, framing, pages
        self.chars = self.linked = self.headings = self.digest = self.same = 0
        self.children: list[Region] = []
        self.joined: Region | None = None

    @property
    def tag(self) -> str:
        return self.label.split(" ", 1)[0]

    def to_list(self) -> list:
        return [self.label, self.framing, self.pages, self.chars, self.linked, self.headings, self.digest, self.same, [c.to_list() for c in self.children]]

    @classmethod
    def from_list(cls, values: list) -> "Region":
        node = cls(values[0])
        node.framing, node.pages, node.chars, node.linked, node.headings, node.digest, node.same = values[1:8]
        node.children = [cls.from_list(v) for v in values[8]]
        return node


def _region(tag: str, attributes: str) -> Region:
    names = " ".join("".join(m) for m in NAMES.findall(attributes)) if attributes else ""
    words = [w.lower() for w in WORD.findall(names)]
    return Region(" ".join([tag, *words]), tag in FRAME_TAGS or tag != "body" and not FRAME_WORDS.isdisjoint(words))


def parse(html: str) -> tuple[Region, list[tuple[Region, str]]]:
    """The region tree of a page, and its text blocks in order with the region
    that holds each. Unclosed, crossed and cut-off elements are accepted."""
    root = Region("page")
    blocks: list[tuple[Region, str]] = []
    regions, open_tags = [root], []  # open_tags: (tag, whether it opened a region)
    pieces: list[str] = []
    in_heading, in_link, at = 0, 0, 0

    def end_block() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            region = regions[-1]
            blocks.append((region, text))
            region.chars += len(text)
            region.headings += bool(in_heading)
            region.digest = crc32(text.encode("utf-8", "replace"), region.digest)

    def close(tags: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of ``tags`` and all inside it."""
        nonlocal in_heading, in_link
        for i in range(len(open_tags) - 1, -1, -1):
            if open_tags[i][0] in tags:
                for tag, has_region in open_tags[i:]:
                    in_heading -= tag in HEADINGS
                    in_link -= tag == "a"
                    if has_region:
                        regions.pop()
                del open_tags[i:]
                return
            if open_tags[i][0] in within:
                return

    def add_text(text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            if in_link:
                regions[-1].linked += len(text)

    for token in TOKEN.finditer(html):
        add_text(html[at : token.start()])
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            end_block()
        if token["end"]:
            close((tag,), frozenset() if tag in REGIONS else REGIONS)
            continue
        if tag in BLOCKS:
            close(("p",), REGIONS)
            if tag in ENDS_ITSELF:
                close(ENDS_ITSELF[tag], REGIONS)
        if tag == "a":
            close(("a",), REGIONS)
        if tag in VOID or token["attributes"].endswith("/") and tag not in BLOCKS:
            continue
        has_region = tag in REGIONS and len(regions) < MAX_DEPTH
        if has_region:
            region = _region(tag, token["attributes"])
            regions[-1].children.append(region)
            regions.append(region)
        open_tags.append((tag, has_region))
        in_heading += tag in HEADINGS
        in_link += tag == "a"
    add_text(html[at:])
    end_block()
    todo = [root]
    while todo:
        node = todo.pop()
        node.same = 1
        todo += node.children
    return root, blocks


def match_weight(a: Region, b: Region) -> int:
    """Simple tree matching: the largest pairing of two trees in which paired
    nodes have equal labels, paired parents and the same order. A pair weighs 2,
    1 more if both say the same and 1 more if both or neither have a heading,
    which decides between regions of one kind."""
    if a.label != b.label:
        return 0
    weight = 2 + (a.digest == b.digest and a.chars > 0) + (bool(a.headings) == bool(b.headings))
    return weight + (_paired(a.children, b.children)[0] if a.children and b.children else 0)


def _paired(a: list[Region], b: list[Region]) -> tuple[int, list[tuple[int, int]]]:
    """The best pairing of two lists of siblings, and its weight."""
    if [x.label for x in a] == [x.label for x in b]:
        return sum(match_weight(x, y) for x, y in zip(a, b)), [(i, i) for i in range(len(a))]
    gain = [[match_weight(x, y) for y in b] for x in a]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, row in enumerate(gain):
        for j, g in enumerate(row):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + g)
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return best[-1][-1], pairs[::-1]


def align(a: Region, b: Region) -> list[tuple[Region, Region]]:
    """Pairs of nodes of two trees whose roots correspond."""
    pairs = []
    todo = [(a, b)]
    while todo:
        x, y = todo.pop()
        pairs.append((x, y))
        todo += [(x.children[i], y.children[j]) for i, j in _paired(x.children, y.children)[1]]
    return pairs


def fold_runs(root: Region, longest: int = 6) -> Region:
    """Longer runs of equal siblings (entries of a list, comments) become one,
    so that trees of pages with more entries still agree."""
    todo = [root]
    while todo:
        node = todo.pop()
        kept: list[Region] = []
        run = 0
        for child in node.children:
            run = run + 1 if kept and kept[-1].label == child.label else 1
            if run > longest:
                absorb(kept[-1], child)
            else:
                kept.append(child)
        node.children = kept
        todo += kept
    return root


def absorb(node: Region, other: Region) -> None:
    """Add the text of ``other`` and all its regions to ``node``."""
    todo = [other]
    while todo:
        x = todo.pop()
        x.joined = node
        node.chars, node.linked, node.headings = node.chars + x.chars, node.linked + x.linked, node.headings + x.headings
        node.digest = crc32(x.digest.to_bytes(4, "little"), node.digest)
        todo += x.children


def merge(wrapper: Region, page: Region) -> Region:
    """``wrapper`` with another tree aligned to it and added. Regions that only
    one of them has are kept in their place. The most common text of a region is
    followed by majority vote, which also works for merged votes."""
    for a, b in align(wrapper, page):
        a.pages, a.chars, a.linked, a.headings = a.pages + b.pages, a.chars + b.chars, a.linked + b.linked, a.headings + b.headings
        if a.digest == b.digest:
            a.same += b.same
        elif a.same >= b.same:
            a.same -= b.same
        else:
            a.digest, a.same = b.digest, b.same - a.same
        pairs = _paired(a.children, b.children)[1]
        if len(pairs) < len(b.children):
            at, last, children = dict((j, i) for i, j in pairs), 0, []
            for j, child in enumerate(b.children):
                if j in at:
                    children += a.children[last : at[j] + 1]
                    last = at[j] + 1
                else:
                    children.append(child)
            a.children = children + a.children[last:]
    return wrapper
