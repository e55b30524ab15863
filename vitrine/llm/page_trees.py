"""HTML pages as trees of elements, with a feature row for every element that holds text."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from math import log1p

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*+>", re.S
)
#: A whole attribute with its value, so that names are never found inside other names or values.
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
UNSEEN = set("script style template noscript title head svg canvas iframe object textarea select option datalist button".split())
RAW = set("script style textarea title noscript iframe template".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
#: An opening tag of the first kind closes an open element of the second kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
PARAGRAPH_ENDS = set(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
BORDERS = set("article aside body div fieldset footer form header html main nav ol section table td th ul".split())

#: Elements that hold the whole page.
WHOLE = {"html", "body"}
#: First words of names that speak of other elements.
BESIDE = {"has", "no", "with", "without", "not"}

#: Name parts of tags, classes, ids and roles that tell what an element is for.
MAIN_WORDS = set("article body content entry main post story text".split())
SIDE_WORDS = set(
    "ad ads advert advertisement alert aside banner bar breadcrumb breadcrumbs comment comments consent cookie cookies dialog discussion "
    "disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted "
    "recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)


@dataclass
class Element:
    tag: str
    parent: Element | None
    names: frozenset[str] = frozenset()
    unseen: bool = False
    children: list[Element | str] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    tags: int = 0
    stops: int = 0


def parsed(html: str) -> Element:
    """The tree of a page; unclosed and misnested tags are closed where a browser would end their block."""
    root = at = Element("html", None)
    place = 0
    while place < len(html):
        found = TOKEN.search(html, place)
        if not found:
            _text(at, html[place:])
            break
        _text(at, html[place : found.start()])
        place = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            up = at
            while up and up.tag != tag and not (tag in INLINE and up.tag in BORDERS):
                up = up.parent
            if up and up.parent and up.tag == tag:
                at = up.parent
            continue
        closing = CLOSES.get(tag, {"p"} if tag in PARAGRAPH_ENDS else set())
        up = at
        while up.parent and up.tag not in closing and up.tag not in BORDERS:
            up = up.parent
        if up.parent and up.tag in closing:
            at = up.parent
        values = {a[0].lower(): a[1] or a[2] or a[3] for a in ATTRIBUTE.findall(found["attrs"])}
        style = values.get("style", "").replace(" ", "").lower()
        hidden = "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in style
        new = Element(tag, at, purpose(tag, [values.get(k, "") for k in ("class", "id", "role")]), hidden or tag in UNSEEN)
        at.children.append(new)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, place)
            place = end.end() if end else len(html)
        elif tag not in VOID:
            at = new
    return root


def purpose(tag: str, named: list[str]) -> frozenset[str]:
    """The words of an element's tag, classes, id and role.

    Names such as no-sidebar or has-comments tell what is beside an element, not
    what it is, and those of the whole page tell nothing about its parts.
    """
    words = {tag}
    for name in " ".join(named).split() if tag not in WHOLE else ():
        parts = [w.lower() for w in NAME_PART.findall(name)]
        if parts and parts[0] not in BESIDE:
            words.update(parts)
    return frozenset(words)


def _text(at: Element, text: str) -> None:
    if text:
        at.children.append(unescape(text))


def measured(root: Element) -> list[Element]:
    """All seen elements, parents first, with text length, linked text, tags and sentence ends of their subtrees."""
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        order.append(element)
        stack += [c for c in reversed(element.children) if isinstance(c, Element) and not c.unseen]
    for element in reversed(order):
        own = "".join(c for c in element.children if isinstance(c, str))
        element.chars += len("".join(own.split()))
        element.stops += sum(own.count(c) for c in ".,;!?。，、")
        element.linked = element.chars if element.tag == "a" else element.linked
        if element.parent:
            up = element.parent
            up.chars += element.chars
            up.linked += element.linked
            up.tags += element.tags + 1
            up.stops += element.stops
    return order


def judged_elements(root: Element) -> list[Element]:
    """The elements with text that are kept or left out as a whole, parents first.

    These are all blocks but the page itself, and the inline elements that have a
    class, id or role.
    """
    return [e for e in measured(root) if e.chars and e.tag not in WHOLE and (e.tag not in INLINE or len(e.names) > 1)]


def features(elements: list[Element]) -> list[list[float]]:
    """One row per element: subtree density, attribute words, depth and sibling statistics."""
    if not elements:
        return []
    total = max(e.chars for e in elements)
    depth: dict[int, int] = {}
    side_above: dict[int, int] = {}
    main_above: dict[int, int] = {}
    rows = []
    for e in elements:
        up = id(e.parent)
        depth[id(e)] = depth.get(up, 0) + 1
        side, main = len(e.names & SIDE_WORDS), len(e.names & MAIN_WORDS)
        rows.append((e, side, main, side_above.get(up, 0), main_above.get(up, 0)))
        side_above[id(e)] = side_above.get(up, 0) + side
        main_above[id(e)] = main_above.get(up, 0) + main
    siblings: dict[int, list[Element]] = {}
    for e in elements:
        siblings.setdefault(id(e.parent), []).append(e)
    place = {id(e): (i, len(group), sum(s.chars for s in group)) for group in siblings.values() for i, e in enumerate(group)}
    out = []
    for e, side, main, side_up, main_up in rows:
        at, count, around = place[id(e)]
        out.append(
            [
                log1p(e.chars), e.chars / total, e.linked / e.chars, e.chars / (e.tags + 1), 100 * e.stops / e.chars,
                side, main, side_up, main_up, depth[id(e)], at / count, count, e.chars / around,
                float(e.tag == "p"), float(e.tag in ("ul", "ol", "li")), float(e.tag[0] == "h" and e.tag[1:].isdigit()),
            ]
        )
    return out


def kept_text(root: Element, elements: list[Element], odds: list[float]) -> str:
    """The text of the elements chosen by their log odds of being main text.

    An element that is left out takes everything below it along, so no choice
    contradicts one above it.  Among all such choices the likeliest is taken.
    """
    score = {id(e): o for e, o in zip(elements, odds, strict=True)}
    below: dict[int, float] = {}
    chosen: set[int] = set()
    for e in reversed(elements):
        gain = score[id(e)] + below.get(id(e), 0.0)
        if gain > 0:
            chosen.add(id(e))
            below[id(e.parent)] = below.get(id(e.parent), 0.0) + gain
    pieces: list[str] = []
    stack: list[Element | str] = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            pieces.append(node)
        elif not node.unseen and (id(node) not in score or id(node) in chosen):
            if node.tag in INLINE:
                stack += reversed(node.children)
            else:
                stack += [" ", *reversed(node.children), " "]
    return " ".join("".join(pieces).split())
