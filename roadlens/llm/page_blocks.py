"""Cut a web page into its leaf blocks: text with the path of open elements."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)"
    r"|<[!?/][^>]*+>?",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PIECES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that stand in a line of text and don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that the start of a like one closes.
_CLOSES = {x: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for x in group}
#: Longest path that a block carries as it is.
_DEEP = 64


class Block(NamedTuple):
    """``path`` has a tuple for each open element: its tag, then the first dozen
    words of its class, id and role.  On a very deep path like elements stand
    once, so that it stays short.  ``linked`` counts characters inside links."""

    path: tuple[tuple[str, ...], ...]
    text: str
    linked: int


def _element(tag: str, attributes: str) -> tuple[str, ...]:
    names = " ".join(next(filter(None, found), "") for found in _NAMES.findall(attributes)) if attributes else ""
    return (tag, *(x.lower() for x in _PIECES.findall(names)[:12]))


def blocks(html: str | None) -> list[Block]:
    """The blocks that hold text, in page order.  White space in a block is one
    blank, and character references are decoded."""
    out: list[Block] = []
    path: list[tuple[str, ...]] = []
    unlike: list[tuple[tuple[str, ...], ...]] = []  # for each of them, the different ones down to it
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    linked, in_link, done = 0, False, 0
    html = html or ""

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split()) if pieces else ""
        if text:
            out.append(Block(tuple(path) if len(path) <= _DEEP else (*unlike[-1], path[-1]), text, linked))
        pieces.clear()
        linked = 0

    def close_element() -> str:
        tag = path.pop()[0]
        unlike.pop()
        opened[tag] -= 1
        return tag

    for token in _TOKEN.finditer(html):
        if token.start() > done:
            pieces.append(html[done : token.start()])
            linked += in_link * (token.start() - done)
        done = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not token["end"]
            elif tag == "br":
                pieces.append(" ")
            continue
        close_block()
        in_link = False
        if token["end"]:
            if opened[tag]:
                while close_element() != tag:
                    pass
        elif tag not in VOID:
            if path and path[-1][0] in _CLOSES.get(tag, ()) or path and path[-1][0] == "p":
                close_element()
            element, above = _element(tag, token["attributes"]), unlike[-1] if unlike else ()
            unlike.append(above if element in above or len(above) == _DEEP else (*above, element))
            path.append(element)
            opened[tag] += 1
    if done < len(html):
        pieces.append(html[done:])
    close_block()
    return out
