"""Cutting web pages into text blocks, each with the path of elements around it."""

from __future__ import annotations

import html
import re
import zlib
from functools import lru_cache
from typing import NamedTuple

PATH_BUCKETS = 4096

_COMMENT = r"<!--.*?(?:-->|\Z)"
_TAG = re.compile(
    _COMMENT + r"|<[!?][^>]*>"
    r"""|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<(?P<close2>/?)(?P<name2>[a-zA-Z][^\s/>]*)(?P<rest2>[^>]*)>", re.S)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template svg math iframe object canvas title head select textarea button".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that do not end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr img".split())
# A start tag that ends an open element of the same kind.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


class Block(NamedTuple):
    text: str
    path: tuple[int, ...]  # hashed names and marks of the elements around it, outermost first
    linked: float  # share of its characters inside links


@lru_cache(maxsize=100_000)
def _names(name: str, rest: str) -> tuple[int, ...]:
    """Hashes of an element's name and of the words in its class, id and role."""
    parts = {f"<{name}>"}
    for found in _MARKS.findall(rest):
        parts.update(w.lower() for w in _PART.findall("".join(found)))
    return tuple(sorted(zlib.crc32(p.encode()) % PATH_BUCKETS for p in parts))


def blocks(page: str | None) -> list[Block]:
    """Text blocks of a page in order, references decoded and white space folded. NULL has none.

    Broken markup is read as far as it makes sense: elements left open end with their parent.
    """
    page = page or ""
    out: list[Block] = []
    stack: list[tuple[str, tuple[int, ...]]] = []
    text: list[str] = []
    path: tuple[int, ...] = ()
    links = linked = size = at = 0

    def end() -> None:
        nonlocal text, linked, size
        body = " ".join(html.unescape("".join(text)).split())
        if body:
            out.append(Block(body, path, linked / max(size, 1)))
        text, linked, size = [], 0, 0

    while True:
        tag = _TAG.search(page, at)
        piece = page[at:tag.start() if tag else len(page)]
        if piece:
            if not size and not piece.isspace():
                path = tuple(h for _, names in stack for h in names)
            text.append(piece)
            if not piece.isspace():
                size += len(piece)
                linked += len(piece) * (links > 0)
        if not tag:
            end()
            return out
        at = tag.end()
        name = (tag["name"] or tag["name2"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            if name == "br":
                text.append(" ")
            else:
                end()
        if tag["close"] or tag["close2"]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    links -= sum(n == "a" for n, _ in stack[k:])
                    del stack[k:]
                    break
            continue
        rest = tag["rest"] or tag["rest2"] or ""
        if name in HIDDEN and not rest.endswith("/"):
            closing = re.compile(rf"</{re.escape(name)}\s*>" + ("|<body" if name == "head" else ""), re.I).search(page, at)
            at = len(page) if not closing else closing.start() if closing[0][1] != "/" else closing.end()
            continue
        if name in VOID:
            continue
        if name in CLOSES:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] in CLOSES[name]:
                    links -= sum(n == "a" for n, _ in stack[k:])
                    del stack[k:]
                    break
                if stack[k][0] not in INLINE:
                    break
        stack.append((name, _names(name, rest)))
        links += name == "a"
