"""A light tree of a page's block elements, with their text."""

from __future__ import annotations

import html
import re
from functools import lru_cache
from typing import NamedTuple

#: A comment, a tag, or a declaration. Only a quote that begins an attribute's value hides a '>'.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>", re.S)
ATTRIBUTES = re.compile(r"\b(class|id|role|aria-label|hidden|itemprop)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is no text of the page.
SILENT = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "head", "select", "textarea", "title", "audio", "video"}
END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in SILENT}
#: Elements whose content holds no tags: it ends at the next closing tag of the same name.
RAW = {"script", "style", "textarea", "title"}
#: Elements that start a block; all others are part of the line they stand in.
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = {"hr"}
#: What an opening element closes, if it is open: nothing of the second set lies between.
CLOSES = {
    **dict.fromkeys(BLOCKS - {"html", "body", "td", "th", "tr", "tbody", "thead", "tfoot", "li", "dt", "dd", "button", "label", "caption"}, ({"p"}, {"button", "td", "th", "caption"})),
    "li": ({"li", "p"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
    "td": ({"td", "th", "p"}, {"table"}), "th": ({"td", "th", "p"}, {"table"}), "tr": ({"tr", "td", "th", "p"}, {"table"}),
    "tbody": ({"tbody", "thead", "tr"}, {"table"}), "tfoot": ({"tbody", "thead", "tr"}, {"table"}),
}


class Node(NamedTuple):
    parent: int
    tag: str
    #: Words of class, id, role and label.
    words: tuple[str, ...]


class Page(NamedTuple):
    nodes: list[Node]
    #: Blocks in page order: node, text, characters inside links.
    blocks: list[tuple[int, str, int]]


def names(attributes: str) -> tuple[str, ...]:
    """Words of the class, id, role and label among an element's attributes."""
    return tuple(w.lower() for a in ATTRIBUTES.finditer(attributes) for w in WORD.findall(a[2] or a[3] or a[4] or a[1]))


#: The pages of a site repeat their elements; only short attributes are remembered.
known_names = lru_cache(maxsize=1 << 14)(names)


def parse(page: str) -> Page:
    """Block elements of a page and their text; node 0 stands for the page itself.

    Character references are decoded, white space inside a block is one space, blocks without text are left out.
    Unclosed and misplaced elements are repaired roughly as browsers do: text or a block ends an open head, and an element without
    text of its own that is never closed hides nothing, but for scripts and the like.
    """
    nodes, blocks = [Node(-1, "", ())], []
    stack, parts = [0], []
    silent, in_head, links, linked, at = None, False, 0, 0, 0
    unclosed: set[str] = set()

    def hides(m: re.Match, tag: str) -> bool:
        """Whether an element that opens here hides what follows, up to its end."""
        if m[1] or m[3].endswith("/") or tag in unclosed:
            return False
        if tag not in RAW and not END[tag].search(page, m.end()):
            unclosed.add(tag)
            return False
        return True

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((stack[-1], text, min(linked, len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if "&" in text:
            text = html.unescape(text)
        parts.append(text)
        if links:
            linked += len(text.strip())

    tokens = TOKEN.finditer(page)
    while m := next(tokens, None):
        tag = m[2].lower() if m[2] else None
        if tag in RAW and not m[1] and not m[3].endswith("/"):
            end = END[tag].search(page, m.end())
            if end:
                tokens = TOKEN.finditer(page, end.start())
        if silent:
            if tag == silent and m[1]:
                silent, at = None, m.end()
            continue
        if in_head:
            if page[at : m.start()].strip() or tag in BLOCKS and tag != "html":
                in_head = False
            else:
                at = m.end()
                if tag == "head" and m[1]:
                    in_head = False
                elif tag in SILENT and hides(m, tag):
                    silent = tag
                continue
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        if tag is None:
            continue
        if tag in BLOCKS:
            end_block()
            if m[1]:
                for i in range(len(stack) - 1, 0, -1):
                    if nodes[stack[i]].tag == tag:
                        del stack[i:]
                        links = 0
                        break
                continue
            closes, within = CLOSES.get(tag, ((), ()))
            cut = None
            for i in range(len(stack) - 1, 0, -1):
                own = nodes[stack[i]].tag
                if own in within:
                    break
                if own in closes:
                    cut = i
            if cut:
                del stack[cut:]
            words = () if not m[3] else known_names(m[3]) if len(m[3]) < 200 else names(m[3])
            nodes.append(Node(stack[-1], tag, words))
            if tag not in EMPTY:
                stack.append(len(nodes) - 1)
        elif tag == "head":
            in_head = not m[1]
        elif tag in SILENT:
            if hides(m, tag):
                silent = tag
        elif tag == "a":
            links = 0 if m[1] else 1
        elif tag == "br":
            parts.append(" ")
    if not silent and at < len(page):
        add(page[at:])
    end_block()
    return Page(nodes, blocks)
