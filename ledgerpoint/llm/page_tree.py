"""Block structure of an HTML page: its elements, and the text blocks they hold."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# A tag with quoted or plain attributes; failing that, anything up to the next ``>``.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""")
ATTRIBUTE_WORDS = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")

# Elements that run within a line of text; all others start and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd mark nobr q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.
HIDDEN = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE)
          for name in "script style title noscript template iframe object svg math textarea".split()}
# An element that starts also ends open elements of these names, up to the nearest of the second.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    words: tuple[str, ...] = ()


@dataclass
class Page:
    """Block-level elements in page order, each after its parent, and the text blocks.

    A block has the number of its element, its text, and how much of that is links.
    """

    elements: list[Element] = field(default_factory=lambda: [Element("", -1, 0)])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Read a page leniently: unclosed, misplaced and cut-off tags never fail."""
    page = Page()
    stack = [0]
    # Open elements by tag, so that a deep page isn't searched for tags that it doesn't have open.
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = links = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            page.blocks.append((stack[-1], text, min(linked, len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        text = unescape(text)
        parts.append(text)
        linked += len(text) if links else 0

    def close(names: set[str], within: set[str]) -> None:
        if not any(opened[name] for name in names):
            return
        for place in range(len(stack) - 1, 0, -1):
            tag = page.elements[stack[place]].tag
            if tag in names:
                opened.subtract(page.elements[i].tag for i in stack[place:])
                del stack[place:]
                return
            if tag in within:
                return

    while True:
        start = html.find("<", at)
        if start < 0:
            add(html[at:])
            break
        add(html[at:start])
        following = html[start + 1:start + 2]
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = len(html) if end < 0 else end + 3
            continue
        if following in ("!", "?"):
            end = html.find(">", start)
            at = len(html) if end < 0 else end + 1
            continue
        match = TAG.match(html, start)
        if not match:
            # A tag that is cut off ends the page; a lone ``<`` is text.
            cut = following.isalpha() or following == "/"
            if not cut:
                parts.append("<")
            at = len(html) if cut else start + 1
            continue
        at = match.end()
        closing, name, attributes = match.groups()[:3] if match[2] else match.groups()[3:]
        name = name.lower()
        if name in HIDDEN and not closing:
            end = HIDDEN[name].search(html, at)
            at = end.end() if end else len(html)
        elif name in INLINE:
            if name == "a":
                links = 0 if closing else 1
            elif name == "br":
                parts.append(" ")
        elif closing:
            end_block()
            links = 0
            close({name}, set())
        else:
            end_block()
            links = 0
            close({"p"}, {"td", "th", "table", "button"})
            if name in ENDS:
                close(*ENDS[name])
            if name not in VOID:
                words = " ".join("".join(found) for found in ATTRIBUTE_WORDS.findall(attributes)) if attributes else ""
                page.elements.append(Element(name, stack[-1], len(stack), tuple(WORD.findall(words.lower()))))
                stack.append(len(page.elements) - 1)
                opened[name] += 1
    end_block()
    return page
