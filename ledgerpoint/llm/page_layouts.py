"""Made-up pages with known main text, to train the page classifier on.

Pages are put together at random from the parts that web pages have.  Every block
of main text starts with ``MARK``, so the parsed page shows which elements hold
main text.  Words are random, so that only the structure can be learnt.
"""

from __future__ import annotations

import random

MARK = "\u2060"
BOILERPLATE = {
    "nav": ["nav", "menu", "navbar", "breadcrumb", "topnav", "navigation"],
    "header": ["header", "masthead", "site-header", "topbar", "branding"],
    "footer": ["footer", "site-footer", "copyright", "colophon"],
    "aside": ["sidebar", "widget", "related", "aside", "recommended", "trending"],
    "ad": ["ad", "ads", "advert", "sponsored", "promo", "banner", "advertisement"],
    "notice": ["cookie", "notice", "consent", "alert", "gdpr", "popup", "newsletter", "subscribe", "disclaimer"],
    "comments": ["comments", "comment-list", "responses", "replies", "discussion", "disqus"],
    "share": ["share", "social", "tags", "meta", "byline", "tools"],
}
CONTENT = ["content", "article", "post", "entry-content", "story", "main", "article-body", "text", "post-body"]


def sample_page(rng: random.Random) -> str:
    """One page; a part may stand before, after or within the main text.  Some pages have few other parts, or none."""
    main = _main(rng)
    often = rng.choice([0.5, 0.5, 0.5, 0.15, 0.0])
    before = [_part(rng, kind) for kind in ("notice", "header", "nav", "ad", "share") if rng.random() < often]
    after = [_part(rng, kind) for kind in ("share", "form", "comments", "aside", "ad", "notice", "footer")
             if rng.random() < often]
    if rng.random() < 0.6 * often:
        before.append(_part(rng, "aside"))
    if rng.random() < 0.5:
        rng.shuffle(before)
    middle = "".join(before[1:]) + main + "".join(after[:-1])
    if rng.random() < 0.4:
        middle = f'<div{_named(rng, ["wrapper", "page", "container", "row", "layout"])}>{middle}</div>'
    return "<html><body>" + "".join(before[:1]) + middle + "".join(after[-1:]) + rng.choice(["</body></html>", ""])


def _words(rng: random.Random, least: int, most: int) -> str:
    count = int(least * (most / least) ** rng.random())
    text = " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyzéäñ") for _ in range(rng.randint(1, 10)))
                    + rng.choice(["", "", "", "", "", ",", "."]) for _ in range(count))
    return text.capitalize() + rng.choice([".", ".", ""])


def _named(rng: random.Random, names: list[str], chance: float = 1.0) -> str:
    return f' {rng.choice(["class", "id"])}="{rng.choice(names)}"' if rng.random() < chance else ""


def _links(rng: random.Random, most: int = 12) -> str:
    links = [f'<a href="#">{_words(rng, 1, 4)}</a>' for _ in range(rng.randint(1, most))]
    return f"<ul><li>{'</li><li>'.join(links)}</li></ul>" if rng.random() < 0.7 else " | ".join(links)


def _part(rng: random.Random, kind: str) -> str:
    """A part of a page that is not main text."""
    if kind == "form":
        return (f'<form action="#"><label>{_words(rng, 1, 6)}</label><p>{_words(rng, 2, 30)}</p>'
                f'<select><option>{_words(rng, 1, 3)}<option>{_words(rng, 1, 3)}</select>'
                f'<button>{_words(rng, 1, 2)}</button></form>')
    prose = lambda: "".join(f"<p>{_words(rng, 3, 80)}</p>" for _ in range(rng.randint(1, 3)))
    inner = {
        "nav": lambda: _links(rng),
        "header": lambda: rng.choice(["", f"<h1>{_words(rng, 1, 6)}</h1>", f"<p>{_words(rng, 1, 10)}</p>"]) + _links(rng, 5),
        "footer": lambda: f"&copy; {_words(rng, 2, 40)}" + rng.choice(["", _links(rng, 6), prose()]),
        "aside": lambda: f"<h3>{_words(rng, 1, 5)}</h3>" + rng.choice([_links(rng), prose()]),
        "ad": lambda: rng.choice([_words(rng, 2, 60), prose(), f'<a href="#">{_words(rng, 2, 12)}</a>']),
        "notice": lambda: rng.choice([_words(rng, 3, 60), prose()]) + rng.choice(["", f"<button>{_words(rng, 1, 2)}</button>"]),
        "comments": lambda: f"<h2>{_words(rng, 1, 4)}</h2>" + "".join(
            f'<{tag}{_named(rng, ["comment", "reply", "comment-body"], 0.7)}><b>{_words(rng, 1, 2)}</b> '
            f"{rng.choice([_words(rng, 2, 80), prose()])}</{tag}>"
            for tag in [rng.choice(["div", "li", "article"])] for _ in range(rng.randint(1, 6))),
        "share": lambda: rng.choice([_links(rng, 5), _words(rng, 1, 12)]),
    }[kind]()
    own = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "comments": "section"}.get(kind, "div")
    if own not in ("div", "section") and rng.random() < 0.6:
        return f"<{own}{_named(rng, BOILERPLATE[kind], 0.3)}>{inner}</{own}>"
    return f"<{own}{_named(rng, BOILERPLATE[kind])}>{inner}</{own}>"


def _main(rng: random.Random) -> str:
    """The article: title, paragraphs, and sometimes lists, tables, quotes or an advert between them."""
    text = lambda least, most: MARK + _words(rng, least, most)
    blocks = [f"<h1>{text(1, 15)}</h1>"] if rng.random() < 0.7 else []
    for _ in range(rng.randint(1, 14)):
        kind = rng.random()
        if kind < 0.72:
            inner = text(1, 250)
            if rng.random() < 0.2:
                inner = f'{text(1, 60)} <a href="#">{_words(rng, 1, 5)}</a> {_words(rng, 1, 40)}'
            blocks.append(rng.choice([f"<p>{inner}</p>", f"<p>{inner}</p>", f"<p><b>{inner}<br>", f"<div>{inner}</div>"]))
        elif kind < 0.8:
            blocks.append(f"<h2>{text(1, 8)}</h2>")
        elif kind < 0.87:
            blocks.append("<ul>" + "".join(f"<li>{text(1, 30)}</li>" for _ in range(rng.randint(1, 6))) + "</ul>")
        elif kind < 0.9:
            blocks.append("<table><tr>" + "".join(f"<td>{text(1, 6)}</td>" for _ in range(rng.randint(1, 6))) + "</table>")
        elif kind < 0.94:
            blocks.append(f"<blockquote>{text(3, 60)}</blockquote>")
        else:
            blocks.append(_part(rng, rng.choice(["ad", "share", "notice", "aside"])))
    article = "".join(blocks)
    if rng.random() < 0.45:  # without an element that tells what it is
        return rng.choice([article, article, f"<div>{article}</div>", f"<table><tr><td>{article}</td></tr></table>"])
    tag, names = rng.choice([("article", 0.3), ("main", 0.3), ("div", 1.0), ("section", 1.0), ("article", 0.0)])
    return f"<{tag}{_named(rng, CONTENT, names)}>{article}</{tag}>"
