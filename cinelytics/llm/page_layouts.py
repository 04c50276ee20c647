"""Labelled training pages: real page texts set in invented layouts.

Each layout puts an article among menus, notices, adverts and the like.  Names
and elements vary as they do between sites, and some say nothing, so that a
model has to use the shape of the text as well.
"""

from __future__ import annotations

from html import escape
from random import Random

MAIN = 'data-part="main"'
REST = 'data-part="rest"'

# Elements and class names that sites use for each part of a page.
_PARTS = {
    "menu": (["nav", "div", "ul"], ["nav", "menu", "main-menu", "breadcrumbs", "navbar"]),
    "header": (["header", "div"], ["header", "site-header", "masthead", "banner"]),
    "footer": (["footer", "div"], ["footer", "site-footer", "copyright", "bottom"]),
    "sidebar": (["aside", "div", "section"], ["sidebar", "widget", "related", "popular"]),
    "advert": (["div", "aside", "section", "p"], ["ad", "ads", "advert", "sponsored", "promo"]),
    "notice": (["div", "section", "p"], ["cookie-notice", "notice", "consent", "alert", "popup"]),
    "share": (["div", "ul"], ["share", "social", "newsletter", "subscribe"]),
    "comments": (["div", "section", "ol"], ["comments", "comment-list", "discussion", "replies"]),
    "form": (["form", "div"], ["search-form", "login", "contact-form", "signup"]),
}
_MAIN = (["article", "article", "main", "div", "section"], ["content", "article-body", "post", "entry-content", "story"])


def _element(rng: Random, choice: tuple[list[str], list[str]], inner: str, mark: str, nameless: float) -> str:
    tags, names = choice
    tag = rng.choice(tags)
    # A paragraph without a name is part of the article, so other parts that are paragraphs have one.
    plain = tag not in ("div", "section", "p", "ul", "ol") or (tag != "p" and rng.random() < nameless)
    name = "" if plain and rng.random() < 0.7 else f' {rng.choice(["class", "id"])}="{rng.choice(names)}"'
    return f"<{tag}{name} {mark}>{inner}</{tag}>"


def _part(rng: Random, part: str, phrase, nameless: float) -> str:
    """One part that is no main text."""
    links = lambda least, most: "".join(f'<li><a href="/">{phrase(1, 4)}</a></li>' for _ in range(rng.randint(least, most)))
    if part == "menu":
        inner = rng.choice([f"<ul>{links(3, 10)}</ul>", links(3, 8)])
    elif part == "header":
        inner = (rng.choice([f'<a href="/">{phrase(1, 4)}</a>', phrase(1, 4)])
                 + rng.choice(["", f"<p>{phrase(3, 9)}</p>", f"<h1>{phrase(1, 4)}</h1>"]))
    elif part == "footer":
        inner = "&copy; " + phrase(2, 25) + rng.choice(["", f"<ul>{links(2, 6)}</ul>", f"<p>{phrase(5, 20)}</p>"])
    elif part == "sidebar":
        inner = f"<h3>{phrase(1, 4)}</h3>" + rng.choice([f"<ul>{links(3, 9)}</ul>", f"<p>{phrase(8, 40)}</p>"])
    elif part == "comments":
        inner = f"<h3>{phrase(1, 3)}</h3>" + "".join(
            f"<{t}><p>{phrase(5, 45)}</p></{t}>" for t in [rng.choice(["div", "li"])] * rng.randint(1, 6))
    elif part == "form":
        inner = f"<label>{phrase(1, 4)}</label><input><p>{phrase(2, 12)}</p>"
    elif part == "share":
        inner = rng.choice([links(2, 5), phrase(4, 15)])
    else:
        inner = rng.choice([phrase(4, 30), f"<p>{phrase(4, 30)}</p>"])
    return _element(rng, _PARTS[part], inner, REST, nameless)


def labelled_page(rng: Random, paragraphs: list[str], words: list[str]) -> str:
    """A page whose article is ``paragraphs``; the other parts are made of ``words``."""
    def phrase(least: int, most: int) -> str:
        n = rng.randint(least, most)
        at = rng.randrange(max(1, len(words) - n))
        return escape(" ".join(words[at:at + n]))

    def some(parts: list[str], most: int, nameless: float = 0.04) -> list[str]:
        return [_part(rng, p, phrase, nameless) for p in rng.sample(parts, rng.randint(0, min(most, len(parts))))]

    end = rng.choice(["</p>", "</p>", ""])
    body = []
    for text in paragraphs:
        tag = rng.choice(["h2", "div", "blockquote"])
        body.append(f"<p {MAIN}>{escape(text)}{end}" if rng.random() < 0.9 else f"<{tag} {MAIN}>{escape(text)}</{tag}>")
        if rng.random() < 0.25:  # articles have very short paragraphs, too
            body.append(f"<p {MAIN}>{phrase(1, 5)}{end}")
        if rng.random() < 0.08:
            body.append(f"<ul {MAIN}>" + "".join(f"<li>{phrase(1, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
    if rng.random() < 0.7:
        title = f"<h1 {MAIN}>{phrase(3, 12)}</h1>"
        body.insert(0, title if rng.random() < 0.8 else f"<header {MAIN}>{title}</header>")
    if rng.random() < 0.3:
        body.insert(rng.randrange(len(body) + 1), rng.choice(some(["advert", "share", "sidebar", "menu"], 2, 0) or [""]))
    if rng.random() < 0.2:  # inside an article, what has no name belongs to it
        body += some(["comments", "share"], 2, 0)
    # Some pages have no element around the article.
    main = "".join(body) if rng.random() < 0.2 else _element(rng, _MAIN, "".join(body), MAIN, 0.3)
    top = some(["menu", "header", "advert", "notice", "form", "sidebar"], 5)
    tail = some(["comments", "advert", "sidebar", "share", "form", "menu", "notice"], 5) + some(["footer"], 1)
    inner = "".join([*top, main, *tail])
    frame = rng.choice(["", ' class="page"', ' id="wrapper"'])
    return f"<html><body>{inner if rng.random() < 0.5 else f'<div{frame}>{inner}</div>'}</body></html>"
