"""Labelled web pages for training the main-text model, drawn from common page layouts.

The pages are made up: each puts invented sentences into a random layout whose parts
are known to be article or not.
"""

from __future__ import annotations

import random

#: Names that sites give to the parts around an article, by the element that often holds them.
AROUND = {
    "nav": ("nav", "menu", "navbar", "breadcrumb", "pagination", "toc"),
    "header": ("header", "masthead", "topbar", "branding", "logo"),
    "footer": ("footer", "copyright", "legal", "bottom", "colophon"),
    "aside": ("sidebar", "aside", "related", "recommended", "trending", "widget", "popular"),
    "form": ("form", "search", "login", "subscribe", "newsletter", "signup"),
    "div": ("ad", "ads", "advert", "advertisement", "banner", "sponsor", "sponsored", "promo", "cookie", "consent", "notice", "alert", "popup", "modal", "social", "share"),
    "section": ("comments", "comment", "replies", "reply", "respond", "discussion", "disqus"),
}
ARTICLE = ("article", "content", "post", "entry", "main", "story", "body", "text")
_SYLLABLES = ("an", "be", "cor", "del", "er", "fi", "gra", "ho", "in", "ka", "lo", "mer", "no", "or", "pa", "ri", "sta", "to", "un", "ver")

#: Marks elements of the article in a labelled page.
MARK = "data-main"


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(_SYLLABLES) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def _prose(rng: random.Random) -> str:
    return " ".join(_words(rng, rng.randrange(2, 25)).capitalize() + "." for _ in range(rng.choice((1, 1, 2, 4, 8))))


def _named(rng: random.Random, tag: str, names: tuple[str, ...], unnamed: float) -> str:
    """A start tag that shows what it holds by its name, its class or its id, but for a share without any sign."""
    if rng.random() < unnamed:  # as in a language that the lists above don't cover
        return f'div class="{_words(rng, 1)}"' if rng.random() < 0.6 else "div"
    if tag in ("div", "section") or rng.random() < 0.4:
        name = rng.choice(names) + rng.choice(("", "", "-box", "-inner", "_1"))
        return f'{rng.choice((tag, "div"))} {rng.choice(("class", "id"))}="{name}"'
    return tag


def _around(rng: random.Random, unnamed: float) -> str:
    tag = rng.choice([*AROUND])
    start = _named(rng, tag, AROUND[tag], unnamed)
    if tag == "nav" or rng.random() < 0.25:
        inner = "<ul>" + "".join(f'<li><a href="/{i}">{_words(rng, rng.randrange(1, 4))}</a></li>' for i in range(rng.randrange(2, 9))) + "</ul>"
    elif tag == "section":
        inner = "".join(f'<div class="{rng.choice(("comment", "reply", "item"))}"><p>{_prose(rng)}</p></div>' for _ in range(rng.randrange(1, 5)))
    elif tag == "form":
        inner = f"<label>{_words(rng, 2)}</label><input><button>{_words(rng, 1)}</button>"
    else:
        inner = rng.choice((_prose(rng), f"<p>{_prose(rng)}</p>", f"<h3>{_words(rng, 3)}</h3><p>{_prose(rng)}</p>", f"&copy; {_words(rng, 3)}"))
    return f"<{start}>{inner}</{start.split()[0]}>"


def _article(rng: random.Random, unnamed: float) -> str:
    mark = f" {MARK}"
    start = rng.choice(("article", "main", _named(rng, "div", ARTICLE, unnamed), _named(rng, "section", ARTICLE, unnamed)))
    heading = lambda *tags: (tag := rng.choice(tags)) and f"<{tag}{mark}>{_words(rng, rng.randrange(2, 12))}</{tag}>"
    parts = [heading("h1", "h1", "h2")] if rng.random() < 0.8 else []
    for _ in range(rng.choice((1, 1, 2, 4, 7, 13))):
        kind = rng.random()
        if kind < 0.8:
            parts.append(f"<p{mark}>{_prose(rng)}</p>")
        elif kind < 0.86:
            parts.append(f"<ul{mark}>" + "".join(f"<li{mark}>{_words(rng, rng.randrange(2, 15))}</li>" for _ in range(3)) + "</ul>")
        elif kind < 0.88:
            parts.append(f"<ul{mark}>" + "".join(f'<li{mark}><a href="/{i}">{_words(rng, rng.randrange(2, 9))}</a></li>' for i in range(3)) + "</ul>")
        elif kind < 0.91:
            parts.append(f"<blockquote{mark}><p{mark}>{_prose(rng)}</p></blockquote>")
        elif kind < 0.95:
            parts.append(heading("h2", "h3", "h3", "h4"))
        else:
            parts.append(_around(rng, unnamed))
    if rng.random() < unnamed:
        return "".join(parts)  # straight into whatever holds the page
    return f"<{start}{mark}>{''.join(parts)}</{start.split()[0]}>"


def labelled_pages(count: int, seed: int = 1, unnamed: float = 0.0) -> list[str]:
    """Pages whose article elements carry the attribute ``MARK``.

    A share ``unnamed`` of their parts shows by no tag or name what it is.
    """
    rng, pages = random.Random(seed), []
    for _ in range(count):
        fewest = 0 if rng.random() < unnamed else 1
        before, after = ([_around(rng, unnamed) for _ in range(rng.randrange(fewest, 5))] for _ in range(2))
        parts = [*before, _article(rng, unnamed), *after]
        inner = "".join(parts)
        for _ in range(rng.choice((0, 0, 1, 2, 4))):
            inner = f'<div{rng.choice(("", ' class="wrapper"', ' class="container"', ' id="page"', ' class="row"'))}>{inner}</div>'
        pages.append(f"<html><head><title>{_words(rng, 4)}</title></head><body>{inner}</body></html>")
    return pages
