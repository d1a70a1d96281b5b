"""Labelled web pages for training, made up by rule: their words mean nothing.

``data-main`` marks the element that holds the main text, ``data-other`` what
does not belong to it inside.
"""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ren ta su vor el in do pra ne shi gu bel or".split()
OTHER = {
    "header": ["header", "masthead", "top", "banner", "branding", "site header"],
    "nav": ["nav", "menu", "navbar", "breadcrumb", "navigation", "main menu"],
    "aside": ["sidebar", "aside", "related", "widget", "recommended", "more stories"],
    "footer": ["footer", "copyright", "site footer", "bottom", "legal"],
    "section": ["comments", "comment list", "discussion", "responses", "comment thread", "disqus thread"],
    "form": ["newsletter", "signup", "search", "subscribe", "login", "contact form"],
    "div": ["ad", "ads", "advert", "sponsored", "promo", "cookie notice", "notice", "alert", "popup", "modal", "consent",
            "share", "social", "tags", "pagination", "advertisement", "cookie banner", "gdpr"],
}
MAIN = ["content", "article", "post", "entry content", "main", "story", "text", "article body", "post body", "page content"]


class _Writer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        own = ["".join(self.random.choices(SYLLABLES, k=self.random.randint(1, 4)))
               for _ in range(self.random.randint(least, most))]
        return " ".join(own).capitalize() + self.random.choice([".", ".", "", "?"])

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def links(self) -> str:
        items = "".join(f'<li><a href="/x">{self.words(1, 3)}</a></li>' for _ in range(self.random.randint(2, 8)))
        return f"<ul>{items}</ul>"

    def other(self, tag: str, mark: str = "") -> str:
        """A part that is not main text, named by its tag, its class, or both."""
        name = self.random.choice(OTHER[tag])
        plain = tag != "form" and self.chance(0.5)
        named = f' {self.random.choice(["class", "id"])}="{name.replace(" ", self.random.choice("-_ "))}"'
        named = named if plain or self.chance(0.4) else ""
        if tag == "section" or tag == "div":
            named = named or f' class="{name}"'
        body = {
            "nav": self.links, "aside": lambda: f"<h3>{self.words(1, 4)}</h3>" + (self.links() if self.chance(0.6) else
                                                                               f"<p>{self.words(5, 40)}</p>"),
            "section": lambda: "".join(f'<div class="comment"><b>{self.words(1, 2)}</b><p>{self.words(4, 60)}</p></div>'
                                       if self.chance(0.7) else f"<p>{self.words(4, 60)}</p>"
                                       for _ in range(self.random.randint(1, 5))),
            "form": lambda: f"<label>{self.words(1, 5)}</label><p>{self.words(3, 12)}</p><button>{self.words(1, 2)}</button>",
        }.get(tag, lambda: self.words(3, 30) if self.chance(0.6) else f"<p>{self.words(4, 40)}</p>")()
        return f"<{'div' if plain else tag}{named}{mark}>{body}</{'div' if plain else tag}>"

    def blocks(self) -> str:
        blocks = [f"<h1>{self.words(3, 10)}</h1>"] if self.chance(0.8) else []
        longest = self.random.choice([5, 20, 120])
        for _ in range(self.random.randint(1, 9)):
            kind, text = self.random.random(), self.words(1, longest)
            if kind < 0.7:
                text = f"<b>{text}</b>" if self.chance(0.15) else text
                text += f' <a href="/y">{self.words(1, 4)}</a> {self.words(2, 20)}' if self.chance(0.2) else ""
                blocks.append(f"<p>{text}</p>")
            elif kind < 0.78:
                blocks.append(f"<h2>{self.words(1, 6)}</h2>")
            elif kind < 0.86:
                tag = self.random.choice(["ul", "ol"])
                blocks.append(f"<{tag}>" + "".join(f"<li>{self.words(2, 20)}</li>" for _ in range(3)) + f"</{tag}>")
            elif kind < 0.92:
                blocks.append(f"<{(t := self.random.choice(['blockquote', 'pre', 'div', 'figure']))}>{text}</{t}>")
            elif kind < 0.95:
                blocks.append(f"<table><tr><td>{self.words(1, 4)}</td><td>{self.words(1, 4)}</td></tr></table>")
            else:
                blocks.append(self.other(self.random.choice(["div", "aside", "form"]), " data-other"))
        if self.chance(0.3):
            blocks.append(self.other("section", " data-other"))
        return "".join(blocks)

    def main(self) -> str:
        tag = self.random.choice(["article", "article", "main", "div", "section"])
        named = "" if tag in ("article", "main") and self.chance(0.7) else f' class="{self.random.choice(MAIN)}"'
        return f"<{tag}{named} data-main>{self.blocks()}</{tag}>"

    def small(self) -> str:
        """A page of one or two paragraphs, perhaps with a link or two around them."""
        link = f'<a href="/">{self.words(1, 2)}</a>'
        before = self.random.choice(["", "", f"<nav>{link}</nav>", f"<header>{link}</header>", f"<p>{link}</p>", self.other("aside"), self.other("div")])
        text = "".join(f"<p data-main>{self.words(3, 40)}</p>" for _ in range(self.random.choice([1, 1, 2])))
        text = f"<h1 data-main>{self.words(1, 8)}</h1>{text}" if self.chance(0.3) else text
        text = f"<div data-main>{text}</div>" if self.chance(0.3) else text
        after = f"<footer>{self.words(1, 6)}</footer>" if self.chance(0.3) else ""
        return f"<body>{before}{text}{after}</body>" if self.chance(0.6) else f"{before}{text}{after}"

    def page(self) -> str:
        if self.chance(0.1):
            return f"<body data-main>{self.blocks()}{self.other('footer', ' data-other') if self.chance(0.5) else ''}</body>"
        before = [self.other(t) for t in ("header", "nav", "div", "form") if self.chance(0.6)]
        after = [self.other(t) for t in ("section", "aside", "div", "form", "footer") if self.chance(0.55)]
        inner = "".join([*before, self.main(), *after])
        wrapped = f'<div class="{self.random.choice(["wrapper", "container", "page", "site"])}">{inner}</div>'
        return f"<html><body>{wrapped if self.chance(0.4) else inner}</body></html>"


def labelled_pages(count: int = 400, seed: int = 11) -> list[str]:
    """``count`` usual pages, and a small one after every fourth."""
    writers = [_Writer(seed * 100_003 + i) for i in range(count)]
    return [page for i, w in enumerate(writers) for page in ([w.page()] if i % 4 else [w.page(), w.small()])]
