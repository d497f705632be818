"""Labelled training pages, drawn from the layouts that articles and their surroundings commonly have.

The texts are invented words; only their lengths, punctuation and links matter.
"""

from __future__ import annotations

import random

MAIN_WRAPPERS = (
    "<article>{}</article>",
    "<article class='post'>{}</article>",
    "<main>{}</main>",
    "<main><article>{}</article></main>",
    "<div class='content'>{}</div>",
    "<div id='main-content'><div class='article-body'>{}</div></div>",
    "<section class='entry-content'>{}</section>",
    "<div class='story'>{}</div>",
    "<div class='page'><div class='text'>{}</div></div>",
    "<div>{}</div>",
)
# Names of each kind of surroundings, as page authors use them.
ADVERT = ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "ad-slot")
NOTICE = ("cookie", "cookie-notice", "notice", "consent", "alert", "gdpr", "paywall", "subscribe-notice")
SIDEBAR = ("sidebar", "side", "widget", "related", "recommended", "popular", "more-stories")
COMMENTS = ("comments", "comment-list", "discussion", "responses", "reader-comments")
SHARE = ("share", "social", "breadcrumb", "breadcrumbs", "tags", "meta", "pagination")
FORMS = ("search", "newsletter", "signup", "login", "contact")


class PageWriter:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.main: set[str] = set()

    def words(self, low: int, high: int) -> str:
        letters = "etaoinshrdlucmf"
        n = self.random.randint(low, high)
        return " ".join("".join(self.random.choices(letters, k=self.random.randint(2, 9))) for _ in range(n))

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(3, 18).capitalize() + self.random.choice("....?!") for _ in range(self.random.randint(low, high)))

    def kept(self, text: str) -> str:
        self.main.add(text)
        return text

    def links(self, low: int, high: int, item: str = "<li><a href='/x'>{}</a></li>") -> str:
        return "".join(item.format(self.words(1, 6).capitalize()) for _ in range(self.random.randint(low, high)))

    def surroundings(self) -> str:
        """One part of a page that isn't the article."""
        pick, r = self.random.choice, self.random
        prose = self.sentences(1, 4) if r.random() < 0.7 else self.words(1, 9)
        tag = pick(("div", "div", "section", "aside"))
        return pick(
            (
                lambda: f"<{tag} class='{pick(ADVERT)}'>{prose}</{tag}>",
                lambda: f"<{tag} class='{pick(NOTICE)}'><p>{prose}</p><button>{self.words(1, 2)}</button></{tag}>",
                lambda: f"<aside><h3>{self.words(1, 4)}</h3><p>{prose}</p></aside>",
                lambda: f"<{tag} class='{pick(SIDEBAR)}'><h3>{self.words(1, 3)}</h3><ul>{self.links(2, 7)}</ul></{tag}>",
                lambda: f"<{tag} id='{pick(COMMENTS)}'><h3>{self.words(1, 3)}</h3>"
                + "".join(f"<div class='comment'><p>{self.sentences(1, 5)}</p></div>" for _ in range(r.randint(1, 5)))
                + f"</{tag}>",
                lambda: f"<div class='{pick(SHARE)}'>{self.links(2, 5, '<a href=x>{}</a> ')}</div>",
                lambda: f"<form class='{pick(FORMS)}'><label>{self.words(1, 6)}</label><input><p>{prose}</p></form>",
                lambda: f"<{tag} class='{pick(FORMS)}'><h3>{self.words(1, 5)}</h3><p>{prose}</p><input><button>{self.words(1, 2)}</button></{tag}>",
                lambda: f"<form><p>{prose}</p><select><option>{self.words(1, 2)}</option></select></form>",
            )
        )()

    def paragraph(self) -> str:
        kind = self.random.random()
        if kind < 0.72:
            return f"<p>{self.kept(self.sentences(1, 8))}</p>"
        if kind < 0.8:
            return f"<h2>{self.kept(self.words(1, 8).capitalize())}</h2>"
        if kind < 0.86:
            return f"<blockquote>{self.kept(self.sentences(1, 3))}</blockquote>"
        if kind < 0.93:
            items = "".join(f"<li>{self.kept(self.words(2, 14))}</li>" for _ in range(self.random.randint(2, 5)))
            return f"<ul>{items}</ul>"
        return f"<p>{self.kept(self.words(1, 5).capitalize() + '.')}</p>"

    def page(self) -> str:
        r = self.random
        parts = [f"<h1>{self.kept(self.words(2, 12).capitalize())}</h1>"] if r.random() < 0.8 else []
        for _ in range(r.randint(1, 14)):
            parts.append(self.paragraph())
            if r.random() < 0.25:
                parts.append(self.surroundings())
        if r.random() < 0.3:
            parts.append(self.surroundings())
        before = [self.surroundings() for _ in range(r.randint(0, 2))]
        after = [self.surroundings() for _ in range(r.randint(0, 3))]
        menu = r.choice(("<nav><ul>{}</ul></nav>", "<div class='menu'><ul>{}</ul></div>", "<header><nav>{}</nav></header>", "<ul class='nav'>{}</ul>"))
        top = f"<header><div>{self.words(1, 6)}</div></header>" if r.random() < 0.4 else ""
        foot = r.choice(("<footer>{}</footer>", "<footer><p>{}</p></footer>", "<div class='footer'>{}</div>", "<div id='copyright'>{}</div>"))
        return "".join(
            [
                f"<html><head><title>{self.words(2, 12)}</title></head><body>{top}{menu.format(self.links(2, 9))}",
                *before,
                r.choice(MAIN_WRAPPERS).format("".join(parts)),
                *after,
                foot.format(self.sentences(1, 2) if r.random() < 0.5 else self.words(1, 9)),
                "</body></html>",
            ]
        )


def labelled_pages(count: int, seed: int = 1) -> list[tuple[str, set[str]]]:
    """``count`` pages and the block texts that belong to each one's article."""
    writers = [PageWriter(seed * 100_003 + i) for i in range(count)]
    return [(writer.page(), writer.main) for writer in writers]
