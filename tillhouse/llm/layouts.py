"""Synthetic training pages for the main-text extractor, randomly generated from common web page components.

The main text is known by construction, so a model can be trained without labelled pages.
The words are placeholders: the extractor sees only structure, names and lengths. Sites vary in how descriptive
their markup is, so each page has its own probabilities of marking a region by semantic tag, by class, or not at all.
"""

from __future__ import annotations

from random import Random

from tillhouse.llm.dom import HINT_KEYWORDS

_SEMANTIC_TAGS = {
    "article": "article",
    "content": "main",
    "header": "header",
    "navigation": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def generate_synthetic_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate `count` pages as (HTML, main text) pairs."""
    rng = Random(seed)
    return [_PageGenerator(rng).compose() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: Random) -> None:
        self.random = rng
        self.naming = rng.choice([0, 0.7, 1, 1, 1])
        self.semantic = rng.choice([0, 0.5, 1])
        self.clutter = rng.choice([0, 0.5, 1, 1, 1, 1, 1, 1])
        self.wrapping = rng.choice([0, 0, 0, 0, 0.5, 1])
        is_unambiguous = self.naming == 1 or self.clutter == 0
        self.paragraph_words = rng.choice(
            [2, 10, 30, 40, 80] if is_unambiguous else [30, 40, 80]
        )
        self.main_blocks: list[str] = []

    def compose(self) -> tuple[str, str]:
        header = self.some(0.6, "notice", "header", "navigation", "advert")
        content = self.article() if self.chance(0.95) else ""
        content = (
            self.some(0.15, "navigation", "advert")
            + content
            + self.some(0.25, "sharing", "sidebar", "comments")
        )
        if self.chance(0.4):
            content = self.region("content", content)
        content = (
            self.some(0.15, "sidebar") + content + self.some(0.35, "sidebar", "form")
        )
        if self.chance(0.3):
            content = f'<div class="{self.random.choice(["row", "wrapper", "sidebar-right", "content"])}">{content}</div>'
        body = (
            header
            + content
            + self.some(0.2, "advert", "notice")
            + self.some(0.8, "footer")
        )
        for _ in range(self.random.choice([0, 0, 0, 1, 2, 6])):
            body = f"<div>{body}</div>"
        if self.main_blocks and self.chance(0.06):
            body = f"<form><input type=hidden>{body}</form>"
        return f"<html><body>{body}</body></html>", "\n".join(self.main_blocks)

    def article(self) -> str:
        title = self.headline() if self.chance(0.5 + 0.35 * self.clutter) else ""
        if title and self.chance(0.2):
            title = self.region("header", title + self.some(0.5, "sharing"))
        tag = "div" if self.chance(0.1) else "p"
        parts = [self.main(tag, self.paragraph_words)]
        parts += [
            self.article_part(tag)
            for _ in range(self.random.choice([0, 0, 1, 2, 4, 8, 16]))
        ]
        body = "".join(
            f"<div>{part}</div>" if self.chance(self.wrapping) else part
            for part in parts
        )
        if self.chance(0.3):
            body = self.region(self.random.choice(["article", "content"]), body)
        html = (
            title
            + body
            + self.some(0.15 * self.naming, "sharing", "footer", "comments", named=True)
        )
        return (
            self.region("article", html)
            if self.chance(0.4 + 0.5 * self.clutter)
            else html
        )

    def headline(self) -> str:
        tag = "h2" if self.chance(0.2) else "h1"
        median_words = min(7, self.paragraph_words)
        if self.chance(0.85):
            return self.main(tag, median_words)
        self.main_blocks.append(self.words("story", median_words))
        return f"<{tag}><a href=x>{self.main_blocks[-1]}</a></{tag}>"

    def article_part(self, paragraph_tag: str) -> str:
        if self.chance(0.7):
            return self.main(paragraph_tag, self.paragraph_words)
        match self.random.randrange(7):
            case 0:
                return self.main(
                    self.random.choice(["h2", "h3", "blockquote", "pre"]), 6
                )
            case 1:
                return f"<ul>{''.join(self.main('li', 6) for _ in range(self.random.randint(1, 5)))}</ul>"
            case 2:
                rows = [
                    f"<tr>{self.main('td', 2)}{self.main('td', 2)}</tr>"
                    for _ in range(self.random.randint(1, 3))
                ]
                return f"<table>{''.join(rows)}</table>"
            case 3:
                return f"<figure><img src=x>{self.main('figcaption', 8)}</figure>"
            case 4:
                paragraphs = [
                    self.main("p", self.paragraph_words)
                    for _ in range(self.random.randint(1, 3))
                ]
                return f"<section>{self.main('h2', 4)}{''.join(paragraphs)}</section>"
        return self.some(
            1,
            self.random.choice(["advert", "sidebar", "form", "navigation", "notice"]),
            named=True,
        )

    def main(self, tag: str, median_words: int) -> str:
        text = self.words("story", median_words)
        link_text = self.words("source", 2) if self.chance(0.2) else ""
        self.main_blocks.append(f"{text} {link_text}".strip())
        return f"<{tag}>{text} <a href=x>{link_text}</a></{tag}>"

    def some(self, probability: float, *kinds: str, named: bool = False) -> str:
        selected_kinds = [
            kind for kind in kinds if self.chance(probability * self.clutter)
        ]
        return "".join(
            self.region(kind, self.boilerplate(kind), named) for kind in selected_kinds
        )

    def boilerplate(self, kind: str) -> str:
        if kind == "comments":
            tag = self.random.choice(
                ["div", "li", "article", "div class=comment"]
                if self.naming
                else ["div"]
            )
            entries = [
                f"<{tag}>{self.links(1)}{self.aside(25)}</{tag.split()[0]}>"
                for _ in range(self.count(2))
            ]
            return (
                f"<h3>{self.words('other', 2)}</h3>{''.join(entries)}"
                if self.chance(0.7)
                else self.aside(30)
            )
        if kind == "form":
            return f"{self.aside(6)}<input name=q><button>Send</button>"
        if kind in ("navigation", "sharing"):
            return self.links(self.count(4)) if self.chance(0.85) else self.aside(4)
        heading = self.random.choice(
            ["h1", "h2", "div"] if kind == "header" else ["h3", "div"]
        )
        parts = [
            f"<{heading}>{self.words('other', 2)}</{heading}>",
            self.aside(12),
            self.links(self.count(3)),
        ]
        return "".join(part for part in parts if self.chance(0.45)) or self.words(
            "other", 10
        )

    def aside(self, median_words: int) -> str:
        return self.random.choice(["<p>{}</p>", "{} "]).format(
            self.words("other", median_words)
        )

    def links(self, count: int) -> str:
        anchors = [f"<a href=x>{self.words('other', 2)}</a>" for _ in range(count)]
        return (
            f"<ul><li>{'<li>'.join(anchors)}</ul>"
            if self.chance(0.5)
            else " | ".join(anchors)
        )

    def region(self, kind: str, inner_html: str, named: bool = False) -> str:
        if not named and not self.chance(self.naming):
            return f"<div>{inner_html}</div>"
        if kind in _SEMANTIC_TAGS and self.chance(self.semantic):
            return f"<{_SEMANTIC_TAGS[kind]}>{inner_html}</{_SEMANTIC_TAGS[kind]}>"
        prefix = self.random.choice(["", "", "", "site-", "main-", "post-"])
        return f'<div class="{prefix}{self.random.choice(HINT_KEYWORDS[kind].split())}">{inner_html}</div>'

    def words(self, word: str, median_words: int) -> str:
        return " ".join([word] * self.count(median_words))

    def count(self, median: int) -> int:
        return max(1, round(median * self.random.lognormvariate(0, 0.7)))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
