"""Made-up web pages with known main text, to train the page extractor.

Layouts are drawn at random from the usual parts of a page under the names sites
commonly give them. Elements that hold main text carry the attribute ``data-main``.
"""

from __future__ import annotations

import random
import re

MAIN = "article|main|content|post|entry|story|article-body|post-content|entry-content|main-content|text|page-content"
AROUND = "wrapper|container|page|layout|row|col|site|outer|inner|grid"
CLUTTER = {
    "menu": "nav|menu|navbar|navigation|breadcrumb|topbar|menu-item|toc",
    "header": "header|site-header|masthead|branding|logo|top",
    "footer": "footer|site-footer|copyright|bottom|legal|credits",
    "sidebar": "sidebar|aside|widget|related|recommended|trending|side|more-stories",
    "notice": "notice|cookie|consent|banner|alert|popup|modal|gdpr|subscribe|newsletter",
    "advert": "ad|ads|advert|advertisement|sponsored|promo|sponsor|adsense",
    "form": "form|search|login|signup|contact-form",
    "comments": "comments|comment|comment-list|replies|discussion|respond|comment-body",
    "share": "share|social|tags|meta|byline-links|pagination",
}
STATES = "has|no|with|without|is|hide|show"
# Elements that name their purpose themselves.
ELEMENTS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form"}


class _Page:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        syllables = [a + b for a in "b d f g k l m n p r s t v".split() for b in "a e i o u".split()]
        self.words = ["".join(self.random.choices(syllables, k=self.random.randint(1, 4))) for _ in range(200)]

    def text(self, low: int, high: int) -> str:
        words = self.random.choices(self.words, k=self.random.randint(low, high))
        marks = self.random.choices(["", "", "", "", "", ",", "."], k=len(words))
        return " ".join(w + m for w, m in zip(words, marks, strict=True)).capitalize() + "."

    def name(self, names: str) -> str:
        return f'{self.random.choice(["class", "class", "id"])}="{self.random.choice(names.split("|"))}"'

    def links(self, low: int, high: int) -> str:
        items = [f'<li><a href="/x">{self.text(1, 3)}</a></li>' for _ in range(self.random.randint(low, high))]
        return f"<ul>{''.join(items)}</ul>"

    def clutter(self, kind: str) -> str:
        element, names = ELEMENTS.get(kind, "div"), CLUTTER[kind]
        if self.random.random() < 0.5:
            opening, element = f"<{element}>", element
            if element == "div":
                opening = f"<div {self.name(names)}>"
        else:
            element = self.random.choice(["div", "section", element])
            opening = f"<{element} {self.name(names)}>"
        if kind == "comments":
            each = [f"<div><b>{self.text(1, 2)}</b><p>{self.text(5, 60)}</p></div>" for _ in range(self.random.randint(1, 5))]
            body = "<h3>" + self.text(1, 2) + "</h3>" + "".join(each)
        elif kind == "form":
            body = f"<label>{self.text(1, 3)}</label><input name=q><button>{self.text(1, 2)}</button>"
        else:
            sentence = self.text(2, 40)
            body = self.random.choice([self.links(2, 9), sentence, f"<p>{sentence}</p>", f"<h4>{self.text(1, 3)}</h4>{self.links(2, 6)}"])
        return f"{opening}{body}</{element}>"

    def main(self) -> str:
        parts = [f"<h1 data-main>{self.text(2, 9)}</h1>"] if self.random.random() < 0.8 else []
        for _ in range(self.random.randint(1, 9)):
            sentence = self.text(1, 90)
            link = f'<a data-main href="/y">{self.text(1, 3)}</a>'
            parts.append(
                self.random.choices(
                    [
                        f"<p data-main>{sentence}</p>",
                        f"<p data-main><b data-main>{sentence}</b><br>",
                        f"<p data-main>{sentence} {link} {self.text(1, 20)}</p>",
                        f"<h2 data-main>{self.text(1, 6)}</h2>",
                        f"<ul><li data-main>{self.text(2, 15)}</li><li data-main>{self.text(2, 15)}</li></ul>",
                        f"<blockquote data-main>{sentence}</blockquote>",
                        f"<div data-main>{sentence}</div>",
                        f"<table><tr><td data-main>{self.text(1, 4)}</td><td data-main>{self.text(1, 4)}</td></tr></table>",
                    ],
                    weights=[10, 2, 3, 2, 1, 1, 1, 1],
                )[0]
            )
        if self.random.random() < 0.3:
            parts.insert(self.random.randint(1, len(parts)), self.clutter(self.random.choice(["advert", "share", "sidebar", "notice"])))
        if self.random.random() < 0.15:
            parts.append(self.clutter("comments"))
        element = self.random.choice(["article", "article", "main", "div", "section"])
        opening = f"<{element}>" if element in ("article", "main") and self.random.random() < 0.6 else f"<{element} {self.name(MAIN)}>"
        return f"{opening}{''.join(parts)}</{element}>"

    def html(self) -> str:
        before = self.random.choices(["menu", "header", "notice", "advert", "form", "share"], k=self.random.randint(0, 4))
        after = self.random.choices(["sidebar", "comments", "footer", "advert", "notice", "share", "form"], k=self.random.randint(0, 5))
        body = "".join([*map(self.clutter, before), self.main(), *map(self.clutter, after)])
        for _ in range(self.random.randint(0, 2)):
            body = f'<div class="{self.random.choice(AROUND.split("|"))} {self.states()}">{body}</div>'
        page = f"<html><head><title>{self.text(2, 6)}</title></head><body class=\"{self.states()}\">{body}</body></html>"
        if self.random.random() < 0.2:
            # Some sites give no telling names at all.
            page = re.sub(r' (class|id)="[^"]*"', "", page)
            page = re.sub(r"<(/?)(nav|header|footer|aside|form|article|main|section)\b", r"<\1div", page)
        return page

    def states(self) -> str:
        """Names that mention other parts of the page, as frameworks put on wrappers."""
        names = [name for names in CLUTTER.values() for name in names.split("|")]
        return " ".join(f"{self.random.choice(STATES.split('|'))}-{self.random.choice(names)}" for _ in range(self.random.choice([0, 0, 1, 2])))


def training_pages(count: int = 800) -> list[str]:
    """The same ``count`` pages every time."""
    return [_Page(seed).html() for seed in range(count)]
