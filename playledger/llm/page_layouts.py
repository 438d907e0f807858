"""Generate labelled synthetic pages from common components to bootstrap an extraction model.

The text is random apart from a few stock phrases, since the model relies mostly on markup, lengths
and positions. Each page uses one of three styles: semantic tags, descriptive class names, or
neither.
"""

from __future__ import annotations

from itertools import batched
from random import Random

# Maps each page component to its semantic tag, followed by its common class names.
_PAGE_COMPONENTS = {
    "advert": ("div", "ad", "ads", "advert", "ad-slot", "sponsored", "promo", "banner"),
    "article": (
        "article",
        "post",
        "article",
        "entry",
        "story",
        "content",
        "main-content",
    ),
    "body": ("div", "entry-content", "article-body", "text", "prose", "inner"),
    "box": ("div", "", "block", "section", "paragraph"),
    "byline": ("footer", "byline", "post-meta", "author", "tags"),
    "comment": ("article", "comment", "reply", "item", "comment-body"),
    "comments": ("section", "comments", "comment-list", "discussion", "post-comments"),
    "footer": ("footer", "footer", "site-footer", "foot", "legal", "bottom"),
    "form": ("form", "newsletter", "search", "subscribe", "login"),
    "header": ("header", "header", "site-header", "masthead", "top"),
    "main": (
        "main",
        "main",
        "container",
        "wrapper",
        "page",
        "row",
        "layout has-sidebar",
    ),
    "menu": ("nav", "nav", "menu", "navbar", "main-menu", "breadcrumbs"),
    "notice": ("div", "cookie-notice", "consent", "notice", "alert", "modal"),
    "related": ("aside", "related", "related-posts", "share", "more"),
    "sidebar": ("aside", "sidebar", "side", "widget-area", "rail", "secondary"),
    "title": ("header", "entry-header", "title", "hero"),
}
_CAPTIONS = {
    "comments": "3 comments",
    "related": "Related articles",
    "sidebar": "Most read",
}


class _SyntheticPageBuilder:
    """Generates one HTML page and records the text blocks of its article in ``content``."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._style = ("semantic", "named", "semantic", "named", "opaque")[seed % 5]
        self._in_article = False
        self.content: list[str] = []

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._random.random())
        return " ".join(
            self._random.randbytes(self._random.randint(1, 4)).hex()
            for _ in range(count)
        )

    def _wrap(self, component: str, inner_html: str) -> str:
        tag, *class_names = _PAGE_COMPONENTS[component]
        if self._style == "opaque" or not self._in_article and self._chance(0.15):
            class_names = ["", "x1", "box", "col"]
        elif self._style == "semantic" and tag not in ("div", "section"):
            class_names += [""] * len(class_names)
        tag = tag if self._style == "semantic" else "div"
        class_name = self._random.choice(class_names)
        if class_name and not self._in_article and self._chance(0.08):
            return f'<{tag} id="{class_name}-thing">{inner_html}</{tag}>'
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _anchor(self, probability: float) -> str:
        """Randomly return a topic-derived id attribute that contains a boilerplate keyword."""
        return ' id="social-thing"' * self._chance(probability)

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int = 2) -> str:
        links = [self._link(max_words) for _ in self._times(2, 6)]
        return (
            " | ".join(links)
            if self._chance(0.4)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _blurb(self, max_words: int = 30, stock_phrase: str = "") -> str:
        text = stock_phrase * self._chance(0.5) + self._words(3, max_words)
        text += f" {self._link()}" * self._chance(0.4)
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _comment(self) -> str:
        author = self._random.choice([self._link(2), self._words(1, 3)])
        paragraphs = "".join(f"<p>{self._words(5, 120)}</p>" for _ in self._times(1, 2))
        return self._wrap(
            "comment", f"<div>{author}</div>" * self._chance(0.7) + paragraphs
        )

    def _furniture(self, component: str) -> str:
        caption = _CAPTIONS.get(component, "") * self._chance(0.4) or self._words(1, 3)
        heading = f"<h3>{caption}</h3>" * self._chance(0.6)
        button = f"<button>{self._words(1, 2)}</button>"
        match component:
            case "menu":
                inner_html = self._links()
            case "header":
                tag = self._random.choice(["div", "div", "h1"])
                site_name = self._link() if self._chance(0.4) else self._words(1, 6)
                inner_html = (
                    f"<{tag}>{site_name}</{tag}>{self._blurb(12) * self._chance(0.3)}"
                )
                inner_html += self._some(menu=0.5, form=0.2)
            case "sidebar" | "related":
                inner_html = heading + self._links(9) * self._chance(0.8)
                inner_html += self._blurb(80) * self._chance(
                    0.5 if component == "sidebar" else 0.2
                )
            case "comments":
                inner_html = heading + "".join(
                    self._comment() for _ in self._times(1, 6)
                )
                inner_html += self._some(form=0.3)
            case "form":
                inner_html = f"{self._blurb(15) * self._chance(0.5)}<input>{button}"
            case "notice":
                inner_html = self._blurb(50, "We use cookies ") + button * self._chance(
                    0.6
                )
            case "footer":
                inner_html = self._links() * self._chance(0.5) + self._blurb(40, "© ")
            case _:
                inner_html = self._blurb(8 if component == "byline" else 40)
        return self._wrap(component, inner_html)

    def _some(self, **probabilities: float) -> str:
        return "".join(
            self._furniture(component)
            for component in probabilities
            if self._chance(probabilities[component])
        )

    def _block(self, tag: str, min_words: int, max_words: int) -> str:
        text = "© " * self._chance(0.02) + self._words(min_words, max_words)
        self.content.append(text)
        if tag == "p" and self._chance(0.2):
            first_word, space, rest = text.partition(" ")
            text = f'<a href="/">{first_word}</a>{space}{rest}'
        elif tag == "p" and len(self.content) > 2 and self._chance(0.1):
            text = f'<a href="/">{text}</a>'
        if self._chance(0.05):
            text = f'<span class="{self._random.choice(["text", "x1"])}">{text}</span>'
        attrs = ' class="lead"' * self._chance(0.1) + self._anchor(0.2 * (tag == "h2"))
        return f"{text}<br>" if tag == "br" else f"<{tag}{attrs}>{text}</{tag}>"

    def _passage(self, paragraph_tag: str) -> str:
        match self._random.randrange(24):
            case 0 | 1:
                return self._block("h2", 1, 8)
            case 2:
                return f"<ul>{''.join(self._block('li', 1, 20) for _ in self._times(2, 5))}</ul>"
            case 3:
                return f"<blockquote>{self._block('p', 4, 50)}</blockquote>"
            case 4:
                rows = (
                    self._block("td", 1, 3) + self._block("td", 1, 6)
                    for _ in self._times(1, 3)
                )
                return f"<table><tr>{'<tr>'.join(rows)}</table>"
            case 5:
                return f"<figure><img>{self._block('figcaption', 3, 15)}</figure>"
            case 6:
                inner_html = self._block("h2", 1, 8) + self._block("p", 5, 150)
                return f"<section{self._anchor(0.4)}>{inner_html}</section>"
            case 7 | 8 if self._style != "opaque":
                return self._furniture(
                    self._random.choice(["advert", "related", "form", "notice"])
                )
            case 9 if self._style != "opaque":
                attr = self._random.choice(['class="ad"', 'class="notice"', "hidden"])
                tag = self._random.choice(["p", "span"])
                return f"<{tag} {attr}>{self._words(3, 40)}</{tag}><br>"
            case 10 if self._chance(0.3):
                return "<{0}>Advertisement</{0}>".format(
                    self._random.choice(["div", "p"])
                )
        return self._block(paragraph_tag, 1, 200)

    def _article(self, is_flat: bool) -> str:
        tag = "h1" if self._chance(0.85) else "h2"
        headline = self._block(tag, 1, 12) if self._chance(0.88) else ""
        byline = self._some(byline=0.3 * (self._style != "opaque"))
        header = (
            self._wrap("title", headline + byline)
            if self._chance(0.25)
            else headline + byline
        )
        paragraph_tag = self._random.choice(["div", "br"]) if self._chance(0.2) else "p"
        max_lead_words, max_extra_passages = self._random.choice(
            [(6, 0), (200, 2), (200, 2), (200, 12), (200, 12)]
        )
        passages = [self._block(paragraph_tag, 1, max_lead_words)]
        passages += [
            self._passage(paragraph_tag) for _ in self._times(0, max_extra_passages)
        ]
        if self._chance(0.25):
            # Some sites split an article across identical containers, with the headline in the first.
            if self._chance(0.5):
                header, passages[0] = "", header + passages[0]
            template = self._wrap("body" if self._chance(0.5) else "box", "{}")
            template += self._some(advert=0.3 * (self._style != "opaque"))
            batch_size = self._random.randint(1, 4)
            passages = [
                template.format("".join(batch))
                for batch in batched(passages, batch_size)
            ]
        body = "".join(passages)
        body = self._wrap("body", body) if self._chance(0.4) else body
        if self._style != "opaque":
            body += self._some(byline=0.2, related=0.2, comments=0.15)
        if is_flat:
            return header + body
        if self._chance(0.15):
            return header + self._wrap("article", body)
        return (
            self._wrap("article", header + body)
            if self._chance(0.93)
            else header + body
        )

    def page(self) -> str:
        self._in_article, is_flat = True, self._chance(0.08)
        article = self._article(is_flat) if self._chance(0.97) else ""
        self._in_article = False
        title = (
            self.content[0] if self.content and self._chance(0.7) else self._words(2, 6)
        )
        left = self._some(sidebar=0.2, advert=0.3)
        right = self._some(sidebar=0.4, advert=0.2)
        middle = article + self._some(related=0.25, comments=0.45)
        if is_flat:
            middle = left + middle + right
        elif self._chance(0.1):
            middle = f"<table><tr><td>{left}<td>{middle}<td>{right}</table>"
        else:
            middle = (
                left
                + (self._wrap("main", middle) if self._chance(0.5) else middle)
                + right
            )
        body = self._some(notice=0.25, header=0.6, menu=0.6) + middle
        body += self._some(form=0.15, footer=0.9, notice=0.15)
        return f"<title>{title}</title>{self._wrap('main', body) if self._chance(0.2) else body}"


def generate_labelled_pages(count: int, first_seed: int = 0) -> list[tuple[str, str]]:
    """Deterministically generate ``count`` pages as (HTML, main text) pairs."""
    builders = map(_SyntheticPageBuilder, range(first_seed, first_seed + count))
    return [(builder.page(), "\n".join(builder.content)) for builder in builders]
