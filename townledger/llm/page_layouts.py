"""Generate labelled training pages for the block classifier by placing corpus text in varied page layouts.

Pages with an ``<article>`` element provide their own labels, but a model trained on them would learn only that element.
These layouts identify sections by tag, by class, misleadingly or not at all, so the classifier must also learn from
order, links, repetition and wording. A class name in a language the parser does not know is equivalent to no name.
"""

import random
from collections.abc import Sequence

from townledger.llm.html_blocks import SECTION_KEYWORDS, Block, split_blocks

# Typical phrases for each boilerplate section.
PHRASES = {
    "menu": [
        "Home",
        "About us",
        "Contact",
        "News",
        "Products",
        "Blog",
        "Help",
        "Log in",
        "Next page",
        "Skip to content",
    ],
    "header": [
        "Your daily source of news",
        "Welcome to our site",
        "Sign in or register",
    ],
    "footer": [
        "© 2024 All rights reserved.",
        "Copyright 2021. All rights reserved.",
        "Privacy policy",
        "Terms of use",
    ],
    "sidebar": [
        "Related articles",
        "Most popular",
        "You may also like",
        "Read more",
        "Categories",
        "Recent posts",
    ],
    "notice": [
        "We use cookies to improve your experience. By continuing you accept our cookie policy.",
        "This site uses cookies. Accept all cookies or manage your settings.",
        "Please enable JavaScript in your browser to use this website.",
    ],
    "advert": [
        "Advertisement",
        "Sponsored",
        "Buy now and save 50%!",
        "Special offer: click here for a free trial",
    ],
    "form": [
        "Subscribe to our newsletter",
        "Your email address",
        "Search this site",
        "Name",
        "Password",
        "Sign up",
    ],
    "comments": [
        "Comments",
        "3 comments",
        "Leave a reply",
        "Reader comments",
        "Join the discussion",
    ],
    "sharing": ["Share this article", "Follow us", "Print", "Email this page"],
}

_PART_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}

# Relative sampling weight of each element type in an article body.
_BODY_WEIGHTS = {
    "prose": 12,
    "short": 2,
    "heading": 2,
    "list": 1.5,
    "table": 0.4,
    "aside": 1,
}

# Private-use character that marks article text during parsing and is stripped afterwards.
_ARTICLE_MARKER = "\ue000"


class SyntheticPageGenerator:
    """Generate labelled pages from a sequence of ``words``. Output is deterministic for the same words and seed."""

    def __init__(self, words: Sequence[str], seed: int):
        self._random = random.Random(seed)
        fake_words = [
            "".join(self._random.choices("aeioudlnrstm", k=self._random.randint(2, 9)))
            for _ in range(2000)
        ]
        self._words = [
            *(word for word in words if not {"<", "&", _ARTICLE_MARKER} & set(word)),
            *fake_words,
        ]
        self._tagged = self._named = 0.0
        self._article_shows = False

    def compose(self) -> tuple[list[Block], list[bool]]:
        """Generate a page and return its blocks with labels indicating which belong to the article."""
        self._tagged, self._named = self._random.choice(
            [(1, 1), (1, 0.5), (1, 0), (0, 1), (0.5, 0.7), (0, 0), (0, 0)]
        )
        self._article_shows = self._tagged == 1 or self._named == 1 or self._chance(0.2)
        page_top = self._some_parts(
            notice=0.3, header=0.6, menu=0.8, advert=0.4, form=0.1
        )
        page_bottom = self._some_parts(advert=0.15, form=0.2, footer=0.9, notice=0.15)
        before_article = self._some_parts(menu=0.15, advert=0.1, notice=0.05)
        after_article = self._some_parts(
            sharing=0.2, advert=0.15, sidebar=0.2, comments=0.5, form=0.15
        )
        main_column = before_article + self._article() + after_article
        if self._chance(0.5):
            main_column = self._wrap("article", main_column, tag="main")
        columns = [
            self._some_parts(sidebar=0.2),
            main_column,
            self._some_parts(sidebar=0.4, comments=0.1),
        ]
        if self._chance(0.08):
            page = (
                page_top
                + "<table><tr>"
                + "".join(f"<td>{column}</td>" for column in columns)
                + "</table>"
                + page_bottom
            )
        elif self._chance(0.1):
            page = self._article_body() if self._chance(0.6) else self._article()
        elif self._chance(0.03) and self._named == 1:
            page = page_top + after_article + page_bottom
        else:
            page = page_top + self._frame("".join(columns)) + page_bottom
        blocks = split_blocks(self._frame(page))
        clean_blocks = [
            block._replace(text=block.text.replace(_ARTICLE_MARKER, ""))
            for block in blocks
        ]
        return clean_blocks, [_ARTICLE_MARKER in block.text for block in blocks]

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _text(self, min_words: int, max_words: int) -> str:
        length = round(min_words * (max_words / min_words) ** self._random.random())
        start = self._random.randrange(len(self._words) - length)
        return " ".join(self._words[start : start + length])

    def _prose(self, min_words: int, max_words: int) -> str:
        link = (
            f" <a>{self._text(1, 4)}</a> {self._text(1, 12)}"
            if self._chance(0.15)
            else ""
        )
        return self._text(min_words, max_words) + link + "." * self._chance(0.85)

    def _links(self, section: str, max_words: int) -> str:
        labels = [
            (
                self._random.choice(PHRASES[section])
                if self._chance(0.3)
                else self._text(1, max_words)
            )
            for _ in range(self._random.randint(1, 6))
        ]
        item_tag = self._random.choice(["li", "li", "li", "div", "p", None])
        if item_tag is None:
            return self._random.choice([" | ", " ", " · "]).join(
                f"<a>{label}</a>" for label in labels
            )
        items = "".join(f"<{item_tag}><a>{label}</a></{item_tag}>" for label in labels)
        return f"<ul>{items}</ul>" if item_tag == "li" else items

    def _frame(self, inner_html: str) -> str:
        """Randomly add non-semantic wrappers, a few of which have a misleading section tag or class."""
        while self._chance(0.35):
            inner_html = f"<div>{inner_html}</div>"
        if self._chance(0.03) and self._named == 1:
            return self._random.choice(
                [
                    f"<form>{inner_html}</form>",
                    f'<div class="content-sidebar-wrap">{inner_html}</div>',
                ]
            )
        return (
            f'<div id="content">{inner_html}</div>'
            if self._chance(0.1 * self._named)
            else inner_html
        )

    def _wrap(
        self,
        section: str,
        inner_html: str,
        tag: str | None = None,
        must_show: bool = False,
        also: str = "",
    ) -> str:
        """Wrap a section in an element, using a semantic tag or class with the probabilities set for this page."""
        tag = tag or _PART_TAGS.get(section)
        is_tagged = bool(tag) and self._chance(self._tagged)
        if not is_tagged:
            tag = self._random.choice(["div", "div", "div", "section"])
        class_name = ""
        if (
            self._chance(self._named * (0.4 if is_tagged else 1))
            or must_show
            and not is_tagged
        ):
            class_name = (
                self._random.choice(["", "", "", "", "", "main-", "post-"])
                + SECTION_KEYWORDS[section].split()[0]
            )
        if self._chance(0.2):
            inner_html = f'<div class="{"content" * self._chance(0.3 * self._named)}">{inner_html}</div>'
        return f'<{tag} class="{class_name} {also}">{inner_html}</{tag}>'

    def _some_parts(self, **probabilities: float) -> str:
        return "".join(
            self._part(section)
            for section, probability in probabilities.items()
            if self._chance(probability)
        )

    def _part(self, section: str, must_show: bool = False) -> str:
        phrase = (
            self._random.choice(PHRASES[section])
            if self._chance(0.65)
            else self._text(1, 5)
        )
        heading_tag = self._random.choice(["h2", "h3", "h4", "div"])
        text_tag = self._random.choice(["p", "p", "div", "span"])
        title = f"<{heading_tag}>{phrase}</{heading_tag}>" * self._chance(0.7)
        max_words = 80 if self._article_shows else 25
        blurb = "".join(
            f"<{text_tag}>{self._prose(3, max_words)}</{text_tag}>"
            for _ in range(self._random.choice([1, 1, 1, 3]))
        )
        match section:
            case "menu" | "sharing":
                inner_html = self._links(section, 2) if self._chance(0.9) else phrase
            case "header":
                title_tag = self._random.choice(["h1", "div", "a", "h2"])
                inner_html = (
                    f"<{title_tag}>{self._text(1, 3)}</{title_tag}>"
                    + f"<p>{phrase}</p>" * self._chance(0.5)
                )
                inner_html += self._links("menu", 2) * self._chance(0.5)
            case "sidebar":
                inner_html = title + self._random.choice(
                    [self._links(section, 9), blurb, self._links(section, 9) + blurb]
                )
            case "footer":
                legal_notice = f"<{text_tag}>{'© ' * self._chance(0.6)}{phrase} {self._text(1, 15)}</{text_tag}>"
                inner_html = (
                    self._links(section, 3) * self._chance(0.5)
                    + blurb * self._chance(0.2)
                    + legal_notice
                )
            case "form":
                inner_html = title + blurb * self._chance(0.3)
                inner_html += (
                    f"<label>{self._random.choice(PHRASES[section])}</label><input>"
                )
            case "comments":
                inner_html = title + self._comments()
            case _:
                inner_html = self._random.choice(
                    [
                        f"<{text_tag}>{phrase}</{text_tag}>",
                        blurb,
                        f"<a>{self._text(3, 15)}</a>",
                    ]
                )
                inner_html += f" <a>{self._text(1, 3)}</a>" * self._chance(0.3)
                if self._chance(0.15 * self._named):
                    return f'<p class="{section}">{self._prose(2, 40)}</p>'
        return self._wrap(section, inner_html, must_show=must_show)

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._tagged else "div"]
        )
        class_name = "comment" * self._chance(self._named)
        body = self._random.choice(
            [
                "<p>{}</p>",
                "<p>{}</p>",
                "{}",
                f'<div class="{class_name and "content"}"><p>{{}}</p></div>',
            ]
        )
        bylines = [
            "<div><a>{}</a> says:</div>",
            "<p><b>{}</b> 2 days ago</p>",
            "<h4>{}</h4>",
            "<b>{}</b> wrote: ",
        ]
        byline = self._random.choice(
            bylines + [""] * 3 * (bool(class_name) or self._article_shows)
        )
        reply = "<div><a>Reply</a></div>" * self._chance(0.4)
        return "".join(
            f'<{tag} class="{class_name}">{byline.format(self._text(1, 2))}{body.format(self._prose(4, 90))}{reply}</{tag}>'
            for _ in range(self._random.randint(1, 5))
        )

    def _article_body(self) -> str:
        marker = _ARTICLE_MARKER
        paragraph = self._random.choice(["<p>{}</p>"] * 8 + ["<div>{}</div>", "{}<br>"])
        max_words = self._random.choice([10, 60, 150, 150, 150])
        fragments = [paragraph.format(marker + self._prose(max_words // 10, max_words))]
        for _ in range(self._random.choice([0, 1, 2, 3, 4, 6, 9, 14])):
            [kind] = self._random.choices(
                list(_BODY_WEIGHTS), list(_BODY_WEIGHTS.values())
            )
            if kind == "prose":
                fragments.append(paragraph.format(marker + self._prose(6, max_words)))
            elif kind == "short":
                template = self._random.choice(
                    [paragraph] * 3
                    + [
                        "<blockquote>{}</blockquote>",
                        "<blockquote><p>{}</p></blockquote>",
                        "<pre>{}</pre>",
                    ]
                    + [
                        "<figure><figcaption>{}</figcaption></figure>",
                        "<dl><dt>{0}<dd>{0}</dl>",
                        "<div>{}</div>",
                    ]
                )
                fragments.append(template.format(marker + self._prose(1, 20)))
            elif kind == "heading":
                level = self._random.randint(2, 6)
                subsection = (
                    f"<h{level}>{marker}{self._text(1, 8)}</h{level}>"
                    + paragraph.format(marker + self._prose(6, 90))
                )
                fragments.append(
                    f"<section>{subsection}</section>"
                    if self._chance(0.3)
                    else subsection
                )
            elif kind == "list":
                tag = self._random.choice(["ul", "ol"])
                templates = self._random.choice(
                    [["<li>{}"], ["<li>{}", "<li><a>{}</a>"], ["<li><a>{}</a>"]]
                )
                texts = [
                    marker + self._prose(1, 20)
                    for _ in range(self._random.randint(1, 5))
                ]
                items = "".join(
                    self._random.choice(templates).format(text) for text in texts
                )
                fragments.append(f"<{tag}>{items}</{tag}>")
            elif kind == "table":
                rows = (
                    f"<tr><{tag}>{marker}{self._text(1, 3)}<{tag}>{marker}{self._text(1, 6)}"
                    for tag in ("th", "td")
                )
                fragments.append(f"<table>{''.join(rows)}</table>")
            elif self._named or self._tagged:
                section = self._random.choice(
                    ["advert", "advert", "sidebar", "sharing", "form", "notice", "menu"]
                )
                fragments.append(self._part(section, must_show=True))
        return "".join(fragments)

    def _article(self) -> str:
        level = self._random.choice([1, 1, 1, 1, 2])
        headline = (
            f"<h{level}>{_ARTICLE_MARKER}{self._text(1, 14)}</h{level}>"
            * self._chance(0.85)
        )
        if headline and self._chance(0.2):
            headline = self._wrap("header", headline)
        body = self._article_body()
        if self._chance(0.3):
            body = self._wrap("article", body)
        if self._chance(0.25) and (self._named or self._tagged):
            body += self._part(
                self._random.choice(["footer", "comments", "sharing"]), must_show=True
            )
        # Article classes often mention another section to indicate a setting, such as open comments or no adverts.
        misleading_classes = self._random.sample(
            list(PHRASES), self._random.choice([0, 0, 0, 1, 1, 2]) * self._article_shows
        )
        return self._wrap(
            "article",
            headline + body,
            "article",
            self._article_shows,
            also=" ".join(misleading_classes),
        )
