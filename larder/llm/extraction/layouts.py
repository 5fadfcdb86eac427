"""Synthetic pages with known main text, for training when no hand-labelled data is available.

Layouts vary like real sites: regions use semantic tags, class names or neither, and appear
around or inside the article. All regions share the same random filler text generator, so the
network must learn from structure and boilerplate phrases rather than topic.
"""

import random
from collections.abc import Callable

# Page region -> (semantic tags, common class names).
_REGIONS = {
    "article": (
        "article main",
        "article content entry entry-content main post post-body story "
        "main-content articleBody text blog-post",
    ),
    "part": ("section", "body content inner prose section text wrapper"),
    "frame": (
        "main section",
        "container wrapper page row site layout content main col " "has-sidebar grid",
    ),
    "menu": (
        "nav",
        "menu nav navbar navigation breadcrumbs pagination topbar main-menu tags",
    ),
    "header": ("header", "header site-header masthead banner top branding"),
    "footer": ("footer", "footer site-footer bottom copyright legal contentinfo foot"),
    "sidebar": ("aside", "sidebar side widget rail complementary secondary aside"),
    "related": (
        "aside nav",
        "related related-posts recommended popular more trending teasers",
    ),
    "notice": (
        "dialog",
        "cookie cookie-banner consent notice alert gdpr modal popup disclaimer",
    ),
    "advert": (
        "",
        "ad ads advert advertisement ad-slot sponsor sponsored promo ad-banner",
    ),
    "sharing": ("", "share social share-buttons sharing toolbar"),
    "form": ("form", "newsletter subscribe signup search login"),
    "comments": (
        "",
        "comments comment-list discussion responses replies thread reader-comments",
    ),
    "comment": ("article", "comment reply comment-body response"),
}
# Boilerplate phrases for each region.
_PHRASES = {
    "menu": "Home|About us|Contact|News|Login|Sign in|Search|Next|Previous|Skip to content|Blog",
    "footer": "© 2024|Copyright|All rights reserved.|Privacy policy|Terms of use|Powered by|"
    "Impressum|Tous droits réservés|Todos los derechos reservados|©",
    "related": "Related articles|Read more|You may also like|Most popular|Recent posts|See also",
    "sidebar": "About the author|Categories|Archives|Follow us|Tags",
    "notice": "We use cookies to improve your experience.|By using this site you accept cookies.|"
    "Please enable JavaScript in your browser.|Diese Website verwendet Cookies.|"
    "Ce site utilise des cookies.|Accept our privacy policy",
    "advert": "Advertisement|Sponsored|Buy now and save|Special offer|Anzeige|Publicité|Publicidad",
    "sharing": "Share|Share this|Tweet|Email|Print|Like",
    "form": "Subscribe to our newsletter|Your email address|Sign up|Leave a comment|Password",
    "comments": "Comments|3 comments|Replies|Join the discussion|Kommentare|Commentaires",
    "comment": "says:|wrote:|2 days ago|5 hours ago|Reply|said:",
}
_SYLLABLES = "an ble co da en fu gi ho ing ja ke lo mi nu or pa que re st tion ur ve wa zé".split()
_STOP_WORDS = (
    "the of and to a in is it we you our this your by use der die und de la le el"
).split()


def labelled_page(number: int) -> tuple[str, str]:
    """Return the HTML and main text of the synthetic page seeded by ``number``."""
    builder = _PageBuilder(number)
    return builder.page(), "\n\n".join(builder.main_blocks)


class _PageBuilder:
    """Builder for one synthetic page with randomly chosen markup conventions."""

    def __init__(self, number: int):
        self.random = random.Random(number)
        self.main_blocks: list[str] = []
        self.semantic, self.named = self.random.choice(
            [
                (1, 0),
                (1, 0.5),
                (1, 1),
                (0.5, 0.9),
                (0, 1),
                (0, 1),
                (0, 0.6),
                (0, 0),
                (0, 0),
            ]
        )

    def page(self) -> str:
        main = self.article() if self.chance(0.96) else ""
        main += self.some(
            0.3, self.sharing, self.related, self.comments, self.advert, self.form
        )
        columns = [self.some(0.2, self.sidebar, self.advert), self.framed(main)]
        columns.append(self.some(0.3, self.sidebar, self.comments))
        if self.chance(0.04):
            return main
        top = self.some(0.6, self.header, self.menu) + self.some(
            0.35, self.notice, self.advert
        )
        bottom = self.some(0.9, self.footer) + self.some(0.15, self.notice)
        if not self.semantic and self.chance(0.15):
            return _layout_table([[top], columns, [bottom]])
        page = self.framed(top + self.framed("".join(columns)) + bottom)
        return _tag("form", page) if self.chance(0.04) else page

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, options: str) -> str:
        return self.random.choice(options.split())

    def some(self, probability: float, *builders: Callable[[], str]) -> str:
        shuffled = self.random.sample(builders, len(builders))
        return "".join(build() for build in shuffled if self.chance(probability))

    def several(
        self, max_count: int, build: Callable[[], str], separator: str = ""
    ) -> str:
        return separator.join(build() for _ in range(self.random.randint(1, max_count)))

    def words(self, max_words: int) -> str:
        def build_word() -> str:
            if self.chance(0.3):
                return self.random.choice(_STOP_WORDS)
            return "".join(self.random.choices(_SYLLABLES, k=3))

        return self.several(max_words, build_word, " ")

    def prose(self, max_sentences: int) -> str:
        if self.chance(0.05):
            return self.words(6 * max_sentences).replace(
                " ", self.random.choice([" | ", "!! ", " "])
            )
        return self.several(
            max_sentences, lambda: self.words(14) + self.pick(". . . . , ? ! :"), " "
        )

    def phrase(self, region: str) -> str:
        boilerplate = self.random.choice(_PHRASES[region].split("|"))
        return boilerplate if self.chance(0.6) else self.words(2)

    def links(self, max_links: int, build_label: Callable[[], str]) -> str:
        if self.chance(0.6):
            return _tag(
                "ul", self.several(max_links, lambda: _tag("li", _link(build_label())))
            )
        return self.several(
            max_links,
            lambda: _link(build_label()),
            self.random.choice([" ", " | ", " · "]),
        )

    def region(self, region: str, content: str, marked: bool = False) -> str:
        """Wrap ``content`` in an element for ``region``, using this page's markup conventions."""
        tags, class_names = _REGIONS[region]
        tag = self.pick(tags) if tags and self.chance(self.semantic) else "div"
        if self.chance(self.named) or (
            tag == "div" and (marked or self.chance(self.semantic))
        ):
            tag = (
                self.pick("div div section") if tag == "div" and self.semantic else tag
            )
            return _tag(tag, content, self.pick(class_names))
        return _tag(
            tag, content, self.pick("box col inner row") if self.chance(0.2) else ""
        )

    def framed(self, content: str) -> str:
        return self.region("frame", content) if self.chance(0.35) else content

    def loose(self, text: str) -> str:
        return _tag("p", text) if self.chance(0.5) else text

    def main(self, tags: str, text: str) -> str:
        """Record main text and wrap it in ``tags``, innermost first.

        Occasionally adds a link or boilerplate phrase.
        """
        if self.chance(0.04):
            text = f"{self.phrase(self.random.choice(list(_PHRASES)))} {text * self.chance(0.6)}"
        self.main_blocks.append(text := text.strip())
        if self.chance(0.12):
            words = text.split(" ")
            text = " ".join([_link(" ".join(words[:3])), *words[3:]])
        for tag in tags.split():
            text = _tag(tag, text)
        return text if tags else f"{text}<br><br>"

    def article(self) -> str:
        paragraph_tags = self.random.choice(["p"] * 10 + ["div", "p div", ""])
        max_sentences = self.random.choice([1, 3, 6, 6])

        def build_structured_block() -> str:
            def build_items(tag: str, max_words: int) -> str:
                return self.several(4, lambda: self.main(tag, self.words(max_words)))

            return self.random.choice(
                [
                    lambda: self.main(self.pick("h2 h2 h3 h4"), self.words(7)),
                    lambda: self.main(self.pick("h2 blockquote pre"), self.words(12)),
                    lambda: _tag(self.pick("ul ol"), build_items("li", 14)),
                    lambda: _tag("blockquote", self.main("p", self.prose(2))),
                    lambda: _tag("figure", self.main("figcaption", self.prose(1))),
                    lambda: _tag(
                        "dl",
                        self.main("dt", self.words(2)) + self.main("dd", self.prose(1)),
                    ),
                    lambda: _tag(
                        "table",
                        self.several(3, lambda: _tag("tr", build_items("td", 3))),
                    ),
                ]
            )()

        def build_passage() -> str:
            text = self.main(
                paragraph_tags,
                self.prose(max_sentences) if self.chance(0.9) else self.words(2),
            )
            text += self.some(0.2, build_structured_block)
            return text + (self.intrusion() if self.chance(0.05) else "")

        def build_section() -> str:
            return self.several(self.random.choice([2, 5, 12]), build_passage)

        headline = (
            self.prose(1) if self.chance(0.3) else f"{self.words(3)} {self.words(8)}"
        )
        title = self.main(self.pick("h1 h1 h2"), headline) if self.chance(0.85) else ""
        if self.chance(0.2):
            title = _tag("header" if self.semantic else "div", title)
        if self.chance(0.25):
            body = self.several(
                2, lambda: self.framed(self.region("part", build_section()))
            )
        else:
            body = build_section() if self.chance(0.98) else ""
        if self.chance(0.06):
            return title + body
        boilerplate = self.some(
            0.15, self.intrusion, lambda: self.comments(marked=True)
        )
        article = self.region("article", title + body + boilerplate)
        if self.chance(0.06):
            open_tag = article[: article.index(">") + 1]
            close_tag = article[article.rindex("<") :]
            article += (
                self.advert(marked=True)
                + open_tag
                + self.framed(build_section())
                + close_tag
            )
        return self.region("article", article) if self.chance(0.2) else article

    def intrusion(self) -> str:
        """Generate in-article boilerplate that is identifiable by its markup or links."""
        if self.chance(0.15):
            return f"<div hidden>{self.loose(self.prose(2))}</div>"
        builders = [
            self.advert,
            self.advert,
            self.related,
            self.form,
            self.notice,
            self.sidebar,
        ]
        return self.random.choice([*builders, self.sharing, self.footer])(marked=True)

    def menu(self) -> str:
        return self.region("menu", self.links(8, lambda: self.phrase("menu")))

    def header(self) -> str:
        title = self.words(3)
        title = _tag(
            self.pick("h1 h1 h2 div div p"), _link(title) if self.chance(0.5) else title
        )
        tagline = _tag(self.pick("p div"), self.prose(1)) if self.chance(0.5) else ""
        return self.region(
            "header", title + tagline + self.some(0.3, self.menu, self.form)
        )

    def footer(self, marked: bool = False) -> str:
        def build_line() -> str:
            return self.loose(
                f"{self.phrase('footer')} {self.words(2)} · {self.prose(2)}"
            )

        links = self.links(5, lambda: self.phrase("footer")) if self.chance(0.4) else ""
        return self.region("footer", links + self.several(2, build_line), marked)

    def sidebar(self, marked: bool = False) -> str:
        def build_widget() -> str:
            heading = _tag(self.pick("h2 h3 h4"), self.phrase("sidebar")) * self.chance(
                0.7
            )
            if self.chance(0.5):
                return heading + self.several(2, lambda: _tag("p", self.prose(4)))
            return heading + self.links(6, lambda: self.words(6))

        return self.region(
            "sidebar",
            self.several(2, build_widget) + self.some(0.2, self.advert),
            marked,
        )

    def related(self, marked: bool = False) -> str:
        def build_teaser() -> str:
            summary = _tag("h3", _link(self.words(8))) + _tag("p", self.prose(2))
            return _tag("article" if self.chance(self.semantic / 2) else "div", summary)

        heading = _tag(self.pick("h2 h3 p"), self.phrase("related")) * self.chance(0.8)
        if self.chance(0.3):
            return self.region(
                "related", heading + self.several(3, build_teaser), marked
            )
        return self.region(
            "related", heading + self.links(5, lambda: self.words(9)), marked
        )

    def notice(self, marked: bool = False) -> str:
        text = f"{self.phrase('notice')} {self.prose(2)} {_link(self.words(2)) * self.chance(0.5)}"
        return self.region("notice", self.loose(text), marked)

    def advert(self, marked: bool = False) -> str:
        text = f"{self.phrase('advert') * self.chance(0.5)} {self.prose(3)}"
        return self.region(
            "advert", self.loose(_link(text) if self.chance(0.3) else text), marked
        )

    def sharing(self, marked: bool = False) -> str:
        return self.region(
            "sharing", self.links(4, lambda: self.phrase("sharing")), marked
        )

    def form(self, marked: bool = False) -> str:
        description = _tag("p", self.prose(2)) * self.chance(0.5)
        return self.region(
            "form", description + self.loose(self.phrase("form")), marked
        )

    def comments(self, marked: bool = False) -> str:
        show_author = self.chance(0.7)
        as_list = self.chance(0.25)
        unwrapped = self.chance(0.15)
        max_sentences = self.random.choice([2, 4, 8])

        def build_comment() -> str:
            author = self.words(1) if self.chance(0.6) else _link(self.words(1))
            text = self.loose(f"{author} {self.phrase('comment')}") * show_author
            text += self.several(2, lambda: _tag("p", self.prose(max_sentences)))
            return (
                _tag("li", text)
                if as_list
                else text if unwrapped else self.region("comment", text)
            )

        heading = _tag(self.pick("h2 h3"), self.phrase("comments")) * self.chance(0.7)
        thread = self.several(4, build_comment)
        thread = _tag(self.pick("ol ul"), thread) if as_list else thread
        return self.region("comments", heading + thread, marked)


def _tag(tag: str, content: str, css_class: str = "") -> str:
    return (
        f'<{tag} class="{css_class}">{content}</{tag}>'
        if css_class
        else f"<{tag}>{content}</{tag}>"
    )


def _layout_table(rows: list[list[str]]) -> str:
    """Render regions as table cells, unwrapping any region that is a single plain ``<div>``."""

    def build_cell(region: str) -> str:
        content, _, rest = region.removeprefix("<div>").partition("</div>")
        return _tag(
            "td", content if region.startswith("<div>") and not rest else region
        )

    return _tag(
        "table", "".join(_tag("tr", "".join(map(build_cell, row))) for row in rows)
    )


def _link(label: str) -> str:
    return f'<a href="/">{label}</a>'
