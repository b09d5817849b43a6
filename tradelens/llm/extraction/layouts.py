"""Synthetic training pages with known main text: an article plus boilerplate, in a random layout and markup style.

Crawled pages are unlabelled, and those that mark up their article explicitly do not generalise to those that do not.
Synthetic pages cover both cases: their markup ranges from semantic elements through descriptive class names to
meaningless ones. The words are filler, since the features use only structure and lengths.
"""

from random import Random

# Maps each page component to its semantic element and the class names that sites commonly use for it.
_MARKUP = {
    "article": (
        "article",
        (
            "post",
            "article",
            "story",
            "entry",
            "content",
            "main-content",
            "post has-comments",
        ),
    ),
    "main": ("main", ("main", "content", "primary", "container", "col-8", "page-body")),
    "body": (
        "div",
        ("entry-content", "article-body", "text", "prose", "storyText", "inner"),
    ),
    "title": ("header", ("entry-header", "article-head", "title")),
    "wrapper": (
        "div",
        (
            "wrapper",
            "page",
            "row",
            "layout with-sidebar",
            "site nav-open",
            "site-content",
            "ad-free",
        ),
    ),
    "header": (
        "header",
        ("header", "masthead", "site-header", "topbar", "main-header", "top"),
    ),
    "menu": (
        "nav",
        ("menu", "nav", "navbar", "breadcrumbs", "main-menu", "pagination", "links"),
    ),
    "sidebar": (
        "aside",
        (
            "sidebar",
            "widget",
            "rail",
            "side",
            "sidebar-content",
            "related-posts",
            "col-4",
        ),
    ),
    "footer": (
        "footer",
        ("footer", "site-footer", "legal", "copyright", "footer-text", "bottom"),
    ),
    "advert": (
        "aside",
        ("ad", "advert", "ad-slot", "sponsored-content", "promo", "banner", "text-ad"),
    ),
    "notice": (
        "dialog",
        ("cookie-banner", "consent", "notice", "alert", "paywall", "modal-content"),
    ),
    "form": ("form", ("newsletter", "search", "subscribe", "login")),
    "social": (
        "footer",
        ("share", "social", "tags", "post-meta", "related", "article-share"),
    ),
    "comments": (
        "section",
        (
            "comments",
            "discussion",
            "responses",
            "comment-list",
            "post-comments",
            "replies",
        ),
    ),
    "comment": (
        "article",
        ("comment", "reply", "comment-body", "item", "entry", "post"),
    ),
}


class _PageGenerator:
    """Generates one random page, collecting its main text in ``lines``."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.lines: list[str] = []
        self.semantic, self.named = self.random.choice(
            [(1, 0.5), (1, 1), (0.5, 0.9), (0, 1), (0, 0.6), (0, 0), (0, 0)]
        )
        self.paragraph_words = self.random.choice([6, 20, 40, 60, 120])
        self.has_stops = self.chance(0.85)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def several(self, generate, max_count: int, min_count: int = 1) -> str:
        return "".join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, max_words: int) -> str:
        count = self.random.randint(1, max_words)
        return " ".join(
            f"{self.random.getrandbits(self.random.randint(8, 36)):x}"
            for _ in range(count)
        )

    def prose(self, max_words: int) -> str:
        return self.words(max_words) + "." * (self.has_stops or self.chance(0.3))

    def blurb(self, max_words: int, prefix: str = "") -> str:
        text = f"{prefix * self.chance(0.5)} {self.words(max_words)}{'.' * self.chance(0.8)}"
        text += f" {self.link()}" * self.chance(0.25)
        return f"<p>{text}</p>" if self.chance(0.6) else text

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.words(max_words)}</a>'

    def links(self, max_words: int = 2) -> str:
        styles = [("<li>{}</li>", "<ul>{}</ul>")] * 2 + [
            ("{} | ", "{}"),
            ("<p>{}</p>", "{}"),
        ]
        item_template, list_template = self.random.choice(styles)
        return list_template.format(
            self.several(lambda: item_template.format(self.link(max_words)), 6, 2)
        )

    def box(self, component: str, inner_html: str, force_class: bool = False) -> str:
        """Wrap a component in its container element. Components without a semantic tag rely on their class name."""
        semantic_tag, class_names = _MARKUP[component]
        tag = (
            semantic_tag
            if self.chance(
                self.semantic
                * (0.3 if component in ("advert", "notice", "social") else 1)
            )
            else "div"
        )
        is_named = (
            self.chance(self.named)
            or (self.semantic == 1 and tag in ("div", "section"))
            or force_class
        )
        return f'<{tag} class="{self.random.choice(class_names) if is_named else "x1"}">{inner_html}</{tag}>'

    def comment(self) -> str:
        author = self.random.choice(
            [self.link(), f"{self.words(2)} says:", self.words(4), ""]
        )
        tag = self.random.choice(["div", "p", "h4", "span"])
        text = self.several(
            lambda: f"<p>{self.prose(self.random.choice([15, 60, 150]))}</p>", 2
        )
        return self.box(
            "comment",
            f"<{tag}>{author}</{tag}>{text}"
            + '<a href="/">Reply</a>' * self.chance(0.3),
        )

    def furniture(self, component: str, force_class: bool = False) -> str:
        heading = f"<h3>{self.words(3)}</h3>" * self.chance(0.5)
        generators = {
            "header": lambda: self.random.choice(
                [f"<h1>{self.link()}</h1>", f"<h1>{self.words(3)}</h1>", "", ""]
            )
            + self.blurb(10) * self.chance(0.5)
            + self.furniture("menu") * self.chance(0.8),
            "menu": self.links,
            "sidebar": lambda: heading
            + self.several(
                lambda: self.random.choice([self.links(8), self.blurb(50)]), 3
            ),
            "footer": lambda: self.links() * self.chance(0.5)
            + self.several(lambda: self.blurb(25, "©"), 2),
            "advert": lambda: (
                self.link(12) if self.chance(0.4) else self.blurb(25, "Advertisement")
            ),
            "notice": lambda: self.blurb(40, "cookies"),
            "form": lambda: heading
            + self.blurb(20, "Subscribe")
            + f"<label>{self.words(2)}</label><input>",
            "social": lambda: heading
            + (self.blurb(6) if force_class and self.chance(0.3) else self.links(6)),
            "comments": lambda: heading
            + self.several(self.comment, self.random.choice([2, 5, 9])),
        }
        return self.box(component, generators[component](), force_class)

    def cued_paragraph(self) -> str:
        """Generate boilerplate that differs from an article paragraph only by its class name."""
        class_name = self.random.choice(
            _MARKUP[self.random.choice(["advert", "notice", "social"])][1]
        )
        template = self.random.choice(
            ['<p class="{}">{}</p>', '<p><span class="{}">{}</span></p>']
        )
        return template.format(class_name, self.prose(30))

    def some_furniture(self, **probabilities: float) -> str:
        return "".join(
            self.furniture(component)
            for component, probability in probabilities.items()
            if self.chance(probability)
        )

    def line(self, tag: str, text: str) -> str:
        """Record a block of main text and return its HTML, sometimes wrapping a few words in a link."""
        self.lines.append(text)
        words = text.split(" ")
        if self.chance(0.2):
            start = self.random.randrange(len(words))
            words[start] = f'<a href="/">{words[start]}'
            words[min(start + self.random.randrange(8), len(words) - 1)] += "</a>"
        return (
            f"<{tag}>{' '.join(words)}</{tag}>" if tag else f"{' '.join(words)}<br><br>"
        )

    def passage(self, tag: str) -> str:
        def generate_table_row() -> str:
            return (
                f"<tr>{self.several(lambda: self.line('td', self.words(3)), 3, 2)}</tr>"
            )

        generators = [
            lambda: self.line(self.random.choice(["h2", "h3"]), self.words(7)),
            lambda: f"<ul>{self.several(lambda: self.line('li', self.prose(14)), 5, 2)}</ul>",
            lambda: f"<blockquote>{self.line(self.random.choice(['p', '']), self.prose(30))}</blockquote>",
            lambda: f"<figure>{self.line('figcaption', self.prose(10))}</figure>",
            lambda: self.line("pre", self.words(25)),
            lambda: self.line(tag, f"{self.words(30)} cookies {self.prose(30)}"),
            lambda: f"<table>{self.several(generate_table_row, 3)}</table>",
            lambda: self.furniture(
                self.random.choice(["advert", "social", "form", "sidebar", "notice"]),
                True,
            ),
            lambda: self.furniture("advert", True),
            lambda: self.random.choice(
                [f"<div hidden>{self.blurb(30)}</div>", f"<div>{self.links(8)}</div>"]
            ),
            self.cued_paragraph,
        ]
        paragraph = self.line(tag, self.prose(self.paragraph_words))
        return (
            paragraph + self.random.choice(generators)()
            if self.chance(0.3)
            else paragraph
        )

    def article(self, headline: str) -> str:
        title = (
            self.line("h1" if self.chance(0.9) else "h2", headline)
            if self.chance(0.92)
            else ""
        )
        if title.startswith("<h1") and self.chance(0.25):
            title = self.box("title", title)
        tag = self.random.choice(["p"] * 6 + ["div", ""])
        if self.chance(0.2):
            template = self.random.choice(
                ["<section>{}</section>", "<div>{}</div>", self.box("body", "{}")]
            )
            body = self.several(
                lambda: template.format(self.several(lambda: self.passage(tag), 3)),
                4,
                2,
            )
        else:
            body = self.several(
                lambda: self.passage(tag), self.random.choice([1, 4, 8, 14])
            )
        body = self.box("body", body) if self.chance(0.35) else body
        body += "".join(
            self.furniture(component, True)
            for component in ("social", "comments")
            if self.chance(0.12)
        )
        return (
            title + self.box("article", body)
            if self.chance(0.1)
            else self.box("article", title + body)
        )

    def page(self) -> str:
        headline = self.words(10)
        title = self.random.choice(
            [headline, f"{headline} | {self.words(2)}", self.words(5)]
        )
        if self.chance(0.04):
            tags = ["p", "", "div"]
            return self.several(
                lambda: self.line(
                    self.random.choice(tags), self.prose(self.paragraph_words)
                ),
                3,
            )
        if self.chance(0.04):
            return self.some_furniture(
                menu=0.6, advert=0.5, notice=0.3, sidebar=0.2, footer=0.4
            )
        main = self.some_furniture(menu=0.2, advert=0.2) + (
            self.article(headline) if self.chance(0.97) else ""
        )
        main += self.some_furniture(
            social=0.25, advert=0.15, sidebar=0.15, comments=0.45, form=0.15
        )
        main = self.box("main", main) if self.chance(0.6) else main
        columns = self.random.sample([main, self.some_furniture(sidebar=0.55)], 2)
        if self.semantic == 0 and self.chance(0.2):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        columns_html = (
            self.box("wrapper", "".join(columns))
            if self.chance(0.5)
            else "".join(columns)
        )
        body = (
            self.some_furniture(notice=0.25, header=0.65, menu=0.45, advert=0.25)
            + columns_html
        )
        body += self.some_furniture(form=0.1, footer=0.85, notice=0.15)
        return f"<title>{title}</title>" + (
            self.box("wrapper", body) if self.chance(0.3) else body
        )


def generate_synthetic_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a page generated deterministically from ``seed``."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.lines)
