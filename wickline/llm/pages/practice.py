"""Synthetic pages for training an extractor when no annotated pages are available.

Each page embeds an article of filler words in a random layout, so its main text is known. Layouts mark components
with semantic tags, descriptive class names or neither, which forces the model to learn each of these signals.
"""

from collections.abc import Callable
from random import Random

# Page component -> (tags used in semantic layouts, class names usable in any layout).
_PAGE_COMPONENTS = {
    "wrapper": (
        "div",
        "page wrapper container site layout row inner has-sidebar site-content page-body",
    ),
    "main": ("main", "main content main-content primary column center"),
    "article": ("article", "article post entry story content blog-post hentry"),
    "heading": ("header div", "entry-header post-head headline title"),
    "body": (
        "div section",
        "article-body entry-content post-text prose storyBody text",
    ),
    "header": ("header", "header site-header masthead top topbar banner"),
    "menu": (
        "nav",
        "nav menu main-menu navbar navigation breadcrumbs pagination links",
    ),
    "footer": ("footer", "footer site-footer bottom legal copyright foot"),
    "sidebar": ("aside", "sidebar side right-rail widgets secondary aside"),
    "related": (
        "aside section div",
        "related related-posts recommended more-stories popular trending",
    ),
    "advert": ("div aside", "ad ads advert ad-slot sponsored promo banner text-ad"),
    "notice": (
        "div dialog",
        "cookie-notice consent notice alert popup gdpr-banner disclaimer paywall",
    ),
    "share": ("div footer", "share social share-buttons tags post-tags"),
    "byline": ("div p", "byline meta post-meta author"),
    "form": ("form", "newsletter subscribe search signup login comment-form"),
    "comments": (
        "section div",
        "comments comment-list discussion responses replies reader-comments",
    ),
    "comment": ("article div", "comment reply comment-item item message"),
    "comment_text": ("div", "comment-body comment-content text content body"),
}
# Misleading extra class names, for article containers and for all other components respectively.
_ARTICLE_MODIFIER_CLASSES = "comments-open ad-free share-enabled with-sidebar tag-news author-one has-banner".split()
_OTHER_MODIFIER_CLASSES = "content main article post text body".split()
# Paragraph templates and their sampling weights.
_PARAGRAPH_TEMPLATE_WEIGHTS = {
    "<p>{}</p>": 9,
    "<p>{}": 1,
    "<div>{}</div>": 3,
    "{}<br><br>": 2,
    "<div><p>{}</p></div>": 1,
    "<div><div><p>{}</p></div></div>": 1,
}
_SYLLABLES = "a al an ba co de e en fi ga i in la lo me na o on pe ra ri sa so ta ti u ur ve".split()
_FILLER_WORDS = [
    "".join(Random(seed).choices(_SYLLABLES, k=1 + seed % 5)) for seed in range(2000)
]


def practice_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    generator = _SyntheticPageGenerator(Random(seed))
    return generator.page(), "\n".join(generator.main_text)


class _SyntheticPageGenerator:
    def __init__(self, rng: Random):
        self.main_text: list[str] = []
        self._random = rng
        self._semantic, self._named = rng.choices([0, 0.5, 1], [3, 1, 2], k=2)
        [self._block] = rng.choices(
            list(_PARAGRAPH_TEMPLATE_WEIGHTS),
            list(_PARAGRAPH_TEMPLATE_WEIGHTS.values()),
        )
        self._longest = rng.choice([15, 40, 80, 160])
        self._linked = rng.choice([0, 0, 0.1, 0.5])
        self._headed = rng.choice([0, 0.7, 1])
        self._clutter = rng.choice([0.4, 1, 1, 1.2])
        self._stops = rng.choice([0.3, 0.9, 1, 1])

    def page(self) -> str:
        before = self._some(
            (0.2, self._menu), (0.2, self._advert), (0.08, self._notice)
        )
        article = self._article()
        if self._chance(0.08):
            return self._in_table(article)
        if self._chance(0.93):
            article = self._part("article", article)
        after = self._some(
            (0.25, self._share),
            (0.3, self._related),
            (0.2, self._advert),
            (0.15, self._form),
        )
        column = before + article + after + self._some((0.5, self._comments))
        if self._chance(0.55):
            column = self._part("main", column)
        middle = (
            self._some((0.2, self._sidebar)) + column + self._some((0.4, self._sidebar))
        )
        top = self._some(
            (0.6, self._header),
            (0.7, self._menu),
            (0.3, self._notice),
            (0.25, self._advert),
        )
        bottom = self._some((0.1, self._comments), (0.1, self._related)) + self._some(
            (0.9, self._footer)
        )
        return self._wrapped(
            top + self._wrapped(middle) + bottom + self._some((0.2, self._notice))
        )

    def _article(self) -> str:
        title = ""
        if self._chance(0.88):
            tag = (
                "h1" if self._chance(0.85) else self._random.choice(["h2", "h2", "div"])
            )
            title = f"<{tag}>{self._kept(self._words(1, 14) + '?' * self._chance(0.2))}</{tag}>"
        title += self._some((0.2, self._byline))
        sections = [
            self._section() for _ in range(self._random.choice([1, 1, 1, 2, 2, 3, 4]))
        ]
        if len(sections) > 1 and self._chance(0.5):
            template = self._part("body", "{}")
            sections = [
                template.format(section) + self._some((0.5, self._advert))
                for section in sections
            ]
        body = (
            self._part("body", "".join(sections))
            if self._chance(0.4)
            else "".join(sections)
        )
        end = self._some((0.2, self._share), (0.08, self._related)) + self._some(
            (0.12, self._comments)
        )
        return (
            (self._part("heading", title) if self._chance(0.2) else title) + body + end
        )

    def _in_table(self, article: str) -> str:
        def make_cell(*builders: Callable[[], str]) -> str:
            return (
                f"<td>{self._random.choice([*builders, lambda: self._prose(50)])()}</td>"
                * self._chance(0.8)
            )

        middle = f"{make_cell(self._menu, lambda: self._links(6, 2))}<td>{article}</td>{make_cell(self._sidebar, self._remark)}"
        rows = [
            make_cell(self._header),
            middle,
            make_cell(self._comments) * self._chance(0.4),
            make_cell(self._footer),
        ]
        return "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"

    def _section(self) -> str:
        blocks = []
        if len(self.main_text) > 1 and self._chance(self._headed):
            blocks.append(f"<h2>{self._kept(self._words(1, 9))}</h2>")
        for _ in range(self._random.choice([1, 1, 2, 3, 4, 6, 10])):
            blocks.append(self._block.format(self._kept(self._prose(self._longest))))
            blocks.append(
                self._some(
                    (0.12, self._inset), (0.04, self._advert), (0.01, self._related)
                )
            )
            blocks.append(
                self._some(
                    (0.01, self._form), (0.01, self._hidden), (0.015, self._pointer)
                )
            )
        return "".join(blocks)

    def _inset(self) -> str:
        """Generate a main-text block other than a plain paragraph, such as a list, table or figure."""
        kind = self._random.choice("ul ul ol table blockquote pre lines figure".split())
        count = self._count(2, 6)
        if kind == "figure":
            return f"<figure><img src=i><figcaption>{self._kept(self._prose(30))}</figcaption></figure>"
        if kind == "table":
            rows = (
                "".join(f"<td>{self._kept(self._words(1, 4))}</td>" for _ in range(3))
                for _ in range(count)
            )
            return "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"
        if kind == "lines":
            return (
                "<p>"
                + "<br>".join(self._kept(self._prose(20)) for _ in range(count))
                + "</p>"
            )
        if kind in ("ul", "ol"):
            items = "".join(
                f"<li>{self._kept(self._prose(18))}</li>" for _ in range(count)
            )
            return f"<{kind}>{items}</{kind}>"
        quoted = self._random.choice(["{}", "<p>{}</p>"]).format(
            self._kept(self._prose(50))
        )
        return f"<{kind}>{quoted}</{kind}>"

    def _header(self) -> str:
        name = self._random.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<div>{}</div>", "{}"]
        )
        name = name.format(self._link(3) if self._chance(0.6) else self._words(1, 3))
        return self._part(
            "header",
            name
            + self._some((0.4, self._remark), (0.5, self._menu), (0.2, self._form)),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(self._count(2, 10), 2))

    def _footer(self) -> str:
        footer_text = self._prose(30) if self._chance(0.4) else self._remark()
        return self._part(
            "footer",
            self._some((0.4, self._menu), (0.3, self._remark), (0.1, self._form))
            + footer_text,
        )

    def _sidebar(self) -> str:
        if self._chance(0.3):
            return self._part(
                "sidebar", "".join(self._remark() for _ in range(self._count(1, 3)))
            )
        widgets = [
            (0.5, self._related),
            (0.5, self._menu),
            (0.3, self._advert),
            (0.2, self._form),
        ]
        return self._part(
            "sidebar",
            self._label()
            + self._some(*widgets, (0.5, self._remark), (0.3, self._remark)),
        )

    def _related(self) -> str:
        if self._chance(0.5):
            return self._part(
                "related", self._label() + self._links(self._count(2, 7), 10)
            )
        template = self._random.choice(
            [
                "<div><h3>{}</h3>{}</div>",
                "<li>{}{}</li>",
                "<article><h2>{}</h2>{}</article>",
            ]
        )
        teasers = (
            template.format(self._link(9), self._remark())
            for _ in range(self._count(2, 5))
        )
        return self._part("related", self._label() + "".join(teasers))

    def _advert(self) -> str:
        ad_html = self._random.choice(
            [self._link(14), f"{self._prose(20)} {self._link(4)}"]
        )
        if self._chance(0.5):
            return self._part(
                "advert",
                self._prose(30) if self._chance(0.6) else self._remark(),
                named=True,
            )
        return self._part("advert", ad_html)

    def _notice(self) -> str:
        message = self._prose(45) if self._chance(0.5) else self._remark()
        return self._part(
            "notice",
            message + self._random.choice(["", self._link(2), "<button>Ok</button>"]),
        )

    def _share(self) -> str:
        return self._part(
            "share",
            self._random.choice(["", self._words(1, 2)])
            + self._links(self._count(2, 6), 1),
        )

    def _byline(self) -> str:
        return self._part(
            "byline", f"{self._words(1, 1)} {self._link(3)} {self._words(1, 3)}"
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 8)}</label><input name=q><button>{self._words(1, 2)}</button>"
        return self._part(
            "form", f"<form>{self._some((0.5, self._remark))}{fields}</form>"
        )

    def _comments(self) -> str:
        container = self._part("comment", "{}") if self._chance(0.8) else "<li>{}</li>"
        body = self._part("comment_text", "{}") if self._chance(0.3) else "{}"
        author = self._random.choice(
            [
                "<div>{}</div>",
                "<b>{}</b>",
                "<p><a href=u>{}</a> 3:15</p>",
                "<h4>{}</h4>",
                "",
            ]
        )
        reply = self._random.choice(["", "<div><a href=r>Reply</a></div>"])
        paragraph, comments = "<p>{}</p>", []
        if self._chance(0.35):
            container, body, paragraph, reply = (
                self._random.choice([container, "<p>{}</p>"]),
                "{}",
                "{} ",
                "",
            )
            author = self._random.choice(["<b>{}</b> ", "<a href=u>{}</a>: ", ""])
        for _ in range(self._count(1, 9)):
            content = "".join(
                paragraph.format(self._prose(90))
                for _ in range(self._random.choice([1, 1, 1, 2]))
            )
            comments.append(
                container.format(
                    author.format(self._words(1, 4)) + body.format(content) + reply
                )
            )
        return self._part(
            "comments",
            self._label() + "".join(comments) + self._some((0.3, self._form)),
        )

    def _hidden(self) -> str:
        return f"<div {self._random.choice(['hidden', 'style=display:none'])}>{self._remark()}</div>"

    def _pointer(self) -> str:
        return f"<p>{self._words(1, 2)}: {self._link(12)}</p>"

    def _remark(self) -> str:
        return f"<p>{self._prose(self._random.choice([12, 30, 70]))}</p>"

    def _label(self) -> str:
        return self._random.choice(["", "<h2>{}</h2>", "<h3>{}</h3>"]).format(
            self._words(1, 3)
        )

    def _links(self, count: int, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(count)]
        if self._chance(0.6):
            return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self._random.choice([" ", " | ", "<br>"]).join(links)

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1 + max_words // 3, max_words)}</a>'

    def _wrapped(self, content: str) -> str:
        while self._chance(0.35):
            content = self._part("wrapper", content)
        return content

    def _part(self, component: str, content: str, named: bool = False) -> str:
        semantic_tag, class_name = (
            self._random.choice(choices.split())
            for choices in _PAGE_COMPONENTS[component]
        )
        tag = semantic_tag if self._chance(self._semantic) else "div"
        if named or self._chance(self._named):
            modifiers = (
                _ARTICLE_MODIFIER_CLASSES
                if component in ("wrapper", "main", "article", "body")
                else _OTHER_MODIFIER_CLASSES
            )
            class_names = [
                class_name,
                *self._random.sample(
                    modifiers, self._random.choices(range(3), [12, 2, 1])[0]
                ),
            ]
            return f'<{tag} class="{" ".join(class_names)}">{content}</{tag}>'
        return f"<{tag}{self._random.choice(['', f' class=c{self._count(1, 999)}'])}>{content}</{tag}>"

    def _kept(self, text: str) -> str:
        """Record a block of main text and return it with random inline markup."""
        self.main_text.append(text)
        words = text.split()
        for template, probability in (
            ('<a href="/">{}</a>', self._linked),
            ("<b>{}</b>", 0.15),
        ):
            if len(words) > 5 and self._chance(probability):
                start = self._random.randrange(len(words))
                length = self._count(1, 2 + len(words) // 8)
                words[start : start + length] = [
                    template.format(" ".join(words[start : start + length]))
                ]
        return " ".join(words)

    def _prose(self, max_words: int) -> str:
        return self._words(1, max_words) + "." * self._chance(self._stops)

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(_FILLER_WORDS, k=self._count(min_words, max_words))
        )

    def _some(self, *options: tuple[float, Callable[[], str]]) -> str:
        """Render a random subset of the ``(probability, builder)`` options, in random order."""
        shuffled = self._random.sample(options, len(options))
        return "".join(
            builder()
            for probability, builder in shuffled
            if self._chance(probability * self._clutter)
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _count(self, low: int, high: int) -> int:
        return self._random.randint(low, high)
