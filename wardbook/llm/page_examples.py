"""Synthetic labelled pages (random words in random layouts) to bootstrap an extractor for an unlabelled crawl."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu an el in or um".split()
# Maps each page section to its semantic HTML tag and commonly used CSS class names.
_PAGE_SECTIONS = {
    "menu": ("nav", "menu navbar main-nav breadcrumbs navigation"),
    "header": ("header", "header masthead site-header topbar"),
    "footer": ("footer", "footer site-footer copyright legal"),
    "aside": ("aside", "sidebar widget related-posts side rail"),
    "notice": ("div", "cookie-notice consent banner alert popup-text"),
    "advert": ("div", "ad ads advert sponsored-content promo"),
    "comments": ("section", "comments discussion comment-list post-replies"),
    "extra": ("div", "share social byline post-meta tags"),
    "article": ("article", "content post entry-content story main article-body"),
}


class _PageGenerator:
    """Generate one page in a random markup style: semantic tags, descriptive class names, both or neither."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.semantic, self.named = self.random.choice(
            [(1, 1), (1, 1), (0.9, 0), (0, 1), (0.5, 0.5), (0, 0)]
        )
        self.blocks: list[str] = []

    def maybe(self, probability: float) -> bool:
        return self.random.random() < probability

    def words(self, min_count: int, max_count: int) -> str:
        count = self.random.randint(min_count, max_count)
        return " ".join(
            "".join(self.random.choices(_SYLLABLES, k=2 + i % 2)) for i in range(count)
        )

    def prose(self) -> str:
        return self.words(
            *self.random.choice([(1, 5), (5, 25), (5, 25), (20, 120)])
        ) + "." * self.maybe(0.8)

    def several(self, generate, min_count: int, max_count: int) -> str:
        return "".join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def box(self, inner_html: str, probability: float = 0.3) -> str:
        return f"<div>{inner_html}</div>" if self.maybe(probability) else inner_html

    def part(self, section: str, inner_html: str, telling: bool = False) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        tag = tag if self.maybe(self.semantic) else "div"
        is_descriptive = telling or self.maybe(
            self.named if tag in ("div", "section") else 0.3
        )
        return f'<{tag} class="{self.random.choice(class_names.split()) if is_descriptive else "x7"}">{inner_html}</{tag}>'

    def paragraph(self) -> str:
        return f"<p>{self.prose()}</p>" if self.maybe(0.6) else self.prose()

    def links(self, max_words: int = 2) -> str:
        if self.maybe(0.3):
            return self.several(
                lambda: f"<a href=/>{self.words(1, max_words)}</a> | ", 2, 7
            )
        return f"<ul>{self.several(lambda: f'<li><a href=/>{self.words(1, max_words)}</a></li>', 2, 7)}</ul>"

    def form(self) -> str:
        return f"<form>{self.paragraph() * self.maybe(0.5)}<label>{self.words(1, 6)}</label><input></form>"

    def furniture(self, section: str, telling: bool = False) -> str:
        if section == "form":
            return self.form()
        heading = f"<h3>{self.words(1, 3)}</h3>"
        link = f" <a href=/>{self.words(1, 3)}</a>"
        builders = {
            "menu": self.links,
            "header": lambda: f"<h1>{self.words(1, 3)}</h1>" * self.maybe(0.4)
            + self.words(1, 8)
            + self.links(),
            "footer": lambda: self.several(self.paragraph, 1, 2)
            + self.links() * self.maybe(0.5),
            "aside": lambda: heading * self.maybe(0.7)
            + self.several(self.paragraph, 0, 2)
            + self.links(8),
            "notice": lambda: self.paragraph()
            + self.random.choice(["", link, "<button>ok</button>"]),
            "advert": lambda: self.paragraph() + link * self.maybe(0.4),
            "comments": lambda: heading * self.maybe(0.7)
            + self.comments()
            + self.form() * self.maybe(0.4),
            "extra": lambda: self.words(0, 4) + link * self.random.randint(1, 3),
        }
        return self.part(section, self.box(builders[section]()), telling)

    def comments(self) -> str:
        tag = (
            "article"
            if self.maybe(self.semantic * self.named * 0.3)
            else self.random.choice(["div", "li"])
        )
        author = self.random.choice(
            ["<b>{}</b>", "<a href=/>{}</a>", "<div>{}</div>", ""]
        )
        return self.several(
            lambda: f"<{tag}>{author.format(self.words(1, 2))}<p>{self.prose()}</p></{tag}>",
            1,
            7,
        )

    def content(self, tag: str, text: str) -> str:
        self.blocks.append(text)
        first, _, rest = text.partition(" ")
        markup = self.random.choice(
            [
                text,
                text,
                f"<b>{text}</b>",
                f"<a href=/>{first}</a> {rest}" if rest else text,
            ]
        )
        markup = (
            f"<a href=/>{text}</a>" if len(text) < 60 and self.maybe(0.04) else markup
        )
        return f"<{tag}>{markup}</{tag}>" if tag else markup

    def passage(self, tag: str) -> str:
        draw = self.random.random()
        if draw < 0.06:
            return self.content(self.random.choice(["h2", "h3"]), self.words(1, 7))
        if draw < 0.11:
            return f"<ul>{self.several(lambda: self.content('li', self.words(1, 15)), 1, 4)}</ul>"
        if draw < 0.14:
            return f"<table><tr>{self.several(lambda: self.content('td', self.words(1, 9)), 1, 4)}</tr></table>"
        if draw < 0.18:
            return f"<blockquote>{self.content(self.random.choice(['p', '']), self.prose())}</blockquote>"
        if draw < 0.28:
            return self.furniture(
                self.random.choice(["advert", "advert", "aside", "notice", "form"]),
                telling=True,
            )
        if draw < 0.30:
            return f'<p><span class="{self.random.choice(["ad", "share", "promo"])}">{self.prose()}</span></p>'
        if draw < 0.32:
            return self.content("pre", self.words(2, 30))
        if draw < 0.34:
            return (
                f"<figure><img>{self.content('figcaption', self.words(1, 15))}</figure>"
            )
        return self.division(tag) if draw < 0.48 else self.content(tag, self.prose())

    def division(self, tag: str) -> str:
        """Generate an article subsection in its own container element, possibly with nested subsections."""
        container = self.random.choice(["div", "section"])
        heading = self.content("h2", self.words(1, 7)) if self.maybe(0.5) else ""
        return f"<{container}>{heading}{self.several(lambda: self.passage(tag), 1, 3)}</{container}>"

    def article(self, title: str) -> str:
        headline = (
            self.content(self.random.choice(["h1", "h1", "h1", "h2"]), title)
            if self.maybe(0.9)
            else ""
        )
        headline += self.furniture("extra", telling=True) * self.maybe(0.2)
        tag = "p" if self.maybe(0.85) else "div"
        if self.maybe(0.08):
            return self.part(
                "article", headline + self.box(self.content("", self.words(10, 200)))
            )
        body = self.content(tag, self.prose()) + self.several(
            lambda: self.passage(tag), 0, self.random.choice([1, 9])
        )
        if self.maybe(0.15):
            sections = self.several(
                lambda: f"<section>{self.several(lambda: self.passage(tag), 1, 4)}</section>",
                1,
                3,
            )
            body = f"<section>{body}</section>{sections}"
        body = self.box(body) + "".join(
            self.furniture(section, True)
            for section in ("footer", "comments")
            if self.maybe(0.1)
        )
        if self.maybe(0.12):
            return headline + self.part("article", body)
        if tag == "p" and self.maybe(0.15):
            return headline + body
        header = (
            f"<header>{headline}</header>"
            if self.maybe(0.2 * self.semantic)
            else headline
        )
        return self.part("article", header + body)

    def page(self) -> dict[str, str]:
        def sample_boilerplate(*sections: str) -> str:
            selected = [
                self.furniture(section) for section in sections if self.maybe(0.5)
            ]
            return "".join(self.random.sample(selected, len(selected)))

        title = self.words(1, 10)
        main_column = self.box(
            self.article(title) + sample_boilerplate("comments", "advert", "extra"), 0.5
        )
        if self.maybe(0.4 * self.semantic):
            main_column = f"<main>{main_column}</main>"
        columns = self.random.sample([main_column, sample_boilerplate("aside")], 2)
        layouts = [
            "{}{}",
            "{}{}",
            "<div>{}{}</div>",
            "<table><tr><td>{}</td><td>{}</td></tr></table>",
        ]
        if self.maybe(0.5):
            layouts[-1] = layouts[-1].replace(
                "</table>", f"<tr><td>{self.paragraph()}</td></tr></table>"
            )
        body = sample_boilerplate(
            "header", "menu", "notice", "advert"
        ) + self.random.choice(layouts).format(*columns)
        body = self.box(
            body
            + sample_boilerplate("form", "notice")
            + self.furniture("footer") * self.maybe(0.85)
        )
        body = (
            f"<form>{body}</form>"
            if self.maybe(0.03) and "<form>" not in body
            else body
        )
        head = f"<head><title>{title if self.maybe(0.75) else self.words(1, 4)}</title></head>"
        return {
            "html": f"<html>{head}<body>{body}</body></html>",
            "text": "\n".join(self.blocks),
        }


def generate_synthetic_pages(seeds: range) -> list[dict[str, str]]:
    """Generate one row per seed, with the page's ``html`` and its main content ``text``."""
    return [_PageGenerator(seed).page() for seed in seeds]


def build_training_table(spark: SparkSession, num_pages: int = 600) -> DataFrame:
    """Build a labelled table for ``html_extraction.train``. Union it with any labelled pages from the crawl."""
    return spark.createDataFrame(
        pa.Table.from_pylist(generate_synthetic_pages(range(num_pages)))
    )
