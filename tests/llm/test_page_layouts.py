"""Test the starter model on synthetic pages with handwritten layouts, independent of the training page generator."""

import html
import re

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal
from wardbook.llm import html_extraction, page_examples, queries

PROSE = "The harbour reopened on Monday after three weeks of repairs, and the first ferries were full by noon."
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul>'
STORY = f"<h1>Ferries are back</h1><p>{PROSE}</p><h2>Fares</h2><p>No change.</p><p>See <a href=#>the list</a>.</p>"
MAIN_TEXT = f"Ferries are back {PROSE} Fares No change. See the list."
LAYOUTS = [
    f"<header><h1>Port Daily</h1><nav>{MENU}</nav></header><main><article>{STORY}</article>"
    f"<section id=comments><h2>Comments</h2>{f'<article><p>{PROSE} {PROSE}</p></article>' * 9}</section></main>"
    f"<aside><p>{PROSE}</p></aside><footer>{PROSE}</footer>",
    f"<div class=cookie-bar>{PROSE}<button>OK</button></div><div id=top>{MENU}</div><div class='page has-sidebar'>"
    f"<div class=entry>{STORY}<div class=advertisement>{PROSE}</div></div><div class=sidebar>{PROSE}</div></div>",
    f"<form id=page><div class=a>{MENU}</div><div class=b>{STORY}</div><div class=c>&copy; Port Daily</div></form>",
    f"<table><tr><td>{MENU}</td><td>{STORY}</td></tr><tr><td colspan=2>&copy; Port Daily</td></tr></table>",
    f"<nav>{MENU}</nav>{STORY}<form><p>{PROSE}</p><input></form><footer><p>{PROSE}</p></footer>",
    STORY,
]

PARAGRAPH = f"<p>{PROSE}</p>"
ARTICLE_BODIES = {
    "sections after an opening": PARAGRAPH * 2
    + f"<section><h2>Part</h2>{PARAGRAPH}</section>" * 3,
    "bare sections": PARAGRAPH * 2 + f"<section>{PARAGRAPH}</section>" * 3,
    "a box with a heading": f"{PARAGRAPH}<div><h3>In brief</h3>{PARAGRAPH}</div>{PARAGRAPH}",
    "a boxed table": f"{PARAGRAPH}<div><table><tr><th>Route<th>Fare<tr><td>North<td>4</table></div>{PARAGRAPH}",
    "boxed code": f"{PARAGRAPH}<div class=highlight><pre>fare = 4 * zones</pre></div>{PARAGRAPH}",
    "a brand in a sentence": f"{PARAGRAPH}<p>She bought an <span class=brand>Acme</span> ferry.</p>",
    "a brand opens a sentence": f"{PARAGRAPH}<p><span class=brand>Acme</span> builds ferries.</p>",
    "a related link in a sentence": f"{PARAGRAPH}<p>See <a class=related-link>the full report</a>, out today.</p>",
    "an anchored heading": f"{PARAGRAPH}<h2 id=search-and-rescue>Search and rescue</h2>{PARAGRAPH}",
    "an anchor within a heading": f"{PARAGRAPH}<h2><span id=Public_response>Public response</span></h2>{PARAGRAPH}",
    "an anchored section": f"{PARAGRAPH}<section id=social-impact><h2>Social impact</h2>{PARAGRAPH}</section>",
    "deep nesting": f"{PARAGRAPH}<div><div><section><h2>Part</h2><div>{PARAGRAPH}<ul><li>Bow</li><li>Stern</li></ul></div></div></div>",
    "a figure and terms": f"{PARAGRAPH}<figure><img><figcaption>The quay</figcaption></figure><dl><dt>Bow<dd>Front</dl>",
}
BOILERPLATE_SNIPPETS = [
    f"<div class=ad-slot>{PARAGRAPH}</div>",
    "<ins class=adsbygoogle>Cheap cruises, book now.</ins>",
    f"<aside>{PARAGRAPH}</aside>",
    f"<section id=comments><h2>Comments</h2>{PARAGRAPH * 3}</section>",
    f"<section id=reader-comments><h2>Reader comments</h2>{PARAGRAPH * 3}</section>",
    f"<a class=promo href=/><div>{PARAGRAPH}</div></a>",
]


def visible_text(markup: str) -> str:
    return " ".join(
        html.unescape(
            re.sub("<[^>]*>", " ", re.sub(r"</?(span|a)\b[^>]*>", "", markup))
        ).split()
    )


def page(article: str) -> str:
    return f"<nav>{MENU}</nav><article><h1>Ferries</h1>{article}</article><footer>{PARAGRAPH}</footer>"


@pytest.fixture(scope="module")
def model(spark):
    return html_extraction.train(page_examples.build_training_table(spark))


def test_extracts_main_text_from_every_layout(model):
    assert model.main_texts(LAYOUTS) == [MAIN_TEXT] * len(LAYOUTS)


@pytest.mark.parametrize("body", ARTICLE_BODIES.values(), ids=ARTICLE_BODIES)
def test_preserves_article_and_removes_embedded_boilerplate(model, body):
    pages = [
        page(f"{body}{boilerplate}{PARAGRAPH}")
        for boilerplate in ("", *BOILERPLATE_SNIPPETS)
    ]
    assert model.main_texts([page(body)]) == [f"Ferries {visible_text(body)}"]
    assert model.main_texts(pages) == [
        f"Ferries {visible_text(body + PARAGRAPH)}"
    ] * len(pages)


def test_query_extracts_article_from_every_sample_page(spark, data_root):
    pages = pq.read_table(data_root / "sf0.1" / "pages.parquet").to_pylist()
    texts = [
        visible_text(re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1])
        for row in pages
    ]
    expected = [
        (row["page_id"], row["url"], text, len(text))
        for row, text in zip(pages, texts, strict=True)
    ]
    assert_rows_equal(queries.page_texts(spark, str(data_root / "sf0.1")), expected)
