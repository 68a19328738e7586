"""All pages here are made up for the tests, and some are broken on purpose."""

from itertools import product

import numpy as np
import pytest

from tests.llm.samples import TextGenerator, documents
from wardbook.llm import html_extraction
from wardbook.llm.dom import DomForest

LAYOUTS = [
    "<nav>{menu}</nav><article>{title}{body}<div class=ad>{other}</div>{more}</article><footer>{other}</footer>",
    "<div id=menu>{menu}</div><div class=post>{title}{body}{more}</div><div id=comments><p>{other}</p></div>",
    "<div>{other}</div><div>{menu}</div><div><div>{title}{body}{more}</div><div>{menu}<p>{other}</p></div></div>",
]


def generate_labelled_pages(seed: int, count: int) -> list[tuple[str, str]]:
    generator, pages = TextGenerator(seed), []
    for i in range(count):
        title, *body, last_block = generator.text(4), *(
            " ".join(generator.sentences(generator.randint(1, 5))) for _ in range(4)
        )
        html = LAYOUTS[i % len(LAYOUTS)].format(
            menu="".join(f"<li><a href=/>{word}</a>" for word in generator.words(4)),
            title=f"<h1>{title}</h1>",
            body="".join(f"<p>{block}</p>" for block in body),
            more=f"<p>{last_block}</p>",
            other=" ".join(generator.sentences(2)),
        )
        pages.append((html, "\n".join([title, *body, last_block])))
    return pages


@pytest.fixture(scope="module")
def model(spark):
    pages = [*generate_labelled_pages(1, 60), (None, "x")]
    return html_extraction.train(
        spark.createDataFrame(pages, "html string, text string")
    )


def extract_texts(spark, model, pages: list[str | None]) -> list[str]:
    pages_df = documents(spark, enumerate(pages)).selectExpr("*", "text AS html")
    return [
        row.text
        for row in html_extraction.extract(pages_df, model).orderBy("doc_id").collect()
    ]


def test_belief_propagation_matches_brute_force_marginals():
    forest = DomForest(["<div><p>a<p>b<ul><li>c</ul></div>d", "e"])
    unary, coupling = np.random.default_rng(0).normal(0, 2, (2, len(forest.parent)))
    labels = np.array(list(product((0, 1), repeat=len(unary))))
    edge_labels = labels * labels[:, forest.parent] * (forest.parent != forest.number)
    weights = np.exp(labels @ unary + edge_labels @ coupling)
    node_marginals, edge_marginals = html_extraction.compute_marginals(
        forest, unary, coupling
    )
    assert node_marginals == pytest.approx(weights @ labels / weights.sum())
    assert edge_marginals == pytest.approx(weights @ edge_labels / weights.sum())


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a &amp;amp; <b>b</b>c&#233;<br>d\n\t e<p>f", ["a &amp; bcé d e", "f"]),
        (
            "<title>t</title><style>p{}</style><script>s='</p><p>x'</script><!-- <p>y --><p>z",
            ["z"],
        ),
        (
            "<p hidden>a</p><div style='DISPLAY: none'><p>b</div><button>c</button>d",
            ["d"],
        ),
        (
            "</div><table><tr><td>a<td>b<tr><td>1 < 2</table><![odd[ x ]]>",
            ["a", "b", "1 < 2"],
        ),
    ],
)
def test_parses_markup_into_visible_text_blocks(html, blocks):
    assert [text for text in DomForest([html]).texts if text] == blocks


def test_extracts_main_content_from_unseen_pages(spark, model):
    pages = generate_labelled_pages(2, 90)
    assert extract_texts(spark, model, [html for html, _ in pages]) == [
        text.replace("\n", " ") for _, text in pages
    ]


def test_handles_edge_case_pages(spark, model):
    sentences = TextGenerator(3).sentences(20_000)
    long_page = f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{'<p><b>'.join(sentences)}</article>"
    expected_text = " ".join(["Title", *sentences])
    pages = [
        None,
        "",
        "<nav><li><a href=/>Home</a></nav>",
        "<div>" * 5_000,
        long_page,
        long_page,
    ]
    assert extract_texts(spark, model, pages) == [
        "",
        "",
        "",
        "",
        expected_text,
        expected_text,
    ]
    assert extract_texts(spark, model, []) == []


def test_training_requires_a_labelled_page(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        html_extraction.train(
            spark.createDataFrame([("<p>a", None)], "html string, text string")
        )
