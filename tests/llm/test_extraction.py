"""Tests for main text extraction. All pages are synthetic."""

import numpy as np
import pytest

from larder.llm import extraction
from larder.llm.extraction import layouts, network
from larder.llm.extraction.blocks import Page
from larder.llm.extraction.features import BlockFeatures
from tests.llm.corpora import collect_by_id, prose

ARTICLE_BLOCKS = [prose("title", 6), *(f"{prose(n, 25 + 15 * n)}." for n in range(4))]
HEADING = f"<h1>{ARTICLE_BLOCKS[0]}</h1>"
START, END = (
    "".join(f"<p>{text}</p>" for text in part)
    for part in (ARTICLE_BLOCKS[1:3], ARTICLE_BLOCKS[3:])
)
LINKS = "".join(f'<li><a href="/{n}">{prose(n, 2)}</a>' for n in range(5))
ASIDE = f"<p>{prose('aside', 25)}.</p>"
LAYOUTS = {
    "semantic": f"<header><p>{prose(8, 5)}</p><nav><ul>{LINKS}</ul></nav></header><main><article>"
    f"{HEADING}{START}<aside>{ASIDE}</aside>{END}</article><section id=comments><h2>{prose(7, 1)}"
    f"</h2>{ASIDE * 9}</section></main><form>{ASIDE}</form><footer>{ASIDE}</footer>",
    "named": f'<div class="cookieNotice">{ASIDE}</div><div id="mainMenu"><ul>{LINKS}</ul></div>'
    f'<div class="x1 post">{HEADING}{START}<div class="ad">{prose(9, 12)}</div>{END}</div>'
    f'<div class="sidebar">{ASIDE * 2}</div><div class="page-footer">{prose(6, 9)}</div>',
    "bare": f'<div class="a7"><ul>{LINKS}</ul></div><div class="q2">'
    f"<div>{HEADING}{START}{END}</div><div><h3>{prose(5, 2)}</h3><ul>{LINKS}</ul></div></div>"
    f"<div>&copy; {prose(6, 7)}</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{HEADING}{START}{END}"
    f"<tr><td>&copy; {prose(6, 7)}",
    "article only": HEADING + START + END,
}


@pytest.fixture(scope="module")
def labeller(spark):
    return extraction.default_labeller(spark)


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>e &amp;amp; &#233;&nbsp;f",
            ["ab c d", "e &amp; é f"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<p title='a>b'>1 < 2 <svg><text>icon</text></svg>and 3 > 2</p>",
            ["1 < 2 and 3 > 2"],
        ),
        (
            "<ul><li>a<li>b</ul></div>c<br> <br>d<select><option>e</select>",
            ["a", "b", "c", "d"],
        ),
        ("a<script>never closed <p>b", ["a"]),
        ("<div><button>x</div>a<p", ["a"]),
        pytest.param(
            f"a&#{'9' * 5000};b&#xD800;", ["a\ufffdb\ufffd"], id="bad references"
        ),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    pages = [Page(html) for html in (LAYOUTS["table"], "", LAYOUTS["named"])]
    features = BlockFeatures.of(pages, {"<p>": 0, "ad": 1})
    labels = rng.integers(2, size=features.page_lengths.sum())
    shapes = {
        name: values.shape
        for name, values in network.initialize_weights(2, rng).items()
    }
    weights = {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}

    def compute_loss(name, delta):
        margins = network.ForwardPass(
            weights | {name: weights[name] + delta}, features
        ).margins
        return (np.logaddexp(0, margins) - labels * margins).mean()

    gradients = network.ForwardPass(weights, features).gradients(labels)
    for name, shape in shapes.items():
        delta = rng.normal(0, 1e-6, shape)
        central_diff = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert (gradients[name] * delta).sum() == pytest.approx(central_diff, rel=1e-4)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(labeller, layout):
    assert labeller.read([LAYOUTS[layout]]) == ["\n\n".join(ARTICLE_BLOCKS)]


def test_held_out_extraction_is_accurate_and_independent_of_batching(labeller):
    html, expected = zip(*map(layouts.labelled_page, range(100_000, 100_300)))
    actual = labeller.read(html)
    assert actual[:20] == [labeller.read([page])[0] for page in html[:20]]
    pairs = [
        (set(a.split("\n\n")), set(b.split("\n\n"))) for a, b in zip(actual, expected)
    ]
    assert sum(len(a & b) for a, b in pairs) > 0.97 * sum(len(a | b) for a, b in pairs)


def test_extracts_expected_text_from_edge_case_pages(spark, labeller):
    paragraphs = [f"{prose(n, 12)}." for n in range(8000)]
    cases = {
        None: "",
        "": "",
        "<html><script>x</script>": "",
        ARTICLE_BLOCKS[1]: ARTICLE_BLOCKS[1],
        f"<article>{'<div>' * 30_000}{START}": "\n\n".join(ARTICLE_BLOCKS[1:3]),
        f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}": "\n\n".join(
            paragraphs
        ),
    }
    rows = [(page_id, html, "clash") for page_id, html in enumerate(cases)]
    pages = spark.createDataFrame(
        rows + rows[:1], "page_id long, html string, text string"
    )
    extracted = labeller.extract(pages)
    rows_by_id = collect_by_id(extracted, "page_id")
    assert [rows_by_id[page_id].text for page_id in range(len(cases))] == list(
        cases.values()
    )
    assert extracted.count() == 7 and labeller.extract(pages.limit(0)).collect() == []
    assert labeller.read([""]) == [""]


def test_training_raises_without_labelled_pages(spark):
    with pytest.raises(ValueError, match="no labelled pages"):
        extraction.train(
            spark.createDataFrame([(None, "a"), ("", "")], "html string, text string")
        )
