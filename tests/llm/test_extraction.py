"""Test HTML block parsing, model gradients and main-text extraction on unseen pages. All pages are synthetic."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from townledger.llm import extraction
from townledger.llm.html_blocks import N_FEATURES, split_blocks

TITLE = "Council approves the new river bridge"
ARTICLE_PARAGRAPHS = [
    "The town council voted on Tuesday to build a second bridge across the river, ending a debate of eleven years.",
    "Work is to start in spring and to last eighteen months. The old ferry will keep running until the bridge opens, "
    "and its crew have been offered jobs with the harbour office.",
    "Not everyone is pleased.",
    "Shopkeepers on the east bank fear that through traffic will no longer stop, and have asked for a car park.",
]
ARTICLE_HTML = f"<h1>{TITLE}</h1>" + "".join(
    f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS
)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/">{name}</a></li>'
        for name in ("Front page", "Sport", "Weather")
    )
    + "</ul>"
)
READER_COMMENT = "I have lived here for forty years and I do not believe for a minute that it will be finished on time."
COOKIE_NOTICE = "We and our partners store cookies on your device in order to measure visits and show you adverts."

LAYOUTS = {
    "tags": f"""<header><h1>The Valley Post</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <footer>Filed under roads</footer></article><section id="comments"><h2>2 comments</h2>
        <article><p>{READER_COMMENT}</p></article><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><h3>About us</h3><p>{READER_COMMENT}</p></aside><footer><p>&copy; The Valley Post</p></footer>""",
    "classes": f"""<div class="cookieBanner"><p>{COOKIE_NOTICE}</p><button>Accept</button></div>
        <div id="top-menu">{NAV_LINKS_HTML}</div>
        <div class="wrap has-sidebar"><div class="post">{ARTICLE_HTML}<div class="ad-slot">Cheap flights this week only.</div>
        </div><div class="comment"><p>{READER_COMMENT}</p></div><div class="sidebar">{NAV_LINKS_HTML}</div></div>
        <form><p>Get the news by mail.</p><input></form><div class="site-footer">Imprint</div>""",
    "bare": f"""<div class="x1">{NAV_LINKS_HTML}</div><div class="x2"><div>{ARTICLE_HTML}</div><div><h3>Comments</h3>
        <div><div><a href="/u">Ann</a> says:</div><p>{READER_COMMENT}</p></div>
        <div><div><a href="/u">Bo</a> says:</div><p>{READER_COMMENT}</p></div></div></div>
        <div class="x3">&copy; 2020 The Valley Post. All rights reserved.</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{NAV_LINKS_HTML}</table><div>&copy; The Valley Post</div>",
    "alone": ARTICLE_HTML,
    "foreign": f"""<div class="kopf">{NAV_LINKS_HTML}</div><div class="texto">{ARTICLE_HTML}<div class="publicidade">{COOKIE_NOTICE}</div></div>
        <div id="kommentare"><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div><div id="disqus_thread"><p>{READER_COMMENT}</p></div>""",
    "unknown names": f"""<div class="valikko">{NAV_LINKS_HTML}</div><div class="mainos">{COOKIE_NOTICE}</div><article>{ARTICLE_HTML}</article>
        <div class="keskustelu"><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div><div class="alatunniste">Yhteystiedot</div>""",
    "misleading": f"""<nav>{NAV_LINKS_HTML}</nav><div class="layout-sidebar"><article class="ad-light share-enabled">{ARTICLE_HTML}
        <div class="ad">Cheap flights this week only.</div></article><div class="comments"><p>{READER_COMMENT}</p></div>""",
}


@pytest.fixture(scope="module")
def labeller(spark, data_dir):
    return extraction.train(spark.read.parquet(f"{data_dir}/pages.parquet"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a<b>b</b>\n  c<p> d&nbsp;&amp;lt;&#233;&#x1F600; </P>e<br>f",
            ["ab c", "d &lt;é😀", "e", "f"],
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            '<div hidden>a<p>b</p></div><p style="display: none">c<p>d<svg><text>e</text></svg><svg/>f',
            ["df"],
        ),
        ("<ul><li>a<li>b</ul></div>1 < 2 <a href=", ["a", "b", "1 < 2"]),
        ("a<script>never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + "; &#00000000065;", ["� A"]),
        ("<div><i>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["inline", "unread", "hidden", "broken", "cut-off", "references", "deep"],
)
def test_split_blocks_returns_visible_text(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = extraction.BlockLabeller(
        *(weights.astype(float) for weights in extraction.init_labeller(rng))
    )
    lengths = np.array([2, 0, 5, 3])
    features = rng.random((10, N_FEATURES))
    labels = rng.integers(0, 2, 10)

    def compute_loss():
        logits = extraction.compute_block_logits(model, features, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradient in zip(
        model, extraction.compute_loss_gradient(model, features, lengths, labels)
    ):
        perturbation = 1e-7 * rng.standard_normal(weights.shape)
        base_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation


def test_batched_logits_match_reference_lstm():
    rng = np.random.default_rng(2)
    model = extraction.init_labeller(rng)
    pages = [rng.random((n, N_FEATURES)) for n in (3, 1, 6)]

    def run_lstm(blocks, direction):
        hidden = cell = np.zeros(extraction.HIDDEN)
        for block in blocks:
            inputs = np.append(
                np.maximum(block @ model.embedding + model.embedding_bias, 0), hidden
            )
            *gates, candidate = np.split(
                inputs @ model.gates[direction] + model.gate_bias[direction, 0], 4
            )
            input_gate, forget_gate, output_gate = (
                1 / (1 + np.exp(-2 * gate)) for gate in gates
            )
            cell = input_gate * np.tanh(candidate) + forget_gate * cell
            hidden = output_gate * np.tanh(cell)
            yield hidden @ model.output[direction]

    expected = [
        sum(logit_pair)
        for page in pages
        for logit_pair in zip(run_lstm(page, 0), list(run_lstm(page[::-1], 1))[::-1])
    ]
    actual = extraction.compute_block_logits(
        model, np.concatenate(pages), np.array([3, 1, 6])
    )
    assert actual == pytest.approx(expected)


def test_block_logits_use_bidirectional_context_from_same_page_only():
    rng = np.random.default_rng(1)
    model = extraction.init_labeller(rng)
    lengths = np.array([3, 2])
    features = rng.random((5, N_FEATURES))
    base_logits = extraction.compute_block_logits(model, features, lengths)
    features[1] = 0
    assert (
        extraction.compute_block_logits(model, features, lengths) != base_logits
    ).tolist() == [True] * 3 + [False] * 2


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(labeller, layout):
    assert extraction.predict_main_texts([LAYOUTS[layout]], labeller) == [
        "\n".join([TITLE, *ARTICLE_PARAGRAPHS])
    ]


def test_keeps_link_list_inside_article(labeller):
    link_list = '<ul><li>The plans<li><a href="/vote">How each councillor voted</a><li><a href="/map">The route</a></ul>'
    page = f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}{link_list}<p>{ARTICLE_PARAGRAPHS[0]}</p></article><footer>{NAV_LINKS_HTML}</footer>"
    expected_lines = [
        TITLE,
        *ARTICLE_PARAGRAPHS,
        "The plans",
        "How each councillor voted",
        "The route",
        ARTICLE_PARAGRAPHS[0],
    ]
    assert extraction.predict_main_texts([page], labeller) == [
        "\n".join(expected_lines)
    ]


def extract_reference_article(page):
    article = re.search(r"(?s)<article>(.*)</article>", page)[1].replace("<b>", "")
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(block).split())
                for block in re.split("<[^>]*>", article)
            ),
        )
    )


def test_extracts_exact_article_from_unseen_sample_pages(spark, samples, labeller):
    for page in extraction.with_main_text(
        spark.read.parquet(f"{samples}/sf0.1/pages.parquet"), labeller
    ).collect():
        assert page.text == extract_reference_article(
            page.html
        ) and page.n_chars == len(page.text)


@pytest.mark.parametrize(
    "changes",
    [
        {"<article>": '<article class="post comments-open">'},
        {"<article>": '<article class="story ad-free">'},
        {"<article>": '<article class="sidebar-left social-on newsletter-promo">'},
        {"<article>": '<div class="entry replies-closed">', "</article>": "</div>"},
        {"<(/?)(?:article|nav|footer|aside|header)>": r"<\1div>", ' class="[^"]*"': ""},
    ],
    ids=["comments", "adverts", "many", "no-tag", "no-names"],
)
def test_extraction_is_robust_to_misleading_or_missing_tag_and_class_names(
    samples, labeller, changes
):
    modified_pages = pages = pq.read_table(samples / "sf0.1" / "pages.parquet")[
        "html"
    ].to_pylist()[-400:]
    for pattern, replacement in changes.items():
        modified_pages = [re.sub(pattern, replacement, page) for page in modified_pages]
    exact_matches = [
        text == extract_reference_article(page)
        for page, text in zip(
            pages, extraction.predict_main_texts(modified_pages, labeller)
        )
    ]
    assert np.mean(exact_matches) >= 0.95


def test_training_caps_blocks_per_page_and_samples_beyond_page_start(
    spark, monkeypatch
):
    page = "<article>" + "".join(f"<p>{i} {generate_text(i, 20)}" for i in range(5000))
    monkeypatch.setattr(
        extraction, "learn_from_excerpts", lambda excerpts, *_: excerpts
    )
    [(_, labels, words)] = extraction.train(
        spark.createDataFrame([(page,)], "html string"), 3000, sample_pages=2
    )
    assert (
        labels == [True] * 1500
        and max(int(word) for word in words if word.isdigit()) > 4000
    )


def test_handles_edge_case_and_very_long_pages(spark, labeller):
    paragraphs = [generate_text(seed, 30) for seed in range(4000)]
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>Imprint</footer>"
    html_pages = [
        long_page,
        f"<nav>{NAV_LINKS_HTML}</nav><script>x</script>",
        *EDGE_CASE_TEXTS,
    ]
    pages = spark.createDataFrame(
        [(page, 1) for page in html_pages], "html string, text int"
    )
    texts = [row.text for row in extraction.with_main_text(pages, labeller).collect()]
    assert texts[:5] == ["\n".join(paragraphs), "", "", "", ""] and len(texts) == len(
        html_pages
    )


def test_training_on_empty_table_returns_usable_labeller(spark):
    pages = spark.createDataFrame([], "html string")
    labeller = extraction.train(pages)
    assert extraction.with_main_text(pages, labeller).collect() == []
    assert extraction.predict_main_texts([LAYOUTS["tags"]], labeller) == [
        "\n".join([TITLE, *ARTICLE_PARAGRAPHS])
    ]
