"""The HTML pages in this file, including their comments and notices, are synthetic test data."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import dom, extraction, queries
from playledger.llm.page_layouts import generate_labelled_pages
from playledger.llm.tree_model import ForestFeatures, Forest, TreeModel
from playledger.sources.tables import create_local_dataframe
from tests.llm import corpus

FIRST, SECOND, THIRD, FOURTH = (
    f"{sentence.strip()}." for sentence in corpus.PROSE.split(".")[:4]
)
ARTICLE = (
    f"<h1>A storm</h1><p>{FIRST} {SECOND}</p><p>Yes.</p><h2>Later</h2><p>{THIRD}</p>"
)
MAIN_TEXT = f"A storm\n{FIRST} {SECOND}\nYes.\nLater\n{THIRD}"
NAV_LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/>News</a><li><a href=/>About us</a></ul>"
)
LONG_COMMENT = f"<p>{FOURTH} {FOURTH} {FOURTH} {FOURTH}</p>"

LAYOUTS = {
    "bare": ARTICLE,
    "semantic": f"""<header><h1><a href=/>Daily</a></h1><nav>{NAV_LINKS}</nav></header><main><article>
        {ARTICLE}<footer>Filed under weather</footer></article><aside>{LONG_COMMENT}</aside></main>
        <footer><p>{FOURTH}</p></footer>""",
    "named": f"""<div id=topbar>{NAV_LINKS}</div><div class="cookie-bar">{FOURTH}</div><div class=wrap>
        <div class=postBody>{ARTICLE}</div><div class=sidebar><h3>More</h3>{NAV_LINKS}</div></div>
        <div id=footer>{FOURTH}</div>""",
    "long comments": f"""<article>{ARTICLE}</article><section id=comments><h2>Two comments</h2>
        <div class=comment><b>ann</b>{LONG_COMMENT}</div>
        <div class=comment><b>bo</b>{LONG_COMMENT}</div></section>""",
    "furniture inside": f"""<nav>{NAV_LINKS}</nav><article>
        {ARTICLE.replace("<h2>", f"<div class=ad>{FOURTH}</div><p style='display:none'>x</p><h2>")}
        <form><label>Mail</label><input><button>Join</button></form><aside>{LONG_COMMENT}</aside>
        <div class=comments>{LONG_COMMENT}</div></article>""",
    "site name as a headline": f"""<main><header><h1>The Daily</h1><p>News for all</p>
        {NAV_LINKS}</header><section>{ARTICLE}</section><footer>{FOURTH}</footer></main>""",
    "line breaks": f"""<div class=menu>{NAV_LINKS}</div>
        <div id=story>{MAIN_TEXT.replace("\n", "<br><br>")}</div><div class=foot>{FOURTH}</div>""",
    "several boxes": f"""<nav>{NAV_LINKS}</nav><div class=story><div class=part>
        {ARTICLE.replace("<h2>", f"</div><div class=advert>{FOURTH}</div><div class=part><h2>")}""",
    "table": f"""<table><tr><td colspan=2>{NAV_LINKS}<tr><td>{NAV_LINKS}<td>{ARTICLE}
        <tr><td colspan=2>Copyright the daily <a href=/>Imprint</a></table>""",
    "nameless": f"""<div>{NAV_LINKS}</div><div><div>{ARTICLE}</div><div><h3>More</h3>{NAV_LINKS}</div></div>
        <div>Copyright the daily paper</div>""",
    "nameless comments": f"""<div class=a1>{NAV_LINKS}</div><div class=b2>{ARTICLE}</div><div class=c3>
        <h3>Two remarks</h3><div><div><a href=/>ann</a></div>{LONG_COMMENT}</div>
        <div><div><a href=/>bo</a></div>{LONG_COMMENT}</div></div><div class=d4>Copyright</div>""",
    "inline advert": f"""<nav>{NAV_LINKS}</nav><article>
        {ARTICLE.replace("<h2>", f"<ins class=advert>{FOURTH}</ins><h2>")}</article>""",
    "custom element": f"""<nav>{NAV_LINKS}</nav><article>
        {ARTICLE.replace("<h2>", f"<cookie-notice><p>{FOURTH}</cookie-notice><h2>")}</article>""",
    "names run together": f"""<div class=subnav>{NAV_LINKS}</div><article>{ARTICLE}
        <div class=adbox>{FOURTH}</div><ol class=commentlist><li>{LONG_COMMENT}</ol></article>""",
    "labelled advert": f"""<nav>{NAV_LINKS}</nav><article>{ARTICLE}
        <div aria-label="Advertisement">{FOURTH}</div></article>""",
    "furniture by id": f"""<div id="cookie-law-info">{FOURTH}</div><article>{ARTICLE}
        <div id="ad-slot-728x90">{FOURTH}</div>
        <section id="comments"><h2>Comments</h2>{LONG_COMMENT}</section></article>""",
    "advert among many names": f"""<nav>{NAV_LINKS}</nav><article>{ARTICLE}
        <ins class="{" ".join("abcdefghijklmnopqrst")} advert"><b class=z>{FOURTH}</b></ins>""",
    "captioned comments": f"""<div>{NAV_LINKS}</div><section>{ARTICLE}</section>
        <section><h2>2 Kommentare</h2>{LONG_COMMENT}{LONG_COMMENT}</section><div>&copy; The daily</div>""",
}

# Article fragments that resemble boilerplate, mapped to their expected text.
BOILERPLATE_LOOKALIKES = {
    f'<section id="social-history"><h2>Before</h2><p>{FOURTH}</p></section>': f"Before\n{FOURTH}",
    f'<section id="search"><h2>Search</h2><p>{FOURTH}</p></section>': f"Search\n{FOURTH}",
    '<h2 id="legal-background">Legal background</h2>': "Legal background",
    '<h2 id="legal-background">The law</h2>': "The law",
    '<h2><span id="Navigation">Navigation</span></h2>': "Navigation",
    '<p><a href="/report">The report of the harbour master</a></p>': (
        "The report of the harbour master"
    ),
    "<p>The <label>name</label> field and <button>Save</button>.</p>": "The name field and Save.",
}


@pytest.fixture(scope="module")
def model():
    return extraction.train_extractor()


def extract_texts(spark, model, pages):
    pages_df = create_local_dataframe(
        spark, list(enumerate(pages)), "page_id long, html string"
    )
    result_df = extraction.extract_main_text(
        corpus.with_conflicting_columns(pages_df), model
    )
    return [row.text for row in sorted(result_df.collect())]


def test_message_passing_marginals_match_brute_force():
    rng = np.random.default_rng(2)
    parents = np.array([-1, 0, 1, 1, 0, -1, -1, 6])
    edge_types = rng.integers(2, size=8)
    model = TreeModel(rng.normal(size=(8, 3)), rng.normal(size=(2, 3, 3)))
    expected = np.zeros((8, 3))
    for states in map(np.array, product(range(3), repeat=8)):
        edge_scores = model.edge_weights[edge_types, states[parents], states][
            parents >= 0
        ]
        expected[range(8), states] += np.exp(
            model.node_weights[range(8), states].sum() + edge_scores.sum()
        )
    node_marginals, _ = model.marginals(
        ForestFeatures(Forest(parents), np.arange(8)[:, None], edge_types)
    )
    assert node_marginals == pytest.approx(
        expected / expected.sum(axis=1, keepdims=True)
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>a <b>b</b>c<br>d\n\t e&nbsp;f<p>g", "a bc\nd e f\ng"),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy 1 < 2 &",
            "<p> &amp; é\U0001f600 © 1 < 2 &",
        ),
        (
            "<script>'</p><p>x'</script><STYLE>p{}</STYLE><!-- <p>x --><title>t</title>a",
            "a",
        ),
        (
            """<div title="a > b" it's>x</div></span></div>y<svg/>z<svg><text>no</text></svg>""",
            "x\nyz",
        ),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<span title='not hidden here'>f</span>",
            "aef",
        ),
        ("<div>a<p>b</p>c</div><p>cut <a href='", "a\nb\nc\ncut"),
        (f"&#{'9' * 5000};", "�"),
    ],
    ids=range(7),
)
def test_extracts_visible_text_from_arbitrary_markup(markup, text):
    assert dom.visible_texts(pa.array([markup])).to_pylist() == [text]


@pytest.mark.parametrize(
    "markup, named",
    [
        ("<ins class=ad>a <b id=x>b</b></ins><p>c", [(dom.TEXT_TAG, ("ad",))]),
        ("<p><span class=author>Ann</span> said so", []),
        ("<ad-slot><p>a</ad-slot><p>b", [("p", ("ad", "slot"))]),
        (
            "<span class=ad><span>a</span><b id=x>b</span></b><p>c",
            [(dom.TEXT_TAG, ("ad",))],
        ),
        ("<div><span class=ad>a</div><p>b", [(dom.TEXT_TAG, ("ad",))]),
        ("<ad-slot/><p>a", []),
        ("<p aria-label='A long story about the top of the menu'>a", []),
    ],
)
def test_inline_element_names_apply_only_to_fully_enclosed_nodes(markup, named):
    assert [
        (node.tag, node.names) for node in dom.Page(markup).nodes if node.names
    ] == named


def test_parses_many_unclosed_inline_elements():
    page = dom.Page("".join(f"<x-{i} class=note>a " for i in range(50_000)))
    assert page.nodes[-1].text == " ".join("a" * 50_000)


def test_extracts_main_text_from_unseen_handwritten_layouts(spark, model):
    actual = dict(zip(LAYOUTS, extract_texts(spark, model, LAYOUTS.values())))
    assert actual == dict.fromkeys(LAYOUTS, MAIN_TEXT)


def test_preserves_article_text_that_resembles_boilerplate(spark, model):
    articles = (
        ARTICLE.replace("<h2>", f"{fragment}<h2>")
        for fragment in BOILERPLATE_LOOKALIKES
    )
    actual = extract_texts(
        spark,
        model,
        [f"<nav>{NAV_LINKS}</nav><article>{a}</article>" for a in articles],
    )
    assert actual == [
        MAIN_TEXT.replace("Later", f"{text}\nLater")
        for text in BOILERPLATE_LOOKALIKES.values()
    ]


def test_precision_and_recall_on_held_out_layouts(spark, model):
    pages, texts = zip(*generate_labelled_pages(300, first_seed=10**6))
    actual = {
        line for text in extract_texts(spark, model, pages) for line in text.split("\n")
    }
    expected = {line for text in texts for line in text.split("\n")}
    assert len(actual & expected) >= 0.97 * max(len(actual), len(expected))


def test_model_learns_from_custom_labels(spark):
    def make_page(page_id):
        return f"<article><p>{FIRST} {page_id}</p></article><aside><p>{SECOND} {page_id}</p></aside>"

    rows = [(make_page(page_id), f"{SECOND} {page_id}") for page_id in range(30)] + [
        (None, None)
    ]
    labelled_df = create_local_dataframe(spark, rows, "html string, text string")
    aside_model = extraction.train_extractor(labelled_df, max_pages=20, starter_pages=0)
    assert extract_texts(spark, aside_model, [make_page(99)]) == [f"{SECOND} 99"]


def test_query_returns_article_text_for_each_page(spark, generated):
    rows_by_id = corpus.collect_by_id(
        queries.main_texts(spark, str(generated)), "page_id"
    )
    pages = corpus.stored(generated, "pages")
    assert len(rows_by_id) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", "", part)).split()
            for part in article.split("<p>")
        )
        text = "\n".join(" ".join(block) for block in blocks if block)
        row = rows_by_id[page["page_id"]]
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )


def test_handles_edge_case_pages_and_empty_input(spark, model):
    long_text = f"{corpus.LONG_TEXT}\nNo."
    long_page = f"<nav>{NAV_LINKS}</nav><div><p>{long_text.replace('\n', '<p>')}</div>"
    nested_page = f"{'<div>' * 3000}<article>{ARTICLE}</article>"
    pages = [
        None,
        "",
        f"<nav>{NAV_LINKS}</nav>",
        ARTICLE,
        ARTICLE,
        nested_page,
        long_page,
    ]
    actual = extract_texts(spark, model, pages)
    assert actual == ["", "", "", MAIN_TEXT, MAIN_TEXT, MAIN_TEXT, long_text]
    assert extract_texts(spark, model, []) == []


def test_pseudo_labelling_fills_sample_when_eligible_pages_are_rare(spark):
    eligible = [
        f"<article><h1>Story {i}</h1><p>{FIRST}</p></article>" for i in range(10)
    ]
    ineligible = [f"<div>Page {i}</div>" for i in range(990)]
    pages_df = create_local_dataframe(
        spark, [(page,) for page in [*ineligible, *eligible, None]], "html string"
    )
    expected = {page: f"Story {i}\n{FIRST}" for i, page in enumerate(eligible)}
    assert dict(extraction.pseudo_label_pages(pages_df).collect()) == expected
    sample = dict(extraction.pseudo_label_pages(pages_df, 6).collect())
    assert len(sample) == 6 and sample.items() <= expected.items()
    assert (
        dict(extraction.pseudo_label_pages(pages_df.repartition(5), 6).collect())
        == sample
    )


def test_training_page_sampling_avoids_global_sort(spark, generated, capsys):
    extraction.pseudo_label_pages(
        spark.read.parquet(f"{generated}/pages.parquet")
    ).explain()
    assert "TakeOrderedAndProject" in capsys.readouterr().out
