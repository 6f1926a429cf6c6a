"""Tests for main-text extraction. The pages defined here are synthetic and independent of the training layouts."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import generate_text, read_sample_rows
from tests.support import collect_sorted_rows, get_sample_dir
from tillhouse.llm.boosting import fit_trees
from tillhouse.llm.dom import parse_pages
from tillhouse.llm.extraction import (
    decode,
    extract_main_text,
    fit_extractor,
    general_extractor,
    main_texts,
)
from tillhouse.llm.queries import page_texts
from tillhouse.operators.frames import create_literal_df

A, B, C, OTHER = (generate_text(count, count) for count in (45, 70, 30, 55))
NAV_MENU_HTML = "".join(
    f'<li><a href="/{word}">{word}</a>'
    for word in ("Home", "World news", "Sport", "Contact us")
)

PAGES = {
    "blog with comments": f"""<body><header><h1><a href="/">A blog</a></h1><nav><ul>{NAV_MENU_HTML}</ul></nav></header>
        <div id="cookieBanner"><p>We use cookies to improve your visit.</p><button>OK</button></div>
        <main><article><header><h1>Title</h1></header><p>{A}</p><div class="ad-slot">Buy one, get two</div>
        <h2>Part two</h2><p>{B}</p><p>{C}</p></article>
        <section id="comments"><h2>2 comments</h2><article><p>{OTHER} {OTHER} {OTHER}</p></article></section></main>
        <aside><h3>About me</h3><p>{OTHER}</p></aside><footer>All rights reserved</footer>""",
    "classes only": f"""<div class="top-menu"><ul>{NAV_MENU_HTML}</ul></div><div class="page with-sidebar">
        <div class="story-body"><h1>Title</h1><p>{A}<h2>Part two</h2><p>{B}<p>{C}
        <form><p>Sign up for our letter</p><input name=mail></form></div>
        <div class="sidebar"><p>{OTHER}</p></div></div><div class="comment-list"><div><p>{OTHER}</p></div></div>""",
    "no names": f"""<div class="x1"><ul>{NAV_MENU_HTML}</ul></div><div class="x2"><h1>Title</h1><p>{A}</p><h2>Part two</h2>
        <p>{B}</p><p>{C}</p></div><div class="x3"><ul>{NAV_MENU_HTML}</ul></div>
        <div class="x4">Made by <a href=/>us</a></div>""",
    "line breaks in a table": f"""<table><tr><td><ul>{NAV_MENU_HTML}</ul><td><h1>Title</h1>{A}<h2>Part two</h2>{B}<br><br>{C}
        <tr><td><a href=/>Imprint</a></table>""",
    "one form around the page": f"""<body><form id="pageForm"><input type=hidden><div id="menu"><ul>{NAV_MENU_HTML}</ul></div>
        <div id="content"><h2>Title</h2><p>{A}<h3>Part two</h3><p>{B}<p>{C}</div><div id="footer">By us</div></form>""",
    "names that only describe": f"""<nav><ul>{NAV_MENU_HTML}</ul></nav><div class="layout has-sidebar">
        <article class="tag-social category-legal"><h2>Title</h2><p>{A}<h3 id="side-effects">Part two</h3><p>{B}<p>{C}
        </article><aside><p>{OTHER}</aside></div>""",
    "linked headline": f"""<header><a href=/>A site</a></header><nav><ul>{NAV_MENU_HTML}</ul></nav>
        <article><h1><a href=/here>Title</a></h1><p>{A}<h2>Part two</h2><p>{B}<p>{C}</article><footer>By us</footer>""",
    "inline and labelled adverts": f"""<nav><ul>{NAV_MENU_HTML}</ul></nav><article><h1>Title</h1><p>{A}</p>
        <span class="ad"><span>Buy</span> one, get two</span><h2>Part two</h2><p>{B}</p>
        <div aria-label="Advertisement"><p>{OTHER}</p></div><p>{C}</p></article>""",
}


def blocks(page):
    return [text for text in parse_pages([page]).texts if text]


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_from_unseen_layouts(name):
    [text] = main_texts(pa.array([PAGES[name]]), general_extractor()).to_pylist()
    assert text.split("\n") == ["Title", A, "Part two", B, C]


def test_extracts_exact_article_text_from_every_sample_page(spark):
    def extract_article(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    sample_dir = get_sample_dir("sf0.1")
    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_sample_rows(sample_dir, "pages")
    }
    actual = page_texts(spark, sample_dir).collect()
    assert [
        row.page_id
        for row in actual
        if row.text != expected[row.page_id] or row.n_chars != len(row.text)
    ] == []
    assert len(actual) == len(expected)


def test_html_parsing_matches_browser_behaviour():
    page = """<title>t</title><p>a&amp;b &#x1F600;<b>c\n d<p>e<br>f<br> <br>g<script>"</p>"</script><!-- <p>x -->h</i>
        <![bogus]><div hidden><p>x</div><span style="display: none">x</span><ul><li>i<li>j</ul>k &lt;p&gt;"""
    assert blocks(page) == ["a&b 😀c d", "e f", "gh", "i", "j", "k <p>"]


def test_inline_element_with_class_does_not_split_sentence():
    page = '<p><span class="legal">a</span> b</p><div>c <a class="share">d</a> e</div>'
    assert blocks(page) == ["a b", "c d e"]


@pytest.mark.parametrize("broken", ["<a ", "<!--", "</", "<!x", "<?"])
def test_unterminated_markup_is_dropped_quickly(broken):
    assert blocks(f"<p>a&#{'9' * 5000};</p>{broken * 50_000}") == ["a\ufffd"]


def test_decode_finds_optimal_tree_consistent_labelling():
    forest = parse_pages(["<div><p>a</p><ul><li>b<li>c</ul></div>d"])
    labellings = np.array(list(product([False, True], repeat=len(forest.texts))))
    consistent = labellings[(labellings <= labellings[:, forest.parents]).all(axis=1)]
    for log_odds in np.random.default_rng(0).normal(size=(200, len(forest.texts))):
        assert np.array_equal(
            decode(forest, log_odds), consistent[np.argmax(consistent @ log_odds)]
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4, 6000)).astype(np.float32)
    labels = features[0] * features[1] > 0.1
    model = fit_trees(features[:, :4000], labels[:4000])
    assert np.mean((model.log_odds(features[:, 4000:]) > 0) == labels[4000:]) > 0.95


def test_extractor_learns_site_specific_layout_from_labelled_pages(spark):
    def make_page(seed):
        body = generate_text(40, seed)
        aside = generate_text(25, -seed)
        return (
            f"<article><p>{body}</p><aside><pre>{aside}</pre></aside></article><nav>{NAV_MENU_HTML}</nav>",
            f"{body}\n{aside}",
        )

    model = fit_extractor(
        create_literal_df(
            spark,
            [*map(make_page, range(1, 200)), (None, None)],
            "html string, text string",
        )
    )
    assert main_texts(pa.array([make_page(500)[0]]), model).to_pylist() == [
        make_page(500)[1]
    ]


def test_handles_edge_case_rows(spark):
    long_page = f"<nav>{NAV_MENU_HTML}</nav><article>{f'<p>{A}' * 5000}"
    nested_page = f"{'<div>' * 5000}<article><p>{A}"
    rows = [
        (1, None, "x"),
        (2, "", None),
        (3, "<<&#<a", "x"),
        (4, long_page, "x"),
        (None, nested_page, "x"),
        (None, nested_page, "x"),
    ]
    pages = create_literal_df(spark, rows, "page_id long, html string, text string")
    texts = [
        text
        for _, text in collect_sorted_rows(extract_main_text(pages), "page_id", "text")
    ]
    assert texts[:2] + texts[3:] == ["", "", "\n".join([A] * 5000), A, A]
    assert extract_main_text(pages.limit(0)).isEmpty()
