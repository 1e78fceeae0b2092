"""Tests for main text extraction. All pages, sites, people and comments are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import prose, with_clashing_columns
from wickline.llm.pages.boosting import fit_trees
from wickline.llm.pages.dom import Forest
from wickline.llm.pages.extraction import decode, extract_main_text, fit_extractor
from wickline.llm.pages.features import Tree
from wickline.llm.pages.practice import practice_page

CONTENT_BLOCKS = [
    prose(0, 6),
    *(f"{prose(n, count)}." for n, count in enumerate((45, 30, 4, 60), 1)),
]
BOILERPLATE = {
    "talk": f"{prose(8, 55)}.",
    "note": f"{prose(9, 16)}.",
    "menu": "<li><a href=/>Home page</a></li>" * 5,
}
LAYOUTS = {
    "semantic": """<header><h1><a href=/>Daily Example</a></h1><nav><ul>{menu}</ul></nav></header><main><article>
        <header><h1>{0}</h1></header><p>{1}</p><aside>{note}</aside><p>{2}</p><p>{3}</p><p>{4}</p>
        <footer><ul>{menu}</ul></footer></article><section><h2>Comments</h2><article><b>Sam</b><p>{talk}</p></article>
        <article><b>Kim</b><p>{talk}</p></article></section></main><aside><p>{talk}</p></aside>
        <footer>{note}</footer>""",
    "named": """<div id=cookieBar><p>{note}</p><button>Accept</button></div><div class="page with-sidebar">
        <div class=post><h1>{0}</h1><div class=post__body><p>{1}</p><div class=ad-slot>{note}</div><p>{2}</p>
        <h2>{3}</h2><p>{4}</p></div><div id=comments><div class=comment><p>{talk}</p></div></div></div>
        <div class=sidebar><h3>About</h3><p>{talk}</p></div></div><div class=footer>{note}</div>""",
    "opaque": """<div class=a1><ul>{menu}</ul></div><div class=b2><p>{note}</p></div><div class=c3><div class=d4>
        <h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p><p>{4}</p></div><div class=e5><h3>2 replies</h3>
        <div class=f6><div><a href=/u>Sam</a></div><p>{talk}</p></div><div class=f6><div><a href=/u>Kim</a></div>
        <p>{talk}</p></div></div></div><div class=g7><p>{note}</p><ul>{menu}</ul></div>""",
    "table": """<TABLE><TR><TD><UL>{menu}</UL><TD><H2>{0}</H2>{1}<BR><BR>{2}<BR><BR>{3}<BR><BR>{4}
        <TR><TD COLSPAN=2><FONT SIZE=1>&copy; Example <A HREF=/>Contact</A></FONT></TABLE>""",
    "inside a form": """<form id=page><div class=menu><ul>{menu}</ul></div><div id=content><h1>{0}</h1><p>{1}<p>{2}
        <ul><li>{3}</ul><blockquote>{4}</blockquote></div><div id=footer>{note}</div></form>""",
    "bare": "<h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}",
}


@pytest.fixture(scope="module")
def extractor():
    return fit_extractor()


def build_forest(*pages):
    forest = Forest()
    for html in pages:
        forest.add_page(html)
    return forest


@pytest.mark.parametrize(
    ("html", "runs"),
    [
        (
            "<p>a<b>b</b>\n c&nbsp;&lt;p&gt; &amp;amp; &#x1F600;<br>d<p>1 < 2",
            ["ab c <p> &amp; 😀", "d", "1 < 2"],
        ),
        (
            '<title>t</title><script>"</p><!--"</SCRIPT ><style>p{}</style><!-- <p>x -->a<svg/>b',
            ["ab"],
        ),
        (
            """<div title="a > b" x='>'>a</span></p></div></div>b<script>never ended""",
            ["a", "b"],
        ),
        (
            "<!DOCTYPE html><?xml?><iframe>a<select><option>b</select><p class='cut off",
            ["a"],
        ),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ('<a b="' * 50_000, []),
    ],
    ids=range(6),
)
def test_parsed_text_matches_browser_rendering(html, runs):
    assert [text for text in build_forest(html).texts if text] == runs


def test_decode_finds_highest_scoring_valid_node_selection():
    forest = build_forest("<div><p>a</p><p>b<br>c</p><p></p></div>", "d")
    tree = Tree(forest)
    has_text = np.array([bool(text) for text in forest.texts])
    masks = np.array(list(product([False, True], repeat=len(has_text))))
    connected_masks = (mask for mask in masks if mask[tree.parents[mask]].all())
    valid_masks = [
        mask for mask in connected_masks if tree.in_subtree(mask & has_text)[mask].all()
    ]
    for log_odds in np.random.default_rng(8).normal(size=(200, len(has_text))):
        assert list(decode(tree, log_odds, has_text)) == list(
            max(valid_masks, key=lambda mask: log_odds[mask].sum())
        )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(9).normal(size=(5, 6000)).astype(np.float32)
    labels = (features[0] > 0.3) ^ (features[3] > -0.2)
    trees = fit_trees(features[:, :4000], labels[:4000], trees=40, depth=3)
    assert np.mean((trees.log_odds(features[:, 4000:]) > 0) == labels[4000:]) > 0.96


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layout(extractor, layout):
    [text] = extractor.extract(
        pa.array([LAYOUTS[layout].format(*CONTENT_BLOCKS, **BOILERPLATE)])
    )["text"]
    assert text.split("\n") == CONTENT_BLOCKS


def test_extracts_most_held_out_synthetic_pages_exactly(extractor):
    pages, texts = zip(*map(practice_page, range(10**6, 10**6 + 300)))
    assert (
        np.mean(np.array(extractor.extract(pa.array(pages))["text"], object) == texts)
        > 0.8
    )


def test_learns_custom_layout_from_annotated_pages(spark):
    rows = [
        (
            f"<article>{prose(n, 30)}</article><footer>{prose(-n, 9)}</footer>",
            prose(-n, 9),
        )
        for n in range(1, 60)
    ]
    annotated_df = spark.createDataFrame(
        [*rows[1:], (None, None)], "html string, text string"
    )
    assert fit_extractor(annotated_df, practice_pages=0).extract(
        pa.array([rows[0][0]])
    )["text"] == [rows[0][1]]


def test_handles_edge_cases_column_collisions_and_empty_input(spark, extractor):
    long_blocks = [f"😀 {prose(n, 40)}." for n in range(6000)]
    long_page = (
        "<article><h1>Title</h1>"
        + "".join(f"<p>{block}</p>" for block in long_blocks)
        + "</article>"
    )
    pages = [
        None,
        "",
        f"<nav><ul>{BOILERPLATE['menu']}</ul></nav>",
        "<div>" * 5000,
        long_page,
        long_page,
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame([(html, 5) for html in pages], "html string, text int")
    )
    expected = ["", "", "", "", *["\n".join(["Title", *long_blocks])] * 2]
    actual = extract_main_text(pages_df, extractor).collect()
    assert [(row.text, row.n_chars, row.measures) for row in actual] == [
        (text, len(text), "own") for text in expected
    ]
    assert extract_main_text(pages_df.limit(0), extractor).count() == 0
