import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.html_extraction import (
    Weights,
    _extract_page_text,
    find_max_subarray,
    extract_main_text,
    fit_weights,
    label_by_landmarks,
)
from footfall.llm.html_tokens import LINK_WORD, parse_page
from footfall.llm.tables import read_table
from tests.llm.support import generate_text, read_stored_rows, with_clashing_columns
from tests.support.compare import assert_rows

TITLE = generate_text(1, 5)
FIRST = generate_text(2, 60)
SECOND = generate_text(3, 45)
OTHER = generate_text(4, 14)
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
MAIN_TEXT = f"{TITLE}\n{FIRST}\n{SECOND}\nEnd."
LINKS = "".join(f'<li><a href="/{n}">{generate_text(n + 10, 2)}</a>' for n in range(6))
COMMENTS = "".join(
    f"<div><span>ann</span><p>{generate_text(n + 20, 15)}</p></div>" for n in range(4)
)
LAYOUTS = {
    "landmarks": f"<header>{OTHER}</header><nav>{LINKS}</nav><main><article>{BODY}</article>{COMMENTS}</main>",
    "named boxes": (
        f'<body class="has-sidebar"><div class="cookieNotice">{OTHER}</div><div class="post tag-social">{BODY}</div>'
        f'<div id="comments"><p>{generate_text(5, 300)}</div><div class="side sidebar"><p>{generate_text(6, 200)}</p></div>'
    ),
    "nameless boxes": (
        f'<div class="a"><ul>{LINKS}</ul></div><div class="b">{generate_text(7, 9)}</div><div class="c">{BODY}</div>'
        f'<div class="d">{COMMENTS}</div><div class="e">{OTHER}</div>'
    ),
    "table": f"<TABLE><TR><TD><UL>{LINKS}</UL><TD>{BODY}<TD><P>{OTHER}</TABLE>",
    "boxes as paragraphs": f"<ul>{LINKS}</ul><div>{''.join(f'<div>{line}</div>' for line in MAIN_TEXT.split('\n'))}</div>",
    "line breaks": f"<div><ul>{LINKS}</ul></div><div>{MAIN_TEXT.replace('\n', '<br><br>')}</div>",
    "interrupted": (
        f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}<aside>{OTHER}</aside><div class='ad-slot'>{OTHER}</div>"
        f"<script>document.write('<p>a</p></article>')</script><p>{SECOND}<!-- <p>{OTHER} --><p hidden>{OTHER}"
        f"<form><p>{OTHER}</form><p>End.<article><p>{OTHER}</article><footer>{OTHER}</footer></article>"
    ),
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div>{BODY}</div></form>",
    "teaser articles": f"<div>{BODY}</div><div><article><p>{OTHER}</article><article><p>{OTHER}</article></div>",
}


@pytest.fixture(scope="module")
def weights(spark, sample_tables):
    return fit_weights(label_by_landmarks(read_table(spark, sample_tables, "pages")))


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5)))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_max_subarray(scores)]) == max(
        sum(scores[start:end]) for start in bounds for end in bounds
    )


def test_query_extracts_article_text_from_every_page(spark, sample_tables):
    def build_expected_row(page_id, url, markup):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        return page_id, url, text, len(text)

    rows = read_stored_rows(sample_tables, "pages", "page_id", "url", "html")
    assert_rows(
        queries.html_extraction(spark, sample_tables),
        [build_expected_row(*row) for row in rows],
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(weights, layout):
    page = parse_page(LAYOUTS[layout])
    assert (
        _extract_page_text(page, weights)
        == _extract_page_text(page, Weights.from_counts({}))
        == MAIN_TEXT
    )


def test_only_word_tokens_have_positive_scores(weights):
    assert all(
        (score > 0) == (kind <= LINK_WORD)
        for zone_scores in weights.scores
        for kind, score in enumerate(zone_scores)
    )


def test_labels_change_the_weights(spark, weights):
    markup = f"<div><p>{FIRST}</p><dl><dt>filed<dd>under misc</dl></div>"
    custom_weights = fit_weights(
        spark.createDataFrame([(markup, FIRST)] * 20, "html string, main_text string")
    )
    assert (
        _extract_page_text(parse_page(markup), weights) == f"{FIRST}\nfiled\nunder misc"
    )
    assert _extract_page_text(parse_page(markup), custom_weights) == FIRST


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' a&#;",
                *"<p> </p> <article> <nav> </nav> <!-- <svg/> <li>".split(),
            ]
        )
    )
)
def test_parser_handles_malformed_markup(fragments):
    assert "  " not in _extract_page_text(
        parse_page("".join(fragments)), Weights.from_counts({})
    )


def test_edge_case_pages(spark, weights):
    long_text = generate_text(8, 100_000)
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (2, "u", "just  text < 3", "just text < 3"),
        (2, "u", "just  text < 3", "just text < 3"),
        (
            3,
            "u",
            '<p title="a>b">in<b>si</b>de &lt;p&gt;&nbsp;&#x1F600;\n &amp;amp;</p>',
            "inside <p> 😀 &amp;",
        ),
        (4, "u", f"<nav>{OTHER}</nav><script>never closed", ""),
        (5, "u", "<div>" * 20_000 + long_text, long_text),
        (6, "u", f"a &#{'0' * 5_000}66; <a href=\"never closed", "a B"),
    ]
    extracted_df = extract_main_text(
        make_pages_df(spark, [case[:3] for case in cases]), weights
    )
    assert_rows(
        extracted_df,
        [(page_id, url, text, len(text)) for page_id, url, _, text in cases],
    )


def test_empty_table(spark):
    weights = fit_weights(label_by_landmarks(make_pages_df(spark, [])))
    assert (
        weights == Weights.from_counts({})
        and extract_main_text(make_pages_df(spark, []), weights).collect() == []
    )
