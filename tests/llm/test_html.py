"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.llm import jobs
from patronlens.llm.html.content import (
    extract_main_text,
    gaussian_smooth,
    main_text,
    two_means,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_pages_df,
    random_text,
)
from tests.support import index_by_key, collect_rows

_rng = random.Random(6)
TITLE = random_text(_rng, 6)
PARAGRAPHS = [random_text(_rng, n_words) for n_words in (3, 60, 2, 45, 80, 4)]
ARTICLE = "\n\n".join([TITLE, *PARAGRAPHS])
HTML_FRAGMENTS = {
    "title": f"<h1>{TITLE}</h1>",
    "body": "".join(f"<p>{text}</p>" for text in PARAGRAPHS),
    "first": "".join(f"<p>{text}" for text in PARAGRAPHS[:3]),
    "second": "".join(f"<p>{text}" for text in PARAGRAPHS[3:]),
    "divs": "".join(f"<div class=t>{text}</div>" for text in PARAGRAPHS),
    "bare_divs": "".join(f"<div>{text}</div>" for text in PARAGRAPHS),
    "breaks": "<br> <br>".join(PARAGRAPHS),
    "links": "<ul>"
    + "".join(f"<li><a href=/{i}>{random_text(_rng, 3)}</a>" for i in range(8))
    + "</ul>",
    "note": random_text(_rng, 25),
    "posts": "".join(
        f"<div><b><a href=/u>user</a></b><p>{random_text(_rng, 50)}</p></div>"
        for _ in range(9)
    ),
}
LAYOUTS = {
    "semantic": "<header><h1>Site</h1>{note}</header><nav>{links}</nav><main><article><header>{title}</header>{body}"
    "<footer>{note}</footer></article><section>{posts}</section></main><aside>{note}</aside><footer>{note}</footer>",
    "named": "<div id=cookieNotice>{note}</div><div class='page has-sidebar'><div class=post>{title}{first}"
    "<div class=ad-slot>{note}</div>{second}<div id=comments>{posts}</div></div><div class=sidebar>{note}</div></div>",
    "nameless": "<div>{links}</div><div><p>{note}</div><div><div>{title}{body}</div><div>{links}<p>{note}</div></div>"
    "<div>{posts}</div><div>{note}</div>",
    "nameless_comments_within": "<div>{links}</div><div>{title}{body}<div><h3>9 answers</h3>{posts}</div></div>",
    "flat": "<div>{links}</div><div>{note}</div>{title}{body}<div>{links}</div><div>{note}</div>",
    "title_apart": "<div>{links}</div><div class=a>{title}</div><div class=css-4ad9e>{body}</div><div>{note}</div>",
    "split": "{links}{title}<div class=x>{first}</div><div class=promo>{note}</div><div class=x>{second}</div>{links}",
    "split_by_teaser": "{title}<div class=x>{first}</div><div class=y>{links}</div><div class=x>{second}</div>{links}",
    "chunks": "{links}<div>{title}<div class=p>{first}</div><div class=q>{note} <a href=/>Buy</a></div>"
    "<div class=r>{second}</div></div><div><p>{note}</div>",
    "wordy_comments": "{links}<div>{title}{body}</div><div><ul>"
    + "<li>{note} {note}" * 40
    + "</ul></div>",
    "divs": "<div>{links}</div><div>{title}{divs}</div><div class=z>{note}</div>",
    "bare_divs": "<div>{links}</div><div>{title}{bare_divs}</div><div>{links}</div><div>{note}</div>",
    "table": "<table><tr><td>{links}<td>{title}{breaks}<td>{links}<tr><td>{note}</table>",
    "form_around_all": "<form><div>{links}</div><div>{title}{body}</div><div class=footer>{note}</div></form>",
    "unseen": "<article>{title}<script>x='</p>'</script>{first}<p hidden>{note}</p><form><label>{note}</label></form>"
    "<div style='display: none'><p>{note}</div>{second}{links}<article>{note}</article></article><!-- {note}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>{TITLE} | Site</title><style>p{{}}</style></head><body>"
    assert main_text(page + LAYOUTS[layout].format(**HTML_FRAGMENTS)) == ARTICLE


@pytest.mark.parametrize(
    "layout",
    [
        "{title}<div class=intro>{a}</div><div class=body>{b}{c}</div>",
        "{title}<div class=intro>{a}{b}</div><div class=body>{c}</div>",
        "{title}<section>{a}</section><div class=promo>{note}</div><div class=x>{b}</div>"
        "<div>{links}</div><div>{c}</div>",
        "<div>{title}{a}</div><div class=x><div>{b}</div></div><div class=y><div>{c}</div></div>",
        "{title}{a}<div class=body>{b}{c}</div>",
        "{title}<div class=intro>{a}</div>{b}<div class=body>{c}</div>",
        "{title}<div class=intro>{a}</div><div class=body>{b}{c}</div><div>{posts}</div>",
        "{title}<div class=intro>{a}</div><div class=body>{b}{c}<div>{posts}</div></div>",
    ],
)
@pytest.mark.parametrize("opening", [1, 3])
def test_keeps_adjacent_content_regions_regardless_of_class_name(layout, opening):
    rng = random.Random(7)
    texts = [random_text(rng, 50) for _ in range(10)]
    chunks = {"a": texts[:opening], "b": texts[opening:7], "c": texts[7:]}
    fragments = {
        name: "".join(f"<p>{text}</p>" for text in chunk)
        for name, chunk in chunks.items()
    }
    page = (
        "<body><div>{links}</div>" + layout + "<div>{links}</div><div><p>{note}</div>"
    )
    assert main_text(page.format(**HTML_FRAGMENTS, **fragments)) == "\n\n".join(
        [TITLE, *texts]
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("<nav><a href=/>Home</a></nav><footer>All rights reserved</footer>", ""),
        ("just text", "just text"),
        (
            "<p> a\n\t b&amp;c &#x1F600; &lt;i&gt; un<b>bro</b>ken<br>end </p>",
            "a b&c 😀 <i> unbroken end",
        ),
        (
            "<article><h1>T</h1><ul><li>one<li>two</ul><p>See <a href=/>this</a>.</article>",
            "T\n\none\n\ntwo\n\nSee this.",
        ),
        ("<p>kept</p><![odd[ x ]]><a href='cut", "kept"),
        ("<p>&#" + "9" * 5000 + ";</p>", "\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_decodes_entities_and_tolerates_malformed_markup(page, text):
    assert main_text(page) == text


_TAGS = "p div article main h1 nav li td tr a br script table span svg title".split()
_TAG_SOUP_TOKENS = [
    *(f"<{tag}>" for tag in _TAGS),
    *(f"</{tag}>" for tag in _TAGS),
    "<a href=/>",
    "<p hidden>",
    "<!",
    "<",
    "&#",
    "word ",
]


@given(
    st.lists(
        st.sampled_from(_TAG_SOUP_TOKENS + ["some more words"] * 9), max_size=40
    ).map("".join)
)
@settings(deadline=None, max_examples=500)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(page):
    text = main_text(page)
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_smoothing_moves_short_line_into_high_cluster():
    smoothed = gaussian_smooth(np.array([0, 0, 3, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0]), 1.0)
    assert np.flatnonzero(smoothed >= np.mean(two_means(smoothed))).tolist() == [
        6,
        7,
        8,
        9,
        10,
    ]


def test_extraction_handles_edge_case_rows(scattered):
    long_page = "<article>" + HTML_FRAGMENTS["body"] * 2000
    pages = [
        {"page_id": None},
        {"page_id": 1, "html": ""},
        *[{"page_id": 2, "html": "<p>twice"}] * 2,
        {"html": long_page},
    ]
    actual = collect_rows(extract_main_text(create_pages_df(scattered, pages)))
    assert [row["text"] for row in actual] == [
        "",
        "",
        "twice",
        "twice",
        "\n\n".join(PARAGRAPHS * 2000),
    ]
    assert_extra_columns_preserved(actual)


def test_job_extracts_full_article_from_each_page(spark, corpus):
    rows_by_id = index_by_key(collect_rows(jobs.page_texts(spark, corpus)), "page_id")
    for page in pq.read_table(f"{corpus}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert rows_by_id[page["page_id"]] == {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
