"""Tests for main-text extraction. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.support import rows
from tillsight.llm import queries
from tillsight.llm.html_blocks import parse_html_blocks
from tillsight.llm.main_text import extract_host_texts
from tillsight.llm.suffix_array import compute_stream_support


def extract_texts(*pages: str) -> list[str]:
    return [
        text
        for text, *_ in extract_host_texts([parse_html_blocks(page) for page in pages])
    ]


def make_section_page(section: str, text: str, trailing_html: str = "") -> str:
    paragraphs = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    return f"<div class={section}>{paragraphs}{trailing_html}</div>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<title>T</title><style>p{}</style><script>a='</p>x'</script><!-- <p>no --><p>A<b>b</b>\n c ",
            "Ab c",
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &#x1F6D2; &eacute;&nbsp;x &bogus;",
            "<b> &amp; \U0001f6d2 é x &bogus;",
        ),
        ("<p>cut <a hre", "cut"),
        (
            "<header><h1>Site</h1></header><main><header><h1>Title</h1><p>By A</header><p>Text</main><p>x",
            "Title\nText",
        ),
        (
            "<article><p>Text</article><section id=comments><article><p>Great post, thanks</article></section>",
            "Text",
        ),
        (
            "<div class='with-sidebar'><h1 id=cookies>Cookies</h1><p>Bake<div class=sideAd>Buy</div>",
            "Cookies\nBake",
        ),
        ("<form><div><p>Text</div><aside>More</aside></form>", "Text"),
        (
            "<p>Text<form><label>Mail</label><input><button>Go</button></form><p hidden>no<p>End",
            "Text\nEnd",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/a>About</a></div><div><p>See <a href=/b>this</a></div>",
            "See this",
        ),
        ("<ul><li>a<ul><li>b</ul><li>c</ul></span></div>d<br>e", "a\nb\nc\nd\ne"),
        ("<table><tr><td>a<td class=menu>b<tr><td>c</table>", "a\nc"),
        ("<pre><code><span class=comment># note</span></code></pre>", "# note"),
        ("<div>" * 20_000 + "deep &#" + "9" * 5_000 + ";", "deep \ufffd"),
        ("<![bogus]><p>Text", "Text"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_single_page(page, text):
    assert extract_texts(page) == [text]


@settings(max_examples=100)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=12), min_size=1, max_size=5
    ),
    st.integers(1, 5),
)
def test_support_counts_streams_sharing_a_substring(streams, width):
    ngram_sets = [
        {tuple(stream[i : i + width]) for i in range(len(stream) - width + 1)}
        for stream in streams
    ]

    def expected_support(stream: list[int], position: int) -> int:
        covering_ngrams = (
            tuple(stream[i : i + width])
            for i in range(max(0, position - width + 1), position + 1)
        )
        return max(
            1,
            *(
                sum(ngram in ngram_set for ngram_set in ngram_sets)
                for ngram in covering_ngrams
            ),
        )

    actual = compute_stream_support(
        np.concatenate(streams), np.array([len(stream) for stream in streams]), width
    )
    assert actual.tolist() == [
        expected_support(stream, position)
        for stream in streams
        for position in range(len(stream))
    ]
