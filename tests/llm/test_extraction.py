import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketlake.llm.extraction import extract_main_text, extract_article_text
from tests.llm.corpus import make_df, prose, to_sorted_tuples

# All pages in this module are synthetic.
ONE, TWO, THREE = (f"{prose(seed, 25)}, {prose(seed + 9, 10)}." for seed in range(3))
BOILERPLATE = ", ".join(["buy this"] * 80)
LINKS = "".join(
    f'<li><a href="/{n}">another story, with commas, number {n}</a>' for n in range(30)
)
STORY = f"<p>{ONE}</p><p>{TWO}</p>"

PAGES = {
    "landmarks": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article><h1>Head</h1>{STORY}</article>"
        f"<aside><p>{BOILERPLATE}</aside><footer>{BOILERPLATE}</footer>",
        ["Head", ONE, TWO],
    ),
    "names": (
        f'<body class="sidebar"><div class="page has-sidebar"><div>{STORY}<div class="ad">{BOILERPLATE}'
        f'</div></div><div id="userComments"><article><p>{BOILERPLATE}</article></div></div>',
        [ONE, TWO],
    ),
    "nothing but scores": (
        f"<div><ul>{LINKS}</ul></div><div><h2>Head</h2>{STORY}<p>{THREE}</div><div><p>Bye.</div>",
        ["Head", ONE, TWO, THREE],
    ),
    "siblings": (
        f"<div><h1>Head</h1><div>{STORY}</div><div>Sale!</div><div><p>{THREE}</div><p>End.</div>",
        ["Head", ONE, TWO, THREE, "End."],
    ),
    "paragraphs in wrappers": (
        f"<div><div><div>{ONE}</div></div><div><div>Short.</div></div><div><div>{TWO}</div></div>"
        f"</div><div><ul>{LINKS}</ul></div>",
        [ONE, "Short.", TWO],
    ),
    "sections": (
        f"<article><header><h1>Head</h1><p>By someone</header><section>{STORY}</section>"
        f"<section><h2>More</h2><ul><li>a<li>b</ul></section><ul>{LINKS}</ul></article>",
        ["Head", ONE, TWO, "More", "a", "b"],
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{ONE}<br> <br>{TWO}<br>{THREE}</table>",
        [ONE, f"{TWO} {THREE}"],
    ),
    "inline markup": (
        '<p> A&amp;B&nbsp;&#x4E2D;\n <b>bo</b>ld <a href="/">link</a><!-- no --> 1 < 2'
        '<script>"</p>"</script><span hidden>no</span><i style="display: none">no</i></p>',
        ["A&B 中 bold link 1 < 2"],
    ),
    "broken and cut off": (
        "<head><title>No</title><![odd]><article><p><b>One<br><p>Two</i></p><p>Thr",
        ["One", "Two", "Thr"],
    ),
    "page-wide form": (
        f"<form><main>{STORY}</main><button>Go</button></form>",
        [ONE, TWO],
    ),
    "short article, long chatter": (
        f"<article><h1>Head</h1><p>{ONE}</article><div>{STORY * 2}</div>",
        ["Head", ONE],
    ),
    "comments known by their heading": (
        f"<div><div>{STORY}</div><div><h3>2 Comments</h3><div><p>{BOILERPLATE}</div></div></div>",
        [ONE, TWO],
    ),
    "tiny article, long notice": (
        f"<div>{BOILERPLATE}</div><article><h1>Head</h1><p>Short.</article>",
        ["Head", "Short."],
    ),
    "plain text": ("just  words", ["just words"]),
    "no article": (
        f"<nav>{LINKS}</nav><form><p>{BOILERPLATE}</form><footer>End</footer>",
        [],
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_text(name):
    html, expected_blocks = PAGES[name]
    assert extract_article_text(html) == "\n".join(expected_blocks)


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_article_text(f"<p>{ONE}" * 20_000) == "\n".join([ONE] * 20_000)
    assert extract_article_text("<div><b>" * 20_000 + ONE + "</i>" * 20_000) == ONE
    for unclosed_markup in ("<a ", "<!--", "<script></s"):
        assert extract_article_text(ONE + unclosed_markup * 100_000) == ONE


@given(
    st.lists(
        st.sampled_from([*'<>/&"= a![-', "<p>", "</div>", "<div>", "<article>", "<td>"])
    )
)
def test_malformed_html_yields_normalized_text(fragments):
    for block in filter(None, extract_article_text("".join(fragments)).split("\n")):
        assert block == " ".join(block.split())


def test_extract_main_text_returns_text_for_every_row(spark):
    rows = [
        (1, None, "clash"),
        (2, "", None),
        (None, "<p>😀é</p>", None),
        (None, "<p>😀é</p>", None),
    ]
    pages_df = make_df(spark, "page_id long, html string, text string", rows)
    extracted_df = extract_main_text(pages_df).drop("html")
    assert to_sorted_tuples(extracted_df) == [
        (None, "😀é", 2),
        (None, "😀é", 2),
        (1, "", 0),
        (2, "", 0),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
