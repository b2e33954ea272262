"""Test main text extraction on synthetic pages in various layouts, many of them deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from giftpanel.llm.extraction import extract_main_text, extract_main_blocks
from tests.llm.corpus import PAGES_SCHEMA, add_colliding_columns
from tests.support import assert_same_rows, create_df

A = "The river rose all night, slowly at first, and by morning the lower fields were gone."
B = "Nobody had seen it so high, the miller said, not in forty years of watching it."
BOILERPLATE_TEXT = (
    "This other text is long, has commas, many commas, and would score well, were it not furniture. "
    * 3
)
MENU = (
    "<ul>" + "<li><a href='/x'>A link to another page, with a comma</a>" * 9 + "</ul>"
)
STORY = f"<h1>Flood</h1><p>{A}</p><p>{B}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{STORY}</article><aside>{BOILERPLATE_TEXT}</aside>",
    "named": f"<div id=siteHeader>{BOILERPLATE_TEXT}</div><div class='post'>{STORY}</div><div class=comments><p>{BOILERPLATE_TEXT}</div>",
    "unnamed": f"<div>{MENU}</div><div>{STORY}</div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<td><a href=/>Home</a><tr><td>Imprint</table>",
    "bare": f"<title>Not this</title>{STORY}",
    "unclosed": f"<article><h1>Flood<p><b>{A}<br><p>{B}</article><footer>{BOILERPLATE_TEXT}",
    "siblings": f"<div><h1>Flood</h1><div><p>{A}</div><div class=ad>{BOILERPLATE_TEXT}</div><div><p>{B}</div>{MENU}</div>",
    "wrapped parts": f"<div><h1>Flood</h1><div><div><p>{A}</div></div><div><div><p>{B}</div></div></div>{MENU}",
    "sections": f"<article><header><h1>Flood</h1></header><section><p>{A}</section><blockquote>{B}</article>",
    "short part": f"<div class=part><h1>Flood</h1></div><div class=part><p>{A}<p>{B}</div><div class=end>Imprint</div>",
    "breaks": f"<div>Flood<br> <br>{A.replace(', and', ',<br>and')}<br><br>{B}</div>",
    "in a form": f"<form><nav>{MENU}</nav><div>{STORY}</div><div id=comments><article>{BOILERPLATE_TEXT}</article></div></form>",
    "layout names": f"<div class='layout-sidebar'><main class='has-comments'>{STORY}</main><aside>{BOILERPLATE_TEXT}</aside>",
    "tagged post": f"<article class='post tag-social'>{STORY}</article><div id=comments><article>{BOILERPLATE_TEXT}</article>",
    "title beside": f"<div><h1>Flood</h1><article><p>{A}<p>{B}</article><p>Filed under weather</div>",
    "generated names": f"<div class='c3ad9f'><h1 id=side-effects>Flood</h1><p>{A}<p>{B}</div><div id=ad2>{BOILERPLATE_TEXT}</div>",
    "named wrapper": f"<div class='page sidebar-left'><div id=content>{STORY}</div><div class=ad>{BOILERPLATE_TEXT}</div></div>",
    "topics": f"<div class='post category-social tag-search'>{STORY}</div><div class=tag-ads>{BOILERPLATE_TEXT}</div>",
    "post in a widget": f"<div class='widget Blog'><div class=post-body>{STORY}</div></div><div>Imprint</div>",
    "wrapper and imprint": (
        f"<div class=content-sidebar-wrap><div class=content>{STORY}</div><div class=sidebar><p>{BOILERPLATE_TEXT}</div></div>"
        "<div>Imprint</div>"
    ),
    "text in widgets": (
        f"<article><h1>Flood</h1><div class=text-widget><p>{A}<p>{B}</div><div class=share-widget>{BOILERPLATE_TEXT}</div>"
    ),
    "microdata": f"<div><div itemprop=articleBody>{STORY}</div><div itemprop=comment><p>{BOILERPLATE_TEXT}</div></div>",
    "inner furniture": (
        f"<article>{STORY}<form><p>{BOILERPLATE_TEXT}</form><p hidden>{BOILERPLATE_TEXT}<p style='display: none'>{BOILERPLATE_TEXT}</p>{MENU}"
        f"<span class=share-bar>{BOILERPLATE_TEXT}</span><script>'</p><p>{BOILERPLATE_TEXT}'</script><!-- <p>{BOILERPLATE_TEXT} --></article>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_main_blocks(LAYOUTS[layout]) == ["Flood", A, B]


@pytest.mark.parametrize("name", ["comments", "cookie-notice", "ad"])
def test_excludes_boilerplate_when_article_is_short_or_missing(name):
    boilerplate = (
        f"<div class={name}><div class=content><p>{BOILERPLATE_TEXT}</div></div>"
    )
    assert extract_main_blocks(boilerplate) == []
    assert extract_main_blocks(f"<div><p>Closed today</div>{boilerplate}") == [
        "Closed today"
    ]


def test_excludes_widgets_from_short_article():
    widget = f"<div class=widget><div class=content><p>{BOILERPLATE_TEXT}</div></div>"
    assert extract_main_blocks(
        f"<article><p>Closed today</p>{widget}</article>{widget}"
    ) == ["Closed today"]


def test_decodes_entities_and_preserves_all_article_blocks():
    html = "<article><p title='a > b'> 1 < 2 &amp;amp;\n\t&#x1D49C;<i>b</i>&eacute; "
    html += "<p>x<p>x<p><a href=/>Source</a><li>y"
    assert extract_main_blocks(html) == ["1 < 2 &amp; 𝒜bé", "x", "x", "Source", "y"]


def test_replaces_invalid_character_references():
    assert extract_main_blocks(f"<p>a&#{'9' * 5000};b&#xD800;c&#x110000;") == [
        "a\ufffdb\ufffdc\ufffd"
    ]


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b>x", "</i>", "<!--", "<a href='", "<", "<script>", "<li><main>"],
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert extract_main_blocks(f"<article><p>{A}</p>{piece * 20_000}")[0] == A


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <a> </a> <form> <main> <h1> <svg/> <br> x &".split()
        )
    )
)
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(fragments):
    assert all(
        block and block == block.strip()
        for block in extract_main_blocks("".join(fragments))
    )


def test_returns_one_row_per_page(spark):
    pages = [(1, "u", LAYOUTS["semantic"])] * 2 + [
        (None, None, None),
        (2, "", ""),
        (3, "u", MENU),
    ]
    pages.append((4, "u", f"<p>{A}" * 20_000))
    expected = [(1, "u", f"Flood\n{A}\n{B}", 3)] * 2 + [
        (None, None, "", 0),
        (2, "", "", 0),
        (3, "u", "", 0),
    ]
    expected.append((4, "u", "\n".join([A] * 20_000), 20_000))
    assert_same_rows(
        extract_main_text(add_colliding_columns(create_df(spark, PAGES_SCHEMA, pages))),
        expected,
    )
