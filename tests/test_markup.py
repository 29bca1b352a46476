"""Tests for browser-compatible HTML parsing. The malformed markup is synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tendermill.plans.pages import extract_listings
from tendermill.sources.markup import parse_html
from tests.made_up import page, write_tables


@pytest.mark.parametrize(
    ("html", "shown"),
    [
        (None, ""),
        ("plain &amp; <b>bo</b>ld&nbsp;\n text", "plain & bold text"),
        ("<div>a<br>b</div><p> </p><span>c</span>", "a\nb\nc"),
        ("a<!-- <p>hidden</p> -->b<!-- never closed <p>c", "ab"),
        ("<SCRIPT>let a = '<p>x</p>';</script >a<style>p {}</style>b<script>cut", "ab"),
        ("1 < 2 <3", "1 < 2 <3"),
        ('<a title="a > b">c</a><a href="cut off', "c"),
        ("<table><tr><td>a<td>b</table>c</span>", "a\nb\nc"),
        ("TND</li>/1</p>2</br>3", "TND/1\n2\n3"),
        ("<title>a<b>&amp;</title><textarea><p>b</TEXTAREA>c", "a<b>&<p>bc"),
    ],
)
def test_rendered_text(html, shown):
    assert parse_html(html).text == shown


def test_parses_attributes_with_any_quoting_and_case():
    [anchor] = parse_html(
        """<A HREF='/x?a=1&amp;b=2' class=one CLASS="two" data-content="12&quot;\nbolt" hidden>"""
    ).below()
    assert anchor.tag == "a"
    assert anchor.attrs == {
        "href": "/x?a=1&b=2",
        "class": "one",
        "data-content": '12"\nbolt',
        "hidden": "",
    }


def test_omitted_table_tags_are_implied():
    rows = parse_html("<table><thead><td>H</thead><tr><td>a<td><p>b<tr><td>c").below(
        "tr"
    )
    actual = [(row.parent.tag, [cell.text for cell in row.below("td")]) for row in rows]
    assert actual == [("thead", ["H"]), ("tbody", ["a", "b"]), ("tbody", ["c"])]


def test_stray_end_tag_in_table_does_not_close_outer_element():
    [panel] = parse_html(
        "<div><table><tr><td>a</div></td><td>b</td></tr></table></div>c"
    ).below("div")
    assert panel.text == "a\nb"


def test_later_siblings_excludes_nested_and_outer_elements():
    root = parse_html(
        "<p><span>0</span><b>x</b><i><span>1</span></i><span>2</span><p><span>3</span>"
    )
    assert [span.text for span in root.below("b")[0].later_siblings("span")] == ["2"]


def test_misnested_anchor_excludes_following_text():
    assert parse_html("<a><div>one</a></div>two").below("a")[0].text == "one"


def test_leading_text_is_prefix_of_full_text():
    root = parse_html("<p> </p>" * 200 + "<p>a <b>b</b>c</p>" * 200)
    assert [root.leading_text(length) for length in (1, 50, 5000)] == [
        root.text[:1],
        root.text[:50],
        root.text,
    ]


def test_card_extraction_handles_misplaced_end_tags_and_textarea_markup(
    spark, tmp_path
):
    def make_anchor_html(text):
        return f'<a class="bid_no_hover">{text}</a>'

    html_pages = [
        f'<span><div class="card"></span>{make_anchor_html("A")}</div>',
        f'<form><div class="card"></form>{make_anchor_html("B")}</div><div class="card">{make_anchor_html("C")}</div>',
        f'<textarea><div class="card"></div></textarea><div class="bid_card">{make_anchor_html("D")}</div>',
        f'<div class="card">{make_anchor_html("TND</li>/1")}</div>',
    ]
    data_dir = write_tables(
        tmp_path,
        portal_pages=[page(page_id, html) for page_id, html in enumerate(html_pages)],
    )
    listings_df = extract_listings(spark, data_dir).orderBy("page_id", "card_no")
    assert [row.bid_id for row in listings_df.collect()] == [
        "A",
        "B",
        "C",
        "D",
        "TND/1",
    ]


def test_deep_nesting_does_not_hit_recursion_limit():
    assert parse_html("<div>" * 20_000 + "core").text == "core"


@settings(database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" &a!-",
                "<p>",
                "</p>",
                "<td>",
                "<table>",
                "</table>",
                "<script>",
                "<li>",
            ]
        )
    )
)
def test_arbitrary_input_parses_to_tree_with_consistent_parent_links(fragments):
    for element in parse_html("".join(fragments)).below():
        assert element in element.parent.below()
