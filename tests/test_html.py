"""Test parsing and extraction of malformed HTML. The invalid markup is synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.functions.html import parse_html
from tallyworks.operators.extraction import (
    Selection,
    extract_selections,
    extract_title,
    register_selection_udtf,
)
from tallyworks.plans.pages import extracts
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("markup", "path", "expected"),
    [
        ("<P>a<p>b<div>c</div>", "p", ["a", "b"]),
        ("<div><p>a</p></p></div>", "div/p", ["a", ""]),
        ("<ul><li>a<ul><li>b</ul><li>c</ul>", "ul/li", ["ab", "c"]),
        ("<table><td>a<td>b<tr><td><b>c<td>d</table>e", "table/tbody/tr", ["ab", "cd"]),
        (
            "<table><tr><td><table><tr><td>a</table>b<td>c</table>",
            "table/tbody/tr/td",
            ["ab", "c"],
        ),
        ("<div><table><tr><td>a</div>b</table></div>", "div//td", ["ab"]),
        ("<div><tr><td>a</div>", ".//td", []),
        ("<a>a<a>b", "a", ["a", "b"]),
        ("<p>a<!-- <p>b -->c<!-->d<!-- <p>never closed", "p", ["acd"]),
        ("<script>'</p><p>&amp;'</SCRIPT ><p>a", "*", ["'</p><p>&amp;'", "a"]),
        ("<textarea><p>&lt;</textarea>", "*", ["<p><"]),
        ("<template><p>a</p></template><p>b", ".//p", ["b"]),
        (
            "<p>1 < 2 &amp;amp; &#x41;&copy\r\n</body>b<i title='cut",
            "p",
            ["1 < 2 &amp; A©\nb"],
        ),
        ("<span/>a<br/>b", "span", ["ab"]),
        (
            "<table><tr><form><td>a</td></form></tr><tr><font><td>b</td></font></table>",
            "table/tbody/tr/td",
            ["a", "b"],
        ),
        ("<table><span>a</span><tr>b<td>c</table>", "*", ["a", "c"]),
        ("<div><table>a<tr><td>c</td>b</table></div>", "div", ["abc"]),
        ("<ul><li><a href=u>a<li>b</ul>", "ul/li/a[@href='u']", ["a", "b"]),
        ("<div><b><p>a</b>b</p></div>", "div/p", ["ab"]),
        ("<b>1<i>2<p>3</b>4</i>5</p>", ".//i", ["2", "", "34"]),
        ("<p>1<b>2<i>3</b>4</i>5</p>", "p/*", ["23", "4"]),
        ("<table><tr><td><b>a<td>b</table>c", ".//b", ["a"]),
        ("<p><b><b><b><b>a<p>b", "p[2]//b", ["b", "b", "b"]),
        ("<h1>a<h2>b</h1>c", "*", ["a", "b"]),
        pytest.param(
            "<font>" * 520 + "<a href=u>a</a>", ".//a", ["a"], id="520 unclosed tags"
        ),
    ],
)
def test_parses_tree_structure(markup, path, expected):
    assert [
        "".join(element.itertext()) for element in parse_html(markup).iterfind(path)
    ] == expected


def test_pathological_input_does_not_fail_or_hang():
    assert (
        "".join(parse_html(f"&#{'9' * 5_000};&#{'0' * 5_000}65;").itertext())
        == "\N{REPLACEMENT CHARACTER}A"
    )
    assert "".join(parse_html("<div>x" * 20_000).itertext()) == "x" * 20_000
    assert "".join(parse_html("<font>x</q>" * 20_000).itertext()) == "x" * 20_000


def test_parses_attributes():
    link = parse_html(
        """<A CLASS = "a>b" class=c id=m hidden href='?x=1&amp;y&copy=2&#65;'>"""
    )[0]
    assert link.attrib == {
        "class": "a>b",
        "id": "m",
        "hidden": "",
        "href": "?x=1&y&copy=2A",
    }


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "x <p> </p> <td> </tr> <table> </table> <li> </ul> <b> </b> <!--c--> <br>".split()
        )
    )
)
def test_arbitrary_nesting_preserves_text(tokens):
    assert "".join(parse_html("".join(tokens)).itertext()) == "x" * tokens.count("x")


def test_nested_matches_are_deduplicated_in_document_order(spark):
    markup = "<div><div><a href=u> b </a></div><a>c</a></div>"
    pages_df = spark.createDataFrame([(1, markup), (2, None)], "id int, html string")
    links_by_page = dict(
        extract_selections(
            pages_df,
            "html",
            links=Selection(".//div//a", {"text": ".", "href": "@href"}),
        ).collect()
    )
    assert [(link.text, link.href) for link in links_by_page[1]] == [
        (["b"], ["u"]),
        (["c"], []),
    ]
    assert links_by_page[2] is None


def test_extracts_title_only_from_head(spark):
    expected_titles = {
        "<meta content='<title>no</title>'><title>yes</title><title>second</title>": "yes",
        "<head></head> <title>after the head</title><body>": "after the head",
        "<link rel=a>" * 20_000 + "<title>long head</title>": "long head",
        "<title>cut off": "cut off",
        "<title></title>": "",
        "<title> R&amp;amp;D & &#x41;&eacute;</title>": " R&amp;D & Aé",
        "text<title>in the body</title>": None,
        "<script>never closed<title>no</title>": None,
    }
    pages_df = spark.createDataFrame(
        [(markup, markup) for markup in expected_titles], "page string, html string"
    )
    assert dict(extract_title(pages_df, "html").collect()) == expected_titles


def test_jobs_parse_misnested_html_like_a_browser(spark, tables):
    rates_html = "<tr><form><td>USD</td></form></tr><tr><font><td>EUR</td></font></tr><tr><td>JPY"
    tables.write_files(
        {
            "rates/a": f"<div class='rates_main publish'><table>{rates_html}</table>",
            "news/a": "<table class=newsgrid><span class=headline>out</span><tr><td><span class=headline>in",
            "notices/F1": "<font>" * 520
            + "<ul class=notice><li><a href=u>F1 one<li>F1 two<li></a><a href=v>F1 three",
            "books/7": "<div class=book_card><b><p>N</b></p><p>By:A<p><a>G</a><p>4<p>On:D</div>",
        }
    )
    currencies = [(1, 1, ["USD"]), (1, 2, ["EUR"]), (1, 3, ["JPY"])]
    assert_same_rows(extracts.exchange_rate_rows(spark, tables.path), currencies)
    assert_same_rows(
        extracts.news_headlines(spark, tables.path), [(2, 1, "grid", "in")]
    )
    links = [
        (3, 1, "F1", "u", "F1 one"),
        (3, 2, "F1", "u", "F1 two"),
        (3, 3, "F1", "v", "F1 three"),
    ]
    assert_same_rows(extracts.fund_notice_links(spark, tables.path), links)
    assert_same_rows(
        extracts.book_catalog_load(spark, tables.path),
        [(4, "7", "N", "A", "G", "D", "")],
    )


@pytest.mark.parametrize("opening", ["<font color={0}>", "<b id={0}><font color={0}>"])
def test_tree_size_is_linear_with_unclosed_formatting_tags(opening):
    markup = "".join(f"<p>{opening.format(i)}x{i}" for i in range(2_000))
    root = parse_html(markup, {"p"})
    assert ["".join(element.itertext()) for element in root.iterfind("p")] == [
        f"x{i}" for i in range(2_000)
    ]
    assert sum(1 for _ in root.iter()) < 15 * 2_000


@pytest.mark.parametrize("n_ends", [29, 30])
def test_merged_formatting_stays_open_until_last_end_tag(n_ends):
    markup = (
        "".join(f"<li><font color={i}>x" for i in range(30))
        + "</font>" * n_ends
        + "<a>link</a>"
    )
    assert {
        len(parse_html(markup, tag_names).findall("li/a"))
        for tag_names in ({"li", "a"}, None)
    } == {n_ends - 29}


def test_selection_udtf_supports_lateral_join(spark):
    register_selection_udtf(
        spark, "table_rows", Selection(".//tr[td]", {"cells": "td", "kind": "@class"})
    )
    pages = [
        (1, "<table><tr><th>h<tr class=odd><td>a<td>&amp;<tr><td>b"),
        (2, None),
        (3, "<p>none"),
    ]
    actual_df = spark.sql(
        "SELECT id, row_no, cells, kind FROM {pages}, LATERAL table_rows(html)",
        pages=spark.createDataFrame(pages, "id int, html string"),
    )
    assert_same_rows(actual_df, [(1, 1, ["a", "&"], ["odd"]), (1, 2, ["b"], [])])
