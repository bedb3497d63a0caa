"""HTML parsing and record extraction: edge cases of the HTML Standard's tree building, and the
Spark extraction against a regex reading of the regular card markup."""

from __future__ import annotations

import html
import re

import duckdb
import pytest
from pyspark.sql import SparkSession

from compare import data_dir
from jobsift.functions.html_tree import Element, parse_html
from jobsift.functions.selectors import JOB_CARDS, NAV_LINKS, ExtractionProfile, extract_records
from jobsift.operators.extract import extract
from jobsift.plans import pages


def read_fields(markup, profile):
    """Field values of each record of one page."""
    page = SparkSession.getActiveSession().createDataFrame([(1, markup)], "page_id long, html string")
    return [list(r)[2:] for r in extract(page, profile).collect()]


def first_text(markup, selector="li.x"):
    profile = ExtractionProfile(item="div.card", first_text=(("t", selector),),
                                all_text=(("a", selector),))
    recs = read_fields(f'<div class="card">{markup}</div>', profile)
    return recs[0] if recs else None


@pytest.fixture(autouse=True)
def _session(spark):
    """Fields are picked by Spark."""


def card(body: str, cls="result action-buttons") -> str:
    return f'<article class="{cls}">{body}</article>'


def test_first_text_node_is_direct_child_and_may_be_blank():
    assert first_text('<li class="x"> <span>Pay</span>$20</li>') == [" ", [" ", "$20"]]


def test_text_inside_child_elements_is_excluded():
    assert first_text('<li class="x">A<b>x</b>B</li>') == ["A", ["A", "B"]]


def test_entities_are_decoded_and_crlf_is_lf():
    assert first_text('<li class="x">a &amp; b&nbsp;c\r\nd</li>') == ["a & b\xa0c\nd",
                                                                       ["a & b\xa0c\nd"]]


def test_comment_splits_text_nodes():
    assert first_text('<li class="x">a<!-- c -->b</li>') == ["a", ["a", "b"]]


def test_script_and_style_are_not_text():
    assert first_text('<li class="x"><script>var a = "</p>";</script>z</li>') == ["z", ["z"]]


def test_unclosed_li_is_closed_by_next_li():
    assert first_text('<ul><li class="x">a<li class="x">b</ul>') == ["a", ["a", "b"]]


def test_self_closing_syntax_does_not_close_a_span():
    # '<span/>' opens a span, so the text after it is inside the span.
    assert first_text('<li class="x"> <span/>text</li>') == [" ", [" "]]


def test_unclosed_paragraph_and_bold_are_handled_like_a_browser():
    root = parse_html("<p>Results <b>clerk<p>Sorted<div>\n<article>x</article></div>")
    tags = [el.tag for el in root.iter_elements()]
    # The second <p> closes the first; the open <b> is re-opened in the second paragraph and
    # again inside the div, where the article ends up.
    assert tags == ["p", "b", "p", "b", "div", "b", "article"]


def test_end_p_without_open_paragraph_creates_an_empty_one():
    root = parse_html("<div></p>x</div>")
    div = next(root.iter_elements())
    assert [c.tag if isinstance(c, Element) else c for c in div.children] == ["p", "x"]


def test_misnested_formatting_goes_through_adoption_agency():
    root = parse_html("<b>1<p>2</b>3</p>")
    tags = [el.tag for el in root.iter_elements()]
    assert tags == ["b", "p", "b"]


def test_class_tokens_match_in_any_order_case_sensitively():
    markup = card('<ul class="list-unstyled"><li class="x date">d</li></ul>',
                  cls="featured  action-buttons\tresult")
    assert read_fields(markup, JOB_CARDS)[0][1] == "d"
    assert read_fields(card("", cls="Action-Buttons"), JOB_CARDS) == []


def test_card_cut_off_by_truncation_is_no_card():
    markup = (card('<a class="resultJobItem" href="/1">x</a>')
              + '<article class="action-buttons"><a href="//ww')
    assert len(read_fields(markup, JOB_CARDS)) == 1


def test_first_link_with_the_attribute_wins_and_is_kept_as_written():
    markup = card('<a class="resultJobItem">no</a>'
                  '<a class="resultJobItem" href="  /p?a=1&amp;b=2 "></a>'
                  '<a class="resultJobItem" href="/2"></a>')
    assert read_fields(markup, JOB_CARDS)[0][-1] == "  /p?a=1&b=2 "


def test_missing_elements_give_null_and_empty_list():
    assert read_fields(card(""), JOB_CARDS) == [[None, None, None, None, [], None]]


def test_null_page_and_page_without_cards_give_nothing():
    assert read_fields(None, JOB_CARDS) == []
    assert read_fields("<html><body><nav><ul><li><a href='/'>x</a></li></ul></nav>",
                           JOB_CARDS) == []


def test_nav_profile_reads_link_text_and_target():
    markup = "<nav><ul><li><a href='/a'>A</a></li><li><b>x</b></li></ul></nav><ul><li>no</li></ul>"
    assert read_fields(markup, NAV_LINKS) == [["A", "/a"], [None, None]]


# --- the real captured pages, against a regex reading of their regular markup --------------

_ARTICLE = re.compile(r'<article class="([^"]*)"[^>]*>(.*?)</article>', re.S)


def _text_after(body: str, start_tag: str):
    i = body.find(start_tag)
    if i < 0:
        return None
    j = body.find("<", i + len(start_tag))
    return html.unescape(body[i + len(start_tag):j])


def _regex_cards(markup: str):
    markup = markup.replace("\r\n", "\n").replace("\r", "\n")
    out = []
    for cls, body in _ARTICLE.findall(markup):
        if "action-buttons" not in cls.split():
            continue
        href = re.search(r'<a href="([^"]*)" class="resultJobItem"', body)
        loc = re.search(r'<li class="location">(.*?)</li>', body, re.S)
        nodes = []
        if loc:
            nodes = [html.unescape(t) for t in re.split(r"<[^>]*>", loc.group(1)) if t != ""]
            nodes = [t for t in nodes if t != "Location"]
        out.append([_text_after(body, '<span class="noctitle">'),
                    _text_after(body, '<li class="date">'),
                    _text_after(body, '<li class="business">'),
                    _text_after(body, '<li class="salary">'), nodes,
                    html.unescape(href.group(1)) if href else None])
    return out


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_extraction_matches_regex_reading(spark, copy):
    folder = data_dir(copy)
    con = duckdb.connect()
    expected = {}
    for page_id, markup in con.execute(
            f"SELECT page_id, html FROM read_parquet('{folder}/snapshots.parquet')").fetchall():
        for pos, rec in enumerate(_regex_cards(markup or "")):
            expected[(page_id, pos)] = rec
    got = {(r.page_id, r.card_pos): [r.title_raw, r.date_raw, r.business_raw, r.salary_raw,
                                     list(r.location_nodes), r.href]
           for r in pages.extracted_cards(spark, folder).collect()}
    assert set(got) <= set(expected)
    # Only a card cut off at the end of a truncated page may be missing.
    assert len(set(expected) - set(got)) <= 2
    bad = [(k, got[k], expected[k]) for k in got if got[k] != expected[k]]
    assert not bad, bad[:3]


def test_text_nodes_of_nested_matches_come_in_document_order():
    markup = '<span class="x"><i><span class="x">in</span></i>out</span>'
    assert first_text(markup, "span.x") == ["in", ["in", "out"]]


def test_random_markup_never_fails_to_parse():
    import random
    pieces = ["<", ">", "/", "</", "<!--", "-->", "<!", "<?", '"', "'", "=", " ", "\n", "&",
              "&amp", "&#", ";", "a", "b", "p", "li", "ul", "nav", "article", "class",
              "action-buttons", "span", "script", "style", "title", "table", "form", "button",
              "i", "h3", "div", "nobr", "object", "pre", "br", "img", "dd", "plaintext", "\x00"]
    rnd = random.Random(5)
    for _ in range(3000):
        doc = "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 300)))
        extract_records(doc, JOB_CARDS)
        extract_records(doc, NAV_LINKS)


def test_overlong_character_reference_is_replaced():
    from jobsift.functions.html_tokens import tokenize
    page = "<p title='&#" + "9" * 5000 + ";'>a&#x" + "f" * 5000 + ";b&#0000000000065;"
    assert list(tokenize(page)) == [("start", "p", {"title": "�"}), ("text", "a�bA")]


def test_self_closed_svg_holds_no_text():
    from jobsift.functions.html_tokens import tokenize
    assert list(tokenize("<svg/> July")) == [("start", "svg", {}), ("end", "svg"), ("text", " July")]


def test_cards_closed_with_an_ancestor_are_cards():
    # Markup made up for the test.
    card = '<article class="action-buttons"><a class="resultJobItem" href="/x">'
    closed = [f"<div>{card}</div>", f"{card}</body>", f"<body>{card}</html>", f"<ul><li>{card}</li></ul>"]
    assert [len(extract_records(page, JOB_CARDS)) for page in closed] == [1, 1, 1, 1]
    cut_off = [card, f"<div>{card}", f"<p></body>{card}"]
    assert [len(extract_records(page, JOB_CARDS)) for page in cut_off] == [0, 0, 0]


def test_selectors_see_ancestors_within_the_record_only():
    # Markup made up for the test.
    markup = ('<ul class="x"><div class="card">own<b>a</b><i class="y x"><i>b<b>c</b></i></i></div></ul>'
              '<b>out</b>')
    def texts(selector):
        return read_fields(markup, ExtractionProfile(item="div.card", all_text=(("t", selector),)))[0][0]
    assert texts("b") == ["a", "c"] and texts("i b") == ["c"] and texts(".x.y i") == ["b"]
    assert texts(".x b") == ["c"] and texts("div b") == ["a", "c"]
    assert texts("div") == texts("ul b") == texts("i i i") == texts(".X") == []


def test_deeply_nested_elements_have_short_paths():
    page = '<article class="action-buttons">' + "<ul class='list-unstyled'>" * 3000 + "<li class='date'>d"
    (texts, _), = extract_records(page + "</article>", JOB_CARDS)
    assert texts[-1][1] == "d" and len(texts[-1][0]) < 200
    assert read_fields(page + "</article>", JOB_CARDS)[0][1] == "d"
