"""Link, text and date column functions against the standard library on random and odd
strings, evaluated in one Spark job per property."""

from __future__ import annotations

import datetime as dt
import random
from urllib.parse import urljoin, urlparse, urlunparse

import pytest
from pyspark.sql import functions as F
from jobsift.functions.dates import parse_posted_date, parse_stored_date
from jobsift.functions.links import (is_http_link, link_identity, resolve_link, serialize_link,
                                     with_serialized_link)
from jobsift.functions.text import WS_CHARS, clean_text, join_location, strip_ws

BASE = "https://jobs.example.org"
PIECES = ["/", "//", "http", "https", "HTTP", ":", "://", "p", "a", "1", ".", "..", ";", "?",
          "#", "=", "&", " ", "\t", "\n", "\r", "[", "]", "::1", "x.org", "@", "%20", "é",
          "mailto:", "javascript:", "jsessionid=AB", "ref=x", "\x00", "\x1f", "-", "_", "+"]

ODD = ["", " ", "p/1", "/a/../b", "/p?", "/p;", "/p;?q", "/p?#", "/p#", "//cdn.example.org/x",
       "/p/1;jsessionid=A?source=x", "//[bad", "http://[bad", "https://[::1]/", "HTTP://X.org",
       "https://x.org/a b", "https://a_b.org/", "httpfoo", "ftp://x.org", "https:///a",
       "https://[bad/", "http-guide/1", "mailto:jobs@example.org", "javascript:void(0)",
       "  /postings/view/1 ", "?x=1", "#f", ".", "..", "./a", "../../a", "/a/./b/.", "/a/b/..",
       "https://x.org/a/../b", "HTTP://X.org/a?", "http:/x", "https:", "a:b", "1a:b", "/a:b"]


def _random_links(n: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def links():
    return ODD + _random_links(3000, 7)


def _eval(spark, values, column):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select(column.alias("out"), "i").orderBy("i").collect()]


def test_serialize_link_matches_urlunparse_and_is_idempotent(spark, links):
    got = _eval(spark, links, serialize_link(F.col("v")))
    bad = []
    for v, g in zip(links, got):
        try:
            w = urlunparse(urlparse(v))
        except ValueError:
            continue
        if g != w:
            bad.append((v, g, w))
    assert not bad, bad[:5]
    twice = _eval(spark, got, serialize_link(F.col("v")))
    assert twice == got


def test_staged_serialization_equals_the_single_expression(spark, links):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(links + [None])], "i int, v string")
    staged = with_serialized_link(df, "v", "out")
    assert staged.columns == ["i", "v", "out"]
    got = [r.out for r in staged.orderBy("i").collect()]
    assert got == _eval(spark, links + [None], serialize_link(F.col("v")))


def test_link_identity_drops_params_query_and_fragment(spark):
    values = ["HTTPS://Jobs.Example.org/postings/view/7;jsessionid=A?ref=x#top",
              "https://jobs.example.org/postings/view/7", "https://jobs.example.org:8443/P;a/q"]
    assert _eval(spark, values, link_identity(F.col("v"))) == [
        "https://jobs.example.org/postings/view/7", "https://jobs.example.org/postings/view/7",
        "https://jobs.example.org:8443/P/q"]


def _random_text(n: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    alphabet = list(WS_CHARS) + list("ab ,.&é​") + ["Sponsored Listing"]
    return ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(n)]


def test_whitespace_set_is_pythons():
    assert set(WS_CHARS) == {chr(c) for c in range(0x110000) if chr(c).isspace()}


def test_clean_and_strip_match_python(spark):
    values = _random_text(2000, 3) + [None]
    got = _eval(spark, values, F.struct(clean_text("v").alias("c"), strip_ws("v").alias("s")))
    for v, g in zip(values, got):
        if v is None:
            assert (g.c, g.s) == (None, None)
        else:
            assert (g.c, g.s) == (" ".join(v.split()), v.strip()), repr(v)


def test_join_location_keeps_inner_runs(spark):
    df = spark.createDataFrame([([],), (["  "],), ([" ", "A  (B) "],), (["A", " ", "(B)"],)],
                               "n array<string>")
    assert [r.l for r in df.select(join_location("n").alias("l")).collect()] == [
        "Not specified", "", "A  (B)", "A   (B)"]


def test_posted_dates_follow_the_month_day_year_rule(spark):
    cases = {"July 3, 2024": dt.date(2024, 7, 3), "July 03, 2024": dt.date(2024, 7, 3),
             "JULY 3, 2024": dt.date(2024, 7, 3), "July  3,\n2024": dt.date(2024, 7, 3),
             "February 29, 2024": dt.date(2024, 2, 29), " July 3, 2024　": dt.date(2024, 7, 3),
             "Jul 3, 2024": None, "July 3,2024": None, "July 3, 24": None,
             "July 003, 2024": None, "July 3, 0000": None, "February 29, 2023": None,
             "2024-07-03": None, "3 juillet 2024": None, "": None, None: None,
             "July ３, 2024": None}
    values = list(cases)
    assert _eval(spark, values, parse_posted_date("v")) == [cases[v] for v in values]


def test_stored_dates_take_iso_then_month_day_year(spark):
    cases = {"2026-07-03": dt.date(2026, 7, 3), "2026-02-30": None, "2026-7-3": None,
             "July 3, 2026": dt.date(2026, 7, 3), " 2026-07-03": None, None: None}
    values = list(cases)
    assert _eval(spark, values, parse_stored_date("v")) == [cases[v] for v in values]


def test_urljoin_fast_path_agrees_with_slow_path_on_base_with_path(spark):
    # A base that is not a bare origin always takes the library path.
    base = "https://jobs.example.org/a/b"
    values = ["/x", "x", "../y", ""]
    assert _eval(spark, values, resolve_link(F.col("v"), F.lit(base))) == [
        urljoin(base, v) for v in values]


def test_link_identity_matches_urlsplit_on_http_links(spark):
    import re
    from urllib.parse import urlsplit
    rnd = random.Random(13)
    hosts = ["Jobs.Example.org", "x.org:8080", "user@h.example", "h.example"]
    parts = ["/postings", "/view", "/7", ";jsessionid=AB", ";x", "/", "?ref=1", "#top", "%2F", "A"]
    values = [f"{rnd.choice(['http', 'HTTPS'])}://{rnd.choice(hosts)}"
              + "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 6))) for _ in range(500)]

    def identity(u):
        p = urlsplit(u)
        return f"{p.scheme}://{p.netloc.lower()}" + re.sub(r";[^/]*", "", p.path)

    assert _eval(spark, values, link_identity(F.col("v"))) == [identity(v) for v in values]


def test_resolved_links_keep_empty_segments(spark):
    # Values made up for the test.
    want = {"p//q": "/p//q", "a///b//": "/a///b//", "p//../q": "/p/q", "/x//y/./z": "/x//y/z", "  p//q ": "/p//q "}
    got = _eval(spark, list(want), resolve_link(F.col("v"), F.lit(BASE)))
    assert got == [BASE + path for path in want.values()]


def test_characters_that_stand_for_delimiters_make_no_host(spark):
    # Hosts made up for the test; U+2100 stands for 'a/c'.
    assert _eval(spark, ["https://a\u2100b.org/", "https://\u00e9.org/"], is_http_link(F.col("v"))) == [False, True]
