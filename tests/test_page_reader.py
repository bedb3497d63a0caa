"""Pages read without their tree give what the tree gives."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from jobsift.functions import selectors
from jobsift.functions.selectors import JOB_CARDS, ExtractionProfile
from jobsift.functions.text import WS, WS_CHARS
from jobsift.operators import extract

PROFILE = ExtractionProfile(
    item="article.r", first_text=(("name", "span.n"), ("day", "ul li.d")),
    all_text=(("items", "li"), ("bold", "b")), attributes=(("href", "a", "href"),))
TAGS = "article div p li ul a b i span h3 button form em table td br img section nobr title".split()
CLASSES = ["", "", ' class="r"', ' class="n"', ' class="d x"', ' href="/1?a&amp;b"', " href='odd'"]


def _from_tree(page: str, profile: ExtractionProfile) -> list:
    return [selectors.selected(nodes, profile) for nodes in selectors.extract_records(page, profile)]


def _made_up_page(rng: random.Random) -> str:
    """Markup made up for the test, half of it with misnested tags."""
    parts, opened, orderly = ['<article class="r">'], ["article"], rng.random() < 0.5
    for _ in range(rng.randrange(40)):
        kind = rng.random()
        if kind < 0.4:
            opened.append(rng.choice(TAGS))
            parts.append(f"<{opened[-1]}{rng.choice(CLASSES)}>")
        elif kind < 0.7 and opened:
            parts.append(f"</{opened.pop() if orderly else rng.choice(TAGS)}>")
        else:
            parts.append(rng.choice(["x", " y ", "&amp;", "\r\n", "<!-- it's > -->", "</p>", "</body>", "<"]))
    return "".join(parts) + "</article>"


def test_random_markup_reads_as_its_tree_does():
    rng = random.Random(4)
    read = 0
    for _ in range(3000):
        page = _made_up_page(rng)
        found = PROFILE.reader.records(page)
        if found is not None:
            read += 1
            assert found == _from_tree(page, PROFILE), page
    assert read > 500


def test_ordinary_pages_need_no_tree(monkeypatch):
    card = ('<article class="action-buttons" id="{0}"><a href="/view/{0}" class="resultJobItem"><h3 class="title">'
            '<span class="noctitle">cook &amp; baker</span></h3><ul class="list-unstyled"><li class="date">May 1, 2026'
            '<li class="location">A<b>x</b>B</li></ul></a></article>')
    page = "<!DOCTYPE html><html><body><main><b>" + "".join(map(card.format, range(50))) + "</main></body></html>"
    want = _from_tree(page, JOB_CARDS)
    monkeypatch.setattr(selectors, "parse_html", lambda markup: pytest.fail("a tree was built"))
    assert extract.extract_records(page, JOB_CARDS) == want
    assert len(want) == 50 and want[7][-1] == ["/view/7"]


def test_white_space_is_that_of_python(spark):
    chars = [chr(i) for i in range(1, 0x11000) if not 0xD800 <= i < 0xE000]
    found = spark.createDataFrame([(c,) for c in chars], "c string").where(F.col("c").rlike(rf"^{WS}\z")).collect()
    assert sorted(r.c for r in found) == [c for c in chars if c.isspace()] == sorted(WS_CHARS)
