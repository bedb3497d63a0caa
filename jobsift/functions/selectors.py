"""Records of a parsed page and, as Spark columns, the fields of a record.

Reading a page gives each record's nodes: texts and attributes, each with the path of elements that leads
to it. A task hands on those that a field's selector finds, and DataFrame functions make the field of them.
Selectors are simple CSS: an optional tag name and ``.class`` tokens, joined by the descendant combinator (a space), which is all
that site profiles need, e.g. ``ul.list-unstyled li.date``.

Field values follow the usual scraping conventions:

* *first text*: over the matching elements in document order, their direct child text nodes
  (text inside child elements excluded), the first one, blank or not; null if none;
* *all text*: every such text node, in document order;
* *attribute*: the value of the first matching element that carries the attribute.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from .html_states import PageReader
from .html_tree import Element, parse_html

def nodes_schema(profile: "ExtractionProfile") -> StructType:
    """Columns of a record's nodes: for each selector the texts it finds, and for each attribute field the
    attribute's values, in document order."""
    return StructType([StructField(name, ArrayType(StringType())) for name in profile.node_columns])


def path_pattern(selector: str) -> str:
    """Regular expression that finds paths whose last element matches the
    selector. In a path each element is a line: its tag and classes, each followed by a space."""
    steps = []
    for part in selector.split():
        tag, *classes = part.split(".")
        held = "".join(rf"(?=[^\n]* {re.escape(c)} )" for c in classes if c)
        steps.append(rf"\n{re.escape(tag.lower()) or '[^ ]*'}(?= ){held}")
    if not steps:
        raise ValueError(f"empty selector: {selector!r}")
    return r"[\s\S]*".join(steps) + r"[^\n]*$"


class _Paths:
    """Paths for some selectors, made of only those elements that one of their steps could match, and of
    equal elements in a row only as many as a selector has steps."""

    def __init__(self, selectors: list[str]):
        # An element that matches a step has its last class, or its tag if it names no class.
        named = [[part.split(".")[-1] if "." in part else part.lower() for part in s.split()] for s in selectors]
        self.names = {name for names in named for name in names}
        self.ends = {names[-1] for names in named}
        self.steps = max(map(len, named))
        self.known: dict = {}

    def step(self, el: Element) -> tuple[str, bool]:
        """The element's part of a path, '' if none, and whether a selector could end with it."""
        key = el.tag, el.classes
        found = self.known.get(key)
        if found is None:
            held = {el.tag, *el.classes}
            line = "\n" + "".join(f"{name} " for name in (el.tag, *el.classes))
            found = ("" if held.isdisjoint(self.names) else line, not held.isdisjoint(self.ends))
            if len(self.known) < 10_000:
                self.known[key] = found
        return found

    def nodes(self, top: Element) -> Iterator[tuple[Element | str, str]]:
        """Elements and texts below ``top`` in document order, with the path of the element or of the
        text's parent, where a selector could match it."""
        stack = [(iter(top.children), self.step(top)[0], False)]
        while stack:
            children, path, ends = stack[-1]
            for child in children:
                if isinstance(child, str):
                    if ends:
                        yield child, path
                elif isinstance(child, Element):
                    step, last = self.step(child)
                    inner = path + step if step and not path.endswith(step * self.steps) else path
                    if last:
                        yield child, inner
                    if child.children:
                        stack.append((iter(child.children), inner, last))
                        break
            else:
                stack.pop()


class _Finds(dict):
    """For a path, which text fields and which attribute fields select it. Pages repeat the same few
    paths, so each is matched once."""

    def __init__(self, profile: "ExtractionProfile"):
        self.texts = [re.compile(path_pattern(selector)).search
                      for _, selector in (*profile.first_text, *profile.all_text)]
        self.attributes = [(re.compile(path_pattern(selector)).search, of)
                           for _, selector, of in profile.attributes]

    def __missing__(self, path: str) -> tuple[list[int], list[tuple[int, str]]]:
        found = ([i for i, search in enumerate(self.texts) if search(path)],
                 [(i, of) for i, (search, of) in enumerate(self.attributes, len(self.texts)) if search(path)])
        if len(self) < 10_000:
            self[path] = found
        return found


@dataclass(frozen=True)
class ExtractionProfile:
    """Which elements are records, and which fields to take from each.

    ``item`` selects the records; each field selector is applied inside one record.
    ``require_end_tag`` keeps only records closed within the page, by their own end tag or together
    with an ancestor, so that a record cut off by a truncated capture is no record at all.
    """

    item: str
    first_text: tuple[tuple[str, str], ...] = ()
    all_text: tuple[tuple[str, str], ...] = ()
    attributes: tuple[tuple[str, str, str], ...] = ()
    require_end_tag: bool = True
    position_column: str = "card_pos"

    @cached_property
    def item_paths(self) -> _Paths:
        return _Paths([self.item])

    @cached_property
    def field_paths(self) -> _Paths:
        return _Paths([field[1] for field in (*self.first_text, *self.all_text, *self.attributes)])

    @cached_property
    def node_columns(self) -> list[str]:
        return [field[0] for field in (*self.first_text, *self.all_text, *self.attributes)]

    @cached_property
    def finds(self) -> "_Finds":
        return _Finds(self)

    @cached_property
    def reader(self) -> PageReader:
        return PageReader(self)

    @cached_property
    def is_item(self) -> Callable:
        return re.compile(path_pattern(self.item)).search


# Job cards of a result page, as the job board marks them up.
JOB_CARDS = ExtractionProfile(
    item="article.action-buttons",
    first_text=(
        ("title_raw", "h3.title span.noctitle"),
        ("date_raw", "ul.list-unstyled li.date"),
        ("business_raw", "ul.list-unstyled li.business"),
        ("salary_raw", "ul.list-unstyled li.salary"),
    ),
    all_text=(("location_nodes", "ul.list-unstyled li.location"),),
    attributes=(("href", "a.resultJobItem", "href"),),
)

# Navigation links of a generic web page: one record per list item inside a nav element.
NAV_LINKS = ExtractionProfile(
    item="nav li",
    first_text=(("text", "a"),),
    attributes=(("href", "a", "href"),),
    require_end_tag=False,
    position_column="item_pos",
)


def record_nodes(record: Element, profile: ExtractionProfile) -> tuple[list, list]:
    """A record's texts as (path, text) and attributes as (path, name, value), in document order."""
    texts, attributes = [], []
    for node, path in profile.field_paths.nodes(record):
        if isinstance(node, str):
            texts.append((path, node))
        else:
            attributes += [(path, name, value) for name, value in node.attrs.items() if name != "class"]
    return texts, attributes


def extract_records(markup: str | None, profile: ExtractionProfile) -> list[tuple[list, list]]:
    """The nodes of each record of one page, in document order; a missing page has no records."""
    if markup is None:
        return []
    return [record_nodes(el, profile) for el, path in profile.item_paths.nodes(parse_html(markup))
            if isinstance(el, Element) and profile.is_item(path)
            and (el.ended or not el.is_open or not profile.require_end_tag)]


def selected(nodes: tuple[list, list], profile: ExtractionProfile) -> list[list[str]]:
    """A record's nodes, by the fields whose selectors find them."""
    found: list[list[str]] = [[] for _ in profile.node_columns]
    for path, text in nodes[0]:
        for i in profile.finds[path][0]:
            found[i].append(text)
    for path, name, value in nodes[1]:
        for i, of in profile.finds[path][1]:
            if name == of:
                found[i].append(value)
    return found


# --- fields of a record, as columns over its nodes ------------------------------------------

def fields(profile: ExtractionProfile) -> list[Column]:
    """The profile's fields, named, from the columns of a record's nodes: the first node or null, or all."""
    every = {name for name, _ in profile.all_text}
    return [F.col(name) if name in every else F.get(name, 0).alias(name) for name in profile.node_columns]
