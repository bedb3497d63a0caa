"""HTML tree building for captured pages, following the HTML Standard's "in body" rules.

Tokens come from :mod:`.html_tokens`; this module turns them into a tree the way a browser
does, which matters for messy pages: ``<p>`` and ``<li>`` are closed implicitly,
unclosed formatting elements such as ``<b>`` are re-opened where text follows, misnested
formatting end tags go through the adoption agency algorithm, void elements never get children,
``</p>`` without an open paragraph creates an empty one, and CR LF is read as LF. Script and
style content stays raw text and comments are nodes of their own, so neither ever counts as an
element's text.

Table foster parenting, templates and foreign (SVG, MathML) content are not modelled: captured
result pages use none of them, and their elements are still placed in the tree as ordinary
elements.
"""

from __future__ import annotations

import re

from .html_tokens import tokenize

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base basefont bgsound br col embed frame hr image img input keygen link meta param "
    "source track wbr".split()
)

# Elements of the "special" category of the HTML Standard.
SPECIAL_ELEMENTS = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br button caption "
    "center col colgroup dd details dir div dl dt embed fieldset figcaption figure footer form "
    "frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img input keygen li link "
    "listing main marquee menu meta nav noembed noframes noscript object ol p param plaintext pre "
    "script search section select source style summary table tbody td template textarea tfoot th "
    "thead title tr track ul wbr xmp".split()
)

# Formatting elements, tracked in the list of active formatting elements.
FORMATTING_ELEMENTS = frozenset("a b big code em font i nobr s small strike strong tt u".split())

# Start tags that close an open paragraph first.
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption "
    "figure footer header hgroup main menu nav ol p search section summary ul".split()
)

# End tags handled as "close this block if it is in scope".
BLOCK_END_TAGS = frozenset(
    "address article aside blockquote button center details dialog dir div dl fieldset "
    "figcaption figure footer header hgroup listing main menu nav ol pre search section summary "
    "ul".split()
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
IMPLIED_END = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template".split())
BUTTON_SCOPE = SCOPE_BOUNDARY | {"button"}
LIST_ITEM_SCOPE = SCOPE_BOUNDARY | {"ol", "ul"}
# Elements whose text the tokenizer passes through unparsed.
RAW_TEXT = ("script", "style")

_ASCII_WS = re.compile(r"[ \t\n\f\r]+")
_NO_CLASSES: frozenset[str] = frozenset()
_CLASS_SETS: dict[str, frozenset[str]] = {}


def _class_set(value: str) -> frozenset[str]:
    """Class tokens of a class attribute; pages repeat the same few values, so they are kept."""
    found = _CLASS_SETS.get(value)
    if found is None:
        found = frozenset(t for t in _ASCII_WS.split(value) if t)
        if len(_CLASS_SETS) < 10_000:
            _CLASS_SETS[value] = found
    return found


class Comment:
    """A comment node: it separates text nodes and is never text itself."""

    __slots__ = ("data",)

    def __init__(self, data: str):
        self.data = data


class Element:
    """An element node. ``children`` holds Elements, Comments and ``str`` text nodes."""

    __slots__ = ("tag", "attrs", "children", "parent", "is_open", "ended", "classes")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent: Element | None = None
        self.is_open = False
        self.ended = False  # closed by its own end tag or that of the body
        value = attrs.get("class")
        self.classes = _class_set(value) if value else _NO_CLASSES

    def append(self, node) -> None:
        if isinstance(node, str):
            # Adjacent character data forms one text node.
            if self.children and isinstance(self.children[-1], str):
                self.children[-1] += node
            else:
                self.children.append(node)
            return
        if node.parent is not None:
            node.parent.children.remove(node)
        node.parent = self
        self.children.append(node)

    def iter_elements(self):
        """Descendant elements in document order (not including self)."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()


_MARKER = object()


class TreeBuilder:
    """Builds an element tree from one document's tokens; use :func:`parse_html`."""

    def __init__(self):
        self.document = Element("#document", {})
        self.document.is_open = True
        self.stack: list[Element] = [self.document]
        self.active: list = []  # list of active formatting elements, with markers
        self.form: Element | None = None
        self.skip_newline = False

    # --- stack helpers -------------------------------------------------------------
    @property
    def current(self) -> Element:
        return self.stack[-1]

    def _push(self, el: Element) -> None:
        el.is_open = True
        self.stack.append(el)

    def _pop(self) -> Element:
        el = self.stack.pop()
        el.is_open = False
        return el

    def _remove_from_stack(self, el: Element) -> None:
        self.stack.remove(el)
        el.is_open = False

    def _in_scope(self, tags, boundary=SCOPE_BOUNDARY) -> bool:
        for el in reversed(self.stack):
            if el.tag in tags:
                return True
            if el.tag in boundary or el is self.document:
                return False
        return False

    def _generate_implied_end_tags(self, exclude: str | None = None) -> None:
        while self.current.tag in IMPLIED_END and self.current.tag != exclude:
            self._pop()

    def _pop_until(self, tags, by_end_tag: bool = False) -> None:
        while len(self.stack) > 1:
            el = self._pop()
            if el.tag in tags:
                if by_end_tag:
                    el.ended = True
                return

    def _close_p(self, by_end_tag: bool = False) -> None:
        self._generate_implied_end_tags(exclude="p")
        self._pop_until(("p",), by_end_tag)

    def _insert(self, tag: str, attrs: dict[str, str]) -> Element:
        el = Element(tag, attrs)
        self.current.append(el)
        if tag in VOID_ELEMENTS:
            el.ended = True
        else:
            self._push(el)
        return el

    # --- active formatting elements ---------------------------------------------------
    def _reconstruct_formatting(self) -> None:
        active = self.active
        if not active:
            return
        last = active[-1]
        if last is _MARKER or last.is_open:
            return
        i = len(active) - 1
        while i > 0 and not (active[i - 1] is _MARKER or active[i - 1].is_open):
            i -= 1
        for j in range(i, len(active)):
            old = active[j]
            active[j] = self._insert(old.tag, dict(old.attrs))

    def _push_formatting(self, el: Element) -> None:
        # At most three equal entries after the last marker ("Noah's Ark" clause).
        same = []
        for entry in reversed(self.active):
            if entry is _MARKER:
                break
            if entry.tag == el.tag and entry.attrs == el.attrs:
                same.append(entry)
        if len(same) >= 3:
            self.active.remove(same[-1])
        self.active.append(el)

    def _clear_formatting_to_marker(self) -> None:
        while self.active:
            if self.active.pop() is _MARKER:
                return

    def _adoption_agency(self, tag: str) -> bool:
        """Run the adoption agency algorithm; False means "treat as any other end tag"."""
        if self.current.tag == tag and self.current not in self.active:
            self._pop().ended = True
            return True
        for _ in range(8):
            fmt = None
            for entry in reversed(self.active):
                if entry is _MARKER:
                    break
                if entry.tag == tag:
                    fmt = entry
                    break
            if fmt is None:
                return False
            if not fmt.is_open:
                self.active.remove(fmt)
                return True
            if not self._element_in_scope(fmt):
                return True
            fmt_index = self.stack.index(fmt)
            furthest = None
            for el in self.stack[fmt_index + 1:]:
                if el.tag in SPECIAL_ELEMENTS:
                    furthest = el
                    break
            if furthest is None:
                while True:
                    el = self._pop()
                    if el is fmt:
                        el.ended = True
                        break
                self.active.remove(fmt)
                return True
            common_ancestor = self.stack[fmt_index - 1]
            bookmark = self.active.index(fmt)
            node_index = self.stack.index(furthest)
            last_node = furthest
            inner = 0
            while True:
                inner += 1
                node_index -= 1
                node = self.stack[node_index]
                if node is fmt:
                    break
                if inner > 3 and node in self.active:
                    pos = self.active.index(node)
                    if pos < bookmark:
                        bookmark -= 1
                    self.active.pop(pos)
                if node not in self.active:
                    self._remove_from_stack(node)
                    continue
                clone = Element(node.tag, dict(node.attrs))
                self.active[self.active.index(node)] = clone
                self.stack[node_index] = clone
                clone.is_open = True
                node.is_open = False
                if last_node is furthest:
                    bookmark = self.active.index(clone) + 1
                clone.append(last_node)
                last_node = clone
            common_ancestor.append(last_node)
            clone = Element(fmt.tag, dict(fmt.attrs))
            clone.children, furthest.children = furthest.children, []
            for child in clone.children:
                if isinstance(child, Element):
                    child.parent = clone
            furthest.append(clone)
            pos = self.active.index(fmt)
            if pos < bookmark:
                bookmark -= 1
            self.active.pop(pos)
            self.active.insert(bookmark, clone)
            self._remove_from_stack(fmt)
            self.stack.insert(self.stack.index(furthest) + 1, clone)
            clone.is_open = True
        return True

    def _element_in_scope(self, target: Element) -> bool:
        for el in reversed(self.stack):
            if el is target:
                return True
            if el.tag in SCOPE_BOUNDARY or el is self.document:
                return False
        return False

    # --- tokens ---------------------------------------------------------------------
    def feed(self, tokens) -> None:
        for token in tokens:
            kind = token[0]
            if kind == "text":
                self.handle_data(token[1])
            elif kind == "start":
                self.handle_starttag(token[1], token[2])
            elif kind == "end":
                self.handle_endtag(token[1])
            else:
                self.handle_comment(token[1])

    def handle_starttag(self, tag, attributes: dict[str, str]):
        self.skip_newline = False
        if tag in ("html", "body", "head"):
            return
        if tag in CLOSES_PARAGRAPH:
            if self._in_scope(("p",), BUTTON_SCOPE):
                self._close_p()
            self._insert(tag, attributes)
        elif tag in HEADINGS:
            if self._in_scope(("p",), BUTTON_SCOPE):
                self._close_p()
            if self.current.tag in HEADINGS:
                self._pop()
            self._insert(tag, attributes)
        elif tag in ("pre", "listing"):
            if self._in_scope(("p",), BUTTON_SCOPE):
                self._close_p()
            self._insert(tag, attributes)
            self.skip_newline = True
        elif tag == "form":
            if self.form is not None:
                return
            if self._in_scope(("p",), BUTTON_SCOPE):
                self._close_p()
            self.form = self._insert(tag, attributes)
        elif tag in ("li", "dd", "dt"):
            closing = ("li",) if tag == "li" else ("dd", "dt")
            for el in reversed(self.stack):
                if el.tag in closing:
                    self._generate_implied_end_tags(exclude=el.tag)
                    self._pop_until((el.tag,))
                    break
                if el.tag in SPECIAL_ELEMENTS and el.tag not in ("address", "div", "p"):
                    break
            if self._in_scope(("p",), BUTTON_SCOPE):
                self._close_p()
            self._insert(tag, attributes)
        elif tag == "button":
            if self._in_scope(("button",)):
                self._generate_implied_end_tags()
                self._pop_until(("button",))
            self._reconstruct_formatting()
            self._insert(tag, attributes)
        elif tag == "a":
            for entry in reversed(self.active):
                if entry is _MARKER:
                    break
                if entry.tag == "a":
                    self._adoption_agency("a")
                    if entry in self.active:
                        self.active.remove(entry)
                    if entry.is_open:
                        self._remove_from_stack(entry)
                    break
            self._reconstruct_formatting()
            self._push_formatting(self._insert(tag, attributes))
        elif tag == "nobr":
            self._reconstruct_formatting()
            if self._in_scope(("nobr",)):
                self._adoption_agency("nobr")
                self._reconstruct_formatting()
            self._push_formatting(self._insert(tag, attributes))
        elif tag in FORMATTING_ELEMENTS:
            self._reconstruct_formatting()
            self._push_formatting(self._insert(tag, attributes))
        elif tag in ("applet", "marquee", "object"):
            self._reconstruct_formatting()
            self._insert(tag, attributes)
            self.active.append(_MARKER)
        elif tag in ("hr", "table", "xmp"):
            if self._in_scope(("p",), BUTTON_SCOPE):
                self._close_p()
            if tag == "xmp":
                self._reconstruct_formatting()
            self._insert(tag, attributes)
        elif tag in ("base", "basefont", "bgsound", "link", "meta", "noframes", "script", "style",
                     "template", "title", "param", "source", "track"):
            self._insert(tag, attributes)
        elif tag in ("caption", "col", "colgroup", "frame", "tbody", "td", "tfoot", "th",
                     "thead", "tr"):
            return  # ignored outside tables
        else:
            if tag in ("option", "optgroup") and self.current.tag == "option":
                self._pop()
            self._reconstruct_formatting()
            self._insert("img" if tag == "image" else tag, attributes)

    def handle_endtag(self, tag):
        self.skip_newline = False
        if tag in ("html", "body", "head"):
            if tag != "head":
                for el in self.stack:  # whatever is open ends with the page's body
                    el.ended = True
            return
        if tag in BLOCK_END_TAGS:
            if not self._in_scope((tag,)):
                return
            self._generate_implied_end_tags()
            self._pop_until((tag,), by_end_tag=True)
        elif tag == "form":
            node, self.form = self.form, None
            if node is None or not self._element_in_scope(node):
                return
            self._generate_implied_end_tags()
            self._remove_from_stack(node)
            node.ended = True
        elif tag == "p":
            if not self._in_scope(("p",), BUTTON_SCOPE):
                self._insert("p", {})
            self._close_p(by_end_tag=True)
        elif tag == "li":
            if not self._in_scope(("li",), LIST_ITEM_SCOPE):
                return
            self._generate_implied_end_tags(exclude="li")
            self._pop_until(("li",), by_end_tag=True)
        elif tag in ("dd", "dt"):
            if not self._in_scope((tag,)):
                return
            self._generate_implied_end_tags(exclude=tag)
            self._pop_until((tag,), by_end_tag=True)
        elif tag in HEADINGS:
            if not self._in_scope(HEADINGS):
                return
            self._generate_implied_end_tags()
            self._pop_until(HEADINGS, by_end_tag=True)
        elif tag in FORMATTING_ELEMENTS:
            if not self._adoption_agency(tag):
                self._any_other_end_tag(tag)
        elif tag in ("applet", "marquee", "object"):
            if not self._in_scope((tag,)):
                return
            self._generate_implied_end_tags()
            self._pop_until((tag,), by_end_tag=True)
            self._clear_formatting_to_marker()
        elif tag == "br":
            self.handle_starttag("br", {})
        else:
            self._any_other_end_tag(tag)

    def _any_other_end_tag(self, tag: str) -> None:
        for el in reversed(self.stack):
            if el is self.document:
                return
            if el.tag == tag:
                self._generate_implied_end_tags(exclude=tag)
                while True:
                    popped = self._pop()
                    if popped is el:
                        popped.ended = True
                        return
            if el.tag in SPECIAL_ELEMENTS:
                return

    def handle_data(self, data):
        if self.current.tag in RAW_TEXT:
            self.current.append(data)
            return
        if self.skip_newline:
            self.skip_newline = False
            if data.startswith("\n"):
                data = data[1:]
        if "\x00" in data:
            data = data.replace("\x00", "")
        if not data:
            return
        self._reconstruct_formatting()
        self.current.append(data)

    def handle_comment(self, data):
        self.current.children.append(Comment(data))


def parse_html(markup: str) -> Element:
    """Parse one document and return its root node."""
    text = markup.replace("\r\n", "\n").replace("\r", "\n")
    builder = TreeBuilder()
    builder.feed(tokenize(text))
    return builder.document
