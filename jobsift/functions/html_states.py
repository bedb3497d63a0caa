"""Records of a page read from left to right, without its tree.

Pages of a site repeat the same markup. What a tag does to the elements that are open depends on these alone,
so :class:`.html_tree.TreeBuilder` is asked once for each tag in each situation, and the answer is kept. A page
then costs a look-up per tag. Where a tag does more than open and close elements at the end of the page so
far (misnested formatting, records inside records) or is written unusually, the reader gives up and the page's tree is built.
"""

from __future__ import annotations

import re

from .html_tokens import (_BOGUS, _COMMENT, _WS, RAW_TEXT_ELEMENTS, RCDATA_ELEMENTS, _raw_end, _text,
                          tokenize)
from .html_tree import _MARKER, Element, TreeBuilder

_NEXT = re.compile(r"""([^<]*)(<[^<>"']*(?:"[^"]*"[^<>"']*)*>)?""")
_START = re.compile(rf"""<[A-Za-z][^{_WS}/>"'=<]*(?:[{_WS}]+[^{_WS}/>"'=<]+(?:="[^"]*")?)*[{_WS}]*>""")
_END = re.compile(rf"</([A-Za-z][^{_WS}/>]*)[^>\"']*>")
_ODD = frozenset(("plaintext", "svg", "math"))
# Tags and situations remembered, new situations a page may bring, and elements open at once.
_KNOWN, _NEW, _DEEP = 20_000, 300, 60
_OWN = "\0own"


class _Step:
    """What a tag or text does: the next situation, whether the tree changes, whether a record begins, whether
    the open one ends, and which attributes of the tag are fields."""

    __slots__ = ("state", "changes", "begins", "ends", "attributes")


class _State:
    """Open elements and active formatting elements, as ``key``; ``texts``: the fields that a text here belongs to."""

    __slots__ = ("key", "texts", "steps")

    def __init__(self, key: tuple, texts: list[int]):
        self.key, self.texts, self.steps = key, texts, {}


class PageReader:
    """Reads the records of pages for one profile (see :mod:`.selectors`)."""

    def __init__(self, profile):
        self.profile = profile
        self._forget()

    def _forget(self) -> None:
        self.tags: dict = {}
        self.states: dict[tuple, _State] = {}
        self.learned = 0
        self.start = self._state(((("#document", frozenset()),), (), None))

    # --- learning -------------------------------------------------------------------
    def _places(self, elements) -> tuple[int | None, tuple[list, list]]:
        """For elements from the document down: where the record begins that holds the last one (-1: there are
        several), and which text and attribute fields select the last one."""
        profile, path, item = self.profile, "", None
        paths = profile.item_paths
        for i, el in enumerate(elements):
            step, last = paths.step(el)
            if step and not path.endswith(step * paths.steps):
                path += step
            if i and last and profile.is_item(path):
                item = i if item is None else -1
        if item is None or item < 0 or item == len(elements) - 1:
            return item, ([], [])
        paths, path, last = profile.field_paths, "", False
        for el in elements[item:]:
            step, last = paths.step(el)
            if step and not path.endswith(step * paths.steps):
                path += step
        return item, profile.finds[path] if last else ([], [])

    def _state(self, key: tuple) -> _State | None:
        found = self.states.get(key)
        if found is None:
            item, (texts, _) = self._places(_elements(key[0]))
            found = self.states[key] = _State(key, texts) if item != -1 else None
        return found

    def _learn(self, state: _State, token: tuple) -> _Step | None:
        """The step for ``token``: ("start", tag, classes), ("end", tag) or ("text",). None if the tree is needed."""
        self.learned += 1
        stack, active, form = state.key
        builder, old = TreeBuilder(), _elements(stack)
        builder.document, builder.stack = old[0], list(old)
        for above, el in zip(old, old[1:]):
            above.append(el)
        for el in old:
            el.is_open = True
        builder.active = [_MARKER if e is None else old[e] if isinstance(e, int) else _elements([e])[0]
                          for e in active]
        builder.form = None if form is None else old[form]
        if token[0] == "text":
            builder.handle_data("x")
            builder.current.children.pop()
        elif token[0] == "end":
            builder.handle_endtag(token[1])
        else:
            builder.handle_starttag(token[1], {"class": " ".join(token[2]), _OWN: ""})
        now = builder.stack
        same = next((i for i, (a, b) in enumerate(zip(old, now)) if a is not b), min(len(old), len(now)))
        moved = any(el in now[same:] for el in old[same:]) or any(
            el.parent is not above or above.children[0] is not el for above, el in zip(old, old[1:]))
        tags = [e.tag for e in builder.active if e is not _MARKER]
        if (moved or builder.skip_newline or len(now) > _DEEP or any(tags.count(t) > 2 for t in tags)
                or builder.form is not None and builder.form not in now):
            return None
        step = _Step()
        step.begins, step.attributes = False, []
        added = [el for i, top in enumerate(old) for child in top.children[i < len(old) - 1:]
                 for el in (child, *child.iter_elements())]
        for el in added:
            above = [el]
            while above[-1].parent is not None:
                above.append(above[-1].parent)
            item, (_, attributes) = self._places(above[::-1])
            if item == -1 or attributes and _OWN not in el.attrs:
                return None
            if item == len(above) - 1:
                if el not in now:
                    return None
                step.begins = True
            step.attributes = step.attributes + attributes
        if step.begins and step.attributes:
            return None
        item, _ = self._places(old)
        step.ends = item is not None and (item >= same or old[item].ended)
        step.changes = bool(added) or len(now) != len(old) or same < len(old)
        step.state = self._state((
            tuple((el.tag, el.classes) for el in now),
            tuple(None if e is _MARKER else now.index(e) if e in now else (e.tag, e.classes) for e in builder.active),
            None if builder.form is None else now.index(builder.form)))
        return step if step.state is not None else None

    def _tag(self, raw: str) -> tuple | None:
        """A tag as (token, attributes), None if it is written unusually."""
        if raw[1] == "/":
            end = _END.fullmatch(raw)
            found = (("end", end[1].lower()), None) if end else None
        elif _START.fullmatch(raw):
            _, name, attrs = next(tokenize(raw))
            found = None if name in _ODD else (("start", name, Element(name, attrs).classes), attrs)
        else:
            found = None
        if len(self.tags) >= _KNOWN:
            self.tags = {}
        self.tags[raw] = found
        return found

    # --- reading --------------------------------------------------------------------
    def records(self, markup: str) -> list[list[list[str]]] | None:
        """For each record its nodes by field, or None if the page's tree is needed."""
        s = markup.replace("\r\n", "\n").replace("\r", "\n") if "\r" in markup else markup
        if "\0" in s:
            return None
        if self.learned > _KNOWN:
            self._forget()
        most, width = self.learned + _NEW, len(self.profile.node_columns)
        state, tags, found, whole, record = self.start, self.tags, [], [], None
        pos, n, after_text, raw_name = 0, len(s), False, None
        while pos < n:
            if raw_name:  # script, style, title and the like run to their end tag
                end = _raw_end(raw_name).search(s, pos)
                text, raw = s[pos:end.start() if end else n], None
                pos += len(text)
            else:
                text, raw = (m := _NEXT.match(s, pos)).groups()
                pos = m.end()
                if raw is None and pos < n and s[pos:pos + 2] != "<!":
                    return None
            if text:
                step = state.steps.get("text")
                if step is None:
                    step = state.steps["text"] = self._learn(state, ("text",))
                if step is None or after_text or self.learned > most:
                    return None
                state, after_text = step.state, True
                if state.texts:
                    text = text if raw_name in RAW_TEXT_ELEMENTS else _text(text)
                    for i in state.texts:
                        record[i].append(text)
            raw_name = None
            if raw is None or raw[1] == "!":
                pos -= len(raw or "")
                if s.startswith("<!--", pos):
                    m = _COMMENT.match(s, pos)
                    after_text = False
                elif s.startswith("<!", pos):
                    m = _BOGUS.match(s, pos)
                else:
                    continue
                if not m:
                    break
                pos = m.end()
                continue
            tag = tags.get(raw) or self._tag(raw)
            if tag is None:
                return None
            token, attrs = tag
            step = state.steps.get(token)
            if step is None:
                step = state.steps[token] = self._learn(state, token)
                if step is None or self.learned > most:
                    return None
            if step.changes:
                after_text = False
            if step.ends:
                whole[-1] = True
            if step.begins:
                record = [[] for _ in range(width)]
                found.append(record)
                whole.append(not self.profile.require_end_tag)
            for i, name in step.attributes:
                if name in attrs and name != "class":
                    record[i].append(attrs[name])
            state = step.state
            if attrs is not None and (token[1] in RAW_TEXT_ELEMENTS or token[1] in RCDATA_ELEMENTS):
                raw_name = token[1]
        return [record for record, kept in zip(found, whole) if kept]


def _elements(stack) -> list[Element]:
    return [Element(tag, {"class": " ".join(classes)} if classes else {}) for tag, classes in stack]
