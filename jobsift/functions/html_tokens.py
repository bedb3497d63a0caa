"""HTML tokenization after the HTML Standard's tokenizer states, with compiled regular
expressions doing the scanning.

Tokens: ``("start", name, attrs)``, ``("end", name)``, ``("text", data)`` and
``("comment", data)``. Tag and attribute names are lower-cased; the first of repeated attributes
wins; character references are decoded in text and attribute values (in attribute values a
legacy reference without ';' followed by '=' or a letter or digit stays as written). Script,
style and the other raw-text elements run to their end tag without markup; title and textarea
content is text with references decoded. A tag, comment or attribute cut off by the end of the
input is dropped, as a browser does.
"""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5

_WS = "\t\n\f\r "
_NAME_END = f"[^{_WS}/>]"
_TAG_OPEN = re.compile(rf"<([A-Za-z]{_NAME_END}*)")
_END_TAG = re.compile(rf"</([A-Za-z]{_NAME_END}*)[^>]*>")
_ATTR = re.compile(
    rf"[{_WS}/]*(?:([^{_WS}/>][^{_WS}/>=]*)"
    rf"(?:[{_WS}]*=[{_WS}]*(?:\"([^\"]*)\"|'([^']*)'|([^{_WS}>]*)))?)?")
_COMMENT = re.compile(r"<!--(?:>|->|(.*?)--!?>)", re.S)
_BOGUS = re.compile(r"<[!?/][^>]*>")
_TEXT = re.compile(r"[^<]+")
_REF = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([A-Za-z][A-Za-z0-9]*)(;?))")

RAW_TEXT_ELEMENTS = frozenset("script style xmp iframe noembed noframes noscript".split())
RCDATA_ELEMENTS = frozenset(("title", "textarea"))
# No character has so high a number; the standard reads such references as U+FFFD.
_OVERLONG = re.compile(r"&#(?:0*[1-9][0-9]{9,}|[xX]0*[1-9a-fA-F][0-9a-fA-F]{8,});?")
_RAW_END: dict[str, re.Pattern] = {}


def _raw_end(name: str) -> re.Pattern:
    pat = _RAW_END.get(name)
    if pat is None:
        pat = _RAW_END[name] = re.compile(rf"</{name}(?=[{_WS}/>])", re.I)
    return pat


def _attr_ref(m: re.Match) -> str:
    name, semi = m.group(1), m.group(2)
    if name is None:
        return unescape(m.group(0))  # numeric reference
    if semi and name + ";" in html5:
        return html5[name + ";"]
    for cut in range(len(name), 1, -1):
        if name[:cut] in html5:
            rest = name[cut:]
            if rest:
                return m.group(0)  # followed by a letter or digit: not a reference
            nxt = m.string[m.end():m.end() + 1]
            if not semi and nxt == "=":
                return m.group(0)
            return html5[name[:cut]] + semi
    return m.group(0)


def unescape_attribute(value: str) -> str:
    if "&" not in value:
        return value
    return _REF.sub(_attr_ref, _OVERLONG.sub("\ufffd", value))


def _text(data: str) -> str:
    return unescape(_OVERLONG.sub("\ufffd", data)) if "&" in data else data


def tokenize(markup: str):
    """Yield the tokens of one document (CR LF and CR already read as LF by the caller)."""
    s = markup
    n = len(s)
    pos = 0
    while pos < n:
        if s[pos] != "<":
            m = _TEXT.match(s, pos)
            yield ("text", _text(m.group(0)))
            pos = m.end()
            continue
        m = _TAG_OPEN.match(s, pos)
        if m:
            name = m.group(1).lower()
            attrs: dict[str, str] = {}
            p = m.end()
            while p >= n or s[p] != ">":
                a = _ATTR.match(s, p)
                p = a.end()
                key = a.group(1)
                if key is not None:
                    key = key.lower()
                    if key not in attrs:
                        raw = a.group(2)
                        if raw is None:
                            raw = a.group(3)
                        if raw is None:
                            raw = a.group(4) or ""
                        attrs[key] = unescape_attribute(raw)
                if p >= n:
                    return  # end of input inside a tag
                if s[p] == ">":
                    break
                if a.end() == a.start():
                    return
            pos = p + 1
            yield ("start", name, attrs)
            if name in ("svg", "math") and s[p - 1] == "/":
                yield ("end", name)
                continue
            if name in RAW_TEXT_ELEMENTS or name in RCDATA_ELEMENTS:
                end = _raw_end(name).search(s, pos)
                stop = end.start() if end else n
                if stop > pos:
                    chunk = s[pos:stop]
                    yield ("text", chunk if name in RAW_TEXT_ELEMENTS else _text(chunk))
                pos = stop
            elif name == "plaintext":
                if pos < n:
                    yield ("text", s[pos:])
                return
            continue
        if s.startswith("<!--", pos):
            m = _COMMENT.match(s, pos)
            if not m:
                return  # comment runs to the end of the input
            yield ("comment", m.group(1) or "")
            pos = m.end()
            continue
        m = _END_TAG.match(s, pos)
        if m:
            yield ("end", m.group(1).lower())
            pos = m.end()
            continue
        if s.startswith("</>", pos):
            pos += 3
            continue
        if pos + 1 < n and s[pos + 1] in "!?/":
            m = _BOGUS.match(s, pos)
            if not m:
                return
            pos = m.end()
            continue
        yield ("text", "<")
        pos += 1
