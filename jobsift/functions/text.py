"""Whitespace and text cleaning as Spark column expressions.

All functions take and return Columns, so they run inside whole-stage code generation and work
the same on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters of Python's str.split() / str.strip(), as a Java regex class:
# U+0009-000D, U+001C-001F, U+0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029,
# U+202F, U+205F, U+3000. Those below U+0100 are listed one by one, which Java looks up in a table, and one
# comparison sorts out the other characters of most texts: cleaning is a large part of a job's time.
WS = (r"[\x{09}\x{0A}\x{0B}\x{0C}\x{0D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}"
      r"[\x{1680}-\x{3000}&&[\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]]]")

# The same set for Python code.
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0       "
            "         　")

# Location of a card that lists no location at all.
LOCATION_DEFAULT = "Not specified"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace; inner whitespace is kept. Null stays null."""
    return F.regexp_replace(_col(c), rf"^{WS}+|{WS}+\z", "")


def clean_text(c) -> Column:
    """Collapse every whitespace run to one space and trim. Null stays null; blank gives ''."""
    return F.trim(F.regexp_replace(_col(c), f"{WS}+", " "))


def remove_phrase(c, phrase) -> Column:
    """Delete every occurrence of a literal, case-sensitive phrase, left to right in one pass.
    A null phrase removes nothing."""
    c, phrase = _col(c), _col(phrase)
    return F.when(phrase.isNull() | (phrase == ""), c).otherwise(F.replace(c, phrase, F.lit("")))


def clean_title(c, phrase) -> Column:
    """Card title: clean whitespace, remove the board's unwanted phrase, trim the rest.
    Double spaces left inside by the removal stay until the title is cleaned again."""
    return strip_ws(remove_phrase(clean_text(c), phrase))


def join_location(nodes) -> Column:
    """Join location text nodes with one space and trim; no nodes gives the default.
    Inner whitespace is never collapsed, and blank nodes give ''."""
    nodes = _col(nodes)
    return (F.when(F.size(nodes) > 0, strip_ws(F.array_join(nodes, " ")))
            .otherwise(F.lit(LOCATION_DEFAULT)))


def is_missing(c) -> Column:
    """Null and '' both count as missing."""
    return F.coalesce(_col(c), F.lit("")) == ""
