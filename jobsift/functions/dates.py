"""Posting dates: 'Month D, YYYY' text to calendar dates, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS, _col

_POSTED = r"^[A-Za-z]+ [0-9]{1,2}, (?!0000)[0-9]{4}\z"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def _make_date(year: Column, month: Column, day: Column) -> Column:
    """The date of ASCII-digit parts, or null when that day does not exist (or year is 0)."""
    text = F.format_string("%04d-%02d-%02d", year.cast("int"), month.cast("int"),
                           day.cast("int"))
    return F.when(year.cast("int") > 0, F.try_to_date(text, "yyyy-MM-dd"))


def parse_posted_date(c) -> Column:
    """'July 3, 2024' -> 2024-07-03.

    Whitespace runs count as one space and outer whitespace is ignored. The month is an English
    name spelled out in any letter case, the day one or two ASCII digits, the year four ASCII
    digits other than 0000, and the day must exist; anything else gives null.
    """
    t = F.trim(F.regexp_replace(_col(c), f"{WS}+", " "))
    return F.when(t.rlike(_POSTED), F.try_to_date(F.initcap(t), "MMMM d, yyyy"))


def parse_iso_date(c) -> Column:
    """'2024-07-03' (exactly, ASCII digits) naming a real day -> that date, else null."""
    c = _col(c)
    return F.when(c.rlike(_ISO), _make_date(F.regexp_extract(c, _ISO, 1),
                                            F.regexp_extract(c, _ISO, 2),
                                            F.regexp_extract(c, _ISO, 3)))


def parse_stored_date(c) -> Column:
    """Date text of a stored posting: ISO first, then the 'Month D, YYYY' form, else null."""
    return F.coalesce(parse_iso_date(c), parse_posted_date(c))


def _utc_wall_clock(c) -> Column:
    """A timestamp shifted so that its session-time-zone reading is its UTC reading."""
    return F.to_utc_timestamp(_col(c), F.current_timezone())


def utc_day(c) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(_utc_wall_clock(c))


def utc_hour(c) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(c)) / 3600) * 3600)
