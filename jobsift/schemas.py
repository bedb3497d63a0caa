"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, TS, D = StringType(), IntegerType(), LongType(), TimestampType(), DateType()

# Captured result pages, one row per capture.
SNAPSHOTS = _schema(("page_id", L), ("board_id", I), ("crawl_id", L), ("url", S),
                    ("captured_at", TS), ("html", S))

# Generic captured web pages.
PAGES = _schema(("page_id", L), ("url", S), ("html", S))

# Card fields already extracted upstream, one row per card.
RAW_CARDS = _schema(("capture_id", L), ("card_pos", I), ("board_id", I), ("captured_at", TS),
                    ("title_raw", S), ("date_raw", S), ("business_raw", S),
                    ("location_nodes", ArrayType(S, True)), ("salary_raw", S), ("href", S))

# Site profile per job board.
BOARDS = _schema(("board_id", I), ("board_name", S), ("base_url", S), ("unwanted_text", S),
                 ("logo_url", S), ("source_label", S), ("country", S))

# Export of a stored posting collection (every field is text).
POSTING_STORE = _schema(("record_id", S), ("job_link", S), ("title", S), ("date", S),
                        ("business", S), ("location", S), ("salary", S), ("logo", S),
                        ("source", S), ("country", S))

# The nine fields of a posting, in record order.
POSTING_FIELDS = ["title", "date", "business", "location", "salary", "job_link", "logo",
                  "source", "country"]

# Fields compared when deciding whether a stored posting changed.
CONTENT_FIELDS = ["title", "date", "business", "location", "salary", "logo", "source",
                  "country"]

# Rejected or dropped cards.
REJECTS_ERRORS = ArrayType(S, True)

BOOLEAN = BooleanType()
