"""Jobs over card fields extracted upstream (``raw_cards``): each cleaning, resolution and
validation step as its own table, and the card ingest.

Repeated card rows (same capture_id and card_pos) are exact copies and count once. SQL
constants state, in DuckDB's dialect over views named after the tables, what the steps that
need no URL library return; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_posted_date
from ..functions.links import with_serialized_link
from ..functions.text import clean_text, clean_title, join_location, strip_ws
from ..operators import cards as C
from ..session import new_run_folder
from ..sources import versioned
from ..sources.tables import read_boards, read_raw_cards, table_path

KEY = ["capture_id", "card_pos"]


def _cards(spark: SparkSession, tables: str) -> DataFrame:
    return read_raw_cards(spark, table_path(tables, "raw_cards"))


def _boards(spark: SparkSession, tables: str) -> DataFrame:
    return read_boards(spark, table_path(tables, "boards"))


def _classified(spark: SparkSession, tables: str) -> DataFrame:
    return C.classify(_cards(spark, tables), _boards(spark, tables))


def cleaned_text_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Title, business and salary with whitespace runs collapsed and trimmed."""
    return _cards(spark, tables).select(
        *KEY, clean_text("title_raw").alias("title_clean"),
        clean_text("business_raw").alias("business_clean"),
        clean_text("salary_raw").alias("salary_clean"))


def stripped_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Raw date text with outer whitespace removed and inner whitespace kept."""
    return _cards(spark, tables).select(*KEY, strip_ws("date_raw").alias("date_stripped"))


def cleaned_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Titles cleaned, with the board's unwanted phrase removed."""
    df = C.with_boards(_cards(spark, tables), _boards(spark, tables))
    return df.select(*KEY, clean_title("title_raw", "unwanted_text").alias("title"))


def joined_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Location text nodes joined into one string, or the default when there are none."""
    return _cards(spark, tables).select(*KEY, join_location("location_nodes").alias("location"))


def posted_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Raw date text parsed as 'Month D, YYYY'; null when it does not parse."""
    return _cards(spark, tables).select(*KEY, parse_posted_date("date_raw").alias("posted_date"))


def resolved_card_links(spark: SparkSession, tables: str) -> DataFrame:
    """Card links made absolute against the board's base URL, with their status."""
    df = C.resolved_links(C.with_boards(_cards(spark, tables), _boards(spark, tables)))
    return df.select(*KEY, "job_link", "link_status")


def exported_card_links(spark: SparkSession, tables: str) -> DataFrame:
    """Export form of every resolved card link."""
    df = C.resolved_links(C.with_boards(_cards(spark, tables), _boards(spark, tables)))
    links = df.filter(F.col("job_link").isNotNull()).select(*KEY, "job_link")
    return with_serialized_link(links, "job_link", "export_link")


def card_provenance(spark: SparkSession, tables: str) -> DataFrame:
    """logo, source and country of each card's board."""
    df = C.stamp_provenance(C.with_boards(_cards(spark, tables), _boards(spark, tables)))
    return df.select(*KEY, "board_id", "logo", "source", "country")


CANDIDATE_COLUMNS = KEY + ["board_id", "captured_at", "title", "date", "business", "location",
                           "salary", "job_link", "logo", "source", "country"]


def candidate_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Every card that is not broken, as a candidate posting before validation."""
    df = _classified(spark, tables)
    return df.filter(F.col("drop_reason").isNull()).select(*CANDIDATE_COLUMNS)


def normalized_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Valid candidates in stored form (title cleaned again, date parsed)."""
    return C.postings(_classified(spark, tables)).select(*CANDIDATE_COLUMNS)


def broken_cards(spark: SparkSession, tables: str) -> DataFrame:
    """Cards that cannot become a posting, with the first cause."""
    df = _classified(spark, tables)
    return (df.filter(F.col("drop_reason").isNotNull())
            .select(*KEY, F.lit(C.EXTRACT_STAGE).alias("stage"),
                    F.col("drop_reason").alias("reason")))


def _kept(spark: SparkSession, tables: str) -> DataFrame:
    return _classified(spark, tables).filter(F.col("drop_reason").isNull())


def required_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Which required fields each candidate lacks, in fixed order."""
    df = _kept(spark, tables)
    return df.select(*KEY, C.missing_fields(df).alias("missing"))


def date_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each candidate's non-empty date text is a real 'Month D, YYYY' date."""
    return _kept(spark, tables).select(*KEY, "date_ok")


def link_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each candidate's non-empty job link is an http(s) link with an authority."""
    return _kept(spark, tables).select(*KEY, "link_ok")


def validated_postings(spark: SparkSession, tables: str) -> DataFrame:
    """All validation errors of each candidate and whether it is valid."""
    return _kept(spark, tables).select(*KEY, "errors", "valid")


CURRENT_COLUMNS = ["job_link", "title", "date", "business", "location", "salary", "logo",
                   "source", "country", "capture_id", "card_pos", "board_id", "captured_at"]


def latest_postings(spark: SparkSession, tables: str) -> DataFrame:
    """The current posting of each job link: its latest valid sighting, taken whole."""
    current = C.latest_per_link(C.postings(_classified(spark, tables)), "capture_id")
    return current.select(*CURRENT_COLUMNS)


def write_card_rejects(spark: SparkSession, tables: str, out_folder: str | None = None
                       ) -> DataFrame:
    """Write every dropped or rejected card with its stage and reasons; returns the written
    table read back. Rerunning with the same input writes an equal version."""
    out = out_folder or new_run_folder(spark, "write_rejects")
    rejects = C.rejects(_classified(spark, tables), "capture_id")
    return spark.read.parquet(versioned.write_version(rejects, f"{out}/rejects"))


def ingest_cards(spark: SparkSession, tables: str, out_folder: str | None = None) -> DataFrame:
    """Card fields to the current postings table and the rejects table, both written; returns
    the postings read back. The classified cards are written once and feed both outputs."""
    out = out_folder or new_run_folder(spark, "ingest_cards")
    classified = _classified(spark, tables).select(
        *CANDIDATE_COLUMNS, "unwanted_text", "drop_reason", "errors", "status")
    cards = spark.read.parquet(versioned.write_version(classified, f"{out}/cards"))
    current = C.latest_per_link(C.postings(cards), "capture_id").select(*CURRENT_COLUMNS)
    versioned.write_version(C.rejects(cards, "capture_id"), f"{out}/rejects")
    return spark.read.parquet(versioned.write_version(current, f"{out}/postings"))


# --- DuckDB statements of the results --------------------------------------------------------

# Python's whitespace characters as an RE2 class.
_WS = (r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}]")
_DISTINCT_CARDS = "(SELECT DISTINCT ON (capture_id, card_pos) * FROM raw_cards)"


def _sql_clean(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '{_WS}+', ' ', 'g'), '^ | $', '', 'g')"


def _sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


CLEANED_TEXT_SQL = f"""
SELECT capture_id, card_pos,
       {_sql_clean('title_raw')} AS title_clean,
       {_sql_clean('business_raw')} AS business_clean,
       {_sql_clean('salary_raw')} AS salary_clean
FROM {_DISTINCT_CARDS}
"""

STRIPPED_DATES_SQL = f"""
SELECT capture_id, card_pos, {_sql_strip('date_raw')} AS date_stripped
FROM {_DISTINCT_CARDS}
"""

CLEANED_TITLES_SQL = f"""
SELECT c.capture_id, c.card_pos,
       {_sql_strip(f"CASE WHEN b.unwanted_text IS NULL OR b.unwanted_text = '' "
                   f"THEN {_sql_clean('c.title_raw')} "
                   f"ELSE replace({_sql_clean('c.title_raw')}, b.unwanted_text, '') END")} AS title
FROM {_DISTINCT_CARDS} c LEFT JOIN boards b ON c.board_id = b.board_id
"""

JOINED_LOCATIONS_SQL = f"""
SELECT capture_id, card_pos,
       CASE WHEN len(location_nodes) = 0 THEN 'Not specified'
            ELSE {_sql_strip("array_to_string(location_nodes, ' ')")} END AS location
FROM {_DISTINCT_CARDS}
"""

_MONTHS_SQL = ("['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', "
               "'september', 'october', 'november', 'december']")
_POSTED_RE = "^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"


def _sql_posted_date(x: str) -> str:
    t = _sql_clean(x)
    month = f"list_position({_MONTHS_SQL}, lower(regexp_extract({t}, '{_POSTED_RE}', 1)))"
    year = f"CAST(regexp_extract({t}, '{_POSTED_RE}', 3) AS INTEGER)"
    day = f"CAST(regexp_extract({t}, '{_POSTED_RE}', 2) AS INTEGER)"
    return (f"CASE WHEN regexp_matches({t}, '{_POSTED_RE}') AND {month} > 0 AND {year} > 0 "
            f"THEN try_cast(printf('%04d-%02d-%02d', {year}, {month}, {day}) AS DATE) END")


POSTED_DATES_SQL = f"""
SELECT capture_id, card_pos, {_sql_posted_date('date_raw')} AS posted_date
FROM {_DISTINCT_CARDS}
"""

CARD_PROVENANCE_SQL = f"""
SELECT c.capture_id, c.card_pos, c.board_id, b.logo_url AS logo, b.source_label AS source,
       b.country AS country
FROM {_DISTINCT_CARDS} c LEFT JOIN boards b ON c.board_id = b.board_id
"""
