"""Jobs over captured result pages: extraction and the page ingest.

Every job takes the folder holding the input tables (``boards``, ``snapshots``, ``pages``) and
returns a DataFrame; jobs that write tables put them under the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.selectors import JOB_CARDS, NAV_LINKS
from ..functions.text import WS
from ..operators import cards as C
from ..operators.extract import PAGE_ERROR, extract
from ..session import new_run_folder
from ..sources import versioned
from ..sources.tables import read_boards, read_pages, read_snapshots, scan_snapshots, table_path

PAGE_COLUMNS = ("page_id", "board_id", "crawl_id", "captured_at")

# Columns of classified cards kept between parsing and the outputs.
CARD_COLUMNS = ["page_id", "card_pos", "board_id", "crawl_id", "captured_at", "title", "date",
                "business", "location", "salary", "job_link", "logo", "source", "country",
                "unwanted_text", "drop_reason", "errors", "status"]


def page_cards(snapshots: DataFrame) -> DataFrame:
    """Job cards of every captured page with their page's board, crawl and capture time.
    Copies of a page give copies of its cards; callers that count cards collapse them."""
    return extract(snapshots, JOB_CARDS, keep=PAGE_COLUMNS)


def classified_page_cards(snapshots: DataFrame, boards: DataFrame) -> DataFrame:
    """Every card of every page, classified as dropped, rejected or valid."""
    return C.classify(page_cards(snapshots), boards)


def ingested_cards(snapshots: DataFrame, boards: DataFrame) -> DataFrame:
    """What an ingest stores of its pages: every classified card, and a marker row with
    ``page_error`` for each page that could not be read."""
    rows = extract(snapshots, JOB_CARDS, keep=PAGE_COLUMNS, keep_failed_pages=True)
    return C.classify(rows, boards).select(*CARD_COLUMNS, PAGE_ERROR)


def failed_pages(stored_cards: DataFrame) -> DataFrame:
    """Pages among the stored cards that could not be read, each once, with the error."""
    return (stored_cards.where(F.col(PAGE_ERROR).isNotNull()).select(*PAGE_COLUMNS, PAGE_ERROR)
            .dropDuplicates(["page_id"]))


# Why a page is set aside.
NO_CAPTURE, PARSE_ERROR, TRUNCATED = "no_capture", "parse_error", "truncated"


def capture_fault(html) -> F.Column:
    """'no_capture' for a page without content, 'truncated' for one that breaks off before its closing
    html tag, else null."""
    html = F.col(html) if isinstance(html, str) else html
    return (F.when(html.isNull(), F.lit(NO_CAPTURE))
            .when(~html.rlike(rf"(?i)</html>{WS}*\z"), F.lit(TRUNCATED)))


def pages_set_aside(stored_cards: DataFrame) -> DataFrame:
    """Pages among stored cards (with url, capture_fault and a marker row for each page without cards)
    that could not be read in full: each once, with the reason, how many cards it still gave and,
    where reading it failed, the error."""
    reason = F.when(F.col("error").isNotNull(), F.lit(PARSE_ERROR)).otherwise(F.col("capture_fault"))
    page = [c for c in PAGE_COLUMNS if c != "page_id"] + ["url", "capture_fault"]
    faulty = stored_cards.where(F.col("capture_fault").isNotNull() | F.col(PAGE_ERROR).isNotNull())
    per_page = faulty.groupBy("page_id").agg(
        *[F.max(c).alias(c) for c in page], F.max(PAGE_ERROR).alias("error"),
        F.coalesce(F.max("card_pos") + 1, F.lit(0)).alias("cards"))
    return per_page.select("page_id", "board_id", "crawl_id", "url", "captured_at",
                           reason.alias("reason"), "cards", "error")


@dataclass
class IngestResult:
    postings: DataFrame
    rejects: DataFrame
    cards: DataFrame
    failed_pages: DataFrame
    stored: DataFrame


def ingest_pages(spark: SparkSession, boards: DataFrame, snapshots: DataFrame,
                 out_folder: str) -> IngestResult:
    """Pages to the current postings (one row per job link) and the rejects.

    Pages are parsed once: the classified cards are written to ``out_folder/cards`` and both
    outputs are computed from that table, which also cuts the lineage back to the HTML.
    Postings go to ``out_folder/postings`` and rejects to ``out_folder/rejects``, each as a new
    complete version. A page that cannot be read is listed in ``failed_pages``.
    """
    return _outputs(ingested_cards(snapshots, boards), out_folder)


def _outputs(parsed: DataFrame, out_folder: str) -> IngestResult:
    """Write the parsed and classified cards, then the postings and rejects among them."""
    spark = parsed.sparkSession
    stored = spark.read.parquet(versioned.write_version(parsed, f"{out_folder}/cards"))
    cards = stored.where(F.col("card_pos").isNotNull()).select(*CARD_COLUMNS)
    current = C.latest_per_link(C.postings(cards), "page_id")
    postings = spark.read.parquet(versioned.write_version(current, f"{out_folder}/postings"))
    dropped = C.rejects(cards, "page_id").dropDuplicates(["page_id", "card_pos"])
    rejects = spark.read.parquet(versioned.write_version(dropped, f"{out_folder}/rejects"))
    return IngestResult(postings=postings, rejects=rejects, cards=cards,
                        failed_pages=failed_pages(stored), stored=stored)


def ingest_page_files(spark: SparkSession, boards_path: str, snapshots_path: str,
                      out_folder: str) -> IngestResult:
    """The page ingest from table locations: boards and snapshots read with their declared
    schemas, postings and rejects written under ``out_folder``."""
    return ingest_pages(spark, read_boards(spark, boards_path),
                        read_snapshots(spark, snapshots_path), out_folder)


POSTING_COLUMNS = ["job_link", "title", "date", "business", "location", "salary", "logo",
                   "source", "country", "page_id", "card_pos", "board_id", "captured_at"]


def ingest_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The page ingest over all captured pages: current postings, one row per job link, with
    the winning sighting's page_id, card_pos, board_id and captured_at. Also writes rejects."""
    out = new_run_folder(spark, "ingest_batch")
    result = ingest_page_files(spark, table_path(tables, "boards"),
                               table_path(tables, "snapshots"), out)
    return result.postings.select(*POSTING_COLUMNS)


def ingest_batch_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """The rejects output of the page ingest: every dropped or rejected card of the pages."""
    out = new_run_folder(spark, "ingest_batch")
    result = ingest_page_files(spark, table_path(tables, "boards"),
                               table_path(tables, "snapshots"), out)
    return result.rejects.select("page_id", "card_pos", "stage", "errors")


def quarantine_pages(spark: SparkSession, tables: str, out_folder: str | None = None) -> DataFrame:
    """The page ingest, with the pages that could not be read in full set aside in a table of their own:
    failed captures, pages that break off and pages that no parser got through. Cards found on a page
    that breaks off still count. Writes postings, rejects and that table, and returns the table."""
    out = out_folder or new_run_folder(spark, "quarantine_pages")
    snapshots = read_snapshots(spark, table_path(tables, "snapshots")).withColumn(
        "capture_fault", capture_fault("html"))
    rows = extract(snapshots, JOB_CARDS, keep=(*PAGE_COLUMNS, "url", "capture_fault"),
                   keep_empty_pages=True, keep_failed_pages=True)
    classified = C.classify(rows, read_boards(spark, table_path(tables, "boards")))
    result = _outputs(classified.select(*CARD_COLUMNS, PAGE_ERROR, "url", "capture_fault"), out)
    aside = pages_set_aside(result.stored)
    return spark.read.parquet(versioned.write_version(aside, f"{out}/set_aside"))


def captured_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Captured pages with their declared schema, one row per capture."""
    return scan_snapshots(spark, table_path(tables, "snapshots"))


def _distinct_cards(spark: SparkSession, tables: str) -> DataFrame:
    snapshots = read_snapshots(spark, table_path(tables, "snapshots"))
    return page_cards(snapshots).dropDuplicates(["page_id", "card_pos"])


def extracted_cards(spark: SparkSession, tables: str) -> DataFrame:
    """One row per job card of the captured pages, with the raw fields the selectors pick."""
    return _distinct_cards(spark, tables).select(
        "page_id", "card_pos", "title_raw", "date_raw", "business_raw", "location_nodes",
        "salary_raw", "href")


def card_first_texts(spark: SparkSession, tables: str) -> DataFrame:
    """First direct text node of the title, date, business and salary elements of each card."""
    return _distinct_cards(spark, tables).select(
        "page_id", "card_pos", "title_raw", "date_raw", "business_raw", "salary_raw")


def card_location_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every direct text node of each card's location element, in order."""
    return _distinct_cards(spark, tables).select("page_id", "card_pos", "location_nodes")


def card_link_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """The link attribute of each card's result link element, or null."""
    return _distinct_cards(spark, tables).select("page_id", "card_pos", "href")


def page_nav_links(spark: SparkSession, tables: str) -> DataFrame:
    """The same extraction with a navigation-link profile over generic web pages: one row per
    list item inside a nav element, with its link text and target (not resolved)."""
    pages = read_pages(spark, table_path(tables, "pages"))
    items = extract(pages, NAV_LINKS, keep=("page_id",))
    return items.dropDuplicates(["page_id", "item_pos"]).select("page_id", "item_pos", "text",
                                                                "href")
